"""Cascade parent key updates and deletes to a restored child table."""

from pyspark.sql import DataFrame

from rowcask.operators.changes import LOG_ORDER
from rowcask.operators.frames import aggregate
from rowcask.operators.graphs import resolve_terminal_nodes
from rowcask.operators.keyed import lookup_join
from rowcask.operators.ordered import with_nearest_non_null
from rowcask.storage.workspace import materialize


def cascade(
    child_df: DataFrame, child_key: str, changes: DataFrame, key: str
) -> DataFrame:
    """Resolve each foreign key through the parent's change log, like ``ON UPDATE CASCADE``.

    A key update moves its child rows to the new key, where only later changes apply. A delete ends
    the chain of updates, even if the key is reused. Chains are resolved once per parent key from
    the log alone, then joined to the child table.

    Args:
        child_df: The child table.
        child_key: The child table's unique key column.
        changes: The parent's change log, as described in :mod:`rowcask.operators.changes`.
        key: The column name shared by the parent's key and the child's foreign key.

    Returns:
        ``child_key``, ``old_<key>``, the final value of ``key``, ``n_moves`` and ``deleted``.
    """
    resolved_keys = aggregate(
        resolve_terminal_nodes(_link_key_events(changes, key)),
        [f"start AS {key}"],
        "min_by(struct(weight, outcome), node) AS trail",
    )
    joined = lookup_join(
        child_df, resolved_keys, on=[key], spread_by=[child_key], how="left"
    )
    return joined.selectExpr(
        child_key,
        f"{key} AS old_{key}",
        f"coalesce(trail.outcome.key, {key}) AS {key}",
        "coalesce(trail.weight, 0) AS n_moves",
        "coalesce(trail.outcome.deleted, false) AS deleted",
    )


def _link_key_events(changes: DataFrame, key: str) -> DataFrame:
    """Return key updates and deletes, linking each update to the next event on its new key."""
    old_key, new_key = f"old_{key}", f"new_{key}"
    is_delete = f"op = 'delete' AND {old_key} IS NOT NULL"
    is_key_update = f"op = 'update' AND {old_key} <> {new_key}"
    events = materialize(
        changes.where(f"({is_delete}) OR ({is_key_update})")
        .selectExpr(
            *LOG_ORDER,
            f"{old_key} AS start",
            f"IF(op = 'update', {new_key}, NULL) AS target",
        )
        .distinct()
    )
    # Emit each event under its old key and, for an update, under its new key as well.
    position = f"struct({', '.join(LOG_ORDER)})"
    events_by_key = events.selectExpr(
        "*", f"stack(2, start, {position}, target, NULL) AS (key, departure)"
    ).where("key IS NOT NULL")
    linked = with_nearest_non_null(
        events_by_key, ["key"], LOG_ORDER, "departure", "next", following=True
    )
    return linked.where("key = coalesce(target, start)").selectExpr(
        f"{position} AS node",
        "start",
        "IF(target IS NULL, NULL, next) AS next",
        "IF(target IS NULL, 0L, 1L) AS weight",
        "struct(key, target IS NULL AS deleted) AS outcome",
    )
