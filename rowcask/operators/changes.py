"""Apply a row-level change data capture (CDC) log.

Each record has a log position (``log_file``, ``log_pos``), an ``op``, and before and after images
in columns named ``old_<name>`` and ``new_<name>``. ``delete`` removes the old key, ``insert``
upserts the row for the new key, and ``update`` is a delete followed by an upsert. A null key skips
the corresponding delete or upsert, and any other op is ignored.

Each change contains the full new row, so only the latest change per key matters. Replay is
therefore an aggregation rather than a loop, unaffected by duplicate or out-of-order records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowcask.operators.keyed import latest_per_key

LOG_ORDER = ("log_file", "log_pos")


def to_upserts_and_deletes(
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert each change into one upsert or delete per affected key.

    Returns:
        The key, ``deleted``, the value columns (null if deleted), the log position and the log's
        ``passthrough_cols``. An update that changes the key produces two rows.
    """
    exploded = changes.selectExpr(
        "*",
        f"IF(op IN ('delete', 'update'), old_{key}, NULL) AS removed_key",
        f"IF(op IN ('insert', 'update'), new_{key}, NULL) AS set_key",
    ).selectExpr(
        "*", "explode(array(nullif(removed_key, set_key), set_key)) AS touched_key"
    )
    return exploded.where("touched_key IS NOT NULL").selectExpr(
        f"touched_key AS {key}",
        "NOT touched_key <=> set_key AS deleted",
        *(
            f"IF(touched_key = set_key, new_{name}, NULL) AS {name}"
            for name in value_cols
        ),
        *LOG_ORDER,
        *passthrough_cols,
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the table with all changes applied and ``from_log`` set to true on upserted rows."""
    value_cols = [name for name in df.columns if name != key]
    latest = latest_per_key(
        to_upserts_and_deletes(changes, key, value_cols), [key], LOG_ORDER
    )
    unchanged = df.join(latest, key, "anti").selectExpr(
        *df.columns, "false AS from_log"
    )
    return unchanged.union(latest.where("NOT deleted").selectExpr(*df.columns, "true"))
