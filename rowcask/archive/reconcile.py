"""Reconcile a backup against the live table or another backup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowcask.archive.lines import LINE_SORT_COLUMNS
from rowcask.archive.tuples import Archive
from rowcask.functions.constants import text
from rowcask.functions.names import quote_name
from rowcask.operators.compare import (
    changed_columns,
    outer_join_by_key,
    diff_status_expr,
)
from rowcask.operators.frames import aggregate
from rowcask.operators.ordered import with_running_totals
from rowcask.plans.chunks import (
    DEFAULT_CHUNK_SIZE,
    check_chunk_size,
    chunk_seq_expr,
    key_ordinal_expr,
)
from rowcask.storage.workspace import materialize_observed

_STATUS_EXPR = (
    diff_status_expr(only_old="extra", only_new="missing", changed="changed")
    + " AS status"
)


def diff_rows(backup_df: DataFrame, live_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose backup and live rows differ, comparing the backup's columns.

    Returns:
        The key; ``status``, one of ``missing`` (live only), ``extra`` (backup only) or ``changed``;
        and for changed rows, ``changed_columns``, a comma-separated list in table order.
    """
    joined = outer_join_by_key(backup_df, live_df, [key])
    return joined.where("NOT old <=> new").selectExpr(
        quote_name(key), _STATUS_EXPR, f"{changed_columns(joined)} AS changed_columns"
    )


def diff_chunks(
    backup_df: DataFrame,
    live_df: DataFrame,
    key: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Aggregate row differences by live table chunk to find the chunks that must be dumped again.

    A backup-only key is assigned to the chunk of the next live key, or to the last chunk if there
    is none. The chunk is derived from the key's rank among live keys, which avoids a range join.

    Returns:
        ``seq``, ``live_rows``, ``backup_rows``, ``n_missing``, ``n_extra``, ``n_changed`` and
        ``matches``. An empty live table yields no chunks.
    """
    check_chunk_size(chunk_size)
    joined = outer_join_by_key(backup_df, live_df, [key])
    key_statuses, metrics = materialize_observed(
        joined.selectExpr(f"{key_ordinal_expr(joined, key)} AS key", _STATUS_EXPR),
        n_live="count_if(status <> 'extra')",
    )
    last_rank = metrics["n_live"] - 1
    ranked = with_running_totals(
        key_statuses, ["key"], {"rank": "int(status <> 'extra')"}
    )
    return aggregate(
        ranked.where(f"{last_rank} >= 0"),
        [f"{chunk_seq_expr(f'least(rank, {last_rank})', chunk_size)} AS seq"],
        "count_if(status <> 'extra') AS live_rows",
        "count_if(status <> 'missing') AS backup_rows",
        "count_if(status = 'missing') AS n_missing",
        "count_if(status = 'extra') AS n_extra",
        "count_if(status = 'changed') AS n_changed",
        "every(status = 'equal') AS matches",
    )


def changes_between(
    archive: Archive, old_folder: str, new_folder: str, tables: Sequence[str]
) -> DataFrame:
    """Return the rows whose tuple text differs between two backups. Invalid rows count as absent.

    A single aggregation over both backups selects the last line per key from each.

    Returns:
        ``table_name``, ``id``, ``change`` (``added``, ``removed`` or ``changed``), ``old_tuple``
        and ``new_tuple``.
    """
    latest_tuple_expr = f"max_by(tuple_text, struct({', '.join(LINE_SORT_COLUMNS)}))"
    tuple_pairs = aggregate(
        archive.backup(old_folder, new_folder).valid_tuples(tables),
        ["table_name", "id"],
        f"{latest_tuple_expr} FILTER (WHERE folder = {text(old_folder)}) AS old",
        f"{latest_tuple_expr} FILTER (WHERE folder = {text(new_folder)}) AS new",
    )
    return tuple_pairs.where("NOT old <=> new").selectExpr(
        "table_name",
        "id",
        diff_status_expr(only_old="removed", only_new="added", changed="changed")
        + " AS change",
        "old AS old_tuple",
        "new AS new_tuple",
    )
