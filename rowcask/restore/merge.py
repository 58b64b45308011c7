"""Roll a live table back to a backup without losing rows inserted since."""

from pyspark.sql import DataFrame

from rowcask.functions.names import quote_name
from rowcask.operators.compare import outer_join_by_key, diff_status_expr
from rowcask.storage.stored_table import StoredTable

_ACTION = diff_status_expr(
    only_old="kept", only_new="inserted", changed="updated", equal="unchanged"
)


def merge_into(target: StoredTable, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert rows by unique key. Source values, even nulls, take precedence; nothing is deleted.

    The result is committed atomically, so an interrupted merge leaves the target unchanged.
    Merging the same rows again is idempotent.

    Returns:
        The merged table with each row's ``action``: ``inserted``, ``updated``, ``unchanged`` or,
        for a row that exists only in the target, ``kept``.
    """
    target_df = target.read()
    merged = (
        outer_join_by_key(target_df, source_df, [key])
        .selectExpr(
            quote_name(key), "coalesce(new, old) AS winner", f"{_ACTION} AS action"
        )
        .select(quote_name(key), "winner.*", "action")
        .select(*map(quote_name, target_df.columns), "action")
    )
    parts = [target.write_part(merged)]
    target.commit(parts, target_df.schema)
    return target.read_parts(parts, merged.schema)
