"""Reading the chunks of a plan by their key ranges."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from rowcask.functions.constants import text
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import ordinal_to_literal

# Prefix of the query that reads a chunk. The hint keeps the result out of the server's query cache.
_SELECT = "SELECT /*!40001 SQL_NO_CACHE */ * FROM "


def range_condition_expr(key: str, lo: str = "lo", hi: str = "hi") -> str:
    """Build an expression rendering a plan row's range as a SQL predicate; null for ``single``.

    The arguments are expressions for the key name and the bounds, formatted for the server.
    """
    return (
        f"CASE kind WHEN 'range' THEN concat({key}, ' BETWEEN ', {lo}, ' AND ', {hi}) "
        f"WHEN 'last' THEN concat({key}, ' >= ', {lo}) END"
    )


def select_statement_expr(table: str, key: str) -> str:
    """Build an expression rendering the ``SELECT`` that reads a plan row's chunk in key order."""
    clauses = f"concat(' WHERE ', {range_condition_expr(key)}, ' ORDER BY ', {key})"
    return f"concat({text(_SELECT)}, {table}, coalesce({clauses}, ''))"


def read_chunks(
    df: DataFrame, key: str, plan: DataFrame, seqs: Collection[int]
) -> DataFrame:
    """Read a few selected chunks, adding each row's chunk ``seq`` and ``position`` in the chunk.

    The bounds are pushed down as a key filter, so files and row groups outside them are skipped.
    For all chunks of a table, use :func:`rowcask.plans.chunks.assign_chunks`.
    """
    chunk_bounds = (
        plan.where(plan["seq"].isin(list(seqs))).select("seq", "lo", "hi").collect()
    )
    key_column = quote_name(key)
    key_type = df.schema[key].dataType
    conditions = {}
    for seq, lo, hi in chunk_bounds:
        lower = (
            "true"
            if seq == 0
            else f"{key_column} >= {ordinal_to_literal(lo, key_type)}"
        )
        upper = (
            "true"
            if hi is None
            else f"{key_column} <= {ordinal_to_literal(hi, key_type)}"
        )
        conditions[seq] = f"({lower} AND {upper})"
    branches = "".join(
        f"IF({condition}, {seq}, NULL), " for seq, condition in conditions.items()
    )
    return (
        df.where(" OR ".join(conditions.values()) or "false")
        .selectExpr("*", f"coalesce({branches}bigint(NULL)) AS seq")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY seq ORDER BY {key_column}) - 1L AS position",
        )
    )
