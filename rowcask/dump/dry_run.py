"""Summarise what a dump would write, without writing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowcask.functions.names import quoted_name
from rowcask.operators.frames import create_small_df
from rowcask.plans.chunks import chunk_count_expr
from rowcask.sources.snapshot import TableCount


def summarise_tables(
    spark: SparkSession, tables: Sequence[TableCount], chunk_size: int
) -> DataFrame:
    """Compute each table's chunk count from its row count, without reading or sorting keys.

    Returns:
        A DataFrame with ``table_schema``, ``table_name``, ``chunk_key``, ``n_rows``, ``n_chunks``
        and a human-readable ``summary`` line.
    """
    counts_schema = "schema string, name string, key string, n_rows bigint"
    n_chunks_expr = chunk_count_expr("n_rows", "key IS NOT NULL", chunk_size)
    return create_small_df(
        spark, [table._asdict() for table in tables], counts_schema
    ).selectExpr(
        "schema AS table_schema",
        "name AS table_name",
        "key AS chunk_key",
        "n_rows",
        f"{n_chunks_expr} AS n_chunks",
        f"concat('   ', {n_chunks_expr}, ' -> ', {quoted_name('schema', 'name')}) AS summary",
    )
