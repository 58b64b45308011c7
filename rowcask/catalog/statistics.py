"""Estimate backup size from catalog statistics, without scanning any tables."""

from pyspark.sql import DataFrame

from rowcask.catalog.selection import select_base_tables
from rowcask.operators.frames import aggregate
from rowcask.operators.keyed import lookup_join
from rowcask.plans.chunks import DEFAULT_CHUNK_SIZE, check_chunk_size


def estimated_chunks(n_rows: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> str:
    """Return a SQL expression that estimates the chunk count from a row count, erring high."""
    check_chunk_size(chunk_size)
    return f"IF({n_rows} > 0, {n_rows} div {chunk_size} + 1, 0)"


def estimate_table_sizes(
    catalog: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return each base table's engine, collation, ``total_bytes`` and ``estimated_chunks``."""
    return select_base_tables(catalog).selectExpr(
        "table_schema",
        "table_name",
        "engine",
        "table_collation",
        "coalesce(data_length, 0) + coalesce(index_length, 0) AS total_bytes",
        f"{estimated_chunks('table_rows', chunk_size)} AS estimated_chunks",
    )


def with_schema_totals(sizes_df: DataFrame) -> DataFrame:
    """Add ``schema_bytes`` and ``schema_chunks`` to the result of :func:`estimate_table_sizes`.

    The totals are aggregated and joined back because a window would process a large schema in a
    single task.
    """
    totals_df = aggregate(
        sizes_df,
        ["table_schema"],
        "sum(total_bytes) AS schema_bytes",
        "sum(estimated_chunks) AS schema_chunks",
    )
    return lookup_join(
        sizes_df, totals_df, on=["table_schema"], spread_by=["table_name"]
    )
