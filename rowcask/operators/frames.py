"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowcask.functions.constants import constant_array

_MAX_SKETCHES = 4096


def aggregate(df: DataFrame, group_exprs: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``group_exprs`` and compute ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(expr, group_exprs)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, such as one per table, and a DDL ``schema``."""
    return spark.sql(f"SELECT inline({constant_array(rows, f'struct<{schema}>')})")


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task must merge one sketch per partition."""
    return df.coalesce(_MAX_SKETCHES)


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the filter. It does not do this for generator output.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
