"""Chunk key inference for tables without a declared key."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DataType, IntegralType

from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import has_ordinal
from rowcask.operators.frames import aggregate, create_small_df
from rowcask.operators.profile import (
    profile_columns,
    sketch_columns,
    profile_column_bounds,
)

# How far the approximate distinct count must fall below the row count to rule out a column: six
# standard errors of the sketch, plus an absolute tolerance of two for tiny tables.
_SCREEN_MIN_DISTINCT_RATIO = 0.95
_SCREEN_TOLERANCE = 2


def is_integer(data_type: DataType) -> bool:
    """Return whether the type is integral. Use as a key type filter to exclude dates and times."""
    return isinstance(data_type, IntegralType)


def select_key_candidates(
    tables: Mapping[str, DataFrame],
    is_eligible: Callable[[DataType], bool] = has_ordinal,
) -> dict[str, DataFrame]:
    """Select the columns of each table whose type is eligible for a chunk key."""
    return {
        name: df.select(
            [quote_name(c.name) for c in df.schema if is_eligible(c.dataType)]
        )
        for name, df in tables.items()
    }


def profile_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, bounds and an ``is_key`` flag for every integer and time column."""
    profile = profile_columns(select_key_candidates(tables)).drop("position")
    return profile.selectExpr("*", "n_distinct = n_rows AS is_key")


def screen_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Screen key candidates in one scan; only those flagged ``maybe_key`` need an exact check."""
    nearly_unique = f"approx_distinct + {_SCREEN_TOLERANCE} >= {_SCREEN_MIN_DISTINCT_RATIO} * n_rows"
    sketches = sketch_columns(select_key_candidates(tables)).drop("position")
    return sketches.selectExpr("*", f"n_nulls = 0 AND {nearly_unique} AS maybe_key")


def discover_keys(
    tables: Mapping[str, DataFrame],
    is_eligible: Callable[[DataType], bool] = has_ordinal,
) -> DataFrame:
    """Choose each table's first eligible column with no nulls or duplicates as its chunk key.

    A first scan prunes columns that contain nulls or whose min-max range has fewer possible values
    than the table has rows. Only the remaining columns are shuffled for the exact check.

    Returns:
        ``table_name``, ``chunk_key`` (null if no column qualifies), ``method`` (``ranges`` or
        ``single-chunk``), ``n_rows`` and ``n_usable``, the number of columns that qualify.
    """
    candidates = select_key_candidates(tables, is_eligible)
    profile_inputs = {
        name: df if df.columns else df.selectExpr("int(NULL) AS no_candidate")
        for name, df in candidates.items()
    }
    column_stats = profile_column_bounds(profile_inputs).collect()
    possible_keys = {
        (row.table_name, row.column_name) for row in column_stats if _may_be_unique(row)
    }
    remaining = {
        name: df.select(
            [quote_name(c) for c in df.columns if (name, c) in possible_keys]
        )
        for name, df in candidates.items()
    }
    unique_keys = profile_columns(remaining).where("n_distinct = n_rows")
    row_counts = [
        {"table_name": row.table_name, "n_rows": row.n_rows} for row in column_stats
    ]
    all_tables = create_small_df(
        unique_keys.sparkSession, row_counts, "table_name string, n_rows bigint"
    )
    return aggregate(
        unique_keys.unionByName(all_tables, allowMissingColumns=True),
        ["table_name"],
        "min_by(column_name, position) AS chunk_key",
        "IF(count(column_name) > 0, 'ranges', 'single-chunk') AS method",
        "max(n_rows) AS n_rows",
        "int(count(column_name)) AS n_usable",
    )


def _may_be_unique(stats: Row) -> bool:
    if stats.n_rows == 0:
        return True
    return stats.n_nulls == 0 and stats.max_value - stats.min_value + 1 >= stats.n_rows
