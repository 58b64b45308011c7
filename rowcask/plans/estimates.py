"""Lightweight pre-dump checks: sample rows, approximate key ranges and size estimates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType, StringType, StructType

from rowcask.errors import OptionError
from rowcask.functions.constants import constant_array, text
from rowcask.functions.literals import is_nested, literal, tuple_text
from rowcask.functions.names import quote_name
from rowcask.operators.frames import aggregate, limit_sketch_partitions, union_all
from rowcask.plans.chunks import key_ordinal_expr

# A KLL sketch of this size has a normalized rank error below 0.07% at 99% confidence.
_SKETCH_SIZE = 4096

# Serializing this many rows keeps the standard error of a size estimate well below 1%.
_SIZE_SAMPLE_ROWS = 50_000

_TYPICAL_VALUE_BYTES = 8
_SEPARATOR_BYTES = len(",\n")


def probe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``is_empty`` and an arbitrary row as ``sample_tuple`` for each table.

    In a scalar subquery, the limit stops at the first non-empty file instead of opening them all.
    """
    probes = [
        df.sparkSession.range(1, numPartitions=1).select(
            lit(name).alias("table_name"),
            df.selectExpr(tuple_text(df.schema))
            .limit(1)
            .scalar()
            .alias("sample_tuple"),
        )
        for name, df in tables.items()
    ]
    return union_all(probes).selectExpr(
        "table_name", "sample_tuple IS NULL AS is_empty", "sample_tuple"
    )


def approx_key_ranges(
    tables: Mapping[str, tuple[DataFrame, str]], n_ranges: int
) -> DataFrame:
    """Split each table by its key into roughly equal ranges, in one scan and without sorting.

    The sketch stores keys as 64-bit integers, so every boundary is an actual key of the table,
    even where a double lacks the precision to distinguish adjacent keys.

    Returns:
        ``table_name``, ``boundary_no`` (1-based), ``hi`` (the inclusive upper bound) and the
        table's exact ``n_rows``. The unbounded last range and empty tables produce no rows.
    """
    if n_ranges < 2:
        raise OptionError(f"a table cannot be split into {n_ranges} ranges")
    keys = union_all(
        df.selectExpr(
            f"{text(name)} AS table_name", f"{key_ordinal_expr(df, key)} AS key"
        )
        for name, (df, key) in tables.items()
    )
    sketches = aggregate(
        limit_sketch_partitions(keys),
        ["table_name"],
        f"kll_sketch_agg_bigint(key, {_SKETCH_SIZE}) AS sketch",
        "count(*) AS n_rows",
    )
    ranks = constant_array([i / n_ranges for i in range(1, n_ranges)], "double")
    boundaries = sketches.selectExpr(
        "table_name",
        "n_rows",
        f"posexplode(kll_sketch_get_quantile_bigint(sketch, {ranks})) AS (place, hi)",
    )
    return boundaries.selectExpr(
        "table_name", "place + 1 AS boundary_no", "hi", "n_rows"
    )


def estimate_dump_sizes(
    tables: Mapping[str, DataFrame], sample_rows: int = _SIZE_SAMPLE_ROWS
) -> DataFrame:
    """Return each ``table_name``, its exact ``n_rows`` and ``estimated_bytes`` of its tuple lines.

    Only a sample is serialized. A row's sampling probability grows with its width, and its size is
    divided by that probability (the Horvitz-Thompson estimator). Rare huge rows, which a uniform
    sample would miss or overweight, are thus each counted once. Small tables are measured in full.
    """
    names = union_all(
        df.selectExpr(f"{text(name)} AS name") for name, df in tables.items()
    )
    row_counts = dict(names.groupBy("name").count().collect())
    estimates = []
    for name, df in tables.items():
        n_rows = row_counts.get(name, 0)
        sample_rate = sample_rows / max(n_rows, 1)
        probability = f"least(1D, {sample_rate!r}D * {_relative_width_expr(df.schema)})"
        n_bytes = f"octet_length({tuple_text(df.schema)}) + {_SEPARATOR_BYTES}"
        estimates.append(
            df.where(f"rand(0) < {probability}").selectExpr(
                f"{text(name)} AS table_name",
                f"{n_rows}L AS n_rows",
                f"bigint(coalesce(sum(({n_bytes}) / {probability}), 0)) AS estimated_bytes",
            )
        )
    return union_all(estimates)


def _relative_width_expr(schema: StructType) -> str:
    """Build SQL to estimate a row's width relative to one with empty variable-length fields."""
    lengths = ["0L"]
    for field in schema:
        column = quote_name(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            lengths.append(f"coalesce(octet_length({column}), 0)")
        elif is_nested(field.dataType):
            lengths.append(f"octet_length({literal(column, field.dataType)})")
    return f"(1 + ({' + '.join(lengths)}) / {_TYPICAL_VALUE_BYTES * len(schema)})"
