"""Column statistics for many tables at once, with a single scan of each."""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rowcask.functions.constants import lookup_by_index
from rowcask.functions.literals import is_nested, json_text
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import has_ordinal, to_ordinal
from rowcask.operators.frames import aggregate, limit_sketch_partitions, union_all

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of the given tables, including empty tables.

    All values are unpivoted into one narrow DataFrame, so there are two shuffles regardless of the
    number of tables and columns.

    Returns ``table_name``, ``column_name``, ``position`` (1-based), ``n_rows``, ``n_nulls``,
    ``n_distinct``, and for integer and time columns the ordinals ``min_value`` and ``max_value``.
    """
    # Pack up to 64 consecutive integers into one bitmap row to reduce the shuffle for ID columns.
    groups = aggregate(
        _unpivot_tables(tables),
        ["column_no", "shiftright(number, 6) AS block", "other"],
        "sum(weight) AS n_rows",
        "bit_or(IF(other IS NULL, shiftleft(1L, int(number & 63)), 1L)) AS seen",
        "min(number) AS min_value",
        "max(number) AS max_value",
    )
    profile = aggregate(
        groups,
        ["column_no"],
        "sum(n_rows) AS n_rows",
        "sum(IF(seen IS NULL, n_rows, 0)) AS n_nulls",
        "sum(coalesce(bit_count(seen), 0)) AS n_distinct",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
    )
    return _with_column_labels(profile, tables)


def sketch_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile tables of integer and time columns without shuffling their values.

    Returns ``table_name``, ``column_name``, ``position``, exact ``n_rows`` and ``n_nulls``, and
    ``approx_distinct`` from a HyperLogLog sketch.
    """
    estimate = f"hll_sketch_estimate(hll_sketch_agg({{value}}, {_SKETCH_BITS}))"
    sketch_inputs = {name: limit_sketch_partitions(df) for name, df in tables.items()}
    return _aggregate_ordinal_columns(sketch_inputs, f"{estimate} AS approx_distinct")


def profile_column_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and bounds for tables of integer and time columns.

    The cheapest profile. Returns the columns of :func:`profile_columns` except ``n_distinct``.
    """
    return _aggregate_ordinal_columns(
        tables, "min({value}) AS min_value, max({value}) AS max_value"
    )


def _aggregate_ordinal_columns(
    tables: Mapping[str, DataFrame], agg_template: str
) -> DataFrame:
    """Apply ``agg_template`` to all columns in one pass, with ``{value}`` as each one's ordinal."""
    dfs = []
    column_numbers = count()
    for df in tables.values():
        structs = ", ".join(
            f"struct({next(column_numbers)} AS column_no, count(*) AS n_rows, "
            f"count(*) - count({quote_name(field.name)}) AS n_nulls, "
            f"{agg_template.format(value=to_ordinal(quote_name(field.name), field.dataType))})"
            for field in df.schema
        )
        dfs.append(df.selectExpr(f"array({structs}) AS cells"))
    return _with_column_labels(union_all(dfs).selectExpr("inline(cells)"), tables)


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per value, plus a zero-weight row per column to retain empty tables."""
    dfs = []
    n_columns = 0
    for df in tables.values():
        if df.columns:
            structs = ", ".join(
                f"struct({column_no} AS column_no, {_encode_value_expr(field)})"
                for column_no, field in enumerate(df.schema, start=n_columns)
            )
            dfs.append(df.selectExpr(f"inline(array({structs}))", "1 AS weight"))
            n_columns += len(df.columns)
    spark = next(iter(tables.values())).sparkSession
    placeholders = spark.range(n_columns, numPartitions=1).selectExpr(
        "int(id) AS column_no",
        "bigint(NULL) AS number",
        "binary(NULL) AS other",
        "0 AS weight",
    )
    return union_all([*dfs, placeholders])


def _encode_value_expr(field: StructField) -> str:
    """Build SQL to encode a value as an ordinal ``number``, or else as bytes unique to it."""
    value = quote_name(field.name)
    if has_ordinal(field.dataType):
        return f"{to_ordinal(value, field.dataType)} AS number, binary(NULL) AS other"
    if is_nested(field.dataType):
        value = json_text(value)
    return f"bigint(NULL) AS number, binary(string({value})) AS other"


def _with_column_labels(stats: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    labels = [
        {"table_name": table, "column_name": column, "position": position}
        for table, df in tables.items()
        for position, column in enumerate(df.columns, start=1)
    ]
    label_type = "struct<table_name: string, column_name: string, position: int>"
    labelled = stats.selectExpr(
        f"{lookup_by_index(labels, label_type, 'column_no')} AS label", "*"
    )
    return labelled.select("label.*", *stats.columns[1:])
