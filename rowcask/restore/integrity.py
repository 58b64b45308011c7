"""Validate referential integrity, which a load with foreign key checks disabled skips."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowcask.functions.constants import lookup_by_index
from rowcask.operators.frames import aggregate, union_all
from rowcask.plans.chunks import key_ordinal_expr


class ForeignKey(NamedTuple):
    """An integer or temporal column whose values must exist in a column of another table."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the child rows with no matching parent for each foreign key. Nulls are not violations.

    No join is needed. Each table is scanned once for both its parent and child columns, and all
    values feed one aggregation, which reduces hot keys to partial counts before the shuffle.

    Returns:
        ``child_table``, ``child_column``, ``parent_table``, the child's ``n_rows`` and
        ``n_nulls``, ``n_orphans`` (rows), ``n_missing_keys`` (values) and ``least_missing``.
    """
    spark = next(iter(tables.values())).sparkSession
    placeholders = spark.range(len(foreign_keys), numPartitions=1).selectExpr(
        "int(id) AS key_no",
        "bigint(NULL) AS value",
        "0 AS n_rows",
        "false AS in_parent",
    )
    value_dfs = [placeholders]
    for name, df in tables.items():
        if exprs := _key_value_exprs(name, df, foreign_keys):
            value_dfs.append(df.selectExpr(f"stack({len(exprs)}, {', '.join(exprs)})"))
    value_counts = aggregate(
        union_all(value_dfs),
        ["key_no", "value"],
        "sum(n_rows) AS n",
        "any(in_parent) AS in_parent",
    )
    is_missing = "value IS NOT NULL AND NOT in_parent"
    totals = aggregate(
        value_counts,
        ["key_no"],
        "sum(n) AS n_rows",
        "sum(IF(value IS NULL, n, 0)) AS n_nulls",
        f"sum(IF({is_missing}, n, 0)) AS n_orphans",
        f"count_if({is_missing}) AS n_missing_keys",
        f"min(value) FILTER (WHERE {is_missing}) AS least_missing",
    )
    label_exprs = [
        f"{lookup_by_index([getattr(key, name) for key in foreign_keys], 'string', 'key_no')} AS {name}"
        for name in ("child_table", "child_column", "parent_table")
    ]
    return totals.selectExpr(*label_exprs, *totals.columns[1:])


def _key_value_exprs(
    table_name: str, df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> list[str]:
    exprs = []
    for index, key in enumerate(foreign_keys):
        if key.child_table == table_name:
            exprs.append(f"{index}, {key_ordinal_expr(df, key.child_column)}, 1, false")
        if key.parent_table == table_name:
            exprs.append(f"{index}, {key_ordinal_expr(df, key.parent_column)}, 0, true")
    return exprs
