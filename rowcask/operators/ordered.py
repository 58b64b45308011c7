"""Distributed window functions for window partitions too large for one task.

A window over a whole table, or over a group that holds a third of it, runs in a single task.
These operators range-partition the sort order into slices instead. A first job aggregates each
slice to one summary row; a per-slice window is then seeded from the other slices' summaries. The
input is shuffled once but scanned more than once, so it must be deterministic.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowcask.functions.constants import lookup_by_index
from rowcask.operators.frames import aggregate
from rowcask.operators.slices import SLICE, Slices


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, str],
    series: str | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add an exclusive running total for each weight: its sum over all preceding rows.

    Args:
        df: The input. Rows that tie in ``order_by`` stay in one task, so aggregate them first.
        order_by: The columns to sort by, ascending.
        weights: Maps each output column name to the non-null integer expression to sum.
        series: A column with the 0-based index of each of a few unioned tables. It is the leading
            sort column, and the totals reset for each table.
        slices: Precomputed slices of that sort order, if available.
    """
    series_columns = [series] if series else []
    slices = slices or Slices.sample(df, [*series_columns, *order_by])
    sliced = slices.assign(df)

    # Slice and series are both non-decreasing in sort order, so their sum identifies each pair.
    segment_id = f"{SLICE} + {series or 0}"
    summaries = aggregate(
        sliced,
        [f"{segment_id} AS stretch"],
        f"min({series or 0}) AS series",
        *(f"sum({weight}) AS {name}" for name, weight in weights.items()),
    ).collect()
    offsets: list[dict | None] = [None] * (
        1 + max((row.stretch for row in summaries), default=0)
    )
    totals_by_series: dict[int, Counter] = defaultdict(Counter)
    for summary in sorted(summaries):
        totals = totals_by_series[summary.series]
        offsets[summary.stretch] = {name: totals[name] for name in weights}
        totals.update({name: summary[name] for name in weights})

    offset = lookup_by_index(
        offsets,
        f"struct<{', '.join(f'{name}: bigint' for name in weights)}>",
        segment_id,
    )
    window = _window_spec([SLICE, *series_columns], order_by, "CURRENT ROW")
    columns = [
        f"{offset}.{name} + sum({weight}) OVER {window} - ({weight}) AS {name}"
        for name, weight in weights.items()
    ]
    return (
        sliced.repartitionById(len(slices), SLICE).selectExpr("*", *columns).drop(SLICE)
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    series: str | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add ``rank``, the 0-based row number in sort order. Tied rows get distinct ranks."""
    return with_running_totals(df, order_by, {"rank": "1"}, series, slices)


def with_nearest_non_null(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
    *,
    following: bool = False,
    slices: Slices | None = None,
) -> DataFrame:
    """Add a column with the nearest non-null value among the preceding rows of each row's group.

    Args:
        df: The input, with any number of groups of any size.
        group_by: The grouping columns.
        order_by: The columns to sort by within a group, ascending.
        value_column: An integer or string column, or a struct of those types.
        output_column: The column to add. It is null if no preceding row in the group has a value.
        following: Search the following rows instead.
        slices: Precomputed slices over ``group_by`` and ``order_by`` together, if available.
    """
    slices = slices or Slices.sample(df, [*group_by, *order_by])
    sliced = slices.assign(df)
    group_key = f"struct({', '.join(group_by)})"
    keyed_value = f"struct({group_key} AS owner, {value_column} AS value)"

    # Groups are contiguous, so only the value nearest a slice's boundary can carry into another.
    sort_key = f"struct({', '.join(slices.order_by)})"
    boundary_expr = f"{'min_by' if following else 'max_by'}({keyed_value}, {sort_key})"
    boundary_values = dict(
        aggregate(
            sliced.where(f"{value_column} IS NOT NULL"),
            [SLICE],
            f"to_json({boundary_expr})",
        ).collect()
    )
    carry_values: list[dict | None] = [None] * len(slices)
    nearest = None
    for slice_no in sorted(range(len(slices)), reverse=following):
        carry_values[slice_no] = nearest
        nearest = (
            json.loads(boundary_values[slice_no])
            if slice_no in boundary_values
            else nearest
        )

    carry = lookup_by_index(
        carry_values,
        df.selectExpr(keyed_value).schema[0].dataType.simpleString(),
        SLICE,
    )
    order = [f"{column} DESC" if following else column for column in order_by]
    within_slice = f"last({value_column}, true) OVER {_window_spec([SLICE, *group_by], order, '1 PRECEDING')}"
    nearest_expr = f"coalesce({within_slice}, IF({carry}.owner = {group_key}, {carry}.value, NULL))"
    return (
        sliced.repartitionById(len(slices), SLICE)
        .withColumn(output_column, expr(nearest_expr))
        .drop(SLICE)
    )


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], frame_end: str
) -> str:
    return (
        f"(PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )
