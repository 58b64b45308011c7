"""Tests for chunk planning against a reference implementation that splits a sorted list."""

import bisect
import random
from datetime import date
from itertools import batched, groupby

import pytest

from rowcask.errors import OptionError
from rowcask.plans import chunks, keys, ranges
from tests.support import assert_rows, create_df, physical_plan

RNG = random.Random(9)


def cut(values, size):
    ordered = sorted(values)
    return [ordered[: size + 1], *batched(ordered[size + 1 :], size)] if ordered else []


def expected_plan(values, size):
    lo = min([0, *values])
    for seq, chunk in enumerate(cut(values, size)):
        is_full = len(chunk) == size + (seq == 0)
        kind, hi = ("range", chunk[-1]) if is_full else ("last", None)
        yield seq, kind, lo, hi, len(chunk), chunk[0], chunk[-1]
        lo = chunk[-1] + 1


@pytest.mark.parametrize("size", [1, 10])
def test_plans_multiple_tables_with_edge_case_sizes(spark, size):
    tables = [RNG.sample(range(-500, 500), n) for n in (0, 1, 10, 11, 12, 20, 21, 22)]
    tables.append([-(2**63), *range(9), 2**63 - 1])
    tables.append([*range(5, 5000), *RNG.sample(range(2**60, 2**60 + 10**6), 3000)])
    inputs = [(create_df(spark, zip(values), "id bigint"), "id") for values in tables]
    expected = [
        (n, *row)
        for n, values in enumerate(tables)
        for row in expected_plan(values, size)
    ]
    assert_rows(chunks.plan_tables(inputs, size), expected)

    row_counts_df = create_df(spark, [(len(values),) for values in tables], "n bigint")
    chunk_counts_df = row_counts_df.selectExpr(
        "n", chunks.chunk_count_expr("n", "true", size)
    )
    assert_rows(
        chunk_counts_df, [(len(values), len(cut(values, size))) for values in tables]
    )


def test_partition_count_scales_with_key_count(spark):
    assigned_df = chunks.assign_chunks(spark.range(20_000_000), ["id"], 1000)
    assert assigned_df.rdd.getNumPartitions() >= 20


def test_keyless_table_is_single_chunk_unless_empty(spark):
    plan_df = chunks.plan_tables([(spark.range(0), None), (spark.range(25), None)], 10)
    assert_rows(plan_df, [(1, 1, "single", None, None, 25, None, None)])


def test_date_keys_are_planned_as_epoch_days(spark):
    dates_df = create_df(
        spark, [(date(1970, 1, n),) for n in range(2, 8)], "`the day` date"
    )
    assert_rows(
        chunks.plan_chunks(dates_df, "the day", 2), expected_plan(range(1, 7), 2)
    )


@pytest.mark.parametrize("size", [0, -1])
def test_rejects_non_positive_chunk_size(spark, size):
    with pytest.raises(OptionError):
        chunks.plan_chunks(spark.range(5), "id", size)


@pytest.mark.parametrize(
    "values",
    [
        [RNG.choice([None, 40, 40, RNG.randint(-50, 3000)]) for _ in range(9000)],
        [3] * 21,
        [1] * 10 + [2] * 10,
        [None, None],
    ],
    ids=["hot value", "ends on a border", "tail value starts a chunk", "only nulls"],
)
def test_duplicate_keys_are_not_split_across_chunks(spark, values):
    non_null = sorted(value for value in values if value is not None)
    boundaries = sorted(set(non_null[10::10]))
    expected = (
        [(-1, "nulls", None, None, values.count(None), 0, None)]
        if None in values
        else []
    )
    for seq, group in groupby(
        non_null, key=lambda value: bisect.bisect_left(boundaries, value)
    ):
        chunk = list(group)
        kind, hi = (
            ("range", boundaries[seq]) if seq < len(boundaries) else ("last", None)
        )
        lo = boundaries[seq - 1] + 1 if seq else min(0, chunk[0])
        expected.append((seq, kind, lo, hi, len(chunk), len(set(chunk)), chunk[0]))
    assert_rows(
        chunks.plan_by_repeated_key(create_df(spark, zip(values), "v int"), "v", 10),
        expected,
    )


def test_splits_composite_key_with_skewed_leading_column(spark):
    pairs = {
        (RNG.choice([1, RNG.randint(-9, 9)]), RNG.randrange(999)) for _ in range(700)
    }
    plan_df = chunks.plan_by_composite_key(
        create_df(spark, pairs, "a int, b int"), ["a", "b"], 50
    )
    expected = [(seq, *c[0], *c[-1], len(c)) for seq, c in enumerate(cut(pairs, 50))]
    assert_rows(plan_df.drop("kind"), expected)


def test_reads_selected_chunks_with_predicate_pushdown(spark, tmp_path):
    spark.range(-5, 30).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    result_df = ranges.read_chunks(
        df, "id", chunks.plan_chunks(df, "id", 10), [1, 3, 99]
    )
    expected_chunks = cut(range(-5, 30), 10)
    assert_rows(
        result_df,
        [(key, seq, n) for seq in (1, 3) for n, key in enumerate(expected_chunks[seq])],
    )
    assert "GreaterThanOrEqual(id,6),LessThanOrEqual(id,15)" in physical_plan(result_df)


def test_key_discovery_selects_first_unique_non_null_column(spark):
    schema = "gap int, twice bigint, good bigint, also int"
    tables = {
        "keyed": create_df(
            spark, [(1, -64, -64, 1), (None, -64, 0, 2), (3, 99, 64, 3)], schema
        ),
        "repeated row": create_df(
            spark, [(1, 1, 1, 1), (1, 1, 1, 1), (9, 9, 9, 9)], schema
        ),
        "empty": create_df(spark, [], schema),
        "only text": create_df(spark, [("a",), ("b",)], "name string"),
    }
    expected = [
        ("keyed", "good", "ranges", 3, 2),
        ("repeated row", None, "single-chunk", 3, 0),
        ("empty", "gap", "ranges", 0, 4),
        ("only text", None, "single-chunk", 2, 0),
    ]
    assert_rows(keys.discover_keys(tables), expected)
