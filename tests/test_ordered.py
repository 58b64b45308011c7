"""Tests that range-partitioned windows match a global window and keep partitions balanced."""

import bisect
import random
from itertools import accumulate

import pytest

from rowcask.operators.keyed import latest_per_key, lookup_join
from rowcask.operators.ordered import (
    with_nearest_non_null,
    with_rank,
    with_running_totals,
)
from rowcask.operators.slices import SLICE, Slices
from tests.support import assert_rows, create_df, collect_rows


@pytest.mark.parametrize("n_starts", [0, 1, 2, 7, 8, 300])
def test_slice_assignment_matches_bisect_right(spark, n_starts):
    starts = list(range(0, 3 * n_starts, 3))
    slices = Slices(["id"], "struct<id: bigint>", [{"id": start} for start in starts])
    expected = [(key, bisect.bisect_right(starts, key)) for key in range(-2, 1000)]
    assert_rows(slices.assign(spark.range(-2, 1000)), expected)


def test_slices_are_balanced_for_clustered_keys_in_skewed_group(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS name",
        "IF(id < 100, -id * 1e15, id) AS key",
    )
    df = df.selectExpr("name", "bigint(key) AS key")
    slice_sizes = collect_rows(Slices.sample(df, ["name", "key"]).assign(df), SLICE)
    assert len(slice_sizes) == 8
    assert max(slice_sizes.values()) < 1.5 * 60_000 / 8


def test_running_totals_reset_for_each_series(spark):
    rng = random.Random(4)
    expected = []
    for series, size in [(0, 9000), (1, 1), (3, 40), (4, 7000)]:
        keys = sorted(rng.sample(range(-(2**61), 2**61), size))
        weights = [rng.randint(-3, 9) for _ in keys]
        expected += zip(
            [series] * size, keys, weights, accumulate(weights, initial=0), range(size)
        )
    df = create_df(
        spark, [row[:3] for row in expected], "series int, key bigint, weight int"
    )
    totals_df = with_running_totals(
        df, ["key"], {"before": "weight", "place": "1"}, series="series"
    )
    assert_rows(totals_df, expected)


def test_rank_orders_strings_by_code_point_with_nulls_first(spark):
    names = [None, "", " ", "B", "a", "a ", "é", "￿", "😀"]
    ranked_df = with_rank(
        create_df(spark, zip(reversed(names)), "name string"), ["name"]
    )
    assert_rows(ranked_df, zip(names, range(len(names)), strict=True))


@pytest.mark.parametrize("following", [False, True])
def test_nearest_non_null_propagates_across_slices_but_not_groups(spark, following):
    rng = random.Random(5)
    groups = ["hot"] * 14_000 + [
        rng.choice([None, "a", "z", "zz'"]) for _ in range(4000)
    ]
    rows = [
        (group, n, n if rng.random() < 0.0004 else None)
        for n, group in enumerate(groups)
    ]
    expected, nearest_by_group = [], {}
    for group, n, value in reversed(rows) if following else rows:
        expected.append((group, n, value, nearest_by_group.get(group)))
        if value is not None:
            nearest_by_group[group] = value
    df = create_df(spark, rows, "name string, n bigint, value bigint")
    result_df = with_nearest_non_null(
        df, ["name"], ["n"], "value", "near", following=following
    )
    assert_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.range(0).selectExpr("id", "1 AS g")
    assert with_rank(empty_df, ["id"]).isEmpty()
    assert with_nearest_non_null(empty_df, ["g"], ["id"], "id", "x").isEmpty()


def test_latest_per_key_deduplicates_and_preserves_nulls(spark):
    versions = [("old", 1, 1), (None, 1, 2), (None, 1, 2), ("only", 2, 0)]
    df = create_df(spark, versions, "value string, key int, version int")
    assert_rows(
        latest_per_key(df, ["key"], ["version"]), [(None, 1, 2), ("only", 2, 0)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_and_mitigates_key_skew(spark, set_conf, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 900 END AS key"
    df = spark.range(20_000).selectExpr("id", key_expr)
    lookup_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, on=["key"], spread_by=["id"], how=how)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))
    partition_sizes = collect_rows(joined_df.selectExpr("spark_partition_id()"))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()
