"""Tests that estimates stay within their stated error bounds."""

import bisect
import math
import statistics
import zlib

import pytest

from rowcask.catalog.selection import select_base_tables
from rowcask.functions.literals import tuple_text
from rowcask.plans import estimates
from rowcask.plans.row_model import RowCountModel
from rowcask.queries import catalog, planning, planning_sql
from rowcask.queries.common_sql import tuple_sql
from rowcask.sources.parquet import read_table
from rowcask.storage.stored_table import StoredTable
from tests.support import assert_rows, data_dir, collect_rows, run_sql


def assert_even_ranges(bounds, keys, n_ranges):
    keys = sorted(keys)
    assert [bound.boundary_no for bound in bounds] == list(range(1, n_ranges))
    assert [bound.hi for bound in bounds] == sorted(bound.hi for bound in bounds)
    for bound in bounds:
        rank = bisect.bisect_right(keys, bound.hi)
        assert (keys[rank - 1], bound.n_rows) == (bound.hi, len(keys))
        assert (
            abs(rank - len(keys) * bound.boundary_no / n_ranges)
            <= 0.002 * len(keys) + 1
        )


def test_approx_ranges_are_balanced_on_shop_dataset(spark):
    bounds = sorted(planning.approx_plan_chunks(spark, data_dir("sf0.1")).collect())
    for table in ("rentals", "payments"):
        keys = run_sql(f"SELECT #1 FROM {table}", data_dir("sf0.1"))[0].to_pylist()
        assert_even_ranges([b for b in bounds if b.table_name == table], keys, 32)


@pytest.mark.parametrize("keys", [range(2**62, 2**62 + 30_000), range(-2, 1)])
def test_approx_ranges_handle_large_key_values_and_small_tables(spark, keys):
    tables = {
        "t": (spark.range(keys.start, keys.stop), "id"),
        "empty": (spark.range(0), "id"),
    }
    assert_even_ranges(
        sorted(estimates.approx_key_ranges(tables, 32).collect()), keys, 32
    )


def test_key_screen_is_within_tolerance_and_has_no_false_negatives(spark):
    profiles = run_sql(planning_sql.PROFILE_KEYS, data_dir("sf0.1")).to_pylist()
    profiles = {(row["table_name"], row["column_name"]): row for row in profiles}
    approx_profiles = planning.approx_key_screen(spark, data_dir("sf0.1")).collect()
    assert len(approx_profiles) == 13
    for row in approx_profiles:
        expected = profiles[row.table_name, row.column_name]
        assert (row.n_rows, row.n_nulls) == (expected["n_rows"], expected["n_nulls"])
        assert row.approx_distinct == pytest.approx(
            expected["n_distinct"], rel=0.05, abs=2
        )
        assert row.maybe_key or not expected["is_key"]


def test_dump_size_estimate_is_within_tolerance_on_shop_dataset(spark):
    sizes = planning.approx_dump_size(spark, data_dir("sf0.1")).collect()
    assert len(sizes) == 3
    for table, n_rows, n_bytes in sizes:
        sql = (
            f"SELECT count(*), sum(strlen({tuple_sql(table)}) + 2)::BIGINT FROM {table}"
        )
        ((exact_rows, exact_bytes),) = collect_rows(run_sql(sql, data_dir("sf0.1")))
        assert (n_rows, n_bytes) == (exact_rows, pytest.approx(exact_bytes, rel=0.05))


def test_dump_size_estimate_is_robust_to_row_size_outliers(spark):
    body_expr = "repeat('\\n', IF(id % 99991 = 5, 2000000, 1)) AS body"
    df = spark.range(300_000).selectExpr("id", body_expr)
    (exact_bytes,) = df.selectExpr(
        f"sum(octet_length({tuple_text(df.schema)}) + 2)"
    ).first()
    sizes_df = estimates.estimate_dump_sizes(
        {"t": df, "empty": df.limit(0)}, sample_rows=10_000
    )
    expected = [("empty", 0, 0), ("t", 300_000, pytest.approx(exact_bytes, rel=0.05))]
    assert sorted(sizes_df.collect()) == expected


def test_sampled_row_exists_in_source_table(spark):
    samples = planning.sample_row(spark, data_dir("sf0.001")).collect()
    assert len(samples) == 4
    for table, is_empty, sample in samples:
        tuples = collect_rows(
            run_sql(f"SELECT {tuple_sql(table)} FROM {table}", data_dir("sf0.001"))
        )
        assert not is_empty
        assert (sample,) in tuples
    assert_rows(
        estimates.probe_tables({"empty": spark.range(0)}), [("empty", True, None)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_row_count_model_beats_median_baseline_on_held_out_tables(
    spark, scale, tmp_path
):
    result_df = catalog.learn_row_estimates(spark, data_dir(scale), str(tmp_path))
    predictions = {row[:2]: row for row in result_df.collect()}
    tables = run_sql(
        "FROM catalog_tables WHERE table_type = 'BASE TABLE'", data_dir(scale)
    )
    train_set, test_set = [], []
    for table in tables.to_pylist():
        row = predictions.pop((table["table_schema"], table["table_name"]))
        assert row.held_out == (zlib.crc32(".".join(row[:2]).encode()) % 5 == 0)
        assert row.estimated_chunks == (
            row.predicted_rows and row.predicted_rows // 1000 + 1
        )
        if table["table_rows"] is not None:
            log_counts = math.log1p(table["table_rows"]), math.log1p(row.predicted_rows)
            (test_set if row.held_out else train_set).append(log_counts)
    median = statistics.median(label for label, _ in train_set)
    assert not predictions
    assert (
        sum(abs(t - p) for t, p in test_set)
        <= sum(abs(t - median) for t, _ in test_set) / 4
    )
    metrics = StoredTable(spark, tmp_path).properties()
    assert metrics["n_tables"] == pytest.approx(len(test_set), rel=0.1)
    assert 0 < metrics["model_error"] <= metrics["median_error"] / 4


def test_held_out_row_counts_and_row_order_do_not_influence_predictions(
    spark, tmp_path
):
    tables_df = read_table(spark, data_dir("sf0.01"), "catalog_tables")
    held_out = "crc32(table_schema || '.' || table_name) % 5 = 0"
    other_cols = [name for name in tables_df.columns if name != "table_rows"]
    altered_df = tables_df.selectExpr(
        *other_cols, f"IF({held_out}, 7, table_rows) AS table_rows"
    )
    altered_df.repartition(5).write.parquet(f"{tmp_path}/catalog_tables.parquet")
    expected_df = catalog.learn_row_estimates(spark, data_dir("sf0.01"))
    assert collect_rows(
        catalog.learn_row_estimates(spark, str(tmp_path))
    ) == collect_rows(expected_df)


def test_row_count_model_handles_null_features_and_empty_training_set(spark):
    df = select_base_tables(read_table(spark, data_dir("sf0.001"), "catalog_tables"))
    all_null_df = df.limit(1).selectExpr(
        *(f"IF(false, {c}, NULL) AS {c}" for c in df.columns)
    )
    assert RowCountModel.fit(df).predict(all_null_df).first().predicted_rows >= 0
    assert RowCountModel.fit(all_null_df).predict(df).first().predicted_rows == 0
