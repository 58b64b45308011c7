"""Tests that every deterministic built-in job matches its reference SQL."""

import importlib
import inspect
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from rowcask.errors import OptionError
from rowcask.queries import dumps, dumps_sql, reports, reports_sql
from tests.support import assert_matches_sql, data_dir, physical_plan, collect_rows

AREAS = ("catalog", "planning", "rendering", "reports", "archives", "dumps", "restores")


def iter_jobs_with_sql():
    for area in AREAS:
        job_module = importlib.import_module(f"rowcask.queries.{area}")
        sql_module = importlib.import_module(f"rowcask.queries.{area}_sql")
        for name, job in inspect.getmembers(job_module, inspect.isfunction):
            if job.__module__ == job_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of every Parquet or text write."""
    plans = []

    def wrap_write(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql_and_uses_scalable_plans(
    spark, job, sql, written_plans
):
    result_df = job(spark, data_dir("sf0.01"))
    plans = "\n".join([*written_plans, physical_plan(result_df)])
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    global_window_pattern = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
    assert not re.search(global_window_pattern, physical_plan(result_df))
    # A dump writing only one file may request a single partition, but no window may require one.
    assert not re.search(f"{global_window_pattern}, ENSURE_REQUIREMENTS", plans)
    assert_matches_sql(result_df, sql, data_dir("sf0.01"))


def test_resumed_dump_matches_uninterrupted_dump_and_includes_both_runs(spark):
    result_df = dumps.dump_resume(spark, data_dir("sf0.001"))
    assert_matches_sql(
        result_df.drop("run_no"), dumps_sql.RENTAL_CHUNK_TOTALS, data_dir("sf0.001")
    )
    assert set(collect_rows(result_df, "run_no")) == {(1,), (2,)}


def test_january_rewards_report_covers_previous_december(spark):
    result_df = reports.rewards_report(spark, data_dir("sf0.01"), date(2024, 1, 31))
    sql = reports_sql.REWARDS_REPORT.replace("2024-11-01", "2023-12-01")
    assert_matches_sql(
        result_df, sql.replace("2024-11-30", "2023-12-31"), data_dir("sf0.01")
    )


@pytest.mark.parametrize("minimum", [{"min_payments": 0}, {"min_amount": Decimal(0)}])
def test_rewards_report_rejects_zero_minimum(spark, minimum):
    with pytest.raises(OptionError):
        reports.rewards_report(spark, data_dir("sf0.001"), **minimum)
