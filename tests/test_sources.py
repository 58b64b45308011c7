"""Tests for schema merging, bulk table discovery and catalog-driven dumps."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowcask import (
    DumpJob,
    DumpOptions,
    ParquetSource,
    TableSelection,
    restore_dump,
    run_dump,
)
from rowcask.catalog.statistics import estimate_table_sizes, with_schema_totals
from rowcask.dump.by_catalog import dump_from_catalog
from rowcask.errors import IntegrityError, KeylessTableError
from rowcask.plans.chunks import plan_chunks
from rowcask.plans.keys import profile_keys
from rowcask.plans.ranges import read_chunks
from rowcask.restore.database import read_dumped_table
from rowcask.restore.replay import REPLAYED_FILE, repair_dump
from rowcask.sources.footers import read_schema_fingerprint
from rowcask.sources.position import LogPosition, format_position
from rowcask.sources.snapshot import (
    Snapshot,
    TableSnapshot,
    filter_files_under,
    snapshot_tables,
    list_files,
)
from tests.support import assert_rows, create_df, physical_plan

CATALOG_COLUMNS = (
    "table_schema string, table_name string, table_type string, table_rows bigint, "
    "create_sql string, column_list array<struct<column_name: string, data_type: string, "
    "column_key: string, is_nullable: boolean>>"
)


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_dump_merges_file_schemas_and_rejects_type_conflicts(spark, tmp_path):
    write(tmp_path / "a b/t.parquet/1.parquet", id=[1], a=["x"])
    write(tmp_path / "a b/t.parquet/2.parquet", email=["y"], id=[2])
    run_dump(
        spark,
        ParquetSource(spark, f"{tmp_path}/a b", "db"),
        DumpOptions(tmp_path / "dump"),
    )
    restored_df = restore_dump(spark, tmp_path / "dump", tmp_path / "tables")["db.t"]
    assert_rows(restored_df, [(1, "x", None), (2, None, "y")], "id", "a", "email")

    write(tmp_path / "a b/t.parquet/3.parquet", id=[3], a=[0.5])
    with pytest.raises(IntegrityError, match="disagree"):
        run_dump(
            spark,
            ParquetSource(spark, f"{tmp_path}/a b", "db"),
            DumpOptions(tmp_path / "no"),
        )
    assert not (tmp_path / "no").exists()


def test_file_listing_does_not_run_a_job_per_table(spark, tmp_path):
    roots = [write(tmp_path / f"t{n}", id=[n]) for n in range(200)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "listing")
    files = list_files(spark, roots)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) <= 2
    assert [len(filter_files_under(files, f"file:{root}")) for root in roots] == [
        1
    ] * 200


def test_tables_with_same_schema_share_schema_inference_job(spark, tmp_path):
    roots = {
        ("db", f"t{n}"): write(tmp_path / f"t{n}", id=range(n + 1)) for n in range(200)
    }
    write(tmp_path / "text/1", id=["a"])
    write(tmp_path / "grown/1", id=[1])
    write(tmp_path / "grown/2", id=[2], more=[0.5])
    write(tmp_path / "parted/day=7/1", id=[1])
    roots |= {
        ("db", name): f"{tmp_path}/{name}" for name in ("text", "grown", "parted")
    }
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "columns")
    tables = snapshot_tables(spark, roots)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("columns")) <= 6
    expected = ["id:bigint"] * 200 + [
        "id:string",
        "id:bigint,more:double",
        "id:bigint,day:int",
    ]
    assert [t.columns.simpleString() for t in tables] == [
        f"struct<{fields}>" for fields in expected
    ]


# These corrupt files are synthetic test data.
@pytest.mark.parametrize(
    "content", [b"", b"PAR1", b"no table at all", b"PAR1xxxx\4\0\0\0PAR1"]
)
def test_schema_fingerprint_falls_back_to_path_for_corrupt_file(
    spark, tmp_path, content
):
    (tmp_path / "file").write_bytes(content)
    assert (
        read_schema_fingerprint(spark, f"{tmp_path}/file", len(content))
        == f"{tmp_path}/file"
    )


def test_dump_uses_tables_keys_and_ddl_from_catalog(spark, tmp_path):
    key_columns = [("s", "varchar", "PRI", False), ("n", "int", "UNI", True)]
    entries = [
        ("db", "by_unique", "BASE TABLE", 2_500, "CREATE TABLE u (100%)", key_columns),
        ("db", "false_key", "BASE TABLE", None, "CREATE TABLE f", key_columns),
        ("db", "undefined", "BASE TABLE", 1, None, key_columns),
        ("db", "nowhere", "BASE TABLE", 1, "CREATE TABLE n", key_columns),
        ("db", "view", "VIEW", 1, "CREATE VIEW v", key_columns),
        ("other", "by_unique", "BASE TABLE", 1, "CREATE TABLE o", key_columns),
    ]
    valid_path = write(tmp_path / "good", s=list("abcd"), n=[4, 3, 2, 1])
    locations = {entry[:2]: valid_path for entry in entries if entry[1] != "nowhere"}
    locations["db", "false_key"] = write(tmp_path / "bad", s=["a", "b"], n=[1, None])
    catalog_df = create_df(spark, entries, CATALOG_COLUMNS)
    selection = TableSelection.parse(databases="db")

    with pytest.raises(KeylessTableError, match="false_key"):
        dump_from_catalog(
            catalog_df, locations, DumpOptions(tmp_path / "dump", selection)
        )
    assert not (tmp_path / "dump").exists()

    options = DumpOptions(
        tmp_path / "dump", selection, chunk_size=2, keyless_policy="single-chunk"
    )
    header = "USE `db`;\n/*!40101 SET NAMES binary*/;\n/*!40014 SET FOREIGN_KEY_CHECKS=0*/;\n"
    expected = [
        (
            "db",
            "by_unique",
            True,
            "n",
            4,
            2,
            1_251,
            f"{header}CREATE TABLE u (100%);\n",
        ),
        ("db", "false_key", True, None, 2, 1, 0, f"{header}CREATE TABLE f;\n"),
        ("db", "undefined", False, *[None] * 5),
        ("db", "nowhere", False, *[None] * 5),
    ]
    assert_rows(dump_from_catalog(catalog_df, locations, options), expected)
    assert (
        restore_dump(spark, tmp_path / "dump", tmp_path / "tables")[
            "db.by_unique"
        ].count()
        == 4
    )


def test_unlocked_snapshot_is_repaired_by_replaying_changes_between_log_positions(
    spark, tmp_path
):
    # One row was copied both before and after its key changed from 1 to 9, so it is duplicated.
    path = write(
        tmp_path / "copy", id=[1, 2, 3, 9], v=["moved", "stale", "kept", "moved"]
    )
    table = TableSnapshot.of_parquet(spark, "db", "t", path, key="id")
    unlocked_snapshot = Snapshot(
        [table], {"master-data.sql": format_position(LogPosition("a", 20))}
    )
    raw_dump = DumpJob(spark, unlocked_snapshot, DumpOptions(tmp_path / "raw")).run()
    changes = [
        ("a", 10, "delete", 3, None, None),
        ("a", 20, "update", 1, 9, "moved"),
        ("b", 5, "update", 2, 2, "fresh"),
        ("b", 6, "insert", None, 4, "too late"),
    ]
    schema = "log_file string, log_pos long, op string, old_id long, new_id long, new_v string"
    change_logs = {"db.t": create_df(spark, changes, schema)}
    dump = repair_dump(
        raw_dump, change_logs, LogPosition("b", 5), DumpOptions(tmp_path / "repaired")
    )
    assert_rows(
        read_dumped_table(dump, table), [(2, "fresh"), (3, "kept"), (9, "moved")]
    )
    assert dump.position() == ("b", 6)
    assert (
        dump.read_text(REPLAYED_FILE) == "-- First change: a 20\n-- Last change: b 5\n"
    )


@pytest.mark.parametrize(
    "moment",
    [date(2024, 1, 1), datetime(2024, 1, 1, 2, 30), datetime(2024, 1, 1, tzinfo=UTC)],
)
def test_temporal_key_bounds_are_pushed_down_to_scan(spark, tmp_path, moment):
    times = [moment.replace(day=n) for n in range(1, 9)]
    df = spark.read.parquet(write(tmp_path / "t", at=times, n=range(1, 9)))
    chunk_df = read_chunks(df, "at", plan_chunks(df, "at", 2), [1])
    assert "GreaterThanOrEqual(at," in physical_plan(chunk_df)
    assert_rows(chunk_df, [(4, 0), (5, 1)], "n", "position")


def test_statistics_treat_null_sizes_as_zero_and_exclude_views(spark):
    entries = [("t", "BASE TABLE", 2_000, 5, None), ("u", "BASE TABLE", None, None, 2)]
    entries.append(("v", "VIEW", 9, 9, 9))
    schema = "table_name string, table_type string, table_rows long, data_length long"
    catalog_df = create_df(spark, entries, f"{schema}, index_length long").selectExpr(
        "*", "'db' AS table_schema", "'e' AS engine", "'c' AS table_collation"
    )
    columns = [
        "table_name",
        "total_bytes",
        "estimated_chunks",
        "schema_bytes",
        "schema_chunks",
    ]
    expected = [("t", 5, 3, 7, 3), ("u", 2, 0, 7, 3)]
    assert_rows(
        with_schema_totals(estimate_table_sizes(catalog_df)), expected, *columns
    )


def test_column_with_nulls_or_duplicates_is_not_a_key(spark):
    df = create_df(
        spark, [(-1, 1, 5, "a"), (7, None, 5, "b")], "a int, b int, c int, s string"
    )
    columns = [
        "column_name",
        "n_nulls",
        "n_distinct",
        "min_value",
        "max_value",
        "is_key",
    ]
    expected = [
        ("a", 0, 2, -1, 7, True),
        ("b", 1, 1, 1, 1, False),
        ("c", 0, 1, 5, 5, False),
    ]
    assert_rows(profile_keys({"t": df}), expected, *columns)
