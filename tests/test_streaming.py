"""Tests that streaming jobs reach the same state regardless of batching, order or restarts."""

import zlib
from datetime import date, datetime

import pytest
from pyspark.errors import NumberFormatException, StreamingQueryException
from pyspark.sql.types import StructType

from rowcask.errors import IntegrityError
from rowcask.storage.stored_table import StoredTable
from rowcask.streaming import upsert_table
from rowcask.streaming.daily_dump import DailyDump
from rowcask.streaming.files import run_available_now, read_file_stream
from rowcask.streaming.replica import Replica
from rowcask.streaming.standby import Standby
from rowcask.streaming.upsert_table import UpsertTable
from tests.support import LINE_COLUMNS, assert_rows, create_df


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes one input file per batch and returns the input stream."""

    def write_batches(schema, *batches):
        for rows in batches:
            create_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
        return read_file_stream(spark, f"{tmp_path}/in", StructType.fromDDL(schema), 1)

    return write_batches


def test_late_change_does_not_overwrite_newer_update_or_delete(
    spark, tmp_path, deliver, monkeypatch
):
    schema = "log_file string, log_pos bigint, op string, old_id int, new_id int, new_v string"
    newer_changes = [
        ("b", 1, "delete", 1, None, None),
        ("b", 2, "update", 2, 3, "moved"),
    ]
    older_changes = [("a", 9, "insert", None, n, "old") for n in (1, 2, 3, 4)]
    invalid_changes = [
        ("c", 1, "Delete", 4, None, None),
        ("c", 2, "insert", 4, None, "no id"),
    ]
    replica = Replica(spark, f"{tmp_path}/replica", "id", ["v"])
    run_available_now(replica.follow(deliver(schema, newer_changes)))

    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped before the batch was marked as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_available_now(replica.follow(deliver(schema, older_changes)))
    run_available_now(replica.follow(deliver(schema, invalid_changes + newer_changes)))

    expected = [
        (1, True, None, "b", 1),
        (2, True, None, "b", 2),
        (3, False, "moved", "b", 2),
        (4, False, "old", "a", 9),
    ]
    assert_rows(replica.read(), expected)


def test_standby_keeps_latest_record_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    # Synthetic backup lines, including an intentionally malformed one for this table.
    file = "a.t-thread0.sql"
    new_lines = [("2", file, 1, "(1,'new'),"), ("2", file, 2, "(2,'cut")]
    new_lines.append(("2", "a.other-thread0.sql", 1, "("))
    old_lines = [
        ("1", file, 8, "(1,'old'),"),
        ("1", file, 9, "(2,'only old');"),
        new_lines[1],
    ]
    standby = Standby(
        spark, f"{tmp_path}/standby", "a.t", StructType.fromDDL("id int, s string")
    )
    for lines in (new_lines, old_lines):
        run_available_now(standby.follow(deliver(LINE_COLUMNS, lines)))
    assert_rows(standby.read(), [(1, "new", "2"), (2, "only old", "1")])
    assert_rows(standby.quarantine(), [("(2,'cut", "syntax")], "line", "reason")


def test_daily_dump_writes_each_row_once_in_complete_statements(
    spark, tmp_path, deliver
):
    schema = "id int, at timestamp_ntz"
    day1_ts = datetime(2024, 1, 1, 23, 59, 59)
    day2_ts = datetime(2024, 1, 2)
    dump = DailyDump(spark, f"{tmp_path}/dump", "db", "t")
    run_available_now(dump.follow(deliver(schema, []), "at"))
    assert dump.daily_totals().isEmpty()
    for rows in (
        [(1, day1_ts), (2, day1_ts), (3, day1_ts), (4, day2_ts)],
        [(5, day1_ts), (6, None)],
    ):
        run_available_now(dump.follow(deliver(schema, rows), "at", statement_size=2))

    expected_totals = [
        (date(2024, 1, 1), 4, 1, 5),
        (date(2024, 1, 2), 1, 4, 4),
        (None, 1, 6, 6),
    ]
    assert_rows(dump.daily_totals().drop("checksum"), expected_totals)
    (file,) = tmp_path.glob("dump/data/*/day=2024-01-02/part-*")
    assert file.read_text().startswith("SET NAMES")
    assert file.read_text().endswith(
        "USE `db`;\nINSERT INTO `t` VALUES \n(4,'2024-01-02 00:00:00');\n"
    )


def test_daily_dump_is_idempotent_on_batch_retry_and_detects_corruption(
    spark, tmp_path, deliver, monkeypatch
):
    rows = [(n, f"it's\n{n}", date(2024, 1, 1)) for n in range(5)]
    stream_df = deliver("id int, s string, at date", rows)
    dump = DailyDump(spark, f"{tmp_path}/dump", "db", "t")
    original_append = DailyDump._append

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("stopped before the batch was marked as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DailyDump, "_append", append_then_fail)
        run_available_now(dump.follow(stream_df, "at", statement_size=2))
    run_available_now(dump.follow(stream_df, "at", statement_size=2))
    assert_rows(dump.restore(StoredTable(spark, tmp_path / "restored")), rows)

    (file,) = tmp_path.glob("dump/data/*/*/part-*")
    assert file.read_text().count("INSERT") == 3
    file.with_name(f".{file.name}.crc").unlink()
    file.write_text(file.read_text().replace("+00:00", "+01:00"))
    (tmp_path / "dump/db.t-definition.sql").unlink()
    assert_rows(dump.verify(), [("altered",), ("missing",)], "status")
    with pytest.raises(IntegrityError):
        dump.restore(StoredTable(spark, tmp_path / "restored"))


def test_daily_totals_do_not_rescan_data_files(spark, tmp_path, deliver):
    day = date(2024, 1, 1)
    batch1 = [(7, None, day), (7, None, day), (-2, "", None)]
    batch2 = [(3, "a\n(b", day)]
    dump = DailyDump(spark, f"{tmp_path}/dump", "db", "t")
    run_available_now(
        dump.follow(deliver("id int, s string, at date", batch1, [], batch2), "at")
    )

    checksum = 2 * zlib.crc32(b"(7,NULL,'2024-01-01')") + zlib.crc32(
        rb"(3,'a\n(b','2024-01-01')"
    )
    totals_df = dump.daily_totals()
    assert_rows(
        totals_df,
        [(day, 3, 3, 7, checksum), (None, 1, -2, -2, zlib.crc32(b"(-2,'',NULL)"))],
    )
    assert all("/manifest/" in file for file in totals_df.inputFiles())


@pytest.mark.parametrize(("key_type", "keys"), [("int", [1, None]), ("string", ["a"])])
def test_non_numeric_key_is_dumped_but_daily_totals_raise(
    spark, tmp_path, deliver, key_type, keys
):
    rows = [(key, date(2024, 1, 1)) for key in keys]
    dump = DailyDump(spark, f"{tmp_path}/dump", "db", "t")
    run_available_now(dump.follow(deliver(f"id {key_type}, at date", rows), "at"))
    assert dump.tuples().count() == len(rows)
    with pytest.raises(NumberFormatException):
        dump.daily_totals().collect()


def test_daily_dump_resumes_from_manifest_without_totals(spark, tmp_path, deliver):
    day = date(2024, 1, 1)
    dump = DailyDump(spark, f"{tmp_path}/dump", "db", "t")
    run_available_now(dump.follow(deliver("id int, at date", [(1, day)]), "at"))
    manifest = StoredTable(spark, tmp_path / "dump/manifest")
    properties = {
        key: value
        for key, value in manifest.properties().items()
        if key != "has_totals"
    }
    manifest.replace(manifest.read().select("file", "digest"), properties)

    run_available_now(dump.follow(deliver("id int, at date", [(2, day)]), "at"))
    assert_rows(dump.daily_totals().drop("checksum"), [(day, 2, 1, 2)])


def test_upserts_are_compacted_to_limit_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "_PARTS_PER_MERGE", 2)
    table = UpsertTable(spark, tmp_path, ["id"], ["version"])
    for version in (3, 1, 5, 2, 4):
        table.upsert(
            create_df(spark, [(0, version), (version, 0)], "id int, version int")
        )
    assert_rows(table.read(), [(0, 5), *((n, 0) for n in range(1, 6))])
    assert len(StoredTable(spark, tmp_path).parts()) == 2
