"""Tests for verifying dumps and restoring or merging them into target tables."""

import gzip
import shutil

import pytest
from pyspark.errors import PySparkException

from rowcask import (
    DumpJob,
    DumpOptions,
    StoredTable,
    TableSelection,
    restore_dump,
    verify_files,
)
from rowcask.archive import audit
from rowcask.archive.lines import read_backup_lines
from rowcask.archive.tuples import Archive
from rowcask.errors import IncompleteDumpError, IntegrityError
from rowcask.operators.compare import count_mismatches
from rowcask.restore.merge import merge_into
from rowcask.sources.snapshot import Snapshot, TableSnapshot
from tests.support import assert_rows, backup_lines, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("tiny_data_files")


def make_numbers_df(spark):
    return spark.range(81).selectExpr("id", "concat('row;\\n-- ', id) AS note")


def dump_numbers(spark, folder, table_names=(("db", "t"),), **dump_options):
    source = f"{folder}/source"
    make_numbers_df(spark).write.parquet(source)
    tables = [
        TableSnapshot.of_parquet(spark, *name, source, key="id") for name in table_names
    ]
    options = DumpOptions(
        f"{folder}/dump", chunk_size=5, statement_size=3, **dump_options
    )
    return DumpJob(spark, Snapshot(tables), options).run()


@pytest.fixture(scope="module")
def sound_dump(spark, tmp_path_factory):
    """Dump 16 chunks to 8 files. Chunk n has ids 5n + 1 to 5n + 5; chunk 0 also has id 0."""
    return dump_numbers(spark, tmp_path_factory.mktemp("sound"), use_database=False)


@pytest.fixture
def copy(sound_dump, tmp_path):
    """Copy the valid dump so that a test can safely corrupt it."""
    ignore_crc = shutil.ignore_patterns("*.crc")
    return shutil.copytree(sound_dump.folder.root, tmp_path / "copy", ignore=ignore_crc)


def replace_in_file(folder, old, new):
    (file,) = [file for file in folder.glob("*-thread*") if old in file.read_text()]
    file.write_text(file.read_text().replace(old, new))


def line(n):
    return f"({n},'row;\\n-- {n}')"


def test_verify_flags_exactly_the_corrupt_chunks(sound_dump, copy, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "97")
    replace_in_file(copy, line(1) + ",\n", "")
    replace_in_file(copy, line(7), line(7).replace("row", "Row"))
    replace_in_file(copy, line(15) + ";\n", "")
    replace_in_file(copy, line(25) + ";\n", (line(25) + ";\n") * 2)
    replace_in_file(copy, line(31), line(32))
    (copy / "db.t-thread5.sql").write_text("")
    (copy / "db.u-thread0.sql").write_text("-- Chunk 4 - from 0 to 0\n(1);\n")

    report_df = verify_files(sound_dump.manifest(), str(copy))
    expected = [
        ("db.t", 0, 6, 5, "count"),
        ("db.t", 1, 5, 5, "content"),
        ("db.t", 2, 5, 4, "count"),
        ("db.t", 4, 5, 6, "count"),
        ("db.t", 6, 5, 5, "content"),
        ("db.t", 10, 5, 0, "count"),
        ("db.t", 11, 5, 0, "count"),
        ("db.u", 4, 0, 1, "unlisted"),
    ]
    expected += [("db.t", seq, 5, 5, "ok") for seq in (3, 5, 7, 8, 9, 12, 13, 14, 15)]
    assert_rows(report_df, expected)


def test_truncated_gzip_file_does_not_abort_verification(sound_dump, copy):
    sql_file = copy / "db.t-thread7.sql"
    (copy / "db.t-thread7.sql.gz").write_bytes(
        gzip.compress(sql_file.read_bytes())[:60]
    )
    sql_file.write_text("")
    corrupt_df = verify_files(sound_dump.manifest(), str(copy)).where("status <> 'ok'")
    assert_rows(corrupt_df, [(14, "count"), (15, "count")], "seq", "status")


def test_restore_rejects_modified_files_and_preserves_existing_table(
    spark, copy, tmp_path
):
    for _ in range(2):
        restore_dump(spark, copy, tmp_path / "tables")
    replace_in_file(copy, line(7), line(7).replace("row", "Row"))
    with pytest.raises(IntegrityError, match="`db`.`t`"):
        restore_dump(spark, copy, tmp_path / "tables")
    assert collect_rows(
        StoredTable(spark, tmp_path / "tables/db.t").read()
    ) == collect_rows(make_numbers_df(spark))


@pytest.mark.parametrize(
    ("lost", "error"),
    [("_COMPLETE", IncompleteDumpError), ("db.t-thread3.sql", IntegrityError)],
)
def test_restore_rejects_dump_with_missing_file(spark, copy, tmp_path, lost, error):
    (copy / lost).unlink()
    with pytest.raises(error):
        restore_dump(spark, copy, tmp_path / "tables")


def test_restores_compressed_dump_with_special_characters_in_names_and_path(
    spark, tmp_path
):
    names = [
        ("a.b", "c"),
        ("a", "b.c"),
        ("_x", "rate 100%+[1]"),
        ("db", "m-thread2"),
        ("ü", "`/:"),
    ]
    folder = tmp_path / "odd [folder] 5%"
    dump = dump_numbers(spark, folder, names, compress=True)
    assert set(collect_rows(dump.manifest(), "table_schema", "table_name")) == set(
        names
    )
    assert set(
        collect_rows(verify_files(dump.manifest(), dump.folder.root), "status")
    ) == {("ok",)}
    selection = TableSelection(tables=tuple(names[1:]))
    restored = restore_dump(spark, folder / "dump", folder / "tables", selection)
    assert [collect_rows(df) for df in restored.values()] == [
        collect_rows(make_numbers_df(spark))
    ] * 4


def test_dump_lines_are_numbered_correctly_and_pass_audits(spark, copy, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    lines_df = read_backup_lines(spark, {"today": str(copy)})
    lines_by_file = {
        file.name: file.read_text().splitlines() for file in copy.glob("*.sql")
    }
    assert_rows(lines_df, backup_lines("today", lines_by_file))

    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    archive = Archive(lines_df, tables={})
    assert_rows(
        audit.chunk_sequence(archive), [(0, True)] * 16, "missing_before", "contiguous"
    )
    contents_df = audit.chunk_contents(archive)
    assert_rows(contents_df, [(0, 0, True)] * 16, "n_malformed", "n_outside", "closed")


def test_merge_upserts_backup_rows_and_leaves_target_intact_on_failure(spark, tmp_path):
    schema = "name string, id int"
    target = StoredTable(spark, tmp_path)
    existing_rows = [("new", 1), ("edited", 2), (None, 3), ("a", 4)]
    target.replace(create_df(spark, existing_rows, schema))
    backup_df = create_df(
        spark, [(None, 2), (None, 3), ("A", 4), ("purged", 5)], schema
    )

    failing_df = spark.range(2, 6).selectExpr(
        "string(raise_error('stop' || id)) AS name", "int(id)"
    )
    with pytest.raises(PySparkException, match="stop"):
        merge_into(target, failing_df, "id")
    assert_rows(target.read(), existing_rows)

    expected = [("new", 1), (None, 2), (None, 3), ("A", 4), ("purged", 5)]
    actions = ["kept", "updated", "unchanged", "updated", "inserted"]
    assert_rows(
        merge_into(target, backup_df, "id"), enumerate(actions, start=1), "id", "action"
    )
    assert_rows(
        merge_into(target, backup_df, "id"),
        [("kept",)] + [("unchanged",)] * 4,
        "action",
    )
    assert_rows(target.read(), expected)


def test_count_mismatches_includes_duplicate_rows(spark):
    source_df = create_df(
        spark, [(1, None), (1, None), (1, None), (2, "a")], "n int, s string"
    )
    target_df = create_df(spark, [(1, None), (2, "a"), (2, "A")], "n int, s string")
    sources = {"differs": source_df, "same": source_df, "empty": source_df.limit(0)}
    mismatches_df = count_mismatches(sources, {**sources, "differs": target_df})
    assert_rows(mismatches_df, [("differs", 3), ("same", 0), ("empty", 0)])
