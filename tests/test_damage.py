"""Tests for backup corruption detection and recovery. All backups and corruption are synthetic."""

import gzip
import shutil
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from rowcask import DumpOptions, ParquetSource, run_dump, verify_dump
from rowcask.archive.compressed import CompressedBackups
from rowcask.archive.drift import coverage
from rowcask.archive.tuples import Archive
from rowcask.restore.fallback import restore_newest_intact
from rowcask.restore.typed import restore_typed
from tests.support import (
    LINE_COLUMNS,
    assert_rows,
    backup_lines,
    create_df,
    collect_rows,
)

MANIFEST_SCHEMA = (
    "file_id long, seq long, folder string, file_name string, table_name string, lo long, hi long, "
    "n_rows long, n_bytes long, crc32 long"
)


@pytest.mark.usefixtures("tiny_data_files")
def test_verify_detects_corruption_in_any_line_or_file(spark, tmp_path):
    spark.range(80).write.parquet(f"{tmp_path}/source/t.parquet")
    source = ParquetSource(spark, f"{tmp_path}/source", "db", {"t": "id"})
    run_dump(spark, source, DumpOptions(tmp_path / "dump", chunk_size=10))
    assert collect_rows(verify_dump(spark, tmp_path / "dump"), "status") == {("ok",): 9}

    # Of the edited files, only the one that should be unreadable keeps its filesystem .crc checksum.
    copy_dir = tmp_path / "copy"
    shutil.copytree(
        tmp_path / "dump", copy_dir, ignore=shutil.ignore_patterns(".*[0-3].sql.crc")
    )
    edits = [
        ("INSERT", "GARBLE"),
        ("+00:00", "+02:00"),
        ("),\n", ").\n"),
        ("USE `db`;\n", ""),
    ]
    for index, edit in enumerate([*edits, ("(4", "(5")]):
        path = copy_dir / f"db.t-thread{index}.sql"
        path.write_text(path.read_text().replace(*edit, 1))
    (copy_dir / "db.t-definition.sql").unlink()
    (copy_dir / "stray.sql").write_text("")

    statuses = [*["altered"] * 4, "unreadable", *["ok"] * 3]
    expected = [
        (f"db.t-thread{index}.sql", status) for index, status in enumerate(statuses)
    ]
    expected += [("db.t-definition.sql", "missing"), ("stray.sql", "unlisted")]
    assert_rows(verify_dump(spark, copy_dir), expected)


def test_coverage_requires_data_and_definition_in_same_backup(spark):
    def make_files(data_tables, defined_tables):
        data_files = {
            f"db.{name}-thread0.sql": ["(1);"] for name in data_tables.split()
        }
        return data_files | {
            f"db.{name}-definition.sql": ["CREATE"] for name in defined_tables.split()
        }

    lines = backup_lines("1", make_files("earlier split gone", "earlier gone"))
    lines += backup_lines("2", make_files("", "earlier split bare empty"))
    row_counts = {"earlier": 1, "split": 1, "bare": 5, "empty": 0, "new": 1}
    catalog_df = create_df(
        spark, row_counts.items(), "table_name string, table_rows long"
    )
    catalog_df = catalog_df.selectExpr(
        "*", "'db' AS table_schema", "'BASE TABLE' AS table_type"
    )
    expected = [
        ("db.earlier", "1", "covered"),
        ("db.split", "1", "no_definition"),
        ("db.bare", "2", "no_data"),
        ("db.empty", "2", "covered"),
        ("db.new", None, "unprotected"),
        ("db.gone", "1", "retired"),
    ]
    coverage_df = coverage(
        Archive(create_df(spark, lines, LINE_COLUMNS), {}), catalog_df
    )
    assert_rows(coverage_df, expected, "table_name", "newest_backup", "status")


@pytest.fixture(scope="module")
def backups(spark):
    """Build two partially corrupted backups.

    Keys 2 and 12 were deleted between them, but only the deletion of 2 falls in an intact chunk.
    """
    files, manifest = [], []

    def add_file(folder, chunks, corrupt_fn):
        sections = [(-1, None, None, 0, b"SET NAMES \xff;\n")]
        for seq, lo, hi, keys in chunks:
            tuples = ",\n".join(f"({key},'é{folder}')" for key in keys)
            text = f"-- Chunk {seq} - from {lo or 0} to {hi or 0}\nINSERT INTO `t`\n{tuples};\n"
            sections.append((seq, lo, hi, len(keys), text.encode()))
        file_id = len(files)
        for seq, *stats, data in sections:
            stats += [len(data), zlib.crc32(data)]
            manifest.append((file_id, seq, folder, "f", "a.t", *stats))
        files.append(
            (file_id, corrupt_fn(b"".join(section[-1] for section in sections)))
        )

    early_chunks = [(0, None, 5, [1, 2]), (1, 6, 25, [7, 11, 12, 21])]
    add_file("early", early_chunks, lambda text: gzip.compress(text) + b"trailing")
    add_file("early", [(2, 26, None, [31])], lambda text: text)
    add_file(
        "late",
        [(0, None, 9, [1, 7]), (1, 10, 19, [11])],
        lambda text: gzip.compress(text, 0)[:-9],
    )
    add_file(
        "late",
        [(2, 20, 29, [21])],
        lambda text: gzip.compress(text.replace(b"INTO", b"ONTO")),
    )
    add_file("late", [(3, 30, None, [31])], lambda text: None)
    files_df = create_df(
        spark, [file for file in files if file[1]], "file_id long, content binary"
    )
    return CompressedBackups(files_df, create_df(spark, manifest, MANIFEST_SCHEMA))


def test_sections_unaffected_by_truncation_or_edits_are_intact(backups, tmp_path):
    report = backups.verify(str(tmp_path))
    expected = [(0, seq, "whole", "ok", 0) for seq in (-1, 0, 1)]
    expected += [(1, -1, "corrupt", "corrupt", 0), (1, 2, "corrupt", "corrupt", 1)]
    expected += [(2, seq, "truncated", "ok", 0) for seq in (-1, 0)]
    expected += [(2, 1, "truncated", "truncated", 1)]
    expected += [(3, -1, "whole", "ok", 0), (3, 2, "whole", "altered", 1)]
    expected += [(4, -1, "missing", "missing", 0), (4, 3, "missing", "missing", 1)]
    assert_rows(report.sections.drop("folder", "file_name"), expected)
    assert_rows(report.backups, [("early", 1, False), ("late", 3, False)])


def test_restore_falls_back_to_older_backup_only_for_lost_ranges(backups, tmp_path):
    schema = StructType().add("id", "long", nullable=False).add("s", "string")
    restored_df, gaps_df = restore_newest_intact(backups, "a.t", schema, str(tmp_path))
    expected = [(key, "élate", "late", False) for key in (1, 7)]
    assert_rows(
        restored_df, expected + [(key, "éearly", "early", True) for key in (11, 12, 21)]
    )
    assert_rows(gaps_df, [(10, 25, "early"), (26, None, None)])


def test_typed_restore_validates_each_table_against_its_schema(spark, tmp_path):
    columns = [
        "  `n``` tinyint(3) unsigned NOT NULL,",
        "  `e` enum('a) unsigned NOT NULL','b') COMMENT ' NOT NULL',",
        "  `p` decimal(4,2),",
        "  `d` date,",
        "  `t` timestamp,",
        "  `f` double,",
    ]
    invalid_lines = {
        "(256,NULL,NULL,NULL,NULL,NULL),": "type",
        "(-1,NULL,NULL,NULL,NULL,NULL),": "type",
        "(1,5,NULL,NULL,NULL,NULL),": "type",
        "(1,NULL,'100.00',NULL,NULL,NULL),": "type",
        "(1,NULL,NULL,'2023-02-29',NULL,NULL),": "type",
        "(1,NULL,NULL,NULL,'2024-01-01',NULL),": "type",
        "(1,NULL,NULL,NULL,NULL,'1'),": "type",
        "(NULL,NULL,NULL,NULL,NULL,NULL),": "null",
        "(1),": "arity",
        "(1,'cut": "syntax",
    }
    last_valid_line = "(0255,'a\\nb','-099.99','2024-02-29','2024-03-10 02:30:00',3);"
    files = {
        "a.t-definition.sql": [*columns, "  PRIMARY KEY (`n```)"],
        "a.t-thread0.sql": [
            "(255,NULL,NULL,NULL,NULL,NULL),",
            *invalid_lines,
            last_valid_line,
        ],
        "a.keyless-definition.sql": ["  `s` text"],
        "a.keyless-thread0.sql": ["('NULL'),", "('NULL');"],
        "a.odd-definition.sql": ["  `s` text,", "  PRIMARY KEY (`gone`)"],
        "a.odd-thread0.sql": ["('x');"],
    }
    duplicated_lines_df = create_df(spark, backup_lines("1", files) * 2, LINE_COLUMNS)
    restored = restore_typed(duplicated_lines_df, str(tmp_path))

    timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    table_df = restored.table("1", "a.t")
    assert table_df.columns == ["n`", "e", "p", "d", "t", "f"]
    assert_rows(
        table_df, [(255, "a\nb", Decimal("-99.99"), date(2024, 2, 29), timestamp, 3.0)]
    )
    assert_rows(restored.table("1", "a.keyless"), [("NULL",)] * 2)
    assert restored.values().count() == 8
    expected = [*invalid_lines.items(), ("('x');", "no_definition")]
    assert_rows(restored.quarantine, expected, "line", "reason")
    assert_rows(restored.undefined, [("1", "a.odd", 1)])
