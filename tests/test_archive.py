"""Tests for auditing and restoring backups, using synthetic, deliberately corrupted data."""

from calendar import monthrange
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from rowcask import DumpOptions, StoredTable, restore_dump
from rowcask.archive import audit, drift, reconcile
from rowcask.archive.lines import read_log_position
from rowcask.archive.rewrite import QUARANTINE_PATH, rewrite
from rowcask.archive.tuples import Archive
from rowcask.errors import IncompleteDumpError
from rowcask.functions.parsing import FULL, STRICT
from rowcask.restore.archived import (
    restore_all_tables,
    restore_defined_table,
    restore_table,
)
from rowcask.shop.tables import ARCHIVED_TABLES, read_shop_archive
from tests.support import (
    LINE_COLUMNS,
    assert_rows,
    backup_lines,
    data_dir,
    create_df,
    physical_plan,
)

PAYMENTS = "shop.payments_2022"
TIME = "'2022-03-13 02:30:00'"


def make_archive(spark, grammar=STRICT, **folders):
    """Build an archive with every line duplicated to simulate redelivery."""
    lines = [
        row for name, files in folders.items() for row in backup_lines(name, files)
    ]
    return Archive(
        create_df(spark, lines[::-1] + lines, LINE_COLUMNS), ARCHIVED_TABLES, grammar
    )


def make_payment_line(key="1", staff="3", amount="'1.00'", paid=TIME, end=","):
    return f"({key},2,{staff},NULL,{amount},{paid},{TIME}){end}"


def header(seq, lo, hi):
    return f"-- Chunk {seq} - from {lo} to {hi}"


def test_rejected_lines_report_first_validation_failure(spark):
    cases = [
        (make_payment_line(), None, None),
        (
            make_payment_line(
                key="-007", amount="'-000999.99'", paid="'1000-02-28 23:59:59'"
            ),
            None,
            None,
        ),
        (
            make_payment_line(amount="NULL", paid="'2024-02-29 00:00:00'", end=";"),
            None,
            None,
        ),
        (make_payment_line(end=""), "syntax", None),
        (make_payment_line(end=",\r"), "syntax", None),
        (make_payment_line(end="; "), "syntax", None),
        (make_payment_line(staff=" 3"), "syntax", None),
        (make_payment_line(staff="٣"), "syntax", None),
        (make_payment_line(staff="null"), "syntax", None),
        (make_payment_line(amount="1.00"), "syntax", None),
        (make_payment_line(amount="'1.00\\'"), "syntax", None),
        ("(),", "syntax", None),
        ("(NULL,'a'),", "arity", None),
        (make_payment_line(key="NULL", staff="'x'"), "null_key", None),
        (make_payment_line(key=str(2**63)), "type", 1),
        (make_payment_line(staff="'3'", amount="1"), "type", 3),
        *(
            (make_payment_line(amount=a), "type", 5)
            for a in ("1", "'1.0'", "'1000.00'", "'1.00 '", "'NULL'")
        ),
        (make_payment_line(paid="'2023-02-29 00:00:00'"), "type", 6),
        (make_payment_line(paid="'0999-01-01 00:00:00'"), "type", 6),
        (make_payment_line(paid="'2023-01-01 24:00:00'"), "type", 6),
        (make_payment_line(paid="'2023-01-01 23:59:60'"), "type", 6),
        (make_payment_line(paid="'2023-01-01'"), "type", 6),
    ]
    files = {
        f"{PAYMENTS}-thread0.sql": [line for line, _, _ in cases],
        "other.t-thread0.sql": ["(NULL),", "(1"],
        "shop.renters-thread0.sql": [f"(1,1,'a','b',NULL,1,01,{TIME},NULL);"],
        f"{PAYMENTS}-thread.sql": ["(not a data file"],
    }
    expected = [case for case in cases if case[1]]
    expected += [
        ("(1", "syntax", None),
        (files["shop.renters-thread0.sql"][0], "type", 7),
    ]
    rejected_df = make_archive(spark, old=files).rejected_lines()
    assert_rows(rejected_df, expected, "line", "reason", "bad_position")


def test_rejects_only_invalid_calendar_dates(spark):
    days = [(y, m, d) for y in (1900, 2023, 2024) for m in range(14) for d in range(33)]
    lines = {
        day: make_payment_line(paid="'{}-{:02}-{:02} 00:00:00'".format(*day))
        for day in days
    }
    invalid_days = [
        (y, m, d)
        for y, m, d in days
        if not (1 <= m <= 12 and 1 <= d <= monthrange(y, m)[1])
    ]
    archive = make_archive(spark, old={f"{PAYMENTS}-thread0.sql": list(lines.values())})
    assert_rows(
        archive.rejected_lines(), [(lines[day],) for day in invalid_days], "line"
    )


def test_deduplication_keeps_last_valid_row_by_file_name_and_line_number(
    spark, tmp_path
):
    files = {
        f"{PAYMENTS}-thread10.sql": [make_payment_line(staff="10")] * 5,
        f"{PAYMENTS}-thread9.sql": [
            make_payment_line(staff="8"),
            make_payment_line("01", "9"),
            make_payment_line(staff="'x'"),
        ],
        f"{PAYMENTS}-thread9-thread9.sql": [make_payment_line(key="2")],
    }
    archive = make_archive(
        spark, old=files, new={f"{PAYMENTS}-thread9.sql": [make_payment_line(key="3")]}
    )
    for _ in range(2):
        restored = restore_table(archive, "old", PAYMENTS, str(tmp_path))
    timestamp = datetime(2022, 3, 13, 2, 30)
    assert_rows(
        restored.rows,
        [(1, 2, 9, None, Decimal(1), timestamp, timestamp.replace(tzinfo=UTC))],
    )
    assert_rows(
        restored.quarantine, [(f"{PAYMENTS}-thread9.sql", 3)], "file_name", "line_no"
    )
    assert_rows(audit.find_duplicate_keys(archive), [("old", PAYMENTS, 1, 7, 3, True)])
    changes_df = reconcile.changes_between(archive, "old", "new", [PAYMENTS])
    assert_rows(changes_df, [(1, "removed"), (3, "added")], "id", "change")


def test_folder_and_table_filters_are_pushed_down(spark):
    plan = physical_plan(
        read_shop_archive(spark, data_dir("sf0.001")).rows("old", "shop.films")
    )
    assert "EqualTo(folder,old)" in plan
    assert "StringStartsWith(file_name,shop.films-thread)" in plan


def test_chunk_contents(spark):
    oversized_key = "9" * 30
    lines = [
        "(1);",
        *[
            header(0, -5, 10),
            "(-5),",
            "(11),",
            f"({oversized_key}),",
            f"(-{oversized_key}),",
            "('99'),",
            "(10);",
        ],
        *[header(1, 11, 20), "INSERT INTO `t` VALUES "],
        *[
            header(2, 21, 0),
            f"({oversized_key}),",
            "(20);",
            header(3, 1, 2) + " ",
            "(1,",
        ],
        *["-- Single chunk on `a`.`t`", *["(-1),"] * 9000],
    ]
    contents_df = audit.chunk_contents(
        make_archive(spark, old={"a.t-thread0.sql": lines})
    )
    expected = [
        (2, 0, 6, 0, 3, True),
        (9, 1, 0, 0, 0, False),
        (11, 2, 3, 1, 1, False),
        (16, 1, 9000, 0, 0, False),
    ]
    assert_rows(contents_df.drop("folder", "file_name"), expected)


def test_chunk_sequence_and_inventory(spark):
    files = {
        "a.t-thread0.sql": [header(1, 1, 9), header(2, 10, 99), header(6, 1, 40)],
        "a.t-thread1.sql": [header(2, 10, 19), header(5, 20, 0), "(é"],
        "a.T-thread0-definition.sql": [header(0, 0, 0)],
        "notes.txt": ["(1);"],
    }
    archive = make_archive(spark, old=files)
    expected = [
        (1, 1, 1, 9, 1, False),
        (2, 2, 10, 19, 0, True),
        (5, 1, 20, None, 2, True),
        (6, 1, 1, 40, 0, False),
    ]
    assert_rows(audit.chunk_sequence(archive).drop("folder", "table_name"), expected)
    n_bytes = len(
        "\n".join([*files["a.t-thread0.sql"], *files["a.t-thread1.sql"], ""]).encode()
    )
    expected_inventory = [
        ("old", "a.t", 2, 1, n_bytes, False),
        ("old", "a.T-thread0", 0, 0, 0, True),
    ]
    assert_rows(audit.inventory(archive), expected_inventory)


def test_stored_range_counts_handle_overlaps_reversed_bounds_and_gaps(spark):
    ranges = [(0, 10), (10, 10), (5, 30), (28, 25), (50, 0), (70, 80)]
    files = {
        "a.t-thread0.sql": [header(seq, *bounds) for seq, bounds in enumerate(ranges)]
    }
    keys = [*range(-3, 60), 2**63 - 1]
    live_df = create_df(spark, zip(keys), "id bigint")
    archive = make_archive(spark, old=files)
    expected = [
        (seq, lo, hi or None, sum(lo <= key <= (hi or key) for key in keys))
        for seq, (lo, hi) in enumerate(ranges)
    ]
    counts_df = drift.count_rows_per_stored_range(archive, "old", "a.t", live_df)
    assert_rows(counts_df, [*expected, (-1, None, None, 3 + 19)])
    zero_counts_df = drift.count_rows_per_stored_range(
        archive, "other", "a.t", live_df.limit(0)
    )
    assert_rows(zero_counts_df, [(-1, None, None, 0)])


def test_extra_keys_are_assigned_to_chunk_of_next_live_key(spark):
    schema = "id int, a string, b int"
    live_df = create_df(spark, [(n, "x", None) for n in (10, 20, 30, 40, 50)], schema)
    rows = [
        (1, "x", 1),
        (10, "x", None),
        (20, "X", 0),
        (35, "x", 1),
        (50, "x", None),
        (99, "x", 1),
    ]
    backup_df = create_df(spark, rows, schema)
    expected = [(0, 3, 3, 1, 1, 1, False), (1, 2, 3, 1, 2, 0, False)]
    assert_rows(reconcile.diff_chunks(backup_df, live_df, "id", 2), expected)
    assert reconcile.diff_chunks(backup_df, live_df.limit(0), "id", 2).isEmpty()
    diff_df = reconcile.diff_rows(backup_df, live_df, "id").where(
        "id BETWEEN 10 AND 35"
    )
    assert_rows(
        diff_df, [(20, "changed", "a,b"), (30, "missing", None), (35, "extra", None)]
    )


def test_schema_drift(spark):
    files = {
        "a.t.x-definition.sql": [
            "  `k``` int(11),",
            "  `k``` text,",
            "  `b` Int,",
            "  `c` text",
        ],
        "a.cut-definition.sql": ["CREATE TABLE `cut` ("],
        "nodot-definition.sql": ["  `k` int"],
    }
    columns = [("k`", None), ("k`", "int"), ("k`", "blob"), ("b", "int"), (None, "int")]
    catalog_df = create_df(
        spark,
        [("a", "t.x", columns), ("a", "cut", columns[3:])],
        "table_schema string, table_name string, "
        "column_list array<struct<column_name: string, data_type: string>>",
    )
    expected = [
        ("old", "a", "t.x", "b", "retyped", "Int", "int"),
        ("old", "a", "t.x", "c", "dropped", "text", None),
        ("old", "a", "cut", "b", "added", None, "int"),
    ]
    assert_rows(
        drift.detect_schema_drift(make_archive(spark, old=files), catalog_df), expected
    )


def test_restores_all_tables_from_their_definitions(spark, tmp_path):
    files = {
        "a.t-definition.sql": [
            "CREATE TABLE `t` (",
            "  `id` int,",
            "  `s` text,",
            "  KEY (`s`)",
        ],
        "a.t-thread0.sql": ["(1,'é\\n'),", "(1,NULL),", "(2,'NULL'),", "(3),", "(4,'x"],
        "a.empty-definition.sql": ["  `id` bigint"],
        "a.unknown-thread0.sql": ["(1);"],
    }
    restored = restore_all_tables(make_archive(spark, old=files), "old", str(tmp_path))
    expected_values = [
        ("id", "1"),
        ("s", "é\n"),
        ("id", "1"),
        ("s", None),
        ("id", "2"),
        ("s", "NULL"),
    ]
    assert_rows(restored.values, expected_values, "column_name", "value")
    expected_rejects = [
        ("(3),", "arity"),
        ("(4,'x", "syntax"),
        ("(1);", "no_definition"),
    ]
    assert_rows(restored.quarantine, expected_rejects, "line", "reason")
    expected_summary = [
        ("a.t", 1, "id", "int", 3, 0, 1),
        ("a.t", 2, "s", "text", 3, 1, 4),
        ("a.empty", 1, "id", "bigint", 0, 0, None),
    ]
    assert_rows(restored.column_summary(), expected_summary)


def test_restore_uses_types_and_primary_key_from_definition(spark, tmp_path):
    columns = [
        "  `n` tinyint(3) unsigned,",
        "  `k` varchar(9),",
        "  `d` double,",
        "  `b` blob,",
    ]
    tuples = ["(200,'a',1e+21,'\\n'),", "(200,'b',0.5,X'FF'),", "(200,'b',-1,NULL),"]
    files = {
        "a.keyed-definition.sql": [*columns, "  PRIMARY KEY (`n`,`k`)"],
        "a.keyed-thread0.sql": [*tuples, "(NULL,'c',1,NULL);"],
        "a.keyless-definition.sql": columns,
        "a.keyless-thread0.sql": ["(NULL,'c',1,NULL),"] * 2,
    }
    archive = make_archive(spark, FULL, old=files)
    keyed = restore_defined_table(archive, "old", "a.keyed", f"{tmp_path}/keyed")
    assert (
        keyed.rows.schema.simpleString()
        == "struct<n:smallint,k:string,d:double,b:binary>"
    )
    assert_rows(keyed.rows, [(200, "a", 1e21, b"\n"), (200, "b", -1.0, None)])
    assert_rows(keyed.quarantine, [("null_key",)], "reason")
    keyless = restore_defined_table(archive, "old", "a.keyless", f"{tmp_path}/keyless")
    assert_rows(keyless.rows, [(None, "c", 1.0, None)] * 2)
    with pytest.raises(IncompleteDumpError):
        restore_defined_table(archive, "old", "a.gone", f"{tmp_path}/gone")


def test_rewritten_backup_preserves_original_text_and_is_restorable(spark, tmp_path):
    files = {
        f"{PAYMENTS}-thread0.sql": [
            make_payment_line("10"),
            make_payment_line("09", end=";"),
            "(broken",
        ],
        f"{PAYMENTS}-definition.sql": [
            "CREATE TABLE `payments_2022` (",
            "  `100%` int);",
        ],
        "master-data.sql": [
            "Master File:   log.7",
            "Master Position: 42",
            "Master File: later",
        ],
    }
    archive = make_archive(spark, old=files)
    dump = rewrite(archive, "old", DumpOptions(f"{tmp_path}/dump"))
    assert_rows(
        dump.tuples(),
        [(make_payment_line("10", end=""),), (make_payment_line("09", end=""),)],
        "tuple_text",
    )
    definition_file = f"{PAYMENTS}-definition.sql"
    assert dump.read_text(definition_file).splitlines() == files[definition_file]
    assert dump.position() == read_log_position(archive.lines, "old") == ("log.7", 42)
    assert_rows(
        StoredTable(spark, dump.folder.path(QUARANTINE_PATH)).read(),
        [("(broken",)],
        "line",
    )
    restored = restore_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/tables")
    assert_rows(
        restored[PAYMENTS], [(9, Decimal(1)), (10, Decimal(1))], "payment_id", "amount"
    )
    assert list(restored) == [PAYMENTS]
