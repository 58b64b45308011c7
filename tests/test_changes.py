"""Tests that aggregation-based change log replay matches applying the changes sequentially."""

import random
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from rowcask.restore.cascade import cascade
from rowcask.restore.recovery import get_last_applied_position, recover_table
from rowcask.shop import film_text
from rowcask.sources.position import (
    LogPosition,
    parse_position,
    find_position_at,
    format_position,
)
from rowcask.storage.stored_table import StoredTable
from tests.support import assert_rows, create_df

START = datetime(2025, 1, 1, tzinfo=UTC)
FILM_COLUMNS = "film_id bigint, title string, description string"
LOG_COLUMNS = (
    "log_file string, log_pos bigint, changed_at timestamp, op string, "
    "old_film_id bigint, old_title string, old_description string, "
    "new_film_id bigint, new_title string, new_description string"
)
FILMS = [(n, "first", None) for n in range(0, 120, 2)]


class Change(NamedTuple):
    log_file: str
    log_pos: int
    changed_at: datetime
    op: str
    old_id: int | None
    old_title: str | None
    old_description: str | None
    new_id: int | None
    new_title: str | None
    new_description: str | None


def generate_change_log(n_changes=500):
    """Generate changes in log order with null IDs, unknown ops, reused IDs and out-of-order timestamps."""
    rng = random.Random(7)
    ids = [None, *range(100)]
    texts = [None, "a", "A", "a "]
    log = []
    for n in range(n_changes):
        old_row = (rng.choice(ids), *rng.choices(texts, k=2))
        new_row = (rng.choice([old_row[0], rng.choice(ids)]), *rng.choices(texts, k=2))
        op = rng.choice(["update"] * 7 + ["insert", "delete", "DELETE"])
        changed_at = START + timedelta(minutes=n + rng.randint(-40, 40))
        log.append(
            Change(f"log.{n // 100:03}", n % 100, changed_at, op, *old_row, *new_row)
        )
    return log


def shuffle_with_duplicates(log):
    """Return a shuffled copy of the log with every ninth change duplicated."""
    return random.Random(8).sample(log + log[::9], len(log) + len(log[::9]))


def replay(rows, log):
    table = {row[0]: (*row, "backup") for row in rows}
    for change in log:
        if change.op in ("delete", "update"):
            table.pop(change.old_id, None)
        if change.op in ("insert", "update") and change.new_id is not None:
            table[change.new_id] = (*change[7:], "log")
    return table.values()


def test_recovery_replays_from_log_position_until_cutoff_time(spark, tmp_path):
    log = generate_change_log()
    start = LogPosition("log.001", 50)
    cutoff = START + timedelta(minutes=300)
    applicable = [
        change for change in log if change[:2] >= start and change.changed_at < cutoff
    ]
    target = StoredTable(spark, tmp_path)
    backup_df = create_df(spark, FILMS, FILM_COLUMNS)
    changes_df = create_df(spark, shuffle_with_duplicates(log), LOG_COLUMNS)

    assert_rows(
        recover_table(backup_df, start, changes_df, "film_id", cutoff, target),
        replay(FILMS, applicable),
    )
    assert get_last_applied_position(target) == applicable[-1][:2]

    assert_rows(
        recover_table(backup_df, None, changes_df, "film_id", cutoff, target),
        replay(FILMS, []),
    )
    assert get_last_applied_position(target) is None


def test_search_copy_sync_ignores_changes_to_or_from_null_and_is_idempotent(
    spark, tmp_path
):
    def should_apply(change):
        pairs = zip(change[4:7], change[7:], strict=True)
        return change.op != "update" or any(
            None not in p and p[0] != p[1] for p in pairs
        )

    log = generate_change_log()
    expected = [row[:3] for row in replay(FILMS, filter(should_apply, log))]
    search_copy = StoredTable(spark, tmp_path)
    film_text.create_copy(search_copy, create_df(spark, FILMS, FILM_COLUMNS))
    for _ in range(2):
        assert_rows(
            film_text.sync_copy(
                search_copy, create_df(spark, shuffle_with_duplicates(log), LOG_COLUMNS)
            ),
            expected,
        )


def test_cascade_follows_long_cyclic_key_update_chains(spark):
    log = generate_change_log()
    for n in range(70):
        old_id, new_id = 110 + n % 3, 110 + (n + 1) % 3
        log.append(
            Change(
                "log.900", n, START, "update", old_id, None, None, new_id, None, None
            )
        )

    def resolve_key(film_id):
        n_updates = 0
        for change in log:
            if change.old_id != film_id:
                continue
            if change.op == "delete":
                return film_id, n_updates, True
            if change.op == "update" and change.new_id not in (None, film_id):
                film_id, n_updates = change.new_id, n_updates + 1
        return film_id, n_updates, False

    copies = [(n, n % 115) for n in range(300)]
    child_df = create_df(spark, copies, "copy_id bigint, film_id bigint")
    cascaded_df = cascade(
        child_df,
        "copy_id",
        create_df(spark, shuffle_with_duplicates(log), LOG_COLUMNS),
        "film_id",
    )
    assert_rows(
        cascaded_df,
        [(copy_id, film_id, *resolve_key(film_id)) for copy_id, film_id in copies],
    )


def test_find_position_at_orders_by_log_position_not_timestamp(spark):
    log = generate_change_log()
    timestamp = START + timedelta(minutes=250)
    changes_df = create_df(spark, shuffle_with_duplicates(log), LOG_COLUMNS)
    assert find_position_at(changes_df, timestamp) == next(
        c[:2] for c in log if c.changed_at >= timestamp
    )
    assert find_position_at(changes_df, START + timedelta(days=9)) is None


def test_formats_and_parses_position_file():
    formatted = format_position(LogPosition("binlog.000008", 0))
    assert formatted == (
        "Master File: binlog.000008\nMaster Position:  0\nBinlog Do DB:  \nBinlog Ignore DB:  \n"
    )
    assert parse_position(formatted.split("\n")) == ("binlog.000008", 0)
    assert parse_position(format_position(None).split("\n")) is None
    assert parse_position(["Master File: a", "Master Position: 1x"]) is None
    assert parse_position(
        ["Master Position: 1", "Master File: a", "Master File: b"]
    ) == ("a", 1)
