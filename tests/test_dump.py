"""Tests for dump output and recovery from interrupted runs."""

import gzip
import math
import random
import sqlite3
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from rowcask import (
    DumpFolder,
    DumpJob,
    DumpOptions,
    ParquetSource,
    TableSelection,
    run_dump,
)
from rowcask.dump import job
from rowcask.dump.chunk_text import render_chunks
from rowcask.dump.incremental import dump_increment, read_high_water_marks
from rowcask.errors import (
    IncompleteDumpError,
    IntegrityError,
    KeylessTableError,
    OptionError,
)
from rowcask.operators.slices import Slices
from rowcask.restore.database import apply_increment, read_dumped_table, restore_dump
from rowcask.storage.folder import Folder
from tests.support import assert_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("tiny_data_files")

SETTINGS = (
    "SET NAMES utf8mb4;\nSET TIME_ZONE='+00:00';\nSET UNIQUE_CHECKS=0;\n"
    "SET FOREIGN_KEY_CHECKS=0;\nSET SQL_MODE='NO_AUTO_VALUE_ON_ZERO';\n"
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def out(tmp_path):
    return tmp_path / "dump"


@pytest.fixture
def source_of(spark, tmp_path):
    """Provide a function that appends rows to ``db.t`` and returns its ``ParquetSource``."""

    def append(df, key="id"):
        df.write.mode("append").parquet(f"{tmp_path}/source/t.parquet")
        return ParquetSource(spark, f"{tmp_path}/source", "db", {"t": key})

    return append


def read_data_files(folder):
    """Concatenate all data files in numeric order, stripping each file's settings header."""
    files = sorted(
        folder.glob("db.t-thread*"), key=lambda file: (len(file.name), file.name)
    )
    contents = [file.read_bytes() for file in files]
    texts = [(gzip.decompress(c) if c[0] == 0x1F else c).decode() for c in contents]
    assert all(text.startswith(SETTINGS) for text in texts)
    return "".join(text.removeprefix(SETTINGS) for text in texts)


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def read_dumped_rows(dump):
    return read_dumped_table(dump, dump.tables[0])


def test_writes_expected_data_and_definition_sql(spark, source_of, out):
    rows = [(9, None), (-4, "it's"), (0, ""), (5, "a\nb"), (7, "x")]
    df = create_df(spark, rows, "id int, s string")
    run_dump(spark, source_of(df), DumpOptions(out, chunk_size=2, add_drop_table=True))
    assert read_data_files(out) == (
        "USE `db`;\n-- Chunk 0 - from -4 to 5\nINSERT INTO `t` VALUES \n"
        "(-4,'it\\'s'),\n(0,''),\n(5,'a\\nb');\n"
        "USE `db`;\n-- Chunk 1 - from 6 to 9\nINSERT INTO `t` VALUES \n(7,'x'),\n(9,NULL);\n"
    )
    assert (out / "db.t-definition.sql").read_text() == (
        "USE `db`;\n/*!40101 SET NAMES binary*/;\n/*!40014 SET FOREIGN_KEY_CHECKS=0*/;\n"
        "DROP TABLE IF EXISTS `t`;\n"
        "CREATE TABLE `t` (\n  `id` int NOT NULL,\n  `s` longtext NULL,\n"
        "  PRIMARY KEY (`id`)\n) ENGINE=InnoDB DEFAULT CHARSET=utf8mb4;\n"
    )


@pytest.mark.parametrize("chunk_size", [1, 7])
def test_data_files_match_rendered_chunks(spark, source_of, out, chunk_size):
    df = create_df(
        spark, zip(random.Random(10).sample(range(-999, 9999), 500)), "id bigint"
    )
    run_dump(spark, source_of(df), DumpOptions(out, chunk_size=chunk_size))
    chunks = sorted(render_chunks(df, "db", "t", "id", chunk_size).collect())
    assert read_data_files(out) == "".join(chunk.chunk_text for chunk in chunks)


def test_compressed_dump_with_small_statements_loads_into_sqlite(spark, source_of, out):
    df = spark.range(-20, 100).selectExpr(
        "id", "binary(string(id)) AS b", "id / 8 AS d"
    )
    options = DumpOptions(
        out, chunk_size=50, statement_size=20, compress=True, use_database=False
    )
    dump = DumpJob(spark, source_of(df), options).run()
    assert all(file.name.endswith(".sql.gz") for file in out.glob("db.*"))
    assert "USE" not in dump.read_text("db.t-definition.sql")
    statements = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 0)]
    assert_rows(dump.statements(), statements, "seq", "stmt")
    connection = sqlite3.connect(":memory:")
    connection.executescript("CREATE TABLE t (id, b, d);" + read_data_files(out))
    assert_rows(df, connection.execute("SELECT * FROM t"))
    connection.close()


@pytest.mark.parametrize(("size", "sizes"), [(None, [4, 3]), (0, [3, 1, 3])])
def test_statement_size_zero_is_chunk_size_none_is_whole_chunk(
    spark, source_of, out, size, sizes
):
    run_dump(
        spark,
        source_of(spark.range(7)),
        DumpOptions(out, chunk_size=3, statement_size=size),
    )
    assert [
        statement.count("(") for statement in read_data_files(out).split("INSERT")[1:]
    ] == sizes


def test_higher_compression_level_reduces_file_size(spark, source_of, out):
    source = source_of(
        spark.range(20_000).selectExpr("id", "repeat(string(id % 977), 9) AS s")
    )
    sizes = []
    for level in (1, 9):
        options = DumpOptions(out / str(level), compress=True, compression_level=level)
        run_dump(spark, source, options)
        sizes.append(
            sum(file.stat().st_size for file in out.glob(f"{level}/db.t-thread*"))
        )
    assert sizes[1] < 0.95 * sizes[0]


def test_rows_are_batched_up_to_max_statement_bytes(spark, source_of, out, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(11)
    rows = [(n, "é" * rng.choice([0, 5, 20, 200])) for n in range(400)]
    options = DumpOptions(out, chunk_size=30, max_statement_bytes=150)
    dump = DumpJob(
        spark, source_of(create_df(spark, rows, "id int, s string")), options
    ).run()

    expected = []
    for n, value in rows:
        seq, row = max(n - 1, 0) // 30, f"({n},'{value}')"
        same_chunk = expected and expected[-1][0] == seq
        extended_sql = f"{expected[-1][2][:-1]},\n{row};" if same_chunk else None
        if extended_sql and len(extended_sql.encode()) <= 150:
            expected[-1][2] = extended_sql
        else:
            stmt = expected[-1][1] + 1 if same_chunk else 0
            expected.append([seq, stmt, f"INSERT INTO `t` VALUES \n{row};"])
    assert_rows(dump.statements(), expected, "seq", "stmt", "statement")


def test_keyless_table_duplicates_are_preserved_and_spread_across_files(
    spark, source_of, out
):
    df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id % 1000) AS n"
    )
    source = source_of(df, key=None)
    with pytest.raises(KeylessTableError, match="`db`.`t`"):
        run_dump(spark, source, DumpOptions(out))
    assert not out.exists()

    dump = DumpJob(spark, source, DumpOptions(out, keyless_policy="single-chunk")).run()
    assert collect_rows(read_dumped_rows(dump)) == collect_rows(df)
    text = read_data_files(out)
    assert text.count("-- Single chunk on `db`.`t`\nINSERT") == text.count("INSERT") > 1
    assert max(collect_rows(dump.tuples(), "file_name").values()) < 3000


@pytest.mark.parametrize("key", ["id", None])
def test_highly_compressible_rows_stay_within_file_size_limit(
    spark, source_of, out, key
):
    timestamp_exprs = [
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' AS time_{n}" for n in range(4)
    ]
    df = spark.range(40_000).selectExpr(
        key or "id % 2 AS id", "string(NULL) AS note", *timestamp_exprs
    )
    max_bytes = 2**19
    options = DumpOptions(
        out,
        chunk_size=100,
        keyless_policy="single-chunk",
        source_bytes_per_file=max_bytes,
    )
    dump = DumpJob(spark, source_of(df, key), options).run()
    assert dump.tables[0].n_bytes < max_bytes
    assert 2 * max(file.stat().st_size for file in out.glob("db.t-thread*")) < max_bytes
    assert collect_rows(read_dumped_rows(dump)) == collect_rows(df)


def test_resumes_small_keyless_table_of_duplicate_rows(spark, source_of, out):
    source = source_of(
        spark.range(9, numPartitions=1).selectExpr("'same' AS s"), key=None
    )
    options = DumpOptions(out, chunk_size=1, keyless_policy="single-chunk")
    assert not DumpJob(spark, source, options).run(max_files=1).is_complete()
    assert_rows(
        read_dumped_rows(DumpJob(spark, source, options).run()), [("same",)] * 9
    )


def test_source_columns_do_not_collide_with_internal_columns(spark, source_of, out):
    columns = [
        "key",
        "route",
        "tuple",
        "table_no",
        "tokens",
        "value",
        "tuple_text",
        "seq",
    ]
    df = spark.range(30).selectExpr(
        *(f"{n} - id AS {name}" for n, name in enumerate(columns))
    )
    dump = DumpJob(
        spark, source_of(df, key="seq"), DumpOptions(out, chunk_size=4)
    ).run()
    assert collect_rows(read_dumped_rows(dump)) == collect_rows(df)


def test_empty_table_writes_only_definition_file(spark, source_of, out):
    assert run_dump(spark, source_of(spark.range(0)), DumpOptions(out)).isEmpty()
    assert [file.name for file in out.glob("*.sql")] == ["db.t-definition.sql"]


def test_non_finite_values_are_counted_and_logged(spark, source_of, out, caplog):
    df = create_df(
        spark, [(1, math.nan), (2, 0.5), (3, math.inf), (4, None)], "id int, d double"
    )
    assert DumpJob(spark, source_of(df), DumpOptions(out)).run().n_not_finite() == 2
    assert "2 values were NaN or infinite" in caplog.text


@pytest.mark.parametrize(
    "wrong",
    [
        {"destination": ""},
        {"chunk_size": 0},
        {"keyless_policy": "skip"},
        {"compression_level": 0},
        {"compression_level": 10},
        {"statement_size": -1},
        {"max_statement_bytes": 0},
        {"files_per_commit": 0},
    ],
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(OptionError):
        DumpOptions(**{"destination": "somewhere", **wrong})


def test_dry_run_counts_chunks_and_writes_nothing(spark, source_of, out):
    source = source_of(spark.range(21))
    options = DumpOptions(out, chunk_size=10)
    counts_df = run_dump(spark, source, options, dry_run=True)
    assert_rows(counts_df, [("db", "t", "id", 21, 2, "   2 -> `db`.`t`")])
    with pytest.raises(OptionError):
        run_dump(spark, source, options, dry_run=True, execute=True)
    with pytest.raises(OptionError, match="db.gone"):
        run_dump(
            spark, source, DumpOptions(out, TableSelection.parse(tables="db.gone"))
        )
    assert not out.exists()


@pytest.mark.parametrize("ids", [[1, 2, 2, 3], [None, 1, 2], [1, 1, 2]])
def test_null_or_duplicate_declared_key_fails_before_writing_rows(
    spark, source_of, out, ids
):
    source = source_of(create_df(spark, zip(ids), "id int"))
    with pytest.raises(IntegrityError, match="null or repeats"):
        run_dump(spark, source, DumpOptions(out, chunk_size=1))
    assert not list(out.glob("*.sql"))


def test_planning_reads_source_once(spark, source_of, out, tmp_path, monkeypatch):
    source = source_of(spark.range(25))
    original_sample = Slices.sample

    def sample_then_move_source(*args):
        slices = original_sample(*args)
        (tmp_path / "source").rename(tmp_path / "hidden")
        return slices

    monkeypatch.setattr(Slices, "sample", sample_then_move_source)
    plan_df = DumpJob(
        spark, source, DumpOptions(out, chunk_size=10)
    ).dump.plan_table.read()
    assert_rows(
        plan_df, [(0, 0, 10), (1, 11, 20), (2, 21, 24)], "seq", "min_key", "max_key"
    )


@pytest.mark.parametrize("ids", [[], [1, 2, 3], [1, None, 3], [1, 2, 2, 3]])
def test_planning_unpersists_keys_on_success_and_failure(spark, source_of, out, ids):
    source = source_of(create_df(spark, zip(ids), "id int"))
    cached = spark._jsc.getPersistentRDDs()
    is_valid = len(set(ids) - {None}) == len(ids)
    with (
        nullcontext()
        if is_valid
        else pytest.raises(IntegrityError, match="null or repeats")
    ):
        DumpJob(spark, source, DumpOptions(out, chunk_size=1))
    assert set(spark._jsc.getPersistentRDDs()) <= set(cached)


def test_rejects_destination_containing_another_backup(spark, source_of, out):
    out.mkdir()
    (out / "db.t-thread0.sql").write_text("(1);\n")
    with pytest.raises(OptionError, match="another backup"):
        run_dump(spark, source_of(spark.range(3)), DumpOptions(out))


def test_resume_reuses_snapshot_and_does_not_rewrite_committed_files(
    spark, source_of, out
):
    source = source_of(spark.range(0, 400, 2))
    options = DumpOptions(out, chunk_size=10)
    partial_dump = DumpJob(spark, source, options).run(max_files=3)
    mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(out).items()
        if file.suffix == ".sql"
    }
    assert len(mtimes) == 3
    with pytest.raises(IncompleteDumpError):
        partial_dump.manifest()
    with pytest.raises(OptionError, match="chunk_size"):
        DumpJob(spark, source, DumpOptions(out, chunk_size=11))
    with pytest.raises(OptionError, match="selection"):
        DumpJob(
            spark,
            source,
            DumpOptions(out, TableSelection.parse("other"), chunk_size=10),
        )

    source_of(spark.range(1, 400, 2))
    dump = DumpJob(spark, source, options).run()
    assert_rows(read_dumped_rows(dump), zip(range(0, 400, 2)))
    assert mtimes.items() <= get_file_mtimes(out).items()
    assert [commit.run_no for commit in dump.commits()] == [1, 2]

    final_mtimes = get_file_mtimes(out)
    DumpJob(spark, source, options).run()
    assert get_file_mtimes(out) == final_mtimes


@pytest.mark.parametrize("key", ["id", None])
def test_writes_rows_exactly_once_after_crash_at_each_step(
    spark, source_of, out, monkeypatch, key
):
    source = source_of(spark.range(300), key)
    options = DumpOptions(out, chunk_size=10, keyless_policy="single-chunk")
    original_rename = Folder.rename

    def rename_or_crash(folder, src, dst):
        return (
            stop() if dst == "db.t-thread1.sql" else original_rename(folder, src, dst)
        )

    for cls, method_name, replacement in [
        (DumpFolder, "record_start", stop),
        (DumpFolder, "record_commit", stop),
        (Folder, "rename", rename_or_crash),
        (DumpFolder, "record_completion", stop),
    ]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(cls, method_name, replacement)
            run_dump(spark, source, options)
        assert not DumpFolder(spark, out).is_complete()
    assert_rows(
        read_dumped_rows(DumpJob(spark, source, options).run()), zip(range(300))
    )


def test_resume_after_cancellation_reuses_complete_staged_files(spark, source_of, out):
    df = spark.range(12_000).selectExpr(
        "id", "IF(id % 100 = 0, double('NaN'), 0.5) AS d"
    )
    source = source_of(df)
    options = DumpOptions(out, chunk_size=100, source_bytes_per_file=1)
    initial_job = DumpJob(spark, source, options)
    with ThreadPoolExecutor(1) as pool, pytest.raises(Py4JJavaError, match="cancelled"):
        future = pool.submit(initial_job.run)
        while (
            not future.done() and len(list(out.glob("_staging*/file_no=*/part-*"))) < 5
        ):
            time.sleep(0.005)
        spark.sparkContext.cancelAllJobs()
        future.result()
    # Tasks can finish in any order, so delete one complete file to guarantee a gap.
    missing_file, *staged_files = sorted(out.glob("_staging*/file_no=*/part-*"))[1:]
    missing_file.unlink()
    written = {(file.stat().st_ino, file.stat().st_mtime_ns) for file in staged_files}

    resumed_job = DumpJob(spark, source, options)
    assert 0 < len(resumed_job.pending_files()) < 120 - len(staged_files)
    dump = resumed_job.run()
    assert written < {
        (file.stat().st_ino, file.stat().st_mtime_ns) for file in out.glob("*.sql")
    }
    assert_rows(read_dumped_rows(dump), zip(range(12_000)), "id")
    assert dump.n_not_finite() == 120


def test_resume_rejects_overwritten_source(spark, source_of, out, tmp_path):
    source = source_of(spark.range(50))
    DumpJob(spark, source, DumpOptions(out))
    spark.range(50).write.mode("overwrite").parquet(f"{tmp_path}/source/t.parquet")
    with pytest.raises(IntegrityError, match="`db`.`t`"):
        DumpJob(spark, source, DumpOptions(out))


def test_dump_with_truncated_file_is_not_marked_complete(spark, source_of, out):
    source = source_of(spark.range(100))
    options = DumpOptions(out, chunk_size=10)
    DumpJob(spark, source, options).run(max_files=1)
    (out / "db.t-thread0.sql").write_text("")
    with pytest.raises(IntegrityError, match="differ from the plan"):
        run_dump(spark, source, options)
    assert not DumpFolder(spark, out).is_complete()


def test_dumps_multiple_partitioned_tables_with_inferred_keys(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(job, "TABLES_PER_JOB", 2)
    df = spark.range(30).selectExpr("id % 2 AS twice", "id", "int(id % 3) AS part")
    for name in "abc":
        df.write.partitionBy("part").parquet(f"{tmp_path}/source/{name}.parquet")
    options = DumpOptions(out, chunk_size=10, files_per_commit=4)
    dump = DumpJob(
        spark, ParquetSource(spark, f"{tmp_path}/source", "db"), options
    ).run()
    assert [table.key for table in dump.tables] == ["id"] * 3
    assert len(dump.commits()) == 3
    assert all(
        collect_rows(read_dumped_table(dump, table)) == collect_rows(df)
        for table in dump.tables
    )


def test_incremental_dump_continues_from_high_water_mark(spark, tmp_path, monkeypatch):
    def create_source(name, rows):
        data = [
            (n, value, day and datetime(2024, 1, day, tzinfo=UTC))
            for n, value, day in rows
        ]
        df = create_df(spark, data, "id int, value string, last_update timestamp")
        df.write.parquet(f"{tmp_path}/{name}/t.parquet")
        return ParquetSource(spark, f"{tmp_path}/{name}", "db", {"t": "id"})

    before = create_source(
        "before", [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", None)]
    )
    after = create_source(
        "after", [(1, "a", 1), (2, "B", 5), (3, "c", 3), (4, "D", None), (5, "e", 4)]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DumpFolder, "record_completion", stop)
        dump_increment(spark, before, DumpOptions(tmp_path / "0"), since={})
    with pytest.raises(IncompleteDumpError):
        read_high_water_marks(DumpFolder(spark, tmp_path / "0"))

    first = dump_increment(spark, before, DumpOptions(tmp_path / "0"), since={})
    second = dump_increment(
        spark, after, DumpOptions(tmp_path / "1"), read_high_water_marks(first)
    )
    assert read_high_water_marks(second) == {"db.t": datetime(2024, 1, 5, tzinfo=UTC)}
    assert "\nREPLACE INTO `t` VALUES \n(2,'B'," in read_data_files(tmp_path / "1")

    with pytest.raises(OptionError, match="incremental"):
        restore_dump(spark, tmp_path / "1", tmp_path / "tables")
    restore_dump(spark, tmp_path / "0", tmp_path / "tables")
    merged_df = apply_increment(spark, tmp_path / "1", tmp_path / "tables")["db.t"]
    actions = ["kept", "updated", "unchanged", "updated", "inserted"]
    assert_rows(merged_df, zip("aBcDe", actions, strict=True), "value", "action")
