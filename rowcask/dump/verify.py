"""Verify a dump against the digests recorded at write time, without reading the source."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rowcask.dump.digests import (
    FILE_DIGEST_EXPR,
    PART_DIGEST_EXPRS,
    TUPLE_DIGEST_EXPRS,
    PART_AGGREGATES,
    RECORD_AGGREGATES,
)
from rowcask.dump.folder import DumpFolder
from rowcask.dump.reader import read_records, read_sql_files, explode_tuples
from rowcask.functions.constants import text
from rowcask.functions.dump_format import STATEMENT_TERMINATOR, parse_chunk_seq
from rowcask.operators.frames import aggregate, create_small_df
from rowcask.parallel import parallel_map


def verify_dump(spark: SparkSession, path: str) -> DataFrame:
    """Verify every line of every SQL file in a complete dump: settings, statements and definitions.

    Use :func:`verify_files` to find which chunks of a corrupt data file are affected.

    Returns:
        A DataFrame with ``file_name`` and ``status``: ``ok``, ``missing``, ``unreadable`` if the
        read fails, ``altered``, or ``unlisted`` for a file that the dump did not write.
    """
    dump = DumpFolder(spark, path)
    dump.require_complete()
    expected_digests = dict(dump.file_table.read().collect())
    actual_digests = dict(
        compute_file_digests(
            spark, dump.folder.root, ignoreCorruptFiles="true"
        ).collect()
    )
    existing_files = {
        name for name in dump.folder.names() if name.endswith((".sql", ".sql.gz"))
    }

    def get_file_status(name: str) -> str:
        if name not in expected_digests:
            return "unlisted"
        if name not in existing_files:
            return "missing"
        if actual_digests.get(name) == expected_digests[name]:
            return "ok"
        try:
            compute_file_digests(
                spark, dump.folder.path(name), ignoreCorruptFiles="false"
            ).collect()
        except Py4JJavaError:
            return "unreadable"
        return "altered"

    file_names = sorted({*expected_digests, *existing_files})
    statuses = parallel_map(
        spark,
        lambda name: {"file_name": name, "status": get_file_status(name)},
        file_names,
    )
    return create_small_df(spark, statuses, "file_name string, status string")


def compute_file_digests(
    spark: SparkSession, path: str, **reader_options: str
) -> DataFrame:
    """Return each SQL file's ``file_name`` and a ``digest`` of its size and all its statements."""
    agg_exprs = (
        f"{agg_expr} AS {name}" for name, agg_expr in RECORD_AGGREGATES.items()
    )
    file_stats = aggregate(
        read_sql_files(spark, path, **reader_options), ["file_name"], *agg_exprs
    )
    return aggregate(file_stats, ["file_name"], FILE_DIGEST_EXPR)


def verify_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Compare each chunk's tuples in ``folder`` against the manifest.

    Missing files, truncated files and corrupt gzip streams do not fail the job; their chunks report
    fewer rows. Tuples are aggregated map-side, so only one row per statement is shuffled.

    Returns:
        A DataFrame with ``stem`` (the ``schema.table``), ``seq``, ``expected_rows``, ``found_rows``
        and ``status``: ``ok``, ``count`` if the row counts differ, ``content`` if only the
        checksums differ, or ``unlisted`` for a chunk that is not in the manifest.
    """
    expected = manifest.selectExpr(
        "stem", "seq", f"struct({', '.join(PART_AGGREGATES)}) AS expected"
    )
    actual = aggregate(
        _compute_statement_digests(manifest.sparkSession, folder),
        ["stem", "seq"],
        f"struct({', '.join(PART_DIGEST_EXPRS)}) AS found",
    )
    return expected.join(actual, ["stem", "seq"], "full").selectExpr(
        "stem",
        "seq",
        "coalesce(expected.n_rows, 0) AS expected_rows",
        "coalesce(found.n_rows, 0) AS found_rows",
        """CASE WHEN expected IS NULL THEN 'unlisted'
                WHEN expected = found THEN 'ok'
                WHEN expected.n_rows = found.n_rows THEN 'content'
                ELSE 'count' END AS status""",
    )


def _compute_statement_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute digests for each run of tuples, taking its chunk from the nearest preceding comment.

    Corruption can remove the semicolon between two statements or insert one mid-statement. Records
    are therefore also split at comments, and ``seq`` is forward-filled for fragments without one.
    """
    fragment_expr = (
        f"explode(split(concat(record, ';'), {text(r'\n(?=-- )')})) AS statement"
    )
    first_line_expr = "substring_index(statement, '\\n', 1)"
    fragments = (
        read_records(spark, folder, ignoreCorruptFiles="true")
        .selectExpr("file_name", "stem", "split_start", fragment_expr)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS piece_no",
            f"{parse_chunk_seq(first_line_expr)} AS own_seq",
        )
    )
    digests = aggregate(
        explode_tuples(fragments),
        ["file_name", "stem", "split_start", "piece_no", "own_seq"],
        *TUPLE_DIGEST_EXPRS,
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY split_start, piece_no)"
    return digests.selectExpr("*", f"last(own_seq, true) {file_window} AS seq")
