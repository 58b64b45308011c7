"""Spark job that renders rows as SQL and writes them to data files.

Rows are rendered map-side, shuffled once into one partition per file and sorted by key. A window
over each file then flags the first and last row of every statement. Each input row remains one
output row, so no chunk or statement is ever fully materialized in memory.
"""

import re
from collections.abc import Sequence
from itertools import groupby, pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from rowcask.dump.layout import KEYLESS_ROUTING_HASH, DataFile, bad_key_error
from rowcask.dump.options import DumpOptions
from rowcask.dump.packing import split_into_statements
from rowcask.functions import dump_format
from rowcask.functions.constants import lookup_by_index, text
from rowcask.functions.literals import count_non_finite, tuple_text
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import ordinal_to_literal
from rowcask.operators.frames import union_all
from rowcask.operators.slices import Slices
from rowcask.plans.chunks import (
    chunk_seq_expr,
    is_chunk_end_expr,
    key_ordinal_expr,
    chunk_position_expr,
)
from rowcask.sources.snapshot import TableSnapshot
from rowcask.storage.workspace import observe_metrics

# Hadoop's names for the gzip levels 1 to 9.
_GZIP_LEVELS = (
    "BEST_SPEED",
    "TWO",
    "THREE",
    "FOUR",
    "FIVE",
    "SIX",
    "SEVEN",
    "EIGHT",
    "BEST_COMPRESSION",
)

_FILE_WINDOW = "OVER (PARTITION BY file_no ORDER BY key)"

# The v2 committer moves each file into place on task commit, so it survives an interrupted job.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_DUPLICATE_KEY_MESSAGE = "a key repeats in data file "


def write_data_files(
    spark: SparkSession,
    tables: Sequence[TableSnapshot],
    files: Sequence[DataFile],
    options: DumpOptions,
    path: str,
) -> int:
    """Write each ``files[n]`` as the only file in the partition directory ``path/file_no=n``.

    Returns:
        The number of NaN or infinite values that were written as null.

    Raises:
        IntegrityError: A table contains a duplicate key.
    """
    routed_rows = _route_rows_to_files(spark, tables, files).repartitionById(
        len(files), "file_no"
    )
    lines = _render_lines(routed_rows, _FileConstants(tables, files, options), options)
    lines, observation = observe_metrics(lines, n_not_finite="sum(n_not_finite)")
    writer = (
        lines.sortWithinPartitions("file_no", "key").select("file_no", "line").write
    )
    if options.compress:
        level = _GZIP_LEVELS[options.compression_level - 1]
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", level
        )
    try:
        writer.options(**_COMMITTER_V2_OPTIONS).partitionBy("file_no").text(path)
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(f"{_DUPLICATE_KEY_MESSAGE}([0-9]+)", str(error)):
            raise bad_key_error(tables[files[int(match[1])].table_no]) from error
        raise
    return observation.get["n_not_finite"] or 0


def count_non_finite_in_files(
    spark: SparkSession, tables: Sequence[TableSnapshot], files: Sequence[DataFile]
) -> int:
    """Return the same count as :func:`write_data_files`, reading only key and floating-point columns."""
    return (
        _route_rows_to_files(spark, tables, files)
        .selectExpr("sum(n_not_finite)")
        .first()[0]
        or 0
    )


def _route_rows_to_files(
    spark: SparkSession, tables: Sequence[TableSnapshot], files: Sequence[DataFile]
) -> DataFrame:
    """Render only the rows that belong to ``files``, with each row's file index as ``file_no``."""
    tuples = union_all(
        _render_rows(spark, table_no, tables[table_no], list(table_files))
        for table_no, table_files in groupby(files, key=lambda file: file.table_no)
    )
    boundaries = [
        {"table_no": file.table_no, "route": file.start} for file in files[1:]
    ]
    file_slices = Slices(
        ("table_no", "route"), "struct<table_no: int, route: bigint>", boundaries
    )
    routed_rows = file_slices.assign(tuples, "file_no")
    if all(a.table_no != b.table_no or a.end == b.start for a, b in pairwise(files)):
        return routed_rows
    # Filter out rows in the gaps between these files; they belong to files already written.
    end_expr = lookup_by_index([file.end for file in files], "bigint", "file_no")
    return routed_rows.where(f"(route >= {end_expr}) IS NOT TRUE")


class _FileConstants:
    """Expressions for per-file constants, looked up by ``file_no``."""

    def __init__(
        self,
        tables: Sequence[TableSnapshot],
        files: Sequence[DataFile],
        options: DumpOptions,
    ):
        table_numbers = list(dict.fromkeys(file.table_no for file in files))
        job_tables = [tables[table_no] for table_no in table_numbers]
        table_index = lookup_by_index(
            [table_numbers.index(file.table_no) for file in files], "int", "file_no"
        )
        use_statements = [
            dump_format.use_statement(t.schema) if options.use_database else ""
            for t in job_tables
        ]
        insert_lines = [
            dump_format.insert_line(t.name, options.replace_rows) for t in job_tables
        ]
        headers = [
            None if t.key else dump_format.single_header(t.schema, t.name)
            for t in job_tables
        ]
        first_ranks = [
            file.first_seq * options.chunk_size + min(file.first_seq, 1)
            for file in files
        ]

        self.use = lookup_by_index(use_statements, "string", table_index)
        self.insert = lookup_by_index(insert_lines, "string", table_index)
        self.single_header = lookup_by_index(headers, "string", table_index)
        self.first_rank = lookup_by_index(first_ranks, "bigint", "file_no")
        self.lo = lookup_by_index([file.lo for file in files], "bigint", "file_no")


def _render_rows(
    spark: SparkSession, table_no: int, table: TableSnapshot, files: Sequence[DataFile]
) -> DataFrame:
    """Render the rows of ``files`` as tuples, with a sort ``key`` and a ``route`` for partitioning."""
    df = table.rows(spark)
    if table.key is None:
        # The synthetic key only orders rows after the shuffle; it never affects partitioning.
        key_expr = "monotonically_increasing_id()"
        route_expr = KEYLESS_ROUTING_HASH
        range_expr, bound_type = route_expr, LongType()
    else:
        key_expr = route_expr = key_ordinal_expr(df, table.key)
        range_expr = quote_name(table.key)
        bound_type = df.schema[table.key].dataType
    if table.is_text:
        tuple_expr, non_finite_expr = "tuple_text", "0"
    else:
        tuple_expr = tuple_text(table.columns)
        non_finite_expr = count_non_finite(table.columns)
    df = df.where(f"{range_expr} >= {ordinal_to_literal(files[0].start, bound_type)}")
    if files[-1].end is not None:
        df = df.where(f"{range_expr} < {ordinal_to_literal(files[-1].end, bound_type)}")
    return df.selectExpr(
        f"{table_no} AS table_no",
        f"{route_expr} AS route",
        f"{key_expr} AS key",
        f"{tuple_expr} AS tuple",
        f"{non_finite_expr} AS n_not_finite",
    )


def _render_lines(
    tuples: DataFrame, file_constants: _FileConstants, options: DumpOptions
) -> DataFrame:
    """Render each tuple with any leading settings and headers, and its trailing separator."""
    chunk_size = options.chunk_size
    ranked_rows = tuples.selectExpr(
        "file_no",
        "key",
        "tuple",
        "n_not_finite",
        f"{file_constants.first_rank} + row_number() {_FILE_WINDOW} - 1 AS rank",
        f"lag(key) {_FILE_WINDOW} AS previous_key",
        f"lead(key) {_FILE_WINDOW} IS NULL AS ends_file",
        f"lead(key, {chunk_size}) {_FILE_WINDOW} AS first_chunk_hi",
        f"lead(key, {chunk_size - 1}) {_FILE_WINDOW} AS later_chunk_hi",
    ).selectExpr(
        "*",
        f"{chunk_seq_expr('rank', chunk_size)} AS seq",
        f"{chunk_position_expr('rank', chunk_size)} AS position",
        f"ends_file OR {is_chunk_end_expr('rank', chunk_size)} AS ends_chunk",
    )

    lo_expr = f"coalesce(previous_key + 1, {file_constants.lo})"
    hi_expr = "IF(seq = 0, first_chunk_hi, later_chunk_hi)"
    comment_expr = f"""coalesce(
        {file_constants.single_header},
        IF(position = 0,
           {dump_format.range_header("seq", lo_expr, hi_expr)},
           {dump_format.statement_label("seq", "stmt")}))"""
    prefix_expr = f"""concat(
        IF(rank = {file_constants.first_rank}, {text(dump_format.DATA_FILE_SETTINGS)}, ''),
        IF(position = 0, {file_constants.use}, ''),
        {comment_expr},
        {file_constants.insert})"""
    line_expr = f"concat(IF(opens, {prefix_expr}, ''), tuple, IF(closes, ';', ','))"
    error_expr = f"raise_error(concat({text(_DUPLICATE_KEY_MESSAGE)}, file_no))"
    return _with_statement_boundaries(ranked_rows, file_constants, options).selectExpr(
        "file_no",
        "key",
        "n_not_finite",
        f"IF(key = previous_key, {error_expr}, {line_expr}) AS line",
    )


def _with_statement_boundaries(
    ranked_rows: DataFrame, file_constants: _FileConstants, options: DumpOptions
) -> DataFrame:
    """Add the per-chunk statement number ``stmt`` and the boundary flags ``opens`` and ``closes``."""
    max_rows = options.rows_per_statement
    if options.max_statement_bytes is not None:
        rows_with_lengths = ranked_rows.selectExpr(
            "*",
            f"octet_length({file_constants.insert}) - 1 AS empty_bytes",
            "octet_length(tuple) + 2 AS row_bytes",
            f"lead(octet_length(tuple) + 2, 1, 0) {_FILE_WINDOW} AS next_row_bytes",
        )
        return split_into_statements(
            rows_with_lengths, options.max_statement_bytes, max_rows
        )
    return ranked_rows.selectExpr(
        "*",
        f"position div {max_rows} AS stmt",
        f"position % {max_rows} = 0 AS opens",
        f"ends_chunk OR (position + 1) % {max_rows} = 0 AS closes",
    )
