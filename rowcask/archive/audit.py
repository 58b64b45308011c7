"""Audit the contents and integrity of backups using only their files."""

from pyspark.sql import DataFrame

from rowcask.archive.lines import (
    DEFINITION_TABLE_NAME,
    IS_DEFINITION_FILE,
    IS_RANGE_HEADER,
    IS_SINGLE_HEADER,
    IS_TUPLE_LINE,
    LINE_KEY_COLUMNS,
    RANGE_HEADER_FIELDS,
    select_data_lines,
    parse_chunk_ranges,
)
from rowcask.archive.tuples import Archive
from rowcask.functions.dump_format import (
    SINGLE_CHUNK_SEQ,
    data_file_table,
    is_data_file,
)
from rowcask.functions.parsing import first_token
from rowcask.operators.frames import aggregate
from rowcask.operators.ordered import with_nearest_non_null
from rowcask.storage.workspace import materialize

_MAX_KEY = 2**63 - 1


def inventory(archive: Archive) -> DataFrame:
    """Summarize the backup files for each ``folder`` and ``table_name``.

    Returns ``n_data_files``, ``n_tuple_lines`` (valid or not), ``n_bytes`` (total data file size,
    including newlines) and ``has_definition``.
    """
    line_sizes = archive.lines.selectExpr(
        *LINE_KEY_COLUMNS,
        f"{IS_TUPLE_LINE} AS is_tuple",
        "octet_length(line) + 1 AS n_bytes",
    )
    file_stats = aggregate(
        line_sizes.distinct(),
        ["folder", "file_name"],
        "count_if(is_tuple) AS n_tuple_lines",
        "sum(n_bytes) AS n_bytes",
    ).selectExpr("*", f"{is_data_file('file_name')} AS is_data")
    return aggregate(
        file_stats.where(f"{IS_DEFINITION_FILE} OR is_data"),
        [
            "folder",
            f"IF(is_data, {data_file_table('file_name')}, {DEFINITION_TABLE_NAME}) AS table_name",
        ],
        "count_if(is_data) AS n_data_files",
        "sum(IF(is_data, n_tuple_lines, 0)) AS n_tuple_lines",
        "sum(IF(is_data, n_bytes, 0)) AS n_bytes",
        "any(NOT is_data) AS has_definition",
    )


def chunk_contents(archive: Archive) -> DataFrame:
    """Return one row per chunk header, summarizing the lines up to the file's next header.

    Lines are scanned once and reduced to a few flags each. Large files are then processed across
    multiple tasks.

    Returns:
        The header's ``folder``, ``file_name``, ``line_no`` and ``seq``; ``n_tuples``;
        ``n_malformed``; ``n_outside``, the number of well-formed tuples with a key outside the
        header's range; and ``closed``, whether the last tuple is well-formed and ends its statement.
    """
    range_header = f"struct(line_no, {', '.join(RANGE_HEADER_FIELDS)})"
    single_header = (
        f"struct(line_no, {SINGLE_CHUNK_SEQ}L AS seq, NULL AS lo, NULL AS hi)"
    )
    # A key that overflows bigint is beyond every chunk bound, so it is safe to clamp it.
    key_expr = f"""CASE WHEN contains('-0123456789', substring(line, 2, 1)) THEN coalesce(
        try_cast({first_token("line")} AS bigint),
        IF(startswith(line, '(-'), -{_MAX_KEY}, {_MAX_KEY})) END"""
    line_flags = materialize(
        select_data_lines(archive.lines)
        .where(f"{IS_TUPLE_LINE} OR startswith(line, '-- ')")
        .selectExpr(
            *LINE_KEY_COLUMNS,
            f"""CASE WHEN {IS_RANGE_HEADER} THEN {range_header}
                     WHEN {IS_SINGLE_HEADER} THEN {single_header} END AS header""",
            f"{IS_TUPLE_LINE} AS is_tuple",
            f"{archive.grammar.is_well_formed('line')} AS well_formed",
            "endswith(line, ';') AS ends_statement",
            f"{key_expr} AS key",
        )
        .distinct()
    )
    file_keys = ["folder", "file_name"]
    with_headers = with_nearest_non_null(
        line_flags, file_keys, ["line_no"], "header", "above"
    )
    return aggregate(
        with_headers.selectExpr("*", "coalesce(header, above) AS chunk").where(
            "chunk IS NOT NULL"
        ),
        [*file_keys, "chunk.line_no AS line_no", "chunk.seq AS seq"],
        "count_if(is_tuple) AS n_tuples",
        "count_if(is_tuple AND NOT well_formed) AS n_malformed",
        "count_if(well_formed AND (key < chunk.lo OR key > chunk.hi)) AS n_outside",
        "max_by(well_formed AND ends_statement, line_no) FILTER (WHERE is_tuple) IS TRUE AS closed",
    )


def chunk_sequence(archive: Archive) -> DataFrame:
    """Check each table's chunks for missing sequence numbers and non-contiguous key ranges.

    Returns:
        The columns of :func:`rowcask.archive.lines.parse_chunk_ranges`; ``missing_before``, the
        count of sequence numbers skipped since the previous chunk; and ``contiguous``, whether the
        range starts immediately after the previous one or, for the first chunk, at 0 or below.
    """
    chunks = materialize(parse_chunk_ranges(archive.lines))
    chunk_ends = chunks.selectExpr("*", "struct(seq, hi) AS end")
    return with_nearest_non_null(
        chunk_ends, ["folder", "table_name"], ["seq"], "end", "previous"
    ).selectExpr(
        *chunks.columns,
        "seq - coalesce(previous.seq + 1, 0) AS missing_before",
        "IF(previous IS NULL, lo <= 0, lo <=> previous.hi + 1) AS contiguous",
    )


def find_duplicate_keys(archive: Archive) -> DataFrame:
    """Find keys with more than one valid line in a backup, which would break a direct reload.

    Tuples are compared by SHA-256 hash to avoid shuffling wide rows.

    Returns:
        ``folder``, ``table_name``, ``id``, ``n_tuples``, ``n_versions`` (distinct tuple texts) and
        ``conflicting``.
    """
    hashed_tuples = archive.valid_tuples().selectExpr(
        *LINE_KEY_COLUMNS, "table_name", "id", "unhex(sha2(tuple_text, 256)) AS digest"
    )
    key_counts = aggregate(
        hashed_tuples.distinct(),
        ["folder", "table_name", "id"],
        "count(*) AS n_tuples",
        "count(DISTINCT digest) AS n_versions",
    )
    return key_counts.where("n_tuples > 1").selectExpr(
        "*", "n_versions > 1 AS conflicting"
    )
