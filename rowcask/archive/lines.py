"""Read backups into a DataFrame of lines and classify the lines by type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rowcask.dump.reader import strip_compression_suffix
from rowcask.functions import dump_format
from rowcask.functions.constants import is_one_of, text
from rowcask.operators.frames import aggregate, union_all
from rowcask.sources.position import (
    FILE_LABEL,
    OFFSET_LABEL,
    LogPosition,
    parse_position,
)
from rowcask.storage.folder import escape_glob

LINE_KEY_COLUMNS = ("folder", "file_name", "line_no")

# Deduplication order: when a backup has several lines for the same key, the last one is kept.
LINE_SORT_COLUMNS = ("file_name", "line_no")

IS_TUPLE_LINE = "startswith(line, '(')"
IS_DEFINITION_FILE = f"endswith(file_name, {text(dump_format.DEFINITION_SUFFIX)})"
DEFINITION_TABLE_NAME = (
    f"left(file_name, length(file_name) - {len(dump_format.DEFINITION_SUFFIX)})"
)

_RANGE_HEADER_PATTERN = text(rf"\A{dump_format.RANGE_HEADER_PATTERN}\z")
IS_RANGE_HEADER = (
    f"(startswith(line, '-- Chunk ') AND line RLIKE {_RANGE_HEADER_PATTERN})"
)
IS_SINGLE_HEADER = f"startswith(line, {text(dump_format.SINGLE_HEADER_PREFIX)})"
RANGE_HEADER_FIELDS = (
    f"bigint(regexp_extract(line, {_RANGE_HEADER_PATTERN}, 1)) AS seq",
    f"bigint(regexp_extract(line, {_RANGE_HEADER_PATTERN}, 2)) AS lo",
    f"nullif(bigint(regexp_extract(line, {_RANGE_HEADER_PATTERN}, 3)), 0) AS hi",
)


def read_backup_lines(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the plain and gzipped ``.sql`` files in ``folders`` (backup name to path) as lines.

    Lines are numbered within each input split, then offset by the line counts of the preceding
    splits, so a large uncompressed file never has to go through a single task.
    """
    raw_lines = union_all(
        spark.read.text(
            escape_glob(path), lineSep="\n", pathGlobFilter="*.sql{,.gz}"
        ).selectExpr(
            f"{text(name)} AS folder",
            f"{strip_compression_suffix()} AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "value AS line",
        )
        for name, path in folders.items()
    )
    split_keys = ["folder", "file_name", "split_start"]
    file_window = "OVER (PARTITION BY folder, file_name ORDER BY split_start)"
    offsets = aggregate(raw_lines, split_keys, "count(*) AS n_lines").selectExpr(
        *split_keys, f"sum(n_lines) {file_window} - n_lines AS n_before"
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(split_keys)} ORDER BY read_order)"
    )
    return raw_lines.join(offsets, split_keys).selectExpr(
        "folder", "file_name", f"n_before + {row_number_expr} AS line_no", "line"
    )


def filter_by_folder(lines: DataFrame, *folders: str) -> DataFrame:
    """Return the lines that belong to the given backups."""
    return lines.where(is_one_of("folder", folders))


def select_data_lines(
    lines: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Return data file lines with their ``table_name``, optionally filtered to ``tables``."""
    with_table_name = lines.selectExpr(
        "*", f"{dump_format.data_file_table('file_name')} AS table_name"
    )
    if tables is None:
        return with_table_name.where(dump_format.is_data_file("file_name"))
    tables = list(tables)
    # The table name filter implies the prefix filter, but only the latter is pushed down to Parquet.
    prefixes = (text(dump_format.data_file_prefix(table)) for table in tables)
    has_prefix = " OR ".join(f"startswith(file_name, {prefix})" for prefix in prefixes)
    return with_table_name.where(
        f"({has_prefix or 'false'}) AND {is_one_of('table_name', tables)}"
    )


def select_definition_lines(lines: DataFrame) -> DataFrame:
    """Return definition file lines with their ``table_name``."""
    return lines.where(IS_DEFINITION_FILE).selectExpr(
        "*", f"{DEFINITION_TABLE_NAME} AS table_name"
    )


def parse_chunk_ranges(
    lines: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Parse each chunk's key range from its headers.

    Returns:
        ``folder``, ``table_name``, ``seq``, ``n_headers``, and ``lo`` and ``hi`` from the chunk's
        last header. ``hi`` is null for an open-ended range.
    """
    headers = select_data_lines(lines, tables).where(IS_RANGE_HEADER)
    sort_key = f"struct({', '.join(LINE_SORT_COLUMNS)})"
    return aggregate(
        headers.selectExpr(
            *LINE_KEY_COLUMNS, "table_name", *RANGE_HEADER_FIELDS
        ).distinct(),
        ["folder", "table_name", "seq"],
        "count(*) AS n_headers",
        f"max_by(lo, {sort_key}) AS lo",
        f"max_by(hi, {sort_key}) AS hi",
    )


def read_log_position(lines: DataFrame, folder: str) -> LogPosition | None:
    """Return the log position where changes not in the backup begin, or None if unreadable."""
    is_log_file_line = f"startswith(line, {text(FILE_LABEL)})"
    candidates = filter_by_folder(lines, folder).where(
        f"file_name = {text(dump_format.POSITION_FILE)} "
        f"AND ({is_log_file_line} OR startswith(line, {text(OFFSET_LABEL)}))"
    )
    first_lines = aggregate(
        candidates, [is_log_file_line], "min_by(line, line_no) AS line"
    )
    return parse_position(row.line for row in first_lines.collect())


def collect_small_files(
    lines: DataFrame, file_names: Iterable[str]
) -> dict[tuple[str, str], str]:
    """Collect a few definition or position files to the driver, keyed by backup and file name."""
    file_lines = lines.where(is_one_of("file_name", file_names))
    content_expr = "array_join(array_sort(collect_set(struct(line_no, line))).line, '\\n') || '\\n'"
    files = aggregate(file_lines, ["folder", "file_name"], content_expr).collect()
    return {(folder, name): content for folder, name, content in files}
