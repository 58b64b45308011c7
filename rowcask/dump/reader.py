"""Read rowcask data files statement by statement.

Every statement is preceded by a comment identifying its chunk, and only statement terminators put
a semicolon at the end of a line. Spark can therefore split uncompressed files at any offset, and
each tuple is mapped to its chunk without a shuffle or a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcask.functions import dump_format
from rowcask.functions.constants import text
from rowcask.functions.parsing import (
    first_token,
    tokenize_tuple,
    parse_typed_columns,
    trim_bytes,
)
from rowcask.operators.frames import with_column_evaluated_once
from rowcask.storage.folder import escape_glob

# Spark reports URI-encoded file names, where a plus sign is literal and must not decode to a space.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

_FIRST_TUPLE = "substring_index(substring_index(statement, '\\n', 2), '\\n', -1)"
_LAST_TUPLE = "substring_index(statement, '\\n', -1)"

# Tuple key and per-statement statistics, for tables whose first column is their integer key.
TUPLE_KEY = f"bigint({first_token('tuple_text')})"
STATEMENT_STATS_EXPRS = (
    "bigint(octet_length(statement) - octet_length(replace(statement, '\\n'))) AS n_rows",
    f"bigint({first_token(_FIRST_TUPLE)}) AS first_key",
    f"bigint({first_token(_LAST_TUPLE)}) AS last_key",
)


def strip_compression_suffix(file_name: str = FILE_NAME_EXPR) -> str:
    """Build an expression that removes the compression suffix from a file name."""
    return f"regexp_replace({file_name}, {text(r'\.gz\z')}, '')"


def read_sql_files(spark: SparkSession, path: str, **reader_options: str) -> DataFrame:
    """Read all SQL files (data, definitions and positions), split on the statement terminator.

    Returns:
        A DataFrame with ``file_name``, ``file_size``, ``record`` and ``record_hash``.
    """
    records = spark.read.options(**reader_options).text(
        escape_glob(path),
        lineSep=dump_format.STATEMENT_TERMINATOR,
        pathGlobFilter="*.sql{,.gz}",
    )
    return records.selectExpr(
        f"{FILE_NAME_EXPR} AS file_name",
        "_metadata.file_size",
        "value AS record",
        "xxhash64(value) AS record_hash",
    )


def read_records(spark: SparkSession, folder: str, **reader_options: str) -> DataFrame:
    """Read a folder's uncompressed and gzip data files, split on the statement terminator.

    Returns:
        A DataFrame with ``file_name``, ``stem`` (the file's ``schema.table``), ``split_start``
        (the offset of the input split) and ``record``.
    """
    records = spark.read.options(**reader_options).text(
        escape_glob(folder),
        lineSep=dump_format.STATEMENT_TERMINATOR,
        pathGlobFilter="*[0-9].sql{,.gz}",
    )
    return records.where(
        dump_format.is_data_file(strip_compression_suffix())
    ).selectExpr(
        f"{FILE_NAME_EXPR} AS file_name",
        f"{dump_format.data_file_table(strip_compression_suffix())} AS stem",
        "_metadata.file_block_start AS split_start",
        "value AS record",
    )


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read data statements as ``file_name``, ``stem``, ``seq``, ``stmt`` and ``statement``.

    The statement text runs from its first keyword through the terminating semicolon.
    """
    comment_expr = "substring_index(record, '\\n', 1)"
    body_expr = trim_bytes("record", f"octet_length({comment_expr}) + 1", 0)
    return (
        read_records(spark, folder)
        .where("startswith(record, '-- ')")
        .selectExpr(
            "file_name",
            "stem",
            f"{dump_format.parse_chunk_seq(comment_expr)} AS seq",
            f"{dump_format.parse_statement_number(comment_expr)} AS stmt",
            f"concat({body_expr}, ';') AS statement",
        )
    )


def explode_tuples(statements: DataFrame) -> DataFrame:
    """Explode ``statement`` into one row per tuple, replacing the column with ``tuple_text``."""
    passthrough_columns = [name for name in statements.columns if name != "statement"]
    lines = statements.selectExpr(
        *passthrough_columns, "explode(split(statement, '\\n')) AS value"
    )
    return extract_tuples(lines, passthrough_columns)


def read_tuple_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``tuple_text`` from data files line by line, for callers that need no chunk metadata."""
    return extract_tuples(
        spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    )


def extract_tuples(lines: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Select the tuple lines in ``value`` as ``tuple_text``, without the trailing separator."""
    tuple_expr = f"{trim_bytes('value', 0, 1)} AS tuple_text"
    return lines.where("startswith(value, '(')").selectExpr(*kept, tuple_expr)


def parse_typed_rows(
    tuples: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Parse the well-formed tuples in ``tuple_text`` into the columns of ``schema``.

    ``extra_exprs`` are also selected and may reference ``tokens``, the tuple's literals.
    """
    tokenized = with_column_evaluated_once(
        tuples, "tokens", tokenize_tuple("tuple_text", schema)
    )
    return tokenized.selectExpr(*parse_typed_columns("tokens", schema), *extra_exprs)
