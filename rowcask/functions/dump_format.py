"""Dump file format: file names, session settings, chunk headers and SQL statements."""

import re

from rowcask.functions.constants import text
from rowcask.functions.names import quote_name

# Data file preamble: use 4-byte UTF-8 and UTC, disable key checks, and preserve keys equal to 0.
DATA_FILE_SETTINGS = (
    "SET NAMES utf8mb4;\n"
    "SET TIME_ZONE='+00:00';\n"
    "SET UNIQUE_CHECKS=0;\n"
    "SET FOREIGN_KEY_CHECKS=0;\n"
    "SET SQL_MODE='NO_AUTO_VALUE_ON_ZERO';\n"
)

# Definition file preamble.
DEFINITION_SETTINGS = (
    "/*!40101 SET NAMES binary*/;\n/*!40014 SET FOREIGN_KEY_CHECKS=0*/;\n"
)

# File names. Data and definition files are named "schema.table" followed by a suffix.
DATA_FILE_PATTERN = r"(?s)\A(.*)-thread[0-9]+\.sql\z"
DEFINITION_SUFFIX = "-definition.sql"
POSITION_FILE = "master-data.sql"
REPLICATION_FILE = "slave-data.sql"
GZIP_SUFFIX = ".gz"

# Chunk header comments. Range bounds are inclusive; an upper bound of 0 means unbounded.
RANGE_HEADER_PATTERN = (
    r"-- Chunk ([0-9]{1,18}) - from (-?[0-9]{1,18}) to (-?[0-9]{1,18})"
)
SINGLE_HEADER_PREFIX = "-- Single chunk on "

# A table without a key is dumped as a single chunk with this sequence number.
SINGLE_CHUNK_SEQ = 1

STATEMENT_TERMINATOR = ";\n"

# Characters that are invalid in a file name or would make Spark treat the file as hidden.
_UNSAFE_FILENAME_PATTERN = re.compile(r"^[_.]|[/:\\\x00-\x1f]")


def file_stem(schema: str, table: str) -> str:
    """Return the ``schema.table`` file name stem, with unsafe characters percent-encoded."""
    stem = f"{schema.replace('.', '%2E')}.{table}"
    return _UNSAFE_FILENAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", stem)


def data_file_prefix(stem: str) -> str:
    """Return the file name prefix shared by all of a table's data files."""
    return f"{stem}-thread"


def data_file_name(stem: str, file_number: int) -> str:
    """Return the name of a data file, without a compression suffix."""
    return f"{data_file_prefix(stem)}{file_number}.sql"


def is_data_file(file_name: str) -> str:
    """Build a SQL predicate that matches data file names."""
    return f"({file_name} RLIKE {text(DATA_FILE_PATTERN)})"


def data_file_table(file_name: str) -> str:
    """Build a SQL expression that extracts ``schema.table`` from a data file name."""
    return f"regexp_extract({file_name}, {text(DATA_FILE_PATTERN)})"


def use_statement(schema: str) -> str:
    """Return the ``USE`` statement for a schema."""
    return f"USE {quote_name(schema)}{STATEMENT_TERMINATOR}"


def insert_line(table: str, replace: bool = False) -> str:
    """Return the first line of an ``INSERT``, or of a ``REPLACE`` (upsert) with ``replace``."""
    return f"{'REPLACE' if replace else 'INSERT'} INTO {quote_name(table)} VALUES \n"


def single_header(schema: str, table: str) -> str:
    """Return the chunk header for a table without a key."""
    return f"{SINGLE_HEADER_PREFIX}{quote_name(schema, table)}\n"


def range_header(seq: str, lo: str, hi: str) -> str:
    """Build a SQL expression for a key range's chunk header; a null ``hi`` means unbounded."""
    return f"concat('-- Chunk ', {seq}, ' - from ', {lo}, ' to ', coalesce({hi}, 0), '\\n')"


def statement_label(seq: str, statement_number: str) -> str:
    """Build a SQL expression for the comment above each statement after a chunk's first.

    The label ties every statement to its chunk, so a reader can start in the middle of a file.
    """
    return f"concat('-- Statement ', {statement_number}, ' of chunk ', {seq}, '\\n')"


def parse_chunk_seq(comment: str) -> str:
    """Build a SQL expression for the chunk number in a header or label; null for other lines."""
    pattern = text(r"\A-- (?:Chunk|Statement [0-9]+ of chunk) ([0-9]+)")
    return (
        f"IF(startswith({comment}, {text(SINGLE_HEADER_PREFIX)}), {SINGLE_CHUNK_SEQ}, "
        f"try_cast(regexp_extract({comment}, {pattern}) AS bigint))"
    )


def parse_statement_number(comment: str) -> str:
    """Build a SQL expression that parses the per-chunk statement number from a header or label."""
    pattern = text(r"\A-- Statement ([0-9]+)")
    return f"try_cast(concat('0', regexp_extract({comment}, {pattern})) AS bigint)"
