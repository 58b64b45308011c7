"""Dump configuration: table selection, destination and output format."""

from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from rowcask.catalog.selection import ALL_TABLES, TableSelection
from rowcask.errors import OptionError
from rowcask.operators.slices import MAX_SLICES
from rowcask.plans.chunks import DEFAULT_CHUNK_SIZE, check_chunk_size


class KeylessPolicy(StrEnum):
    """How to handle a table that has no chunk key."""

    ERROR = "error"
    SINGLE_CHUNK = "single-chunk"


@dataclass(frozen=True)
class DumpOptions:
    """Dump options, validated on construction before any data is read or written.

    Attributes:
        destination: The output folder.
        selection: The tables to dump. Defaults to all tables in the source.
        chunk_size: Rows per key range.
        statement_size: Rows per ``INSERT``. 0 uses the chunk size. None uses the whole chunk,
            including the one extra row in chunk 0.
        max_statement_bytes: The target server's packet limit. A new statement starts when the next
            row would exceed it; a row that exceeds it alone gets its own statement.
        keyless_policy: Whether a table without a key fails the dump or becomes a single chunk.
        compress: Write gzip files.
        compression_level: From 1 (fastest) to 9 (smallest).
        add_drop_table: Write ``DROP TABLE IF EXISTS`` before each ``CREATE TABLE``.
        use_database: Write ``USE`` statements. Without them the dump loads into any database.
        replace_rows: Write ``REPLACE`` statements, which overwrite existing rows with the same key.
        source_bytes_per_file: Target amount of source data per data file, and therefore per task.
            Measured as the larger of the Parquet size and the estimated in-memory size.
        files_per_commit: Maximum number of data files per Spark job. Each job scans its tables.
            An interrupted job loses only its unfinished files, regardless of this setting.
    """

    destination: str
    selection: TableSelection = ALL_TABLES
    chunk_size: int = DEFAULT_CHUNK_SIZE
    statement_size: int | None = None
    max_statement_bytes: int | None = None
    keyless_policy: KeylessPolicy | str = KeylessPolicy.ERROR
    compress: bool = False
    compression_level: int = 1
    add_drop_table: bool = False
    use_database: bool = True
    replace_rows: bool = False
    source_bytes_per_file: int = 128 * 2**20
    files_per_commit: int = MAX_SLICES

    def __post_init__(self) -> None:
        if not self.destination:
            raise OptionError("a destination is required")
        check_chunk_size(self.chunk_size)
        if self.keyless_policy not in KeylessPolicy:
            valid_policies = " or ".join(KeylessPolicy)
            raise OptionError(
                f"the keyless policy must be {valid_policies}, not {self.keyless_policy!r}"
            )
        if self.statement_size is not None and self.statement_size < 0:
            raise OptionError("the statement size must not be negative")
        if self.max_statement_bytes is not None and self.max_statement_bytes < 1:
            raise OptionError("the length limit of a statement must be positive")
        if not 1 <= self.compression_level <= 9:
            raise OptionError("the compression level must be from 1 to 9")
        if self.source_bytes_per_file < 1:
            raise OptionError("the source bytes per file must be positive")
        if not 1 <= self.files_per_commit <= MAX_SLICES:
            raise OptionError(f"the files per commit must be from 1 to {MAX_SLICES}")

    @property
    def rows_per_statement(self) -> int:
        """The maximum number of rows per statement."""
        if self.statement_size is None:
            return self.chunk_size + 1
        return self.statement_size or self.chunk_size

    def fixed_settings(self) -> dict[str, Any]:
        """Return the options that determine file contents and must not change on resume."""
        excluded_fields = ("destination", "source_bytes_per_file", "files_per_commit")
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in excluded_fields
        }
        return {**settings, "selection": str(self.selection)}
