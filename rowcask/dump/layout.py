"""Assign the chunks of a plan to data files.

Each data file contains consecutive chunks of one table and is written by a single task. File
boundaries are computed up front, so rows are shuffled only once, directly to their target file.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from rowcask.dump.options import DumpOptions
from rowcask.errors import IntegrityError
from rowcask.functions.constants import lookup_by_index
from rowcask.functions.dump_format import GZIP_SUFFIX, SINGLE_CHUNK_SEQ, data_file_name
from rowcask.operators.frames import aggregate
from rowcask.operators.slices import MAX_SLICES
from rowcask.sources.snapshot import TABLES_PER_JOB, TableSnapshot

# Row limit per file, regardless of the configured byte size.
_MAX_ROWS_PER_FILE = 10_000_000

# Estimated memory per rendered row: its key, header and sort pointer, plus a short literal per
# column. Long values are excluded here; the table's Parquet size accounts for them.
_ROW_OVERHEAD_BYTES = 64
_LITERAL_BYTES = 16

# Below this file size, the extra parallelism does not justify creating many small files.
MIN_ROWS_PER_FILE = 10_000

# Keyless rows are partitioned by a hash of their source position. The position is stable across
# tasks and runs, and it differs between duplicate rows, so duplicates do not skew one file.
KEYLESS_ROUTING_HASH = (
    "shiftrightunsigned(xxhash64(_metadata.file_path, _metadata.row_index), 32)"
)
_KEYLESS_HASH_SPACE = 2**32


class DataFile(NamedTuple):
    """One data file of a dump.

    Covers the rows from ``start`` (inclusive) to ``end`` (exclusive). The bounds are keys, or
    ``KEYLESS_ROUTING_HASH`` values for keyless tables. ``first_seq`` and ``lo`` describe the
    file's first chunk.
    """

    table_no: int
    name: str
    first_seq: int
    lo: int | None
    start: int
    end: int | None


def plan_data_files(
    plan: DataFrame, tables: Sequence[TableSnapshot], options: DumpOptions
) -> list[DataFile]:
    """Return the data files for a plan, ordered by table and key.

    Collects only one row per table and one per file to the driver, never the full plan.

    Raises:
        IntegrityError: A table has a null key, or a duplicate key across a chunk boundary.
    """
    sizes = _collect_table_sizes(plan, tables)
    parallelism = plan.sparkSession.sparkContext.defaultParallelism
    n_files = _compute_files_per_table(sizes, tables, options, parallelism)
    chunks_per_file = [
        (
            math.ceil(sizes[table_no].n_chunks / n_files[table_no])
            if table_no in sizes
            else 1
        )
        for table_no in range(len(tables))
    ]
    first_chunks = plan.where(
        f"seq % {lookup_by_index(chunks_per_file, 'bigint', 'table_no')} = 0"
    )
    first_chunk_rows = sorted(
        first_chunks.select("table_no", "seq", "lo", "min_key").collect()
    )

    files = []
    suffix = GZIP_SUFFIX if options.compress else ""
    for table_no, chunks in groupby(first_chunk_rows, key=lambda chunk: chunk.table_no):
        table = tables[table_no]
        if table.key is None:
            bucket_width = math.ceil(_KEYLESS_HASH_SPACE / n_files[table_no])
            file_starts = [
                (SINGLE_CHUNK_SEQ, None, start)
                for start in range(0, _KEYLESS_HASH_SPACE, bucket_width)
            ]
        else:
            file_starts = [(chunk.seq, chunk.lo, chunk.min_key) for chunk in chunks]
        ends = [start for _, _, start in file_starts[1:]] + [None]
        for file_no, (file_start, end) in enumerate(
            zip(file_starts, ends, strict=True)
        ):
            name = data_file_name(table.stem, file_no) + suffix
            files.append(DataFile(table_no, name, *file_start, end))
    return files


def split_into_commit_groups(
    files: Sequence[DataFile], files_per_commit: int
) -> Iterator[Sequence[DataFile]]:
    """Split files into groups, each written by one Spark job and committed by one record.

    A table spans multiple groups, and is therefore rescanned, only if it does not fit in one.
    """
    group: list[DataFile] = []
    for table_no, table_files in groupby(files, key=lambda file: file.table_no):
        for batch in batched(table_files, files_per_commit):
            is_full = len(group) + len(batch) > files_per_commit
            if group and (is_full or table_no - group[0].table_no >= TABLES_PER_JOB):
                yield group
                group = []
            group += batch
    if group:
        yield group


def bad_key_error(table: TableSnapshot) -> IntegrityError:
    """Build the error for a table whose declared key has null or duplicate values."""
    return IntegrityError(
        f"the key {table.key} of {table.quoted_name} is null or repeats"
    )


def _collect_table_sizes(
    plan: DataFrame, tables: Sequence[TableSnapshot]
) -> dict[int, Row]:
    sizes = aggregate(
        plan,
        ["table_no"],
        "count(*) AS n_chunks",
        "sum(n_rows) AS n_rows",
        "count_if(kind <> 'single' AND NOT coalesce(lo <= min_key, false)) AS n_unbounded",
    ).collect()
    for size in sizes:
        if size.n_unbounded:
            raise bad_key_error(tables[size.table_no])
    return {size.table_no: size for size in sizes}


def _compute_files_per_table(
    sizes: dict[int, Row],
    tables: Sequence[TableSnapshot],
    options: DumpOptions,
    parallelism: int,
) -> dict[int, int]:
    """Choose file counts that bound file size, use the available cores and allow resuming midway."""
    total_rows = sum(size.n_rows for size in sizes.values())
    n_files = {}
    for table_no, size in sizes.items():
        table = tables[table_no]
        row_fraction = size.n_rows / total_rows
        target_file_count = max(
            max(table.n_bytes, _estimate_memory_bytes(table, size.n_rows))
            / options.source_bytes_per_file,
            size.n_rows / _MAX_ROWS_PER_FILE,
            min(parallelism * row_fraction, size.n_rows / MIN_ROWS_PER_FILE),
            2 * row_fraction,
        )
        n_files[table_no] = math.ceil(
            min(target_file_count, size.n_rows / options.chunk_size, MAX_SLICES)
        )
    return n_files


def _estimate_memory_bytes(table: TableSnapshot, n_rows: int) -> int:
    """Estimate the memory needed to write rows. A task buffers them twice, for the sort and the window."""
    return 2 * n_rows * (_ROW_OVERHEAD_BYTES + _LITERAL_BYTES * len(table.columns))
