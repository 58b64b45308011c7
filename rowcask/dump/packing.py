"""Pack rows into size-limited statements."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def split_into_statements(df: DataFrame, max_bytes: int, max_rows: int) -> DataFrame:
    """Greedily split each chunk into statements of at most ``max_bytes`` and ``max_rows``.

    Each statement boundary depends on the previous one, which a window function cannot express.
    Boundaries are therefore computed in NumPy, which receives the lengths but not the row data.
    A vectorized binary search over the cumulative lengths finds where a statement starting at
    each row would end. The task then iterates over statements instead of rows.

    Args:
        df: Rows with complete chunks in each partition, sorted by key. Requires ``ends_chunk``,
            ``empty_bytes`` (the length of a statement without rows), ``row_bytes`` (the length
            this row adds) and ``next_row_bytes``.
        max_bytes: Maximum statement length. Only a single-row statement may exceed it.
        max_rows: Maximum rows per statement.

    Returns:
        The input rows with ``stmt`` (zero-based within each chunk) and the flags ``opens`` and
        ``closes``.
    """

    def assign_statements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # State of the open statement carried over from the previous batch.
        stmt_no = n_rows = n_bytes = 0
        for batch in batches:
            ends_chunk, empty_bytes, row_bytes, next_row_bytes = (
                field.to_numpy(zero_copy_only=False) for field in batch.flatten()
            )
            indices = np.arange(len(batch))
            cum_bytes = n_bytes + np.cumsum(row_bytes)
            bytes_before = np.append(0, cum_bytes[:-1])
            first_rows = np.append(-n_rows, indices[1:])
            chunk_ends = np.append(np.flatnonzero(ends_chunk), len(batch))
            byte_limit_rows = np.searchsorted(
                cum_bytes + next_row_bytes,
                bytes_before + max_bytes - empty_bytes,
                "right",
            )
            last_rows = np.minimum(
                np.maximum(byte_limit_rows, indices), first_rows + max_rows - 1
            )
            last_rows = np.minimum(
                last_rows, chunk_ends[np.searchsorted(chunk_ends, indices)]
            )

            is_stmt_end, start = np.zeros(len(batch), bool), 0
            while start < len(batch) and last_rows[start] < len(batch):
                is_stmt_end[last_rows[start]] = True
                start = last_rows[start] + 1
            stmt_numbers = stmt_no + np.append(0, np.cumsum(is_stmt_end))
            stmt_numbers -= np.maximum.accumulate(
                np.where(np.append(False, ends_chunk), stmt_numbers, 0)
            )
            columns = [
                stmt_numbers[:-1],
                np.append(n_rows == 0, is_stmt_end[:-1]),
                is_stmt_end,
            ]
            yield pa.StructArray.from_arrays(columns, ["stmt", "opens", "closes"])

            stmt_no, n_rows, n_bytes = stmt_numbers[-1], 0, 0
            if start < len(batch):
                n_rows = len(batch) - first_rows[start]
                n_bytes = cum_bytes[-1] - bytes_before[start]

    assign_statements_udf = arrow_udf(
        assign_statements, "stmt bigint, opens boolean, closes boolean"
    ).asNondeterministic()
    lengths = struct("ends_chunk", "empty_bytes", "row_bytes", "next_row_bytes")
    return df.withColumn("cut", assign_statements_udf(lengths)).select(
        *df.columns, "cut.*"
    )
