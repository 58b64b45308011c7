"""Range partitioning of a sort order into slices that can be processed in parallel."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowcask.functions.constants import lookup_by_index
from rowcask.operators.frames import aggregate, with_column_evaluated_once

SLICE = "slice_no"

# Slice boundaries are literals in the query plan, so their number is capped. Beyond this limit
# the slices grow larger instead.
MAX_SLICES = 100_000

_ROWS_PER_SLICE = 4_000_000
_MIN_ROWS_PER_SLICE = 2_000
_SAMPLES_PER_CORE = 500
_SAMPLES_PER_PARTITION = 50
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class Slices:
    """Contiguous ranges of an ascending sort order, numbered from 0.

    Unlike with ``repartitionByRange``, the boundaries are fixed values. A row's slice depends only
    on the row, so the assignment is deterministic across jobs and task retries.

    Attributes:
        order_by: The sort columns.
        key_type: Their names and types, as a struct type.
        starts: The inclusive lower bound of every slice except slice 0, ascending.
    """

    order_by: Sequence[str]
    key_type: str
    starts: Sequence[Mapping[str, object]]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        rows_per_slice: int = _ROWS_PER_SLICE,
    ) -> Self:
        """Compute slices of roughly equal row count, regardless of how the values are clustered.

        Only ``order_by`` is read, in one pass: rows are randomly assigned to a bounded number of
        buckets, and each bucket yields its row count and one sample row. The sample affects only
        how balanced the slices are, never the results computed from them, so ``df`` may be a
        cheaper proxy for the data that will be sliced.
        """
        keys = df.select(*order_by)
        spark = df.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(
            n_cores * _SAMPLES_PER_CORE, n_partitions * _SAMPLES_PER_PARTITION
        )
        bucket_expr = f"int(rand(0) * {min(n_buckets, _MAX_SAMPLES)}) AS sample_lot"
        bucketed = keys.selectExpr("*", bucket_expr, f"rand({1 << 40}) AS sample_draw")
        sample_exprs = [f"min_by({column}, sample_draw)" for column in order_by]
        buckets = aggregate(
            bucketed, ["sample_lot"], "count(*)", *sample_exprs
        ).collect()

        n_rows = sum(bucket[1] for bucket in buckets)
        n_slices = max(
            2, min(n_cores, n_rows // _MIN_ROWS_PER_SLICE), n_rows // rows_per_slice
        )
        n_slices = min(n_slices, MAX_SLICES)
        sample = [bucket[2:] for bucket in buckets]
        sample.sort(key=lambda row: [(value is not None, value) for value in row])
        stride = max(1, math.ceil(len(sample) / n_slices))
        boundaries = dict.fromkeys(sample[stride::stride])
        starts = [
            dict(zip(keys.columns, boundary, strict=True)) for boundary in boundaries
        ]
        return cls(tuple(order_by), keys.schema.simpleString(), starts)

    def __len__(self) -> int:
        return len(self.starts) + 1

    def assign(self, df: DataFrame, output_column: str = SLICE) -> DataFrame:
        """Add each row's slice number, found by a binary search that yields one bit per step."""
        df = with_column_evaluated_once(
            df, "sort_key", f"struct({', '.join(self.order_by)})"
        )
        prefix = "0"
        for bit in reversed(range(max(1, len(self.starts).bit_length()))):
            pivots = self.starts[2**bit - 1 :: 2 ** (bit + 1)]
            step = f"2 * {prefix} + IF(sort_key >= {lookup_by_index(pivots, self.key_type, prefix)}, 1, 0)"
            df = df.withColumn(output_column, expr(step))
            prefix = output_column
        return df.drop("sort_key")
