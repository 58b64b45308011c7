"""Select and sample rows without shuffling the full corpus."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from rowcask.errors import OptionError
from rowcask.storage.workspace import materialize_observed

MAX_BROADCAST_KEYS = 1_000_000
MAX_CLASSES = 1_000


def prepare_join_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow table of integer join keys used to select documents.

    Up to ``MAX_BROADCAST_KEYS`` rows are broadcast to avoid shuffling the texts. Larger inputs
    fall back to a shuffle join, with the same result.
    """
    keys_df, metrics = materialize_observed(keys_df, n_keys="count(*)")
    return broadcast(keys_df) if metrics["n_keys"] <= MAX_BROADCAST_KEYS else keys_df


def sample_at_most(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``doc_id`` hash, regardless of partitioning."""
    candidates = df.where(_uniform_hash() < _sample_fraction(limit, df.count()))
    return candidates.orderBy(_uniform_hash(), *df.columns).limit(limit)


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample like :func:`sample_at_most`, stratified by a non-null column, with a 1-based ``rank``.

    Raises:
        OptionError: The column has more than ``MAX_CLASSES`` distinct values.
    """
    class_counts = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise OptionError(f"{label_col} has more than {MAX_CLASSES} different values")
    fractions = map_from_arrays(
        lit([label for label, _ in class_counts]).cast(
            f"array<{dict(df.dtypes)[label_col]}>"
        ),
        lit([_sample_fraction(limit, count) for _, count in class_counts]).cast(
            "array<double>"
        ),
    )
    window = Window.partitionBy(label_col).orderBy(_uniform_hash(), *df.columns)
    candidates = df.where(_uniform_hash() < fractions[col(label_col)])
    return candidates.withColumn("rank", row_number().over(window)).where(
        col("rank") <= limit
    )


def _uniform_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id"), 11) / float(2**53)


def _sample_fraction(limit: int, n_rows: int) -> float:
    """Return a fraction that almost certainly yields ``limit`` rows, with few extra to sort."""
    return (limit + 8 * math.sqrt(limit) + 30) / max(n_rows, 1)
