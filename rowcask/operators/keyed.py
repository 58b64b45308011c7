"""Joins and deduplication on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowcask.functions.names import quote_name
from rowcask.operators.frames import aggregate, limit_sketch_partitions

# The hot-key sketch has an error of row count / (sketch size / 3). This many entries per partition
# keep that error small relative to the rows per task, up to Spark's maximum sketch size.
_SKETCH_ENTRIES_PER_PARTITION = 50
_MAX_SKETCH_SIZE = 1_000_000
_MAX_SALTS = 2_000


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` value.

    Uses an aggregate rather than a window: each task emits one row per key, so a key with many
    versions does not skew the shuffle.
    """
    key_columns = [quote_name(column) for column in key]
    value_columns = ", ".join(
        quote_name(column) for column in df.columns if column not in key
    )
    latest_expr = (
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS winner"
    )
    latest = aggregate(df, key_columns, latest_expr).select(*key_columns, "winner.*")
    return latest.select(*map(quote_name, df.columns))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to avoid skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregated lookup does not. Instead, the rows of each hot key are salted across many
    tasks, and its lookup rows are replicated for each salt. Other keys are unaffected, and Spark
    still broadcasts the lookup if it is small enough.

    Args:
        df: The side with repeated keys.
        lookup: The side with one or a few rows per key.
        on: The join key columns, with the same types on both sides.
        spread_by: Columns of ``df`` hashed to compute the salt. They should vary within a key.
        how: ``inner`` or ``left``.
        keys_like: A DataFrame with the same hot keys as ``df`` that is cheaper to scan.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = _find_hot_keys(
        df if keys_like is None else keys_like, key_hash, n_partitions
    )
    if not hot_hashes:
        return df.join(lookup, list(on), how)
    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    n_salts = min(4 * n_partitions, _MAX_SALTS)
    salt = f"IF({is_hot}, pmod(hash({', '.join(spread_by)}), {n_salts}), 0) AS salt"
    all_salts = f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS salt"
    salted = df.selectExpr("*", salt).join(
        lookup.selectExpr("*", all_salts), [*on, "salt"], how
    )
    return salted.drop("salt")


def _find_hot_keys(df: DataFrame, key_expr: str, n_partitions: int) -> list[int]:
    """Return the keys (fewer than ``n_partitions``) with more rows than an average partition."""
    sketch_size = min(_SKETCH_ENTRIES_PER_PARTITION * n_partitions, _MAX_SKETCH_SIZE)
    top_k_expr = (
        f"approx_top_k({key_expr}, {min(n_partitions, sketch_size)}, {sketch_size})"
    )
    n_rows, top_keys = (
        limit_sketch_partitions(df).selectExpr("count(*)", top_k_expr).first()
    )
    return [key for key, count in top_keys if count > max(1, n_rows / n_partitions)]
