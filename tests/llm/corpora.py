"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tests.support import create_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "node",
    "rank",
    "size",
    "digest",
    "offset",
    "length",
    "grade",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ru", "ten", "sha", "vo", "ne", "pi", "dus", "ol", "ær")


def words(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    """Generate deterministic random words for a seed. Different seeds share no phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    """Return the output of :func:`words` joined by spaces."""
    return " ".join(words(seed, count))


LONG_TEXT = generate_text(999, 60_000)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    docs_df = create_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs_df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def evaluate(spark: SparkSession, column: Column, texts: Sequence[str | None]) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", column.alias("value")
    )
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()
