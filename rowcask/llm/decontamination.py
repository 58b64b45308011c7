"""Detect documents that contain benchmark items, either verbatim or reordered.

A *seed* is a word n-gram of the minimum tile length. Tiles consist of seeds shared by a document
and an item, so all other words can be pruned from the document without changing any tile:

1. A bounded-size Bloom filter of the benchmark's seeds reduces each document to an excerpt.
2. Excerpts and items are joined on their seeds. A candidate pair is kept only if it shares enough
   seeds to reach the coverage threshold.
3. Greedy string tiling measures how much of the item the document covers.

A benchmark that saturates the filter produces longer excerpts but does not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode

from rowcask.errors import OptionError
from rowcask.llm.arrays import RaggedArray, struct_array
from rowcask.llm.selection import prepare_join_keys
from rowcask.llm.tasks import map_texts
from rowcask.llm.text import code_points, hash_ngrams, plain_alphabet, split_words
from rowcask.llm.tiling import MARKED, greedy_tiles
from rowcask.operators.frames import aggregate
from rowcask.operators.keyed import lookup_join
from rowcask.storage.workspace import materialize, materialize_observed

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28

_EXCERPT_SCHEMA = (
    "words array<bigint>, starts array<bigint>, ends array<bigint>, seeds array<bigint>"
)
_TILE_FIELDS = ("item_word", "n_words", "start", "end")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the item.

    Words are runs of letters and digits; case, punctuation and whitespace are ignored. On either
    side, null texts and texts with fewer than ``min_tile`` words never match. Each row is compared
    independently, even if its id is null or duplicated.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        min_tile: Minimum tile length, in words.
        min_coverage: Minimum fraction of an item's words that must be covered, in (0, 1].

    Returns:
        A DataFrame with ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (longest first). Each
        tile has ``item_word`` (the index of its first word in the item), ``n_words``, and
        ``start`` and exclusive ``end`` code point offsets into the document.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise OptionError(
            "a tile needs a word, and the coverage must be above 0 and at most 1"
        )
    items = _materialize_excerpts(benchmark, "item", _ExcerptExtractor(min_tile, None))
    seeds, metrics = materialize_observed(
        _select_item_seeds(items, min_tile, min_coverage), n="count(*)"
    )
    bloom_filter = SeedBloomFilter.of(
        items.select(explode("seeds").alias("seed")), metrics["n"]
    )
    excerpts = _materialize_excerpts(
        docs, "doc", _ExcerptExtractor(min_tile, bloom_filter)
    )

    doc_seeds = excerpts.selectExpr("doc_row", "explode(array_distinct(seeds)) AS seed")
    shared_seeds = lookup_join(doc_seeds, seeds, ["seed"], ["doc_row"])
    pairs = aggregate(
        shared_seeds, ["doc_row", "item_row", "n_needed"], "count(*) AS n_shared"
    )
    candidates = (
        pairs.where("n_shared >= n_needed")
        .join(excerpts.drop("seeds"), "doc_row")
        .join(
            items.selectExpr("item_row", "item_id", "words AS item_words"), "item_row"
        )
    )

    def tile_pairs(*columns: pa.Array) -> pa.Array:
        tile_struct = pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int64()))
        rows = ([cell.as_py() for cell in row] for row in zip(*columns, strict=True))
        return pa.array(
            [list(_locate_tiles(*row, min_tile)) for row in rows], pa.list_(tile_struct)
        )

    tiles_type = (
        f"array<struct<{', '.join(f'{field}: bigint' for field in _TILE_FIELDS)}>>"
    )
    tile_udf = arrow_udf(tile_pairs, tiles_type).asNondeterministic()
    tiled_pairs = candidates.withColumn(
        "tiles", tile_udf("item_words", "words", "starts", "ends")
    )
    coverage_expr = "aggregate(tiles.n_words, 0L, (sum, n) -> sum + n) / size(item_words) AS coverage"
    scored_pairs = tiled_pairs.selectExpr("doc_id", "item_id", coverage_expr, "tiles")
    return scored_pairs.where(col("coverage") >= min_coverage)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns.

    Rows with the same id are kept or dropped together. Null ids are treated as equal.
    """
    matches = find_contamination(docs, benchmark, min_tile, min_coverage)
    contaminated_ids = prepare_join_keys(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


@dataclass(frozen=True)
class SeedBloomFilter:
    """A Bloom filter of at most 32 MB. Each half of a seed's hash sets one bit."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, n_seeds: int) -> Self:
        """Build the filter in Spark from the ``seed`` column, sized for about ``n_seeds`` entries."""
        n_bits = min(
            64 << (n_seeds * _FILTER_BITS_PER_SEED // 64).bit_length(), _MAX_FILTER_BITS
        )
        bits = seeds.selectExpr("explode(array(seed, shiftright(seed, 32))) AS bit")
        cell_expr = f"shiftright(bit & {n_bits - 1}, 6) AS cell"
        nonzero_cells = aggregate(
            bits, [cell_expr], "bit_or(shiftleft(1L, int(bit & 63))) AS bits"
        ).toArrow()
        cells = np.zeros(n_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        """Test each seed for membership, with occasional false positives and no false negatives."""
        seeds = seeds.view(np.int64)
        is_hit = self._is_set(seeds)
        is_hit[is_hit] = self._is_set(seeds[is_hit] >> 32)
        return is_hit

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return self.cells[bits >> 6 & len(self.cells) - 1] >> (bits & 63) & 1 == 1


@dataclass(frozen=True)
class _ExcerptExtractor:
    """Extracts the seeds that pass the filter and their words, with one sentinel per gap."""

    seed_words: int
    wanted: SeedBloomFilter | None

    def __call__(self, texts: pa.Array) -> pa.Array:
        chars = code_points(texts)
        words = split_words(chars, plain_alphabet())
        seeds, is_hit = hash_ngrams(words.hashes, self.seed_words)
        if self.wanted:
            is_hit &= self.wanted.may_hold(seeds)

        is_covered = np.zeros(len(seeds), bool)
        is_covered[np.flatnonzero(is_hit)[:, None] + np.arange(self.seed_words)] = True
        keep_mask = is_covered.copy()
        keep_mask[1:] |= is_covered[:-1]
        text_starts = np.repeat(chars.offsets[:-1], words.hashes.lengths())

        def group_by_text(values: np.ndarray, mask: np.ndarray) -> pa.Array:
            return RaggedArray(values, words.hashes.offsets).where(mask).to_arrow()

        return struct_array(
            words=group_by_text(
                np.where(is_covered, words.hashes.values, np.uint64(MARKED)), keep_mask
            ),
            starts=group_by_text(words.starts - text_starts, keep_mask),
            ends=group_by_text(words.ends - text_starts, keep_mask),
            seeds=group_by_text(seeds, is_hit),
        )


def _materialize_excerpts(
    df: DataFrame, prefix: str, extractor: _ExcerptExtractor
) -> DataFrame:
    """Materialize the excerpts that have at least one seed, assigning each a unique row id."""
    excerpts = df.select(
        f"{prefix}_id", map_texts("text", extractor, _EXCERPT_SCHEMA).alias("excerpt")
    )
    excerpts = excerpts.where("size(excerpt.seeds) > 0")
    row_id_expr = f"monotonically_increasing_id() AS {prefix}_row"
    return materialize(excerpts.selectExpr(row_id_expr, f"{prefix}_id", "excerpt.*"))


def _select_item_seeds(
    items: DataFrame, seed_words: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys, with ``item_row`` and the required match count.

    Boilerplate in the benchmark would pair every document that contains it with every item. To
    avoid this, each item drops its most frequent seeds as long as they alone cannot reach the
    coverage threshold, and every document is credited with the words those seeds could cover.
    """
    seed_positions = items.selectExpr(
        "item_row",
        f"ceil(size(words) * {min_coverage!r}D - 1e-9) AS n_to_cover",
        "posexplode(seeds) AS (place, seed)",
    )
    seed_counts = aggregate(seed_positions, ["seed"], "count(*) AS n_uses")
    # A seed adds one word if the preceding seed is dropped first, otherwise at most all its words.
    previous_dropped_expr = (
        "lag(n_uses) OVER (PARTITION BY item_row ORDER BY place) >= n_uses"
    )
    credit_expr = "sum(gain) OVER (PARTITION BY item_row ORDER BY n_uses DESC, place)"
    item_credit_expr = "max(IF(left_out, credit, 0)) OVER (PARTITION BY item_row)"
    return (
        lookup_join(seed_positions, seed_counts, ["seed"], ["item_row"])
        .selectExpr("*", f"IF({previous_dropped_expr}, 1, {seed_words}) AS gain")
        .selectExpr("*", f"{credit_expr} AS credit")
        .selectExpr("*", "n_uses > 1 AND credit < n_to_cover AS left_out")
        .selectExpr(
            "*", f"ceil((n_to_cover - {item_credit_expr}) / {seed_words}) AS n_needed"
        )
        .where("NOT left_out")
        .select("seed", "item_row", "n_needed")
    )


def _locate_tiles(
    item_words: list[int],
    doc_words: list[int],
    starts: list[int],
    ends: list[int],
    min_tile: int,
) -> Iterator[tuple[int, int, int, int]]:
    for item_index, doc_index, length in greedy_tiles(item_words, doc_words, min_tile):
        yield item_index, length, starts[doc_index], ends[doc_index + length - 1]
