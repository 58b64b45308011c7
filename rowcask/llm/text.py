"""Vectorized extraction of characters, words and n-grams from a block of texts."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from rowcask.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, lengths_to_offsets

# Character classes. A word is a run of one class, except that each ideograph is its own word.
GAP, LETTER, SYMBOL, IDEOGRAPH = range(4)

# Scripts that are written without spaces: kana and the Han character blocks.
_IDEOGRAPH_RANGES = (
    (0x3041, 0x30FA),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0x20000, 0x3FFFF),
)

# Beyond the first two Unicode planes there are only ideographs, tags and private-use characters.
_FIRST_TWO_PLANES = 0x20000


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from each code point to its character class and its case-folded code point."""

    kinds: np.ndarray
    folded: np.ndarray


@cache
def spaced_alphabet() -> Alphabet:
    """Return an alphabet that splits words on ASCII whitespace and lowercases only A to Z."""
    kinds = np.full(sys.maxunicode + 1, LETTER, np.uint8)
    kinds[list(b" \t\n\v\f\r")] = GAP
    folded = np.arange(len(kinds), dtype=np.uint32)
    folded[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return Alphabet(kinds, folded)


@cache
def punctuated_alphabet() -> Alphabet:
    """Return an alphabet whose words are lowercased Unicode alphanumeric runs or symbol runs."""
    characters = [chr(point) for point in range(_FIRST_TWO_PLANES)]
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    kinds[np.flatnonzero([unicodedata.category(c)[0] in "LMN" for c in characters])] = (
        LETTER
    )
    kinds[np.flatnonzero([c.isspace() for c in characters])] = GAP
    for first, last in _IDEOGRAPH_RANGES:
        kinds[first : last + 1] = IDEOGRAPH
    folded = np.arange(len(kinds), dtype=np.uint32)
    folded[: len(characters)] = [ord(c.lower()[0]) for c in characters]
    return Alphabet(kinds, folded)


@cache
def plain_alphabet() -> Alphabet:
    """Return an alphabet like :func:`punctuated_alphabet`, with symbols only as delimiters."""
    base = punctuated_alphabet()
    return Alphabet(
        np.where(base.kinds == SYMBOL, np.uint8(GAP), base.kinds), base.folded
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return one row of code points per text. A null text yields an empty row."""
    strings = [text or "" for text in texts.to_pylist()]
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return RaggedArray(points, lengths_to_offsets([len(text) for text in strings]))


@dataclass(frozen=True)
class Words:
    """Word hashes and offsets for a block of texts.

    Attributes:
        hashes: One row per text, with a 64-bit hash of each word.
        starts: Start offset of each word, in code points from the start of the block.
        ends: End offset of each word, exclusive.
    """

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(points: RaggedArray, alphabet: Alphabet) -> Words:
    """Split each row of code points into words and hash them."""
    kinds = alphabet.kinds.take(points.values)
    is_boundary = np.zeros(len(kinds) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)
    is_boundary[points.offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    word_indices = np.flatnonzero(kinds[boundaries[:-1]] != GAP)
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    hashes = mix64(
        hash_segments(alphabet.folded.take(points.values), boundaries)[word_indices]
    )
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, points.offsets)), starts, ends
    )


def hash_segments(points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return an unmixed hash per segment. ``boundaries`` must run from 0 to ``len(points)``.

    The hash is multilinear: each character is multiplied by a random coefficient for its position
    in the segment.
    """
    lengths = boundaries[1:] - boundaries[:-1]
    positions = np.arange(len(points))
    positions -= np.repeat(boundaries[:-1], lengths)
    terms = mix64(np.arange(lengths.max(initial=0))).take(positions)
    terms *= points + np.uint32(1)
    prefix_sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(terms, out=prefix_sums[1:])
    return np.diff(prefix_sums[boundaries])


def iter_ngram_hashes(
    items: RaggedArray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-gram starting at each position, for n from 1 to ``max_n``.

    Yields:
        The hashes, and a mask of the n-grams that lie entirely within one row.
    """
    hashes = np.full(len(items.values), GOLDEN_RATIO_64)
    within_row = np.ones(len(hashes), bool)
    for n in range(1, max_n + 1):
        last_items = items.values[n - 1 :]
        hashes = hashes.copy()
        hashes[: len(last_items)] += last_items
        hashes *= GOLDEN_RATIO_64
        yield hashes, within_row
        within_row = within_row.copy()
        within_row[items.offsets[1:][items.lengths() >= n] - n] = False


def hash_ngrams(items: RaggedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a well-mixed n-gram hash per start position, and a mask of those within one row."""
    *_, (hashes, within_row) = iter_ngram_hashes(items, n)
    return mix64(hashes), within_row
