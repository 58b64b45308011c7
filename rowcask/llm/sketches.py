"""Compute shingle sets from texts, and fast similarity sketches from those sets.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match
in a coordinate with probability equal to the Jaccard similarity of their sets, and the number of
matches obeys Chernoff bounds, as with independent MinHash functions. However, a sketch with t
coordinates over a set of n elements costs about n + t log t hashes instead of n t.
"""

import numpy as np
import pyarrow as pa

from rowcask.llm.arrays import RaggedArray, mix64, sorted_distinct
from rowcask.llm.text import (
    code_points,
    iter_ngram_hashes,
    spaced_alphabet,
    split_words,
)

_EMPTY = np.iinfo(np.uint64).max

# A coordinate's high bits store the pass that filled it, and its low bits a random value.
_PASS_SHIFT = np.uint64(40)
_BIN_BITS = np.uint64(24)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words yields
    a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(code_points(texts), spaced_alphabet()).hashes
    widths = np.repeat(np.minimum(words.lengths(), width), words.lengths())
    shingles, is_shingle = np.zeros_like(words.values), np.zeros(len(widths), bool)
    for n, (hashes, within_row) in enumerate(iter_ngram_hashes(words, width), start=1):
        mask = within_row & (widths == n)
        np.copyto(shingles, hashes, where=mask)
        is_shingle |= mask
    return RaggedArray.of(
        [
            sorted_distinct(r)
            for r in RaggedArray(shingles, words.offsets).where(is_shingle)
        ]
    )


def similarity_sketches(sets: RaggedArray, size: int) -> np.ndarray:
    """Return one sketch of ``size`` coordinates per set, all filled unless the set is empty.

    In each of the first ``size`` passes every element is hashed to a bin and a value; in pass
    ``size + j`` all elements go to bin ``j``, so no bin can stay empty. A bin keeps the minimum
    value from the earliest pass that reached it. Later passes cannot change a full sketch, so only
    sets with incomplete sketches are processed further, in growing batches of passes.
    """
    sketches = np.full((len(sets), size), _EMPTY, np.uint64)
    elements, set_ids = sets.values, sets.owners()
    n_done = 0
    while len(elements):
        passes = np.arange(
            n_done, min(n_done + n_done // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements ^ mix64(passes))
        hashed_bins = (hashes >> _PASS_SHIFT) * np.uint64(size) >> _BIN_BITS
        bins = np.where(passes < size, hashed_bins, passes % np.uint64(size)).view(
            np.int64
        )
        values = passes << _PASS_SHIFT | hashes << _BIN_BITS >> _BIN_BITS
        np.minimum.at(
            sketches.reshape(-1), (set_ids * size + bins).ravel(), values.ravel()
        )
        n_done += len(passes)
        is_incomplete = (sketches == _EMPTY).any(axis=1)[set_ids]
        elements = elements[is_incomplete]
        set_ids = set_ids[is_incomplete]
    return sketches


def band_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH bucket hash per sketch and band. Sketches with an identical band share it."""
    coordinate_hashes = mix64(sketches ^ mix64(np.arange(sketches.shape[1])))
    return coordinate_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2)
