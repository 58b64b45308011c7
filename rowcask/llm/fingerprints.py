"""Lempel-Ziv fingerprints for compression-based text similarity.

A text is parsed into the phrases of a Lempel-Ziv dictionary, and its fingerprint is the smallest
hashes of those phrases. Two fingerprints estimate the Jaccard similarity of the dictionaries, as
in Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance"
(2017). No word tokenization is needed. Unrelated texts in the same language share their short
phrases, so their similarity is about 0.2 rather than 0.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    least,
    lit,
    sha2,
    sort_array,
    try_divide,
)

from rowcask.llm.arrays import RaggedArray, mix64, lengths_to_offsets, sorted_distinct
from rowcask.llm.tasks import iter_blocks, prepare_executors, valid_text
from rowcask.llm.text import code_points, hash_segments

SIGNATURE_SIZE = 256


def phrase_lengths(text: str) -> list[int]:
    """Parse a text left to right into the shortest unseen phrases and return their lengths.

    The dictionary is a trie, so each character costs one step and no substrings are built. The
    lengths sum to the length of the text, so the last phrase may repeat an earlier one.
    """
    root: dict[str, dict] = {}
    lengths = []
    node, length = root, 1
    for character in text:
        if character in node:
            node = node[character]
            length += 1
        else:
            node[character] = {}
            lengths.append(length)
            node, length = root, 1
    return lengths if node is root else [*lengths, length - 1]


def compute_signatures(texts: pa.Array, size: int = SIGNATURE_SIZE) -> pa.Array:
    """Return up to ``size`` of the smallest 31-bit phrase hashes for each text in a block."""
    chars = code_points(texts)
    lengths = chain.from_iterable(map(phrase_lengths, texts.to_pylist()))
    phrase_offsets = lengths_to_offsets(np.fromiter(lengths, np.int64))
    hashes = (
        mix64(hash_segments(chars.values, phrase_offsets)) >> np.uint64(33)
    ).astype(np.int32)
    hashes_by_text = RaggedArray(hashes, np.searchsorted(phrase_offsets, chars.offsets))
    return RaggedArray.of(
        [sorted_distinct(row)[:size] for row in hashes_by_text]
    ).to_arrow()


def compute_fingerprints(*texts: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array column with one fingerprint (an ascending integer array) per text column.

    Texts are not truncated. Equal texts have equal fingerprints, and a null or empty text has an
    empty fingerprint. Duplicate texts within a batch are parsed only once.
    """
    prepare_executors(SparkSession.active())

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        distinct = encoded.dictionary
        signatures = pa.concat_arrays(
            [compute_signatures(distinct[rows], size) for rows in iter_blocks(distinct)]
        )
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        offsets = np.arange(0, len(row_major_indices) + 1, len(columns), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, signatures.take(row_major_indices))

    return arrow_udf(fingerprint_batch, "array<array<int>>")(*map(valid_text, texts))


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the fingerprint of a single text column. See :func:`compute_fingerprints`."""
    return compute_fingerprints(text, size=size)[0]


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate Jaccard similarity as the shared fraction of the union's ``size`` smallest hashes.

    The result ranges from 0 to 1. Equal fingerprints, including two empty ones, score 1.
    """
    union = sort_array(array_union(left, right))
    bottom_k = F.slice(union, 1, size)
    intersection = array_intersect(array_intersect(left, right), bottom_k)
    bottom_k_size = least(F.size(array_union(left, right)), lit(size))
    return coalesce(try_divide(F.size(intersection), bottom_k_size), lit(1.0))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compute each document's similarity to its edited version and to another document.

    Args:
        versions: DataFrame with ``doc_id``, ``text``, ``edited_text`` and ``next_text`` columns.
            Null texts are treated as empty.

    Returns:
        One row per input row, with ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
        ``edited_fingerprint`` (both comma-separated integers), and ``near_edited`` and
        ``near_next``, the similarity of ``text`` to the other two texts.
    """
    fingerprinted = versions.select(
        "doc_id",
        F.length(valid_text("text")).cast("bigint").alias("n_chars"),
        sha2(valid_text("edited_text"), 256).alias("edited_sha256"),
        compute_fingerprints("text", "edited_text", "next_text").alias("prints"),
    )
    original_fp, edited_fp, next_fp = (fingerprinted.prints[i] for i in range(3))
    return fingerprinted.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        array_join(original_fp.cast("array<string>"), ",").alias("fingerprint"),
        array_join(edited_fp.cast("array<string>"), ",").alias("edited_fingerprint"),
        estimate_jaccard(original_fp, edited_fp).alias("near_edited"),
        estimate_jaccard(original_fp, next_fp).alias("near_next"),
    )
