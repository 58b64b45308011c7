"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of
every length up to a limit, shared by two lower-cased texts, normalised so that self-similarity is
1. The Nystrom method restricts the regression to a few landmark passages, so its normal equations
are small sums that can be aggregated per partition. Each language has a one-vs-rest regression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rowcask.llm.arrays import RaggedArray, sorted_distinct, struct_array
from rowcask.llm.selection import sample_per_class
from rowcask.llm.tasks import iter_blocks, map_texts, prepare_executors, valid_text
from rowcask.llm.text import code_points, iter_ngram_hashes, plain_alphabet
from rowcask.storage.workspace import materialize

UNDETERMINED = "und"

# The n-gram hash and text index are packed into one integer so that a single sort deduplicates
# the pairs. The text index occupies the low bits.
_TEXT_INDEX_MASK = np.uint64(0xFFFF)
_FITTING_TASKS = 16


@dataclass(frozen=True)
class NgramPresence:
    """A sparse matrix recording which n-grams occur in each text of a block.

    Attributes:
        grams: The block's n-gram hashes, in ascending order.
        columns: Index into ``grams`` of each nonzero entry.
        rows: Text index of each nonzero entry.
        norms: Square root of each text's distinct n-gram count.
    """

    grams: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_ngram_size: int) -> Self:
        """Extract the n-grams of 1 to ``max_ngram_size`` characters from each text."""
        chars = code_points(texts)
        casefolded = RaggedArray(
            plain_alphabet().folded.take(chars.values), chars.offsets
        )
        text_indices = chars.owners().view(np.uint64)
        pairs_by_length = [
            sorted_distinct((hashes & ~_TEXT_INDEX_MASK | text_indices)[is_complete])
            for hashes, is_complete in iter_ngram_hashes(casefolded, max_ngram_size)
        ]
        pairs = np.sort(np.concatenate(pairs_by_length))
        grams = pairs & ~_TEXT_INDEX_MASK
        rows = (pairs & _TEXT_INDEX_MASK).view(np.int64)
        is_new = np.ones(len(grams), bool)
        is_new[1:] = grams[1:] != grams[:-1]
        norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
        return cls(grams[is_new], np.cumsum(is_new) - 1, rows, norms)

    def presence(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a binary matrix of texts by in-vocabulary n-grams, and their vocabulary indices."""
        vocab_indices = np.searchsorted(vocabulary, self.grams)
        in_vocab = np.searchsorted(vocabulary, self.grams, "right") > vocab_indices
        matrix = np.zeros((in_vocab.sum(), len(self.norms)), np.float32)
        entry_mask = in_vocab[self.columns]
        matrix[
            (np.cumsum(in_vocab) - 1)[self.columns[entry_mask]], self.rows[entry_mask]
        ] = 1
        return matrix.T, vocab_indices[in_vocab]


@dataclass(frozen=True)
class Landmarks:
    """The reference passages for the kernel, stored as one bit per n-gram and passage."""

    longest: int
    grams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, max_ngram_size: int) -> Self:
        """Index the n-grams of the passages."""
        ngrams = NgramPresence.of(passages, max_ngram_size)
        bits = np.zeros((len(ngrams.grams), (len(passages) + 7) // 8), np.uint8)
        masks = (128 >> ngrams.rows % 8).astype(np.uint8)
        np.bitwise_or.at(bits, (ngrams.columns, ngrams.rows // 8), masks)
        return cls(max_ngram_size, ngrams.grams, bits, ngrams.norms)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return np.concatenate(
            [self._block_kernel(texts[rows]) for rows in iter_blocks(texts)]
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights.

        The kernel is an inner product, so ``presence @ gram_weights(c)`` equals ``kernel @ c`` up
        to the text's norm. This makes prediction cost independent of the number of landmarks.
        """
        weights = np.zeros((len(self.grams), coefficients.shape[1]), np.float32)
        for index, row in enumerate(coefficients / self.norms[:, None]):
            weights[
                np.flatnonzero(self.bits[:, index // 8] & (128 >> index % 8))
            ] += row
        return weights

    def _block_kernel(self, texts: pa.Array) -> np.ndarray:
        ngrams = NgramPresence.of(texts, self.longest)
        presence, vocab_indices = ngrams.presence(self.grams)
        landmark_presence = np.unpackbits(
            self.bits[vocab_indices], axis=1, count=len(self.norms)
        )
        return (presence @ landmark_presence.astype(np.float32)) / np.outer(
            ngrams.norms, self.norms
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`fit_language_model`: one weight per landmark n-gram and language."""

    languages: Sequence[str]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the full text's most likely ``language`` and a ``score`` in [0, 1].

        The score is the regression's confidence that the text is in that language. Null texts,
        texts without letters, and all texts if there was no training data get ``und`` and 0. Ties
        go to the language that sorts first.
        """
        return map_texts(text, self._predict_block, "language string, score double")

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the per-language regression scores for each text in a block."""
        ngrams = NgramPresence.of(texts, self.longest)
        presence, vocab_indices = ngrams.presence(self.grams)
        return (
            presence
            @ self.weights[vocab_indices].astype(np.float64)
            / ngrams.norms[:, None]
        )

    def _predict_block(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Round off floating-point noise: summation order depends on the other texts in the block.
        scores = self.scores(texts).round(9)
        language_indices = np.where(
            has_letter, scores.argmax(axis=1), len(self.languages)
        )
        return struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(language_indices),
            score=np.where(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows_per_language: int = 3_000,
    n_landmarks: int = 384,
    landmark_chars: int = 1_000,
    max_ngram_size: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on labelled documents.

    Args:
        labelled_docs: DataFrame with ``doc_id``, ``text`` and ``lang`` columns. Rows with a null or
            empty text or a null language are skipped. The id is used only for sampling; rows are
            not deduplicated.
        max_rows_per_language: Maximum number of full texts sampled per language for training.
        n_landmarks: Number of landmarks, divided among the languages. Each gets at least two.
        landmark_chars: Maximum landmark length. Together with the landmark count, this bounds the
            model size, which is at most ``max_ngram_size`` n-grams per landmark character.
        max_ngram_size: Maximum n-gram length, in characters.
        ridge: Regularisation penalty on the norm of each regression function.
    """
    valid_docs = labelled_docs.select(
        "doc_id", "lang", valid_text("text").alias("text")
    )
    valid_docs = valid_docs.where("lang IS NOT NULL AND text <> ''")
    sample = materialize(sample_per_class(valid_docs, "lang", max_rows_per_language))
    languages = sorted(
        row.lang for row in sample.where("rank = 1").select("lang").collect()
    )
    if not languages:
        return LanguageModel(
            [UNDETERMINED], max_ngram_size, np.zeros(0, np.uint64), np.zeros((0, 1))
        )

    passages = _sample_passages(
        sample, max(2, n_landmarks // len(languages)), landmark_chars
    )
    landmarks = Landmarks.of(passages, max_ngram_size)
    normal_matrix, rhs = np.hsplit(
        _build_normal_equations(sample, landmarks, languages), [len(passages)]
    )
    # Add diagonal jitter so that duplicate landmarks do not make the system singular.
    lhs = (
        normal_matrix
        + ridge * landmarks.kernel(passages)
        + 1e-8 * np.eye(len(passages))
    )
    weights = landmarks.gram_weights(np.linalg.solve(lhs, rhs))
    return LanguageModel(languages, max_ngram_size, landmarks.grams, weights)


def _sample_passages(sample: DataFrame, n_per_language: int, length: int) -> pa.Array:
    """Extract a passage at a pseudorandom offset from each of the top-ranked texts per language."""
    start_expr = f"1 + pmod(hash(text), greatest(length(text) - {length}, 0) + 1)"
    landmark_docs = sample.where(col("rank") <= n_per_language)
    passages = landmark_docs.selectExpr(
        f"substr(text, {start_expr}, {length})"
    ).collect()
    return pa.array(sorted(passage for (passage,) in passages))


def _build_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: Sequence[str]
) -> np.ndarray:
    """Compute ``K' [K Y]`` from the sample's kernel matrix ``K`` and one-hot labels ``Y``."""
    prepare_executors(sample.sparkSession)
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    shape = (len(landmarks.norms), len(landmarks.norms) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = broadcast_landmarks.value.kernel(batch["text"])
            labels = pc.index_in(
                batch["lang"], value_set=pa.array(languages)
            ).to_numpy()
            total += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"total": [total.tobytes()]})

    repartitioned = sample.select("lang", "text").repartition(_FITTING_TASKS)
    partition_totals = repartitioned.mapInArrow(
        aggregate_partition, "total binary"
    ).collect()
    broadcast_landmarks.destroy()
    return sum(np.frombuffer(total).reshape(shape) for (total,) in partition_totals)
