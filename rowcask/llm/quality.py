"""Document quality grading by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features produces a score. Ordered thresholds map the score
to grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. These tail probabilities give the
expected grade and the probability of reaching any target grade.

The features are the term frequencies of words and stems, and the fraction of tokens with each
shape. Shapes detect all-caps text, symbol runs, menus and repeated tokens in any language. Words
detect content such as abuse, and stems generalize to word forms not seen in training. Spark counts
every word and stem in the labelled sample by grade, and only the discriminative ones are fitted,
which bounds the model size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from rowcask.errors import OptionError
from rowcask.llm.arrays import (
    RaggedArray,
    SparseMatrix,
    mix64,
    lookup_indices,
    struct_array,
)
from rowcask.llm.fitting import minimize, sigmoid
from rowcask.llm.selection import prepare_join_keys, sample_at_most
from rowcask.llm.tasks import map_texts
from rowcask.llm.text import Words, code_points, punctuated_alphabet, split_words
from rowcask.operators.frames import aggregate
from rowcask.storage.workspace import materialize

# A feature id is a 48-bit hash. The row index goes in the high bits, so one sort groups by both.
_FEATURE_BITS = 48

# The lowest feature ids are token shapes: token kind with four boolean flags, then token length.
_N_TRAIT_SHAPES = 64
_LONGEST_SHAPE = 12
_N_SHAPES = _N_TRAIT_SHAPES + _LONGEST_SHAPE + 1

# Shape frequencies are few and at most 1, so they are scaled to weigh as much as several words.
_SHAPE_GAIN = 10.0

# Stems are word prefixes of these lengths. Each stem is treated as a separate word.
_PREFIX_LENGTHS = (4, 6)

# Term frequency saturation: a word that occurs once per this many tokens has the value 1, and the
# value approaches 2 as its frequency increases.
_TOKENS_PER_USE = 200

# A discriminative word is this many times more common in one grade than in an adjacent grade, with
# a G statistic that is significant at about p = 0.0005.
_DISCRIMINATIVE_RATIO = 8
_SIGNIFICANCE_THRESHOLD = 12.0


def extract_text_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct feature ids of each text and their values."""
    chars = code_points(texts)
    alphabet = punctuated_alphabet()
    words = split_words(chars, alphabet)
    hashes = words.hashes.values
    row_ids = words.hashes.owners()

    first_chars = chars.values[words.starts]
    last_chars = chars.values[words.ends - 1]
    shape_ids = alphabet.kinds[first_chars].astype(np.int64)
    for flag in (
        alphabet.folded[first_chars] != first_chars,
        alphabet.folded[last_chars] != last_chars,
        (first_chars >= ord("0")) & (first_chars <= ord("9")),
        _flag_repeated_tokens(hashes, row_ids, 1)
        | _flag_repeated_tokens(hashes, row_ids, 2),
    ):
        shape_ids = 2 * shape_ids + flag
    length_ids = _N_TRAIT_SHAPES + np.minimum(words.ends - words.starts, _LONGEST_SHAPE)

    row_bits = row_ids << _FEATURE_BITS
    keys = [
        row_bits | feature
        for feature in (_to_feature_ids(hashes), shape_ids, length_ids)
    ]
    casefolded = alphabet.folded.take(chars.values)
    for length in _PREFIX_LENGTHS:
        word_indices, stem_hashes = _hash_word_prefixes(casefolded, words, length)
        keys.append(row_bits[word_indices] | _to_feature_ids(stem_hashes))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _FEATURE_BITS
    features = keys & (1 << _FEATURE_BITS) - 1
    frequencies = counts / words.hashes.lengths()[rows]
    saturated = 2 * frequencies / (frequencies + 1 / _TOKENS_PER_USE)
    values = np.where(features < _N_SHAPES, _SHAPE_GAIN * frequencies, saturated)
    return (
        RaggedArray(features, np.searchsorted(rows, np.arange(len(texts) + 1))),
        values,
    )


def _to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _hash_word_prefixes(
    chars: np.ndarray, words: Words, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and prefix hashes of the words with at least ``length`` characters."""
    word_indices = np.flatnonzero(words.ends - words.starts >= length)
    starts = words.starts[word_indices]
    hashes = np.full(len(word_indices), length, np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + chars[starts + offset])
    return word_indices, hashes


def _flag_repeated_tokens(
    hashes: np.ndarray, row_ids: np.ndarray, lag: int
) -> np.ndarray:
    """Flag each token that equals the token ``lag`` positions earlier in the same text."""
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[lag:] = hashes[lag:] == hashes[:-lag]
    is_repeat[lag:] &= row_ids[lag:] == row_ids[:-lag]
    return is_repeat


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    extracted, values = extract_text_features(texts)
    columns = lookup_indices(features, extracted.values)
    is_known = columns >= 0
    shape = (len(texts), len(features))
    return SparseMatrix(
        extracted.owners()[is_known], columns[is_known], values[is_known], shape
    )


@dataclass(frozen=True)
class QualityModel:
    """Model fitted by :func:`fit_quality_model`. Grade ``g`` uses ``thresholds[g - 1]``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, text: Column | str) -> Column:
        """Return a struct of ``expected_grade`` and ``at_least`` (element g is ``P(grade >= g)``).

        A null, empty or whitespace-only text gets grade 0 with probability 1.
        """
        return map_texts(
            text, self._grade_block, "expected_grade double, at_least array<double>"
        )

    def _grade_block(self, texts: pa.Array) -> pa.Array:
        scores = _build_design_matrix(texts, self.features) @ self.weights
        probs = sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))
        probs[[not text or text.isspace() for text in texts.to_pylist()], 1:] = 0
        return struct_array(
            expected_grade=probs[:, 1:].sum(axis=1), at_least=pa.array(list(probs))
        )


def filter_by_grade(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Keep documents where ``P(grade >= min_grade) >= min_probability``, preserving all columns."""
    return docs.where(model.grade("text").at_least[min_grade] >= min_probability)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rows: int = 20_000,
    max_words: int = 800,
    penalty: float = 0.03,
) -> QualityModel:
    """Fit an ordinal regression model on rated documents.

    A grade absent from the training data gets probability 0. With no ratings there is no evidence
    of low quality, so the model assigns every text the top grade.

    Args:
        docs: ``doc_id`` and ``text``. Null and empty texts are excluded from training.
        ratings: ``doc_id`` and ``grade``. Null or unmatched ids and null or out-of-range grades
            are ignored. If a document has several ratings, the lowest is used.
        n_grades: Number of grades, from 0 (worst) to ``n_grades - 1``.
        max_rows: Maximum number of rated documents in the training sample.
        max_words: Maximum number of word features. During fitting, the driver holds one value for
            each selected word and each shape that occurs in each sampled text.
        penalty: L2 regularization strength, applied to half the sum of squared weights.
    """
    if n_grades < 2:
        raise OptionError("there must be at least two grades")
    valid_ratings = ratings.where(col("grade").between(0, n_grades - 1))
    grades = aggregate(valid_ratings, ["doc_id"], "int(min(grade)) AS grade")
    grades = grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    rated_docs = docs.select("doc_id", "text").where("text <> ''")
    rated_docs = rated_docs.join(
        prepare_join_keys(sample_at_most(grades, max_rows)), "doc_id"
    )
    # Deduplicate by id so that duplicate rows cannot push the sample over max_rows.
    sample = materialize(
        aggregate(rated_docs, ["doc_id", "grade"], "min(text) AS text")
    )

    grade_counts = dict(sample.groupBy("grade").count().collect())
    classes = np.array(sorted(grade_counts) or [n_grades - 1])
    features = np.zeros(0, np.int64)
    weights = np.zeros(0)
    cutpoints = np.zeros(0)
    if len(classes) > 1:
        features = np.array(
            sorted(
                {
                    *range(_N_SHAPES),
                    *_select_discriminative_words(sample, grade_counts, max_words),
                }
            )
        )
        design, labels = _collect_design(sample, features)
        weights, cutpoints = fit_cumulative_link(
            design, np.searchsorted(classes, labels), penalty
        )
    thresholds = np.array([-np.inf, *cutpoints, np.inf])[
        np.searchsorted(classes, np.arange(1, n_grades))
    ]
    return QualityModel(features, weights, thresholds)


def fit_cumulative_link(
    design: SparseMatrix, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximize the L2-regularized likelihood.

    Each threshold after the first is parameterized as a log increment, which keeps them ordered.
    """
    n_weights = design.shape[1]
    n_cutpoints = grades.max()
    design_t = design.transposed()
    # Centre the features so that the weights do not have to compensate for the thresholds.
    means = design_t @ np.full(len(grades), 1 / len(grades))

    def to_cutpoints(raw_cutpoints: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw_cutpoints[0], np.exp(raw_cutpoints[1:])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weights]
        raw_cutpoints = params[n_weights:]
        scores = design @ weights - means @ weights
        bounds = np.array([-np.inf, *to_cutpoints(raw_cutpoints), np.inf])
        margin_lo = scores - bounds[grades]
        margin_hi = bounds[grades + 1] - scores
        # P(grade) = sigmoid(margin_lo) * sigmoid(margin_hi) * scale, which is numerically stable
        # far from the cutpoints.
        scale = -np.expm1(-(margin_lo + margin_hi))
        nll = (
            np.logaddexp(0, -margin_lo) + np.logaddexp(0, -margin_hi) - np.log(scale)
        ).sum()

        grad_lo = sigmoid(-margin_lo) + 1 / scale - 1
        grad_hi = -sigmoid(-margin_hi) - 1 / scale + 1
        grad_scores = -(grad_lo + grad_hi)
        grad_cutpoints = (
            np.bincount(grades, grad_lo)[1:] + np.bincount(grades, grad_hi)[:-1]
        )
        grad_raw = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, np.exp(raw_cutpoints[1:])
        )
        grad_weights = (
            design_t @ grad_scores - means * grad_scores.sum() + penalty * weights
        )
        return nll + penalty / 2 * (weights @ weights), np.append(
            grad_weights, grad_raw
        )

    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        solution = minimize(loss_and_gradient, np.zeros(n_weights + n_cutpoints))
    return (
        solution[:n_weights],
        to_cutpoints(solution[n_weights:]) + means @ solution[:n_weights],
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return extract_text_features(texts)[0].to_arrow()


def _select_discriminative_words(
    sample: DataFrame, grade_counts: dict[int, int], limit: int
) -> list[int]:
    """Select the word features whose presence is most strongly associated with the grade.

    The limit is split evenly across pairs of adjacent grades, so that an easily separated pair
    cannot displace the features needed for a harder one.
    """
    features = map_texts("text", _extract_feature_lists, "array<bigint>").alias(
        "features"
    )
    exploded = sample.select("grade", features).select(
        "grade", explode("features").alias("feature")
    )
    counts = aggregate(
        exploded,
        ["feature"],
        *(f"count_if(grade = {g}) AS n_{g}" for g in grade_counts),
    )
    counts = materialize(counts.where(col("feature") >= _N_SHAPES))

    selected = []
    for pair in pairwise(sorted(grade_counts)):
        rates = ", ".join(f"n_{grade} / {grade_counts[grade]}" for grade in pair)
        g_stat = _g_statistic({f"n_{grade}": grade_counts[grade] for grade in pair})
        candidates = counts.where(
            f"greatest({rates}) > {_DISCRIMINATIVE_RATIO} * least({rates})"
        )
        significant = candidates.withColumn("merit", expr(g_stat)).where(
            f"merit >= {_SIGNIFICANCE_THRESHOLD}"
        )
        top_k = significant.orderBy(desc("merit"), "feature").limit(
            limit // (len(grade_counts) - 1)
        )
        selected += [row.feature for row in top_k.collect()]
    return selected


def _g_statistic(totals: dict[str, int]) -> str:
    """Build SQL for the G-test statistic of equal rates, given each count column's total."""

    def log_likelihood(hits: str, total: int) -> str:
        terms = (f"({hits})", f"({total} - ({hits}))")
        return " + ".join(
            f"{term} * ln(greatest({term}, 1) / {total})" for term in terms
        )

    unpooled = " + ".join(log_likelihood(hits, total) for hits, total in totals.items())
    return f"2 * ({unpooled} - ({log_likelihood(' + '.join(totals), sum(totals.values()))}))"


def _collect_design(
    sample: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    encoded = map_texts(
        "text", _DesignRowEncoder(features), "columns array<int>, values array<float>"
    )
    table = (
        sample.select("doc_id", "grade", encoded.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    columns, values = table["cells"].combine_chunks().flatten()
    design = SparseMatrix(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy().astype(float),
        (len(table), len(features)),
    )
    return design, table["grade"].to_numpy()


@dataclass(frozen=True)
class _DesignRowEncoder:
    """Encodes each text as a sparse row of the design matrix."""

    features: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        design = _build_design_matrix(texts, self.features)
        offsets = np.searchsorted(design.rows, np.arange(len(texts) + 1))
        return struct_array(
            columns=RaggedArray(design.columns, offsets).to_arrow(),
            values=RaggedArray(design.values.astype(np.float32), offsets).to_arrow(),
        )
