"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression on binary word n-gram features assigns each paragraph to a licence
family or to the ``unknown`` class, which covers ordinary prose and licences not seen in training.
The temperature and the ``unknown`` prior are calibrated on held-out examples. A prediction is then
*confirmed* if the paragraph contains most of one of the family's templates, with n-grams shared by
several families down-weighted.

Training examples are generated from :mod:`rowcask.llm.license_notices` and from paragraphs of the
corpus itself, so that the negative examples are representative of the corpus.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rowcask.llm.arrays import (
    RaggedArray,
    SparseMatrix,
    lookup_indices,
    sorted_distinct,
    struct_array,
)
from rowcask.llm.fitting import log_softmax, minimize
from rowcask.llm.license_notices import (
    LICENSE_FAMILIES,
    NOTICE_FORMATS,
    HARD_NEGATIVES,
    UNKNOWN_LICENSE_FORMATS,
    PREAMBLES,
    LicenseFamily,
)
from rowcask.llm.selection import sample_at_most
from rowcask.llm.tasks import map_texts, valid_text
from rowcask.llm.text import code_points, iter_ngram_hashes, plain_alphabet, split_words

UNKNOWN = "unknown"

_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_TEMPLATE = 5
_PENALTY = 0.02

# A line up to this length that does not end a sentence is treated as hard-wrapped: the paragraph
# continues unless that line or the next is empty.
_WRAP_WIDTH = 100
_SENTENCE_ENDS = [ord(mark) for mark in ".!?"]

# A corpus paragraph is a negative example only if its coverage of every template is below this.
_ORDINARY_TEXT_THRESHOLD = 0.3

_NOTICE_SCHEMA = (
    "struct<family: string, start: bigint, end: bigint, probability: double, "
    "template_share: double, confirmed: boolean>"
)


def split_paragraphs(chars: RaggedArray) -> RaggedArray:
    """Regroup code points into one row per paragraph, including its trailing newline."""
    flat_chars = chars.values
    line_starts = np.flatnonzero(flat_chars == ord("\n")) + 1
    line_offsets = sorted_distinct(np.concatenate([chars.offsets, line_starts]))
    ends = line_offsets[1:] - 1
    ends -= flat_chars[ends - 1] == ord("\r")
    lengths = ends - line_offsets[:-1]
    ends_paragraph = (
        (lengths <= 0) | np.append(lengths[1:] <= 0, True) | (lengths > _WRAP_WIDTH)
    )
    ends_paragraph |= np.isin(flat_chars[np.maximum(ends - 1, 0)], _SENTENCE_ENDS)
    return RaggedArray(
        flat_chars,
        sorted_distinct(
            np.concatenate([chars.offsets, line_offsets[1:][ends_paragraph]])
        ),
    )


def _hash_word_ngrams(chars: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word n-gram."""
    words = split_words(chars, plain_alphabet()).hashes
    ngrams = list(iter_ngram_hashes(words, _MAX_NGRAM_SIZE))
    row_indices = words.owners()
    return (
        np.concatenate([hashes[is_complete] for hashes, is_complete in ngrams]),
        np.concatenate([row_indices[is_complete] for _, is_complete in ngrams]),
    )


def _build_presence_matrix(chars: RaggedArray, vocabulary: np.ndarray) -> SparseMatrix:
    """Build a binary matrix of the vocabulary n-grams in each row, with entries sorted by row."""
    hashes, row_indices = _hash_word_ngrams(chars)
    vocab_indices = lookup_indices(vocabulary, hashes)
    in_vocab = np.flatnonzero(vocab_indices >= 0)
    flat_indices = sorted_distinct(
        row_indices[in_vocab] * len(vocabulary) + vocab_indices[in_vocab]
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    return SparseMatrix(
        rows, columns, np.ones(len(flat_indices)), (len(chars), len(vocabulary))
    )


@dataclass(frozen=True)
class NoticeTemplates:
    """Known licence notice templates and their weighted n-grams.

    Attributes:
        texts: Text of each template.
        families: Licence family index of each template.
        vocabulary: N-gram hashes of all templates.
        weights: N-gram weights, normalised to sum to 1 per template.
    """

    texts: Sequence[str]
    families: np.ndarray
    vocabulary: np.ndarray
    weights: SparseMatrix

    @classmethod
    def of(cls, families: Sequence[LicenseFamily]) -> Self:
        """Build templates from every passage and every combination of name and notice format."""
        texts_by_family = [
            [
                *family.passages,
                *(fmt.format(name) for fmt in NOTICE_FORMATS for name in family.names),
            ]
            for family in families
        ]
        texts = [text for group in texts_by_family for text in group]
        family_indices = np.repeat(
            np.arange(len(families)), [len(group) for group in texts_by_family]
        )
        chars = code_points(pa.array(texts))
        vocabulary = sorted_distinct(_hash_word_ngrams(chars)[0])
        features = _build_presence_matrix(chars, vocabulary)

        in_family = np.zeros((len(families), len(vocabulary)))
        in_family[family_indices[features.rows], features.columns] = 1
        ngram_weights = in_family.sum(axis=0) ** -2.0
        normalized_weights = (
            ngram_weights[features.columns] / (features @ ngram_weights)[features.rows]
        )
        return cls(
            texts,
            family_indices,
            vocabulary,
            replace(features, values=normalized_weights),
        )

    def best_shares(self, features: SparseMatrix, row: int) -> np.ndarray:
        """Return a row's highest weighted template coverage for each family."""
        row_features = np.zeros(len(self.vocabulary))
        row_features[
            features.columns[slice(*np.searchsorted(features.rows, [row, row + 1]))]
        ] = 1
        max_coverage = np.zeros(self.families[-1] + 1)
        np.maximum.at(max_coverage, self.families, self.weights @ row_features)
        return max_coverage.clip(max=1)


@dataclass(frozen=True)
class LicenseModel:
    """A classifier fitted by :func:`fit_license_model`. The last class is ``unknown``."""

    classes: Sequence[str]
    templates: NoticeTemplates
    weights: np.ndarray
    biases: np.ndarray
    min_template_share: float

    def notices(self, text: Column | str) -> Column:
        """Return an array of the full text's paragraphs with a notice probability above 0.5.

        Each element has the most likely ``family``, ``start`` and exclusive ``end`` code point
        offsets, the family's ``probability``, the ``template_share`` (template coverage), and
        whether that coverage ``confirmed`` the family. Null or empty text yields an empty array.
        """
        return map_texts(text, self._scan_block, f"array<{_NOTICE_SCHEMA}>")

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return class probabilities for a small batch of texts, each treated as one paragraph."""
        chars = code_points(pa.array(texts))
        return self._classify(_build_presence_matrix(chars, self.templates.vocabulary))

    def _classify(self, features: SparseMatrix) -> np.ndarray:
        return np.exp(log_softmax(features @ self.weights + self.biases))

    def _scan_block(self, texts: pa.Array) -> pa.Array:
        chars = code_points(texts)
        paragraphs = split_paragraphs(chars)
        features = _build_presence_matrix(paragraphs, self.templates.vocabulary)
        probabilities = self._classify(features)
        notice_rows = np.flatnonzero(probabilities[:, -1] < 0.5)
        families = probabilities[notice_rows, :-1].argmax(axis=1)
        predictions = zip(notice_rows, families, strict=True)
        coverage = np.array(
            [
                self.templates.best_shares(features, row)[family]
                for row, family in predictions
            ]
        )

        starts = paragraphs.offsets[notice_rows]
        ends = paragraphs.offsets[notice_rows + 1]
        list_offsets = np.searchsorted(starts, chars.offsets)
        text_starts = np.repeat(chars.offsets[:-1], np.diff(list_offsets))
        notices = struct_array(
            family=pa.array(self.classes).take(families),
            start=starts - text_starts,
            end=ends - text_starts - (chars.values[ends - 1] == ord("\n")),
            probability=probabilities[notice_rows, families],
            template_share=coverage,
            confirmed=coverage >= self.min_template_share,
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), notices)


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_paragraphs: int = 1_000,
    max_paragraph_chars: int = 2_000,
    min_template_share: float = 0.6,
) -> LicenseModel:
    """Train the licence classifier with negative examples sampled from a corpus.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns. If it has no usable text, only the
            built-in examples are used.
        families: Licence families to recognise, keyed by name.
        max_paragraphs: Maximum number of corpus paragraphs to sample, one per sampled document.
        max_paragraph_chars: Maximum length of a sampled paragraph. Longer ones are skipped.
        min_template_share: Minimum template coverage required to confirm a prediction.
    """
    sampled_docs = sample_at_most(
        docs.select("doc_id", valid_text("text").alias("text")), max_paragraphs
    )
    valid_lines_expr = f"filter(split(text, '\\n'), line -> length(line) BETWEEN 1 AND {max_paragraph_chars})"
    lines = sampled_docs.selectExpr(f"{valid_lines_expr} AS lines").where(
        "size(lines) > 0"
    )
    sampled_lines = lines.selectExpr("lines[pmod(hash(lines), size(lines))]").collect()
    return train_license_model(
        sorted(line for (line,) in sampled_lines), families, min_template_share
    )


def train_license_model(
    corpus_paragraphs: Sequence[str],
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    min_template_share: float = 0.6,
) -> LicenseModel:
    """Train the classifier on an in-memory corpus sample. See :func:`fit_license_model`.

    Licence notices in the sample are detected and excluded from the negative examples.
    """
    templates = NoticeTemplates.of(list(families.values()))
    corpus_features = _build_presence_matrix(
        code_points(pa.array(corpus_paragraphs)), templates.vocabulary
    )
    negatives = [
        text
        for row, text in enumerate(corpus_paragraphs)
        if text.strip()
        and templates.best_shares(corpus_features, row).max() < _ORDINARY_TEXT_THRESHOLD
    ]
    examples = list(
        _generate_training_examples(templates, negatives, unknown=len(families))
    )
    random.Random(0).shuffle(examples)
    calibration_set = examples[: len(examples) // 5]
    training_set = examples[len(examples) // 5 :]

    def vectorize(
        dataset: Sequence[tuple[str, int]],
    ) -> tuple[SparseMatrix, np.ndarray]:
        texts, labels = zip(*dataset, strict=True)
        features = _build_presence_matrix(
            code_points(pa.array(texts)), templates.vocabulary
        )
        return features, np.eye(len(families) + 1)[list(labels)]

    weights, biases = _fit_regression(*vectorize(training_set))
    features, targets = vectorize(calibration_set)
    logit_scale, unknown_shift = _calibrate(features @ weights + biases, targets)
    biases = logit_scale * biases
    biases[-1] += unknown_shift
    classes = [*families, UNKNOWN]
    return LicenseModel(
        classes, templates, logit_scale * weights, biases, min_template_share
    )


def _generate_training_examples(
    templates: NoticeTemplates, negatives: Sequence[str], unknown: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(text, label)`` pairs: verbatim notices, augmented notices and negative examples."""
    rng = random.Random(0)
    prose = [*negatives, *HARD_NEGATIVES]

    def sample_context() -> str:
        return " ".join(rng.choice(prose).split()[: rng.choice([0, 0, 3, 10, 40])])

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 15:
            words = [word for word in words if rng.random() > 0.05]
        return " ".join([sample_context(), *words, sample_context()])

    def make_hard_negative(text: str) -> str:
        words = rng.sample(text.split(), min(4, len(text.split())))
        return " ".join(
            f"{word} {rng.choice(rng.choice(prose).split())}" for word in words
        )

    for text, family in zip(templates.texts, templates.families.tolist(), strict=True):
        # Oversample passages: each has only one template, while a name has one per notice format.
        is_name_template = text.startswith(
            tuple(fmt.partition("{")[0] for fmt in NOTICE_FORMATS)
        )
        for _ in range(1 if is_name_template else len(NOTICE_FORMATS) // 2):
            yield text, family
            yield f"{rng.choice(PREAMBLES)} {text}", family
            yield from (
                (augment(text), family) for _ in range(_EXAMPLES_PER_TEMPLATE - 2)
            )
        yield make_hard_negative(text.replace("-", " ")), unknown
    unknown_notices = [
        fmt.format(name.format("Unheardof"))
        for fmt in NOTICE_FORMATS
        for name in UNKNOWN_LICENSE_FORMATS
    ]
    for text in (*unknown_notices, *HARD_NEGATIVES, *HARD_NEGATIVES, ""):
        yield text, unknown
        yield from ((augment(text), unknown) for _ in range(_EXAMPLES_PER_TEMPLATE - 1))
    yield from ((text, unknown) for text in negatives)


def _fit_regression(
    features: SparseMatrix, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    transposed = features.transposed()

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, biases = params[:-1], params[-1]
        log_probs = log_softmax(features @ weights + biases)
        errors = np.exp(log_probs) - targets
        gradient = np.vstack(
            [transposed @ errors + _PENALTY * weights, errors.sum(axis=0)]
        )
        return _PENALTY / 2 * (weights**2).sum() - (log_probs * targets).sum(), gradient

    fitted_params = minimize(
        loss, np.zeros((features.shape[1] + 1, targets.shape[1])), tolerance=1e-3
    )
    return fitted_params[:-1], fitted_params[-1]


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the logit scale (inverse temperature) and ``unknown`` bias shift on held-out examples.

    As in Platt scaling, the targets are slightly smoothed so that perfectly separable examples do
    not push the probabilities to 0 and 1.
    """
    targets = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
    is_unknown = np.eye(targets.shape[1])[-1]

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(params[0] * logits + params[1] * is_unknown)
        errors = np.exp(log_probs) - targets
        return -(log_probs * targets).sum(), np.array(
            [(errors * logits).sum(), errors[:, -1].sum()]
        )

    logit_scale, unknown_shift = minimize(loss, np.array([1.0, 0.0]))
    return logit_scale, unknown_shift
