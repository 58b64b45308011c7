"""Test language identification: kernel correctness and accuracy on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rowcask.llm import queries
from rowcask.llm.language import Landmarks, LanguageModel, fit_language_model
from rowcask.sources.parquet import read_table
from tests.llm.corpora import LONG_TEXT, evaluate, generate_text, words
from tests.support import data_dir, create_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
PASSAGES = ["abab", "Ba c", "", "ééé😀", *(generate_text(seed, 5) for seed in range(7))]


def generate_cyrillic_text(seed):
    return " ".join(words(seed, 30, ("да", "нет", "мир", "ко", "ст")))


def test_kernel_equals_normalized_shared_ngram_count():
    def ngrams(text):
        return {
            text.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        }

    def reference_kernel(a, b):
        return len(ngrams(a) & ngrams(b)) / math.sqrt(
            len(ngrams(a)) * len(ngrams(b)) or 1
        )

    texts = ["ABA", "", "c", "é😀 ab", generate_text(3, 9)]
    actual = Landmarks.of(pa.array(PASSAGES), 3).kernel(pa.array(texts))
    assert np.allclose(
        actual, [[reference_kernel(a, b) for b in PASSAGES] for a in texts]
    )


def test_ngram_weight_scores_match_kernel_times_coefficients():
    landmarks = Landmarks.of(pa.array(PASSAGES), 3)
    coefficients = np.random.default_rng(0).normal(size=(len(PASSAGES), 2))
    model = LanguageModel(
        ["x", "y"], 3, landmarks.grams, landmarks.gram_weights(coefficients)
    )
    texts = pa.array([generate_text(20), "ab", "zzz"])
    assert np.allclose(
        model.scores(texts), landmarks.kernel(texts) @ coefficients, atol=1e-6
    )


def test_fit_and_predict_handle_edge_case_texts(spark):
    rows = [(n, generate_text(n), "xx") for n in range(20)]
    rows += [(n, generate_cyrillic_text(n), "yy") for n in range(20, 30)]
    rows += [
        rows[0],
        (None, generate_text(40), "xx"),
        (41, None, "zz"),
        (42, "", "zz"),
        (43, "?", None),
    ]
    model = fit_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    assert model.languages == ["xx", "yy"]

    texts = [
        None,
        "",
        "12 + 3!",
        generate_text(50),
        generate_cyrillic_text(51),
        LONG_TEXT,
        "1 " * 9_000 + generate_cyrillic_text(52),
    ]
    predictions = evaluate(spark, model.predict("text"), texts)
    assert [pred["language"] for pred in predictions] == [
        "und",
        "und",
        "und",
        "xx",
        "yy",
        "xx",
        "yy",
    ]
    assert all(0 <= pred["score"] <= 1 for pred in predictions)
    assert evaluate(spark, model.predict("text"), []) == []


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert evaluate(spark, model.predict("text"), ["abc"]) == [
        {"language": "und", "score": 0}
    ]


def test_accuracy_on_held_out_documents(spark):
    labelled_df = read_table(spark, data_dir("sf0.01"), "documents")
    predictions_df = queries.identify_languages(spark, data_dir("sf0.01")).join(
        labelled_df, "doc_id"
    )
    held_out_fraction, accuracy = predictions_df.selectExpr(
        "avg(int(held_out))", "avg(int(lang = lang_pred)) FILTER (WHERE held_out)"
    ).first()
    assert held_out_fraction == pytest.approx(0.25, abs=0.05)
    assert accuracy > 0.98
