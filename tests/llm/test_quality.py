"""Test that the ordinal quality model recovers known parameters and grades held-out documents."""

import numpy as np
import pytest

from rowcask.llm import queries
from rowcask.llm.arrays import SparseMatrix
from rowcask.llm.quality import fit_cumulative_link, fit_quality_model, filter_by_grade
from rowcask.sources.parquet import read_table
from tests.llm.corpora import LONG_TEXT, documents, evaluate, generate_text
from tests.support import assert_rows, data_dir, create_df

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(seed, grade):
    clean_text = generate_text(seed)
    return [
        clean_text.upper().replace(" ", "!! "),
        f"{clean_text} you rascal",
        clean_text,
    ][grade]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(1, 1, (5_000, 2))
    grades = np.searchsorted(
        [-1, 0.5, 3], features @ [2, -1] + rng.logistic(size=5_000)
    )
    design_matrix = SparseMatrix(
        *np.nonzero(features), features.ravel(), features.shape
    )
    weights, thresholds = fit_cumulative_link(design_matrix, grades, penalty=0.1)
    assert weights == pytest.approx([2, -1], abs=0.12)
    assert thresholds == pytest.approx([-1, 0.5, 3], abs=0.2)


def test_handles_edge_case_ratings_and_texts(spark):
    rows = [(n, make_graded_text(n, n % 3)) for n in range(150)]
    rows += [rows[0], (None, "x"), (200, None), (201, "")]
    ratings = [(n, n % 3) for n in range(150)] + [
        (0, 2),
        (1, None),
        (2, 9),
        (None, 0),
        (200, 2),
    ]
    model = fit_quality_model(
        documents(spark, rows), create_df(spark, ratings, RATINGS_SCHEMA), 3
    )

    texts = [*(make_graded_text(500, grade) for grade in range(3)), None, " \n"]
    texts += [LONG_TEXT, LONG_TEXT + " you old rascal" * 1_000]
    predictions = evaluate(spark, model.grade("text"), texts)
    assert [round(pred["expected_grade"]) for pred in predictions] == [
        0,
        1,
        2,
        0,
        0,
        2,
        1,
    ]
    for pred in predictions:
        assert (
            1 == pred["at_least"][0] >= pred["at_least"][1] >= pred["at_least"][2] >= 0
        )

    docs_df = documents(spark, enumerate(texts))
    assert filter_by_grade(docs_df, model, 2).columns == docs_df.columns
    assert_rows(filter_by_grade(docs_df, model, 1), [(1,), (2,), (5,), (6,)], "doc_id")


def test_generalizes_to_unseen_word_forms_by_stem(spark):
    rows = [
        (n, generate_text(n) + (f" rascal{n}" if n % 2 else f" friend{n}"))
        for n in range(100)
    ]
    ratings_df = create_df(spark, [(n, 1 - n % 2) for n in range(100)], RATINGS_SCHEMA)
    model = fit_quality_model(documents(spark, rows), ratings_df, 2)
    texts = [f"{generate_text(500)} {word}" for word in ("rascally", "friendly")]
    predictions = evaluate(spark, model.grade("text"), texts)
    assert [round(pred["expected_grade"]) for pred in predictions] == [0, 1]


@pytest.mark.parametrize(("ratings", "grade"), [([], 2), ([(1, 1)], 1)])
def test_model_is_constant_with_fewer_than_two_distinct_grades(spark, ratings, grade):
    model = fit_quality_model(
        documents(spark, [(1, "text")]), create_df(spark, ratings, RATINGS_SCHEMA), 3
    )
    assert evaluate(spark, model.grade("text"), ["any"])[0]["expected_grade"] == grade


def test_retention_rates_by_grade_on_held_out_documents(spark):
    ratings_df = queries.labels_to_grades(
        read_table(spark, data_dir("sf0.1"), "labels")
    )
    predictions_df = queries.grade_quality(spark, data_dir("sf0.1")).where("held_out")
    predictions_df = predictions_df.join(ratings_df, "doc_id")
    retention_rates = dict(
        predictions_df.selectExpr("grade", "int(kept)")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert retention_rates[queries.JUNK] < 0.02
    assert retention_rates[queries.ABUSIVE] < 0.15
    assert retention_rates[queries.GOOD] > 0.98
