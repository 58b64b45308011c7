"""Test that the vectorized text kernels match plain Python applied to each text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcask.llm.fitting import minimize
from rowcask.llm.selection import sample_at_most, sample_per_class
from rowcask.llm.tasks import iter_blocks, map_texts
from rowcask.llm.text import code_points, hash_ngrams, plain_alphabet, split_words
from tests.support import collect_rows


@given(
    st.lists(st.none() | st.text("aAbÉé1 ,\n語😀", max_size=30), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_word_counts_match_reference_and_bigram_hashes_are_one_to_one(texts):
    word_hashes = split_words(
        code_points(pa.array(texts, pa.string())), plain_alphabet()
    ).hashes
    expected = [re.findall("語|[abé1]+", (text or "").lower()) for text in texts]
    assert word_hashes.lengths().tolist() == [len(tokens) for tokens in expected]

    hashes, is_complete = hash_ngrams(word_hashes, 2)
    bigrams = [
        bigram
        for tokens in expected
        for bigram in zip(tokens, tokens[1:], strict=False)
    ]
    assert len(set(zip(bigrams, hashes[is_complete], strict=True))) == len(set(bigrams))
    assert len(set(hashes[is_complete])) == len(set(bigrams))


def test_blocks_contain_each_text_once_regardless_of_length():
    texts = pa.array(["a" * 5_000, "", "b", "c" * 900, "d"])
    blocks = [texts[rows].to_pylist() for rows in iter_blocks(texts, 2_000)]
    assert blocks == [["a" * 5_000], ["", "b"], ["c" * 900, "d"]]


def test_map_texts_replaces_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert invalid_df.select(map_texts("text", pa.array, "string")).first()[0] == "a�b"


def test_sampling_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', 'common') AS lang"
    )
    sample_df = sample_per_class(df, "lang", 50)
    assert collect_rows(sample_df, "lang") == {("rare",): 7, ("common",): 50}
    assert collect_rows(sample_at_most(df, 20)) == collect_rows(
        sample_at_most(df.repartition(3), 20)
    )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [-2 * (1 - x) - 400 * x * (y - x**2), 200 * (y - x**2)]
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(gradient)

    assert np.allclose(minimize(rosenbrock, np.zeros(2)), [1, 1], atol=1e-3)
