"""Test Lempel-Ziv fingerprints against the exact Jaccard similarity of the phrase dictionaries."""

from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcask.llm.fingerprints import (
    compare_versions,
    fingerprint,
    phrase_lengths,
    compute_signatures,
)
from tests.llm.corpora import LONG_TEXT, evaluate, generate_text
from tests.support import create_df

VERSIONS_SCHEMA = "doc_id bigint, text string, edited_text string, next_text string"


def extract_phrases(text):
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def jaccard(left, right):
    return len(extract_phrases(left) & extract_phrases(right)) / len(
        extract_phrases(left) | extract_phrases(right)
    )


def test_each_phrase_extends_an_earlier_phrase_by_one_character():
    assert extract_phrases("abababa😀ab") == {"a", "b", "ab", "aba", "😀"}
    assert phrase_lengths("abababa😀ab") == [1, 1, 2, 3, 1, 2]


@settings(deadline=None)
@given(st.text("ab\0😀", max_size=300))
def test_trie_phrases_match_reference_and_have_distinct_hashes(text):
    offsets = accumulate(phrase_lengths(text), initial=0)
    assert {text[start:end] for start, end in pairwise(offsets)} == extract_phrases(
        text
    )
    original, empty, _, duplicate = compute_signatures(
        pa.array([text, "", "aa", text])
    ).to_pylist()
    assert (
        original == duplicate
        and empty == []
        and len(original) == len(extract_phrases(text))
    )


def test_repeated_character_builds_deep_trie():
    assert phrase_lengths("a" * (3_000 * 3_001 // 2)) == list(range(1, 3_001))


def test_fingerprint_is_deterministic_and_covers_end_of_long_text(spark):
    texts = [
        None,
        "",
        generate_text(1),
        generate_text(1),
        LONG_TEXT,
        LONG_TEXT + LONG_TEXT.upper(),
    ]
    null, empty, original, duplicate, long, extended = evaluate(
        spark, fingerprint("text"), texts
    )
    assert null == empty == []
    assert original == duplicate == sorted(set(original))
    assert len(long) == 256 and long != extended


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    texts = {n: generate_text(n, n) for n in (5, 20, 500, 3_000)}
    rows = [
        (
            n,
            text,
            text[: len(text) // 2] + generate_text(1, n // 2),
            generate_text(2, n),
        )
        for n, text in texts.items()
    ]
    actual = {
        row.doc_id: row
        for row in compare_versions(create_df(spark, rows, VERSIONS_SCHEMA)).collect()
    }
    for n, text, edited, other in rows:
        tolerance = 0.1 if n > 20 else 1e-12
        assert actual[n].near_edited == pytest.approx(
            jaccard(text, edited), abs=tolerance
        )
        assert actual[n].near_next == pytest.approx(jaccard(text, other), abs=tolerance)
        assert actual[n].near_edited > actual[n].near_next


def test_empty_texts_are_similar_only_to_each_other(spark):
    versions_df = create_df(spark, [(None, None, "", "x")] * 2, VERSIONS_SCHEMA)
    result_df = compare_versions(versions_df).select(
        "n_chars", "fingerprint", "near_edited", "near_next"
    )
    assert result_df.collect() == [(0, "", 1.0, 0.0)] * 2
    assert compare_versions(create_df(spark, [], VERSIONS_SCHEMA)).count() == 0
