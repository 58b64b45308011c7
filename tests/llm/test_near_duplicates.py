"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcask.llm import queries, queries_sql
from rowcask.llm.arrays import RaggedArray, mix64
from rowcask.llm.components import connected_components
from rowcask.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from rowcask.llm.sketches import shingle_sets, similarity_sketches
from tests.llm.corpora import LONG_TEXT, documents, generate_text, words
from tests.support import assert_matches_sql, assert_rows, data_dir, create_df


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


@dataclass
class ConnectedComponents:
    """Reference implementation that maps each node to the smallest node in its component."""

    least: dict

    def link(self, src, dst):
        low, high = sorted([self.least[src], self.least[dst]])
        if low != high:
            self.least = {
                node: low if label == high else label
                for node, label in self.least.items()
            }


def brute_force_clusters(texts):
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = ConnectedComponents({doc_id: doc_id for doc_id in texts})
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            components.link(left_id, right_id)
    return [
        (n, len(shingles_by_doc[n]), min_id, n == min_id)
        for n, min_id in components.least.items()
    ]


def make_near_duplicate_corpus():
    """Build a corpus of edited copies, a shared passage, sliding windows and very short texts."""
    rng = random.Random(1)
    original = words(1, 120)
    passage = words(2, 60)
    texts = [None, "", " \n", "One two", "one\ttwo ", "one two three", "É a", "é a"]
    for seed in range(150):
        edited = list(original)
        for word in words(1_000 + seed, rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = rng.choice([word, "the"])
        texts.append(" ".join(edited))
    texts += [
        " ".join(words(2_000 + n % 40, rng.randint(5, 40)) + passage)
        for n in range(120)
    ]
    texts += [
        " ".join(words(3, 500)[start : start + 80]) for start in range(0, 400, 10)
    ]
    texts += [generate_text(4)] * 50 + [LONG_TEXT, LONG_TEXT + " more"]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@given(st.lists(st.text("abAÉé \t\n\xa0", max_size=40), min_size=2, max_size=4))
@settings(deadline=None)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hash_sets = [set(row.tolist()) for row in shingle_sets(pa.array(texts), 5)]
    assert [len(hashes) for hashes in hash_sets] == [
        len(shingles(text)) for text in texts
    ]
    assert len(hash_sets[0] & hash_sets[1]) == len(
        shingles(texts[0]) & shingles(texts[1])
    )


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hash_sets = [mix64(np.arange(n * size, (n + 1) * size)) for n in range(100)]
    sketches = similarity_sketches(RaggedArray.of(hash_sets), 160)
    subset_sketches = similarity_sketches(
        RaggedArray.of([hashes[: size * 3 // 4] for hashes in hash_sets]), 160
    )
    similarity = (sketches == subset_sketches).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert similarity.mean() == pytest.approx(0.75, abs=0.015)
    assert similarity.std() < 1.2 * (0.75 * 0.25 / 160) ** 0.5
    assert (
        similarity_sketches(RaggedArray.of(hash_sets[7:8]), 160) == sketches[7]
    ).all()


def test_merges_connected_components_across_tasks(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)]
    edges += [(200, 201), (201, 200), (-5, -5)]
    expected = ConnectedComponents({node: node for edge in edges for node in edge})
    for edge in edges:
        expected.link(*edge)
    actual = connected_components(
        create_df(spark, edges, "node bigint, other bigint"), 30
    ).collect()
    assert sorted(row.node for row in actual) == sorted(expected.least)
    assert all(
        expected.least[row.node] == expected.least[row.component] for row in actual
    )
    assert len({row.component for row in actual}) == 4


def test_clusters_match_brute_force_with_broadcast_disabled(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("rowcask.llm.selection.MAX_BROADCAST_KEYS", -1)
    texts = make_near_duplicate_corpus()
    assert_rows(
        find_near_duplicates(documents(spark, texts.items())),
        brute_force_clusters(texts),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 29 of 40 falls below it.
    rows = [
        (1, generate_text(1, 44)),
        (2, generate_text(1, 34)),
        (3, generate_text(2, 44)),
        (4, generate_text(2, 33)),
    ]
    rows += [(5, generate_text(3))] * 3 + [
        (None, generate_text(3)),
        (6, None),
        (7, None),
        (8, "b"),
        (8, "a"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [*rows[:1], *rows[2:5], *rows[7:10], (8, "a")]
    assert_rows(deduplicated_df, expected, "doc_id", "text")


def test_matches_reference_sql_on_shared_dataset(spark):
    result_df = queries.near_duplicates(spark, data_dir("sf0.01"))
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATES, data_dir("sf0.01"))
