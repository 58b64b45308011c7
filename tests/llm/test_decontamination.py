"""Test greedy string tiling and decontamination against brute-force reference implementations."""

import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from rowcask.llm import queries
from rowcask.llm.decontamination import drop_contaminated, find_contamination
from rowcask.llm.tiling import greedy_tiles
from tests.llm.corpora import LONG_TEXT, documents, generate_text, words
from tests.support import assert_rows, data_dir, create_df, collect_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"


def naive_greedy_tiling(pattern, text, min_length):
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i, j in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[i + length] and pattern[i + length] == text[j + length]:
                length += 1
            if length > best[2]:
                best = (i, j, length)
        i, j, length = best
        if length < min_length:
            return tiles
        pattern[i : i + length] = text[j : j + length] = [None] * length
        tiles.append(best)


@given(*[st.lists(st.integers(0, 3), max_size=40)] * 2, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == naive_greedy_tiling(
        pattern, text, min_length
    )


def test_no_false_negatives_with_boilerplate_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr("rowcask.llm.decontamination._MAX_FILTER_BITS", 256)
    rng, boilerplate = random.Random(0), words(0, 7)
    items = [boilerplate + words(seed, rng.randint(1, 16)) for seed in range(1, 13)]
    docs = []
    for seed in range(60):
        item = rng.choice(items)
        excerpts = [
            item[rng.randrange(len(item)) :][: rng.randint(3, 9)] for _ in range(4)
        ]
        docs.append(
            [
                word
                for excerpt in excerpts
                for word in excerpt + words(100 + seed, seed % 2)
            ]
        )
    expected = []
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        covered = sum(length for _, _, length in naive_greedy_tiling(item, doc, 4))
        if 2 * covered >= len(item):
            expected.append((doc_id, item_id, covered / len(item)))
    matches_df = find_contamination(
        documents(spark, enumerate(map(" ".join, docs))),
        create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert len(expected) > 30
    assert_rows(matches_df, expected, "doc_id", "item_id", "coverage")


def test_reordered_passage_has_full_coverage_and_correct_offsets(spark):
    item = words(1, 30)
    parts = [" ".join(part).upper() for part in (item[18:], item[:10], item[10:18])]
    text = f"😀 {parts[0]}! {generate_text(2)}, {parts[1]}\n{generate_text(3)} ({parts[2]})"
    benchmark_df = create_df(spark, [(7, ", ".join(item))], ITEMS_SCHEMA)
    [leak] = find_contamination(
        documents(spark, [(1, "x"), (2, text)]), benchmark_df
    ).collect()
    assert (leak.doc_id, leak.item_id, leak.coverage) == (2, 7, 1.0)
    assert [text[tile.start : tile.end] for tile in leak.tiles] == parts


def test_drop_contaminated_handles_edge_cases_in_both_inputs(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(5)),
        (3, generate_text(5)),
        (4, "too short"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (None, generate_text(1)),
            *[(5, f"{LONG_TEXT} {generate_text(1)}")] * 2,
        ],
    )
    items = [(None, generate_text(1)), (1, None), (2, "too short"), (2, "too short")]
    clean_df = drop_contaminated(docs_df, create_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, clean_rows, "doc_id", "text")
    assert drop_contaminated(docs_df, create_df(spark, [], ITEMS_SCHEMA)).count() == 8


def test_finds_all_verbatim_matches_in_shared_dataset(spark):
    dataset_dir = data_dir("sf0.01")
    verbatim_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_pairs = set(collect_rows(run_sql(verbatim_sql, dataset_dir)))
    detected_pairs = set(
        collect_rows(queries.benchmark_leaks(spark, dataset_dir), "doc_id", "item_id")
    )
    assert verbatim_pairs and verbatim_pairs <= detected_pairs
    assert len(detected_pairs) < 50
