"""Tests for token counting and sequence packing, using the tokenizer library as the reference."""

import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcask.errors import OptionError
from rowcask.llm import queries
from rowcask.llm.packing import (
    best_fit_decreasing,
    assemble_sequences,
    pack_pieces,
    tokenize_and_split,
)
from rowcask.llm.token_counts import TokenCounter, count_merges, count_tokens
from rowcask.llm.vocabulary import Vocabulary, WordCache
from tests.llm.corpora import LONG_TEXT, documents, evaluate
from tests.support import assert_rows, data_dir, create_df, collect_rows, run_sql

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [*"aJSÉ1 '.,<=\u030c\u0338", "|ENDOFTEXT|>", "|endoftext|>"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's İSTANBUL, ΟΔΟΣ é ́x 12345 \x01 \x1c a\xa0b c",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "語" * 3_000 + "a" * 5_000,
    LONG_TEXT[:100_000],
]


@cache
def vocabulary(name=FILES[0]):
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def counter(name):
    return TokenCounter(vocabulary(name))


def ids(text, name=FILES[0]):
    return vocabulary(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@pytest.mark.parametrize("name", FILES)
@given(text=st.text(st.sampled_from("aeth's \n\x01") | st.characters(codec="utf-8")))
@settings(deadline=None)
def test_counting_and_encoding_by_parts_match_reference_tokenizer(name, text):
    parts = vocabulary(name).separable_parts(pa.array([text]))[0].as_py()
    assert sum(map(counter(name).count, parts)) == len(ids(text, name))
    assert vocabulary(name).encode_parts(parts).flatten().to_pylist() == ids(text, name)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2, max_size=4)
)
@settings(deadline=None, max_examples=1_000)
def test_normalizing_case_and_combining_marks_preserves_tokens(texts):
    parts_per_text = vocabulary().separable_parts(pa.array(texts)[1:]).to_pylist()
    for text, parts in zip(texts[1:], parts_per_text, strict=True):
        assert [token for part in parts for token in ids(part)] == ids(text)
    assert vocabulary().separable_parts(pa.array(["Word,"])).to_pylist() == [
        ["word", ","]
    ]


def test_word_cache_returns_correct_results_after_eviction():
    word_cache = WordCache(
        lambda words: pa.array(map(len, words), pa.int32()), max_bytes=60
    )
    for seed in range(20):
        words = ["x" * n for n in random.Random(seed).choices(range(12), k=9)]
        assert word_cache.results(pa.array(words)).to_pylist() == [
            len(word) for word in words
        ]


def test_count_tokens_handles_edge_cases(spark):
    column = count_tokens("text", Vocabulary.load())
    assert evaluate(spark, column, EDGE_CASE_TEXTS) == [
        len(ids(text)) for text in EDGE_CASE_TEXTS
    ]
    assert evaluate(spark, column, []) == []


def test_rejects_tokenizer_with_byte_fallback(spark):
    fallback_vocab = Vocabulary(
        '{"model": {"type": "BPE", "byte_fallback": true}, "added_tokens": []}'
    )
    with pytest.raises(OptionError):
        count_tokens("text", fallback_vocab)


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_decreasing_matches_linear_search(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fill = max((fill for fill in expected if fill + length <= 20), default=0)
        if best_fill:
            expected.remove(best_fill)
        expected.append(best_fill + length)
    bins, _ = best_fit_decreasing(lengths, 20)
    assert sorted(filter(None, np.bincount(bins, lengths))) == sorted(expected)


def test_hierarchical_packing_is_nearly_as_efficient_as_global_packing(spark):
    rng = random.Random(0)
    lengths = [min(200, 1 + int(rng.expovariate(1 / 60))) for _ in range(3_000)]
    pieces_df = create_df(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = pack_pieces(pieces_df, 200, pieces_per_group=200, fan_in=4).collect()
    assert sorted(piece.doc_id for piece in packed) == list(range(3_000))
    assert (
        count_gapless_sequences(packed, 200)
        <= len(set(best_fit_decreasing(lengths, 200)[0])) + 3
    )
    repacked_df = pack_pieces(
        pieces_df.repartition(5), 200, pieces_per_group=200, fan_in=4
    )
    assert_rows(repacked_df, packed)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(OptionError):
        pack_pieces(create_df(spark, [(1, 0, 11)], PIECES_SCHEMA), capacity=10)


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "a " * 63),
        (9, "a " * 63),
        (10, "a " * 64),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows), Vocabulary.load(), capacity=64
    )
    actual = []
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, 64, pieces_per_group=300)
    ).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (n, part.tolist()) for n, part in zip(sequence.doc_ids, parts, strict=True)
        ]
    doc_tokens = [(doc_id, [*ids(text), 0]) for doc_id, text in rows]
    expected = [
        (n, tokens[i : i + 64])
        for n, tokens in doc_tokens
        for i in range(0, len(tokens), 64)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_counts_and_packs_shared_dataset_across_multiple_blocks(spark, monkeypatch):
    for module in ("token_counts", "packing"):
        monkeypatch.setattr(f"rowcask.llm.{module}.WORD_BLOCK_BYTES", 300_000)
    folder = data_dir("sf0.01")
    texts = dict(
        collect_rows(run_sql("SELECT doc_id, text FROM documents", folder)).keys()
    )
    doc_tokens = {doc_id: ids(text) for doc_id, text in texts.items()}
    counts = [
        (n, len(texts[n].encode()), len(tokens), len(tokens) > 2048)
        for n, tokens in doc_tokens.items()
    ]
    assert_rows(queries.token_counts(spark, folder), counts)

    packed = queries.pack_documents(spark, folder).collect()
    total_tokens = sum(len(tokens) + 1 for tokens in doc_tokens.values())
    assert sum(piece.length for piece in packed) == total_tokens
    for piece in packed:
        expected_ids = np.array([*doc_tokens[piece.doc_id], 0], "<u4")[
            2048 * piece.piece :
        ][:2048]
        assert (piece.start, piece.ids_crc32) == (
            2048 * piece.piece,
            zlib.crc32(expected_ids),
        )
    assert count_gapless_sequences(packed, 2048) <= math.ceil(total_tokens / 2048) + 2
