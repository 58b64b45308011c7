"""Count byte-pair encoding (BPE) tokens without materializing them.

The symbols of a word form a linked list, and adjacent pairs are stored in a min-heap keyed by
merge rank. The lowest-ranked pair is merged until none remain. Each merge removes one symbol, so
the token count is the initial number of symbols minus the number of merges.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rowcask.errors import OptionError
from rowcask.llm.arrays import lengths_to_offsets
from rowcask.llm.tasks import map_texts
from rowcask.llm.vocabulary import WORD_BLOCK_BYTES, Vocabulary, WordCache

# Tokenizer model and added-token settings under which the token count cannot be derived from
# merges alone.
_UNSUPPORTED_IN_MODEL = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_ADDED_TOKENS = ("single_word", "lstrip", "rstrip")
_PIECE_CACHE_SIZE = 100_000


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, excluding special tokens the tokenizer would insert.

    A null text counts as 0. A special token that appears literally in the text counts as one token.

    Raises:
        OptionError: The tokenizer is not a plain byte-pair encoder.
    """
    definition = json.loads(vocabulary.definition)
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        model["type"] != "BPE"
        or any(model.get(setting) for setting in _UNSUPPORTED_IN_MODEL)
        or any(
            token[setting]
            for token in added_tokens
            for setting in _UNSUPPORTED_IN_ADDED_TOKENS
        )
        or any(
            token["normalized"] and definition["normalizer"] for token in added_tokens
        )
    ):
        raise OptionError("tokens can be counted only for plain byte-pair encoders")
    return map_texts(text, _BlockCounter(vocabulary).count, "bigint", WORD_BLOCK_BYTES)


def count_merges(symbols: Sequence[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, applying the lowest rank first and the leftmost pair on ties."""
    get_rank = ranks.get
    heap = [
        (rank, pos, pair)
        for pos, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    # The empty symbol never merges. It is the sentinel for the end and, via index -1, the start.
    symbols = [*symbols, ""]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols)))
    n_merges = 0
    while heap:
        _, pos, (first, second) = heappop(heap)
        second_pos = next_pos[pos]
        if symbols[pos] != first or symbols[second_pos] != second:
            continue
        n_merges += 1
        symbols[pos] = merged = first + second
        symbols[second_pos] = ""
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank(pair := (symbols[left], merged))) is not None:
            heappush(heap, (rank, left, pair))
        if (rank := get_rank(pair := (merged, symbols[right]))) is not None:
            heappush(heap, (rank, pos, pair))
    return n_merges


class TokenCounter:
    """A token counter that applies a vocabulary's merge rules to each pre-tokenized piece."""

    def __init__(self, vocabulary: Vocabulary):
        definition = json.loads(vocabulary.definition)
        model = definition["model"]
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._ranks = {tuple(rule): rank for rank, rule in enumerate(rules)}
        self._known = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._normalizer = vocabulary.tokenizer.normalizer
        self._splitter = vocabulary.tokenizer.pre_tokenizer
        self._count_piece = lru_cache(_PIECE_CACHE_SIZE)(self._merge_piece)

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        parts = self._added.split(text)
        total = len(parts) - 1
        for part in filter(None, parts):
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            pieces = (
                self._splitter.pre_tokenize_str(normalized)
                if self._splitter
                else [(normalized, None)]
            )
            for piece, _ in pieces:
                total += self._count_piece(piece)
        return total

    def _merge_piece(self, piece: str) -> int:
        symbols = [*piece[:-1], piece[-1:] + self._word_end]
        if not self._known.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in self._known]
        return len(symbols) - count_merges(symbols, self._ranks)


@dataclass(frozen=True)
class _BlockCounter:
    vocabulary: Vocabulary

    @cached_property
    def _cache(self) -> WordCache:
        counter = TokenCounter(self.vocabulary)
        return WordCache(lambda words: pa.array(map(counter.count, words), pa.int32()))

    def count(self, texts: pa.Array) -> pa.Array:
        parts = self.vocabulary.separable_parts(texts)
        cumulative_counts = lengths_to_offsets(
            self._cache.results(parts.values).to_numpy()
        )
        return pa.array(np.diff(cumulative_counts[parts.offsets.to_numpy()]))
