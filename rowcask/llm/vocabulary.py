"""Load tokenizer files and cache results so that each distinct word is tokenized only once."""

import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowcask.errors import OptionError
from rowcask.llm.arrays import RaggedArray

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 << 20

# Each block scans the entire cache once, so blocks are sized to hold a full batch.
WORD_BLOCK_BYTES = 8 << 20
_CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 500
_SEPARATOR = " \x01 "

# A whitespace-insensitive tokenizer encodes this text identically as a whole and word by word.
_SPACING_PROBE = " It's  a\ttest ,\n\n1 2 of the\rspaces\v.\fx "

# A tokenizer that is also case-insensitive and splits on punctuation encodes this text and its
# normalized form identically. The apostrophe is excluded because it may begin a contraction.
_PUNCTUATION = string.punctuation.replace("'", "")
_NORMALIZATION_PROBE = " ".join(
    f"It'S{mark} ABC{mark}{mark}d{mark}'s" for mark in _PUNCTUATION
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, held in memory so that executors need no local file."""

    definition: str

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Self:
        """Read a tokenizer file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise OptionError("name a tokenizer file or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise OptionError(f"{file} is too large to be sent to every executor")
        return cls(file.read_text(encoding="utf-8"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def ignores_spacing(self) -> bool:
        """Whether tokenizing word by word gives the same tokens as tokenizing the full text."""
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        return per_word_ids == self._ids(_SPACING_PROBE)

    def separable_parts(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words if they can be tokenized independently, else keep it whole."""
        if self.ignores_spacing:
            return pc.ascii_split_whitespace(
                self._simplified(texts) if self._simplifies else texts
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )

    def encode_parts(self, parts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each part produced by :meth:`separable_parts`."""
        encoded = [
            self._encode_together(batch) for batch in batched(parts, _WORDS_PER_CALL)
        ]
        return pa.chunked_array(encoded, pa.list_(pa.uint32())).combine_chunks()

    @cached_property
    def _simplifies(self) -> bool:
        (normalized,) = self._simplified(pa.array([_NORMALIZATION_PROBE])).to_pylist()
        probe_changed = normalized != _NORMALIZATION_PROBE
        return probe_changed and self._ids(normalized) == self._ids(
            _NORMALIZATION_PROBE
        )

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Normalize texts to reduce the number of distinct words without changing their tokens.

        For example, ``Word,`` becomes ``word ,``. Only ASCII is modified, excluding letters that
        may precede a combining accent. A block containing an added token, matched
        case-insensitively, is returned unchanged.
        """
        texts = texts.cast(pa.string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        original = data[offsets[0] : offsets[-1]].to_pybytes()
        lowered = original.lower()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(token.content.encode().lower() in lowered for token in added_tokens):
            return texts

        raw, lower = (
            np.frombuffer(content, np.uint8) for content in (original, lowered)
        )
        is_punct = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
        punct_pos = np.flatnonzero(
            np.frombuffer(original.translate(is_punct.tobytes()), bool)
        )
        splits = punct_pos[
            (lower[punct_pos - 1] >= ord("a")) & (lower[punct_pos - 1] <= ord("z"))
        ]
        normalized = lower.copy()
        before_non_ascii = np.flatnonzero(raw[1:] >= 0x80)
        normalized[before_non_ascii] = raw[before_non_ascii]

        starts = offsets - offsets[0]
        starts = (starts + np.searchsorted(splits, starts)).astype(np.int32)
        buffers = map(pa.py_buffer, (starts, np.insert(normalized, splits, ord(" "))))
        return pa.StringArray.from_buffers(len(texts), *buffers)

    def _encode_together(self, parts: Sequence[str]) -> pa.ListArray:
        """Encode words in one call and split on a separator token, unless a word contains it."""
        if self.ignores_spacing and len(sep_ids := self._ids(_SEPARATOR)) == 1:
            ids = np.array(self._ids(_SEPARATOR.join([*parts, ""])), np.uint32)
            ends = np.flatnonzero(ids == sep_ids[0])
            if len(ends) == len(parts):
                return (
                    RaggedArray(ids, np.append(0, ends))
                    .where(ids != sep_ids[0])
                    .to_arrow()
                )
        return pa.array(map(self._ids, parts), pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordCache:
    """A size-bounded cache of per-word function results, backed by Arrow arrays.

    When the cache is full, the least frequently used half is evicted, counting one use per block.
    Eviction affects only how often the function runs, never the results.
    """

    def __init__(
        self, func: Callable[[list[str]], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._function = func
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = func([])
        self._uses = np.zeros(0, np.int32)

    def results(self, words: pa.Array) -> pa.Array:
        """Return the function's result for each word."""
        encoded = words.cast(pa.string()).dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        results = self._results.take(cache_indices).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._forget_half()
        return results

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Add missing words to the cache and return the cache index of each input word."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays(
            [self._results, self._function(new_words.to_pylist())]
        )
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return cache_indices

    def _forget_half(self) -> None:
        keep_indices = np.argsort(self._uses, kind="stable")[
            (len(self._uses) + 1) // 2 :
        ]
        self._words, self._results = self._words.take(keep_indices), self._results.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]
