"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993).

A tile pairs a run of tokens in one sequence with an identical run in the other. The longest match
is tiled first, no token is used twice, and tiles may appear in any order, so a passage with
reordered sentences gets the same coverage as a verbatim copy.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Sentinel that never matches. It represents an already tiled token or a gap in a sequence.
MARKED = 0

_MODULUS = 2**61 - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A matching token run: its start offsets in the pattern and the text, and its length."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Return the tiles of at least ``min_length`` tokens, in the order they are selected.

    Ties in length are broken by earliest position in the pattern, then in the text.
    The search starts with a large window and halves it whenever no match is found.
    """
    pattern = [*pattern, MARKED]
    text = [*text, MARKED]
    tiles = []
    window = max(min_length, min(_FIRST_SEARCH_LENGTH, len(pattern) - 1))
    while True:
        matches = _longest_matches(pattern, text, window)
        if not matches:
            if window == min_length:
                return tiles
            window = max(min_length, window // 2)
        for tile in sorted(matches):
            pattern_span = slice(tile.pattern_start, tile.pattern_start + tile.length)
            text_span = slice(tile.text_start, tile.text_start + tile.length)
            if MARKED not in pattern[pattern_span] and MARKED not in text[text_span]:
                pattern[pattern_span] = text[text_span] = [MARKED] * tile.length
                tiles.append(tile)


def _longest_matches(pattern: list[int], text: list[int], window: int) -> list[Tile]:
    """Return all longest unmarked matches, provided they span at least ``window`` tokens."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, window):
        starts_by_hash[window_hash].append(start)
    if not starts_by_hash:
        return []
    matches, max_length = [], window
    for text_start, window_hash in _rolling_hashes(text, window):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            # Both sequences end with a sentinel, which also guards their start via index -1.
            if pattern[pattern_start - 1] == text[text_start - 1] != MARKED:
                continue
            length = 0
            while (
                pattern[pattern_start + length] == text[text_start + length] != MARKED
            ):
                length += 1
            if length > max_length:
                matches, max_length = [], length
            if length == max_length:
                matches.append(Tile(pattern_start, text_start, length))
    return matches


def _rolling_hashes(tokens: list[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and rolling hash of every unmarked window."""
    outgoing_factor = pow(_BASE, window, _MODULUS)
    window_hash = run_length = 0
    for pos, token in enumerate(tokens):
        if token == MARKED:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[pos - window] if run_length > window else 0
        window_hash = (
            window_hash * _BASE + token - outgoing_token * outgoing_factor
        ) % _MODULUS
        if run_length >= window:
            yield pos - window + 1, window_hash
