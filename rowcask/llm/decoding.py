"""Decode nested encodings layer by layer while tracking offsets into the original text.

Each layer is a string. Decoded bytes are stored as Latin-1 characters (U+0000 to U+00FF), so
binary data such as a compressed stream is preserved for the next decoding step.
"""

import binascii
import bz2
import hashlib
import lzma
import re
import sys
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Span = tuple[int, int]

# The total length of all decoded layers is capped at this base plus a multiple of the input
# length. Normal data stays well below the limit, which guards against decompression bombs.
BASE_DECODE_BUDGET = 16 << 20
_DECODE_BUDGET_PER_CHAR = 64

_PERCENT_ESCAPE_PATTERN = re.compile(r"%[0-9A-Fa-f]{2}")

# Numeric escapes from programming languages and HTML, followed by the full-width and zero-width
# characters used to obfuscate ASCII, both as code points and as UTF-8 bytes.
_UNICODE_ESCAPE_PATTERN = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
    "|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]"
)
_FULL_WIDTH_RANGE = range(0xFF01, 0xFF5F)

# Standard and URL-safe base64 alphabets. Long runs may be line-wrapped, as in MIME and PEM.
_BASE64_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_BASE64_PATTERN = re.compile(
    rf"(?:{_BASE64_CHAR_CLASS}{{60,76}}\r?\n)+{_BASE64_CHAR_CLASS}+=*|{_BASE64_CHAR_CLASS}{{16,}}=*"
)
_BASE64_LINE_PATTERN = re.compile(rf"{_BASE64_CHAR_CLASS}+")
_PLAIN_WORD_PATTERN = re.compile(r"[A-Za-z][a-z]*")
_URLSAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Magic bytes for each compression format.
_COMPRESSION_MAGIC_PATTERN = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])"
    "|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=128 << 20),
}

# RE2-compatible prefilter that matches any text with decodable content.
ENCODING_HINT_PATTERN = "|".join(
    [
        *(
            pattern.pattern
            for pattern in (
                _PERCENT_ESCAPE_PATTERN,
                _UNICODE_ESCAPE_PATTERN,
                _COMPRESSION_MAGIC_PATTERN,
            )
        ),
        rf"{_BASE64_CHAR_CLASS}{{8}}[A-Z0-9+/_=-]|{_BASE64_CHAR_CLASS}[A-Z0-9+/_-]{_BASE64_CHAR_CLASS}{{7}}",
    ]
)


@dataclass(frozen=True, eq=False)
class Layer:
    """The original text, or content decoded from part of a parent layer.

    Attributes:
        text: The content, or None if it exceeded the decode budget.
        encoding: The encoding that was decoded to produce this layer from ``parent``.
        to_parent: Maps a span of ``text`` to its source span in ``parent``.
    """

    text: str | None
    parent: "Layer | None" = None
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the matching span in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def decode_layers(text: str, base_budget: int = BASE_DECODE_BUDGET) -> Iterator[Layer]:
    """Yield the original text and every layer decoded from it, in breadth-first order.

    Depth is unlimited: decoding continues until it produces no new layers. Layers are deduplicated
    by content and span in the original text, which breaks cycles and merges decodings that differ
    only in the order of their steps.
    """
    budget = base_budget + _DECODE_BUDGET_PER_CHAR * len(text)
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        if layer.text is None:
            continue
        for child in _decode_inner_layers(layer, lambda: budget):
            content_hash = hashlib.blake2b(
                child.text.encode(errors="surrogatepass")
            ).digest()
            dedup_key = (content_hash, child.locate(0, len(child.text))[0])
            if dedup_key not in seen:
                seen.add(dedup_key)
                budget -= len(child.text)
                worklist.append(child if budget >= 0 else _mark_undecoded(child))


def _mark_undecoded(layer: Layer) -> Layer:
    return Layer(
        None,
        layer.parent,
        layer.encoding,
        _make_constant_span_mapper(layer.to_parent(0, len(layer.text))),
    )


def _make_constant_span_mapper(span: Span) -> Callable[[int, int], Span]:
    return lambda start, end: span


def _decode_inner_layers(
    layer: Layer, get_budget: Callable[[], int]
) -> Iterator[Layer]:
    yield from _unescape_lines(
        layer, "url", _PERCENT_ESCAPE_PATTERN, lambda found: chr(int(found[0][1:], 16))
    )
    yield from _unescape_lines(
        layer, "unicode", _UNICODE_ESCAPE_PATTERN, _decode_unicode_match
    )
    yield from _decode_base64_runs(layer)
    yield from _decompress_streams(layer, get_budget)


def _decode_unicode_match(found: re.Match) -> str:
    if found.lastindex:
        code_point = int(found[found.lastindex], 10 if found["decimal"] else 16)
        return chr(min(code_point, sys.maxunicode))
    code_point = ord(
        found[0] if len(found[0]) == 1 else found[0].encode("latin-1").decode()
    )
    return (
        chr(code_point - _FULL_WIDTH_RANGE.start + ord("!"))
        if code_point in _FULL_WIDTH_RANGE
        else ""
    )


class _MappedStringBuilder:
    """A string builder that tracks the source span of each appended segment."""

    def __init__(self) -> None:
        self._texts: list[str] = []
        self._starts = [0]
        self._sources: list[Span] = []

    def add(self, text: str, source_span: Span) -> None:
        """Append a verbatim copy of the source span, or the single character it decodes to."""
        self._texts.append(text)
        self._starts.append(self._starts[-1] + len(text))
        self._sources.append(source_span)

    def text(self) -> str:
        return "".join(self._texts)

    def source(self, start: int, end: int) -> Span:
        """Map a non-empty span of the built string back to its source span."""
        first, last = (
            bisect_right(self._starts, offset) - 1 for offset in (start, end - 1)
        )
        return (
            self._sources[first][0] + start - self._starts[first],
            self._sources[last][1] + end - self._starts[last + 1],
        )


def _unescape_lines(
    layer: Layer,
    encoding: str,
    escape_pattern: re.Pattern,
    decode: Callable[[re.Match], str],
) -> Iterator[Layer]:
    """Decode each line with escapes in full, since a secret may be only partially escaped."""
    text, line_end = layer.text, 0
    while first_match := escape_pattern.search(text, line_end):
        cursor = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end())
        line_end = len(text) if line_end < 0 else line_end
        builder = _MappedStringBuilder()
        for found in escape_pattern.finditer(text, cursor, line_end):
            builder.add(text[cursor : found.start()], (cursor, found.start()))
            builder.add(decode(found), found.span())
            cursor = found.end()
        builder.add(text[cursor:line_end], (cursor, line_end))
        if decoded := builder.text():
            yield Layer(decoded, layer, encoding, builder.source)


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may start with unrelated text."""
    for run in _BASE64_PATTERN.finditer(layer.text):
        if _PLAIN_WORD_PATTERN.fullmatch(run[0]):
            continue
        builder = _MappedStringBuilder()
        for line in _BASE64_LINE_PATTERN.finditer(layer.text, *run.span()):
            builder.add(line[0], line.span())
        encoded = builder.text().translate(_URLSAFE_TO_STANDARD)
        for offset in range(4):
            n_bytes = (len(encoded) - offset) * 3 // 4
            padded = encoded[offset:] + "A" * ((offset - len(encoded)) % 4)
            decoded = binascii.a2b_base64(padded)[:n_bytes].decode("latin-1")
            yield Layer(
                decoded,
                layer,
                "base64",
                _make_base64_span_mapper(builder, offset, n_bytes, run.end()),
            )


def _make_base64_span_mapper(
    builder: _MappedStringBuilder, offset: int, n_bytes: int, padded_end: int
) -> Callable[[int, int], Span]:
    def to_source_span(start: int, end: int) -> Span:
        source_start, source_end = builder.source(
            offset + start * 4 // 3, offset + (end * 4 + 2) // 3
        )
        return source_start, padded_end if end == n_bytes else source_end

    return to_source_span


def _decompress_streams(layer: Layer, get_budget: Callable[[], int]) -> Iterator[Layer]:
    """Decompress each stream, even if truncated. Every output span maps to the whole stream."""
    data = None
    for magic in _COMPRESSION_MAGIC_PATTERN.finditer(layer.text):
        data = data or memoryview(layer.text.encode("latin-1", "replace"))
        decompressor = _DECOMPRESSORS[magic.lastgroup]()
        try:
            content = decompressor.decompress(
                data[magic.start() :], max(get_budget(), 0) + 1
            )
        except (zlib.error, lzma.LZMAError, OSError):
            continue
        if content:
            stream_span = (magic.start(), len(data) - len(decompressor.unused_data))
            yield Layer(
                content.decode("latin-1"),
                layer,
                magic.lastgroup,
                _make_constant_span_mapper(stream_span),
            )
