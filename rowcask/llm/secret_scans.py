"""Detect and redact credentials, including those inside arbitrarily nested encodings.

Each layer decoded by :mod:`rowcask.llm.decoding` is scanned with the same rules as the plain
text, and matches are mapped back to their encoded spans in the original document.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rowcask.llm.decoding import (
    BASE_DECODE_BUDGET,
    ENCODING_HINT_PATTERN,
    Layer,
    decode_layers,
)
from rowcask.llm.tasks import map_texts

# Finding kind for a span that exceeds the decode budget. It may contain secrets, so it is reported.
UNOPENED = "unopened"

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one type of secret.

    Attributes:
        kind: Name of the secret type.
        pattern: Regex compatible with both Python and RE2. Matches are leftmost and
            non-overlapping. The secret is the last capture group, or the whole match if none.
        min_length: Minimum secret length. Matches with a shorter secret are ignored.
    """

    kind: str
    pattern: str
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)
_FINDING_DDL = (
    "struct<kind: string, start: bigint, end: bigint, secret_start: bigint, "
    "encodings: array<string>>"
)

# Use large blocks because the prefilter regex is compiled once per block.
_BLOCK_BYTES = 8 << 20


class Finding(NamedTuple):
    """A match, given as code point offsets into the document with ``end`` exclusive.

    The secret value begins at ``secret_start``. ``encodings`` lists the encodings around the
    match, outermost first, and is empty for a plain-text match.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    encodings: list[str]


@dataclass(frozen=True)
class SecretScanner:
    """A rule-based secret scanner that decodes at most ``allowance`` characters per text."""

    rules: Sequence[Rule] = BASE_RULES
    allowance: int = BASE_DECODE_BUDGET

    def findings(self, text: Column | str) -> Column:
        """Return an array of :class:`Finding` structs for the full text; empty for null input.

        Findings are sorted by start, rule and end. Findings of different kinds may overlap.
        """
        return map_texts(
            text, self._find_in_block, f"array<{_FINDING_DDL}>", _BLOCK_BYTES
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace each contiguous span of secrets with ``[REDACTED]``; null if there are none."""
        return map_texts(text, self._redact_block, "string", _BLOCK_BYTES)

    def scan(self, text: str) -> list[Finding]:
        """Return one text's findings, deduplicated across layers by keeping the outermost."""
        unique_findings: dict[tuple, Finding] = {}
        for layer in decode_layers(text, self.allowance):
            for finding in self._scan_layer(layer):
                unique_findings.setdefault(finding[:3], finding)
        kinds = [*(rule.kind for rule in self.rules), UNOPENED]
        return sorted(
            unique_findings.values(),
            key=lambda f: (f.start, kinds.index(f.kind), f.end),
        )

    def redact(self, text: str) -> str | None:
        """Redact a single string, with the same semantics as :meth:`redacted`."""
        parts, cursor = [], 0
        for start, end in sorted((f.secret_start, f.end) for f in self.scan(text)):
            if start > cursor or not parts:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def _scan_layer(self, layer: Layer) -> Iterator[Finding]:
        if layer.text is None:
            (start, end), encodings = layer.locate(0, 1)
            yield Finding(UNOPENED, start, end, start, encodings)
            return
        for rule in self.rules:
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                secret_span = match.span(match.lastindex or 0)
                if secret_span[1] - secret_span[0] >= rule.min_length:
                    (start, end), encodings = layer.locate(*match.span())
                    (secret_start, _), _ = layer.locate(*secret_span)
                    yield Finding(rule.kind, start, end, secret_start, encodings)

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        """Prefilter texts in one RE2 pass, replacing those that need no full scan with None."""
        prefilter = "|".join(
            [*(rule.pattern for rule in self.rules), ENCODING_HINT_PATTERN]
        )
        # Arrow's if_else would be shorter, but it corrupts the strings of a sliced array.
        flagged = zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist(), strict=True
        )
        return [
            text.as_py() if is_candidate else None for text, is_candidate in flagged
        ]

    def _find_in_block(self, texts: pa.Array) -> pa.Array:
        findings = [self.scan(text) if text else [] for text in self._suspects(texts)]
        return pa.array(findings, pa.list_(_FINDING))

    def _redact_block(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and self.redact(text) for text in self._suspects(texts)], pa.string()
        )
