"""Test secret detection under nested encodings. All credentials in this file are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote_from_bytes

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcask.llm import decoding, queries
from rowcask.llm.secret_scans import SecretScanner
from tests.llm.corpora import LONG_TEXT, evaluate
from tests.support import assert_rows, data_dir, collect_rows, run_sql

SECRET = b"password=NotARealOne42"
KINDS = ("assign", "access", "hex")
FRAGMENTS = ["Token", "ſecret", "=", ': "', "AKIA", "ABC123", "0af" * 6, " 😀"]
ENCODERS = {
    "url": lambda data: quote_from_bytes(data, safe="").encode(),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "wrapped base64": base64.encodebytes,
    "unpadded base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: quote_from_bytes(zlib.compress(data)).encode(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
}


def find_expected_spans(text):
    """Apply a reference version of the base rules: find all matches, then filter by length."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m, 0)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [(m, 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    matches += [(m, 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [
        (KINDS[k], start, end)
        for start, k, end in sorted((m.start(), k, m.end()) for m, k in matches)
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plaintext_findings_match_reference_rules(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in SecretScanner().scan(text) if not finding.encodings
    ] == find_expected_spans(text)


@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
@settings(deadline=None, derandomize=True, max_examples=200)
def test_detects_secret_in_nested_encodings_and_maps_offsets_to_source(encodings):
    encoded = SECRET
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    text = f"é😀 see ({encoded.decode()}) for more"
    findings = [
        finding for finding in SecretScanner().scan(text) if finding.kind == "assign"
    ]
    assert findings and all(
        8 <= finding.start < finding.end <= 8 + len(encoded) for finding in findings
    )
    assert SecretScanner().scan(SecretScanner().redact(text)) == []


def test_spans_cover_only_the_encoded_secret():
    text = "get /a%20b?x=1&api_key%3Dabcd%2Befgh&y=2"
    [finding] = SecretScanner().scan(text)
    assert (text[finding.start : finding.end], finding.encodings) == (
        "api_key%3Dabcd%2Befgh",
        ["url"],
    )

    text = "at /v1/" + base64.b64encode(b" " * 30 + SECRET + b" " * 30).decode()
    assert [result[:3] for result in SecretScanner().scan(text)] == [("assign", 47, 77)]


def test_decoding_depth_is_unlimited():
    findings = SecretScanner().scan("token%" + "25" * 300 + "3Dabcdefgh")
    assert [finding.encodings for finding in findings if finding.kind == "assign"] == [
        ["url"] * 301
    ]


def test_stream_that_decompresses_to_itself_is_decoded_once(monkeypatch):
    class IdentityDecompressor:
        unused_data = b""

        def decompress(self, data, limit):
            return bytes(data)

    monkeypatch.setitem(decoding._DECOMPRESSORS, "gzip", IdentityDecompressor)
    assert len(list(decoding.decode_layers("\x1f\x8b\x08 again"))) == 2


def test_decompression_bomb_is_reported_instead_of_expanded():
    bomb = base64.b64encode(gzip.compress(bytes(5_000_000), mtime=0)).decode()
    findings = SecretScanner(allowance=1_000).scan(f"a {bomb} token=abcdefgh")
    assert findings[0][:3] == ("unopened", 2, 2 + len(bomb))
    assert findings[-1].kind == "assign"


@pytest.mark.parametrize("name", ENCODERS)
def test_prefilter_accepts_every_encoding(spark, name):
    [findings] = evaluate(
        spark, SecretScanner().findings("text"), [ENCODERS[name](SECRET).decode()]
    )
    assert "assign" in [finding["kind"] for finding in findings]


def test_redaction_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        "clean",
        f'{LONG_TEXT} token = "{"ab12" * 10}".',
        "ｓｅｃｒｅｔ=ab​cdefgh",
    ]
    expected = [
        None,
        None,
        None,
        f'{LONG_TEXT} token = "[REDACTED]".',
        "ｓｅｃｒｅｔ=[REDACTED]",
    ]
    assert evaluate(spark, SecretScanner().redacted("text"), texts) == expected
    assert evaluate(spark, SecretScanner().findings("text"), []) == []


def test_multi_block_scan_matches_reference_rules_on_shared_dataset(spark, monkeypatch):
    monkeypatch.setattr("rowcask.llm.secret_scans._BLOCK_BYTES", 100_000)
    expected = []
    for doc_id, text in collect_rows(
        run_sql("SELECT doc_id, text FROM documents", data_dir("sf0.01"))
    ):
        spans = find_expected_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.scan_secrets(spark, data_dir("sf0.01")), expected)
