"""Tests for secret scanning. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm import secret_scan
from sensorlake.llm.layers import DecodedLayer
from sensorlake.llm.queries import secret_spans
from sensorlake.llm.secret_scan import (
    UNSCANNED,
    Finding,
    find_secrets,
    scan_for_secrets,
)
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    read_stored_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_rows

SECRET = b"password = 'not-a-real-one'"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "entity": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "wrapped base64": lambda data: base64.encodebytes(b"." * 50 + b" " + data).strip(),
    "gzip": lambda data: base64.b64encode(
        gzip.compress(b"first member ") + gzip.compress(data)
    ),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def find_reference_spans(text: str, group: int = 2) -> list[tuple]:
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["toKen", "api_key", "ſecret", "AKIA", "A1" * 8, "0f" * 6, *"=:' 🙂%\\&;3D"]
        )
    )
)
def test_plaintext_findings_match_reference_patterns(parts):
    text = "".join(parts)
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if not finding.layers
    ] == find_reference_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_detects_secret_in_nested_encodings(encodings):
    encoded = SECRET
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    findings = [
        finding
        for finding in find_secrets(f"🙂 see {encoded.decode()} here")
        if finding.kind == "assign"
    ]
    assert findings
    assert all(
        6 <= finding.start < finding.end <= 6 + len(encoded) for finding in findings
    )


@pytest.mark.parametrize(
    ("before", "secret", "layers"),
    [
        ("é%20token%253D", "ab%2563def", ["url", "url"]),
        (r"{\"secret\": \"", r"\u0061bcdef", ["unicode"]),
        ("ｔｏ\u200bｋｅｎ＝", "abcdeｆ", ["lookalike"]),
        (
            "see http://example.com",
            "/x/" + base64.b64encode(b"\n" + SECRET).decode(),
            ["base64"],
        ),
    ],
)
def test_maps_spans_to_original_text_offsets(before, secret, layers):
    (finding,) = find_secrets(f"{before}{secret} end")
    assert finding.layers == layers
    assert finding.end == len(before + secret)
    assert finding.start == len(before.removesuffix("com"))


@pytest.mark.parametrize(
    "hidden",
    [
        "%74oken  =  abcdef",
        "token %3D abcdef",
        "token = %61bcdef",
        "%74oken &#32; \u200b = %20 &#97;bcdef",
    ],
)
def test_detects_assignment_with_escape_in_any_part(hidden):
    text = f"{generate_text(9, 1)} {hidden} {generate_text(9, 2)}"
    (finding,) = find_secrets(text)
    assert text[finding.start : finding.end] == hidden.split()[-1]


def test_unrelated_escapes_in_long_text_do_not_exhaust_decoding_budget():
    benign_escapes = ["a%252520b", "x &amp;amp;amp; y", r"\\\\u0041", "ｆｕｌｌ"]
    encoded_secrets = [
        "pass%252577ord%25253Dnot-real",
        r"&amp;amp;#116;oken%25253D\\u0061bcdefgh",
    ]
    text = f" {generate_text(2000, 1)} ".join(benign_escapes + encoded_secrets)
    findings = find_secrets(text, max_expansion=1, spare_length=0)
    assert [(f.kind, text[f.start : f.end]) for f in findings] == [
        ("assign", "not-real"),
        ("assign", r"\\u0061bcdefgh"),
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def swap_case(text: str, _: int) -> list[DecodedLayer]:
        return [DecodedLayer("case", text.swapcase(), lambda start, end: (start, end))]

    monkeypatch.setattr(secret_scan, "decodings", swap_case)
    assert find_secrets("akia" + "x" * 16) == [Finding("access", 0, 20, ["case"])]


def test_reports_decompression_bomb_as_unscanned():
    gzip_bomb = base64.b64encode(gzip.compress(b" " * 3_000_000)).decode()
    assert find_secrets(gzip_bomb, spare_length=1000) == [
        Finding(UNSCANNED, 0, len(gzip_bomb), ["base64", "gzip"])
    ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_decompresses_stream_at_any_offset(compress):
    compressed = compress(b"\n".join([SECRET] * 9))
    for encoded in (
        quote(compressed, safe=""),
        base64.b64encode(b"\x00\x02v1" + compressed).decode(),
    ):
        text = f"see it at ?state={encoded}&page=2 or not"
        assert [text[f.start : f.end] for f in find_secrets(text)][0] == encoded


def test_scans_readable_prefix_of_truncated_archive():
    compressed = gzip.compress(SECRET + b" " + generate_text(300, 1).encode())
    assert [
        finding.kind
        for finding in find_secrets(base64.b64encode(compressed[:-200]).decode())
    ] == ["assign"]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_documents(),
            (11, f"{generate_text(30_000, 1)} {SECRET.decode()}", "a"),
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_scans_full_text_of_edge_case_rows(spark, rows):
    actual = collect_rows(
        scan_for_secrets(create_df(spark, rows)), "doc_id", "findings.kind"
    )
    assert_same_rows(actual, [(row[0], ["assign"] * (row[0] == 11)) for row in rows])


def test_reported_assignment_span_covers_key_and_value(spark, tmp_path):
    texts = [
        "🙂 Token' = 'abcdef' token=short",
        f"api_key:{'0f' * 12}",
        "x %74oken=abcdef",
        None,
    ]
    create_df(spark, [(n, text, "a") for n, text in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def hash_spans(spans: str) -> str:
        return hashlib.sha256(spans.encode()).hexdigest()

    expected = [
        (0, 1, 0, 0, hash_spans("assign:2:18"), "assign:2:18"),
        (1, 1, 0, 1, hash_spans("assign:0:32,hex:8:32"), "assign:0:32,hex:8:32"),
        (2, 0, 0, 0, hash_spans(""), "encoded_assign:2:16"),
        (3, 0, 0, 0, hash_spans(""), ""),
    ]
    assert_same_rows(secret_spans(spark, str(tmp_path)), expected)


def test_sample_data_matches_reference_patterns(spark, sample_dir):
    results_by_id = {
        doc_id: values
        for doc_id, *values in collect_rows(secret_spans(spark, sample_dir))
    }
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text, group=0)
        ]
        *counts, digest, all_spans = results_by_id.pop(doc_id)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert all_spans == ",".join(expected_spans)
    assert not results_by_id
