"""Decode the encodings that can hide a secret, mapping decoded offsets back to the source text."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Patterns and decoders for escape sequences that represent one or two characters.
_ESCAPES: dict[str, tuple[re.Pattern, Callable[[str], str]]] = {
    "url": (re.compile(r"%[0-9A-Fa-f]{2}"), lambda escape: chr(int(escape[1:], 16))),
    "unicode": (
        re.compile(
            r"""\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|["'/\\])"""
        ),
        lambda escape: chr(int(escape[2:], 16)) if len(escape) > 2 else escape[1],
    ),
    "entity": (
        re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"),
        html.unescape,
    ),
    # Raw UTF-8 bytes of the lookalike characters below, as output by other layers.
    "utf-8": (
        re.compile("\xc2\xad|[\xe2\xef][\x80-\xbf]{2}|\xf0[\x80-\xbf]{3}"),
        lambda encoded: encoded.encode("latin-1").decode(errors="replace"),
    ),
    # Full-width letters, mathematical letters and zero-width characters.
    "lookalike": (
        re.compile("[！-～\U0001d400-\U0001d7ff\xad\u200b-\u200d\u2060\ufeff]"),
        lambda glyph: (
            ""
            if unicodedata.category(glyph) == "Cf"
            else unicodedata.normalize("NFKC", glyph)
        ),
    ),
}
_ANY_ESCAPE = re.compile("|".join(pattern.pattern for pattern, _ in _ESCAPES.values()))
# The rest of the current word plus two more. A secret spans at most a name, a separator and a value.
_CONTEXT_PATTERN = re.compile(r"[^ ]*+(?: ++[^ ]*+){0,2}")
# A line-wrapped block, or a single run long enough to encode the shortest secret.
_BASE64 = re.compile(
    r"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}", re.ASCII
)
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n=")
_PRINTABLE_RUN = re.compile(
    rb"[\x20-\x7e]{12}|(?:[\x20-\x7e]|[\xc2-\xf4][\x80-\xbf]{1,3}){12}"
)
# Magic bytes and a decompressor factory for each compression format.
_COMPRESSIONS = {
    "gzip": (
        re.compile("\x1f\x8b\x08"),
        lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    ),
    # Match "x^" only at the start of the text; elsewhere it denotes exponentiation.
    "zlib": (
        re.compile("x(?:[\x01\x9c\xda]|(?<=^x)\\^)"),
        lambda: zlib.decompressobj(),
    ),
    "bzip2": (re.compile("BZh"), lambda: bz2.BZ2Decompressor()),
    "xz": (re.compile("\xfd7zXZ\x00"), lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
    "zstd": (
        re.compile("\\(\xb5/\xfd"),
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
}
# Decompress in small chunks to catch a decompression bomb before it fully expands.
_CHUNK_SIZE = 64


class DecodedLayer(NamedTuple):
    """Text decoded from part of a source text. Bytes are represented as Latin-1 characters.

    Attributes:
        origin: Maps a span of ``text`` to the span of the source text that encodes it.
    """

    encoding: str
    text: str
    origin: Callable[[int, int], Span]


def decodings(text: str, max_length: int) -> Iterator[DecodedLayer]:
    """Yield every single-step decoding of ``text``. Decompression stops once output exceeds ``max_length``."""
    matched_escapes = {
        encoding: escape
        for encoding, escape in _ESCAPES.items()
        if escape[0].search(text)
    }
    for start, end in _find_escaped_spans(text) if matched_escapes else ():
        for encoding, (pattern, decode) in matched_escapes.items():
            if pattern.search(text, start, end):
                yield _decode_escapes(encoding, text, (start, end), pattern, decode)
    for match in _BASE64.finditer(text):
        yield from _decode_base64(match)
    for encoding, (magic, make_decompressor) in _COMPRESSIONS.items():
        if magic.search(text):
            yield from _decode_compressed_streams(
                encoding, text, magic, make_decompressor, max_length
            )


def _find_escaped_spans(text: str) -> list[Span]:
    """Find the spans of escape sequences, padded with enough surrounding words to cover a secret.

    Spans are decoded independently. Decoding the whole text would produce a separate result for
    every combination of their layers.
    """
    spans: list[Span] = []
    reversed_text, position = text[::-1], 0
    while position >= 0 and (escape := _ANY_ESCAPE.search(text, position)):
        start = (
            len(text)
            - _CONTEXT_PATTERN.match(reversed_text, len(text) - escape.start()).end()
        )
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, _CONTEXT_PATTERN.match(text, escape.end()).end()))
        position = text.find(" ", escape.end())
    return spans


def _decode_escapes(
    encoding: str,
    text: str,
    span: Span,
    pattern: re.Pattern,
    decode: Callable[[str], str],
) -> DecodedLayer:
    """Decode ``span`` as alternating literal and escape segments, tracking decoded and source offsets."""
    segments = []
    decoded_offsets = [0]
    source_offsets = [span[0]]
    for escape in pattern.finditer(text, *span):
        for segment, end in (
            (text[source_offsets[-1] : escape.start()], escape.start()),
            (decode(escape[0]), escape.end()),
        ):
            segments.append(segment)
            decoded_offsets.append(decoded_offsets[-1] + len(segment))
            source_offsets.append(end)

    def to_source_span(position: int) -> Span:
        index = bisect_right(decoded_offsets, position) - 1
        source_pos = source_offsets[index] + position - decoded_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (source_pos, source_pos + 1)
        )

    decoded = "".join(segments) + text[source_offsets[-1] : span[1]]
    return DecodedLayer(
        encoding,
        decoded,
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


def _decode_base64(match: re.Match) -> Iterator[DecodedLayer]:
    """Decode a match at every alignment, since unrelated Base64 characters may precede the payload."""
    encoded = match[0].translate(_STANDARD_ALPHABET)
    for offset in range(min(4, len(encoded) - 15)):
        aligned = encoded[offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)]
        data = binascii.a2b_base64(aligned + "==")
        text = data.decode("latin-1")
        if _PRINTABLE_RUN.search(data) or any(
            magic.search(text) for magic, _ in _COMPRESSIONS.values()
        ):
            yield DecodedLayer("base64", text, lambda start, end: match.span())


def _decode_compressed_streams(
    encoding: str,
    text: str,
    magic: re.Pattern,
    make_decompressor: Callable,
    max_length: int,
) -> Iterator[DecodedLayer]:
    """Decompress streams found anywhere in ``text``, such as after a header or a parameter name."""
    data, position = text.encode("latin-1", "replace"), 0
    while match := magic.search(text, position):
        decompressed, end_offset = _decompress(
            data, match.start(), make_decompressor, max_length
        )
        position = max(end_offset, match.end())
        yield DecodedLayer(
            encoding,
            decompressed,
            lambda start, end, span=(match.start(), position): span,
        )


def _decompress(
    data: bytes, position: int, make_decompressor: Callable, max_length: int
) -> tuple[str, int]:
    """Decompress consecutive streams from ``position`` as far as possible; return the text and end offset."""
    decompressed = bytearray()
    decompressor = make_decompressor()
    end_offset = None
    with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        while position < len(data) and len(decompressed) <= max_length:
            chunk = data[position : position + _CHUNK_SIZE]
            decompressed += (output := decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
            if output or decompressor.eof:
                end_offset = position
            if decompressor.eof:
                decompressor = make_decompressor()
    return decompressed.decode("latin-1"), end_offset or position
