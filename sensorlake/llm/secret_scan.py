"""Detect credentials in text, including inside nested URL, Unicode, Base64 and compression layers.

The search is breadth-first, starting from the original text. Each entry is scanned and then run
through every applicable decoder. Results are queued unless the same text was already decoded from
the same source span, so the search terminates even for data that decompresses to itself. Findings
are mapped back through the layers to character offsets in the original document.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from sensorlake.llm.corpus import make_row_udf, to_valid_text
from sensorlake.llm.layers import DecodedLayer, Span, decodings

# Secret kind -> (pattern, minimum secret length). The pattern's last group captures the secret.
DETECTORS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
# Finding kind for encoded content that was too large to scan.
UNSCANNED = "unscanned"

_KINDS = [*DETECTORS, UNSCANNED]
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, layers: array<string>, lead: long>>"


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its encoding layers, outermost first.

    Attributes:
        lead: Length of the matched prefix before the secret, such as an assignment's key and operator.
    """

    kind: str
    start: int
    end: int
    layers: list[str]
    lead: int = 0


def scan_for_secrets(
    docs: DataFrame, *, max_expansion: int = 64, spare_length: int = 1 << 24
) -> DataFrame:
    """Apply ``find_secrets`` to each row and return ``doc_id`` and ``findings``, without a shuffle.

    Null or empty texts have no findings. Every row is scanned, even if its id is duplicated or null.
    """
    scan = partial(find_secrets, max_expansion=max_expansion, spare_length=spare_length)
    return docs.select(
        "doc_id", make_row_udf(scan, _FINDINGS_TYPE)(to_valid_text()).alias("findings")
    )


def find_secrets(
    text: str, *, max_expansion: int = 64, spare_length: int = 1 << 24
) -> list[Finding]:
    """Return the secrets in ``text``, sorted by match start, then plaintext before encoded, then kind.

    Escaped secrets get their exact span, while Base64 secrets span the whole encoded run. To guard
    against decompression bombs, the total decoded length is capped at ``max_expansion`` times the text
    length plus ``spare_length``. Content over that limit is reported as ``UNSCANNED``.
    """
    findings: dict[tuple[str, int, int], Finding] = {}
    budget = max_expansion * len(text) + spare_length
    seen = {(text, (0, len(text)))}
    queue: deque[tuple[str, tuple[DecodedLayer, ...]]] = deque([(text, ())])

    def add_finding(
        kind: str, secret_span: Span, match_span: Span, path: tuple[DecodedLayer, ...]
    ) -> None:
        start, end = _to_source_span(secret_span, path)
        lead = start - _to_source_span(match_span, path)[0]
        findings.setdefault(
            (kind, start, end),
            Finding(kind, start, end, [layer.encoding for layer in path], lead),
        )

    while queue:
        current_text, path = queue.popleft()
        for kind, secret_span, match_span in _find_plaintext_secrets(current_text):
            add_finding(kind, secret_span, match_span, path)
        for layer in decodings(current_text, budget):
            full_span = (0, len(layer.text))
            child_path = (*path, layer)
            if (
                not layer.text
                or (state := (layer.text, _to_source_span(full_span, child_path)))
                in seen
            ):
                continue
            if len(layer.text) > budget:
                add_finding(UNSCANNED, full_span, full_span, child_path)
            else:
                budget -= len(layer.text)
                seen.add(state)
                queue.append((layer.text, child_path))
    return sorted(
        findings.values(),
        key=lambda f: (f.start - f.lead, bool(f.layers), _KINDS.index(f.kind), f.end),
    )


def _find_plaintext_secrets(text: str) -> Iterator[tuple[str, Span, Span]]:
    for kind, (pattern, min_length) in DETECTORS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, match.span(pattern.groups), match.span()


def _to_source_span(span: Span, path: tuple[DecodedLayer, ...]) -> Span:
    for layer in reversed(path):
        span = layer.origin(*span)
    return span
