"""Extract JSON objects from concatenated bytes that may also contain non-JSON data."""

import codecs
import json
import re
import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_LOOKAHEAD = 512
# Outside a string, truncation raises an error at most this many characters before the end of the input.
_MAX_TOKEN_LENGTH = 16
# Decoding with "surrogateescape" maps each invalid UTF-8 byte to one of these surrogates.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


def iter_json_objects(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield each complete, strictly valid JSON object in order, regardless of chunk boundaries.

    The decoder gets a small lookahead window that grows only if it truncates the object. Given the
    whole buffer, the decoder would count lines from the beginning for every malformed payload.
    """
    decoder = json.JSONDecoder(
        parse_constant=_reject_constant, parse_int=str, parse_float=str
    )
    text_chunks = codecs.iterdecode(chunks, "utf-8", "surrogateescape")
    buffer = ""
    start = 0
    lookahead = _INITIAL_LOOKAHEAD
    while True:
        start = (
            brace_pos if (brace_pos := buffer.find("{", start)) >= 0 else len(buffer)
        )
        if len(buffer) - start < lookahead and (next_chunk := next(text_chunks, "")):
            buffer, start = buffer[start:] + next_chunk, 0
            continue
        if not (window := buffer[start : start + lookahead]):
            return
        try:
            candidate = window[: _find_value_end(window, decoder)]
        except ValueError as error:
            if len(window) == lookahead and _is_truncated(error, lookahead):
                lookahead *= 8
                continue
            candidate = ""
        is_valid = candidate and (
            candidate.isascii() or not _INVALID_BYTE_PATTERN.search(candidate)
        )
        if is_valid:
            yield candidate
        start = start + (len(candidate) if is_valid else 1)
        lookahead = _INITIAL_LOOKAHEAD


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _is_truncated(error: ValueError, length: int) -> bool:
    if not isinstance(error, json.JSONDecodeError):
        return False
    return error.pos >= length - _MAX_TOKEN_LENGTH or error.msg.startswith(
        "Unterminated"
    )


def _find_value_end(text: str, decoder: json.JSONDecoder) -> int:
    try:
        return decoder.raw_decode(text)[1]
    except RecursionError:
        return _find_deep_value_end(text, decoder)


def _find_deep_value_end(text: str, decoder: json.JSONDecoder) -> int:
    """Iteratively find the end of a value nested beyond the recursion limit, decoding only its scalars."""
    bracket_stack: list[str] = []
    pos, expected, just_opened = 0, "value", False
    while bracket_stack or expected == "value":
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        char = text[pos : pos + 1]
        follows_open = just_opened
        just_opened = False
        if (
            bracket_stack
            and char == bracket_stack[-1]
            and (expected == "," or follows_open)
        ):
            bracket_stack.pop()
            pos, expected = pos + 1, ","
        elif expected == "value" and char in ("{", "["):
            bracket_stack.append("}" if char == "{" else "]")
            pos = pos + 1
            expected = "name" if char == "{" else "value"
            just_opened = True
        elif expected == "value" or expected == "name" and char == '"':
            pos = decoder.raw_decode(text, pos)[1]
            expected = "," if expected == "value" else ":"
        elif char == expected:
            pos = pos + 1
            expected = "name" if char == "," and bracket_stack[-1] == "}" else "value"
        else:
            raise json.JSONDecodeError(f"Expecting {expected}", text, pos)
    return pos
