"""Fast path for reading payloads in the stock firmware's layout without a JSON parser.

Nearly every payload starts with the same five members in the same order::

    {"sensor_id": "a", "temperature": 24.3, "humidity": 61, "air_quality_index": 73, "timestamp": "..."}

A regex validates such a payload as strict JSON, and its values are then extracted by position, at
a third of the cost of parsing. The regex has no false positives, and anything it does not match
falls back to the parser, so the layout affects only performance, never the result.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    split,
    struct,
    substr,
    substring_index,
    when,
)

_INTEGER = r"-?(?:0|[1-9]\d{0,8})"
_DECIMAL = rf"{_INTEGER}(?:\.\d{{1,20}})?"
# Printable ASCII except quote and backslash, so any match is also valid UTF-8.
_UNESCAPED_CHAR = r"[\]-~#-\[ !]"
_STRING = rf'"{_UNESCAPED_CHAR}*+"'
_ID = rf'"(?:{_UNESCAPED_CHAR}++|\\u\p{{XDigit}}{{4}})*+"'

# The five standard members in payload order, each with the regex for its value.
_MEMBER_PATTERNS = {
    "sensor_id": _ID,
    "temperature": _DECIMAL,
    "humidity": _DECIMAL,
    "air_quality_index": _INTEGER,
    "timestamp": _STRING,
}
_PREFIX_PATTERN = r"\A\{" + ", ?".join(
    f'"{name}": ?{value}' for name, value in _MEMBER_PATTERNS.items()
)
# Index of each value after splitting the payload on quotes. A numeric token looks like ": 24.3, ".
_TOKEN_INDEX = {
    "sensor_id": 3,
    "temperature": 6,
    "humidity": 8,
    "air_quality_index": 10,
    "timestamp": 13,
}

# Newer firmware appends members with other names, whose values are scalars or flat arrays and objects.
_SCALAR = rf"(?:{_DECIMAL}|{_STRING}|true|false|null)"
_FLAT_ARRAY = rf"\[{_SCALAR}(?:, ?{_SCALAR})*+\]"
_FLAT_OBJECT = rf"\{{{_STRING}: ?{_SCALAR}(?:, ?{_STRING}: ?{_SCALAR})*+\}}"
_EXTRA_MEMBER = rf', ?"(?!{"|".join(_MEMBER_PATTERNS)})\w++": ?(?:{_SCALAR}|{_FLAT_ARRAY}|{_FLAT_OBJECT})'

# Has the same member names and types as every stock payload without extra members.
SAMPLE_PAYLOAD = '{"sensor_id": "", "temperature": 0, "humidity": 0, "air_quality_index": 0, "timestamp": ""}'


def matches_layout(text: Column, *, further_members: bool = True) -> Column:
    """Check whether ``text`` is guaranteed to be a JSON object with all five standard members well-formed."""
    suffix_pattern = f"(?:{_EXTRA_MEMBER})*+" if further_members else ""
    return text.rlike(rf"{_PREFIX_PATTERN}{suffix_pattern}\}}\z")


def cut(text: Column) -> Column:
    """Split ``text`` into tokens for ``values``; null unless ``matches_layout`` accepts it."""
    return when(matches_layout(text), split(text, '"', _TOKEN_INDEX["timestamp"] + 2))


def values(tokens: Column, names: Iterable[str]) -> Column:
    """Extract the named standard members from ``tokens`` as a struct of typed values."""
    return struct(*(_cast_token(tokens[_TOKEN_INDEX[name]], name) for name in names))


def _cast_token(token: Column, name: str) -> Column:
    pattern = _MEMBER_PATTERNS[name]
    if pattern == _ID:
        unescaped = from_json(concat(lit('["'), token, lit('"]')), "array<string>")[0]
        token = when(token.contains("\\"), unescaped).otherwise(token)
    elif pattern != _STRING:
        number = substring_index(substr(token, lit(2)), ",", 1)
        token = number.cast("int" if pattern == _INTEGER else "double")
    return token.alias(name)
