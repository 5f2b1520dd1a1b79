"""Strict JSON (RFC 8259) parsing with Spark's built-in parser.

``from_json`` has two limitations: it ignores trailing text after the first value, and reading a
member as a string loses whether it was quoted. Preprocessing the input works around both:

* A space is inserted after every delimiting quote. Every key and string then starts with a space,
  unlike numbers, literals, arrays and objects. Between tokens the space is insignificant.
* The payload is wrapped in an array and followed by an end sentinel. The sentinel is parsed as the
  second element only if the payload is exactly one value. A payload cannot spoof the sentinel,
  because the sentinel's key has no leading space.

A ``text`` argument may be arbitrary bytes cast to a string; invalid UTF-8 is treated as invalid JSON.

In this module, a *member* is a value in that encoding: the JSON text of a number, literal, array or
object, or a string's content prefixed with a space. It is null if the value is missing or JSON null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    substr,
    try_validate_utf8,
    when,
)

from sensorlake.functions.evaluation import bind_once
from sensorlake.functions.measures import is_finite

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_END_SENTINEL = '{"end":""}'
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_NUMBER = rf"{_INTEGER}(?:\.\d++)?(?:[eE][+-]?\d++)?"


def _mark_strings(text: Column) -> Column:
    """Insert a space after every quote that opens or closes a string."""
    unicode_escaped = replace(text, lit("\\\\"), lit("\\u005c"))
    unicode_escaped = replace(unicode_escaped, lit('\\"'), lit("\\u0022"))
    normalized = when(text.contains('\\"'), unicode_escaped).otherwise(text)
    return replace(normalized, lit('"'), lit('" '))


def _parse(text: Column, value_type: str) -> Column:
    wrapped = concat(
        lit('{"items":['), _mark_strings(text), lit(f",{_END_SENTINEL}]}}")
    )
    return from_json(
        try_validate_utf8(wrapped),
        f"items array<{value_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def _struct_type(names: Sequence[str]) -> str:
    return (
        "struct<" + "".join(f"` {name}`: string, " for name in names) + "end: string>"
    )


def _parse_object(text: Column, members_type: str) -> Column:
    """Parse the members of ``text``; null unless it is exactly one JSON object."""

    def extract_object(parsed: Column) -> Column:
        items = parsed["items"]
        return when(
            parsed["broken"].isNull() & get(items, 1)["end"].isNotNull(), get(items, 0)
        )

    return bind_once(_parse(text, members_type), extract_object)


def is_non_object_json(text: Column) -> Column:
    """Check whether ``text``, already known not to be a JSON object, is exactly one JSON value of another type."""

    def is_single_value(parsed: Column) -> Column:
        return parsed["broken"].isNull() & get(parsed["items"], 1).eqNullSafe(
            _END_SENTINEL
        )

    return ~text.startswith("{") & bind_once(_parse(text, "string"), is_single_value)


def parse_all_members(text: Column) -> Column:
    """Parse all top-level members into a map; null if ``text`` is not a JSON object.

    Source order and duplicate keys are preserved. Keys are encoded as string members, with a leading space.
    """
    return _parse_object(text, "map<string, string>")


def parse_named_members(text: Column, names: Sequence[str]) -> Column:
    """Parse the named top-level members for use with ``get_member``; null if ``text`` is not a JSON object.

    For duplicate keys, the last value is used.
    """
    return _parse_object(text, _struct_type(names))


def parse_nested_members(value: Column, names: Sequence[str]) -> Column:
    """Parse the named members of a nested object; null if ``value`` is not an object."""
    return when(value.startswith("{"), from_json(value, _struct_type(names)))


def get_member(members: Column, *aliases: str) -> Column:
    """Return the first member among the case-sensitive ``aliases`` that is present and not null."""
    return coalesce(*(members[f" {name}"] for name in aliases))


def type_mark(value: Column) -> Column:
    """Return a member's single-character type tag for ``json_type``. All numbers share one tag."""
    first_char = value.substr(1, 1)
    # The parser renders a number that overflows a double as "Infinity", including the quotes.
    return when(first_char.between("-", "9") | (first_char == '"'), "0").otherwise(
        first_char
    )


def json_type(type_tag: Column) -> Column:
    """Map a tag from ``type_mark`` to its JSON type: string, number, boolean, null, array or object."""
    return (
        when(type_tag.isNull(), "null")
        .when(type_tag == " ", "string")
        .when(type_tag == "0", "number")
        .when(type_tag == "{", "object")
        .when(type_tag == "[", "array")
        .otherwise("boolean")
    )


def as_string(value: Column) -> Column:
    """Return the content of a string member, or null for other types."""
    return when(value.startswith(" "), substr(value, lit(2)))


def as_label(value: Column) -> Column:
    """Return a string or integer member as a string, or null for other types."""
    return coalesce(as_string(value), when(value.rlike(rf"\A{_INTEGER}\z"), value))


def as_double(value: Column, *, quoted: bool = True) -> Column:
    """Cast a member to a finite double, or null if invalid. If ``quoted``, numeric strings are also accepted."""
    # The parser has already validated unquoted values, and of those only numbers cast successfully.
    well_formed = ~value.startswith(" ")
    if quoted:
        well_formed |= value.rlike(rf"\A {_NUMBER}\z")
    number = value.try_cast("double")
    return when(well_formed & is_finite(number), number)


def as_integer(value: Column) -> Column:
    """Cast a quoted or unquoted integer (no fraction or exponent) to a 32-bit int, or null if invalid."""
    return when(value.rlike(rf"\A ?{_INTEGER}\z"), value.try_cast("int"))


def as_truncated(value: Column) -> Column:
    """Truncate a quoted or unquoted number toward zero to a 32-bit int, or null if invalid."""
    return as_double(value).try_cast("int")
