"""Plain Python, record-at-a-time reference implementation of the decoding rules, used to verify the Spark jobs."""

import gzip
import json
import math
import re
import zlib
from datetime import datetime

from tests.support.tables import Record, millis

_INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE = r"(\d{4})-(\d\d)-(\d\d)"
_TIME = r"(\d\d):(\d\d):(\d\d)"
_INT_RANGE = range(-(2**31), 2**31)
_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_payload(payload: bytes) -> object:
    """Parse the payload, raising ``ValueError`` unless it is a single strict JSON value in UTF-8."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(payload.decode(), parse_constant=reject_constant)


def members(payload: bytes) -> dict | None:
    try:
        value = parse_payload(payload)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value: object) -> str:
    return _JSON_TYPES.get(type(value), "number")


def _get_field_or_alias(fields: dict, name: str, alias: str) -> object:
    return fields.get(alias) if fields.get(name) is None else fields[name]


def label(value: object) -> str | None:
    return str(value) if type(value) in (str, int) else None


def number(value: object) -> float | None:
    if type(value) in (int, float) or (
        type(value) is str and re.fullmatch(_NUMBER_PATTERN, value)
    ):
        return float(str(value)) if math.isfinite(float(str(value))) else None
    return None


def parse_timestamp(text: str | None) -> tuple[int, str] | None:
    """Return a timestamp's epoch milliseconds and format name, or ``None`` if it is invalid or out of range."""
    text = (text or "").strip("".join(map(chr, range(33))))
    try:
        if match := re.fullmatch(f"{_DATE} {_TIME}", text, re.ASCII):
            parsed = millis(datetime(*map(int, match.groups()))), "pattern"
        elif match := re.fullmatch(
            rf"{_DATE}[Tt]{_TIME}(?:\.(\d{{1,9}}))?[Zz]", text, re.ASCII
        ):
            *fields, fraction = match.groups("")
            parsed = (
                millis(datetime(*map(int, fields))) + int(f"{fraction}000"[:3]),
                "iso",
            )
        elif re.fullmatch(r"[+-]?[0-9]+", text):
            parsed = int(text), "millis"
        else:
            return None
    except ValueError:
        return None
    return parsed if 0 <= parsed[0] <= millis(datetime.max) else None


def sensor_id(payload: bytes) -> str | None:
    return label(_get_field_or_alias(members(payload) or {}, "sensor_id", "sensorId"))


def error_type(payload: bytes) -> str | None:
    try:
        value = parse_payload(payload)
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    if not isinstance(value, dict):
        return "not_object"
    return "no_sensor_id" if sensor_id(payload) is None else None


def parse_event(payload: bytes, fallback_millis: int | None) -> tuple:
    """Parse a valid payload into sensor ID, temperature, humidity, air quality index and event time."""
    fields = members(payload)
    aqi = math.trunc(
        number(_get_field_or_alias(fields, "air_quality_index", "airQualityIndex")) or 0
    )
    parsed_timestamp = parse_timestamp(label(fields.get("timestamp")))
    return (
        sensor_id(payload),
        number(fields.get("temperature")) or 0.0,
        number(fields.get("humidity")) or 0.0,
        aqi if aqi in _INT_RANGE else 0,
        parsed_timestamp[0] if parsed_timestamp else fallback_millis,
    )


def view_row(record: Record) -> tuple:
    """Return the expected hot view row for a record with a valid JSON payload."""
    fields = members(record.payload) or {}
    sensor, timestamp, aqi = (
        label(fields.get(n)) for n in ("sensor_id", "timestamp", "air_quality_index")
    )
    is_valid_int = (
        aqi is not None
        and re.fullmatch(_INTEGER_PATTERN, aqi)
        and int(aqi) in _INT_RANGE
    )
    return (
        *record[:4],
        sensor and sensor[:50],
        timestamp and timestamp[:30],
        number(fields.get("temperature")),
        number(fields.get("humidity")),
        int(aqi) if is_valid_int else None,
        record.payload.decode(),
    )


def split_json_objects(content: bytes, max_braces: int | None = None) -> list[str]:
    """Extract JSON objects from concatenated payloads by brute force, trying each closing brace in turn."""
    ends = [match.end() for match in re.finditer(rb"\}", content)]
    objects, position = [], 0
    while (start := content.find(b"{", position)) >= 0:
        ends = [end for end in ends if end > start]
        end = next(
            (
                end
                for end in ends[:max_braces]
                if members(content[start:end]) is not None
            ),
            None,
        )
        if end:
            objects.append(content[start:end].decode())
        position = end or start + 1
    return objects


def extract_archived_objects(
    files: list[tuple], prefix: str = "ingesta/"
) -> dict[str, list[str]]:
    """Return the JSON objects in each intact file under ``prefix``.

    The search limit is safe because every test payload has fewer than 20 closing braces.
    """
    objects_by_key = {}
    for key, _, compressed in files:
        try:
            if key.startswith(prefix) and compressed:
                objects_by_key[key] = split_json_objects(
                    gzip.decompress(compressed), max_braces=20
                )
        except (OSError, EOFError, zlib.error):
            continue
    return objects_by_key
