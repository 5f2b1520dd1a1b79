"""Time arithmetic and parsing of sensor timestamp formats.

Timestamps are stored as UTC without a time zone. Nothing here depends on the session time
zone, so results are the same in every session, including across daylight saving transitions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    translate,
    unix_micros,
    unix_millis,
    when,
)

EPOCH = datetime(1970, 1, 1)
SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999

_EPOCH_SQL = f"TIMESTAMP_NTZ '{EPOCH}'"
# Spaces and control characters, which Spark trims from both ends of a string when casting.
_PADDING = r"[\x00-\x20]*+"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - expr(_EPOCH_SQL)).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    return (_epoch_seconds(timestamp) * 1_000_000).cast("long")


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor(_epoch_seconds(timestamp) * SECOND_MS).cast("long")


def from_millis(millis: Column) -> Column:
    return timestamp_add("MILLISECOND", millis, expr(_EPOCH_SQL))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to the UTC ``TIMESTAMP_NTZ`` used in the tables."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH_SQL))


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * SECOND_MS).cast("long")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - pmod(value, lit(step))


def period_start(timestamp: Column, period_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return from_millis(floor_to_multiple(to_epoch_millis(timestamp), period_ms))


def minute_end(millis: Column) -> Column:
    """Return the end of the one-minute window ``[start, end)`` containing an event time."""
    return floor_to_multiple(millis, MINUTE_MS) + MINUTE_MS


def window_period_start(end_millis: Column, period_ms: int) -> Column:
    """Return the start of the period containing a window. A window ending at midnight belongs to the previous day."""
    return floor_to_multiple(end_millis - 1, period_ms)


def hour_of_window(end_millis: Column) -> Column:
    """Return the hour of day (0 to 23) that a window belongs to."""
    return (pmod(end_millis - 1, lit(DAY_MS)) / HOUR_MS).cast("int")


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1970 to 9999."""
    return date_from_unix_date(
        (when(millis.between(0, LAST_MS), millis) / DAY_MS).cast("int")
    )


def clock_form(text: Column) -> Column:
    """Detect the timestamp format of ``text``, ignoring padding: 'pattern', 'iso', 'millis' or null."""

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")

    return (
        when(matches(f"{_DATE} {_TIME}"), "pattern")
        .when(matches(rf"{_DATE}[Tt]{_TIME}(\.\d{{1,9}})?[Zz]"), "iso")
        .when(matches(r"[+-]?\d++"), "millis")
    )


def clock_millis(text: Column, timestamp_format: Column) -> Column:
    """Parse ``text`` to epoch milliseconds using the format from ``clock_form``; null for an invalid date or time."""
    return (
        when(
            timestamp_format == "pattern",
            to_epoch_millis(text.try_cast("timestamp_ntz")),
        )
        .when(
            timestamp_format == "iso",
            unix_millis(translate(text, "tz", "TZ").try_cast("timestamp")),
        )
        .when(timestamp_format == "millis", text.try_cast("long"))
    )
