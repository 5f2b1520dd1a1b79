"""Decodes log records into typed rows for the cold path and the hot view.

The two intentionally use different rules. The cold path needs a key and a numeric value for every
average, so it accepts the camelCase field names some firmware sends, requires a sensor id and fills
invalid measurements with zero. The hot view shows the data as sent: it accepts any valid JSON,
ignores aliases and preserves nulls.

Nothing here shuffles or deduplicates redelivered records, so it all works on streaming DataFrames too.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    isnull,
    struct,
    substring,
    when,
)

from sensorlake.functions import clock, payload, stock_layout
from sensorlake.functions.evaluation import evaluate_once, bind_once
from sensorlake.functions.measures import MEASUREMENTS
from sensorlake.schemas import ARRIVAL_COLUMN, ENVELOPE_SCHEMA, PAYLOAD_COLUMN

SENSOR_ID_WIDTH = 50
TIMESTAMP_WIDTH = 30
# The measurements that the lakehouse table averages.
AVERAGED_MEASUREMENTS = ("temperature", "air_quality_index")


class Field(NamedTuple):
    """A payload field's cast function, and the aliases to try if the field is missing or null."""

    typed: Callable[[Column], Column]
    aliases: tuple[str, ...] = ()


VIEW_FIELDS = {
    "sensor_id": Field(payload.as_label),
    "timestamp": Field(payload.as_label),
    "temperature": Field(payload.as_double),
    "humidity": Field(payload.as_double),
    "air_quality_index": Field(payload.as_integer),
}
EVENT_FIELDS = {
    **VIEW_FIELDS,
    "sensor_id": Field(payload.as_label, ("sensorId",)),
    "air_quality_index": Field(payload.as_truncated, ("airQualityIndex",)),
}


@cache
def _parse_fields(text: str, **fields: Field) -> Column:
    """Return a struct of the typed ``fields`` from ``pieces``, falling back to parsing the column ``text``.

    The expression is cached because building it takes longer than running a small batch.
    """

    def cast_fields(members: Column) -> Column:
        values = (
            field.typed(payload.get_member(members, name, *field.aliases)).alias(name)
            for name, field in fields.items()
        )
        return when(members.isNotNull(), struct(*values))

    json_keys = [
        key for name, field in fields.items() for key in (name, *field.aliases)
    ]
    pieces = col("pieces")
    parsed = bind_once(
        payload.parse_named_members(col(text).cast("string"), json_keys), cast_fields
    )
    return when(pieces.isNull(), parsed).otherwise(stock_layout.values(pieces, fields))


def _with_fields(df: DataFrame, text: str, fields: Mapping[str, Field]) -> DataFrame:
    """Add ``sent``: a struct of the typed ``fields``, or null if the column ``text`` is not a JSON object."""
    return (
        df.withColumn("pieces", stock_layout.cut(col(text).cast("string")))
        .withColumn("sent", _parse_fields(text, **fields))
        .withColumn("sent", evaluate_once(col("sent")))
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object."""
    return (
        stock_layout.matches_layout(text)
        | payload.parse_named_members(text, []).isNotNull()
    )


def payload_text() -> Column:
    """Cast the payload to a string, preserving its bytes even if they are not valid UTF-8."""
    return col(PAYLOAD_COLUMN).cast("string")


def with_sensor_clock(readings: DataFrame, earliest_millis: int = 0) -> DataFrame:
    """Parse ``event_timestamp`` into its format (``clock_form``) and epoch milliseconds (``clock_millis``).

    ``clock_millis`` is null unless it falls between ``earliest_millis`` and the end of the year 9999.
    """
    raw_timestamp = col("event_timestamp")
    millis = col("clock_millis")
    return (
        readings.withColumn("clock_form", clock.clock_form(raw_timestamp))
        .withColumn(
            "clock_millis",
            evaluate_once(clock.clock_millis(raw_timestamp, col("clock_form"))),
        )
        .withColumn(
            "clock_millis", when(millis.between(earliest_millis, clock.LAST_MS), millis)
        )
    )


def decode_readings(df: DataFrame, text: str, measurements: Sequence[str]) -> DataFrame:
    """Decode the column ``text`` into typed columns, keeping only JSON objects with a sensor id.

    Adds ``sensor_id``, the unparsed ``event_timestamp`` and the requested ``measurements``, which
    are null if missing or invalid. Other fields are skipped.
    """
    return (
        _with_fields(df, text, _event_fields(measurements))
        .filter("sent.sensor_id IS NOT NULL")
        .select(*(name for name in df.columns if name != text), "sent.*")
        .withColumnRenamed("timestamp", "event_timestamp")
    )


def decode_log_with_rejects(log: DataFrame, measurements: Sequence[str]) -> DataFrame:
    """Like ``decode_log_readings``, but keep rejected records, with a null ``sensor_id`` and their raw payload."""
    rejected_payload = when(isnull("sent.sensor_id"), col(PAYLOAD_COLUMN)).alias(
        PAYLOAD_COLUMN
    )
    return (
        _with_fields(log, PAYLOAD_COLUMN, _event_fields(measurements))
        .select(*ENVELOPE_SCHEMA.names, rejected_payload, "sent.*")
        .withColumnRenamed("timestamp", "event_timestamp")
    )


def _event_fields(measurements: Sequence[str]) -> dict[str, Field]:
    return {
        name: EVENT_FIELDS[name] for name in ("sensor_id", "timestamp", *measurements)
    }


def decode_log_readings(log: DataFrame, measurements: Sequence[str]) -> DataFrame:
    """Apply ``decode_readings`` to log records, keeping their envelope columns."""
    return decode_readings(log, PAYLOAD_COLUMN, measurements)


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time_millis`` and ``time_source`` from the sensor timestamp, falling back to arrival time.

    Using the arrival time rather than the current time keeps replays deterministic.
    """
    sensor_millis = col("clock_millis")
    return (
        with_sensor_clock(readings)
        .withColumns(
            {
                "event_time_millis": coalesce(
                    sensor_millis, clock.to_epoch_millis(col(ARRIVAL_COLUMN))
                ),
                "time_source": when(sensor_millis.isNull(), "arrival").otherwise(
                    col("clock_form")
                ),
            }
        )
        .drop("clock_millis", "clock_form")
    )


def decode_events(
    log: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Decode cold path events: envelope, ``sensor_id``, event time and zero-filled measurements."""
    events_df = with_event_time(decode_log_readings(log, measurements))
    return events_df.fillna(0, list(measurements)).drop("event_timestamp")


def find_rejected_records(log: DataFrame) -> DataFrame:
    """Return the records that ``decode_events`` drops, each with its ``error_type``."""
    text, members = payload_text(), col("members")
    sensor_id_keys = ["sensor_id", *EVENT_FIELDS["sensor_id"].aliases]
    error_type = (
        when(~is_valid_utf8(text), "bad_utf8")
        .when(members.isNotNull(), "no_sensor_id")
        .when(payload.is_non_object_json(text), "not_object")
        .otherwise("bad_json")
    )
    return (
        log.filter(~stock_layout.matches_layout(text))
        .withColumn(
            "members", evaluate_once(payload.parse_named_members(text, sensor_id_keys))
        )
        .filter(payload.as_label(payload.get_member(members, *sensor_id_keys)).isNull())
        .select(*log.columns, error_type.alias("error_type"))
    )


def view_rows(log: DataFrame) -> DataFrame:
    """Return a hot view row for every record whose payload is valid JSON."""
    text = payload_text()
    return (
        _with_fields(log, PAYLOAD_COLUMN, VIEW_FIELDS)
        .filter(col("sent").isNotNull() | payload.is_non_object_json(text))
        .select(
            *ENVELOPE_SCHEMA.names,
            substring("sent.sensor_id", 1, SENSOR_ID_WIDTH).alias("sensor_id"),
            substring("sent.timestamp", 1, TIMESTAMP_WIDTH).alias("event_timestamp"),
            *(f"sent.{name}" for name in MEASUREMENTS),
            text.alias("raw_payload"),
        )
    )
