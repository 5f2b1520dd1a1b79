"""Aggregate events into one-minute windows and read those windows from the lakehouse table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_millis,
    when,
    window,
)

from sensorlake.functions import clock
from sensorlake.functions.measures import is_finite, weighted_mean
from sensorlake.schemas import AGGREGATES_SCHEMA, WINDOW_KEY

# How far the watermark lags the maximum event time.
WATERMARK_DELAY_MS = 10 * clock.SECOND_MS
AVERAGE_COLUMNS = ("avg_temperature", "avg_air_quality")


def event_agg_exprs() -> list[Column]:
    """Return the expressions that aggregate events into the lakehouse table's metrics."""
    return [
        avg("temperature").alias("avg_temperature"),
        avg("air_quality_index").alias("avg_air_quality"),
        count("*").alias("event_count"),
    ]


def weighted_agg_exprs() -> list[Column]:
    """Return the expressions that roll up lakehouse rows, weighting averages by event count."""
    return [
        *(weighted_mean(name).alias(name) for name in AVERAGE_COLUMNS),
        F.sum("event_count").alias("event_count"),
    ]


def aggregate_by_minute(events_df: DataFrame) -> DataFrame:
    """Aggregate already deduplicated events into one lakehouse row per sensor and minute."""
    window_end = clock.minute_end(col("event_time_millis")).alias("event_time_millis")
    return (
        events_df.groupBy("sensor_id", window_end)
        .agg(*event_agg_exprs())
        .select(AGGREGATES_SCHEMA.names)
    )


def with_minute_watermark(events_df: DataFrame) -> DataFrame:
    """Apply a watermark to an event stream and add the tumbling window column ``minute``.

    Lateness is evaluated per window, so an event behind the watermark still counts while its window
    is open. Watermarks start at the Unix epoch, so earlier times are clamped to its first minute.
    """
    event_time = timestamp_millis(greatest("event_time_millis", lit(0)))
    return (
        events_df.withColumn("instant", event_time)
        .withWatermark("instant", f"{WATERMARK_DELAY_MS} milliseconds")
        .select(*events_df.columns, window("instant", "1 minute").alias("minute"))
    )


def aggregate_stream_by_minute(events_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a deduplicated event stream into lakehouse rows, plus ``minute`` and ``extra_aggs``."""
    window_end = clock.minute_end(col("event_time_millis")).alias("event_time_millis")
    return (
        with_minute_watermark(events_df)
        .groupBy("sensor_id", "minute", window_end)
        .agg(*event_agg_exprs(), *extra_aggs)
    )


def sound_rows(aggregates_df: DataFrame) -> DataFrame:
    """Return deduplicated lakehouse rows that have a positive event count and finite averages."""
    has_finite_averages = is_finite(col("avg_temperature")) & is_finite(
        col("avg_air_quality")
    )
    return aggregates_df.filter(
        (col("event_count") > 0) & has_finite_averages
    ).distinct()


def merge_duplicate_windows(df: DataFrame) -> DataFrame:
    """Merge lakehouse rows with the same window key, preserving identical averages exactly."""
    averages = [
        when(F.min(name) == F.max(name), F.min(name))
        .otherwise(weighted_mean(name))
        .alias(name)
        for name in AVERAGE_COLUMNS
    ]
    return (
        df.groupBy(WINDOW_KEY)
        .agg(*averages, F.sum("event_count").alias("event_count"))
        .select(AGGREGATES_SCHEMA.names)
    )


def sound_windows(aggregates_df: DataFrame) -> DataFrame:
    """Reduce the append-only lakehouse table to one valid row per sensor and window."""
    return merge_duplicate_windows(sound_rows(aggregates_df))


def bucket_by_day(windows_df: DataFrame, lookback_ms: int) -> DataFrame:
    """Add a ``day`` bucket so that lookbacks can partition by sensor and day instead of by sensor alone.

    A window within ``lookback_ms`` of a later day is replicated into that day's bucket and
    flagged as ``borrowed``.
    """
    window_end = col("event_time_millis")
    first_day, last_day = (
        clock.floor_to_multiple(time, clock.DAY_MS)
        for time in (window_end, window_end + lookback_ms)
    )
    days = explode(sequence(first_day, last_day, lit(clock.DAY_MS)))
    return windows_df.withColumn("day", days).withColumn(
        "borrowed", col("day") > window_end
    )
