"""Watermark and late-event reports, computed record by record.

A streaming job advances its watermark only between micro-batches, so the events it drops depend on
batch boundaries. These reports model the worst case, in which every record is its own batch.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from sensorlake.functions import clock
from sensorlake.operators import ordered
from sensorlake.operators.decode import AVERAGED_MEASUREMENTS, decode_events
from sensorlake.operators.records import deduplicate_records
from sensorlake.operators.windows import WATERMARK_DELAY_MS, aggregate_by_minute
from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    ARRIVAL_COLUMN,
    LOG_SORT_KEY,
    RECORD_KEY,
    WINDOW_KEY,
)
from sensorlake.session import cached, new_scratch_path
from sensorlake.sources.datasets import load
from sensorlake.sources.lake import window_date_partitioning
from sensorlake.sources.table import Table

LOGGER = logging.getLogger(__name__)

CANDIDATE_DELAYS_SECONDS = (0, 10, 30, 60, 300, 3600)
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def events_in_log_order(log: DataFrame, measurements: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated events with ``window_end_millis`` and the max event time of all earlier log events."""
    events = deduplicate_records(
        decode_events(log, measurements), ARRIVAL_COLUMN, *WINDOW_KEY, *measurements
    )
    running_aggs = {"newest_before": ordered.max_aggregate("event_time_millis")}
    return ordered.with_running_totals(
        events, [], LOG_SORT_KEY, running_aggs, include_current=False
    ).withColumn("window_end_millis", clock.minute_end(col("event_time_millis")))


def is_late(delay_ms: int) -> Column:
    """Return whether an event from ``events_in_log_order`` arrived after the watermark closed its window."""
    return coalesce(
        col("window_end_millis") <= col("newest_before") - delay_ms, lit(False)
    )


def late_events(log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    watermark = (col("newest_before") - delay_ms).alias("watermark_millis")
    dropped_events = events_in_log_order(log).filter(is_late(delay_ms))
    return dropped_events.select(
        *RECORD_KEY, *WINDOW_KEY, "window_end_millis", watermark
    )


def strict_table(spark: SparkSession, lake: str) -> Table:
    """Return the target table for ``rebuild_strictly``, stored alongside the cold path's lakehouse table."""
    return Table(
        spark,
        f"{lake}/strict_aggregates",
        AGGREGATES_SCHEMA,
        window_date_partitioning(),
    )


def rebuild_strictly(
    log: DataFrame, table: Table, delay_ms: int = WATERMARK_DELAY_MS
) -> int:
    """Overwrite ``table`` with the closed windows of on-time events and return the number of dropped events."""
    late_flag = is_late(delay_ms)
    events = events_in_log_order(log, AVERAGED_MEASUREMENTS).select(
        *WINDOW_KEY, *AVERAGED_MEASUREMENTS, late_flag.alias("late")
    )
    with cached(events):
        dropped_count, max_event_time = events.agg(
            count_if("late"), F.max("event_time_millis")
        ).first()
        is_closed = (
            col("event_time_millis") <= lit(max_event_time).cast("long") - delay_ms
        )
        table.overwrite(
            aggregate_by_minute(events.filter("NOT late")).filter(is_closed)
        )
    LOGGER.info("dropped %d late events while rebuilding %s", dropped_count, table.path)
    return dropped_count


def losses_by_delay(
    log: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Compute the data loss for each watermark delay, given in seconds, in a single pass over the events."""
    late_columns = {delay: f"late_after_{delay}" for delay in delays}
    windows = (
        events_in_log_order(log)
        .groupBy("sensor_id", "window_end_millis")
        .agg(
            F.count("*").alias("events"),
            *(
                count_if(is_late(delay * clock.SECOND_MS)).alias(late_columns[delay])
                for delay in late_columns
            ),
        )
    )

    def build_loss_stats(delay: int) -> Column:
        late_count = col(late_columns[delay])
        return struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum(late_count), lit(0)).alias("late_events"),
            coalesce(F.sum(late_count) / F.sum("events"), lit(0.0)).alias("late_share"),
            count_if(late_count > 0).alias("windows_affected"),
            count_if(late_count == col("events")).alias("windows_lost"),
        )

    return windows.agg(
        array(*map(build_loss_stats, late_columns)).alias("losses")
    ).select(inline("losses"))


def losses_to_fast_clocks(
    log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """For each sensor with a fast clock, count the events across all sensors dropped only because of its skew.

    These events would have been on time if every event time were capped at its arrival time. Each
    is attributed to the sensor whose event set the watermark.
    """
    event_time = col("event_time_millis")
    arrival_time = clock.to_epoch_millis(col(ARRIVAL_COLUMN))
    running_aggs = {
        "newest": ordered.max_aggregate(
            struct(
                event_time, "sensor_id", (event_time - arrival_time).alias("lead_ms")
            )
        ),
        "newest_possible": ordered.max_aggregate(least(event_time, arrival_time)),
    }
    events = deduplicate_records(decode_events(log, ()), ARRIVAL_COLUMN, *WINDOW_KEY)
    window_close_time = clock.minute_end(event_time) + delay_ms
    return (
        ordered.with_running_totals(
            events, [], LOG_SORT_KEY, running_aggs, include_current=False
        )
        .filter(
            (window_close_time <= col("newest.event_time_millis"))
            & (window_close_time > col("newest_possible"))
        )
        .withColumnRenamed("sensor_id", "affected")
        .groupBy(col("newest.sensor_id").alias("sensor_id"))
        .agg(
            F.max("newest.lead_ms").alias("max_lead_ms"),
            F.count("*").alias("dropped_events"),
            count_distinct("affected").alias("sensors_affected"),
            F.min(ARRIVAL_COLUMN).alias("first_drop"),
            F.max(ARRIVAL_COLUMN).alias("last_drop"),
        )
    )


def watermark_over_shards(
    log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Compute the global watermark per arrival minute, as limited by the slowest active shard."""
    # Deduplication is unnecessary because redelivered records do not change a maximum.
    per_shard = (
        decode_events(log, ())
        .groupBy(
            "shard_id",
            clock.period_start(col(ARRIVAL_COLUMN), clock.MINUTE_MS).alias(
                "minute_start"
            ),
        )
        .agg((F.max("event_time_millis") - delay_ms).alias("minute_mark"))
    )
    shard_watermarks = ordered.with_running_totals(
        per_shard,
        ["shard_id"],
        ["minute_start"],
        {"mark": ordered.max_aggregate("minute_mark")},
    )
    slowest_shard = F.min(struct("mark", "shard_id"))
    per_minute = shard_watermarks.groupBy("minute_start").agg(
        F.count("*").cast("int").alias("active_shards"),
        slowest_shard["shard_id"].alias("slowest_shard"),
        slowest_shard["mark"].alias("slowest_mark_millis"),
    )
    running_aggs = {"watermark_millis": ordered.max_aggregate("slowest_mark_millis")}
    return ordered.with_running_totals(per_minute, [], ["minute_start"], running_aggs)


def closing_delays(log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Return each closed minute's window count and the arrival time of the event that closed it.

    An event closes a minute by advancing the watermark past it. ``close_delay_ms`` is the time from
    the end of the minute to that arrival, which is the cold path's minimum write latency. It is
    negative if a fast clock closed the minute early.
    """
    event_time = col("event_time_millis")
    # Emit two rows per event: one for its own minute, and one for the latest minute it closes.
    # Closing a minute also closes all earlier ones.
    event_row = struct(clock.minute_end(event_time), "sensor_id", lit(None))
    close_row = struct(
        clock.floor_to_multiple(event_time - delay_ms, clock.MINUTE_MS),
        lit(None),
        ARRIVAL_COLUMN,
    )
    row_schema = (
        "struct<window_end_millis: long, sensor_id: string, closing: timestamp_ntz>"
    )
    per_minute = (
        decode_events(log, ())
        .select(inline(array(event_row.cast(row_schema), close_row.cast(row_schema))))
        .groupBy("window_end_millis")
        .agg(
            count_distinct("sensor_id").alias("window_count"),
            F.min("closing").alias("closing"),
        )
    )
    running_aggs = {"closed_at": ordered.least("closing")}
    close_delay = clock.to_epoch_millis(col("closed_at")) - col("window_end_millis")
    return (
        ordered.with_running_totals(
            per_minute, [], [desc("window_end_millis")], running_aggs
        )
        .filter("window_count > 0 AND closed_at IS NOT NULL")
        .select(
            "window_end_millis",
            "window_count",
            "closed_at",
            close_delay.alias("close_delay_ms"),
        )
    )


def ingest_delays(log: DataFrame) -> DataFrame:
    """Approximate ingestion delay quantiles (arrival minus event time) per shard and hour with mergeable sketches."""
    arrival_time = clock.to_epoch_millis(col(ARRIVAL_COLUMN))
    delays = deduplicate_records(
        decode_events(log, ()).filter("time_source <> 'arrival'"),
        clock.floor_to_multiple(arrival_time, clock.HOUR_MS).alias("hour"),
        (arrival_time - col("event_time_millis")).alias("delay"),
    )
    quantiles = percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        delays.groupBy("shard_id", "hour")
        .agg(
            clock.from_millis(col("hour")).alias("hour_start"),
            F.count("*").alias("event_count"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
            F.max("delay").alias("max_delay_ms"),
        )
        .drop("hour")
    )


def clock_health(log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per sensor, count events with no usable timestamp and events skewed from arrival by more than ``delay_ms``.

    Every sensor has some network-delayed events, so ``status`` is ``unusable``, ``slow`` or ``fast``
    only if a majority of the sensor's events fall in that category. Otherwise it is ``ok``.
    """
    arrival_lag = clock.to_epoch_millis(col(ARRIVAL_COLUMN)) - col("event_time_millis")
    sensor_clock_lag = when(col("time_source") != "arrival", arrival_lag).alias("delay")
    delay, event_count = col("delay"), F.count("*")
    status_counts = {
        "unusable": count_if(delay.isNull()),
        "slow": count_if(delay > delay_ms),
        "fast": count_if(delay < -delay_ms),
    }
    status = coalesce(
        *(when(count * 2 > event_count, name) for name, count in status_counts.items()),
        lit("ok"),
    )
    return (
        deduplicate_records(decode_events(log, ()), "sensor_id", sensor_clock_lag)
        .groupBy("sensor_id")
        .agg(
            event_count.alias("event_count"),
            *(count.alias(f"{name}_events") for name, count in status_counts.items()),
            F.min(delay).alias("min_delay_ms"),
            status.alias("status"),
        )
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a ten-second watermark would drop if advanced after every record.

    Returns one row per dropped event, with its window end and the watermark that had already passed
    it.
    """
    return late_events(load(spark, data_dir, "sensor_log"))


def strict_lateness_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lakehouse table as a streaming job processing one record at a time would have written it.

    The result excludes the events reported by ``late_event_audit``, whose count is logged, and any
    windows still open at the end of the log.
    """
    table = strict_table(spark, new_scratch_path(spark, "lake"))
    rebuild_strictly(load(spark, data_dir, "sensor_log"), table)
    return table.read()


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events and windows lost for watermark delays from zero to an hour, to assess the ten-second default.

    Returns one row per delay. A window is affected if any of its events are dropped, and lost if all are.
    """
    return losses_by_delay(load(spark, data_dir, "sensor_log"))


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors with fast clocks and the number of on-time events each caused to be dropped.

    Returns one row per such sensor, with its maximum clock skew and the number of sensors affected.
    """
    return losses_to_fast_clocks(load(spark, data_dir, "sensor_log"))


def sensor_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sensors whose clocks need resynchronizing, since the watermark drops events from slow clocks.

    Returns one row per sensor. ``min_delay_ms`` is its minimum ingestion delay, which approximates
    its clock offset.
    """
    return clock_health(load(spark, data_dir, "sensor_log"))


def shard_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the global watermark for each minute and the slowest shard holding it back.

    Returns one row per minute with arrivals. A shard with no arrivals in that minute is considered
    idle and does not hold back the watermark.
    """
    return watermark_over_shards(load(spark, data_dir, "sensor_log"))


def window_close_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cold path latency: the time from the end of each minute until the watermark closed it.

    Returns one row per closed minute with events, including the number of sensors with a window in it.
    """
    return closing_delays(load(spark, data_dir, "sensor_log"))


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion delay from sensor timestamp to log arrival, per shard and hour.

    The median and the 95th and 99th percentiles are approximate; the count and the maximum are exact.
    Events without a usable timestamp are excluded.
    """
    return ingest_delays(load(spark, data_dir, "sensor_log"))
