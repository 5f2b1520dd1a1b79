"""Throttling alarms, the resulting incidents and the top writers during each alarm.

An alarm fires for any minute in which the sum of a stream's throttled requests is above zero. The
evaluation period is one minute, and missing data is treated as not breaching.
"""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    desc,
    expr,
    lit,
    row_number,
    to_date,
    when,
)

from sensorlake.functions import clock
from sensorlake.functions.measures import is_finite
from sensorlake.operators import ordered
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.records import deduplicate_records
from sensorlake.schemas import ARRIVAL_COLUMN, MAIN_STREAM, RECORD_KEY
from sensorlake.sources.datasets import load

WRITE_METRIC = "WriteProvisionedThroughputExceeded"
READ_METRIC = "ReadProvisionedThroughputExceeded"
# An alarm's name is the stream name followed by the metric's suffix.
ALARM_SUFFIXES = {
    WRITE_METRIC: "-write-throughput-exceeded",
    READ_METRIC: "-read-throughput-exceeded",
}

_ALARM_KEY = ["stream_name", "metric_name"]


def filter_throttle_datapoints(metrics: DataFrame) -> DataFrame:
    """Return the finite read and write throttling datapoints, adding their minute as ``period_start``."""
    is_valid = col("metric_name").isin(*ALARM_SUFFIXES) & is_finite(col("metric_value"))
    period_start = clock.period_start(col("metric_time"), clock.MINUTE_MS)
    return metrics.filter(is_valid).withColumn("period_start", period_start)


def compute_alarm_states(datapoints: DataFrame) -> DataFrame:
    """Compute each alarm's sum and state per minute from deduplicated ``filter_throttle_datapoints`` output."""
    suffix_map = create_map(*map(lit, chain(*ALARM_SUFFIXES.items())))
    metric_sum = F.sum("metric_value")
    return datapoints.groupBy(*_ALARM_KEY, "period_start").agg(
        concat("stream_name", suffix_map[col("metric_name")]).alias("alarm_name"),
        metric_sum.alias("metric_sum"),
        when(metric_sum > 0, "ALARM").otherwise("OK").alias("state"),
    )


def alarm_minutes(metrics: DataFrame) -> DataFrame:
    return compute_alarm_states(filter_throttle_datapoints(metrics).distinct()).filter(
        "state = 'ALARM'"
    )


def incidents(metrics: DataFrame) -> DataFrame:
    """Group each alarm's consecutive alarm minutes into incidents with start and end times."""
    one_minute = expr("INTERVAL 1 MINUTE")
    runs_df = ordered.find_runs(
        alarm_minutes(metrics).withColumn(ordered.SLICE, to_date("period_start")),
        _ALARM_KEY,
        ["period_start"],
        lambda previous, current: previous["period_start"] + one_minute
        == current["period_start"],
        {
            "throttled_total": ordered.sum_aggregate("metric_sum"),
            "peak_sum": ordered.max_aggregate("metric_sum"),
        },
    )
    return runs_df.select(
        *_ALARM_KEY,
        col("first.period_start").alias("alarm_start"),
        (col("last.period_start") + one_minute).alias("alarm_end"),
        col("length").alias("alarm_minutes"),
        "throttled_total",
        "peak_sum",
    )


def top_writers_in_alarm(
    metrics: DataFrame, log: DataFrame, stream: str = MAIN_STREAM, count: int = 3
) -> DataFrame:
    """Return the top ``count`` partition keys by record count for each minute of the stream's write alarm."""
    write_metrics_df = metrics.filter(
        (col("stream_name") == stream) & (col("metric_name") == WRITE_METRIC)
    )
    alarm_minutes_df = alarm_minutes(write_metrics_df).select(
        "period_start", "metric_sum"
    )
    period_start = clock.period_start(col(ARRIVAL_COLUMN), clock.MINUTE_MS).alias(
        "period_start"
    )
    alarm_records_df = join_lookup(
        log.select(*RECORD_KEY, "partition_key", period_start),
        alarm_minutes_df,
        ["period_start"],
    )
    key_counts_df = (
        deduplicate_records(
            alarm_records_df, "partition_key", *alarm_minutes_df.columns
        )
        .groupBy("partition_key", *alarm_minutes_df.columns)
        .agg(F.count("*").alias("record_count"))
    )
    # Spark pushes the rank filter below the shuffle, so no single task receives all of a minute's keys.
    rank_window = Window.partitionBy("period_start").orderBy(
        desc("record_count"), "partition_key"
    )
    top_keys_df = key_counts_df.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= count)
    totals_df = key_counts_df.groupBy("period_start").agg(
        F.sum("record_count").alias("total")
    )
    return top_keys_df.join(totals_df, "period_start").select(
        "period_start",
        "place",
        "partition_key",
        "record_count",
        (col("record_count") / col("total")).alias("record_share"),
        "metric_sum",
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput alarms as incidents, with the times each was raised and cleared.

    One row per run of consecutive alarm minutes for a stream and metric, with the total and peak
    per-minute throttle counts.
    """
    return incidents(load(spark, data_dir, "stream_metrics"))


def alarm_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three partition keys for each minute in which the write alarm fired.

    Each row has the key's record count and its share of all records that arrived in that minute.
    """
    return top_writers_in_alarm(
        load(spark, data_dir, "stream_metrics"), load(spark, data_dir, "sensor_log")
    )
