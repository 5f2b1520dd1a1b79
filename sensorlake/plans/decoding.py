"""Reports on payload decoding: decoded events, parsed event times, and the bias from zero-filling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, count, inline, lit, struct

from sensorlake.functions import clock
from sensorlake.functions.measures import MEASUREMENTS
from sensorlake.operators import decode
from sensorlake.operators.records import deduplicate_records
from sensorlake.schemas import RECORD_KEY
from sensorlake.sources.datasets import load


def zero_filled_minutes(log: DataFrame) -> DataFrame:
    """Compare averages with and without zero-filling for each sensor, minute and measure with an unusable value."""
    events = deduplicate_records(
        decode.with_event_time(
            decode.decode_log_readings(log, decode.AVERAGED_MEASUREMENTS)
        ),
        "sensor_id",
        clock.minute_end(col("event_time_millis")).alias("window_end_millis"),
        *decode.AVERAGED_MEASUREMENTS,
    )

    def build_bias_stats(measure: str, column_name: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("event_count"),
            (count("*") - count(column_name)).alias("unusable_count"),
            avg(coalesce(column_name, lit(0))).alias("avg_with_zeros"),
            avg(column_name).alias("avg_usable"),
        )

    group_keys = ["sensor_id", "window_end_millis"]
    bias_stats = array(
        build_bias_stats("temperature", "temperature"),
        build_bias_stats("air_quality", "air_quality_index"),
    )
    return (
        events.groupBy(group_keys)
        .agg(bias_stats.alias("both"))
        .select(*group_keys, inline("both"))
        .filter("unusable_count > 0")
    )


def decode_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log as the cold path does, accepting field aliases and zero-filling unusable measurements.

    Returns one row per record that is a JSON object with a sensor ID. Producer retries count as
    separate events.
    """
    events = decode.decode_events(load(spark, data_dir, "sensor_log"))
    return deduplicate_records(events, "sensor_id", *MEASUREMENTS, "event_time_millis")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored reading's event time, its window, and the timestamp format it was parsed from.

    ``time_source`` is ``pattern``, ``iso`` or ``millis``. It falls back to ``arrival`` if the text is
    not a valid timestamp between the years 1970 and 9999.
    """
    return decode.with_event_time(load(spark, data_dir, "stored_telemetry")).select(
        *RECORD_KEY,
        "event_time_millis",
        "time_source",
        clock.minute_end(col("event_time_millis")).alias("window_end_millis"),
    )


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much zero-filling missing measurements biases the per-minute averages.

    Returns one row per sensor, minute and measure with an unusable value, with the mean both
    including and excluding the filled zeros.
    """
    return zero_filled_minutes(load(spark, data_dir, "sensor_log"))
