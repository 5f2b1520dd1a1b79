"""Replay stored readings through the platform in the sensor producer's format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.functions import clock
from sensorlake.operators.decode import with_event_time
from sensorlake.sources import producer
from sensorlake.sources.datasets import load


def republished(
    view: DataFrame, shard_count: int = producer.DEFAULT_SHARD_COUNT
) -> DataFrame:
    """Convert readings with a sensor ID to log records whose arrival time equals their event time.

    The resulting log has no late records, so the cold path can use it to rebuild incomplete windows.
    """
    readings_df = with_event_time(view.filter(col("sensor_id").isNotNull()))
    timestamped_df = readings_df.withColumn(
        "measured_at", clock.from_millis(col("event_time_millis"))
    )
    return producer.to_log_records(
        producer.to_messages(timestamped_df, "measured_at"), shard_count
    )


def republish_view_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot view's readings as normalized JSON records in a two-shard log, keyed by sensor."""
    return republished(load(spark, data_dir, "stored_telemetry"))
