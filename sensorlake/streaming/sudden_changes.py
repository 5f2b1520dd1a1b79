"""Compare each live event with its sensor's previous minute, without waiting for the lakehouse table.

This is a stream-stream join between the events and their per-minute averages. As on the cold path,
a window closes ten seconds of event time after its end, and late events for closed windows are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window_time
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import clock
from sensorlake.functions.measures import deviation
from sensorlake.operators.decode import AVERAGED_MEASUREMENTS, decode_events
from sensorlake.operators.windows import (
    aggregate_stream_by_minute,
    with_minute_watermark,
)
from sensorlake.schemas import RECORD_KEY
from sensorlake.settings import Settings
from sensorlake.streaming import runner
from sensorlake.streaming.cold_path import staged_events_journal
from sensorlake.streaming.staging import start_staged

JOB = "sudden_changes"

_SCHEMA = (
    "shard_id string, sequence_number long, sensor_id string, previous_end_millis long,"
    " previous_count long, temp_deviation double, aqi_deviation double"
)


def compare_with_previous_minute(events: DataFrame) -> DataFrame:
    """Emit each event's deviation from its sensor's previous one-minute window, once that window closes."""
    watermarked_df = with_minute_watermark(events).select(
        *RECORD_KEY,
        "sensor_id",
        *AVERAGED_MEASUREMENTS,
        clock.floor_to_multiple(col("event_time_millis"), clock.MINUTE_MS).alias(
            "previous_end_millis"
        ),
        window_time("minute").alias("own_minute"),
    )
    previous_averages_df = aggregate_stream_by_minute(events).select(
        "sensor_id",
        col("event_time_millis").alias("previous_end_millis"),
        col("event_count").alias("previous_count"),
        "avg_temperature",
        "avg_air_quality",
        window_time("minute").alias("previous_minute"),
    )
    return (
        watermarked_df.join(previous_averages_df, ["sensor_id", "previous_end_millis"])
        # The join keys imply this time range, but stating it lets Spark evict state behind the watermark on both sides.
        .filter(
            "own_minute >= previous_minute AND own_minute <= previous_minute + INTERVAL 61 SECONDS"
        ).select(
            *RECORD_KEY,
            "sensor_id",
            "previous_end_millis",
            "previous_count",
            deviation(col("temperature"), col("avg_temperature")).alias(
                "temp_deviation"
            ),
            deviation(col("air_quality_index"), col("avg_air_quality")).alias(
                "aqi_deviation"
            ),
        )
    )


def start(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Start the queries that append each comparison once.

    Events are buffered in checkpointed state until the previous minute's window closes.
    """
    staging_journal = staged_events_journal(spark, settings.lake, JOB)

    def start_stateful_stage(stage_settings: Settings) -> StreamingQuery:
        return runner.start_parquet_sink(
            compare_with_previous_minute(staging_journal.stream()),
            stage_settings,
            f"{JOB}_join",
            stage_settings.path(JOB),
        )

    return start_staged(
        spark,
        settings,
        JOB,
        lambda log_df: decode_events(log_df, AVERAGED_MEASUREMENTS),
        staging_journal.append_new,
        start_stateful_stage,
    )


def stored_changes(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{lake}/{JOB}")


def live_vs_previous_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return each event's deviation from its sensor's averages for the previous minute.

    The result has one row per event whose previous one-minute window has readings and is closed.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    return stored_changes(spark, settings.lake)
