"""Five-minute sliding averages per sensor, updated every minute, for smoother live dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, unix_millis
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.measures import weighted_mean
from sensorlake.operators.decode import decode_events
from sensorlake.operators.windows import aggregate_stream_by_minute
from sensorlake.settings import Settings
from sensorlake.streaming import runner
from sensorlake.streaming.cold_path import EVENT_DDL
from sensorlake.streaming.staging import get_staging_journal, start_staged

JOB = "sliding_windows"

_SCHEMA = (
    "sensor_id string, window_end_millis long, avg_temperature double, avg_humidity double,"
    " avg_air_quality double, max_air_quality int, event_count long"
)


def compute_sliding_averages(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Emit each sliding window once it closes. Late events are handled as on the cold path, so the results agree."""
    window = F.window("minute", f"{window_minutes} minutes", "1 minute")
    extra_aggregates = avg("humidity").alias("avg_humidity"), F.max(
        "air_quality_index"
    ).alias("max_air_quality")
    return (
        aggregate_stream_by_minute(events, *extra_aggregates)
        .groupBy("sensor_id", window)
        .agg(
            unix_millis("window.end").alias("window_end_millis"),
            *(
                weighted_mean(name).alias(name)
                for name in ("avg_temperature", "avg_humidity", "avg_air_quality")
            ),
            F.max("max_air_quality").alias("max_air_quality"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("window")
    )


def start(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Start the queries that append each closed window once. Open windows stay in checkpointed state."""
    staging_journal = get_staging_journal(
        spark, settings.lake, JOB, f"{EVENT_DDL}, humidity double"
    )

    def start_stateful_stage(stage_settings: Settings) -> StreamingQuery:
        return runner.start_parquet_sink(
            compute_sliding_averages(staging_journal.stream()),
            stage_settings,
            f"{JOB}_averages",
            stage_settings.path(JOB),
        )

    return start_staged(
        spark,
        settings,
        JOB,
        decode_events,
        staging_journal.append_new,
        start_stateful_stage,
    )


def stored_windows(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{lake}/{JOB}")


def sliding_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return five-minute averages, one row per sensor and minute.

    Each event belongs to five windows. A window is emitted once the watermark reaches its end.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    return stored_windows(spark, settings.lake)
