"""Sessionize records by partition key. A session ends after more than a minute of inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import clock
from sensorlake.operators.records import payload_bytes
from sensorlake.schemas import ARRIVAL_COLUMN, ENVELOPE_SCHEMA
from sensorlake.settings import Settings
from sensorlake.streaming import runner
from sensorlake.streaming.staging import get_staging_journal, start_staged

JOB = "activity_sessions"
SESSION_GAP_SECONDS = 60
LIVE_WATERMARK_DELAY_SECONDS = 10

_SCHEMA = (
    "partition_key string, first_arrival timestamp_ntz, last_arrival timestamp_ntz,"
    " record_count long, payload_bytes long"
)
# Watermarks have millisecond precision, but arrival times have microsecond precision. Scaling
# timestamps by 1000 closes a session as soon as the gap exceeds the limit by a single microsecond.
_REPLAY_SPEED = 1000


def sessionize(
    records: DataFrame, disorder_seconds: float, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate a stream of deduplicated records into closed sessions per partition key.

    ``records`` must have a ``payload_bytes`` column. A session stays open for ``disorder_seconds``
    beyond the session gap to allow for out-of-order records.
    """
    scaled_timestamp = timestamp_micros(
        clock.epoch_micros(col(ARRIVAL_COLUMN)) * _REPLAY_SPEED
    )
    return (
        records.withColumn("fast_clock", scaled_timestamp)
        .withWatermark(
            "fast_clock",
            f"{round(disorder_seconds * _REPLAY_SPEED * clock.SECOND_MS) + 1} milliseconds",
        )
        .groupBy(
            "partition_key",
            session_window("fast_clock", f"{gap_seconds * _REPLAY_SPEED} seconds"),
        )
        .agg(
            F.min(ARRIVAL_COLUMN).alias("first_arrival"),
            F.max(ARRIVAL_COLUMN).alias("last_arrival"),
            count("*").alias("record_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .drop("session_window")
    )


def start(
    spark: SparkSession, settings: Settings, disorder_seconds: float | None = None
) -> list[StreamingQuery]:
    """Start the queries that append each closed session once. Open sessions stay in checkpointed state.

    ``disorder_seconds`` is the watermark delay. It defaults to ``LIVE_WATERMARK_DELAY_SECONDS`` for
    continuous runs and to zero for one-off runs.
    """
    if disorder_seconds is None:
        disorder_seconds = LIVE_WATERMARK_DELAY_SECONDS if settings.continuous else 0
    staging_journal = get_staging_journal(
        spark, settings.lake, JOB, "partition_key string, payload_bytes long"
    )

    def select_payload_sizes(log_df: DataFrame) -> DataFrame:
        return log_df.select(*ENVELOPE_SCHEMA.names, payload_bytes())

    def start_stateful_stage(stage_settings: Settings) -> StreamingQuery:
        sessions_df = sessionize(staging_journal.stream(), disorder_seconds)
        return runner.start_parquet_sink(
            sessions_df, stage_settings, f"{JOB}_merging", stage_settings.path(JOB)
        )

    return start_staged(
        spark,
        settings,
        JOB,
        select_payload_sizes,
        staging_journal.append_new,
        start_stateful_stage,
    )


def stored_sessions(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{lake}/{JOB}")


def sensor_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return the sessions that had closed by its latest arrival time.

    The result has one row per partition key and session, with the first and last arrival times,
    record count and total payload bytes.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    return stored_sessions(spark, settings.lake)
