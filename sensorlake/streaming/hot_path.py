"""The hot path: a materialized view of the log with typed readings and the full payload.

A refresh appends the valid records that are not yet in the view and never modifies an existing
row, so it can be repeated or interrupted at any point. New attributes need no schema change:
they are available in ``raw_payload``. Every refresh is recorded in the refresh log.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from sensorlake.functions import clock
from sensorlake.operators.decode import view_rows
from sensorlake.operators.records import timestamp_literal
from sensorlake.schemas import ARRIVAL_COLUMN, HOT_VIEW, MAIN_STREAM, optional, required
from sensorlake.session import cached, create_local_dataframe
from sensorlake.settings import Settings
from sensorlake.sources.journal import MicroBatch
from sensorlake.sources.lake import hot_view
from sensorlake.sources.log import stream_log
from sensorlake.sources.table import Table
from sensorlake.streaming import runner

JOB_NAME = "hot_path"

REFRESH_LOG_SCHEMA = StructType(
    [
        required("refresh_time", TimestampNTZType()),
        required("refresh_type", StringType()),
        required("view_state", StringType()),
        optional("shard_id", StringType()),
        optional("sequence_number", LongType()),
    ]
)


def refresh_log(spark: SparkSession, lake: str) -> Table:
    """Return the refresh log: one row per refresh and shard read, with a null shard for an empty or failed refresh."""
    return Table(spark, f"{lake}/refresh_log", REFRESH_LOG_SCHEMA)


def start(
    spark: SparkSession, settings: Settings, arrived_before: datetime | None = None
) -> StreamingQuery:
    """Create the view if it is missing and refresh it, once or at every trigger interval.

    A refresh bounded by ``arrived_before`` uses its own checkpoint, so later refreshes do not skip records.
    """
    view_journal = (
        hot_view(spark, settings.lake)
        .create_if_missing(settings.catalog_name(HOT_VIEW))
        .journal
    )
    refresh_journal = refresh_log(spark, settings.lake).create_if_missing().journal

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        refresh_type = (
            "full"
            if not view_journal.shards()
            else "incremental" if settings.continuous else "manual"
        )
        try:
            with cached(batch_df):
                # Parse payloads last to avoid parsing duplicates and records that are already stored.
                view_journal.append_new(batch_df, micro_batch, typed=view_rows)
                positions_df = batch_df.groupBy("shard_id").agg(
                    F.max("sequence_number")
                )
                refresh_journal.append(
                    _note(positions_df, refresh_type, "ready"), micro_batch
                )
        except Exception:
            refresh_journal.append(
                _note(_null_positions(spark), refresh_type, "failed")
            )
            raise

    job_name = (
        f"{JOB_NAME}_before_{arrived_before:%Y%m%dT%H%M%S%f}"
        if arrived_before
        else JOB_NAME
    )
    log_df = stream_log(spark, runner.with_batch_limits(spark, settings), job_name)
    if arrived_before:
        log_df = log_df.filter(col(ARRIVAL_COLUMN) < timestamp_literal(arrived_before))
    return runner.start_foreach_batch(log_df, settings, job_name, process_batch)


def refresh_view(
    spark: SparkSession, settings: Settings, arrived_before: datetime | None = None
) -> DataFrame:
    """Refresh the view on demand and return the added and total rows per shard, without scanning the view."""
    if settings.continuous:
        raise ValueError(
            "a refresh on demand runs once; use start() to refresh continuously"
        )
    view_journal = hot_view(spark, settings.lake).journal
    refresh_journal = refresh_log(spark, settings.lake).journal
    stats_before = view_journal.shards()
    last_log_batch = refresh_journal.last()
    runner.finish(start(spark, settings, arrived_before))
    if refresh_journal.last() == last_log_batch:
        refresh_journal.append(_note(_null_positions(spark), "manual", "ready"))
    shard_stats = [
        (shard, count - stats_before.get(shard, [0])[0], count, last_seq)
        for shard, (count, last_seq) in view_journal.shards().items()
    ]
    return create_local_dataframe(
        spark,
        shard_stats,
        "shard_id string, rows_added long, view_rows long, last_sequence_number long",
    )


def to_view_refreshes(
    refresh_log_df: DataFrame, database: str, schema: str = "public"
) -> DataFrame:
    """Convert the refresh log to the input schema of the reports in ``plans.refreshes``."""
    return refresh_log_df.select(
        lit(database).alias("database_name"),
        lit(schema).alias("schema_name"),
        lit(HOT_VIEW).alias("view_name"),
        "refresh_type",
        "view_state",
        when(col("view_state") == "ready", col("refresh_time")).alias(
            "last_refresh_time"
        ),
    ).distinct()


def to_scan_states(
    refresh_log_df: DataFrame, stream_name: str = MAIN_STREAM
) -> DataFrame:
    """Convert the refresh log to the input schema of the reports in ``plans.consumers``."""
    return refresh_log_df.filter(col("shard_id").isNotNull()).select(
        lit(stream_name).alias("stream_name"),
        lit(HOT_VIEW).alias("view_name"),
        "shard_id",
        col("refresh_time").alias("record_time"),
        "sequence_number",
        lit("ok").alias("status"),
    )


def _null_positions(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT NULL, NULL")


def _note(positions_df: DataFrame, refresh_type: str, view_state: str) -> DataFrame:
    return positions_df.toDF("shard_id", "sequence_number").withColumns(
        {
            "refresh_time": clock.to_utc_ntz(current_timestamp()),
            "refresh_type": lit(refresh_type),
            "view_state": lit(view_state),
        }
    )


def hot_path_telemetry_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an empty hot view and return the view, with one row per valid record.

    Each row contains the record's envelope, five typed fields (null where invalid) and the full
    payload.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    return hot_view(spark, settings.lake).read()
