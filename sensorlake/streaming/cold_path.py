"""Cold path: write per-sensor averages over one-minute event-time windows to the lakehouse table.

Each window is written once, when the watermark (the maximum event time minus ten seconds) reaches
its end. Late events for a closed window are dropped. Open windows are checkpointed and survive a
restart. Records that cannot be decoded are quarantined.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import clock
from sensorlake.operators import decode
from sensorlake.operators.windows import aggregate_stream_by_minute
from sensorlake.plans.quarantine import quarantine_table
from sensorlake.schemas import AGGREGATES_SCHEMA, LAKEHOUSE_TABLE, LOG_SCHEMA
from sensorlake.session import cached
from sensorlake.settings import Settings
from sensorlake.sources.catalog import create_table_if_missing
from sensorlake.sources.journal import RecordJournal, MicroBatch
from sensorlake.sources.lake import Lakehouse, lakehouse_table
from sensorlake.streaming import runner
from sensorlake.streaming.staging import get_staging_journal, start_staged

JOB_NAME = "cold_path"
AVERAGING_JOB_NAME = "cold_path_averages"
EVENT_DDL = "sensor_id string, event_time_millis long, temperature double, air_quality_index int"


def staged_events_journal(
    spark: SparkSession, lake: str, job_name: str = JOB_NAME
) -> RecordJournal:
    return get_staging_journal(spark, lake, job_name, EVENT_DDL)


def start(
    spark: SparkSession,
    settings: Settings,
    live_clock: bool = False,
    catalog_table: str | None = None,
    catalog_format: str = "parquet",
) -> list[StreamingQuery]:
    """Average the readings per sensor and minute, and quarantine records that cannot be decoded.

    Windows are written to the lakehouse table or, if given, to ``catalog_table`` in any format that
    the session has a streaming sink for, such as Iceberg. The target table is created if it is missing.

    With ``live_clock``, processing time replaces invalid timestamps and window ends at or before the Unix
    epoch. Use it only on a live log: in historical data, one such event advances the watermark to today.
    """
    if catalog_table:
        create_table_if_missing(spark, catalog_table, AGGREGATES_SCHEMA, catalog_format)
    else:
        lakehouse_table(spark, settings.lake).create_if_missing(
            settings.catalog_name(LAKEHOUSE_TABLE)
        )

    def start_aggregation(stage_settings: Settings) -> StreamingQuery:
        events_df = staged_events_journal(spark, settings.lake).stream()
        if not catalog_table:
            return start_averaging(events_df, stage_settings, live_clock)
        windows_df = _windows(events_df, live_clock).select(AGGREGATES_SCHEMA.names)
        return runner.start_catalog_sink(
            windows_df,
            stage_settings,
            AVERAGING_JOB_NAME,
            catalog_table,
            catalog_format,
        )

    parse_log = partial(parse, live_clock=live_clock)
    return start_staged(
        spark,
        settings,
        JOB_NAME,
        parse_log,
        make_staging_writer(spark, settings),
        start_aggregation,
    )


def parse(log: DataFrame, live_clock: bool = False) -> DataFrame:
    """Decode log records into events. Rejected records have a null ``sensor_id`` and keep their payload."""
    readings_df = decode.decode_log_with_rejects(
        log, decode.AVERAGED_MEASUREMENTS
    ).fillna(0, list(decode.AVERAGED_MEASUREMENTS))
    if not live_clock:
        return decode.with_event_time(readings_df)
    timestamped_df = decode.with_sensor_clock(
        readings_df, earliest_millis=-clock.LAST_MS
    )
    return timestamped_df.withColumn(
        "event_time_millis", coalesce("clock_millis", unix_millis(current_timestamp()))
    )


def make_staging_writer(
    spark: SparkSession, settings: Settings
) -> Callable[[DataFrame, MicroBatch], None]:
    """Return the first-stage batch writer, which stages valid events from ``parse`` and quarantines the rest."""
    events_journal = staged_events_journal(spark, settings.lake)
    quarantine_journal = (
        quarantine_table(spark, settings.lake).create_if_missing().journal
    )

    def write_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            events_journal.append_new(
                batch_df.filter("sensor_id IS NOT NULL").select(
                    events_journal.schema.names
                ),
                micro_batch,
            )
            quarantine_journal.append_new(
                decode.find_rejected_records(
                    batch_df.filter("sensor_id IS NULL").select(LOG_SCHEMA.names)
                ),
                micro_batch,
            )

    return write_batch


def start_averaging(
    events_df: DataFrame, settings: Settings, live_clock: bool = False
) -> StreamingQuery:
    """Start the second stage, which aggregates the event stream and appends closed windows to the lakehouse table."""
    table = lakehouse_table(events_df.sparkSession, settings.lake).create_if_missing()
    windows_df = table.as_appended(_windows(events_df, live_clock))
    return runner.start_parquet_sink(
        windows_df, settings, AVERAGING_JOB_NAME, table.path, list(table.partitions)
    )


def start_printing(
    spark: SparkSession, settings: Settings, live_clock: bool = False
) -> list[StreamingQuery]:
    """Print each window as it closes instead of storing it, for checking a new deployment."""
    job_name = f"{JOB_NAME}_console"
    events_journal = staged_events_journal(spark, settings.lake, job_name)

    def print_windows(windows_df: DataFrame, _: MicroBatch) -> None:
        for row in windows_df.toLocalIterator():
            print(*(f"{name}={row[name]}" for name in AGGREGATES_SCHEMA.names))

    def start_aggregation(stage_settings: Settings) -> StreamingQuery:
        return runner.start_foreach_batch(
            _windows(events_journal.stream(), live_clock),
            stage_settings,
            f"{job_name}_averages",
            print_windows,
        )

    def parse_valid_events(log: DataFrame) -> DataFrame:
        return (
            parse(log, live_clock)
            .filter("sensor_id IS NOT NULL")
            .select(events_journal.schema.names)
        )

    return start_staged(
        spark,
        settings,
        job_name,
        parse_valid_events,
        events_journal.append_new,
        start_aggregation,
    )


def _windows(events_df: DataFrame, live_clock: bool) -> DataFrame:
    """Aggregate events by minute. The current time is the batch timestamp, which Spark reuses when retrying a batch."""
    windows_df = aggregate_stream_by_minute(events_df).withColumn(
        Lakehouse.position, unix_millis("minute.end")
    )
    window_end = col("event_time_millis")
    now = unix_millis(current_timestamp())
    return (
        windows_df.withColumn(
            "event_time_millis", when(window_end > 0, window_end).otherwise(now)
        )
        if live_clock
        else windows_df
    )


def _drain_and_read(spark: SparkSession, data_dir: str, live_clock: bool) -> DataFrame:
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings, live_clock))
    return lakehouse_table(spark, settings.lake).read()


def cold_path_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an empty lakehouse table and return all closed windows.

    Returns one row per sensor and one-minute event-time window, identified by the window end. The
    stored log is processed as a single backlog, so no event is late and only windows that end after
    the final watermark are missing.
    """
    return _drain_and_read(spark, data_dir, live_clock=False)


def cold_path_live_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cold path with processing time, not arrival time, as the fallback for invalid timestamps.

    Returns the lakehouse table. The windows of the affected events depend on when the job runs.
    """
    return _drain_and_read(spark, data_dir, live_clock=True)
