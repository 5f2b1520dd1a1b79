"""Each sensor's latest reading by event time, upserted from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from sensorlake.functions.measures import MEASUREMENTS
from sensorlake.operators.decode import decode_events
from sensorlake.schemas import (
    ARRIVAL_COLUMN,
    ENVELOPE_SCHEMA,
    LOG_SORT_KEY,
    RECORD_KEY,
    required,
)
from sensorlake.settings import Settings
from sensorlake.sources.journal import MicroBatch
from sensorlake.sources.log import stream_log
from sensorlake.sources.table import Table
from sensorlake.streaming import runner

JOB = "latest_state"

LATEST_STATE_SCHEMA = StructType(
    [
        required("sensor_id", StringType()),
        required("event_time_millis", LongType()),
        required("temperature", DoubleType()),
        required("humidity", DoubleType()),
        required("air_quality_index", IntegerType()),
        *(ENVELOPE_SCHEMA[name] for name in (*RECORD_KEY, ARRIVAL_COLUMN)),
    ]
)


def state_table(spark: SparkSession, lake: str) -> Table:
    return Table(spark, f"{lake}/{JOB}", LATEST_STATE_SCHEMA)


def get_latest_per_sensor(events_df: DataFrame) -> DataFrame:
    """Return the latest event per sensor by event time; ties go to the last record in the log.

    The max aggregate is order-independent and idempotent, so late readings, redelivered records and
    replayed batches need no special handling.
    """
    latest_event = F.max(
        struct("event_time_millis", *LOG_SORT_KEY, *MEASUREMENTS)
    ).alias("newest")
    return (
        events_df.groupBy("sensor_id").agg(latest_event).select("sensor_id", "newest.*")
    )


def start(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Upsert each batch into the state table atomically, so readers never see a partial update."""
    table = state_table(spark, settings.lake).create_if_missing(
        settings.catalog_name(JOB)
    )
    log_df = stream_log(spark, runner.with_batch_limits(spark, settings), JOB)
    events_df = decode_events(log_df).select(LATEST_STATE_SCHEMA.names)

    def upsert(batch_df: DataFrame, _: MicroBatch) -> None:
        base_version = table.version()
        table.commit(
            base_version,
            table.stage(
                get_latest_per_sensor(batch_df.union(table.read(base_version.folders)))
            ),
            base_version.folders,
        )

    return runner.start_foreach_batch(events_df, settings, JOB, upsert)


def sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of each sensor's latest reading and return the table.

    Returns one row per sensor. Readings are compared by event time, so a late one never overwrites a newer one.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    return state_table(spark, settings.lake).read().drop(ARRIVAL_COLUMN)
