"""Throughput alarms per stream and minute, updated incrementally from a stream of datapoints.

Datapoints can arrive out of order or duplicated, and none may be dropped as late. Keeping them
all in streaming state would make it unbounded, so they are stored in a table and each micro-batch
recomputes only the affected minutes.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructType, TimestampNTZType

from sensorlake.operators.records import is_between
from sensorlake.plans.throttling import compute_alarm_states, filter_throttle_datapoints
from sensorlake.schemas import STREAM_METRICS_SCHEMA, required
from sensorlake.session import cached
from sensorlake.settings import Settings
from sensorlake.sources.journal import Journal, MicroBatch
from sensorlake.sources.log import stream_files
from sensorlake.sources.table import Table, partition_of
from sensorlake.streaming import runner

JOB_NAME = "throughput_alarms"

_PERIOD_START_FIELD = required("period_start", TimestampNTZType())
_DATAPOINTS_SCHEMA = StructType([*STREAM_METRICS_SCHEMA, _PERIOD_START_FIELD])
ALARM_STATES_SCHEMA = StructType(
    [
        required("stream_name", StringType()),
        required("metric_name", StringType()),
        _PERIOD_START_FIELD,
        required("alarm_name", StringType()),
        required("metric_sum", DoubleType()),
        required("state", StringType()),
    ]
)


def alarms_table(spark: SparkSession, lake: str) -> Table:
    return Table(
        spark,
        f"{lake}/{JOB_NAME}",
        ALARM_STATES_SCHEMA,
        {"period_date": to_date("period_start")},
    )


def start(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start the query that updates the alarms table from the monitoring datapoints in ``settings.source``."""
    alarms = alarms_table(spark, settings.lake).create_if_missing(
        settings.catalog_name(JOB_NAME)
    )
    # Each batch's metadata records the latest period seen so far, so older batches can be skipped.
    datapoints = Journal(
        spark, settings.path(f"{JOB_NAME}_datapoints"), _DATAPOINTS_SCHEMA
    )

    def update_alarms(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            min_period, max_period = batch_df.agg(
                F.min("period_start"), F.max("period_start")
            ).first()
            if min_period is None:
                return
            is_affected = is_between("period_start", min_period, max_period)
            candidate_batches = takewhile(
                lambda entry: entry[1]["newest"] >= str(min_period),
                datapoints.notes_backward(),
            )
            batch_numbers = {number for number, _ in candidate_batches}
            new_df = batch_df.distinct().subtract(
                datapoints.read(batch_numbers).filter(is_affected)
            )
            batch_numbers.add(
                datapoints.append(
                    new_df,
                    micro_batch,
                    newest=max(str(max_period), datapoints.note().get("newest", "")),
                )
            )
        base = alarms.version()
        partition_range = [
            f"period_date={period.date()}" for period in (min_period, max_period)
        ]
        stale_folders = [
            folder
            for folder in base.folders
            if partition_range[0] <= partition_of(folder) <= partition_range[1]
        ]
        recomputed_df = compute_alarm_states(
            datapoints.read(batch_numbers).filter(is_affected)
        )
        alarms.commit(
            base,
            alarms.stage(
                alarms.read(stale_folders)
                .filter(~is_affected)
                .unionByName(recomputed_df)
            ),
            stale_folders,
        )

    metrics_df = stream_files(
        spark, runner.with_batch_limits(spark, settings), STREAM_METRICS_SCHEMA
    )
    return runner.start_foreach_batch(
        filter_throttle_datapoints(metrics_df), settings, JOB_NAME, update_alarms
    )


def throughput_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the datapoints and return each alarm's state for every minute that has data.

    Returns one row per stream, metric and minute, with throttled requests summed across shards.
    The state is ALARM if any request was throttled.
    """
    settings = runner.build_replay_settings(spark, data_dir, "stream_metrics")
    runner.finish(start(spark, settings))
    return alarms_table(spark, settings.lake).read()
