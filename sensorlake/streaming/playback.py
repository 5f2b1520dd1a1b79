"""Replay a recorded log through the hot and cold paths with stops, to show the effect of restarts.

A stored log is read as a single backlog, so no event is late. Splitting it by arrival time shows what
a restart at a given time would drop and what each refresh would add.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sensorlake.operators.records import timestamp_literal
from sensorlake.schemas import ARRIVAL_COLUMN
from sensorlake.settings import Settings
from sensorlake.sources.datasets import load
from sensorlake.sources.lake import hot_view, lakehouse_table
from sensorlake.sources.log import stream_log
from sensorlake.streaming import cold_path, hot_path, runner

COLD_PATH_STOP = datetime(2025, 1, 1, 12, 0, 30)
HOT_PATH_STOP = datetime(2025, 1, 1, 12)


def run_cold_path_with_restarts(
    spark: SparkSession, settings: Settings, stop_times: Sequence[datetime]
) -> DataFrame:
    """Run the cold path with a restart at each of ``stop_times`` and return its windows with their ``run_number``.

    The log is parsed once, and only the narrow parsed events are split. A final run finds no new data.
    """
    parsed_df = cold_path.parse(
        stream_log(spark, runner.with_batch_limits(spark, settings), cold_path.JOB_NAME)
    )
    runner.finish(
        runner.start_foreach_batch(
            parsed_df,
            settings,
            cold_path.JOB_NAME,
            cold_path.make_staging_writer(spark, settings),
        )
    )
    events_df = cold_path.staged_events_journal(spark, settings.lake).read()
    replay_journal = cold_path.staged_events_journal(
        spark, settings.lake, "arrived_so_far"
    )
    table = lakehouse_table(spark, settings.lake)
    window_end = col("event_time_millis")
    arrival_time = col(ARRIVAL_COLUMN)

    run_number = lit(1)
    for start_time, end_time in pairwise(
        map(timestamp_literal, [datetime.min, *stop_times, datetime.max])
    ):
        if table.exists():
            last_closed_end = table.read().agg(F.max(window_end)).first()[0]
            run_number += coalesce(window_end > last_closed_end, lit(True)).cast("int")
        replay_journal.append(
            events_df.filter((arrival_time >= start_time) & (arrival_time < end_time))
        )
        runner.finish(cold_path.start_averaging(replay_journal.stream(), settings))
    runner.finish(cold_path.start_averaging(replay_journal.stream(), settings))
    return table.read().withColumn("run_number", run_number)


def run_incremental_refreshes(
    spark: SparkSession, settings: Settings, stop_times: Sequence[datetime]
) -> DataFrame:
    """Refresh the hot view up to each of ``stop_times``, then twice to the end of the log, and report each refresh."""
    report_dfs = (
        hot_path.refresh_view(spark, settings, stop_time).select(
            lit(refresh_number).alias("refresh_number"), "*"
        )
        for refresh_number, stop_time in enumerate([*stop_times, None, None], 1)
    )
    return reduce(DataFrame.union, report_dfs)


def cold_path_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the cold path mid-window and resume it: open windows are restored and closed windows stay closed.

    Returns the lakehouse rows with the ``run_number`` that wrote each. The second run drops late
    events whose one-minute window was closed by the first run.
    """
    return run_cold_path_with_restarts(
        spark, runner.build_replay_settings(spark, data_dir), [COLD_PATH_STOP]
    )


def hot_path_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the stored view three times, appending only the missing records each time.

    The first refresh reads the log up to ``HOT_PATH_STOP``; the others read all of it. Returns one row per
    refresh and shard, with the rows added, the shard's total row count and its maximum sequence number.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    hot_view(spark, settings.lake).journal.append(
        load(spark, data_dir, "stored_telemetry")
    )
    return run_incremental_refreshes(spark, settings, [HOT_PATH_STOP])
