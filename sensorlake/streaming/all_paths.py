"""Run the cold, hot and raw paths together as independent consumers of one log.

Each path is a streaming query with its own checkpoint. A slow, stopped or failed path does not
block the others, and later resumes from its own offsets.
"""

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.plans.hybrid import latest_deviations
from sensorlake.settings import Settings, require_positive
from sensorlake.sources.lake import hot_view, lakehouse_table
from sensorlake.sources.log import read_log
from sensorlake.streaming import cold_path, hot_path, raw_path, runner
from sensorlake.streaming.progress import ProgressRecorder, progress_table

_POLL_SECONDS = 0.05


def start(
    spark: SparkSession,
    settings: Settings,
    live_clock: bool = False,
    archive: str | None = None,
    buffer_bytes: int = raw_path.BUFFER_BYTES,
    catalog_table: str | None = None,
    catalog_format: str = "parquet",
) -> list[StreamingQuery]:
    """Start all three paths, or none if a setting or table is invalid."""
    require_positive(buffer_bytes=buffer_bytes)
    return runner.start_all_or_none(
        lambda: raw_path.start(spark, settings, archive, buffer_bytes),
        lambda: hot_path.start(spark, settings),
        lambda: cold_path.start(
            spark, settings, live_clock, catalog_table, catalog_format
        ),
    )


def supervise(
    spark: SparkSession,
    settings: Settings,
    start_jobs: Callable[
        [SparkSession, Settings], StreamingQuery | list[StreamingQuery]
    ] = start,
) -> None:
    """Run jobs (all paths by default) and record their progress. Raise the first failure once all have terminated.

    Failures are logged as they occur, and the remaining queries keep running.
    """
    recorder = ProgressRecorder(spark, settings.lake)

    def record_progress() -> None:
        """Record progress on a best-effort basis, so that a monitoring failure never stops ingestion."""
        try:
            recorder.record(read_log(spark, settings) if settings.reads_files else None)
        except Exception:
            runner.LOGGER.exception("could not record the jobs' progress")

    failures: list[StreamingQueryException] = []
    with recorder:
        active_queries = runner.start_all_or_none(lambda: start_jobs(spark, settings))
        last_recorded_at = time.monotonic()
        try:
            while active_queries:
                time.sleep(_POLL_SECONDS)
                for query in [query for query in active_queries if not query.isActive]:
                    active_queries.remove(query)
                    if failure := query.exception():
                        runner.LOGGER.error(
                            "%s failed: %s", runner.get_job_name(query), failure
                        )
                        failures.append(failure)
                if time.monotonic() - last_recorded_at >= settings.interval_seconds:
                    last_recorded_at = time.monotonic()
                    record_progress()
        finally:
            runner.stop(*active_queries)
    record_progress()
    if failures:
        raise failures[0]


def all_paths_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three paths over the log, then run the hybrid query on their output.

    The lake starts empty, so readings are compared with the closed one-minute windows of the same log.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    supervise(spark, settings)
    view = hot_view(spark, settings.lake)
    lakehouse = lakehouse_table(spark, settings.lake)
    return latest_deviations(view.read(), lakehouse.read(), recent=view.read_last_day())


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all paths and return metrics per job and batch: time, input rows, watermark, late drops, state and backlog."""
    settings = runner.build_replay_settings(spark, data_dir)
    supervise(spark, settings)
    return progress_table(spark, settings.lake).existing().read()
