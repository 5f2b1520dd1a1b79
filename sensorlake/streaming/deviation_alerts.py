"""Alerts on live readings that deviate from their sensor's historical baseline in the lakehouse table."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructType

from sensorlake.operators.decode import view_rows
from sensorlake.operators.lookup import Lookup
from sensorlake.operators.profiles import (
    Z_SCORE_THRESHOLD,
    find_outliers,
    build_sensor_profiles,
)
from sensorlake.operators.windows import sound_windows
from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    ARRIVAL_COLUMN,
    ENVELOPE_SCHEMA,
    RECORD_KEY,
    RECORD_SORT_KEY,
    required,
)
from sensorlake.session import materialize
from sensorlake.settings import Settings
from sensorlake.sources.datasets import load
from sensorlake.sources.journal import RecordJournal, MicroBatch
from sensorlake.sources.lake import arrival_date_partitioning, lakehouse_table
from sensorlake.sources.log import stream_log
from sensorlake.sources.table import Table
from sensorlake.streaming import runner

JOB = "deviation_alerts"

ALERTS_SCHEMA = StructType(
    [
        *(ENVELOPE_SCHEMA[name] for name in (ARRIVAL_COLUMN, *RECORD_KEY)),
        required("measure", StringType()),
        required("sensor_id", StringType()),
        required("reading", DoubleType()),
        required("expected", DoubleType()),
        required("z_score", DoubleType()),
    ]
)


def alerts_table(spark: SparkSession, lake: str) -> Table:
    return Table(
        spark,
        f"{lake}/{JOB}",
        ALERTS_SCHEMA,
        arrival_date_partitioning(),
        RecordJournal,
    )


def start(
    spark: SparkSession,
    settings: Settings,
    history: DataFrame | None = None,
    z_limit: float = Z_SCORE_THRESHOLD,
    catalog_table: str | None = None,
    reload_seconds: float = 0,
) -> StreamingQuery:
    """Append one alert for each reading more than ``z_limit`` standard deviations from its sensor's mean.

    Baselines come from ``catalog_table``, ``history`` or, by default, the lakehouse table, which must exist.
    They are recomputed when the underlying files change, at most once every ``reload_seconds``. Only the
    small set of alerts is deduplicated, so the query is stateless and drops no late data.
    """

    def read_history() -> DataFrame:
        if catalog_table:
            spark.catalog.refreshTable(catalog_table)
            return spark.table(catalog_table).select(AGGREGATES_SCHEMA.names)
        return (
            lakehouse_table(spark, settings.lake).existing().read()
            if history is None
            else history
        )

    baseline_cache = _BaselineCache(read_history, reload_seconds)
    alerts_journal = (
        alerts_table(spark, settings.lake)
        .create_if_missing(settings.catalog_name(JOB))
        .journal
    )
    passthrough_columns = [ARRIVAL_COLUMN, *RECORD_KEY, "sensor_id"]
    readings_df = view_rows(
        stream_log(spark, runner.with_batch_limits(spark, settings), JOB)
    )

    def write_alerts(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        profiles = baseline_cache.current()
        # The non-broadcast join scans its input twice, so materialize the batch to avoid repeating the costly decode.
        decoded_df = batch_df if profiles.fits_broadcast else materialize(batch_df)
        alerts_journal.append_new(
            find_outliers(decoded_df, profiles, passthrough_columns, z_limit),
            micro_batch,
            [*RECORD_SORT_KEY, "measure"],
        )

    projected_df = readings_df.select(
        *passthrough_columns, "temperature", "air_quality_index"
    )
    return runner.start_foreach_batch(projected_df, settings, JOB, write_alerts)


class _BaselineCache:
    """Cache of sensor profiles, refreshed when the history changes."""

    def __init__(self, read_history: Callable[[], DataFrame], reload_seconds: float):
        self._read_history = read_history
        self._reload_seconds = reload_seconds
        self._load(read_history())

    def current(self) -> Lookup:
        if time.monotonic() >= self._fresh_until:
            history_df = self._read_history()
            # Some table formats do not report their input files, so always assume they have changed.
            if not self._files or set(history_df.inputFiles()) != self._files:
                self._load(history_df)
        return self._profiles

    def _load(self, history_df: DataFrame) -> None:
        self._files = set(history_df.inputFiles())
        self._profiles = build_sensor_profiles(sound_windows(history_df), ["sensor_id"])
        self._fresh_until = time.monotonic() + self._reload_seconds


def live_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, compare it with the stored history and return the resulting alerts.

    Returns one row per record and measure with an absolute z-score above 3. Invalid measurements raise no alert.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings, load(spark, data_dir, "sensor_aggregates")))
    return alerts_table(spark, settings.lake).read().drop(ARRIVAL_COLUMN)
