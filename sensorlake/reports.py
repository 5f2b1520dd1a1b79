"""Registry of named reports on a running deployment and named queries on a data directory."""

import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorlake import plans, streaming
from sensorlake.functions.clock import utc_time
from sensorlake.plans import (
    anomalies,
    archive,
    calibration,
    clusters,
    consumers,
    decoding,
    deviations,
    drift,
    forecast,
    hybrid,
    imputation,
    lateness,
    maintenance,
    publishing,
    quality,
    quarantine,
    reconcile,
    refreshes,
    repair,
    rollups,
    series,
    shards,
    throttling,
)
from sensorlake.schemas import AGGREGATES_SCHEMA, STREAM_METRICS_SCHEMA
from sensorlake.settings import Settings, SettingsError
from sensorlake.sources.archive_reader import read_archive
from sensorlake.sources.lake import hot_view, lakehouse_table
from sensorlake.sources.log import read_log
from sensorlake.streaming import hot_path, raw_path

Query = Callable[[SparkSession, str], DataFrame]

# A report's required parameters are its inputs, each supplied by the ``Deployment`` method of the same name.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "latest-readings": hybrid.latest_readings,
    "latest-deviations": hybrid.latest_deviations,
    "baseline-deviations": deviations.against_baseline,
    "last-window-deviations": deviations.against_last_window,
    "history-ranks": deviations.rank_in_history,
    "hourly-anomalies": deviations.unusual_for_the_hour,
    "anomaly-scores": anomalies.anomaly_scores,
    "bad-air-episodes": series.bad_air_episodes,
    "trailing-averages": series.trailing_averages,
    "filled-series": series.filled_series,
    "worst-air": rollups.worst_air,
    "forecast": forecast.backtest,
    "active-sensors": rollups.active_sensors,
    "site-kinds": clusters.site_kinds,
    "data-quality": quality.daily_quality,
    "stuck-probes": quality.stuck_runs,
    "reading-quantiles": quality.daily_quantiles,
    "clipped-baselines": calibration.clipped_baselines,
    "probe-offsets": calibration.fleet_offsets,
    "probe-drift": calibration.fleet_drift,
    "estimated-temperatures": imputation.estimate_temperatures,
    "quarantine": quarantine.quarantine_listing,
    "salvaged-events": quarantine.salvaged_events,
    "payload-drift": drift.attribute_census,
    "zero-fill-bias": decoding.zero_filled_minutes,
    "late-events": lateness.late_events,
    "watermark-losses": lateness.losses_by_delay,
    "fast-clocks": lateness.losses_to_fast_clocks,
    "clock-health": lateness.clock_health,
    "shard-watermarks": lateness.watermark_over_shards,
    "ingest-delays": lateness.ingest_delays,
    "closing-delays": lateness.closing_delays,
    "violations": maintenance.violations,
    "count-differences": reconcile.count_differences,
    "undercounted-windows": repair.undercounted_windows,
    "join-coverage": reconcile.join_coverage,
    "outages": reconcile.outages,
    "archive-files": archive.file_health,
    "unarchived-records": archive.unarchived_records,
    "stranded-objects": archive.stranded_objects,
    "replayed-archive": archive.replay,
    "republished-view": publishing.republished,
    "shard-balance": shards.balance,
    "hot-keys": shards.heavy_keys,
    "resharding": shards.load_after_resharding,
    "even-hash-ranges": shards.even_hash_ranges,
    "write-peaks": shards.write_peaks,
    "read-peaks": shards.read_peaks,
    "incidents": throttling.incidents,
    "top-writers": throttling.top_writers_in_alarm,
    "refresh-status": refreshes.current_states,
    "refresh-gaps": refreshes.punctuality,
    "scan-states": consumers.latest_reports,
    "scan-lag": consumers.scan_lag,
    "visibility-delays": consumers.visibility_delays,
}


@dataclass(frozen=True)
class Deployment:
    """A lake populated by the streaming jobs, together with its source log and metrics."""

    spark: SparkSession
    lake: str
    log_path: str | None = None
    log_format: str = "parquet"
    archive_path: str | None = None
    metrics_path: str | None = None
    catalog_table: str | None = None

    def report(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Run a report from ``REPORTS``, overriding its defaults with values parsed from ``options``."""
        parameters = [
            p
            for p in inspect.signature(REPORTS[name]).parameters.values()
            if p.kind != p.KEYWORD_ONLY
        ]
        defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
        overrides = {
            option: _parse_option(option, raw_value, defaults)
            for option, raw_value in (options or {}).items()
        }
        inputs = [getattr(self, p.name)() for p in parameters if p.name not in defaults]
        return REPORTS[name](*inputs, **overrides)

    def view(self) -> DataFrame:
        return hot_view(self.spark, self.lake).existing().read()

    def aggregates(self) -> DataFrame:
        if self.catalog_table:
            return self.spark.table(self.catalog_table).select(AGGREGATES_SCHEMA.names)
        return lakehouse_table(self.spark, self.lake).existing().read()

    def activity(self) -> DataFrame:
        return rollups.activity_table(self.spark, self.lake).existing().read()

    def quarantined(self) -> DataFrame:
        return quarantine.quarantine_table(self.spark, self.lake).existing().read()

    def refreshes(self) -> DataFrame:
        return hot_path.to_view_refreshes(self._refresh_log(), database=self.lake)

    def scan_states(self) -> DataFrame:
        return hot_path.to_scan_states(self._refresh_log())

    def files(self) -> DataFrame:
        return read_archive(
            self.spark, self.archive_path or f"{self.lake}/{raw_path.ARCHIVE}"
        )

    def log(self) -> DataFrame:
        return read_log(self.spark, Settings(self.log_path, self.lake, self.log_format))

    def metrics(self) -> DataFrame:
        if not self.metrics_path:
            raise SettingsError("missing settings: metrics")
        return self.spark.read.schema(STREAM_METRICS_SCHEMA).parquet(self.metrics_path)

    def _refresh_log(self) -> DataFrame:
        return hot_path.refresh_log(self.spark, self.lake).existing().read()


def _parse_option(
    option: str, raw_value: str, defaults: Mapping[str, object]
) -> object:
    """Parse ``raw_value`` by the type of the option's default: string, UTC timestamp, hours, or otherwise JSON."""
    if option not in defaults:
        raise SettingsError(
            f"no option {option}; this report has: {', '.join(defaults) or 'none'}"
        )
    try:
        match defaults[option]:
            case str():
                return raw_value
            case datetime():
                return utc_time(raw_value)
            case timedelta():
                return timedelta(hours=float(raw_value))
            case _:
                return json.loads(raw_value)
    except ValueError as error:
        raise SettingsError(f"{raw_value!r} is no value for {option}") from error


def discover_queries() -> dict[str, Query]:
    """Find every public ``query(spark, data_dir) -> DataFrame`` in the batch and streaming packages."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                signature = inspect.signature(function)
                has_query_params = list(signature.parameters) == ["spark", "data_dir"]
                if (
                    has_query_params
                    and signature.return_annotation is DataFrame
                    and name[0] != "_"
                ):
                    queries[name] = function
    return queries
