"""Command-line interface for running streaming jobs, lake maintenance and reports."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.clock import utc_time
from sensorlake.plans import (
    archive,
    daily_upkeep,
    drift,
    lateness,
    maintenance,
    quarantine,
    repair,
    rollups,
    shards,
)
from sensorlake.reports import REPORTS, Deployment, discover_queries
from sensorlake.schemas import (
    HOT_VIEW,
    LAKEHOUSE_DATABASE,
    LAKEHOUSE_TABLE,
    LOG_SCHEMA,
    MAIN_STREAM,
)
from sensorlake.session import build_session
from sensorlake.settings import SOURCE_FORMATS, STATE_STORES, Settings, SettingsError
from sensorlake.sources import lake
from sensorlake.sources.journal import TableError
from sensorlake.sources.log import write_log
from sensorlake.sources.storage import Storage
from sensorlake.sources.table import Table
from sensorlake.streaming import (
    alarms,
    all_paths,
    catch_up,
    cold_path,
    cutover,
    deviation_alerts,
    hot_path,
    landing_buffers,
    latest_state,
    paced,
    progress,
    raw_path,
    retry_dedup,
    sessions,
    sliding_windows,
    sudden_changes,
)

Arguments = argparse.Namespace

_COLD_PATH_OPTIONS = ["live_clock", "catalog_table", "catalog_format"]
_RAW_PATH_OPTIONS = ["archive", "buffer_bytes"]
# Job name -> (start function, options it accepts in addition to the common settings).
JOBS = {
    "all-paths": (all_paths.start, _COLD_PATH_OPTIONS + _RAW_PATH_OPTIONS),
    "cold-path": (cold_path.start, _COLD_PATH_OPTIONS),
    "print-windows": (cold_path.start_printing, ["live_clock"]),
    "hot-path": (hot_path.start, []),
    "raw-path": (raw_path.start, _RAW_PATH_OPTIONS),
    "landing-buffers": (landing_buffers.start, _RAW_PATH_OPTIONS),
    "cutover": (cutover.start, ["archive"]),
    "sliding-windows": (sliding_windows.start, []),
    "sessions": (sessions.start, ["disorder_seconds"]),
    "latest-state": (latest_state.start, []),
    "sudden-changes": (sudden_changes.start, []),
    "deviation-alerts": (deviation_alerts.start, ["catalog_table", "reload_seconds"]),
    "clean-log": (retry_dedup.start, []),
    "alarms": (alarms.start, []),
}
TABLES = {
    "sensor_aggregates": lake.lakehouse_table,
    "mv_sensor_telemetry_stream": lake.hot_view,
    "quarantine": quarantine.quarantine_table,
    "refresh_log": hot_path.refresh_log,
    "stream_progress": progress.progress_table,
    "archive_receipts": raw_path.receipts_table,
    "latest_state": latest_state.state_table,
    "deviation_alerts": deviation_alerts.alerts_table,
    "clean_log": retry_dedup.clean_log,
    "clean_log_removals": retry_dedup.removals_table,
    "throughput_alarms": alarms.alarms_table,
    "sensor_rollup": rollups.rollup_table,
    "hourly_activity": rollups.activity_table,
    "retained_log": shards.retained_log,
    "strict_aggregates": lateness.strict_table,
}
# Append-only sinks, mapped to their reader functions.
SINK_FOLDERS = {
    sessions.JOB: sessions.stored_sessions,
    sliding_windows.JOB: sliding_windows.stored_windows,
    sudden_changes.JOB: sudden_changes.stored_changes,
    cutover.TABLE: cutover.stored_windows,
    landing_buffers.JOB_NAME: landing_buffers.listed_buffers,
}

_OPTIONS = {
    "lake": {"required": True, "help": "folder of the tables and checkpoints"},
    "source": {
        "help": "the log: a file or folder, host:port/topic for Kafka, an ARN for Kinesis"
    },
    "source_format": {"choices": SOURCE_FORMATS, "default": "parquet"},
    "continuous": {
        "action": "store_true",
        "help": "keep running instead of draining once",
    },
    "interval_seconds": {"type": float, "default": 60, "help": "time between commits"},
    "max_batch_bytes": {
        "type": int,
        "help": "most source bytes to take into one batch",
    },
    "max_batch_records": {
        "type": int,
        "help": "most Kafka or Kinesis records to take into one batch",
    },
    "state_store": {
        "choices": STATE_STORES,
        "default": "rocksdb",
        "help": "where open windows live",
    },
    "state_partitions": {
        "type": int,
        "help": "stores to split them into; fixed by the first run",
    },
    "database": {
        "default": LAKEHOUSE_DATABASE,
        "help": "the database in which tables get their names",
    },
    "view_name": {
        "default": f"{LAKEHOUSE_DATABASE}.{HOT_VIEW}",
        "help": "the hot view's name in the catalog",
    },
    "table_name": {
        "default": f"{LAKEHOUSE_DATABASE}.{LAKEHOUSE_TABLE}",
        "help": "the lakehouse table's name",
    },
    "disorder_seconds": {
        "type": float,
        "help": "how long a session waits for overtaken records",
    },
    "reload_seconds": {
        "type": float,
        "default": 0,
        "help": "least time between two loads of the baselines",
    },
    "after": {"help": "Parquet data of the shard positions to start after"},
    "catalog_table": {
        "help": "the table of the catalog that holds the minute averages (default: in LAKE)"
    },
    "catalog_format": {
        "default": "parquet",
        "help": "format of the catalog table, such as iceberg",
    },
    "live_clock": {
        "action": "store_true",
        "help": "give broken timestamps the current time",
    },
    "archive": {"help": "folder of the gzip files (default: LAKE/archive)"},
    "buffer_bytes": {
        "type": int,
        "default": raw_path.BUFFER_BYTES,
        "help": "payload bytes per file",
    },
    "metrics": {"help": "Parquet data of the monitoring datapoints"},
    "scan_states": {
        "required": True,
        "help": "Parquet data of the saved shard positions",
    },
    "view": {"required": True, "help": "the consumer that has stalled"},
    "stream": {"default": MAIN_STREAM},
    "name": {"help": "folder for this consumer in the lake"},
    "batch_records": {"type": int, "help": "most records to take into one batch"},
    "pause_seconds": {"type": float, "default": 0, "help": "pause after each batch"},
    "table": {
        "choices": TABLES,
        "metavar": "TABLE",
        "help": "one of: %(choices)s (default: all)",
    },
    "since": {
        "type": utc_time,
        "help": "UTC time from which to look (default: always)",
    },
    "keep_versions": {
        "type": int,
        "default": 10,
        "help": "versions that must stay readable",
    },
    "set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "change a report's default",
    },
    "records": {
        "required": True,
        "help": "Parquet data of log records, such as a replayed archive",
    },
    "target": {"required": True, "help": "where to write"},
    "target_format": {"choices": SOURCE_FORMATS, "default": "parquet"},
    "data": {"required": True, "help": "folder that holds the tables as NAME.parquet"},
    "output": {"help": "write the whole result to this new Parquet folder"},
    "rows": {
        "type": int,
        "default": 50,
        "help": "rows to print when there is no --output",
    },
}
_SOURCE_OPTIONS = ["source", "source_format", "lake"]
_TRIGGER_OPTIONS = [
    "continuous",
    "interval_seconds",
    "max_batch_bytes",
    "max_batch_records",
]
_STATE_OPTIONS = ["state_store", "state_partitions"]
_OUTPUT_OPTIONS = ["output", "rows"]


def _settings(args: Arguments) -> Settings:
    return Settings(
        **{
            name: getattr(args, name)
            for name in [
                *_SOURCE_OPTIONS,
                *_TRIGGER_OPTIONS,
                *_STATE_OPTIONS,
                "database",
            ]
            if name in args
        }
    )


def _read_source_log(args: Arguments) -> DataFrame:
    return Deployment(build_session(), args.lake, args.source, args.source_format).log()


def _resolve_tables(args: Arguments) -> dict[str, Table]:
    """Return the table selected with ``--table``, or all existing tables in the lake."""
    spark = build_session()
    if args.table:
        return {args.table: TABLES[args.table](spark, args.lake).existing()}
    if tables := _find_existing_tables(spark, args.lake):
        return tables
    raise TableError(f"there is no table in {args.lake}")


def _find_existing_tables(spark: SparkSession, lake_path: str) -> dict[str, Table]:
    tables = {name: open_table(spark, lake_path) for name, open_table in TABLES.items()}
    return {name: table for name, table in tables.items() if table.exists()}


def _run_job(args: Arguments) -> None:
    settings = _settings(args)
    start, option_names = JOBS[args.command]
    spark = build_session()
    job_options = {name: getattr(args, name) for name in option_names}
    all_paths.supervise(spark, settings, partial(start, **job_options))


def _catch_up(args: Arguments) -> DataFrame:
    """Drain a stalled consumer's backlog at a bounded rate."""
    settings = _settings(args)
    spark = build_session()
    job = catch_up.CatchUpJob(spark, settings, args.view, args.stream, args.name)
    job.run(
        spark.read.parquet(args.scan_states), args.batch_records, args.pause_seconds
    )
    return job.report()


def _copy_in_batches(args: Arguments) -> DataFrame:
    """Copy the log in bounded batches, keeping shards aligned, and report the final shard positions."""
    spark = build_session()
    reader = paced.RateLimitedReader(spark, _settings(args), args.name or paced.JOB)

    def apply_start_positions(log_df: DataFrame) -> DataFrame:
        return (
            paced.after(log_df, spark.read.parquet(args.after))
            if args.after
            else log_df
        )

    all_paths.supervise(
        spark,
        _settings(args),
        lambda *_: reader.start(
            args.batch_records, apply_start_positions, args.pause_seconds
        ),
    )
    return reader.positions()


def _run_daily_maintenance(args: Arguments) -> None:
    """Repair, refresh, merge, backfill and compact the view and table from a log that no streaming path consumes."""
    deployment = Deployment(
        build_session(), args.lake, args.source, args.source_format, args.archive
    )
    daily_upkeep.run_daily_maintenance(
        deployment.log(), deployment.files(), args.view_name, args.table_name, args.lake
    )


def _print_catalog_ddl(args: Arguments) -> None:
    """Print the Spark SQL DDL to register the lake's tables in a session that does not share the jobs' catalog."""
    for name, table in _resolve_tables(args).items():
        print(*table.statements(f"{args.database}.{name}"), sep=";\n", end=";\n")


def _compact(args: Arguments) -> None:
    """Compact each table's small files into fewer, larger files."""
    for table in _resolve_tables(args).values():
        maintenance.compact(table)


def _list_obsolete_folders(args: Arguments) -> None:
    """List obsolete table and archive ledger directories that an operator can delete."""
    paths = [
        path
        for table in _resolve_tables(args).values()
        for path in table.superseded(args.keep_versions)
    ]
    if not args.table:
        paths += raw_path.find_expired_folders(build_session(), args.lake)
    for path in paths:
        print(path)


def _repair(args: Arguments) -> DataFrame:
    """Use the hot view to recompute the minute windows in which the cold path missed readings."""
    spark = build_session()
    table = lake.lakehouse_table(spark, args.lake).existing()
    return repair.repair(Deployment(spark, args.lake).view(), table, args.since)


def _merge_late(args: Arguments) -> DataFrame:
    """Merge a log the cold path has never read into the lakehouse table; for the cold path's own log, use repair."""
    log_df = _read_source_log(args)
    table = lake.lakehouse_table(log_df.sparkSession, args.lake).existing()
    return maintenance.merge_events(log_df, table).filter("action <> 'unchanged'")


def _rebuild_strict_aggregates(args: Arguments) -> None:
    """Write the log's per-minute averages to strict_aggregates, evaluating lateness per record."""
    log_df = _read_source_log(args)
    lateness.rebuild_strictly(
        log_df, lateness.strict_table(log_df.sparkSession, args.lake)
    )


def _retain_log(args: Arguments) -> DataFrame:
    """Write the last 24 hours of the log to retained_log and report the expired data."""
    log_df = _read_source_log(args)
    return shards.apply_retention(
        log_df, shards.retained_log(log_df.sparkSession, args.lake)
    )


def _widen_view(args: Arguments) -> DataFrame:
    """Write the hot view with battery, firmware and position as typed columns."""
    return drift.write_widened_view(
        Deployment(build_session(), args.lake).view(), args.target
    ).read()


def _publish(args: Arguments) -> None:
    """Publish log records stored as Parquet to a target log."""
    write_log(
        build_session().read.schema(LOG_SCHEMA).parquet(args.records),
        args.target,
        args.target_format,
    )


def _backfill(args: Arguments) -> DataFrame:
    """Backfill gaps in the lakehouse table from the raw archive."""
    deployment = Deployment(build_session(), args.lake, archive_path=args.archive)
    table = lake.lakehouse_table(deployment.spark, args.lake).existing()
    return archive.backfill(deployment.files(), table).appended


def _roll_up(args: Arguments) -> None:
    """Write the hourly and daily averages and the hourly sensor sketches."""
    deployment = Deployment(
        build_session(), args.lake, catalog_table=args.catalog_table
    )
    rollups.write_summaries(deployment.aggregates(), args.lake, args.since)


def _run_report(args: Arguments) -> DataFrame:
    """Run a report on a lake and its log."""
    inputs = (
        args.source,
        args.source_format,
        args.archive,
        args.metrics,
        args.catalog_table,
    )
    options = {
        name: value for name, _, value in (option.partition("=") for option in args.set)
    }
    return Deployment(build_session(), args.lake, *inputs).report(args.report, options)


def _run_sql(args: Arguments) -> DataFrame:
    """Run a Spark SQL statement with the lake's tables registered as temporary views."""
    spark = build_session()
    for name, table in _find_existing_tables(spark, args.lake).items():
        lake.register_temp_view(table, name)
    for name in SINK_FOLDERS.keys() & Storage(spark, args.lake).names(args.lake):
        SINK_FOLDERS[name](spark, args.lake).createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _run_query(args: Arguments) -> DataFrame:
    """Run a named query on a directory of Parquet tables without modifying them."""
    return discover_queries()[args.query](build_session(), args.data)


def _list_queries(args: Arguments) -> None:
    """List the named queries and their descriptions."""
    queries = sorted(discover_queries().items())
    print(
        "\n\n".join(
            f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}"
            for name, query in queries
        )
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, options: list[str], doc: str = ""
    ) -> argparse.ArgumentParser:
        summary = (doc or handler.__doc__).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    for name, (start, options) in JOBS.items():
        add_command(
            name,
            _run_job,
            [
                *_SOURCE_OPTIONS,
                *_TRIGGER_OPTIONS,
                *_STATE_OPTIONS,
                "database",
                *options,
            ],
            start.__doc__,
        )
    catch_up_options = [
        "scan_states",
        "view",
        "stream",
        "name",
        "batch_records",
        "pause_seconds",
    ]
    add_command(
        "catch-up", _catch_up, _SOURCE_OPTIONS + catch_up_options + _OUTPUT_OPTIONS
    )
    add_command(
        "pace",
        _copy_in_batches,
        [
            *_SOURCE_OPTIONS,
            "name",
            "after",
            "batch_records",
            "pause_seconds",
            *_OUTPUT_OPTIONS,
        ],
    )
    add_command(
        "daily-upkeep",
        _run_daily_maintenance,
        [*_SOURCE_OPTIONS, "archive", "view_name", "table_name"],
    )
    add_command("catalog", _print_catalog_ddl, ["lake", "table", "database"])
    add_command("compact", _compact, ["lake", "table"])
    add_command(
        "superseded", _list_obsolete_folders, ["lake", "table", "keep_versions"]
    )
    add_command("repair", _repair, ["lake", "since", *_OUTPUT_OPTIONS])
    add_command("merge-late", _merge_late, _SOURCE_OPTIONS + _OUTPUT_OPTIONS)
    add_command("rebuild-strictly", _rebuild_strict_aggregates, _SOURCE_OPTIONS)
    add_command("retain-log", _retain_log, _SOURCE_OPTIONS + _OUTPUT_OPTIONS)
    add_command("widen-view", _widen_view, ["lake", "target", *_OUTPUT_OPTIONS])
    add_command("publish", _publish, ["records", "target", "target_format"])
    add_command("backfill", _backfill, ["lake", "archive", *_OUTPUT_OPTIONS])
    add_command("roll-up", _roll_up, ["lake", "catalog_table", "since"])
    add_command(
        "report",
        _run_report,
        [
            *_SOURCE_OPTIONS,
            "archive",
            "metrics",
            "catalog_table",
            "set",
            *_OUTPUT_OPTIONS,
        ],
    ).add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of: %(choices)s"
    )
    add_command("sql", _run_sql, ["lake", *_OUTPUT_OPTIONS]).add_argument("statement")
    add_command("queries", _list_queries, [])
    add_command("query", _run_query, ["data", *_OUTPUT_OPTIONS]).add_argument(
        "query",
        choices=sorted(discover_queries()),
        metavar="QUERY",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    try:
        result = args.run(args)
    except (SettingsError, TableError) as error:
        parser.exit(2, f"{parser.prog} {args.command}: {error}\n")
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
