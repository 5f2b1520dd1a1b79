"""Daily maintenance job for the hot view and the lakehouse table, both resolved and registered by catalog name."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.decode import view_rows
from sensorlake.plans.archive import backfill
from sensorlake.plans.maintenance import compact, merge_events
from sensorlake.plans.repair import repair
from sensorlake.schemas import HOT_VIEW, LAKEHOUSE_DATABASE, LAKEHOUSE_TABLE
from sensorlake.session import in_small_tasks, new_scratch_path
from sensorlake.sources import catalog
from sensorlake.sources.datasets import load
from sensorlake.sources.lake import HotView, Lakehouse, hot_view, lakehouse_table

# Per-sensor totals across the view and the table, as an analyst would query them in plain Spark SQL.
SENSOR_TOTALS_SQL = """
SELECT sensor_id, count(arrival) AS reading_count, max(arrival) AS last_arrival,
       count(event_count) AS window_count, coalesce(sum(event_count), 0) AS event_total,
       try_divide(sum(avg_temperature * event_count), sum(event_count)) AS avg_temperature,
       try_divide(sum(avg_air_quality * event_count), sum(event_count)) AS avg_air_quality
FROM (
    SELECT sensor_id, NULL AS arrival, avg_temperature, avg_air_quality, event_count FROM IDENTIFIER(:table)
    UNION ALL
    SELECT sensor_id, approximate_arrival_timestamp, NULL, NULL, NULL FROM IDENTIFIER(:view)
)
GROUP BY sensor_id
"""

_REPAIRED_FOR = "repaired_for"


def get_or_create_tables(
    spark: SparkSession, view_name: str, table_name: str, lake_path: str | None
) -> tuple[HotView, Lakehouse]:
    """Return the hot view and the lakehouse table, creating either if it does not exist.

    They are created under ``lake_path``, which defaults to a subdirectory of the Spark warehouse.
    """

    def resolve_base_path(name: str) -> str:
        name = catalog.qualify_name(spark, name)
        existing_path = (catalog.get_table_path(spark, name) or "").rpartition("/")[0]
        return (
            existing_path
            or lake_path
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/sensorlake/{name}"
        )

    return (
        hot_view(spark, resolve_base_path(view_name)).create_if_missing(view_name),
        lakehouse_table(spark, resolve_base_path(table_name)).create_if_missing(
            table_name
        ),
    )


def run_daily_maintenance(
    log: DataFrame,
    landed_files: DataFrame,
    view_name: str = HOT_VIEW,
    table_name: str = f"{LAKEHOUSE_DATABASE}.{LAKEHOUSE_TABLE}",
    lake_path: str | None = None,
) -> None:
    """Repair the table from the view, load ``log`` into both, then backfill and compact the table.

    Gaps are backfilled from ``landed_files``. ``log`` must not also be consumed by the cold path.
    Each stage commits atomically and fails on a concurrent write. The job is idempotent: after a
    failure, rerun it with the same log and nothing is double-counted.
    """
    view, table = get_or_create_tables(
        log.sparkSession, view_name, table_name, lake_path
    )
    log_ranges = view.journal.stretches_of(log)
    # Skip the repair on a rerun. It is the only stage that would find more work, as later stages widen its scope.
    high_water_mark = max(
        (log_range.newest for log_range in log_ranges if log_range.newest is not None),
        default=0,
    )
    if table.version().marks.get(_REPAIRED_FOR) != high_water_mark:
        repair(view.read(), table, **{_REPAIRED_FOR: high_water_mark})
    with in_small_tasks(log):
        view.journal.append_new(log, typed=view_rows, stretches=log_ranges)
    merge_events(log, table)
    backfill(landed_files, table)
    compact(table)


def catalog_daily_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily maintenance on copies of the stored view and table, then query both by name from a new session.

    The copies are created in a separate database. Returns one row per sensor ID found in either,
    with its reading count, window count and weighted averages.
    """
    database = f"{LAKEHOUSE_DATABASE}_{uuid.uuid4().hex}"
    table_names = {
        "view": f"{database}.{HOT_VIEW}",
        "table": f"{database}.{LAKEHOUSE_TABLE}",
    }
    view, table = get_or_create_tables(
        spark, *table_names.values(), new_scratch_path(spark, "lake")
    )
    view.journal.append(load(spark, data_dir, "stored_telemetry"))
    table.overwrite(load(spark, data_dir, "sensor_aggregates"))
    run_daily_maintenance(
        load(spark, data_dir, "sensor_log"),
        load(spark, data_dir, "landed_files"),
        *table_names.values(),
    )
    return spark.newSession().sql(SENSOR_TOTALS_SQL, table_names)
