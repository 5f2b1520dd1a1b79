"""The two analyst-facing tables of the data lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, to_date
from pyspark.sql.types import LongType, StructType

from sensorlake.functions import clock
from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    ARRIVAL_COLUMN,
    HOT_VIEW,
    LAKEHOUSE_TABLE,
    TELEMETRY_SCHEMA,
    required,
)
from sensorlake.sources import catalog
from sensorlake.sources.journal import RecordJournal, enforce_schema
from sensorlake.sources.table import Table


class Lakehouse(Table):
    """Table of per-minute averages. The cold path appends through Spark's file sink, not the journal."""

    # The end of the minute by which the watermark finalized a window. Windows are finalized in this order.
    position = "closed_millis"

    def as_appended(self, windows: DataFrame) -> DataFrame:
        """Cast ``windows`` to the sink schema and add the partition columns."""
        sink_schema = StructType([*self.schema, required(self.position, LongType())])
        return enforce_schema(windows, sink_schema).withColumns(self.partitions)

    def _has_appended(self) -> bool:
        return self._storage.exists(f"{self.path}/_spark_metadata")

    def _not_taken_in(self, high_water_mark: int) -> str:
        return f"{self.position} > {high_water_mark} AND window_date >= date_from_unix_date({high_water_mark // clock.DAY_MS})"

    def _appended_in_sql(self, name: str) -> tuple[list[str], str]:
        columns_ddl = f"{self._partitioned_schema.toDDL()}, {self.position} BIGINT"
        storage_ddl = f"USING parquet PARTITIONED BY (window_date) {catalog.location_clause(self.spark, self.path)}"
        return [
            f"CREATE TABLE IF NOT EXISTS {name}_appended ({columns_ddl}) {storage_ddl}"
        ], f"{name}_appended"

    def _spare_batches(self) -> list[int]:
        return []


class HotView(Table):
    """Table of typed records. In SQL, ``attributes`` exposes the JSON fields that have no dedicated column."""

    derived = {"attributes": "try_parse_json(raw_payload)"}

    def read_last_day(self) -> DataFrame:
        """Read rows on or after the latest appended arrival date, pruning earlier partitions."""
        epoch_day = (self.journal.newest_micros() or 0) // (1000 * clock.DAY_MS)
        df = self.read(with_partitions=True)
        return df.filter(
            col("arrival_date") >= date_from_unix_date(lit(epoch_day))
        ).select(self.schema.names)


def arrival_date_partitioning() -> dict[str, Column]:
    return {"arrival_date": to_date(ARRIVAL_COLUMN)}


def window_date_partitioning() -> dict[str, Column]:
    return {"window_date": clock.utc_date(col("event_time_millis"))}


def lakehouse_table(spark: SparkSession, lake: str) -> Lakehouse:
    return Lakehouse(
        spark,
        f"{lake}/{LAKEHOUSE_TABLE}",
        AGGREGATES_SCHEMA,
        window_date_partitioning(),
    )


def hot_view(spark: SparkSession, lake: str) -> HotView:
    return HotView(
        spark,
        f"{lake}/{HOT_VIEW}",
        TELEMETRY_SCHEMA,
        arrival_date_partitioning(),
        RecordJournal,
    )


def register_temp_view(table: Table, name: str) -> None:
    """Register the table's current snapshot as a temp view, and set the session to parse payloads like catalog views."""
    for key, value in catalog.ALLOW_DUPLICATE_KEYS_CONF.items():
        table.spark.conf.set(key, value)
    derived_columns = {column: expr(sql) for column, sql in table.derived.items()}
    table.read(with_partitions=True).withColumns(
        derived_columns
    ).createOrReplaceTempView(name)
