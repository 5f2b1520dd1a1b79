"""Lakehouse table maintenance: validation, compaction and upserts of late readings."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    every,
    explode,
    input_file_name,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructType

from sensorlake.functions import clock
from sensorlake.functions.measures import is_plausible
from sensorlake.operators.decode import AVERAGED_MEASUREMENTS, decode_events
from sensorlake.operators.windows import (
    merge_duplicate_windows,
    aggregate_by_minute,
    sound_rows,
)
from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    ENVELOPE_SCHEMA,
    LOG_SORT_KEY,
    WINDOW_KEY,
    required,
)
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import load, dataset_path
from sensorlake.sources.journal import RecordJournal, TableError
from sensorlake.sources.lake import window_date_partitioning, lakehouse_table
from sensorlake.sources.table import Table, partition_of

_MERGED_EVENTS_SCHEMA = StructType(
    [
        *(ENVELOPE_SCHEMA[name] for name in LOG_SORT_KEY),
        *(AGGREGATES_SCHEMA[name] for name in WINDOW_KEY),
        required("temperature", DoubleType()),
        required("air_quality_index", IntegerType()),
    ]
)
_MERGED = "merged"


def validate_required_columns(aggregates: DataFrame) -> None:
    """Raise ``TableError`` if any of the five required columns is missing, mistyped or contains nulls."""
    actual_types = dict(aggregates.dtypes)
    schema_errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in AGGREGATES_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if schema_errors:
        raise TableError("; ".join(schema_errors))
    # Parquet null-count statistics satisfy this check without scanning rows.
    row_with_nulls = aggregates.filter(
        " OR ".join(f"{name} IS NULL" for name in AGGREGATES_SCHEMA.names)
    ).first()
    if row_with_nulls:
        raise TableError(f"a required column is null in {row_with_nulls}")


def violations(aggregates: DataFrame) -> DataFrame:
    """Return one row per window and violated validation rule."""
    window_end = col("event_time_millis")
    rules = {
        "repeated_row": F.max("copies") > 1,
        "conflicting_rows": count("*") > 1,
        "unaligned_time": (window_end <= 0) | (window_end % clock.MINUTE_MS != 0),
        "bad_count": F.min("event_count") < 1,
        "temperature_range": ~every(
            is_plausible("temperature", col("avg_temperature"))
        ),
        "air_quality_range": ~every(
            is_plausible("air_quality_index", col("avg_air_quality"))
        ),
    }
    violated_rules = array(
        *(when(condition, name) for name, condition in rules.items())
    )
    return (
        aggregates.groupBy(AGGREGATES_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .groupBy(WINDOW_KEY)
        .agg(violated_rules.alias("broken"), F.sum("copies").alias("row_count"))
        .select(*WINDOW_KEY, explode("broken").alias("violation"), "row_count")
        .filter(col("violation").isNotNull())
    )


def compact(table: Table, everything: bool = False) -> None:
    """Compact appended rows and partitions that span multiple folders into a few files each.

    The result is committed only if it contains the same rows. Before the commit, or after a failure,
    readers see the previous snapshot. Concurrently appended rows are preserved.
    """
    snapshot = table.settled()
    folder_counts = Counter(map(partition_of, snapshot.folders))
    if folders := [
        folder
        for folder in snapshot.folders
        if everything or folder_counts[partition_of(folder)] > 1
    ]:
        table.commit(snapshot, table.restage(table.read(folders)), folders)


def summarize_by_date(table: Table) -> DataFrame:
    """Return row, sensor, event and file counts and the first and last window end for each date."""
    return (
        table.read()
        .withColumns({**window_date_partitioning(), "file": input_file_name()})
        .groupBy("window_date", "file", "sensor_id")
        .agg(
            count("*").alias("rows"),
            F.sum("event_count").alias("events"),
            F.min("event_time_millis").alias("first"),
            F.max("event_time_millis").alias("last"),
        )
        .groupBy("window_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            F.sum("events").alias("event_total"),
            F.min("first").alias("first_end_millis"),
            F.max("last").alias("last_end_millis"),
            count_distinct("file").cast("int").alias("file_count"),
        )
    )


def merge_events(log_df: DataFrame, table: Table) -> DataFrame:
    """Upsert the events in ``log_df``, which the table has not counted yet, into their windows.

    Date partitions with new events, and those written by other jobs since the last merge, are
    rewritten to one valid row per window in a single commit. The merge is idempotent, even across
    overlapping logs: new events are first appended to a journal, and the table checkpoints the last
    journal batch it has merged.

    Returns:
        The full table with an ``action`` for each row: inserted, updated or unchanged.
    """
    snapshot = table.settled()
    journal = RecordJournal(
        table.spark, f"{table.path}/_upkeep/{_MERGED}_events", _MERGED_EVENTS_SCHEMA
    )
    last_batch_id = journal.append_new(
        decode_events(log_df, AVERAGED_MEASUREMENTS).select(_MERGED_EVENTS_SCHEMA.names)
    )

    updates_df = aggregate_by_minute(
        journal.read(range(snapshot.marks.get(_MERGED, -1) + 1, last_batch_id + 1))
    )
    affected_dates = {
        partition_of(folder)
        for folder in snapshot.folders
        if not folder.startswith(f"write={_MERGED}")
    }
    remaining_snapshot = replace(
        snapshot,
        folders=[
            folder
            for folder in snapshot.folders
            if partition_of(folder) not in affected_dates
        ],
    )
    affected_dates.update(
        map(partition_of, table.folders_like(remaining_snapshot, updates_df))
    )
    stale_folders = [
        folder for folder in snapshot.folders if partition_of(folder) in affected_dates
    ]
    merged_df = merge_duplicate_windows(
        sound_rows(table.read(stale_folders)).union(updates_df)
    )
    table.commit(
        snapshot,
        table.stage(table.clustered(merged_df), _MERGED),
        stale_folders,
        **{_MERGED: last_batch_id},
    )

    added_count = col("added")
    action = (
        when(added_count.isNull(), "unchanged")
        .when(added_count == col("event_count"), "inserted")
        .otherwise("updated")
    )
    added_counts_df = updates_df.select(*WINDOW_KEY, col("event_count").alias("added"))
    return (
        table.read()
        .join(added_counts_df, WINDOW_KEY, "left")
        .select(*AGGREGATES_SCHEMA.names, action.alias("action"))
    )


def create_scratch_copy(spark: SparkSession, data_dir: str) -> Table:
    """Create a writable scratch copy of the lakehouse table in ``data_dir``."""
    table = lakehouse_table(spark, new_scratch_path(spark, "lake"))
    table.overwrite(load(spark, data_dir, "sensor_aggregates"))
    return table


def lakehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lakehouse table for exactly-once writes, window alignment and value ranges.

    Returns one row per window and violated rule, so the result is empty for a valid table. Raises
    ``TableError`` if a required column is missing, mistyped or contains nulls.
    """
    aggregates = spark.read.parquet(dataset_path(data_dir, "sensor_aggregates"))
    validate_required_columns(aggregates)
    return violations(aggregates)


def lakehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the lakehouse table into a few files per date and summarize the result.

    Returns one row per window end date, read from the compacted files. Duplicate and out-of-range
    rows are preserved.
    """
    table = create_scratch_copy(spark, data_dir)
    compact(table, everything=True)
    return summarize_by_date(table)


def lakehouse_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a copy of the lakehouse table so that late readings correct old windows.

    Returns the full table, one row per window, each marked as inserted, updated or unchanged.
    """
    return merge_events(
        load(spark, data_dir, "sensor_log"), create_scratch_copy(spark, data_dir)
    )
