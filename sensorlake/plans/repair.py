"""Repair the lakehouse table by backfilling from the hot view.

The cold path drops readings that arrive after their one-minute window has closed, and writes nothing
for periods that the log lost during an outage. The hot view has no watermark and retains every
payload, so those windows can be recomputed from it long after the log's retention has expired.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sensorlake.functions import clock
from sensorlake.operators.decode import AVERAGED_MEASUREMENTS, decode_events
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.records import timestamp_literal
from sensorlake.operators.windows import aggregate_by_minute, sound_rows
from sensorlake.plans.maintenance import create_scratch_copy
from sensorlake.schemas import (
    AGGREGATES_SCHEMA,
    ARRIVAL_COLUMN,
    PAYLOAD_COLUMN,
    WINDOW_KEY,
)
from sensorlake.session import materialize
from sensorlake.sources.datasets import load
from sensorlake.sources.table import Table


def undercounted_windows(view: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Recompute the windows that have more events in ``view`` than are counted in ``aggregates``.

    Only windows covered by the view and finalized by the cold path are compared: those that start
    no earlier than the view's first arrival and end no later than the table's last window.

    Returns:
        One lakehouse row per undercounted window, with its ``stored_count`` (0 if it was missing).
    """
    first_arrival_ms = view.agg(clock.to_epoch_millis(F.min(ARRIVAL_COLUMN))).first()[0]
    window_end = col("event_time_millis")
    first_end_ms = (first_arrival_ms or 0) + clock.MINUTE_MS
    # The lower bound lets the scan skip history that predates the view.
    last_end_ms = (
        aggregates.filter(window_end >= first_end_ms).agg(F.max(window_end)).first()[0]
    )
    in_range = window_end.between(first_end_ms, last_end_ms)

    events_df = decode_events(
        view.select(ARRIVAL_COLUMN, col("raw_payload").alias(PAYLOAD_COLUMN)),
        AVERAGED_MEASUREMENTS,
    )
    stored_counts_df = (
        sound_rows(aggregates.filter(in_range))
        .groupBy(WINDOW_KEY)
        .agg(F.sum("event_count").alias("stored_count"))
    )
    return (
        aggregate_by_minute(events_df)
        .filter(in_range)
        .join(stored_counts_df, WINDOW_KEY, "left")
        .select(
            *AGGREGATES_SCHEMA.names,
            coalesce("stored_count", lit(0)).alias("stored_count")
        )
        .filter("event_count > stored_count")
    )


def repair(
    view: DataFrame, table: Table, since: datetime | None = None, **checkpoints: int
) -> DataFrame:
    """Upsert the result of ``undercounted_windows`` into ``table`` and return the repaired windows.

    Windows are replaced rather than incremented, so the repair is idempotent. If ``since`` is set,
    only windows from that time onward are checked. A table written using wall-clock time cannot be
    repaired this way, because the fallback times assigned to invalid timestamps are not reproducible.
    ``checkpoints`` are recorded in the same commit.
    """
    if since:
        view = view.filter(col(ARRIVAL_COLUMN) >= timestamp_literal(since))
    snapshot = table.settled()
    repaired_df = materialize(undercounted_windows(view, table.read(snapshot.folders)))
    stale_folders = table.folders_like(snapshot, repaired_df)
    unchanged_df = join_lookup(
        table.read(stale_folders),
        repaired_df.select(WINDOW_KEY),
        WINDOW_KEY,
        "left_anti",
    )
    merged_df = unchanged_df.unionByName(repaired_df.drop("stored_count"))
    table.commit(
        snapshot, table.stage(table.clustered(merged_df)), stale_folders, **checkpoints
    )
    return repaired_df


def lakehouse_repair_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair undercounted windows in a copy of the lakehouse table using the hot view.

    Returns one row per updated or inserted window, with its new averages and previous count.
    """
    return repair(
        load(spark, data_dir, "stored_telemetry"), create_scratch_copy(spark, data_dir)
    )
