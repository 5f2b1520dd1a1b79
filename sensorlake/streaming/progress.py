"""Streaming query progress metrics, stored as a table with one row per job and batch."""

import threading
from datetime import datetime, timedelta
from typing import Self
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from sensorlake.functions import clock
from sensorlake.operators.records import timestamp_literal
from sensorlake.schemas import ARRIVAL_COLUMN, optional, required
from sensorlake.session import create_local_dataframe
from sensorlake.sources.log import READ_MARKER
from sensorlake.sources.table import Table
from sensorlake.streaming.runner import get_query_name_suffix

_LISTENER_TIMEOUT_SECONDS = 60

PROGRESS_SCHEMA = StructType(
    [
        required("job", StringType()),
        required("batch_id", LongType()),
        required("refresh_time", TimestampNTZType()),
        required("duration_ms", LongType()),
        required("rows_read", LongType()),
        optional("watermark", TimestampNTZType()),
        required("late_rows_dropped", LongType()),
        required("state_rows", LongType()),
        optional("read_up_to", TimestampNTZType()),
        optional("backlog_rows", LongType()),
        optional("backlog_ms", LongType()),
    ]
)


def progress_table(spark: SparkSession, lake: str) -> Table:
    """Return the table of per-batch metrics: timing, rows read and dropped, watermark and remaining backlog.

    ``read_up_to`` is the latest arrival time read so far. The backlog is the data that had arrived after it
    when the row was recorded, in rows and in milliseconds; it is null unless the log is file-based.
    """
    return Table(spark, f"{lake}/stream_progress", PROGRESS_SCHEMA)


class ProgressRecorder(StreamingQueryListener):
    """Listener that collects per-batch progress of the queries started for ``lake`` within its ``with`` block."""

    def __init__(self, spark: SparkSession, lake: str):
        self._session = spark
        self._suffix = get_query_name_suffix(lake)
        self._table = progress_table(spark, lake)
        self._heard: list[dict] = []
        self._read_up_to: dict[str, datetime | None] = {}
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def __enter__(self) -> Self:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        """Wait for each query's termination event, which follows its last progress event and arrives shortly after it stops."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _LISTENER_TIMEOUT_SECONDS)
        self._session.streams.removeListener(self)

    def record(self, log_df: DataFrame | None = None) -> None:
        """Write the progress collected since the last call, with backlogs measured against ``log_df`` if given."""
        rows = self._heard[:]
        if not rows:
            return
        if log_df is not None:
            _add_backlog(rows, log_df)
        progress_df = create_local_dataframe(
            self._session,
            (map(row.get, PROGRESS_SCHEMA.names) for row in rows),
            PROGRESS_SCHEMA,
        )
        self._table.create_if_missing().journal.append(progress_df.coalesce(1))
        del self._heard[: len(rows)]

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").endswith(self._suffix):
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Spark also reports progress for idle triggers that ran no batch.
        if progress.runId not in self._running or "addBatch" not in progress.durationMs:
            return
        job_name = progress.name.removesuffix(self._suffix)
        read_metrics = progress.observedMetrics.get(READ_MARKER)
        arrival_micros = read_metrics["arrival_micros"] if read_metrics else None
        latest_arrival = (
            None
            if arrival_micros is None
            else clock.EPOCH + timedelta(microseconds=arrival_micros)
        )
        self._read_up_to[job_name] = max(
            filter(None, (latest_arrival, self._read_up_to.get(job_name))), default=None
        )
        self._heard.append(
            {
                "job": job_name,
                "batch_id": progress.batchId,
                "refresh_time": _parse_progress_timestamp(progress.timestamp),
                "duration_ms": progress.batchDuration,
                "rows_read": progress.numInputRows,
                "watermark": _parse_progress_timestamp(
                    progress.eventTime.get("watermark")
                ),
                "late_rows_dropped": sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                "state_rows": sum(
                    state.numRowsTotal for state in progress.stateOperators
                ),
                "read_up_to": self._read_up_to[job_name],
            }
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()


def _add_backlog(rows: list[dict], log_df: DataFrame) -> None:
    """Add backlog metrics to ``rows`` in place, using one scan that skips the log up to the earliest ``read_up_to``."""
    cutoffs = sorted({row["read_up_to"] for row in rows} - {None})
    if not cutoffs:
        return
    backlog_filters = [
        col(ARRIVAL_COLUMN) > timestamp_literal(cutoff) for cutoff in cutoffs
    ]
    latest_arrival, *counts = (
        log_df.filter(backlog_filters[0])
        .agg(F.max(ARRIVAL_COLUMN), *map(count_if, backlog_filters))
        .first()
    )
    for row in rows:
        if cutoff := row["read_up_to"]:
            row["backlog_rows"] = counts[cutoffs.index(cutoff)]
            row["backlog_ms"] = (
                max(latest_arrival or cutoff, cutoff) - cutoff
            ) // timedelta(milliseconds=1)


def _parse_progress_timestamp(timestamp: str | None) -> datetime | None:
    """Parse a progress timestamp; return None if it is missing or beyond the year 9999, where it starts with a sign."""
    return clock.utc_time(timestamp) if timestamp and timestamp[0].isdigit() else None
