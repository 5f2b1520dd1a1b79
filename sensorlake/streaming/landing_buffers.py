"""A raw path variant that writes exactly one file per shard buffer, flushed by arrival time.

``raw_path`` flushes by wall-clock time and mixes shards within a file. Here the files depend only on
the log, so replays are deterministic, and other buffer sizes can be simulated alongside to see what
they would deliver. The trade-off is that the last buffers stay pending when the log goes idle.

Each batch writes the flushed buffers, records the deliveries and the pending records, and commits to the
ledger last, so a retry after a failure makes the same decisions. The ledger stores pending payloads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.functions import clock
from sensorlake.operators.buffers import BUFFER_COLUMNS, assign_buffers
from sensorlake.operators.records import payload_bytes
from sensorlake.schemas import (
    ARRIVAL_COLUMN,
    LOG_SORT_KEY,
    PAYLOAD_COLUMN,
    RECORD_SORT_KEY,
)
from sensorlake.session import cached, materialize
from sensorlake.settings import Settings, SettingsError, require_positive
from sensorlake.sources import archive_writer
from sensorlake.sources.journal import Journal, MicroBatch
from sensorlake.sources.log import stream_log_in_order
from sensorlake.streaming import raw_path, runner

JOB_NAME = "landing_buffers"
SMALLER_BUFFER_BYTES = 16 * 1024

_BUFFER_DDL = (
    "buffer_bytes long, shard_id string, first_sequence long, year int, opened_at timestamp_ntz,"
    " delivered_at timestamp_ntz, reason string"
)
_LEDGER_COLUMNS = [*LOG_SORT_KEY, "payload_bytes", "buffer_bytes", "ledger_batch"]
_IS_PENDING = "reason = 'pending'"


def _open_journals(spark: SparkSession, lake: str) -> tuple[Journal, Journal]:
    """Return the journals of the buffers delivered by each batch and of the records pending after it."""
    extra_ddl_by_journal = {
        "deliveries": "record_count long, payload_bytes long",
        "pending": f"{ARRIVAL_COLUMN} timestamp_ntz, sequence_number long, payload_bytes long, ledger_batch long",
    }
    return tuple(
        Journal(
            spark,
            f"{lake}/{JOB_NAME}/{name}",
            StructType.fromDDL(f"{_BUFFER_DDL}, {extra_ddl}"),
        )
        for name, extra_ddl in extra_ddl_by_journal.items()
    )


def start(
    spark: SparkSession,
    settings: Settings,
    archive: str | None = None,
    buffer_bytes: int = raw_path.BUFFER_BYTES,
    other_sizes: Sequence[int] = (),
) -> StreamingQuery:
    """Flush each shard's buffer to one gzip file as soon as it is full or 60 seconds old by arrival time.

    Buffers of ``other_sizes`` are tracked but not written. ``archive`` defaults to a path in this job's folder.
    """
    buffer_sizes = sorted({buffer_bytes, *other_sizes})
    require_positive(buffer_bytes=buffer_sizes[0])
    sink = raw_path.ArchiveSink(spark, settings.path(JOB_NAME), archive)
    ledger = sink.ledger
    join_keys = list(RECORD_SORT_KEY)
    if (stored_sizes := ledger.note().get("sizes", [buffer_bytes, buffer_sizes])) != [
        buffer_bytes,
        buffer_sizes,
    ]:
        raise SettingsError(
            f"this lake has pending buffers of {stored_sizes[0]} bytes, so its sizes cannot change"
        )
    deliveries_journal, pending_journal = _open_journals(spark, settings.lake)

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        if ledger.number_of(micro_batch) is not None:
            return
        last_batch = ledger.last()
        pending_df = pending_journal.read(
            [last_batch] if last_batch >= 0 else []
        ).select(_LEDGER_COLUMNS)
        with cached(batch_df), cached(
            ledger.unseen(batch_df).select(ledger.schema.names)
        ) as new_df:
            size_and_batch_cols = explode(lit(buffer_sizes).cast("array<long>")), lit(
                last_batch + 1
            )
            entries_df = pending_df.union(
                new_df.select(*LOG_SORT_KEY, payload_bytes(), *size_and_batch_cols)
            )
            now_expr = greatest(
                clock.epoch_micros(F.max(ARRIVAL_COLUMN)), lit(ledger.newest_micros())
            )
            now_micros, first_buffered_batch = entries_df.agg(
                now_expr, coalesce(F.min("ledger_batch"), lit(last_batch + 1))
            ).first()
            assigned_df = materialize(assign_buffers(entries_df, now_micros))

            buffered_df = ledger.read(
                range(first_buffered_batch, last_batch + 1)
            ).filter(col(PAYLOAD_COLUMN).isNotNull())
            primary_df = assigned_df.filter(col("buffer_bytes") == buffer_bytes).select(
                *join_keys, "first_sequence", "reason"
            )
            flush_df = new_df.union(buffered_df).join(
                primary_df.filter(f"NOT {_IS_PENDING}"), join_keys
            )
            sink.land(
                archive_writer.pack_groups(
                    flush_df, sink.archive, ["shard_id", "first_sequence"]
                ),
                micro_batch,
            )
            deliveries_journal.append(
                _aggregate_buffers(assigned_df.filter(f"NOT {_IS_PENDING}")),
                micro_batch,
            )
            pending_journal.append(assigned_df.filter(_IS_PENDING), micro_batch)
            flagged_df = new_df.join(primary_df.filter(_IS_PENDING), join_keys, "left")
            ledger_df = flagged_df.withColumn(
                PAYLOAD_COLUMN, when(expr(_IS_PENDING), col(PAYLOAD_COLUMN))
            )
            ledger.append(
                ledger_df,
                micro_batch,
                after=last_batch,
                sizes=[buffer_bytes, buffer_sizes],
            )

    return runner.start_foreach_batch(
        stream_log_in_order(spark, settings, JOB_NAME),
        raw_path.with_poll_interval(settings),
        JOB_NAME,
        process_batch,
    )


def listed_buffers(spark: SparkSession, lake: str) -> DataFrame:
    """Return all delivered and pending buffers with their record and byte counts."""
    deliveries_journal, pending_journal = _open_journals(spark, lake)
    batch_numbers = range(pending_journal.last() + 1)
    return deliveries_journal.read(batch_numbers).union(
        _aggregate_buffers(pending_journal.read(batch_numbers[-1:]))
    )


def _aggregate_buffers(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.groupBy(BUFFER_COLUMNS).agg(
        count("*").alias("record_count"), F.sum("payload_bytes").alias("payload_bytes")
    )


def landing_buffer_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log with a 5 MB buffer per shard and list its deliveries alongside those of a 16 kB buffer.

    Returns one row per buffer size and buffer. ``reason`` is size, age, or pending if the log ends before a flush.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings, other_sizes=[SMALLER_BUFFER_BYTES]))
    return listed_buffers(spark, settings.lake)
