"""The raw path: archives every log record, byte for byte, in gzip files partitioned by arrival year.

The files contain no envelope, so a ledger of record keys tracks what has been ingested. Each batch
runs three steps and can safely be retried after a failure in any of them:

1. New records are written to staged files, and the files' receipts are committed.
2. The files with a receipt are moved into the archive.
3. The records are appended to the ledger.

In continuous mode, the job polls the log every second. Until the buffer reaches its size or age limit,
a batch skips the first two steps, and the ledger stores its payloads for a later batch to flush.
"""

import threading
import time
import uuid
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from sensorlake.operators.records import payload_bytes
from sensorlake.schemas import ENVELOPE_SCHEMA, LOG_SORT_KEY, PAYLOAD_COLUMN, optional
from sensorlake.session import cached
from sensorlake.settings import Settings, require_positive
from sensorlake.sources import archive_reader, archive_writer
from sensorlake.sources.journal import RecordJournal, MicroBatch
from sensorlake.sources.log import stream_log
from sensorlake.sources.storage import Storage
from sensorlake.sources.table import Table
from sensorlake.streaming import runner

JOB = "raw_path"
ARCHIVE = "archive"
BUFFER_BYTES = 5 * 1024 * 1024

_LEDGER_SCHEMA = StructType(
    [
        *(ENVELOPE_SCHEMA[name] for name in LOG_SORT_KEY),
        optional(PAYLOAD_COLUMN, BinaryType()),
    ]
)
_POLL_INTERVAL_SECONDS = 1
# Each task's last file is undersized, so give each task enough data to fill a few files.
_FILES_PER_TASK = 2


def receipts_table(spark: SparkSession, lake: str) -> Table:
    """Return the receipts table: one row per archived file, with its record and byte counts."""
    return Table(spark, f"{lake}/archive_receipts", archive_writer.RECEIPTS_SCHEMA)


def ledger(spark: SparkSession, lake: str) -> RecordJournal:
    return RecordJournal(spark, f"{lake}/archive_ledger", _LEDGER_SCHEMA)


def find_expired_folders(spark: SparkSession, lake: str) -> list[str]:
    """Return the folders of the ledger batches whose records are all archived and can no longer be redelivered."""
    ledger_journal = ledger(spark, lake)
    first_buffered_batch = (
        ledger_journal.note()
        .get("buffer", {})
        .get("first_batch", ledger_journal.last())
    )
    return [
        ledger_journal.folder(batch_number)
        for batch_number in ledger_journal.expired()
        if batch_number < first_buffered_batch
    ]


class ArchiveSink:
    """A sink that writes to an archive, with its ledger and receipts stored under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str, archive: str | None):
        self.archive = archive or f"{base_path}/{ARCHIVE}"
        self.ledger = ledger(spark, base_path)
        self.receipts = receipts_table(spark, base_path).create_if_missing().journal

    def land(self, staged_files_df: DataFrame, micro_batch: MicroBatch) -> None:
        receipts_df = self.receipts.read(
            [self.receipts.append(staged_files_df, micro_batch)]
        )
        if failed_count := archive_writer.deliver(receipts_df, self.archive):
            runner.LOGGER.warning(
                "%d files went to %s", failed_count, archive_reader.FAILED_PREFIX
            )


def with_poll_interval(settings: Settings) -> Settings:
    """Return ``settings`` with the trigger interval capped at the poll interval, so a full buffer is detected promptly."""
    return replace(
        settings,
        interval_seconds=min(settings.interval_seconds, _POLL_INTERVAL_SECONDS),
    )


def start(
    spark: SparkSession,
    settings: Settings,
    archive: str | None = None,
    buffer_bytes: int = BUFFER_BYTES,
) -> StreamingQuery:
    """Write the log's payloads to gzip files under ``archive``, which defaults to a path in the lake.

    The buffer is flushed as soon as it reaches ``buffer_bytes``, which is also the most data a file holds,
    or when it is ``settings.interval_seconds`` old. A one-off run flushes everything.
    """
    require_positive(buffer_bytes=buffer_bytes)
    sink = ArchiveSink(spark, settings.lake, archive)
    trigger = _BatchTrigger(spark, settings.checkpoint(f"{JOB}_alarms"))
    ledger_journal = sink.ledger
    max_age_seconds = settings.interval_seconds if settings.continuous else 0

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        if ledger_journal.number_of(micro_batch) is not None:
            return
        last_batch = ledger_journal.last()
        buffer = ledger_journal.note().get("buffer") or {
            "first_batch": last_batch + 1,
            "since": time.time(),
            "records": 0,
            "bytes": 0,
        }
        # The batch is read twice, and so needs caching, only when it is deduplicated against earlier batches.
        batch_cache = (
            cached(batch_df) if ledger_journal.shards(last_batch) else nullcontext()
        )
        with batch_cache, cached(
            ledger_journal.unseen(batch_df).select(_LEDGER_SCHEMA.names)
        ) as new_df:
            shard_ranges = ledger_journal.stretches_of(new_df, size=payload_bytes())
            buffer["records"] += sum(shard_range.rows for shard_range in shard_ranges)
            buffer["bytes"] += sum(
                shard_range.size or 0 for shard_range in shard_ranges
            )
            if not buffer["records"]:
                return
            seconds_until_flush = min(
                buffer["since"] + max_age_seconds - time.time(), max_age_seconds
            )
            if (
                seconds_until_flush > 0
                and buffer["bytes"] < buffer_bytes
                and sink.receipts.number_of(micro_batch) is None
            ):
                ledger_journal.append(
                    new_df,
                    micro_batch,
                    after=last_batch,
                    stretches=shard_ranges,
                    buffer=buffer,
                )
                trigger.ring_in(seconds_until_flush)
                return
            buffered_df = ledger_journal.read(
                range(buffer["first_batch"], last_batch + 1)
            )
            flush_df = new_df.union(buffered_df).coalesce(
                buffer["bytes"] // (_FILES_PER_TASK * buffer_bytes) + 1
            )
            sink.land(
                archive_writer.pack(flush_df, sink.archive, buffer_bytes), micro_batch
            )
            ledger_journal.append(
                new_df.withColumn(PAYLOAD_COLUMN, lit(None)),
                micro_batch,
                after=last_batch,
                stretches=shard_ranges,
            )

    if ledger_journal.note().get("buffer"):
        trigger.ring()
    log_df = stream_log(spark, runner.with_batch_limits(spark, settings), JOB)
    return runner.start_foreach_batch(
        trigger.waking(log_df), with_poll_interval(settings), JOB, process_batch
    )


class _BatchTrigger:
    """Forces a micro-batch while the source is idle by writing an empty file for the stream to read."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._storage = Storage(spark, folder)
        self._timer: threading.Timer | None = None
        self._storage.make_folder(folder)

    def waking(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.union(
            self._spark.readStream.json(self._folder, stream_df.schema)
        )

    def ring(self) -> None:
        self._storage.write_text(f"{self._folder}/{uuid.uuid4().hex}", "")

    def ring_in(self, delay_seconds: float) -> None:
        if self._timer:
            self._timer.cancel()
        self._timer = threading.Timer(delay_seconds, self.ring)
        self._timer.daemon = True
        self._timer.start()


def compute_landed_totals(receipts_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return, per year, the record count from the receipts and the uncompressed size of the delivered files."""
    file_sizes_df = archive_reader.with_uncompressed_size(
        archive_reader.filter_delivered_files(files_df)
    ).select(
        substring_index("object_key", "/", -1).alias("file_name"),
        regexp_extract("object_key", "(.*/)", 1).alias("folder"),
        "unpacked_bytes",
    )
    return (
        receipts_df.join(file_sizes_df, "file_name")
        .groupBy("year", "folder")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("unpacked_bytes").alias("landed_bytes"),
        )
    )


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to an empty archive, read the files back and aggregate them by year.

    Returns one row per arrival year, with its folder, record count and uncompressed size in bytes.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    files_df = archive_reader.read_archive(spark, settings.path(ARCHIVE))
    return compute_landed_totals(receipts_table(spark, settings.lake).read(), files_df)
