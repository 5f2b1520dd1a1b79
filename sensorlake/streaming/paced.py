"""Rate-limited reading of the log in bounded batches, with no data loss and with shards aligned in time.

A record's *due time* is the running maximum of the arrival time within its shard, and records are
read in due-time order. Each shard is therefore read in sequence order, so one position per shard
fully describes the read progress.

Kafka limits batch sizes natively. Kinesis cannot count records without fetching them, so the tasks read
a time span, which is then split into batches. A file stream can only be limited by whole files, in an
order unrelated to the records. For files, the batch ranges are therefore planned from the envelopes
alone. The stream then emits the ranges of one batch at a time, and each batch reads only those ranges.
"""

import math
import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.operators import ordered
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.records import is_between, deduplicate_records, payload_bytes
from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SCHEMA, RECORD_SORT_KEY
from sensorlake.session import cached, materialize
from sensorlake.settings import Settings, SettingsError, require_positive
from sensorlake.sources.journal import Journal, RecordJournal, MicroBatch, TableError
from sensorlake.sources.kinesis import KINESIS_LOG_SCHEMA, SOURCE_SEQUENCE_COLUMN
from sensorlake.sources.log import read_log, stream_log, with_source_sequence
from sensorlake.streaming import runner

JOB = "paced_log"
BATCH_RECORDS_PER_CORE = 500_000
REPLAY_BATCHES = 5

_PLANNED_BATCH_DDL = (
    "batch_number int, shard_id string, first_sequence long, last_sequence long,"
    " first_arrival timestamp_ntz, last_arrival timestamp_ntz"
)
_READ_BATCH_DDL = f"{_PLANNED_BATCH_DDL}, record_count long, payload_bytes long, {SOURCE_SEQUENCE_COLUMN} string"


class RateLimitedReader:
    """A consumer that stores the ``records`` it reads as a file-based log in the lake, under ``name``."""

    def __init__(self, spark: SparkSession, settings: Settings, name: str = JOB):
        self._spark = spark
        self._settings = settings
        self._job = name
        base_path = settings.path(name)
        schema = (
            KINESIS_LOG_SCHEMA if settings.source_format == "kinesis" else LOG_SCHEMA
        )
        self.records = RecordJournal(spark, f"{base_path}/records", schema)
        self._batches = Journal(
            spark, f"{base_path}/positions", StructType.fromDDL(_READ_BATCH_DDL)
        )
        self._plan = Journal(
            spark,
            f"{base_path}/plan",
            StructType.fromDDL(_PLANNED_BATCH_DDL),
            {"turn": col("batch_number")},
        )

    def start(
        self,
        batch_records: int | None = None,
        log_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        pause_seconds: float = 0,
    ) -> StreamingQuery:
        """Start or resume reading, with at most ``batch_records`` per batch; the default scales with the cluster.

        For file sources, batches planned before a restart keep their original size.

        Args:
            log_filter: Filters the log, for example with ``after``.
        """
        require_positive(batch_records=batch_records)
        batch_size = (
            batch_records
            or BATCH_RECORDS_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        is_kinesis = self._settings.source_format == "kinesis"
        if not self._settings.reads_files:
            bounded_settings = replace(
                self._settings, max_batch_records=None if is_kinesis else batch_size
            )
            stream_df, get_records = (
                stream_log(self._spark, bounded_settings, self._job),
                log_filter,
            )
        elif self._settings.continuous:
            raise SettingsError(
                "files are paced one backlog at a time; run this again for what arrives later"
            )
        else:
            log_df = log_filter(read_log(self._spark, self._settings))
            self._plan_batches(log_df, batch_size)
            stream_df, get_records = self._plan.stream(
                maxFilesPerTrigger=1
            ), lambda ranges_df: self._within(log_df, ranges_df)

        def write_records(records_df: DataFrame, micro_batch: MicroBatch) -> None:
            self._save_positions(
                self.records.append_new(records_df, micro_batch), micro_batch
            )
            time.sleep(pause_seconds)

        def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
            if self._batches.number_of(micro_batch) is None:
                write_records(get_records(batch_df), micro_batch)

        handler = (
            self._in_batches(write_records, log_filter, batch_size)
            if is_kinesis
            else process_batch
        )
        return runner.start_foreach_batch(stream_df, self._settings, self._job, handler)

    def batches(self) -> DataFrame:
        """Return the sequence number range, record and byte counts, and due time per batch and shard."""
        last_due = F.max("last_arrival").over(
            Window.partitionBy("shard_id").orderBy("batch_number")
        )
        batches_df = self._batches.read().withColumn("last_due", last_due)
        return batches_df.drop("first_arrival", "last_arrival", SOURCE_SEQUENCE_COLUMN)

    def positions(self) -> DataFrame:
        """Return the last ``sequence_number`` read per shard, with its source-native string as ``source_sequence``."""
        last_position = F.max(
            struct(
                col("last_sequence").alias("sequence_number"), SOURCE_SEQUENCE_COLUMN
            )
        ).alias("last")
        return (
            self._batches.read()
            .groupBy("shard_id")
            .agg(last_position)
            .select("shard_id", "last.*")
        )

    def _save_positions(self, journal_batch: int, micro_batch: MicroBatch) -> None:
        self._batches.append(
            _summary(self.records.read([journal_batch]), micro_batch.number + 1),
            micro_batch,
        )

    def _in_batches(
        self,
        write_records: runner.BatchHandler,
        log_filter: Callable[[DataFrame], DataFrame],
        batch_size: int,
    ) -> runner.BatchHandler:
        """Return a handler that stages a time span and writes it in batches. A retried span resumes where it stopped."""
        if self.records.last() > self._batches.last():
            self._save_positions(
                self.records.last(), MicroBatch(*self.records.note()["step"])
            )
        positions_df = materialize(self.positions())
        storage = self.records.storage

        def read_staged(path: str) -> DataFrame:
            return self._spark.read.schema(self.records.schema).parquet(path)

        def process_span(span_df: DataFrame, micro_batch: MicroBatch) -> None:
            batch_offset = self._batches.last() + 1
            with storage.temporary_folder(
                self._settings.path(self._job), "_span"
            ) as staging_dir:
                log_filter(span_df).write.parquet(f"{staging_dir}/read")
                new_df = after(read_staged(f"{staging_dir}/read"), positions_df)
                numbered_df = new_df.join(
                    _assign_batch_numbers(new_df, batch_size, batch_offset).drop(
                        ARRIVAL_COLUMN
                    ),
                    list(RECORD_SORT_KEY),
                )
                numbered_df.write.parquet(
                    f"{staging_dir}/cut", partitionBy="batch_number"
                )
                for batch_index in range(
                    batch_offset,
                    batch_offset + len(storage.names(f"{staging_dir}/cut")),
                ):
                    write_records(
                        read_staged(
                            f"{staging_dir}/cut/batch_number={batch_index + 1}"
                        ),
                        MicroBatch(micro_batch.writer, batch_index),
                    )

        return process_span

    def _plan_batches(self, log_df: DataFrame, batch_size: int) -> None:
        """Split the records not yet planned into batches and write one file of ranges per batch."""
        planned_df = self._plan.read()
        batch_offset = planned_df.agg(F.max("batch_number")).first()[0] or 0
        if batch_offset:
            log_df = after(
                log_df,
                planned_df.groupBy("shard_id").agg(
                    F.max("last_sequence").alias("sequence_number")
                ),
            )
        ranges_df = (
            _assign_batch_numbers(log_df, batch_size, batch_offset)
            .groupBy("batch_number", "shard_id")
            .agg(*_bounds_agg_exprs())
        )
        self._plan.append(ranges_df.repartition("batch_number"))

        # A file stream reads the oldest file first, so set modification times in batch order.
        storage = self._plan.storage
        for plan_dir in map(self._plan.folder, self._plan.numbers()):
            for partition in storage.names(plan_dir):
                for file_name in storage.names(f"{plan_dir}/{partition}"):
                    storage.set_modified(
                        f"{plan_dir}/{partition}/{file_name}",
                        1000 * int(partition.removeprefix("turn=")),
                    )

    def _within(self, log_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Return the records of one batch. Filtering on its arrival range lets the scan skip the rest of the log."""
        arrival_bounds = F.min("first_arrival"), F.max("last_arrival")
        with cached(ranges_df):
            batch_number, first_arrival, last_arrival = ranges_df.agg(
                F.max("batch_number"), *arrival_bounds
            ).first()
            if batch_number != self._batches.last() + 2:
                raise TableError(
                    f"{self._plan.path} must be on a file system that can set modification times"
                )
            joined_df = join_lookup(
                log_df.filter(is_between(ARRIVAL_COLUMN, first_arrival, last_arrival)),
                ranges_df,
                ["shard_id"],
            )
        return joined_df.filter(
            "sequence_number BETWEEN first_sequence AND last_sequence"
        ).select(LOG_SCHEMA.names)


def after(log_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the records after their shard's ``sequence_number`` in ``positions_df``; unlisted shards are kept in full."""
    joined_df = join_lookup(
        log_df,
        positions_df.select("shard_id", col("sequence_number").alias("position")),
        ["shard_id"],
        "left",
    )
    return joined_df.filter("position IS NULL OR sequence_number > position").select(
        log_df.columns
    )


def _assign_batch_numbers(
    log_df: DataFrame, batch_size: int, batch_offset: int
) -> DataFrame:
    """Return each record's key, arrival time and ``batch_number``, numbered from ``batch_offset + 1``."""
    due_time_df = ordered.with_running_totals(
        deduplicate_records(log_df, ARRIVAL_COLUMN),
        ["shard_id"],
        ["sequence_number"],
        {"due": ordered.max_aggregate(ARRIVAL_COLUMN)},
    )
    ranked_df = ordered.with_running_totals(
        due_time_df, [], ["due", *RECORD_SORT_KEY], {"place": ordered.count_aggregate()}
    )
    batch_number = expr(f"(place - 1) div {batch_size:d} + {batch_offset + 1}").alias(
        "batch_number"
    )
    return ranked_df.select(*RECORD_SORT_KEY, ARRIVAL_COLUMN, batch_number)


def _bounds_agg_exprs() -> list[Column]:
    return [
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
        F.min(ARRIVAL_COLUMN).alias("first_arrival"),
        F.max(ARRIVAL_COLUMN).alias("last_arrival"),
    ]


def _summary(records_df: DataFrame, batch_number: int) -> DataFrame:
    return (
        with_source_sequence(records_df)
        .groupBy("shard_id")
        .agg(
            lit(batch_number).alias("batch_number"),
            *_bounds_agg_exprs(),
            count("*").alias("record_count"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            max_by(SOURCE_SEQUENCE_COLUMN, "sequence_number").alias(
                SOURCE_SEQUENCE_COLUMN
            ),
        )
    )


def paced_log_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log in five equal batches, in due-time order, and list the batches.

    Returns one row per batch and shard. A shard's ranges increase with the batch number and skip no records.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    record_count = deduplicate_records(read_log(spark, settings)).count()
    reader = RateLimitedReader(spark, settings)
    runner.finish(reader.start(max(math.ceil(record_count / REPLAY_BATCHES), 1)))
    return reader.batches()
