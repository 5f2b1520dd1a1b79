"""Deduplicate the log by removing redelivered records and producer retries.

A producer that misses an acknowledgement resends the same payload, which the log stores as a new
record. Records are bucketed into tumbling windows (slots) as long as the retry window. Within a
slot, every record after the first with the same partition key and payload is a retry. The first is
also a retry if the previous slot has a match within the retry window. This needs only one
aggregation with map-side combining, however often a stuck producer retries.

The slot aggregates are the job's only state. They are kept in the state store, so they survive
restarts, and the watermark evicts them before any of their records expire from the log.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    expr,
    inline,
    isnull,
    lit,
    make_dt_interval,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from sensorlake.functions import clock
from sensorlake.operators.records import RETENTION
from sensorlake.schemas import (
    ARRIVAL_COLUMN,
    LOG_SCHEMA,
    LOG_SORT_KEY,
    PAYLOAD_COLUMN,
    RECORD_KEY,
    RECORD_SORT_KEY,
    required,
)
from sensorlake.session import cached
from sensorlake.settings import Settings
from sensorlake.sources.journal import RecordJournal, MicroBatch
from sensorlake.sources.lake import arrival_date_partitioning
from sensorlake.sources.log import stream_log_in_order
from sensorlake.sources.table import Table
from sensorlake.streaming import runner

JOB = "clean_log"
RETRY_WINDOW_SECONDS = 60

DEDUP_METRICS_SCHEMA = StructType(
    [
        required(name, LongType())
        for name in ("batch_id", "deliveries", "redeliveries", "retries")
    ]
)

_SLOT_KEY_COLUMNS = ["digest", "is_position", "slot"]
_SLOTS_PER_RECORD = 3
_IS_NEW_POSITION = "is_position AND is_new"


def clean_log(spark: SparkSession, lake: str) -> Table:
    """Return the table of deduplicated records, including payloads."""
    return Table(
        spark, f"{lake}/{JOB}", LOG_SCHEMA, arrival_date_partitioning(), RecordJournal
    )


def removals_table(spark: SparkSession, lake: str) -> Table:
    """Return the per-batch metrics table: rows read, redeliveries removed and retries removed."""
    return Table(spark, f"{lake}/{JOB}_removals", DEDUP_METRICS_SCHEMA)


def start(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start the query that appends each record exactly once, dropping redeliveries and retries."""
    output_journal = (
        clean_log(spark, settings.lake)
        .create_if_missing(settings.catalog_name(JOB))
        .journal
    )
    metrics_journal = removals_table(spark, settings.lake).create_if_missing().journal
    key_columns = list(RECORD_SORT_KEY)

    def deduplicate_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        """Deduplicate a batch that holds both the log records and the classifications of the slots they update."""
        with cached(batch_df):
            delivery_count, new_count, min_arrival_micros, min_slot_micros = (
                batch_df.agg(
                    count_if(isnull("slot_micros")),
                    count_if(expr(_IS_NEW_POSITION)),
                    clock.epoch_micros(F.min(ARRIVAL_COLUMN)),
                    F.min("slot_micros"),
                ).first()
            )
            if not delivery_count:
                return
            records = batch_df.filter("slot_micros IS NULL").select(LOG_SCHEMA.names)
            classified_df = batch_df.filter("slot_micros IS NOT NULL")
            # Records before the earliest classified slot are behind the watermark, so they are only
            # deduplicated against each other.
            if min_arrival_micros is not None and (
                min_slot_micros is None or min_arrival_micros < min_slot_micros
            ):
                late_df = (
                    records
                    if min_slot_micros is None
                    else records.filter(
                        clock.epoch_micros(col(ARRIVAL_COLUMN)) < min_slot_micros
                    )
                )
                late_classified_df = _classify_duplicates(
                    _entries(late_df)
                    .groupBy(_SLOT_KEY_COLUMNS)
                    .agg(*_build_slot_aggregates()),
                    lit(True),
                )
                classified_df = classified_df.select(late_classified_df.columns).union(
                    late_classified_df
                )
                new_count += late_classified_df.filter(_IS_NEW_POSITION).count()
            deduplicated_df = records.dropDuplicates(key_columns).join(
                classified_df.filter("NOT is_position"), key_columns, "left_semi"
            )
            batch_number = output_journal.append_new(deduplicated_df, micro_batch)
        metrics = [
            micro_batch.number,
            delivery_count,
            delivery_count - new_count,
            new_count - _count_batch_rows(output_journal, batch_number),
        ]
        metrics_journal.append(
            spark.sql("SELECT ?, ?, ?, ?", metrics).toDF(*DEDUP_METRICS_SCHEMA.names),
            micro_batch,
        )

    # Kafka and Kinesis preserve order per partition key across batch boundaries. File sources may not.
    source_settings = (
        settings if settings.reads_files else runner.with_batch_limits(spark, settings)
    )
    log_df = stream_log_in_order(spark, source_settings, JOB)
    slots_df = (
        _entries(log_df)
        .withColumn("batch_time", current_timestamp())
        .groupBy(_SLOT_KEY_COLUMNS)
        .agg(*_build_slot_aggregates(), F.min("batch_time").alias("first_seen"))
    )
    classified_slots_df = _classify_duplicates(
        slots_df, col("first_seen") == current_timestamp()
    )
    scaled_settings = runner.with_scaled_state_partitions(
        spark, settings, _SLOTS_PER_RECORD
    )
    return runner.start_foreach_batch(
        log_df.unionByName(classified_slots_df, allowMissingColumns=True),
        scaled_settings,
        JOB,
        deduplicate_batch,
        "update",
    )


def _count_batch_rows(journal: RecordJournal, number: int) -> int:
    """Count a batch's rows from the running totals in the journal metadata, or read it if the previous batch was removed."""
    if number and not journal.storage.exists(journal.folder(number - 1)):
        return journal.read([number]).count()
    previous_total, current_total = (
        sum(row_count for row_count, _ in journal.shards(batch_number).values())
        for batch_number in (number - 1, number)
    )
    return current_total - previous_total


def _entries(records: DataFrame) -> DataFrame:
    """Explode each record into three slot entries.

    Two are keyed by a hash of the partition key and payload, in the record's own slot and the next.
    The third is keyed by the record's log position.
    """

    def build_entry(digest: Column, is_position: bool, slot_offset: int) -> Column:
        timestamp = timestamp_micros(
            clock.epoch_micros(col(ARRIVAL_COLUMN))
            + slot_offset * RETRY_WINDOW_SECONDS * 1_000_000
        )
        return struct(
            digest.alias("digest"),
            lit(is_position).alias("is_position"),
            timestamp.alias("instant"),
            when(
                lit(slot_offset == 0 and not is_position), struct(*LOG_SORT_KEY)
            ).alias("first"),
            when(lit(slot_offset > 0), col(ARRIVAL_COLUMN)).alias("last_before"),
        )

    content_hash = unhex(
        sha2(
            concat(
                concat(F.hex("partition_key"), lit(":")).cast("binary"), PAYLOAD_COLUMN
            ),
            256,
        )
    )
    position_key = concat_ws(":", *RECORD_SORT_KEY).cast("binary")
    entries = array(
        build_entry(col("sent"), False, 0),
        build_entry(col("sent"), False, 1),
        build_entry(position_key, True, 0),
    )
    slot = window("instant", f"{RETRY_WINDOW_SECONDS} seconds").alias("slot")
    return (
        records.select(*LOG_SORT_KEY, content_hash.alias("sent"))
        .select(inline(entries))
        # A record's last slot ends up to two slots after its arrival, and the watermark runs one slot ahead.
        .withWatermark(
            "instant",
            f"{RETENTION.total_seconds() - RETRY_WINDOW_SECONDS - 1:.0f} seconds",
        )
        .select("digest", "is_position", slot, "first", "last_before")
    )


def _build_slot_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last_before").alias("last_before")]


def _classify_duplicates(slots_df: DataFrame, is_new: Column) -> DataFrame:
    """Flag new log positions and return the keys of records with no earlier duplicate within ``RETRY_WINDOW_SECONDS``."""
    arrival_gap = col(f"first.{ARRIVAL_COLUMN}") - col("last_before")
    return (
        slots_df.filter("is_position OR first IS NOT NULL")
        .filter(
            arrival_gap.isNull()
            | (arrival_gap > make_dt_interval(secs=lit(RETRY_WINDOW_SECONDS)))
        )
        .withColumns({"slot_micros": unix_micros("slot.start"), "is_new": is_new})
        .select(
            "slot_micros",
            "is_position",
            "is_new",
            *(f"first.{name}" for name in RECORD_KEY),
        )
    )


def producer_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the deduplication job and return the retained records.

    A retry has the same partition key and payload as a record at most 60 seconds earlier, even if
    that record is itself a retry.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings))
    return (
        clean_log(spark, settings.lake)
        .read()
        .select(*RECORD_KEY, "partition_key", ARRIVAL_COLUMN)
    )
