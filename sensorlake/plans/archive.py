"""Raw archive jobs: recover readings, reconcile deliveries and backfill the lakehouse table."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    lit,
    make_dt_interval,
    sha2,
    split_part,
    struct,
    unhex,
    when,
)

from sensorlake.operators import decode
from sensorlake.operators.buffers import BUFFER_SECONDS
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.records import timestamp_literal
from sensorlake.operators.windows import aggregate_by_minute
from sensorlake.plans.maintenance import create_scratch_copy
from sensorlake.schemas import ARRIVAL_COLUMN, PAYLOAD_COLUMN, RECORD_KEY, WINDOW_KEY
from sensorlake.session import materialize, new_scratch_path
from sensorlake.sources import producer
from sensorlake.sources.archive_reader import (
    filter_delivered_files,
    filter_failed_files,
    build_file_reports,
    select_recovered_objects,
    scan_files,
)
from sensorlake.sources.datasets import load
from sensorlake.sources.table import Table

LOGGER = logging.getLogger(__name__)

_JSON_WHITE_SPACE = " \t\n\r"


class RecoveryResult(NamedTuple):
    """Objects recovered from an archive, with per-file reports and data loss totals."""

    objects: DataFrame
    files: DataFrame
    damaged_files: int
    skipped_bytes: int


class ArchivedEvents(NamedTuple):
    """Events extracted from an archive, with counts of corrupt files and skipped objects."""

    events: DataFrame
    damaged_files: int
    skipped_objects: int


class BackfillResult(NamedTuple):
    """Windows appended by a backfill, with counts of corrupt files and skipped objects."""

    appended: DataFrame
    damaged_files: int
    skipped_objects: int


def recover_archive(files: DataFrame, path: str) -> RecoveryResult:
    """Extract the delivered files once into the new directory ``path``, tolerating corrupt data."""
    scanned_df = scan_files(filter_delivered_files(files))
    observation = Observation()
    loss_metrics = count("damage").alias("damaged"), F.sum("skipped_bytes").alias(
        "skipped"
    )
    scanned_df.observe(observation, *loss_metrics).write.parquet(path)
    results_df = files.sparkSession.read.schema(scanned_df.schema).parquet(path)
    damaged_files = observation.get["damaged"]
    skipped_bytes = observation.get["skipped"] or 0
    LOGGER.info(
        "%d damaged files and %d skipped bytes; %s lists them per file",
        damaged_files,
        skipped_bytes,
        path,
    )
    return RecoveryResult(
        select_recovered_objects(results_df),
        build_file_reports(results_df),
        damaged_files,
        skipped_bytes,
    )


def file_health(files: DataFrame) -> DataFrame:
    """Report each delivered file's statistics and ``status``: damaged, empty, repeated or intact.

    A file is repeated if it is a byte-for-byte duplicate of an earlier one, e.g. after a delivery retry.
    """
    delivered_df = filter_delivered_files(files)
    listing_df = materialize(
        delivered_df.select("object_key", "last_modified", _digest(col("gzip_bytes")))
    )
    earliest_key = F.min(struct("last_modified", "object_key"))["object_key"].alias(
        "earliest_key"
    )
    status = (
        when(col("damage").isNotNull(), "damaged")
        .when(col("unpacked_bytes") == 0, "empty")
        .when(col("object_key") != col("earliest_key"), "repeated")
        .otherwise("intact")
    )
    stat_columns = ["object_count", "unpacked_bytes", "skipped_bytes"]
    return (
        join_lookup(
            listing_df, listing_df.groupBy("digest").agg(earliest_key), ["digest"]
        )
        .join(build_file_reports(scan_files(delivered_df)), "object_key")
        .select("object_key", "last_modified", status.alias("status"), *stat_columns)
    )


def extract_archived_events(files: DataFrame) -> ArchivedEvents:
    """Decode the archived readings into events, each with its payload ``digest``.

    The archive has no record envelopes, so readings are deduplicated by payload, and objects
    without a valid timestamp of their own are skipped. Objects without a sensor ID are also skipped.
    """
    recovery = recover_archive(files, new_scratch_path(files.sparkSession, "recovered"))
    payloads_df = recovery.objects.select("payload", _digest(col("payload")))
    readings_df = decode.with_sensor_clock(
        decode.decode_readings(payloads_df, "payload", decode.AVERAGED_MEASUREMENTS)
    )
    events_df = materialize(
        readings_df.select(
            "sensor_id",
            col("clock_millis").alias("event_time_millis"),
            *decode.AVERAGED_MEASUREMENTS,
            "digest"
        )
        .dropna(subset="event_time_millis")
        .fillna(0)
        .distinct()
    )
    skipped_objects = (
        payloads_df.select("digest").distinct().count() - events_df.count()
    )
    LOGGER.info(
        "skipped %d objects without a sensor id or a usable time", skipped_objects
    )
    return ArchivedEvents(events_df, recovery.damaged_files, skipped_objects)


def backfill(files: DataFrame, table: Table) -> BackfillResult:
    """Aggregate archived events and append the windows missing from ``table``, leaving existing rows unchanged."""
    archived = extract_archived_events(files)
    base_snapshot = table.settled()
    windows_df = aggregate_by_minute(archived.events)
    existing_keys_df = (
        table.read(table.folders_like(base_snapshot, windows_df))
        .select(WINDOW_KEY)
        .distinct()
    )
    staged_folders = table.stage(
        windows_df.join(existing_keys_df, WINDOW_KEY, "left_anti")
    )
    table.commit(base_snapshot, staged_folders)
    return BackfillResult(
        table.read(staged_folders), archived.damaged_files, archived.skipped_objects
    )


def payload_digest() -> Column:
    """Hash a log record's payload so that it matches the digest of its archived copy."""
    return _digest(btrim(decode.payload_text(), lit(_JSON_WHITE_SPACE)))


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256)).alias("digest")


def _archived_digests(files: DataFrame) -> DataFrame:
    objects_df = select_recovered_objects(scan_files(filter_delivered_files(files)))
    return objects_df.select(_digest(col("payload"))).distinct()


def stranded_objects(files: DataFrame) -> DataFrame:
    """Return objects from failed deliveries that are in no delivered file, with their error type."""
    failed_df = select_recovered_objects(scan_files(filter_failed_files(files))).select(
        "*", _digest(col("payload"))
    )
    error_type = split_part("object_key", lit("/"), lit(2)).alias("error_type")
    undelivered_df = join_lookup(
        materialize(failed_df), _archived_digests(files), ["digest"], "left_anti"
    )
    return undelivered_df.select("object_key", "object_number", error_type, "payload")


def unarchived_records(
    log: DataFrame, files: DataFrame, buffer_seconds: int = BUFFER_SECONDS
) -> DataFrame:
    """Return log records with a JSON object payload that are due in the archive but not recoverable from it.

    Uses the SHA-256 digest as the join key to avoid shuffling payloads.
    """
    latest_file_time = timestamp_literal(files.agg(F.max("last_modified")).first()[0])
    due_df = log.filter(
        col(ARRIVAL_COLUMN)
        < latest_file_time - make_dt_interval(secs=lit(buffer_seconds))
    )
    records_df = (
        due_df.filter(decode.is_json_object(decode.payload_text()))
        .select(*RECORD_KEY, "partition_key", ARRIVAL_COLUMN, payload_digest())
        .distinct()
    )
    return join_lookup(
        materialize(records_df), _archived_digests(files), ["digest"], "left_anti"
    ).drop("digest")


def replay(
    files: DataFrame, shard_count: int = producer.DEFAULT_SHARD_COUNT
) -> DataFrame:
    """Rebuild a log from the archive, for consumers that need data beyond the retention period.

    Records are deduplicated by payload and use the sensor ID as their partition key. The arrival
    time is the modification time of the earliest file containing the payload.
    """
    objects_df = select_recovered_objects(scan_files(filter_delivered_files(files)))
    payloads_df = (
        join_lookup(
            objects_df, files.select("object_key", "last_modified"), ["object_key"]
        )
        .groupBy("payload")
        .agg(F.min("last_modified").alias(ARRIVAL_COLUMN))
        .withColumn(PAYLOAD_COLUMN, col("payload").cast("binary"))
    )
    readings_df = decode.decode_readings(payloads_df, "payload", ())
    messages_df = readings_df.select(
        ARRIVAL_COLUMN, col("sensor_id").alias("partition_key"), PAYLOAD_COLUMN
    )
    return producer.to_log_records(messages_df, shard_count)


def archive_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the individual JSON objects from the landed gzip files, numbered within each file.

    A malformed payload is skipped without affecting the rest of its file, while a corrupt file
    yields no objects. Counts of skipped bytes and corrupt files are logged.
    """
    return recover_archive(
        load(spark, data_dir, "landed_files"), new_scratch_path(spark, "recovered")
    ).objects


def archive_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's object count and skipped bytes, and whether it is corrupt, empty or a duplicate."""
    return file_health(load(spark, data_dir, "landed_files"))


def failed_delivery_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exist only in the archive's error directory and need redelivery."""
    return stranded_objects(load(spark, data_dir, "landed_files"))


def archive_backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the lakehouse table from the archive and return the new windows.

    Only sensor minutes with no existing row are added. The archive has no arrival times, so no
    events are treated as late.
    """
    return backfill(
        load(spark, data_dir, "landed_files"), create_scratch_copy(spark, data_dir)
    ).appended


def archive_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived readings as a two-shard log that any job can read."""
    return replay(load(spark, data_dir, "landed_files"))


def archive_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log records that the raw path failed to deliver to the archive.

    Returns one row per record that arrived more than 60 seconds before the latest file was written
    and whose payload is not in any intact file.
    """
    return unarchived_records(
        load(spark, data_dir, "sensor_log"), load(spark, data_dir, "landed_files")
    )
