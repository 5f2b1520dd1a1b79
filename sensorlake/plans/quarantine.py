"""Quarantine records that the cold path cannot decode, so malformed payloads never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, year
from pyspark.sql.types import StringType, StructType

from sensorlake.functions.measures import MEASUREMENTS
from sensorlake.operators.decode import decode_events, find_rejected_records
from sensorlake.operators.records import payload_bytes
from sensorlake.schemas import (
    ARRIVAL_COLUMN,
    LOG_SCHEMA,
    PAYLOAD_COLUMN,
    RECORD_KEY,
    required,
)
from sensorlake.session import new_scratch_path
from sensorlake.sources.archive_reader import extract_json_objects
from sensorlake.sources.datasets import load
from sensorlake.sources.journal import RecordJournal
from sensorlake.sources.table import Table

QUARANTINE_SCHEMA = StructType([*LOG_SCHEMA, required("error_type", StringType())])
# These payloads are valid JSON, which is the hot view's only requirement.
ERROR_TYPES_KEPT_BY_VIEW = ("not_object", "no_sensor_id")


def quarantine_table(spark: SparkSession, lake: str) -> Table:
    """Return the table of rejected records (envelope and raw bytes), partitioned by error type and year."""
    partitioning = {"error_type": col("error_type"), "year": year(ARRIVAL_COLUMN)}
    return Table(
        spark, f"{lake}/quarantine", QUARANTINE_SCHEMA, partitioning, RecordJournal
    )


def quarantine_listing(quarantined: DataFrame) -> DataFrame:
    return quarantined.select(
        *RECORD_KEY,
        "error_type",
        year(ARRIVAL_COLUMN).alias("year"),
        payload_bytes(),
        col("error_type").isin(*ERROR_TYPES_KEPT_BY_VIEW).alias("kept_by_view"),
    )


def salvaged_events(quarantined: DataFrame) -> DataFrame:
    """Recover complete readings from invalid JSON payloads, such as two concatenated objects."""
    json_objects = posexplode(extract_json_objects(col(PAYLOAD_COLUMN))).alias(
        "place", PAYLOAD_COLUMN
    )
    malformed_df = quarantined.filter(
        ~col("error_type").isin(*ERROR_TYPES_KEPT_BY_VIEW)
    )
    return decode_events(
        malformed_df.select(*RECORD_KEY, ARRIVAL_COLUMN, json_objects)
    ).select(
        *RECORD_KEY,
        (col("place") + 1).alias("object_number"),
        "sensor_id",
        *MEASUREMENTS,
        "event_time_millis",
    )


def _quarantine_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = quarantine_table(spark, new_scratch_path(spark, "lake"))
    quarantine.journal.append_new(
        find_rejected_records(load(spark, data_dir, "sensor_log"))
    )
    return quarantine.read()


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log's undecodable records and list them with their error type.

    The error type is the first match among bad_utf8, bad_json, not_object and no_sensor_id.
    """
    return quarantine_listing(_quarantine_and_read(spark, data_dir))


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings that arrived intact but were dropped by both the cold and hot paths.

    Returns one row per JSON object with a sensor ID in a malformed payload, decoded as a cold-path event.
    """
    return salvaged_events(_quarantine_and_read(spark, data_dir))
