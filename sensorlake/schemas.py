"""Table schemas and column names shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ARRIVAL_COLUMN = "approximate_arrival_timestamp"
PAYLOAD_COLUMN = "kinesis_data"

# Uniquely identifies a record. Rows with the same key are redelivered duplicates.
RECORD_KEY = ["shard_id", "sequence_number"]
# The record key reordered for sorting: Spark compares an 8-byte prefix first, which all shard IDs share.
RECORD_SORT_KEY = ("sequence_number", "shard_id")
# The total order in which a single consumer would read the records.
LOG_SORT_KEY = [ARRIVAL_COLUMN, "sequence_number", "shard_id"]
# Identifies a one-minute window by its sensor and end time.
WINDOW_KEY = ["sensor_id", "event_time_millis"]

MAIN_STREAM = "telemetry-main"
HOT_VIEW = "mv_sensor_telemetry_stream"
LAKEHOUSE_DATABASE = "lakehouse_db"
LAKEHOUSE_TABLE = "sensor_aggregates"


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


ENVELOPE_SCHEMA = StructType(
    [
        required(ARRIVAL_COLUMN, TimestampNTZType()),
        required("partition_key", StringType()),
        required("shard_id", StringType()),
        required("sequence_number", LongType()),
    ]
)

LOG_SCHEMA = StructType([*ENVELOPE_SCHEMA, required(PAYLOAD_COLUMN, BinaryType())])

TELEMETRY_SCHEMA = StructType(
    [
        *ENVELOPE_SCHEMA,
        optional("sensor_id", StringType()),
        optional("event_timestamp", StringType()),
        optional("temperature", DoubleType()),
        optional("humidity", DoubleType()),
        optional("air_quality_index", IntegerType()),
        required("raw_payload", StringType()),
    ]
)

AGGREGATES_SCHEMA = StructType(
    [
        required("sensor_id", StringType()),
        required("avg_temperature", DoubleType()),
        required("avg_air_quality", DoubleType()),
        required("event_count", LongType()),
        required("event_time_millis", LongType()),
    ]
)

LANDED_FILES_SCHEMA = StructType(
    [
        required("object_key", StringType()),
        required("last_modified", TimestampNTZType()),
        required("gzip_bytes", BinaryType()),
    ]
)

STREAM_METRICS_SCHEMA = StructType(
    [
        required("stream_name", StringType()),
        required("metric_name", StringType()),
        optional("shard_id", StringType()),
        required("metric_time", TimestampNTZType()),
        optional("metric_value", DoubleType()),
    ]
)

SCAN_STATES_SCHEMA = StructType(
    [
        required("stream_name", StringType()),
        required("view_name", StringType()),
        required("shard_id", StringType()),
        required("record_time", TimestampNTZType()),
        optional("sequence_number", LongType()),
        optional("status", StringType()),
    ]
)

VIEW_REFRESHES_SCHEMA = StructType(
    [
        required("database_name", StringType()),
        required("schema_name", StringType()),
        required("view_name", StringType()),
        optional("refresh_type", StringType()),
        optional("view_state", StringType()),
        optional("last_refresh_time", TimestampNTZType()),
    ]
)
