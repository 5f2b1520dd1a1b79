"""Producer side of the log: convert sensor readings to sharded records with sequence numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, substring, to_json, when

from sensorlake.functions import routing
from sensorlake.functions.measures import MEASUREMENTS, is_finite
from sensorlake.operators import ordered
from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SCHEMA, PAYLOAD_COLUMN

DEFAULT_SHARD_COUNT = 2


def to_messages(readings: DataFrame, timestamp_column: str) -> DataFrame:
    """Serialize each reading as a JSON sensor message keyed by ``sensor_id``.

    ``timestamp_column`` names a timezone-naive UTC timestamp, which is also used as the arrival time.
    NaN and infinite measurements are omitted because JSON cannot represent them.
    """
    formatted_timestamp = substring(
        col(timestamp_column).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    finite_measurements = [
        when(is_finite(col(name)), col(name)).alias(name) for name in MEASUREMENTS
    ]
    event = struct(
        "sensor_id", *finite_measurements, formatted_timestamp.alias("timestamp")
    )
    return readings.select(
        col(timestamp_column).alias(ARRIVAL_COLUMN),
        col("sensor_id").alias("partition_key"),
        to_json(event).cast("binary").alias(PAYLOAD_COLUMN),
    )


def to_log_records(
    messages: DataFrame, shard_count: int = DEFAULT_SHARD_COUNT, after_sequence: int = 0
) -> DataFrame:
    """Route messages to shards by partition key hash, and assign per-shard sequence numbers in arrival order.

    To extend an existing log, pass its maximum sequence number as ``after_sequence``.
    """
    shard = routing.shard_for_hash(col("hash"), lit(shard_count))
    routed = (
        messages.withColumn("hash", routing.key_hash(col("partition_key")))
        .withColumn("shard_id", routing.shard_name(shard))
        .drop("hash")
    )
    tie_breakers = [name for name in messages.columns if name != ARRIVAL_COLUMN]
    numbered = ordered.with_running_totals(
        routed,
        ["shard_id"],
        [ARRIVAL_COLUMN, *tie_breakers],
        {"place": ordered.count_aggregate()},
    )
    return numbered.withColumn("sequence_number", col("place") + after_sequence).select(
        LOG_SCHEMA.names
    )
