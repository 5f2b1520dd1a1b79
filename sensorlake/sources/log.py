"""Read and write the sharded log, backed by files, Kafka or Kinesis."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, lpad
from pyspark.sql.types import StructType

from sensorlake.functions import clock
from sensorlake.functions.routing import shard_name
from sensorlake.operators import ordered
from sensorlake.operators.lookup import join_lookup
from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SCHEMA, PAYLOAD_COLUMN
from sensorlake.session import materialize, read_with_small_partitions
from sensorlake.settings import Settings, SettingsError
from sensorlake.sources.kinesis import SOURCE_SEQUENCE_COLUMN, KinesisLog
from sensorlake.sources.storage import Storage

# Name of the observed metric that reports the latest arrival time read in each batch's progress event.
READ_MARKER = "read_mark"

_SEQUENCE_DIGITS = 129


def stream_files(
    spark: SparkSession, settings: Settings, schema: StructType
) -> DataFrame:
    """Read the source's existing and newly arriving files as a stream."""
    if not settings.reads_files:
        raise SettingsError(f"this job reads files, not {settings.source_format}")
    path = settings.source
    if Storage(spark, path).is_file(path):
        # The file stream source requires a directory or a glob, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.format(settings.source_format).schema(schema)
        if settings.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", settings.max_batch_bytes)
        return reader.option("recursiveFileLookup", True).load(path)

    return read_with_small_partitions(spark, read_stream)


def _kafka_options(address: str, topic_option: str) -> dict[str, str]:
    servers, _, topic = address.rpartition("/")
    return {"kafka.bootstrap.servers": servers, topic_option: topic}


def _register_kinesis_source(spark: SparkSession) -> str:
    spark.dataSource.register(KinesisLog)
    return KinesisLog.name()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records, mapping partitions to shards and offsets to sequence numbers."""
    return messages.select(
        clock.to_utc_ntz(col("timestamp")).alias(ARRIVAL_COLUMN),
        coalesce(col("key").cast("string"), lit("")).alias("partition_key"),
        shard_name(col("partition")).alias("shard_id"),
        col("offset").alias("sequence_number"),
        coalesce("value", lit(b"")).alias(PAYLOAD_COLUMN),
    )


def read_log(
    spark: SparkSession, settings: Settings, with_payloads: bool = True
) -> DataFrame:
    """Read a batch snapshot of the log that is unaffected by later arrivals."""
    if settings.source_format == "kafka":
        log = from_kafka(
            spark.read.load(
                format="kafka", **_kafka_options(settings.source, "subscribe")
            )
        )
    elif settings.source_format == "kinesis":
        log = spark.read.load(settings.source, _register_kinesis_source(spark))
    else:
        log = spark.read.load(
            settings.source,
            settings.source_format,
            LOG_SCHEMA,
            recursiveFileLookup=True,
        )
    log = log if with_payloads else log.drop(PAYLOAD_COLUMN)
    return log if settings.reads_files else materialize(log)


def stream_log(spark: SparkSession, settings: Settings, job: str) -> DataFrame:
    """Stream the log from the earliest offset, or resume from the checkpoint of ``job``."""
    if settings.source_format == "kafka":
        options = _kafka_options(settings.source, "subscribe")
        reader = spark.readStream.format("kafka").options(
            startingOffsets="earliest", **options
        )
        if settings.max_batch_records:
            reader = reader.option("maxOffsetsPerTrigger", settings.max_batch_records)
        log = from_kafka(reader.load())
    elif settings.source_format == "kinesis":
        planner_options = {
            "max_records": settings.max_batch_records,
            "max_bytes": settings.max_batch_bytes,
            "drains": not settings.continuous,
            "reached": _read_last_offset(spark, settings.checkpoint(job)),
        }
        log = spark.readStream.load(
            settings.source,
            _register_kinesis_source(spark),
            pace=json.dumps(planner_options),
        )
    else:
        log = stream_files(spark, settings, LOG_SCHEMA)
    return log.observe(
        READ_MARKER, clock.epoch_micros(F.max(ARRIVAL_COLUMN)).alias("arrival_micros")
    )


def stream_log_in_order(spark: SparkSession, settings: Settings, job: str) -> DataFrame:
    """Like ``stream_log``, for order-sensitive jobs: fail if ``max_batch_bytes`` could deliver files out of order."""
    if settings.reads_files and settings.max_batch_bytes:
        by_file = read_log(spark, settings).groupBy(
            "_metadata.file_modification_time", "_metadata.file_path"
        )
        file_ranges = by_file.agg(
            F.min(ARRIVAL_COLUMN).alias("first"), F.max(ARRIVAL_COLUMN).alias("last")
        )
        running_max = {"reached": ordered.max_aggregate("last")}
        # Files with the same modification time can be read in any order, so assume the worst case.
        with_prior_max = ordered.with_running_totals(
            file_ranges,
            [],
            [file_ranges[0], desc("first")],
            running_max,
            include_current=False,
        )
        if not with_prior_max.filter("first < reached").isEmpty():
            raise SettingsError(
                f"the files of {settings.source} overlap in time, so {job} takes no max_batch_bytes"
            )
    return stream_log(spark, settings, job)


def with_source_sequence(records: DataFrame) -> DataFrame:
    """Add ``source_sequence``, the native sequence number as a string. It differs from ours only for Kinesis."""
    if SOURCE_SEQUENCE_COLUMN in records.columns:
        return records
    return records.withColumn(
        SOURCE_SEQUENCE_COLUMN, col("sequence_number").cast("string")
    )


def resolve_shard_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each shard's maximum ``sequence_number`` in ``positions``, in the numbering used by ``log``.

    String values are treated as native sequence numbers, as checkpointed by other Kinesis consumers.
    """
    if dict(positions.dtypes)["sequence_number"] == "string":
        checkpoints = positions.groupBy("shard_id").agg(
            F.max(lpad("sequence_number", _SEQUENCE_DIGITS, "0")).alias("saved")
        )
        joined = join_lookup(with_source_sequence(log), checkpoints, ["shard_id"])
        positions = joined.filter(
            lpad(SOURCE_SEQUENCE_COLUMN, _SEQUENCE_DIGITS, "0") <= col("saved")
        )
    return positions.groupBy("shard_id").agg(
        F.max("sequence_number").alias("sequence_number")
    )


def _read_last_offset(spark: SparkSession, checkpoint_dir: str) -> dict:
    """Read the first source's last planned end offset, which Spark does not pass to a Python data source."""
    storage = Storage(spark, checkpoint_dir)
    batch_id = max(map(int, storage.names(f"{checkpoint_dir}/offsets")), default=None)
    offset = (
        "-"
        if batch_id is None
        else storage.read_text(f"{checkpoint_dir}/offsets/{batch_id}").splitlines()[2]
    )
    return {} if offset == "-" else json.loads(offset)


def write_log(records: DataFrame, target: str, log_format: str = "parquet") -> None:
    """Append ``records`` to a log. Kafka and Kinesis take only the key and payload, and reassign the other fields."""
    if log_format == "kafka":
        messages = records.select(
            col("partition_key").alias("key"), col(PAYLOAD_COLUMN).alias("value")
        )
        messages.write.save(
            format="kafka", mode="append", **_kafka_options(target, "topic")
        )
    elif log_format == "kinesis":
        records.write.save(
            target, _register_kinesis_source(records.sparkSession), "append"
        )
    else:
        records.write.save(target, log_format, "append")
