"""Helpers for starting streaming jobs with the platform's trigger, checkpoint and state store settings."""

import logging
import math
import threading
import zlib
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.session import (
    SHUFFLE_PARTITIONS_KEY,
    NO_ARTIFACT_ISOLATION_CONF,
    configured,
    in_small_tasks,
    scheduler_pool,
    new_scratch_path,
    clone_session,
)
from sensorlake.settings import Settings
from sensorlake.sources import datasets
from sensorlake.sources.journal import MicroBatch
from sensorlake.sources.log import read_log
from sensorlake.sources.storage import Storage

LOGGER = logging.getLogger("sensorlake.streaming")

BatchHandler = Callable[[DataFrame, MicroBatch], object]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

_JOB_DEFAULTS = {
    **NO_ARTIFACT_ISOLATION_CONF,
    # Batches are cached for only seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Merge sessions within each partition first, so a hot key shuffles only a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Jobs only resume from their latest batch, so evicted state does not need to stay on disk.
    "spark.sql.streaming.minBatchesToRetain": "2",
}
_STATE_DEFAULTS = {
    # State is stored off-heap and on disk, and each checkpoint uploads only the batch's changelog.
    "rocksdb": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    },
    "memory": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider"
    },
}
# When an executor has more state stores than cores, they share one memory budget. Each commit must
# then flush the store's write buffer, or idle stores would exhaust the budget.
_MANY_STORES_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns shell processes for every
# rename, and Hadoop already keeps a checksum of every file.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Only the DataSource V2 reader can compute a count from Parquet footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "json",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Per-core batch size limits for jobs whose results do not depend on batch boundaries.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_BATCH_RECORDS_PER_CORE = 2_000_000
# Number of rows per batch that a single state store task can sort in memory.
_ROWS_PER_STORE = 750_000


def start_foreach_batch(
    stream: DataFrame,
    settings: Settings,
    job: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each micro-batch. A batch is replayed after a failure."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts, like batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with in_small_tasks(batch_df):
            handler(batch_df, MicroBatch(f"{job}/{query_id}", batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, settings, job)


def start_parquet_sink(
    stream: DataFrame,
    settings: Settings,
    job: str,
    path: str,
    partition_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Append to the Parquet directory ``path``, relying on Spark's file sink for exactly-once writes."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_columns)
    )
    return _start_query(stream.sparkSession, writer, settings, job)


def start_catalog_sink(
    stream: DataFrame, settings: Settings, job: str, table: str, table_format: str
) -> StreamingQuery:
    """Append to a table in the session catalog, relying on the table format's sink for exactly-once writes."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.format(table_format),
        settings,
        job,
        table,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Settings,
    job: str,
    table: str | None = None,
) -> StreamingQuery:
    writer = writer.queryName(job + get_query_name_suffix(settings.lake)).option(
        "checkpointLocation", settings.checkpoint(job)
    )
    # With the availableNow trigger, Spark reads only a single batch from a Python data source.
    needs_manual_drain = settings.source_format == "kinesis" and not settings.continuous
    if settings.continuous:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    elif not needs_manual_drain:
        writer = writer.trigger(availableNow=True)
    is_mounted_fs = Storage(spark, settings.lake).uri(settings.lake).startswith("file:")
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {
        SHUFFLE_PARTITIONS_KEY: str(num_cores),
        **_JOB_DEFAULTS,
        **_STATE_DEFAULTS[settings.state_store],
        **(
            _MANY_STORES_DEFAULTS
            if (settings.state_partitions or 0) > num_cores
            else {}
        ),
        **(_MOUNTED_FS_DEFAULTS if is_mounted_fs else {}),
    }
    overrides = (
        {SHUFFLE_PARTITIONS_KEY: str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    # A query copies the session configuration when it starts.
    with configured(spark, defaults, overrides), scheduler_pool(spark, job):
        query = writer.toTable(table) if table else writer.start()
    if needs_manual_drain:
        threading.Thread(target=_stop_when_drained, args=[query], daemon=True).start()
    return query


def _stop_when_drained(query: StreamingQuery) -> None:
    """Stop the query once all available data is processed. Failures surface to the caller awaiting the query."""
    with suppress(StreamingQueryException):
        query.processAllAvailable()
        query.stop()


def get_query_name_suffix(lake: str) -> str:
    """Return the suffix shared by the names of all queries for a lake."""
    return f"-{zlib.crc32(lake.encode()):08x}"


def start_all_or_none(
    *start_fns: Callable[[], StreamingQuery | list[StreamingQuery]],
) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already running and re-raise."""
    queries: list[StreamingQuery] = []
    try:
        for start_fn in start_fns:
            started = start_fn()
            queries += started if isinstance(started, list) else [started]
    except BaseException:
        stop(*queries)
        raise
    return queries


def get_job_name(query: StreamingQuery) -> str:
    """Return the name of the job that a query belongs to."""
    return query.name.rpartition("-")[0]


def stop(*queries: StreamingQuery) -> None:
    for query in queries:
        query.stop()


def finish(job_queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = start_all_or_none(lambda: job_queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        stop(*queries)


def with_batch_limits(spark: SparkSession, settings: Settings) -> Settings:
    """Return ``settings`` with a batch size limit scaled to the cluster, unless one is already set.

    Use this for jobs whose results do not depend on batch boundaries. A large backlog is then
    committed incrementally, and each batch fits in the cache. Kinesis batches are always bounded by time.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if settings.reads_files:
        return replace(
            settings,
            max_batch_bytes=settings.max_batch_bytes
            or num_cores * _BATCH_BYTES_PER_CORE,
        )
    if settings.source_format == "kafka":
        return replace(
            settings,
            max_batch_records=settings.max_batch_records
            or num_cores * _BATCH_RECORDS_PER_CORE,
        )
    return settings


def with_scaled_state_partitions(
    spark: SparkSession, settings: Settings, rows_per_record: int = 1
) -> Settings:
    """Return ``settings`` with more state partitions if a file backlog needs them, unless a count is already set.

    Use this for jobs that load a backlog into state in a single batch.
    """
    if settings.state_partitions or not settings.reads_files:
        return settings
    default_partitions = int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    record_count = read_log(
        clone_session(spark, _AGGREGATE_PUSHDOWN_CONF), settings
    ).count()
    required_partitions = math.ceil(record_count * rows_per_record / _ROWS_PER_STORE)
    return (
        replace(settings, state_partitions=required_partitions)
        if required_partitions > default_partitions
        else settings
    )


def with_unbounded_file_batches(settings: Settings) -> Settings:
    """Return ``settings`` that read all newly arrived files in one batch, since file order is arbitrary."""
    return replace(settings, max_batch_bytes=None) if settings.reads_files else settings


def build_replay_settings(
    spark: SparkSession, data_dir: str, table: str = "sensor_log"
) -> Settings:
    """Build settings that replay a table from ``data_dir`` into a new scratch lake as a single backlog."""
    return Settings(
        datasets.dataset_path(data_dir, table), new_scratch_path(spark, "lake")
    )
