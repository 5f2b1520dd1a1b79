"""Spark session setup and the shared checkpoint directory that jobs use to truncate lineage."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A streaming query runs in a cloned session. With artifact isolation, each clone would recompile
# its generated code and start its own Python workers.
NO_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

_POOL_PROPERTY = "spark.scheduler.pool"
# Sorting records takes about 10x their on-disk size, or 4x their shuffle size, in memory.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}
_SESSION_DEFAULTS = {
    **NO_ARTIFACT_ISOLATION_CONF,
    # Large enough to cache the generated classes of all jobs, so batches do not recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each streaming job has its own scheduler pool, so a job with a backlog cannot starve the others.
    "spark.scheduler.mode": "FAIR",
    # Long-running jobs checkpoint in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The defaults do not affect results, so jobs work with any session."""
    builder = SparkSession.builder.appName("sensorlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset in local mode, use a temp directory deleted on exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sensorlake-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def partition_count(materialized_df: DataFrame) -> int:
    """Return the number of partitions Spark chose for the DataFrame, with a minimum of one."""
    return max(materialized_df.rdd.getNumPartitions(), 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, then unpersist. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(
    spark: SparkSession,
    defaults: Mapping[str, str],
    fixed: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply the ``fixed`` config values, plus any ``defaults`` the session has not set."""
    fixed = fixed or {}
    original_conf = {key: spark.conf.get(key, None) for key in {**defaults, **fixed}}
    overrides = {
        **{key: value for key, value in defaults.items() if original_conf[key] is None},
        **fixed,
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _small_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return partition sizes that let a task sort its log records in memory, keeping smaller session values."""

    def get_conf_bytes(key: str) -> int:
        number, unit = re.fullmatch(
            r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit or "b")

    return {
        key: str(min(get_conf_bytes(key), max_bytes))
        for key, max_bytes in _SMALL_PARTITION_CONF.items()
    }


def read_with_small_partitions(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the result of ``read_fn`` as a DataFrame in ``spark`` with input partitions of a few megabytes.

    A file stream is partitioned using the current config of the session that opened it, not that of its
    query. It is therefore opened in a separate session, which leaves the caller's config unchanged.
    """
    reader_session = spark.newSession()
    view_name = f"files_{uuid.uuid4().hex}"
    for key, value in (
        spark.conf.getAll | _small_partition_settings(spark)
    ).items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    read_fn(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def in_small_tasks(source: DataFrame) -> Iterator[None]:
    """Temporarily scale shuffle partitions with the size of ``source`` so task size stays bounded as data grows."""
    spark = source.sparkSession
    with configured(spark, {}, _small_partition_settings(spark)):
        # A DataFrame caches its first query plan, so plan an alias instead.
        num_partitions = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            partition_count(source.alias("sized")),
        )
        with configured(spark, {}, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            yield


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run jobs started within the block in scheduler pool ``name``, unless the caller already set a pool."""
    sc = spark.sparkContext
    original_pool = sc.getLocalProperty(_POOL_PROPERTY)
    sc.setLocalProperty(_POOL_PROPERTY, original_pool or name)
    try:
        yield
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, original_pool)
