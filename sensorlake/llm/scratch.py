"""Temporary storage for large intermediate tables, with automatic cleanup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import configured, get_shared_dir
from sensorlake.sources.storage import Storage

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared directory as Parquet and reads it back.

    The tables are only valid inside the ``with`` block. Unlike a checkpoint, each one is compressed
    and columnar, and its upstream shuffle files are deleted as soon as it is written.
    """
    shared_dir = get_shared_dir(spark)
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{next(table_ids)}"
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    with Storage(spark, shared_dir).temporary_folder(shared_dir, label) as temp_dir:
        yield store
