"""Reader for the raw archive: gzip files of concatenated payloads with no delimiter.

Spark's JSON reader returns only the first object of such a file and fails on a corrupt file, so
the files are parsed in Python, one at a time, in the task that scans them.
"""

import gzip
import io
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, nullif, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.functions import clock
from sensorlake.sources.run_together import iter_json_objects
from sensorlake.sources.storage import Storage

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Top-level archive prefixes for successful and failed deliveries.
DELIVERED_PREFIX = "ingesta"
FAILED_PREFIX = "ingesta-errores"

_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 1024 * 1024


class ScanResult(NamedTuple):
    """An output row of ``scan_files``: either a recovered object or a file's final summary."""

    object_key: str
    object_number: int
    payload: str | None = None
    damage: str | None = None
    unpacked_bytes: int | None = None
    skipped_bytes: int | None = None


_SCAN_RESULT_SCHEMA = pa.schema(
    zip(
        ScanResult._fields,
        [pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()],
    )
)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive files under ``root`` as ``object_key``, ``last_modified`` and ``gzip_bytes``."""
    storage = Storage(spark, root)
    root = storage.qualified(root)
    paths = [
        f"{root}/{prefix}"
        for prefix in (DELIVERED_PREFIX, FAILED_PREFIX)
        if storage.exists(f"{root}/{prefix}")
    ]
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.gz"
    )
    return reader.load(paths).select(
        regexp_extract(
            "path", rf".*/((?:{DELIVERED_PREFIX}|{FAILED_PREFIX})/.*)", 1
        ).alias("object_key"),
        clock.to_utc_ntz(col("modificationTime")).alias("last_modified"),
        col("content").alias("gzip_bytes"),
    )


def filter_delivered_files(files: DataFrame) -> DataFrame:
    return files.where(col("object_key").startswith(f"{DELIVERED_PREFIX}/"))


def filter_failed_files(files: DataFrame) -> DataFrame:
    return files.where(col("object_key").startswith(f"{FAILED_PREFIX}/"))


def with_year(df: DataFrame) -> DataFrame:
    """Add the ``year`` partition value parsed from ``object_key``, or null if there is none."""
    year_str = regexp_extract("object_key", rf"^{DELIVERED_PREFIX}/year=(\d{{4}})", 1)
    return df.withColumn("year", nullif(year_str, lit("")).cast("int"))


def scan_files(files: DataFrame) -> DataFrame:
    """Return one ``ScanResult`` row per JSON object in ``files``, plus one summary row per file."""
    compressed_df = files.select("object_key", "gzip_bytes")
    return compressed_df.mapInArrow(
        _scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )


def select_recovered_objects(scan_results: DataFrame) -> DataFrame:
    objects_df = with_year(scan_results.where(col("payload").isNotNull()))
    return objects_df.select("object_key", "object_number", "year", "payload")


def build_file_reports(scan_results: DataFrame) -> DataFrame:
    """Return each file's object count and skipped bytes, or its decompression error."""
    summaries_df = scan_results.where(col("payload").isNull()).drop("payload")
    return summaries_df.withColumnRenamed("object_number", "object_count")


def with_uncompressed_size(files: DataFrame) -> DataFrame:
    """Add each file's uncompressed size as ``unpacked_bytes``. A corrupt file fails the query."""

    @arrow_udf("long")
    def uncompressed_size_udf(gzip_files: pa.Array) -> pa.Array:
        return pa.array(
            [_uncompressed_size(file.as_py()) for file in gzip_files], pa.int64()
        )

    return files.withColumn("unpacked_bytes", uncompressed_size_udf("gzip_bytes"))


def extract_json_objects(content: Column) -> Column:
    """Return an array of the JSON objects that ``iter_json_objects`` finds in a binary column."""

    @arrow_udf("array<string>")
    def extract_objects_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_json_objects([value.as_py()])) for value in contents],
            pa.list_(pa.string()),
        )

    return extract_objects_udf(content)


def _decompress_chunks(gzip_bytes: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks so that a file that expands to gigabytes is never fully held in memory."""
    if not gzip_bytes:
        raise EOFError("empty file")
    with gzip.GzipFile(fileobj=io.BytesIO(gzip_bytes)) as file:
        yield from iter(partial(file.read, _CHUNK_BYTES), b"")


def _uncompressed_size(gzip_bytes: bytes) -> int:
    return sum(map(len, _decompress_chunks(gzip_bytes)))


def _scan_file(object_key: str, gzip_bytes: bytes) -> Iterator[ScanResult]:
    """Yield a file's objects and summary, verifying its checksum first so a corrupt file yields no objects."""
    try:
        total_bytes = _uncompressed_size(gzip_bytes)
    except (OSError, EOFError, zlib.error) as error:
        yield ScanResult(object_key, 0, damage=str(error))
        return
    object_number = parsed_bytes = 0
    for object_number, payload in enumerate(
        iter_json_objects(_decompress_chunks(gzip_bytes)), 1
    ):
        parsed_bytes += len(payload.encode())
        yield ScanResult(object_key, object_number, payload)
    yield ScanResult(
        object_key,
        object_number,
        unpacked_bytes=total_bytes,
        skipped_bytes=total_bytes - parsed_bytes,
    )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scan_results = (
        result
        for batch in batches
        for object_key, gzip_bytes in zip(*batch.columns)
        for result in _scan_file(object_key.as_py(), gzip_bytes.as_py())
    )
    while rows := list(islice(scan_results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_SCAN_RESULT_SCHEMA)
