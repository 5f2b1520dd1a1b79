"""Shared operator helpers for reading text, keying rows and filtering or replicating documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sensorlake.operators.lookup import Lookup, join_lookup
from sensorlake.session import materialize
from sensorlake.sources.datasets import dataset_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_COPIES_PER_CHUNK = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def to_valid_text(column: str = "text") -> Column:
    """Return the column as text Python can decode: null becomes empty and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def document_key() -> Column:
    """Build a key that identifies a document even if its id is duplicated or null. Keys sort by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id,
        xxhash64(to_utf8_bytes()).alias("text_hash"),
    )


def summarize_with_rank(docs: DataFrame, **summaries: Column) -> DataFrame:
    """Materialize ``summaries`` for each row, with a sortable ``rank`` that is unique even for duplicate rows."""
    rank = struct(
        document_key().alias("doc_key"), monotonically_increasing_id().alias("row")
    )
    return materialize(
        docs.select(
            rank.alias("rank"), *(c.alias(name) for name, c in summaries.items())
        )
    )


def build_dedup_verdicts(
    ranked_df: DataFrame, groups: DataFrame, keys: list[str]
) -> DataFrame:
    """Annotate each row from ``summarize_with_rank`` with the row to keep from its duplicate group.

    Args:
        groups: The ``keys``, ``first`` rank and ``group_size`` of each group. A row with no matching
            group is treated as a singleton.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``doc_key`` and ``keys``.
    """
    first_rank = coalesce("first", "rank")
    duplicate_groups = groups.where("group_size > 1").select(
        *keys, "first", "group_size"
    )
    return join_lookup(ranked_df, duplicate_groups, keys, "left").select(
        "rank.doc_key.doc_id",
        first_rank["doc_key"]["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (first_rank["row"] == col("rank.row")).alias("kept"),
        "rank.doc_key",
        *keys,
    )


def replicate_documents(
    docs: DataFrame, verdicts: DataFrame, copies_col: str
) -> DataFrame:
    """Drop or repeat each document in ``docs`` according to ``verdicts``, preserving all columns.

    Args:
        verdicts: An operator's output for ``docs``, with one row per input row and a ``doc_key`` column.
        copies_col: The column of ``verdicts`` holding a copy count or a boolean keep flag; null means one
            copy. Rows with the same id and text are treated as one document, and their counts are summed.
    """
    target_count = F.sum(coalesce(col(copies_col).cast("int"), lit(1)))
    counts = verdicts.groupBy("doc_key").agg(
        count("*").alias("held"), target_count.alias("wanted")
    )
    count_overrides = Lookup(counts.where("held != 1 OR wanted != 1"), ["doc_key"])
    keyed_docs = docs.select(
        document_key().alias("doc_key"), struct("*").alias("document")
    )
    if count_overrides.rows.where("held > 1").isEmpty():
        return _explode_copies(
            count_overrides.attach_to(keyed_docs, "left", distinct_keys=True)
        )
    duplicates = Lookup(count_overrides.rows.where("held > 1"), ["doc_key"])
    unique_docs = count_overrides.attach_to(
        duplicates.attach_to(keyed_docs, "left_anti"), "left", distinct_keys=True
    )
    return _explode_copies(
        unique_docs.unionByName(
            _distribute_copies(
                duplicates.attach_to(keyed_docs).dropDuplicates(["doc_key"])
            )
        )
    )


def _distribute_copies(docs: DataFrame) -> DataFrame:
    """Split each document's ``wanted`` copy count into chunks and repartition them to avoid skew."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_count = col("wanted")
    return (
        docs.withColumn(
            "given", explode(sequence(lit(0), target_count, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(num_partitions, "doc_key", "given")
        .withColumn(
            "wanted", least(target_count - col("given"), lit(_COPIES_PER_CHUNK))
        )
        .drop("given")
    )


def _explode_copies(docs: DataFrame) -> DataFrame:
    copy_markers = array_repeat(lit(True), coalesce("wanted", lit(1)).cast("int"))
    return docs.select("document", explode(copy_markers)).select("document.*")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at 2 MB for the whole session, unless a limit is already set, and return ``df``.

    Spark's default is 10,000 rows or 64 MB. A Python worker holds several copies of a batch and does not
    release that memory when idle.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, "2m"))
    return df


def values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow column to Python values, avoiding a second copy of the batch in memory."""
    return (value.as_py() for value in column)


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap the row-wise function ``func`` in a UDF that transfers rows in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(values, columns))), arrow_type)

    return arrow_udf(apply, spark_type)
