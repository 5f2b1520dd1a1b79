"""Exact deduplication by a tree merge of sorted digest runs, using only built-in functions.

Each input partition reduces its texts to a sorted run of distinct digests. The runs are then merged
along a binomial tree: at each level, the runs of a group of partitions are merged under the group's
lowest partition id. A merged run is distributed across all tasks, so even the root is not a
bottleneck, and no merge sees more than ``fan_in`` entries for a text, regardless of how many
duplicates it has. Texts are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from sensorlake.llm.corpus import (
    build_dedup_verdicts,
    summarize_with_rank,
    to_valid_text,
)
from sensorlake.session import partition_count

# Any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_DEDUP_KEYS = ["digest", "length", "witness"]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 8, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group texts that are identical after collapsing each whitespace run to a single space.

    The row with the smallest ``doc_id`` is kept. Null ids rank last, and exactly one row is kept in
    a tie. Null and empty texts are equal; a whitespace-only text is not empty.

    Args:
        fan_in: Number of runs per merge. Two gives a plain binomial tree; each doubling reduces
            the number of shuffles.
        digest: Computes the sort key of the runs. To guard against collisions, texts only match
            if their lengths and an independent 64-bit hash are also equal.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``doc_key``, ``digest``.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    normalized_text = col("normal")
    entries = summarize_with_rank(
        docs.select(
            "doc_id",
            "text",
            regexp_replace(to_valid_text(), _IRREGULAR_WHITESPACE, " ").alias("normal"),
        ),
        digest=digest(normalized_text),
        length=octet_length(normalized_text),
        witness=xxhash64(normalized_text),
        owner=spark_partition_id(),
    )
    runs = entries.withColumns({"first": col("rank"), "group_size": lit(1)})
    for span in _group_spans(partition_count(entries), fan_in):
        runs = _merge_runs(runs, span)
    return build_dedup_verdicts(entries, runs, _DEDUP_KEYS).drop("length", "witness")


def _group_spans(num_partitions: int, fan_in: int) -> list[int]:
    """Return the number of partitions that one run covers after each merge level."""
    spans = [fan_in]
    while spans[-1] < num_partitions:
        spans.append(spans[-1] * fan_in)
    return spans


def _merge_runs(runs: DataFrame, span: int) -> DataFrame:
    """Merge the runs of each group of ``span`` partitions into one.

    Taking the minimum of a struct forces a sort aggregate, so both sides of the exchange process
    their entries in digest order.
    """
    owner = col("owner") - col("owner") % span
    return runs.groupBy(owner.alias("owner"), *_DEDUP_KEYS).agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
