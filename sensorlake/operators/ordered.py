"""Skew-resistant running totals and run detection over ordered rows.

``Window.partitionBy(key).orderBy(...)`` sorts each key in a single task, or the whole table if
there is no key. This module range-partitions the rows into *slices* of roughly equal size, so a
hot key can span many. Slices are processed independently and exchange only summary rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from sensorlake.session import materialize, partition_count

SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged by aggregating them again."""

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: str | Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def least(value: str | Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def sum_aggregate(value: str | Column) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count_aggregate() -> MergeableAggregate:
    return sum_aggregate(lit(1))


def partition_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a ``SLICE`` ID that increases with ``keys`` and ``order_by``, and repartition by it."""
    return _repartition_by_slice(_assign_slices(df, keys, order_by))


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``SLICE``, using the source partition ID as a tiebreaker so tied rows can span slices.

    Spark resamples the range bounds on every evaluation. The result is materialized so that all
    downstream stages and retried tasks see the same slices.
    """
    ranged_df = df.withColumn(SLICE, spark_partition_id()).repartitionByRange(
        *keys, *order_by, SLICE
    )
    return materialize(ranged_df.withColumn(SLICE, spark_partition_id()))


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition; hash partitioning would cause collisions."""
    return sliced_df.repartitionById(partition_count(sliced_df), SLICE)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: dict[str, MergeableAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add a cumulative column for each of ``aggregates``, per key and sorted by ``order_by``.

    Pass empty ``keys`` for a global ordering. The order of rows that tie on ``order_by`` is
    nondeterministic.
    """
    sliced_df = _assign_slices(df, keys, order_by)
    slice_window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    slice_totals = {
        name: agg.aggregate(agg.value).over(slice_window)
        for name, agg in aggregates.items()
    }
    running_df = _repartition_by_slice(sliced_df).withColumns(slice_totals)
    if partition_count(sliced_df) == 1:
        return running_df.drop(SLICE)
    # Safe to broadcast: a boundary splits at most one key, so there are fewer prefix totals than slices.
    prefix_df = broadcast(_compute_prefix_totals(sliced_df, keys, aggregates))
    return running_df.join(
        prefix_df, struct(SLICE, *keys) == col("_into"), "left"
    ).select(
        *df.columns,
        *(
            agg.combine(col(name), col(f"_carry.{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _compute_prefix_totals(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: dict[str, MergeableAggregate]
) -> DataFrame:
    """For each key that continues into a slice, compute its totals over all preceding slices."""
    key_window = Window.partitionBy(struct(*keys)).orderBy(SLICE)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_totals = struct(
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    return (
        sliced_df.groupBy(SLICE, *keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            struct(SLICE, *keys).alias("_into"),
            prefix_totals.alias("_carry"),
            lag(SLICE).over(key_window).isNotNull().alias("_continues"),
        )
        .filter("_continues")
        .drop("_continues")
    )


def find_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    aggregates: dict[str, MergeableAggregate],
    *,
    carry: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows within a key (gaps and islands).

    Args:
        sliced_df: Rows with a ``SLICE`` column that is non-decreasing along ``order_by``. Use
            ``partition_into_slices``, or a calendar period if a key has few rows per period.
        is_same_run: Takes two consecutive rows as structs of the ``order_by`` and ``carry``
            columns, and returns whether the second belongs to the same run as the first.

    Returns:
        ``keys``, the structs ``first`` and ``last``, ``length`` and ``aggregates``.
    """
    row = struct(*order_by, *carry)
    aggregates = {
        "first": least(row),
        "last": max_aggregate(row),
        "length": count_aggregate(),
        **aggregates,
    }

    def assign_run_id(
        window: WindowSpec, last_row: Column, first_row: Column
    ) -> Column:
        continues_run = coalesce(
            is_same_run(lag(last_row).over(window), first_row), lit(False)
        )
        return count_if(~continues_run).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    partial_runs_df = (
        sliced_df.withColumns(
            {
                "_run": assign_run_id(slice_window, row, row),
                "_at_end": lead(SLICE).over(slice_window).isNull(),
            }
        )
        .groupBy(*keys, SLICE, "_run")
        .agg(
            ((col("_run") == 1) | bool_or("_at_end")).alias("_at_edge"),
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        .filter(col("_at_edge") | (col("length") >= min_length))
    )
    # Only a slice's first and last runs can continue in an adjacent slice. Interior runs are complete
    # and each get their own window partition, so a key's shared one holds at most two rows per slice.
    interior_run_id = when(~col("_at_edge"), struct(SLICE, "_run"))
    merge_window = Window.partitionBy(*keys, "_whole_run").orderBy(SLICE, "_run")
    slice_first_row = when(col("_run") == 1, col("first"))
    return (
        partial_runs_df.withColumn("_whole_run", interior_run_id)
        .withColumn(
            "_joined_run", assign_run_id(merge_window, col("last"), slice_first_row)
        )
        .groupBy(*keys, "_whole_run", "_joined_run")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
        .filter(col("length") >= min_length)
        .select(*keys, *aggregates)
    )
