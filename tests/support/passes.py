"""Helpers for tracking the collect and count actions that a job runs in addition to its writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def passes(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record the DataFrames collected within the block. A count is recorded as its equivalent aggregation."""
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect

    def spy_collect(df: DataFrame) -> list:
        collected_dfs.append(df)
        return original_collect(df)

    def spy_count(df: DataFrame) -> int:
        return spy_collect(df.groupBy().count())[0][0]

    with patch.object(df_class, "collect", spy_collect), patch.object(
        df_class, "count", spy_count
    ):
        yield collected_dfs


def over(collected_dfs: list[DataFrame], directory: str) -> list[DataFrame]:
    """Filter the DataFrames recorded by ``passes`` to those with an input file path containing ``directory``."""
    return [
        df for df in collected_dfs if any(directory in file for file in df.inputFiles())
    ]
