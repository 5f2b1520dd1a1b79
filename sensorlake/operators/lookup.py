"""Many-to-one joins that handle key skew when the lookup table is too large to broadcast.

Spark's built-in skew handling does not split a join whose lookup side comes directly from an
aggregation on the join key, which is the usual case here (one baseline per sensor).
"""

import operator
from collections.abc import Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sensorlake.session import materialize

BROADCAST_LIMIT_SETTING = "spark.sensorlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SLOT_BYTES = 16
# Fraction of rows sampled to detect hot keys. It affects only the query plan, never the result.
_SAMPLE_FRACTION = 0.01


class Lookup:
    """A lookup table with at most one row per key, materialized and sized once for reuse across joins."""

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self.keys = list(join_keys)
        self.rows = materialize(rows)
        row_bytes = reduce(operator.add, map(_estimate_field_bytes, rows.schema))
        total_bytes = self.rows.agg(F.sum(row_bytes)).first()[0] or 0
        broadcast_limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.fits_broadcast = total_bytes <= int(broadcast_limit)

    def renewed(self, rows: DataFrame) -> "Lookup":
        """Return a copy with new values for the same keys, reusing the size estimate to avoid an extra job."""
        updated = copy(self)
        updated.rows = rows if self.fits_broadcast else materialize(rows)
        return updated

    def attach_to(
        self, facts: DataFrame, how: str = "inner", *, distinct_keys: bool = False
    ) -> DataFrame:
        """Join ``facts`` to the lookup table with an inner, left, left_semi or left_anti join.

        Above the broadcast limit, the join keys of ``facts`` are scanned twice, so materialize facts that
        are expensive to compute. Facts with ``distinct_keys`` have no hot keys and are scanned once.
        """
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), self.keys, how)
        if distinct_keys:
            return facts.join(self.rows.hint("merge"), self.keys, how)
        return self._salted_join(facts, how)

    def _salted_join(self, facts: DataFrame, how: str) -> DataFrame:
        """Salt hot keys to spread their facts across partitions, replicating the lookup row for each salt."""
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys_df = broadcast(self._hot_keys(facts, num_partitions))
        has_null_key = reduce(operator.or_, (col(key).isNull() for key in self.keys))
        num_salts = coalesce("_salts", lit(1))
        # Including the partition id spreads out even identical rows and is stable across task retries.
        row_hash = F.hash(
            spark_partition_id(),
            *(field.name for field in facts.schema if _is_hashable(field.dataType))
        )
        salted_facts_df = (
            facts.withColumn("_lot", row_hash)
            .join(hot_keys_df, self.keys, "left")
            .withColumn(
                "_salt",
                pmod("_lot", when(has_null_key, num_partitions).otherwise(num_salts)),
            )
            .select(*facts.columns, "_salt")
        )
        salted_lookup_df = self.rows.join(hot_keys_df, self.keys, "left").select(
            *self.rows.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
        return salted_facts_df.join(
            salted_lookup_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self, facts: DataFrame, num_partitions: int) -> DataFrame:
        """Find keys that exceed a quarter of an average partition. There are fewer than ``4 * num_partitions``."""
        sample_df = facts.select(self.keys).sample(_SAMPLE_FRACTION, seed=0)
        counts_df = materialize(sample_df.groupBy(self.keys).count())
        sample_size = counts_df.agg(F.sum("count")).first()[0] or 1
        num_salts = ceil(col("count") * (4 * num_partitions / sample_size)).cast("int")
        return counts_df.select(*self.keys, num_salts.alias("_salts")).filter(
            "_salts > 1"
        )


def join_lookup(
    facts: DataFrame, rows: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` with ``rows``, which has at most one row per key. See ``Lookup``."""
    return Lookup(rows, join_keys).attach_to(facts, how)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return lit(_SLOT_BYTES)
    value = col(field.name)
    if not isinstance(field.dataType, (StringType, BinaryType)):
        value = value.cast("string")
    return coalesce(octet_length(value), lit(0)) + _SLOT_BYTES
