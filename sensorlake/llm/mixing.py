"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in functions.

Each source first contributes as many full epochs as fit its target. For the remainder, each
document gets an exponential random key divided by its quality weight. The source's documents are
sorted by key and selected until their cumulative size reaches the remainder. Sorting and running
totals use range partitions, so neither the size nor the number of sources is limited.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from sensorlake.llm.corpus import document_key, to_valid_text
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.ordered import (
    count_aggregate,
    sum_aggregate,
    with_running_totals,
)
from sensorlake.session import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#$%&*+<=>@\\^_{|}~]"
_MANTISSA_BITS = 52


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source get ``default_weight``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(
        try_element_at(weight_map.cast("map<string, double>"), "source"),
        lit(default_weight),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` to sources round-robin, in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources, [], [col("source").asc_nulls_last()], {"place": count_aggregate()}
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", get(lit([float(w) for w in weights]), weight_index)
        ).drop("place")

    return assign_weights


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD)).cast("long")


def prose_quality(text: Column) -> Column:
    """Score text by symbol density: 1 for plain prose, falling to 0.5 when 5% of the text is symbols."""
    return 1 / (
        1 + 20 * regexp_count(text, lit(_SYMBOL)).cast("long") / (length(text) + 1)
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in a weighted mix of the ``source`` values in ``docs``.

    Documents are never split, so a source misses its target by at most half a document. Sampling
    keys derive from the id, the text and ``seed``, so results are deterministic. Null is a regular
    source, duplicate rows count separately, and a source of size zero contributes nothing.

    Args:
        budget_share: The size of the mix, as a multiple of the size of ``docs``.
        max_epochs: Maximum number of copies of a document. Any shortfall caused by this cap is
            redistributed among the other sources by weight.
        size: A document's size; defaults to its word count. Null counts as zero.
        quality: A document's sampling weight; defaults to ``prose_quality``. Documents with a
            null or non-positive weight are sampled last.

    Returns:
        One row per input row: ``doc_id``, ``size``, ``source_size``, its source's ``target``,
        ``taken`` (size times copies), ``copies``, ``source`` and ``doc_key``.
    """
    doc_stats = materialize(
        docs.select(
            document_key().alias("doc_key"),
            struct("source").alias("origin"),
            coalesce(
                word_count(to_valid_text()) if size is None else size.cast("long"),
                lit(0),
            ).alias("size"),
            (prose_quality(to_valid_text()) if quality is None else quality).alias(
                "quality"
            ),
        )
    )
    source_sizes = materialize(
        doc_stats.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(weighting(source_sizes), budget_share, max_epochs)

    keyed_df = doc_stats.withColumn(
        "key", _exponential_key(col("doc_key"), col("quality"), seed)
    )
    cumulative_df = with_running_totals(
        keyed_df, ["origin"], ["key", "doc_key"], {"reached": sum_aggregate("size")}
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_partial_epoch = col("reached") - col("size") / 2 < col(
        "target"
    ) - full_epochs * col("source_size")
    copies = (full_epochs + in_partial_epoch.cast("long")).cast("int")
    return join_lookup(
        cumulative_df, targets.withColumn("origin", struct("source")), ["origin"]
    ).select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "doc_key",
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, a capped share of the budget by ``weight``.

    Repeatedly redistributing the excess (water-filling) converges to a single rate per unit of
    weight. Sources reach their limits in order of limit per weight, so that rate is the maximum
    obtained by capping a prefix of the sources and splitting the remaining budget among the rest.
    """
    sources = materialize(sources.withColumn("limit", col("source_size") * max_epochs))
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums = with_running_totals(
        sources,
        [],
        [try_divide("limit", "weight").asc_nulls_last(), "source"],
        {"filled": sum_aggregate("limit"), "filled_weight": sum_aggregate("weight")},
        include_current=False,
    ).fillna(0, ["filled", "filled_weight"])
    candidate_rate = try_divide(
        budget_share * (total_size or 0) - col("filled"),
        (total_weight or 0) - col("filled_weight"),
    )
    rate = prefix_sums.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", least("limit", rate * col("weight")).alias("target")
    )


def _exponential_key(doc_key: Column, weight: Column, seed: int) -> Column:
    random_bits = shiftrightunsigned(xxhash64(lit(seed), doc_key), 64 - _MANTISSA_BITS)
    uniform = (random_bits + 0.5) / float(1 << _MANTISSA_BITS)
    return when(weight > 0, -log(uniform) / weight).otherwise(float("inf"))
