"""Judging URLs by explicit rules and by a learned tree of path templates, in built-in functions only.

Each host's paths form a tree. Numbers and identifiers in a segment become wildcards, and so do
segments that few URLs share. Sibling branches whose labels cannot be told apart are merged, and
their subtrees with them, so that they pool their evidence. A template is rejected if its smoothed
share of bad labels is high. The tree grows one fork at a time for all hosts at once, from counts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from sensorlake.operators.lookup import join_lookup
from sensorlake.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?<![^/._])\p{XDigit}[\p{XDigit}-]{15,}+(?![^/._])"
_NODE_KEYS = ["host", "template"]
_BRANCH_KEYS = [*_NODE_KEYS, "branch"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """Gives ``verdict`` to the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    Attributes:
        min_urls: A segment that fewer URLs of its node share is variable.
        min_labels: A branch with fewer labels is not known to be like any other.
        max_z: Two branches are alike if their bad shares differ by at most so many standard errors.
        smoothing: Labels of each kind that every template gets in addition to its own.
        reject_at: The smoothed share of bad labels from which a template is rejected.
    """

    min_urls: int = 5
    min_labels: int = 2
    max_z: float = 1.96
    smoothing: float = 1.0
    reject_at: float = 0.8


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block the ``url`` of every page: by the longest rule that fits, or else by its template.

    Of equally long rules a blocking one wins. A null or malformed URL has an empty host and path,
    and is judged with the others of that kind. Repeated rows count and are returned each.

    Args:
        is_bad: A page's label, or null if it has none. Where a rule fits, its verdict is the label.

    Returns:
        ``page_id``, ``host``, ``path``, the name of the ``rule`` or null, ``verdict``, the
        ``template``, in which merged branches bear the name of the best-labelled one, and its ``purity``.
    """
    url = col("url")
    split = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_bad.alias("label"),
    )
    urls = materialize(
        split.withColumns(
            {"rule": _match_longest_rule(rules), "shape": _path_shape(col("path"))}
        )
    )
    labelled = urls.withColumn("label", coalesce(col("rule.verdict") == BLOCK, "label"))
    learned = when(col("purity") >= settings.reject_at, BLOCK).otherwise(ALLOW)
    return join_lookup(
        urls, _infer_templates(labelled, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", learned).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted = concat(lit("."), "host")
    fits = (
        when(
            dotted.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return coalesce(*fits, lit(None).cast("struct<name: string, verdict: string>"))


def _path_shape(path: Column) -> Column:
    """The segments of a path, with wildcards for what is variable by its looks."""
    general = regexp_replace(regexp_replace(path, _IDENTIFIER, "{id}"), r"\d+", "{n}")
    return array_remove(F.split(general, "/"), "")


def _infer_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``template`` and ``purity`` of each ``host`` and ``shape``."""
    leaves = materialize(
        urls.groupBy("host", "shape")
        .agg(
            count("*").alias("urls"),
            count("label").alias("labelled"),
            count_if("label").alias("bad"),
        )
        .withColumns({"template": lit(""), "tail": col("shape")})
    )
    ended = []
    while True:
        leaves = materialize(_descend_to_next_fork(leaves, settings))
        ended.append(leaves.filter(size("tail") == 0).drop("tail"))
        forking = leaves.filter(size("tail") > 0)
        if forking.isEmpty():
            break
        branched = materialize(
            _generalise_rare_branches(
                forking.withColumn("branch", get("tail", 0)), settings
            )
        )
        leaves = (
            join_lookup(
                branched,
                _find_similar_branches(branched, settings),
                _BRANCH_KEYS,
                "left",
            )
            .withColumns(_descent_columns(array(coalesce("merged_into", "branch"))))
            .select(leaves.columns)
        )
    leaves = reduce(DataFrame.unionByName, ended)
    purity = try_divide(
        col("bad") + settings.smoothing, col("labelled") + 2 * settings.smoothing
    )
    purities = _sum_counts(leaves, ["host", "template"]).select(
        "host", "template", purity.alias("purity")
    )
    return join_lookup(leaves.drop(*_COUNT_COLUMNS), purities, ["host", "template"])


def _descend_to_next_fork(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Descend at once through all levels at which a node has a single branch, however many they are."""
    segments = leaves.select(
        *_NODE_KEYS, *_COUNT_COLUMNS, posexplode("tail").alias("level", "branch")
    )
    branch = when(col("urls") >= settings.min_urls, col("branch")).otherwise("*")
    # No segment is empty, so an empty one can mark a fork.
    levels = (
        _sum_counts(segments, [*_BRANCH_KEYS, "level"])
        .groupBy(*_NODE_KEYS, "level")
        .agg(
            when(F.min(branch) == F.max(branch), F.min(branch))
            .otherwise("")
            .alias("branch")
        )
        .groupBy(_NODE_KEYS)
        .agg(
            sort_array(collect_list(struct("level", "branch")))["branch"].alias(
                "levels"
            )
        )
    )
    fork = array_position(array_append("levels", ""), "").cast("int")
    trunks = levels.select(
        *_NODE_KEYS, F.slice("levels", 1, fork - 1).alias("trunk")
    ).filter(size("trunk") > 0)
    passed = F.slice(coalesce("trunk", array()), 1, size("tail"))
    return (
        join_lookup(leaves, trunks, _NODE_KEYS, "left")
        .withColumns(_descent_columns(passed))
        .select(leaves.columns)
    )


def _descent_columns(branches: Column) -> dict[str, Column]:
    """The ``template`` and the ``tail`` that is left of a path after it has taken ``branches``."""
    tail = F.slice("tail", size(branches) + 1, size("tail"))
    return {"template": concat_ws("/", "template", branches), "tail": tail}


def _generalise_rare_branches(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Turn each ``branch`` that few URLs take into the wildcard."""
    common = _sum_counts(leaves, _BRANCH_KEYS).filter(col("urls") >= settings.min_urls)
    marked = join_lookup(
        leaves,
        common.select(*_BRANCH_KEYS, lit(True).alias("common")),
        _BRANCH_KEYS,
        "left",
    )
    rare = col("common").isNull()
    return marked.withColumn("branch", when(rare, "*").otherwise(col("branch"))).drop(
        "common"
    )


def _find_similar_branches(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """The branches that are ``merged_into`` a sibling.

    The mostly bad and the mostly good branches of a node each have a leader, the one with the most
    labels. A branch joins its leader unless a two-proportion test tells them apart.
    """
    side = ["host", "template", "mostly_bad"]
    branches = (
        _sum_counts(leaves, _BRANCH_KEYS)
        .filter(col("labelled") >= max(settings.min_labels, 1))
        .withColumn("mostly_bad", 2 * col("bad") > col("labelled"))
    )
    leaders = branches.groupBy(side).agg(
        F.max(struct("labelled", "bad", "branch")).alias("leader")
    )
    bad = col("bad")
    labelled = col("labelled")
    leader = col("leader")
    pooled = (bad + leader["bad"]) / (labelled + leader["labelled"])
    error = sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / leader["labelled"]))
    return (
        join_lookup(branches, leaders, side)
        .filter(
            F.abs(bad / labelled - leader["bad"] / leader["labelled"])
            <= settings.max_z * error
        )
        .filter(col("branch") != leader["branch"])
        .select(*_BRANCH_KEYS, leader["branch"].alias("merged_into"))
    )


def _sum_counts(leaves: DataFrame, keys: list[str]) -> DataFrame:
    return leaves.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
