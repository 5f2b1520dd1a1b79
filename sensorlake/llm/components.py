"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from sensorlake.operators.lookup import join_lookup
from sensorlake.session import materialize

EDGE_SCHEMA = "node long, root long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to a star forest that links each node to the smallest node in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    Two steps alternate until the graph is a star forest: local contraction of each partition's edges,
    and pointer jumping, which redirects each edge to its root's root. Edges are partitioned by their
    larger endpoint, so a large component stays distributed across all tasks.
    """
    while True:
        edges = materialize(
            edges.repartition("node").mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = join_lookup(edges, parents, ["root"], "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield build_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(partition_batches).columns
            )
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root points to another node."""
    root_assignments = edges.union(edges.select("root", "root"))
    return (
        root_assignments.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
