"""Distributed connected components for graphs too large for a single task or the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import salted_join
from panelspark.workspace import materialize


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node ``0 .. n_nodes - 1`` of an in-memory graph to the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two non-null integer columns. Two steps alternate, as in the star algorithm of Kiveris
    et al. (2014): edges are partitioned by node and contracted, then each node is pointed at its root's root.
    A root's edges are never shuffled into a single task, so components can be of any size. Each iteration is
    materialised to shared storage, and the iteration count is logarithmic in the length of the longest path.
    """
    edges = _contract_partition_edges(edges.toDF("node", "root"))
    while True:
        edges = materialize(_contract_partition_edges(edges.repartition("node")))
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = salted_join(edges, parents, ["root"], "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _contract_partition_edges(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one edge per non-root node, to the smallest node in its local component."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["node"], batch["root"]], dtype=np.int64)
            for batch in batches
        ]
        if endpoints:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = nodes[
                find_component_roots(len(nodes), *node_indices.reshape(2, -1))
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    return edges.mapInArrow(contract_partition, "node long, root long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent and no root has a parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0
