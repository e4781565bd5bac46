"""Connected components using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from metricrank.operators.skew import lookup_join
from metricrank.runtime import scratch_table

LINKS_PER_TASK = 1_000_000
LINKS_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's smallest node.

    ``edges`` has the same two columns, is treated as undirected, and is read twice. Each iteration
    splits the edges into partitions of bounded size and contracts each partition to star graphs.
    A node then has at most one edge per partition, whatever its original degree, so later
    iterations can partition by node. Between iterations, pointer jumping redirects each edge to
    its root's root, which halves path lengths.
    """
    partition_cols = ["node", "root"]
    n_edges = edges.count()
    while n_edges > links_per_task:
        stars = _contract_to_stars(
            edges.repartition(math.ceil(n_edges / links_per_task), *partition_cols)
        )
        parents = scratch_table(
            stars.groupBy("node")
            .agg(F.min("root").alias("parent"), count("*").alias("n_roots"))
            .withColumnRenamed("node", "root")
        )
        with_parents = lookup_join(stars, parents.drop("n_roots"), ["root"], "left")
        if (
            parents.filter("n_roots > 1").isEmpty()
            and with_parents.filter("parent IS NOT NULL").isEmpty()
        ):
            return stars
        edges = with_parents.selectExpr("node", "coalesce(parent, root) AS root")
        partition_cols, n_edges = ["node"], stars.count()
    return _contract_to_stars(edges.repartition(1))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes ``0`` to ``n_nodes - 1`` to the smallest node in their component with union-find."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
        if endpoints:
            nodes, node_indices = np.unique(
                np.hstack(endpoints).ravel(), return_inverse=True
            )
            roots = nodes[
                find_component_roots(len(nodes), *node_indices.reshape(2, -1))
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    return scratch_table(edges.mapInArrow(contract_partition, LINKS_SCHEMA))
