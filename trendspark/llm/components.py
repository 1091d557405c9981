"""Distributed connected components for graphs of any size, without collecting edges on one machine.

Each iteration first contracts edges locally within each task, which resolves most of a near-duplicate graph.
The remaining edges go through a large-star and a small-star step (Kiveris et al., 2014), so even long chains
converge in a logarithmic number of iterations. A high-degree node's edges are never shuffled to a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.hot_keys import skew_join
from trendspark.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000
LINK_SCHEMA = "node bigint, parent bigint"


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node ID in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node to its component root, given undirected edges between ``node`` and ``parent``.

    In the result, ``parent`` is the minimum node ID in the component. The root has no row of its own.
    """
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    edges = edges.filter(F.col("node") != F.col("parent")).select(*endpoints)
    while True:
        edges = materialize(
            _contract_partitions(materialize(edges, "links"), links_per_task),
            "contracted-links",
        )
        nodes = materialize(_min_parents(edges), "linked-nodes")
        if nodes.filter(~F.col("settled")).isEmpty():
            return nodes.select("node", F.col("least").alias("parent"))
        edges = _small_star(_large_star(edges, nodes))


def _contract_partitions(edges: DataFrame, links_per_task: int) -> DataFrame:
    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("node", "parent") for batch in batches]
        )
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        parents = nodes[find_local_roots(*local_ids.reshape(2, -1), len(nodes))]
        return pa.record_batch({"node": nodes, "parent": parents}).filter(
            pa.array(nodes != parents)
        )

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    return edges.coalesce(max(1, math.ceil(edges.count() / links_per_task))).mapInArrow(
        contract, LINK_SCHEMA
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return each non-root node's minimum parent, and whether the node is a leaf with only that parent."""
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    converged = (F.min("parent") == F.max("parent")) & (
        F.count("parent") == F.count("*")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("parent").alias("least"), converged.alias("settled"))
        .dropna(subset="least")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    grandparents = nodes.select(F.col("node").alias("parent"), "least")
    parents = materialize(
        edges.groupBy("parent").count().join(grandparents, "parent", "left"), "parents"
    )
    return skew_join(edges, parents, "parent", "count").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(min_parents, "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )
