"""Distributed connected components."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rowcask.llm.arrays import mix64, sorted_distinct
from rowcask.llm.tasks import prepare_executors
from rowcask.operators.keyed import lookup_join
from rowcask.storage.workspace import materialize, materialize_observed

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with a representative node of its connected component.

    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew. Each task
    contracts every local component to a single root. Roots assigned to the same node by different
    tasks are connected, and form the smaller graph for the next level. Roots are chosen
    pseudorandomly so that even a long chain shrinks by a fraction of its size at each level.

    Args:
        edges_df: Edges with non-null integer columns ``node`` and ``other``.
        edges_per_task: Target number of edges each task holds in memory.

    Returns:
        A DataFrame with ``node`` and ``component``, one row per node that has an edge.
    """
    prepare_executors(edges_df.sparkSession)
    levels, n_edges = [], edges_df.count()
    while n_edges or not levels:
        n_partitions = max(1, math.ceil(n_edges / edges_per_task))
        partitioned_df = edges_df.repartitionById(
            n_partitions, pmod(F.hash("node", "other"), lit(n_partitions))
        )
        roots_df = partitioned_df.mapInArrow(
            partial(_contract_edges, seed=len(levels)), "node bigint, root bigint"
        )
        # Each node has at most one row per task, which bounds the window size.
        components_df = roots_df.selectExpr(
            "*", "min(root) OVER (PARTITION BY node) AS component"
        )
        components_df, metrics = materialize_observed(
            components_df, n_edges="count_if(root <> component)"
        )
        levels.append(
            components_df.where("root = component")
            .select("node", "component")
            .distinct()
        )
        edges_df = components_df.where("root <> component").selectExpr(
            "root AS node", "component AS other"
        )
        n_edges = metrics["n_edges"]

    labels_df = levels.pop()
    for level_df in reversed(levels):
        parent_labels_df = labels_df.selectExpr(
            "node AS component", "component AS merged"
        )
        joined_df = lookup_join(
            level_df, parent_labels_df, ["component"], ["node"], "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return labels_df


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the root of its partition-local component."""
    endpoints = [
        np.stack([batch["node"], batch["other"]]).astype(np.int64) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1)
    nodes = sorted_distinct(endpoints.ravel())
    permutation = np.argsort(mix64(mix64(nodes) + np.uint64(seed)))
    src, dst = np.argsort(permutation)[np.searchsorted(nodes, endpoints)]
    nodes = nodes[permutation]

    parents = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})
