"""Find connected components in a document graph by local contraction.

Edges are repartitioned across as many tasks as their count requires. Each task finds the components of its own edges,
each node takes the lowest-ranked leader proposed by any task, and the algorithm recurses on the edges between leaders.
Ranks are random, so every iteration removes at least a constant fraction of the nodes, regardless of graph topology.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from wardlight.llm.batches import Batches, map_batches
from wardlight.llm.shingles import mix64
from wardlight.operators.lookup import lookup_join_with_skew_detection
from wardlight.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Given edges (``a``, ``b``), return each connected ``node`` with its component's representative as ``label``."""

    def contract_partition(batches: Batches) -> Batches:
        edge_arrays = [np.column_stack((batch["a"], batch["b"])) for batch in batches]
        if edge_arrays:
            endpoints = np.concatenate(edge_arrays).ravel()
            ranks = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
            ranks, first_indices, local_ids = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = _find_component_roots(len(ranks), *local_ids.reshape(-1, 2).T)
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
            )

    edges = materialize(edges.select("a", "b").filter("a != b"))
    num_tasks = math.ceil(edges.count() / links_per_task)
    if not num_tasks:
        return edges.toDF("node", "label").filter("false")
    candidates = map_batches(
        edges.repartition(num_tasks),
        contract_partition,
        "node bigint, leader bigint, rank bigint",
    )
    leaders = materialize(
        candidates.groupBy("node").agg(min_by("leader", "rank").alias("label"))
    )
    parent_labels = materialize(
        label_components(_contract_edges(edges, leaders), links_per_task, seed + 1)
    )
    return merge_labels(leaders, parent_labels)


def merge_labels(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Replace each label with its parent, if any. ``parent_labels`` must be materialized; any label may be a hot key."""
    merged = lookup_join_with_skew_detection(
        labels, parent_labels.toDF("label", "merged"), "label"
    )
    return merged.withColumn("label", coalesce("merged", "label")).select(
        labels.columns
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map both endpoints to their leaders and deduplicate. The joins may be skewed: one pivot can have most edges."""
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = lookup_join_with_skew_detection(
            contracted,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            "inner",
            counted_in=edges,
        )
    return (
        contracted.selectExpr("leader_a as a", "leader_b as b")
        .filter("a != b")
        .distinct()
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort((roots[src], roots[dst]), axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
