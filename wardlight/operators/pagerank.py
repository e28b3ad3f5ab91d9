"""Weighted PageRank with a guaranteed bound on the relative error of every score.

Solves ``y = (1 - d) + d P y`` and normalizes ``y`` to sum to 1, which is equivalent to redistributing the scores
of dangling nodes uniformly. The inverse of ``I - d P`` is non-negative, so once every residual is at most
``e (1 - d)``, the relative error of every ``y`` is at most ``e``.

Iterations run in short blocks. After each block, reduced rank extrapolation combines its iterates into the
estimate with the smallest residual, which more than halves the number of passes over the edges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlight.operators.combine import union_all
from wardlight.sources.scratch import IterationCheckpoint, materialize

_STEPS_PER_BLOCK = 5

# To avoid join skew, a high-degree node's outgoing edges are salted into shards of about this size,
# and its score is replicated to each shard.
_EDGES_PER_SHARD = 4096

_DELTA_EXPRS = [f"(y{step + 1} - y{step})" for step in range(_STEPS_PER_BLOCK)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the ``score`` of each ``node`` with a relative error of at most ``tolerance``. Scores sum to 1.

    ``edges`` are directed from node ``a`` to node ``b`` and must have a positive ``weight``.
    """
    if not 0 < damping < 1 or tolerance < 1e-8:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be at least 1e-8"
        )
    node_shards, transitions = _build_transition_edges(
        nodes, materialize(edges), damping
    )
    estimate = node_shards.selectExpr("node", "shards", "1D as y0")
    # Normalizing the scores can double the relative error.
    residual_threshold = (1 - damping) * tolerance / (2 + tolerance)
    residual = float("inf")
    checkpoint = IterationCheckpoint(nodes.sparkSession)
    while residual > residual_threshold:
        for step in range(_STEPS_PER_BLOCK):
            estimate = _run_iteration(estimate, transitions, step, damping)
        estimate, residual = _extrapolate(checkpoint.replace(estimate))
    return estimate.select(
        "node", (col("y0") / estimate.agg(F.sum("y0")).scalar()).alias("score")
    )


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their shard counts, and the edges with their damped transition probabilities.

    Every node also gets a self-loop with a null ``share``, which carries its previous iterates forward.
    """
    node_shards = materialize(
        union_all([nodes.select("node"), edges.selectExpr("a as node", "weight")])
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            expr(f"count(weight) div {_EDGES_PER_SHARD} + 1 as shards"),
        )
    )
    out_edges = edges.join(node_shards, col("a") == col("node")).selectExpr(
        "node",
        "pmod(xxhash64(b), shards) as shard",
        "b as receiver",
        f"{damping}D * weight / sent as share",
    )
    return node_shards, materialize(
        union_all(
            [
                out_edges,
                node_shards.selectExpr("node", "0L as shard", "node as receiver"),
            ]
        )
    )


def _run_iteration(
    iterates: DataFrame, transitions: DataFrame, step: int, damping: float
) -> DataFrame:
    state_columns = [column for column in iterates.columns if column != "node"]
    return (
        iterates.selectExpr("*", "explode(sequence(0L, shards - 1)) as shard")
        .join(transitions, ["node", "shard"])
        .groupBy(col("receiver").alias("node"))
        .agg(
            *(
                expr(f"max(if(share is null, {column}, null)) as {column}")
                for column in state_columns
            ),
            expr(f"{1 - damping}D + coalesce(sum(y{step} * share), 0) as y{step + 1}"),
        )
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the better of the last iterate and the extrapolated estimate, with its maximum residual."""
    inner_products = iterates.selectExpr(
        *(f"coalesce(sum({u} * {v}), 0)" for u in _DELTA_EXPRS for v in _DELTA_EXPRS)
    ).first()
    gram = np.array(inner_products).reshape(_STEPS_PER_BLOCK, _STEPS_PER_BLOCK)
    scale = np.sqrt(np.diag(gram)) + 1e-100
    coeffs = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-12 * np.eye(_STEPS_PER_BLOCK), 1 / scale
        )
        / scale
    )
    candidates = [np.eye(_STEPS_PER_BLOCK)[-1], coeffs / coeffs.sum()]

    def weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
        return " + ".join(
            f"{float(weight)}D * {term}" for weight, term in zip(weights, terms)
        )

    residuals = [
        f"abs({weighted_sum_sql(weights, _DELTA_EXPRS)})" for weights in candidates
    ]
    norms = iterates.selectExpr(
        *(f"array(coalesce(sum({r}), 0), coalesce(max({r}), 0))" for r in residuals)
    ).first()
    # Plain iterations always reduce the L1 norm of the residual, so selecting by that norm guarantees convergence.
    best_index = norms.index(min(norms))
    estimate_sql = weighted_sum_sql(
        candidates[best_index], [f"y{step + 1}" for step in range(_STEPS_PER_BLOCK)]
    )
    return (
        iterates.selectExpr("node", "shards", f"{estimate_sql} as y0"),
        norms[best_index][1],
    )
