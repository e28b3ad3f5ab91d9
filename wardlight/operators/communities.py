"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Each community is then contracted
into one node, and the process repeats on the smaller graph. Modularity discounts the edge weight expected from
degree alone, so a hub does not merge everything into one community.

Moves that individually improve modularity can reduce it when applied together. A sweep is therefore accepted only if
modularity increases, and fewer nodes move at once after a rejected sweep. Sweeps and levels stop on convergence.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlight.operators.combine import composite_key, union_all
from wardlight.operators.components import relabel_edges
from wardlight.operators.lookup import lookup_join_with_skew_detection
from wardlight.session import get_shuffle_partitions
from wardlight.sources.scratch import IterationCheckpoint, materialize, temporary_tables

log = logging.getLogger(__name__)


def communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign each ``node`` of undirected ``edges`` (a, b, weight) to a ``community``, identified by one of its nodes.

    A modularity gain of at most ``tolerance`` counts as no improvement. Weights should be integers so that their
    sums are exact and the result is deterministic.
    """
    spark = edges.sparkSession
    graph_checkpoint = IterationCheckpoint(spark)
    members_checkpoint = IterationCheckpoint(spark)
    members = None
    arcs = edges.selectExpr("stack(2, a, b, b, a) as (a, b)", "weight")
    for level in count():
        arcs = graph_checkpoint.replace(
            arcs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
        with temporary_tables(spark) as retain, _partition_edges_by_target(
            arcs
        ) as non_loop_arcs:
            assignments, gain = _assign_communities(
                arcs, non_loop_arcs, level, tolerance
            )
            assignments = retain(assignments)
        if members:
            merged = lookup_join_with_skew_detection(
                members, assignments.toDF("community", "merged"), "community", "inner"
            )
            members = members_checkpoint.replace(
                merged.selectExpr("node", "merged as community")
            )
        else:
            members = assignments
        if gain <= tolerance:
            return members
        arcs = relabel_edges(arcs, assignments)


@contextmanager
def _partition_edges_by_target(arcs: DataFrame) -> Iterator[DataFrame]:
    """Yield the arcs without self-loops, partitioned by ``b`` and cached for all sweeps of a level."""
    non_loop_arcs = (
        arcs.filter("a != b")
        .repartition(get_shuffle_partitions(arcs.sparkSession), "b")
        .sortWithinPartitions("b")
        .persist()
    )
    try:
        yield non_loop_arcs
    finally:
        non_loop_arcs.unpersist()


def _assign_communities(
    arcs: DataFrame, non_loop_arcs: DataFrame, level: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run one Louvain level and return each node's community and the modularity gain over singleton communities."""
    degree_aggs = F.sum("weight").alias("degree"), expr(
        "sum(if(a = b, weight, 0)) as loop"
    )
    degrees = materialize(arcs.groupBy(col("a").alias("node")).agg(*degree_aggs))
    total_degree, self_loop_weight = degrees.agg(F.sum("degree"), F.sum("loop")).first()
    total_degree = total_degree or 1
    self_loop_weight = self_loop_weight or 0
    best_checkpoint = IterationCheckpoint(arcs.sparkSession)
    trial_checkpoint = IterationCheckpoint(arcs.sparkSession)
    singletons = degrees.selectExpr("node", "degree", "node as community", "0D as hope")
    members = best_checkpoint.replace(
        _with_candidate_moves(non_loop_arcs, singletons, total_degree, level)
    )
    initial_modularity = modularity = _compute_modularity(
        members, self_loop_weight, total_degree
    )[0]
    sample_modulus, stalled_sweeps = 1, 0
    for sweep in count():
        trial = trial_checkpoint.replace(
            _with_candidate_moves(
                non_loop_arcs,
                _move_nodes(members, sweep, sample_modulus),
                total_degree,
                level,
            )
        )
        trial_modularity, expected_gain = _compute_modularity(
            trial, self_loop_weight, total_degree
        )
        gain = trial_modularity - modularity
        if gain > 0:
            members, modularity, best_checkpoint, trial_checkpoint = (
                trial,
                trial_modularity,
                trial_checkpoint,
                best_checkpoint,
            )
            log.debug("Level %d, sweep %d: modularity %f", level, sweep, modularity)
        if gain <= 0 and expected_gain > tolerance:
            sample_modulus *= 2
            continue
        stalled_sweeps = 0 if gain > tolerance else stalled_sweeps + 1
        if stalled_sweeps == 2:
            return members.select("node", "community"), modularity - initial_modularity


def _compute_modularity(
    members: DataFrame, self_loop_weight: int, total_degree: int
) -> tuple[float, float]:
    """Return an assignment's modularity and its expected gain, the sum of each move's gain in isolation."""
    volumes = members.groupBy("community").agg(
        *(F.sum(name).alias(name) for name in ("inside", "degree", "hope"))
    )
    squared_degree_expr = (
        "cast(degree as decimal(19,0)) * cast(degree as decimal(18,0))"
    )
    totals = volumes.select(
        F.sum("inside") + self_loop_weight,
        expr(f"sum({squared_degree_expr})"),
        F.sum("hope"),
    ).first()
    internal_weight, squared_degree_sum, expected_gain = (
        float(value or 0) for value in totals
    )
    return (
        internal_weight / total_degree - squared_degree_sum / total_degree**2,
        2 * expected_gain / total_degree,
    )


def _move_nodes(members: DataFrame, sweep: int, sample_modulus: int) -> DataFrame:
    """Move one in ``sample_modulus`` nodes to its best community. ``hope`` is the move's weight gain in isolation.

    Two nodes that select each other's community would oscillate indefinitely. To prevent this, communities are
    ordered by hash, and sweeps alternate between allowing only moves down that order and only moves up.
    """
    direction = "up" if sweep % 2 else "down"
    is_sampled = f"xxhash64({sweep}, node) % {sample_modulus} = 0"
    return members.selectExpr(
        "node",
        "degree",
        f"if({is_sampled}, {direction}, community) as community",
        f"if({is_sampled}, hope_{direction}, 0D) as hope",
    )


def _with_candidate_moves(
    non_loop_arcs: DataFrame, members: DataFrame, total_degree: int, level: int
) -> DataFrame:
    """Add each node's intra-community weight (``inside``) and best ``up`` and ``down`` moves with their expected gains.

    A single pass over the arcs both scores the assignment and prepares the next sweep. Sort-merge joins are
    hinted because a broadcast would send all nodes through the driver on every sweep.
    """
    volumes = (
        members.groupBy(composite_key("community"))
        .agg(F.sum("degree").alias("volume"))
        .select("key.*", "volume")
    )
    node_communities = members.selectExpr("node as b", "community").join(
        volumes.hint("merge"), "community"
    )
    neighbour_weights = non_loop_arcs.join(
        node_communities.hint("merge"), "b"
    ).selectExpr("a as node", "community", "volume", "weight")
    current_communities = node_communities.selectExpr(
        "b as node", "community", "volume", "0L as weight"
    )
    gain_expr = f"weight - degree / {total_degree} * (volume - if(community = current, degree, 0))"
    move_exprs = []
    for direction, comparator in {"up": ">", "down": "<"}.items():
        is_allowed = f"stays or xxhash64({level}, community) {comparator} xxhash64({level}, current)"
        move_exprs.append(
            f"max(if({is_allowed}, struct(gain, stays, community), null)).community as {direction}"
        )
        move_exprs.append(
            f"max(if({is_allowed}, gain, null)) - max(if(stays, gain, null)) as hope_{direction}"
        )
    return (
        union_all([neighbour_weights, current_communities])
        .repartition("node")
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("weight"))
        .join(members.withColumnRenamed("community", "current").hint("merge"), "node")
        .selectExpr("*", f"{gain_expr} as gain", "community = current as stays")
        .groupBy("node", "degree", "current")
        .agg(
            F.max("hope").alias("hope"),
            expr("max(if(stays, weight, null)) as inside"),
            *map(expr, move_exprs),
        )
        .withColumnRenamed("current", "community")
    )
