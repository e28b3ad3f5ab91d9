"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into the neighbour with the lowest hash. The graph shrinks by a constant
factor per iteration regardless of topology, so a long chain takes logarithmic time, and fully contracted components
drop out. Neighbours are only ever aggregated, and joins on a hub or a giant component are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from wardlight.operators.lookup import lookup_join, lookup_join_with_skew_detection
from wardlight.sources.scratch import IterationCheckpoint, materialize, temporary_tables


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the lowest ``node`` in each member's component) and ``size`` (its member count).

    Several members may share a ``node``. ``edges`` are undirected, with the columns ``a`` and ``b``.
    """
    with temporary_tables(edges.sparkSession) as retain:
        roots = retain(_find_roots(edges))
    return assign_component_ids(members, roots)


def assign_component_ids(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` and ``size`` from materialized (node, label) rows. An unlabelled node is its own component."""
    labelled = materialize(
        lookup_join_with_skew_detection(
            members, labels.toDF("node", "label"), "node"
        ).withColumn("label", coalesce("label", "node"))
    )
    component_stats = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labelled, component_stats, "label", "inner", uses="size").drop(
        "label"
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints ``a`` and ``b`` with their labels from (node, label) rows. Expects materialized inputs."""
    relabelled = edges
    for endpoint in ("a", "b"):
        joined = lookup_join_with_skew_detection(
            relabelled,
            labels.toDF(endpoint, "label"),
            endpoint,
            "inner",
            counted_in=edges,
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return relabelled


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to a representative root node shared by its whole component."""
    parent_mappings: list[DataFrame] = []
    graph_checkpoint = IterationCheckpoint(edges.sparkSession)
    edges = graph_checkpoint.replace(_normalize_edges(edges))
    while not edges.isEmpty():
        seed = len(parent_mappings)
        parents = materialize(
            edges.selectExpr(
                "explode(array(a, b)) as node",
                f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) as leader",
            )
            .groupBy("node")
            .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) as leader"))
        )
        parent_mappings.append(parents)
        edges = graph_checkpoint.replace(
            _normalize_edges(relabel_edges(edges, parents))
        )

    roots = edges.toDF("node", "root").filter("false")
    roots_checkpoint = IterationCheckpoint(edges.sparkSession)
    for parents in reversed(parent_mappings):
        resolved = lookup_join_with_skew_detection(
            parents, roots.toDF("leader", "root"), "leader"
        )
        roots = roots_checkpoint.replace(
            resolved.selectExpr("node", "coalesce(root, leader) as root")
        )
    return roots
