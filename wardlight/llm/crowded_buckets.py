"""Find the edges that pivot comparison misses: those between non-pivot bucket members in different components.

These buckets can be huge, so their candidate pairs are never enumerated.

- Most arise because many documents share a passage. A document can be similar to one in another component only if
  nearly all its shingles occur outside its own component, so counting shingles prunes the others with no false
  negatives.
- The rest are families of texts just below the similarity threshold. They are sorted by family and packed into
  blocks of bounded size. Each pair of blocks that share a bucket (a tile) is processed in one task, which compares
  signatures, then full shingle sets, and returns only the edges that merge components. Members of a bucket's largest
  component are never compared with each other.

The cost is quadratic only in the number of near-threshold texts in one family that no earlier edge has connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from wardlight.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from wardlight.llm.shingles import TEXT_BATCH_BYTES, compute_shingle_sets
from wardlight.llm.similarity import JaccardSimilarity
from wardlight.operators.lookup import lookup_join, lookup_join_materialized
from wardlight.operators.ordered import running_sum, with_window_columns
from wardlight.sources.scratch import materialize

BLOCK_BYTES_SETTING = "spark.wardlight.comparisonBlockBytes"
_DEFAULT_BLOCK_BYTES = 2 << 20

# Every text counts as at least this many bytes, which caps the number of documents per block.
_MIN_TEXT_BYTES = 2048


def find_remaining_edges(
    members: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return enough edges between component labels ``a`` and ``b`` to connect all similar nodes that share a bucket.

    ``members`` comes from ``find_shared_buckets``, ``labels`` from the pivot edges, and ``texts`` has each member's
    ``node``, ``text``, ``n_shingles`` and ``signature``.
    """
    unresolved = materialize(_find_unresolved_members(members, labels))
    node_families = unresolved.groupBy("node", "label").agg(
        F.max(struct("size", "main"))["main"].alias("family")
    )
    candidates = materialize(lookup_join(texts, node_families, "node", "inner"))
    blocks = materialize(
        _assign_blocks(_filter_by_shingle_overlap(candidates, similarity))
    )
    candidate_blocks = lookup_join(
        candidates,
        _find_candidate_blocks(
            lookup_join_materialized(unresolved, blocks, "node", "inner")
        ),
        "node",
        "inner",
    )
    tiles = candidate_blocks.select("*", explode("partners").alias("partner")).select(
        "label",
        "signature",
        "text",
        "block",
        sort_array(array("block", "partner")).alias("tile"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(_find_edges_in_tile(tile, similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return tiles.groupBy("tile").applyInArrow(compare_tile, "a bigint, b bigint")


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of multi-label buckets, with their ``label`` and the bucket's most common label, ``main``."""
    large_bucket_members = members.filter("size > 2")
    labelled = lookup_join_materialized(
        large_bucket_members, labels, "node"
    ).withColumn("label", coalesce("label", "node"))
    multi_label_buckets = (
        labelled.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "label")).alias("commonest"),
            F.sum("count").alias("size"),
        )
        .filter("commonest.count < size")
        .select("key", "size", col("commonest.label").alias("main"))
    )
    return lookup_join(
        labelled.select("key", "node", "label"),
        multi_label_buckets,
        "key",
        "inner",
        uses="size",
    )


def _filter_by_shingle_overlap(
    candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the candidates that share enough shingles with the union of all candidates in other components."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, TEXT_BATCH_BYTES // 2):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            repeated_rows = batch.select(["node", "label"]).take(
                np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
            )
            yield repeated_rows.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    texts = candidates.select("node", "label", "text")
    shingles = map_batches(
        texts, explode_shingles, "node bigint, label bigint, shingle bigint"
    )
    cross_component_shingles = (
        shingles.groupBy("shingle")
        .agg(
            (F.min("label") < F.max("label")).alias("several"), count("*").alias("uses")
        )
        .filter("several")
        .drop("several")
    )
    overlap_counts = (
        lookup_join(
            shingles, cross_component_shingles, "shingle", "left_semi", uses="uses"
        )
        .groupBy("node")
        .count()
    )
    return lookup_join(candidates, overlap_counts, "node", "inner").filter(
        similarity.is_enough(col("count"), col("n_shingles"))
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each node to a ``block`` by cumulative text size."""
    block_bytes = int(
        candidates.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES))
    )
    weight = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))
    weighted = materialize(
        candidates.select("family", "label", "node", weight.alias("weight"))
    )
    with_offsets = with_window_columns(
        weighted,
        [],
        ["family", "label", "node"],
        {"before": running_sum("weight", include_own=False)},
    )
    return with_offsets.selectExpr("node", f"before div {block_bytes} as block")


def _find_candidate_blocks(members: DataFrame) -> DataFrame:
    """Return each node's ``block`` and ``partners``, the blocks that may contain a node it must be compared with."""
    is_outside_main = col("label") != col("main")
    bucket_blocks = members.groupBy("key").agg(
        collect_set("block").alias("all_blocks"),
        collect_set(when(is_outside_main, col("block"))).alias("outside_blocks"),
        count("*").alias("uses"),
    )
    partner_blocks = collect_set(
        when(is_outside_main, col("all_blocks")).otherwise(col("outside_blocks"))
    )
    return (
        lookup_join(
            members,
            bucket_blocks.filter("uses > 1 and size(outside_blocks) > 0"),
            "key",
            "inner",
            uses="uses",
        )
        .groupBy("node", "block")
        .agg(array_distinct(flatten(partner_blocks)).alias("partners"))
    )


def _find_edges_in_tile(
    tile: pa.Table, similarity: JaccardSimilarity
) -> list[tuple[int, int]]:
    """Compare the nodes of a tile's two blocks, which may be the same, and return the edges that merge components."""
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.array(list(map(len, shingle_sets)))
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])

    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    left_rows = np.flatnonzero(blocks == blocks.min())
    right_rows = np.flatnonzero(blocks == blocks.max())
    signatures = (
        tile["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shingle_sets), -1)
    )
    candidate_mask = similarity.index.near_matrix(
        signatures[left_rows], signatures[right_rows]
    )
    candidate_mask &= similarity.allows_sizes(sizes[left_rows, None], sizes[right_rows])

    edges = []
    in_set = np.zeros(len(unique_shingles), bool)
    for node, is_candidate in zip(
        left_rows,
        np.triu(candidate_mask) if blocks.min() == blocks.max() else candidate_mask,
    ):
        candidates = right_rows[is_candidate & (labels[right_rows] != labels[node])]
        if len(candidates):
            in_set[shingle_sets[node]] = True
            is_shared = in_set[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_set[shingle_sets[node]] = False
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        similarity.holds(
                            intersection_sizes, sizes[node], sizes[candidates]
                        )
                    ]
                ]
            )
            edges += [(labels[node], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[node]
    return edges
