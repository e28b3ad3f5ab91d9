"""Cluster documents with similar word shingle sets, using MinHash and a multi-index Hamming join.

1. Documents with identical sets collapse into one node, so exact duplicates add no further cost.
2. Each node gets a signature of 16-bit MinHash values, and the multi-index ensures that any two nodes with close
   signatures share at least one bucket.
3. Each bucket member is compared with the bucket's pivot: first by signature, then by full set. This is linear in
   the size of a near-duplicate cluster and resolves most buckets.
4. Buckets whose members still span several components are resolved exactly in ``crowded_buckets``.

Every edge is verified against the full sets. A false negative occurs only if a pair's signatures are too far apart by
chance, which affects fewer than one pair in 100,000 at the threshold, and far fewer above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from wardlight.llm.batches import (
    Batches,
    map_batches,
    small_batches,
    slice_batches_by_bytes,
)
from wardlight.llm.crowded_buckets import find_remaining_edges
from wardlight.llm.documents import row_key, text_or_empty, join_findings
from wardlight.llm.hamming_index import find_shared_buckets
from wardlight.llm.linking import label_components, merge_labels
from wardlight.llm.shingles import (
    TEXT_BATCH_BYTES,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from wardlight.llm.similarity import JaccardSimilarity
from wardlight.operators.lookup import lookup_join, lookup_join_with_skew_detection
from wardlight.sources.scratch import materialize, temporary_tables


def group_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's lowest id) and ``kept``.

    A document is kept if its id equals the component id. A null or wordless text has no shingles and matches nothing.
    Duplicate rows get the same result. The component id is null only if the component has no non-null id.
    """
    component_id = col("keeper.doc_id")
    return _find_representatives(docs, similarity).select(
        "row_key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row_key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each component's lowest-id row with all its columns, exactly once even if that row is duplicated."""
    duplicate_keys = materialize(
        _find_representatives(docs, similarity)
        .groupBy("row_key", (col("row_key") == col("keeper")).alias("stays"))
        .count()
        .filter("count > 1 or not stays")
    )
    unique_docs = join_findings(
        docs, duplicate_keys.select("row_key"), row_key(), "left_anti"
    ).select("doc.*")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    duplicated_docs = join_findings(
        docs, duplicate_keys.filter("stays").select("row_key"), row_key(), "left_semi"
    )
    return unique_docs.union(
        duplicated_docs.dropDuplicates(["row_key"]).select("doc.*")
    )


def _find_representatives(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, and the key of its component's representative (``keeper``)."""
    nulls_last_order = struct(isnull("row_key.doc_id"), "row_key")
    with temporary_tables(docs.sparkSession) as persist_result, small_batches(
        docs.sparkSession
    ):
        sketches = materialize(_compute_sketches(docs, similarity))
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(
                min_by("row_key", nulls_last_order).alias("row_key"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        bucket_members = materialize(find_shared_buckets(nodes, similarity.index))
        texts = materialize(
            _get_node_texts(
                nodes.join(bucket_members.select("node").distinct(), "node"), docs
            )
        )
        labels = materialize(
            label_components(_link_to_pivots(bucket_members, texts, similarity))
        )
        parent_labels = materialize(
            label_components(
                find_remaining_edges(bucket_members, labels, texts, similarity)
            )
        )

        initial_labels = nodes.select(
            "digest", "row_key", "copies", col("node").alias("label")
        )
        labelled_nodes = materialize(
            merge_labels(merge_labels(initial_labels, labels), parent_labels)
        )
        components = labelled_nodes.groupBy("label").agg(
            min_by("row_key", nulls_last_order).alias("keeper"),
            count("*").alias("nodes"),
            F.sum("copies").alias("rows"),
        )
        clustered_nodes = lookup_join(
            labelled_nodes,
            components.filter("rows > 1"),
            "label",
            "inner",
            uses="nodes",
        )
        assignments = lookup_join(
            sketches,
            clustered_nodes.select("digest", "keeper", "copies"),
            "digest",
            uses="copies",
        )
        return persist_result(
            assignments.select(
                "row_key", "n_shingles", coalesce("keeper", "row_key").alias("keeper")
            )
        )


def _compute_sketches(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's ``n_shingles``, MinHash ``signature``, and a 128-bit ``digest`` of its shingle set."""
    signature_length = similarity.index.length

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, TEXT_BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            minhashes = compute_minhash_signatures(
                shingle_sets, signature_length
            ).ravel()
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "signature": pa.ListArray.from_arrays(
                        np.arange(0, len(minhashes) + 1, signature_length), minhashes
                    ),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                }
            )

    texts = docs.select(row_key(), text_or_empty().alias("text"))
    sketches = map_batches(
        texts,
        sketch_batches,
        "n_shingles bigint, signature array<smallint>, digest binary",
        keep="row_key",
    )
    # Empty sets never match in the join, but a shared digest would still skew one partition, so salt it by row key.
    salted_digest = xxhash64("row_key").cast("string").cast("binary")
    return sketches.withColumn(
        "digest", when(col("n_shingles") > 0, col("digest")).otherwise(salted_digest)
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one text per node, along with its ``n_shingles`` and ``signature``."""
    keyed_texts = docs.select(row_key(), text_or_empty().alias("text"))
    texts = (
        lookup_join(keyed_texts, nodes.select("row_key", "node"), "row_key", "inner")
        .select("node", "text")
        .distinct()
    )
    return texts.join(nodes.select("node", "n_shingles", "signature"), "node")


def _link_to_pivots(
    bucket_members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, TEXT_BATCH_BYTES // 2):
            shingle_sets = (
                compute_shingle_sets(batch[column], similarity.shingle_words)
                for column in ("text", "pivot_text")
            )
            matches = batch.filter(
                pa.array(
                    [similarity.holds_between(*pair) for pair in zip(*shingle_sets)]
                )
            )
            yield pa.record_batch({"a": matches["node"], "b": matches["pivot"]})

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        nodes = texts.select("node", *columns)
        pivots = nodes.toDF("pivot", *(f"pivot_{name}" for name in columns))
        # All near-duplicates of a text share one pivot. Broadcast hot pivots so the pairs stay spread across tasks.
        return lookup_join_with_skew_detection(
            pairs.join(nodes, "node"), pivots, "pivot", "inner", counted_in=pairs
        )

    candidate_pairs = materialize(
        bucket_members.filter("node != pivot").select("node", "pivot").distinct()
    )
    filtered_pairs = materialize(
        join_pair_columns(candidate_pairs, "n_shingles", "signature")
        .filter(similarity.allows_sizes(col("n_shingles"), col("pivot_n_shingles")))
        .filter(similarity.index.is_near(col("signature"), col("pivot_signature")))
        .select("node", "pivot")
    )
    return map_batches(
        join_pair_columns(filtered_pairs, "text"), verify_pairs, "a bigint, b bigint"
    )
