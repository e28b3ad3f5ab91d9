import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_lowercase,
    generate_text,
    read_rows,
)
from tests.support import rows, settings
from wardlight.llm import queries
from wardlight.llm.crowded_buckets import BLOCK_BYTES_SETTING, find_remaining_edges
from wardlight.llm.hamming_index import MultiIndex
from wardlight.llm.linking import label_components
from wardlight.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardlight.llm.shingles import compute_shingle_sets, compute_minhash_signatures
from wardlight.llm.similarity import JaccardSimilarity


def reference_duplicate_groups(corpus, shingle_size):
    tokenized_docs = [tokenize_lowercase(row[1]) for row in corpus]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized_docs
    ]
    groups = [{i} for i in range(len(corpus))]
    for i, j in combinations(range(len(corpus)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({corpus[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(corpus, shingle_sets, min_ids)
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 3, 0), MultiIndex(3, 3, 1), MultiIndex(2, 4, 2)]
)
def test_signatures_within_max_distance_share_a_key(index):
    for changed_positions in combinations(range(index.length), index.max_distance):
        pair = np.tile(np.arange(index.length, dtype=np.int16), (2, 1))
        pair[1, list(changed_positions)] = -7
        assert set.intersection(*map(set, index.keys(pair)))
        assert index.near_matrix(pair, pair).all()


def test_signature_distances_follow_binomial_distribution_assumed_by_index():
    index = JaccardSimilarity().index
    tokenized_docs = [generate_text(100, seed).split() for seed in range(2000)]
    left, right = (
        compute_minhash_signatures(
            compute_shingle_sets(
                pa.array([" ".join(tokens[span]) for tokens in tokenized_docs]), 1
            ),
            index.length,
        )
        for span in (slice(90), slice(10, None))
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.length, rel=0.02)
    assert distances.var() == pytest.approx(0.2 * 0.8 * index.length, rel=0.1)
    assert distances.max() <= index.max_distance


def test_handles_clusters_chains_shared_passages_and_edge_case_rows(spark, as_if_large):
    chain_words = generate_text(400, "chain").split()
    passage = generate_text(60, "passage")
    boundary_words = generate_text(54, "edge").split()
    texts = [
        apply_random_edits(generate_text(100, "family"), 1 + seed % 3, seed)
        for seed in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(100, "loose family"), 2, seed)
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(seed % 30, seed)}" for seed in range(60)]
    texts += (
        [" ".join(boundary_words[:length]) for length in (54, 44, 35)]
        + ["Many copies"] * 50
        + ["many  COPIES\n", "many"]
    )
    random.Random(1).shuffle(texts)
    corpus = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    with settings(spark, {BLOCK_BYTES_SETTING: "100000"}):
        assert rows(
            group_near_duplicates(documents(spark, corpus))
        ) == reference_duplicate_groups(corpus, 5)


def test_finds_edge_between_non_pivot_members(spark):
    similarity = JaccardSimilarity()
    page = generate_text(200, 1)
    texts = [
        generate_text(200, 2),
        page,
        *(apply_random_edits(page, 6, seed) for seed in range(6)),
        apply_random_edits(page, 1, 0),
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), similarity.shingle_words)
    nodes = zip(
        range(len(texts)),
        texts,
        map(len, shingle_sets),
        compute_minhash_signatures(shingle_sets, similarity.index.length).tolist(),
    )
    nodes_df = spark.createDataFrame(
        list(nodes),
        "node long, text string, n_shingles long, signature array<smallint>",
    )
    members_df = nodes_df.selectExpr("0L as key", "node", f"{len(texts)}L as size")
    with settings(spark, {BLOCK_BYTES_SETTING: "5000"}):
        edges_df = find_remaining_edges(
            members_df,
            spark.createDataFrame([], "node long, label long"),
            nodes_df,
            similarity,
        )
        assert [sorted(edge) for edge in rows(edges_df)] == [[1, 8]]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    long_text = generate_text(150_000, 1)
    docs = documents(
        spark,
        [
            (2, long_text),
            (1, apply_random_edits(long_text, 500, 1)),
            (None, long_text),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        1,
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
        None,
    ]


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1001 + leaf) for leaf in range(100)
    ]
    edges += [(-5, -6), (7, 7)]
    components = defaultdict(list)
    for node, label in rows(
        label_components(
            spark.createDataFrame(edges, "a long, b long"), links_per_task=100
        )
    ):
        components[label].append(node)
    assert sorted(components.values()) == [
        [-6, -5],
        list(range(301)),
        list(range(1000, 1101)),
    ]


def test_sample_corpus_matches_reference_groups(spark, small_folder):
    assert rows(
        queries.near_duplicate_groups(spark, small_folder)
    ) == reference_duplicate_groups(read_rows(small_folder), 4)
