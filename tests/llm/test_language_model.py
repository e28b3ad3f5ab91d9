import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_lowercase,
    generate_text,
    read_rows,
)
from tests.support import rows
from wardlight.llm import queries
from wardlight.llm.documents import in_fold
from wardlight.llm.forward_backward import (
    END_SYMBOL,
    HiddenMarkovModel,
    add_expected_counts,
    log10_probabilities,
)
from wardlight.llm.language_model import LanguageModelConfig, score_documents, train

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def make_random_hmm():
    rng = np.random.default_rng(1)
    emission = np.zeros((3, 4))
    emission[0, END_SYMBOL], emission[1:, 1:] = 1, rng.dirichlet(np.ones(3), 2)
    return HiddenMarkovModel(rng.dirichlet(np.ones(3), 3), emission)


def assert_base_scores(scored_df, corpus):
    held_out = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 1
        for row in corpus
    ]
    tokenized_docs = [[*tokenize_lowercase(row[1]), None] for row in corpus]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    expected = sort_rows(
        (
            *(
                row[0],
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for row, tokens, is_held_out in zip(corpus, tokenized_docs, held_out)
    )
    actual = rows(scored_df, *BASE_COLUMNS)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_likelihood_and_expected_counts_match_brute_force():
    hmm = make_random_hmm()
    symbols = np.array([1, 3, END_SYMBOL, END_SYMBOL, 2, 2, 1, END_SYMBOL])
    expected = HiddenMarkovModel(np.zeros((3, 3)), np.zeros((3, 4)))
    likelihood = 0
    for states in product(range(3), repeat=len(symbols)):
        transitions = ((0, *states[:-1]), states)
        path_prob = (
            hmm.transition[transitions].prod() * hmm.emission[states, symbols].prod()
        )
        likelihood += path_prob
        np.add.at(expected.transition, transitions, path_prob)
        np.add.at(expected.emission, (states, symbols), path_prob)

    counts = HiddenMarkovModel(np.zeros((3, 3)), np.zeros((3, 4)))
    assert add_expected_counts(hmm, symbols, counts) == pytest.approx(
        math.log10(likelihood), rel=1e-5
    )
    assert log10_probabilities(hmm, symbols).sum() == pytest.approx(
        math.log10(likelihood), rel=1e-12
    )
    assert counts.transition == pytest.approx(
        expected.transition / likelihood, abs=1e-5
    )
    assert counts.emission == pytest.approx(expected.emission / likelihood, abs=1e-5)


def test_chunked_scoring_of_long_document_matches_sequential_forward_algorithm():
    hmm = HiddenMarkovModel(
        0.001 * make_random_hmm().transition + 0.999 * np.eye(3),
        make_random_hmm().emission,
    )
    symbols = np.append(np.random.default_rng(2).integers(1, 4, 20_000), END_SYMBOL)
    state_probs, expected = np.eye(3)[0], []
    for symbol in symbols:
        joint_probs = state_probs @ hmm.transition * hmm.emission[:, symbol]
        expected.append(math.log10(joint_probs.sum()))
        state_probs = joint_probs / joint_probs.sum()
    assert log10_probabilities(hmm, symbols) == pytest.approx(expected, rel=1e-9)


def test_training_increases_likelihood_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sequences = [
        np.uint16([*rng.choices(pair, k=40), END_SYMBOL])
        for pair in [(1, 2), (3, 4)] * 20
    ]
    encoded_df = spark.createDataFrame(
        [(sequence.tobytes(),) for sequence in sequences], "symbols binary"
    ).cache()
    frequencies = np.bincount(np.concatenate(sequences))
    config = LanguageModelConfig(states=2)
    single_partition_hmm, history = train(encoded_df.coalesce(1), frequencies, config)
    multi_partition_hmm, _ = train(encoded_df.coalesce(3), frequencies, config)
    assert np.diff(history).min() > -1e-6
    assert history[-1] > math.log10(0.4)
    assert multi_partition_hmm.emission == pytest.approx(
        single_partition_hmm.emission, abs=1e-4
    )


def test_handles_rare_words_edge_case_rows_and_very_long_text(spark, as_if_large):
    corpus = [
        *((doc_id, generate_text(30, doc_id % 7)) for doc_id in range(20)),
        (20, generate_text(60_000, 1)),
        *EDGE_CASE_ROWS,
    ]
    config = LanguageModelConfig(states=2, frequent_words=20, endings=5, tolerance=0.1)
    scored_df = score_documents(documents(spark, corpus), in_fold(5, 1), config).cache()
    assert_base_scores(scored_df, corpus)
    assert all(-math.inf < score < 0 for (score,) in rows(scored_df, "score"))


def test_model_is_sensitive_to_word_order(spark):
    corpus = [(doc_id, "left right " * (5 + doc_id)) for doc_id in range(20)]
    corpus += [(-1, "left right " * 10), (-2, "left " * 10 + "right " * 10)]
    scored_df = score_documents(
        documents(spark, corpus), col("doc_id") < 0, LanguageModelConfig(endings=1)
    )
    reordered, in_order = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert reordered.base_score == pytest.approx(in_order.base_score)
    assert in_order.score > in_order.base_score + 3 > reordered.score + 6


def test_all_tokens_are_unknown_without_training_documents(spark):
    scored_df = score_documents(documents(spark, [(1, "a b")]), lit(True))
    assert rows(scored_df, *BASE_COLUMNS) == [(1, True, 3, 0, 0, pytest.approx(0))]


def test_model_outperforms_unigram_baseline_on_sample_corpus(spark, medium_folder):
    scored_df = queries.hidden_markov_scores(spark, medium_folder).cache()
    assert_base_scores(scored_df, read_rows(medium_folder))
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.2
    )
