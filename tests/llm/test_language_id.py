import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import rows
from wardlight.llm import gru, queries
from wardlight.llm.language_id import (
    TrainingConfig,
    fit_language_id_model,
    identify_languages,
    predict_language_spans,
)

FAST_TRAINING_CONFIG = TrainingConfig(
    sample_rows=60, window=32, steps=120, windows_per_step=32
)

# Synthetic languages: two share an alphabet and differ only in letter order; the third uses a different script.
SYLLABLES = {
    "up": ("abc", "bca", "cab"),
    "down": ("cba", "bac", "acb"),
    "greek": ("αβ", "γδ", "εα"),
}


def generate_language_text(language, n_words, seed):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    corpus = [
        (doc_id, generate_language_text(lang, 60, doc_id), None, lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 40)
    ]
    return documents(
        spark,
        [
            *corpus,
            (1, "unlabelled", None, None),
            (2, "123", None, "digits"),
            (3, None, None, "up"),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_id_model(labelled, FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.init_network(3, 2, rng, np.float64)
    windows = rng.integers(0, 2, (6, 4))
    labels = rng.integers(0, 2, (6, 4))
    windows[4:, 0] = gru.PADDING
    loss, gradient = gru.loss_and_gradient(network, windows, labels)
    for weights, derivatives in zip(network, gradient):
        for index in np.ndindex(weights[:, :, :3].shape):
            weights[index] += 1e-6
            assert (
                gru.loss_and_gradient(network, windows, labels)[0] - loss
            ) * 1e6 == pytest.approx(derivatives[index], abs=1e-6)
            weights[index] -= 1e-6


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(4, 3, np.random.default_rng(2))

    def predict_middle(*window):
        return gru.predict_probabilities(network, np.array(window)[:, None])[1, :, 0]

    assert predict_middle(1, 2, 3).sum() == pytest.approx(1)
    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, gru.PADDING, gru.PADDING)
    )
    assert (
        predict_middle(9, 2, 3)
        != pytest.approx(predict_middle(1, 2, 3))
        != predict_middle(1, 2, 9)
    )


def test_classifies_unseen_texts_by_letter_order(spark, model):
    corpus = [
        (doc_id, generate_language_text(lang, 30, -doc_id - 1))
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    assert model.languages == ("down", "greek", "up")
    predictions = rows(
        identify_languages(documents(spark, corpus), model), "doc_id", "lang_pred"
    )
    assert [lang for _, lang in predictions] == list(SYLLABLES) * 10


def test_very_long_text_is_not_truncated(spark, model):
    mixed_text = f"{generate_language_text('up', 200_000, 1)} {generate_language_text('down', 400_000, 2)}"
    ((_, language, score, share),) = rows(
        identify_languages(documents(spark, [(1, mixed_text)]), model)
    )
    assert (language, score, share) == (
        "down",
        pytest.approx(2 / 3, abs=0.1),
        pytest.approx(2 / 3, abs=0.05),
    )


def test_spans_cover_each_text_and_detect_language_boundaries(spark, model):
    down_text = generate_language_text("down", 50, 1)
    greek_text = generate_language_text("greek", 40, 2)
    spans = rows(
        predict_language_spans(
            documents(spark, [(1, f"{down_text} {greek_text}"), (2, None), (3, "α")]),
            model,
        )
    )
    byte_labels = [
        language
        for doc_id, start, end, language in spans
        if doc_id == 1
        for _ in range(start, end)
    ]
    assert len(byte_labels) == 399
    assert byte_labels[:200].count("down") > 180 < byte_labels[200:].count("greek")
    assert (spans[-1][0], spans[-1][2]) == (3, 2)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = rows(
        identify_languages(
            documents(spark, [(1, "12 + 3 \U0001f600"), (2, "é"), *EDGE_CASE_ROWS]),
            model,
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0, 0) for doc_id in (1, 9001, 9002, 9003)
    ]
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)


def test_training_is_independent_of_ids_and_partitioning(labelled, model):
    retrained_model = fit_language_id_model(
        labelled.select("text", "lang").coalesce(1), FAST_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


@pytest.mark.parametrize(
    ("language", "wanted"), [(None, ("und", 0)), ("only", ("only", 1))]
)
def test_handles_fewer_than_two_languages(spark, language, wanted):
    docs = documents(spark, [(1, "abc", None, language)])
    assert rows(
        identify_languages(docs, fit_language_id_model(docs)), "lang_pred", "score"
    ) == [wanted]


def test_held_out_accuracy_on_sample_corpus(spark, medium_folder):
    predictions_df = queries.predicted_languages(spark, medium_folder).filter(
        "held_out"
    )
    joined_df = predictions_df.join(
        spark.read.parquet(f"{medium_folder}/documents.parquet"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
