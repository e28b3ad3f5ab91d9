"""Identify each document's language with a recurrent network over its UTF-8 bytes.

The network is trained on a bounded sample of labelled excerpts. At inference, each full text is split into consecutive
windows that are scored in batches, and the per-byte probabilities are averaged per document. Prediction is map-only,
with no shuffle. ASCII letters are lowercased, since uppercase texts are too rare to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from wardlight.llm import gru
from wardlight.llm.batches import (
    Batches,
    map_batches,
    segment_positions,
    slice_batches_by_bytes,
    unpack_column,
)
from wardlight.llm.documents import text_or_empty
from wardlight.operators.lookup import lookup_join

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_MAX_BATCH_BYTES = 2 << 20
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    ``sample_rows`` caps the number of sampled documents, each contributing one excerpt of at most ``excerpt_chars``
    characters. The sample is roughly balanced across languages, provided each has enough documents.
    """

    sample_rows: int = 8192
    excerpt_chars: int = 512
    units: int = 8
    window: int = 128
    steps: int = 200
    windows_per_step: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdModel:
    languages: tuple[str, ...]
    network: gru.BidirectionalGRU
    window: int


def fit_language_id_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters."""
    sample = _sample_excerpts(labelled_docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = gru.init_network(config.units, max(len(languages), 1), rng)
    if len(languages) > 1:
        batches = _generate_training_batches(
            sample["text"].combine_chunks(), labels, config, rng
        )
        network = gru.train(network, batches, config.steps, config.learning_rate)
    return LanguageIdModel(tuple(languages), network, config.window)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict each document's language as ``doc_id``, ``lang_pred``, ``score`` (mean probability) and ``share``.

    ``share`` is the fraction of bytes labelled with the predicted language, and is low for mixed-language text. Text
    that is null or has no letters gets ``und``, with 0 for both metrics, as does all text if the model has no
    languages. Ties go to the language that sorts first.
    """

    def predict_languages(batches: Batches) -> Batches:
        language_codes = np.array([*model.languages, UNDETERMINED], object)
        for batch in slice_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            probability, share = _pool_predictions(model, batch["text"])
            has_prediction = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
                model.languages
            )
            best_indices = np.arange(batch.num_rows), probability.argmax(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": language_codes[
                        np.where(has_prediction, best_indices[1], -1)
                    ],
                    "score": np.minimum(probability[best_indices], 1) * has_prediction,
                    "share": share[best_indices] * has_prediction,
                }
            )

    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        text_or_empty().rlike(_LETTER_PATTERN).alias("has_letter"),
    )
    return map_batches(
        texts,
        predict_languages,
        "lang_pred string, score double, share double",
        keep="doc_id",
    )


def predict_language_spans(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return language spans as ``doc_id``, ``start``, ``end`` (UTF-8 byte offsets, end exclusive) and ``lang``.

    The spans cover each text without gaps. Null or empty text produces no spans.
    """

    def predict_spans(batches: Batches) -> Batches:
        language_codes = np.array(model.languages or [UNDETERMINED], object)
        for batch in slice_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            offsets = unpack_column(batch["text"])[1]
            predictions = _predict_windows(model, batch["text"])
            labels = np.concatenate(
                [
                    probabilities.argmax(axis=1).T[valid_mask.T]
                    for _, valid_mask, probabilities in predictions
                ]
            )
            bounds = np.union1d(offsets, 1 + np.flatnonzero(np.diff(labels)))
            row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": bounds[:-1] - offsets[row_indices],
                    "end": bounds[1:] - offsets[row_indices],
                    "lang": language_codes[labels[bounds[:-1]]],
                }
            )

    texts = docs.select("doc_id", text_or_empty().alias("text")).filter("text != ''")
    return map_batches(
        texts, predict_spans, "start bigint, end bigint, lang string", keep="doc_id"
    )


def _predict_windows(
    model: LanguageIdModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the source row indices, non-padding mask and probabilities for each batch of consecutive windows."""
    data, offsets = unpack_column(pc.ascii_lower(texts))
    window_counts = -(-np.diff(offsets) // model.window)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[row_indices] + segment_positions(window_counts) * model.window
    for batch_start in range(0, len(row_indices), _WINDOWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _extract_byte_windows(
            data,
            starts[batch_slice],
            offsets[row_indices[batch_slice] + 1],
            model.window,
        )
        yield row_indices[
            batch_slice
        ], windows != gru.PADDING, gru.predict_probabilities(model.network, windows)


def _pool_predictions(model: LanguageIdModel, texts: pa.Array) -> np.ndarray:
    """Return two (text, language) arrays: the mean per-byte probability and the fraction of bytes with that label."""
    totals = np.zeros((2, len(texts), model.network.outputs.shape[1]))
    for row_indices, valid_mask, probabilities in _predict_windows(model, texts):
        is_predicted = (
            probabilities == probabilities.max(axis=1, keepdims=True)
        ) & valid_mask[:, None]
        for total, per_byte in zip(totals, (probabilities, is_predicted)):
            np.add.at(total, row_indices, per_byte.sum(axis=0).T)
    return totals / np.maximum(np.diff(unpack_column(texts)[1]), 1)[:, None]


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Extract ``width`` bytes from each start offset into a (position, window) array, padded from each end offset."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample excerpts, stratified by language. Sampling by text hash is deterministic, and duplicates count once."""
    docs = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang is not null")
    text_hash = pmod(xxhash64("text", lit(config.seed)), 2**52)
    start = 1 + text_hash % greatest(length("text") - config.excerpt_chars + 1, lit(1))
    return (
        lookup_join(docs, docs.groupBy("lang").count(), "lang", "inner", uses="count")
        .withColumn("priority", text_hash / 2**52 * col("count"))
        .filter(col("priority") <= config.sample_rows)
        .select(
            "priority",
            "lang",
            substring("text", start.cast("int"), config.excerpt_chars).alias("text"),
        )
        .filter(col("text").rlike(_LETTER_PATTERN))
        .distinct()
        .orderBy("priority", "lang", "text")
        .limit(config.sample_rows)
        .toArrow()
    )


def _generate_training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows and their labels. A quarter splice two excerpts so the model learns language boundaries."""
    data, offsets = unpack_column(pc.ascii_lower(excerpts))
    batch_size = config.windows_per_step
    width = config.window

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        row_indices = rng.integers(len(labels), size=batch_size)
        starts = offsets[row_indices] + rng.integers(
            np.maximum(offsets[row_indices + 1] - offsets[row_indices] - width, 0) + 1
        )
        return (
            _extract_byte_windows(data, starts, offsets[row_indices + 1], width),
            labels[row_indices],
        )

    while True:
        in_first_excerpt = np.arange(width)[:, None] < rng.integers(
            1, 4 * width, batch_size
        )
        windows, byte_labels = (
            np.where(in_first_excerpt, first, second)
            for first, second in zip(sample_windows(), sample_windows())
        )
        yield windows, byte_labels
