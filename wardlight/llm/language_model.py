"""Score documents with a hidden Markov language model trained on the corpus with Baum-Welch.

Each state emits a symbol: the end-of-document marker, one of the most frequent words, or a suffix class of rarer
words. A class then emits one of its words in proportion to that word's count. This keeps the broadcast matrices at a
fixed size, while the exact count of every word in the corpus stays available through a join.

The texts are scanned twice: to count words, and to materialize each document as symbols. Each Baum-Welch iteration
scans all encoded training documents; every task sums its expected counts, and Spark aggregates the partial sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from wardlight.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack_column,
    split_words,
    slice_batches_by_bytes,
    unpack_column,
)
from wardlight.llm.documents import text_or_empty
from wardlight.llm.forward_backward import (
    END_SYMBOL,
    HiddenMarkovModel,
    add_expected_counts,
    log10_probabilities,
)
from wardlight.operators.lookup import lookup_join_materialized
from wardlight.sources.scratch import materialize, temporary_tables

_TEXT_BATCH_BYTES = 8 << 20
_SYMBOL_BATCH_BYTES = 1 << 20
_SYMBOL_DTYPE = np.uint16

# Additive smoothing: added to every word count, and used as the count of words unseen in training.
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and convergence settings.

    Training stops when an iteration improves the per-token log10 likelihood by less than ``tolerance``, and by less
    than the previous iteration did. The second condition avoids stopping on the plateau after random initialization.
    """

    states: int = 7
    frequent_words: int = 60_000
    endings: int = 1021
    tolerance: float = 0.005
    seed: int = 0

    def __post_init__(self) -> None:
        if self.endings + self.frequent_words > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("Frequent words and endings must fit in 16 bits together.")


@dataclass(frozen=True)
class Vocabulary:
    """Symbol table: symbol 0 is the end marker, followed by ``endings`` suffix classes, then the frequent ``words``.

    For each symbol, ``tokens`` is its training count and ``types`` is the number of distinct words mapped to it.
    """

    endings: int
    words: pa.Array
    tokens: np.ndarray
    types: np.ndarray

    @property
    def is_class(self) -> np.ndarray:
        return np.isin(np.arange(len(self.tokens)), 1 + np.arange(self.endings))


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Tokens are the ASCII-lowercased words plus one end marker; a null or empty text has only the marker. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` from a smoothed unigram model, and ``score`` from the hidden Markov model.

    Duplicate rows each count in training. With no training documents, scores are determined by smoothing alone.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        struct("doc_id", is_held_out.alias("held_out")).alias("doc"),
        text_or_empty().alias("text"),
    )
    with temporary_tables(docs.sparkSession) as persist_result:
        word_counts = materialize(_count_words(texts, config.endings))
        vocabulary = _build_vocabulary(
            word_counts, texts.filter("not doc.held_out").count(), config
        )
        encoded = materialize(
            _encode(texts, vocabulary).withColumn("row", monotonically_increasing_id())
        )
        hmm, _ = train(encoded.filter("not doc.held_out"), vocabulary.tokens, config)
        return persist_result(_compute_scores(encoded, word_counts, vocabulary, hmm))


def train(
    encoded: DataFrame,
    frequencies: np.ndarray,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> tuple[HiddenMarkovModel, list[float]]:
    """Run Baum-Welch on ``symbols``. Return the model and the per-token log10 likelihood before each iteration."""
    hmm = _init_random_hmm(frequencies, config)
    history = []
    while frequencies.any() and not _has_converged(history, config.tolerance):
        counts, log_likelihood = _compute_expected_counts(encoded, hmm)
        hmm = _estimate_parameters(counts)
        history.append(log_likelihood / frequencies.sum())
    return hmm, history


def _has_converged(history: list[float], tolerance: float) -> bool:
    # Skip the first gain: it only removes initialization noise and says nothing about the trend.
    gains = np.diff(history[1:])
    return len(gains) > 1 and not gains[-1] > min(tolerance, max(gains[-2], 0))


def _init_random_hmm(
    frequencies: np.ndarray, config: LanguageModelConfig
) -> HiddenMarkovModel:
    """Initialize each state with randomly perturbed symbol frequencies and a preferred next state.

    Most states prefer self-transitions and can learn languages or topics. Two in every four prefer each other and
    can learn word order, which training is unlikely to discover from sticky states alone.
    """
    states = np.arange(config.states)
    successors = np.where(states % 4 >= 2, np.minimum(states ^ 1, states[-1]), states)
    transition = np.ones((len(states) + 1, len(states) + 1))
    transition[1 + states, 1 + successors] += 10 * len(transition)
    noise = np.random.default_rng(config.seed).lognormal(
        size=(len(transition), len(frequencies))
    )
    return _estimate_parameters(HiddenMarkovModel(transition, frequencies * noise))


def _estimate_parameters(counts: HiddenMarkovModel) -> HiddenMarkovModel:
    """M-step: normalize counts, splitting the pseudo-count across states. Only the boundary state emits the end marker."""
    transition, emission = (
        matrix + _PSEUDO_COUNT / len(matrix)
        for matrix in (counts.transition, counts.emission)
    )
    emission[0, :] = emission[:, END_SYMBOL] = 0
    emission[0, END_SYMBOL] = 1
    return HiddenMarkovModel(
        *(
            matrix / matrix.sum(axis=1, keepdims=True)
            for matrix in (transition, emission)
        )
    )


def _compute_expected_counts(
    encoded: DataFrame, hmm: HiddenMarkovModel
) -> tuple[HiddenMarkovModel, float]:
    state_cols = [f"state_{i}" for i in range(len(hmm.transition))]
    broadcast_hmm = encoded.sparkSession.sparkContext.broadcast(hmm)

    def accumulate_counts(batches: Batches) -> Batches:
        model, log_likelihood = broadcast_hmm.value, 0.0
        counts = HiddenMarkovModel(
            np.zeros_like(model.transition), np.zeros_like(model.emission)
        )
        for batch in slice_batches_by_bytes(batches, _SYMBOL_BATCH_BYTES, "symbols"):
            log_likelihood += add_expected_counts(
                model, unpack_column(batch["symbols"], _SYMBOL_DTYPE)[0], counts
            )
        stacked = np.hstack((counts.transition, counts.emission))
        nonzero = np.flatnonzero(stacked.any(axis=0))
        log_likelihoods = np.where(
            nonzero == len(state_cols) + END_SYMBOL, log_likelihood, 0.0
        )
        yield pa.record_batch(
            {
                "column": nonzero,
                "log_likelihood": log_likelihoods,
                **dict(zip(state_cols, stacked[:, nonzero])),
            }
        )

    sum_cols = ["log_likelihood", *state_cols]
    partial_counts = map_batches(
        encoded.select("symbols"),
        accumulate_counts,
        f"column bigint, {' double, '.join(sum_cols)} double",
    )
    # One row per state and per symbol, so the config bounds how much is collected to the driver.
    totals = (
        partial_counts.groupBy("column")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    broadcast_hmm.destroy()
    stacked = np.zeros((len(state_cols), len(state_cols) + hmm.emission.shape[1]))
    stacked[:, totals["column"].to_numpy()] = [
        totals[name].to_numpy() for name in state_cols
    ]
    return (
        HiddenMarkovModel(*np.hsplit(stacked, [len(state_cols)])),
        pc.sum(totals["log_likelihood"]).as_py(),
    )


def _assign_suffix_classes(words: pa.Array, num_classes: int) -> np.ndarray:
    """Return each word's suffix class, a hash of its last two bytes. Rare words use this as their symbol."""
    data, offsets = unpack_column(words)
    last = offsets[1:] - 1
    second_last = np.maximum(offsets[1:] - 2, offsets[:-1])
    return 1 + (data[second_last].astype(np.int32) * 256 + data[last]) % num_classes


def _count_words(texts: DataFrame, num_classes: int) -> DataFrame:
    """Return each word's suffix class (``ending``), training count (``in_training``) and total count (``uses``)."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, _TEXT_BATCH_BYTES):
            words, offsets = split_words(batch["text"])
            held_out = np.repeat(
                batch["doc"].field("held_out").to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            dict_encoded = words.dictionary_encode()
            codes = dict_encoded.indices.to_numpy()
            unique_words = dict_encoded.dictionary
            yield pa.record_batch(
                {
                    "word": unique_words,
                    "ending": _assign_suffix_classes(unique_words, num_classes),
                    "in_training": np.bincount(
                        codes[~held_out], minlength=len(unique_words)
                    ),
                    "uses": np.bincount(codes, minlength=len(unique_words)),
                }
            )

    partial_counts = map_batches(
        texts,
        count_batch_words,
        "word string, ending int, in_training bigint, uses bigint",
    )
    return partial_counts.groupBy("word", "ending").agg(
        *(F.sum(name).alias(name) for name in ("in_training", "uses"))
    )


def _build_vocabulary(
    word_counts: DataFrame, num_train_docs: int, config: LanguageModelConfig
) -> Vocabulary:
    train_counts = word_counts.filter("in_training > 0")
    class_totals = (
        train_counts.groupBy("ending")
        .agg(F.sum("in_training").alias("tokens"), count("*").alias("types"))
        .toArrow()
    )
    frequent_words = _get_most_frequent_words(train_counts, config.frequent_words)

    def count_by_symbol(
        metric: str, end_count: int, frequent_counts: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros(1 + config.endings, np.int64)
        totals[END_SYMBOL] = end_count
        totals[class_totals["ending"].to_numpy()] = class_totals[metric].to_numpy()
        np.subtract.at(totals, frequent_words["ending"].to_numpy(), frequent_counts)
        return np.concatenate((totals, frequent_counts))

    return Vocabulary(
        config.endings,
        frequent_words["word"].combine_chunks(),
        count_by_symbol(
            "tokens", num_train_docs, frequent_words["in_training"].to_numpy()
        ),
        count_by_symbol(
            "types", min(num_train_docs, 1), np.ones(frequent_words.num_rows, np.int64)
        ),
    )


def _get_most_frequent_words(train_counts: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` most frequent words, prefiltering with a count histogram to avoid ranking rare words."""
    band = floor(log2("in_training")).alias("band")
    histogram = sorted(train_counts.groupBy(band).count().collect(), reverse=True)
    cumulative_counts = accumulate(num_words for _, num_words in histogram)
    min_band = next(
        (
            row.band
            for row, num_words in zip(histogram, cumulative_counts)
            if num_words >= top_k
        ),
        0,
    )
    return (
        train_counts.filter(band >= min_band)
        .orderBy(desc("in_training"), "word")
        .limit(top_k)
        .toArrow()
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document as ``symbols``, listing the words replaced by class symbols in ``rare_words``."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        frequent_words = broadcast_vocab.value.words
        num_classes = broadcast_vocab.value.endings
        for batch in slice_batches_by_bytes(batches, _TEXT_BATCH_BYTES):
            words, offsets = split_words(batch["text"])
            rank = pc.index_in(words, value_set=frequent_words).fill_null(-1).to_numpy()
            is_rare = rank < 0
            rare_words = words.filter(is_rare)
            symbols = (1 + num_classes + rank).astype(_SYMBOL_DTYPE)
            symbols[is_rare] = _assign_suffix_classes(rare_words, num_classes)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "symbols": pack_column(
                        np.insert(symbols, offsets[1:], END_SYMBOL),
                        offsets + np.arange(len(offsets)),
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        lengths_to_offsets(is_rare)[offsets], rare_words
                    ),
                }
            )

    return map_batches(
        texts, encode_batches, "symbols binary, rare_words array<string>", keep="doc"
    )


def _compute_scores(
    encoded: DataFrame,
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    hmm: HiddenMarkovModel,
) -> DataFrame:
    partial_scores = _score_symbols(encoded, vocabulary, hmm).join(
        _score_rare_words(encoded, word_counts), "row", "left"
    )
    rare_log_counts = zeroifnull("rare_log_counts")
    train_tokens = int(vocabulary.tokens.sum())
    log_total = float(
        np.log10(train_tokens + _PSEUDO_COUNT * (vocabulary.types.sum() + 1))
    )
    return partial_scores.select(
        "doc.*",
        "n_tokens",
        (col("frequent_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("frequent_log_counts") + rare_log_counts - col("n_tokens") * log_total
        ).alias("base_score"),
        (col("chain_score") + rare_log_counts).alias("score"),
    )


def _score_symbols(
    encoded: DataFrame, vocabulary: Vocabulary, hmm: HiddenMarkovModel
) -> DataFrame:
    """Compute every term of each document's scores except the rare-word counts."""
    tokens = vocabulary.tokens
    is_class = vocabulary.is_class
    terms = {
        "n_tokens": np.ones(len(tokens), np.int64),
        "frequent_known": (~is_class & (tokens > 0)).astype(np.int64),
        "frequent_log_counts": np.where(is_class, 0, np.log10(tokens + _PSEUDO_COUNT)),
        "chain_score": np.where(
            is_class, -np.log10(tokens + _PSEUDO_COUNT * (vocabulary.types + 1)), 0
        ),
    }
    broadcast_params = encoded.sparkSession.sparkContext.broadcast((hmm, terms))

    def score_batches(batches: Batches) -> Batches:
        model, symbol_terms = broadcast_params.value
        for batch in slice_batches_by_bytes(
            batches, _SYMBOL_BATCH_BYTES // 2, "symbols"
        ):
            symbols, offsets = unpack_column(batch["symbols"], _SYMBOL_DTYPE)
            sums = {
                name: np.add.reduceat(values[symbols], offsets[:-1])
                for name, values in symbol_terms.items()
            }
            sums["chain_score"] += np.add.reduceat(
                log10_probabilities(model, symbols), offsets[:-1]
            )
            yield pa.record_batch({"doc": batch["doc"], "row": batch["row"], **sums})

    schema = "row bigint, n_tokens bigint, frequent_known bigint, frequent_log_counts double, chain_score double"
    return map_batches(
        encoded.select("doc", "row", "symbols"), score_batches, schema, keep="doc"
    )


def _score_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    return (
        lookup_join_materialized(
            rare_words, word_counts.drop("ending"), "word", "inner", uses="uses"
        )
        .groupBy("row")
        .agg(
            count_if(col("in_training") > 0).alias("rare_known"),
            F.sum(log10(col("in_training") + _PSEUDO_COUNT)).alias("rare_log_counts"),
        )
    )
