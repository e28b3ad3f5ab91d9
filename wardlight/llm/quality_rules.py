"""Document quality rules and host-level blocking.

If most of a host's documents fail the rules, its remaining documents are rejected too. A small host can look bad by
chance, so each host's failure rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes).

Text metrics are computed per row. Only the metrics are materialized and shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from wardlight.llm.documents import (
    let,
    row_key,
    extract_site,
    text_or_empty,
    window_starts,
    without,
    split_on_separators,
)
from wardlight.operators.lookup import lookup_join
from wardlight.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Bounds on the prior's effective sample size, in documents. The upper bound models hosts that differ only by chance.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for individual documents, and for the fraction of a host's documents that fail any of them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5
    host_deviations: float = 2.0

    def broken(self) -> Column:
        """Return an array column with the names of the rules that a row's metrics violate."""
        num_words = col("n_words")
        num_chars = col("word_chars")
        min_length, max_length = self.mean_word_length
        violations = {
            "too_short": num_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * num_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * num_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_line_percent * col("n_lines"),
            "word_length": ~num_chars.between(
                min_length * num_words, max_length * num_words
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


def evaluate_documents(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Return each document's ``doc_id``, metrics, ``broken_rules``, ``host``, ``host_rate``, ``host_blocked``, ``kept``.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines``, the non-blank
    lines; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words
    covered by trigrams that occur more than once.

    A document is kept if it passes every rule and its host is not blocked. A null or empty text fails as too short.
    If ``source_col`` is null, there is no host and only document rules apply. Duplicate rows each count for their host.
    """
    return (
        _apply_quality_rules(docs, rules, source_col)
        .select("row_key.doc_id", "*")
        .drop("row_key")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    return without(
        docs,
        _apply_quality_rules(docs, rules, source_col).filter("not kept"),
        row_key(source_col),
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``broken_rules`` by ``host`` into ``n_docs``, ``n_failed``, ``host_rate`` and ``host_blocked``.

    ``host_rate`` is the posterior mean of the failure rate. A host is blocked if it exceeds both the configured
    threshold and the mean rate across hosts by ``host_deviations`` posterior standard deviations. If all hosts have
    the same rate, none is blocked.
    """
    host_stats = materialize(
        rule_results.filter("host is not null")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            count_if(size("broken_rules") > 0).alias("n_failed"),
        )
    )
    prior_mean, prior_strength = _estimate_beta_prior(host_stats)
    posterior_strength = col("n_docs") + prior_strength
    rate = (col("n_failed") + prior_mean * prior_strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = rate - rules.host_deviations * stddev > max(
        rules.max_host_failure_rate, prior_mean
    )
    return host_stats.withColumns({"host_rate": rate, "host_blocked": is_blocked})


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments for the beta-binomial."""
    rate = col("n_failed") / col("n_docs")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, _STRONGEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(_WEAKEST_PRIOR, 1 / max(correlation, 1 / _STRONGEST_PRIOR) - 1)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityThresholds, source_col: str
) -> DataFrame:
    metrics = docs.select(
        row_key(source_col),
        extract_site(source_col).alias("host"),
        _compute_text_metrics(text_or_empty()).alias("measures"),
    )
    rule_results = (
        materialize(metrics)
        .select("row_key", "host", "measures.*")
        .withColumn("broken_rules", rules.broken())
    )
    with_host_stats = lookup_join(
        rule_results, evaluate_hosts(rule_results, rules), "host", uses="n_docs"
    )
    return (
        with_host_stats.drop("n_docs", "n_failed")
        .fillna({"host_blocked": False})
        .withColumn("kept", (size("broken_rules") == 0) & ~col("host_blocked"))
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_on_separators(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by a 32-bit hash first, then compare the few matches word for word."""

    def hash_ngrams(word_hashes: Column) -> Column:
        def pack_hash_and_start(first_hash: Column, start: Column) -> Column:
            ngram_hash = xxhash64(
                first_hash,
                *(word_hashes[start + offset] for offset in range(1, _REPEAT_WINDOW)),
            )
            return shiftleft(ngram_hash, 32).bitwiseOR(start)

        return transform(
            window_starts(word_hashes, _REPEAT_WINDOW), pack_hash_and_start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            F.slice(words, start + 1, _REPEAT_WINDOW).alias("words"),
            start.alias("start"),
        )

    hashed_ngrams = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    candidates = transform(
        _filter_to_duplicates(hashed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    starts = _filter_to_duplicates(candidates, lambda ngram: ngram["words"])["start"]
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1))
    )
    return size(array_distinct(covered_positions))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a non-unique key in O(n log n). The key must be a prefix of the items' sort order."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_adjacent_duplicates)
