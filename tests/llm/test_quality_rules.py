import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
)
from tests.support import rows
from wardlight.llm import queries
from wardlight.llm.quality_rules import (
    METRIC_COLUMNS,
    drop_low_quality,
    evaluate_documents,
    evaluate_hosts,
)


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_cases_and_very_long_texts(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "A b c a b c",
        "x\n\n \nx\n \nx\r\n#|<",
        f"{generate_text(100_000, 1)} " * 2,
        "a b",
    ]
    corpus = [*enumerate(texts), *EDGE_CASE_ROWS]
    evaluated_df = evaluate_documents(documents(spark, corpus))
    assert rows(evaluated_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        reference_quality_metrics(*row[:2]) for row in corpus
    )
    assert evaluated_df.filter("kept").isEmpty()


def test_each_rule_applies_its_own_threshold(spark):
    repeated_passage = generate_text(25, 2)
    texts_by_rule = {
        "": generate_text(50, 1),
        "too_short": generate_text(49, 1),
        "repetitive": f"{repeated_passage} {generate_text(49, 3)} {repeated_passage}",
        "symbols": generate_text(60, 4).replace(" ", "# ", 16),
        "duplicate_lines": generate_text(60, 5) + "\nyes\nno" * 4,
        "word_length": " ".join(word * 6 for word in generate_text(60, 6).split()),
    }
    corpus = [
        *enumerate(texts_by_rule.values()),
        (99, f"{repeated_passage} {generate_text(50, 3)} {repeated_passage}"),
    ]
    violations = rows(
        evaluate_documents(documents(spark, corpus)), "doc_id", "broken_rules"
    )
    assert [",".join(rule_names) for _, rule_names in violations] == [
        *texts_by_rule,
        "",
    ]


def test_drops_all_documents_from_low_quality_host_unless_sample_is_small(
    spark, as_if_large
):
    host_counts = {f"good{i}": (30, 2) for i in range(8)} | {
        "tiny": (1, 2),
        None: (1, 40),
    }
    host_counts |= {
        "https://www.Spam.example/a": (1, 40),
        "http://spam.example:80/b?c": (1, 40),
    }
    sources = [
        (host, is_valid)
        for host, (n_valid, n_invalid) in host_counts.items()
        for is_valid in [True] * n_valid + [False] * n_invalid
    ]
    corpus = [
        (doc_id, generate_text(60 if is_valid else 5, doc_id), host)
        for doc_id, (host, is_valid) in enumerate(sources)
    ]
    corpus += [corpus[0], (None, generate_text(60, -1), "good0")]
    docs = documents(spark, corpus)

    filtered_df = drop_low_quality(docs)

    assert filtered_df.schema.simpleString() == docs.schema.simpleString()
    expected = [
        row
        for row in corpus
        if len(row[1].split()) == 60 and "example" not in (row[2] or "")
    ]
    assert rows(filtered_df, "doc_id", "text", "source") == sort_rows(expected)


def test_host_rates_shrink_toward_method_of_moments_prior(spark):
    # Failure rates of 0.1 and 0.5 over ten documents each: mean 0.3, variance 0.04, correlation (0.04 / 0.21 - 0.1) / 0.9.
    rule_results = [
        (host, ["rule"] * (i < n_failed))
        for host, n_failed in (("a", 1), ("b", 5))
        for i in range(10)
    ]
    prior_strength = 0.9 / (0.04 / 0.21 - 0.1) - 1
    hosts_df = evaluate_hosts(
        spark.createDataFrame(rule_results, "host string, broken_rules array<string>")
    )
    expected = {
        host: (n_failed + 0.3 * prior_strength) / (10 + prior_strength)
        for host, n_failed in (("a", 1), ("b", 5))
    }
    assert dict(rows(hosts_df, "host", "host_rate")) == pytest.approx(expected)


def test_sample_corpus_matches_reference_metrics_and_labels(spark, medium_folder):
    evaluated_df = queries.quality_verdicts(spark, medium_folder)
    assert rows(evaluated_df, "doc_id", *METRIC_COLUMNS) == [
        reference_quality_metrics(*row[:2]) for row in read_rows(medium_folder)
    ]
    assert evaluated_df.filter(
        "base_failed != (n_words < 50 or 2 * n_repeat_words > n_words)"
    ).isEmpty()
    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{medium_folder}/labels.parquet"), "doc_id"
    )
    assert labelled_df.filter("kept != (quality = 1 and not base_failed)").isEmpty()
