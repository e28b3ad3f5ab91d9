"""Named queries that run the corpus operators on a folder containing the ``documents`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from wardlight.llm import (
    boilerplate,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
)
from wardlight.llm.documents import in_fold, read_corpus_table
from wardlight.llm.similarity import JaccardSimilarity


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def hidden_markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a hidden Markov model trained on 80% of the documents."""
    return language_model.score_documents(
        _read_documents(spark, folder), held_out=in_fold(5, 1)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    contamination = decontamination.find_contamination(
        _read_documents(spark, folder), benchmark
    )
    n_hit = aggregate(
        "passages",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose four-word shingles have a Jaccard similarity of at least 80%."""
    return near_duplicates.group_near_duplicates(
        _read_documents(spark, folder), JaccardSimilarity(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in 2048-token sequences, with a checksum in place of its token ids."""
    pieces = packing.split_into_pieces(_read_documents(spark, folder))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    return boilerplate.remove_boilerplate(_read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level checks."""
    too_short_or_repetitive = arrays_overlap(
        "broken_rules", array(lit("too_short"), lit("repetitive"))
    )
    return quality_rules.evaluate_documents(_read_documents(spark, folder)).select(
        "doc_id",
        *quality_rules.METRIC_COLUMNS,
        too_short_or_repetitive.alias("base_failed"),
        "kept",
        concat_ws(",", "broken_rules").alias("broken_rules"),
        "host",
        "host_rate",
        "host_blocked",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a recurrent network, holding out 25% of the documents from training."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(4, 2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_id_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "share"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the secret spans in each document: all matches of the base patterns, and live matches of the others."""
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return concat_ws(",", spans)

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(base_kinds)
    )
    live_findings = F.filter("findings", lambda finding: finding["verdict"] == "live")
    base_or_live_findings = F.filter(
        "findings",
        lambda finding: finding["kind"].isin(base_kinds)
        | (finding["verdict"] == "live"),
    )
    return secret_scan.find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(base_or_live_findings).alias("spans"),
        format_spans(live_findings).alias("live_spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )
