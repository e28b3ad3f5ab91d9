"""Remove boilerplate lines that appear on many different sites, such as cookie notices and licence lines.

Line frequency is measured in distinct sites, so a line that one site repeats a million times is not affected.
Each line hash's site count is estimated with a HyperLogLog sketch. Sketches are bounded in size and support partial
aggregation, so even the most frequent line costs one sketch per task. Exact counts are computed only for lines whose
estimate is within the error margin of the threshold. Hashes and line numbers are shuffled, but line text never is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wardlight.llm.documents import (
    WHITE_SPACE,
    let,
    row_key,
    extract_site,
    text_or_empty,
    join_findings,
)
from wardlight.operators.lookup import lookup_join, lookup_join_materialized
from wardlight.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12
_MARGIN_STANDARD_ERRORS = 6
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    source_column: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites. Return ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and trimmed before comparison. Lines with no letters or digits are treated as
    formatting and kept. Null text stays null and has zero lines. A document with a null source does not contribute
    to site counts, but is still cleaned. Duplicate rows do not inflate site counts and get the same result.
    """
    annotated_df = join_findings(
        docs,
        _find_lines_to_remove(docs, min_sites, source_column, sketch_bits),
        row_key(),
    )
    return annotated_df.select(
        "doc.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size(split("doc.text", "\n")), lit(0))
        .cast("bigint")
        .alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("bigint").alias("n_removed"),
    )


def strip_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, source_column: str = "source"
) -> DataFrame:
    """Clean ``text`` as in ``remove_boilerplate``, keeping all rows and columns and updating ``n_chars`` if present.

    Unlike in ``remove_boilerplate``, a document that would lose all its content is treated as a page mirrored on
    many sites and left unchanged, so that downstream deduplication keeps one copy instead of none.
    """
    annotated_df = join_findings(
        docs,
        _find_lines_to_remove(docs, min_sites, source_column, SKETCH_BITS),
        row_key(),
    )
    text = let(
        _remaining_text(),
        lambda cleaned: when(cleaned.rlike(_ALPHANUMERIC_PATTERN), cleaned).otherwise(
            col("doc.text")
        ),
    )
    stripped_df = annotated_df.select("doc", text.alias("text"))
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", length("text").cast("bigint"))
    return stripped_df.select(doc.alias("doc")).select("doc.*")


def find_boilerplate_hashes(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the hashes found on at least ``min_sites`` sites, given materialized (``line_hash``, ``site``) rows.

    Each row also has ``n_uses``, ``n_sites`` and ``exact``, which is false when ``n_sites`` is an estimate.
    """
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    error_margin = math.ceil(_MARGIN_STANDARD_ERRORS * standard_error * min_sites)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = materialize(
        lines.groupBy("line_hash")
        .agg(count("*").alias("n_uses"), estimate.alias("n_sites"))
        .filter(col("n_sites") >= min_sites - error_margin)
    )
    is_near_threshold = col("n_sites") <= min_sites + error_margin
    exact_counts = (
        lookup_join_materialized(
            lines,
            approx_counts.filter(is_near_threshold).drop("n_sites"),
            "line_hash",
            "inner",
            uses="n_uses",
        )
        .groupBy("line_hash", "n_uses")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    above_margin_df = approx_counts.filter(~is_near_threshold)
    return above_margin_df.withColumn("exact", lit(False)).unionByName(
        exact_counts.withColumn("exact", lit(True))
    )


def _find_lines_to_remove(
    docs: DataFrame, min_sites: int, source_column: str, sketch_bits: int
) -> DataFrame:
    """Return ``row_key`` and ``removed`` (zero-based line numbers) for each document that contains boilerplate."""
    exploded_lines = posexplode(split(text_or_empty(), "\n")).alias("line_no", "line")
    lines = materialize(
        docs.select(row_key(), extract_site(source_column).alias("site"), "text")
        .select("row_key", "site", exploded_lines)
        .filter(col("line").rlike(_ALPHANUMERIC_PATTERN))
        .select(
            "row_key",
            "site",
            "line_no",
            xxhash64(btrim("line", lit(WHITE_SPACE))).alias("line_hash"),
        )
    )
    boilerplate_hashes = find_boilerplate_hashes(
        lines.select("line_hash", "site"), min_sites, sketch_bits
    )
    boilerplate_lines = lookup_join(
        lines,
        boilerplate_hashes.select("line_hash", "n_uses"),
        "line_hash",
        "left_semi",
        uses="n_uses",
    )
    return boilerplate_lines.groupBy("row_key").agg(
        collect_set("line_no").alias("removed")
    )


def _remaining_text() -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return when(isnull("removed"), col("doc.text")).otherwise(
        let(split("doc.text", "\n"), concat_remaining_lines)
    )
