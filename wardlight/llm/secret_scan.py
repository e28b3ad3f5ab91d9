"""Detect credentials in documents and distinguish live secrets from examples by owner count.

A key from a tutorial appears under many unrelated owners. A leaked key appears under one owner, however many of
that owner's repositories contain it. Each candidate is therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. The scan emits only hashes and offsets: no plaintext secret is shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wardlight.llm.documents import row_key, text_or_empty
from wardlight.operators.lookup import lookup_join
from wardlight.sources.scratch import materialize

EXAMPLE_OWNER_THRESHOLD = 4


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of secret.

    Each leftmost non-overlapping match is a candidate if capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)

# Known token prefixes, JWTs, authorization headers, passwords in URLs and PEM private keys.
EXTRA_DETECTORS = (
    Detector(
        "prefixed",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.~=-]{20,})", 1),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)@", 1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})",
        1,
    ),
)

# Common placeholders used in place of a real secret.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your_|redacted|password|xxxx|12345678"
_MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = BASE_DETECTORS + EXTRA_DETECTORS,
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    source_col: str = "source",
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``findings``, sorted by start offset and then by detector.

    A finding has the ``start`` and ``end`` of the match (0-based code point offsets, end exclusive), its ``kind``,
    the ``secret_sha256``, that secret's ``n_repositories`` and ``n_owners`` in the corpus, and a ``verdict``:

    - ``example``: appears under at least ``example_owner_threshold`` owners;
    - ``placeholder``: below the threshold, but does not look like a real secret;
    - ``live``: below the threshold and looks like a real secret.

    ``source_col`` holds the repository as ``owner/name``; a value with no slash is also used as the owner. Null
    sources are excluded from both counts. Null or empty text has no findings. Duplicate rows get identical findings.
    """
    candidates = materialize(_find_candidates(docs, detectors, source_col))
    secret_stats = (
        candidates.groupBy("secret_sha256", "repository")
        .count()
        .groupBy("secret_sha256")
        .agg(
            F.sum("count").alias("n_uses"),
            count("repository").alias("n_repositories"),
            count_distinct(substring_index("repository", "/", 1)).alias("n_owners"),
        )
    )
    verdict = when(col("n_owners") >= example_owner_threshold, "example").when(
        col("looks_real"), "live"
    )
    finding = struct(
        *(
            "start",
            "detector",
            "end",
            "kind",
            "secret_sha256",
            "n_repositories",
            "n_owners",
        ),
        verdict.otherwise("placeholder").alias("verdict"),
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("detector")
    )
    enriched = lookup_join(
        candidates, secret_stats, "secret_sha256", "inner", uses="n_uses"
    )
    doc_findings = lookup_join(
        docs.select(row_key(source_col)),
        enriched.groupBy("row_key").agg(sorted_findings.alias("findings")),
        "row_key",
    )
    return doc_findings.select(
        "row_key.doc_id", coalesce("findings", array()).alias("findings")
    )


def _find_candidates(
    docs: DataFrame, detectors: Sequence[Detector], source_col: str
) -> DataFrame:
    """Return one row per candidate match.

    Spark does not return match offsets, so they are derived from a running sum of match and gap lengths.
    """
    matches = concat(
        *(
            _extract_matches(col("text"), index, detector)
            for index, detector in enumerate(detectors)
        )
    )
    running_window = Window.partitionBy("row_key", "detector").orderBy("match_no")
    return (
        docs.select(
            row_key(source_col),
            col(source_col).cast("string").alias("repository"),
            text_or_empty().alias("text"),
        )
        .select("row_key", "repository", inline(matches))
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
        .withColumn("start", col("end") - col("length"))
        .filter("long_enough")
        .drop("match_no", "gap", "length", "long_enough")
    )


def _extract_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    def build_match_struct(segment: Column, match_no: Column) -> Column:
        secret = segment["secret"]
        has_enough_distinct_chars = (
            size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            match_no.alias("match_no"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(secret) >= detector.min_length).alias("long_enough"),
            sha2(secret, 256).alias("secret_sha256"),
            (has_enough_distinct_chars & ~secret.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_real"
            ),
        )

    pattern = lit(detector.pattern)
    # The gap after the last match is zipped with nulls, so the long_enough filter drops it.
    segments = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("secret"),
    )
    return when(
        text.rlike(detector.pattern), transform(segments, build_match_struct)
    ).otherwise(array())
