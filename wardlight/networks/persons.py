"""Record linkage: match patient records of the same person despite a one-year age difference or a name typo."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
    xxhash64,
)

from wardlight.functions.dates import whole_days
from wardlight.functions.parsing import WHITE_SPACE
from wardlight.operators.components import connected_components
from wardlight.operators.ordered import lag, with_window_columns
from wardlight.operators.timeline import (
    TIMELINE_ORDER,
    with_previous_admission_date,
    within_days,
)
from wardlight.session import get_shuffle_partitions
from wardlight.sources.scratch import materialize

_IDENTITY_COLUMNS = ["name", "gender", "blood_type", "age"]


def _normalize_names(patient: DataFrame) -> DataFrame:
    """Normalize names to lowercase NFC and collapse whitespace. Only non-ASCII names go through the pandas UDF."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    is_ascii = length("name") == octet_length("name")
    nfc_df = patient.where(is_ascii).unionByName(
        patient.where(~is_ascii).withColumn("name", normalize_nfc("name"))
    )
    return nfc_df.withColumn(
        "name", trim(regexp_replace(lower("name"), f"{WHITE_SPACE}+", " "))
    )


def _build_match_edges(identities: DataFrame) -> DataFrame:
    """Build edges with the same connected components as the full match graph, without pairwise name comparison.

    Each name is blocked on itself (gap 0) and on every single-character deletion (gap = deleted position).
    Within a block, names with the same gap differ by one substitution, and the gap-0 name is one deletion from
    all others. It is therefore enough to link each identity to the next younger one with the same gap, and to the
    youngest and oldest gap-0 identities within the age tolerance. A block holds at most one identity per gap,
    character and age, however common the name is.
    """
    variant_expr = "if(gap = 0, name, overlay(name placing '' from gap for 1))"
    name_variants = identities.selectExpr(
        "*", "explode(sequence(0, length(name))) as gap"
    ).selectExpr(
        "*",
        "bigint(age) as years",
        f"if(length(name) - sign(gap) > 64, sha2({variant_expr}, 256), {variant_expr}) as rest",
    )
    blocking_key = ["rest", "gender", "blood_type"]
    # The hash comes first only to speed up the sort.
    block_window = Window.partitionBy("file_hash", *blocking_key)
    age_window = block_window.orderBy("years").rangeBetween(-1, 1)
    full_name_identity = expr("if(gap = 0, struct(years, node), null)")
    neighbour_columns = {
        "younger": F.lag(struct("gap", "years", "node")).over(
            block_window.orderBy("gap", "years", "node")
        ),
        "youngest_uncut": F.min(full_name_identity).over(age_window),
        "oldest_uncut": F.max(full_name_identity).over(age_window),
    }
    substitution_match = (
        "if(younger.gap = gap and years - younger.years <= 1, younger.node, null)"
    )
    return (
        name_variants.withColumn("file_hash", xxhash64(*blocking_key))
        .withColumn("in_file", count("*").over(block_window))
        .where("in_file > 1")
        .withColumns(neighbour_columns)
        .selectExpr(
            "node as a",
            f"explode(array({substitution_match}, youngest_uncut.node, oldest_uncut.node)) as b",
        )
    )


def link_patients(patient: DataFrame) -> DataFrame:
    """Return each patient record's ``person_id`` (the lowest linked patient id) and that person's record count.

    Two records match if gender and blood type are equal, ages differ by at most 1 and the normalized names
    have a Levenshtein distance of at most 1. Each connected component of matching records is one person.
    """
    normalized = materialize(_normalize_names(patient))
    # Blocking multiplies the row count by the name length, so repartition across all tasks first.
    num_partitions = get_shuffle_partitions(patient.sparkSession)
    identities = materialize(
        normalized.groupBy(_IDENTITY_COLUMNS).agg(F.min("patient_id").alias("node"))
    )
    members = normalized.join(identities, _IDENTITY_COLUMNS).select(
        "patient_id", "node"
    )
    return connected_components(
        members, _build_match_edges(identities.repartition(num_partitions, "node"))
    ).selectExpr("patient_id", "component as person_id", "size as person_rows")


def find_missed_readmissions(admission: DataFrame, persons: DataFrame) -> DataFrame:
    """Find readmissions that the per-patient report misses because the earlier stay has a different patient id."""
    stays = materialize(
        with_previous_admission_date(admission)
        .join(persons.where("person_rows > 1"), "patient_id")
        .select(
            "person_id",
            "patient_id",
            *TIMELINE_ORDER,
            within_days("previous_admission_date", "date_of_admission").alias(
                "is_reported"
            ),
        )
    )
    lag_measures = {
        "previous_patient_id": lag("patient_id"),
        "previous_admission_date": lag("date_of_admission"),
    }
    return (
        with_window_columns(stays, ["person_id"], TIMELINE_ORDER, lag_measures)
        .where(
            within_days("previous_admission_date", "date_of_admission")
            & ~col("is_reported")
        )
        .select(
            "admission_id",
            "person_id",
            "patient_id",
            "date_of_admission",
            *lag_measures,
            whole_days("previous_admission_date", "date_of_admission").alias(
                "days_since_last_admission"
            ),
        )
    )
