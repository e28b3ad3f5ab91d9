"""Match a delivery's records against the stored admissions before appending them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    min_by,
    size,
    struct,
    xxhash64,
)

from wardlight.ingest.normalize import NATURAL_KEYS
from wardlight.operators.combine import union_all
from wardlight.operators.lookup import lookup_join_materialized
from wardlight.schema import (
    CONDITION,
    DOCTOR,
    HOSPITAL,
    INSURER,
    MEDICATION,
    PATIENT,
    Table,
)
from wardlight.sources.scratch import compressed_tables, materialize
from wardlight.sources.tables import Tables

# The natural key of a hospital stay, and the columns compared between rows that share that key.
_STAY_KEY_COLUMNS = (
    "date_of_admission",
    *NATURAL_KEYS[HOSPITAL],
    *NATURAL_KEYS[PATIENT],
)
COMPARISON_COLUMNS = (
    "admission_type",
    "billing_amount",
    "condition_name",
    "discharge_date",
    "doctor_name",
    "insurance_provider",
    "medication_name",
    "room_number",
)
_NUM_SUBSETS = 2 ** len(COMPARISON_COLUMNS)


@compressed_tables()
def match_records(records: DataFrame, tables: Tables) -> DataFrame:
    """Match each typed record to the stored admission with the same stay key and the fewest differing columns.

    Ties are broken by the lowest id. Both sides are deduplicated before comparison. A skewed stay key (e.g. from a
    placeholder patient) with more stored versions than there are subsets of the comparison columns is matched with
    an equi-join per subset instead of pairwise.

    Both sides are prefiltered on a blocking key, a hash of patient and date, so that string columns are shuffled
    only for candidate rows. Hash collisions are harmless because the candidates are then compared by value.
    """
    struct_columns = [
        struct(*_STAY_KEY_COLUMNS).alias("stay"),
        struct(*COMPARISON_COLUMNS).alias("facts"),
    ]
    patient_hash = xxhash64(*(f"stay.{column}" for column in NATURAL_KEYS[PATIENT]))
    incoming_df = materialize(records.select("source_row", *struct_columns)).select(
        "*", _visit(patient_hash, "stay.date_of_admission")
    )
    matched_visits = materialize(
        _get_stored_visits(tables).join(incoming_df, "visit", "semi")
    )
    visit_hashes = materialize(matched_visits.select("visit").distinct())
    incoming_candidates = materialize(
        lookup_join_materialized(incoming_df, visit_hashes, "visit", "left_semi").drop(
            "visit"
        )
    )
    unmatched_df = lookup_join_materialized(
        incoming_df.select("source_row", "visit"), visit_hashes, "visit", "left_anti"
    )

    incoming_versions = incoming_candidates.select("stay", "facts").distinct()
    stored_candidates = lookup_join_materialized(
        tables["admission"],
        matched_visits.select("admission_id"),
        "admission_id",
        "left_semi",
    )
    stored_versions = materialize(_get_stored_versions(stored_candidates, tables))
    skewed_keys = materialize(
        stored_versions.groupBy("stay").count().filter(col("count") > _NUM_SUBSETS)
    )

    candidate_pairs = incoming_versions.join(
        stored_versions.join(skewed_keys, "stay", "anti"), "stay"
    )
    if not skewed_keys.isEmpty():
        min_id_per_subset = (
            _explode_column_subsets(
                stored_versions.join(skewed_keys, "stay", "semi"), "stored"
            )
            .groupBy("stay", "subset")
            .agg(
                F.min("admission_id").alias("admission_id"),
                min_by("stored", "admission_id").alias("stored"),
            )
        )
        subset_matches = _explode_column_subsets(
            incoming_versions.join(skewed_keys, "stay", "semi"), "facts"
        ).join(min_id_per_subset, ["stay", "subset"])
        candidate_pairs = candidate_pairs.unionByName(subset_matches.drop("subset"))

    differing_columns = array_compact(
        array(
            [
                expr(f"if(facts.{c} <=> stored.{c}, null, '{c}')")
                for c in COMPARISON_COLUMNS
            ]
        )
    )
    best_matches = (
        candidate_pairs.withColumn("differing", differing_columns)
        .groupBy("stay", "facts")
        .agg(
            F.min(
                struct(
                    size("differing").alias("differences"), "admission_id", "differing"
                )
            ).alias("best")
        )
    )
    compared_df = incoming_candidates.join(
        materialize(best_matches), ["stay", "facts"], "left"
    )
    return union_all(
        [compared_df.select("source_row", "best"), unmatched_df.select("source_row")]
    ).selectExpr(
        "source_row",
        "case when best is null then 'new' when best.differences = 0 then 'stored' else 'differs' end as status",
        "best.admission_id",
        "nullif(array_join(best.differing, ','), '') as differing_columns",
    )


def _visit(patient_hash: Column, date: str) -> Column:
    return xxhash64(patient_hash, date).alias("visit")


def _get_stored_visits(tables: Tables) -> DataFrame:
    """Return the ``admission_id`` and ``visit`` hash of each stored admission with a matching patient row."""
    patient_hashes = tables[PATIENT.name].select(
        PATIENT.key, xxhash64(*PATIENT.attributes).alias("patient")
    )
    joined_df = tables["admission"].join(patient_hashes, PATIENT.key)
    return joined_df.select("admission_id", _visit(col("patient"), "date_of_admission"))


def _get_stored_versions(admission: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate admissions by stay key and comparison values (``stored``), keeping the lowest ``admission_id``."""

    def join_natural_keys(
        df: DataFrame, parents: tuple[Table, ...], how: str
    ) -> DataFrame:
        for parent in parents:
            df = df.join(
                tables[parent.name].toDF(parent.key, *NATURAL_KEYS[parent]),
                parent.key,
                how,
            )
        return df

    keyed_df = join_natural_keys(admission, (PATIENT, HOSPITAL), "inner").withColumn(
        "stay", struct(*_STAY_KEY_COLUMNS)
    )
    return (
        join_natural_keys(keyed_df, (DOCTOR, INSURER, CONDITION, MEDICATION), "left")
        .groupBy("stay", struct(*COMPARISON_COLUMNS).alias("stored"))
        .agg(F.min("admission_id").alias("admission_id"))
    )


def _explode_column_subsets(df: DataFrame, struct_column: str) -> DataFrame:
    """Explode each row into one row per subset of the comparison columns. ``subset`` holds the bitmask and values."""
    masked_fields = ", ".join(
        f"if(getbit(bits, {bit}) = 1, {struct_column}.{c}, null) as {c}"
        for bit, c in enumerate(COMPARISON_COLUMNS)
    )
    subsets_expr = f"transform(sequence(0, {_NUM_SUBSETS - 1}), bits -> struct(bits as bits, {masked_fields}))"
    return df.withColumn("subset", explode(expr(subsets_expr)))
