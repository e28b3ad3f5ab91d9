"""Dashboard dataset: one record per admission and test result, or one record for an admission with no results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    struct,
    unix_micros,
)

from wardlight.functions.labels import display_doctor, display_hospital, display_type
from wardlight.schema import DOCTOR, HOSPITAL, PATIENT
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import Tables
from wardlight.warehouse.star import DIMENSIONS, FACT, STAR_KEYS, StarViews

LATEST_RECORDS_LIMIT = 500


def records(star_tables: Tables) -> DataFrame:
    """Left join the fact table to its dimensions and add display labels. Unmatched keys yield null attributes."""
    fact_df = joined_df = star_tables[FACT]
    for name, table in DIMENSIONS.items():
        joined_df = joined_df.join(star_tables[name], STAR_KEYS[table.key], "left")
    return joined_df.select(
        *fact_df.columns,
        "hospital_name",
        "doctor_name",
        "age",
        "gender",
        "blood_type",
        col("provider_name").alias("insurance_provider"),
        col("condition_name").alias("medical_condition"),
        display_hospital("hospital_key").alias("display_hospital"),
        display_doctor("doctor_key").alias("display_doctor"),
        display_type().alias("display_type"),
    )


def weight_admissions(admission_df: DataFrame, test_result_df: DataFrame) -> DataFrame:
    """Return one row per admission, with its dashboard record count as the ``records`` weight.

    This is cheaper for metrics that do not need the test result itself: only the few admissions with
    multiple results are on the right side of the join.
    """
    multi_result_df = (
        test_result_df.groupBy("admission_id")
        .agg(count("*").alias("records"))
        .filter("records > 1")
    )
    return admission_df.join(multi_result_df, "admission_id", "left").fillna(
        1, ["records"]
    )


def latest(df: DataFrame, limit: int = LATEST_RECORDS_LIMIT) -> DataFrame:
    """Return the ``limit`` most recent records, newest first, with their rank in ``place``.

    Ties are broken by admission key and test result, or by line ID for records from extracts.
    """
    tiebreakers = (
        ("admission_key", "tr") if "admission_key" in df.columns else ("line_id",)
    )
    latest_df = df.orderBy(desc("date_of_admission"), *tiebreakers).limit(limit)
    sortable_record = struct(
        -unix_micros("date_of_admission"), *tiebreakers, struct("*").alias("record")
    )
    return (
        latest_df.agg(sort_array(collect_list(sortable_record)).alias("entries"))
        .select(posexplode("entries.record").alias("index", "record"))
        .selectExpr("index + 1 as place", "record.*")
    )


def get_latest_unfiltered(
    tables: Tables, limit: int = LATEST_RECORDS_LIMIT
) -> DataFrame:
    """Compute ``latest`` for the unfiltered dataset, joining only the most recent admissions.

    Every admission has at least one record, so the latest N records come from the latest N admissions.
    These admissions are broadcast in semi joins, so the large tables are scanned but not shuffled.
    """
    latest_df = materialize(
        tables["admission"]
        .orderBy(desc("date_of_admission"), "admission_id")
        .limit(limit)
    )
    join_keys = {"test_result": "admission_id"} | {
        table.name: table.key for table in (PATIENT, DOCTOR, HOSPITAL)
    }
    pruned_tables = {
        name: tables[name].join(broadcast(latest_df), key, "semi")
        for name, key in join_keys.items()
    }
    pruned_tables |= {
        name: tables[name] for name in ("insurance_provider", "medical_condition")
    }
    return latest(records(StarViews(pruned_tables | {"admission": latest_df})), limit)
