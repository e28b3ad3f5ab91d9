"""Clinical reports on test outcomes, patients and medications by medical condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    posexplode,
    sort_array,
)

from wardlight.schema import TEST_OUTCOMES
from wardlight.sources.scratch import materialize


def outcomes_by_condition(
    test_result: DataFrame, admission: DataFrame, condition: DataFrame
) -> DataFrame:
    """Count test outcomes per known condition, ordered by descending abnormal rate.

    Results outside ``TEST_OUTCOMES`` count toward the total only.
    """
    counts = [
        expr(f"count_if(test_result = '{outcome}') as {outcome.lower()}_count")
        for outcome in TEST_OUTCOMES
    ]
    return (
        test_result.join(admission, "admission_id")
        .join(condition, "condition_id")
        .groupBy("condition_name")
        .agg(count("*").alias("total_tests"), *counts)
        .withColumn(
            "abnormal_rate_percent",
            expr("cast(100.0 * abnormal_count / total_tests as decimal(5,2))"),
        )
        .orderBy(desc("abnormal_rate_percent"), "condition_name")
    )


def patients_by_condition(admission: DataFrame, condition: DataFrame) -> DataFrame:
    """Compute the exact distinct patient count and share of all patients for each known condition.

    Shares may sum to more than 1 because a patient can have multiple conditions.
    """
    total_patients = admission.agg(count_distinct("patient_id")).scalar()
    return (
        admission.groupBy("condition_id")
        .agg(
            count("*").alias("admissions"),
            count_distinct("patient_id").alias("patients"),
        )
        .join(condition, "condition_id")
        .select(
            "condition_name",
            "admissions",
            "patients",
            (col("patients") / total_patients).alias("patient_share"),
        )
    )


def medication_by_condition(
    admission: DataFrame, condition: DataFrame, medication: DataFrame
) -> DataFrame:
    """Compute medication frequency per known condition. Missing or unmatched medications are reported as null."""
    diagnoses = admission.join(condition, "condition_id")
    condition_totals = diagnoses.groupBy("condition_name").agg(
        count("*").alias("condition_admissions")
    )
    return (
        diagnoses.join(medication, "medication_id", "left")
        .groupBy("condition_name", "medication_name")
        .agg(
            count("*").alias("admissions"),
            count_distinct("patient_id").alias("patients"),
        )
        .join(condition_totals, "condition_name")
        .withColumn("share", expr("admissions / condition_admissions"))
        .drop("condition_admissions")
    )


def condition_pairs(admission: DataFrame, condition: DataFrame) -> DataFrame:
    """Find pairs of known conditions that co-occur in patients, and compute their lift.

    To avoid a self-join on admissions, each patient is aggregated to a set of conditions, bounded by the size
    of the condition table. Patients with identical sets are counted together before the sets are exploded.
    """
    condition_sets = materialize(
        admission.join(condition, "condition_id")
        .groupBy("patient_id")
        .agg(sort_array(collect_set("condition_name")).alias("conditions"))
        .groupBy("conditions")
        .agg(count("*").alias("patients"))
    )
    exploded = condition_sets.select(
        "*", posexplode("conditions").alias("index", "condition_a")
    )
    condition_counts = exploded.groupBy("condition_a").agg(
        F.sum("patients").alias("patients_a")
    )
    pair_counts = (
        exploded.withColumn(
            "condition_b",
            expr("explode(slice(conditions, index + 2, size(conditions)))"),
        )
        .groupBy("condition_a", "condition_b")
        .agg(F.sum("patients").alias("patients"))
    )
    lift = (
        expr("patients / patients_a / patients_b")
        * condition_sets.agg(F.sum("patients")).scalar()
    )
    return (
        pair_counts.join(condition_counts, "condition_a")
        .join(condition_counts.toDF("condition_b", "patients_b"), "condition_b")
        .select(
            "condition_a",
            "condition_b",
            "patients",
            "patients_a",
            "patients_b",
            lift.alias("lift"),
        )
    )
