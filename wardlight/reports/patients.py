"""Patient reports: demographics, cohort return rates and flows between hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    try_divide,
)

from wardlight.functions.dates import length_of_stay_days, utc_month
from wardlight.functions.labels import age_group
from wardlight.functions.money import total
from wardlight.operators.ordered import lag
from wardlight.operators.timeline import with_timeline_windows, within_days


def age_group_profile(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Aggregate patients, admissions, billing and mean length of stay by age group and gender.

    Admissions with no match in ``patient`` are excluded.
    """
    patient_totals = admission.groupBy("patient_id").agg(
        count("*").alias("admissions"),
        total().alias("billing"),
        F.sum(length_of_stay_days()).alias("days"),
        count("discharge_date").alias("discharged"),
    )
    return (
        patient_totals.join(patient, "patient_id")
        .groupBy(age_group().alias("age_group"), "gender")
        .agg(
            count("*").alias("patients"),
            F.sum("admissions").alias("admissions"),
            total("billing").alias("total_billing"),
            try_divide(F.sum("days"), F.sum("discharged")).alias("avg_stay_days"),
        )
    )


def cohort_returns(admission: DataFrame) -> DataFrame:
    """Group patients into cohorts by first admission month and compute each cohort's monthly return rate.

    The windows run over monthly aggregates, so partition size is bounded by the number of months, regardless of
    how many admissions a patient has.
    """
    patient_months = (
        admission.groupBy("patient_id", utc_month("date_of_admission").alias("month"))
        .agg(count("*").alias("admissions"), total().alias("billing"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
    )
    cohort_size = first("patients").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        patient_months.groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) as months_since"),
        )
        .agg(
            count("*").alias("patients"),
            F.sum("admissions").alias("admissions"),
            total("billing").alias("total_billing"),
        )
        .withColumn("return_rate", col("patients") / cohort_size)
    )


def hospital_moves(admission: DataFrame) -> DataFrame:
    """Return admissions where the patient's previous admission was at a different hospital.

    Adds ``from_hospital_id`` and ``previous_admission_date``, and renames ``hospital_id`` to ``to_hospital_id``.
    """
    lag_columns = {
        "from_hospital_id": lag("hospital_id"),
        "previous_admission_date": lag("date_of_admission"),
    }
    return (
        with_timeline_windows(admission, lag_columns)
        .withColumnRenamed("hospital_id", "to_hospital_id")
        .filter("from_hospital_id != to_hospital_id")
    )


def flows(admission: DataFrame) -> DataFrame:
    """Aggregate moves, distinct patients and revenue by origin and destination hospital."""
    return (
        hospital_moves(admission)
        .groupBy("from_hospital_id", "to_hospital_id")
        .agg(
            count("*").alias("moves"),
            count_distinct("patient_id").alias("patients"),
            count_if(within_days("previous_admission_date", "date_of_admission")).alias(
                "moves_within_30_days"
            ),
            total().alias("revenue_moved"),
        )
    )
