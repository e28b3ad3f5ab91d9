"""Report entry points that read their input tables from a storage location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.timeline import READMISSION_DAYS
from wardlight.reports import (
    clinical,
    estimates,
    hospitals,
    patients,
    readmissions,
    revenue,
)
from wardlight.sources.store import Store
from wardlight.sources.tables import read_table, read_tables
from wardlight.warehouse.layouts import read_bucketed_by_patient


def hospital_revenue_rank(spark: SparkSession, location: str) -> DataFrame:
    """Rank hospitals by revenue, with admission count and mean bill."""
    return revenue.rank_hospitals(
        *read_tables(spark, location, "admission", "hospital")
    )


def insurers_above_average(spark: SparkSession, location: str) -> DataFrame:
    """Return insurers whose mean bill exceeds the mean across all admissions."""
    return revenue.insurers_above_average(
        *read_tables(spark, location, "admission", "insurance_provider")
    )


def top_condition_hospital(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten condition-hospital pairs by total billing."""
    tables = read_tables(spark, location, "admission", "medical_condition", "hospital")
    return revenue.top_condition_hospitals(*tables)


def monthly_hospital_billing(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate billing by hospital and admission month."""
    return revenue.monthly_hospital_billing(
        *read_tables(spark, location, "admission", "hospital")
    )


def insurance_usage(spark: SparkSession, location: str) -> DataFrame:
    """Count admissions and patients per insurer, with each insurer's share of admissions."""
    return revenue.insurance_usage(
        *read_tables(spark, location, "admission", "insurance_provider")
    )


def rolling_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Compute gap-filled daily revenue per insurer, with rolling 30-day and year-to-date totals."""
    return revenue.rolling_revenue(read_table(spark, location, "admission"))


def readmissions_30_days(
    spark: SparkSession,
    location: str,
    days: int = READMISSION_DAYS,
    clustered: str | None = None,
) -> DataFrame:
    """Return admissions that begin within ``days`` days (default 30) of the same patient's previous admission.

    If ``clustered`` is set to the target of ``cluster_admissions``, admissions are read from the bucketed copy there.
    """
    if clustered:
        admission = read_bucketed_by_patient(spark, clustered)
        patient = read_table(spark, location, "patient")
    else:
        admission, patient = read_tables(spark, location, "admission", "patient")
    return readmissions.readmissions(admission, patient, days)


def readmission_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Group each patient's admissions and 30-day readmissions into episodes of care, with date range and billing."""
    return readmissions.episodes(*read_tables(spark, location, "admission", "patient"))


def risk_adjusted_readmissions(spark: SparkSession, location: str) -> DataFrame:
    """Compare each hospital's observed readmissions with the number expected from its case mix."""
    return readmissions.risk_adjusted(
        *read_tables(spark, location, "admission", "patient")
    )


def test_results_by_condition(spark: SparkSession, location: str) -> DataFrame:
    """Compute test outcome counts and the abnormal rate per medical condition."""
    tables = read_tables(
        spark, location, "test_result", "admission", "medical_condition"
    )
    return clinical.outcomes_by_condition(*tables)


def patients_by_condition(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct patients per medical condition."""
    return clinical.patients_by_condition(
        *read_tables(spark, location, "admission", "medical_condition")
    )


def medication_by_condition(spark: SparkSession, location: str) -> DataFrame:
    """Count how often each medication is prescribed for each condition."""
    tables = read_tables(
        spark, location, "admission", "medical_condition", "medication"
    )
    return clinical.medication_by_condition(*tables)


def condition_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return pairs of conditions that co-occur in the same patients, with their lift."""
    return clinical.condition_pairs(
        *read_tables(spark, location, "admission", "medical_condition")
    )


def hospital_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Compute volume, revenue, length of stay, readmission rate and abnormal test rate for every hospital."""
    return hospitals.scorecard(
        *read_tables(spark, location, "hospital", "admission", "patient", "test_result")
    )


def top_doctors_per_hospital(spark: SparkSession, location: str) -> DataFrame:
    """Return each hospital's top three doctors by admission count, with their share of its admissions."""
    return hospitals.top_doctors(*read_tables(spark, location, "admission", "doctor"))


def length_of_stay_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean length of stay by admission month."""
    return hospitals.length_of_stay_trend(read_table(spark, location, "admission"))


def daily_census(spark: SparkSession, location: str) -> DataFrame:
    """Count the beds and rooms in use at each hospital at the end of each day."""
    return hospitals.daily_census(read_table(spark, location, "admission"))


def age_group_profile(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate patients, admissions, billing and length of stay by age group and gender."""
    return patients.age_group_profile(
        *read_tables(spark, location, "admission", "patient")
    )


def patient_cohort_returns(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly return rates and billing for patient cohorts defined by first admission month."""
    return patients.cohort_returns(read_table(spark, location, "admission"))


def patient_flows(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate patient moves and the associated revenue by origin and destination hospital."""
    return patients.flows(read_table(spark, location, "admission"))


def approx_distinct_counts(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct patients, doctors and hospitals per period."""
    sketches = estimates.monthly_sketches(read_table(spark, location, "admission"))
    published = Store(spark, target).publish({"monthly_sketches": sketches})
    return estimates.estimate_distinct_counts(published["monthly_sketches"])


def approx_billing_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate billing quartiles and upper-tail quantiles per admission type and condition."""
    return estimates.estimate_billing_quantiles(
        read_table(spark, location, "admission")
    )


def approx_frequent_cases(spark: SparkSession, location: str) -> DataFrame:
    """Return hospital-condition pairs that account for at least 0.1% of all admissions, with estimated counts."""
    return estimates.estimate_frequent_cases(read_table(spark, location, "admission"))


def sample_audit_admissions(
    spark: SparkSession, location: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 2% sample of admissions for billing audits, stratified by hospital, with weights."""
    return estimates.draw_audit_sample(
        read_table(spark, location, "admission"), seed=seed
    )
