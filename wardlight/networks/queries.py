"""Graph queries over the tables at a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.networks import care, persons
from wardlight.sources.tables import read_table, read_tables


def link_patient_records(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each patient record to a person, tolerating one-year age differences and name typos."""
    return persons.link_patients(read_table(spark, location, "patient"))


def missed_readmissions(spark: SparkSession, location: str) -> DataFrame:
    """Find 30-day readmissions that are only detectable after patient record linkage."""
    admission, patient = read_tables(spark, location, "admission", "patient")
    return persons.find_missed_readmissions(admission, persons.link_patients(patient))


def hospital_networks(spark: SparkSession, location: str) -> DataFrame:
    """Find networks of hospitals that account for a large share of each other's patient moves."""
    return care.find_hospital_networks(
        *read_tables(spark, location, "admission", "patient", "hospital")
    )


def hospital_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each hospital's centrality in the inter-hospital patient flow graph."""
    return care.compute_hospital_centrality(
        *read_tables(spark, location, "admission", "patient", "hospital")
    )


def doctor_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect communities of doctors who treat the same patients, within and across hospitals."""
    return care.detect_doctor_communities(
        *read_tables(spark, location, "admission", "patient", "doctor")
    )
