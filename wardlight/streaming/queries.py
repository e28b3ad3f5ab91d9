"""Entry points that run each stream over all available Parquet files in a folder and return its output table.

When rerun with the same ``target``, a stream resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.ingest.load import get_loaded_admissions
from wardlight.schema import DOCTOR, HOSPITAL, PATIENT
from wardlight.sources.store import Store
from wardlight.sources.tables import read_table
from wardlight.streaming import alerts, intake, totals
from wardlight.streaming.runner import MONTH, Sink, read_parquet_stream


def stream_ingest_admissions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load raw records into the eight tables as they arrive, and return a denormalized view joined on their IDs."""
    store = Store(spark, target)
    intake.ingest_records(
        read_parquet_stream(spark, folder, "raw_admissions"), Sink(store)
    ).awaitTermination()
    tables = store.snapshot()
    admissions = get_loaded_admissions(tables)
    # Join each dimension to the admission keys separately, so names are shuffled once rather than in every later join.
    for dimension in (PATIENT, DOCTOR, HOSPITAL):
        dimension_df = (
            tables[dimension.name].hint("merge")
            if dimension is PATIENT
            else tables[dimension.name]
        )
        lookup_df = (
            tables["admission"]
            .select("admission_id", dimension.key)
            .join(dimension_df, dimension.key)
        )
        admissions = admissions.drop(dimension.key).join(lookup_df, "admission_id")
    return admissions.selectExpr(
        "source_row",
        "admission_id",
        "patient_id",
        "doctor_id",
        "hospital_id",
        "name as patient_name",
        "age",
        "gender",
        "blood_type",
        "doctor_name",
        "hospital_name",
        "date_of_admission",
        "billing_amount",
        "test_result",
    )


def stream_drop_resent_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate raw records, regardless of how often or how late they are resent."""
    store = Store(spark, target)
    intake.drop_resent_records(
        read_parquet_stream(spark, folder, "raw_admissions"), Sink(store)
    ).awaitTermination()
    return store.snapshot()[intake.DEDUPLICATED_RECORDS]


def stream_apply_changes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply change events, which may arrive out of order, to a copy of the admission table."""
    store = Store(spark, target)
    admission = read_table(spark, folder, "admission")
    changes = read_parquet_stream(spark, folder, "admission_changes")
    intake.follow_changes(admission, changes, Sink(store)).awaitTermination()
    return store.snapshot()[intake.CURRENT_ADMISSIONS].drop(MONTH)


def stream_daily_revenue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally aggregate revenue and admission counts by day and admission type."""
    store = Store(spark, target)
    totals.start_daily_revenue_stream(
        read_parquet_stream(spark, folder, "admission"), Sink(store)
    ).awaitTermination()
    return store.snapshot()[totals.DAILY_REVENUE].drop("year")


def stream_hospital_kpis(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain each hospital's KPIs over four-week windows that slide by one week."""
    store = Store(spark, target)
    totals.start_hospital_kpis_stream(
        read_parquet_stream(spark, folder, "admission"), Sink(store)
    ).awaitTermination()
    return store.snapshot()[totals.HOSPITAL_KPIS].drop(MONTH)


def stream_readmission_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Flag 30-day readmissions as admissions arrive, and update the alerts when earlier stays arrive late."""
    store = Store(spark, target)
    admissions = read_parquet_stream(spark, folder, "admission")
    patient = read_table(spark, folder, "patient")
    alerts.start_readmission_alerts_stream(
        admissions, patient, Sink(store)
    ).awaitTermination()
    return store.snapshot()[alerts.READMISSION_ALERTS].drop(MONTH)


def stream_abnormal_results(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Join abnormal test results to their admissions, regardless of which arrives first."""
    store = Store(spark, target)
    admissions = read_parquet_stream(spark, folder, "admission")
    results = read_parquet_stream(spark, folder, "test_result")
    hospital = read_table(spark, folder, "hospital")
    alerts.start_abnormal_results_stream(
        admissions, results, hospital, Sink(store)
    ).awaitTermination()
    return store.snapshot()[alerts.ABNORMAL_RESULTS]
