"""Ingest queries and jobs over the tables at a location. Jobs publish to ``target``, or to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.functions.parsing import NULL_TOKENS
from wardlight.ingest import cleaning, deliveries, load, matching, normalize
from wardlight.schema import ADMISSION, PATIENT
from wardlight.sources.scratch import materialize
from wardlight.sources.store import Store
from wardlight.sources.tables import open_tables, read_table, read_tables

# Null tokens and date formats used in source extracts. Ambiguous dates are parsed month first.
EXTRACT_RULES = cleaning.TextRules(
    (*NULL_TOKENS, "n/a", "nan", "null", "Unknown"), ("MM/dd/yyyy", "dd/MM/yyyy")
)


def clean_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw records with a positive billing amount, with columns renamed and cast."""
    return cleaning.clean(read_table(spark, location, "raw_admissions"))


def validate_admissions(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Classify each raw record as dropped, rejected or accepted, and quarantine the rejected ones."""
    validated_df = cleaning.validate_records(
        read_table(spark, location, "raw_admissions")
    )
    status_df = materialize(
        validated_df.select("source_row", "status", "failed_columns", "original")
    )
    Store(spark, target).publish({load.QUARANTINE_TABLE: cleaning.rejected(status_df)})
    return status_df.drop("original")


def build_patients(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct patients in the accepted raw records, with surrogate keys in first-seen order."""
    records = cleaning.accepted(
        cleaning.validate_records(read_table(spark, location, "raw_admissions"))
    )
    return normalize.assign_surrogate_keys(
        normalize.extract_distinct_parents(records, PATIENT), PATIENT
    )


def build_name_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """Build the doctor, hospital, insurer, condition and medication dimensions, with ids, from accepted raw records."""
    raw_df = read_table(spark, location, "raw_admissions")
    return normalize.extract_name_dimensions(
        cleaning.accepted(cleaning.validate_records(raw_df))
    )


def resolve_keys(spark: SparkSession, location: str) -> DataFrame:
    """Look up the foreign keys of each raw record with a positive billing amount whose required parents all exist."""
    tables = open_tables(spark, location)
    return normalize.resolve_foreign_keys(
        cleaning.clean(tables["raw_admissions"]), tables
    )


def merge_patients(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge a delivery's new patients into the patient table and publish the result. Existing ids do not change."""
    raw_df, patient_df = read_tables(spark, location, "raw_admissions", "patient")
    merged_df = normalize.merge_parents(
        cleaning.accepted(cleaning.validate_records(raw_df)), PATIENT, patient_df
    )
    return Store(spark, target).publish({"merged_patient": merged_df})["merged_patient"]


def append_admissions(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Append the raw records to a copy of the eight tables, and return the new admissions and their test results."""
    tables = open_tables(spark, location)
    store = Store(spark, target)
    load.copy_tables(tables, store)
    report = load.append_delivery(tables["raw_admissions"], store)
    return load.get_loaded_admissions(store.snapshot(), report.delivery).select(
        "source_row", *ADMISSION.columns, "test_result_id", "test_result"
    )


def ingest_csv_deliveries(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    files: str | None = None,
    strict: bool = False,
    rules: cleaning.TextRules = EXTRACT_RULES,
) -> DataFrame:
    """Load the extracts that have the admission columns into the eight tables, and return each data line's status.

    Lines are read from the ``extract_lines`` table or, if ``files`` is given, from the CSV files at that path.
    """
    if files:
        raw_df = deliveries.read_delivery(spark, files)
    else:
        raw_df = deliveries.parse_delivery_lines(
            read_table(spark, location, "extract_lines")
        )
    delivery = load.Delivery(raw_df, rules=rules)
    draft = Store(spark, target).draft()
    load.replace_tables(draft, delivery, strict)
    tables = draft.publish()
    loaded_df = load.get_loaded_admissions(tables).join(tables["patient"], "patient_id")
    lines = delivery.rows.filter(col("status") != deliveries.HEADER).select(
        "source_row", "line", "status"
    )
    return lines.join(
        loaded_df.join(tables["medication"], "medication_id", "left"),
        "source_row",
        "left",
    ).selectExpr(
        *(
            "line.line_id",
            "line.file_name",
            "status",
            "admission_id",
            "patient_id",
            "doctor_id",
            "hospital_id",
        ),
        *(
            "name as patient_name",
            "date_of_admission",
            "discharge_date",
            "billing_amount",
        ),
        *("medication_name", "test_result"),
    )


def match_stored_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Classify each accepted raw record's stay as new, already stored, or stored with different values."""
    tables = open_tables(spark, location)
    return matching.match_records(
        cleaning.accepted(cleaning.validate_records(tables["raw_admissions"])), tables
    )
