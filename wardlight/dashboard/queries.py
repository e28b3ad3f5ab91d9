"""Dashboard queries and jobs over the tables at ``location``. Jobs publish to ``target``, or to a temporary store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wardlight.dashboard import (
    dataset,
    distributions,
    extracts,
    figures,
    filters,
    imputation,
    refresh,
)
from wardlight.dashboard.filters import DEFAULT_FILTER, Selection
from wardlight.plans import extract_dashboard
from wardlight.sources.scratch import materialize
from wardlight.sources.store import Store
from wardlight.sources.tables import Tables, open_tables, read_table, read_tables
from wardlight.warehouse.star import STAR_KEYS, StarViews


def _get_weighted_admissions(tables: Tables) -> DataFrame:
    return dataset.weight_admissions(tables["admission"], tables["test_result"])


def dashboard_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Return the admissions fact table enriched with names, patient attributes and display labels."""
    return dataset.records(StarViews(open_tables(spark, location)))


def dashboard_refresh(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    selection: Selection = DEFAULT_FILTER,
) -> DataFrame:
    """Publish all KPIs and charts for a filter, and return the panels aggregated by label."""
    return refresh.refresh(
        dashboard_dataset(spark, location), selection, Store(spark, target)
    )["panels"]


def export_filtered_csv(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    selection: Selection = DEFAULT_FILTER,
) -> DataFrame:
    """Export the filtered records as CSV, and return the exported data."""
    return refresh.export_csv(
        dashboard_dataset(spark, location), selection, Store(spark, target)
    )[refresh.EXPORT]


def dashboard_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Compute the five KPIs for each saved filter."""
    tables = open_tables(spark, location)
    saved_filters = tables["dashboard_filters"]
    matches = filters.match_admissions(
        _get_weighted_admissions(tables), saved_filters, tables
    )
    return figures.compute_kpis_by_group(
        saved_filters.select("filter_id"), matches.withColumnsRenamed(STAR_KEYS)
    )


def filter_options(spark: SparkSession, location: str) -> DataFrame:
    """Return the ranked options for the five categorical filters."""
    return filters.options(open_tables(spark, location))


def date_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest and latest admission dates, which bound the date filter."""
    return filters.date_bounds(read_table(spark, location, "admission"))


def condition_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Count records by admission type and condition, with a subtotal per type."""
    tables = open_tables(spark, location)
    with_conditions = _get_weighted_admissions(tables).join(
        tables["medical_condition"], "condition_id"
    )
    return figures.condition_hierarchy(
        with_conditions, "admission_type", "condition_name"
    )


def revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate revenue by admission timestamp."""
    return figures.revenue_trend(_get_weighted_admissions(open_tables(spark, location)))


def billing_box_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of billing amounts per admission type."""
    return distributions.box_statistics(
        _get_weighted_admissions(open_tables(spark, location)), "admission_type"
    )


def billing_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return admissions whose billing amount is outside the box plot fences for their admission type."""
    tables = open_tables(spark, location)
    return distributions.find_billing_outliers(
        tables["admission"], _get_weighted_admissions(tables)
    )


def age_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Count records in 20 equal-width bins of patient age."""
    tables = open_tables(spark, location)
    counts_by_patient = (
        _get_weighted_admissions(tables)
        .groupBy("patient_id")
        .agg(F.sum("records").alias("records"))
    )
    return distributions.age_histogram(
        counts_by_patient.join(tables["patient"], "patient_id")
    )


def latest_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the 500 most recent records."""
    return dataset.get_latest_unfiltered(open_tables(spark, location))


def impute_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw record's insurer and condition, with missing values randomly imputed and flagged."""
    raw, insurer = read_tables(spark, location, "raw_admissions", "insurance_provider")
    return imputation.impute_categories(
        raw.select("source_row", "insurance_provider", "medical_condition"), insurer
    )


def read_csv_extracts(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Parse extract lines into fields using each file's header, and quarantine malformed lines."""
    lines = read_table(spark, location, "extract_lines")
    parsed = extracts.split_lines(lines, extracts.infer_file_layouts(lines))
    Store(spark, target).publish({"malformed_lines": extracts.malformed_lines(parsed)})
    return parsed.select("line_id", "file_name", "status", "field_values")


def resolve_extract_headers(spark: SparkSession, location: str) -> DataFrame:
    """Map each extract's headers to dashboard columns and identify its date column."""
    return extracts.map_headers_to_columns(
        extracts.infer_file_layouts(read_table(spark, location, "extract_lines"))
    )


def conform_extracts(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Conform the extracts to one typed schema, and publish the result along with the excluded files and lines."""
    lines = read_table(spark, location, "extract_lines")
    layouts = extracts.infer_file_layouts(lines)
    typed = materialize(extracts.cast_lines(extracts.split_lines(lines, layouts)))
    tables = {
        "conformed_extracts": extracts.get_conformed_lines(typed),
        "undated_files": extracts.undated_files(layouts),
        "invalid_date_lines": extracts.invalid_date_lines(typed),
    }
    return Store(spark, target).publish(tables)["conformed_extracts"]


def extract_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Compute the five KPIs for each extract with a date column, including extracts with no valid lines.

    The average length of stay is 0 if a file has no discharge column, and null if all its discharge dates are null.
    """
    lines = read_table(spark, location, "extract_lines")
    layouts = extracts.infer_file_layouts(lines)
    typed = materialize(extracts.cast_lines(extracts.split_lines(lines, layouts)))
    records = (
        Selection()
        .apply(extracts.to_dashboard_records(typed))
        .withColumn("records", lit(1))
    )
    return (
        figures.compute_kpis_by_group(extracts.get_dated_files(layouts), records)
        .withColumn("avg_stay_days", expr("if(has_discharge, avg_stay_days, 0)"))
        .drop("has_discharge")
    )


def extracts_to_dashboard(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    files: str | None = None,
    selection: Selection = DEFAULT_FILTER,
    impute: bool = False,
) -> DataFrame:
    """Publish the full dashboard from the extracts, and return the panels and KPIs for each saved filter.

    Extracts are read from the CSV files at ``files`` if given, otherwise from the ``extract_lines`` table.
    """
    tables = open_tables(spark, location)
    lines = (
        extracts.read_extract_files(spark, files) if files else tables["extract_lines"]
    )
    insurers = tables["insurance_provider"] if impute else None
    snapshot = extract_dashboard.publish_dashboard_from_extracts(
        lines, Store(spark, target), selection, tables["dashboard_filters"], insurers
    )
    return snapshot[extract_dashboard.SELECTION_PANELS]
