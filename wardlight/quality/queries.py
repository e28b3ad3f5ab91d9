"""Data-quality queries over the tables at a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.quality import constraints, deliveries, integrity, stays
from wardlight.sources.store import Store
from wardlight.sources.tables import open_tables, read_table
from wardlight.warehouse.star import StarViews


def verify_load(spark: SparkSession, location: str) -> DataFrame:
    """Validate a completed load: the presence and row counts of the eight tables, and the required foreign keys."""
    return integrity.verify_tables(spark, open_tables(spark, location))


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find rows that violate any of the seven foreign keys between the stored tables."""
    return integrity.find_orphans(open_tables(spark, location))


def check_star_schema(spark: SparkSession, location: str) -> DataFrame:
    """Run the not-null and uniqueness tests on the star schema's keys."""
    return constraints.check_star(StarViews(open_tables(spark, location)))


def check_table_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Test the stored tables' primary keys, unique names, not-null columns, ages and billing amounts."""
    return constraints.check_tables(open_tables(spark, location))


def check_change_constraints(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Return the change records' constraint violations, and publish valid and invalid records separately."""
    tables = open_tables(spark, location)
    draft = Store(spark, target).draft()
    changes = tables["admission_changes"]
    draft.replace("change_violations", constraints.change_violations(changes, tables))
    valid_changes, invalid_changes = constraints.split_changes(
        changes, draft["change_violations"]
    )
    draft.replace_all(
        {"passing_changes": valid_changes, "failing_changes": invalid_changes}
    )
    return draft.publish()["change_violations"]


def duplicate_raw_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate raw records."""
    return deliveries.find_duplicate_records(
        read_table(spark, location, "raw_admissions")
    )


def profile_raw_fields(spark: SparkSession, location: str) -> DataFrame:
    """Compute each raw field's missing, unparseable and distinct counts and its maximum length."""
    return deliveries.profile_fields(read_table(spark, location, "raw_admissions"))


def reconcile_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Count the dropped, rejected and accepted records in each source file."""
    return deliveries.reconcile_files(read_table(spark, location, "raw_admissions"))


def overlapping_stays(spark: SparkSession, location: str) -> DataFrame:
    """Find admissions that begin before the same patient is discharged from an earlier stay."""
    return stays.find_overlapping_stays(read_table(spark, location, "admission"))
