"""Warehouse jobs that read the tables at ``location`` and publish to ``target``, or to a scratch store by default."""

from __future__ import annotations

from datetime import UTC, datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.sources import files
from wardlight.sources.jdbc import SETTINGS_PREFIX, Database
from wardlight.sources.scratch import materialize, scratch_path
from wardlight.sources.store import Store
from wardlight.sources.tables import (
    open_tables,
    read_table,
    read_tables,
    fingerprint_tables,
)
from wardlight.warehouse import (
    changes,
    extended_star,
    layouts,
    rollups,
    star,
    star_refresh,
)

VERSIONS = "admission_versions"
DEFAULT_INSTANT = datetime(2025, 2, 15, tzinfo=UTC)


def _publish(name: str, df: DataFrame, target: str | None) -> DataFrame:
    return Store(df.sparkSession, target).publish({name: df})[name]


def build_star_schema(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the staging models, the five dimensions and the admissions fact table, and return the fact table."""
    return star.publish_star(open_tables(spark, location), Store(spark, target))[
        star.FACT
    ]


def refresh_star_schema(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema if it is missing, refresh it from the change log, and return the fact table."""
    tables = open_tables(spark, location)
    store = Store(spark, target)
    star_refresh.publish_for_refresh(tables, store)
    return star.open_star(
        star_refresh.refresh_star(tables["admission_changes"], store)
    )[star.FACT]


def build_extended_star(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema at admission grain, and return the fact table with each patient's age group."""
    published = Store(spark, target).publish(
        extended_star.build_extended_star_tables(open_tables(spark, location))
    )
    fact = published[extended_star.STAY_FACT]
    return fact.join(published["dim_patient"], "patient_key", "left").select(
        *fact.columns, "age_group"
    )


def build_date_dimension(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the date dimension, and return it with daily admission and discharge counts."""
    admission = read_table(spark, location, "admission")
    date_dim = _publish(
        extended_star.DATE_DIMENSION, extended_star.dim_date(admission), target
    )
    return extended_star.with_daily_admissions_and_discharges(date_dim, admission)


def monthly_readmission_rate(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the 30-day readmission rate per hospital and month."""
    rates = rollups.compute_monthly_readmission_rate(
        *read_tables(spark, location, "admission", "patient")
    )
    return _publish("monthly_readmission_rate", rates, target)


def billing_cube(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish a cube of admissions, patients and billing by year, admission type, insurer and condition."""
    return _publish(
        "billing_cube",
        rollups.billing_cube(read_table(spark, location, "admission")),
        target,
    )


def refresh_monthly_billing(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Refresh the monthly billing rollup from the change log, and return a before-and-after comparison."""
    tables = open_tables(spark, location)
    store = Store(spark, target)
    rollups.publish_monthly_billing(
        tables["admission"], store, fingerprint_tables(tables, ["admission"])
    )
    refreshed = rollups.refresh_monthly_billing(
        tables["admission"], tables["admission_changes"], store
    )
    return rollups.compare_monthly_billing(
        refreshed[rollups.MONTHLY_BILLING_BASE], refreshed[rollups.MONTHLY_BILLING]
    )


def cluster_admissions(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write admissions bucketed by patient and sorted by date, and return patient timelines from that table."""
    base_path = target or scratch_path(spark, "clustered")
    return layouts.patient_timelines(
        layouts.write_bucketed_by_patient(
            read_table(spark, location, "admission"), base_path
        )
    )


def partition_admissions(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write admissions partitioned by year and month, and return a summary of each partition."""
    admission = read_table(spark, location, "admission")
    return layouts.summarize_month_partitions(
        layouts.write_partitioned_by_month(admission, Store(spark, target))
    )


def apply_admission_changes(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into the admission table, and publish the result along with a table of invalid changes."""
    admission, change_log = read_tables(
        spark, location, "admission", "admission_changes"
    )
    merged = changes.apply_changes(
        admission, materialize(changes.get_latest_changes(change_log))
    )
    tables = {
        "admission": merged,
        changes.INVALID_CHANGES: changes.invalid_changes(change_log),
    }
    return Store(spark, target).publish(tables)["admission"]


def admission_versions(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history: every version of each admission with its validity interval."""
    history = changes.build_version_history(
        *read_tables(spark, location, "admission", "admission_changes")
    )
    return _publish(VERSIONS, history, target)


def admissions_as_of(
    spark: SparkSession, location: str, instant: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Return the admission table as of ``instant``. A naive datetime is treated as UTC.

    ``location`` is a store written by ``admission_versions``. If it holds only the source tables, that job runs first.
    """
    tables = open_tables(spark, location)
    versions = (
        tables[VERSIONS] if VERSIONS in tables else admission_versions(spark, location)
    )
    return changes.get_versions_as_of(
        versions, lit(instant if instant.tzinfo else instant.replace(tzinfo=UTC))
    )


def billing_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily restatements of monthly admissions and billing caused by inserts, updates and deletes."""
    return changes.compute_restatements(
        *read_tables(spark, location, "admission", "admission_changes")
    )


def _create_derby_database(spark: SparkSession) -> Database:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    database_uri = urlparse(files.qualify_path(spark, scratch_path(spark, "database")))
    subprotocol = "directory" if database_uri.scheme == "file" else "memory"
    return Database(
        spark,
        f"jdbc:derby:{subprotocol}:{database_uri.path};create=true",
        connections=2,
    )
