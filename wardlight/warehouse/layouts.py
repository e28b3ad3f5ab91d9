"""Copies of the admission table for its two common access patterns: bucketed by patient and partitioned by month."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month, year

from wardlight.functions.dates import utc_day, utc_midnight
from wardlight.functions.money import total
from wardlight.operators.ordered import row_number, lag
from wardlight.operators.timeline import (
    TIMELINE_ORDER,
    TIMELINE_SLICE,
    with_timeline_windows,
    with_timeline_slices,
)
from wardlight.session import get_shuffle_partitions
from wardlight.sources import files
from wardlight.sources.scratch import materialize
from wardlight.sources.store import MissingTable, Store

BY_PATIENT = "admission_by_patient"
BY_MONTH = "admission_by_month"

_BUCKET_KEY = ("patient_id", TIMELINE_SLICE)
_BUCKET_ORDER = (*_BUCKET_KEY, *TIMELINE_ORDER)

_MONTH_COLUMNS = ["admission_year", "admission_month"]


def write_bucketed_by_patient(
    admission: DataFrame, base_path: str, table: str = BY_PATIENT, buckets: int = 0
) -> DataFrame:
    """Write admissions to a catalog table, bucketed by patient and sorted by date, and return the table.

    This replaces a database index on (patient, date): timeline queries on the table need no shuffle.
    Patients with too many rows for one bucket are split into consecutive slices. Each run writes to a new
    subdirectory and then points the table and ``read_bucketed_by_patient`` at it. ``buckets`` defaults to the
    session's shuffle partition count.
    """
    spark = admission.sparkSession
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table, so replacing it would delete its data"
        )
    buckets = buckets or get_shuffle_partitions(spark)
    copy_name = f"{BY_PATIENT}_{uuid4().hex}"
    (
        with_timeline_slices(admission)
        .repartition(buckets, *_BUCKET_KEY)
        .write.bucketBy(buckets, *_BUCKET_KEY)
        .sortBy(*_BUCKET_ORDER)
        .saveAsTable(
            table,
            format="parquet",
            mode="overwrite",
            path=files.qualify_path(spark, f"{base_path}/{copy_name}"),
        )
    )
    bucketed = spark.table(table)
    draft = Store(spark, base_path).draft()
    draft.notes[BY_PATIENT] = {
        "copy": copy_name,
        "buckets": buckets,
        "columns": bucketed.schema.toDDL(),
    }
    draft.publish()
    return bucketed


def read_bucketed_by_patient(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the last completed output of ``write_bucketed_by_patient`` as a bucketed table. No metastore is required."""
    layout = Store(spark, base_path).snapshot().notes.get(BY_PATIENT)
    if not layout:
        raise MissingTable(BY_PATIENT, base_path)
    copy_name = layout["copy"]
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {copy_name} ({layout["columns"]}) USING parquet
            CLUSTERED BY ({", ".join(_BUCKET_KEY)}) SORTED BY ({", ".join(_BUCKET_ORDER)})
            INTO {layout["buckets"]} BUCKETS LOCATION :path""",
        {"path": files.qualify_path(spark, f"{base_path}/{copy_name}")},
    )
    return spark.table(copy_name)


def patient_timelines(admission: DataFrame) -> DataFrame:
    """Return each patient's admissions with a visit number and the previous admission date."""
    window_columns = {
        "visit_no": row_number(),
        "previous_admission_date": lag("date_of_admission"),
    }
    return with_timeline_windows(admission, window_columns).select(
        "admission_id", "patient_id", "date_of_admission", *window_columns
    )


def _with_month_columns(admissions: DataFrame) -> DataFrame:
    day = utc_day("date_of_admission")
    return admissions.withColumns(
        {"admission_year": year(day), "admission_month": month(day)}
    )


def write_partitioned_by_month(admission: DataFrame, store: Store) -> DataFrame:
    """Publish admissions partitioned by UTC year and month, and return the published table."""
    draft = store.draft()
    draft.replace(BY_MONTH, _with_month_columns(admission), partition_by=_MONTH_COLUMNS)
    return draft.publish()[BY_MONTH]


def overwrite_month_partitions(admissions: DataFrame, store: Store) -> DataFrame:
    """Overwrite the month partitions present in ``admissions``. Other partitions are not rewritten."""
    draft = store.draft()
    updates = _with_month_columns(admissions)
    draft.merge(
        BY_MONTH,
        updates,
        materialize(updates.select(_MONTH_COLUMNS).distinct()),
        _MONTH_COLUMNS,
    )
    return draft.publish()[BY_MONTH]


def filter_by_admission_date(
    admissions_by_month: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter admissions to an inclusive UTC date range, pruning month partitions outside it."""
    month_index = expr("admission_year * 12 + admission_month")
    admitted_at = col("date_of_admission")
    return admissions_by_month.filter(
        month_index.between(
            start_date.year * 12 + start_date.month, end_date.year * 12 + end_date.month
        )
        & (admitted_at >= utc_midnight(start_date))
        & (admitted_at < utc_midnight(end_date, days_later=1))
    )


def summarize_month_partitions(admissions_by_month: DataFrame) -> DataFrame:
    """Return the admission count, total billing and admission date range of each month partition."""
    return admissions_by_month.groupBy(_MONTH_COLUMNS).agg(
        count("*").alias("admissions"),
        total().alias("total_billing"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
    )
