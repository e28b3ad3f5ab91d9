"""Duplicate detection, profiling and reconciliation of raw files before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from wardlight.functions import parsing
from wardlight.functions.dates import whole_days
from wardlight.functions.money import total
from wardlight.ingest.cleaning import ACCEPTED, DROPPED, REJECTED, validate_records
from wardlight.operators.combine import union_all
from wardlight.schema import RAW_FIELDS


def find_duplicate_records(raw: DataFrame) -> DataFrame:
    """Find groups of records with identical raw fields. If loaded, these duplicates would look like readmissions.

    Records are shuffled as the SHA-256 hash of their JSON encoding, which distinguishes nulls from empty strings.
    """
    return (
        raw.groupBy(unhex(sha2(to_json(struct(*RAW_FIELDS)), 256)).alias("digest"))
        .agg(
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
            count("*").alias("copies"),
            count_distinct("file_name").alias("files"),
        )
        .filter("copies > 1")
        .drop("digest")
    )


def _is_unparseable() -> Column:
    """Return whether ``value`` fails to parse as the type of ``field_name``.

    A negative billing amount of any magnitude counts as parseable.
    """
    field = col("field_name")
    is_negative = coalesce(parsing.to_double("value") < 0, lit(False))
    return (
        when(field.isin("age", "room_number"), parsing.to_int("value").isNull())
        .when(
            field.isin("date_of_admission", "discharge_date"),
            parsing.to_instant("value").isNull(),
        )
        .when(
            field == "billing_amount", parsing.to_bill("value").isNull() & ~is_negative
        )
        .otherwise(False)
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute each field's missing, unparseable and distinct counts and its maximum length in a single pass.

    Rows are grouped by value first, so each distinct value is parsed only once.
    """
    value_counts = (
        raw.unpivot([], list(RAW_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    all_fields = raw.sparkSession.range(1).select(
        explode(lit(list(RAW_FIELDS))).alias("field_name")
    )

    def count_records_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        union_all([value_counts, all_fields])
        .withColumn("value", parsing.unless_missing("value"))
        .groupBy("field_name")
        .agg(
            count_records_where(isnull("value")).alias("missing"),
            count_records_where(isnotnull("value") & _is_unparseable()).alias(
                "unreadable"
            ),
            count("value").alias("distinct_values"),
            coalesce(F.max(length("value")), lit(0)).alias("max_length"),
        )
    )


def reconcile_files(raw: DataFrame) -> DataFrame:
    """Count each file's records by status, with the revenue and maximum reporting delay of accepted records."""
    is_accepted = col("status") == ACCEPTED
    return (
        validate_records(raw, keep=("file_name", "received_at"))
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_read"),
            *(
                count_if(col("status") == status).alias(status)
                for status in (DROPPED, REJECTED, ACCEPTED)
            ),
            total(when(is_accepted, col("billing_amount"))).alias("accepted_billing"),
            F.max(
                when(is_accepted, whole_days("date_of_admission", "received_at"))
            ).alias("max_delay_days"),
        )
    )
