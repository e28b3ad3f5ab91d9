"""Hospital and insurer revenue reports. Billing is aggregated by ID before joining lookup tables for names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    year,
)

from wardlight.functions.dates import utc_day
from wardlight.functions.money import mean_rounded_to_cents, total
from wardlight.operators.ordered import (
    row_number,
    lag,
    running_max,
    with_window_columns,
)
from wardlight.schema import TOTAL_TYPE
from wardlight.sources.scratch import materialize
from wardlight.warehouse.rollups import monthly_billing


def _aggregate_by_id(admission: DataFrame, *id_columns: str) -> DataFrame:
    return admission.groupBy(*id_columns).agg(
        count("*").alias("total_admissions"), total().alias("total_billing")
    )


def _reaggregate_totals(totals: DataFrame, *name_columns: str) -> DataFrame:
    return totals.groupBy(*name_columns).agg(
        F.sum("total_admissions").alias("total_admissions"),
        total("total_billing").alias("total_billing"),
    )


def rank_hospitals(admission: DataFrame, hospital: DataFrame) -> DataFrame:
    """Rank hospitals by descending revenue, excluding those with no match in ``hospital``.

    As with SQL ``RANK``, ties share a rank and leave a gap.
    """
    totals = _reaggregate_totals(
        _aggregate_by_id(admission, "hospital_id").join(hospital, "hospital_id"),
        "hospital_name",
    )
    ranked = with_window_columns(
        materialize(totals).withColumn("highest_first", -col("total_billing")),
        [],
        ["highest_first", "hospital_name"],
        {"place": row_number(), "billing_above": lag("total_billing")},
        {
            "revenue_rank": running_max(
                expr("if(billing_above = total_billing, null, place)")
            )
        },
    )
    return ranked.select(
        "hospital_name",
        "total_admissions",
        col("total_billing").alias("total_revenue"),
        mean_rounded_to_cents("total_billing", "total_admissions").alias(
            "avg_bill_per_admission"
        ),
        "revenue_rank",
    ).orderBy("revenue_rank", "hospital_name")


def insurers_above_average(admission: DataFrame, insurer: DataFrame) -> DataFrame:
    """Return insurers whose mean bill is strictly above the mean across all admissions, highest first.

    The means are compared by cross-multiplication to avoid rounding errors.
    """
    overall_totals = (
        _aggregate_by_id(admission)
        .select(struct("total_admissions", "total_billing"))
        .scalar()
    )
    return (
        _reaggregate_totals(
            _aggregate_by_id(admission, "insurance_id").join(insurer, "insurance_id"),
            "provider_name",
        )
        .withColumn("overall", overall_totals)
        .filter(
            "total_billing * overall.total_admissions > overall.total_billing * total_admissions"
        )
        .orderBy(expr("total_billing / total_admissions").desc())
        .select(
            "provider_name",
            "total_admissions",
            mean_rounded_to_cents("total_billing", "total_admissions").alias(
                "avg_bill"
            ),
            mean_rounded_to_cents(
                "overall.total_billing", "overall.total_admissions"
            ).alias("overall_avg_across_all_providers"),
        )
    )


def top_condition_hospitals(
    admission: DataFrame, condition: DataFrame, hospital: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` condition-hospital pairs by total billing, breaking ties by name.

    Admissions whose condition or hospital is missing from its lookup table are excluded.
    """
    name_columns = ["condition_name", "hospital_name"]
    totals = _aggregate_by_id(admission, "condition_id", "hospital_id")
    return (
        _reaggregate_totals(
            totals.join(condition, "condition_id").join(hospital, "hospital_id"),
            *name_columns,
        )
        .orderBy(desc("total_billing"), *name_columns)
        .limit(top_n)
        .withColumn(
            "avg_billing", mean_rounded_to_cents("total_billing", "total_admissions")
        )
    )


def monthly_hospital_billing(admission: DataFrame, hospital: DataFrame) -> DataFrame:
    """Aggregate billing by hospital and UTC month. Hospitals missing from ``hospital`` are kept with a null name."""
    enriched = monthly_billing(admission).join(hospital, "hospital_id", "left")
    return enriched.select(
        "hospital_id", "month_start", "hospital_name", "admissions", "total_billing"
    )


def insurance_usage(admission: DataFrame, insurer: DataFrame) -> DataFrame:
    """Compute the admission count, exact distinct patient count and share of admissions per insurer.

    Admissions with no match in ``insurer`` are excluded from both the counts and the share's denominator.
    """
    matched_admissions = admission.join(insurer, "insurance_id")
    return (
        matched_admissions.groupBy("provider_name")
        .agg(
            count("*").alias("admissions"),
            count_distinct("patient_id").alias("patients"),
        )
        .withColumn(
            "share", col("admissions") / matched_admissions.agg(count("*")).scalar()
        )
    )


def rolling_revenue(admission: DataFrame) -> DataFrame:
    """Compute daily revenue per insurer over the table's full date range, with rolling 30-day and year-to-date totals.

    The windows run over daily aggregates, so partition size is bounded by the number of days, regardless of how
    many admissions an insurer has.
    """
    daily_revenue = materialize(
        admission.groupBy(
            "insurance_id", utc_day("date_of_admission").alias("admission_day")
        ).agg(total().alias("revenue"))
    )
    date_range = daily_revenue.agg(
        sequence(F.min("admission_day"), F.max("admission_day"))
    ).scalar()
    date_spine = (
        daily_revenue.select("insurance_id").distinct().withColumn("days", date_range)
    )
    gap_filled = date_spine.select(
        "insurance_id", explode("days").alias("admission_day")
    ).join(daily_revenue, ["insurance_id", "admission_day"], "left")
    rolling_30d_window = (
        Window.partitionBy("insurance_id").orderBy("admission_day").rowsBetween(-29, 0)
    )
    ytd_window = Window.partitionBy("insurance_id", year("admission_day")).orderBy(
        "admission_day"
    )
    revenue = coalesce("revenue", lit(0))
    return gap_filled.select(
        "insurance_id",
        "admission_day",
        revenue.cast(TOTAL_TYPE).alias("revenue"),
        F.sum(revenue)
        .over(rolling_30d_window)
        .cast(TOTAL_TYPE)
        .alias("revenue_30_days"),
        F.sum(revenue).over(ytd_window).cast(TOTAL_TYPE).alias("revenue_year_to_date"),
    )
