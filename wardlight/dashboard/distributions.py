"""Billing box plot statistics and age histogram, exact at any scale. Rows are weighted by ``records``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, try_divide

from wardlight.operators.combine import union_all
from wardlight.operators.ordered import group_sum, running_sum, with_window_columns
from wardlight.sources.scratch import materialize

_QUARTILES = {"q1": 1, "median": 2, "q3": 3}
_WITHIN_FENCES = "billing_amount between low_fence and high_fence"


def _count_by_billing_amount(rows: DataFrame, group: str) -> DataFrame:
    billed_df = rows.dropna(subset="billing_amount")
    return materialize(
        billed_df.groupBy(group, "billing_amount").agg(
            F.sum("records").alias("records")
        )
    )


def _interpolate_quartile(quartile: int) -> Column:
    """Linearly interpolate the billing amount at position (n-1) * quartile/4 using exact decimal arithmetic."""
    lower_index = f"(n - 1) * {quartile} div 4"
    remainder = f"int((max(n) - 1) * {quartile} % 4)"

    def amount_at(position: str) -> str:
        return f"max(if(records_below <= {position}, billing_amount, null))"

    return expr(
        f"({amount_at(lower_index)} * (4 - {remainder}) + {amount_at(lower_index + ' + 1')} * {remainder}) * 0.25"
    )


def _compute_fences(amount_counts_df: DataFrame, group: str) -> DataFrame:
    """Compute quartiles and Tukey fences per group from cumulative counts of distinct billing amounts.

    Spark's exact ``percentile`` would hold all of a group's amounts in a single task's memory.
    """
    window_columns = {
        "records_below": running_sum("records", include_own=False),
        "n": group_sum("records"),
    }
    return materialize(
        with_window_columns(
            amount_counts_df, [group], ["billing_amount"], window_columns
        )
        .groupBy(group)
        .agg(
            *(
                _interpolate_quartile(quartile).alias(name)
                for name, quartile in _QUARTILES.items()
            )
        )
        .selectExpr(
            "*",
            "q1 - 1.5 * (q3 - q1) as low_fence",
            "q3 + 1.5 * (q3 - q1) as high_fence",
        )
    )


def box_statistics(rows: DataFrame, group: str = "display_type") -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group. An amount equal to a fence is not an outlier."""
    amount_counts_df = _count_by_billing_amount(rows, group)
    return (
        amount_counts_df.join(_compute_fences(amount_counts_df, group), group)
        .groupBy(group)
        .agg(
            F.sum("records").alias("records"),
            *(F.min(name).cast("double").alias(name) for name in _QUARTILES),
            expr(f"min(if({_WITHIN_FENCES}, billing_amount, null)) as lower_whisker"),
            expr(f"max(if({_WITHIN_FENCES}, billing_amount, null)) as upper_whisker"),
            expr(f"sum(if({_WITHIN_FENCES}, 0, records)) as outliers"),
        )
    )


def find_billing_outliers(
    admission_df: DataFrame, rows: DataFrame, group: str = "admission_type"
) -> DataFrame:
    """Return admissions outside their group's fences (computed from ``rows``), with the side and fence crossed."""
    return (
        admission_df.join(
            _compute_fences(_count_by_billing_amount(rows, group), group), group
        )
        .filter(f"not ({_WITHIN_FENCES})")
        .selectExpr(
            "admission_id",
            group,
            "billing_amount",
            "if(billing_amount < low_fence, 'low', 'high') as side",
            "double(if(billing_amount < low_fence, low_fence, high_fence)) as fence",
        )
    )


def age_histogram(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Count records in equal-width bins between the minimum and maximum non-null age, including empty bins.

    An age on the edge between two bins falls in the upper one. If all ages are equal, there is a single bin.
    """
    age_counts_df = materialize(
        rows.dropna(subset="age")
        .groupBy(col("age").cast("double"))
        .agg(F.sum("records").alias("records"))
    )
    min_age, max_age = age_counts_df.agg(F.min("age"), F.max("age")).first()
    if min_age is None:
        min_age, max_age, bins = 0.0, 0.0, 0
    elif min_age == max_age:
        bins = 1
    age_range = lit(max_age - min_age)
    bin_number = least(
        floor(try_divide((col("age") - min_age) * bins, age_range)) + 1, lit(bins)
    )
    all_bins_df = rows.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "id as bin", "0L as records"
    )
    return (
        union_all(
            [all_bins_df, age_counts_df.select(bin_number.alias("bin"), "records")]
        )
        .groupBy(col("bin").cast("int"))
        .agg(F.sum("records").alias("records"))
        .select(
            "bin",
            (min_age + (col("bin") - 1) * age_range / bins).alias("age_from"),
            (min_age + col("bin") * age_range / bins).alias("age_to"),
            "records",
        )
    )
