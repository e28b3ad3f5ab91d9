"""Approximate reports based on sketches and samples, for when exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from wardlight.functions.dates import utc_month
from wardlight.operators.ordered import group_sum, row_number, with_window_columns
from wardlight.schema import BILL_TYPE

_DISTINCT_ID_COLUMNS = {
    "patients": "patient_id",
    "doctors": "doctor_id",
    "hospitals": "hospital_id",
}

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14

_PERCENTILES = (25, 50, 75, 95, 99)

# Per-task frequency sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def monthly_sketches(admission: DataFrame) -> DataFrame:
    """Compute exact admission counts and HyperLogLog sketches of patients, doctors and hospitals per UTC month."""
    return admission.groupBy(utc_month("date_of_admission").alias("month_start")).agg(
        count("*").alias("admissions"),
        *(
            hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in _DISTINCT_ID_COLUMNS.items()
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall (``all``) using only the monthly sketches."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("admissions").alias("admissions"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_ID_COLUMNS
            ),
        )
    )


def estimate_billing_quantiles(
    admission: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate five billing amount percentiles per admission type and condition.

    The relative rank error within each group is at most 1/``accuracy``.
    """
    cents = expr("bigint(billing_amount * 100)")
    return (
        admission.groupBy("admission_type", "condition_id")
        .agg(
            count("*").alias("admissions"),
            percentile_approx(
                cents, [percentile / 100 for percentile in _PERCENTILES], accuracy
            ).alias("cents"),
        )
        .withColumns(
            {
                f"p{percentile}": expr(f"cast(cents[{index}] * 0.01 as {BILL_TYPE})")
                for index, percentile in enumerate(_PERCENTILES)
            }
        )
        .drop("cents")
    )


def estimate_frequent_cases(
    admission: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find frequent (hospital, condition) pairs and estimate their admission counts.

    Returns every pair whose share of admissions is at least ``min_support``, and none below half of that.
    Each task keeps a fixed-size frequent-items sketch, and only sketches are shuffled. A sketch with m
    counters overestimates by at most 3.5/m of the rows, here under a quarter of ``min_support``.
    """
    num_counters = round(14 / min_support)
    merged_sketch = (
        admission.selectExpr(
            "concat_ws(' ', hospital_id, condition_id) as pair",
            f"spark_partition_id() % {_MERGE_GROUPS} as part",
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {num_counters}) as sketch"),
            count("*").alias("admissions"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
            F.sum("admissions").alias("total_admissions"),
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {round(2 / min_support)}))",
            "total_admissions",
        )
        .filter(col("count") >= 0.75 * min_support * col("total_admissions"))
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) as hospital_id",
            "bigint(split_part(item, ' ', 2)) as condition_id",
            "count as estimated_admissions",
            "total_admissions",
        )
    )


def draw_audit_sample(
    admission: DataFrame, one_in_n: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of exactly 1/``one_in_n`` of each hospital's admissions, rounded up.

    Sampling weights sum to each hospital's admission count. Admissions are selected in order of a seeded hash
    of their id, so the sample is deterministic for a given seed.
    """
    hashed_admissions = admission.withColumn(
        "ticket", xxhash64(lit(seed), "admission_id")
    )
    window_columns = {"draw": row_number(), "admissions": group_sum(lit(1))}
    return (
        with_window_columns(
            hashed_admissions,
            ["hospital_id"],
            ["ticket", "admission_id"],
            window_columns,
        )
        .withColumn("draws", expr(f"(admissions + {one_in_n - 1}) div {one_in_n}"))
        .filter("draw <= draws")
        .selectExpr(
            "admission_id",
            "hospital_id",
            "billing_amount",
            "admissions / draws as weight",
        )
    )
