"""Headline KPIs and per-label chart aggregations.

Input rows must have a ``records`` weight column: the number of dashboard records that each row represents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    grouping,
    lit,
    when,
)

from wardlight.functions.dates import length_of_stay_days, utc_day, weekday_name
from wardlight.functions.money import total
from wardlight.operators.combine import composite_key, union_all
from wardlight.operators.ordered import group_sum, row_number, with_window_columns
from wardlight.sources.scratch import materialize


@dataclass(frozen=True)
class Panel:
    """A chart grouped by one label column and sorted by ``revenue`` or ``records``, descending."""

    label: str
    ordered_by: str
    places: int | None = None
    has_shares: bool = False


PANELS = {
    "top_hospitals": Panel("display_hospital", "revenue", places=15),
    "revenue_by_type": Panel("display_type", "revenue"),
    "revenue_by_insurer": Panel("insurance_provider", "revenue"),
    "admission_mix": Panel("display_type", "records", has_shares=True),
    "admissions_by_weekday": Panel("weekday", "records"),
    "top_doctors": Panel("display_doctor", "records", places=10),
    "condition_counts": Panel("medical_condition", "records"),
    "gender_split": Panel("gender", "records", has_shares=True),
    "blood_type_counts": Panel("blood_type", "records"),
}

# The panels' label columns, split into disjoint low-cardinality grouping sets. Pre-aggregating by these
# sets processes each record three times instead of nine.
_LABEL_GROUPS = [
    ["display_hospital", "display_doctor"],
    ["insurance_provider", "medical_condition"],
    ["display_type", "weekday", "gender", "blood_type"],
]


def _revenue() -> Column:
    return total(expr("billing_amount * records"))


def headline_figures(rows: DataFrame, *groups: str) -> DataFrame:
    """Compute revenue, admissions, distinct doctors and hospitals, and average length of stay, overall or per group.

    Doctors and hospitals are counted by key if the key column exists, otherwise by display label. The
    average length of stay is 0 if there is no ``discharge_date`` column.
    """
    doctor_col, hospital_col = (
        f"{entity}_key" if f"{entity}_key" in rows.columns else f"display_{entity}"
        for entity in ("doctor", "hospital")
    )
    stay_days = length_of_stay_days() if "discharge_date" in rows.columns else lit(0)
    # Two distinct counts expand the input threefold, so pre-aggregate by (doctor, hospital) first.
    pair_totals_df = rows.groupBy(*groups, composite_key(doctor_col, hospital_col)).agg(
        _revenue().alias("revenue"),
        F.sum("records").alias("admissions"),
        F.sum(stay_days * col("records")).alias("days"),
        F.sum(when(stay_days.isNotNull(), col("records"))).alias("discharged"),
    )
    return pair_totals_df.groupBy(*groups).agg(
        total("revenue").alias("total_revenue"),
        coalesce(F.sum("admissions"), lit(0)).alias("admissions"),
        count_distinct(f"key.{doctor_col}").alias("doctors"),
        count_distinct(f"key.{hospital_col}").alias("hospitals"),
        expr("sum(days) / sum(discharged) as avg_stay_days"),
    )


def compute_kpis_by_group(groups: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute ``headline_figures`` for each row of ``groups``, keyed by its first column, including empty groups."""
    join_key = groups.columns[0]
    zero_fill_cols = ["total_revenue", "admissions", "doctors", "hospitals"]
    if "discharge_date" not in rows.columns:
        zero_fill_cols.append("avg_stay_days")
    return groups.join(headline_figures(rows, join_key), join_key, "left").fillna(
        0, zero_fill_cols
    )


def _panel_matches(predicate: Callable[[Panel], object]) -> Column:
    return col("panel").isin(
        [name for name, panel in PANELS.items() if predicate(panel)]
    )


def panels(rows: DataFrame, *groups: str) -> DataFrame:
    """Compute all ``PANELS`` in one pass as (panel, label, place, records, revenue, share), optionally per group.

    Ties are broken by label. Top-N panels are truncated early to avoid ranking all of their labels.
    """
    label_cols = [col(panel.label).alias(name) for name, panel in PANELS.items()]
    sort_metric = when(
        _panel_matches(lambda panel: panel.ordered_by == "revenue"), col("revenue")
    ).otherwise(col("records"))
    totals_df = materialize(
        rows.withColumn("weekday", weekday_name(utc_day("date_of_admission")))
        .groupingSets(
            [[*groups, *label_group] for label_group in _LABEL_GROUPS],
            *groups,
            *chain(*_LABEL_GROUPS),
        )
        .agg(F.sum("records").alias("records"), _revenue().alias("revenue"))
        .unpivot([*groups, "records", "revenue"], label_cols, "panel", "label")
        .dropna(subset="label")
        .groupBy(*groups, "panel", "label")
        .agg(F.sum("records").alias("records"), total("revenue").alias("revenue"))
        .withColumn("highest_first", -sort_metric)
    )
    partition_cols = [*groups, "panel"]
    order_cols = ["highest_first", "label"]
    is_top_n = _panel_matches(lambda panel: panel.places)
    limits = {name: panel.places for name, panel in PANELS.items() if panel.places}
    # A constant limit on the row number lets each task emit only its local top N rows before the shuffle.
    top_n_df = (
        totals_df.filter(is_top_n)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(partition_cols).orderBy(order_cols)),
        )
        .filter(col("place") <= max(limits.values()))
        .filter(
            " or ".join(
                f"(panel = '{name}' and place <= {limit})"
                for name, limit in limits.items()
            )
        )
    )
    fully_ranked_df = with_window_columns(
        totals_df.filter(~is_top_n),
        partition_cols,
        order_cols,
        {"place": row_number(), "panel_records": group_sum("records")},
    )
    share = when(
        _panel_matches(lambda panel: panel.has_shares), expr("records / panel_records")
    )
    return union_all([top_n_df, fully_ranked_df]).select(
        *partition_cols,
        "label",
        col("place").cast("int"),
        "records",
        "revenue",
        share.alias("share"),
    )


def condition_hierarchy(
    rows: DataFrame, outer: str = "display_type", inner: str = "medical_condition"
) -> DataFrame:
    """Count records by admission type and non-null condition, with a subtotal per type."""
    return (
        rows.dropna(subset=inner)
        .groupingSets([[outer, inner], [outer]], outer, inner)
        .agg(
            (grouping(inner) == 1).alias("is_subtotal"),
            F.sum("records").alias("records"),
        )
    )


def revenue_trend(rows: DataFrame) -> DataFrame:
    """Sum revenue by exact admission timestamp, in chronological order. Gaps are not filled."""
    return (
        rows.groupBy("date_of_admission")
        .agg(_revenue().alias("revenue"))
        .orderBy("date_of_admission")
    )
