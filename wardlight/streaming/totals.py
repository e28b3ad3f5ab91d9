"""Streaming aggregations that incrementally update daily revenue and hospital KPIs from admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, trunc, try_divide, year
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.dates import length_of_stay_days, utc_day
from wardlight.functions.money import total
from wardlight.sources.scratch import materialize
from wardlight.sources.store import Draft
from wardlight.streaming.runner import MONTH, Sink, filter_nearby_months

DAILY_REVENUE = "daily_revenue"
HOSPITAL_KPIS = "hospital_kpis"

_DOCTOR_WEEKS = "doctor_weeks"
_PERIOD_KEY = ["hospital_id", "period_start", MONTH]

# The last week of a four-week period starts this many days after the period's start.
_PERIOD_MARGIN_DAYS = 21


def start_daily_revenue_stream(admissions: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that upserts ``DAILY_REVENUE`` by UTC day and admission type, with one state row per key."""
    totals = admissions.groupBy(
        utc_day("date_of_admission").alias("admission_day"), "admission_type"
    ).agg(count("*").alias("admissions"), total().alias("revenue"))

    def upsert_totals(draft: Draft, batch: DataFrame) -> None:
        updates = materialize(
            batch.withColumn("year", year("admission_day")).repartition("year")
        )
        draft.merge(
            DAILY_REVENUE,
            updates,
            updates.select("admission_day", "admission_type", "year"),
            ["year"],
        )

    return sink.start("daily_revenue", totals, upsert_totals, output_mode="update")


def start_hospital_kpis_stream(admissions: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that maintains ``HOSPITAL_KPIS`` over sliding 28-day periods starting every Monday.

    A streaming aggregation cannot count distinct doctors exactly without collecting each hospital's doctors
    into a single value. Instead, each batch appends partial aggregates per hospital, week and doctor to a table,
    and the affected periods are recomputed from that table.
    """
    return sink.start("hospital_kpis", admissions, _merge_kpis)


def _explode_periods(weekly_totals: DataFrame) -> DataFrame:
    periods = expr(
        f"explode(sequence(week_start - {_PERIOD_MARGIN_DAYS}, week_start, interval 7 days))"
    )
    return weekly_totals.withColumn("period_start", periods).withColumn(
        MONTH, trunc("period_start", "month")
    )


def _merge_kpis(draft: Draft, admissions: DataFrame) -> None:
    week_start = trunc(utc_day("date_of_admission"), "week").alias("week_start")
    totals = admissions.groupBy("hospital_id", week_start, "doctor_id").agg(
        count("*").alias("admissions"),
        total().alias("revenue"),
        F.sum(length_of_stay_days()).alias("days"),
        count("discharge_date").alias("discharged"),
    )
    appended = draft.append(
        _DOCTOR_WEEKS,
        totals.withColumn(MONTH, trunc("week_start", "month")),
        partition_by=[MONTH],
    )
    if HOSPITAL_KPIS not in draft:
        draft.replace(
            HOSPITAL_KPIS, _aggregate_period_kpis(appended), partition_by=[MONTH]
        )
        return
    affected_weeks = _get_affected_weeks(draft[_DOCTOR_WEEKS], appended)
    affected_periods = _explode_periods(appended).select(_PERIOD_KEY).distinct()
    kpis = materialize(
        _aggregate_period_kpis(affected_weeks).join(
            affected_periods, _PERIOD_KEY, "semi"
        )
    )
    draft.merge(HOSPITAL_KPIS, kpis, kpis.select(_PERIOD_KEY), [MONTH])


def _get_affected_weeks(weekly_totals: DataFrame, appended: DataFrame) -> DataFrame:
    """Return the weekly totals that share a hospital and a period with any appended row."""
    weeks_expr = f"sequence(week_start - {_PERIOD_MARGIN_DAYS}, week_start + {_PERIOD_MARGIN_DAYS}, interval 7 days)"
    keys = materialize(
        appended.selectExpr(
            "hospital_id", f"explode({weeks_expr}) as week_start"
        ).distinct()
    )
    return filter_nearby_months(weekly_totals, keys.select("week_start"), reach=0).join(
        keys, keys.columns, "semi"
    )


def _aggregate_period_kpis(weekly_totals: DataFrame) -> DataFrame:
    return (
        _explode_periods(weekly_totals)
        .groupBy(_PERIOD_KEY)
        .agg(
            F.sum("admissions").alias("admissions"),
            total("revenue").alias("revenue"),
            count_distinct("doctor_id").alias("doctors"),
            try_divide(F.sum("days"), F.sum("discharged")).alias("avg_stay_days"),
        )
    )
