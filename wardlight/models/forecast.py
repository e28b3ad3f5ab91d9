"""Forecast daily admissions per condition as overall level x seasonal factor x weekday factor x condition share.

Most conditions have too few daily admissions to estimate their own weekly or yearly seasonality, so those
factors are pooled across all admissions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from wardlight.functions.dates import utc_day
from wardlight.sources.scratch import materialize

# Use whole weeks so that day-of-week effects cancel out.
_LEVEL_DAYS = 28
_YEAR_DAYS = 364

_SHARE_HALF_LIFE_DAYS = 180

# Pseudocounts added to the numerator and denominator to shrink a factor towards 1 when data is sparse.
_SEASON_PRIOR = 100
_WEEKDAY_PRIOR = 10


def forecast_last_days(admission: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Backtest on the table's last ``horizon_days`` UTC days, returning forecast and actual admissions."""
    day = utc_day("date_of_admission").alias("day")
    daily_counts = materialize(
        admission.groupBy("condition_id", day).agg(count("*").alias("admissions"))
    )
    last_day = daily_counts.agg(F.max("day")).first()[0] or date.today()
    first_day = last_day - timedelta(horizon_days - 1)
    return (
        forecast(daily_counts.filter(col("day") < first_day), first_day, horizon_days)
        .join(daily_counts, ["condition_id", "day"], "left")
        .selectExpr(
            "condition_id",
            "day as forecast_day",
            "coalesce(admissions, 0) as actual_admissions",
            "forecast_admissions",
        )
    )


def forecast(history: DataFrame, first_day: date, horizon_days: int) -> DataFrame:
    """Forecast ``horizon_days`` days starting at ``first_day`` from earlier (condition_id, day, admissions) rows."""
    history = history.withColumn("days_ago", datediff(lit(first_day), "day"))
    recency_weighted = expr(
        f"sum(admissions * pow(0.5, days_ago / {_SHARE_HALF_LIFE_DAYS})) as weight"
    )
    overall_stats = history.agg(
        struct(
            expr(f"{_level_sql(horizon_days)} as level"),
            expr(f"{_weekday_factors_sql()} as weekdays"),
            recency_weighted,
        )
    ).scalar()
    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(horizon_days - 1))
    )
    forecast_expr = "overall.level * overall.weekdays[weekday(day)] * try_divide(weight, overall.weight)"
    return (
        history.groupBy("condition_id")
        .agg(recency_weighted)
        .withColumn("day", explode(forecast_dates))
        .withColumn("overall", overall_stats)
        .selectExpr(
            "condition_id",
            "day",
            f"coalesce({forecast_expr}, 0) as forecast_admissions",
        )
    )


def _admissions_sum_sql(min_days_ago: int, window_days: int) -> str:
    return f"sum(if(days_ago between {min_days_ago} and {min_days_ago + window_days - 1}, admissions, 0))"


def _level_sql(horizon_days: int) -> str:
    """Build SQL for recent mean daily admissions, scaled by the change over the same weeks a year earlier."""
    recent_mean = (
        f"{_admissions_sum_sql(1, _LEVEL_DAYS)} / least(max(days_ago), {_LEVEL_DAYS})"
    )
    last_year_horizon = f"{_admissions_sum_sql(_YEAR_DAYS - horizon_days + 1, horizon_days)} / {horizon_days} * {_LEVEL_DAYS}"
    last_year_baseline = _admissions_sum_sql(_YEAR_DAYS + 1, _LEVEL_DAYS)
    seasonal_factor = f"({last_year_horizon} + {_SEASON_PRIOR}) / ({last_year_baseline} + {_SEASON_PRIOR})"
    return f"{recent_mean} * if(max(days_ago) >= {_YEAR_DAYS + _LEVEL_DAYS}, {seasonal_factor}, 1)"


def _weekday_factors_sql() -> str:
    """Build SQL for an array of each weekday's admissions relative to the mean, starting with Monday."""
    mean = f"(sum(admissions) / 7 + {_WEEKDAY_PRIOR})"
    factors = (
        f"(sum(if(weekday(day) = {day}, admissions, 0)) + {_WEEKDAY_PRIOR}) / {mean}"
        for day in range(7)
    )
    return f"array({', '.join(factors)})"
