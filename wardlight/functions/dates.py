"""Date arithmetic using UTC and 24-hour days, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    month,
    timestamp_micros,
    trunc,
    year,
)

_MICROS_PER_DAY = 86_400_000_000


def _floor_to_days(micros: str) -> str:
    return (
        f"int((({micros}) - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"
    )


def utc_day(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(expr(_floor_to_days(f"unix_micros({instant})")))


def utc_month(instant: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_midnight(day: date, days_later: int = 0) -> Column:
    """Return the timestamp of midnight UTC on ``day`` plus ``days_later``. Comparisons support predicate pushdown."""
    epoch_days = (day - date(1970, 1, 1)).days + days_later
    return timestamp_micros(lit(epoch_days * _MICROS_PER_DAY))


def add_days(instant: str, days: int) -> Column:
    """Add a number of 24-hour days to a timestamp."""
    return expr(f"timestamp_micros(unix_micros({instant}) + {days * _MICROS_PER_DAY})")


def whole_days(start: str, end: str) -> Column:
    """Return the number of 24-hour days between two timestamps, floored so that minus one hour gives -1."""
    return expr(_floor_to_days(f"unix_micros({end}) - unix_micros({start})"))


def length_of_stay_days() -> Column:
    """Return the length of stay in whole days, or null if there is no discharge date."""
    return whole_days("date_of_admission", "discharge_date")


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name of a date."""
    return date_format(day, "EEEE")
