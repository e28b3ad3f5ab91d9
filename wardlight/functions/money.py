"""Exact decimal sums and means of billing amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from wardlight.schema import BILL_TYPE, TOTAL_TYPE


def total(amount: str | Column = "billing_amount") -> Column:
    """Sum an amount column, returning 0 for empty input."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def mean_rounded_to_cents(amount: str, count: str) -> Column:
    """Divide a total by a count and round once, half up, to cents.

    ``round(avg(x), 2)`` can be off by a cent, because Spark's ``avg`` already rounds to six decimal places.
    """
    return expr(f"cast(round({amount} / {count}, 2) as {BILL_TYPE})")
