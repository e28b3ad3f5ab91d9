from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import count

from tests.support import at, rows, settings
from wardlight.functions import dates, labels, money, parsing


def evaluate(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {data_type}")
    return dict(
        zip(inputs, (value for _, value in rows(df.select("place", function("value")))))
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            parsing.unless_missing,
            {"": None, "N/A": None, None: None, "na": "na", " NA": " NA", " ": " "},
        ),
        (parsing.to_int, {" +45.00 ": 45, "-2147483648": -(2**31), "0" * 50 + "7": 7}),
        (parsing.to_int, {"45.5": None, "2147483648": None}),
        (
            parsing.to_double,
            {
                "-1.5": -1.5,
                "1e3": None,
                ".5": None,
                "5.": None,
                "NaN": None,
                "4\n": None,
                "\t4": None,
            },
        ),
        (
            parsing.to_bill,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0.004" + "9" * 50: Decimal("0.00"),
                "9999999999.994": Decimal("9999999999.99"),
                "9999999999.995": None,
                "9" * 50: None,
            },
        ),
        (
            parsing.is_positive_number,
            {
                "0." + "0" * 400 + "1": True,
                "9" * 400: True,
                "+0.00": False,
                "-1": False,
                "1 2": False,
                None: False,
            },
        ),
        (
            parsing.to_instant,
            {
                " 2024-01-02 ": at(1),
                "2024-01-01T05:00:00": at(hours=5),
                "1500-03-01": datetime(1500, 3, 1, tzinfo=timezone.utc),
                "2023-02-29": None,
                "0000-01-01": None,
                "2024-01-01 23:59:60": None,
                "2024-01-01 05:00": None,
            },
        ),
        (
            parsing.strip,
            {"\t a  b\u00a0\r\n": "a  b", "\u3000\u0085": "", "\u200ba": "\u200ba"},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsing(spark, function, expected):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, function, list(expected)) == expected


def test_whole_days_are_floored(spark):
    expected = {
        at(hours=-1): -1,
        at(): 0,
        at(hours=23): 0,
        at(1): 1,
        at(2_900_000, microseconds=-1): 2_899_999,
    }
    days_since_start = partial(dates.whole_days, "timestamp'2024-01-01 00:00:00Z'")
    assert evaluate(spark, days_since_start, list(expected), "timestamp") == expected


def test_utc_day_ignores_session_time_zone(spark):
    expected = {
        at(): date(2024, 1, 1),
        at(microseconds=-1): date(2023, 12, 31),
        at(-20_000, hours=1): date(1969, 3, 30),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert evaluate(spark, dates.utc_day, list(expected), "timestamp") == expected


def test_mean_just_below_half_cent_rounds_down(spark):
    bills_df = spark.range(20_001).selectExpr(
        "cast(if(id < 10000, 0.01, 0) as decimal(12,2)) as billing_amount"
    )
    totals_df = bills_df.agg(money.total().alias("total"), count("*").alias("bills"))
    assert rows(totals_df.select(money.mean_rounded_to_cents("total", "bills"))) == [
        (Decimal("0.00"),)
    ]


def test_age_groups(spark):
    expected = {
        17: "0-17",
        18: "18-34",
        35: "35-49",
        64: "50-64",
        65: "65+",
        None: None,
    }
    assert evaluate(spark, labels.age_group, list(expected), "int") == expected
