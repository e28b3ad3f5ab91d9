"""Star schema at admission grain, with medication and date dimensions, length of stay and a readmission flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    posexplode,
    quarter,
    sequence,
    year,
)

from wardlight.functions.dates import (
    date_key,
    length_of_stay_days,
    utc_day,
    weekday_name,
)
from wardlight.functions.labels import age_group
from wardlight.operators.timeline import with_readmission_flag
from wardlight.schema import MEDICATION, PATIENT
from wardlight.sources.tables import Tables
from wardlight.warehouse.star import DIMENSIONS, STAR_KEYS, dimension

STAY_FACT = "fact_stays"
DATE_DIMENSION = "dim_date"


def fact_stays(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Build the fact table with exactly one row per admission, so measures can be summed without double counting."""
    return with_readmission_flag(admission, patient).select(
        *(col(source_column).alias(key) for source_column, key in STAR_KEYS.items()),
        date_key(utc_day("date_of_admission")).alias("admit_date_key"),
        date_key(utc_day("discharge_date")).alias("discharge_date_key"),
        "date_of_admission",
        "discharge_date",
        "room_number",
        "admission_type",
        "billing_amount",
        length_of_stay_days().alias("length_of_stay_days"),
        "is_readmission",
    )


def dim_date(admission: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per UTC day from the earliest to the latest admission or discharge."""
    bounds = admission.agg(
        F.min(least("date_of_admission", "discharge_date")).alias("earliest"),
        F.max(greatest("date_of_admission", "discharge_date")).alias("latest"),
    )
    day = col("date")
    return bounds.select(
        explode(sequence(utc_day("earliest"), utc_day("latest"))).alias("date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        weekday_name(day).alias("day_of_week"),
        concat(lit("Q"), quarter(day)).alias("quarter"),
    )


def with_daily_admissions_and_discharges(
    date_dim: DataFrame, admission: DataFrame
) -> DataFrame:
    """Add daily admission and discharge counts to the date dimension."""
    event_dates = array(utc_day("date_of_admission"), utc_day("discharge_date"))
    daily_counts = (
        admission.select(posexplode(event_dates).alias("is_discharge", "date"))
        .groupBy("date")
        .agg(
            F.sum(1 - col("is_discharge")).alias("admissions"),
            F.sum("is_discharge").alias("discharges"),
        )
    )
    count_columns = ["admissions", "discharges"]
    return (
        date_dim.join(daily_counts, "date", "left")
        .select(*date_dim.columns, *count_columns)
        .fillna(0, count_columns)
    )


def build_extended_star_tables(sources: Tables) -> dict[str, DataFrame]:
    """Return the fact table and its seven dimensions, keyed by table name."""
    return {
        **{name: dimension(table, sources) for name, table in DIMENSIONS.items()},
        "dim_patient": dimension(PATIENT, sources).withColumn("age_group", age_group()),
        "dim_medication": dimension(MEDICATION, sources),
        DATE_DIMENSION: dim_date(sources["admission"]),
        STAY_FACT: fact_stays(sources["admission"], sources["patient"]),
    }
