"""Hospital operations reports: scorecards, top doctors, length of stay and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lead,
    row_number,
)

from wardlight.functions.dates import length_of_stay_days, utc_day, utc_month
from wardlight.functions.labels import display_doctor
from wardlight.functions.money import total
from wardlight.operators.timeline import with_readmission_flag


def scorecard(
    hospital: DataFrame,
    admission: DataFrame,
    patient: DataFrame,
    test_result: DataFrame,
) -> DataFrame:
    """Compute volume, revenue, length of stay, readmission rate and abnormal test rate per hospital.

    Covers every row of ``hospital``, including hospitals with no admissions. Test results are aggregated per
    admission before the join, so that join fan-out does not double-count billing.
    """
    test_counts = test_result.groupBy("admission_id").agg(
        count("*").alias("tests"),
        expr("count_if(test_result = 'Abnormal') as abnormal"),
    )
    metrics = (
        with_readmission_flag(admission, patient)
        .join(test_counts, "admission_id", "left")
        .groupBy("hospital_id")
        .agg(
            count("*").alias("admissions"),
            count_distinct("patient_id").alias("patients"),
            total().alias("total_revenue"),
            avg(length_of_stay_days()).alias("avg_stay_days"),
            expr("avg(int(is_readmission)) as readmission_rate"),
            expr("sum(abnormal) / sum(tests) as abnormal_rate"),
        )
    )
    return hospital.join(metrics, "hospital_id", "left").fillna(
        0, ["admissions", "patients", "total_revenue"]
    )


def top_doctors(admission: DataFrame, doctor: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each hospital's ``top_n`` doctors by admission count, with their share of its admissions.

    Ties are broken by doctor ID. Spark applies the limit on ``place`` in each task before the shuffle, which keeps
    the window cheap for large hospitals.
    """
    hospital_counts = admission.groupBy("hospital_id").agg(
        count("*").alias("hospital_admissions")
    )
    rank_window = Window.partitionBy("hospital_id").orderBy(
        desc("admissions"), "doctor_id"
    )
    return (
        admission.groupBy("hospital_id", "doctor_id")
        .agg(count("*").alias("admissions"), total().alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(hospital_counts, "hospital_id")
        .join(doctor, "doctor_id", "left")
        .select(
            "hospital_id",
            "place",
            "doctor_id",
            display_doctor("doctor_id").alias("display_doctor"),
            "admissions",
            "revenue",
            expr("admissions / hospital_admissions as share"),
        )
    )


def length_of_stay_trend(admission: DataFrame) -> DataFrame:
    """Compute the mean length of stay per UTC admission month. The mean excludes stays with no discharge date."""
    return admission.groupBy(utc_month("date_of_admission").alias("month_start")).agg(
        count("*").alias("admissions"),
        count("discharge_date").alias("discharged"),
        avg(length_of_stay_days()).alias("avg_stay_days"),
    )


def daily_census(admission: DataFrame) -> DataFrame:
    """Count occupied beds and distinct rooms in use per hospital at the end of each UTC day.

    Stays with no discharge date are excluded. To avoid exploding stays into one row per day, each stay emits a
    delta of +1 on its admission day and -1 on its discharge day. Running sums give the occupancy per room, and
    from that the bed and room counts per hospital. Both windows have at most one row per day in each partition.
    """
    stays = admission.select(
        "hospital_id",
        "room_number",
        utc_day("date_of_admission").alias("first_day"),
        utc_day("discharge_date").alias("discharge_day"),
    ).filter("first_day < discharge_day")
    room_window = Window.partitionBy("hospital_id", "room_number").orderBy("day")
    room_deltas = (
        stays.selectExpr(
            "hospital_id",
            "room_number",
            "stack(2, first_day, 1, discharge_day, -1) as (day, beds)",
        )
        .groupBy("hospital_id", "room_number", "day")
        .agg(F.sum("beds").alias("beds"))
        .withColumn("in_room", F.sum("beds").over(room_window))
        .withColumn(
            "rooms",
            expr(
                "if(room_number is null, 0, int(in_room > 0) - int(in_room - beds > 0))"
            ),
        )
    )
    hospital_window = Window.partitionBy("hospital_id").orderBy("day")
    occupancy = (
        room_deltas.groupBy("hospital_id", "day")
        .agg(F.sum("beds").alias("beds"), F.sum("rooms").alias("rooms"))
        .withColumns(
            {
                "occupied_beds": F.sum("beds").over(hospital_window),
                "rooms_in_use": F.sum("rooms").over(hospital_window),
                "next_change": lead("day").over(hospital_window),
            }
        )
    )
    return occupancy.filter("occupied_beds > 0").selectExpr(
        "hospital_id",
        "explode(sequence(day, next_change - 1)) as census_day",
        "occupied_beds",
        "rooms_in_use",
    )
