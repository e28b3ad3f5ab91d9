"""30-day readmission reports. The interval is measured between admission dates, across all hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    try_divide,
    when,
)

from wardlight.functions.dates import whole_days
from wardlight.functions.labels import age_group
from wardlight.functions.money import total
from wardlight.operators.ordered import lead, lag, running_max
from wardlight.operators.timeline import (
    READMISSION_DAYS,
    TIMELINE_ORDER,
    with_timeline_windows,
    with_previous_admission_date,
    within_days,
)
from wardlight.sources.scratch import materialize


def readmissions(
    admission: DataFrame, patient: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return admissions that begin within ``days`` days of the patient's previous one, sorted by patient and date.

    Admissions with no match in ``patient`` are excluded.
    """
    return (
        with_previous_admission_date(admission)
        .filter(within_days("previous_admission_date", "date_of_admission", days))
        .join(patient, "patient_id")
        .select(
            "patient_id",
            col("name").alias("patient_name"),
            "admission_id",
            "date_of_admission",
            "previous_admission_date",
            whole_days("previous_admission_date", "date_of_admission").alias(
                "days_since_last_admission"
            ),
        )
        .orderBy("patient_id", *TIMELINE_ORDER)
    )


def episodes(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Sessionize each patient's admissions into episodes of care.

    An episode continues while each admission is within 30 days of the previous one. Admissions with no match in
    ``patient`` are excluded.
    """
    is_episode_start = ~within_days("previous_admission_date", "date_of_admission")
    sessionized = with_timeline_windows(
        admission,
        {"previous_admission_date": lag("date_of_admission")},
        {"opening": running_max(when(is_episode_start, struct(*TIMELINE_ORDER)))},
    )
    episode_totals = sessionized.groupBy(
        col("opening.admission_id").alias("first_admission_id"), "patient_id"
    ).agg(
        F.min("date_of_admission").alias("first_admitted"),
        F.max("date_of_admission").alias("last_admitted"),
        count("*").alias("admissions"),
        count_distinct("hospital_id").alias("hospitals"),
        total().alias("total_billing"),
    )
    return episode_totals.join(patient, "patient_id", "semi").select(
        episode_totals.columns
    )


def risk_adjusted(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Compute the observed-to-expected readmission ratio per hospital using indirect standardization.

    An admission's risk is the readmission rate, across all hospitals, of admissions with the same condition, type
    and age group. A readmission is attributed to the hospital of the preceding admission.
    """
    stratum_keys = ["condition_id", "admission_type", "age_group"]
    case_counts = materialize(
        with_timeline_windows(
            admission, {"next_admission_date": lead("date_of_admission")}
        )
        .join(
            patient.select("patient_id", age_group().alias("age_group")), "patient_id"
        )
        .groupBy("hospital_id", *stratum_keys)
        .agg(
            count("*").alias("admissions"),
            count_if(within_days("date_of_admission", "next_admission_date")).alias(
                "observed"
            ),
        )
    )
    stratum_risks = case_counts.groupBy(stratum_keys).agg(
        expr("sum(observed) / sum(admissions) as risk")
    )
    return (
        case_counts.join(stratum_risks, stratum_keys)
        .groupBy("hospital_id")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("observed").alias("observed"),
            expr("sum(admissions * risk) as expected"),
        )
        .withColumn("ratio", try_divide("observed", "expected"))
    )
