"""Detection of overlapping hospital stays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.operators.combine import union_all
from wardlight.operators.ordered import running_max, running_sum, with_window_columns


def find_overlapping_stays(admission: DataFrame) -> DataFrame:
    """Find admissions that begin before the same patient is discharged from an earlier stay.

    Uses a sweep line to avoid a self-join: each admission counts +1 and each discharge -1, so the running sum
    is the number of open stays. Discharges sort before admissions with the same timestamp. A stay is never
    counted as open if its discharge date is null or not after its admission date.
    """
    has_positive_duration = "discharge_date > date_of_admission"
    start_events = admission.selectExpr(
        "patient_id",
        "admission_id",
        "date_of_admission as moment",
        "true as is_start",
        f"if({has_positive_duration}, 1, 0) as opened",
        "discharge_date",
    )
    end_events = admission.filter(has_positive_duration).selectExpr(
        "patient_id",
        "admission_id",
        "discharge_date as moment",
        "false as is_start",
        "-1 as opened",
    )
    window_columns = {
        "open_stays": running_sum("opened", include_own=False),
        "latest_discharge": running_max("discharge_date", include_own=False),
    }
    return (
        with_window_columns(
            union_all([start_events, end_events]),
            ["patient_id"],
            ["moment", "is_start", "admission_id"],
            window_columns,
        )
        .filter("is_start and open_stays > 0")
        .selectExpr(
            "admission_id", "patient_id", "moment as date_of_admission", *window_columns
        )
    )
