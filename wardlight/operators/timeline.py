"""Window functions over each patient's admission timeline, and the 30-day readmission rule built on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from wardlight.functions.dates import add_days
from wardlight.operators.ordered import (
    SlicedWindowFunction,
    lag,
    with_window_columns,
    with_slices,
)

READMISSION_DAYS = 30

# admission_id breaks ties between admissions with the same timestamp.
TIMELINE_ORDER = ("date_of_admission", "admission_id")
TIMELINE_SLICE = "timeline_slice"


def with_timeline_slices(admissions: DataFrame) -> DataFrame:
    """Precompute slices for long timelines so that ``with_timeline_windows`` can skip sampling."""
    return with_slices(
        admissions.drop(TIMELINE_SLICE), ["patient_id"], TIMELINE_ORDER, TIMELINE_SLICE
    )


def with_timeline_windows(
    admissions: DataFrame, *steps: Mapping[str, SlicedWindowFunction]
) -> DataFrame:
    """Add window columns over each patient's admissions, across all hospitals."""
    slice_column = TIMELINE_SLICE if TIMELINE_SLICE in admissions.columns else None
    return with_window_columns(
        admissions, ["patient_id"], TIMELINE_ORDER, *steps, sliced_by=slice_column
    )


def with_previous_admission_date(admissions: DataFrame) -> DataFrame:
    return with_timeline_windows(
        admissions, {"previous_admission_date": lag("date_of_admission")}
    )


def within_days(earlier: str, later: str, days: int = READMISSION_DAYS) -> Column:
    """Return whether ``later`` is at most ``days`` 24-hour periods after ``earlier``; false if either is null."""
    return coalesce(col(later) <= add_days(earlier, days), lit(False))


def with_readmission_flag(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Add ``is_readmission``: the patient exists in ``patient`` and their previous stay began within 30 days."""
    known_patients = patient.selectExpr("patient_id", "true as is_listed")
    in_readmission_window = within_days("previous_admission_date", "date_of_admission")
    return (
        with_previous_admission_date(admission)
        .join(known_patients, "patient_id", "left")
        .select(
            *admission.columns,
            (in_readmission_window & isnotnull("is_listed")).alias("is_readmission"),
        )
    )
