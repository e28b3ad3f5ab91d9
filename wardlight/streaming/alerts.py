"""Streaming jobs that flag readmissions and abnormal test results as source rows arrive.

History is kept in tables rather than in the state store, which would send all rows for a key to a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.dates import utc_day, utc_month, whole_days
from wardlight.functions.labels import display_hospital
from wardlight.operators.combine import union_all
from wardlight.operators.ordered import lag
from wardlight.operators.timeline import (
    READMISSION_DAYS,
    with_timeline_windows,
    within_days,
)
from wardlight.sources.scratch import materialize
from wardlight.sources.store import Draft
from wardlight.streaming.runner import MONTH, Sink, filter_nearby_months

READMISSION_ALERTS = "readmission_alerts"
ABNORMAL_RESULTS = "abnormal_results"

_TIMELINES = "patient_timelines"
_RECEIVED_ADMISSIONS = "arrived_admissions"
_PENDING_RESULTS = "waiting_results"


def start_readmission_alerts_stream(
    admissions: DataFrame, patient: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``READMISSION_ALERTS``: admissions within 30 days of the previous one, for patients in ``patient``.

    A new stay can create an alert for itself, and create or update one for the next stay. Both fall within
    30 days of the new stay, so only nearby month partitions are read. Alerts are never deleted.
    """
    stays = admissions.select(
        "admission_id", "patient_id", "hospital_id", "date_of_admission"
    )
    return sink.start(
        "readmission_alerts", stays, partial(_merge_readmissions, patient)
    )


def _merge_readmissions(patient: DataFrame, draft: Draft, stays: DataFrame) -> None:
    next_version = draft.version + 1
    known_patient_stays = stays.join(patient, "patient_id", "semi").withColumns(
        {"added_in": lit(next_version), MONTH: utc_month("date_of_admission")}
    )
    timelines = _update_timelines(draft, known_patient_stays)
    alerts = materialize(
        with_timeline_windows(
            timelines,
            {"before": lag(struct("admission_id", "date_of_admission", "added_in"))},
        )
        .filter(f"{next_version} in (added_in, before.added_in)")
        .filter(within_days("before.date_of_admission", "date_of_admission"))
        .select(
            *stays.columns,
            col("before.admission_id").alias("previous_admission_id"),
            whole_days("before.date_of_admission", "date_of_admission").alias(
                "days_since_last_admission"
            ),
            MONTH,
        )
    )
    draft.merge(
        READMISSION_ALERTS, alerts, alerts.select("admission_id", MONTH), [MONTH]
    )


def _update_timelines(draft: Draft, stays: DataFrame) -> DataFrame:
    """Append new stays and return them together with the same patients' stays from nearby months."""
    has_history = _TIMELINES in draft
    new_stays = draft.append(_TIMELINES, stays, partition_by=[MONTH])
    if not has_history:
        return new_stays
    nearby = filter_nearby_months(
        draft[_TIMELINES],
        new_stays.select(utc_day("date_of_admission")),
        READMISSION_DAYS,
    )
    return materialize(
        nearby.join(
            materialize(new_stays.select("patient_id").distinct()), "patient_id", "semi"
        )
    )


def start_abnormal_results_stream(
    admissions: DataFrame, results: DataFrame, hospital: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append each abnormal result to ``ABNORMAL_RESULTS`` as soon as both it and its admission have arrived."""
    arrivals = union_all(
        [
            admissions.select(
                "admission_id",
                "patient_id",
                "doctor_id",
                "hospital_id",
                "date_of_admission",
            ),
            results.filter("test_result = 'Abnormal'").select(
                "admission_id", "test_result_id"
            ),
        ]
    )
    return sink.start("abnormal_results", arrivals, partial(_match_results, hospital))


def _match_results(hospital: DataFrame, draft: Draft, arrivals: DataFrame) -> None:
    prior_admissions = draft.get(_RECEIVED_ADMISSIONS)
    admissions = draft.append(
        _RECEIVED_ADMISSIONS,
        arrivals.filter("test_result_id is null").drop("test_result_id"),
    )
    results = materialize(
        arrivals.filter("test_result_id is not null").select(
            "test_result_id", "admission_id"
        )
    )
    if prior_admissions is not None:
        # Pending results can only match new admissions, so prune prior admissions to the ID range of the new results.
        min_id, max_id = results.agg(
            F.min("admission_id"), F.max("admission_id")
        ).first()
        admissions = admissions.unionByName(
            prior_admissions.filter(col("admission_id").between(min_id, max_id))
        )
        results = results.unionByName(draft[_PENDING_RESULTS])
    matches = (
        results.join(admissions, "admission_id")
        .join(hospital, "hospital_id", "left")
        .select(
            "test_result_id",
            "admission_id",
            "patient_id",
            "doctor_id",
            "date_of_admission",
            display_hospital("hospital_id").alias("display_hospital"),
        )
    )
    stored_matches = draft.append(ABNORMAL_RESULTS, matches)
    draft.replace(
        _PENDING_RESULTS, results.join(stored_matches, "test_result_id", "anti")
    )
