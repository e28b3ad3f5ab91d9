"""Test reports against hand-calculated results for a dataset of five admissions."""

from datetime import date

import pytest

from tests.support import at, rows, stay, write_tables
from wardlight.models import queries as models
from wardlight.networks import queries as networks
from wardlight.reports import queries as reports

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
NO_HISTORY = (0, 0, 0, 0, 0, None)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the example tables and return their directory.

    Patients 1 and 2 are the same person. Doctor 2 and insurer 2 are missing from their
    lookup tables, and hospital 3 has no admissions.
    """
    emergency_fields = {"admission_type": "Emergency", "room_number": 5}
    dale_fields = {"hospital_id": 2, "doctor_id": 2}
    stays = [
        stay(1, "100", medication_id=1, discharge_date=at(2), **emergency_fields),
        stay(
            2,
            "200",
            condition_id=2,
            date_of_admission=at(10),
            discharge_date=at(11),
            **dale_fields
        ),
        stay(
            3,
            "50",
            patient_id=2,
            hospital_id=2,
            insurance_id=2,
            date_of_admission=at(35),
        ),
        stay(
            4,
            "10",
            patient_id=3,
            doctor_id=2,
            date_of_admission=at(1),
            discharge_date=at(2),
            **emergency_fields
        ),
        stay(
            5,
            "40",
            medication_id=1,
            date_of_admission=at(60),
            discharge_date=at(60, hours=-1),
            **emergency_fields,
            **dale_fields
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        admission=stays,
        patient=[
            (1, "Ann", 40, "Female", "A+"),
            (2, "Ann", 41, "Female", "A+"),
            (3, "Bob", 70, "Male", "O+"),
        ],
        hospital=[(1, "Hill"), (2, "Dale"), (3, "Moor")],
        doctor=[(1, "Dee")],
        insurance_provider=[(1, "Mutual")],
        medical_condition=[(1, "Flu"), (2, "Gout")],
        medication=[(1, "Tonic")],
        test_result=[(1, 1, "Abnormal"), (2, 1, "Normal")],
    )


EXPECTED_RESULTS = {
    reports.insurance_usage: [("Mutual", 4, 2, 1)],
    reports.length_of_stay_trend: [
        (JANUARY, 3, 3, 4 / 3),
        (FEBRUARY, 1, 0, None),
        (MARCH, 1, 1, -1),
    ],
    reports.patients_by_condition: [("Flu", 4, 3, 1), ("Gout", 1, 1, 1 / 3)],
    reports.medication_by_condition: [
        ("Flu", "Tonic", 2, 1, 0.5),
        ("Flu", None, 2, 2, 0.5),
        ("Gout", None, 1, 1, 1),
    ],
    reports.condition_pairs: [("Flu", "Gout", 1, 3, 1, 1)],
    reports.readmission_episodes: [
        (1, 1, at(0), at(10), 2, 2, 300),
        (3, 2, at(35), at(35), 1, 1, 50),
        (4, 3, at(1), at(1), 1, 1, 10),
        (5, 1, at(60), at(60), 1, 1, 40),
    ],
    reports.risk_adjusted_readmissions: [(1, 2, 1, 0.5, 2), (2, 3, 0, 0.5, 0)],
    reports.hospital_scorecard: [
        (1, "Hill", 2, 2, 110, 1.5, 0, 0.5),
        (2, "Dale", 3, 2, 290, 0, 1 / 3, None),
        (3, "Moor", 0, 0, 0, None, None, None),
    ],
    reports.top_doctors_per_hospital: [
        (1, 1, 1, "Dee", 1, 100, 0.5),
        (1, 2, 2, "Dr. 2", 1, 10, 0.5),
        (2, 1, 2, "Dr. 2", 2, 240, 2 / 3),
        (2, 2, 1, "Dee", 1, 50, 1 / 3),
    ],
    reports.daily_census: [
        (1, date(2024, 1, 1), 1, 1),
        (1, date(2024, 1, 2), 2, 1),
        (2, date(2024, 1, 11), 1, 0),
    ],
    reports.age_group_profile: [
        ("35-49", "Female", 2, 4, 390, 2 / 3),
        ("65+", "Male", 1, 1, 10, 1),
    ],
    reports.patient_cohort_returns: [
        (JANUARY, 0, 2, 3, 310, 1),
        (JANUARY, 2, 1, 1, 40, 0.5),
        (FEBRUARY, 0, 1, 1, 50, 1),
    ],
    reports.patient_flows: [(1, 2, 1, 1, 1, 200)],
    networks.hospital_networks: [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    networks.missed_readmissions: [
        (3, 1, 2, at(35), 1, at(10), 25),
        (5, 1, 1, at(60), 2, at(35), 25),
    ],
    models.patient_history_features: [
        (1, *NO_HISTORY),
        (2, 1, 1, 1, 1, 100, 10),
        (3, *NO_HISTORY),
        (4, *NO_HISTORY),
        (5, 2, 2, 2, 1, 300, 50),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert rows(query(spark, folder)) == EXPECTED_RESULTS[query]


def test_rolling_revenue_uses_30_day_window(spark, folder):
    daily_rows = rows(reports.rolling_revenue(spark, folder))
    assert len(daily_rows) == 2 * 61
    assert daily_rows[29:31] == [
        (1, date(2024, 1, 30), 0, 310, 310),
        (1, date(2024, 1, 31), 0, 210, 310),
    ]
