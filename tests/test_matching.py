import pytest

from tests.support import (
    at,
    noise,
    record,
    rows,
    stay,
    measure_shuffle_bytes,
    write_tables,
)
from wardlight.ingest import matching, queries

EXPECTED = [
    (0, "stored", 0, None),
    *((row, "new", None, None) for row in range(1, 101)),
]


@pytest.fixture
def one_shared_stay(tmp_path):
    stays = [stay(0, medication_id=1, discharge_date=at(2), room_number=101)]
    stays += [
        stay(key, date_of_admission=at(key), admission_type=noise(key))
        for key in range(1, 101)
    ]
    records = [record(0), *(record(row, name=noise(row)) for row in range(1, 101))]
    names = {
        "doctor": "Dee Dale",
        "hospital": "Hill",
        "insurance_provider": "Mutual",
        "medical_condition": "Flu",
    }
    parents = {
        table: [(1, name)] for table, name in {**names, "medication": "Tonic"}.items()
    }
    patients = [(1, "Ann Ash", 40, "Female", "A+")]
    return write_tables(
        tmp_path, raw_admissions=records, admission=stays, patient=patients, **parents
    )


def test_string_columns_of_unmatched_stays_are_not_shuffled(spark, one_shared_stay):
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(queries.match_stored_admissions(spark, one_shared_stay))
    )
    assert actual == EXPECTED
    assert shuffle_bytes < 10 * len(noise(0))


def test_hash_collisions_do_not_cause_false_matches(
    spark, one_shared_stay, monkeypatch
):
    monkeypatch.setattr(
        matching, "_visit", lambda patient_hash, date: (patient_hash % 1).alias("visit")
    )
    assert rows(queries.match_stored_admissions(spark, one_shared_stay)) == EXPECTED
