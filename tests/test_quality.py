from tests.support import at, create_df, rows, run_sql, stay, write_tables
from wardlight.quality import integrity, queries
from wardlight.quality.stays import find_overlapping_stays
from wardlight.schema import STORED_TABLES


def test_missing_table_is_reported_and_other_checks_still_run(spark, tmp_path):
    admissions = [stay(key, doctor_id=key) for key in range(1, 9)]
    folder = write_tables(
        tmp_path,
        admission=admissions,
        doctor=[(1, "Dee")],
        hospital=[(1, "Hill")],
        medication=[],
    )
    results_df = queries.verify_load(spark, folder)
    checks = {row[:2]: row[2:] for row in rows(results_df)}
    assert len(checks) == 14
    assert (
        checks["patient", "row_count"]
        == checks["admission", "patient_id"]
        == (None, False, [])
    )
    assert checks["admission", "row_count"] == (8, True, [])
    assert (
        checks["medication", "row_count"]
        == checks["admission", "hospital_id"]
        == (0, True, [])
    )
    assert checks["admission", "doctor_id"] == (7, False, [2, 3, 4, 5, 6])
    assert not integrity.all_passed(results_df)


def test_constraint_violations_are_counted(spark, tmp_path):
    tables = {table.name: [] for table in STORED_TABLES} | {
        "patient": [
            (1, None, -1, "Male", "O+"),
            (None, "Al", 1, "Male", "O+"),
            (None, "Al", 1, "Male", "O+"),
        ],
        "doctor": [(1, "Dee"), (1, "Dee"), (1, "Eve")],
        "admission": [stay(1, "0"), stay(2, hospital_id=None)],
    }
    folder = write_tables(tmp_path, **tables)
    assert rows(
        queries.check_table_constraints(spark, folder)
        .filter("not passed")
        .drop("passed")
    ) == [
        ("admission", "billing_amount", "check", 1),
        ("admission", "hospital_id", "not_null", 1),
        ("doctor", "doctor_id", "unique", 1),
        ("doctor", "doctor_name", "unique", 1),
        ("patient", "age", "check", 1),
        ("patient", "name", "not_null", 1),
        ("patient", "patient_id", "not_null", 2),
    ]
    assert rows(
        queries.check_star_schema(spark, folder).filter("not passed").drop("passed")
    ) == [
        ("dim_doctor", "doctor_key", "unique", 1),
        ("dim_patient", "patient_key", "not_null", 2),
        ("fact_admissions", "hospital_key", "not_null", 1),
    ]


def test_passing_and_failing_changes_are_stored_separately_without_duplicates(
    spark, store, odd_folder
):
    failing_ids = set(
        rows(
            queries.check_change_constraints(spark, odd_folder, store.root), "change_id"
        )
    )
    all_ids = set(rows(run_sql("SELECT change_id FROM admission_changes", odd_folder)))
    assert rows(store.snapshot()["failing_changes"], "change_id") == sorted(failing_ids)
    assert rows(store.snapshot()["passing_changes"], "change_id") == sorted(
        all_ids - failing_ids
    )


def test_overlap_check_treats_discharge_time_as_exclusive(spark):
    intervals = [(0, 10), (0, None), (5, 7), (6, 2), (10, 11)]
    admissions = [
        stay(admission_id, date_of_admission=at(start), discharge_date=end and at(end))
        for admission_id, (start, end) in enumerate(intervals)
    ]
    overlaps_df = find_overlapping_stays(create_df(spark, "admission", admissions))
    actual = rows(overlaps_df, "admission_id", "open_stays", "latest_discharge")
    assert actual == [(1, 1, at(10)), (2, 1, at(10)), (3, 2, at(10))]
