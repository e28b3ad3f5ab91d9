from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import at, read_exported_rows, rows, write_tables
from wardlight import cli
from wardlight.dashboard import queries
from wardlight.dashboard.filters import Selection
from wardlight.schema import TEST_OUTCOMES

FILES = {
    "east.csv": [
        "Visit Date,Discharge Date,Facility,Physician,Type,Payer,Diagnosis,Bill,Age,Sex",
        '2024-01-01,2024-01-04,"Hill\r\nEast",Dee,Emergency,Mutual,Flu,100,20,Female',
        "2024-01-02,2024-01-03,Dale,Dee,Emergency,,,-10,60,Male",
        "2024-02-30,,Dale,Dee,Emergency,,,5,60,Male",
        "2024-01-02,cut short",
        ",,Moor,Eve,Routine,,,7,30,Male",
    ],
    "keys.csv": ["date,hospital_key", "2024-01-08,7"],
    "only_header.csv": ["Date,Discharge Date"],
    "undated.csv": ["Facility", "Dale"],
}


@pytest.fixture
def extract_files(tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())
    return str(tmp_path / "in")


@pytest.fixture
def tables_folder(tmp_path):
    lines = [
        (name, line_no, text)
        for name, content in FILES.items()
        for line_no, text in enumerate(content)
    ]
    return write_tables(
        tmp_path / "tables",
        dashboard_filters=[{"filter_id": 1}, {"filter_id": 2, "doctors": ["Eve"]}],
        insurance_provider=[(1, "Only")],
        extract_lines=[(line_id, *row) for line_id, row in enumerate(lines)],
    )


def test_publishes_dashboard_from_csv_files_and_overwrites_on_rerun(
    spark, store, extract_files, tables_folder
):
    emergency_filter = Selection(admission_types=["Emergency"])
    panels_df = queries.extracts_to_dashboard(
        spark, tables_folder, store.root, extract_files, emergency_filter
    )

    assert rows(panels_df.filter("panel = 'headline' or filter_id = 2")) == [
        (1, "headline", "all", 1, 3, 90, None, 2, 3, 2),
        (2, "headline", "all", 1, 0, 0, None, 0, 0, None),
    ]
    assert rows(
        panels_df.filter("panel = 'top_hospitals'"), "place", "label", "revenue"
    ) == [
        (1, "Hill\r\nEast", 100),
        (2, "Hospital 7", 0),
        (3, "Dale", -10),
    ]
    assert rows(panels_df.filter("panel = 'admission_mix'"), "label", "share") == [
        ("Emergency", 2 / 3),
        ("Standard", 1 / 3),
    ]
    tables = store.snapshot()
    assert rows(tables["headline_figures"]) == [(90, 2, 1, 2, 2)]
    assert rows(
        tables["panels"].filter("panel = 'admissions_by_weekday'"), "label"
    ) == [("Monday",), ("Tuesday",)]
    assert rows(tables["condition_hierarchy"]) == [
        ("Emergency", "Flu", False, 1),
        ("Emergency", None, True, 1),
    ]
    assert rows(tables["revenue_trend"]) == [(at(), 100), (at(1), -10)]
    assert rows(tables["billing_box_stats"]) == [
        ("Emergency", 2, 17.5, 45, 72.5, -10, 100, 0)
    ]
    assert rows(tables["age_histogram"].filter("records > 0")) == [
        (1, 20, 22, 1),
        (20, 58, 60, 1),
    ]
    assert rows(tables["latest_records"], "place", "display_hospital") == [
        (1, "Dale"),
        (2, "Hill\r\nEast"),
    ]
    assert rows(tables["date_bounds"]) == [(date(2024, 1, 1), date(2024, 1, 8))]
    doctors = rows(
        tables["filter_options"].filter("filter_name = 'doctor'"), "place", "label"
    )
    assert doctors == [(1, "Dee"), (2, "Eve"), (3, "Unknown Doctor")]
    assert rows(tables["invalid_date_lines"], "line_no") + rows(
        tables["malformed_lines"], "line_no"
    ) == [(5,), (6,)]
    assert [Path(name).name for name, _ in rows(tables["undated_files"])] == [
        "undated.csv"
    ]
    assert sorted(row["display_hospital"] for row in read_exported_rows(store)) == [
        "Dale",
        "Hill\r\nEast",
    ]

    command = [
        "extracts",
        extract_files,
        store.root,
        "--insurers",
        "Only",
        "--impute-from",
        tables_folder,
    ]
    assert cli.main(command) == cli.OK
    imputed_rows = read_exported_rows(store)
    assert sorted(row["display_hospital"] for row in imputed_rows) == [
        "Dale",
        "Hospital 7",
    ]
    assert all(
        row["insurer_filled"] == "true" and row["medical_condition"] in TEST_OUTCOMES
        for row in imputed_rows
    )


def test_computes_kpis_for_each_extract_with_date_column(spark, tables_folder):
    assert rows(queries.extract_kpis(spark, tables_folder)) == [
        ("east.csv", Decimal(90), 2, 1, 2, 2),
        ("keys.csv", 0, 1, 1, 1, 0),
        ("only_header.csv", 0, 0, 0, 0, None),
    ]
