import csv
import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import at, record, rows, stay, write_csv, write_tables
from wardlight import cli
from wardlight.plans import end_to_end


def test_list_prints_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == cli.OK
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        set(descriptions)
        == set(cli.discover_queries())
        > {"readmissions_30_days", "stream_daily_revenue"}
    )


def test_exit_code_reflects_check_results(spark, odd_folder, empty_folder):
    assert cli.main(["run", "check_star_schema", odd_folder]) == cli.CHECK_FAILED
    assert cli.main(["run", "check_star_schema", empty_folder]) == cli.OK


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    assert cli.main(["run", "date_bounds", str(tmp_path)]) == cli.BAD_INPUT
    assert "no table admission" in capsys.readouterr().err


def test_options_are_validated_and_passed_to_query(spark, store, tmp_path, capsys):
    admissions = [stay(day, date_of_admission=at(day)) for day in (0, 7, 15)]
    folder = write_tables(
        tmp_path / "tables",
        admission=admissions,
        patient=[(1, "Ann", 40, "Female", "A+")],
    )
    command = [
        "run",
        "readmissions_30_days",
        folder,
        "--target",
        store.root,
        "--option",
    ]
    assert cli.main([*command, "weeks=1"]) == cli.BAD_INPUT
    assert "it takes days, clustered" in capsys.readouterr().err
    assert cli.main([*command, "days=7"]) == cli.OK
    assert rows(store.snapshot()["readmissions_30_days"], "admission_id") == [(7,)]


def test_sql_joins_tables_from_multiple_locations(spark, store, tmp_path):
    admission_path = write_tables(tmp_path / "stays", admission=[stay(1), stay(2)])
    hospital_path = write_tables(tmp_path / "names", hospital=[(1, "Hill")])
    query = "SELECT hospital_name, count(*) AS stays FROM admission JOIN hospital USING (hospital_id) GROUP BY 1"
    assert cli.main(["sql", "SELECT * FROM absent", admission_path]) == cli.BAD_INPUT
    assert (
        cli.main(
            [
                "sql",
                query,
                admission_path,
                hospital_path,
                "--target",
                store.root,
                "--name",
                "volumes",
            ]
        )
        == cli.OK
    )
    assert rows(store.snapshot()["volumes"]) == [("Hill", 2)]


def test_staging_models_are_queryable_in_new_session(
    spark, store, odd_folder, monkeypatch, capsys
):
    assert cli.main(["star", odd_folder, store.root]) == cli.OK
    monkeypatch.setattr(cli, "build_session", spark.newSession)
    query = "SELECT count(*) > 0 AS found FROM stg_admission JOIN dim_doctor ON doctor_id = doctor_key"
    assert cli.main(["sql", query, store.root]) == cli.OK
    assert "true" in capsys.readouterr().out


def test_unused_lists_folders_outside_retained_versions(spark, store, capsys):
    first_snapshot, *_ = [store.publish({"a": spark.range(size)}) for size in (1, 2, 3)]
    assert cli.main(["unused", store.root, "--earlier-versions", "1"]) == cli.OK
    assert capsys.readouterr().out.split() == [
        f"file:{path}" for path in first_snapshot.paths("a")
    ]


def test_load_then_report_then_export(spark, store, tmp_path, capsys):
    path = write_csv(
        tmp_path / "week1.csv",
        [record(1), record(2), record(3, hospital="Dale"), record(4, age="")],
    )
    assert cli.main(["load", path, store.root, "--strict"]) == cli.BAD_INPUT
    assert cli.main(["load", path, store.root]) == cli.OK
    assert json.loads(capsys.readouterr().out)["rows_added"]["admission"] == 3

    assert (
        cli.main(["run", "hospital_revenue_rank", store.root, "--target", store.root])
        == cli.OK
    )
    assert rows(store.snapshot()["hospital_revenue_rank"]) == [
        ("Dale", 1, 100, 100, 2),
        ("Hill", 2, 200, 100, 1),
    ]

    capsys.readouterr()
    assert (
        cli.main(
            [
                "export",
                store.root,
                store.root,
                "--hospitals",
                "Dale",
                "--end-date",
                "2024-01-01",
            ]
        )
        == cli.OK
    )
    files = Path(capsys.readouterr().out.strip()).glob("*.csv")
    exported_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["admission_key"] for row in exported_rows] == ["3"]


def test_pipeline_resumes_after_failure(spark, store, tmp_path, monkeypatch):
    records = [
        record(1),
        record(2, doctor="Eve", date_of_admission="2024-01-03 01:00:00"),
        record(3, gender="NA"),
    ]
    path = write_csv(tmp_path / "week 1.csv", records)

    def simulate_failure(*args):
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(end_to_end, "check_star", simulate_failure)
        end_to_end.csv_to_dashboard(path, store)
    after_failure = store.snapshot()
    assert end_to_end.SUMMARY not in after_failure

    assert cli.main(["csv-to-dashboard", path, store.root]) == cli.OK
    after_resume = store.snapshot()
    assert all(
        after_resume.folders(name) == after_failure.folders(name)
        for name in after_failure
    )
    assert rows(after_resume[end_to_end.SUMMARY]) == [
        (200, 2, 2, 1, 0.5, date(2024, 1, 1), date(2024, 1, 3))
    ]
    assert end_to_end.csv_to_dashboard(path, store).version == after_resume.version

    other_path = write_csv(tmp_path / "other.csv", [record(row) for row in range(5)])
    assert cli.main(["load", other_path, store.root]) == cli.OK
    after_rerun = end_to_end.csv_to_dashboard(path, store)
    assert (
        after_rerun["admission"].count() == after_rerun["fact_admissions"].count() == 2
    )
    assert after_rerun.folders(end_to_end.SUMMARY) != after_resume.folders(
        end_to_end.SUMMARY
    )

    write_csv(tmp_path / "week 1.csv", [])
    assert rows(end_to_end.csv_to_dashboard(path, store)[end_to_end.SUMMARY]) == [
        (0, 0, 0, 0, None, None, None)
    ]
