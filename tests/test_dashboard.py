import math
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import (
    at,
    read_exported_rows,
    create_df,
    rows,
    run_sql,
    stay,
    write_tables,
)
from wardlight.dashboard import (
    distributions,
    expected_sql,
    extracts,
    figures,
    queries,
    refresh,
)
from wardlight.dashboard.filters import Selection
from wardlight.dashboard.imputation import impute_categories
from wardlight.schema import TEST_OUTCOMES
from wardlight.sources.scratch import materialize


@pytest.fixture(scope="module")
def records(spark, odd_folder):
    return materialize(queries.dashboard_dataset(spark, odd_folder))


def test_dashboard_filter_counts_match_saved_filter_kpis(records, odd_folder):
    expected = dict(
        rows(
            run_sql(expected_sql.SELECTION_KPIS, odd_folder), "filter_id", "admissions"
        )
    )
    for saved_filter in odd_tables.build_edge_case_tables()["dashboard_filters"]:
        filter_id = saved_filter.pop("filter_id")
        assert Selection(**saved_filter).apply(records).count() == expected[filter_id]


def test_refresh_outputs_reconcile_with_filtered_records(records, store):
    dashboard_filter = Selection(start_date=date(2024, 1, 1), hospitals=["Hill"])
    filtered_df = dashboard_filter.apply(records)
    outputs = refresh.refresh(records, dashboard_filter, store)

    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    count = filtered_df.count()
    revenue = sum_column(filtered_df, "billing_amount")
    assert 0 < count < 500
    assert rows(outputs["headline_figures"], "admissions", "total_revenue") == [
        (count, revenue)
    ]
    assert sum_column(outputs["revenue_trend"], "revenue") == revenue
    assert (
        sum_column(outputs["panels"].filter("panel = 'revenue_by_type'"), "revenue")
        == revenue
    )
    assert sum_column(outputs["billing_box_stats"], "records") == count
    assert (
        sum_column(outputs["age_histogram"], "records")
        == filtered_df.dropna(subset="age").count()
    )
    assert (
        sum_column(outputs["condition_hierarchy"], "records")
        == 2 * filtered_df.dropna(subset="medical_condition").count()
    )
    assert rows(outputs["latest_records"].drop("place")) == rows(filtered_df)


def test_filter_with_no_matches_returns_zero_kpis_and_empty_charts(records, store):
    outputs = dict(refresh.refresh(records, Selection(doctors=["Nobody"]), store))
    assert rows(outputs.pop("headline_figures")) == [(0, 0, 0, 0, None)]
    assert all(chart_df.isEmpty() for chart_df in outputs.values())


def test_external_reader_sees_only_latest_export(spark, records, store, odd_folder):
    queries.export_filtered_csv(spark, odd_folder, store.root, Selection())
    refresh.write_export(store.draft(), records)
    unmanaged_file = Path(store.root, refresh.EXPORT, "_note.txt")
    unmanaged_file.write_text("not ours")
    export_df = queries.export_filtered_csv(
        spark, odd_folder, store.root, Selection(admission_types=["Routine"])
    )
    assert (
        len(read_exported_rows(store))
        == export_df.count()
        == records.filter("admission_type = 'Routine'").count()
        > 0
    )
    assert len(list(Path(store.root, refresh.EXPORT_ARCHIVE_DIR).iterdir())) == 2
    assert unmanaged_file.exists()


def test_fallback_id_labels_apply_only_to_unnamed_doctors(spark, tmp_path):
    doctor_filters = [
        ["Dr. 7"],
        ["Dr. 1"],
        ["Dr. 07", "Nobody", None],
        ["Dee", "Dee"],
        [],
    ]
    folder = write_tables(
        tmp_path,
        admission=[
            stay(doctor_id, str(doctor_id), doctor_id=doctor_id)
            for doctor_id in (1, 2, 7)
        ],
        doctor=[(1, "Dee"), (2, "Dr. 7")],
        dashboard_filters=[
            {"filter_id": i, "doctors": doctors}
            for i, doctors in enumerate(doctor_filters)
        ],
        **dict.fromkeys(
            ("test_result", "hospital", "insurance_provider", "medical_condition"), []
        ),
    )
    revenues = rows(queries.dashboard_kpis(spark, folder), "filter_id", "total_revenue")
    assert revenues == list(enumerate([9, 0, 0, 1, 10]))


def test_revenue_trend_and_latest_records_are_sorted(spark, medium_folder):
    timestamps = (
        queries.revenue_trend(spark, medium_folder)
        .toArrow()["date_of_admission"]
        .to_pylist()
    )
    assert timestamps == sorted(timestamps)
    assert [
        row.place for row in queries.latest_records(spark, medium_folder).collect()
    ] == list(range(1, 501))


def test_kpis_fall_back_to_display_labels_and_zero_length_of_stay(spark):
    schema = "display_doctor string, display_hospital string, billing_amount int, records int"
    minimal_df = spark.createDataFrame(
        [("Dee", "Hill", 5, 1), ("Eve", "Hill", None, 1)], schema
    )
    assert rows(figures.headline_figures(minimal_df)) == [(5, 2, 2, 1, 0.0)]


def test_billing_amount_on_iqr_fence_is_not_an_outlier(spark):
    bills = [
        ("a", 10, 3),
        ("a", 20, 4),
        ("a", 35, 1),
        ("a", 36, 1),
        ("b", 7, 1),
        ("c", 1, 1),
        ("c", 2, 1),
    ]
    df = spark.createDataFrame(
        bills, "display_type string, billing_amount int, records long"
    )
    assert rows(distributions.box_statistics(df)) == [
        ("a", 9, 10, 20, 20, 10, 35, 1),
        ("b", 1, 7, 7, 7, 7, 7, 0),
        ("c", 2, 1.25, 1.5, 1.75, 1, 2, 0),
    ]


def test_histogram_bin_edges(spark):
    def compute_histogram(*ages):
        df = spark.createDataFrame([(age, 1) for age in ages], "age int, records long")
        return rows(distributions.age_histogram(df, bins=3))

    assert compute_histogram(0, 60, 90, None) == [
        (1, 0, 30, 1),
        (2, 30, 60, 0),
        (3, 60, 90, 2),
    ]
    assert compute_histogram(40, 40) == [(1, 40, 40, 2)]


def test_imputation_is_uniform_independent_and_deterministic(spark):
    insurers = ["A", "B", "C", "D", "E", "F"]
    insurer_df = create_df(spark, "insurance_provider", list(enumerate(insurers)))
    keys_only_df = spark.range(0, 108_000, 6).toDF("source_row")
    imputed_df = impute_categories(keys_only_df, insurer_df)
    flagged_df = imputed_df.filter("insurer_filled and condition_filled")
    pair_counts = Counter(rows(flagged_df, "insurance_provider", "medical_condition"))
    expected = {(name, outcome): 1000 for name in insurers for outcome in TEST_OUTCOMES}
    assert dict(pair_counts) == pytest.approx(expected, abs=5 * math.sqrt(1000))
    assert rows(imputed_df) == rows(
        impute_categories(keys_only_df.repartition(3), insurer_df.repartition(2))
    )
    assert rows(imputed_df) != rows(impute_categories(keys_only_df, insurer_df, seed=1))


def test_only_null_and_empty_values_are_imputed(spark, odd_folder):
    raw_table = run_sql("SELECT * FROM raw_admissions", odd_folder)
    raw_rows = rows(raw_table, "source_row", "insurance_provider", "medical_condition")
    choices = (
        {name for _, name in odd_tables.build_edge_case_tables()["insurance_provider"]},
        TEST_OUTCOMES,
    )
    for before, after in zip(
        raw_rows, rows(queries.impute_categories(spark, odd_folder)), strict=True
    ):
        for old, new, is_imputed, allowed in zip(
            before[1:], after[1:3], after[3:], choices, strict=True
        ):
            assert is_imputed == (not old)
            assert new in allowed if is_imputed else new == old


def test_conforms_valid_extracts_and_quarantines_invalid_input(
    spark, store, odd_folder
):
    queries.read_csv_extracts(spark, odd_folder, store.root)
    conformed_df = queries.conform_extracts(spark, odd_folder, store.root)
    assert set(
        rows(
            conformed_df,
            "admitted_at",
            "display_hospital",
            "display_doctor",
            "billing_amount",
            "age",
        )
    ) == {
        (at(), 'Hill, "East"', "Dee", Decimal("1.01"), 45.5),
        (at(1), "two\nlines", "Unknown", Decimal("-1.01"), None),
        (None, "Unknown", "Unknown", None, None),
        (at(), "Hill", "Dee", None, 1),
        (at(), "back\\slash", "Dee", 5, 1),
        (at(125), "b", "Unknown Doctor", 0, 1),
        (at(), "Hospital 7", "Dr. 8", 0, None),
        (at(), "Unknown", "Unknown", 0, None),
        (at(), "Unknown Hospital", "Unknown Doctor", 0, None),
        (None, "Unknown Hospital", "Unknown Doctor", 0, None),
    }
    tables = store.snapshot()
    assert rows(tables["undated_files"], "file_name") == [
        ("bad_header.csv",),
        ("blank_header.csv",),
        ("undated.csv",),
    ]
    assert rows(tables["invalid_date_lines"], "file_name", "line_no") == [
        ("plain.csv", 11),
        ("plain.csv", 13),
    ]
    malformed_counts = Counter(
        name for name, in rows(tables["malformed_lines"], "file_name")
    )
    assert malformed_counts == {
        "plain.csv": 4,
        "bad_header.csv": 1,
        "blank_header.csv": 1,
    }


def test_read_extract_files_assigns_line_ids_and_numbers(spark, tmp_path):
    (tmp_path / "b.csv").write_text("Date\n2024-01-01")
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfFacility,Date\r\n\r\nHill,2024-01-01\r\n"
    )
    assert rows(
        extracts.read_extract_files(spark, str(tmp_path)),
        "line_id",
        "line_no",
        "line_text",
    ) == [
        (1, 1, "Facility,Date"),
        (2, 2, ""),
        (3, 3, "Hill,2024-01-01"),
        (4, 1, "Date"),
        (5, 2, "2024-01-01"),
    ]
