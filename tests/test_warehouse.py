from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    at,
    change,
    get_executed_plan,
    create_df,
    rows,
    stay,
    write_tables,
)
from wardlight.operators.timeline import with_timeline_slices
from wardlight.reports import expected_sql as reports_sql
from wardlight.reports.queries import readmissions_30_days
from wardlight.reports.readmissions import readmissions
from wardlight.schema import STORED_TABLES
from wardlight.sources.jdbc import Database
from wardlight.sources.store import MissingTable, Store
from wardlight.sources.tables import open_tables, read_tables
from wardlight.warehouse import (
    changes,
    expected_sql,
    layouts,
    queries,
    rollups,
    star,
    star_refresh,
)


def test_models_can_be_published_as_tables_or_views(spark, store, odd_folder):
    sources = open_tables(spark, odd_folder)
    materialized = star.publish_star(sources, store, views=())
    assert set(store.snapshot()) == set(star.MODELS)
    assert len(star.MODELS) == 14
    assert "medication_id" not in materialized["stg_admission"].columns
    for name, table in star.DIMENSIONS.items():
        assert rows(materialized[name]) == rows(sources[table.name])
        assert materialized[name].columns[0] in materialized[star.FACT].columns

    star.publish_star(sources, store, views=star.MODELS)
    assert not store.snapshot()
    for name in star.MODELS:
        assert rows(spark.sql(f"SELECT * FROM {name}")) == rows(materialized[name])


def test_date_dimension_covers_admit_and_discharge_keys(spark, store, odd_folder):
    queries.build_extended_star(spark, odd_folder, store.root)
    tables = store.snapshot()
    assert set(tables) == {*star.DIMENSIONS, "dim_medication", "dim_date", "fact_stays"}
    fact_date_keys = {
        key
        for row in rows(tables["fact_stays"], "admit_date_key", "discharge_date_key")
        for key in row
    }
    assert fact_date_keys - {key for key, in rows(tables["dim_date"], "date_key")} == {
        None
    }


def test_timelines_on_bucketed_table_do_not_shuffle_admissions(
    spark, tmp_path, odd_folder, tiny_slices
):
    admission, patient = read_tables(spark, odd_folder, "admission", "patient")
    previous_version = layouts.write_bucketed_by_patient(
        admission.limit(5), str(tmp_path)
    )
    bucketed = layouts.write_bucketed_by_patient(admission, str(tmp_path), buckets=3)
    assert (previous_version.count(), spark.table(layouts.BY_PATIENT).count()) == (
        5,
        admission.count(),
    )
    assert_matches_sql(
        readmissions(bucketed, patient), reports_sql.READMISSIONS, odd_folder
    )
    assert with_timeline_slices(bucketed).columns == bucketed.columns
    assert (
        "Exchange"
        not in get_executed_plan(layouts.patient_timelines(bucketed)).partition(
            "BroadcastQueryStage"
        )[0]
    )


def test_bucketed_table_is_readable_without_catalog_entry(spark, tmp_path, odd_folder):
    folder = str(tmp_path / "st mary's")
    with pytest.raises(MissingTable):
        layouts.read_bucketed_by_patient(spark, folder)
    queries.cluster_admissions(spark, odd_folder, folder)
    spark.sql(f"DROP TABLE {layouts.BY_PATIENT}")

    result = readmissions_30_days(spark, odd_folder, clustered=folder)
    assert_matches_sql(result, reports_sql.READMISSIONS, odd_folder)
    timelines = layouts.patient_timelines(
        layouts.read_bucketed_by_patient(spark, folder)
    )
    assert (
        "Exchange"
        not in get_executed_plan(timelines).partition("BroadcastQueryStage")[0]
    )


def test_bucketed_write_refuses_to_overwrite_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="would delete its data"):
        layouts.write_bucketed_by_patient(
            create_df(spark, "admission", [stay(1)]), str(tmp_path), table="precious"
        )


def test_date_range_filter_prunes_month_partitions(spark, store):
    times = [at(hours=-1), at(), at(31, hours=23), at(32), at(60)]
    admission = create_df(
        spark,
        "admission",
        [stay(i, date_of_admission=time) for i, time in enumerate(times)],
    )
    partitioned = layouts.write_partitioned_by_month(admission, store)
    for month in ("admission_month=12", "admission_month=3"):
        # Corrupt a file so the test fails if its partition is not pruned.
        next(Path(store.root).rglob(f"{month}/*.parquet")).write_text("not Parquet")
    assert rows(
        layouts.filter_by_admission_date(
            partitioned, date(2024, 1, 1), date(2024, 2, 1)
        ),
        "admission_id",
    ) == [(1,), (2,)]


def test_month_overwrite_preserves_other_partitions(spark, store):
    admission = create_df(
        spark, "admission", [stay(1), stay(2), stay(3, date_of_admission=at(40))]
    )
    layouts.write_partitioned_by_month(admission, store)
    assert layouts.write_partitioned_by_month(admission, store).count() == 3
    february_partition = store.snapshot().partitions(layouts.BY_MONTH)[1]
    assert rows(
        layouts.overwrite_month_partitions(
            create_df(spark, "admission", [stay(9)]), store
        ),
        "admission_id",
    ) == [(3,), (9,)]
    assert february_partition in store.snapshot().partitions(layouts.BY_MONTH)


def test_billing_refresh_rewrites_only_changed_months_and_is_idempotent(spark, store):
    stays = [
        stay(1),
        stay(2, hospital_id=2),
        stay(3, date_of_admission=at(40)),
        stay(4, date_of_admission=at(70)),
    ]
    admission = create_df(spark, "admission", stays)
    change_log = create_df(
        spark,
        "admission_changes",
        [change(1, "D", 3), change(2, "U", 1, date_of_admission=at(100), bill="7")],
    )
    march_partition = rollups.publish_monthly_billing(admission, store).partitions(
        rollups.MONTHLY_BILLING
    )[2]
    for _ in range(2):
        refreshed = rollups.refresh_monthly_billing(admission, change_log, store)
        assert march_partition in refreshed.partitions(rollups.MONTHLY_BILLING)
        assert rows(refreshed[rollups.MONTHLY_BILLING]) == [
            (1, date(2024, 3, 1), 1, Decimal(100)),
            (1, date(2024, 4, 1), 1, Decimal(7)),
            (2, date(2024, 1, 1), 1, Decimal(100)),
        ]


def test_billing_refresh_query_is_idempotent(spark, store, small_folder):
    queries.refresh_monthly_billing(spark, small_folder, store.root)
    folders = store.snapshot().folders(rollups.MONTHLY_BILLING)
    rerun_result = queries.refresh_monthly_billing(spark, small_folder, store.root)
    assert_matches_sql(
        rerun_result, expected_sql.MONTHLY_BILLING_BEFORE_AND_AFTER, small_folder
    )
    assert store.snapshot().folders(rollups.MONTHLY_BILLING) == folders


def test_out_of_order_incremental_refresh_matches_full_rebuild(
    spark, store, odd_folder
):
    sources = open_tables(spark, odd_folder)
    change_log = odd_tables.build_edge_case_tables()["admission_changes"]
    rollups.publish_monthly_billing(sources["admission"], store)
    star_refresh.publish_for_refresh(sources, store)
    for batch in (change_log[1::2], change_log[::2]):
        rollups.refresh_monthly_billing(
            sources["admission"], create_df(spark, "admission_changes", batch), store
        )
        tables = star_refresh.refresh_star(
            create_df(spark, "admission_changes", batch), store
        )
    merged = changes.apply_changes(
        sources["admission"], changes.get_latest_changes(sources["admission_changes"])
    )
    assert rows(tables[rollups.MONTHLY_BILLING]) == rows(
        rollups.monthly_billing(merged)
    )
    assert rows(tables["stg_admission"]) == rows(merged.drop("medication_id"))
    assert_matches_sql(tables[star.FACT], expected_sql.REFRESHED_FACT, odd_folder)
    assert rows(tables[changes.INVALID_CHANGES]) == rows(
        changes.invalid_changes(sources["admission_changes"])
    )


def test_star_refresh_rewrites_only_changed_tables_and_partitions(
    spark, store, tmp_path
):
    tables = {table.name: [] for table in STORED_TABLES} | {
        "admission": [stay(1), stay(2), stay(3, date_of_admission=at(70))],
        "test_result": [(1, 1, "Normal"), (2, 9, "Pending"), (3, 9, "Pending")],
        "admission_changes": [
            change(1, "D", 1),
            change(2, "I", 9, bill="9"),
            change(3, "U", 3, bill="0"),
        ],
    }
    folder = write_tables(tmp_path / "tables", **tables)
    for _ in range(2):
        fact = queries.refresh_star_schema(spark, folder, store.root)
        bills = rows(fact, "admission_key", "billing_amount", "tr")
        assert bills == [
            (2, 100, None),
            (3, 100, None),
            (9, 9, "Pending"),
            (9, 9, "Pending"),
        ]
    before, after, rerun = (store.snapshot(version) for version in (1, 2, 3))
    assert {
        name for name in star.MODELS if before.folders(name) != after.folders(name)
    } == {"stg_admission", star.FACT}
    assert before.partitions(star.FACT)[1] in after.partitions(star.FACT)
    assert rerun.revisions(star.MODELS) == after.revisions(star.MODELS)
    assert set(Store(spark.newSession(), store.root).snapshot()) >= set(star.MODELS)


def test_point_in_time_query_reads_stored_history(spark, store, tmp_path):
    change_log = [change(1, "U", 1, day=1, bill="2"), change(2, "I", 2, day=2)]
    folder = write_tables(
        tmp_path / "tables", admission=[stay(1)], admission_changes=change_log
    )
    queries.admission_versions(spark, folder, store.root)
    result = queries.admissions_as_of(spark, store.root, at(401).replace(tzinfo=None))
    assert rows(
        result, "admission_id", "version_no", "valid_from", "billing_amount"
    ) == [(1, 2, at(401), 2)]


def test_billing_restatements_report_daily_deltas(spark, tmp_path):
    change_log = [
        change(1, "U", 1, day=0, bill="150"),
        change(2, "U", 2, day=1, bill="30", date_of_admission=at(40)),
        change(3, "D", 1, day=1),
        change(4, "U", 2, day=2, bill="0"),
    ]
    folder = write_tables(
        tmp_path,
        admission=[stay(1), stay(2, "20"), stay(3, "5")],
        admission_changes=change_log,
    )
    assert rows(queries.billing_restatements(spark, folder)) == [
        (date(2024, 1, 1), at(400).date(), 0, 50, 3, 175),
        (date(2024, 1, 1), at(401).date(), -2, -170, 1, 5),
        (date(2024, 2, 1), at(401).date(), 1, 30, 1, 30),
    ]


def test_invalid_changes_are_quarantined_and_not_applied(spark, store, tmp_path):
    change_log = [
        change(1, "U", 1, bill="5"),
        change(2, "U", 1, day=1, bill="0"),
        change(3, "X", 1),
        change(3, "X", 1),
    ]
    folder = write_tables(tmp_path, admission=[stay(1)], admission_changes=change_log)
    assert rows(
        queries.apply_admission_changes(spark, folder, store.root), "billing_amount"
    ) == [(5,)]
    assert rows(store.snapshot()[changes.INVALID_CHANGES], "change_id") == [(2,), (3,)]


def test_version_history_supports_point_in_time_reads(spark):
    change_log = [
        change(3, "U", 1, day=1, bill="2"),
        change(2, "D", 1, day=2),
        change(1, "I", 1, day=3, bill="3"),
    ]
    admission = create_df(spark, "admission", [stay(1, "1")])
    versions = changes.build_version_history(
        admission, create_df(spark, "admission_changes", change_log)
    )
    bills = [
        rows(changes.get_versions_as_of(versions, lit(at(400 + day))), "billing_amount")
        for day in range(4)
    ]
    assert bills == [[(1,)], [(2,)], [], [(3,)]]


class RetryingDatabase(Database):
    """Inserts every row twice to simulate write tasks being retried after they commit."""

    def insert(self, table, df):
        super().insert(table, df.union(df))


def create_single_row_tables(spark, key, result_admission_id):
    tables = {table.name: [(key, f'"Name", {key} ')] for table in STORED_TABLES}
    tables["patient"] = [(key, "Zoë\n😀", 40, "Female", "A+")]
    foreign_keys = dict.fromkeys(
        ("patient_id", "doctor_id", "hospital_id", "insurance_id", "condition_id"), key
    )
    tables["admission"] = [
        stay(key, "9999999999.99", date_of_admission=at(microseconds=1), **foreign_keys)
    ]
    tables["test_result"] = [(key, result_admission_id, "")]
    return {name: create_df(spark, name, records) for name, records in tables.items()}
