"""Test that streaming results match batch results regardless of batching, row order or failures."""

import os
import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    at,
    change,
    noise,
    record,
    rows,
    run_sql,
    stay,
    measure_shuffle_bytes,
    write_csv,
    write_tables,
)
from wardlight import cli
from wardlight.ingest import expected_sql as ingest_sql
from wardlight.ingest.load import FILE_REPORTS_TABLE, QUARANTINE_TABLE
from wardlight.schema import RAW_FIELDS
from wardlight.sources.store import Draft
from wardlight.streaming import expected_sql, queries, totals
from wardlight.streaming.intake import CURRENT_ADMISSIONS
from wardlight.streaming.runner import Sink, read_parquet_stream
from wardlight.warehouse import expected_sql as warehouse_sql
from wardlight.warehouse.changes import INVALID_CHANGES


class FileStreamSource:
    """A source directory with static tables and streaming tables that are appended to one file at a time."""

    def __init__(self, folder, **static_tables):
        self.path = write_tables(folder, **static_tables)
        self._folder, self._files = folder, 0

    def deliver(self, table_name, records):
        self._files += 1
        file = self._folder / f"{table_name}.parquet" / f"{self._files}.parquet"
        file.parent.mkdir(exist_ok=True)
        staging_file = self._folder / "pending"
        pq.write_table(create_arrow_table(table_name, records), staging_file)
        # Set each file's mtime a year before the previous one to simulate a restored backlog.
        os.utime(staging_file, (0, at(-365 * self._files).timestamp()))
        staging_file.rename(file)


@pytest.fixture
def frequent_compaction(monkeypatch):
    """Configure streaming sinks to compact every two versions."""
    monkeypatch.setattr(queries, "Sink", partial(Sink, compact_every=2))


def split_randomly(records, parts=3):
    shuffled = random.Random(4).sample(records, len(records))
    return [shuffled[part::parts] for part in range(parts)]


def crash_while_publishing(monkeypatch, run_stream, after):
    original_publish = Draft.publish

    def failing_publish(draft):
        if after:
            original_publish(draft)
        raise OSError("crashed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        run_stream()


@pytest.mark.parametrize(
    ("query", "streamed", "sql"),
    [
        (
            queries.stream_drop_resent_rows,
            ["raw_admissions"],
            expected_sql.DEDUPLICATED_RECORDS,
        ),
        (
            queries.stream_apply_changes,
            ["admission_changes"],
            warehouse_sql.CURRENT_ADMISSIONS,
        ),
        (queries.stream_daily_revenue, ["admission"], expected_sql.DAILY_REVENUE),
        (queries.stream_hospital_kpis, ["admission"], expected_sql.HOSPITAL_KPIS),
        (
            queries.stream_readmission_alerts,
            ["admission"],
            expected_sql.READMISSION_ALERTS,
        ),
        (
            queries.stream_abnormal_results,
            ["admission", "test_result"],
            expected_sql.ABNORMAL_RESULTS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_result_despite_reordering_and_crashes(
    spark,
    store,
    tmp_path,
    monkeypatch,
    frequent_compaction,
    odd_folder,
    query,
    streamed,
    sql,
):
    tables = odd_tables.build_edge_case_tables()
    parts = {name: split_randomly(tables.pop(name)) for name in streamed}
    source = FileStreamSource(tmp_path / "feed", **tables)

    def run_stream():
        return query(spark, source.path, store.root)

    for batch in range(3):
        for name in streamed:
            source.deliver(name, parts[name][batch])
        if batch == 1:
            crash_while_publishing(monkeypatch, run_stream, after=False)
            crash_while_publishing(monkeypatch, run_stream, after=True)
        else:
            result = run_stream()
    assert_matches_sql(result, sql, odd_folder)


def test_streaming_ingest_assigns_stable_surrogate_keys(
    spark, store, tmp_path, monkeypatch, frequent_compaction, odd_folder
):
    source = FileStreamSource(tmp_path / "feed")
    first_batch, second_batch = split_randomly(
        odd_tables.build_edge_case_tables()["raw_admissions"], parts=2
    )

    def run_stream():
        return queries.stream_ingest_admissions(spark, source.path, store.root)

    source.deliver("raw_admissions", first_batch)
    initial_rows = rows(run_stream())
    source.deliver("raw_admissions", second_batch)
    crash_while_publishing(monkeypatch, run_stream, after=True)
    loaded = run_stream().toArrow()

    assert set(initial_rows) < set(rows(loaded))
    value_columns = [
        column for column in loaded.column_names if not column.endswith("_id")
    ]
    assert rows(loaded, *value_columns) == rows(
        run_sql(ingest_sql.ACCEPTED_RECORDS, odd_folder), *value_columns
    )
    natural_keys = {
        "admission_id": ["source_row"],
        "patient_id": ["patient_name", "age", "gender", "blood_type"],
        "doctor_id": ["doctor_name"],
        "hospital_id": ["hospital_name"],
    }
    for surrogate_key, natural_key in natural_keys.items():
        key_pairs = set(rows(loaded, surrogate_key, *natural_key))
        assert (
            len(key_pairs)
            == len(set(rows(loaded, surrogate_key)))
            == len(set(rows(loaded, *natural_key)))
        )
    rejected_sql = f"SELECT source_row, failed_columns FROM ({ingest_sql.VALIDATION_RESULTS}) WHERE status = 'rejected'"
    assert_matches_sql(
        store.snapshot()[QUARANTINE_TABLE].select("source_row", "failed_columns"),
        rejected_sql,
        odd_folder,
    )


def test_late_arriving_admission_creates_and_updates_alerts_across_months(
    spark, store, tmp_path
):
    source = FileStreamSource(
        tmp_path / "feed", patient=[(1, "Ann", 40, "Female", "A+")]
    )

    def ingest_and_get_alerts(*days):
        source.deliver(
            "admission", [stay(day, date_of_admission=at(day)) for day in days]
        )
        alerts = queries.stream_readmission_alerts(spark, source.path, store.root)
        return rows(alerts, "admission_id", "previous_admission_id")

    assert ingest_and_get_alerts(0, 60) == []
    assert ingest_and_get_alerts(30) == [(30, 0), (60, 30)]
    assert ingest_and_get_alerts(45) == [(30, 0), (45, 30), (60, 45)]


def test_stale_change_does_not_undo_delete_and_invalid_changes_are_deduplicated(
    spark, store, tmp_path
):
    source = FileStreamSource(tmp_path / "feed", admission=[stay(1), stay(2)])
    invalid_change = change(9, "U", 2, bill="0")
    for valid_change in (change(1, "D", 1, day=5), change(2, "I", 1, day=4)):
        source.deliver("admission_changes", [valid_change, invalid_change])
        current = queries.stream_apply_changes(spark, source.path, store.root)
        assert rows(current, "admission_id", "last_change_id") == [(2, None)]
    assert rows(store.snapshot()[INVALID_CHANGES], "change_id") == [(9,)]


def test_single_row_change_prunes_id_range_and_month_partitions(spark, store, tmp_path):
    high_id = 5 * 2**20
    source = FileStreamSource(
        tmp_path / "feed",
        admission=[stay(1), stay(2), stay(high_id, date_of_admission=at(70))],
    )
    source.deliver(
        "admission_changes",
        [
            change(1, "U", high_id, date_of_admission=at(70)),
            change(2, "U", 1, bill="2"),
        ],
    )
    queries.stream_apply_changes(spark, source.path, store.root)
    unrelated_files = [
        *Path(store.root).rglob("id_range=5/*.parquet"),
        *Path(store.root).rglob("*=2024-03-01/*.parquet"),
    ]
    assert len(unrelated_files) == 4
    for file in unrelated_files:
        # Corrupt the file so the test fails if its partition is not pruned.
        file.write_text("not Parquet")

    source.deliver("admission_changes", [change(3, "U", 1, day=1, bill="3")])
    queries.stream_apply_changes(spark, source.path, store.root)
    january = store.snapshot()[CURRENT_ADMISSIONS].filter("month_start = '2024-01-01'")
    assert rows(january, "admission_id", "billing_amount") == [(1, 3), (2, 100)]


def test_unmatched_result_joins_late_admission_without_new_results(
    spark, store, tmp_path
):
    source = FileStreamSource(tmp_path / "feed", hospital=[])
    source.deliver("test_result", [(7, 2, "Abnormal")])
    for admission_id, expected in ((1, []), (2, [(7, "Hospital 1")])):
        source.deliver("admission", [stay(admission_id)])
        matches = queries.stream_abnormal_results(spark, source.path, store.root)
        assert rows(matches, "test_result_id", "display_hospital") == expected


def test_watch_loads_new_csv_files_and_skips_malformed_ones(store, tmp_path):
    landing_dir = tmp_path / "inbox"
    write_csv(landing_dir / "week [0]a.csv", [record(0, doctor="A")])
    write_csv(landing_dir / "week [0]b.csv", [record(0, doctor="B")], RAW_FIELDS[::-1])
    (landing_dir / "notes.csv").write_text('Subject\n"never closed\n')
    assert cli.main(["watch", str(landing_dir), store.root]) == cli.OK
    write_csv(landing_dir / "week [1].csv", [record(0, doctor=name) for name in "CA"])
    assert cli.main(["watch", str(landing_dir), store.root]) == cli.OK
    assert rows(store.snapshot()["admission"], "admission_id", "doctor_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 1),
    ]
    assert (
        store.snapshot()[FILE_REPORTS_TABLE].filter("problem is not null").count() == 1
    )


def test_stream_with_trigger_interval_keeps_running(spark, store, tmp_path):
    source = FileStreamSource(tmp_path / "feed")
    source.deliver("admission", [stay(1)])
    stream = totals.start_daily_revenue_stream(
        read_parquet_stream(spark, source.path, "admission"),
        Sink(store, "100 milliseconds"),
    )
    try:
        stream.processAllAvailable()
        source.deliver("admission", [stay(2)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert rows(store.snapshot()[totals.DAILY_REVENUE], "admissions", "revenue") == [
        (2, 200)
    ]


def test_stream_compaction_reduces_folder_count_and_preserves_rows(
    spark, store, tmp_path
):
    source = FileStreamSource(tmp_path / "feed")
    for admission_id in range(7):
        source.deliver("admission", [stay(admission_id)])
    admissions = read_parquet_stream(spark, source.path, "admission", max_batch_bytes=1)
    sink = Sink(store, compact_every=2)
    sink.start(
        "copy", admissions, lambda draft, batch: draft.append("copy", batch)
    ).awaitTermination()

    folders_by_version = [
        store.snapshot(version).folders("copy") for version in range(1, 8)
    ]
    assert [len(folders) for folders in folders_by_version] == [1, 1, 2, 1, 2, 2, 3]
    assert folders_by_version[6][0] == folders_by_version[3][0]
    assert rows(store.snapshot()["copy"], "admission_id") == [
        (admission_id,) for admission_id in range(7)
    ]


def test_stream_raises_when_tables_exist_without_checkpoint(spark, store, tmp_path):
    source = FileStreamSource(tmp_path / "feed")
    source.deliver("admission", [stay(1)])
    queries.stream_daily_revenue(spark, source.path, store.root)
    shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        queries.stream_daily_revenue(spark, source.path, str(tmp_path / "copy"))


def test_deduplication_keeps_distinct_records_that_collide_when_concatenated(
    spark, store, tmp_path
):
    distinct_pairs = [
        ("a,", "b"),
        ("a", ",b"),
        ("a", None),
        ("a", ""),
        (None, "a"),
        ("", "a"),
        ("A", ""),
    ]
    records = [
        record(row, doctor=doctor, hospital=hospital)
        for row, (doctor, hospital) in enumerate(distinct_pairs * 50)
    ]
    source = FileStreamSource(tmp_path / "feed")
    for batch in ([records[:3]], [records[3:100], records[100:]]):
        for file_records in batch:
            source.deliver("raw_admissions", file_records)
        deduplicated = queries.stream_drop_resent_rows(spark, source.path, store.root)
    assert sorted(rows(deduplicated, "doctor", "hospital"), key=repr) == sorted(
        distinct_pairs, key=repr
    )


def test_ingest_does_not_shuffle_full_records_for_each_parent_table(spark, tmp_path):
    expected = [
        (row, f"Patient {row % 7}", f"Doctor {row % 5}", f"Hill {row % 3}", noise(row))
        for row in range(100)
    ]
    fields = ("name", "doctor", "hospital", "test_results")
    folder = write_tables(
        tmp_path,
        raw_admissions=[
            record(row, **dict(zip(fields, values))) for row, *values in expected
        ],
    )
    columns = (
        "source_row",
        "patient_name",
        "doctor_name",
        "hospital_name",
        "test_result",
    )
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(queries.stream_ingest_admissions(spark, folder), *columns)
    )
    assert result == expected
    assert shuffle_bytes < 4 * sum(len(row[-1]) for row in expected)
