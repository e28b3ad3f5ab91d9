from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    noise,
    record,
    rows,
    run_sql,
    settings,
    stay,
    measure_shuffle_bytes,
    write_csv,
    write_tables,
)
from wardlight.ingest import cleaning, expected_sql, load, normalize, queries
from wardlight.ingest.deliveries import read_delivery
from wardlight.ingest.keys import DuplicateKeyError, KeyedAppend
from wardlight.schema import DOCTOR, PARENT_TABLES, RAW_FIELDS, STORED_TABLES
from wardlight.sources.scratch import materialize


def create_raw_df(spark, *records):
    return create_df(spark, "raw_admissions", records)


def test_edge_case_csv_round_trips_through_load(
    spark, store, tmp_path, odd_folder, tiny_slices
):
    records = sorted(
        odd_tables.build_edge_case_tables()["raw_admissions"],
        key=lambda row: row["source_row"],
    )
    fields = ["file_name", *reversed(RAW_FIELDS)]
    write_csv(tmp_path / "in" / "b.csv", records[40:], fields)
    write_csv(tmp_path / "in" / "a.csv", records[:40], line_end="\r")

    report = load.load_csv(str(tmp_path / "in"), store)

    tables = store.snapshot()
    loaded_df = tables["admission"].join(tables["test_result"], "admission_id")
    raw_only_folder = write_tables(
        tmp_path / "empty",
        raw_admissions=records,
        **{table.name: [] for table in STORED_TABLES},
    )
    assert_matches_sql(
        loaded_df,
        f"SELECT * EXCLUDE (source_row) FROM ({expected_sql.APPENDED_ADMISSIONS})",
        raw_only_folder,
    )
    for parent in PARENT_TABLES:
        loaded_df = loaded_df.join(tables[parent.name], parent.key, "left")
    restored_df = loaded_df.withColumnsRenamed(
        {"name": "patient_name", "provider_name": "insurance_provider"}
    )
    columns = cleaning.clean(create_raw_df(spark, record(1))).columns[1:]
    assert rows(restored_df, *columns) == rows(
        run_sql(expected_sql.ACCEPTED_RECORDS, odd_folder), *columns
    )

    statuses = run_sql(expected_sql.VALIDATION_RESULTS, odd_folder)[
        "status"
    ].to_pylist()
    assert report.rows_read == len(records)
    assert report.rows_after_cleaning == len(records) - statuses.count("dropped")
    assert (
        report.rows_rejected
        == tables[load.QUARANTINE_TABLE].count()
        == statuses.count("rejected")
    )
    assert report.rows_added == {
        table.name: tables[table.name].count() for table in STORED_TABLES
    }
    assert all(
        dict(tables[table.name].dtypes) == table.types for table in STORED_TABLES
    )


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    path = write_csv(
        tmp_path / "big.csv",
        [record(0, name=str(row)) for row in range(1, 1001)],
        line_end="\r\n",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        delivery_df = read_delivery(spark, path).filter("line.status is null")
    assert rows(delivery_df, "source_row", "name") == [
        (1 + row, str(row)) for row in range(1, 1001)
    ]


def test_invalid_input_writes_nothing(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        load.load_csv(str(tmp_path / "absent.csv"), store)
    with pytest.raises(ValueError, match="lacks the columns Age, Name"):
        load.load_csv(
            write_csv(tmp_path / "narrow.csv", [record(1)], RAW_FIELDS[2:]), store
        )
    with pytest.raises(load.RejectedRecordsError, match="row 2, in age,billing_amount"):
        load.load_delivery(
            create_raw_df(
                spark, record(1), record(2, age="-1", billing_amount="0.004")
            ),
            store,
            strict=True,
        )
    assert not Path(store.root).exists()


def test_load_overwrites_tables_and_allows_missing_test_results(spark, store, tmp_path):
    load.load_delivery(create_raw_df(spark, record(1, doctor="Old")), store)
    records = [record(0, doctor=name) for name in "BABC"]
    load.load_csv(write_csv(tmp_path / "new.csv", records, RAW_FIELDS[:-1]), store)
    tables = store.snapshot()
    assert rows(tables["doctor"]) == [(1, "B"), (2, "A"), (3, "C")]
    assert rows(tables["admission"], "admission_id", "doctor_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 3),
    ]
    assert tables["test_result"].isEmpty()


def test_append_delivery_is_idempotent(spark, store):
    first_df = create_raw_df(spark, record(1), record(2, name=None))
    second_df = create_raw_df(spark, record(1, age="41"), record(2))
    reports = [
        load.append_delivery(df, store)
        for df in (first_df, second_df, second_df.repartition(2), first_df)
    ]
    assert [(report.skipped, report.rows_added["admission"]) for report in reports] == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 0),
    ]
    assert [report.delivery for report in reports[2:]] == [
        report.delivery for report in reports[1::-1]
    ]
    tables = store.snapshot()
    assert rows(tables["admission"], "admission_id", "patient_id", "doctor_id") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 1),
    ]
    assert rows(
        tables[load.QUARANTINE_TABLE], "source_row", "age", "failed_columns"
    ) == [(2, "40", "patient_name")]


def test_deliveries_differing_only_in_file_name_or_rejected_values_are_appended(
    spark, store
):
    for file_name, age in (
        ("week1.csv", "old"),
        ("week2.csv", "old"),
        ("week2.csv", "young"),
    ):
        delivery_df = create_raw_df(
            spark,
            record(1, file_name=file_name),
            record(2, file_name=file_name, age=age),
        )
        assert not load.append_delivery(delivery_df, store).skipped
    assert rows(store.snapshot()["admission"], "admission_id") == [(1,), (2,), (3,)]


def test_max_ids_are_read_from_manifest_until_another_job_writes_table(spark, store):
    load.load_delivery(create_raw_df(spark, record(1), record(2)), store)
    for table in ("admission", "test_result"):
        for file in Path(store.root, table).rglob("*.parquet"):
            # Corrupt the file so that any attempt to read it fails.
            file.write_text("not Parquet")
    store.publish({"doctor": create_df(spark, "doctor", [(70, "Other")])})
    report = load.append_delivery(create_raw_df(spark, record(1)), store)
    lineage_df = store.snapshot()[load.LINEAGE_TABLE].filter(
        f"delivery = '{report.delivery}'"
    )
    assert rows(lineage_df, "admission_id", "test_result_id") == [(3, 3)]
    assert rows(store.snapshot()["doctor"]) == [(70, "Other"), (71, "Dee Dale")]


@pytest.mark.parametrize("other_variants", [0, 300], ids=["few", "crowded"])
def test_delivery_records_match_closest_stored_admission(
    spark, tmp_path, other_variants
):
    defaults = {"medication_id": 1, "discharge_date": at(2), "room_number": 101}
    stays = [
        stay(5, **defaults),
        stay(6, **defaults),
        stay(4, "7", **{**defaults, "doctor_id": 9, "medication_id": None}),
    ]
    stays += [
        stay(10 + room, "1", room_number=1000 + room, admission_type="Routine")
        for room in range(other_variants)
    ]
    records = [
        record(1),
        record(2, billing_amount="7", medication="NA"),
        record(3, room_number="", admission_type="elective"),
        record(4, name="Ann  Ash"),
        record(5, age="-1"),
    ]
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
    folder = write_tables(
        tmp_path, raw_admissions=records, admission=stays, patient=patients, **parents
    )
    assert rows(queries.match_stored_admissions(spark, folder)) == [
        (1, "stored", 5, None),
        (2, "differs", 4, "doctor_name"),
        (3, "differs", 5, "admission_type,room_number"),
        (4, "new", None, None),
    ]


def test_reset_leaves_empty_typed_tables_and_clears_delivery_history(spark, store):
    delivery_df = create_raw_df(spark, record(1))
    load.append_delivery(delivery_df, store)
    load.reset_tables(store)
    tables = store.snapshot()
    assert all(
        dict(tables[table.name].dtypes) == table.types for table in STORED_TABLES
    )
    assert all(df.isEmpty() for df in tables.values())
    load.append_delivery(delivery_df, store)
    assert rows(store.snapshot()["admission"], "admission_id", "patient_id") == [(1, 1)]


def test_append_rejects_duplicate_primary_key(spark, store):
    draft = store.draft()

    def add_doctors(*doctors):
        append = KeyedAppend(draft)
        append.add(DOCTOR, create_df(spark, "doctor", doctors))
        return append.verify()["doctor"]

    assert add_doctors((1, "A"), (5, "B")) == 2
    assert add_doctors((3, "C")) == 1
    with pytest.raises(DuplicateKeyError, match="doctor_id 5"):
        add_doctors((4, "D"), (5, "E"))


def test_rejected_records_are_quarantined_with_raw_values(spark, store, odd_folder):
    queries.validate_admissions(spark, odd_folder, store.root)
    expected = f"""SELECT r.*, failed_columns FROM raw_admissions r
                   JOIN ({expected_sql.VALIDATION_RESULTS}) USING (source_row) WHERE status = 'rejected'"""
    assert_matches_sql(store.snapshot()[load.QUARANTINE_TABLE], expected, odd_folder)


def test_merge_patients_is_idempotent(spark, store, odd_folder):
    merged_df = queries.merge_patients(spark, odd_folder).drop("is_new")
    store.publish(
        {
            "patient": merged_df,
            "raw_admissions": create_raw_df(
                spark, *odd_tables.build_edge_case_tables()["raw_admissions"]
            ),
        }
    )
    assert rows(queries.merge_patients(spark, store.root).drop("is_new")) == rows(
        merged_df
    )


def test_append_does_not_shuffle_stored_admissions(spark, tmp_path):
    stays = [stay(key, admission_type=noise(key)) for key in range(1, 101)]
    stored_tables = {table.name: [] for table in STORED_TABLES} | {"admission": stays}
    folder = write_tables(
        tmp_path, raw_admissions=[record(7), record(9)], **stored_tables
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(
            queries.append_admissions(spark, folder),
            "source_row",
            "admission_id",
            "test_result",
        ),
    )
    assert actual == [(7, 101, "Normal"), (9, 102, "Normal")]
    assert shuffle_bytes < sum(len(row["admission_type"]) for row in stays) / 10


def test_delivery_without_accepted_records_loads_no_admissions(spark, store):
    load.append_delivery(create_raw_df(spark, record(1)), store)
    report = load.append_delivery(create_raw_df(spark, record(1, age="-1")), store)
    assert load.get_loaded_admissions(store.snapshot(), report.delivery).isEmpty()


def test_foreign_key_lookups_shuffle_full_records_once(spark):
    key_columns = [
        column for columns in normalize.NATURAL_KEYS.values() for column in columns
    ]
    data = [(row, noise(row), *[str(row % 3)] * len(key_columns)) for row in range(100)]
    records_df = materialize(
        spark.createDataFrame(data, ["source_row", "test_result", *key_columns])
    )
    parents = {
        table: normalize.assign_surrogate_keys(
            normalize.extract_distinct_parents(records_df, table), table
        )
        for table in PARENT_TABLES
    }
    # Keep a reference to the DataFrame so Spark cannot clean up its shuffle files before they are measured.
    resolved_df = normalize.join_foreign_keys_by_row(records_df, parents)
    resolved_df = resolved_df.select(
        "source_row", "test_result", *(table.key for table in PARENT_TABLES)
    )
    actual, shuffle_bytes = measure_shuffle_bytes(spark, resolved_df.collect)
    assert sorted(actual) == [
        (row, noise(row), *[row % 3 + 1] * len(PARENT_TABLES)) for row in range(100)
    ]
    assert shuffle_bytes < 1.5 * sum(len(row[1]) for row in data)
