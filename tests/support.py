"""Helpers for building test tables and comparing results against DuckDB. All names in the test data are fictional."""

import csv
import math
import random
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardlight.schema import RAW_HEADERS, TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def at(days=0, **offset):
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days, **offset)


def stay(admission_id, bill="100.00", **values):
    """Build an admission row. Required foreign keys default to 1."""
    foreign_keys = dict.fromkeys(
        ("patient_id", "doctor_id", "hospital_id", "insurance_id", "condition_id"), 1
    )
    defaults = {
        "date_of_admission": at(),
        "admission_type": "Elective",
        "billing_amount": Decimal(bill),
    }
    return {"admission_id": admission_id, **foreign_keys, **defaults, **values}


def change(change_id, op, admission_id, day=0, **values):
    """Build a change log row."""
    row = {"admission_id": admission_id} if op == "D" else stay(admission_id, **values)
    return {"change_id": change_id, "changed_at": at(400 + day), "op": op, **row}


def record(source_row, **overrides):
    """Build a raw record from valid defaults, with ``overrides`` applied."""
    return {
        "source_row": source_row,
        "file_name": "week1.csv",
        "received_at": at(7),
        "name": "Ann Ash",
        "age": "40",
        "gender": "Female",
        "blood_type": "A+",
        "doctor": "Dee Dale",
        "hospital": "Hill",
        "insurance_provider": "Mutual",
        "medical_condition": "Flu",
        "date_of_admission": "2024-01-01",
        "discharge_date": "2024-01-03",
        "room_number": "101",
        "admission_type": "Elective",
        "billing_amount": "100.00",
        "medication": "Tonic",
        "test_results": "Normal",
        **overrides,
    }


def create_arrow_table(name, rows):
    """Create an Arrow table from dicts or tuples, using the named table's declared schema."""
    table = TABLES[name]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(folder, **tables):
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_csv(path, records, fields=tuple(RAW_HEADERS), line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(RAW_HEADERS.get(field, field) for field in fields)
        writer.writerows([row[field] for field in fields] for row in records)
    return str(path)


def read_exported_rows(store):
    """Read all CSV rows in a store's export directory, ignoring manifests as an external reader would."""
    exported_rows = []
    for path in Path(store.root, "export").rglob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            exported_rows += csv.DictReader(file)
    return exported_rows


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as deterministically sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = (table.select(columns) if columns else table).columns
    utc_type = _ARROW_TYPES["timestamp"]
    values = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in selected
    ]
    sort_key_indices = sorted(
        range(len(values)), key=lambda index: pa.types.is_floating(values[index].type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in values)),
        key=lambda row: [
            (row[index] is None, row[index]) for index in sort_key_indices
        ],
    )


def assert_matches_sql(df, sql, folder):
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    actual_rows = rows(df)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9)
    return actual == wanted


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def noise(seed, length=10_000):
    """Generate random hex text that resists shuffle compression."""
    return random.Random(seed).randbytes(length // 2).hex()


def measure_shuffle_bytes(spark, action):
    """Run ``action`` with automatic broadcast joins disabled; return its result and the size of new shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = action()
    return result, sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
