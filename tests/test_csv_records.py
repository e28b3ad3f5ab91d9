"""CSV files must parse to the same records regardless of the number of input splits."""

import csv
import random
from pathlib import Path

import pytest

from tests.support import (
    at,
    noise,
    record,
    rows,
    settings,
    measure_shuffle_bytes,
    write_tables,
)
from wardlight.ingest import load, queries
from wardlight.ingest.cleaning import TextRules
from wardlight.operators.ordered import SLICE_ROWS_SETTING
from wardlight.schema import RAW_FIELDS, RAW_HEADERS
from wardlight.sources import csv_records, text_lines

HEADER = ",".join(RAW_HEADERS.values())


@pytest.fixture(params=["one_split", "many_splits"])
def any_size(request, spark, monkeypatch):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        SLICE_ROWS_SETTING: "40",
    }
    if request.param == "many_splits":
        monkeypatch.setattr(text_lines, "_LARGEST_ROW_BYTES", 0)
    with settings(spark, small_split_conf if request.param == "many_splits" else {}):
        yield


def line(name, fields=RAW_FIELDS, **overrides):
    return ",".join(record(0, name=name, **overrides)[field] for field in fields)


def write_files(folder, **contents):
    folder.mkdir()
    for name, text in contents.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def collect_rows_by_file(df, *columns):
    return [
        (Path(name).stem, *values) for name, *values in rows(df, "file_name", *columns)
    ]


def test_arbitrary_text_round_trips(spark, tmp_path, any_size):
    # Random text built from characters that CSV parsers often mishandle, plus a field spanning several input splits.
    rng, alphabet = (
        random.Random(5),
        'a,,""\\\n\n\r \t\0#\'é😀\ufeff\uffff\ufffe01 \x85',
    )
    data = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3)]
        for _ in range(600)
    ]
    data[100] = ["a", 'looks,like,"a record"\n\n' * 100, "c"]
    for name, content, line_end in (
        ("2", data[200:400], "\r\n"),
        ("1", data[:200], "\n"),
        ("3", data[400:], "\r"),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("a", "b b", "c"), *content]
            )
    records_df = csv_records.read_records(spark, [str(tmp_path)]).filter("not is_first")
    assert [
        fields
        for _, fields in rows(
            records_df.select("line_id", csv_records.split_record("line_text"))
        )
    ] == data


def test_load_reconciles_all_lines_of_valid_and_malformed_files(
    spark, store, tmp_path, monkeypatch, any_size
):
    # Synthetic files with deliberately malformed CSV.
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 20)
    valid_lines = [line(f"Good {i}") for i in range(30)]
    reversed_fields = RAW_FIELDS[-2::-1]
    bad_lines = [
        line("Comma", billing_amount="1,250.00"),
        line("5'10\" tall"),
        "short",
        "",
        line("Minus", age="-1"),
    ]
    folder = write_files(
        tmp_path / "in",
        a_returns="\r".join([HEADER, line('"Two\rlines"'), *valid_lines, ""]),
        b_blank_top="\r\n".join(
            [
                "\ufeff",
                "",
                HEADER,
                *bad_lines,
                line("Free", billing_amount="0"),
                line('"A\r\nB"'),
            ]
        ),
        c_turned="\n".join(
            [
                ",".join(["Note", *map(RAW_HEADERS.get, reversed_fields)]),
                "x," + line("Turned", reversed_fields),
            ]
        ),
        d_never_closed="\n".join(
            [HEADER, *valid_lines[:2], line('"Open'), *valid_lines]
        ),
        e_wrongly_closed="\n".join(
            [HEADER, line('"Open'), line('"Ash, Ann"'), line('"Open')]
        ),
        f_closed_too_late="\n".join([HEADER, '"Open', *valid_lines, line('late"')]),
        g_narrow="Name,Age\nAnn,40\n",
        h_doubled=f"{HEADER},Age\n",
        i_empty="",
    )

    report = load.load_csv(folder, store)

    tables = store.snapshot()
    admissions_df = load.get_loaded_admissions(tables).join(
        tables["patient"], "patient_id"
    )
    loaded_rows = rows(admissions_df, "admission_id", "name", "test_result")
    names = ["Two\rlines", *(f"Good {i}" for i in range(30)), "A\r\nB"]
    assert loaded_rows == [
        *((i, name, "Normal") for i, name in enumerate(names, 1)),
        (33, "Turned", None),
    ]
    assert collect_rows_by_file(
        tables[load.QUARANTINED_LINES_TABLE], "line_no", "line_text", "reason"
    ) == [
        ("b_blank_top", 4, bad_lines[0], "16 fields instead of 15"),
        ("b_blank_top", 5, bad_lines[1], "misplaced quote"),
        ("b_blank_top", 6, "short", "1 fields instead of 15"),
        ("b_blank_top", 8, bad_lines[4], "bad values in age"),
    ]
    format_quote_error = "the quote opened in line {} is not closed, so its records cannot be told apart".format
    count_columns = (
        "accepted",
        "rejected",
        "dropped",
        "malformed",
        "blank",
        "unusable_file",
    )
    assert collect_rows_by_file(
        tables[load.FILE_REPORTS_TABLE], *count_columns, "problem"
    ) == [
        ("a_returns", 31, 0, 0, 0, 0, 0, None),
        ("b_blank_top", 1, 1, 1, 3, 1, 0, None),
        ("c_turned", 1, 0, 0, 0, 0, 0, None),
        ("d_never_closed", 0, 0, 0, 0, 0, 33, format_quote_error(4)),
        ("e_wrongly_closed", 0, 0, 0, 0, 0, 1, format_quote_error(2)),
        ("f_closed_too_late", 0, 0, 0, 0, 0, 32, format_quote_error(2)),
        (
            "g_narrow",
            0,
            0,
            0,
            0,
            0,
            1,
            "it lacks the columns " + ", ".join(sorted(HEADER.split(",")[2:-1])),
        ),
        ("h_doubled", 0, 0, 0, 0, 0, 0, "it repeats the columns Age"),
    ]
    assert (
        report.rows_read,
        report.rows_malformed,
        report.files_read,
        report.files_set_aside,
    ) == (105, 3, 8, 5)


@pytest.mark.parametrize(
    ("bad_line", "message"),
    [
        (line("Comma", billing_amount="1,250.00"), "line 3 of .*: 16 fields"),
        (line('"Open'), "opened in line 3"),
    ],
    ids=["field_count", "open_quote"],
)
def test_strict_load_rejects_malformed_csv_without_writing(
    spark, store, tmp_path, any_size, bad_line, message
):
    valid_lines = [line("Good")] * 20
    folder = write_files(
        tmp_path / "in",
        a="\n".join([HEADER, *valid_lines]),
        b="\n".join([HEADER, valid_lines[0], bad_line, *valid_lines]),
    )
    with pytest.raises(load.RejectedRecordsError, match=message):
        load.load_csv(folder, store, strict=True)
    assert not Path(store.root).exists()


def test_load_uses_custom_null_markers_and_date_formats(spark, store, tmp_path):
    text = "\n".join(
        [HEADER, line("NA", date_of_admission="2.1.2024 06:30", room_number="-1")]
    )
    load.load_csv(
        write_files(tmp_path / "in", a=text),
        store,
        rules=TextRules(("-1",), ("d.M.yyyy HH:mm",)),
    )
    assert rows(store.snapshot()["admission"], "date_of_admission", "room_number") == [
        (at(1, hours=6.5), None)
    ]
    assert rows(store.snapshot()["patient"], "name") == [("NA",)]


def test_ingest_csv_deliveries_applies_extract_parsing_rules(spark, tmp_path):
    lines_by_file = {
        "b.csv": [
            HEADER,
            line(
                "Bo",
                date_of_admission=" 02/01/2024 ",
                discharge_date="13/02/2024",
                medication="n/a",
            ),
        ],
        "a.csv": [
            HEADER,
            line('"Ash, Ann"', discharge_date="2/13/2024", test_results="null"),
            line("Unknown"),
            line("Cy", billing_amount="nan"),
            line('"Open'),
            "",
            line("Bo", date_of_admission="01/01/0000"),
        ],
        "B.csv": [HEADER.lower(), line("Di"), ""],
    }
    lines = [
        (name, line_no, text)
        for name, content in lines_by_file.items()
        for line_no, text in enumerate(content)
    ]
    folder = write_tables(
        tmp_path, extract_lines=[(line_id, *row) for line_id, row in enumerate(lines)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = rows(queries.ingest_csv_deliveries(spark, folder))
    assert result[:2] == [
        (1, "b.csv", "accepted", 2, 2, 1, 1, "Bo", at(31), at(43), 100, None, "Normal"),
        (
            3,
            "a.csv",
            "accepted",
            1,
            1,
            1,
            1,
            "Ash, Ann",
            at(),
            None,
            100,
            "Tonic",
            "nan",
        ),
    ]
    statuses = [
        "rejected",
        "dropped",
        "malformed",
        "blank",
        "rejected",
        "unusable_file",
        "unusable_file",
    ]
    assert [row[2:] for row in result[2:]] == [
        (status, *[None] * 10) for status in statuses
    ]


def test_empty_input_produces_empty_tables(spark, store, empty_folder):
    assert queries.ingest_csv_deliveries(spark, empty_folder, store.root).isEmpty()
    assert store.snapshot()["admission"].isEmpty()


def test_split_record_handles_very_long_lines(spark):
    long_field = 'a "quote", ' * 100_000
    quoted = '"' + long_field.replace('"', '""') + '"'
    df = spark.createDataFrame(
        [(1, quoted + ",x"), (2, quoted[:-1]), (3, '"",' * 50_000)],
        "line int, text string",
    )
    split_df = df.select("line", csv_records.split_record("text"))
    assert rows(split_df) == [(1, [long_field, "x"]), (2, None), (3, [""] * 50_001)]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    records = ["a", '"first\nenclosed\nlast"', *map(noise, range(100))]
    folder = write_files(tmp_path / "in", a="\n".join(records))
    actual_rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(csv_records.read_records(spark, [folder]), "line_id", "line_text"),
    )
    assert [text for _, text in actual_rows] == records
    assert shuffle_bytes < sum(map(len, records)) / 10
