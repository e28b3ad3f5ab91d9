"""Read a delivery of admission CSV files using each file's header, and track the status of every line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    nullifzero,
    struct,
    when,
)

from wardlight.ingest.cleaning import ACCEPTED, DROPPED, REJECTED
from wardlight.operators.ordered import row_number, with_window_columns
from wardlight.schema import RAW_HEADERS
from wardlight.sources import csv_records, files
from wardlight.sources.scratch import materialize

HEADER = "header"
BLANK = "blank"
MALFORMED = "malformed"
UNUSABLE_FILE = "unusable_file"
LINE_STATUSES = (ACCEPTED, REJECTED, DROPPED, MALFORMED, BLANK, UNUSABLE_FILE)

# A file without this column is loaded without test results.
_OPTIONAL_HEADER = RAW_HEADERS["test_results"]


def read_delivery(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files, directories or glob patterns into raw records, resolving each file's fields by header name.

    ``source_row`` increases by file path, then by position in the file. Every record produces a row. Headers and
    invalid records have null fields, and the ``line`` struct holds their ``status`` and ``reason``.
    """
    files.require_paths(spark, paths)
    return _parse_raw_records(
        csv_records.read_records(spark, paths).withColumn("source_row", col("line_id"))
    )


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV records already stored in a table, such as ``extract_lines``, in the same way as ``read_delivery``."""
    numbered_lines = with_window_columns(
        lines, [], ["file_name", "line_no", "line_id"], {"source_row": row_number()}
    )
    return _parse_raw_records(numbered_lines, headers_from=lines)


def _parse_raw_records(
    records: DataFrame, headers_from: DataFrame | None = None
) -> DataFrame:
    positions = [
        nullifzero(array_position("headers", name)).cast("int").alias(field)
        for field, name in RAW_HEADERS.items()
    ]
    headers = csv_records.parse_file_headers(headers_from or records)
    layouts = materialize(
        headers.withColumns(
            {"problem": _file_rejection_reason(), "places": struct(positions)}
        ).drop("headers")
    )
    return csv_records.split_records(records, layouts).selectExpr(
        "source_row",
        *(
            column
            for column in ("file_name", "received_at")
            if column in records.columns
        ),
        *(
            f"if(problem is null, try_element_at(field_values, places.{name}), null) as {name}"
            for name in RAW_HEADERS
        ),
        "places.test_results is not null as has_results",
        f"""struct(
            line_id, file_name, bigint(line_no) as line_no, line_text,
            if(problem is null or status = '{HEADER}', nullif(status, 'ok'), '{UNUSABLE_FILE}') as status,
            coalesce(problem, reason) as reason
        ) as line""",
    )


def _file_rejection_reason() -> Column:
    """Return the reason a file cannot be loaded, or null if it can."""

    def list_headers_by_count(count_condition: str, names: set[str]) -> str:
        matches = f"filter(array{tuple(sorted(names))}, name -> size(filter(headers, header -> header = name)) {count_condition})"
        return f"nullif(array_join({matches}, ', '), '')"

    expected_headers = set(RAW_HEADERS.values())
    return expr(f"""coalesce(
            concat('the quote opened in line ', tangled_at, ' is not closed, so its records cannot be told apart'),
            if(headers is null, 'its header is empty or malformed', null),
            concat('it lacks the columns ', {list_headers_by_count("= 0", expected_headers - {_OPTIONAL_HEADER})}),
            concat('it repeats the columns ', {list_headers_by_count("> 1", expected_headers)})
        )""")


def with_line_status(assessed: DataFrame) -> DataFrame:
    """Override the validation status with the line's parse status, if any. Keep raw text only for quarantined lines."""
    status = coalesce("line.status", "status")
    line_text = when(status.isin(MALFORMED, REJECTED), col("line.line_text"))
    return assessed.withColumns(
        {"status": status, "line": col("line").withField("line_text", line_text)}
    )


def quarantined_lines(assessed: DataFrame) -> DataFrame:
    """Return malformed and rejected records with their file name, line number, raw text and reason."""
    return assessed.filter(col("status").isin(MALFORMED, REJECTED)).selectExpr(
        "line.file_name",
        "line.line_no",
        "line.line_text",
        "status",
        "coalesce(line.reason, concat('bad values in ', failed_columns)) as reason",
    )


def file_reports(assessed: DataFrame) -> DataFrame:
    """Return each file's rejection reason (``problem``), if any, and its line counts by status."""
    return assessed.groupBy("line.file_name").agg(
        F.max(when(col("status") == HEADER, col("line.reason"))).alias("problem"),
        *(count_if(col("status") == status).alias(status) for status in LINE_STATUSES),
    )
