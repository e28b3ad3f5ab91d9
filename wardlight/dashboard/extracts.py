"""Conform CSV extracts with different headers to a single dashboard schema.

Headers are treated as data. Each file's header is resolved once into a table with one row per file, then
joined to the file's lines, so the query plan does not grow with the number of files or layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    replace,
    struct,
    transform,
    when,
)

from wardlight.functions import parsing
from wardlight.functions.labels import display_doctor, display_hospital, display_type
from wardlight.schema import BILL_TYPE
from wardlight.sources import csv_records, files
from wardlight.sources.scratch import materialize

# Alternative source names for each column. If a file has several, the first one listed takes precedence.
COLUMN_ALIASES = {
    "hospital_name": ("hospital", "facility"),
    "doctor_name": ("doctor", "physician"),
    "insurance_provider": ("insurer", "insurance", "payer"),
    "medical_condition": ("condition", "diagnosis", "test_results"),
    "admission_type": ("type",),
    "billing_amount": ("amount", "bill"),
    "gender": ("sex", "patient_gender"),
    "blood_type": ("blood", "blood_group"),
    "age": ("patient_age", "age_at_admission"),
}

# Candidate names for the admission date column, in order of preference.
DATE_COLUMNS = ("admission_date", "date_of_admission", "date", "visit_date")

CONFORMED_COLUMNS = (
    "line_id",
    "admitted_at",
    "discharge_date",
    "display_hospital",
    "display_doctor",
    "display_type",
    "insurance_provider",
    "medical_condition",
    "billing_amount",
    "age",
    "gender",
    "blood_type",
)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read extract files into the ``extract_lines`` schema that this module expects."""
    files.require_paths(spark, [path])
    return csv_records.read_records(spark, [path])


def _first_matching_position(candidates: tuple[str, ...]) -> Column:
    positions_sql = ", ".join(
        f"nullifzero(array_position(names, '{name}'))" for name in candidates
    )
    return expr(f"int(coalesce({positions_sql}))")


def infer_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its header line, field count, ``headers``, normalized ``names`` and ``places``.

    ``places`` holds the 1-based position of each dashboard column, or null if it is missing from the file.
    An empty or malformed header line yields no columns.
    """
    candidates = {
        column: (column, *aliases) for column, aliases in COLUMN_ALIASES.items()
    }
    candidates |= {
        column: (column,) for column in ("hospital_key", "doctor_key", "discharge_date")
    }
    candidates["admitted_at"] = DATE_COLUMNS

    def normalize(header: Column) -> Column:
        return replace(parsing.strip(lower(header)), lit(" "), lit("_"))

    return materialize(
        csv_records.parse_file_headers(lines_df)
        .withColumn("names", transform("headers", normalize))
        .withColumn(
            "places",
            struct(
                [
                    _first_matching_position(names).alias(column)
                    for column, names in candidates.items()
                ]
            ),
        )
    )


def map_headers_to_columns(layouts_df: DataFrame) -> DataFrame:
    """Return one row per header field with its target column. Duplicates of an earlier name map to null."""
    alias_cases = " ".join(
        f"when place = places.{column} then '{column}'" for column in COLUMN_ALIASES
    )
    return (
        layouts_df.select("*", posexplode("headers").alias("index", "header"))
        .selectExpr("*", "index + 1 as place", "names[index] as name")
        .selectExpr(
            "file_name",
            "place",
            "header",
            f"case {alias_cases} when array_position(names, name) = place then name end as column_name",
            "place <=> places.admitted_at as is_date_column",
        )
    )


def split_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse non-header lines, adding a ``status`` (ok, blank or malformed) and the field values of ok lines."""
    parsed_df = csv_records.split_records(lines_df, layouts_df).filter(
        "line_id != header_line"
    )
    return parsed_df.select(
        *lines_df.columns, "places", "status", "reason", "field_values"
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source location and failure reason."""
    return parsed_df.filter("status = 'malformed'").select(
        "line_id", "file_name", "line_no", "line_text", "reason"
    )


def get_dated_files(layouts_df: DataFrame) -> DataFrame:
    """Return the files that have an admission date column. ``has_discharge`` flags a discharge date column."""
    dated_df = layouts_df.filter("places.admitted_at is not null")
    return dated_df.selectExpr(
        "file_name", "places.discharge_date is not null as has_discharge"
    )


def undated_files(layouts_df: DataFrame) -> DataFrame:
    """Return the files excluded from the dashboard because they have no admission date column."""
    return layouts_df.filter("places.admitted_at is null").select(
        "file_name", "headers"
    )


def cast_lines(parsed_df: DataFrame) -> DataFrame:
    """Cast ok lines from files with an admission date column to the dashboard schema and add ``has_invalid_date``."""
    fields = parsed_df.schema["places"].dataType.names
    raw_df = parsed_df.filter(
        "status = 'ok' and places.admitted_at is not null"
    ).selectExpr(
        "*",
        *(
            f"nullif(try_element_at(field_values, places.{field}), '') as {field}"
            for field in fields
        ),
    )
    parsed_dates = {
        column: parsing.to_instant(column)
        for column in ("admitted_at", "discharge_date")
    }
    invalid_date_flags = [
        isnotnull(column) & parsed.isNull() for column, parsed in parsed_dates.items()
    ]
    billing_amount = when(isnull("places.billing_amount"), 0).otherwise(
        parsing.to_bill("billing_amount")
    )
    return raw_df.withColumns(
        {
            **parsed_dates,
            "has_invalid_date": greatest(*invalid_date_flags),
            "display_hospital": _display_label(
                "hospital", display_hospital("hospital_key"), "Unknown Hospital"
            ),
            "display_doctor": _display_label(
                "doctor", display_doctor("doctor_key"), "Unknown Doctor"
            ),
            "display_type": display_type(),
            "billing_amount": billing_amount.cast(BILL_TYPE),
            "age": parsing.to_double("age"),
        }
    ).selectExpr(
        *CONFORMED_COLUMNS,
        "has_invalid_date",
        "file_name",
        "line_no",
        "if(has_invalid_date, line_text, null) as line_text",
    )


def _display_label(entity: str, label: Column, missing_columns_label: str) -> Column:
    both_columns_missing = expr(
        f"places.{entity}_name is null and places.{entity}_key is null"
    )
    return when(both_columns_missing, missing_columns_label).otherwise(
        coalesce(label, lit("Unknown"))
    )


def get_conformed_lines(typed_df: DataFrame) -> DataFrame:
    """Return the dashboard dataset: typed lines whose dates are valid or empty."""
    return typed_df.filter("not has_invalid_date").select(*CONFORMED_COLUMNS)


def invalid_date_lines(typed_df: DataFrame) -> DataFrame:
    """Return the lines rejected for an unparseable date, with their source location."""
    return typed_df.filter("has_invalid_date").select(
        "line_id", "file_name", "line_no", "line_text"
    )


def to_dashboard_records(typed_df: DataFrame) -> DataFrame:
    """Return the conformed lines with their file names, in the schema that the dashboard filters expect."""
    conformed_df = typed_df.filter("not has_invalid_date").select(
        *CONFORMED_COLUMNS, "file_name"
    )
    return conformed_df.withColumnRenamed("admitted_at", "date_of_admission")
