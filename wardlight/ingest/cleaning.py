"""Cast raw records to their target types and validate them before loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from wardlight.functions import parsing
from wardlight.schema import RAW_ADMISSIONS, RAW_FIELDS, VALUE_CHECKS

DROPPED = "dropped"
REJECTED = "rejected"
ACCEPTED = "accepted"

# Placeholder for a missing admission type or test result, since those columns are not nullable.
MISSING_LABEL = "nan"

_REQUIRED_COLUMNS = (
    "patient_name",
    "gender",
    "blood_type",
    "doctor_name",
    "hospital_name",
    "insurance_provider",
    "condition_name",
    "date_of_admission",
)
_CONSTRAINTS = {
    column: f"{column} is not null" for column in _REQUIRED_COLUMNS
} | VALUE_CHECKS


@dataclass(frozen=True)
class TextRules:
    """Source-specific parsing options: null tokens and additional non-ISO date formats."""

    missing_words: tuple[str, ...] = parsing.NULL_TOKENS
    date_formats: tuple[str, ...] = ()


def _replace_null_tokens(raw: DataFrame, rules: TextRules) -> DataFrame:
    fields = [field for field in RAW_FIELDS if field in raw.columns]
    return raw.withColumns(
        {field: parsing.unless_missing(field, rules.missing_words) for field in fields}
    )


def _clean_label(field: str) -> Column:
    return coalesce(parsing.strip(field), lit(MISSING_LABEL))


def _clean_test_result(raw: DataFrame) -> Column:
    """Return the cleaned test result, or null if the input or the source file (per ``has_results``) lacks the column."""
    if "test_results" not in raw.columns:
        return lit(None).cast("string")
    return when(
        col("has_results") if "has_results" in raw.columns else lit(True),
        _clean_label("test_results"),
    )


def _cast_columns(raw: DataFrame, rules: TextRules) -> list[Column]:
    columns = {
        "patient_name": col("name"),
        "age": parsing.to_int("age"),
        "gender": col("gender"),
        "blood_type": col("blood_type"),
        "doctor_name": col("doctor"),
        "hospital_name": col("hospital"),
        "insurance_provider": col("insurance_provider"),
        "condition_name": col("medical_condition"),
        "date_of_admission": parsing.to_instant(
            "date_of_admission", rules.date_formats
        ),
        "discharge_date": parsing.to_instant("discharge_date", rules.date_formats),
        "room_number": parsing.to_int("room_number"),
        "admission_type": _clean_label("admission_type"),
        "billing_amount": parsing.to_bill("billing_amount"),
        "medication_name": col("medication"),
        "test_result": _clean_test_result(raw),
    }
    return [column.alias(name) for name, column in columns.items()]


def clean(raw: DataFrame, rules: TextRules = TextRules()) -> DataFrame:
    """Rename and cast columns, and drop records without a positive billing amount. Unparseable values become null."""
    billed = _replace_null_tokens(raw, rules).filter(
        parsing.is_positive_number("billing_amount")
    )
    return billed.select("source_row", *_cast_columns(raw, rules))


def validate_records(
    raw: DataFrame, keep: tuple[str, ...] = (), rules: TextRules = TextRules()
) -> DataFrame:
    """Cast every record and add a validation ``status``, passing through the raw columns listed in ``keep``.

    Records without a positive billing amount are marked as dropped. Those that violate a target table constraint are
    marked as rejected, with their ``failed_columns`` and ``original`` fields populated. The rest are accepted.
    """
    original_columns = [
        (
            field
            if field in raw.columns
            else lit(None).cast(RAW_ADMISSIONS.types[field]).alias(field)
        )
        for field in RAW_ADMISSIONS.attributes
    ]
    failure_exprs = ", ".join(
        f"if({predicate}, null, '{column}')"
        for column, predicate in sorted(_CONSTRAINTS.items())
    )
    status_expr = f"case when not is_billed then '{DROPPED}' when failures = '' then '{ACCEPTED}' else '{REJECTED}' end"
    is_rejected = col("status") == REJECTED
    return (
        _replace_null_tokens(
            raw.withColumn("original", struct(original_columns)), rules
        )
        .select(
            "source_row",
            *keep,
            *_cast_columns(raw, rules),
            "original",
            parsing.is_positive_number("billing_amount").alias("is_billed"),
        )
        .withColumn("failures", expr(f"concat_ws(',', {failure_exprs})"))
        .withColumn("status", expr(status_expr))
        .withColumns(
            {
                "failed_columns": when(is_rejected, col("failures")),
                "original": when(is_rejected, col("original")),
            }
        )
        .drop("is_billed", "failures")
    )


def accepted(assessed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return assessed.filter(col("status") == ACCEPTED).drop("failed_columns", "original")


def rejected(assessed: DataFrame) -> DataFrame:
    """Return the rejected records with their raw values and the columns that failed validation."""
    return assessed.filter(col("status") == REJECTED).select(
        "source_row", "original.*", "failed_columns"
    )
