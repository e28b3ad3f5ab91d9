"""Strict parsers for raw string columns. Invalid input returns null instead of raising an error.

Spark's casts are too permissive (exponents, ``2024-1-5``, ``Infinity``), so input is validated with a regex first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    try_to_timestamp,
    unix_seconds,
    when,
)

from wardlight.schema import BILL_TYPE

# Strings that source systems use to represent null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")

WHITE_SPACE = r"\p{IsWhite_Space}"

_NUMBER_PATTERN = r"^ *+[+-]?[0-9]++(\.[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++(\.0++)? *+\z"
_POSITIVE_NUMBER_PATTERN = r"^ *+\+?(?=[0.]*+[1-9])[0-9]++(\.[0-9]++)? *+\z"
_DATE_PATTERN = (
    r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})? *+\z"
)
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_TRIM_PATTERN = rf"^{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"


def unless_missing(text: str, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace the null tokens in ``words`` with null, leaving other values unchanged."""
    return when(~col(text).isin(*words), col(text))


def _convert_if_matches(text: str, pattern: str, cast_expr: str) -> Column:
    return expr(f"case when {text} rlike r'{pattern}' then {cast_expr} end")


def is_positive_number(text: str) -> Column:
    """Check whether the string is a plain decimal greater than 0, at any precision. Never returns null."""
    return expr(f"coalesce({text} rlike r'{_POSITIVE_NUMBER_PATTERN}', false)")


def to_double(text: str) -> Column:
    """Parse a plain decimal (optional sign, digits, optional fractional part) as a double."""
    return _convert_if_matches(text, _NUMBER_PATTERN, f"try_cast({text} as double)")


def to_int(text: str) -> Column:
    """Parse a 32-bit integer, allowing a zero fractional part as in ``45.0``."""
    return _convert_if_matches(
        text, _INTEGER_PATTERN, f"try_cast(substring_index({text}, '.', 1) as int)"
    )


def to_bill(text: str) -> Column:
    """Parse a plain decimal as ``BILL_TYPE``, rounding half away from zero to cents. Returns null on overflow."""
    return _convert_if_matches(
        text, _NUMBER_PATTERN, f"try_cast({text} as {BILL_TYPE})"
    )


def to_instant(text: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, as a UTC timestamp.

    Falls back to the Spark datetime patterns in ``other_formats``, in order, accepting only years 1 to 9999.
    """
    utc_text = f"concat(trim({text}), if(contains({text}, ':'), 'Z', ' 00:00:00Z'))"
    fallbacks = [
        try_to_timestamp(expr(f"concat(trim({text}), ' Z')"), lit(f"{fmt} X"))
        for fmt in other_formats
    ]
    valid_fallbacks = [
        when(unix_seconds(ts).between(*_EPOCH_SECONDS_RANGE), ts) for ts in fallbacks
    ]
    return coalesce(
        _convert_if_matches(text, _DATE_PATTERN, f"try_cast({utc_text} as timestamp)"),
        *valid_fallbacks,
    )


def strip(text: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")
