"""Shared helpers for corpus operators: column expressions over documents, and joins of results back to documents.

A corpus has the columns ``doc_id`` and ``text``, and for some operators ``source`` or ``lang``. Unless an operator
says otherwise:

- every row is a document and gets its own result, even if its ``doc_id`` is null or the whole row is a duplicate;
- null text is treated as empty, and text is never truncated;
- an empty corpus gives an empty result with the usual schema;
- other columns are ignored, whatever their names, and functions that filter documents pass them through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardlight.operators.lookup import lookup_join

WHITE_SPACE = " \t\n\x0b\x0c\r"
_URL_HOST_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?i:www\.|m\.)?([^/?#:]+)"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_on_separators(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split on ASCII separators, dropping empty tokens. Java regexes match character lists much faster than ranges."""
    escaped_separators = "".join(rf"\x{ord(char):02x}" for char in separators)
    return array_remove(split(text, f"[{escaped_separators}]+"), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_site(source_column: str) -> Column:
    """Extract a URL's lowercase host without a leading ``www.`` or ``m.``. Non-URL values pass through as strings."""
    value = col(source_column).cast("string")
    return coalesce(
        nullif(lower(regexp_extract(value, _URL_HOST_PATTERN, 1)), lit("")), value
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference, and for every element inside an array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the first element of each full sliding window of ``width`` elements."""
    return F.slice(items, 1, greatest(size(items) - width + 1, lit(0)))


def row_key(*extra_columns: str) -> Column:
    """Build a compact join key, ``row_key``, from ``doc_id`` and the hashes of ``text`` and any extra columns."""
    hashes = [
        xxhash64(name).alias(f"hash_{index}")
        for index, name in enumerate(("text", *extra_columns))
    ]
    return struct("doc_id", *hashes).alias("row_key")


def join_findings(
    docs: DataFrame, findings: DataFrame, join_key: Column, how: str = "left"
) -> DataFrame:
    """Join findings to documents on ``row_key``, nesting the original document columns in the ``doc`` struct."""
    return lookup_join(
        docs.select(join_key, struct("*").alias("doc")), findings, "row_key", how
    )


def without(docs: DataFrame, rejected: DataFrame, join_key: Column) -> DataFrame:
    """Anti-join the documents against the ``row_key`` values in ``rejected``."""
    return join_findings(
        docs, rejected.select("row_key").distinct(), join_key, "left_anti"
    ).select("doc.*")
