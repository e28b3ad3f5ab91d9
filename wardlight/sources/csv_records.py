"""Parse CSV files into records and fields according to RFC 4180, with the same behavior for files of any size.

Spark's CSV reader uses a single task per multiline file, applies one header to all files, and silently repairs bad
quoting and field counts. This module instead reads each file in parallel as plain lines. Only a line with an odd
number of quotes can start or end a multiline record, so only those lines are sorted, and only multiline records are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from wardlight.operators.lookup import lookup_join_materialized
from wardlight.operators.ordered import (
    lead,
    row_number,
    running_max,
    with_window_columns,
)
from wardlight.sources.scratch import compressed_tables, materialize
from wardlight.sources.text_lines import read_lines

# A quoted field that spans more lines than this is treated as an unclosed quote.
MAX_RECORD_LINES = 100_000

# Possessive quantifiers prevent backtracking, so long fields match in linear time.
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'{_OPEN_QUOTED_FIELD_PATTERN}"|[^",]*+'
_VALID_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


@compressed_tables()
def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each CSV record into ``line_text``, along with the ``read_lines`` columns of its first line.

    Line breaks inside quotes are preserved. ``is_tangled`` flags a record whose quote is never closed, or that spans
    multiple lines with invalid quoting. Record boundaries in the rest of that file are unreliable.
    """
    lines = read_lines(spark, paths)
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    odd_quote_lines = materialize(lines.filter(quote_count % 2 == 1))
    even_quote_lines = lines.filter(quote_count % 2 == 0)
    multiline_ids = materialize(_find_multiline_record_lines(odd_quote_lines))
    # A line with an even quote count belongs to a multiline record only if it is between its first and last lines.
    interior_ids = materialize(
        multiline_ids.select("line_id").join(odd_quote_lines, "line_id", "anti")
    )
    multiline = (
        odd_quote_lines.unionByName(
            lookup_join_materialized(
                even_quote_lines, interior_ids, "line_id", "left_semi"
            )
        )
        .join(multiline_ids, "line_id")
        .groupBy("file_name", "received_at", col("first_line").alias("line_id"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("is_first").alias("is_first"),
            concat_ws(
                "", sort_array(collect_list(struct("line_no", "text")))["text"]
            ).alias("text"),
        )
    )
    record_text = btrim("text", lit("\r\n"))
    single_line = odd_quote_lines.join(multiline_ids, "line_id", "anti").unionByName(
        lookup_join_materialized(even_quote_lines, interior_ids, "line_id", "left_anti")
    )
    single_line = single_line.withColumn("is_tangled", lit(False))
    records = single_line.unionByName(
        materialize(
            multiline.withColumn(
                "is_tangled", ~record_text.rlike(_VALID_RECORD_PATTERN)
            )
        )
    )
    return records.withColumn("line_text", record_text).drop("text")


def _find_multiline_record_lines(odd_quote_lines: DataFrame) -> DataFrame:
    """Map each ``line_id`` to its record's ``first_line``, for records whose first line ends inside a quoted field.

    Among lines with an odd quote count, one that cannot open a quoted field resets the state to outside quotes,
    whether it closes a field or contains a stray quote. The lines after it alternately open and close a field.
    """
    can_open = col("text").rlike(_UNCLOSED_QUOTE_PATTERN).alias("can_open")
    odd_quote_lines = materialize(
        odd_quote_lines.select("file_name", "line_id", can_open)
    )
    last_reset_position = running_max(when(~col("can_open"), col("place")))
    last_line_sql = f"if(next_odd - line_id < {MAX_RECORD_LINES}, next_odd, line_id)"
    return (
        with_window_columns(
            odd_quote_lines,
            ["file_name"],
            ["line_id"],
            {"place": row_number(), "next_odd": lead("line_id")},
            {"out": last_reset_position},
        )
        .filter("(place - coalesce(out, 0)) % 2 = 1")
        .selectExpr(
            "line_id as first_line",
            f"explode(sequence(line_id, {last_line_sql})) as line_id",
        )
    )


def split_record(text: str) -> Column:
    """Split the record in column ``text`` into an array of unquoted fields, or null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        unquote,
    )
    return when(~col(text).contains('"'), split(text, ",")).when(
        col(text).rlike(_VALID_RECORD_PATTERN), parsed_fields
    )


def parse_file_headers(records: DataFrame) -> DataFrame:
    """Parse each file's first record as its header, given ``read_records`` output or a table like ``extract_lines``.

    Returns one row per file with ``header_line``, ``width`` (the field count) and ``headers``, which is null if the
    line is empty or malformed. ``tangled_at`` is the line number of the file's first ``is_tangled`` record, if any.
    """
    if "is_first" in records.columns:
        records = records.filter("is_first or is_tangled")
    else:
        records = records.withColumn("is_tangled", lit(False))
    return (
        records.groupBy("file_name")
        .agg(
            F.min(struct("line_no", "line_id", "line_text")).alias("top"),
            F.min(when(col("is_tangled"), col("line_no"))).alias("tangled_at"),
        )
        .withColumn("fields", split_record("top.line_text"))
        .selectExpr(
            "file_name",
            "top.line_id as header_line",
            "array_size(fields) as width",
            "if(top.line_text = '', null, fields) as headers",
            "tangled_at",
        )
    )


def split_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each record to its file's row in ``headers``, split it into fields and validate it.

    ``status`` is ok, header, blank or malformed. Only ok records have ``field_values``, and only malformed records
    have a ``reason``.
    """
    reason_sql = (
        "case when line_no >= tangled_at then concat('the quote opened in line ', tangled_at, ' is not closed')"
        " when field_values is null then 'misplaced quote'"
        " when width is null then 'malformed header'"
        " when size(field_values) != width then concat(size(field_values), ' fields instead of ', width) end"
    )
    status_sql = (
        "case when line_id = header_line then 'header' when line_text = '' then 'blank'"
        " when reason is null then 'ok' else 'malformed' end"
    )
    required_status = {"reason": "malformed", "field_values": "ok"}
    return (
        records.join(headers, "file_name")
        .withColumn("field_values", split_record("line_text"))
        .withColumn("reason", expr(reason_sql))
        .withColumn("status", expr(status_sql))
        .withColumns(
            {
                column: when(col("status") == status, col(column))
                for column, status in required_status.items()
            }
        )
    )
