"""Read text files as lines, keeping line endings and numbering lines in file order without a sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    split,
    when,
)

from wardlight.sources import files
from wardlight.sources.scratch import materialize

_LINE_SPLIT_PATTERN = r"(?s)(?<=.\n)|(?<=\r)(?!\n)"

# Spark splits a file on a single separator. A file without LF would be read as one row, so a large one is split on
# CR instead. Rows are then split again on LF, CRLF and CR, so the resulting lines are the same either way.
_LARGEST_ROW_BYTES = 16 << 20
_SAMPLE_BYTES = 1 << 16


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per line: ``line_id``, ``file_name``, ``received_at``, ``line_no``, ``is_first`` and ``text``.

    ``line_id`` increases across all files in path order. ``text`` includes the line ending (LF, CRLF or CR).
    Leading empty lines are dropped from each file, and ``is_first`` flags the first remaining line.
    The files are read once into a scratch table, so the numbering is stable across retries.
    No file may match more than one of the ``paths``.
    """
    staged_lines = materialize(
        _scan_text_files(spark, paths).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    # A single task reads each block sequentially, so the serial numbers within a block are consecutive.
    block_key = ["file_name", "block"]
    block_stats = staged_lines.groupBy(block_key).agg(
        count("*").alias("lines"),
        F.max("serial").alias("last"),
        F.min(when(~col("text").isin("\n", "\r\n", "\r", "\n\r"), col("serial"))).alias(
            "first_filled"
        ),
    )
    # These windows and the broadcast process only one row per input split.
    file_window = Window.partitionBy("file_name")
    block_offsets = block_stats.withColumns(
        {
            "to_line_no": F.sum("lines").over(file_window.orderBy("block"))
            - col("last"),
            "to_line_id": F.sum("lines").over(Window.orderBy(block_key)) - col("last"),
        }
    ).withColumn(
        "first_line_no",
        F.min(col("first_filled") + col("to_line_no")).over(file_window),
    )
    return (
        staged_lines.join(broadcast(materialize(block_offsets)), block_key)
        .withColumn("line_no", expr("serial + to_line_no"))
        .filter("line_no >= first_line_no")
        .selectExpr(
            "serial + to_line_id as line_id",
            "file_name",
            "received_at",
            "line_no",
            "line_no = first_line_no as is_first",
            "text",
        )
    )


def _scan_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    def read_with_separator(separator: str) -> DataFrame:
        row_text = concat("value", lit(separator))
        lines = array_remove(split(row_text, _LINE_SPLIT_PATTERN), "")
        if separator == "\n":
            lines = when(
                instr("value", "\r").isin(0, length("value")), array(row_text)
            ).otherwise(lines)
        return spark.read.text(list(paths), lineSep=separator).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("_metadata.file_block_start").alias("block"),
            explode(lines).alias("text"),
        )

    large_files = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .filter(col("length") > _LARGEST_ROW_BYTES)
    )
    cr_file_paths = [
        file.file_path
        for file in large_files.select("path", "_metadata.file_path").collect()
        if _uses_cr_line_endings(files.read_head(spark, file.path, _SAMPLE_BYTES))
    ]
    if not cr_file_paths:
        return read_with_separator("\n")
    is_cr_file = col("file_name").isin(cr_file_paths)
    return (
        read_with_separator("\n")
        .filter(~is_cr_file)
        .union(read_with_separator("\r").filter(is_cr_file))
    )


def _uses_cr_line_endings(start: bytes) -> bool:
    return start.count(b"\r") > 2 * start.count(b"\n")
