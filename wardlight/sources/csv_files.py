"""Read and write RFC 4180 CSV. Overrides Spark's defaults, which escape with backslashes and trim values on write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}

# Multiline CSV is not splittable, so Spark reads each file in a single task. Keep output files small.
_RECORDS_PER_FILE = 1_000_000


def write(
    df: DataFrame,
    path: str,
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV to a new directory, with a header in each file. Nulls and empty strings both become empty fields."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path, compression=compression)


def read_typed(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files produced by ``write``, failing on any record that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(list(paths))
