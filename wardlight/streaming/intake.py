"""Streaming jobs that ingest raw records and change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.dates import utc_month
from wardlight.ingest import load
from wardlight.ingest.cleaning import TextRules
from wardlight.ingest.deliveries import read_delivery
from wardlight.schema import ADMISSION, RAW_FIELDS
from wardlight.session import get_shuffle_partitions
from wardlight.sources.files import escape_glob
from wardlight.sources.scratch import materialize
from wardlight.sources.store import Draft
from wardlight.streaming.runner import MAX_FILE_AGE_OPTIONS, MONTH, Sink, state_on_disk
from wardlight.warehouse import ledger
from wardlight.warehouse.changes import IS_UPSERT

DEDUPLICATED_RECORDS = "first_copies"
CURRENT_ADMISSIONS = "current_admissions"

_APPLIED_CHANGES = "applied_changes"
_FIRST_MONTHS = "first_admission_months"


def _load_batch(draft: Draft, raw: DataFrame, rules: TextRules = TextRules()) -> None:
    load.append_records(draft, load.Delivery(raw, f"stream-{draft.version + 1}", rules))


def ingest_records(raw: DataFrame, sink: Sink) -> StreamingQuery:
    """Load each micro-batch of raw records as a new delivery. Published IDs never change."""
    return sink.start("ingest_records", raw, _load_batch)


def ingest_csv_files(
    folder: str, sink: Sink, rules: TextRules = TextRules(), max_batch_files: int = 1000
) -> StreamingQuery:
    """Load CSV files as they arrive in a folder. The stream contains only file paths, not file contents.

    A file that cannot be loaded is reported in ``load.FILE_REPORTS_TABLE`` and does not stop the stream.
    """
    spark = sink.store.spark
    path_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            **MAX_FILE_AGE_OPTIONS,
            maxFilesPerTrigger=max_batch_files,
            pathGlobFilter="*.csv",
        )
        .load(folder)
        .select("path")
    )

    def load_files(draft: Draft, batch: DataFrame) -> None:
        # Deduplicate paths: Spark lists a batch's files multiple times if some file names contain brackets.
        if paths := sorted({escape_glob(row.path) for row in batch.collect()}):
            _load_batch(draft, read_delivery(spark, *paths), rules)

    return sink.start("ingest_csv_files", path_stream, load_files)


def drop_resent_records(raw: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each distinct raw record to ``DEDUPLICATED_RECORDS`` once, no matter how late duplicates arrive.

    The state store holds hashes and no patient data. Deduplication runs in two stages, first on a salted key and
    then globally, so that a record sent millions of times does not overload a single task.
    """
    salt = spark_partition_id() % get_shuffle_partitions(raw.sparkSession)
    deduplicated = (
        raw.select(*RAW_FIELDS, _record_hash().alias("digest"), salt.alias("salt"))
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .select(*RAW_FIELDS)
    )

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(DEDUPLICATED_RECORDS, batch)

    with state_on_disk(raw.sparkSession):
        return sink.start("drop_resent_records", deduplicated, append_batch)


def _record_hash() -> Column:
    """Return the SHA-256 hash of a raw record, truncated to 128 bits.

    Field lengths are included to distinguish nulls from empty strings and to make field boundaries unambiguous.
    """
    lengths = (
        coalesce(octet_length(field), lit(-1)).cast("string") for field in RAW_FIELDS
    )
    return substring(unhex(sha2(concat_ws(",", *lengths, *RAW_FIELDS), 256)), 1, 16)


def follow_changes(
    admission: DataFrame, changes: DataFrame, sink: Sink
) -> StreamingQuery:
    """Apply a change stream to ``CURRENT_ADMISSIONS``, initializing it from ``admission`` on the first run.

    Applied changes are recorded, including deletes, so that an out-of-order change neither overwrites a newer one
    nor restores a deleted admission. Each batch reads only the affected ID ranges and month partitions, and
    rewrites only those months.
    """
    draft = sink.store.draft()
    if CURRENT_ADMISSIONS not in draft:
        initial_rows = admission.withColumn("change_id", lit(None).cast("bigint"))
        draft.replace(
            CURRENT_ADMISSIONS, _to_current_rows(initial_rows), partition_by=[MONTH]
        )
        month_index = admission.select(
            "admission_id",
            utc_month("date_of_admission").alias(MONTH),
            ledger.id_range(),
        )
        draft.replace(_FIRST_MONTHS, month_index, partition_by=[ledger.ID_RANGE])
        draft.publish()
    return sink.start("follow_changes", changes, _merge_changes)


def _to_current_rows(df: DataFrame) -> DataFrame:
    return df.select(
        *ADMISSION.columns,
        col("change_id").alias("last_change_id"),
        utc_month("date_of_admission").alias(MONTH),
    )


def _merge_changes(draft: Draft, changes: DataFrame) -> None:
    latest_changes = ledger.record_changes(draft, _APPLIED_CHANGES, changes)
    superseded_rows = _to_current_rows(
        latest_changes.select("admission_id", "replaces.*").filter(IS_UPSERT)
    )
    initial_keys = ledger.get_rows_for_batch(
        draft[_FIRST_MONTHS], latest_changes.filter("replaces is null")
    )
    delete_keys = materialize(
        superseded_rows.select("admission_id", MONTH).unionByName(initial_keys)
    )
    draft.merge(
        CURRENT_ADMISSIONS,
        _to_current_rows(latest_changes.filter(IS_UPSERT)),
        delete_keys,
        [MONTH],
    )
