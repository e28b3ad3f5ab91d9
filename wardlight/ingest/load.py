"""Load deliveries into a store: validate the records, write all tables, then publish them together."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlight.ingest import cleaning, deliveries, normalize
from wardlight.ingest.cleaning import ACCEPTED, DROPPED, REJECTED, TextRules
from wardlight.ingest.deliveries import HEADER, MALFORMED, UNUSABLE_FILE, read_delivery
from wardlight.ingest.keys import KeyedAppend
from wardlight.operators.combine import union_all
from wardlight.operators.ordered import row_number, with_window_columns
from wardlight.schema import (
    ADMISSION,
    PARENT_TABLES,
    RAW_FIELDS,
    STORED_TABLES,
    TEST_RESULT,
    Table,
)
from wardlight.session import run_concurrently
from wardlight.sources.scratch import compressed_tables, materialize, temporary_tables
from wardlight.sources.store import Draft, Store
from wardlight.sources.tables import Tables

log = logging.getLogger(__name__)

# Stored alongside the eight tables: rejected records, and the lineage from each admission to its source record.
QUARANTINE_TABLE = "rejected_admissions"
LINEAGE_TABLE = "admission_source"

# CSV deliveries only: the raw malformed and rejected lines, and a per-file summary of line statuses.
QUARANTINED_LINES_TABLE = "quarantined_lines"
FILE_REPORTS_TABLE = "delivered_files"

_DELIVERIES_METADATA_KEY = "deliveries"


class RejectedRecordsError(ValueError):
    """Raised when a strict load finds an invalid record or file, or a delivery has no usable files."""


@dataclass(frozen=True)
class LoadReport:
    """Row and file counts for a load. A previously loaded delivery is marked ``skipped`` and adds no rows."""

    delivery: str
    rows_read: int
    rows_after_cleaning: int
    rows_rejected: int
    rows_malformed: int = 0
    files_read: int = 0
    files_set_aside: int = 0
    rows_added: dict[str, int] = field(default_factory=dict)
    skipped: bool = False


class Delivery:
    """A batch of raw records, parsed and validated once and materialized as the scratch table ``rows``.

    If ``name`` is omitted, the delivery is identified by a hash of its raw records, their order and their file names.
    """

    @compressed_tables()
    def __init__(
        self, raw_df: DataFrame, name: str | None = None, rules: TextRules = TextRules()
    ):
        self.has_lines = "line" in raw_df.columns
        hash_columns = (
            ["line"]
            if self.has_lines
            else [c for c in ("file_name", *RAW_FIELDS) if c in raw_df.columns]
        )
        raw_df = raw_df.withColumn(
            "digest", xxhash64("source_row", *hash_columns, *map(isnull, hash_columns))
        )
        if self.has_lines:
            self.rows = materialize(
                deliveries.with_line_status(
                    cleaning.validate_records(raw_df, ("digest", "line"), rules)
                )
            )
        else:
            self.rows = materialize(
                cleaning.validate_records(raw_df, ("digest",), rules)
            )

        status = col("status")
        self._is_bad_file = (status == HEADER) & (
            isnotnull("line.reason") if self.has_lines else lit(False)
        )
        digest, *counts = self.rows.agg(
            F.hex(coalesce(bit_xor("digest"), lit(0))),
            count_if(
                status.isin(ACCEPTED, REJECTED, DROPPED, MALFORMED, UNUSABLE_FILE)
            ),
            count_if(status.isin(ACCEPTED, REJECTED)),
            *(count_if(status == value) for value in (REJECTED, MALFORMED, HEADER)),
            count_if(self._is_bad_file),
        ).first()
        self.report = LoadReport(name or f"{counts[0]}-rows-{digest}", *counts)

    def require_usable_files(self) -> None:
        """Raise ``RejectedRecordsError`` if any file is unusable."""
        if self.report.files_set_aside:
            first = (
                self.rows.filter(self._is_bad_file)
                .select("line.*")
                .orderBy("file_name")
                .first()
            )
            raise RejectedRecordsError(
                f"{first.file_name} cannot be loaded: {first.reason}"
            )

    def require_flawless(self) -> None:
        """Raise ``RejectedRecordsError`` if any file is unusable or any record is malformed or rejected."""
        self.require_usable_files()
        if self.report.rows_malformed:
            first = (
                self.rows.filter(col("status") == MALFORMED)
                .orderBy("source_row")
                .select("line.*")
                .first()
            )
            raise RejectedRecordsError(
                f"{self.report.rows_malformed} records are malformed;"
                f" the first is line {first.line_no} of {first.file_name}: {first.reason}"
            )
        if self.report.rows_rejected:
            first = (
                cleaning.rejected(self.rows)
                .select("source_row", "failed_columns")
                .orderBy("source_row")
                .first()
            )
            raise RejectedRecordsError(
                f"{self.report.rows_rejected} records break a constraint;"
                f" the first is row {first.source_row}, in {first.failed_columns}"
            )


def load_csv(
    path: str, store: Store, strict: bool = False, rules: TextRules = TextRules()
) -> LoadReport:
    """Create or replace the eight tables from a CSV file, directory or glob pattern.

    Malformed records, rejected records and unusable files are quarantined; with ``strict`` they fail the load before
    anything is written. A missing path or a delivery with no usable files always fails before writing.
    """
    draft = store.draft()
    report = replace_from_csv(draft, path, strict, rules)
    draft.publish()
    return report


def replace_from_csv(
    draft: Draft, path: str, strict: bool = False, rules: TextRules = TextRules()
) -> LoadReport:
    """Like ``load_csv``, but write to a draft that the caller publishes."""
    with temporary_tables(draft.spark):
        delivery = Delivery(read_delivery(draft.spark, path), rules=rules)
        if delivery.report.files_set_aside == delivery.report.files_read:
            delivery.require_usable_files()
        return replace_tables(draft, delivery, strict)


def load_delivery(
    raw_df: DataFrame,
    store: Store,
    strict: bool = False,
    rules: TextRules = TextRules(),
) -> LoadReport:
    """Create or replace the eight tables from raw records. The output is deterministic.

    Rejected records go to the quarantine table; with ``strict`` they fail the load before anything is written.
    """
    draft = store.draft()
    with temporary_tables(store.spark):
        report = replace_tables(draft, Delivery(raw_df, rules=rules), strict)
    draft.publish()
    return report


def append_delivery(
    raw_df: DataFrame,
    store: Store,
    delivery_name: str | None = None,
    strict: bool = False,
    rules: TextRules = TextRules(),
) -> LoadReport:
    """Append raw records to the stored tables, reusing existing surrogate keys and assigning new ones in sequence.

    The append is idempotent: a previously loaded delivery adds no rows and is reported as skipped. A delivery is
    identified by its name or, if unnamed, by its content and file names.
    """
    draft = store.draft()
    with temporary_tables(store.spark):
        report = _append_idempotently(
            draft, Delivery(raw_df, delivery_name, rules), strict
        )
    if not report.skipped:
        draft.publish()
    return report


def replace_tables(
    draft: Draft, delivery: Delivery, strict: bool = False
) -> LoadReport:
    """Overwrite a draft's eight tables with the contents of a delivery."""
    _drop_tables(draft)
    return _append_idempotently(draft, delivery, strict)


def reset_tables(store: Store) -> None:
    """Publish empty versions of the eight tables and clear the load history."""
    draft = store.draft()
    _drop_tables(draft)
    for table in STORED_TABLES:
        draft.create(table.name, StructType.fromDDL(table.ddl))
    draft.publish()


def _drop_tables(draft: Draft) -> None:
    for name in (
        *(table.name for table in STORED_TABLES),
        QUARANTINE_TABLE,
        LINEAGE_TABLE,
        QUARANTINED_LINES_TABLE,
        FILE_REPORTS_TABLE,
    ):
        draft.drop(name)
    draft.notes.pop(_DELIVERIES_METADATA_KEY, None)


def _append_idempotently(draft: Draft, delivery: Delivery, strict: bool) -> LoadReport:
    load_history = draft.notes.setdefault(_DELIVERIES_METADATA_KEY, {})
    name = delivery.report.delivery
    if name in load_history:
        log.info("Delivery %s is already loaded", name)
        return replace(
            delivery.report,
            rows_added={table.name: 0 for table in STORED_TABLES},
            skipped=True,
        )
    if strict:
        delivery.require_flawless()
    report = append_records(draft, delivery)
    load_history[name] = asdict(report)
    return report


def append_records(draft: Draft, delivery: Delivery) -> LoadReport:
    """Append a delivery's accepted records to a draft's tables and quarantine the invalid ones."""
    label = lit(delivery.report.delivery).alias("delivery")
    audit_builders = {QUARANTINE_TABLE: cleaning.rejected}
    if delivery.has_lines:
        audit_builders |= {
            QUARANTINED_LINES_TABLE: deliveries.quarantined_lines,
            FILE_REPORTS_TABLE: deliveries.file_reports,
        }
    audit_writes = [
        partial(draft.append, name, build(delivery.rows).select("*", label))
        for name, build in audit_builders.items()
    ]
    append_accepted = partial(
        _append_accepted_records, draft, cleaning.accepted(delivery.rows), label
    )
    rows_added, *_ = run_concurrently(draft.spark, [append_accepted, *audit_writes])
    report = replace(delivery.report, rows_added=rows_added)
    log.log(
        (
            logging.WARNING
            if report.files_set_aside or report.rows_malformed
            else logging.INFO
        ),
        "%s",
        report,
    )
    return report


@compressed_tables()
def _append_accepted_records(
    draft: Draft, records: DataFrame, label: Column
) -> dict[str, int]:
    append = KeyedAppend(draft)
    existing_parents, numbered_df = _number_new_rows(append, records)

    def append_parent_rows(parent: Table) -> DataFrame:
        new_df = normalize.unstack_parent(numbered_df, parent, "place")
        appended_df = append.add(
            parent,
            new_df.withColumn(parent.key, col("place") + append.highest_id(parent)),
        )
        return (
            union_all([existing_parents[parent], appended_df])
            if parent in existing_parents
            else appended_df
        )

    parent_dfs = run_concurrently(
        draft.spark, [partial(append_parent_rows, parent) for parent in PARENT_TABLES]
    )
    row_numbers = numbered_df.filter(col("dimension") == ADMISSION.name).selectExpr(
        "first_row as source_row", "place"
    )
    id_columns = {
        "admission_id": col("place") + append.highest_id(ADMISSION),
        "test_result_id": when(
            isnotnull("test_result"), col("place") + append.highest_id(TEST_RESULT)
        ),
    }
    resolved_df = normalize.join_foreign_keys_by_row(
        records, dict(zip(PARENT_TABLES, parent_dfs))
    )
    resolved_df = resolved_df.join(row_numbers.hint("merge"), "source_row")
    columns = (*ADMISSION.columns, "test_result_id", "test_result", "source_row")
    keyed_df = materialize(resolved_df.withColumns(id_columns).select(*columns))
    run_concurrently(
        draft.spark,
        [
            partial(append.add, ADMISSION, keyed_df),
            partial(append.add, TEST_RESULT, keyed_df.dropna(subset="test_result")),
            partial(
                draft.append,
                LINEAGE_TABLE,
                keyed_df.select(label, "source_row", "admission_id", "test_result_id"),
            ),
        ],
    )
    return append.verify()


def _number_new_rows(
    append: KeyedAppend, records: DataFrame
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return the existing parent rows that the records reference, and the new rows numbered per ``dimension``.

    One ordered scan assigns row numbers (``place``) to the new rows of all six parent tables and to the admissions.
    For admissions, only ``source_row`` is included in the scan.
    """
    stacked_df = normalize.extract_stacked_parents(records)
    stored_parents = [parent for parent in PARENT_TABLES if parent in append.stored]

    def match_parent(parent: Table) -> tuple[DataFrame, DataFrame]:
        return normalize.match_parents(
            normalize.unstack_parent(stacked_df, parent, "first_row"),
            parent,
            append.stored[parent],
        )

    matches = dict(
        zip(
            stored_parents,
            run_concurrently(
                records.sparkSession,
                [partial(match_parent, parent) for parent in stored_parents],
            ),
        )
    )
    new_dfs = [
        stacked_df.filter(
            ~col("dimension").isin([parent.name for parent in stored_parents])
        ),
        *(
            normalize.stack_parent(unmatched_df, parent)
            for parent, (_, unmatched_df) in matches.items()
        ),
        records.select(
            lit(ADMISSION.name).alias("dimension"), col("source_row").alias("first_row")
        ),
    ]
    numbered_df = materialize(
        with_window_columns(
            union_all(new_dfs), ["dimension"], ["first_row"], {"place": row_number()}
        )
    )
    return {
        parent: matched_df for parent, (matched_df, _) in matches.items()
    }, numbered_df


def copy_tables(tables: Tables, store: Store) -> None:
    """Initialize a store with a copy of the eight tables. Do nothing if the store already has them."""
    if ADMISSION.name not in store.snapshot():
        store.publish({table.name: tables[table.name] for table in STORED_TABLES})


def get_loaded_admissions(
    tables: Tables, delivery_name: str | None = None
) -> DataFrame:
    """Return the stored admission and test result for each loaded record, optionally filtered to one delivery."""
    lineage = tables[LINEAGE_TABLE]
    admission = tables[ADMISSION.name]
    test_results = tables[TEST_RESULT.name]
    if delivery_name:
        # A delivery's ids are contiguous, so a range filter lets the scans skip rows from other deliveries.
        lineage = lineage.filter(col("delivery") == delivery_name)
        in_range = col(ADMISSION.key).between(
            *lineage.agg(F.min(ADMISSION.key), F.max(ADMISSION.key)).first()
        )
        admission = admission.filter(in_range)
        test_results = test_results.filter(in_range)
    join_keys = [ADMISSION.key, TEST_RESULT.key]
    # Join the narrow tables first so that admissions are shuffled only once. All three tables have one row per record,
    # so use sort-merge joins rather than broadcasting, regardless of file size.
    joined_df = lineage.join(test_results.hint("merge"), join_keys, "left").join(
        admission.hint("merge"), ADMISSION.key
    )
    return joined_df.select(
        *join_keys, "delivery", "source_row", *ADMISSION.attributes, "test_result"
    )
