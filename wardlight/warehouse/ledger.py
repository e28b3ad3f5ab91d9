"""Ledger of the changes already applied to a table, used to handle duplicate, late and out-of-order changes.

The ledger is append-only and partitioned by admission ID range. Each batch reads only the partitions for its IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, pmod, struct

from wardlight.schema import ADMISSION
from wardlight.sources.scratch import materialize
from wardlight.sources.store import Draft
from wardlight.warehouse.changes import (
    CHANGE_ORDER,
    INVALID_CHANGES,
    invalid_changes,
    get_latest_changes,
)

ID_RANGE = "id_range"

# Range numbers are taken modulo _NUM_RANGES, which caps the partition count even when IDs are sparse.
_IDS_PER_RANGE = 2**20
_NUM_RANGES = 4096


def id_range() -> Column:
    return (
        pmod(expr(f"admission_id div {_IDS_PER_RANGE}"), _NUM_RANGES)
        .cast("int")
        .alias(ID_RANGE)
    )


def get_rows_for_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of a table partitioned by ``ID_RANGE`` whose admission IDs appear in a materialized batch."""
    id_ranges = [row[0] for row in batch.select(id_range()).distinct().collect()]
    return (
        table.filter(col(ID_RANGE).isin(id_ranges))
        .join(batch, "admission_id", "semi")
        .drop(ID_RANGE)
    )


def record_changes(draft: Draft, ledger_name: str, changes: DataFrame) -> DataFrame:
    """Append each admission's latest valid change if it is newer than the ledger's, and return the appended changes.

    The ``replaces`` column holds the superseded change, or null for an admission's first change. Invalid changes are
    deduplicated and quarantined in ``INVALID_CHANGES``.
    """
    _quarantine_invalid_changes(draft, changes)
    latest_changes = materialize(get_latest_changes(changes))
    applied = (
        get_rows_for_batch(draft[ledger_name], latest_changes)
        if ledger_name in draft
        else latest_changes.filter("false")
    )
    change = struct(*CHANGE_ORDER, "op", *ADMISSION.attributes)
    sequence_key = struct(*CHANGE_ORDER)
    last_applied = applied.groupBy("admission_id").agg(
        max_by(change, sequence_key).alias("replaces")
    )
    is_newer = isnull("replaces") | (
        sequence_key > struct(*(f"replaces.{column}" for column in CHANGE_ORDER))
    )
    new_changes = materialize(
        latest_changes.join(last_applied, "admission_id", "left").filter(is_newer)
    )
    if not new_changes.isEmpty():
        draft.append(
            ledger_name,
            new_changes.drop("replaces").select("*", id_range()),
            [ID_RANGE],
        )
    return new_changes


def _quarantine_invalid_changes(draft: Draft, changes: DataFrame) -> None:
    invalid = invalid_changes(changes)
    if INVALID_CHANGES in draft:
        invalid = materialize(invalid)
        min_id, max_id = invalid.agg(F.min("change_id"), F.max("change_id")).first()
        if min_id is None:
            return
        # IDs are assigned in arrival order, so Parquet min/max statistics let this filter skip all but recent files.
        quarantined = draft[INVALID_CHANGES].filter(
            col("change_id").between(min_id, max_id)
        )
        invalid = invalid.join(quarantined, "change_id", "anti").select(invalid.columns)
    draft.append(INVALID_CHANGES, invalid)
