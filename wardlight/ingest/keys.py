"""Append rows to the eight tables while enforcing primary key uniqueness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardlight.operators.combine import union_all
from wardlight.schema import STORED_TABLES, TABLES, Table
from wardlight.sources.store import Draft

# Caches each table's max primary key and the table revision it is valid for.
_MAX_IDS_METADATA_KEY = "highest_ids"


class DuplicateKeyError(ValueError):
    """Raised when an appended row's primary key already exists in the table."""


def _get_key_ranges(tables: Mapping[Table, DataFrame]) -> dict[Table, Row]:
    """Compute the row count (``rows``) and key range (``lowest``, ``highest``) of each non-empty table in one job."""
    if not tables:
        return {}
    keys = union_all(
        df.selectExpr(f"'{table.name}' as name", f"{table.key} as id")
        for table, df in tables.items()
    )
    ranges = keys.groupBy("name").agg(
        count("*").alias("rows"),
        F.min("id").alias("lowest"),
        F.max("id").alias("highest"),
    )
    return {TABLES[row.name]: row for row in ranges.collect()}


class KeyedAppend:
    """A single append to a draft's tables. Call ``add`` once per table, then ``verify`` before publishing."""

    def __init__(self, draft: Draft):
        self._draft = draft
        self._added: dict[Table, DataFrame] = {}
        self.stored = {
            table: draft[table.name] for table in STORED_TABLES if table.name in draft
        }
        cached_max_ids = draft.notes.get(_MAX_IDS_METADATA_KEY, {})
        self._highest = {
            TABLES[name]: cached_max_ids[name]["id"]
            for name, revision in draft.revisions(cached_max_ids).items()
            if revision == cached_max_ids[name]["revision"]
        }
        uncached_tables = {
            table: df for table, df in self.stored.items() if table not in self._highest
        }
        self._highest |= {
            table: key_range.highest
            for table, key_range in _get_key_ranges(uncached_tables).items()
        }

    def highest_id(self, table: Table) -> int:
        """Return the table's max primary key before the append, or 0 if the table was empty.

        The value is cached in the manifest. A table is scanned only if another job has written to it since.
        """
        return self._highest.get(table, 0)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        self._added[table] = self._draft.append(table.name, df.select(table.columns))
        return self._added[table]

    def verify(self) -> dict[str, int]:
        """Check that no appended key already exists, and return the number of appended rows per table.

        The row-level check is skipped when all appended keys are greater than the existing max key.
        """
        added_ranges = _get_key_ranges(self._added)
        for table, key_range in added_ranges.items():
            if table in self._highest and key_range.lowest <= self.highest_id(table):
                duplicate = (
                    self.stored[table]
                    .join(self._added[table], table.key, "semi")
                    .first()
                )
                if duplicate:
                    raise DuplicateKeyError(
                        f"{table.name} already has {table.key} {duplicate[table.key]}"
                    )
        self._note_highest_ids(added_ranges)
        return {
            table.name: added_ranges[table].rows if table in added_ranges else 0
            for table in STORED_TABLES
        }

    def _note_highest_ids(self, added_ranges: Mapping[Table, Row]) -> None:
        max_ids = {table.name: max_id for table, max_id in self._highest.items()}
        for table, key_range in added_ranges.items():
            max_ids[table.name] = max(
                key_range.highest, max_ids.get(table.name, key_range.highest)
            )
        revisions = self._draft.revisions(max_ids)
        metadata = {
            name: {"id": max_id, "revision": revisions[name]}
            for name, max_id in max_ids.items()
        }
        self._draft.notes[_MAX_IDS_METADATA_KEY] = metadata
