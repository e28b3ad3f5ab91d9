"""Incremental refresh of a published star schema from the application's change records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions.dates import utc_month
from wardlight.schema import ADMISSION, STORED_TABLES, TEST_RESULT
from wardlight.sources.scratch import materialize, temporary_tables
from wardlight.sources.store import Snapshot, Store
from wardlight.sources.tables import StoredTables, fingerprint_tables
from wardlight.warehouse import star
from wardlight.warehouse.changes import IS_UPSERT
from wardlight.warehouse.ledger import record_changes

_STAGED_ADMISSIONS = "stg_admission"
_LEDGER = "star_changes"
_SOURCES_NOTE = "refreshable_star"

# The store hides partition columns prefixed with an underscore, so the model schemas are unchanged.
_MONTH = "_month"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH, utc_month("date_of_admission"))


def publish_for_refresh(sources: StoredTables, store: Store) -> None:
    """Publish all models as tables, partitioning the incrementally refreshed ones by month.

    This is a no-op if the star schema was built from the same source files and only ``refresh_star`` has
    modified it since.
    """
    draft = store.draft()
    source_fingerprint = fingerprint_tables(
        sources, [table.name for table in STORED_TABLES]
    )
    if draft.notes.get(_SOURCES_NOTE) == {
        "files": source_fingerprint,
        "models": draft.revisions(star.MODELS),
    }:
        return
    incremental_models = (_STAGED_ADMISSIONS, star.FACT)
    star.write_star(sources, draft, views=incremental_models)
    for name in incremental_models:
        draft.replace(name, _with_month(star.MODELS[name](sources)), [_MONTH])
    draft.drop(_LEDGER)
    draft.notes[_SOURCES_NOTE] = {
        "files": source_fingerprint,
        "models": draft.revisions(star.MODELS),
    }
    draft.publish()


def refresh_star(changes_df: DataFrame, store: Store) -> Snapshot:
    """Atomically merge changes into the staged admissions and the fact table.

    Only the affected month partitions are rewritten. Refreshes are idempotent, and changes may be split
    across several refreshes in any order.
    """
    draft = store.draft()
    if draft.notes.get(_SOURCES_NOTE, {}).get("models") != draft.revisions(star.MODELS):
        raise ValueError(f"The star at {store.root} was not published for refreshing")
    with temporary_tables(store.spark):
        new_changes_df = record_changes(draft, _LEDGER, changes_df)
        if not new_changes_df.isEmpty():
            upsert_sources = {
                ADMISSION.name: new_changes_df.filter(IS_UPSERT),
                TEST_RESULT.name: draft["stg_test_result"],
            }
            existing_df = draft[_STAGED_ADMISSIONS].join(
                new_changes_df, "admission_id", "semi"
            )
            delete_keys_df = materialize(
                _with_month(existing_df).select("admission_id", _MONTH)
            )
            for name, keys_df in (
                (_STAGED_ADMISSIONS, delete_keys_df),
                (star.FACT, delete_keys_df.withColumnsRenamed(star.STAR_KEYS)),
            ):
                draft.merge(
                    name,
                    materialize(_with_month(star.MODELS[name](upsert_sources))),
                    keys_df,
                    [_MONTH],
                )
    draft.notes[_SOURCES_NOTE]["models"] = draft.revisions(star.MODELS)
    return draft.publish()
