"""The star schema: one staging model per stored table, five dimensions and the admissions fact table."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlight.operators.combine import union_all
from wardlight.schema import (
    ADMISSION,
    CONDITION,
    DOCTOR,
    HOSPITAL,
    INSURER,
    PATIENT,
    STORED_TABLES,
    TEST_RESULT,
    Table,
)
from wardlight.sources import files
from wardlight.sources.store import Draft, Snapshot, Store
from wardlight.sources.tables import StoredTables, Tables, open_tables

FACT = "fact_admissions"

# Metadata key for the source location that view models read from. An empty location means the star's own store.
_SOURCES_NOTE = "star_sources"

DIMENSIONS = {
    "dim_patient": PATIENT,
    "dim_doctor": DOCTOR,
    "dim_hospital": HOSPITAL,
    "dim_insurer": INSURER,
    "dim_medical_condition": CONDITION,
}

# Maps source ID columns to their key column names in the star schema.
STAR_KEYS = {
    "admission_id": "admission_key",
    "patient_id": "patient_key",
    "doctor_id": "doctor_key",
    "hospital_id": "hospital_key",
    "insurance_id": "insurer_key",
    "condition_id": "condition_key",
    "medication_id": "medication_key",
}


def staging(table: Table, sources: Tables) -> DataFrame:
    """Build a staging model from a table's declared columns, excluding ``medication_id`` for admissions."""
    staged_df = sources[table.name].select(table.columns)
    return staged_df.drop("medication_id") if table is ADMISSION else staged_df


def dimension(table: Table, sources: Tables) -> DataFrame:
    """Build a dimension from all rows of a parent table, renaming its ID to match the fact table's foreign key."""
    return staging(table, sources).withColumnsRenamed(STAR_KEYS)


def fact_admissions(sources: Tables) -> DataFrame:
    """Build the fact table with one row per admission and test result (``tr``).

    An admission without results gets a single row with a null ``tr``.

    This is a left join, written as the union of an inner join and an anti join: Spark can split skewed
    partitions on the right side of an inner join, but not of a left join. The null-safe join condition keeps
    Spark from adding a null filter to only the inner join, so both joins reuse one shuffle of the admissions.
    """
    admissions_df = staging(ADMISSION, sources)
    results_df = staging(TEST_RESULT, sources).selectExpr(
        "admission_id as tested_id", "test_result as tr"
    )
    results_df = results_df.filter("tested_id is not null")
    join_condition = expr("admission_id <=> tested_id")
    matched_df = admissions_df.join(results_df, join_condition).drop("tested_id")
    unmatched_df = admissions_df.join(
        results_df.select("tested_id").distinct(), join_condition, "anti"
    )
    return union_all([matched_df, unmatched_df]).withColumnsRenamed(STAR_KEYS)


STAGING_MODELS = {
    f"stg_{table.name}": partial(staging, table) for table in STORED_TABLES
}

MODELS: dict[str, Callable[[Tables], DataFrame]] = {
    **STAGING_MODELS,
    **{name: partial(dimension, table) for name, table in DIMENSIONS.items()},
    FACT: fact_admissions,
}


class StarViews(dict[str, DataFrame]):
    """Model DataFrames keyed by name. Models not passed as tables are lazily defined as views over the sources."""

    def __init__(self, sources: Tables, **tables: DataFrame):
        super().__init__(tables)
        self._sources = sources

    def __missing__(self, name: str) -> DataFrame:
        self[name] = MODELS[name](self._sources)
        return self[name]


def write_star(
    sources: StoredTables, draft: Draft, views: Collection[str] = tuple(STAGING_MODELS)
) -> None:
    """Write all models except ``views`` to the draft as tables, and record the source location for the views."""
    unknown_models = sorted(set(views) - set(MODELS))
    if unknown_models:
        raise ValueError(f"Unknown models: {', '.join(unknown_models)}")
    # Hint a sort-merge join: stored test results compress so well that Spark would broadcast millions of rows.
    hinted_sources = (
        {TEST_RESULT.name: sources[TEST_RESULT.name].hint("merge")}
        if FACT not in views
        else {}
    )
    draft.replace_all(
        {
            name: model(ChainMap(hinted_sources, sources))
            for name, model in MODELS.items()
            if name not in views
        }
    )
    for name in views:
        draft.drop(name)
    location = sources.store.root if isinstance(sources, Snapshot) else sources.folder
    draft.notes[_SOURCES_NOTE] = (
        ""
        if location == draft.store.root
        else files.qualify_path(draft.spark, location)
    )


def has_star(tables: StoredTables) -> bool:
    return isinstance(tables, Snapshot) and _SOURCES_NOTE in tables.notes


def open_star(snapshot: Snapshot) -> StarViews:
    """Load all models of a published star schema in any session and register each as a temp view by name."""
    location = snapshot.notes[_SOURCES_NOTE]
    sources = open_tables(snapshot.spark, location) if location else snapshot
    star = StarViews(
        sources, **{name: snapshot[name] for name in MODELS if name in snapshot}
    )
    for name in MODELS:
        star[name].createOrReplaceTempView(name)
    return star


def publish_star(
    sources: StoredTables, store: Store, views: Collection[str] = tuple(STAGING_MODELS)
) -> StarViews:
    """Atomically create or replace all models: ``views`` as views over the sources, the others as tables."""
    draft = store.draft()
    write_star(sources, draft, views)
    return open_star(draft.publish())
