"""Map natural keys in typed records to surrogate keys that are dense, in first-seen order, and stable once stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from wardlight.operators.ordered import row_number, with_window_columns
from wardlight.schema import (
    ADMISSION,
    CONDITION,
    DOCTOR,
    HOSPITAL,
    INSURER,
    MEDICATION,
    PARENT_TABLES,
    PATIENT,
    Table,
)
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import Tables

# The record columns that form each parent table's natural key, in the order of the parent's attributes.
# Strings must match exactly and age is part of the patient key, so a change in age or spelling creates a new row.
NATURAL_KEYS = {
    PATIENT: ["patient_name", "age", "gender", "blood_type"],
    DOCTOR: ["doctor_name"],
    HOSPITAL: ["hospital_name"],
    INSURER: ["insurance_provider"],
    CONDITION: ["condition_name"],
    MEDICATION: ["medication_name"],
}

# Parent tables that grow with the number of admissions. The others are small lookup tables.
_HIGH_CARDINALITY_PARENTS = (PATIENT, DOCTOR, HOSPITAL)


def extract_distinct_parents(records: DataFrame, parent: Table) -> DataFrame:
    """Return the distinct parent rows in the records, each with its earliest source row as ``first_row``."""
    parent_df = records.select("source_row", *NATURAL_KEYS[parent]).toDF(
        "source_row", *parent.attributes
    )
    return materialize(
        parent_df.dropna()
        .groupBy(parent.attributes)
        .agg(F.min("source_row").alias("first_row"))
    )


def assign_surrogate_keys(
    parent_df: DataFrame, parent: Table, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys in first-seen order, starting at ``after + 1``."""
    numbered_df = with_window_columns(
        parent_df, [], ["first_row"], {"place": row_number()}
    )
    return numbered_df.select(
        (col("place") + after).alias(parent.key), *parent.attributes
    )


def _get_min_ids(stored_df: DataFrame, parent: Table) -> DataFrame:
    return stored_df.groupBy(parent.attributes).agg(F.min(parent.key).alias(parent.key))


def match_parents(
    incoming_df: DataFrame, parent: Table, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split distinct incoming parent rows into matched rows, with the lowest matching id, and unmatched rows."""
    # If the delivery is small enough to broadcast, Spark applies this semi-join before it shuffles the table.
    existing_ids = _get_min_ids(stored_df, parent).join(
        incoming_df, parent.attributes, "semi"
    )
    joined_df = materialize(incoming_df.join(existing_ids, parent.attributes, "left"))
    return joined_df.filter(isnotnull(parent.key)).select(
        parent.columns
    ), joined_df.filter(isnull(parent.key))


def merge_parents(records: DataFrame, parent: Table, stored_df: DataFrame) -> DataFrame:
    """Return the stored parent rows unchanged, plus new parent rows from the records, flagged with ``is_new``."""
    _, unmatched_df = match_parents(
        extract_distinct_parents(records, parent), parent, stored_df
    )
    new_df = assign_surrogate_keys(
        unmatched_df, parent, after=stored_df.agg(F.max(parent.key)).first()[0] or 0
    )
    return stored_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )


def extract_stacked_parents(
    records: DataFrame, parents: Sequence[Table] = PARENT_TABLES
) -> DataFrame:
    """Like ``extract_distinct_parents``, but extract several parent tables in one pass.

    The result has ``dimension``, the patient attributes and ``first_row``. Name-only tables populate just the first
    attribute, ``name``. Use ``unstack_parent`` to select a single table's rows.
    """
    null_padding = [
        f"cast(null as {PATIENT.types[column]})" for column in PATIENT.attributes
    ]
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{parent.name}'",
                *NATURAL_KEYS[parent],
                *null_padding[len(NATURAL_KEYS[parent]) :],
            ]
        )
        for parent in parents
    )
    return materialize(
        records.selectExpr("source_row", f"stack({len(parents)}, {stack_args})")
        .toDF("source_row", "dimension", *PATIENT.attributes)
        .filter("name is not null")
        .groupBy("dimension", *PATIENT.attributes)
        .agg(F.min("source_row").alias("first_row"))
    )


def unstack_parent(stacked_df: DataFrame, parent: Table, column: str) -> DataFrame:
    """Select one parent's rows from the ``extract_stacked_parents`` format, as ``column`` followed by its attributes."""
    attribute_columns = PATIENT.attributes[: len(parent.attributes)]
    return (
        stacked_df.filter(col("dimension") == parent.name)
        .select(column, *attribute_columns)
        .toDF(column, *parent.attributes)
    )


def stack_parent(parent_df: DataFrame, parent: Table) -> DataFrame:
    """Convert one parent's rows to the stacked format. Inverse of ``unstack_parent`` for the ``first_row`` column."""
    renamed_df = parent_df.select("first_row", *parent.attributes).withColumnRenamed(
        parent.attributes[0], "name"
    )
    return renamed_df.withColumn("dimension", lit(parent.name))


def extract_name_dimensions(records: DataFrame) -> DataFrame:
    """Build the five name-only dimensions as (dimension, id, name) rows in one pass over the records."""
    stacked_df = extract_stacked_parents(
        records, [parent for parent in PARENT_TABLES if parent != PATIENT]
    )
    return with_window_columns(
        stacked_df, ["dimension"], ["first_row"], {"id": row_number()}
    ).select("dimension", "id", "name")


def join_foreign_keys(
    records: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add each parent's foreign key, dropping records that lack a required one. Parent natural keys must be unique."""
    for parent, parent_df in parents.items():
        lookup_df = parent_df.select(parent.columns).toDF(
            parent.key, *NATURAL_KEYS[parent]
        )
        how = "left" if parent.key in ADMISSION.optional else "inner"
        records = records.join(lookup_df, NATURAL_KEYS[parent], how)
    return records


def join_foreign_keys_by_row(
    records: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Like ``join_foreign_keys`` for materialized records, but avoid shuffling full rows once per parent.

    Only ``source_row`` and the natural keys are joined to the parents, and the foreign keys are then joined back
    on ``source_row``. Falls back to joining full rows if ``source_row`` is not unique.
    """
    if not records.groupBy("source_row").count().filter("count > 1").isEmpty():
        return join_foreign_keys(records, parents)
    low_cardinality_parents = {
        parent: df
        for parent, df in parents.items()
        if parent not in _HIGH_CARDINALITY_PARENTS
    }
    lookups = [
        # There is nearly one patient per record, but the compressed size could still trigger a broadcast join.
        {PATIENT: parents[PATIENT].hint("merge")},
        {DOCTOR: parents[DOCTOR]},
        {HOSPITAL: parents[HOSPITAL]},
        # Join these separately: shuffling on a low-cardinality key leaves too few tasks to split a later join's hot key.
        low_cardinality_parents,
    ]
    resolved_df = records
    for lookup in lookups:
        foreign_keys = join_foreign_keys(records, lookup).select(
            "source_row", *(parent.key for parent in lookup)
        )
        resolved_df = resolved_df.join(foreign_keys, "source_row")
    return resolved_df


def resolve_foreign_keys(records: DataFrame, tables: Tables) -> DataFrame:
    """Look up each record's six foreign keys in the stored tables without inserting new parent rows."""
    lookups = run_concurrently(
        records.sparkSession,
        [
            partial(materialize, _get_min_ids(tables[parent.name], parent))
            for parent in PARENT_TABLES
        ],
    )
    resolved_df = join_foreign_keys(records, dict(zip(PARENT_TABLES, lookups)))
    return resolved_df.select("source_row", *(parent.key for parent in PARENT_TABLES))
