"""Materialized aggregates and incremental refresh of the monthly billing rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    year,
)

from wardlight.functions.dates import utc_day, utc_month
from wardlight.functions.money import total
from wardlight.operators.combine import union_all
from wardlight.operators.timeline import with_readmission_flag
from wardlight.sources.scratch import materialize, temporary_tables
from wardlight.sources.store import Snapshot, Store
from wardlight.warehouse.changes import IS_UPSERT
from wardlight.warehouse.ledger import record_changes

MONTHLY_BILLING = "monthly_billing"
MONTHLY_BILLING_BASE = "monthly_billing_base"

_BILLING_LEDGER = "monthly_billing_changes"
_BILLING_SOURCE_NOTE = "monthly_billing_source"
_HOSPITAL_MONTH = ["hospital_id", "month_start"]
_CUBE_DIMENSIONS = ("admission_year", "admission_type", "insurance_id", "condition_id")
_CUBE_STAYS_PER_TASK = 50_000


def _with_month(admissions: DataFrame) -> DataFrame:
    return admissions.withColumn("month_start", utc_month("date_of_admission"))


def monthly_billing(admission: DataFrame) -> DataFrame:
    """Aggregate admissions and billing per hospital and UTC month, attributing each bill to its admission month."""
    return (
        _with_month(admission)
        .groupBy(_HOSPITAL_MONTH)
        .agg(count("*").alias("admissions"), total().alias("total_billing"))
    )


def publish_monthly_billing(
    admission: DataFrame, store: Store, fingerprint: str | None = None
) -> Snapshot:
    """Publish ``monthly_billing`` partitioned by month, plus a baseline copy that refreshes do not modify.

    The write is skipped if the rollup was last built from a source table with the same ``fingerprint``.
    """
    draft = store.draft()
    if fingerprint and draft.notes.get(_BILLING_SOURCE_NOTE) == fingerprint:
        return store.snapshot()
    draft.replace(MONTHLY_BILLING_BASE, monthly_billing(admission))
    draft.replace(
        MONTHLY_BILLING, draft[MONTHLY_BILLING_BASE], partition_by=["month_start"]
    )
    draft.drop(_BILLING_LEDGER)
    draft.notes[_BILLING_SOURCE_NOTE] = fingerprint
    return draft.publish()


def refresh_monthly_billing(
    admission: DataFrame, changes: DataFrame, store: Store
) -> Snapshot:
    """Incrementally apply ``changes`` to the rollup that was built from ``admission``.

    Each changed admission's old version is subtracted and its new version added, and only the affected month
    partitions are rewritten. Applied changes are tracked in a ledger, so the change log can be replayed, split into
    batches or delivered out of order. ``admission`` is scanned once, to look up rows changed for the first time.
    """
    draft = store.draft()
    with temporary_tables(store.spark):
        new_changes = record_changes(draft, _BILLING_LEDGER, changes)
        signed_versions = [
            (
                -1,
                admission.join(
                    new_changes.filter("replaces is null"), "admission_id", "semi"
                ),
            ),
            (-1, new_changes.select("replaces.*").filter(IS_UPSERT)),
            (1, new_changes.filter(IS_UPSERT)),
        ]
        row_deltas = union_all(
            _with_month(df).selectExpr(
                *_HOSPITAL_MONTH,
                f"{sign} as admissions",
                f"{sign} * billing_amount as total_billing",
            )
            for sign, df in signed_versions
        )
        deltas = materialize(
            _sum_by_hospital_month(row_deltas).filter(
                "admissions != 0 or total_billing != 0"
            )
        )
        affected_months = [
            row[0] for row in deltas.select("month_start").distinct().collect()
        ]
        if affected_months:
            existing = draft[MONTHLY_BILLING].filter(
                col("month_start").isin(affected_months)
            )
            updated = materialize(
                _sum_by_hospital_month(existing.unionByName(deltas)).filter(
                    "admissions > 0"
                )
            )
            draft.merge(
                MONTHLY_BILLING,
                updated,
                deltas.select("month_start").distinct(),
                ["month_start"],
            )
    return draft.publish()


def _sum_by_hospital_month(df: DataFrame) -> DataFrame:
    agg_exprs = F.sum("admissions").alias("admissions"), total("total_billing").alias(
        "total_billing"
    )
    return df.groupBy(_HOSPITAL_MONTH).agg(*agg_exprs)


def compare_monthly_billing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the rollup by hospital and month, filling in 0 where either version has no row."""
    versions = {"before": before, "after": after}
    combined = union_all(
        rollup.withColumnsRenamed(
            {"admissions": f"admissions_{suffix}", "total_billing": f"billing_{suffix}"}
        )
        for suffix, rollup in versions.items()
    )
    agg_exprs = []
    for suffix in versions:
        agg_exprs.append(
            coalesce(F.sum(f"admissions_{suffix}"), lit(0)).alias(
                f"admissions_{suffix}"
            )
        )
        agg_exprs.append(total(f"billing_{suffix}").alias(f"billing_{suffix}"))
    return combined.groupBy(_HOSPITAL_MONTH).agg(*agg_exprs)


def compute_monthly_readmission_rate(
    admission: DataFrame, patient: DataFrame
) -> DataFrame:
    """Compute the 30-day readmission rate, attributing each readmission to the hospital and month it occurs in."""
    return (
        _with_month(with_readmission_flag(admission, patient))
        .groupBy(_HOSPITAL_MONTH)
        .agg(
            count("*").alias("admissions"),
            count_if("is_readmission").alias("readmissions"),
        )
        .withColumn("readmission_rate", expr("readmissions / admissions"))
    )


def billing_cube(admission: DataFrame) -> DataFrame:
    """Build a cube of admissions, exact distinct patients and billing by year, admission type, insurer and condition.

    A null dimension means all values. Admissions and billing are additive, so they are pre-aggregated before the cube.
    """
    stays = admission.withColumn("admission_year", year(utc_day("date_of_admission")))
    totals = (
        stays.groupBy(*_CUBE_DIMENSIONS)
        .agg(count("*").alias("admissions"), total().alias("total_billing"))
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            F.sum("admissions").alias("admissions"),
            total("total_billing").alias("total_billing"),
        )
    )
    return (
        union_all([totals, _count_patients_per_grouping_set(stays)])
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *(
                F.max(measure).alias(measure)
                for measure in ("admissions", "patients", "total_billing")
            )
        )
    )


def _count_patients_per_grouping_set(stays: DataFrame) -> DataFrame:
    """Count distinct patients for every grouping set of the cube.

    ``cube`` with a distinct count would shuffle 16 rows per admission. Instead, rows are first deduplicated
    to each patient's dimension combinations, which are few regardless of stay count, and repartitioned by patient.
    The 16x explode and the deduplication after it then need no shuffle. Spark would size those partitions by their
    bytes before the explode, so the partition count is derived from the row count instead.
    """
    num_partitions = stays.count() // _CUBE_STAYS_PER_TASK + 1
    grouping_masks = explode(sequence(lit(0), lit(2 ** len(_CUBE_DIMENSIONS) - 1)))
    masked_dims = [
        f"if(getbit(subset, {bit}) = 1, {name}, null) as {name}"
        for bit, name in enumerate(_CUBE_DIMENSIONS)
    ]
    return (
        stays.select("patient_id", *_CUBE_DIMENSIONS)
        .distinct()
        .repartition(num_partitions, "patient_id")
        .withColumn("subset", grouping_masks)
        .selectExpr("patient_id", *masked_dims)
        .distinct()
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(count("*").alias("patients"))
    )
