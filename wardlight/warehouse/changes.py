"""Change data capture (CDC): apply the application's inserts, updates and deletes to the admission table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, isnull, max_by, struct

from wardlight.functions.dates import utc_day, utc_month
from wardlight.functions.money import total
from wardlight.operators.combine import union_all
from wardlight.operators.ordered import lead, running_sum, with_window_columns
from wardlight.schema import ADMISSION, TOTAL_TYPE, VALUE_CHECKS
from wardlight.sources.scratch import materialize

INVALID_CHANGES = "invalid_changes"

# Changes are applied in event-time order, not arrival order.
CHANGE_ORDER = ("changed_at", "change_id")

IS_DELETE = "op = 'D'"
IS_UPSERT = "op in ('I', 'U')"


def _is_valid() -> Column:
    not_null_checks = " and ".join(
        f"{column} is not null" for column in ADMISSION.required
    )
    return expr(
        f"{IS_DELETE} or ({IS_UPSERT} and {not_null_checks} and {VALUE_CHECKS['billing_amount']})"
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with an unknown op, a null required value or a non-positive billing amount."""
    return changes.filter(~_is_valid()).distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per admission, using an aggregation to avoid sorting hot keys."""
    change = struct(*CHANGE_ORDER, "op", *ADMISSION.attributes)
    return (
        changes.filter(_is_valid())
        .groupBy("admission_id")
        .agg(max_by(change, struct(*CHANGE_ORDER)).alias("change"))
        .select("admission_id", "change.*")
    )


def apply_changes(admission: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes to the admission table. This operation is idempotent."""
    unchanged = admission.join(latest_changes, "admission_id", "anti")
    return unchanged.unionByName(
        latest_changes.filter(IS_UPSERT).select(ADMISSION.columns)
    )


def build_version_history(admission: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each admission, with inclusive ``valid_from`` and exclusive ``valid_to``.

    ``valid_from`` is null for base table rows, and ``valid_to`` is null for current rows. A delete closes a version
    without opening a new one.
    """
    valid_changes = materialize(changes.filter(_is_valid()).distinct())
    events = union_all(
        [
            admission.selectExpr(
                "*", f"{-(2**63)}L as moment", "0L as change_id", "1 as is_version"
            ),
            valid_changes.selectExpr(
                "*",
                "unix_micros(changed_at) as moment",
                f"int({IS_UPSERT}) as is_version",
            ),
        ]
    )
    window_columns = {
        "version_no": running_sum("is_version"),
        "valid_to": lead("changed_at"),
    }
    return (
        with_window_columns(
            events, ["admission_id"], ["moment", "change_id"], window_columns
        )
        .filter("is_version = 1")
        .selectExpr(
            "admission_id",
            "int(version_no) as version_no",
            "changed_at as valid_from",
            "valid_to",
            *ADMISSION.attributes,
        )
    )


def get_versions_as_of(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return the version of each admission that was valid at ``as_of``, for point-in-time reporting."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return versions.filter(has_started & not_expired).drop("valid_to")


def compute_restatements(admission: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute deltas and running totals of admissions and billing per admission month and UTC change day.

    A version is added on its start day and subtracted on its end day. History is built only for changed admissions,
    and each window partition holds one row per day.
    """
    changed = admission.join(
        changes.select("admission_id").distinct(), "admission_id", "semi"
    )
    unpivot_expr = "stack(2, valid_from, 1, valid_to, -1) as (changed_at, sign)"
    deltas = build_version_history(materialize(changed), changes).selectExpr(
        "date_of_admission", "billing_amount", unpivot_expr
    )
    baseline = admission.selectExpr("date_of_admission", "billing_amount", "1 as sign")
    cumulative_window = Window.partitionBy("month_start").orderBy(
        asc_nulls_first("change_day")
    )
    return (
        union_all([baseline, deltas.dropna(subset="changed_at")])
        .groupBy(
            utc_month("date_of_admission").alias("month_start"),
            utc_day("changed_at").alias("change_day"),
        )
        .agg(
            F.sum("sign").alias("admissions_change"),
            total(expr("sign * billing_amount")).alias("billing_change"),
        )
        .withColumn("admissions", F.sum("admissions_change").over(cumulative_window))
        .withColumn(
            "total_billing",
            F.sum("billing_change").over(cumulative_window).cast(TOTAL_TYPE),
        )
        .dropna(subset="change_day")
    )
