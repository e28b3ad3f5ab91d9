"""Point-in-time patient history features for each admission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlight.functions.dates import add_days, whole_days
from wardlight.operators.combine import union_all
from wardlight.operators.ordered import running_max, running_sum, with_window_columns
from wardlight.schema import TOTAL_TYPE
from wardlight.sources.scratch import materialize

_RECENT_DAYS = 365

# Event kinds, in tie-break order for equal timestamps. Reads sort first, so simultaneous stays are excluded
# from the history, and a stay exactly 365 days old is still inside the lookback window.
_READ, _ENTER, _NEW_CONDITION, _EXPIRE = range(4)


def build_history_features(admission: DataFrame) -> DataFrame:
    """Build all-time and trailing 365-day features for each admission from the patient's strictly earlier stays.

    Each stay is expanded into events on the patient's timeline, and the features are running sums evaluated at
    each admission. This avoids a sliding window frame, which would re-aggregate the whole year for every row.
    """
    stays = admission.selectExpr(
        "*",
        "date_of_admission as moment",
        "int(admission_type = 'Emergency') as emergency",
    )

    def build_events(df: DataFrame, kind: int, *delta_exprs: str) -> DataFrame:
        return df.selectExpr(
            "patient_id", "moment", f"{kind} as kind", "admission_id", *delta_exprs
        )

    def build_delta_exprs(sign: str) -> list[str]:
        return [
            f"{sign}1 as recent",
            f"{sign}emergency as emergency",
            f"{sign}billing_amount as bill",
        ]

    first_diagnoses = materialize(
        stays.groupBy("patient_id", "condition_id").agg(
            F.min("moment").alias("moment"), F.min("admission_id").alias("admission_id")
        )
    )
    timeline = union_all(
        [
            build_events(stays, _READ),
            build_events(stays, _ENTER, *build_delta_exprs("+")),
            build_events(first_diagnoses, _NEW_CONDITION),
            build_events(
                stays.withColumn("moment", add_days("moment", _RECENT_DAYS)),
                _EXPIRE,
                *build_delta_exprs("-"),
            ),
        ]
    )
    count_columns = {
        "prior_admissions": running_sum(expr(f"int(kind = {_ENTER})")),
        "prior_conditions": running_sum(expr(f"int(kind = {_NEW_CONDITION})")),
        "admissions_365_days": running_sum("recent"),
        "emergencies_365_days": running_sum("emergency"),
    }
    helper_columns = {
        "billed": running_sum("bill"),
        "last_entered": running_max(expr(f"if(kind = {_ENTER}, moment, null)")),
    }
    return (
        with_window_columns(
            timeline,
            ["patient_id"],
            ["moment", "kind", "admission_id"],
            count_columns | helper_columns,
        )
        .filter(f"kind = {_READ}")
        .select(
            "admission_id",
            *count_columns,
            col("billed").cast(TOTAL_TYPE).alias("billing_365_days"),
            whole_days("last_entered", "moment").alias("days_since_previous"),
        )
    )
