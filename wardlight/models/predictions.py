"""Spark ML linear models for length of stay, billing amount, readmission and test outcome.

All features are categorical. They are hashed into a fixed-size vector, which keeps models small and handles
unseen values. Training rows with identical features are pre-aggregated into one weighted row, so the
admissions are read once regardless of how many iterations the optimizer needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    log1p,
    log2,
    when,
)

from wardlight.functions.dates import (
    add_days,
    length_of_stay_days,
    utc_midnight,
    whole_days,
)
from wardlight.operators.combine import union_all
from wardlight.operators.ordered import lead, row_number, lag
from wardlight.operators.timeline import (
    READMISSION_DAYS,
    with_timeline_windows,
    within_days,
)
from wardlight.schema import TEST_OUTCOMES
from wardlight.sources.scratch import materialize

# Default cutoff: models train on data known before this UTC day and score admissions on or after it.
FIRST_SCORED_DAY = date(2024, 1, 1)

_CASE_FEATURES = ("condition_id", "admission_type", "age_decade")
_NUM_HASHED_FEATURES = 2**13

# Spark ML requires an iteration limit. This one is never reached, so only the tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1
_TRAINING_PARAMS = {"weightCol": "weight", "maxIter": UNLIMITED_ITERATIONS, "tol": 1e-5}

# Number of past bills at which a hospital's own price level and the global level have equal weight.
_SHRINKAGE_PRIOR_BILLS = 5


def _with_age_decade(
    admissions: DataFrame, patient: DataFrame, how: str = "left"
) -> DataFrame:
    return admissions.join(
        patient.selectExpr("patient_id", "least(age div 10, 9) as age_decade"),
        "patient_id",
        how,
    )


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Bucket an integer value on a log scale. Returns null for null or negative values."""
    return floor(log2(value + 1) * buckets_per_doubling)


def _is_in_scoring_period(cutoff_date: date) -> Column:
    return col("date_of_admission") >= utc_midnight(cutoff_date)


def _fit_pipeline(
    weighted_df: DataFrame, features: Sequence[str], estimator: Estimator
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator]).fit(materialize(weighted_df))


def _build_prior_rows(df: DataFrame, num_labels: int, weight: float) -> DataFrame:
    """Build one featureless row per label, so training works on empty input and no class has zero probability."""
    return df.sparkSession.range(num_labels, numPartitions=1).selectExpr(
        "double(id) as label", f"{weight}D as weight"
    )


def _fit_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    weighted_df = train_df.groupBy(*features).agg(
        avg(label).alias("label"), count(label).alias("weight")
    )
    weighted_df = union_all(
        [weighted_df.filter("weight > 0"), _build_prior_rows(train_df, 1, 1e-6)]
    )
    return _fit_pipeline(
        weighted_df,
        features,
        LinearRegression(solver="l-bfgs", regParam=0.001, **_TRAINING_PARAMS),
    )


def _fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: Column, classes: int
) -> PipelineModel:
    weighted_df = train_df.groupBy(*features, label.cast("double").alias("label")).agg(
        count("*").alias("weight")
    )
    weighted_df = union_all(
        [weighted_df.dropna(subset="label"), _build_prior_rows(train_df, classes, 1.0)]
    )
    return _fit_pipeline(
        weighted_df, features, LogisticRegression(regParam=0.01, **_TRAINING_PARAMS)
    )


def predict_stays(
    admission: DataFrame, patient: DataFrame, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return predicted and actual length of stay, training only on stays discharged before the cutoff.

    The model is fitted on a log scale, so it approximates the median and is robust to very long stays.
    """
    stays = _with_age_decade(admission, patient).withColumn(
        "actual_days", when(length_of_stay_days() >= 0, length_of_stay_days())
    )
    train_df = stays.filter(col("discharge_date") < utc_midnight(cutoff_date))
    model = _fit_regression(train_df, _CASE_FEATURES, log1p("actual_days"))
    return model.transform(stays.filter(_is_in_scoring_period(cutoff_date))).selectExpr(
        "admission_id",
        "actual_days",
        "greatest(expm1(prediction), 0) as predicted_days",
    )


def predict_bills(
    admission: DataFrame, patient: DataFrame, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict each bill from the case, insurer, length of stay and hospital, with the actual-to-expected ratio.

    Hospital cardinality grows with the data, so hospital is not a model feature. Price levels come from a lookup
    table instead: the mean residual of each hospital's past bills, shrunk towards 0.
    """
    stays = _with_age_decade(admission, patient).withColumn(
        "stay_band", _log_bucket(length_of_stay_days(), 4)
    )
    train_df = stays.filter(~_is_in_scoring_period(cutoff_date))
    model = _fit_regression(
        train_df, (*_CASE_FEATURES, "insurance_id", "stay_band"), log("billing_amount")
    )
    price_level = expr(
        f"sum(ln(billing_amount) - prediction) / (count(*) + {_SHRINKAGE_PRIOR_BILLS})"
    )
    price_levels = materialize(
        model.transform(train_df)
        .groupBy("hospital_id")
        .agg(price_level.alias("price_level"))
    )
    return (
        model.transform(stays.filter(_is_in_scoring_period(cutoff_date)))
        .join(price_levels, "hospital_id", "left")
        .withColumn("expected_bill", expr("exp(prediction + coalesce(price_level, 0))"))
        .selectExpr(
            "admission_id",
            "billing_amount",
            "expected_bill",
            "billing_amount / expected_bill as bill_ratio",
        )
    )


def predict_readmissions(
    admission: DataFrame, patient: DataFrame, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict 30-day readmission risk for patients in ``patient``, from case features and earlier stays.

    ``readmitted`` is the label, null where the data ends too early to observe it. Training data ends 31 days
    before ``cutoff_date``, so that scored admissions cannot leak into training labels.
    """
    window_columns = {
        "visit_no": row_number(),
        "previous_date": lag("date_of_admission"),
        "next_date": lead("date_of_admission"),
    }
    is_label_observed = (
        add_days("date_of_admission", READMISSION_DAYS)
        <= admission.agg(F.max("date_of_admission")).scalar()
    )
    features = (*_CASE_FEATURES, "visit_band", "gap_band")
    stays = materialize(
        _with_age_decade(
            with_timeline_windows(admission, window_columns), patient, "inner"
        ).select(
            "admission_id",
            "date_of_admission",
            *_CASE_FEATURES,
            _log_bucket(col("visit_no"), 2).alias("visit_band"),
            _log_bucket(whole_days("previous_date", "date_of_admission"), 1).alias(
                "gap_band"
            ),
            when(
                is_label_observed, within_days("date_of_admission", "next_date")
            ).alias("readmitted"),
        )
    )
    train_df = stays.filter(
        col("date_of_admission")
        < utc_midnight(cutoff_date, days_later=-READMISSION_DAYS - 1)
    )
    model = _fit_classifier(train_df, features, col("readmitted"), classes=2)
    return model.transform(stays.filter(_is_in_scoring_period(cutoff_date))).select(
        "admission_id", "readmitted", vector_to_array("probability")[1].alias("risk")
    )


def predict_outcomes(
    test_result: DataFrame,
    admission: DataFrame,
    patient: DataFrame,
    cutoff_date: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Predict the probabilities of normal, abnormal and inconclusive results, for tests with one of those outcomes."""
    tests = _with_age_decade(admission, patient).join(
        test_result.filter(col("test_result").isin(*TEST_OUTCOMES)), "admission_id"
    )
    label = array_position(lit(list(TEST_OUTCOMES)), col("test_result")) - 1
    model = _fit_classifier(
        tests.filter(~_is_in_scoring_period(cutoff_date)),
        _CASE_FEATURES,
        label,
        classes=len(TEST_OUTCOMES),
    )
    return (
        model.transform(tests.filter(_is_in_scoring_period(cutoff_date)))
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "test_result_id",
            "test_result",
            *(
                f"chances[{index}] as p_{name.lower()}"
                for index, name in enumerate(TEST_OUTCOMES)
            ),
        )
    )
