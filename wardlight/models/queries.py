"""Feature and prediction queries over the tables at a location. ``first_day`` sets the start of the scoring period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.models import features, forecast, predictions, segments
from wardlight.models.predictions import FIRST_SCORED_DAY
from wardlight.sources.tables import read_table, read_tables


def patient_history_features(spark: SparkSession, location: str) -> DataFrame:
    """Build point-in-time patient history features for each admission."""
    return features.build_history_features(read_table(spark, location, "admission"))


def predict_length_of_stay(
    spark: SparkSession, location: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the length of each stay from ``first_day`` onward, using only data available at admission."""
    return predictions.predict_stays(
        *read_tables(spark, location, "admission", "patient"), first_day
    )


def predict_readmission(
    spark: SparkSession, location: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the 30-day readmission risk for each admission from ``first_day`` onward."""
    return predictions.predict_readmissions(
        *read_tables(spark, location, "admission", "patient"), first_day
    )


def predict_billing(
    spark: SparkSession, location: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the expected bill for each stay from ``first_day`` onward, to identify unusually high or low charges."""
    return predictions.predict_bills(
        *read_tables(spark, location, "admission", "patient"), first_day
    )


def predict_test_result(
    spark: SparkSession, location: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict outcome probabilities (normal, abnormal, inconclusive) for each test from ``first_day`` onward."""
    return predictions.predict_outcomes(
        *read_tables(spark, location, "test_result", "admission", "patient"), first_day
    )


def forecast_daily_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Return forecast and actual daily admissions per condition for the last four weeks."""
    return forecast.forecast_last_days(read_table(spark, location, "admission"))


def segment_patients(spark: SparkSession, location: str) -> DataFrame:
    """Cluster patients into six segments by age, number of admissions and total billing."""
    return segments.segment_patients(
        *read_tables(spark, location, "admission", "patient")
    )
