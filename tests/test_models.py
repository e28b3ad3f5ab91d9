"""Evaluate the models on held-out admissions against naive baselines."""

from decimal import Decimal

import numpy as np
import pytest

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    rows,
    run_sql,
    stay,
    write_tables,
)
from wardlight.functions.expected_sql import STAY_DAYS, TIMELINES, TOTAL_BILLING
from wardlight.models import queries, segments
from wardlight.schema import TEST_OUTCOMES

SCORING_FILTER = "date_of_admission >= '2024-01-01'"


@pytest.fixture(params=["medium_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def scalar(sql, folder):
    return float(rows(run_sql(sql, folder))[0][0])


def test_length_of_stay_model_beats_median_baseline(spark, folder):
    scored = queries.predict_length_of_stay(spark, folder).toPandas().dropna()
    median = scalar(
        f"SELECT median({STAY_DAYS}) FROM admission WHERE discharge_date < '2024-01-01'",
        folder,
    )
    mae = (scored.predicted_days - scored.actual_days).abs().mean()
    assert mae <= 0.85 * (median - scored.actual_days).abs().mean()


def test_billing_model_beats_median_baseline(spark, folder):
    scored = queries.predict_billing(spark, folder).toPandas().astype(float)
    median = scalar(
        f"SELECT median(billing_amount) FROM admission WHERE NOT {SCORING_FILTER}",
        folder,
    )
    mae = (scored.expected_bill - scored.billing_amount).abs().mean()
    assert mae <= 0.75 * (median - scored.billing_amount).abs().mean()
    assert np.allclose(scored.bill_ratio * scored.expected_bill, scored.billing_amount)


def test_readmission_risk_ranks_readmitted_patients_higher(spark, folder):
    scored = queries.predict_readmission(spark, folder).dropna().toPandas()
    num_positives = scored.readmitted.sum()
    num_negatives = (~scored.readmitted).sum()
    roc_auc = (
        scored.risk.rank()[scored.readmitted].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.6


def test_outcome_model_beats_class_prior_baseline(spark, folder):
    scored = queries.predict_test_result(spark, folder).toPandas()
    priors_sql = f"""SELECT t.test_result, count(*) / sum(count(*)) OVER ()
                 FROM test_result t JOIN admission USING (admission_id)
                 WHERE NOT {SCORING_FILTER} AND t.test_result IN {TEST_OUTCOMES} GROUP BY 1"""
    probabilities = scored[["p_normal", "p_abnormal", "p_inconclusive"]].to_numpy()
    log_loss = -np.log(
        probabilities[scored.index, scored.test_result.map(TEST_OUTCOMES.index)]
    ).mean()
    assert (
        log_loss
        <= 0.97
        * -np.log(
            scored.test_result.map(dict(rows(run_sql(priors_sql, folder))))
        ).mean()
    )
    assert np.allclose(probabilities.sum(axis=1), 1)


def test_forecast_beats_per_condition_mean_baseline(spark, large_folder):
    scored = queries.forecast_daily_admissions(spark, large_folder).toPandas()
    means_sql = f"""SELECT condition_id,
                       count(*) / (DATE '{scored.forecast_day.min()}' - min(min(date_of_admission)) OVER ()::DATE)
                FROM admission WHERE date_of_admission < '{scored.forecast_day.min()}' GROUP BY 1"""
    baseline = scored.condition_id.map(dict(rows(run_sql(means_sql, large_folder))))
    error = np.linalg.norm(scored.forecast_admissions - scored.actual_admissions)
    assert error <= 0.95 * np.linalg.norm(baseline - scored.actual_admissions)


def test_segments_are_compact(spark, folder):
    patients = queries.segment_patients(spark, folder).toPandas().astype(float)
    points = np.column_stack(
        [patients.age, np.log1p(patients.admissions), np.log1p(patients.total_billing)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = patients.segment.to_numpy(int) - 1
    assert set(labels) == set(range(6))
    distances = np.stack(
        [
            ((points - points[labels == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(6)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert distances[labels, patients.index].sum() <= 0.35 * (points**2).sum()


def test_identical_patients_get_same_segment(spark):
    admission_df = create_df(
        spark, "admission", [stay(key, "0.10", patient_id=key) for key in range(7)]
    )
    patient_df = create_df(
        spark, "patient", [(key, "Ann", 40, "Female", "A+") for key in range(7)]
    )
    assert (
        rows(segments.segment_patients(admission_df, patient_df), "segment")
        == [(1,)] * 7
    )


KNOWN_COLUMNS = {
    queries.predict_length_of_stay: f"""
        SELECT admission_id, if({STAY_DAYS} >= 0, {STAY_DAYS}, NULL) AS actual_days FROM admission WHERE {SCORING_FILTER}""",
    queries.predict_billing: f"SELECT admission_id, billing_amount FROM admission WHERE {SCORING_FILTER}",
    queries.predict_readmission: f"""
        SELECT admission_id, if(date_of_admission + INTERVAL 720 HOUR > (SELECT max(date_of_admission) FROM admission),
                                NULL, has_return) AS readmitted
        FROM ({TIMELINES}) SEMI JOIN patient USING (patient_id) WHERE {SCORING_FILTER}""",
    queries.predict_test_result: f"""
        SELECT test_result_id, t.test_result FROM test_result t JOIN admission USING (admission_id)
        WHERE {SCORING_FILTER} AND t.test_result IN {TEST_OUTCOMES}""",
    queries.forecast_daily_admissions: """
        WITH stays AS (
            SELECT condition_id, date_of_admission::DATE AS day, max(day) OVER () - 27 AS start FROM admission),
        wanted AS (
            SELECT DISTINCT condition_id, start + unnest(range(28))::INT AS day FROM stays WHERE stays.day < start)
        SELECT condition_id, day AS forecast_day, count(start) AS actual_admissions
        FROM wanted LEFT JOIN stays USING (condition_id, day) GROUP BY ALL""",
    queries.segment_patients: f"""
        SELECT patient_id, age, count(*) AS admissions, {TOTAL_BILLING} AS total_billing
        FROM admission JOIN patient USING (patient_id) GROUP BY ALL""",
}


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
@pytest.mark.parametrize("query", KNOWN_COLUMNS, ids=lambda query: query.__name__)
def test_every_row_has_finite_prediction(spark, request, query, tables):
    location = request.getfixturevalue(tables)
    sql = KNOWN_COLUMNS[query]
    result_df = query(spark, location)
    known_columns = run_sql(sql, location).column_names
    assert_matches_sql(result_df.select(known_columns), sql, location)
    assert all(
        0 <= value < float("inf")
        for row in rows(result_df.drop(*known_columns))
        for value in row
    )


@pytest.mark.parametrize(
    ("query", "columns", "hindsight"),
    [
        (
            queries.predict_length_of_stay,
            ["admission_id", "predicted_days"],
            {"discharge_date": at(-1)},
        ),
        (
            queries.predict_billing,
            ["admission_id", "expected_bill"],
            {"billing_amount": Decimal(1)},
        ),
    ],
    ids=["stay", "bill"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, odd_folder, query, columns, hindsight
):
    tables = odd_tables.build_edge_case_tables()
    tables["admission"] = [
        row | hindsight if row["date_of_admission"] >= at() else row
        for row in tables["admission"]
    ]
    predictions = dict(rows(query(spark, write_tables(tmp_path, **tables)), *columns))
    assert predictions == pytest.approx(
        dict(rows(query(spark, odd_folder), *columns)), rel=1e-9
    )


def test_future_admissions_do_not_leak_into_readmission_risk(
    spark, tmp_path, odd_folder
):
    tables = odd_tables.build_edge_case_tables()
    tables["admission"] = [
        row for row in tables["admission"] if row["date_of_admission"] <= at(20)
    ]
    cutoff_risks = dict(
        rows(
            queries.predict_readmission(spark, write_tables(tmp_path, **tables)),
            "admission_id",
            "risk",
        )
    )
    full_history_risks = dict(
        rows(queries.predict_readmission(spark, odd_folder), "admission_id", "risk")
    )
    assert cutoff_risks == pytest.approx(
        {key: full_history_risks[key] for key in cutoff_risks}, rel=1e-9
    )
