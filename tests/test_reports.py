import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.support import at, create_df, rows, run_sql, stay
from wardlight.reports import clinical, estimates, queries, revenue
from wardlight.reports.readmissions import readmissions
from wardlight.sources.tables import read_table


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_readmission_window_is_720_hours(spark):
    times = [at(), at(30), at(60, hours=1), at(60, hours=1), at(92)]
    admission = create_df(
        spark,
        "admission",
        [stay(i, date_of_admission=time) for i, time in enumerate(times)],
    )
    result = readmissions(
        admission, create_df(spark, "patient", [(1, "Ann", 40, "Female", "A+")])
    ).collect()
    assert [(row.admission_id, row.days_since_last_admission) for row in result] == [
        (1, 30),
        (3, 0),
    ]


def test_tied_hospitals_share_rank_across_slices(spark, tiny_slices):
    bills = ["200", *["100"] * 40, "50"]
    admission = create_df(
        spark,
        "admission",
        [stay(key, bill, hospital_id=key) for key, bill in enumerate(bills)],
    )
    hospital = create_df(
        spark, "hospital", [(key, f"Hospital {key}") for key in range(len(bills))]
    )
    assert [
        row.revenue_rank
        for row in revenue.rank_hospitals(admission, hospital).collect()
    ] == [1, *[2] * 40, 42]


def test_insurers_above_average_compares_unrounded_means(spark):
    bills = {1: ["1.00", "1.00", "1.01"], 2: ["1.00"] * 3, 3: ["1.00"] * 5 + ["1.01"]}
    admission = create_df(
        spark,
        "admission",
        [stay(0, bill, insurance_id=key) for key in bills for bill in bills[key]],
    )
    insurer = create_df(
        spark, "insurance_provider", [(1, "Above"), (2, "Below"), (3, "Equal")]
    )
    assert rows(revenue.insurers_above_average(admission, insurer)) == [
        ("Above", 3, Decimal(1), Decimal(1))
    ]


def test_unrecognized_results_count_only_toward_total(spark):
    outcomes = clinical.outcomes_by_condition(
        create_df(
            spark,
            "test_result",
            [
                (1, 1, "Normal"),
                (2, 1, "Abnormal"),
                (3, 1, "abnormal"),
                (4, 9, "Abnormal"),
            ],
        ),
        create_df(spark, "admission", [stay(1)]),
        create_df(spark, "medical_condition", [(1, "Flu")]),
    )
    assert rows(outcomes) == [("Flu", 3, 1, 1, 0, Decimal("33.33"))]


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (queries.hospital_revenue_rank, lambda row: -row.total_revenue),
        (
            queries.readmissions_30_days,
            lambda row: (row.patient_id, row.date_of_admission.timestamp()),
        ),
        (queries.test_results_by_condition, lambda row: -row.abnormal_rate_percent),
        (queries.insurers_above_average, lambda row: -row.avg_bill),
        (queries.top_condition_hospital, lambda row: -row.total_billing),
    ],
)
def test_ranked_reports_are_sorted(spark, medium_folder, query, sort_key):
    keys = [sort_key(row) for row in query(spark, medium_folder).collect()]
    assert keys == sorted(keys)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT patient_id), count(DISTINCT doctor_id), count(DISTINCT hospital_id)
        FROM (SELECT *, strftime(date_of_admission, unnest(['%Y-%m', '%Y', 'all'])) AS period FROM admission)
        GROUP BY period"""
    result = queries.approx_distinct_counts(spark, folder)
    for estimate, expected in zip(
        rows(result), rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_billing_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    exact_sql = "SELECT admission_type, condition_id, list_sort(list(billing_amount)) FROM admission GROUP BY ALL"
    result = estimates.estimate_billing_quantiles(
        read_table(spark, folder, "admission").repartition(7)
    )
    for estimate, (*group, bills) in zip(
        rows(result), rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert estimate[:3] == (*group, len(bills))
        tolerance = 0.001 * len(bills) + 1
        for quantile, bill in zip(
            (0.25, 0.5, 0.75, 0.95, 0.99), estimate[3:], strict=True
        ):
            assert bill in bills
            assert (
                bisect_left(bills, bill) + 1 - tolerance
                <= quantile * len(bills)
                <= bisect_right(bills, bill) + tolerance
            )


def assert_frequent_cases_within_bounds(admission):
    counts = {
        row[:2]: row[2]
        for row in rows(admission.groupBy("hospital_id", "condition_id").count())
    }
    total = sum(counts.values())
    frequent_cases = {
        row[:2]: row[2:] for row in rows(estimates.estimate_frequent_cases(admission))
    }
    assert {pair for pair, count in counts.items() if count >= 0.001 * total} <= set(
        frequent_cases
    )
    for pair, (estimate, reported_total) in frequent_cases.items():
        assert counts[pair] >= 0.0005 * total >= abs(estimate - counts[pair])
        assert reported_total == total


def test_frequent_cases_are_within_error_bounds(spark, folder):
    assert_frequent_cases_within_bounds(read_table(spark, folder, "admission"))


@pytest.mark.parametrize("tasks", [1, 20])
def test_frequent_cases_are_retained_when_followed_by_rare_keys(spark, tasks):
    hospital_id_expr = "if(id < 50000, id div 500, -id) as hospital_id"
    assert_frequent_cases_within_bounds(
        spark.range(0, 500_000, 1, tasks).selectExpr(
            hospital_id_expr, "1L as condition_id"
        )
    )


def test_audit_sample_has_exact_size_and_is_uniform_and_deterministic(spark, folder):
    admission = read_table(spark, folder, "admission")
    sample = rows(queries.sample_audit_admissions(spark, folder))
    assert sample == rows(estimates.draw_audit_sample(admission.repartition(5)))
    assert not sample or sample != rows(estimates.draw_audit_sample(admission, seed=1))

    weights = {row[:3]: row[3] for row in sample}
    stays_by_hospital = defaultdict(list)
    for row in rows(admission, "admission_id", "hospital_id", "billing_amount"):
        stays_by_hospital[row[1]].append(row)
    for stays in stays_by_hospital.values():
        sample_size = math.ceil(len(stays) / 50)
        assert [weights[row] for row in stays if row in weights] == [
            len(stays) / sample_size
        ] * sample_size
        for sorted_stays in (stays, sorted(stays, key=lambda row: row[2])):
            first_half_count = sum(
                row in weights for row in sorted_stays[: len(stays) // 2]
            )
            assert (
                abs(first_half_count - sample_size / 2)
                <= 3 * math.sqrt(sample_size) + 1
            )
