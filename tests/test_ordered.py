"""``with_window_columns`` must match native window functions regardless of how groups are sliced."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, rows, settings
from wardlight.operators import ordered
from wardlight.operators.ordered import (
    SLICE_ROWS_SETTING,
    with_window_columns,
    with_slices,
)

ORDER_COLUMNS = ["label", "id"]


@pytest.fixture
def skewed(spark):
    """Return data skewed on key 0 (a third of the rows) and null, with tied labels spanning the Unicode range."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "case when id % 3 = 0 then 0 when id % 7 = 0 then null else id % 200 end as key",
        "array('a', 'a', 'B', '\"', 'é', '～', '😀')[pmod(hash(id), 7)] as label",
        "if(id % 5 = 0, null, pmod(hash(id, 1), 100) - 50) as amount",
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole"])
@pytest.mark.parametrize("slice_rows", ["8", "100", "1000000"])
def test_matches_native_window_functions(spark, skewed, keys, slice_rows):
    partition_clause = "partition by key" if keys else ""
    window = f"{partition_clause} order by label, id"
    preceding_window = f"{window} rows between unbounded preceding and 1 preceding"
    cases = {
        f"row_number() over ({window})": ordered.row_number(),
        f"lag(id) over ({window})": ordered.lag("id"),
        f"lead(id) over ({window})": ordered.lead("id"),
        f"coalesce(sum(amount) over ({window}), 0)": ordered.running_sum("amount"),
        f"coalesce(sum(amount) over ({preceding_window}), 0)": ordered.running_sum(
            "amount", include_own=False
        ),
        f"max(amount) over ({preceding_window})": ordered.running_max(
            "amount", include_own=False
        ),
        f"coalesce(sum(amount) over ({partition_clause}), 0)": ordered.group_sum(
            "amount"
        ),
    }
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        result_df = with_window_columns(
            skewed,
            keys,
            ORDER_COLUMNS,
            {f"m{index}": measure for index, measure in enumerate(cases.values())},
        )
    assert rows(result_df) == rows(skewed.selectExpr("*", *cases))


def test_step_can_reference_columns_from_previous_step(skewed, tiny_slices):
    result_df = with_window_columns(
        skewed,
        ["key"],
        ORDER_COLUMNS,
        {"n": ordered.row_number()},
        {"triangle": ordered.running_sum("n")},
    )
    assert rows(
        result_df.selectExpr("count(*)", "every(2 * triangle = n * (n + 1))")
    ) == [(3000, True)]


def test_hot_key_with_tied_timestamps_is_sliced_evenly(spark):
    stays_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key", "0 as instant"
    )
    with settings(spark, {SLICE_ROWS_SETTING: "2000"}):
        slice_sizes_df = (
            with_slices(stays_df, ["key"], ["instant", "id"], "slice")
            .groupBy("key", "slice")
            .count()
        )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 6000
    assert slice_sizes_df.filter("key != 0 and slice != 0").isEmpty()


def test_slice_size_grows_to_limit_slice_count(spark, monkeypatch, tiny_slices):
    monkeypatch.setattr(ordered, "_MAX_SLICES", 50)
    assert (
        30
        < with_slices(spark.range(100_000), [], ["id"], "slice")
        .select("slice")
        .distinct()
        .count()
        < 70
    )


def test_plan_has_single_shuffle_without_large_groups(skewed):
    plan = get_executed_plan(
        with_window_columns(skewed, ["key"], ORDER_COLUMNS, {"n": ordered.row_number()})
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
