"""Test the physical plan properties that queries need to scale to large, skewed tables."""

import re

import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.support import (
    create_arrow_table,
    get_executed_plan,
    create_df,
    settings,
    stay,
)
from wardlight.dashboard import figures
from wardlight.dashboard import queries as dashboard
from wardlight.dashboard.filters import DEFAULT_FILTER
from wardlight.ingest import load
from wardlight.ingest import queries as ingest
from wardlight.networks import care
from wardlight.quality import queries as quality
from wardlight.reports import queries as reports
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import open_tables, read_table, read_tables
from wardlight.warehouse import rollups, star

# Disable automatic broadcast joins and make AQE treat every partition as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def two_file_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("two_files")
    for name, records in odd_tables.build_edge_case_tables().items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                create_arrow_table(name, records[part::2]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (
            dashboard.dashboard_dataset,
            {"admission_id", "patient_key", "doctor_key", "hospital_key"},
        ),
        (dashboard.dashboard_kpis, {"facet"}),
        (ingest.resolve_keys, {"patient_name", "doctor_name", "hospital_name"}),
        (quality.check_star_schema, {"admission_id"}),
        (
            quality.orphan_keys,
            {"admission_id", "patient_id", "doctor_id", "hospital_id"},
        ),
        (reports.readmissions_30_days, {"patient_id"}),
        (reports.hospital_scorecard, {"patient_id"}),
        (reports.test_results_by_condition, {"admission_id"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_hot_key_joins_use_skew_join_optimization(
    spark, two_file_folder, tiny_slices, query, hot_keys
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(query(spark, two_file_folder))
    assert hot_keys <= set(
        re.findall(r"Join\(skew=true\) \[(?:coalesce\()?(\w+)#", plan)
    )
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


def test_load_lookups_use_skew_join_optimization(
    spark, store, two_file_folder, monkeypatch
):
    plans = []

    def capture_plan(df):
        if "admission_id" in df.columns:
            plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(load, "materialize", capture_plan)
    with settings(spark, LARGE_SCALE_CONF):
        load.load_delivery(read_table(spark, two_file_folder, "raw_admissions"), store)
    assert {"patient_name", "doctor_name", "hospital_name"} <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", plans[0])
    )


def test_dashboard_kpis_do_not_join_names_to_admissions(spark, two_file_folder):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(dashboard.dashboard_kpis(spark, two_file_folder))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan)) == {
        "admission_id",
        "facet",
        "filter_id",
    }
    assert "_name" not in plan


def test_hospital_and_doctor_panels_apply_limit_before_shuffle(spark, small_folder):
    records_df = dashboard.dashboard_dataset(spark, small_folder).selectExpr(
        "*", "1 as records"
    )
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(figures.panels(records_df))
    )


def test_timeline_between_joins_is_still_partitioned_by_slice(
    spark, two_file_folder, tiny_slices
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            care.build_handover_edges(
                *read_tables(spark, two_file_folder, "admission", "patient", "doctor")
            )
        )
    main_branch = plan.partition("BroadcastQueryStage")[0]
    assert re.search(
        r"Exchange hashpartitioning\(patient_id#\w+, timeline_slice#", main_branch
    )


def test_fact_table_shuffles_admissions_once(spark, two_file_folder):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            star.fact_admissions(open_tables(spark, two_file_folder))
        )
    assert re.search(r"ReusedExchange \[admission_id#\w+, patient_id#", plan)


def test_dashboard_filter_is_pushed_down_to_scan(spark, small_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            DEFAULT_FILTER.apply(dashboard.dashboard_dataset(spark, small_folder))
        )
    assert "GreaterThanOrEqual(date_of_admission,2023-01-01" in plan


def test_readmissions_query_prunes_unused_columns(spark, small_folder):
    plan = get_executed_plan(reports.readmissions_30_days(spark, small_folder))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "admission_id:bigint,patient_id:bigint,date_of_admission:timestamp",
        "patient_id:bigint,name:string",
    }


def test_top_doctors_query_applies_limit_before_shuffle(spark, small_folder):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(reports.top_doctors_per_hospital(spark, small_folder)),
    )


def test_cube_does_not_shuffle_by_patient_after_expansion(spark, small_folder):
    plan = get_executed_plan(
        rollups.billing_cube(read_table(spark, small_folder, "admission"))
    )
    after_expansion = plan.partition("Generate")[0]
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", after_expansion)) == {
        "admission_year"
    }


@pytest.mark.parametrize(("stays", "tasks"), [(60_000, 2), (190_000, 4)])
def test_cube_partition_count_scales_with_input_size(spark, stays, tasks):
    admission_df = (
        spark.range(stays)
        .toDF("patient_id")
        .crossJoin(create_df(spark, "admission", [stay(1)]).drop("patient_id"))
    )
    cube_df = rollups.billing_cube(admission_df)
    assert re.search(
        rf"hashpartitioning\(patient_id#\w+, {tasks}\), REPARTITION_BY_NUM",
        get_executed_plan(cube_df),
    )
    assert [row.patients for row in cube_df.collect()] == [stays] * 16
