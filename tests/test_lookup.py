from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_executed_plan, rows, settings
from wardlight.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    lookup_join_with_skew_detection,
)

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    key_expr = "case when id % 3 = 0 then 0 when id > 9 then id end as key"
    return spark.range(6000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = skewed.filter("key % 2 = 0").groupBy("key").count()
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        assert rows(lookup_join(skewed, lookup_df, "key", how, uses="count")) == rows(
            skewed.join(lookup_df, "key", how)
        )


def test_hot_key_is_spread_across_partitions(spark, skewed):
    with settings(spark, {BROADCAST_BYTES_SETTING: "100", **NO_AUTO_BROADCAST_CONF}):
        joined_df = lookup_join(
            skewed, skewed.groupBy("key").count(), "key", uses="count"
        )
        partitioned_rows = rows(joined_df.select("key", spark_partition_id()))
    assert len({partition_id for key, partition_id in partitioned_rows if key == 0}) > 3


def test_null_keys_are_spread_across_partitions(spark):
    facts_df = spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, null, id) as key"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100", **NO_AUTO_BROADCAST_CONF}):
        joined_df = lookup_join(
            facts_df, facts_df.dropna().groupBy("key").count(), "key", uses="count"
        )
        partitioned_rows = rows(joined_df.select("key", spark_partition_id()))
    nulls_per_partition = Counter(
        partition_id for key, partition_id in partitioned_rows if key is None
    )
    assert nulls_per_partition.total() == 2000
    assert max(nulls_per_partition.values()) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_with_skew_detection_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(8000).selectExpr(
        "nullif(id div 2 * 2, 12) as key", "id as payload"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        assert rows(
            lookup_join_with_skew_detection(skewed, lookup_df, "key", how)
        ) == rows(skewed.join(lookup_df, "key", how))


def test_skew_detection_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, {BROADCAST_BYTES_SETTING: "100", **NO_AUTO_BROADCAST_CONF}):
        joined_df = lookup_join_with_skew_detection(
            skewed, spark.range(6000).toDF("key"), "key", "inner"
        )
        partitioned_rows = rows(joined_df.select("key", spark_partition_id()))
    assert (
        max(
            Counter(
                partition_id for key, partition_id in partitioned_rows if key == 0
            ).values()
        )
        < 1000
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_depends_on_in_memory_size(spark, skewed, length, is_broadcast):
    lookup_df = spark.range(5).selectExpr(
        "id as key", f"array(struct(repeat('x', {length}) as text)) as payload"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000", **NO_AUTO_BROADCAST_CONF}):
        assert (
            "Broadcast" in get_executed_plan(lookup_join(skewed, lookup_df, "key"))
        ) == is_broadcast
