"""Helpers for creating, unioning and grouping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def composite_key(*columns: str) -> Column:
    """Pack the columns into a struct grouping key named ``key``, for an aggregation adjacent to a join on one of them.

    Grouping by the plain columns would reuse the join's partitioning, and by default Spark then leaves a hot
    join key in a single task. The struct key lets Spark split the hot key and shuffle the partial aggregates.
    """
    return struct(*columns).alias("key")
