"""Referential integrity checks and post-load validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    row_number,
    sort_array,
)
from pyspark.sql.types import StructType

from wardlight.operators.combine import create_empty_df, union_all
from wardlight.schema import FOREIGN_KEYS, STORED_TABLES, ForeignKey
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import Tables

ORPHAN_SAMPLE_SIZE = 5

_CHECK_KEY = ["table_name", "check_name"]
_REQUIRED_KEYS = [key for key in FOREIGN_KEYS if key.column not in key.child.optional]


def find_rows_without_parent(
    child: DataFrame, parent: DataFrame, join_key: str
) -> DataFrame:
    """Return the child rows whose ``join_key`` has no match in ``parent``. Null keys are ignored."""
    return child.filter(isnotnull(join_key)).join(
        parent.select(join_key), join_key, "anti"
    )


def find_orphans(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per child row and violated foreign key. Each check reads and shuffles two columns."""
    return union_all(
        find_rows_without_parent(
            tables[key.child.name], tables[key.parent.name], key.column
        ).selectExpr(
            f"'{key.child.name}' as child_table",
            f"{key.child.key} as child_id",
            f"'{key.column}' as key_column",
            f"{key.column} as missing_id",
        )
        for key in foreign_keys
    )


def verify_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report row counts for the eight tables, and orphan counts and sample ids for the six required foreign keys.

    If a table is missing, its row count check and any dependent checks fail with a null count; the rest still run.
    """
    existing = {
        table.name: tables[table.name]
        for table in STORED_TABLES
        if table.name in tables
    }
    checkable_keys = [
        key
        for key in _REQUIRED_KEYS
        if key.child.name in existing and key.parent.name in existing
    ]
    checks = [
        _build_check_struct(table.name, "row_count", table.name in existing)
        for table in STORED_TABLES
    ]
    checks += [
        _build_check_struct(key.child.name, key.column, key in checkable_keys)
        for key in _REQUIRED_KEYS
    ]

    if checkable_keys:
        orphans = materialize(
            find_orphans(existing, checkable_keys)
            .drop("missing_id")
            .toDF("table_name", "child_id", "check_name")
        )
    else:
        orphans = create_empty_df(
            spark,
            StructType.fromDDL("table_name string, child_id bigint, check_name string"),
        )
    table_rows = [
        df.selectExpr(f"'{name}' as table_name", "'row_count' as check_name")
        for name, df in existing.items()
    ]
    return (
        spark.range(1)
        .select(inline(array(checks)))
        .join(
            union_all([orphans, *table_rows]).groupBy(_CHECK_KEY).count(),
            _CHECK_KEY,
            "left",
        )
        .join(_sample_orphan_ids(orphans), _CHECK_KEY, "left")
        .selectExpr(
            *_CHECK_KEY,
            "if(can_run, coalesce(count, 0), null) as row_count",
            "can_run and (check_name = 'row_count' or count is null) as passed",
            "coalesce(sample_ids, array()) as sample_ids",
        )
    )


def _build_check_struct(table_name: str, check_name: str, can_run: bool) -> Column:
    return expr(
        f"struct('{table_name}' as table_name, '{check_name}' as check_name, {can_run} as can_run)"
    )


def _sample_orphan_ids(orphans: DataFrame) -> DataFrame:
    # Spark pushes the row_number limit below the shuffle, so each task shuffles at most five ids per check.
    row_num = row_number().over(Window.partitionBy(_CHECK_KEY).orderBy("child_id"))
    return (
        orphans.withColumn("place", row_num)
        .filter(col("place") <= ORPHAN_SAMPLE_SIZE)
        .groupBy(_CHECK_KEY)
        .agg(sort_array(collect_list("child_id")).alias("sample_ids"))
    )


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in ``results`` passed."""
    return results.filter("not passed").isEmpty()
