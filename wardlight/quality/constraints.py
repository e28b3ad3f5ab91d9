"""Not-null, uniqueness and check constraints for the star schema, the stored tables and change records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit

from wardlight.operators.combine import composite_key, union_all
from wardlight.quality.integrity import find_rows_without_parent
from wardlight.schema import ADMISSION, PARENT_TABLES, STORED_TABLES, VALUE_CHECKS
from wardlight.sources.tables import Tables
from wardlight.warehouse.changes import IS_DELETE, IS_UPSERT
from wardlight.warehouse.star import DIMENSIONS, FACT, STAR_KEYS

# Maps (column, test name) to the SQL condition under which a row fails the test.
RowTests = Mapping[tuple[str, str], str]


def _build_not_null_tests(columns: Sequence[str]) -> dict[tuple[str, str], str]:
    return {(column, "not_null"): f"{column} is null" for column in columns}


def run_tests(
    model: str, df: DataFrame, unique_column: str, row_tests: RowTests
) -> DataFrame:
    """Test ``unique_column`` for uniqueness and each row against ``row_tests`` in a single pass.

    ``failures`` counts failing rows or, for the uniqueness test, the non-null values that have duplicates.
    """
    counts_by_value = df.groupBy(composite_key(unique_column)).agg(
        count(unique_column).alias("copies"),
        *(
            expr(f"count_if({predicate}) as failures_{index}")
            for index, predicate in enumerate(row_tests.values())
        ),
    )
    failure_exprs = {
        test: f"coalesce(sum(failures_{index}), 0)"
        for index, test in enumerate(row_tests)
    }
    failure_exprs[unique_column, "unique"] = "count_if(copies > 1)"
    results = [
        expr(
            f"struct('{column}' as column_name, '{test}' as test_name, {count_expr} as failures)"
        )
        for (column, test), count_expr in failure_exprs.items()
    ]
    return (
        counts_by_value.agg(array(results).alias("results"))
        .select(lit(model).alias("model"), inline("results"))
        .selectExpr("*", "failures = 0 as passed")
    )


def check_star(star: Tables) -> DataFrame:
    """Run the star schema's 17 key tests. The fact key is not unique if an admission has multiple test results."""
    keys = {name: STAR_KEYS[table.key] for name, table in DIMENSIONS.items()}
    results = [
        run_tests(name, star[name], key, _build_not_null_tests([key]))
        for name, key in keys.items()
    ]
    results.append(
        run_tests(
            FACT,
            star[FACT],
            "admission_key",
            _build_not_null_tests(["admission_key", *keys.values()]),
        )
    )
    return union_all(results)


def check_tables(tables: Tables) -> DataFrame:
    """Test the primary key, unique, not-null and check constraints of each stored table."""
    results = []
    for table in STORED_TABLES:
        value_tests = {
            (column, "check"): f"not ({rule})"
            for column, rule in VALUE_CHECKS.items()
            if column in table.types
        }
        df = tables[table.name]
        results.append(
            run_tests(
                table.name,
                df,
                table.key,
                _build_not_null_tests([table.key, *table.required]) | value_tests,
            )
        )
        results += [run_tests(table.name, df, column, {}) for column in table.unique]
    return union_all(results)


def change_violations(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per change record and column that violates an admission constraint. Deletes always pass."""
    rules = [
        ("op", "unknown_op", f"not ({IS_UPSERT} or {IS_DELETE})"),
        (
            "billing_amount",
            "not_positive",
            f"{IS_UPSERT} and not ({VALUE_CHECKS['billing_amount']})",
        ),
        *(
            (column, "null", f"{IS_UPSERT} and {column} is null")
            for column in ADMISSION.required
        ),
    ]
    checks = [
        expr(
            f"struct('{column}' as column_name, '{violation}' as violation, {predicate} as is_broken)"
        )
        for column, violation, predicate in rules
    ]
    value_violations = (
        changes.select("change_id", inline(array(checks)))
        .filter("is_broken")
        .drop("is_broken")
    )
    foreign_key_violations = [
        find_rows_without_parent(
            changes.filter(IS_UPSERT), tables[parent.name], parent.key
        ).selectExpr(
            "change_id", f"'{parent.key}' as column_name", "'no_parent' as violation"
        )
        for parent in PARENT_TABLES
    ]
    return union_all([value_violations, *foreign_key_violations]).distinct()


def split_changes(
    changes: DataFrame, violations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the change records and split them into valid and invalid records."""
    deduplicated = changes.distinct()
    return deduplicated.join(violations, "change_id", "anti"), deduplicated.join(
        violations, "change_id", "semi"
    )
