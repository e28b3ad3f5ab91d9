"""Random imputation of missing categorical values. Imputed values are synthetic, so each one is flagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    nullifzero,
    pmod,
    when,
    xxhash64,
)

from wardlight.operators.combine import union_all
from wardlight.operators.lookup import lookup_join
from wardlight.operators.ordered import row_number, with_window_columns
from wardlight.schema import TEST_OUTCOMES


def _random_index_if_missing(
    column: str, row_key: str, num_choices: Column | int, seed: int
) -> Column:
    """Return a hash-based index in ``[0, num_choices)`` if the column is null or empty, otherwise null."""
    is_missing = expr(f"coalesce({column}, '') = ''")
    return when(
        is_missing, pmod(xxhash64(lit(f"{seed}/{column}"), row_key), num_choices)
    )


def impute_categories(
    df: DataFrame, insurer: DataFrame, row_key: str = "source_row", seed: int = 0
) -> DataFrame:
    """Impute ``insurance_provider`` from the insurer table and ``medical_condition`` from the test outcomes.

    A column missing from the input is imputed for every row. Sampling is uniform and depends only on the seed and
    ``row_key``, so task retries are deterministic. No insurers are imputed if the insurer table is empty.
    """
    missing_columns = [
        column
        for column in ("insurance_provider", "medical_condition")
        if column not in df.columns
    ]
    insurer_names = insurer.select("provider_name").distinct()
    ranked_insurers = with_window_columns(
        insurer_names, [], ["provider_name"], {"place": row_number()}
    )
    insurer_lookup = ranked_insurers.selectExpr(
        "place - 1 as insurer_draw", "provider_name as drawn_insurer"
    )
    num_insurers = nullifzero(lit(insurer_names.count()))
    index_columns = {
        "insurer_draw": _random_index_if_missing(
            "insurance_provider", row_key, num_insurers, seed
        ),
        "condition_draw": _random_index_if_missing(
            "medical_condition", row_key, len(TEST_OUTCOMES), seed
        ).cast("int"),
    }
    indexed = df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    ).withColumns(index_columns)
    needs_insurer = isnotnull("insurer_draw")
    imputed_columns = {
        "insurance_provider": coalesce("drawn_insurer", "insurance_provider"),
        "medical_condition": expr(
            f"coalesce(get(array{TEST_OUTCOMES}, condition_draw), medical_condition)"
        ),
        "insurer_filled": needs_insurer,
        "condition_filled": isnotnull("condition_draw"),
    }
    parts = [
        indexed.filter(~needs_insurer),
        lookup_join(
            indexed.filter(needs_insurer), insurer_lookup, "insurer_draw", "inner"
        ),
    ]
    return (
        union_all(parts)
        .withColumns(imputed_columns)
        .drop(*index_columns, "drawn_insurer")
    )
