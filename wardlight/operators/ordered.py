"""Skew-resistant window functions for groups of any size.

A standard window sends a whole group to one task, which fails on skewed keys such as a placeholder patient
or the largest hospital, and on global row numbering. ``with_window_columns`` gives the same results in three
steps:

1. Take a bounded sample to detect large groups and split each into consecutive ranges, called slices.
2. Apply a standard window within each slice. A small group is a single slice.
3. Aggregate each slice of a large group into one row, then combine each row's partial result with the
   aggregates of the group's other slices.

Sampling affects only load balancing, never the result. If there are no large groups, the plan is a
standard window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardlight.session import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.wardlight.sliceRows"
_DEFAULT_SLICE_ROWS = 16_384

# The slice count is capped at a few per shuffle task, clamped to these limits; past the cap, slices exceed the
# configured size. This bounds the sample, the boundaries and the broadcast aggregates regardless of input size.
_SLICES_PER_TASK = 4
_MIN_SLICES, _MAX_SLICES = 1024, 32_768
_SAMPLES_PER_SLICE = 8

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice and then combined."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec, include_own: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def lag(column: str | Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a group's first row. Wrap nullable columns in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lag(column).over(window),
        lambda order: max_by(column, order),
        lambda summary, window: F.lag(summary).over(window),
        coalesce,
    )


def lead(column: str | Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for a group's last row. Wrap nullable columns in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lead(column).over(window),
        lambda order: min_by(column, order),
        lambda summary, window: F.lead(summary).over(window),
        coalesce,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda order: count("*"),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        _add_carry,
    )


def running_sum(column: str | Column, include_own: bool = True) -> SlicedWindowFunction:
    """Return the cumulative sum within the group, or 0 if the frame is empty."""
    return SlicedWindowFunction(
        lambda window: coalesce(
            F.sum(column).over(_preceding_frame(window, include_own)), lit(0)
        ),
        lambda order: F.sum(column),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        _add_carry,
    )


def running_max(column: str | Column, include_own: bool = True) -> SlicedWindowFunction:
    """Return the cumulative maximum within the group, ignoring nulls."""
    return SlicedWindowFunction(
        lambda window: F.max(column).over(_preceding_frame(window, include_own)),
        lambda order: F.max(column),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        greatest,
    )


def group_sum(column: str | Column) -> SlicedWindowFunction:
    """Return the sum over the whole group."""
    return SlicedWindowFunction(
        lambda window: coalesce(F.sum(column).over(_unbounded_frame(window)), lit(0)),
        lambda order: F.sum(column),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda own, carried: coalesce(carried, own),
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, SlicedWindowFunction],
    sliced_by: str | None = None,
) -> DataFrame:
    """Add window columns, partitioning by ``keys`` and sorting by ``order`` ascending.

    Each step maps new column names to window functions and may reference columns from earlier steps; all
    steps share one shuffle. If ``keys`` is empty, the whole input is one group. The ``order`` columns must
    be non-null and together should uniquely identify a row within its group.

    ``rows`` is read more than once, so materialize it if it is expensive. Do the same after a join on
    ``keys``, or the window would inherit the join's partitioning, which keeps each group in one partition.
    If ``rows`` has a column from ``with_slices`` for the same keys and order, pass its name as ``sliced_by``
    to skip sampling.
    """
    boundaries = None if sliced_by else _find_slice_boundaries(rows, keys, order)
    if not sliced_by:
        rows = _assign_slice_numbers(rows, keys, order, boundaries, _SLICE)
    apply_window = (
        _apply_window_across_slices
        if sliced_by or boundaries
        else _apply_window_within_slices
    )
    for measures in steps:
        rows = apply_window(rows, keys, order, measures, sliced_by or _SLICE)
    return rows.drop(_SLICE)


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a slice number column: 0 for small groups, increasing from 1 in sort order for large groups.

    Slice numbers remain valid for any subset of the rows and after being written to storage.
    """
    return _assign_slice_numbers(
        rows, keys, order, _find_slice_boundaries(rows, keys, order), name
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_group_hash(keys).alias("_group"), *order)


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[dict]:
    """Sample the input and return the slice boundaries of large groups in ascending order."""
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
    )
    max_slices = min(
        _MAX_SLICES,
        max(_MIN_SLICES, _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
    )
    point_json = to_json(_point(keys, order), {"timeZone": "UTC"})

    def sample_points(fraction: float) -> DataFrame:
        return (
            rows.select(*keys, *order)
            .sample(min(fraction, 1.0), seed=0)
            .select(point_json)
        )

    # The probe stops after the first few million rows. Larger inputs are counted and then sampled in one full pass.
    probe_size = min(_MIN_SLICES, max_slices) * _SAMPLES_PER_SLICE
    sample = sample_points(_SAMPLES_PER_SLICE / rows_per_slice).take(probe_size)
    if len(sample) == probe_size:
        sample = sample_points(
            _SAMPLES_PER_SLICE / max(rows_per_slice, rows.count() / max_slices)
        ).collect()
    points = sorted(
        (json.loads(row[0]) for row in sample), key=lambda point: list(point.values())
    )
    return [
        boundary
        for _, group in groupby(points, key=lambda point: point["_group"])
        for boundary in list(group)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]


def _assign_slice_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: list[dict],
    name: str,
) -> DataFrame:
    """Add a slice number: 1 plus the count of boundaries at or before the row, or 0 if its group has none."""
    if keys and not boundaries:
        return rows.withColumn(name, lit(0))
    is_sliced = (
        _group_hash(keys).isin({boundary["_group"] for boundary in boundaries})
        if keys
        else lit(True)
    )
    search_df = rows.withColumns(
        {"_point": _point(keys, order), "_branch": when(is_sliced, 0)}
    )
    point_array_type = ArrayType(search_df.schema["_point"].dataType)
    # Binary search with one projection per tree level, so that it stays in whole-stage codegen.
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(json.dumps(boundaries[2**level - 1 :: 2 ** (level + 1)])),
            point_array_type,
        )
        goes_right = when(get(pivots, "_branch") <= col("_point"), 1).otherwise(0)
        search_df = search_df.withColumn("_branch", expr("2 * _branch") + goes_right)
    # Exploding a one-element array blocks predicate pushdown, which would duplicate the search expressions.
    return search_df.selectExpr(
        "*", f"explode(array(coalesce(_branch + 1, 0))) as {name}"
    ).drop("_point", "_branch")


def _apply_window_within_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, SlicedWindowFunction],
    slices: str,
) -> DataFrame:
    window = Window.partitionBy(*keys, slices).orderBy(*order)
    return rows.withColumns(
        {name: measure.within_slice(window) for name, measure in measures.items()}
    )


def _apply_window_across_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, SlicedWindowFunction],
    slices: str,
) -> DataFrame:
    slice_key = [*keys, slices]
    summary_df = (
        rows.filter(f"{slices} > 0")
        .groupBy(slice_key)
        .agg(
            *(
                measure.summarize_slice(struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    # One row per slice of a large group, so the boundary count limits the size of this window and the broadcast below.
    summary_window = Window.partitionBy(*keys).orderBy(slices)
    carry_df = summary_df.withColumns(
        {
            name: measure.across_slices(name, summary_window)
            for name, measure in measures.items()
        }
    )
    carry_df = carry_df.toDF(*(f"_carried_{column}" for column in carry_df.columns))
    join_condition = expr(
        " and ".join(f"{column} <=> _carried_{column}" for column in slice_key)
    )
    combined_cols = {
        name: measure.combine(col(name), col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    return (
        _apply_window_within_slices(rows, keys, order, measures, slices)
        .join(broadcast(carry_df), join_condition, "left")
        .withColumns(combined_cols)
        .drop(*carry_df.columns)
    )
