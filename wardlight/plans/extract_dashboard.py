"""Pipeline that builds all dashboard data from CSV extracts with varying headers and publishes it atomically."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlight.dashboard import extracts, figures, filters, refresh
from wardlight.dashboard.filters import Selection
from wardlight.dashboard.imputation import impute_categories
from wardlight.operators.combine import union_all
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize, temporary_tables
from wardlight.sources.store import Snapshot, Store

SELECTION_PANELS = "selection_panels"


def publish_dashboard_from_extracts(
    lines: DataFrame,
    store: Store,
    selection: Selection = Selection(),
    saved_selections: DataFrame | None = None,
    insurers_to_impute: DataFrame | None = None,
) -> Snapshot:
    """Conform the extracts in ``lines`` and publish the dashboard data along with the rejected input.

    - ``filter_options`` and ``date_bounds`` are computed from the unfiltered records.
    - ``refresh.OUTPUTS`` and the CSV export are filtered by ``selection``.
    - ``SELECTION_PANELS`` holds the panels and a ``headline`` row for each of the ``saved_selections``.
    - ``malformed_lines``, ``invalid_date_lines`` and ``undated_files`` report the rejected input.

    If ``insurers_to_impute`` is given, missing insurers and conditions are randomly imputed and flagged before
    any filter is applied.
    """
    draft = store.draft()
    with temporary_tables(store.spark):
        layouts = extracts.infer_file_layouts(lines)
        parsed_lines = extracts.split_lines(lines, layouts)
        typed_lines = materialize(extracts.cast_lines(parsed_lines))
        records = extracts.to_dashboard_records(typed_lines)
        if extracts.get_dated_files(layouts).filter("has_discharge").isEmpty():
            records = records.drop("discharge_date")
        if insurers_to_impute:
            records = materialize(
                impute_categories(records, insurers_to_impute, row_key="line_id")
            )

        def write_saved_selections() -> None:
            draft.drop(SELECTION_PANELS)
            if saved_selections:
                draft.replace(
                    SELECTION_PANELS, _build_selection_panels(records, saved_selections)
                )

        tables = {
            "malformed_lines": extracts.malformed_lines(parsed_lines),
            "invalid_date_lines": extracts.invalid_date_lines(typed_lines),
            "undated_files": extracts.undated_files(layouts),
            "filter_options": filters.get_record_filter_options(records),
            "date_bounds": filters.date_bounds(records),
        }
        filtered_records = selection.apply(records)
        writes = [
            partial(write, draft, filtered_records)
            for write in (refresh.write_outputs, refresh.write_export)
        ]
        run_concurrently(
            store.spark,
            [partial(draft.replace_all, tables), write_saved_selections, *writes],
        )
    return refresh.archive_previous_exports(draft.publish())


def _build_selection_panels(records: DataFrame, selections: DataFrame) -> DataFrame:
    records_with_count = records.withColumn("records", lit(1))
    matches = filters.match_filters(
        records_with_count, selections, filters.date_bounds(records)
    )
    kpis = figures.compute_kpis_by_group(
        selections.select("filter_id"), matches
    ).selectExpr(
        *("filter_id", "'headline' as panel", "'all' as label", "1 as place"),
        *(
            "admissions as records",
            "total_revenue as revenue",
            "doctors",
            "hospitals",
            "avg_stay_days",
        ),
    )
    return union_all([figures.panels(matches, "filter_id"), kpis])
