"""Publish the dashboard outputs and the CSV export for a single filter."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from wardlight.dashboard import dataset, distributions, figures
from wardlight.dashboard.filters import FILTER_COLUMNS, Selection
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.scratch import materialize, temporary_tables
from wardlight.sources.store import Draft, Snapshot, Store

EXPORT = "export"
EXPORT_ARCHIVE_DIR = "_earlier_exports"
LATEST_RECORDS = "latest_records"

CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "headline_figures": figures.headline_figures,
    "panels": figures.panels,
    "condition_hierarchy": figures.condition_hierarchy,
    "revenue_trend": figures.revenue_trend,
    "billing_box_stats": distributions.box_statistics,
    "age_histogram": distributions.age_histogram,
}
OUTPUTS = (*CHARTS, LATEST_RECORDS)

_CHART_COLUMNS = {
    *FILTER_COLUMNS.values(),
    *(
        "doctor_key",
        "hospital_key",
        "date_of_admission",
        "discharge_date",
        "billing_amount",
    ),
    *("age", "gender", "blood_type"),
}


def refresh(records: DataFrame, selection: Selection, store: Store) -> Snapshot:
    """Publish all ``OUTPUTS`` in a single snapshot."""
    draft = store.draft()
    write_outputs(draft, selection.apply(records))
    return draft.publish()


def write_outputs(draft: Draft, selected: DataFrame) -> None:
    """Write all ``OUTPUTS`` to a draft.

    The charts share one temporary table containing only the columns they need. It also provides the cutoff timestamp
    for the latest records, so full rows are read only from that timestamp onward.
    """

    def write_chart(name: str) -> None:
        draft.replace(name, CHARTS[name](chart_data.withColumn("records", lit(1))))

    def write_latest_records() -> None:
        latest_dates = (
            chart_data.select("date_of_admission")
            .orderBy(desc("date_of_admission"))
            .limit(dataset.LATEST_RECORDS_LIMIT)
        )
        cutoff_micros = (
            latest_dates.agg(unix_micros(F.min("date_of_admission"))).first()[0] or 0
        )
        recent_records = selected.filter(
            col("date_of_admission") >= timestamp_micros(lit(cutoff_micros))
        )
        draft.replace(LATEST_RECORDS, dataset.latest(recent_records))

    with temporary_tables(draft.spark):
        chart_data = materialize(
            selected.select(
                [column for column in selected.columns if column in _CHART_COLUMNS]
            )
        )
        run_concurrently(
            draft.spark,
            [write_latest_records, *(partial(write_chart, name) for name in CHARTS)],
        )


def export_csv(records: DataFrame, selection: Selection, store: Store) -> Snapshot:
    """Publish the filtered records as CSV files, replacing any previous export.

    Afterwards, ``<store>/export`` contains only the new files. Use ``snapshot.paths(EXPORT)`` to get their directory
    and ``snapshot[EXPORT]`` to read them back.
    """
    draft = store.draft()
    write_export(draft, selection.apply(records))
    return archive_previous_exports(draft.publish())


def write_export(draft: Draft, selected: DataFrame) -> None:
    draft.replace(EXPORT, selected, file_format="csv")


def archive_previous_exports(snapshot: Snapshot) -> Snapshot:
    """Move previous and incomplete exports to ``EXPORT_ARCHIVE_DIR``, because external readers ignore manifests."""
    store = snapshot.store
    for path in store.unused_folders(snapshot.version):
        *_, table, folder = path.split("/")
        if table == EXPORT:
            files.move(store.spark, path, f"{store.root}/{EXPORT_ARCHIVE_DIR}/{folder}")
    return snapshot
