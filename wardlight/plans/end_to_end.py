"""Resumable end-to-end pipeline from the raw CSV to the dashboard KPIs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from wardlight.dashboard.figures import headline_figures
from wardlight.dashboard.filters import date_bounds
from wardlight.ingest.cleaning import TextRules
from wardlight.ingest.load import replace_from_csv
from wardlight.quality.constraints import check_star
from wardlight.quality.integrity import verify_tables
from wardlight.schema import STORED_TABLES
from wardlight.sources.scratch import temporary_tables
from wardlight.sources.store import Draft, Snapshot, Store
from wardlight.sources.tables import fingerprint_files
from wardlight.warehouse.star import DIMENSIONS, FACT, write_star

log = logging.getLogger(__name__)

LOAD_CHECKS = "load_checks"
KEY_TESTS = "key_tests"
SUMMARY = "dashboard_summary"

_PROGRESS_NOTE = "end_to_end"


def csv_to_dashboard(
    csv_path: str, store: Store, rules: TextRules = TextRules()
) -> Snapshot:
    """Load the CSV, validate the load, build the star schema, test its keys and compute the ``SUMMARY`` KPIs.

    Each stage reads the output of upstream stages and publishes its own tables, recording the input fingerprint
    and the revisions of all tables that it read and wrote. On restart, a stage is skipped only if those are
    unchanged. Failed checks are stored and logged, but do not stop the run.
    """
    input_fingerprint = f"{fingerprint_files(store.spark, [csv_path])} {rules}"
    base_tables = [table.name for table in STORED_TABLES]
    star_tables = [*DIMENSIONS, FACT]
    stages: dict[str, tuple[Callable[[Draft], object], list[str]]] = {
        "load": (partial(replace_from_csv, path=csv_path, rules=rules), base_tables),
        "check_load": (_validate_load, [*base_tables, LOAD_CHECKS]),
        "build_star": (_build_star_schema, [*base_tables, *star_tables]),
        "test_keys": (_validate_keys, [*star_tables, KEY_TESTS]),
        "summarize": (_build_summary, [FACT, SUMMARY]),
    }
    for name, (run_stage, tables) in stages.items():
        draft = store.draft()
        progress = draft.notes.setdefault(_PROGRESS_NOTE, {})
        if progress.get(name) == [input_fingerprint, draft.revisions(tables)]:
            log.info("Stage %s is already done", name)
            continue
        with temporary_tables(store.spark):
            run_stage(draft)
        progress[name] = [input_fingerprint, draft.revisions(tables)]
        draft.publish()
    return store.snapshot()


def _validate_load(draft: Draft) -> None:
    _write_check_results(draft, LOAD_CHECKS, verify_tables(draft.spark, draft))


def _build_star_schema(draft: Draft) -> None:
    write_star(draft, draft)


def _validate_keys(draft: Draft) -> None:
    _write_check_results(draft, KEY_TESTS, check_star(draft))


def _build_summary(draft: Draft) -> None:
    fact = draft[FACT]
    bounds = date_bounds(fact).select(struct("*")).scalar()
    summary = headline_figures(fact.withColumn("records", lit(1)))
    draft.replace(
        SUMMARY,
        summary.withColumn("bounds", bounds).select(*summary.columns, "bounds.*"),
    )


def _write_check_results(draft: Draft, name: str, results: DataFrame) -> None:
    """Write a table with one row per declared check, and log each result."""
    draft.replace(name, results)
    for check in draft[name].collect():
        log.log(
            logging.INFO if check.passed else logging.WARNING,
            "%s: %s",
            name,
            check.asDict(),
        )
