"""Dashboard filters: list filter options, apply a single filter, and match records against saved filters."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from wardlight.functions.dates import utc_day, utc_midnight
from wardlight.functions.labels import (
    DOCTOR_PREFIX,
    HOSPITAL_PREFIX,
    display_doctor,
    display_hospital,
    display_type,
)
from wardlight.operators.combine import union_all
from wardlight.operators.ordered import row_number, with_window_columns
from wardlight.schema import CONDITION, DOCTOR, HOSPITAL, INSURER
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import Tables

# Maps each filter field to the record column it applies to, ordered with the typically most selective first.
FILTER_COLUMNS = {
    "doctors": "display_doctor",
    "hospitals": "display_hospital",
    "conditions": "medical_condition",
    "insurers": "insurance_provider",
    "admission_types": "display_type",
}

# Filter fields whose labels come from a dimension table.
_FILTER_DIMENSIONS = {
    "doctors": DOCTOR,
    "hospitals": HOSPITAL,
    "conditions": CONDITION,
    "insurers": INSURER,
}


@dataclass(frozen=True)
class Selection:
    """A user's filter selection. Date bounds are inclusive, and labels must match exactly.

    A missing bound is open-ended, a reversed range matches all dates, and an empty list matches all values.
    """

    start_date: date | None = None
    end_date: date | None = None
    hospitals: Collection[str] = ()
    doctors: Collection[str] = ()
    admission_types: Collection[str] = ()
    insurers: Collection[str] = ()
    conditions: Collection[str] = ()

    def apply(self, records: DataFrame) -> DataFrame:
        """Return the records that match this filter. Records with a null admission date are always excluded."""
        records = records.filter("date_of_admission is not null")
        is_reversed = (
            self.start_date and self.end_date and self.start_date > self.end_date
        )
        if self.start_date and not is_reversed:
            records = records.filter(
                col("date_of_admission") >= utc_midnight(self.start_date)
            )
        if self.end_date and not is_reversed:
            records = records.filter(
                col("date_of_admission") < utc_midnight(self.end_date, days_later=1)
            )
        for field, column in FILTER_COLUMNS.items():
            if selected_values := getattr(self, field):
                records = records.filter(col(column).isin(*selected_values))
        return records


# Default for the dashboard and its export: 18 months of emergency and elective admissions.
DEFAULT_FILTER = Selection(
    date(2023, 1, 1), date(2024, 6, 30), admission_types=("Emergency", "Elective")
)


def date_bounds(admissions: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest UTC admission dates, both null if there are no admissions."""
    bounds = admissions.agg(
        F.min("date_of_admission").alias("earliest"),
        F.max("date_of_admission").alias("latest"),
    )
    return bounds.select(
        utc_day("earliest").alias("first_date"), utc_day("latest").alias("last_date")
    )


def options(tables: Tables) -> DataFrame:
    """Return each filter's distinct labels used by at least one admission, ranked in ascending order."""
    admission = tables["admission"]
    dimensions = {
        "hospital": (HOSPITAL, display_hospital("hospital_id")),
        "doctor": (DOCTOR, display_doctor("doctor_id")),
        "insurer": (INSURER, col("provider_name")),
        "condition": (CONDITION, col("condition_name")),
    }
    option_dfs = [
        admission.selectExpr(
            "'admission_type' as filter_name", "admission_type as label"
        )
    ]
    for name, (table, label) in dimensions.items():
        referenced = (
            admission.select(table.key)
            .distinct()
            .join(tables[table.name], table.key, "left")
        )
        option_dfs.append(
            referenced.select(lit(name).alias("filter_name"), label.alias("label"))
        )
    return _rank_options(union_all(option_dfs))


def get_record_filter_options(records: DataFrame) -> DataFrame:
    """Return filter options, as ``options`` does, from records that already have label columns."""
    labels = [
        col(column).alias(field.removesuffix("s"))
        for field, column in FILTER_COLUMNS.items()
    ]
    return _rank_options(records.unpivot([], labels, "filter_name", "label"))


def _rank_options(labels: DataFrame) -> DataFrame:
    return with_window_columns(
        materialize(labels.dropna().distinct()),
        ["filter_name"],
        ["label"],
        {"place": row_number()},
    )


def match_admissions(
    admissions: DataFrame, saved_filters: DataFrame, tables: Tables
) -> DataFrame:
    """Run ``match_filters`` on stored admissions, resolving filter labels to IDs to avoid joining names to admissions."""
    id_columns = {
        FILTER_COLUMNS[field]: col(table.key).cast("string")
        for field, table in _FILTER_DIMENSIONS.items()
    }
    labelled = admissions.withColumns({**id_columns, "display_type": display_type()})
    matches = match_filters(
        labelled,
        _labels_to_ids(saved_filters, tables),
        date_bounds(tables["admission"]),
    )
    return matches.select("filter_id", *admissions.columns)


def _labels_to_ids(saved_filters: DataFrame, tables: Tables) -> DataFrame:
    """Replace each filter's dimension labels with string IDs, resolving both names and ID-based fallback labels."""
    selected_labels = saved_filters.unpivot(
        "filter_id", list(_FILTER_DIMENSIONS), "choice", "labels"
    ).selectExpr("filter_id", "choice", "explode(labels) as label")
    name_lookup = union_all(
        tables[table.name]
        .select(table.columns)
        .toDF("id", "label")
        .withColumn("choice", lit(field))
        for field, table in _FILTER_DIMENSIONS.items()
    ).dropna()
    prefix = f"case choice when 'doctors' then '{DOCTOR_PREFIX}' when 'hospitals' then '{HOSPITAL_PREFIX}' end"
    fallback_ids = (
        selected_labels.withColumn(
            "id", expr("try_cast(substring_index(label, ' ', -1) as bigint)")
        )
        .filter(f"label = concat({prefix}, id)")
        .join(name_lookup, ["choice", "id"], "anti")
    )
    ids = (
        selected_labels.join(name_lookup, ["choice", "label"])
        .unionByName(fallback_ids)
        .groupBy("filter_id")
        .agg(
            *(
                expr(
                    f"collect_set(if(choice = '{name}', string(id), null)) as {name}_ids"
                )
                for name in _FILTER_DIMENSIONS
            )
        )
    )
    # Append an empty-string sentinel that matches no ID, so a list of unknown labels does not become empty (match all).
    id_exprs = {
        name: f"if(size({name}) > 0, array_append(ifnull({name}_ids, array()), ''), null)"
        for name in _FILTER_DIMENSIONS
    }
    return saved_filters.join(ids, "filter_id", "left").withColumns(
        {name: expr(sql) for name, sql in id_exprs.items()}
    )


def match_filters(
    records: DataFrame, saved_filters: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Return one row per record and matching saved filter, tagged with its ``filter_id``.

    To avoid a cross join, each filter is indexed by the labels of its first non-empty field in ``FILTER_COLUMNS``
    or, if there is none, by the months in its date range, clamped to ``bounds`` from ``date_bounds``.
    Records are equi-joined to this index on their labels and month, and the remaining predicates are
    evaluated only on those candidates.
    """
    stack_args = ", ".join(
        f"'{field}', {column}" for field, column in FILTER_COLUMNS.items()
    )
    keyed_records = records.withColumn("day", utc_day("date_of_admission")).selectExpr(
        "*",
        f"stack({len(FILTER_COLUMNS) + 1}, {stack_args}, 'month', string(trunc(day, 'month'))) as (facet, label)",
    )
    predicates = ["day between first_day and last_day"] + [
        f"(coalesce(size({field}), 0) <= 0 or array_contains({field}, {column}))"
        for field, column in FILTER_COLUMNS.items()
    ]
    candidates = keyed_records.join(
        _index_filters(saved_filters, bounds), ["facet", "label"]
    )
    return candidates.filter(" and ".join(predicates)).select(
        "filter_id", *records.columns
    )


def _index_filters(saved_filters: DataFrame, bounds: DataFrame) -> DataFrame:
    facet_cases = " ".join(
        f"when size({field}) > 0 then '{field}'" for field in FILTER_COLUMNS
    )
    label_cases = " ".join(
        f"when '{field}' then array_distinct({field})" for field in FILTER_COLUMNS
    )
    months_expr = "cast(sequence(trunc(first_day, 'month'), last_day, interval 1 month) as array<string>)"
    bounded_filters = saved_filters.withColumn(
        "bounds", bounds.select(struct("*")).scalar()
    ).selectExpr(
        "*",
        "greatest(bounds.first_date, if(start_date > end_date, null, start_date)) as first_day",
        "least(bounds.last_date, if(start_date > end_date, null, end_date)) as last_day",
        f"case {facet_cases} else 'month' end as facet",
    )
    return materialize(
        bounded_filters.selectExpr(
            "filter_id",
            "first_day",
            "last_day",
            "facet",
            f"explode(case facet {label_cases} else if(first_day <= last_day, {months_expr}, null) end) as label",
            *(
                f"if(facet = '{field}', null, {field}) as {field}"
                for field in FILTER_COLUMNS
            ),
        )
    )
