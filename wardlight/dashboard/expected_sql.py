"""Reference DuckDB SQL for the dashboard queries, used by the tests to compute expected results."""

from wardlight.dashboard.extracts import COLUMN_ALIASES, DATE_COLUMNS
from wardlight.functions.expected_sql import STAY_DAYS, TOTAL_BILLING
from wardlight.ingest.expected_sql import bill, instant, parse_number_sql, trim_sql
from wardlight.warehouse.expected_sql import FACT_ADMISSIONS

RECORDS = f"""
SELECT fact.*, hospital_name, doctor_name, age, gender, blood_type, provider_name AS insurance_provider,
       condition_name AS medical_condition, coalesce(hospital_name, 'Hospital ' || hospital_key) AS display_hospital,
       coalesce(doctor_name, 'Dr. ' || doctor_key) AS display_doctor,
       coalesce(admission_type, 'Standard') AS display_type
FROM ({FACT_ADMISSIONS}) fact
LEFT JOIN hospital ON hospital_id = hospital_key LEFT JOIN doctor ON doctor_id = doctor_key
LEFT JOIN patient ON patient_id = patient_key LEFT JOIN insurance_provider ON insurance_id = insurer_key
LEFT JOIN medical_condition ON condition_id = condition_key
"""

FILTERED_RECORDS = f"""
SELECT * FROM ({RECORDS})
WHERE date_of_admission::DATE BETWEEN '2023-01-01' AND '2024-06-30' AND admission_type IN ('Emergency', 'Elective')
"""

_TEXT_COLUMNS = (
    "admission_type tr hospital_name doctor_name gender blood_type insurance_provider medical_condition"
    " display_hospital display_doctor display_type"
).split()

EXPORTED_RECORDS = f"""
SELECT * REPLACE ({", ".join(f"nullif({column}, '') AS {column}" for column in _TEXT_COLUMNS)})
FROM ({FILTERED_RECORDS})
"""


def _panels_sql(records_sql: str) -> str:
    """Build the SQL that computes the panels for each ``filter_id`` in ``records_sql``."""
    return f"""
WITH labelled AS (
    SELECT filter_id, billing_amount, display_hospital AS top_hospitals, display_type AS revenue_by_type,
           display_type AS admission_mix, insurance_provider AS revenue_by_insurer,
           dayname(date_of_admission) AS admissions_by_weekday, display_doctor AS top_doctors,
           medical_condition AS condition_counts, gender AS gender_split, blood_type AS blood_type_counts
    FROM ({records_sql})),
sums AS (
    SELECT filter_id, panel, label, count(*) AS records, {TOTAL_BILLING} AS revenue,
           if(panel IN ('top_hospitals', 'revenue_by_type', 'revenue_by_insurer'), revenue, records) AS size
    FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (filter_id, billing_amount)) INTO NAME panel VALUE label)
    GROUP BY 1, 2, 3)
SELECT filter_id, panel, label, (row_number() OVER (chart ORDER BY size DESC, label))::INT AS place, records, revenue,
       if(panel IN ('admission_mix', 'gender_split'), records / sum(records) OVER chart, NULL) AS share
FROM sums WINDOW chart AS (PARTITION BY filter_id, panel)
QUALIFY place <= CASE panel WHEN 'top_hospitals' THEN 15 WHEN 'top_doctors' THEN 10 ELSE place END
"""


PANELS = f"SELECT * EXCLUDE (filter_id) FROM ({_panels_sql(f'SELECT 0 AS filter_id, * FROM ({FILTERED_RECORDS})')})"

_FILTER_PREDICATE = """
    (coalesce(start_date > end_date, false)
     OR coalesce(date_of_admission::DATE >= start_date, true) AND coalesce(date_of_admission::DATE <= end_date, true))
AND (coalesce(len(f.hospitals), 0) = 0 OR list_contains(f.hospitals, display_hospital))
AND (coalesce(len(f.doctors), 0) = 0 OR list_contains(f.doctors, display_doctor))
AND (coalesce(len(admission_types), 0) = 0 OR list_contains(admission_types, display_type))
AND (coalesce(len(insurers), 0) = 0 OR list_contains(insurers, r.insurance_provider))
AND (coalesce(len(conditions), 0) = 0 OR list_contains(conditions, r.medical_condition))
"""

SELECTION_KPIS = f"""
SELECT filter_id, {TOTAL_BILLING} AS total_revenue, count(admission_key) AS admissions,
       count(DISTINCT doctor_key) AS doctors, count(DISTINCT hospital_key) AS hospitals,
       avg({STAY_DAYS}) AS avg_stay_days
FROM dashboard_filters f LEFT JOIN ({RECORDS}) r ON {_FILTER_PREDICATE}
GROUP BY filter_id
"""

FILTER_OPTIONS = f"""
WITH labels AS (
    SELECT display_hospital AS hospital, display_doctor AS doctor, admission_type, insurance_provider AS insurer,
           medical_condition AS condition
    FROM ({RECORDS}))
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY label) AS place
FROM (SELECT DISTINCT * FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME filter_name VALUE label))
"""

DATE_BOUNDS = """
SELECT min(date_of_admission)::DATE AS first_date, max(date_of_admission)::DATE AS last_date FROM admission
"""

CONDITION_HIERARCHY = f"""
WITH diagnosed AS (SELECT * FROM ({RECORDS}) WHERE medical_condition IS NOT NULL)
SELECT admission_type, medical_condition AS condition_name, false AS is_subtotal, count(*) AS records
FROM diagnosed GROUP BY 1, 2
UNION ALL SELECT admission_type, NULL, true, count(*) FROM diagnosed GROUP BY 1
"""

REVENUE_TREND = f"SELECT date_of_admission, {TOTAL_BILLING} AS revenue FROM ({FACT_ADMISSIONS}) GROUP BY 1 ORDER BY 1"

# Compute in cents so that quartiles and fences are exactly representable as doubles.
_RECORDS_WITH_FENCES = f"""
WITH bills AS (SELECT *, (billing_amount * 100)::BIGINT AS cents FROM ({FACT_ADMISSIONS})),
fences AS (
    SELECT admission_type, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM bills GROUP BY admission_type)
SELECT *, cents BETWEEN low AND high AS is_inside FROM bills JOIN fences USING (admission_type)
"""

BILLING_BOX_STATS = f"""
SELECT admission_type, count(*) AS records, min(q[1]) / 100 AS q1, min(q[2]) / 100 AS median, min(q[3]) / 100 AS q3,
       min(billing_amount) FILTER (is_inside) AS lower_whisker, max(billing_amount) FILTER (is_inside) AS upper_whisker,
       count(*) FILTER (NOT is_inside) AS outliers
FROM ({_RECORDS_WITH_FENCES}) GROUP BY admission_type
"""

BILLING_OUTLIERS = f"""
SELECT DISTINCT admission_key AS admission_id, admission_type, billing_amount, if(cents < low, 'low', 'high') AS side,
       if(cents < low, low, high) / 100 AS fence
FROM ({_RECORDS_WITH_FENCES}) WHERE NOT is_inside
"""

AGE_HISTOGRAM = f"""
WITH ages AS (SELECT age::BIGINT AS age FROM ({RECORDS}) WHERE age IS NOT NULL),
bins AS (
    SELECT unnest(generate_series(1, if(lo = hi, 1, 20)))::INT AS bin, lo, hi
    FROM (SELECT min(age) AS lo, max(age) AS hi FROM ages HAVING count(*) > 0))
SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS age_from, lo + bin * (hi - lo) / 20 AS age_to,
       (SELECT count(*) FROM ages WHERE 20 * (age - lo) >= (bin - 1) * (hi - lo)
                                    AND (20 * (age - lo) < bin * (hi - lo) OR bin = 20 OR lo = hi)) AS records
FROM bins
"""

LATEST_RECORDS = f"""
SELECT (row_number() OVER (ORDER BY date_of_admission DESC, admission_key, tr))::INT AS place, *
FROM ({RECORDS}) ORDER BY place LIMIT 500
"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_SPLIT_LINES = f"""
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1 AS is_header,
       CASE WHEN regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*')
            THEN [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
FROM extract_lines
"""

EXTRACT_FIELDS = f"""
WITH split AS ({_SPLIT_LINES})
SELECT line.line_id, file_name,
       CASE WHEN line.line_text = '' THEN 'blank' WHEN len(line.fields) = len(top.fields) THEN 'ok'
            ELSE 'malformed' END AS status,
       if(status = 'ok', line.fields, NULL) AS field_values
FROM split line JOIN split top USING (file_name) WHERE top.is_header AND NOT line.is_header
"""

_ALIAS_ROWS = ", ".join(
    f"('{target}', '{name}', {preference})"
    for target, aliases in COLUMN_ALIASES.items()
    for preference, name in enumerate((target, *aliases))
)

EXTRACT_HEADERS = f"""
WITH headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS place, unnest(fields) AS header
    FROM ({_SPLIT_LINES}) WHERE is_header AND line_text <> ''),
normalized AS (SELECT *, replace({trim_sql("lower(header)")}, ' ', '_') AS plain FROM headers),
named AS (SELECT *, if(place = min(place) OVER (PARTITION BY file_name, plain), plain, NULL) AS name FROM normalized),
ranked AS (
    SELECT *, if(name IS NULL, NULL, list_position({list(DATE_COLUMNS)}, name)) AS date_preference
    FROM named LEFT JOIN (VALUES {_ALIAS_ROWS}) aliases (target, name, preference) USING (name))
SELECT file_name, place, header,
       if(preference = min(preference) OVER (PARTITION BY file_name, target), target, name) AS column_name,
       coalesce(date_preference = min(date_preference) OVER (PARTITION BY file_name), false) AS is_date_column
FROM ranked
"""


def _field_sql(column: str) -> str:
    return f"nullif(cells['{column}'], '')"


def _display_label_sql(entity: str, prefix: str, missing_columns_label: str) -> str:
    return f"""if(cells['{entity}_name'] IS NULL AND cells['{entity}_key'] IS NULL, '{missing_columns_label}',
                  coalesce({_field_sql(entity + "_name")}, '{prefix}' || {_field_sql(entity + "_key")}, 'Unknown'))"""


CONFORMED_EXTRACTS = f"""
WITH lines AS (
    SELECT line_id, map(list(if(is_date_column, 'the date', column_name)), list(field_values[place])) AS cells
    FROM ({EXTRACT_FIELDS}) JOIN ({EXTRACT_HEADERS}) USING (file_name)
    WHERE status = 'ok' AND column_name IS NOT NULL GROUP BY line_id HAVING bool_or(is_date_column))
SELECT line_id, {instant(_field_sql("the date"))} AS admitted_at, {instant(_field_sql("discharge_date"))} AS discharge_date,
       {_display_label_sql("hospital", "Hospital ", "Unknown Hospital")} AS display_hospital,
       {_display_label_sql("doctor", "Dr. ", "Unknown Doctor")} AS display_doctor,
       coalesce({_field_sql("admission_type")}, 'Standard') AS display_type,
       {_field_sql("insurance_provider")} AS insurance_provider, {_field_sql("medical_condition")} AS medical_condition,
       if(cells['billing_amount'] IS NULL, 0, {bill(_field_sql("billing_amount"))})::DECIMAL(12,2) AS billing_amount,
       {parse_number_sql(_field_sql("age"))}::DOUBLE AS age, {_field_sql("gender")} AS gender, {_field_sql("blood_type")} AS blood_type
FROM lines
WHERE ({_field_sql("the date")} IS NULL OR admitted_at IS NOT NULL)
  AND ({_field_sql("discharge_date")} IS NULL OR discharge_date IS NOT NULL)
"""

_DATED_FILES = f"""
SELECT file_name, count(*) FILTER (column_name = 'discharge_date') > 0 AS has_discharge
FROM ({EXTRACT_HEADERS}) GROUP BY file_name HAVING bool_or(is_date_column)
"""

_DATED_LINES = f"""
SELECT *, admitted_at AS date_of_admission FROM ({CONFORMED_EXTRACTS}) JOIN extract_lines USING (line_id)
WHERE admitted_at IS NOT NULL
"""

EXTRACT_KPIS = f"""
SELECT file_name, {TOTAL_BILLING} AS total_revenue, count(line_id) AS admissions,
       count(DISTINCT display_doctor) AS doctors, count(DISTINCT display_hospital) AS hospitals,
       if(has_discharge, avg({STAY_DAYS}), 0) AS avg_stay_days
FROM ({_DATED_FILES}) LEFT JOIN ({_DATED_LINES}) USING (file_name) GROUP BY file_name, has_discharge
"""

EXTRACT_PANELS = f"""
WITH selected AS MATERIALIZED (SELECT filter_id, r.* FROM dashboard_filters f LEFT JOIN ({_DATED_LINES}) r ON {_FILTER_PREDICATE})
SELECT * FROM ({_panels_sql("SELECT * FROM selected")})
UNION ALL BY NAME
SELECT filter_id, 'headline' AS panel, 'all' AS label, 1 AS place, count(line_id) AS records,
       {TOTAL_BILLING} AS revenue, count(DISTINCT display_doctor) AS doctors,
       count(DISTINCT display_hospital) AS hospitals,
       if((SELECT bool_or(has_discharge) FROM ({_DATED_FILES})), avg({STAY_DAYS}), 0) AS avg_stay_days
FROM selected GROUP BY filter_id
"""
