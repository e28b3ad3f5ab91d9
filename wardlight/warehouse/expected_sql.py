"""DuckDB reference queries that tests use to compute the expected results of the warehouse jobs."""

from wardlight.functions.expected_sql import (
    ADMISSION_MONTH,
    AGE_GROUP,
    STAY_DAYS,
    TIMELINES,
    TOTAL_BILLING,
)
from wardlight.schema import STORED_TABLES

_KEYS = """admission_id AS admission_key, patient_id AS patient_key, doctor_id AS doctor_key,
           hospital_id AS hospital_key, insurance_id AS insurer_key, condition_id AS condition_key"""
_VALUES = (
    "date_of_admission, discharge_date, room_number, admission_type, billing_amount"
)

FACT_ADMISSIONS = f"""
SELECT {_KEYS}, {_VALUES}, t.test_result AS tr FROM admission LEFT JOIN test_result t USING (admission_id)
"""

FACT_STAYS = f"""
SELECT {_KEYS}, medication_id AS medication_key, strftime(date_of_admission, '%Y%m%d')::INT AS admit_date_key,
       strftime(discharge_date, '%Y%m%d')::INT AS discharge_date_key, {_VALUES},
       {STAY_DAYS} AS length_of_stay_days, is_readmission, {AGE_GROUP} AS age_group
FROM ({TIMELINES}) LEFT JOIN patient USING (patient_id)
"""

DATE_DIMENSION = """
WITH ends AS (
    SELECT date_of_admission::DATE AS date, true AS began FROM admission
    UNION ALL SELECT discharge_date::DATE, false FROM admission),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM ends)
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, month(date)::INT AS month,
       day(date)::INT AS day, dayname(date) AS day_of_week, 'Q' || quarter(date) AS quarter,
       count(*) FILTER (began) AS admissions, count(*) FILTER (NOT began) AS discharges
FROM days LEFT JOIN ends USING (date) GROUP BY date
"""

MONTHLY_READMISSION_RATE = f"""
SELECT hospital_id, {ADMISSION_MONTH} AS month_start, count(*) AS admissions,
       count(*) FILTER (is_readmission) AS readmissions, readmissions / admissions AS readmission_rate
FROM ({TIMELINES}) GROUP BY 1, 2
"""

BILLING_CUBE = f"""
SELECT admission_year, admission_type, insurance_id, condition_id, count(*) AS admissions,
       count(DISTINCT patient_id) AS patients, {TOTAL_BILLING} AS total_billing
FROM (SELECT *, year(date_of_admission)::INT AS admission_year FROM admission)
GROUP BY CUBE (admission_year, admission_type, insurance_id, condition_id) HAVING count(*) > 0
"""

PATIENT_TIMELINES = f"""
SELECT admission_id, patient_id, date_of_admission, visit_no, previous_admission_date FROM ({TIMELINES})
"""

MONTH_INVENTORY = f"""
SELECT year(date_of_admission)::INT AS admission_year, month(date_of_admission)::INT AS admission_month,
       count(*) AS admissions, {TOTAL_BILLING} AS total_billing,
       min(date_of_admission) AS first_admission, max(date_of_admission) AS last_admission
FROM admission GROUP BY 1, 2
"""

_EVENTS = """
SELECT NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS changed_at, 'I' AS op, * FROM admission
UNION
SELECT * FROM admission_changes
WHERE op = 'D' OR op IN ('I', 'U') AND billing_amount > 0 AND patient_id IS NOT NULL AND doctor_id IS NOT NULL
  AND hospital_id IS NOT NULL AND insurance_id IS NOT NULL AND condition_id IS NOT NULL
  AND date_of_admission IS NOT NULL AND admission_type IS NOT NULL
"""

CURRENT_ADMISSIONS = f"""
SELECT * EXCLUDE (change_id, changed_at, op), change_id AS last_change_id FROM ({_EVENTS})
QUALIFY op <> 'D'
    AND row_number() OVER (PARTITION BY admission_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
"""

MERGED_ADMISSIONS = f"SELECT * EXCLUDE (last_change_id) FROM ({CURRENT_ADMISSIONS})"

ADMISSION_VERSIONS = f"""
SELECT admission_id, (count(*) FILTER (op <> 'D') OVER history)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, * EXCLUDE (change_id, changed_at, op, admission_id)
FROM ({_EVENTS})
WINDOW history AS (PARTITION BY admission_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op <> 'D'
"""

ADMISSIONS_AS_OF = f"""
SELECT * EXCLUDE (valid_to) FROM ({ADMISSION_VERSIONS})
WHERE coalesce(valid_from <= '2025-02-15', true) AND coalesce(valid_to > '2025-02-15', true)
"""

REFRESHED_FACT = f"""
SELECT {_KEYS}, {_VALUES}, t.test_result AS tr FROM ({MERGED_ADMISSIONS}) LEFT JOIN test_result t USING (admission_id)
"""

BILLING_RESTATEMENTS = f"""
WITH versions AS (
    SELECT {ADMISSION_MONTH} AS month_start, billing_amount,
           coalesce(valid_from::DATE, '-infinity') AS first_day, coalesce(valid_to::DATE, 'infinity') AS end_day
    FROM ({ADMISSION_VERSIONS})),
days AS (SELECT DISTINCT month_start, unnest([first_day, end_day]) AS change_day FROM versions),
counted AS (
    SELECT *, (first_day < change_day AND change_day <= end_day)::INT AS in_morning,
              (first_day <= change_day AND change_day < end_day)::INT AS at_night
    FROM days JOIN versions USING (month_start) WHERE isfinite(change_day))
SELECT month_start, change_day, sum(at_night - in_morning)::BIGINT AS admissions_change,
       sum((at_night - in_morning) * billing_amount)::DECIMAL(22,2) AS billing_change,
       sum(at_night)::BIGINT AS admissions, sum(at_night * billing_amount)::DECIMAL(22,2) AS total_billing
FROM counted GROUP BY 1, 2
"""

MONTHLY_BILLING_BEFORE_AND_AFTER = f"""
WITH before AS (
    SELECT hospital_id, {ADMISSION_MONTH} AS month_start, count(*) AS n, {TOTAL_BILLING} AS billing
    FROM admission GROUP BY 1, 2),
after AS (
    SELECT hospital_id, {ADMISSION_MONTH} AS month_start, count(*) AS n, {TOTAL_BILLING} AS billing
    FROM ({MERGED_ADMISSIONS}) GROUP BY 1, 2)
SELECT hospital_id, month_start,
       coalesce(before.n, 0) AS admissions_before, coalesce(before.billing, 0) AS billing_before,
       coalesce(after.n, 0) AS admissions_after, coalesce(after.billing, 0) AS billing_after
FROM before FULL JOIN after USING (hospital_id, month_start)
"""

EXCHANGED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS rows_sent, count(*) AS rows_in_database,
               0::BIGINT AS rows_missing FROM {table.name} HAVING count(*) > 0"""
    for table in STORED_TABLES
)
