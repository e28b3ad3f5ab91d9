"""DuckDB reference queries that tests use to verify each stream's output table after all rows have arrived."""

from wardlight.functions.expected_sql import STAY_DAYS, TIMELINES, TOTAL_BILLING

DEDUPLICATED_RECORDS = (
    "SELECT DISTINCT * EXCLUDE (source_row, file_name, received_at) FROM raw_admissions"
)

DAILY_REVENUE = f"""
SELECT date_of_admission::DATE AS admission_day, admission_type, count(*) AS admissions, {TOTAL_BILLING} AS revenue
FROM admission GROUP BY 1, 2
"""

HOSPITAL_KPIS = f"""
SELECT hospital_id, period_start, count(*) AS admissions, {TOTAL_BILLING} AS revenue,
       count(DISTINCT doctor_id) AS doctors, avg({STAY_DAYS}) AS avg_stay_days
FROM (SELECT *, date_of_admission::DATE - unnest(range(28))::INT AS period_start FROM admission)
WHERE dayname(period_start) = 'Monday' GROUP BY 1, 2
"""

READMISSION_ALERTS = f"""
SELECT admission_id, patient_id, hospital_id, date_of_admission, previous_admission_id, days_since_last_admission
FROM ({TIMELINES}) WHERE is_readmission
"""

ABNORMAL_RESULTS = """
SELECT test_result_id, admission_id, patient_id, doctor_id, date_of_admission,
       coalesce(hospital_name, 'Hospital ' || hospital_id) AS display_hospital
FROM test_result t JOIN admission USING (admission_id) LEFT JOIN hospital USING (hospital_id)
WHERE t.test_result = 'Abnormal'
"""
