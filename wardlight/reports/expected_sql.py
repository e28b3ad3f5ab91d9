"""Reference DuckDB SQL for each report, used by the tests to compute expected results."""

from wardlight.functions.expected_sql import (
    ADMISSION_MONTH,
    AGE_GROUP,
    MEAN_BILL,
    STAY_DAYS,
    TIMELINES,
    TOTAL_BILLING,
)

HOSPITAL_REVENUE_RANK = f"""
SELECT hospital_name, count(*) AS total_admissions, {TOTAL_BILLING} AS total_revenue,
       {MEAN_BILL} AS avg_bill_per_admission, rank() OVER (ORDER BY sum(billing_amount) DESC) AS revenue_rank
FROM admission JOIN hospital USING (hospital_id) GROUP BY hospital_name ORDER BY revenue_rank
"""

INSURERS_ABOVE_AVERAGE = f"""
SELECT provider_name, count(*) AS total_admissions, {MEAN_BILL} AS avg_bill,
       (SELECT {MEAN_BILL} FROM admission HAVING count(*) > 0) AS overall_avg_across_all_providers
FROM admission JOIN insurance_provider USING (insurance_id) GROUP BY provider_name
HAVING sum(billing_amount) * (SELECT count(*) FROM admission) > (SELECT sum(billing_amount) FROM admission) * count(*)
ORDER BY avg(billing_amount) DESC
"""

TOP_CONDITION_HOSPITAL = f"""
SELECT condition_name, hospital_name, count(*) AS total_admissions, {TOTAL_BILLING} AS total_billing,
       {MEAN_BILL} AS avg_billing
FROM admission JOIN medical_condition USING (condition_id) JOIN hospital USING (hospital_id)
GROUP BY 1, 2 ORDER BY total_billing DESC, 1, 2 LIMIT 10
"""

MONTHLY_HOSPITAL_BILLING = f"""
SELECT hospital_id, {ADMISSION_MONTH} AS month_start, hospital_name, count(*) AS admissions,
       {TOTAL_BILLING} AS total_billing
FROM admission LEFT JOIN hospital USING (hospital_id) GROUP BY 1, 2, 3
"""

INSURANCE_USAGE = """
SELECT provider_name, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER () AS share
FROM admission JOIN insurance_provider USING (insurance_id) GROUP BY provider_name
"""

ROLLING_REVENUE = """
WITH daily AS (
    SELECT insurance_id, date_of_admission::DATE AS day, sum(billing_amount) AS amount FROM admission GROUP BY ALL),
calendar AS (
    SELECT insurance_id,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily))::DATE AS admission_day
    FROM (SELECT DISTINCT insurance_id FROM daily))
SELECT insurance_id, admission_day,
       sum(if(day = admission_day, amount, 0))::DECIMAL(22,2) AS revenue,
       sum(if(day BETWEEN admission_day - 29 AND admission_day, amount, 0))::DECIMAL(22,2) AS revenue_30_days,
       sum(if(day <= admission_day AND year(day) = year(admission_day), amount, 0))::DECIMAL(22,2)
           AS revenue_year_to_date
FROM calendar JOIN daily USING (insurance_id) GROUP BY 1, 2
"""

READMISSIONS = f"""
SELECT patient_id, name AS patient_name, admission_id, date_of_admission, previous_admission_date,
       days_since_last_admission
FROM ({TIMELINES}) JOIN patient USING (patient_id) WHERE is_readmission ORDER BY patient_id, visit_no
"""

READMISSION_EPISODES = f"""
SELECT arg_min(admission_id, visit_no) AS first_admission_id, patient_id, min(date_of_admission) AS first_admitted,
       max(date_of_admission) AS last_admitted, count(*) AS admissions, count(DISTINCT hospital_id) AS hospitals,
       {TOTAL_BILLING} AS total_billing
FROM (SELECT *, count(*) FILTER (NOT is_readmission) OVER (PARTITION BY patient_id ORDER BY visit_no) AS episode
      FROM ({TIMELINES}) SEMI JOIN patient USING (patient_id))
GROUP BY patient_id, episode
"""

RISK_ADJUSTED_READMISSIONS = f"""
SELECT hospital_id, count(*) AS admissions, count(*) FILTER (has_return) AS observed, sum(risk) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM (SELECT *, avg(has_return::INT) OVER (PARTITION BY condition_id, admission_type, {AGE_GROUP}) AS risk
      FROM ({TIMELINES}) JOIN patient USING (patient_id))
GROUP BY hospital_id
"""

OUTCOMES_BY_CONDITION = """
SELECT condition_name, count(*) AS total_tests, count(*) FILTER (t.test_result = 'Normal') AS normal_count,
       count(*) FILTER (t.test_result = 'Abnormal') AS abnormal_count,
       count(*) FILTER (t.test_result = 'Inconclusive') AS inconclusive_count,
       ((20000 * abnormal_count + total_tests) // (2 * total_tests) * 0.01)::DECIMAL(5,2) AS abnormal_rate_percent
FROM test_result t JOIN admission USING (admission_id) JOIN medical_condition USING (condition_id)
GROUP BY condition_name ORDER BY abnormal_rate_percent DESC
"""

PATIENTS_BY_CONDITION = """
SELECT condition_name, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
       patients / (SELECT count(DISTINCT patient_id) FROM admission) AS patient_share
FROM admission JOIN medical_condition USING (condition_id) GROUP BY condition_id, condition_name
"""

MEDICATION_BY_CONDITION = """
SELECT condition_name, medication_name, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY condition_name) AS share
FROM admission JOIN medical_condition USING (condition_id) LEFT JOIN medication USING (medication_id)
GROUP BY condition_name, medication_name
"""

CONDITION_PAIRS = """
WITH has AS (SELECT DISTINCT patient_id, condition_name FROM admission JOIN medical_condition USING (condition_id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY condition_name) AS n FROM has)
SELECT a.condition_name AS condition_a, b.condition_name AS condition_b, count(*) AS patients,
       a.n AS patients_a, b.n AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM has) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (patient_id) WHERE a.condition_name < b.condition_name GROUP BY 1, 2, 4, 5
"""

HOSPITAL_SCORECARD = f"""
SELECT h.hospital_id, hospital_name, count(admission_id) AS admissions, count(DISTINCT patient_id) AS patients,
       {TOTAL_BILLING} AS total_revenue, avg({STAY_DAYS}) AS avg_stay_days,
       avg(is_readmission::INT) AS readmission_rate,
       (SELECT avg((t.test_result = 'Abnormal')::INT) FROM test_result t JOIN admission a USING (admission_id)
        WHERE a.hospital_id = h.hospital_id) AS abnormal_rate
FROM hospital h LEFT JOIN ({TIMELINES}) USING (hospital_id) GROUP BY h.hospital_id, hospital_name
"""

TOP_DOCTORS_PER_HOSPITAL = f"""
SELECT hospital_id, (row_number() OVER (PARTITION BY hospital_id ORDER BY count(*) DESC, doctor_id))::INT AS place,
       doctor_id, coalesce(doctor_name, 'Dr. ' || doctor_id) AS display_doctor, count(*) AS admissions,
       {TOTAL_BILLING} AS revenue, count(*) / sum(count(*)) OVER (PARTITION BY hospital_id) AS share
FROM admission LEFT JOIN doctor USING (doctor_id) GROUP BY hospital_id, doctor_id, doctor_name QUALIFY place <= 3
"""

LENGTH_OF_STAY_TREND = f"""
SELECT {ADMISSION_MONTH} AS month_start, count(*) AS admissions, count(discharge_date) AS discharged,
       avg({STAY_DAYS}) AS avg_stay_days
FROM admission GROUP BY 1
"""

DAILY_CENSUS = """
SELECT hospital_id, census_day, count(*) AS occupied_beds, count(DISTINCT room_number) AS rooms_in_use
FROM (SELECT *, unnest(range(date_of_admission::DATE, discharge_date::DATE, INTERVAL 1 DAY))::DATE AS census_day
      FROM admission)
GROUP BY hospital_id, census_day
"""

AGE_GROUP_PROFILE = f"""
SELECT {AGE_GROUP} AS age_group, gender, count(DISTINCT patient_id) AS patients, count(*) AS admissions,
       {TOTAL_BILLING} AS total_billing, avg({STAY_DAYS}) AS avg_stay_days
FROM admission JOIN patient USING (patient_id) GROUP BY 1, 2
"""

PATIENT_COHORT_RETURNS = f"""
WITH cohorts AS (SELECT patient_id, min({ADMISSION_MONTH}) AS cohort_month FROM admission GROUP BY patient_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, {ADMISSION_MONTH})::INT AS months_since,
       count(DISTINCT patient_id) AS patients, count(*) AS admissions, {TOTAL_BILLING} AS total_billing,
       patients / min(size) AS return_rate
FROM admission JOIN cohorts USING (patient_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

PATIENT_FLOWS = f"""
SELECT previous_hospital_id AS from_hospital_id, hospital_id AS to_hospital_id, count(*) AS moves,
       count(DISTINCT patient_id) AS patients, count(*) FILTER (is_soon) AS moves_within_30_days,
       {TOTAL_BILLING} AS revenue_moved
FROM ({TIMELINES}) WHERE previous_hospital_id <> hospital_id GROUP BY 1, 2
"""
