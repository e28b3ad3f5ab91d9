"""DuckDB reference SQL for the shared expressions, used by each package's ``expected_sql``. Assumes a UTC session."""

STAY_DAYS = (
    "floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400e6)::INT"
)
ADMISSION_MONTH = "date_trunc('month', date_of_admission)::DATE"
TOTAL_BILLING = "coalesce(sum(billing_amount), 0)::DECIMAL(22,2)"

# Round half up using integer cents, because DuckDB divides decimals as doubles.
MEAN_BILL = "(((2 * (sum(billing_amount) * 100)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(12,2)"

AGE_GROUP = """
CASE WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49'
     WHEN age <= 64 THEN '50-64' WHEN age > 64 THEN '65+' END
"""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

TIMELINES = """
SELECT *,
       row_number() OVER timeline AS visit_no,
       lag(admission_id) OVER timeline AS previous_admission_id,
       lag(hospital_id) OVER timeline AS previous_hospital_id,
       lag(date_of_admission) OVER timeline AS previous_admission_date,
       epoch_us(date_of_admission) - epoch_us(previous_admission_date) AS gap,
       (gap // 86400000000)::INT AS days_since_last_admission,
       coalesce(gap <= 720 * 3600000000, false) AS is_soon,
       is_soon AND patient_id IN (SELECT patient_id FROM patient) AS is_readmission,
       coalesce(lead(date_of_admission) OVER timeline <= date_of_admission + INTERVAL 720 HOUR, false) AS has_return
FROM admission
WINDOW timeline AS (PARTITION BY patient_id ORDER BY date_of_admission, admission_id)
"""
