"""Brute-force DuckDB SQL for the history features, used as the reference implementation in tests."""

HISTORY_FEATURES = """
WITH pairs AS (
    SELECT now.admission_id AS for_admission, past.*,
           epoch_us(now.date_of_admission) - epoch_us(past.date_of_admission) AS gap,
           gap <= 8760 * 3600000000 AS is_recent
    FROM admission now LEFT JOIN admission past
      ON past.patient_id = now.patient_id AND past.date_of_admission < now.date_of_admission)
SELECT for_admission AS admission_id, count(gap) AS prior_admissions, count(DISTINCT condition_id) AS prior_conditions,
       count(*) FILTER (is_recent) AS admissions_365_days,
       count(*) FILTER (is_recent AND admission_type = 'Emergency') AS emergencies_365_days,
       coalesce(sum(billing_amount) FILTER (is_recent), 0)::DECIMAL(22,2) AS billing_365_days,
       (min(gap) // 86400000000)::INT AS days_since_previous
FROM pairs GROUP BY for_admission
"""
