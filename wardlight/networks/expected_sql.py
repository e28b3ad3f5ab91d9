"""Brute-force DuckDB SQL reference implementations of the graph queries, used for expected results in tests."""

from wardlight.functions.expected_sql import TIMELINES, WHITE_SPACE

# Block on the first and last four characters: a single edit cannot change both unless the name is short.
PERSONS = f"""
WITH RECURSIVE folded AS (
    SELECT * REPLACE (trim(regexp_replace(lower(nfc_normalize(name)), '{WHITE_SPACE}+', ' ', 'g'), ' ') AS name)
    FROM patient),
blocked AS (SELECT *, unnest([name[:4], name[-4:], if(length(name) <= 8, '', NULL)]) AS block FROM folded),
links AS (
    SELECT x.patient_id AS a, y.patient_id AS b
    FROM blocked x JOIN blocked y USING (block, gender, blood_type)
    WHERE abs(x.age::BIGINT - y.age) <= 1 AND length(x.name) - length(y.name) IN (0, 1)
      AND list_bool_or([x.name[:i] = y.name[:i] AND x.name[i + 2:] = y.name[i + 2 - length(x.name) + length(y.name):]
                        FOR i IN generate_series(0, length(x.name))])),
reach (patient_id, other) AS (
    SELECT patient_id, patient_id FROM patient
    UNION
    SELECT patient_id, b FROM reach JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = other)
SELECT patient_id, min(other) AS person_id, count(*) AS person_rows FROM reach GROUP BY patient_id
"""

MISSED_READMISSIONS = f"""
SELECT admission_id, person_id, patient_id, date_of_admission, lag(patient_id) OVER person AS previous_patient_id,
       lag(date_of_admission) OVER person AS previous_admission_date,
       ((epoch_us(date_of_admission) - epoch_us(previous_admission_date)) // 86400000000)::INT
           AS days_since_last_admission
FROM (SELECT admission_id, patient_id, date_of_admission, is_readmission FROM ({TIMELINES}))
JOIN ({PERSONS}) USING (patient_id)
WINDOW person AS (PARTITION BY person_id ORDER BY date_of_admission, admission_id)
QUALIFY date_of_admission <= previous_admission_date + INTERVAL 720 HOUR AND NOT is_readmission
"""

HOSPITAL_MOVES = """
SELECT lag(hospital_id) OVER (PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS a, hospital_id AS b
FROM admission SEMI JOIN patient USING (patient_id) SEMI JOIN hospital USING (hospital_id) QUALIFY a <> b
"""

HOSPITAL_NETWORKS = f"""
WITH RECURSIVE moves AS ({HOSPITAL_MOVES}),
links AS (
    SELECT a, b FROM (SELECT a, b FROM moves UNION ALL SELECT b, a FROM moves) GROUP BY a, b
    QUALIFY 10 * count(*) >= greatest(sum(count(*)) OVER (PARTITION BY a), sum(count(*)) OVER (PARTITION BY b))),
reach (hospital_id, other) AS (
    SELECT hospital_id, hospital_id FROM hospital UNION SELECT hospital_id, b FROM reach JOIN links ON a = other)
SELECT hospital_id, min(other) AS network_id, count(*) AS network_size FROM reach GROUP BY hospital_id
"""
