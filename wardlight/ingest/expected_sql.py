"""DuckDB reference SQL for the ingest queries. Tests use it to compute the expected results."""

from wardlight.functions.expected_sql import WHITE_SPACE
from wardlight.ingest.matching import COMPARISON_COLUMNS
from wardlight.schema import PARENT_TABLES

NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'NULL', 'NaN', 'None')"


def parse_number_sql(field: str) -> str:
    return rf"if(regexp_full_match({field}, ' *[+-]?\d+(\.\d+)? *'), try_cast({field} AS DECIMAL(38,15)), NULL)"


def parse_integer_sql(field: str) -> str:
    return f"if({parse_number_sql(field)} % 1 = 0, try_cast({parse_number_sql(field)} AS INT), NULL)"


def bill(field: str) -> str:
    return f"if(abs(round({parse_number_sql(field)}, 2)) <= 9999999999.99, round({parse_number_sql(field)}, 2), NULL)::DECIMAL(12,2)"


def instant(field: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast(trim({field}) AS TIMESTAMP), NULL)::TIMESTAMPTZ"


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


TYPED_RECORDS = f"""
SELECT source_row, r.name AS patient_name, {parse_integer_sql("r.age")} AS age, gender, blood_type,
       doctor AS doctor_name, hospital AS hospital_name, insurance_provider, medical_condition AS condition_name,
       {instant("r.date_of_admission")} AS date_of_admission, {instant("r.discharge_date")} AS discharge_date,
       {parse_integer_sql("r.room_number")} AS room_number,
       coalesce({trim_sql("r.admission_type")}, 'nan') AS admission_type,
       {bill("r.billing_amount")} AS billing_amount, medication AS medication_name,
       coalesce({trim_sql("r.test_results")}, 'nan') AS test_result,
       coalesce({parse_number_sql("r.billing_amount")} > 0, false) AS is_billed, file_name, received_at
FROM (SELECT source_row, file_name, received_at,
             if(COLUMNS(* EXCLUDE (source_row, file_name, received_at)) IN {NULL_TOKENS_SQL}, NULL,
                COLUMNS(* EXCLUDE (source_row, file_name, received_at)))
      FROM raw_admissions) r
"""

CLEAN_ADMISSIONS = f"SELECT * EXCLUDE (is_billed, file_name, received_at) FROM ({TYPED_RECORDS}) WHERE is_billed"

VALIDATED_RECORDS = f"""
SELECT *,
       concat_ws(',', if(age IS NULL OR age < 0, 'age', NULL),
                 if(billing_amount IS NULL OR billing_amount = 0, 'billing_amount', NULL),
                 if(blood_type IS NULL, 'blood_type', NULL), if(condition_name IS NULL, 'condition_name', NULL),
                 if(date_of_admission IS NULL, 'date_of_admission', NULL),
                 if(doctor_name IS NULL, 'doctor_name', NULL), if(gender IS NULL, 'gender', NULL),
                 if(hospital_name IS NULL, 'hospital_name', NULL),
                 if(insurance_provider IS NULL, 'insurance_provider', NULL),
                 if(patient_name IS NULL, 'patient_name', NULL)) AS failures,
       CASE WHEN NOT is_billed THEN 'dropped' WHEN failures <> '' THEN 'rejected' ELSE 'accepted' END AS status
FROM ({TYPED_RECORDS})
"""

ACCEPTED_RECORDS = f"SELECT * FROM ({VALIDATED_RECORDS}) WHERE status = 'accepted'"

VALIDATION_RESULTS = f"""
SELECT source_row, status, if(status = 'rejected', failures, NULL) AS failed_columns FROM ({VALIDATED_RECORDS})
"""

PATIENTS = f"""
SELECT row_number() OVER (ORDER BY min(source_row)) AS patient_id, patient_name AS name, age, gender, blood_type
FROM ({ACCEPTED_RECORDS}) GROUP BY patient_name, age, gender, blood_type
"""

NAME_DIMENSIONS = f"""
WITH names AS (
    SELECT source_row, doctor_name AS doctor, hospital_name AS hospital, insurance_provider,
           condition_name AS medical_condition, medication_name AS medication
    FROM ({ACCEPTED_RECORDS}))
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(source_row)) AS id, name
FROM (UNPIVOT names ON COLUMNS(* EXCLUDE (source_row)) INTO NAME dimension VALUE name)
GROUP BY dimension, name
"""

_ID_LOOKUP_JOINS = """
LEFT JOIN (SELECT name AS patient_name, age, gender, blood_type, min(patient_id) AS patient_id
           FROM patient GROUP BY ALL) USING (patient_name, age, gender, blood_type)
LEFT JOIN (SELECT doctor_name, min(doctor_id) AS doctor_id FROM doctor GROUP BY ALL) USING (doctor_name)
LEFT JOIN (SELECT hospital_name, min(hospital_id) AS hospital_id FROM hospital GROUP BY ALL) USING (hospital_name)
LEFT JOIN (SELECT provider_name AS insurance_provider, min(insurance_id) AS insurance_id
           FROM insurance_provider GROUP BY ALL) USING (insurance_provider)
LEFT JOIN (SELECT condition_name, min(condition_id) AS condition_id FROM medical_condition GROUP BY ALL)
          USING (condition_name)
LEFT JOIN (SELECT medication_name, min(medication_id) AS medication_id FROM medication GROUP BY ALL)
          USING (medication_name)
"""

RESOLVED_KEYS = f"""
SELECT source_row, patient_id, doctor_id, hospital_id, insurance_id, condition_id, medication_id
FROM ({CLEAN_ADMISSIONS}) {_ID_LOOKUP_JOINS}
WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL AND hospital_id IS NOT NULL
  AND insurance_id IS NOT NULL AND condition_id IS NOT NULL
"""

MERGED_PATIENTS = f"""
SELECT *, false AS is_new FROM patient
UNION ALL
SELECT (SELECT coalesce(max(patient_id), 0) FROM patient) + row_number() OVER (ORDER BY delivered.patient_id),
       name, age, gender, blood_type, true
FROM ({PATIENTS}) delivered ANTI JOIN patient USING (name, age, gender, blood_type)
"""

FIRST_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY source_row) AS place,
       min(source_row) OVER (PARTITION BY patient_name, age, gender, blood_type) AS first_patient_id,
       min(source_row) OVER (PARTITION BY doctor_name) AS first_doctor_id,
       min(source_row) OVER (PARTITION BY hospital_name) AS first_hospital_id,
       min(source_row) OVER (PARTITION BY insurance_provider) AS first_insurance_id,
       min(source_row) OVER (PARTITION BY condition_name) AS first_condition_id,
       if(medication_name IS NULL, NULL, min(source_row) OVER (PARTITION BY medication_name)) AS first_medication_id
FROM ({ACCEPTED_RECORDS})
"""

_PARENT_TABLE_BY_KEY = {parent.key: parent.name for parent in PARENT_TABLES}
_SURROGATE_KEY_EXPRS = ", ".join(
    f"""if(first_{key} IS NULL, NULL, coalesce(r.{key}, (SELECT coalesce(max({key}), 0) FROM {table})
        + dense_rank() OVER (PARTITION BY r.{key} IS NULL ORDER BY first_{key} NULLS LAST))) AS {key}"""
    for key, table in _PARENT_TABLE_BY_KEY.items()
)

APPENDED_ADMISSIONS = f"""
SELECT source_row, (SELECT coalesce(max(admission_id), 0) FROM admission) + place AS admission_id,
       {_SURROGATE_KEY_EXPRS}, date_of_admission, discharge_date, room_number, admission_type, billing_amount,
       (SELECT coalesce(max(test_result_id), 0) FROM test_result) + place AS test_result_id, test_result
FROM (SELECT * FROM ({FIRST_ROWS}) {_ID_LOOKUP_JOINS}) r
"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(r.{column} IS DISTINCT FROM s.{column}, '{column}', NULL)"
    for column in COMPARISON_COLUMNS
)

STORED_MATCHES = f"""
WITH stored AS (
    SELECT *, name AS patient_name, provider_name AS insurance_provider
    FROM admission JOIN patient USING (patient_id) JOIN hospital USING (hospital_id)
    LEFT JOIN doctor USING (doctor_id) LEFT JOIN insurance_provider USING (insurance_id)
    LEFT JOIN medical_condition USING (condition_id) LEFT JOIN medication USING (medication_id)),
pairs AS (
    SELECT source_row, admission_id, [found FOR found IN [{_COLUMN_DIFF_EXPRS}] IF found IS NOT NULL] AS differing
    FROM ({ACCEPTED_RECORDS}) r
    LEFT JOIN stored s USING (date_of_admission, hospital_name, patient_name, age, gender, blood_type))
SELECT source_row,
       CASE WHEN admission_id IS NULL THEN 'new' WHEN len(differing) = 0 THEN 'stored' ELSE 'differs' END AS status,
       admission_id, if(status = 'differs', array_to_string(differing, ','), NULL) AS differing_columns
FROM pairs QUALIFY row_number() OVER (PARTITION BY source_row ORDER BY len(differing), admission_id) = 1
"""
