"""DuckDB reference queries that give the tests the expected results of the data-quality checks."""

from wardlight.ingest.expected_sql import (
    VALIDATED_RECORDS,
    NULL_TOKENS_SQL,
    instant,
    parse_number_sql,
    parse_integer_sql,
)
from wardlight.schema import (
    ADMISSION,
    FOREIGN_KEYS,
    PARENT_TABLES,
    RAW_FIELDS,
    STORED_TABLES,
)
from wardlight.warehouse.expected_sql import FACT_ADMISSIONS

_union_all_sql = " UNION ALL ".join

ORPHAN_KEYS = _union_all_sql(
    f"""SELECT '{key.child.name}' AS child_table, {key.child.key} AS child_id, '{key.column}' AS key_column,
               {key.column} AS missing_id
        FROM {key.child.name} ANTI JOIN {key.parent.name} USING ({key.column}) WHERE {key.column} IS NOT NULL"""
    for key in FOREIGN_KEYS
)

LOAD_CHECKS = _union_all_sql(
    [
        f"""SELECT '{table.name}' AS table_name, 'row_count' AS check_name, count(*) AS row_count, true AS passed,
                   []::BIGINT[] AS sample_ids FROM {table.name}"""
        for table in STORED_TABLES
    ]
    + [
        f"""SELECT '{key.child.name}', '{key.column}', count(*), count(*) = 0, coalesce(min({key.child.key}, 5), [])
            FROM {key.child.name} ANTI JOIN {key.parent.name} USING ({key.column})"""
        for key in FOREIGN_KEYS
        if key.column != "medication_id"
    ]
)


def _test_sql(model: str, column: str, test_name: str, failing_rows_sql: str) -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test_name}' AS test_name, count(*) AS failures,
                      count(*) = 0 AS passed FROM ({failing_rows_sql})"""


def _not_null_test_sql(model: str, rows: str, column: str) -> str:
    return _test_sql(
        model, column, "not_null", f"SELECT 1 FROM {rows} WHERE {column} IS NULL"
    )


def _unique_test_sql(model: str, rows: str, column: str) -> str:
    return _test_sql(
        model,
        column,
        "unique",
        f"SELECT 1 FROM {rows} GROUP BY {column} HAVING count({column}) > 1",
    )


_STAR_MODELS = [
    ("dim_patient", "(SELECT patient_id AS patient_key FROM patient)", "patient_key"),
    ("dim_doctor", "(SELECT doctor_id AS doctor_key FROM doctor)", "doctor_key"),
    (
        "dim_hospital",
        "(SELECT hospital_id AS hospital_key FROM hospital)",
        "hospital_key",
    ),
    (
        "dim_insurer",
        "(SELECT insurance_id AS insurer_key FROM insurance_provider)",
        "insurer_key",
    ),
    (
        "dim_medical_condition",
        "(SELECT condition_id AS condition_key FROM medical_condition)",
        "condition_key",
    ),
    ("fact_admissions", "fact", "admission_key"),
]

STAR_KEY_TESTS = f"WITH fact AS ({FACT_ADMISSIONS}) " + _union_all_sql(
    [
        build_test_sql(*model)
        for model in _STAR_MODELS
        for build_test_sql in (_not_null_test_sql, _unique_test_sql)
    ]
    + [
        _not_null_test_sql("fact_admissions", "fact", key)
        for _, _, key in _STAR_MODELS[:-1]
    ]
)

TABLE_CONSTRAINT_TESTS = _union_all_sql(
    [
        _not_null_test_sql(table.name, table.name, column)
        for table in STORED_TABLES
        for column in (table.key, *table.required)
    ]
    + [_unique_test_sql(table.name, table.name, table.key) for table in STORED_TABLES]
    + [
        _unique_test_sql(table.name, table.name, table.attributes[0])
        for table in PARENT_TABLES
        if table.name != "patient"
    ]
    + [
        _test_sql("patient", "age", "check", "SELECT 1 FROM patient WHERE age < 0"),
        _test_sql(
            "admission",
            "billing_amount",
            "check",
            "SELECT 1 FROM admission WHERE billing_amount <= 0",
        ),
    ]
)

CHANGE_VIOLATIONS = " UNION ".join(
    [
        """WITH writes AS (SELECT * FROM admission_changes WHERE op IN ('I', 'U'))
           SELECT change_id, 'op' AS column_name, 'unknown_op' AS violation
           FROM admission_changes WHERE op NOT IN ('I', 'U', 'D')""",
        "SELECT change_id, 'billing_amount', 'not_positive' FROM writes WHERE billing_amount <= 0",
        *(
            f"SELECT change_id, '{column}', 'null' FROM writes WHERE {column} IS NULL"
            for column in ADMISSION.required
        ),
        *(
            f"""SELECT change_id, '{parent.key}', 'no_parent'
                FROM writes ANTI JOIN {parent.name} USING ({parent.key}) WHERE {parent.key} IS NOT NULL"""
            for parent in PARENT_TABLES
        ),
    ]
)

DUPLICATE_RECORDS = f"""
SELECT min(source_row) AS first_row, max(source_row) AS last_row, count(*) AS copies, count(DISTINCT file_name) AS files
FROM raw_admissions GROUP BY {", ".join(RAW_FIELDS)} HAVING count(*) > 1
"""

_TYPED_VALUE = {
    "age": parse_integer_sql("value"),
    "room_number": parse_integer_sql("value"),
    "date_of_admission": instant("value"),
    "discharge_date": instant("value"),
    "billing_amount": f"if(round({parse_number_sql('value')}, 2) <= 9999999999.99, value, NULL)",
}

FIELD_PROFILES = _union_all_sql(
    f"""SELECT '{field}' AS field_name, count(*) - count(value) AS missing,
               count(value) - count({_TYPED_VALUE.get(field, "value")}) AS unreadable,
               count(DISTINCT value) AS distinct_values, coalesce(max(length(value)), 0)::INT AS max_length
        FROM (SELECT if({field} IN {NULL_TOKENS_SQL}, NULL, {field}) AS value FROM raw_admissions)"""
    for field in RAW_FIELDS
)

FILE_RECONCILIATION = f"""
SELECT file_name, count(*) AS rows_read, count(*) FILTER (status = 'dropped') AS dropped,
       count(*) FILTER (status = 'rejected') AS rejected, count(*) FILTER (status = 'accepted') AS accepted,
       coalesce(sum(billing_amount) FILTER (status = 'accepted'), 0)::DECIMAL(22,2) AS accepted_billing,
       max(floor((epoch_us(received_at) - epoch_us(date_of_admission)) / 86400e6)::INT)
           FILTER (status = 'accepted') AS max_delay_days
FROM ({VALIDATED_RECORDS}) GROUP BY file_name
"""

OVERLAPPING_STAYS = """
SELECT later.admission_id, later.patient_id, later.date_of_admission, count(*) AS open_stays,
       max(earlier.discharge_date) AS latest_discharge
FROM admission later JOIN admission earlier USING (patient_id)
WHERE (earlier.date_of_admission, earlier.admission_id) < (later.date_of_admission, later.admission_id)
  AND earlier.discharge_date > later.date_of_admission
GROUP BY ALL
"""
