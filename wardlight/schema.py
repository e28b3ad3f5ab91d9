"""Schemas, keys and constraints for the tables that the library reads and writes."""

from __future__ import annotations

from dataclasses import dataclass

BILL_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

# The outcome categories used by reports. Any other value still counts as a test result, but has no category.
TEST_OUTCOMES = ("Normal", "Abnormal", "Inconclusive")


@dataclass(frozen=True, eq=False)
class Table:
    """A table schema. The first column is the primary key; only ``optional`` columns are nullable."""

    name: str
    types: dict[str, str]
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, excluding the primary key."""
        return [column for column in self.attributes if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent`` and has the same name."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key


def _define_lookup_table(table_name: str, key_column: str, name_column: str) -> Table:
    return Table(
        table_name, {key_column: "bigint", name_column: "string"}, unique=(name_column,)
    )


PATIENT = Table(
    "patient",
    {
        "patient_id": "bigint",
        "name": "string",
        "age": "int",
        "gender": "string",
        "blood_type": "string",
    },
)
DOCTOR = _define_lookup_table("doctor", "doctor_id", "doctor_name")
HOSPITAL = _define_lookup_table("hospital", "hospital_id", "hospital_name")
INSURER = _define_lookup_table("insurance_provider", "insurance_id", "provider_name")
CONDITION = _define_lookup_table("medical_condition", "condition_id", "condition_name")
MEDICATION = _define_lookup_table("medication", "medication_id", "medication_name")
ADMISSION = Table(
    "admission",
    {
        "admission_id": "bigint",
        "patient_id": "bigint",
        "doctor_id": "bigint",
        "hospital_id": "bigint",
        "insurance_id": "bigint",
        "condition_id": "bigint",
        "medication_id": "bigint",
        "date_of_admission": "timestamp",
        "discharge_date": "timestamp",
        "room_number": "int",
        "admission_type": "string",
        "billing_amount": BILL_TYPE,
    },
    optional=("medication_id", "discharge_date", "room_number"),
)
TEST_RESULT = Table(
    "test_result",
    {"test_result_id": "bigint", "admission_id": "bigint", "test_result": "string"},
)

PARENT_TABLES = (PATIENT, DOCTOR, HOSPITAL, INSURER, CONDITION, MEDICATION)

# The eight normalized tables in dependency order: each comes after the tables it references.
STORED_TABLES = (*PARENT_TABLES, ADMISSION, TEST_RESULT)

FOREIGN_KEYS = (
    *(ForeignKey(ADMISSION, parent) for parent in PARENT_TABLES),
    ForeignKey(TEST_RESULT, ADMISSION),
)

# Single-column CHECK constraints for the stored tables, in SQL that is portable across Spark and relational databases.
VALUE_CHECKS = {"age": "age >= 0", "billing_amount": "billing_amount > 0"}

# The 15 string fields of a raw source record, mapped to their CSV headers.
RAW_HEADERS = {
    "name": "Name",
    "age": "Age",
    "gender": "Gender",
    "blood_type": "Blood Type",
    "doctor": "Doctor",
    "hospital": "Hospital",
    "insurance_provider": "Insurance Provider",
    "medical_condition": "Medical Condition",
    "date_of_admission": "Date of Admission",
    "discharge_date": "Discharge Date",
    "room_number": "Room Number",
    "admission_type": "Admission Type",
    "billing_amount": "Billing Amount",
    "medication": "Medication",
    "test_results": "Test Results",
}
RAW_FIELDS = tuple(RAW_HEADERS)

RAW_ADMISSIONS = Table(
    "raw_admissions",
    {"source_row": "bigint", "file_name": "string", "received_at": "timestamp"}
    | dict.fromkeys(RAW_FIELDS, "string"),
    optional=RAW_FIELDS,
)
ADMISSION_CHANGES = Table(
    "admission_changes",
    {"change_id": "bigint", "changed_at": "timestamp", "op": "string"}
    | ADMISSION.types,
    optional=tuple(ADMISSION.attributes),
)
EXTRACT_LINES = Table(
    "extract_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)

_FILTER_LIST_COLUMNS = (
    "hospitals",
    "doctors",
    "admission_types",
    "insurers",
    "conditions",
)
DASHBOARD_FILTERS = Table(
    "dashboard_filters",
    {"filter_id": "bigint", "start_date": "date", "end_date": "date"}
    | dict.fromkeys(_FILTER_LIST_COLUMNS, "array<string>"),
    optional=("start_date", "end_date", *_FILTER_LIST_COLUMNS),
)

TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        RAW_ADMISSIONS,
        ADMISSION_CHANGES,
        EXTRACT_LINES,
        DASHBOARD_FILTERS,
    )
}
