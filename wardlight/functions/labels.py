"""Display labels for hospitals, doctors, admission types and age groups in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Prepended to the key to build a fallback label when a hospital or doctor name is null.
HOSPITAL_PREFIX = "Hospital "
DOCTOR_PREFIX = "Dr. "


def display_hospital(key: str) -> Column:
    """Return ``hospital_name``, falling back to a label built from the key if it is null."""
    return expr(f"coalesce(hospital_name, concat('{HOSPITAL_PREFIX}', {key}))")


def display_doctor(key: str) -> Column:
    """Return ``doctor_name``, falling back to a label built from the key if it is null."""
    return expr(f"coalesce(doctor_name, concat('{DOCTOR_PREFIX}', {key}))")


def display_type() -> Column:
    """Return ``admission_type``, falling back to the default type if it is null."""
    return expr("coalesce(admission_type, 'Standard')")


def age_group(age: str = "age") -> Column:
    """Bucket an age into its reporting group. A null age gives null."""
    return expr(
        f"case when {age} < 18 then '0-17' when {age} < 35 then '18-34' when {age} < 50 then '35-49'"
        f" when {age} < 65 then '50-64' when {age} >= 65 then '65+' end"
    )
