"""Declared schemas, keys and references of the staff tables.

Every table is read under the schema declared here, never an inferred one.
The first column of each table is its key. Only the columns listed in
``NULLABLE`` may hold NULL in valid data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "department": _schema(("department_id", LongType()), ("department_name", StringType())),
    "job_role": _schema(("role_id", LongType()), ("role_name", StringType())),
    "office": _schema(
        ("office_id", LongType()), ("department_id", LongType()), ("office_location", StringType())
    ),
    "shift": _schema(("shift_id", LongType()), ("shift_type", StringType())),
    "shift_hours": _schema(
        ("hours_id", LongType()),
        ("department_id", LongType()),
        ("shift_id", LongType()),
        ("valid_from", DateType()),
        ("start_minute", LongType()),
        ("length_minutes", LongType()),
    ),
    "employee": _schema(
        ("employee_id", LongType()),
        ("full_name", StringType()),
        ("phone", StringType()),
        ("department_id", LongType()),
        ("role_id", LongType()),
        ("birth_date", DateType()),
    ),
    "employee_contract": _schema(
        ("contract_id", LongType()),
        ("employee_id", LongType()),
        ("salary", MONEY),
        ("start_date", DateType()),
        ("certifications", StringType()),
    ),
    "contract_end": _schema(("contract_id", LongType()), ("end_date", DateType())),
    "shift_assignment": _schema(
        ("assignment_id", LongType()),
        ("employee_id", LongType()),
        ("shift_id", LongType()),
        ("work_date", DateType()),
        ("assigned_department_id", LongType()),
    ),
    "employee_change": _schema(
        ("change_id", LongType()),
        ("op", StringType()),
        ("employee_id", LongType()),
        ("full_name", StringType()),
        ("phone", StringType()),
        ("department_id", LongType()),
        ("role_id", LongType()),
        ("birth_date", DateType()),
        ("changed_at", TimestampType()),
    ),
    "contract_submission": _schema(
        ("submission_id", LongType()),
        ("contract_id", LongType()),
        ("employee_id", LongType()),
        ("salary", MONEY),
        ("start_date", DateType()),
        ("certifications", StringType()),
        ("submitted_at", TimestampType()),
    ),
}

# The seven tables of the staff database, parents before children.
STAFF_TABLES: tuple[str, ...] = (
    "department",
    "job_role",
    "office",
    "shift",
    "employee",
    "employee_contract",
    "shift_assignment",
)

# Feeds of changes sent in from the staff screens; not part of a backup.
FEED_TABLES: tuple[str, ...] = ("employee_change", "contract_submission")

ALL_TABLES: tuple[str, ...] = STAFF_TABLES + FEED_TABLES

# Columns allowed to be NULL in valid staff data.
NULLABLE: frozenset[str] = frozenset({"office_location", "phone", "birth_date", "certifications"})

# References between staff tables: (child table, child column, parent table, parent key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("employee", "department_id", "department", "department_id"),
    ("office", "department_id", "department", "department_id"),
    ("shift_assignment", "assigned_department_id", "department", "department_id"),
    ("employee", "role_id", "job_role", "role_id"),
    ("employee_contract", "employee_id", "employee", "employee_id"),
    ("shift_assignment", "employee_id", "employee", "employee_id"),
    ("shift_assignment", "shift_id", "shift", "shift_id"),
)

# Reference tables of fixed, small size.
DIMENSIONS: frozenset[str] = frozenset({"department", "job_role", "office", "shift"})


def key_of(table: str) -> str:
    """The key column of a table: its first column."""
    return SCHEMAS[table].fieldNames()[0]


def required_columns(table: str) -> list[str]:
    """Columns that must not be NULL in valid rows of a table."""
    return [c for c in SCHEMAS[table].fieldNames() if c not in NULLABLE]


def dependents(names: list[str] | tuple[str, ...]) -> list[str]:
    """The named tables and every staff table that refers to them, directly or not.

    Returned in the order of ``STAFF_TABLES``.
    """
    closed = set(names)
    unknown = closed - set(STAFF_TABLES)
    if unknown:
        raise ValueError(f"not staff tables: {sorted(unknown)}")
    grown = True
    while grown:
        grown = False
        for child, _, parent, _ in REFERENCES:
            if parent in closed and child not in closed:
                closed.add(child)
                grown = True
    return [t for t in STAFF_TABLES if t in closed]
