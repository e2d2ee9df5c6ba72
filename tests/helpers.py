"""Helpers shared by the tests: DuckDB views, order-free comparison, made-up staff rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from staffline.sources.schemas import SCHEMAS


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of plain tuples, for order-insensitive comparison."""
    return sorted((tuple(_cell(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def m(s: str) -> Decimal:
    return Decimal(s)


# A small staff database made up for the tests, with boundary cases: month and
# year edges, NULL dates and locations, repeated assignments, a wrong department.
HAND_ROWS = {
    "department": [(1, "Reptiles"), (2, "Birds"), (3, "Aquarium"), (5, "Mammals"), (6, "Administration")],
    "job_role": [(1, "Junior Assistant"), (2, "Senior Keeper"), (3, "Veterinarian"), (4, "Guide")],
    "office": [(1, 1, "South Wing"), (2, 1, None), (3, 2, "East Wing"), (4, 5, "West Wing")],
    "shift": [(1, "morning"), (2, "evening"), (3, "night")],
    "employee": [
        (1, "Employee A", "0500000001", 1, 1, d("1990-12-01")),
        (2, "Employee B", "0500000002", 1, 2, d("1985-12-31")),
        (3, "Employee C", "0500000003", 2, 1, d("1992-11-30")),
        (4, "Employee D", None, 5, 1, None),
        (5, "Employee E", None, 5, 3, d("2000-02-29")),
        (6, "Employee F", "0500000006", 2, 1, d("1999-01-01")),
    ],
    "employee_contract": [
        (1, 1, m("5000.15"), d("2022-06-01"), None),
        (2, 1, m("7000.00"), d("2023-12-31"), "first aid"),
        (3, 2, m("9000.00"), d("2024-01-01"), None),
        (4, 2, m("11000.00"), d("2024-12-31"), None),
        (5, 3, m("5000.00"), d("2024-05-01"), None),
        (6, 4, m("6000.00"), d("2023-01-01"), None),
        (7, 5, m("8000.00"), d("2026-03-17"), None),
        (8, 5, m("10000.00"), d("2026-03-18"), None),
    ],
    "shift_assignment": [
        (1, 1, 1, d("2024-01-15"), 1), (2, 1, 1, d("2024-01-15"), 1), (3, 1, 2, d("2024-01-15"), 1),
        (4, 1, 1, d("2024-01-31"), 1), (5, 1, 1, d("2024-02-01"), 1), (6, 2, 3, d("2024-01-15"), 2),
        (7, 2, 1, d("2024-03-01"), 1), (8, 2, 1, d("2024-03-02"), 1), (9, 2, 1, d("2024-12-31"), 1),
        (10, 2, 1, d("2025-01-01"), 1),
    ],
}
