"""Weekly load and rest checks on made-up assignments."""

from __future__ import annotations

from helpers import d

from staffline.operators import scheduling
from staffline.sources.schemas import SCHEMAS


def test_weekly_overtime_counts_distinct_shifts(spark, hand):
    # Made-up week of 2024-01-08 (Monday): six distinct shifts plus a repeat.
    days = ["2024-01-08", "2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12", "2024-01-14", "2024-01-14"]
    rows = [(i, 1, 1, d(x), 1) for i, x in enumerate(days, 1)] + [(20, 2, 1, d("2024-01-08"), 1)]
    a = spark.createDataFrame(rows, SCHEMAS["shift_assignment"])
    got = [tuple(r) for r in scheduling.weekly_overtime(a).collect()]
    assert got == [(1, d("2024-01-08"), 6)]
    assert scheduling.weekly_overtime(a, limit=6).count() == 0


def test_night_then_morning(spark, hand):
    rows = [(1, 1, 3, d("2024-02-01"), 1), (2, 1, 1, d("2024-02-02"), 1), (3, 1, 1, d("2024-02-02"), 1),
            (4, 2, 3, d("2024-02-01"), 1), (5, 2, 2, d("2024-02-02"), 1), (6, None, 3, d("2024-02-01"), 1)]
    a = spark.createDataFrame(rows, SCHEMAS["shift_assignment"])
    got = [tuple(r) for r in scheduling.short_rest_after_night(a, hand["shift"]).collect()]
    assert got == [(1, d("2024-02-01"), d("2024-02-02"))]


def test_shifts_without_first_aid_with_missing_and_repeated_rows(spark):
    # Made-up rows: 1 and 2 are first-aiders, 2 is stored twice, 3 and 4 are not.
    employees = [(i, f"Employee {i}", None, home, 1, None) for i, home in [(1, 1), (2, 1), (2, 1), (3, 1), (4, None), (5, None)]]
    contracts = [(1, 1, None, d("2024-01-02"), "First Aid; crane"), (2, 2, None, d("2024-01-01"), "first aid"),
                 (3, 3, None, d("2024-01-01"), "crane"), (4, 5, None, None, "first aid")]
    days = [(3, 1, "2024-01-01", 1), (3, 1, "2024-01-01", 1), (4, 1, "2024-01-01", 1), (1, 1, "2024-01-01", 1),
            (3, 2, "2024-01-02", 1), (2, 3, "2024-01-02", 2), (2, 1, "2024-01-02", 2), (None, 1, "2024-01-03", 1),
            (3, 1, None, 1), (3, 1, "2024-01-03", None), (9, 1, "2024-01-03", 1)]
    assignments = [(i, e, s, x and d(x), home) for i, (e, s, x, home) in enumerate(days)]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in
              [("shift_assignment", assignments), ("employee", employees), ("employee_contract", contracts)]]
    assert set(map(tuple, scheduling.shifts_without_first_aid(*tables).collect())) == {
        (1, d("2024-01-01"), 1, 3, 2), (1, d("2024-01-02"), 2, 1, 1), (1, None, 1, 1, 0),
        (None, d("2024-01-03"), 1, 1, 0), (1, d("2024-01-03"), 1, 1, 3)}
    assert scheduling.shifts_without_first_aid(tables[0].limit(0), *tables[1:]).count() == 0
