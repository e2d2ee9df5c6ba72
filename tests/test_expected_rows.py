"""Reports and checks against rows written by hand from the small staff database in ``helpers``."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from helpers import as_bag, d, m

from staffline.operators import history, publish, quality, reports, scheduling
from staffline.session import checkpoint_root, rename, write_once
from staffline.sources.schemas import SCHEMAS

JUNIOR, SENIOR, VET = "Junior Assistant", "Senior Keeper", "Veterinarian"


def rows(df):
    return as_bag(df.collect())


def test_employee_lists(hand):
    e, c, a = hand["employee"], hand["employee_contract"], hand["shift_assignment"]
    assert rows(reports.employee_directory(e, hand["department"], hand["job_role"])) == as_bag([
        (1, "Employee A", "Reptiles", JUNIOR), (2, "Employee B", "Reptiles", SENIOR),
        (3, "Employee C", "Birds", JUNIOR), (4, "Employee D", "Mammals", JUNIOR),
        (5, "Employee E", "Mammals", VET), (6, "Employee F", "Birds", JUNIOR)])
    assert rows(reports.employee_profile(e, hand["department"], hand["job_role"], c, [1, 5, 6])) == as_bag([
        (1, "Employee A", "Reptiles", JUNIOR, "0500000001", d("1990-12-01"), m("7000.00"), d("2023-12-31"), "first aid"),
        (5, "Employee E", "Mammals", VET, None, d("2000-02-29"), m("10000.00"), d("2026-03-18"), None),
        (6, "Employee F", "Birds", JUNIOR, "0500000006", d("1999-01-01"), None, None, None)])
    assert rows(reports.employees_without_contract(e, c)) == [(6, "Employee F", 2)]
    assert [r[0] for r in rows(reports.inactive_employees(e, a))] == [3, 4, 5, 6]
    assert [r[0] for r in rows(reports.inactive_employees(e, a, "2025-01-01", "2025-01-01"))] == [1, 3, 4, 5, 6]


def test_employee_year_summary(hand):
    got = {r.employee_id: (r.year_end_salary, r.shifts, r.last_work_date) for r in reports.employee_year_summary(
        hand["employee"], hand["department"], hand["job_role"], hand["employee_contract"],
        hand["shift_assignment"]).collect()}
    assert got == {1: (m("7000.00"), 5, d("2024-02-01")), 2: (m("11000.00"), 4, d("2024-12-31")),
                   3: (m("5000.00"), 0, None), 4: (m("6000.00"), 0, None), 5: (None, 0, None), 6: (None, 0, None)}


def test_counts_and_budgets(hand):
    assert rows(reports.salary_budget_by_year(hand["employee_contract"], hand["employee"])) == as_bag([
        (1, 2022, m("5000.15"), 1), (1, 2023, m("7000.00"), 1), (1, 2024, m("20000.00"), 1),
        (2, 2024, m("5000.00"), 1), (5, 2023, m("6000.00"), 1), (5, 2026, m("18000.00"), 1)])
    assert rows(reports.table_row_counts(hand)) == as_bag([
        ("department", 5), ("job_role", 4), ("office", 4), ("shift", 3), ("employee", 6),
        ("employee_contract", 8), ("shift_assignment", 10)])
    assert rows(reports.department_headcount_by_role(hand["employee"], hand["job_role"])) == as_bag([
        (1, 1, JUNIOR, 1), (1, 2, SENIOR, 1), (2, 1, JUNIOR, 2), (5, 1, JUNIOR, 1), (5, 3, VET, 1)])


def test_shift_reports(hand):
    a = hand["shift_assignment"]
    coverage = rows(reports.shift_coverage_daily(a))
    assert (1, d("2024-01-15"), 1, 1, 2) in coverage and (2, d("2024-01-15"), 3, 1, 1) in coverage
    assert len(coverage) == 9
    assert rows(reports.workload_by_role_month(a, hand["employee"], hand["job_role"])) == as_bag([
        (1, JUNIOR, d("2024-01-01"), 4, 1), (1, JUNIOR, d("2024-02-01"), 1, 1), (2, SENIOR, d("2024-01-01"), 1, 1),
        (2, SENIOR, d("2024-03-01"), 2, 1), (2, SENIOR, d("2024-12-01"), 1, 1), (2, SENIOR, d("2025-01-01"), 1, 1)])
    assert rows(reports.night_shift_share(a, hand["shift"])) == [(1, 4, 0, 0.0), (2, 5, 1, 0.2)]
    assert rows(reports.double_booked_employees(a)) == [(1, d("2024-01-15"), 2, 3)]


def test_roster_keeps_days_with_unknown_shifts(hand, spark):
    # Made-up assignment to a shift that does not exist.
    odd = spark.createDataFrame([(1, 4, 9, d("2024-01-16"), 5)], SCHEMAS["shift_assignment"])
    assert rows(reports.weekly_roster(odd, hand["shift"], "2024-01-14")) == [(5, d("2024-01-16"), (), (), ())]


def test_contracts_in_time(hand):
    c, a = hand["employee_contract"], hand["shift_assignment"]
    assert rows(history.current_contract_asof(c, "2024-01-01")) == as_bag([
        (1, 2, m("7000.00"), d("2023-12-31")), (2, 3, m("9000.00"), d("2024-01-01")), (4, 6, m("6000.00"), d("2023-01-01"))])
    assert rows(history.employee_tenure(c, "2024-01-01")) == as_bag([
        (1, d("2022-06-01"), 579, 2), (2, d("2024-01-01"), 0, 1), (4, d("2023-01-01"), 365, 1)])
    assert rows(history.salary_growth_per_employee(c)) == as_bag([
        (1, 2, m("5000.15"), m("7000.00"), m("1999.85"), 1), (2, 2, m("9000.00"), m("11000.00"), m("2000.00"), 1),
        (3, 1, m("5000.00"), m("5000.00"), m("0.00"), 0), (4, 1, m("6000.00"), m("6000.00"), m("0.00"), 0),
        (5, 2, m("8000.00"), m("10000.00"), m("2000.00"), 1)])
    early = history.assignments_before_first_contract(a, c.where("employee_id = 1"))
    assert [r[0] for r in rows(early)] == [10, 6, 7, 8, 9]
    assert quality.check_min_salary(c).count() == 0
    assert [r.contract_id for r in quality.check_min_salary(c, "5000.15").collect()] == [5]


def test_gaps(hand, spark):
    # Contract 2 of employee 1 ended the day before the last of their January shifts.
    ends = spark.createDataFrame([(2, d("2024-01-30")), (3, None), (1, d("2022-07-01"))], SCHEMAS["contract_end"])
    assert rows(history.contract_gaps(hand["employee_contract"], ends, hand["shift_assignment"])) == [
        (2, 1, d("2024-01-30"), None, 2, d("2024-01-31"), d("2024-02-01"))]
    day = d("2024-01-15")
    gaps = scheduling.roster_gaps(hand["department"], hand["shift"], hand["shift_assignment"], [day, day])
    free = {(x, day, s) for x in (1, 2, 3, 5, 6) for s in (1, 2, 3)} - {(1, day, 1), (1, day, 2), (2, day, 3)}
    assert set(rows(gaps)) == free and gaps.count() == len(free)
    assert scheduling.roster_gaps(hand["department"], hand["shift"], hand["shift_assignment"], []).count() == 0


def test_salary_transaction_publishes_low_salaries(hand, spark, tmp_path):
    low = hand["employee_contract"].where("salary < 9000")
    got = publish.salary_change_transaction(spark, low, str(tmp_path / "low"))
    assert sorted(r.salary for r in got.collect()) == sorted(r.salary + 100 for r in low.collect())


def test_folders_are_written_once(spark, tmp_path):
    path = str(tmp_path / "out" / "rows")
    write_once(spark.range(3), path)
    write_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(FileExistsError):
        rename(spark, str(tmp_path / "other"), path)
    assert spark.read.parquet(path).count() == 3


def test_a_cluster_needs_a_shared_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(
        getCheckpointDir=lambda: None, master="spark://cluster:7077"))
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        checkpoint_root(session)
