"""Reports on the hand-made database, with exact expected rows."""

from __future__ import annotations

from decimal import Decimal

from helpers import HAND_ROWS, d, m

from staffline.operators import history, reports
from staffline.sources.schemas import SCHEMAS


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_birthdays_in_december(hand):
    rows = reports.birthdays_in_month(hand["employee"]).orderBy("employee_id").collect()
    assert [(r.employee_id, r.birth_day, r.birth_year) for r in rows] == [(1, 1, 1990), (2, 31, 1985)]


def test_salary_above_department_mean_both_forms(hand):
    c, e = hand["employee_contract"], hand["employee"]
    sub = ids(reports.salary_above_dept_avg_subquery(c, e), "contract_id")
    win = ids(reports.salary_above_dept_avg_window(c, e), "contract_id")
    assert sub == win == [3, 4, 8]


def test_mean_is_not_rounded(spark):
    # 29,999 salaries of 0.02 and one of 0.01: the mean 0.0199996... rounds to 0.020000 at
    # six places, which would wrongly drop every 0.02 contract.
    rows = [(i, 1, Decimal("0.02"), d("2024-01-01"), None) for i in range(1, 30000)]
    rows.append((30000, 1, Decimal("0.01"), d("2024-01-01"), None))
    c = spark.createDataFrame(rows, SCHEMAS["employee_contract"])
    e = spark.createDataFrame([(1, "Made Up", None, 1, 1, None)], SCHEMAS["employee"])
    assert reports.salary_above_dept_avg_window(c, e).count() == 29999
    assert reports.salary_above_dept_avg_subquery(c, e).count() == 29999


def test_available_on_a_date(hand, spark):
    e, a = hand["employee"], hand["shift_assignment"]
    assert ids(reports.available_employees_not_in(e, a, "2024-01-15"), "employee_id") == [3, 4, 5, 6]
    assert ids(reports.available_employees_not_exists(e, a, "2024-01-15"), "employee_id") == [3, 4, 5, 6]
    with_null = a.unionByName(spark.createDataFrame([(99, None, 1, d("2024-01-15"), 1)],
                                                    SCHEMAS["shift_assignment"]))
    assert reports.available_employees_not_in(e, with_null, "2024-01-15").count() == 0
    assert ids(reports.available_employees_not_exists(e, with_null, "2024-01-15"),
               "employee_id") == [3, 4, 5, 6]
    assert reports.available_employees_not_in(e, a, "1999-01-01").count() == 6


def test_veterans_join_and_intersect(hand):
    e, c = hand["employee"], hand["employee_contract"]
    assert ids(reports.veteran_employees_join(e, c), "employee_id") == [1]
    assert ids(reports.veteran_employees_intersect(e, c), "employee_id") == [1]


def test_departments_without_office(hand):
    assert ids(reports.departments_without_office(hand["department"], hand["office"]),
               "department_id") == [3, 6]


def test_role_diversity_forms(hand):
    e, dep = hand["employee"], hand["department"]
    having = sorted(tuple(r) for r in reports.role_diversity_having(e, dep).collect())
    derived = sorted(tuple(r) for r in reports.role_diversity_derived(e, dep).collect())
    assert having == derived == [(1, "Reptiles", 2), (5, "Mammals", 2)]


def test_department_budget(hand):
    rows = reports.department_salary_budget(hand["employee_contract"], hand["employee"],
                                            hand["department"]).collect()
    assert [tuple(r) for r in rows] == [(1, "Reptiles", m("20000.00"), 1), (2, "Birds", m("5000.00"), 1)]


def test_top_active_keeps_exactly_min(hand):
    rows = reports.top_active_employees(hand["shift_assignment"], hand["employee"]).collect()
    assert [(r.employee_id, r.shift_count) for r in rows] == [(1, 5)]


def test_weekly_roster_lists(hand):
    rows = reports.weekly_roster(hand["shift_assignment"], hand["shift"], "2024-01-14").collect()
    got = {(r.department_id, r.work_date): (r.morning, r.evening, r.night) for r in rows}
    assert got == {(1, d("2024-01-15")): ([1], [1], []), (2, d("2024-01-15")): ([], [], [2])}


def test_contract_history_changes(hand):
    rows = history.contract_history(hand["employee_contract"]).collect()
    changes = {r.contract_id: r.salary_change for r in rows}
    assert changes == {1: None, 2: m("1999.85"), 3: None, 4: m("2000.00"), 5: None, 6: None,
                       7: None, 8: m("2000.00")}


def test_percentiles_are_observed_salaries(hand):
    rows = reports.salary_percentiles_by_department(hand["employee_contract"], hand["employee"]).collect()
    by = {r.department_id: r for r in rows}
    # department 1: 5000.15, 7000, 9000, 11000
    assert (by[1].p25, by[1].p50, by[1].p75) == (m("5000.15"), m("7000.00"), m("9000.00"))


def test_headcount_trend_zero_months(hand):
    rows = history.headcount_trend_monthly(hand["employee_contract"], "2022-05-01", "2022-07-01").collect()
    assert [(r.month, r.headcount, r.new_hires) for r in rows] == [
        (d("2022-05-01"), 0, 0), (d("2022-06-01"), 1, 1), (d("2022-07-01"), 1, 0)]


def test_longest_streak_earliest_on_tie(spark):
    rows = [(i, 1, 1, d(x), 1) for i, x in enumerate(
        ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-05", "2024-01-06", "2024-01-09"], 1)]
    a = spark.createDataFrame(rows, SCHEMAS["shift_assignment"])
    r = history.longest_work_streak(a).first()
    assert (r.streak_days, r.streak_start, r.streak_end) == (2, d("2024-01-01"), d("2024-01-02"))


def test_monthly_payroll_uses_contract_in_force(hand):
    rows = history.monthly_payroll_by_department(hand["employee_contract"], hand["employee"], 2024).collect()
    got = {(r.department_id, r.month): (r.payroll, r.headcount) for r in rows}
    # On 2024-01-01 employee 1 is on contract 2 and employee 2 on contract 3 (starts that day).
    assert got[(1, d("2024-01-01"))] == (m("16000.00"), 2)
    assert got[(5, d("2024-01-01"))] == (m("6000.00"), 1)
    assert (2, d("2024-05-01")) in got and (2, d("2024-04-01")) not in got


def test_certification_items_trimmed_and_case_free(spark):
    rows = [(1, 1, m("6000"), d("2024-01-01"), "  First Aid ; forklift"),
            (2, 2, m("6000"), d("2024-01-01"), " ; "),
            (3, 3, m("6000"), d("2024-01-01"), None)]
    c = spark.createDataFrame(rows, SCHEMAS["employee_contract"])
    e = spark.createDataFrame([(i, "Made Up", None, 1, 1, None) for i in (1, 2, 3, 4)], SCHEMAS["employee"])
    r = reports.certification_coverage(e, c).first()
    assert (r.employees, r.certified_employees, r.first_aid_employees) == (4, 1, 1)


def test_hand_rows_cover_every_staff_table():
    assert set(HAND_ROWS) >= {"department", "job_role", "office", "shift", "employee",
                              "employee_contract", "shift_assignment"}


def test_salary_above_role_mean(hand):
    # Department 1: role 1 (employee 1: 5000.15, 7000.00) and role 2 (employee 2: 9000, 11000).
    got = ids(reports.salary_above_role_avg(hand["employee_contract"], hand["employee"]), "contract_id")
    assert got == [2, 4, 8]
