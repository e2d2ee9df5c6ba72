"""Generators are valid and reproducible; approximate reports stay within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from staffline.operators import generate, reports
from staffline.sources.tables import read_table


def test_generated_contracts_are_valid_and_repeatable(spark, data_root):
    employee = read_table(spark, f"{data_root}/sf0.001", "employee")
    a = generate.generate_contracts(employee, 3000, seed=5)
    b = generate.generate_contracts(employee.repartition(5), 3000, seed=5)
    assert a.exceptAll(b).count() == 0 == b.exceptAll(a).count()
    s = a.agg(F.min("contract_id"), F.max("contract_id"), F.count_distinct("contract_id"),
              F.min("salary"), F.max("salary"), F.min("start_date"), F.max("start_date")).first()
    assert (s[0], s[1], s[2]) == (1, 3000, 3000)
    assert str(s[3]) >= "5000.00" and str(s[4]) <= "24999.99"
    assert a.join(employee, "employee_id", "left_anti").count() == 0
    assert a.where("certifications = ''").count() == 0
    assert generate.generate_contracts(employee, 3000, seed=6).exceptAll(a).count() > 0


def test_generated_assignments_have_unique_triples(spark, data_root):
    folder = f"{data_root}/sf0.001"
    employee, shift = read_table(spark, folder, "employee"), read_table(spark, folder, "shift")
    a = generate.generate_assignments(employee, shift, 20000, seed=9)
    assert a.count() == 20000
    assert a.groupBy("employee_id", "shift_id", "work_date").count().where("count > 1").count() == 0
    wrong = a.join(employee.select("employee_id", "department_id"), "employee_id").where(
        "assigned_department_id <> department_id")
    assert wrong.count() == 0
    assert a.where("work_date < date'2024-01-01' OR work_date > date'2025-02-28'").count() == 0
    again = generate.generate_assignments(employee.repartition(3), shift, 20000, seed=9)
    assert a.exceptAll(again).count() == 0


def test_approx_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    contracts, employee = read_table(spark, folder, "employee_contract"), read_table(spark, folder, "employee")
    approx = {r.department_id: r for r in reports.approx_salary_quantiles(contracts, employee).collect()}
    salaries = {}
    for r in contracts.join(employee.select("employee_id", "department_id"), "employee_id").select(
            "department_id", "salary").collect():
        salaries.setdefault(r.department_id, []).append(r.salary)
    assert set(approx) == set(salaries)
    for dep, values in salaries.items():
        n = len(values)
        assert approx[dep].contract_count == n
        for q, v in ((0.5, approx[dep].p50), (0.9, approx[dep].p90)):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
            assert min(values) <= v <= max(values)


def test_approx_distinct_workers_within_five_percent(spark, data_root):
    a = read_table(spark, f"{data_root}/sf0.01", "shift_assignment")
    exact = {r.work_date: r.n for r in a.groupBy("work_date").agg(
        F.count_distinct("employee_id").alias("n")).collect()}
    approx = {r.work_date: r.workers for r in reports.approx_distinct_workers_per_day(a).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_generated_base_tables_are_consistent(spark):
    from staffline.operators.quality import check_foreign_keys, check_primary_keys, check_unique_phone

    tables = generate.generate_base_tables(spark, n=50, seed=3, n_employees=400)
    assert {n: df.count() for n, df in tables.items()} == {
        "department": 50, "job_role": 50, "office": 50, "shift": 3, "employee": 400}
    names = {r.role_id: r.role_name for r in tables["job_role"].where("role_id <= 2").collect()}
    assert names == {1: "Junior Assistant", 2: "Senior Keeper"}
    staff = dict(tables)
    staff["employee_contract"] = generate.generate_contracts(tables["employee"], 1000, seed=3)
    staff["shift_assignment"] = generate.generate_assignments(tables["employee"], tables["shift"], 2000, 3)
    assert check_primary_keys(staff, list(staff)).count() == 0
    assert check_foreign_keys(staff).count() == 0
    assert check_unique_phone(tables["employee"]).count() == 0
    again = generate.generate_base_tables(spark, n=50, seed=3, n_employees=400)["employee"]
    assert again.exceptAll(tables["employee"]).count() == 0
