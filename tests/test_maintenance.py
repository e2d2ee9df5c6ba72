"""Series of changes published together, merged roles, monthly storage and the running salary budget."""

from __future__ import annotations

import pytest
from helpers import as_bag, d, m

from staffline import jobs
from staffline.operators import budget, changes, maintenance, reports, submissions
from staffline.session import new_work_dir
from staffline.sources import monthly, releases
from staffline.sources.schemas import SCHEMAS, STAFF_TABLES
from staffline.sources.tables import read_staff_tables, read_table


def rows(df):
    return as_bag(df.collect())


@pytest.fixture
def store(spark):
    return new_work_dir(spark, "store")


def test_staff_changes_are_published_with_their_backup(spark, hand, store):
    output = new_work_dir(spark, "output")
    report = [tuple(r) for r in maintenance.run_staff_changes(spark, hand, store, output).collect()]
    assert report == [
        (1, "raise_veteran_salaries", "employee_contract", 2, 8), (2, "promote_role", "employee", 1, 6),
        (3, "relocate_offices", "office", 2, 4), (4, "purge_old_assignments", "shift_assignment", 5, 5),
        (5, "purge_unused_roles", "job_role", 1, 3), (6, "purge_future_contracts", "employee_contract", 1, 7),
        (7, "dedupe_assignments", "shift_assignment", 0, 5), (8, "add_bonus", "employee_contract", 7, 7)]
    latest = releases.latest_release(spark, store)
    assert set(latest.tables) == set(STAFF_TABLES)
    salaries = {r.contract_id: r.salary for r in latest.read(spark, "employee_contract", SCHEMAS["employee_contract"]).collect()}
    assert salaries == {1: m("5600.17"), 2: m("7800.00"), 3: m("9100.00"), 4: m("11100.00"), 5: m("5100.00"),
                        6: m("6100.00"), 7: m("8100.00")}
    assert spark.read.parquet(f"{output}/below_minimum_salary").count() == 0
    assert rows(spark.read.parquet(f"{output}/backup/department")) == rows(hand["department"])


@pytest.mark.parametrize("failing", ["step", "backup_tables", "check_min_salary"])
def test_a_failure_leaves_the_earlier_tables_in_force(spark, hand, store, monkeypatch, failing):
    maintenance.run_staff_changes(spark, hand, store, new_work_dir(spark, "output"))
    before = releases.latest_release(spark, store)

    def fail(*_):
        raise RuntimeError("made to fail")
    steps = maintenance.YEARLY_STEPS
    if failing == "step":
        steps = (*steps[:5], maintenance.Step("broken", "office", fail))
    else:
        monkeypatch.setattr(maintenance, failing, fail)
    with pytest.raises(RuntimeError):
        maintenance.run_staff_changes(spark, hand, store, new_work_dir(spark, "output"), steps)
    assert releases.latest_release(spark, store) == before
    assert before.read(spark, "employee", SCHEMAS["employee"]).count() == 6


def test_roles_are_merged_once(spark, hand, store):
    # Made-up repeats of one name, with other case and white space around it.
    roles = hand["job_role"].unionByName(spark.createDataFrame(
        [(7, " guide\t"), (8, "GUIDE"), (9, "Gu ide"), (10, None), (11, None)], SCHEMAS["job_role"]))
    staff = hand["employee"].unionByName(spark.createDataFrame(
        [(20, "G", None, 1, 8, None), (21, "H", None, 1, 99, None)], SCHEMAS["employee"]))
    found = maintenance.merge_duplicate_roles(spark, roles, staff, store)
    assert {r.role_id: (r.kept_role_id, r.employees) for r in found.collect() if r.role_id > 3} == {
        4: (4, 0), 7: (4, 0), 8: (4, 1), 9: (9, 0), 10: (10, 0), 11: (11, 0)}
    latest = releases.latest_release(spark, store)
    merged = [latest.read(spark, n, SCHEMAS[n]) for n in ("job_role", "employee")]
    assert {r.role_id for r in merged[0].collect()} == {1, 2, 3, 4, 9, 10, 11}
    assert {r.employee_id: r.role_id for r in merged[1].collect() if r.employee_id > 6} == {20: 4, 21: 99}
    assert maintenance.merge_duplicate_roles(spark, *merged, store).where("role_id <> kept_role_id").count() == 0


@pytest.mark.parametrize("before", ["2024-03-10", "2024-03-01", "2030-01-01"])
def test_monthly_purge_equals_the_plain_one(spark, data_root, store, before):
    table = read_table(spark, f"{data_root}/odd", "shift_assignment")
    monthly.store_by_month(spark, table, store)
    stored = releases.latest_release(spark, store).tables[monthly.TABLE]
    report = monthly.purge_by_month(spark, store, before).collect()
    assert rows(monthly.stored_assignments(spark, store)) == rows(changes.purge_old_assignments(table, before))
    left = releases.latest_release(spark, store).tables[monthly.TABLE]
    assert {month for month, path in left.items() if stored[month] != path} == ({"2024-03-01"} if before == "2024-03-10" else set())
    assert sum(r.deleted_rows + r.kept_rows for r in report) == table.count()
    again = monthly.purge_by_month(spark, store, before).collect()
    assert all(r.deleted_rows == 0 for r in again) and releases.latest_release(spark, store).tables[monthly.TABLE] == left


def test_rows_without_a_date_are_kept(spark, store):
    table = spark.createDataFrame([(1, 1, 1, None, 1), (2, 1, 1, d("2024-01-01"), 1)], SCHEMAS["shift_assignment"])
    monthly.store_by_month(spark, table, store)
    found = monthly.purge_by_month(spark, store, "2024-02-01").collect()
    assert as_bag(found) == as_bag([(None, 0, 1), (d("2024-01-01"), 1, 0)])
    assert [r.assignment_id for r in monthly.stored_assignments(spark, store).collect()] == [1]


@pytest.mark.parametrize("most_parts", [1, 50])
def test_budget_follows_every_change(spark, hand, store, monkeypatch, most_parts):
    monkeypatch.setattr(budget, "MOST_PARTS", most_parts)
    employee, contracts = hand["employee"], hand["employee_contract"]

    def check():
        assert rows(budget.saved_budget(spark, store)) == rows(reports.salary_budget_by_year(contracts, employee))
    budget.start_budget(spark, contracts, employee, store)
    check()
    new = spark.createDataFrame([(20, 1, m("1.00"), d("2022-09-01"), None), (21, 6, m("5.00"), d("2030-01-01"), None),
                                 (22, 77, m("9.00"), d("2022-01-01"), None)], SCHEMAS["employee_contract"])
    budget.change_contracts(spark, store, employee, added=new)
    contracts = contracts.unionByName(new)
    check()
    for gone in ("contract_id = 1", "contract_id IN (20, 21)"):  # one of two in a year, then the last of them
        budget.change_contracts(spark, store, employee, removed=contracts.where(gone))
        contracts = contracts.where(f"NOT ({gone})")
        check()
    moves = spark.createDataFrame([(1, 1, -1), (1, 5, 1), (77, 2, 1), (5, 5, -1)],
                                  "employee_id bigint, department_id bigint, change int")
    budget.move_employees(spark, store, moves)
    employee = employee.where("employee_id <> 5").selectExpr(
        "employee_id", "full_name", "phone", "IF(employee_id = 1, 5, department_id) AS department_id", "role_id",
        "birth_date").unionByName(spark.createDataFrame([(77, "N", None, 2, 1, None)], SCHEMAS["employee"]))
    check()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_maintained_budget_equals_a_new_count(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    tables = read_staff_tables(spark, path)
    employee = jobs.apply_employee_changes(spark, path)
    statuses = submissions.submission_statuses(read_table(spark, path, "contract_submission"),
                                               tables["employee_contract"], employee)
    contracts = tables["employee_contract"].unionByName(
        statuses.where("status = 'accepted'").select(tables["employee_contract"].columns))
    contracts = changes.purge_future_contracts(changes.raise_veteran_salaries(contracts, employee))
    found = jobs.maintain_salary_budget(spark, path)
    assert rows(found) == rows(reports.salary_budget_by_year(contracts, employee))
