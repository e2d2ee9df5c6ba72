"""Timesheets minute by minute, payslips day by day, record versions at random moments and roster plans."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from helpers import as_bag, d, m

from staffline.operators import feed, payroll, record_history, scheduling, timesheets
from staffline.session import new_work_dir
from staffline.sources import releases
from staffline.sources.schemas import SCHEMAS
from staffline.sources.tables import read_table


def minutes_by_hand(assignments, hours):
    """Every covered minute of every employee, then totals and rests, without intervals."""
    covered = defaultdict(set)
    for _, employee, shift, day, department in assignments:
        rows = [h for h in hours if h[1] == department and h[2] == shift and h[3] <= day]
        if employee is None or not rows:
            continue
        _, _, _, _, start, length = max(rows, key=lambda h: (h[3], h[0]))
        first = (day - dt.date(1970, 1, 1)).days * 1440 + start
        covered[employee].update(range(first, first + length))
    out = {}
    for employee, minutes in covered.items():
        last = None
        for minute in sorted(minutes):
            month = (dt.date(1970, 1, 1) + dt.timedelta(days=minute // 1440)).replace(day=1)
            worked, rest = out.get((employee, month), (0, None))
            if last is not None and minute > last + 1:
                rest = min(rest or minute, minute - last - 1)
            out[employee, month] = (worked + 1, rest)
            last = minute
    return as_bag([(*key, *value) for key, value in out.items()])


def test_timesheets_equal_a_count_of_minutes(spark):
    # Made-up hours and shifts, dense enough to overlap, touch and cross midnight and month ends.
    rng = random.Random(3)
    hours = [(i, rng.randint(1, 2), rng.randint(1, 3), d("2024-01-01") + dt.timedelta(days=rng.choice([0, 15, 31, 60])),
              rng.randrange(0, 1440, 60), rng.choice([0, 240, 480, 660])) for i in range(20)]
    shifts = [(i, rng.choice([1, 2, 3, None]), rng.randint(1, 3), d("2024-01-20") + dt.timedelta(days=rng.randrange(50)),
               rng.randint(1, 3)) for i in range(150)]
    found = timesheets.monthly_timesheets(spark.createDataFrame(shifts, SCHEMAS["shift_assignment"]),
                                          spark.createDataFrame(hours, SCHEMAS["shift_hours"]))
    assert as_bag(found.collect()) == minutes_by_hand(shifts, hours)


def test_night_shifts_are_split_at_the_end_of_a_month(spark):
    hours = [(1, 1, 3, d("2024-01-01"), 22 * 60, 480)]
    shifts = [(1, 7, 3, d("2024-01-31"), 1), (2, 7, 3, d("2024-02-01"), 1)]
    found = timesheets.monthly_timesheets(spark.createDataFrame(shifts, SCHEMAS["shift_assignment"]),
                                          spark.createDataFrame(hours, SCHEMAS["shift_hours"]))
    assert as_bag(found.collect()) == [(7, d("2024-01-01"), 120, None), (7, d("2024-02-01"), 840, 960)]


CONTRACTS = [(1, 1, m("9000.00"), d("2023-01-01"), None), (2, 2, m("9000.01"), d("2024-06-30"), None),
             (3, 3, m("6000.00"), d("2024-01-01"), None), (4, 3, m("7000.55"), d("2024-06-11"), None),
             (5, 4, m("5000.00"), d("2024-01-01"), None), (6, 5, m("5000.00"), d("2024-07-01"), None),
             (7, 9, m("0.10"), d("2024-06-16"), None), (8, 9, m("0.45"), d("2024-06-16"), None)]
ENDS = [(1, None), (3, d("2024-06-05")), (4, d("2024-06-20")), (5, d("2024-05-31")), (8, d("2024-06-16"))]


@pytest.fixture
def staff(spark, hand):
    return (hand["employee"], spark.createDataFrame(CONTRACTS, SCHEMAS["employee_contract"]),
            spark.createDataFrame(ENDS, SCHEMAS["contract_end"]))


def test_payslips_pay_each_day_by_the_contract_in_force(staff):
    expected = [(d("2024-06-01"), 1, 1, 30, m("9000.00")), (d("2024-06-01"), 2, 1, 1, m("300.00")),
                (d("2024-06-01"), 3, 2, 15, m("3333.52")), (d("2024-06-01"), 9, None, 1, m("0.02"))]
    by_hand = ((m("6000.00") * 5 + m("7000.55") * 10) / 30).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert by_hand == m("3333.52")
    assert as_bag(payroll.monthly_payslips(*staff, "2024-06-01").collect()) == as_bag(expected)
    with pytest.raises(ValueError):
        payroll.monthly_payslips(*staff, "2024-06-02")


def test_a_month_run_again_replaces_its_payslips_only(spark, staff):
    employee, contracts, ends = staff
    store = new_work_dir(spark, "payroll")
    assert payroll.saved_payslips(spark, store).count() == 0
    for month, rows in [("2024-05-01", contracts), ("2024-06-01", contracts), ("2024-06-01", contracts.where("employee_id < 3"))]:
        payroll.run_monthly_payroll(spark, employee, rows, ends, month, store)
    saved = Counter((r.month, r.employee_id) for r in payroll.saved_payslips(spark, store).collect())
    assert saved == Counter([(d("2024-05-01"), i) for i in (1, 3, 4)] + [(d("2024-06-01"), i) for i in (1, 2)])


def test_back_pay_is_settled_once(spark, staff):
    employee, contracts, ends = staff
    store, months = new_work_dir(spark, "payroll"), ["2024-06-01", "2024-05-01", "2024-06-01"]
    for month in set(months):
        payroll.run_monthly_payroll(spark, employee, contracts, ends, month, store)
    paid = {(r.month, r.employee_id): r.gross_pay for r in payroll.saved_payslips(spark, store).collect()}
    # A raise for one employee, a contract taken away from another and a late one for a third.
    late = contracts.where("employee_id <> 3").selectExpr(
        "contract_id", "employee_id", "CAST(IF(employee_id = 1, salary + 300, salary) AS DECIMAL(12,2)) AS salary",
        "start_date", "certifications").unionByName(spark.createDataFrame(
            [(30, 6, m("3000.00"), d("2024-06-21"), None)], SCHEMAS["employee_contract"]))
    for _ in range(2):
        found = payroll.settle_back_pay(spark, employee, late, ends, months, store)
        assert as_bag(found.collect()) == as_bag([
            (d("2024-05-01"), 1, m("9000.00"), m("9300.00"), m("300.00")),
            (d("2024-05-01"), 3, m("6000.00"), m("0.00"), m("-6000.00")),
            (d("2024-06-01"), 1, m("9000.00"), m("9300.00"), m("300.00")),
            (d("2024-06-01"), 3, m("3333.52"), m("0.00"), m("-3333.52")),
            (d("2024-06-01"), 6, m("0.00"), m("1000.00"), m("1000.00"))])
    settled = releases.latest_release(spark, store).read(spark, "settlement", payroll.SETTLEMENT_SCHEMA)
    assert settled.count() == 5
    assert paid == {(r.month, r.employee_id): r.gross_pay for r in payroll.saved_payslips(spark, store).collect()}


def test_a_release_is_refused_if_another_came_first(spark):
    store = new_work_dir(spark, "store")
    base = releases.latest_release(spark, store)
    releases.publish(spark, store, base, {"office": {"a": f"{store}/a"}, "shift": {}})
    with pytest.raises(releases.StaleRelease):
        releases.publish(spark, store, base, {"office": {}})
    latest = releases.latest_release(spark, store)
    assert latest == releases.Release(1, {"office": {"a": f"{store}/a"}, "shift": {}})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_gives_the_table_of_any_moment(spark, data_root, folder):
    tables = [read_table(spark, f"{data_root}/{folder}", n)
              for n in ("employee", "employee_change", "employee_contract", "shift_assignment")]
    history = record_history.employee_history(*tables).cache()
    rng = random.Random(1)
    changes = [r.changed_at for r in tables[1].select("changed_at").collect()]
    moments = [*rng.sample(changes, 2), min(changes) - dt.timedelta(days=1), max(changes)]
    for moment in moments:
        at = moment.astimezone(dt.timezone.utc)
        expected = feed.employee_snapshot_asof(*tables, at=at).collect()
        assert as_bag(record_history.records_at(history, at).collect()) == as_bag(expected)


def test_versions_of_one_record(spark, hand):
    # Made-up changes: an edit before the first add, two changes at one moment, a delete and a return.
    def at(hour):
        return dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)

    def change(i, op, hour, name):
        return (i, op, 50, name, None, 1, 1, None, at(hour))
    rows = [change(1, "edit", 1, "ignored"), change(3, " ADD", 2, "A"), change(3, " ADD", 2, "A"),
            change(4, "edit", 2, "B"), change(5, "delete", 5, None), change(6, "delete", 6, None),
            change(7, "edit", 30 - 23, "C")]
    history = record_history.employee_history(
        hand["employee"].where("employee_id = 6"), spark.createDataFrame(rows, SCHEMAS["employee_change"]),
        hand["employee_contract"], hand["shift_assignment"])
    found = as_bag((r.employee_id, r.version, r.full_name, r.valid_from, r.valid_to) for r in history.selectExpr(
        "employee_id", "version", "full_name", "hour(valid_from) valid_from", "hour(valid_to) valid_to").collect())
    assert found == as_bag([(6, 1, "Employee F", None, None), (50, 1, "A", 2, 2), (50, 2, "B", 2, 5), (50, 3, "C", 7, None)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roster_plan_fills_as_many_cells_as_possible(spark, data_root, folder):
    names = ("department", "shift", "employee", "shift_assignment")
    department, shift, employee, assignments = (read_table(spark, f"{data_root}/{folder}", n) for n in names)
    week = [d("2024-01-14") + dt.timedelta(days=i) for i in range(7)]
    plan = scheduling.plan_weekly_roster(department, shift, employee, assignments, week[0]).collect()
    assert as_bag(r[:3] for r in plan) == as_bag(scheduling.roster_gaps(department, shift, assignments, week).collect())
    home = {r.employee_id: r.department_id for r in employee.collect()}
    busy = {(r.employee_id, r.work_date) for r in assignments.where("work_date BETWEEN '2024-01-14' AND '2024-01-20'").collect()}
    asked = [(r.employee_id, r.work_date) for r in plan if r.employee_id is not None]
    assert len(set(asked)) == len(asked) and not busy & set(asked)
    assert all(home[r.employee_id] == r.department_id for r in plan if r.employee_id is not None)
    free = Counter((dep, day) for e, dep in home.items() for day in week if (e, day) not in busy)
    gaps, filled = Counter((r.department_id, r.work_date) for r in plan), Counter(
        (r.department_id, r.work_date) for r in plan if r.employee_id is not None)
    assert all(filled[cell] == min(n, free[cell]) for cell, n in gaps.items())
    again = scheduling.plan_weekly_roster(department, shift, employee.repartition(5), assignments.repartition(7), week[0])
    assert as_bag(again.collect()) == as_bag(plan)
    added = scheduling.planned_assignments(spark.createDataFrame(plan), assignments).collect()
    ids = [r.assignment_id for r in added]
    assert len(set(ids)) == len(asked) and min(ids) > assignments.agg({"assignment_id": "max"}).first()[0]
