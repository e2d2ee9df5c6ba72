"""Merging the employee change feed: latest wins, copies act once, deletes refused when in use."""

from __future__ import annotations

import datetime as dt

from helpers import d

from staffline.operators import feed
from staffline.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# Made-up changes: an edit arriving after a later-stamped one, a copy, a bad op,
# a refused delete, an accepted delete, an add, and a change to an unknown id.
CHANGES = [
    (1, " EDIT", 3, "C new", None, 2, 1, None, ts("2025-01-02 10:00:00")),
    (2, "edit", 3, "C older", None, 5, 1, None, ts("2025-01-01 10:00:00")),
    (2, "edit", 3, "C older", None, 5, 1, None, ts("2025-01-01 10:00:00")),
    (3, "rename", 3, "C bad", None, 2, 1, None, ts("2025-01-05 10:00:00")),
    (4, "delete", 1, None, None, None, None, None, ts("2025-01-03 10:00:00")),
    (5, "delete", 6, None, None, None, None, None, ts("2025-01-03 10:00:00")),
    (6, "add", 7, "G", "0500000007", 1, 2, d("2001-01-01"), ts("2025-01-04 10:00:00")),
    (7, "edit", 42, "Nobody", None, 1, 1, None, ts("2025-01-04 10:00:00")),
]


def test_merge(hand, spark):
    changes = spark.createDataFrame(CHANGES, SCHEMAS["employee_change"])
    result = feed.apply_employee_changes(hand["employee"], changes, hand["employee_contract"],
                                         hand["shift_assignment"])
    rows = {r.employee_id: r for r in result.employees.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7]
    assert rows[3].full_name == "C new" and rows[3].department_id == 2
    assert rows[1].full_name == "Employee A"
    assert [r.employee_id for r in result.refused_deletes.collect()] == [1]
    ignored = {(r.change_id, r.reason) for r in feed.ignored_changes(hand["employee"], changes).collect()}
    assert ignored == {(3, "unknown_op"), (7, "unknown_employee")}


def test_snapshot_and_moves(hand, spark):
    changes = spark.createDataFrame(CHANGES, SCHEMAS["employee_change"])
    args = (hand["employee"], changes, hand["employee_contract"], hand["shift_assignment"])
    before = feed.employee_snapshot_asof(*args, at="2024-12-31T00:00:00+00:00")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, hand["employee"].collect()))
    mid = {r.employee_id: r.full_name for r in feed.employee_snapshot_asof(
        *args, at="2025-01-01T12:00:00+00:00").collect()}
    assert mid[3] == "C older"
    moves = [(r.change_id, r.from_department_id, r.to_department_id)
             for r in feed.employee_department_moves(hand["employee"], changes).collect()]
    assert sorted(moves) == [(1, 5, 2), (2, 2, 5)]
