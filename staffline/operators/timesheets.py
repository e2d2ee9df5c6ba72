"""Working time from the planned hours of shifts: monthly timesheets and rest between shifts.

Times are minutes since 1970-01-01 without clock changes, so a night shift simply
runs on past midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import month_start
from staffline.plans.latest import pick_per_key

DAY = 24 * 60


def _day_of(minute: Column) -> Column:
    return F.date_from_unix_date(F.floor(minute / DAY).cast("int"))


def _minute_of(day: Column) -> Column:
    return F.unix_date(day).cast("long") * DAY


def hours_in_force(shift_hours: DataFrame) -> DataFrame:
    """Planned hours per department and shift with the days on which they apply.

    Of rows that start to apply on the same day, the highest ``hours_id`` counts.
    ``valid_to`` is the first day of the next row, NULL for the last.
    """
    current = pick_per_key(shift_hours, ["department_id", "shift_id", "valid_from"], ["hours_id"],
                           ["start_minute", "length_minutes"])
    following = F.lead("valid_from").over(Window.partitionBy("department_id", "shift_id").orderBy("valid_from"))
    return current.withColumn("valid_to", following)


def planned_times(assignments: DataFrame, shift_hours: DataFrame) -> DataFrame:
    """The assignments with ``from_minute`` and ``to_minute``, both NULL where no hours are planned.

    The hours are those in force on the work date for the assigned department and
    shift. They are found by an ordinary join, in which each assignment meets at
    most one row, as the periods of one department and shift never overlap.
    """
    hours = hours_in_force(shift_hours).where("length_minutes > 0").select(
        F.col("department_id").alias("__department"), F.col("shift_id").alias("__shift"),
        "valid_from", "valid_to", "start_minute", "length_minutes")
    applies = (
        (F.col("assigned_department_id") == F.col("__department")) & (F.col("shift_id") == F.col("__shift"))
        & (F.col("work_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("work_date") < F.col("valid_to")))
    )
    start = _minute_of(F.col("work_date")) + F.col("start_minute")
    return assignments.join(hours, applies, "left").select(
        *assignments.columns, start.alias("from_minute"), (start + F.col("length_minutes")).alias("to_minute"))


def monthly_timesheets(assignments: DataFrame, shift_hours: DataFrame) -> DataFrame:
    """Minutes worked per employee and calendar month, and the shortest rest before a shift of that month.

    Overlapping and repeated shifts count once and touching ones leave no rest.
    Time past the end of a month counts for the next month; a rest counts for the
    month in which it ends.

    Each shift is compared with the latest end among the employee's earlier ones:
    what lies beyond is newly covered time, and a later start ends a rest. One
    row per employee and start time goes into that ordered pass, so an employee
    named on very many rows brings no more than the minutes of the calendar.
    """
    times = planned_times(assignments.where(F.col("employee_id").isNotNull()), shift_hours)
    shifts = times.where(F.col("from_minute").isNotNull()).groupBy("employee_id", "from_minute").agg(
        F.max("to_minute").alias("to_minute"))
    earlier = Window.partitionBy("employee_id").orderBy("from_minute").rowsBetween(Window.unboundedPreceding, -1)
    ordered = shifts.withColumn("busy_until", F.max("to_minute").over(earlier))
    new_from = F.greatest("from_minute", "busy_until")
    covered = ordered.where(F.col("busy_until").isNull() | (F.col("to_minute") > F.col("busy_until"))).select(
        "employee_id", new_from.alias("new_from"), "to_minute",
        F.when(F.col("from_minute") > F.col("busy_until"), F.col("from_minute") - F.col("busy_until")).alias("rest"))
    first, last = month_start(_day_of(F.col("new_from"))), month_start(_day_of(F.col("to_minute") - 1))
    by_month = covered.select("*", F.posexplode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("nth", "month"))
    minutes = (F.least("to_minute", _minute_of(F.add_months("month", 1)))
               - F.greatest("new_from", _minute_of(F.col("month"))))
    return by_month.groupBy("employee_id", "month").agg(
        F.sum(minutes).alias("worked_minutes"),
        F.min(F.when(F.col("nth") == 0, F.col("rest"))).alias("shortest_rest_minutes"))


# Stretches are built by numbering the breaks; minutes are cut at every month that a stretch touches.
MONTHLY_TIMESHEETS_SQL = """
WITH h AS (SELECT * FROM shift_hours QUALIFY row_number() OVER (
             PARTITION BY department_id, shift_id, valid_from ORDER BY hours_id DESC) = 1),
t AS (SELECT DISTINCT a.employee_id, a.work_date + to_minutes(h.start_minute) AS s,
             a.work_date + to_minutes(h.start_minute + h.length_minutes) AS e
      FROM shift_assignment a ASOF JOIN h ON a.assigned_department_id = h.department_id
       AND a.shift_id = h.shift_id AND a.work_date >= h.valid_from
      WHERE a.employee_id IS NOT NULL AND h.length_minutes > 0),
b AS (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY employee_id ORDER BY s, e
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new FROM t),
g AS (SELECT *, sum(new) OVER (PARTITION BY employee_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM b),
r AS (SELECT employee_id, min(s) AS s, max(e) AS e FROM g GROUP BY employee_id, n),
x AS (SELECT *, date_diff('minute', lag(e) OVER (PARTITION BY employee_id ORDER BY s), s) AS rest FROM r),
m AS (SELECT *, unnest(generate_series(date_trunc('month', s), e - INTERVAL 1 MINUTE, INTERVAL 1 MONTH)) AS month FROM x)
SELECT employee_id, CAST(month AS DATE) AS month,
       CAST(sum(date_diff('minute', greatest(s, month), least(e, month + INTERVAL 1 MONTH))) AS BIGINT) AS worked_minutes,
       min(CASE WHEN date_trunc('month', s) = month THEN rest END) AS shortest_rest_minutes
FROM m GROUP BY employee_id, month
"""
