"""Streaming shift assignments: a clean table without repeats, and running counts.

Both keep their per-key state in the query checkpoint and log, per micro-batch,
the keys it changed; readers merge the log. A micro-batch thus costs what it
changes, whatever the size of the table. No watermark is set: rows entered weeks
after their work date are still merged, and the state grows with the number of
keys (triples, or department-day-shift cells), not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.operators.changes import dedupe_assignments
from staffline.streaming.epochs import compact_epochs, fold_if_due, read_epochs, read_stream, write_epoch

ASSIGNMENT_SCHEMA = (
    "assignment_id bigint, employee_id bigint, shift_id bigint, work_date date, "
    "assigned_department_id bigint"
)
COUNT_SCHEMA = "department_id bigint, work_date date, shift_id bigint, assignment_rows bigint"
_COUNT_KEYS = ["department_id", "work_date", "shift_id"]


def _assignment_keys() -> list[Column]:
    """What makes assignments repeat each other; one without an employee repeats none."""
    solo = F.when(F.col("employee_id").isNull(), F.col("assignment_id")).alias("__solo")
    return [F.col("employee_id"), F.col("shift_id"), F.col("work_date"), solo]


def _start(changed: DataFrame, log: str, schema: str, keys: list, checkpoint: str, available_now: bool,
           compact_every: int) -> StreamingQuery:
    """Log the changed keys of every micro-batch."""
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, log, epoch_id)
        fold_if_due(batch.sparkSession, log, schema, keys, epoch_id, compact_every)

    writer = (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_assignment_dedupe(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                            files_per_batch: int | None = None, available_now: bool = True,
                            compact_every: int = 100) -> StreamingQuery:
    """Start keeping the lowest assignment id per (employee, shift, day) as rows stream in.

    Rows with a NULL employee each form their own group (keyed by their id), so
    all of them are kept.
    """
    rows = read_stream(spark, source, "shift_assignment", glob, files_per_batch)
    lowest = rows.groupBy(*_assignment_keys()).agg(
        F.min("assignment_id").alias("assignment_id"),
        F.min_by("assigned_department_id", "assignment_id").alias("assigned_department_id"),
    ).select("assignment_id", "employee_id", "shift_id", "work_date", "assigned_department_id")
    return _start(lowest, f"{out_dir}/lowest", ASSIGNMENT_SCHEMA, _assignment_keys(), f"{out_dir}/checkpoint",
                  available_now, compact_every)


def clean_assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table so far: of the rows logged for a key, the lowest."""
    return dedupe_assignments(read_epochs(spark, f"{out_dir}/lowest", ASSIGNMENT_SCHEMA).drop("epoch"))


def start_daily_shift_counts(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                             files_per_batch: int | None = None, available_now: bool = True,
                             compact_every: int = 100) -> StreamingQuery:
    """Start counting assignment rows per department, day and shift as they stream in."""
    rows = read_stream(spark, source, "shift_assignment", glob, files_per_batch)
    counts = rows.groupBy(F.col("assigned_department_id").alias("department_id"), "work_date",
                          "shift_id").agg(F.count(F.lit(1)).alias("assignment_rows"))
    return _start(counts, f"{out_dir}/counts", COUNT_SCHEMA, _COUNT_KEYS, f"{out_dir}/checkpoint", available_now,
                  compact_every)


def daily_shift_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts so far: each key's total from the latest micro-batch that updated it."""
    log = read_epochs(spark, f"{out_dir}/counts", COUNT_SCHEMA)
    return log.groupBy(*_COUNT_KEYS).agg(
        F.max("assignment_rows").alias("assignment_rows"))


def compact(spark: SparkSession, out_dir: str) -> None:
    """Snapshot the log of counts so later reads skip old epochs."""
    compact_epochs(spark, f"{out_dir}/counts", COUNT_SCHEMA, _COUNT_KEYS)


DAILY_SHIFT_COUNTS_SQL = """
SELECT assigned_department_id AS department_id, work_date, shift_id, count(*) AS assignment_rows
FROM shift_assignment GROUP BY assigned_department_id, work_date, shift_id
"""
