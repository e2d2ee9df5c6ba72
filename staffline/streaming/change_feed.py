"""Applying the employee change feed as a stream.

The stream keeps, in its state store, one summary per employee (the winning
change, the latest add or edit, whether an add exists). Summaries are maxima,
so copies and late arrivals change nothing. After each micro-batch the
decisions for the employees it touched are logged; readers merge them with the
starting table. That table lies in buckets whose size is bounded, of which a
micro-batch reads only those that its employees fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.functions.text import CHANGE_OPS, normalized_op
from staffline.operators.feed import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_VALUES,
    apply_decisions,
    decide,
    named_employee_ids,
    summarize_changes,
)
from staffline.session import list_folder, write_once
from staffline.streaming.epochs import compact_epochs, fold_if_due, read_epochs, read_stream, write_epoch

DECISION_SCHEMA = (
    "employee_id bigint, action string, full_name string, phone string, department_id bigint, "
    "role_id bigint, birth_date date, change_id bigint, changed_at timestamp, refused boolean"
)

#: A starting employee; an id that only contracts or assignments name has no row.
STARTING_SCHEMA = (
    "employee_id bigint, full_name string, phone string, department_id bigint, role_id bigint, birth_date date, "
    "has_row boolean, named boolean"
)
BUCKET_ROWS = 200_000


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("employee_id"), F.lit(buckets)).cast("int")


def _write_starting(spark: SparkSession, root: str, employee: DataFrame, named_ids: DataFrame,
                    bucket_rows: int) -> str:
    """Write the starting employees once, in as many buckets as their number asks for; returns the folder."""
    stored = [n for n in list_folder(spark, root) if n.startswith("buckets=")]
    if stored:
        return f"{root}/{stored[0]}"
    buckets = employee.count() // bucket_rows + 1
    rows = (employee.select(*EMPLOYEE_COLUMNS, F.lit(True).alias("has_row"))
            .join(named_ids.distinct().withColumn("named", F.lit(True)), "employee_id", "full")
            .withColumn("bucket", _bucket(buckets)))
    return write_once(rows.repartition("bucket"), f"{root}/buckets={buckets}", partition_by="bucket")


def starting_rows(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """The starting employees; only the buckets that ``ids`` fall into, if given."""
    names = [n for n in list_folder(spark, folder) if n.startswith("bucket=")]
    if ids is not None:
        touched = ids.select(_bucket(int(folder.rpartition("=")[2]))).distinct().collect()
        names = sorted({f"bucket={r[0]}" for r in touched} & set(names))
    if not names:
        return spark.createDataFrame([], STARTING_SCHEMA)
    return spark.read.schema(STARTING_SCHEMA).parquet(*[f"{folder}/{n}" for n in names])


def start_employee_change_stream(spark: SparkSession, source: str, out_dir: str, employee: DataFrame,
                                 contracts: DataFrame, assignments: DataFrame,
                                 glob: str | None = None, files_per_batch: int | None = None,
                                 available_now: bool = True, compact_every: int = 100,
                                 bucket_rows: int = BUCKET_ROWS) -> StreamingQuery:
    """Start merging the change feed in ``source`` into ``employee``; state under ``out_dir``.

    After ``compact_every`` micro-batches the decision log is compacted if it has
    doubled. A bucket of the starting table holds about ``bucket_rows`` employees.
    """
    # The starting employees, and the ids that contracts and assignments name, are fixed
    # for the stream; a restart finds them with its state.
    starting = _write_starting(spark, f"{out_dir}/starting", employee,
                               named_employee_ids(contracts, assignments), bucket_rows)
    changes = read_stream(spark, source, "employee_change", glob, files_per_batch)
    valid = changes.withColumn("op", normalized_op("op")).where(F.col("op").isin(*CHANGE_OPS))
    summaries = summarize_changes(valid)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        # Materialize the summaries first: the decisions then read a plain table.
        touched = spark.read.parquet(write_epoch(batch, f"{out_dir}/summaries", epoch_id))
        known = starting_rows(spark, starting, touched)
        write_epoch(decide(known.where("has_row"), touched, known.where("named").select("employee_id")),
                    f"{out_dir}/decisions", epoch_id)
        fold_if_due(spark, f"{out_dir}/decisions", DECISION_SCHEMA, ["employee_id"], epoch_id, compact_every)

    writer = (
        summaries.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_employees(spark: SparkSession, out_dir: str) -> DataFrame:
    """The employee table so far: the starting rows with the latest decision on each."""
    starting = f"{out_dir}/starting"
    folder = next(n for n in list_folder(spark, starting) if n.startswith("buckets="))
    latest = read_epochs(spark, f"{out_dir}/decisions", DECISION_SCHEMA).groupBy("employee_id").agg(
        F.max(F.struct("epoch", "action", *EMPLOYEE_VALUES)).alias("__d"))
    decisions = latest.select("employee_id", F.col("__d.action").alias("action"),
                              *[F.col(f"__d.{c}").alias(c) for c in EMPLOYEE_VALUES])
    return apply_decisions(starting_rows(spark, f"{starting}/{folder}").where("has_row"), decisions)


def compact(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the decision log so later reads skip the epochs it covers."""
    return compact_epochs(spark, f"{out_dir}/decisions", DECISION_SCHEMA, ["employee_id"])
