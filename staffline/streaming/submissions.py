"""Validating contract submissions as a stream.

Two queries read the submissions. One keeps every received row in a Parquet
sink, whose own commit log makes it exactly-once. The other keeps, in its
state store, the first claim (lowest submission id) on each contract id and
logs after each micro-batch which claims stand accepted. A claim that a lower
submission later overtakes is replaced in the log, so a contract is accepted
once whichever submission arrives first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.operators.submissions import (
    CONTRACT_COLUMNS,
    status_expr,
    submission_statuses,
    utc_date,
)
from staffline.session import list_folder, path_exists, write_once
from staffline.sources.schemas import SCHEMAS
from staffline.streaming.epochs import compact_epochs, fold_if_due, read_epochs, read_stream, write_epoch

CLAIM_SCHEMA = (
    "contract_id bigint, submission_id bigint, employee_id bigint, salary decimal(12,2), "
    "start_date date, certifications string, status string"
)


def start_submission_streams(spark: SparkSession, source: str, out_dir: str, contracts: DataFrame,
                             employee: DataFrame, glob: str | None = None,
                             files_per_batch: int | None = None, available_now: bool = True,
                             compact_every: int = 100) -> list[StreamingQuery]:
    """Start the intake and claim queries over the submissions in ``source``.

    Every ``compact_every`` micro-batches the claim log is compacted.
    """
    subs = read_stream(spark, source, "contract_submission", glob, files_per_batch)
    received = subs.writeStream.format("parquet").option("path", f"{out_dir}/received").option(
        "checkpointLocation", f"{out_dir}/checkpoint-received")
    claims = subs.withColumn(
        "start_date", F.coalesce(F.col("start_date"), utc_date(F.col("submitted_at")))
    ).groupBy("contract_id").agg(
        F.min(F.struct("submission_id", "employee_id", "salary", "start_date", "certifications"))
        .alias("__c"))

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        # Materialize the updated claims first: the checks then read a plain table.
        first = spark.read.parquet(
            write_epoch(batch.select("contract_id", "__c.*"), f"{out_dir}/updated-claims", epoch_id))
        stored = contracts.select("contract_id").join(
            first.select("contract_id"), "contract_id", "left_semi").withColumn("__exists", F.lit(True))
        known = employee.select("employee_id").join(
            first.select("employee_id"), "employee_id", "left_semi").distinct().withColumn(
            "__known", F.lit(True))
        judged = first.join(stored, "contract_id", "left").join(known, "employee_id", "left")
        status = status_expr(F.coalesce("__known", F.lit(False)), F.col("salary"),
                             F.coalesce("__exists", F.lit(False)))
        write_epoch(judged.select("contract_id", "submission_id", "employee_id", "salary",
                                  "start_date", "certifications", status.alias("status")),
                    f"{out_dir}/claims", epoch_id)
        fold_if_due(spark, f"{out_dir}/claims", CLAIM_SCHEMA, ["contract_id"], epoch_id, compact_every)

    claim_writer = (claims.writeStream.outputMode("update")
                    .option("checkpointLocation", f"{out_dir}/checkpoint-claims").foreachBatch(on_batch))
    if available_now:
        received, claim_writer = received.trigger(availableNow=True), claim_writer.trigger(availableNow=True)
    return [received.start(), claim_writer.start()]


def received_submissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every submission row received so far, copies included."""
    path = f"{out_dir}/received"
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], SCHEMAS["contract_submission"])
    return spark.read.schema(SCHEMAS["contract_submission"]).parquet(path)


def stream_statuses(spark: SparkSession, out_dir: str, contracts: DataFrame,
                    employee: DataFrame) -> DataFrame:
    """The status of every submission received so far, one row per submission id."""
    return submission_statuses(received_submissions(spark, out_dir), contracts, employee)


def accepted_contracts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Contracts accepted so far: the latest logged claim per contract id, if accepted."""
    log = read_epochs(spark, f"{out_dir}/claims", CLAIM_SCHEMA)
    latest = log.groupBy("contract_id").agg(
        F.max(F.struct("epoch", "status", "employee_id", "salary", "start_date", "certifications"))
        .alias("__l"))
    return latest.where(F.col("__l.status") == "accepted").select(
        "contract_id", *[F.col(f"__l.{c}").alias(c) for c in CONTRACT_COLUMNS if c != "contract_id"])


def contracts_with_accepted(spark: SparkSession, out_dir: str, contracts: DataFrame) -> DataFrame:
    """The contracts table with every accepted submission appended once."""
    return contracts.select(*CONTRACT_COLUMNS).unionByName(accepted_contracts(spark, out_dir))


def publish_intake(spark: SparkSession, out_dir: str, contracts: DataFrame, employee: DataFrame) -> str:
    """Write what the streams have decided so far as one version; returns its folder.

    The version is named by the last micro-batches of received rows and of claims, so
    one that is published while either stream lags behind is followed by another. It holds
    ``employee_contract`` (the accepted rows to read after the stored ones),
    ``statuses`` and ``quarantine``. Publishing again without new submissions
    changes nothing; a later version takes the place of this one.
    """
    claims = [int(n.removeprefix("epoch=")) for n in list_folder(spark, f"{out_dir}/claims") if n.startswith("epoch=")]
    received = [int(n.removesuffix(".compact")) for n in list_folder(spark, f"{out_dir}/received/_spark_metadata")
                if n.removesuffix(".compact").isdigit()]
    version = f"{out_dir}/published/version={max(received, default=-1)}-{max(claims, default=-1)}"
    statuses = spark.read.parquet(write_once(
        submission_statuses(received_submissions(spark, out_dir), contracts, employee), f"{version}/statuses"))
    write_once(statuses.where(F.col("status") != "accepted"), f"{version}/quarantine")
    write_once(accepted_contracts(spark, out_dir), f"{version}/employee_contract")
    return version


def compact(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the claim log so later reads skip the epochs it covers."""
    return compact_epochs(spark, f"{out_dir}/claims", CLAIM_SCHEMA, ["contract_id"])
