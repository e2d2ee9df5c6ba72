"""Streaming sources and an idempotent per-micro-batch log.

Each micro-batch writes its output to a fresh staging folder and then renames
it to ``<root>/epoch=<id>``. A batch replayed after a failure finds its epoch
folder already complete and writes nothing, and a crashed attempt leaves only
an unread staging folder; nothing is ever overwritten or deleted. The source
offsets and operator state in the query's checkpoint make a restart resume
where it stopped.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.session import folder_bytes, list_folder, path_exists, rename, write_once
from staffline.sources.schemas import SCHEMAS

SNAPSHOTS = "_compacted"


def read_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` under its declared schema.

    ``glob`` keeps only matching file names (for a folder holding several
    tables); ``files_per_batch`` caps the files read per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> str:
    """Write one micro-batch's rows to ``<root>/epoch=<id>`` once; return that folder.

    If an earlier attempt of the batch completed, its output stands.
    """
    return write_once(df, f"{root.rstrip('/')}/epoch={epoch_id}")


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    names = list_folder(spark, f"{root}/{SNAPSHOTS}")
    uptos = [int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")]
    return max(uptos) if uptos else None


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Logged micro-batches with an ``epoch`` column; empty if none was written yet.

    If the log was compacted, the latest snapshot stands in for every epoch it
    covers, and only later epoch folders are read (the epoch filter prunes the
    others before any file is opened).
    """
    full = f"{schema}, epoch bigint"
    root = root.rstrip("/")
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    log = spark.read.schema(full).option("basePath", root).parquet(root)
    upto = _latest_snapshot(spark, root)
    if upto is None:
        return log
    snapshot = spark.read.schema(full).parquet(f"{root}/{SNAPSHOTS}/upto={upto}")
    return snapshot.unionByName(log.where(F.col("epoch") > F.lit(upto)))


def compact_epochs(spark: SparkSession, root: str, schema: str,
                   keys: Sequence[str | Column]) -> int | None:
    """Fold the log to its latest row per key into a snapshot; return the epoch it covers.

    Every log here keeps, per key, the value of its latest micro-batch, so the
    snapshot plus later epochs reads the same as the whole log. Nothing is
    deleted; older epoch folders are simply no longer read.
    """
    root = root.rstrip("/")
    log = read_epochs(spark, root, schema)
    top = log.agg(F.max("epoch")).first()[0]
    if top is None or top == _latest_snapshot(spark, root):
        return top
    latest = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    folded = log.withColumn("__rank", F.row_number().over(latest)).where(
        F.col("__rank") == 1).drop("__rank")
    staging = f"{root}/_staging/compacted-{uuid.uuid4().hex}"
    folded.write.mode("errorifexists").parquet(staging)
    rename(spark, staging, f"{root}/{SNAPSHOTS}/upto={top}")
    return top


def fold_if_due(spark: SparkSession, root: str, schema: str, keys: Sequence[str | Column],
                epoch_id: int, every: int) -> None:
    """Compact the log after each ``every``-th micro-batch (0: never), once it has doubled since the last time.

    Waiting for that keeps the cost of folding in proportion to the rows logged,
    however large the table has become.
    """
    if not every or epoch_id % every != every - 1:
        return
    upto = _latest_snapshot(spark, root)
    if upto is not None:
        later = [n for n in list_folder(spark, root) if n.startswith("epoch=") and int(n[6:]) > upto]
        if sum(folder_bytes(spark, f"{root}/{n}") for n in later) < folder_bytes(
                spark, f"{root}/{SNAPSHOTS}/upto={upto}"):
            return
    compact_epochs(spark, root, schema, keys)
