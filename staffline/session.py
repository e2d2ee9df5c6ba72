"""Spark session settings and the shared work folder.

Jobs that write (backups, published tables, stream state) put their output
under the folder the cluster names in ``spark.checkpoint.dir``, so that it is
shared by all executors and survives the loss of any one of them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large inputs: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions. Streaming state
# lives in RocksDB. They must be in place before a stream's first start.
SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state in RocksDB: kept off the JVM heap, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "staffline", extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. Where
    neither is set, a local master gets a private folder; on a cluster that is an
    error, since executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="staffline-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/staffline/{purpose}-{uuid.uuid4().hex}"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def modification_time(spark: SparkSession, path: str) -> int:
    """Last modification time of a file or folder, in milliseconds."""
    fs, hpath = _status(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on Spark's file system; an error if the target exists or the move fails."""
    fs, src = _status(spark, source)
    _, dst = _status(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def write_once(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` to ``path`` unless an earlier attempt completed it; returns the path.

    The rows go to a staging folder beside it first, so the path never holds half
    of them. What a failed attempt leaves behind is never read.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        staging = f"{folder}/_staging/{name}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging, partitionBy=partition_by)
        rename(spark, staging, path)
    return path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty if it does not exist."""
    fs, hpath = _status(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hpath)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files in a folder."""
    fs, hpath = _status(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark writes to."""
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))
