"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.session import new_work_dir

#: Bits of a key filter: 4 MB, whatever the number of keys.
FILTER_BITS = 1 << 25


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    Cuts the lineage: work that several later steps need runs once, and a lost
    executor costs only the tasks it was running.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one computation, removed as soon as its result is written."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def saved(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like ``saved``, until the result is there."""
        path = new_work_dir(self.spark, purpose)
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame, purpose: str) -> DataFrame:
        """Save the result and remove the tables that led to it."""
        kept = saved(self.spark, df, purpose)
        for path in self.paths:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = []
        return kept


def input_partitions(spark: SparkSession) -> int:
    """Partition count for explicit repartitioning: that of the session's shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_ids(count: int, seen: int) -> range:
    """Ids for the next rows of this task, unique across tasks; ``seen`` rows had one before."""
    start = (TaskContext.get().partitionId() << 33) + seen
    return range(start, start + count)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit set that tells tasks which 64-bit keys may be in a column.

    Its size does not depend on the input. Keys that share a bit with a listed one
    pass too, so a join with the real keys must follow.
    """
    words = (keys.select(F.pmod(F.col(column), F.lit(FILTER_BITS)).alias("place"))
             .selectExpr("CAST(place DIV 32 AS INT) AS word", "shiftleft(1L, CAST(place % 32 AS INT)) AS bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return bits


def listed_keys(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the keys that may be listed in a key filter."""
    place = keys.view(np.int64) & (FILTER_BITS - 1)
    return np.flatnonzero((bits[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1))
