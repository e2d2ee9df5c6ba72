"""A dense 0..n-1 index over a table's keys, computed without a single-task sort.

Keys are spread over a fixed number of hash buckets; each bucket ranks its own
keys, and a prefix sum over the (at most ``buckets``) bucket sizes turns those
ranks into one global index. The index depends only on the key values, never
on partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def dense_index(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS,
                index_col: str = "__idx") -> DataFrame:
    """``df``'s distinct non-NULL ``key`` values with a dense index ``index_col``.

    Each bucket's window holds about ``1/buckets`` of the keys; the prefix-sum
    window runs over one row per bucket.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(
        "__bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    ranked = keys.withColumn(
        "__pos", F.row_number().over(Window.partitionBy("__bucket").orderBy(key)) - 1)
    sizes = ranked.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__off"))
    return ranked.join(F.broadcast(offsets), "__bucket").select(
        key, (F.col("__off") + F.col("__pos")).alias(index_col))
