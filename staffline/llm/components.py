"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tables import saved


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node among the node and its neighbours."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = links.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger_only else joined
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b"))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of a link.

    ``links`` has two columns of one type. Direction, repeated links and links of
    a node to itself do not matter; links with a null end are left out. Each turn
    moves links closer to stars around the smallest nodes and writes them to the
    shared folder; the number of turns grows with the logarithm of the longest
    path, not with the size of a component.
    """
    a, b = links.columns
    edges = saved(spark, links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct(), "links")
    mark = None
    while (new := _mark(edges)) != mark:
        mark = new
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).where("a > b").distinct()
        small = _to_smallest(large, larger_only=False).unionByName(
            large.groupBy("a").agg(F.min("b").alias("b"))).where("a > b").distinct()
        edges = saved(spark, small, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
