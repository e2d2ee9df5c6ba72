"""A Merkle manifest of a table: one hash for all its rows, and a proof for each row.

The rows of each group (such as a document's source) are ordered and hashed, and
every sixteen consecutive hashes are hashed again until one is left, the group's
subroot; the subroots, in the order of their groups, are reduced to the root in the
same way. A row's proof holds the hashes beside its path to the root: with them and
the row alone, the root can be computed again.

Each node is labelled with the interval of row numbers that it covers. A node lies
below another if its interval lies inside, so ancestors are attached by joining on
interval containment, level by level; the bucket that an interval of a level falls in
serves as the join key, and no key has more than sixteen nodes below it. What is left
of a parent's interval without the node's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import Scratch

FANOUT = 16
DIGEST = 256
PATH = "array<struct<left: string, right: string>>"


def row_hash(values: Sequence[Column]) -> Column:
    """The SHA-256 (lower-case hex) of a row: each value with its length in bytes before it, ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), DIGEST)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), DIGEST))


def proof_text(path: Column) -> Column:
    """The sibling hashes of a proof, from the row up to the root, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside.left, beside.right)), "")


def build_manifest(spark: SparkSession, rows: DataFrame, columns: Sequence[str], group: str, key: str,
                   carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per input row: ``key``, ``leaf``, ``subroot``, ``root`` and ``path``, with the columns of ``carry``.

    ``leaf`` is the hash of ``columns``, ``path`` the proof (see ``fold``). Rows of a
    group are ordered by ``key``, NULL first, then by hash, so repeated keys have a
    fixed order. A NULL group is a group of its own and comes first. Texts may be of any
    length, NULL or empty. Other columns are ignored, whatever their names; an empty table gives
    an empty manifest.
    """
    scratch = Scratch(spark)
    carry = dict(carry or {})
    # A prefix tells a NULL group from any text and sorts before them all.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(key).alias("row_key"), row_hash([F.col(c) for c in columns]).alias("hash"),
                         F.struct(F.lit(None).alias("none"), *(c.alias(n) for n, c in carry.items())).alias("carried"))
    levels = _hash_levels(scratch, _numbered(scratch, leaves, ["row_key", "hash"]))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("row_key"), "hash")
    group_levels = _hash_levels(scratch, _numbered(scratch, subroots, ["row_key"]))
    root = _tops(group_levels).select("tree", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    groups = _with_paths(group_levels, root).select(
        F.col("row_key").alias("tree"), F.struct(F.col("hash").alias("subroot"), "root").alias("root"), "path")
    groups = scratch.saved(groups, "manifest-groups")
    found = _with_paths(levels, groups).select(
        F.col("row_key").alias(key), F.col("hash").alias("leaf"), "root.subroot", "root.root", "path",
        *(F.col(f"carried.{name}").alias(name) for name in carry))
    return scratch.result(found, "manifest")


def _numbered(scratch: Scratch, leaves: DataFrame, order: list[str]) -> DataFrame:
    """The leaves with their intervals ``first`` to ``last`` (exclusive) and the ``size`` of their tree.

    Rows are sorted across tasks and numbered in each; what the tasks before have of a
    tree is added afterwards, so a tree of any size is spread over many tasks.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = scratch.saved(ordered.withColumn("place", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftrightunsigned("place", 33)
    runs = ordered.groupBy("tree", task.alias("task")).agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = scratch.saved(runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"),
                                     F.sum("rows").over(tree).alias("size")), "manifest-runs")
    number = F.col("place") + F.col("shift")
    return ordered.withColumn("task", task).join(runs, ["tree", "task"]).select(
        *leaves.columns, number.alias("first"), (number + 1).alias("last"), "size")


def _bucket(level: int) -> Column:
    return F.floor(F.col("first") / F.lit(FANOUT**level))


def _hash_levels(scratch: Scratch, leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, each with its ``children``."""
    levels = [scratch.saved(leaves, "manifest-level")]
    most = levels[0].agg(F.max("size")).first()[0] or 0
    while FANOUT ** (len(levels) - 1) < most:
        below = levels[-1].where(F.col("size") > FANOUT ** (len(levels) - 1))
        nodes = below.groupBy("tree", _bucket(len(levels)).alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct("first", "last", "hash"))).alias("children"),
            F.min("first").alias("first"), F.max("last").alias("last"), F.first("size").alias("size"))
        hashed = F.sha2(F.array_join(F.col("children.hash"), ""), DIGEST)
        levels.append(scratch.saved(nodes.select("tree", "first", "last", "size", "children", hashed.alias("hash")),
                                    "manifest-level"))
    return levels


def _is_top(level: int) -> Column:
    return F.col("size") <= FANOUT**level


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node left of each tree."""
    tops = levels[0].where(_is_top(0)).select("tree", "hash")
    for level, nodes in enumerate(levels[1:], 1):
        tops = tops.unionByName(nodes.where(_is_top(level)).select("tree", "hash"))
    return tops


def _with_paths(levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The leaves with ``root`` and ``path``, starting from what ``trees`` says of the top of each tree."""
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        tops = nodes.where(_is_top(level)).join(trees, "tree")
        if above is None:
            above = tops
            continue
        parents = above.select(F.col("tree").alias("above_tree"), _bucket(level + 1).alias("bucket"),
                               F.col("first").alias("from"), F.col("last").alias("to"), F.col("children").alias("family"),
                               "root", F.col("path").alias("upper"))
        inside = ((F.col("tree") == F.col("above_tree")) & (_bucket(level + 1) == F.col("bucket"))
                  & (F.col("first") >= F.col("from")) & (F.col("last") <= F.col("to")))
        left = F.filter("family", lambda node: node.last <= F.col("first"))
        right = F.filter("family", lambda node: node.first >= F.col("last"))
        beside = F.struct(F.array_join(left.hash, "").alias("left"), F.array_join(right.hash, "").alias("right"))
        below = nodes.where(~_is_top(level)).join(parents, inside)
        above = tops.unionByName(below.select(*nodes.columns, "root", F.concat(F.array(beside), "upper").alias("path")))
    return above
