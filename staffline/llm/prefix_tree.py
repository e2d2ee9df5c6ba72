"""The tree of all beginnings that conversations share, with what each could save.

A conversation is a sequence of turns, each named by a key of fixed length. The
sequences are sorted across tasks, so that each task has a range of them and a
beginning's conversations lie side by side. Each task puts its sequences, a bounded
number of turns at a time, into ternary search trees and counts from the leaves up.
Only beginnings that reach over the edge of such a tree are counted in several: their
counts are merged afterwards. Every tree knows the sequences just before and after its
own, so that each node is new in exactly one tree and all counts can be added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import Scratch, input_partitions

#: Bytes of a turn's key: half a SHA-256 digest of role and text, and the text's length in characters.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + LENGTH_BYTES
#: Turns that one search tree takes, unless a single conversation has more.
TREE_TURNS = 200_000
#: Ids whose list is put together in one piece when the ids of equal conversations are hashed.
LISTED_IDS = 4096

NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("last_turn", pa.binary()), ("edge", pa.binary()), ("parent_edge", pa.binary())])
NODE_TYPES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
              "n_leaves bigint, saved_tokens bigint, ends_sha256 string, last_turn binary, edge binary, "
              "parent_edge binary")
RESULT = [f.name for f in NODES][:-2]


def turn_key(role: Column, text: Column) -> Column:
    """The key of a turn, as hexadecimal digits; NULL counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(content, 256), 1, 2 * DIGEST_BYTES),
                    F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``: the keys of its turns in order, end to end.

    Turns without a number come first; those of one number have a fixed but arbitrary
    order. Rows without a ``conv_id`` are left out; other columns are ignored. Texts stay
    where they are: only their keys are grouped.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("turn"))
    return turns.groupBy("conv_id").agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("turn")).key, "")).alias("turns"))


def first_turns(turns: Column, count: Column | int) -> Column:
    """The first ``count`` turns of a sequence."""
    return F.substring(turns, F.lit(1), F.lit(TURN_BYTES) * count)


def later_turns(turns: Column, count: Column | int) -> Column:
    """A sequence without its first ``count`` turns."""
    return F.substring(turns, F.lit(TURN_BYTES) * count + 1, F.octet_length(turns))


def prefix_tree(spark: SparkSession, sequences: DataFrame, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per distinct beginning of the sequences (``conv_id``, ``turns``), the empty one included.

    ``conv_id`` is the smallest member, a member being a conversation that begins so;
    ``n_convs`` counts them. ``n_children`` counts the beginnings one turn longer,
    ``n_leaves`` the longest ones below. ``saved_tokens`` adds up, over the subtree, the
    characters of each last turn for every member but one. ``ends_sha256`` is the digest of
    the comma-joined ids of the conversations that end here, in ascending order.
    ``last_turn`` is the last turn's key, NULL for the root. Conversations without turns
    are members of the root alone; repeated conversations count one by one. No
    sequences give no rows.
    """
    scratch, tasks = Scratch(spark), input_partitions(spark)
    equal = sequences.groupBy("turns", F.floor(F.col("conv_id") / F.lit(LISTED_IDS)).alias("piece")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = scratch.saved(
        equal.repartitionByRange(tasks, "turns").withColumn("shard", F.spark_partition_id()), "prefix-sequences")
    edges = ordered.groupBy("shard").agg(F.min("turns").alias("lowest"), F.max("turns").alias("highest"))
    order = Window.orderBy("shard")  # one row per shard
    edges = edges.select("shard", F.lag("highest").over(order).alias("before"), F.lead("lowest").over(order).alias("after"))
    around = edges.select("shard", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("before").alias("turns")),
        F.struct(F.lit(2).alias("side"), F.col("after").alias("turns")))).alias("edge")).select("shard", "edge.*")
    rows = ordered.withColumn("side", F.lit(1)).unionByName(around.where(F.col("turns").isNotNull()), True)
    shards = rows.repartition(tasks, "shard").sortWithinPartitions("shard", "side", "turns", "piece").select(
        "shard", "side", "turns", "members", "least", "ids")
    nodes = scratch.saved(shards.mapInArrow(lambda batches: _count_nodes(batches, tree_turns), NODE_TYPES), "prefix-nodes")
    return scratch.result(_merge_edges(scratch, nodes), "prefix-tree")


def _merge_edges(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """All nodes, with the counts of those that lie in several trees added up."""
    on_edge = nodes.where(F.col("edge").isNotNull()).groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_edge").alias("parent_edge"),
        F.max("ends_sha256").alias("ends_sha256"), F.max("last_turn").alias("last_turn"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    on_edge = scratch.saved(on_edge.withColumn("parent_conv_id", F.lit(None).cast("long")), "prefix-edges")
    parents = on_edge.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent"))
    inner = nodes.where(F.col("edge").isNull())
    below = inner.where(F.col("parent_edge").isNotNull()).unionByName(
        on_edge.where(F.col("parent_edge").isNotNull())).join(parents, "parent_edge").withColumn(
        "parent_conv_id", F.col("parent"))
    others = inner.where(F.col("parent_edge").isNull()).unionByName(on_edge.where(F.col("parent_edge").isNull()))
    found = others.select(*RESULT).unionByName(below.select(*RESULT))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())))


class SearchTree:
    """A ternary search tree of turn sequences: at each node lower and higher turns lie aside, the next turn below.

    Node 0 is the root. A node always follows its parent, so counts can be carried up
    by one pass from the last node to the first.
    """

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.below = [-1], [0], [0], [0]
        self.parent, self.depth = [0], [0]

    def insert(self, sequence: Iterable[int]) -> list[int]:
        """Add a sequence; returns the nodes on its way, from the root."""
        node, way = 0, [0]
        for turn in sequence:
            side, at = self.below, node
            while (found := side[at]) and self.turn[found] != turn:
                side, at = self.lower if turn < self.turn[found] else self.higher, found
            if not found:
                found = side[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                for links in (self.lower, self.higher, self.below):
                    links.append(0)
            node = found
            way.append(node)
        return way


def _medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its halves: keeps search trees balanced."""
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _count_nodes(batches: Iterable[pa.RecordBatch], tree_turns: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, shard in groupby(rows, key=lambda row: row[0]):
        for before, block, after in _blocks(shard, tree_turns):
            yield _count_block(before, block, after)


def _blocks(shard: Iterator[tuple], tree_turns: int) -> Iterator[tuple[bytes | None, list[tuple], bytes | None]]:
    """Runs of distinct sequences (turns, members, least id, digest of ids), with the sequences around each run."""
    before, block, size, last = None, [], 0, None
    for (side, turns), pieces in groupby(shard, key=lambda row: (row[1], row[2])):
        if side == 0:
            before = turns
            continue
        if side == 2:
            last = turns
            continue
        if size > tree_turns:
            yield before, block, turns
            before, block, size = block[-1][0], [], 0
        members, least, ids = 0, None, sha256()
        for _, _, _, more, smallest, listed in pieces:
            ids.update(("," if members else "").encode() + listed.encode())
            members += more
            least = smallest if least is None else min(least, smallest)
        block.append((turns, members, least, ids.hexdigest()))
        size += len(turns) // TURN_BYTES + 1
    if block:
        yield before, block, last


def _split(turns: bytes) -> list[bytes]:
    return [turns[i:i + TURN_BYTES] for i in range(0, len(turns), TURN_BYTES)]


def _edge_names(turns: list[bytes]) -> list[bytes]:
    """A name for each beginning of a sequence: the digest of its turns."""
    digest, names = sha256(), []
    names.append(digest.digest())
    for turn in turns:
        digest.update(turn)
        names.append(digest.digest())
    return names


def _count_block(before: bytes | None, block: list[tuple], after: bytes | None) -> pa.RecordBatch:
    sequences = [_split(turns) for turns, *_ in block]
    around = [_split(turns) for turns in (before, after) if turns is not None]
    dictionary = sorted({turn for sequence in sequences + around for turn in sequence})
    numbers = {turn: number for number, turn in enumerate(dictionary)}
    lengths = [int.from_bytes(turn[DIGEST_BYTES:], "big") for turn in dictionary]

    tree, ends = SearchTree(), {}
    for at in _medians_first(len(block)):
        ends[tree.insert(numbers[turn] for turn in sequences[at])[-1]] = block[at]
    edges, seen = {}, set()
    for sequence in around:
        way = tree.insert(numbers[turn] for turn in sequence)
        edges.update(zip(way, _edge_names(sequence)))
        if before is not None and sequence is around[0]:
            seen = set(way)

    count = len(tree.turn)
    members, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    least: list[int | None] = [None] * count
    for node, (_, more, smallest, _) in ends.items():
        members[node], least[node] = more, smallest
    for node in range(count - 1, -1, -1):
        if not members[node]:
            continue  # only the sequences around this block come here
        new = node not in seen
        if node:
            saved[node] += lengths[tree.turn[node]] * (members[node] - new)
        leaves[node] += new and not tree.below[node]
        if node:
            above = tree.parent[node]
            members[above] += members[node]
            children[above] += new
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])

    kept = [node for node in range(count) if members[node]]
    above = [tree.parent[node] if node else None for node in kept]
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip([
        [least[n] for n in kept], [tree.depth[n] for n in kept],
        [None if a is None or a in edges else least[a] for a in above],
        [members[n] for n in kept], [children[n] for n in kept], [leaves[n] for n in kept], [saved[n] for n in kept],
        [ends[n][3] if n in ends else None for n in kept], [dictionary[tree.turn[n]] if n else None for n in kept],
        [edges.get(n) for n in kept], [edges.get(a) for a in above]], NODES)], schema=NODES)
