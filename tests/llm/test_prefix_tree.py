"""The tree of shared beginnings against one built in plain Python. All conversations are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staffline.llm import prefix_tree, queries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, members int, edge string, shard int"


def brute_force(rebuilt: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if rebuilt[c] == node)
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
                    leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(seed: int = 4):
    """Few different texts, so that many beginnings are shared; ids far apart, one very long conversation."""
    rng = random.Random(seed)
    texts = ["", "a", "é𝔘n", "x" * 500, None, "b"]
    rows = []
    for c in [*range(0, 140), *range(300, 330), 777, 40_000, 90_001]:
        for t in range(rng.choice([1, 1, 2, 4, 7]) if c != 777 else 300):
            rows.append((c, t if t else rng.choice([0, None]), rng.choice(["user", None]), rng.choice(texts), 1, "e", 2))
    return rows + [(None, 0, "user", "no conversation", 1, "e", 2)]


def rebuilt_by_hand(rows) -> dict[int, tuple]:
    original = defaultdict(list)
    for c, t, role, text, *_ in rows:
        if c is not None:
            original[c].append((-1 if t is None else t, role or "", text or ""))
    turns = {c: [x[1:] for x in sorted(own, key=lambda x: x[0])] for c, own in original.items()}
    out = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = tuple(turns.get(c - c % 100, [])[:h] + own[h:])
    return out


def test_query_equals_brute_force(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/conversations.parquet")
    found = queries.conversation_prefixes(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rebuilt_by_hand(rows))


@pytest.mark.parametrize("tree_turns", [0, 3, 40])
def test_small_trees_are_merged(spark, tree_turns):
    rng = random.Random(tree_turns)
    original = {c: tuple(("user", rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.choice([0, 1, 3, 6])))
                for c in range(5000, 5200)} | {c: (("user", "a"), ("user", "same")) for c in range(-9000, 9000, 90)}
    rows = [(c, t, *turn, 1, "e", 2) for c, turns in original.items() for t, turn in enumerate(turns)]
    sequences = prefix_tree.turn_sequences(spark.createDataFrame(rows, SCHEMA)).unionByName(spark.createDataFrame(
        [(c,) for c, turns in original.items() if not turns], "conv_id bigint").withColumn("turns", F.lit(b"")))
    found = prefix_tree.prefix_tree(spark, sequences, tree_turns).drop("last_turn")
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(original)


def test_no_conversations_give_no_nodes(spark):
    sequences = prefix_tree.turn_sequences(spark.createDataFrame([], SCHEMA))
    assert prefix_tree.prefix_tree(spark, sequences).count() == 0
