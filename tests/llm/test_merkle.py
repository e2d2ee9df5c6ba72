"""The manifest and its proofs against a tree built in plain Python. All rows are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from staffline.llm import merkle, queries

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, hash int, tree int, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def reduced(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last hash left, and for each input the siblings on its left and right at every level."""
    paths, members = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        groups = [range(i, min(i + 16, len(hashes))) for i in range(0, len(hashes), 16)]
        for group in groups:
            for at in group:
                for i in members[at]:
                    paths[i].append(([hashes[j] for j in group if j < at], [hashes[j] for j in group if j > at]))
        hashes = [digest(*(hashes[j] for j in group)) for group in groups]
        members = [[i for j in group for i in members[j]] for group in groups]
    return hashes[0], paths


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: reduced([leaf(r) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))])
             for s in order}
    root, above = reduced([trees[s][0] for s in order])
    out = []
    for s, upper in zip(order, above):
        members = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        for row, path in zip(members, trees[s][1]):
            path = path + upper
            node = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                lowered = "".join(c.lower() if c.isascii() else c for c in row[4])
                node = leaf((*row[:4], lowered))
            for left, right in path:
                node = digest(*left, node, *right)
            proof = digest(*(h for left, right in path for h in left + right))
            out.append((row[0], leaf(row), trees[s][0], root, proof, node, node == root))
    return sorted(out, key=str)


def sample(sizes: dict, seed: int = 1):
    rng = random.Random(seed)
    rows = [(rng.randrange(10**6), source, rng.choice(["en", None]), rng.choice([5, None]),
             rng.choice([None, "", "é", "Text À B", "low", "X" * 3000]), 1, 2, "x")
            for source, n in sizes.items() for _ in range(n)]
    return rows + rows[:2] + [(None, *rows[0][1:]), (None, *rows[0][1:4], "other", 1, 2, "x")]


@pytest.mark.parametrize("sizes", [{"web": 300, None: 1, "": 17, "é": 16, "Z": 2}, {"a": 1}, {str(i): 1 for i in range(20)}])
def test_manifest_equals_a_tree_built_in_python(spark, tmp_path, sizes):
    rows = sample(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_empty_table_gives_an_empty_manifest(spark):
    found = merkle.build_manifest(spark, spark.createDataFrame([], SCHEMA), ["doc_id", "text"], "source", "doc_id")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "path"] and found.count() == 0
