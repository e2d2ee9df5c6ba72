"""Exact top-k search by inner product with a uniform threshold in three phases.

The components of every vector are dealt to a few segments. If a vector's score
reaches a cutoff, at least one segment contributes the cutoff divided by the
number of segments, whatever the signs. So three phases suffice:

1. Every block of vectors lists the best contributions of each segment and their
   full scores. The k-th best score gathered for a query is a safe cutoff.
2. The cutoff goes back to the blocks, which pick the entries with at least one
   sufficient contribution.
3. The remaining contributions of those entries are resolved, and the best
   entries that reach the cutoff are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffline.llm.tables import saved

#: Vectors in a block and queries in a group; a task holds one product of both.
BLOCK_ROWS = 8192
GROUP_ROWS = 256
SEGMENTS = 4
#: Below every score; scores must stay under it in absolute value.
LOWEST = -(2 ** 58)

_PACKED = "part int, ids binary, cutoffs binary, width int, cells binary"


def _pack(most: int):
    """Pack rows of (id, cutoff, cells) into blocks of at most ``most`` rows, numbered by partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                rows = batch.slice(start, most)
                cells = rows.column("cells")
                lengths = np.diff(cells.offsets.to_numpy())
                width = int(lengths.max())
                matrix = np.zeros((len(lengths), width), np.int64)
                matrix[np.arange(width) < lengths[:, None]] = cells.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()),
                     pa.array([rows.column("id").to_numpy().tobytes()]),
                     pa.array([rows.column("cutoff").to_numpy().tobytes()]), pa.array([width], pa.int32()),
                     pa.array([matrix.tobytes()])], names=["part", "ids", "cutoffs", "width", "cells"])
    return pack


def _matrix(row: dict, side: str, width: int) -> np.ndarray:
    return np.frombuffer(row[f"{side}cells"], np.int64).reshape(-1, row[f"{side}width"])[:, :width]


def _products(row: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids of queries and vectors, and each segment's contribution to every score."""
    width = min(row["q_width"], row["width"])  # components that one side lacks count as zero
    a, b = _matrix(row, "q_", width), _matrix(row, "", width)
    query, vector = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
    if width and float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2 ** 53:
        a, b = a.astype(np.float64), b.astype(np.float64)  # still exact, and much faster
    own = query[:, None] == vector
    parts = []
    for s in range(SEGMENTS):
        part = (a[:, s::SEGMENTS] @ b[:, s::SEGMENTS].T).astype(np.int64)
        part[own] = LOWEST
        parts.append(part)
    return query, vector, parts


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def _search(k: int, gather: bool):
    """Best entries of each pair of a query group and a block: gathered blindly, or by their cutoffs."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                query, vector, parts = _products(row)
                total = sum(parts)
                if gather:
                    wanted = np.zeros(total.shape, bool)
                    for part in parts:
                        top = np.argpartition(-part, min(k, part.shape[1]) - 1, axis=1)[:, :k]
                        np.put_along_axis(wanted, top, True, axis=1)
                else:
                    cutoff = np.frombuffer(row["q_cutoffs"], np.int64)[:, None]
                    wanted = np.zeros(total.shape, bool)
                    for part in parts:
                        wanted |= part >= -(-cutoff // SEGMENTS)
                    wanted &= total >= cutoff
                wanted &= total > LOWEST // 2
                rows = []
                for q in np.flatnonzero(wanted.any(axis=1)).tolist():
                    at = np.flatnonzero(wanted[q])
                    at = at[_best(total[q, at], vector[at], k)]
                    rows.append((np.full(len(at), query[q]), vector[at], total[q, at]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)],
                                                     names=["query_id", "vec_id", "score"])
    return search


def top_k(spark: SparkSession, vectors: DataFrame, queries: F.Column, k: int = 5, scale: int = 256,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``queries`` is a condition on the id column that picks the query rows.
    Components are turned into floor(scale * x), so scores are exact integers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer than k partners lists them all.

    Rows with a null id, a null vector, or a null or non-finite component take no
    part. Of rows that repeat an id, the one with the smallest vector counts.
    Vectors of different lengths are compared as if padded with zeros.
    """
    cells = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = saved(spark, vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & usable)
                 .groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(embedding).alias(embedding))
                 .select("id", cells.alias("cells")), "vectors")
    asked = rows.where(queries)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-asked.count() // GROUP_ROWS))
    packed = saved(spark, rows.withColumn("cutoff", F.lit(0).cast("long")).repartition(blocks)
                   .mapInArrow(_pack(BLOCK_ROWS), _PACKED), "vector-blocks")

    def searched(cutoffs: DataFrame, gather: bool) -> DataFrame:
        group = cutoffs.repartition(groups).mapInArrow(_pack(GROUP_ROWS), _PACKED)
        group = group.select(*(F.col(c).alias(f"q_{c}") for c in group.columns),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"))
        # Merged, not broadcast: blocks hold the whole table, and size estimates miss how often groups are repeated.
        return group.join(packed.hint("merge"), "part").mapInArrow(_search(k, gather), "query_id bigint, vec_id bigint, score bigint")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = searched(asked.withColumn("cutoff", F.lit(0).cast("long")), gather=True)
    cutoffs = (first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")))
    with_cutoffs = asked.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LOWEST // 2)))
    return (searched(with_cutoffs.select("id", "cells", "cutoff"), gather=False)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
