"""Link documents whose sets of word n-grams overlap, and group them.

Documents with equal sets form one class; only classes are compared. All n-grams
have one order, rare ones first. Two linked sets share one of the first n-grams of
each, as many as they may lack of each other, so only classes with such an n-gram
in common are candidates. That finds every link without comparing all pairs.

The candidates of an n-gram are first compared with the one that shares most
n-grams, which joins most copies of a text. For members that are still apart, an R-tree
over count vectors finds those they may be linked with: n-grams are hashed to
coordinates, and the sum of the smaller coordinates bounds the overlap. The sets
of the pairs that survive are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from staffline.llm.components import connected_components
from staffline.llm.tables import Scratch, input_partitions, key_filter, listed_keys
from staffline.llm.words import NOT_SPACE, U64, mix, ngram_hashes, slices, split_words

COORDINATES = 256
#: Hashed n-grams share this many counters, which tell frequent ones from rare ones.
COUNTERS = 1 << 16
#: Members of an n-gram that one R-tree holds, and leaves of the tree.
CHUNK_ROWS = 4096
LEAF_ROWS = 16


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of texts with the sorted n-gram hashes of each; a shorter text is one n-gram."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), NOT_SPACE, lower=True)
        yield batch, [np.unique(ngram_hashes(words.hashes[a:b], min(size, b - a))) if b > a else words.hashes[:0]
                      for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]


def _class_of(grams: np.ndarray) -> int:
    """Id of the class of documents with these n-grams."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + U64(len(grams))]))[:1].view(np.int64)[0])


def _counter(grams: np.ndarray) -> np.ndarray:
    """The counter of each n-gram."""
    return (grams >> U64(20)).astype(np.int64) % COUNTERS


def _count_grams(size: int):
    """Documents of a task per counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, sets in _sets(batches, size):
            total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])
    return count


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """All counters over the whole table: half a megabyte, whatever its size."""
    counted = texts.select("text").mapInArrow(_count_grams(size), "counter bigint, n bigint").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()
    found = np.zeros(COUNTERS, np.int64)
    found[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return found


def _first_grams(grams: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The rarest n-grams of a sorted set, one more than a linked set may lack."""
    kept = len(grams) - -(-percent * len(grams) // 100) + 1
    return grams[np.argsort(frequency[_counter(grams)], kind="stable")[:kept]]


def _describe(size: int, id_type: pa.DataType):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "class"])
    return describe


def _keys(size: int, percent: int, frequency: Broadcast, wanted: Broadcast | None = None):
    """The first n-grams of each class in a slice of texts, all or those in the filter."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            distinct = {_class_of(s): s for s in sets if len(s)}
            first = [_first_grams(s, frequency.value, percent) for s in distinct.values()]
            grams = np.concatenate(first or [np.zeros(0, np.uint64)])
            count = [len(f) for f in first]
            classes = np.repeat(np.array(list(distinct), np.int64), count)
            sizes = np.repeat(np.array([len(s) for s in distinct.values()], np.int64), count)
            if wanted:
                at = listed_keys(wanted.value, grams)
                grams, classes, sizes = grams[at], classes[at], sizes[at]
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(classes), pa.array(sizes)],
                                             names=["gram", "class", "size"])
    return keys


def _point(grams: np.ndarray) -> np.ndarray:
    """N-grams per coordinate."""
    return np.bincount((grams >> U64(8)).astype(np.int64) % COORDINATES, minlength=COORDINATES).astype(np.int32)


def _needed_points(wanted: Broadcast, size: int):
    """The count vectors of classes in the filter."""
    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            distinct = {_class_of(s): s for s in sets if len(s)}
            classes = np.array(list(distinct), np.int64)
            at = classes[listed_keys(wanted.value, classes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array([_point(distinct[c]).tobytes() for c in at.tolist()], pa.binary())],
                names=["class", "point"])
    return needed


def _needed_sets(wanted: Broadcast, size: int):
    """The n-gram sets of classes in the filter."""
    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            sets = [s for s in sets if len(s)]
            classes = np.array([_class_of(s) for s in sets], np.int64)
            at = listed_keys(wanted.value, classes)
            yield pa.RecordBatch.from_arrays([pa.array(classes[at]), pa.array([sets[i].tobytes() for i in at],
                                                                              pa.binary())], names=["class", "grams"])
    return needed


def _linked(percent: int):
    """Keep the pairs whose sets overlap enough."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return linked


def _verified(scratch: Scratch, texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of classes that are linked."""
    pairs = scratch.saved(pairs.distinct(), "candidate-pairs")
    ends = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
    wanted = scratch.spark.sparkContext.broadcast(key_filter(ends, "class"))
    sets = texts.select("text").mapInArrow(_needed_sets(wanted, size), "class bigint, grams binary").groupBy(
        "class").agg(F.first("grams").alias("grams"))
    return scratch.saved(pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
                 .mapInArrow(_linked(percent), "a bigint, b bigint"), "verified-pairs")


class RTree:
    """Points packed into leaves of similar points, each with the largest value of every coordinate."""

    def __init__(self, points: np.ndarray):
        half = points.shape[1] // 2
        # Sort into tiles by the size of the set, then by the share of half the coordinates.
        tile = max(1, int(math.sqrt(len(points) * LEAF_ROWS)))
        rank = np.empty(len(points), np.int64)
        rank[np.argsort(points.sum(axis=1), kind="stable")] = np.arange(len(points))
        self.order = np.lexsort((points[:, :half].sum(axis=1), rank // tile))
        self.points = points[self.order]
        self.starts = np.arange(0, len(points), LEAF_ROWS)
        self.corners = np.maximum.reduceat(self.points, self.starts, axis=0)

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Indices of the points whose sets may be linked with that of ``point``."""
        size = point.sum()
        # For a link, the overlap is at least this share of either set.
        leaves = np.flatnonzero(100 * np.minimum(self.corners, point).sum(axis=1) >= percent * size)
        at = (self.starts[leaves][:, None] + np.arange(LEAF_ROWS)).ravel()
        at = at[at < len(self.points)]
        shared = np.minimum(self.points[at], point).sum(axis=1)
        return self.order[at[100 * shared >= percent * (self.points[at].sum(axis=1) + size - shared)]]


def _search_trees(percent: int):
    """Pairs that may be linked, from rows sorted by n-gram and chunk: some are stored, some ask for partners."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [b for b in (rest, batch) if b is not None and b.num_rows]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks()
            gram, chunk, ids, component = (rows[c].to_numpy() for c in ("gram", "chunk", "class", "component"))
            asks, is_main = (rows[c].to_numpy(zero_copy_only=False) for c in ("asks", "is_main"))
            new = np.flatnonzero((np.diff(gram) != 0) | (np.diff(chunk) != 0)) + 1
            bounds = [0, *new.tolist(), *([len(gram)] if batch is None else [])]
            points = np.frombuffer(b"".join(rows["point"].to_pylist()), np.int32).reshape(-1, COORDINATES)
            for start, end in pairwise(bounds):
                stored = start + np.flatnonzero(~asks[start:end])
                if not len(stored) or len(stored) == end - start:
                    continue
                tree = RTree(points[stored])
                for q in (start + np.flatnonzero(asks[start:end])).tolist():
                    near = stored[tree.search(points[q], percent)]
                    # Two members outside the main component ask for each other; one of them is enough.
                    near = near[(component[near] != component[q]) & (is_main[near] | (ids[near] < ids[q]))]
                    if len(near):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(ids[near], ids[q])), pa.array(np.maximum(ids[near], ids[q]))],
                            names=["a", "b"])
            rest = rows.slice(bounds[-1]).to_batches()[0] if bounds[-1] < len(gram) else None
    return search


def _pairs_apart(scratch: Scratch, texts: DataFrame, shared: DataFrame, links: DataFrame, size: int,
                 percent: int) -> DataFrame:
    """Pairs of classes that share a first n-gram, are not connected yet and may be linked.

    Members are left out if no member of another component is of similar size. Of the
    rest, only those outside the largest component of an n-gram look for partners, each
    in trees of a bounded size.
    """
    spark = scratch.spark
    parts = connected_components(spark, links)
    # Linked sets are of similar size. Sizes in bands a little wider than a link allows lie at most one band apart.
    band = F.floor(F.log("size") / F.lit(math.log(101 / percent))).alias("band")
    members = scratch.saved(shared.join(parts.withColumnRenamed("node", "class"), "class", "left").select(
        "gram", "class", F.coalesce("component", "class").alias("component"), band), "members")
    reach = Window.partitionBy("gram").orderBy("band").rangeBetween(-1, 1)
    near = members.groupBy("gram", "band").agg(F.min("component").alias("low"), F.max("component").alias("high")).select(
        "gram", "band", F.min("low").over(reach).alias("low"), F.max("high").over(reach).alias("high"))
    members = scratch.saved(members.join(near.where("low <> high").select("gram", "band"), ["gram", "band"]).drop("band"),
                            "members-of-similar-size")
    apart = members.groupBy("gram", "component").agg(F.count("*").alias("n")).groupBy("gram").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.expr(f"CAST(ceil(sum(n) / {CHUNK_ROWS}) AS INT)").alias("chunks"))
    members = scratch.saved(members.join(apart, "gram"), "members-apart")
    # N-grams with the same members need one search.
    content = members.groupBy("gram").agg(F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("content"),
                                          F.count("*").alias("n"))
    chosen = content.groupBy("content", "n").agg(F.min("gram").alias("gram")).select("gram")
    members = scratch.saved(members.join(chosen, "gram"), "members-to-search")
    wanted = spark.sparkContext.broadcast(key_filter(members, "class"))
    points = texts.select("text").mapInArrow(_needed_points(wanted, size), "class bigint, point binary").groupBy(
        "class").agg(F.first("point").alias("point"))
    own = F.expr("array(struct(CAST(pmod(xxhash64(class), chunks) AS INT) AS chunk, false AS asks))")
    every = F.expr("transform(sequence(0, chunks - 1), c -> struct(c AS chunk, true AS asks))")
    placed = members.withColumn("is_main", F.col("component") == F.col("main")).withColumn(
        "place", F.explode(F.when(F.col("is_main"), own).otherwise(F.concat(own, every))))
    return (placed.join(points, "class").select("gram", "place.chunk", "place.asks", "is_main", "class", "component", "point")
            .repartition(input_partitions(spark), "gram", "chunk").sortWithinPartitions("gram", "chunk")
            .mapInArrow(_search_trees(percent), "a bigint, b bigint"))


def group_similar(spark: SparkSession, documents: DataFrame, size: int = 3, percent: int = 90,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    A document's set holds its distinct runs of ``size`` words, with A-Z in lower
    case; a shorter text is one run. Returns one row per document row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A null text, or one without words, has an empty set and stands alone. Repeated
    rows are linked with one another. A null id is never a component's id unless
    nothing else is. Other columns are ignored.
    """
    scratch = Scratch(spark)
    spark_id = documents.schema[doc_id].dataType
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = scratch.saved(texts.mapInArrow(_describe(size, to_arrow_type(spark_id)), StructType([
        StructField("doc_id", spark_id), StructField("n_shingles", LongType()), StructField("class", LongType())])),
        "shingle-sets")
    classes = described.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first_id"))

    frequency = spark.sparkContext.broadcast(_frequencies(texts, size))
    schema = "gram bigint, class bigint, size bigint"
    shared = scratch.saved(texts.select("text").mapInArrow(_keys(size, percent, frequency), schema)
                           .groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                           .where("low <> high").select("gram"), "shared-grams")
    wanted = spark.sparkContext.broadcast(key_filter(shared, "gram"))
    shared = scratch.saved(texts.select("text").mapInArrow(_keys(size, percent, frequency, wanted), schema)
                           .distinct().join(shared, "gram"), "gram-members")

    # First against one text that most others were made from: of each n-gram's members, the
    # one that shares the most n-grams; of these, the one that a class meets most often.
    known = shared.join(shared.groupBy("class").agg(F.count("*").alias("grams")), "class")
    hubs = known.groupBy("gram").agg(F.max(F.struct("grams", "class", "size")).alias("hub")).select(
        "gram", F.col("hub.class").alias("hub"), F.col("hub.size").alias("hub_size"))
    near = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
    met = shared.join(hubs, "gram").where("class <> hub").where(near).groupBy("class", "hub").agg(
        F.count("*").alias("times")).groupBy("class").agg(F.max(F.struct("times", "hub"))["hub"].alias("hub"))
    links = _verified(scratch, texts, met.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")),
                      size, percent)
    more = _verified(scratch, texts, _pairs_apart(scratch, texts, shared, links, size, percent), size, percent)
    parts = connected_components(spark, links.unionByName(more))

    named = classes.select("class", "first_id").join(parts.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "first_id", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    own = named.join(smallest, "component").select("class", "component_id")
    return scratch.result(described.select("doc_id", "n_shingles", "class").join(own, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "similar-documents")
