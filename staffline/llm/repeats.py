"""Find the windows of a corpus that occur more than once, without comparing all of them.

A text is a sequence of symbols (words or bytes). Every window of a fixed length
is filed under an anchor: the short run of symbols inside it with the smallest
hash. Equal windows have equal anchors, so only windows whose anchor recurs need
a closer look, and neighbouring windows share an anchor. The stretch of text
under one occurrence of an anchor is hashed as a whole first; most copies are
settled by that, and only stretches that differ are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffline.llm.tables import input_partitions, key_filter, listed_keys, saved
from staffline.llm.words import U64, mix, ngram_hashes, slices

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2 ** 64)
#: Low bits of a sort key that hold a position; the rest holds hash bits.
_PLACE_BITS = U64(30)
#: Bytes of text in a shard; a shard holds whole anchors, so it may be a little larger.
SHARD_BYTES = 1 << 20


@dataclass
class Reading:
    """How texts are read: as which symbols, in windows of what length, with anchors of what length.

    ``symbols`` turns a column of texts into the hashed symbols of all texts, the
    first symbol of each, and a function that returns the bytes from one symbol up
    to another. ``slice_bytes`` bounds the text read at once.
    """

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, Callable[[int, int], bytes]]]
    window: int
    anchor: int
    slice_bytes: int


class Hashes:
    """Hashes of any stretch of a symbol array, from running sums."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full(len(symbols) + 1, _BASE, np.uint64)
        self.inverse = np.full(len(symbols) + 1, _INVERSE, np.uint64)
        powers[0] = self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Stretches:
    """Occurrences of anchors: each has the windows from ``start`` to ``start + windows - 1``."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    def ids(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A key for each occurrence, from its text's row key and its place there."""
        return mix(rows.view(np.uint64)[self.text] ^ mix((self.start - first[self.text]).astype(np.uint64)))


def find_stretches(symbols: np.ndarray, first: np.ndarray, reading: Reading, hashes: Hashes) -> Stretches:
    """File all windows of several texts under their anchors."""
    window, anchor = reading.window, reading.anchor
    lengths = np.diff(first)
    starts = np.maximum(lengths - window + 1, 0)
    none = np.zeros(0, np.int64)
    if not starts.sum():
        return Stretches(none, none, none, none.view(np.uint64), none.view(np.uint64))
    text = np.repeat(np.arange(len(lengths)), starts)
    at = np.arange(len(text)) + np.repeat(first[:-1] - np.cumsum(starts) + starts, starts)
    grams = ngram_hashes(symbols, anchor)
    # The smallest sort key among the runs of each window, by doubling.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    runs, covered = window - anchor + 1, 1
    while 2 * covered <= runs:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < runs:
        least = np.minimum(least[:len(least) - runs + covered], least[runs - covered:])
    place = (least[at] & U64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    windows = np.diff(np.append(new, len(place)))
    start = at[new]
    content = hashes.of(start, start + windows - 1 + window)
    return Stretches(text[new], start, windows, grams[place[new]], content)


def _list_stretches(reading: Reading):
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", reading.slice_bytes):
            values, first, _ = reading.symbols(batch.column("text"))
            s = find_stretches(values, first, reading, Hashes(values))
            rows = pa.array(s.text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("row").take(rows),
                 pa.array((s.start - first[s.text]).astype(np.int32)), pa.array(s.windows.astype(np.int32)),
                 pa.array(s.anchor.view(np.int64)), pa.array(s.content.view(np.int64)),
                 pa.array(s.ids(batch.column("row").to_numpy(), first).view(np.int64))],
                names=["doc_id", "row", "start", "windows", "anchor", "content", "id"])
    return stretches


def with_rows(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text`` and ``row``, a key that only rows with the same id and text share."""
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            F.xxhash64(doc_id, text).alias("row"))


def recurring_stretches(spark: SparkSession, texts: DataFrame, reading: Reading, recurs: Column) -> DataFrame:
    """Anchor occurrences that a condition over ``lowest`` and ``highest`` doc_id and ``n`` of the anchor picks.

    Adds ``first``, the lowest doc_id with the same whole stretch, ``same``, the
    number of such stretches, and ``leader``, the id of one of those of ``first``.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = saved(spark, texts.mapInArrow(
        _list_stretches(reading),
        f"doc_id {id_type}, row bigint, start int, windows int, anchor bigint, content bigint, id bigint"), "stretches")
    anchors = found.groupBy("anchor").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"),
                                          F.count("*").alias("n")).where(recurs).select("anchor")
    found = saved(spark, found.join(anchors, "anchor"), "recurring-stretches")
    whole = found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "id")).alias("least"),
                                                   F.count("*").alias("same"))
    return found.join(whole.select("anchor", "content", F.col("least.doc_id").alias("first"),
                                   F.col("least.id").alias("leader"), "same"), ["anchor", "content"])


def differing(stretches: DataFrame) -> DataFrame:
    """One stretch of each content, for anchors that have several; with ``variants``, their number."""
    leaders = stretches.where(F.col("id") == F.col("leader")).dropDuplicates(["anchor", "content"])
    several = leaders.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    return leaders.join(several, "anchor")


def _list_windows(reading: Reading, wanted: Broadcast):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", reading.slice_bytes):
            values, first, _ = reading.symbols(batch.column("text"))
            hashes = Hashes(values)
            s = find_stretches(values, first, reading, hashes)
            ids = s.ids(batch.column("row").to_numpy(), first)
            chosen = listed_keys(wanted.value, ids)
            count = s.windows[chosen]
            which = np.repeat(chosen, count)
            inner = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            for i in range(0, len(which), 200_000):
                w, at = which[i:i + 200_000], inner[i:i + 200_000]
                start = s.start[w] + at
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(s.text[w])), pa.array(ids[w].view(np.int64)),
                     pa.array(at.astype(np.int32)), pa.array(s.anchor[w].view(np.int64)),
                     pa.array(hashes.of(start, start + reading.window).view(np.int64))],
                    names=["doc_id", "id", "begin", "anchor", "content"])
    return windows


def single_windows(spark: SparkSession, texts: DataFrame, reading: Reading, stretches: DataFrame) -> DataFrame:
    """The windows of the given stretches, one row each. May hold windows of other stretches too."""
    wanted = spark.sparkContext.broadcast(key_filter(stretches, "id"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return saved(spark, texts.mapInArrow(_list_windows(reading, wanted),
                                         f"doc_id {id_type}, id bigint, begin int, anchor bigint, content bigint"),
                 "windows")


def _list_texts(reading: Reading, wanted: Broadcast):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", reading.slice_bytes):
            values, first, cut = reading.symbols(batch.column("text"))
            s = find_stretches(values, first, reading, Hashes(values))
            ids = s.ids(batch.column("row").to_numpy(), first)
            at = listed_keys(wanted.value, ids)
            ends = s.start[at] + s.windows[at] - 1 + reading.window
            content = [cut(a, b) for a, b in zip(s.start[at].tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(s.text[at])), pa.array(ids[at].view(np.int64)),
                 pa.array(s.anchor[at].view(np.int64)), pa.array(content, pa.binary())],
                names=["doc_id", "id", "anchor", "text"])
    return texts


def _by_shard(search: Callable[[list[dict]], pa.RecordBatch]):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["text"])
        if rows:
            yield search(rows)
    return shards


def search_shards(spark: SparkSession, texts: DataFrame, reading: Reading, stretches: DataFrame,
                  search: Callable[[list[dict]], pa.RecordBatch]) -> DataFrame:
    """Gather the text of stretches in shards and search each: ``id``, and ``begin`` and ``end`` in the stretch.

    Stretches of one anchor share a shard. ``search`` gets rows of ``doc_id``,
    ``id``, ``anchor`` and ``text``.
    """
    wanted = spark.sparkContext.broadcast(key_filter(stretches, "id"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    listed = texts.mapInArrow(_list_texts(reading, wanted), f"doc_id {id_type}, id bigint, anchor bigint, text binary")
    return saved(spark, listed.join(stretches.select("id"), "id", "left_semi")
                 .repartition(input_partitions(spark), "anchor").sortWithinPartitions("anchor")
                 .mapInArrow(_by_shard(search), "id bigint, begin int, end int"), "shard-spans")


def whole_stretches(stretches: DataFrame, window: int) -> DataFrame:
    """The spans of entire stretches."""
    return stretches.select("row", "start", (F.col("start") + F.col("windows") - 1 + window).alias("end"))


def parts_of(stretches: DataFrame, parts: DataFrame) -> DataFrame:
    """Spans found in a leader (``id``, ``begin``, ``end``), in every given stretch that it stands for."""
    return stretches.join(parts.withColumnRenamed("id", "leader"), "leader").select(
        "row", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end"))


def merged_spans(parts: DataFrame) -> DataFrame:
    """The ``start`` and ``end`` of each row key as one list ``spans``, in order, without overlaps."""
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int")
    return (parts.distinct().withColumn("new", new).withColumn("run", F.sum("new").over(upto))
            .groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
