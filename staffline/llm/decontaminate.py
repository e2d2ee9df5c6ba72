"""Find benchmark passages in a corpus with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A window can
only occur in a document that has all of its shingles, so the rarest one is
enough to find candidates: shingles are ordered by how often the corpus has
them, and documents are joined on each window's rarest shingle alone. Where the
window would start, and whether the document is long enough there, rules out
most candidates; the rest are compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from staffline.llm.tables import key_filter, listed_keys, row_ids, saved
from staffline.llm.words import ALPHANUMERIC, U64, ngram_hashes, slices, split_words

#: Words in a shingle; items of fewer words have one shingle of their own length.
SHINGLE = 3


def _shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    return ngram_hashes(hashes ^ U64(n), n)


def _item_windows(size: int, item_id: str, text: str):
    """Windows of each item, each with its shingles and their places."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC, lower=True)
            rows = {"item_id": [], "window": [], "shingles": []}
            for i, item in enumerate(batch.column(item_id).to_pylist()):
                lo, hi = int(words.first[i]), int(words.first[i + 1])
                length = min(size, hi - lo)
                if not length:
                    continue
                plain = [words.bytes_between(k, k + 1).decode() for k in range(lo, hi)]
                keys = _shingles(words.hashes[lo:hi], min(SHINGLE, length)).view(np.int64).tolist()
                for start in range(hi - lo - length + 1):
                    rows["item_id"].append(item)
                    rows["window"].append(plain[start:start + length])
                    rows["shingles"].append([{"at": k, "shingle": keys[start + k]}
                                             for k in range(length - min(SHINGLE, length) + 1)])
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("item_id", pa.string()), ("window", pa.list_(pa.string())),
                ("shingles", pa.list_(pa.struct([("at", pa.int32()), ("shingle", pa.int64())])))]))
    return cut


def _inside_text(words, n: int, found: np.ndarray) -> np.ndarray:
    """Of shingles starting at the given words, those that end in the same text."""
    last = words.first[np.searchsorted(words.first, found, "right")]
    return found[found + n <= last]


def _count_shingles(bits, text: str):
    """How often each listed shingle occurs, as partial counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC, lower=True)
            found = []
            for n in range(1, SHINGLE + 1):
                keys = _shingles(words.hashes, n)
                found.append(keys[_inside_text(words, n, listed_keys(bits.value, keys))])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)],
                                             names=["shingle", "n"])
    return count


def _find_candidates(bits, size: int, doc_id: str, text: str, id_type: pa.DataType):
    """Per document: word count, and each place of a listed shingle with the words around it."""
    spot = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()),
                      ("words", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in slices(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC, lower=True)
            spots: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for n in range(1, SHINGLE + 1):
                keys = _shingles(words.hashes, n)
                found = _inside_text(words, n, listed_keys(bits.value, keys))
                owners = np.searchsorted(words.first, found, "right") - 1
                for k, key, owner in zip(found.tolist(), keys[found].view(np.int64).tolist(), owners.tolist(),
                                         strict=True):
                    lo = max(int(words.first[owner]), k - size + 1)
                    hi = min(int(words.first[owner + 1]), k + size)
                    spots[owner].append({
                        "shingle": key, "at": k - int(words.first[owner]), "before": k - lo,
                        "words": [words.bytes_between(i, i + 1).decode() for i in range(lo, hi)]})
            ids = row_ids(batch.num_rows, seen)
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), batch.column(doc_id).cast(id_type), pa.array(words.counts(), pa.int64()),
                 pa.array(spots, pa.list_(spot))], names=["row", "doc_id", "n_words", "spots"])
    return find


def find_contamination(spark: SparkSession, documents: DataFrame, items: DataFrame, size: int = 13,
                       doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """For every document, the words and benchmark items in passages it shares with the benchmark.

    Words are runs of letters and digits, A-Z in lower case. A window is ``size``
    consecutive words of an item; an item of fewer words is one window, one
    without words none. Returns one row per document row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (sorted ids, as strings, of the items with an occurring window).

    A null or empty text has no words. Repeated rows and ids are each answered
    on their own. Items with a null id cover words but are not named. Other
    columns are ignored.
    """
    spark_id = documents.schema[doc_id].dataType
    windows = saved(spark, items.select(F.col(item_id).cast("string").alias("item_id"),
                                        F.col(item_text).alias("text")).mapInArrow(
        _item_windows(size, "item_id", "text"),
        "item_id string, window array<string>, shingles array<struct<at:int,shingle:bigint>>"), "item-windows")
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    # Order the benchmark's shingles by rarity in the corpus. A window with a
    # shingle that no document has cannot occur.
    every = windows.select("window", F.inline("shingles")).distinct()
    bits = spark.sparkContext.broadcast(key_filter(every, "shingle"))
    counts = (texts.select("text").mapInArrow(_count_shingles(bits, "text"), "shingle bigint, n bigint")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = (every.join(counts, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rarest"))
              .where("rarest.n > 0")
              .select("window", F.col("rarest.at").alias("offset"), F.col("rarest.shingle").alias("shingle")))
    rarest = saved(spark, rarest, "rarest-shingles")

    bits = spark.sparkContext.broadcast(key_filter(rarest, "shingle"))
    spot = StructType([StructField("shingle", LongType()), StructField("at", IntegerType()),
                       StructField("before", IntegerType()), StructField("words", ArrayType(StringType()))])
    schema = StructType([StructField("row", LongType()), StructField("doc_id", spark_id),
                         StructField("n_words", LongType()), StructField("spots", ArrayType(spot))])
    found = saved(spark, texts.mapInArrow(_find_candidates(bits, size, "doc_id", "text", to_arrow_type(spark_id)),
                                          schema), "shingle-spots")

    # Length and position first, then the words themselves.
    begin = F.col("before") - F.col("offset")
    hits = (found.select("row", F.inline("spots")).join(rarest, "shingle")
            .where((begin >= 0) & (begin + F.size("window") <= F.size("words")))
            .where(F.slice("words", begin + 1, F.size("window")) == F.col("window"))
            .select("row", "window", (F.col("at") - F.col("offset")).alias("begin"),
                    (F.col("at") - F.col("offset") + F.size("window")).alias("end")))
    hits = saved(spark, hits, "benchmark-hits")
    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    n_hit = (hits.select("row", "begin", "end").distinct().withColumn("new", covered)
             .groupBy("row").agg(F.sum("new").alias("n_hit")))
    named = (hits.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (found.select("row", "doc_id", "n_words").join(n_hit, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated() -> F.Column:
    """Whether at least a twentieth of a document's words are benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
