"""Pack tokenized documents into full training sequences by harmonic classes.

Documents are cut into pieces of a capacity's reciprocals: the whole capacity,
a half, a quarter and so on. A class holds the pieces of one size, and each of
its sequences takes the same fixed number of them, so every task can place its
pieces once it knows how many pieces of the class lie before its own. The last,
incomplete sequence of a class is split at powers of two. No sequence needs
padding.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from staffline.llm.tables import saved
from staffline.llm.words import slices

#: Words whose ids a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000


def word_tokenizer_file(folder: str | None = None) -> str:
    """The word-level vocabulary in a folder of tokenizer files, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: A word of letters, perhaps with ASCII punctuation after it that starts no contraction or special token.
_PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:;=>?@\[-`{-~]*)")


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class _WordIds:
    """The ids of texts, as unsigned 32-bit integers, asking the tokenizer once for each word.

    The tokenizer drops white space and joins nothing across it, so the ids of a
    text are those of its words. It also keeps letters apart from punctuation:
    plain words go straight to its model, and all others through all its steps.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.letters = tokenizer, _byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
            self.parts[part] = np.array([t.id for t in tokens], "<u4").tobytes()
        return self.parts[part]

    def _ids(self, word: str) -> bytes:
        if plain := _PLAIN.fullmatch(word):
            letters = unicodedata.normalize("NFC", plain[1])
            small = letters.lower()
            if small.isalpha() and "\u03a3" not in letters:  # capital sigma has two small forms
                return self._part(small) + self._part(plain[2])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, texts: list[str | None]) -> list[bytes]:
        words = [(text or "").encode().split() for text in texts]
        distinct = set().union(*words)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.known, self.parts = {}, {"": b""}
        self.known.update((w, self._ids(w.decode())) for w in distinct if w not in self.known)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def _cut(total: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, then ever smaller powers of two."""
    start = 0
    while total - start >= capacity:
        yield start, capacity
        start += capacity
    while start < total:
        size = 1 << ((total - start).bit_length() - 1)
        yield start, size
        start += size


def _pieces(vocabulary: Broadcast, capacity: int, end_id: int, id_type: pa.DataType):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        ids_of = _WordIds(Tokenizer.from_str(vocabulary.value)).of
        end = np.array([end_id], "<u4").tobytes()
        placed = dict.fromkeys((1 << i for i in range(capacity.bit_length())), 0)
        task = TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            owner, start, length, tokens, rank, content = [], [], [], [], [], []
            for i, ids in enumerate(ids_of(batch.column("text").to_pylist())):
                ids += end
                for at, size in _cut(len(ids) // 4, capacity):
                    owner.append(i)
                    start.append(at)
                    length.append(size)
                    tokens.append(len(ids) // 4)
                    rank.append(placed[size])
                    content.append(ids[4 * at:4 * (at + size)])
                    placed[size] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(tokens, pa.int64()), pa.array([task] * len(owner), pa.int32()),
                 pa.array(rank, pa.int64()), pa.array(content, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "task", "rank", "ids"])
    return pieces


def pack(spark: SparkSession, documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and give every piece its place in a sequence of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its
    document, ``ids`` (unsigned little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Every document ends with ``end_id``, so a
    null or empty text gives one piece of one id. Repeated rows are packed once
    each. ``capacity`` must be a power of two. Other columns are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    spark_id = documents.schema[doc_id].dataType
    schema = StructType([StructField("doc_id", spark_id), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("doc_tokens", LongType()),
                         StructField("task", IntegerType()), StructField("rank", LongType()),
                         StructField("ids", BinaryType())])
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    pieces = saved(spark, documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                   .mapInArrow(_pieces(vocabulary, capacity, end_id, to_arrow_type(spark_id)), schema), "pieces")
    # One row per class and task: how many pieces the tasks before it hold.
    by_class = Window.partitionBy("length")
    before = by_class.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Saved first, so that its small size is known and the ids need no shuffle.
    counts = saved(spark, pieces.groupBy("length", "task").agg(F.count("*").alias("n")).select(
        "length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(by_class).alias("total")), "piece-counts")
    # A sequence takes ``fit`` pieces. Where the last one has fewer, its pieces are
    # grouped like the binary digits of their number, so each group is a power of two.
    last = F.expr("IF(place DIV fit = total DIV fit, total % fit, 0)")
    group = F.expr("IF(filled = 0, 0L, shiftright(filled, length(bin(slot ^ filled))) "
                   "* shiftleft(1L, length(bin(slot ^ filled))))")
    return (pieces.join(counts, ["length", "task"])
            .withColumn("place", F.col("before") + F.col("rank")).withColumn("fit", F.expr(f"{capacity} DIV length"))
            .withColumn("slot", F.expr("place % fit")).withColumn("filled", last).withColumn("group", group)
            .select("doc_id", "start", "length", "ids", "doc_tokens",
                    # Unique by class, sequence of the class, and group within it.
                    F.expr(f"((place DIV fit) * {capacity.bit_length()} + length(bin(length)) - 1) * {capacity} + group")
                    .alias("sequence_id"),
                    ((F.col("slot") - F.col("group")) * F.col("length")).alias("offset")))


def sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces to whole sequences: ``sequence_id`` and ``ids``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"))
