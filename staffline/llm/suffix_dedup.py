"""Remove byte strings that occur more than once in a corpus, with suffix arrays.

Text that may repeat is gathered in shards, so that equal strings meet in one
shard. Each shard gets a suffix array by induced sorting. There, a string that
repeats stands next to its copy, and the common prefix of neighbours shows it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import repeats
from staffline.llm.repeats import Reading
from staffline.llm.suffix_array import suffix_array
from staffline.llm.tables import saved
from staffline.llm.words import U64, mix, slices, text_bytes

#: Bytes of an anchor.
ANCHOR_BYTES = 40
#: Different stretches of one anchor that may share a shard. Anchors with more of
#: them are settled by a grouping of their strings' hashes, which no single task has to hold.
MOST_VARIANTS = 2000

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * U64(0x9E3779B97F4A7C15))


def _byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Callable[[int, int], bytes]]:
    data, first = text_bytes(texts)
    return _BYTE_HASHES[data], first, lambda a, b: data[a:b].tobytes()


def repeated_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start in an array of bytes, whether the ``length`` bytes there also stand at another start.

    ``text`` holds symbols for the suffix array: bytes plus 2, 1 between strings and a final 0.
    """
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    # The neighbour before each start, in text order: common prefixes are then
    # compared along the text, up to the length asked for.
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    place = np.flatnonzero(previous >= 0)
    for at in range(length):
        place = place[text[place + at] == text[previous[place] + at]]
    repeated = np.zeros(len(text), bool)
    repeated[place] = True
    repeated[previous[place]] = True
    return repeated[starts]


def _repeated_in_shard(window: int):
    def search(rows: list[dict]) -> pa.RecordBatch:
        lengths = np.array([len(row["text"]) for row in rows])
        text = np.append(np.frombuffer(b"\0".join(row["text"] for row in rows), np.uint8).astype(np.int64) + 2, 0)
        first = np.cumsum(lengths + 1) - lengths - 1
        text[first[1:] - 1] = 1
        count = lengths - window + 1
        owner = np.repeat(np.arange(len(rows)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found = np.flatnonzero(repeated_prefixes(text, first[owner] + inner, window))
        # Neighbouring strings make one span.
        place = found + owner[found]
        begins = found[np.diff(place, prepend=-2) != 1]
        ends = found[np.diff(place, append=-2) != 1]
        ids = np.array([row["id"] for row in rows], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[owner[begins]]), pa.array(inner[begins].astype(np.int32)),
             pa.array((inner[ends] + window).astype(np.int32))], names=["id", "begin", "end"])
    return search


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        total, removed, kept = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data, parts, at = (text or "").encode(), [], 0
            for span in found or []:
                parts.append(data[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
            total.append(len(data))
            removed.append(len(found or []))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_spans", "kept"])


def drop_repeated_strings(spark: SparkSession, documents: DataFrame, length: int = 200,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are
    judged on the input, so every copy goes. Returns one row per document row:
    ``doc_id``, ``n_bytes``, ``n_spans`` (removed runs) and ``kept``, the remaining
    bytes, which may break a character.

    A null text counts as empty. Repeated rows are copies of each other. Null ids
    are allowed. Other columns are ignored.
    """
    reading = Reading(_byte_symbols, length, min(ANCHOR_BYTES, length), slice_bytes=1 << 20)
    texts = repeats.with_rows(documents, doc_id, text)
    found = saved(spark, repeats.recurring_stretches(spark, texts, reading, F.col("n") > 1), "judged-stretches")

    several = saved(spark, repeats.differing(found), "differing-stretches")
    few, many = F.col("variants") <= MOST_VARIANTS, F.col("variants") > MOST_VARIANTS
    parts = repeats.search_shards(spark, texts, reading, several.where(few), _repeated_in_shard(length))

    single = repeats.single_windows(spark, texts, reading, several.where(many))
    twice = single.groupBy("anchor", "content").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    others = single.join(twice, ["anchor", "content"]).select("id", "begin", (F.col("begin") + length).alias("end"))

    spans = repeats.merged_spans(repeats.whole_stretches(found.where("same > 1"), length).unionByName(
        repeats.parts_of(found.where("same = 1"), parts.unionByName(others))))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_spans bigint, "
                        "kept binary")
