"""Remove passages that an earlier document already has, with automata of repeated phrases.

Documents that share a long passage share an anchor in it. Where the text around
an anchor differs between documents, it is gathered in shards. Each shard
compiles an Aho-Corasick automaton of the phrases at the core of these stretches
and runs all its stretches through it. Every occurrence of a phrase is extended
to both sides, which confirms the passage or rules it out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import repeats
from staffline.llm.tables import saved
from staffline.llm.words import NOT_SPACE, slices, split_words

#: Words of an anchor: few enough that long windows share one, enough to be rare by chance.
ANCHOR_WORDS = 12
#: Different stretches of one anchor that may share a shard. Anchors with more of
#: them are settled by a grouping of their windows' hashes, which no single task has to hold.
MOST_VARIANTS = 200


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Callable[[int, int], bytes]]:
    words = split_words(texts, NOT_SPACE)
    return words.hashes, words.first, words.bytes_between


def _extent(a: tuple, b: tuple, at_a: int, at_b: int) -> tuple[int, int]:
    """How far two word sequences agree before and after two places."""
    left = right = 0
    while left < min(at_a, at_b) and a[at_a - left - 1] == b[at_b - left - 1]:
        left += 1
    while right < min(len(a) - at_a, len(b) - at_b) and a[at_a + right] == b[at_b + right]:
        right += 1
    return left, right


def _earlier_in_shard(window: int):
    """Passages of each stretch that a stretch of a document with a smaller id has."""
    def search(rows: list[dict]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        texts = [tuple(numbers.setdefault(w, len(numbers)) for w in row["text"].split()) for row in rows]
        # All windows of a stretch share its middle, so a phrase there finds each of them.
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for i, words in enumerate(texts):
            core = words[len(words) - window:window]
            owners = automaton.get(core, None)
            if owners is None:
                automaton.add_word(core, (len(core), [i]))
            else:
                owners[1].append(i)
        automaton.make_automaton()
        found = set()
        for i, words in enumerate(texts):
            for last, (size, owners) in automaton.iter(words):
                at = last - size + 1
                for k in owners:
                    if rows[k]["doc_id"] < rows[i]["doc_id"]:
                        left, right = _extent(words, texts[k], at, len(texts[k]) - window)
                        if left + right >= window:
                            found.add((rows[i]["id"], at - left, at + right))
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                           pa.array(columns[2], pa.int32())], names=["id", "begin", "end"])
    return search


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        total, removed, kept = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            total.append(len(words))
            for span in reversed(found or []):
                del words[span["start"]:span["end"]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, window: int = 50,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that a document with a smaller id also has.

    Words are separated by ASCII white space and compared unchanged. Runs are
    judged on the input, not on what is left. Returns one row per document row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces.

    A null text has no words. Rows that repeat an id count as one document and
    keep what they share. A row without id keeps its words and removes none
    elsewhere. Other columns are ignored.
    """
    every = repeats.with_rows(documents, doc_id, text)
    texts = every.where("doc_id IS NOT NULL")
    reading = repeats.Reading(_word_symbols, window, min(ANCHOR_WORDS, window), slice_bytes=4 << 20)
    found = repeats.recurring_stretches(spark, texts, reading, F.col("lowest") != F.col("highest"))
    found = saved(spark, found, "judged-stretches")

    several = saved(spark, repeats.differing(found), "differing-stretches")
    few, many = F.col("variants") <= MOST_VARIANTS, F.col("variants") > MOST_VARIANTS
    parts = repeats.search_shards(spark, texts, reading, several.where(few), _earlier_in_shard(window))

    single = repeats.single_windows(spark, texts, reading, several.where(many))
    first = single.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
                                                    ).where("first <> last").drop("last")
    others = single.join(first, ["anchor", "content"]).where(F.col("doc_id") > F.col("first")).select(
        "id", "begin", (F.col("begin") + window).alias("end"))

    copied = F.col("doc_id") > F.col("first")
    spans = repeats.merged_spans(repeats.whole_stretches(found.where(copied), window).unionByName(
        repeats.parts_of(found.where(~copied), parts.unionByName(others))))
    return (every.join(spans, "row", "left")
            .select("doc_id", "text", "spans").mapInArrow(
                _without_spans, f"doc_id {every.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
                                "n_removed bigint, kept string"))
