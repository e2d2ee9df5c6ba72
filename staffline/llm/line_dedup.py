"""Remove lines that repeat, exactly or with small changes, across a corpus.

Lines are compared in lower case with single spaces. Equal lines share a hash. To
find those with small changes, every line gets a SimHash in blocks: runs of its
characters vote on each bit, and lines with a whole block in common are candidates.
Runs, unlike words, also work for scripts without spaces. Votes are weighted anew in
every block, so that a few runs decide it: with equal weights, a change of a fifth of
a line would flip bits in all blocks. Edit similarity decides, and of each connected
group of lines only the first occurrence is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from staffline.llm.components import connected_components
from staffline.llm.tables import Scratch, input_partitions, key_filter, listed_keys
from staffline.llm.words import NOT_SPACE, U64, mix, slices, split_words

#: Blocks of a line's fingerprint, of 32 bits each.
BLOCKS = 16
#: Runs of a long line that may vote at all, and how many do in one block, on average.
SAMPLE, VOTERS = 64, 4
#: 64-bit words of the bit set that marks a line's runs of MARK_RUN characters. Candidates are compared
#: if they share one in LEAST_SHARED of their marks; with a fifth of the words changed, about half stay.
MARK_WORDS, MARK_RUN, LEAST_SHARED = 16, 6, 3
#: Members of a block that are compared with each other in one go.
TILE_ROWS = 4096
#: Characters of a run in short and in long lines, and the length up to which lines are short.
SHORT_RUN, LONG_RUN = 8, 16
SHORT_LINE = 80
NEWLINE = 10


def _lines(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word count and line number in its text of every line that has words."""
    if not len(words.starts):
        none = np.zeros(0, np.int64)
        return none, none, none
    breaks = np.concatenate([[0], np.cumsum(words.data == NEWLINE)])
    owner = words.owner()
    line = breaks[words.starts] + owner  # texts also end a line
    first = np.flatnonzero(np.diff(line, prepend=-1))
    count = np.diff(np.append(first, len(line)))
    number = breaks[words.starts[first]] - breaks[words.text_at[owner[first]]]
    return first, count, number


def _line_hashes(words, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of each line's word sequence."""
    if not len(first):
        return np.zeros(0, np.uint64)
    starts = np.append(0, np.cumsum(count)[:-1])
    at = np.repeat(first - starts, count) + np.arange(count.sum())
    place = (np.arange(len(at)) - np.repeat(starts, count)).astype(np.uint64)
    return mix(np.add.reduceat(mix(words.hashes[at] + place * U64(0xD6E8FEB86659FD93)), starts))


def _describe(id_type: pa.DataType):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_SPACE, lower=True)
            first, count, number = _lines(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type).take(pa.array(words.owner()[first])),
                 batch.column("version").take(pa.array(words.owner()[first])),
                 pa.array(number.astype(np.int32)), pa.array(_line_hashes(words, first, count).view(np.int64))],
                names=["doc_id", "version", "number", "line"])
    return describe


def _normalised(words, first: np.ndarray, count: np.ndarray) -> list[str]:
    """The text of lines, with single spaces."""
    return [" ".join(words.bytes_between(a, a + n).decode().split())
            for a, n in zip(first.tolist(), count.tolist(), strict=True)]


def _sampled_runs(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of runs of ``size`` characters, about SAMPLE of longer lines, chosen by hash."""
    length = np.array([len(line) for line in lines], np.int64)
    n = np.maximum(length - size + 1, 0)
    if not n.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    characters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    runs = characters * U64(0x9E3779B97F4A7C15)
    covered = 1
    while covered < size:  # runs double, the last time by less, so that they overlap
        step = min(covered, size - covered)
        runs = (runs[:-step] ^ runs[:-step] >> U64(29)) * U64(0xBF58476D1CE4E5B9) + runs[step:]
        covered += step
    runs = (runs ^ runs >> U64(32)) * U64(0x94D049BB133111EB)
    # Runs that reach into the next line have no share.
    share = np.minimum(SAMPLE / np.maximum(n, 1), 1.0) * (2.0**32 - 1)
    bounds = np.repeat(np.stack([share, np.zeros(len(n))], 1).astype(np.uint32).ravel(),
                       np.stack([n, length - n], 1).ravel())[:len(runs)]
    sampled = np.flatnonzero((runs >> U64(32)).astype(np.uint32) < bounds)
    ends = np.searchsorted(sampled, np.cumsum(length))
    return np.repeat(np.arange(len(n)), np.diff(ends, prepend=0)), mix(runs[sampled])


def fingerprints(lines: list[str], size: int) -> np.ndarray:
    """The SimHash of lines from their runs of ``size`` characters: a row of 32-bit blocks each.

    In each block the three runs with most weight vote. Block 0 means that no run had a vote in it.
    """
    blocks = np.zeros(len(lines) * BLOCKS, np.uint32)
    owner, runs = _sampled_runs(lines, size)
    if not len(runs):
        return blocks.reshape(-1, BLOCKS)
    # A run votes in as many blocks as it takes for each block of its line to hear about VOTERS runs.
    times = -(-VOTERS * BLOCKS // np.bincount(owner, minlength=len(lines)).clip(VOTERS))[owner]
    turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    votes = np.repeat(runs, times) + turn.astype(np.uint64)
    place = np.repeat(owner * BLOCKS, times).astype(np.uint64) + votes % U64(BLOCKS)
    votes = np.sort(place << U64(32) | mix(votes) >> U64(32))
    place, rank = (votes >> U64(32)).astype(np.int64), votes.astype(np.uint32)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(np.append(first, len(place)))
    one, two, three = (rank[np.minimum(first + i, len(rank) - 1)] for i in range(3))
    weights = [np.where(count > i, 1 / np.square(r + 1.0), 0) for i, r in enumerate((one, two, three))]
    bits = [mix(r.astype(np.uint64) + U64(1)).astype(np.uint32) for r in (one, two, three)]
    outvoted = weights[0] < weights[1] + weights[2]
    blocks[place[first]] = np.where(outvoted, bits[0] & bits[1] | bits[0] & bits[2] | bits[1] & bits[2], bits[0])
    return blocks.reshape(-1, BLOCKS)


def run_marks(lines: list[str]) -> np.ndarray:
    """A bit set of the sampled runs of each line, as a row of 64-bit numbers."""
    marks = np.zeros((len(lines), MARK_WORDS * 64), bool)
    owner, runs = _sampled_runs(lines, MARK_RUN)
    marks[owner, (runs % U64(MARK_WORDS * 64)).astype(np.int64)] = True
    return np.packbits(marks, axis=1).view(np.int64)


def _distinct_lines(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, list[str]]:
    """Hash and normalised text of the distinct lines of a batch, all or those in the filter."""
    words = split_words(batch.column("text"), NOT_SPACE, lower=True)
    first, count, _ = _lines(words)
    whole, at = np.unique(_line_hashes(words, first, count), return_index=True)
    if wanted is not None:
        listed = listed_keys(wanted, whole)
        whole, at = whole[listed], at[listed]
    return whole, _normalised(words, first[at], count[at])


def _line_fingerprints(least_chars: int, percent: int):
    """Fingerprints of the lines that are long enough to be compared."""
    def line_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            whole, texts = _distinct_lines(batch)
            length = np.array([len(t) for t in texts], np.int64)
            # Lines near the bound count as short and as long, so that similar ones always meet.
            short = (length >= least_chars) & (length <= SHORT_LINE)
            long = (length >= least_chars) & (100 * length >= percent * SHORT_LINE)
            for some, size in ((np.flatnonzero(short), SHORT_RUN), (np.flatnonzero(long), LONG_RUN)):
                blocks = fingerprints([texts[i] for i in some.tolist()], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[some].view(np.int64)), pa.array(np.full(len(some), size, np.int32)),
                     pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BLOCKS,
                                              blocks.view(np.int32).ravel())], names=["line", "size", "blocks"])
    return line_fingerprints


def _needed_lines(wanted: Broadcast):
    """The normalised text of lines in the filter."""
    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            whole, texts = _distinct_lines(batch, wanted.value)
            yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(texts, pa.string())],
                                             names=["line", "text"])
    return needed


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their length and the marks of their runs."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("line"), batch.column("text"), pa.array([len(t) for t in texts], pa.int32()),
             pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * MARK_WORDS, run_marks(texts).ravel())],
            names=["line", "text", "length", "marks"])


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance, a whole column of the table at a time as bits of one number.

    Once it is certain to exceed ``most``, some number above ``most`` is returned.
    """
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    more, less, distance = every, 0, len(a)
    bound = len(a) + len(b) if most is None else most
    for left, y in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = places.get(y, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up = less | ~(diagonal | more) & every
        down = diagonal & more
        distance += bool(up & last) - bool(down & last)
        if distance - left > bound:  # each character left lowers it by one at most
            return distance - left
        up, down = (up << 1 | 1) & every, down << 1 & every
        more, less = down | ~(diagonal | up) & every, up & diagonal
    return distance


def _triples(text: str) -> set[str]:
    """All runs of three characters."""
    return set(map("".join, zip(text, text[1:], text[2:], strict=False)))


def _may_be_alike(a: set[str], b: set[str], most: int) -> bool:
    """False if the triples show more than ``most`` edits: each edit removes and adds three at most."""
    return len(a - b) <= 3 * most and len(b - a) <= 3 * most


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts in a row, told apart by their last seven bits, and where each text starts."""
    codes = (np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) & np.uint32(127)).astype(np.int64)
    return codes, np.cumsum([0, *map(len, texts)])


def least_edits(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """A number of edits that the distance of each pair of texts reaches, if it is not above ``most`` anyway.

    Every piece of 64 characters of the one is searched, as bits of one number, in the part of the
    other where up to ``most`` edits can move it. The edits that its best match needs add up.
    """
    (x, x_at), (y, y_at) = _codes(a), _codes(b)
    pieces = np.diff(x_at) // 64
    owners = np.repeat(np.arange(len(a)), pieces)
    starts = 64 * (np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    total = np.zeros(len(a), np.int64)
    for some in range(0, len(owners), 2048):
        owner, start = owners[some:some + 2048], starts[some:some + 2048]
        lane = np.arange(len(owner)) * 129
        places = np.zeros(len(owner) * 129, np.uint64)  # the last of 129 characters is none
        for i in range(64):
            places[lane + x[x_at[owner] + start + i]] |= U64(1 << i)
        begin = y_at[owner] + np.maximum(start - most[owner], 0)
        end = np.minimum(y_at[owner] + start + 64 + most[owner], y_at[owner + 1])
        more, less = np.full(len(owner), 2**64 - 1, np.uint64), np.zeros(len(owner), np.uint64)
        edits = np.full(len(owner), 64, np.int64)
        best = edits.copy()
        for i in range(int((end - begin).max(initial=0))):
            at = begin + i
            same = places[lane + np.where(at < end, y[np.minimum(at, len(y) - 1)], 128)]
            diagonal = (((same & more) + more) ^ more) | same
            up, down = less | ~(diagonal | more), more & diagonal
            edits += (up >> U64(63)).view(np.int64) - (down >> U64(63)).view(np.int64)
            np.minimum(best, edits, out=best)
            same |= less
            up <<= U64(1)
            more, less = down << U64(1) | ~(same | up), up & same
        total += np.bincount(owner, best, len(a)).astype(np.int64)
    return total


def _alike(percent: int):
    """Keep the pairs of lines with enough edit similarity."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = lru_cache(1000)(_triples)
        for batch in batches:
            a, b = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            size = np.array([list(map(len, a)), list(map(len, b))], np.int64).reshape(2, -1)
            most = (100 - percent) * size.max(axis=0) // 100
            near = np.flatnonzero(np.abs(size[0] - size[1]) <= most)
            near = near[least_edits([a[i] for i in near], [b[i] for i in near], most[near]) <= most[near]]
            keep = [i for i in near.tolist() if _may_be_alike(triples(a[i]), triples(b[i]), most[i])
                    and edit_distance(a[i], b[i], int(most[i])) <= most[i]]
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))
    return alike


def _shared_enough(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether rows of marks have enough in common to be worth comparing."""
    return LEAST_SHARED * np.bitwise_count(x & y).sum(axis=1) >= np.minimum(
        np.bitwise_count(x).sum(axis=1), np.bitwise_count(y).sum(axis=1))


def _marks(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, MARK_WORDS)


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose marks have enough in common."""
    for batch in batches:
        enough = _shared_enough(_marks(batch.column("marks_a")), _marks(batch.column("marks_b")))
        yield batch.select(["a", "b"]).filter(pa.array(enough))


def _pairs_apart(percent: int):
    """Pairs of lines in one tile of a block that are not connected yet, close in length and share enough marks.

    The rows of a tile follow each other. Those at its end wait for the next batch.
    """
    def pairs_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            names = ["tile", "part", "crossed", "line", "component", "length"]
            rows = [batch.column(name).to_numpy(zero_copy_only=False) for name in names] + [_marks(batch.column("marks"))]
            seen = 0 if held is None else len(held[0])
            if seen:
                rows = [np.concatenate(both) for both in zip(held, rows, strict=True)]
            tile, part, crossed, line, component, length, marks = rows
            at, step = np.arange(len(tile)), 1
            while len(at := at[:np.searchsorted(at, len(tile) - step)]) and len(at := at[tile[at] == tile[at + step]]):
                x = at[np.searchsorted(at, seen - step):]
                y = x + step
                near = ((component[x] != component[y]) & (crossed[x] == (part[x] != part[y]))
                        & (100 * np.minimum(length[x], length[y]) >= percent * np.maximum(length[x], length[y])))
                x, y = x[near], y[near]
                enough = _shared_enough(marks[x], marks[y])
                x, y = line[x[enough]], line[y[enough]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])
                step += 1
            if len(tile):
                held = [column[np.searchsorted(tile, tile[-1]):] for column in rows]
    return pairs_apart


def _tiles(members: DataFrame) -> DataFrame:
    """Deal the members of each block, ``n`` of them, to tiles that hold TILE_ROWS or two parts of that size.

    Any two members meet in one tile: of their part, or, if ``crossed``, of both parts.
    """
    parts = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    return (members.withColumn("part", F.pmod("line", parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("tile", F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("crossed", F.col("part") != F.col("other"))
            .select("tile", "part", "crossed", "line", "component", "length", "marks"))


def _verified(scratch: Scratch, lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of lines that are alike."""
    texts = lines.select("line", "text")
    return scratch.saved(pairs.distinct().join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                         .mapInArrow(_alike(percent), "a bigint, b bigint"), "alike-lines")


def _line_groups(scratch: Scratch, texts: DataFrame, least_chars: int, percent: int) -> DataFrame:
    """Node and component of every distinct line that is like another one."""
    prints = texts.select("text").mapInArrow(
        _line_fingerprints(least_chars, percent), "line bigint, size int, blocks array<int>")
    blocks = prints.select("line", "size", F.posexplode("blocks").alias("place", "bits")).where("bits <> 0").select(
        "line", F.xxhash64("size", "place", "bits").alias("block"))
    block = Window.partitionBy("block")
    members = scratch.saved(blocks.select("block", "line", F.min("line").over(block).alias("hub"),
                                          F.max("line").over(block).alias("high"))
                            .where("hub <> high").drop("high").distinct(), "block-members")
    wanted = scratch.spark.sparkContext.broadcast(key_filter(members.select("line").distinct(), "line"))
    lines = scratch.saved(texts.select("text").mapInArrow(
        _needed_lines(wanted), "line bigint, text string").dropDuplicates(["line"]).mapInArrow(
        _marked, "line bigint, text string, length int, marks array<bigint>"), "line-texts")
    marks = lines.drop("text")

    # First with one line of each shared block, then between lines that are still apart.
    pairs = members.where("line <> hub").select(F.col("hub").alias("a"), F.col("line").alias("b")).distinct()
    near = pairs.join(marks.select(F.col("line").alias("a"), F.col("marks").alias("marks_a")), "a").join(
        marks.select(F.col("line").alias("b"), F.col("marks").alias("marks_b")), "b").mapInArrow(
        _likely_pairs, "a bigint, b bigint")
    links = _verified(scratch, lines, near, percent)
    parts = connected_components(scratch.spark, links)
    members = members.join(parts.withColumnRenamed("node", "line"), "line", "left").select(
        "block", "line", F.coalesce("component", "line").alias("component"))
    apart = members.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("n")).where("low <> high").select("block", "n")
    near = (_tiles(members.join(apart, "block").join(marks, "line"))
            .repartition(input_partitions(scratch.spark), "tile").sortWithinPartitions("tile")
            .mapInArrow(_pairs_apart(percent), "a bigint, b bigint"))
    more = _verified(scratch, lines, near, percent)
    return connected_components(scratch.spark, links.unionByName(more))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, percent: int = 80, least_chars: int = 20,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep only the first of the lines with an edit similarity of at least ``percent`` hundredths.

    Lines end at a line feed. Those of fewer than ``least_chars`` characters only
    count as repeated if they are equal; lines of white space are always kept.
    Groups are connected: a line may differ more from the one kept than from
    another that was removed. Changes spread so densely that hardly a run of
    characters stays whole can hide a similar line.
    The first occurrence is that with the smallest id, null before all others, then
    the smallest line number within one text.

    Returns one row per document row: ``document``, a struct of all its columns
    with the remaining lines in the text column, ``n_lines`` and ``n_removed``.
    A null text stays null and has no lines. Rows that repeat both id and text count
    as one document, so what one keeps the others keep too; different texts with one
    id are told apart. Extra columns may have any name.
    """
    scratch = Scratch(spark)
    spark_id = documents.schema[doc_id].dataType
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             F.xxhash64(text).alias("version"))
    found = scratch.saved(texts.mapInArrow(_describe(to_arrow_type(spark_id)), StructType([
        StructField("doc_id", spark_id), StructField("version", LongType()), StructField("number", IntegerType()),
        StructField("line", LongType())])), "lines")
    groups = _line_groups(scratch, texts, least_chars, percent)
    placed = scratch.saved(found.join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        "doc_id", "version", "number", F.coalesce("component", "line").alias("group")), "line-places")
    place = F.struct("doc_id", "version", "number")
    first = placed.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    removed = scratch.result(placed.join(first, "group").where(~F.col("first").eqNullSafe(place))
                    .groupBy("doc_id", "version").agg(F.collect_set("number").alias("removed")), "removed-lines")

    split = F.split(F.col(f"document.{text}"), "\n")
    kept = F.when(F.col("removed").isNull(), F.col(f"document.{text}")).otherwise(F.array_join(F.filter(
        split, lambda line, i: ~F.array_contains("removed", i)), "\n"))
    return (documents.select(F.struct("*").alias("document"))
            .join(removed, F.col(f"document.{doc_id}").eqNullSafe(F.col("doc_id"))
                  & (F.xxhash64(f"document.{text}") == F.col("version")), "left")
            .select(F.col("document").withField(text, kept).alias("document"),
                    F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")))
