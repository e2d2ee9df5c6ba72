"""Encode texts with a byte-level BPE vocabulary, working out each passage that documents share only once.

Every text is cut into chunks where a rolling hash of the last bytes says so, so a
passage is cut alike wherever it stands. Chunks that occur more than once are encoded
once, and their ids are sent to the documents that hold them. A cut can fall inside a
word; there the pieces of the word on both sides are joined and encoded again, and take
the place of the ids that the chunks have for them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from staffline.llm.packing import _byte_letters
from staffline.llm.tables import input_partitions, saved
from staffline.llm.words import slices, text_bytes

Batches = Iterator[pa.RecordBatch]

#: Bytes that the rolling hash sees, and least, usual and greatest length of a chunk.
WINDOW, LEAST, USUAL, GREATEST = 32, 256, 1024, 8192
#: Bits for each shared chunk in the filter that tasks get, and the filter's greatest size (32 MB). With more
#: chunks than it can tell apart, more texts than needed take the way of those with shared chunks.
KEY_BITS, MOST_BITS = 16, 1 << 28
#: A chunk in over a thousandth of all places is common: there are fewer than a thousand, so each task gets them all.
COMMON_SHARE = 1000
#: Words of up to this many characters are remembered by a task, which starts afresh beyond that many words.
REMEMBERED_LENGTH, REMEMBERED_WORDS = 64, 200_000

#: Rows that a task turns into Python objects at a time.
ASSEMBLED_ROWS = 1000

_REUSE_TYPES = [StructField("texts", ArrayType(StringType())), StructField("chunks", ArrayType(BinaryType())),
                StructField("chunk", BinaryType()), StructField("content", StringType())]
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
#: White space and what follows up to the next white space. The vocabulary's rules join nothing across the end of one.
_WORD = re.compile(r"\s*\S+|\s+")
#: Characters that Python takes for white space and the vocabulary's rules do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizer files, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read_vocabulary(path: str) -> str:
    """The vocabulary file's content; an error if its rules could join tokens across the end of a word."""
    content = Path(path).read_text(encoding="utf-8")
    rules = json.loads(content)
    split = rules.get("pre_tokenizer") or {}
    by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    plain = all(not re.search(r"\s", t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                for t in rules["added_tokens"])
    if rules.get("normalizer") or not by_word or not plain:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    return content


class WordIds(dict):
    """The ids of words, as little-endian unsigned 32-bit integers, asking the tokenizer once for each."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


@lru_cache(1)
def word_ids(vocabulary: str) -> WordIds:
    """The words that this process remembers, from one task to the next."""
    return WordIds(vocabulary)


def _chunk_ends(texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """The bytes of each text and where its chunks end. Texts that words cannot be told apart in are one chunk."""
    raw, starts = text_bytes(texts)
    rolling, width = _GEAR[raw], 1
    while width < WINDOW:
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    inside = np.append((raw[1:] & 0xC0) == 0x80, False)  # the next byte continues a character
    cuts = np.flatnonzero((rolling < 2**32 // USUAL) & ~inside) + 1
    bounds = np.searchsorted(cuts, starts, "right")
    content = raw.tobytes()
    for start, end, low, high in zip(starts.tolist(), starts[1:].tolist(), bounds.tolist(), bounds[1:].tolist()):
        last, ends = start, []
        text = content[start:end]
        for cut in [*cuts[low:high].tolist(), end]:
            while cut - last > GREATEST:
                last += GREATEST
                while content[last] & 0xC0 == 0x80:
                    last -= 1
                ends.append(last - start)
            if cut == end > last or LEAST <= cut - last and cut < end:
                ends.append(cut - start)
                last = cut
        yield text, ends


def _chunks(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Where the chunks of each text end, and their digests; none for texts with separators that are no white space."""
    for text, ends in _chunk_ends(texts):
        if any(separator in text for separator in (b"\x1c", b"\x1d", b"\x1e", b"\x1f")):
            ends = []
        yield ends, [blake2b(text[a:b], digest_size=16).digest() for a, b in zip([0, *ends], ends)]


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8")[::2]


def _count_chunks(batches: Batches) -> Batches:
    for batch in slices(batches, "text"):
        digests = [digest for _, found in _chunks(batch.column("text")) for digest in found]
        yield pa.RecordBatch.from_arrays([pa.array(_keys(digests))], names=["key"])


def _shared_chunks(spark: SparkSession, texts: DataFrame) -> np.ndarray:
    """A bit set of the chunks that occur more than once; some others may share their bits."""
    shared = saved(spark, texts.mapInArrow(_count_chunks, "key bigint").groupBy("key").count().where("count > 1"),
                   "shared-chunks")
    size = min(MOST_BITS, max(1 << 20, 1 << (KEY_BITS * shared.count()).bit_length()))
    words = shared.select(F.pmod("key", F.lit(size)).alias("place")).selectExpr(
        "CAST(place DIV 64 AS INT) AS word", "shiftleft(1L, CAST(place % 64 AS INT)) AS bit").groupBy("word").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _is_shared(bits: np.ndarray, digests: list[bytes]) -> list[bool]:
    place = _keys(digests) & (len(bits) * 64 - 1)
    return ((bits[place >> 6] >> (place & 63)) & 1).astype(bool).tolist()


def _find_reuse(shared: Broadcast, schema: pa.Schema) -> Callable[[Batches], Batches]:
    """The texts that hold shared chunks, without these, and the content of the chunks, once for each task."""
    def find(batches: Batches) -> Batches:
        sent: set[bytes] = set()
        for batch in slices(batches, "text"):
            rows, texts, chunks, digests, contents = [], [], [], [], []
            for i, (ends, found) in enumerate(_chunks(batch.column("text"))):
                known = _is_shared(shared.value, found)
                if not any(known):
                    continue
                raw, parts, places, own = batch.column("text")[i].as_py().encode(), [], [], 0
                for digest, hit, start, end in zip(found, known, [0, *ends], ends):
                    if not hit:
                        continue
                    if own < start:
                        parts.append(raw[own:start].decode())
                        places.append(None)
                    parts.append(None)
                    places.append(digest)
                    own = end
                    if digest not in sent:
                        sent.add(digest)
                        digests.append(digest)
                        contents.append(raw[start:end].decode())
                rows.append(i)
                texts.append([*parts, raw[own:].decode()])
                chunks.append([*places, None])
            if len(sent) > REMEMBERED_WORDS:
                sent.clear()
            held = batch.select(["row", "kept"]).take(pa.array(rows, pa.int64()))
            columns = {"row": held.column("row"), "kept": held.column("kept"), "texts": texts, "chunks": chunks}
            for part, count in ((columns, len(rows)), ({"chunk": digests, "content": contents}, len(digests))):
                yield pa.RecordBatch.from_arrays(
                    [_as_array(part.get(f.name, [None] * count), f.type) for f in schema], schema=schema)
    return find


def _as_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _encode_chunks(vocabulary: Broadcast) -> Callable[[Batches], Batches]:
    """The ids of each chunk, in as few bytes as the vocabulary allows, with its first and last word."""
    def encode(batches: Batches) -> Batches:
        words = word_ids(vocabulary.value)
        for batch in slices(batches, "content"):
            texts = batch.column("content").to_pylist()
            ids = [np.frombuffer(words.of(text), "<u4").astype(words.id_type).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), pa.array(ids, pa.binary()), pa.array(map(_first_word, texts), pa.string()),
                 pa.array(map(_last_word, texts), pa.string())], names=["chunk", "ids", "first", "last"])
    return encode


def _encode_others(vocabulary: Broadcast, shared: Broadcast) -> Callable[[Batches], Batches]:
    """Encode the texts that hold no shared chunk."""
    def encode(batches: Batches) -> Batches:
        words = word_ids(vocabulary.value)
        for batch in slices(batches, "text"):
            texts, rows, ids = batch.column("text"), [], []
            for i, (ends, found) in enumerate(_chunks(texts)):
                if any(_is_shared(shared.value, found)):
                    continue
                text = texts[i].as_py() or ""
                rows.append(i)
                ids.append(words[text] if text and _SEPARATORS.search(text) else words.of(text))
            yield pa.RecordBatch.from_arrays([batch.column("kept").take(pa.array(rows, pa.int64())),
                                              pa.array(ids, pa.binary())], names=["kept", "ids"])
    return encode


def _first_word(text: str) -> str:
    return _WORD.match(text)[0]


def _last_word(text: str) -> str | None:
    """The last word, or None if it is the first, too."""
    body = text.rstrip()
    if body != text:
        return text[len(body):] if body else None
    before = text.rsplit(None, 1)
    return text[len(before[0]):] if len(before) > 1 and before[0].strip() else None


def join_chunks(words: WordIds, chunks: list[str | tuple[bytes, str, str | None]]) -> bytes:
    """The ids of a text from its parts: text, or the ids of a chunk with its first and last word.

    The word at each join is encoded again. If a chunk ends within the word that it
    began in, the next one is joined too, until a word's end is reached on which both
    sides agree.
    """
    out, open_word = [], ""
    for part in chunks:
        ids, first, last = (b"", part, None) if isinstance(part, str) else part
        if last is None:
            *whole, open_word = _WORD.findall(open_word + first) or [""]
            out.extend(map(words.__getitem__, whole))
            continue
        out.append(words.of(open_word + first))
        known = np.frombuffer(ids, words.id_type)[len(words[first]) // 4:]
        out.append(known[:len(known) - len(words[last]) // 4].astype("<u4").tobytes())
        open_word = last
    return b"".join([*out, words.of(open_word)])


def _assemble(vocabulary: Broadcast) -> Callable[[Batches], Batches]:
    """Put texts together from their parts and the ids of their chunks, which come just before them."""
    def assemble(batches: Batches) -> Batches:
        words, known = word_ids(vocabulary.value), {}
        for batch in (batch.slice(i, ASSEMBLED_ROWS) for batch in batches for i in range(0, len(batch), ASSEMBLED_ROWS)):
            rows, out = [], []
            columns = (batch.column(c).to_pylist() for c in ("texts", "chunks", "chunk", "ids", "first", "last"))
            for i, (texts, chunks, chunk, *encoded) in enumerate(zip(*columns)):
                if texts is None:
                    known[chunk] = encoded
                    continue
                rows.append(i)
                out.append(join_chunks(words, [known[c] if t is None else t for t, c in zip(texts, chunks)]))
                known = {}
            yield pa.RecordBatch.from_arrays([batch.column("kept").take(pa.array(rows, pa.int64())),
                                              pa.array(out, pa.binary())], names=["kept", "ids"])
    return assemble


def encode(spark: SparkSession, documents: DataFrame, vocabulary_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids``: the token ids of ``text``, as little-endian unsigned 32-bit integers.

    They are those that the tokenizers library gives without adding special tokens;
    the strings of special tokens in a text are encoded as such. NULL and empty texts have none. Every row is
    encoded, however often it is repeated or long, and other columns may have any name.
    """
    vocabulary = spark.sparkContext.broadcast(_read_vocabulary(vocabulary_file))
    rows = documents.select(F.struct(*keep).alias("kept"), "text")
    shared = spark.sparkContext.broadcast(_shared_chunks(spark, rows.select("text")))
    kept = StructField("kept", rows.schema["kept"].dataType)

    found = rows.select(F.monotonically_increasing_id().alias("row"), "kept", "text")
    types = StructType([StructField("row", LongType()), kept, *_REUSE_TYPES])
    reuse = saved(spark, found.mapInArrow(_find_reuse(shared, to_arrow_schema(types)), types), "texts-with-shared-chunks")
    once = reuse.where(F.col("content").isNotNull()).groupBy("chunk").agg(F.first("content").alias("content"))
    encoded = saved(spark, once.mapInArrow(_encode_chunks(vocabulary), "chunk binary, ids binary, first string, last string"), "encoded-chunks")

    texts = reuse.where(F.col("texts").isNotNull())
    places = texts.select("row", F.explode(F.array_distinct("chunks")).alias("chunk")).where(F.col("chunk").isNotNull())
    frequent = places.groupBy("chunk").count().where(F.col("count") * COMMON_SHARE > places.count()).select("chunk")
    common = saved(spark, encoded.join(F.broadcast(frequent), "chunk"), "common-chunks")
    sent = places.join(F.broadcast(common), "chunk").unionByName(
        places.join(F.broadcast(common.select("chunk")), "chunk", "left_anti").join(encoded, "chunk"))
    together = texts.select("row", "kept", "texts", "chunks").unionByName(sent, allowMissingColumns=True)
    together = together.repartition(input_partitions(spark), "row").sortWithinPartitions("row", F.isnotnull("texts"))
    result = StructType([kept, StructField("ids", BinaryType())])
    assembled = together.drop("row").mapInArrow(_assemble(vocabulary), result)
    return rows.mapInArrow(_encode_others(vocabulary, shared), result).unionByName(assembled).select("kept.*", "ids")


def _token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for."""
    value = {letter: byte for byte, letter in enumerate(_byte_letters())}
    tokens = Tokenizer.from_str(vocabulary).get_vocab()
    out = [b""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        out[number] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return out


def decode(spark: SparkSession, encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows with ``decoded``: the text that their ``ids`` stand for, special tokens included.

    Bytes that form no character give the replacement character.
    """
    vocabulary = spark.sparkContext.broadcast(_read_vocabulary(vocabulary_file))

    def decode_batches(batches: Batches) -> Batches:
        token = _token_bytes(vocabulary.value)
        for batch in slices(batches, "ids"):
            texts = [b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])
    return encoded.mapInArrow(decode_batches, StructType([*encoded.schema, StructField("decoded", StringType())]))
