"""Vectorised word splitting and hashing over Arrow string columns.

A batch of texts is treated as one byte array. Words are runs of word bytes
that never cross a text boundary, and each gets a 64-bit hash, so that later
steps compare numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64

#: Bytes of words that are separated by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = U64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _powers_upto(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 1024), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of several texts: byte positions in ``data``, hashes, and the first word of each text."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def bytes_between(self, i: int, j: int) -> bytes:
        """The text from word i to the end of word j - 1."""
        return self.data[self.starts[i]:self.ends[j - 1]].tobytes()


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Split texts into words, optionally with A-Z in lower case."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    first = np.searchsorted(starts, at)
    if not len(starts):
        return Words(data, at, starts, ends, np.zeros(0, np.uint64), first)
    begin = int(starts[0])
    spans = np.diff(np.append(starts, len(data)))
    position = np.arange(begin, len(data)) - np.repeat(starts, spans)
    values = np.where(inside, _BYTE_VALUE[data], U64(0))[begin:] * _powers_upto(int(spans.max()))[position]
    return Words(data, at, starts, ends, mix(np.add.reduceat(values, starts - begin)), first)


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive values; entry i covers values i to i + n - 1."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    block, size, scale = h, 1, _BASE
    while n:
        if n & 1:
            if total is None:
                total = block
            else:
                total = total[:len(block) - covered] * scale + block[covered:][:len(total)]
            covered += size
        n >>= 1
        if n:
            block = block[:-size] * scale + block[size:]
            size *= 2
            scale = U64(int(scale) ** 2 % 2**64)
    return mix(total[:len(h) - covered + 1])
