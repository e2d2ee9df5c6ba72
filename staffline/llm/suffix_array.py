"""Suffix arrays by induced sorting, a whole bucket at a time."""

from __future__ import annotations

import numpy as np


class _Induction:
    """Sorts all suffixes of a text from a given order of its leftmost-smaller ones.

    A suffix is smaller or larger than the next one; leftmost-smaller suffixes
    follow a larger one. Going through the array once forwards places the larger
    suffixes, and once backwards the smaller ones. All suffixes that a stretch of
    the array places are moved together.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.text = text
        changes = np.append(np.where(text[:-1] != text[1:], np.arange(n - 1), n), n)
        change = np.minimum.accumulate(changes[::-1])[::-1][:-1]
        self.smaller = np.append(text[change] < text[change + 1], True)
        self.leftmost = np.flatnonzero(self.smaller[1:] & ~self.smaller[:-1]) + 1
        self.sizes = np.bincount(text)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.larger_ends = self.starts + np.bincount(text[~self.smaller], minlength=len(self.sizes))

    def _place(self, found: np.ndarray, smaller: bool) -> None:
        """Put the suffixes before the found ones at the open side of their buckets."""
        before = found[found > 0] - 1
        before = before[self.smaller[before] == smaller]
        letters = self.text[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        counts = np.bincount(letters, minlength=len(self.sizes))
        rank = np.arange(len(before)) - (np.cumsum(counts) - counts)[letters]
        if smaller:
            self.array[self.open[letters] - 1 - rank] = before
            self.open -= counts
        else:
            self.array[self.open[letters] + rank] = before
            self.open += counts

    def sort(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes, given the leftmost-smaller ones in order within each bucket."""
        self.array = np.empty(len(self.text), np.int64)
        leftmost = leftmost[np.argsort(self.text[leftmost], kind="stable")]
        counts = np.bincount(self.text[leftmost], minlength=len(self.sizes))
        firsts = np.cumsum(counts) - counts
        used = np.flatnonzero(self.sizes).tolist()
        self.open = self.starts.copy()
        for letter in used:
            done = self.starts[letter]
            while done < self.open[letter]:
                found = self.array[done:self.open[letter]].copy()
                done = self.open[letter]
                self._place(found, smaller=False)
            self._place(leftmost[firsts[letter]:firsts[letter] + counts[letter]], smaller=False)
        self.open = self.ends.copy()
        self.array[0] = len(self.text) - 1
        self.open[0] = 0
        for letter in reversed(used):
            done = self.ends[letter]
            while done > self.open[letter]:
                found = self.array[self.open[letter]:done][::-1].copy()
                done = self.open[letter]
                self._place(found, smaller=True)
            self._place(self.array[self.starts[letter]:self.larger_ends[letter]][::-1].copy(), smaller=True)
        return self.array


def _same_pieces(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray,
                 lengths_b: np.ndarray) -> np.ndarray:
    """Whether text[a:a + length] equals text[b:b + length], for each pair."""
    same = lengths_a == lengths_b
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        equal = text[a[open_] + at] == text[b[open_] + at]
        same[open_[~equal]] = False
        at += 1
        open_ = open_[equal]
        open_ = open_[lengths_a[open_] > at]
    return same


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, by ranks of ever longer pieces."""
    rank, size = names, 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-size or None] = rank[size:] + 1
        distinct, rank = np.unique(rank * (len(rank) + 2) + following, return_inverse=True)
        if len(distinct) == len(rank):
            return np.argsort(rank)
        size *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; the last symbol must be 0 and occur only there."""
    if len(text) < 2:
        return np.arange(len(text))
    induction = _Induction(text)
    leftmost = induction.leftmost
    # Sorting from any order sorts the pieces between leftmost-smaller suffixes; equal pieces get one name.
    array = induction.sort(leftmost)
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[array]
    order = order[order >= 0]
    lengths = np.diff(np.append(leftmost, len(text) - 1)) + 1
    a, b = order[:-1], order[1:]
    new = ~_same_pieces(text, leftmost[a], leftmost[b], lengths[a], lengths[b])
    names = np.empty(len(order), np.int64)
    names[order] = np.append(0, np.cumsum(new))
    if not new.all():
        order = _rank_names(names)
    return induction.sort(leftmost[order])
