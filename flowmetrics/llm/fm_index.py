"""FM-index over a sequence of word numbers, searched for many phrases at once.

The index keeps the Burrows-Wheeler transform of the sequence as a wavelet tree, one bit per
level of a word's number, with the rank of every position. A backward search narrows the range of
suffixes that begin with a phrase, one word at a time from its end; the places of those suffixes
are found by walking back to the next sampled one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``text``, by doubling the length that is compared."""
    n, rank, reach = len(text), text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(n - reach, 0)] = rank[reach:] + 1
        key = rank * (int(ahead.max(initial=0)) + 1) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if n < 2 or rank[order[-1]] == n - 1:
            return order
        reach *= 2


class WaveletTree:
    """Ranks of word numbers in a sequence: one sorted bit vector per binary digit."""

    def __init__(self, text: np.ndarray, digits: int):
        self.levels = []
        for digit in range(digits - 1, -1, -1):
            bits = (text >> digit) & 1
            ones = np.concatenate(([0], np.cumsum(bits, dtype=np.int32)))
            self.levels.append((digit, ones, len(text) - int(ones[-1])))
            text = np.concatenate((text[bits == 0], text[bits == 1]))

    def rank(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of ``words`` occurs before its place."""
        start = np.zeros(len(words), np.int64)
        for digit, ones, zeros in self.levels:
            one = (words >> digit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            places = np.where(one, zeros + ones[places], places - ones[places])
        return places - start


class FMIndex:
    """Index of ``text``, whose numbers run from 1; 0 may be used for words that no phrase has."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate((text.astype(np.int64) + 1, [0]))  # its end sorts first
        order = suffix_array(text)
        self._bwt = text[order - 1]
        self._first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self._tree = WaveletTree(self._bwt, int(text.max()).bit_length())
        self._sampled = order % SAMPLE == 0
        self._places = np.where(self._sampled, order, 0)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each row of ``phrases``; from 0 to 0 where none does."""
        lo, hi = np.zeros((2, len(phrases)), np.int64)
        left = np.arange(len(phrases))  # phrases whose end has been found
        begins, ends = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._bwt))
        for column in range(phrases.shape[1] - 1, -1, -1):
            words = phrases[left, column].astype(np.int64) + 1
            known = words < len(self._first) - 1
            left, words = left[known], words[known]
            begins = self._first[words] + self._tree.rank(words, begins[known])
            ends = self._first[words] + self._tree.rank(words, ends[known])
            some = ends > begins
            left, begins, ends = left[some], begins[some], ends[some]
        lo[left], hi[left] = begins, ends
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text of the suffixes at ``rows``."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            hit = self._sampled[rows]
            found[open_[hit]] = self._places[rows[hit]] + steps
            open_, rows = open_[~hit], rows[~hit]
            words = self._bwt[rows]
            rows = self._first[words] + self._tree.rank(words, rows)
            steps += 1
        return found
