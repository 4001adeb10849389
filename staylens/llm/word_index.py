"""A searchable index of word sequences (FM-index).

The index holds the Burrows-Wheeler transform of a sequence of word numbers in a
wavelet matrix. Patterns are found by backward search with rank queries, all at
once; their places are found by stepping back to the nearest sampled position.
"""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sort order, by doubling the compared length."""
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key)
        ranked = key[order]
        new = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        if new[-1] == n - 1 or step >= n:
            return order
        rank[order] = new
        step *= 2


class WaveletMatrix:
    """Whole numbers from 0 to ``most``, with rank queries."""

    def __init__(self, values: np.ndarray, most: int):
        self.levels = []
        for shift in reversed(range(max(1, int(most).bit_length()))):
            bit = (values >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit, dtype=np.int32))).astype(np.int32)
            zeros = len(values) - int(ones[-1])
            self.levels.append((shift, zeros, ones))
            values = np.concatenate((values[bit == 0], values[bit == 1]))

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before each end."""
        low = np.zeros_like(end)
        for shift, zeros, ones in self.levels:
            bit = (value >> shift) & 1 == 1
            low = np.where(bit, zeros + ones[low], low - ones[low])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - low

    def value_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place, and how often it occurs before it."""
        low, value = np.zeros_like(at), np.zeros_like(at)
        for _, zeros, ones in self.levels:
            bit = ones[at + 1] > ones[at]
            value = value * 2 + bit
            low = np.where(bit, zeros + ones[low], low - ones[low])
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return value, at - low


class WordIndex:
    """An index of runs of word numbers; words are 1 or more, a 0 ends each run."""

    def __init__(self, words: np.ndarray, most: int, sample: int = 8):
        ends = words == 0
        # Each end gets a code of its own, below all words, so that no two suffixes are equal.
        n_ends = int(ends.sum())
        order = suffix_order(np.where(ends, np.cumsum(ends) - 1, words + n_ends))
        before = np.where(order > 0, words[order - 1], 0)  # a run's first word is preceded by an end
        self.tree = WaveletMatrix(before, most)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=most + 1))))
        self.sampled = (order % sample == 0) | (before == 0)
        self.sample_no = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence.

        ``patterns`` has a row for each pattern, its words at the right, zeros before them.
        """
        n = len(patterns)
        alive, low, high = np.arange(n), np.zeros(n, np.int64), np.full(n, len(self.sampled), np.int64)
        for column in reversed(range(patterns.shape[1])):
            word = patterns[alive, column]
            more = word > 0
            new_low = self.first[word] + self.tree.rank(word, low)
            new_high = self.first[word] + self.tree.rank(word, high)
            low, high = np.where(more, new_low, low), np.where(more, new_high, high)
            left = low < high
            alive, low, high = alive[left], low[left], high[left]
        times = high - low
        pattern = np.repeat(alive, times)
        row = np.repeat(high - np.cumsum(times), times) + np.arange(int(times.sum()))
        return pattern, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros_like(row)
        steps = np.zeros_like(row)
        moving = np.arange(len(row))
        while len(moving):
            at = row[moving]
            here = self.sampled[at]
            found[moving[here]] = self.positions[self.sample_no[at[here]]] + steps[moving[here]]
            moving = moving[~here]
            word, rank = self.tree.value_and_rank(row[moving])
            row[moving] = self.first[word] + rank
            steps[moving] += 1
        return found
