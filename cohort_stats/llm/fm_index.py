"""An FM-index over numbers, answering many searches at a time.

The Burrows-Wheeler transform of the sequence is kept as a wavelet matrix, so
that counting a symbol before a row takes one step for each bit of the
alphabet. Every ``SAMPLED``-th suffix position is stored; the others are found
by stepping back through the transform.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling. Zeros are separators, each smaller than the next and than all symbols."""
    n = len(sequence)
    separator = sequence == 0
    rank = np.where(separator, np.cumsum(separator) - 1, separator.sum() + sequence.astype(np.int64) - 1)
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Index of a sequence of symbols from 1 on, whose stretches each end in a 0. No match contains a 0."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        order = suffix_array(sequence)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=symbols + 1))))
        # Positions after a separator are sampled too, so that no step back crosses one.
        stored = (order % SAMPLED == 0) | (sequence[order - 1] == 0)
        self.stored = stored
        self.stored_before = np.cumsum(stored) - 1
        self.positions = order[stored]
        self.bits = max(1, int(symbols).bit_length())
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        level = sequence[order - 1]
        for bit in range(self.bits - 1, -1, -1):
            high = (level >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(high))))
            self.zeros.append(int(len(level) - self.ones[-1][-1]))
            level = np.concatenate((level[high == 0], level[high == 1]))
        self.first = np.zeros(symbols + 1, np.int64)
        found, where = np.unique(level, return_index=True)
        self.first[found] = where

    def _down(self, level: int, high: np.ndarray, rows: np.ndarray) -> np.ndarray:
        ones = self.ones[level][rows]
        return np.where(high, self.zeros[level] + ones, rows - ones)

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """First row of the suffixes that begin with the symbol and go on as a suffix from ``rows`` on."""
        for level in range(self.bits):
            rows = self._down(level, (symbols >> (self.bits - 1 - level)) & 1 == 1, rows)
        return self.before[symbols] + rows - self.first[symbols]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each pattern. Shorter patterns have zeros in front."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.before[-1])
        live = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[live, column]
            more = symbols > 0
            at, symbols = live[more], symbols[more]
            low[at], high[at] = self._step(symbols, low[at]), self._step(symbols, high[at])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix in each row."""
        rows, out, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.stored[rows[left]]
            out[left[done]] = self.positions[self.stored_before[rows[left[done]]]] + steps
            left = left[~done]
            at, symbols = rows[left], np.zeros(len(left), np.int64)
            for level in range(self.bits):
                high = self.ones[level][at + 1] > self.ones[level][at]
                symbols = symbols * 2 + high
                at = self._down(level, high, at)
            rows[left] = self.before[symbols] + at - self.first[symbols]
            steps += 1
        return out
