"""An FM-index over one shard of text: where do given phrases occur?

The text is a sequence of symbols from 1 on, cut into runs by 0. Phrases hold
no 0, so an occurrence never crosses from one run to the next.
"""

from __future__ import annotations

import numpy as np


class RankTree:
    """How often a symbol occurs before a position, by one bit vector per symbol bit.

    This is a wavelet tree with the nodes of a level side by side.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for level in reversed(range(bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for i, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            one = (symbol >> (self.bits - 1 - i)) & 1 == 1
            before, at = ones[start], ones[position]
            start = np.where(one, zeros + before, start - before)
            position = np.where(one, zeros + at, position - at)
        return position - start


class FMIndex:
    """Backward search by ranks; places come from every ``step``-th suffix position."""

    def __init__(self, text: np.ndarray, step: int = 8):
        text = np.concatenate([text, [0]]).astype(np.int64)
        suffixes = _suffix_order(text)
        self.last = text[suffixes - 1]  # the symbol before each suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.tree = RankTree(self.last, max(int(text.max()).bit_length(), 1))
        # A walk back to a sampled place must not leave its run: run starts are sampled too.
        sampled = (suffixes % step == 0) | (self.last == 0)
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = suffixes[sampled]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, row)

    def locate(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every occurrence. Phrases are right-aligned rows, filled with 0."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.flatnonzero((lengths > 0) & (phrases.max(axis=1, initial=0) < len(self.before) - 1))
        ended = []
        for i in range(phrases.shape[1]):
            over = lengths[alive] == i
            ended.append(alive[over])
            alive = alive[~over]
            symbol = phrases[alive, phrases.shape[1] - 1 - i]
            low[alive] = self._back(symbol, low[alive])
            high[alive] = self._back(symbol, high[alive])
            alive = alive[high[alive] > low[alive]]
        found = np.concatenate([*ended, alive])
        count = high[found] - low[found]
        phrase = np.repeat(found, count)
        row = np.repeat(low[found] - (np.cumsum(count) - count), count) + np.arange(len(phrase))
        start = np.zeros(len(row), np.int64)
        walking = np.arange(len(row))
        while len(walking):
            at = row[walking]
            there = self.sampled[at]
            start[walking[there]] += self.samples[self.sample_rank[at[there]]]
            walking, at = walking[~there], at[~there]
            start[walking] += 1
            row[walking] = self._back(self.last[at], at)
        return phrase, start


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, each 0 a symbol of its own; sorts by twice the length each time."""
    ends = text == 0
    count = int(ends.sum())
    rank = np.where(ends, np.cumsum(ends) - 1, text + count)
    width = 1
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(rank[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        following = np.zeros_like(rank)
        following[:-width] = rank[width:]
        rank = rank * len(text) + following
        width *= 2
