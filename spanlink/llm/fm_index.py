"""A full-text index over a sequence of numbers that finds and locates phrases.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix.
Phrases are searched backwards by rank queries, many at once.  Matches are
located by walking back to the nearest sampled position.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions one is stored; matches walk back to it.
SAMPLE_EVERY = 8


def _ordered(major: np.ndarray, minor: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions ``at`` by major, minor and position; all are small non-negative numbers."""
    bits = [int(x.max(initial=0)).bit_length() for x in (major, minor, at)]
    if sum(bits) > 63:
        return at[np.lexsort((at, minor, major))]
    packed = np.sort((major << bits[1] | minor) << bits[2] | at)
    return packed & ((1 << bits[2]) - 1)


def suffix_order(symbols: np.ndarray, to_end: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.

    Symbol 0 ends a text; ``to_end`` is the distance of each position to the
    next one.  Suffixes are compared up to that end, and by position if equal.
    The compared length doubles until no two suffixes are alike.
    """
    n = len(symbols)
    width = max(1, int(symbols.max(initial=0)).bit_length())
    take = min(n, max(1, 40 // width))  # so many symbols make the first key
    key = np.zeros(n, dtype=np.int64)
    for i in range(take):
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:n - i] = symbols[i:]
        key = key << width | np.where(to_end >= i, ahead, 0)
    order = _ordered(key, np.zeros(1, dtype=np.int64), np.arange(n, dtype=np.int64))
    rank = np.empty(n, dtype=np.int64)
    sorted_key = key[order]
    alone = to_end[order] < take  # they reach their end, so position decides
    first = np.r_[True, sorted_key[1:] != sorted_key[:-1]] | alone
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    tied = ~(first & np.r_[first[1:], True])
    length = take
    slots = np.flatnonzero(tied)
    while len(slots):
        at = order[slots]
        group = rank[at]
        at = _ordered(group, rank[np.minimum(at + length, n - 1)], at)
        order[slots] = at
        second = rank[np.minimum(at + length, n - 1)]
        first = np.r_[True, (group[1:] != group[:-1]) | (second[1:] != second[:-1])] | (to_end[at] < 2 * length)
        rank[at] = np.maximum.accumulate(np.where(first, slots, 0))
        slots = slots[~(first & np.r_[first[1:], True])]
        length *= 2
    return order


class FMIndex:
    """Index of ``symbols``, in which 0 ends each text and the last symbol is 0."""

    def __init__(self, symbols: np.ndarray):
        n = self.size = len(symbols)
        symbols = symbols.astype(np.int64)
        ends = np.flatnonzero(symbols == 0)
        to_end = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        order = suffix_order(symbols, to_end)
        last = symbols[order - 1]
        self.top = int(symbols.max(initial=0))
        counts = np.bincount(symbols, minlength=self.top + 2)
        self.before = np.cumsum(counts) - counts
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)  # a walk never leaves its text
        self.sampled_until = np.r_[0, np.cumsum(sampled, dtype=np.int32)]
        self.positions = order[sampled].astype(np.int32 if n < 1 << 31 else np.int64)
        self.levels = []
        for bit in reversed(range(max(1, self.top.bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones, dtype=np.int32)], n - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.begins = self._descend(np.arange(self.top + 1), np.zeros(self.top + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            one = ones[rows]
            rows = np.where(symbols >> bit & 1, zeros + one, rows - one)
        return rows

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of each phrase's matches; phrases are rows of symbols, flush right."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            c = phrases[live, -back]
            known = c <= self.top
            high[live[~known]] = low[live[~known]]
            live, c = live[known], c[known]
            shift = self.before[c] - self.begins[c]
            low[live], high[live] = self._descend(c, low[live]) + shift, self._descend(c, high[live]) + shift
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Start position in the sequence of each matching row."""
        found, walking, steps = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        rows = rows.copy()
        while len(walking):
            here = self.sampled_until[rows]
            done = self.sampled_until[rows + 1] > here
            found[walking[done]] = self.positions[here[done]] + steps
            walking, rows = walking[~done], rows[~done]
            symbol = np.zeros(len(rows), dtype=np.int64)
            for bit, ones, zeros in self.levels:
                one = ones[rows]
                is_one = ones[rows + 1] > one
                symbol |= is_one.astype(np.int64) << bit
                rows = np.where(is_one, zeros + one, rows - one)
            rows = rows + self.before[symbol] - self.begins[symbol]
            steps += 1
        return found
