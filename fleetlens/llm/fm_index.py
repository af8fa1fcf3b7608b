"""A compressed full-text index over word ids: Burrows-Wheeler transform and wavelet matrix."""

from __future__ import annotations

import numpy as np


#: Windows that one search looks at in turn.
_LANE = 16


class _Bits:
    """A bit row with rank in constant time: 64-bit words and a running count for each."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(counts) - counts).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set."""
        inside = self.words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(inside).astype(np.int64)


class FmIndex:
    """Counts occurrences of runs of up to ``depth`` symbols by backward search.

    ``text`` holds symbols from 0; searches must not contain 0, which separates texts.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank = text.astype(np.int64)
        span = 1
        # Suffixes need to be in order only as deep as searches go.
        while True:
            following = np.zeros_like(rank)
            following[:-span] = rank[span:] + 1
            key = rank * (len(text) + int(text.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            changes = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = changes
            span *= 2
            if span > depth or changes[-1] == len(text) - 1 or span >= len(text):
                break
        last = text[order - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.rows, self.zeros = [], []
        self.levels = max(1, int(text.max()).bit_length())
        for level in reversed(range(self.levels)):
            bit = (last >> level) & 1
            self.rows.append(_Bits(bit.astype(bool)))
            self.zeros.append(int(len(bit) - bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        symbols, starts = np.unique(last, return_index=True)
        self.start = np.zeros(int(text.max()) + 1, np.int64)
        self.start[symbols] = starts

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on like those from ``low`` to ``high``."""
        for level, (row, zeros) in enumerate(zip(self.rows, self.zeros, strict=True)):
            one = (symbol >> (self.levels - 1 - level)) & 1 == 1
            low_ones, high_ones = row.ones(low), row.ones(high)
            low = np.where(one, zeros + low_ones, low - low_ones)
            high = np.where(one, zeros + high_ones, high - high_ones)
        shift = self.first[symbol] - self.start[symbol]
        return low + shift, high + shift


def repeated_windows(index: FmIndex, text: np.ndarray, starts: np.ndarray, stops: np.ndarray, window: int) -> np.ndarray:
    """Beginnings of the windows of ``text[starts:stops]`` that occur more than once.

    All stretches are searched together. A window is read from its end; once what
    was read is unique, so is every window that contains it, and the search goes on
    behind where it stopped.
    """
    # Long stretches are cut, so that no search goes on alone after the others.
    cuts = -(-np.maximum(stops - starts - window + 1, 0) // _LANE)
    turn = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    begin = np.repeat(starts, cuts) + turn * _LANE
    stop = np.minimum(begin + _LANE + window - 1, np.repeat(stops, cuts))
    found = []
    at = begin + window - 1
    low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(text), np.int64)
    while len(begin):
        low, high = index.extend(text[at], low, high)
        unique = high - low < 2
        whole = ~unique & (at == begin)
        found.append(begin[whole])
        done = unique | whole
        begin = np.where(done, np.where(unique, at, begin) + 1, begin)
        at = np.where(done, begin + window - 1, at - 1)
        low, high = np.where(done, 0, low), np.where(done, len(text), high)
        going = begin + window <= stop
        if not going.all():
            begin, stop, at, low, high = begin[going], stop[going], at[going], low[going], high[going]
    return np.concatenate(found) if found else starts[:0]
