"""Words of Arrow text columns as arrays of 64-bit hashes, without a Python loop per word.

A slice of a column is one UTF-8 buffer. Word borders come from a table of
word bytes; a word's hash is a polynomial over random 64-bit byte weights,
taken for all words at once from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes make up words, and the weight of each byte in a word's hash."""

    inside: np.ndarray
    weights: np.ndarray


@lru_cache
def alphabet(kind: str) -> Alphabet:
    """``spaced``: words end at ASCII white space. ``spaced_lower``: the same, A-Z as a-z.
    ``alnum_lower``: letters, digits and non-ASCII characters only, A-Z as a-z."""
    inside = np.ones(256, bool)
    if kind == "alnum_lower":
        inside[:128] = False
        inside[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
    elif kind in ("spaced", "spaced_lower"):
        inside[[9, 10, 11, 12, 13, 32]] = False
    else:
        raise ValueError(f"unknown alphabet {kind!r}")
    weights = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    return Alphabet(inside, weights if kind == "spaced" else weights[_LOWER])


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of the texts ``first`` to ``first + len(bounds) - 2`` of a batch.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to text i; ``starts`` and
    ``ends`` are their byte positions in ``data``, and ``texts`` holds where each
    text starts there.
    """

    first: int
    data: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each value's offsets; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def text_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``most`` bytes; a longer text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def word_batches(column: pa.Array, kind: str) -> Iterator[Words]:
    """The words of all whole texts of a column, a slice at a time."""
    letters = alphabet(kind)
    data, offsets = text_buffer(column)
    for first, last in text_slices(offsets):
        part = data[offsets[first] : offsets[last]]
        texts = offsets[first : last + 1] - offsets[first]
        inside = letters.inside[part]
        edges = np.zeros(len(part) + 1, bool)
        edges[texts] = True
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edges[:-1]))
        after = np.zeros(len(part), bool)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
        power, inverse = _powers_up_to(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letters.weights[part] * power[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, part, texts, np.searchsorted(starts, texts), hashes, starts, ends)


def stretch_hashes(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each run of values from ``first`` to before ``stop``, of any lengths."""
    power, inverse = _powers_up_to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[stop] - sums[first]) * inverse[first])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; values of other texts are not held apart."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i : i + n]
    return mix(total)
