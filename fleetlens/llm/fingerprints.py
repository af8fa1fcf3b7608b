"""Fingerprints of whole texts by one-permutation MinHash, in built-in column functions alone.

A text's word shingles are hashed once and dealt into bins by their leading bits;
each bin keeps its least hash. An empty bin takes the value of a filled one that
its own fixed random order of bins meets first, so two texts agree in a bin as often
as their shingle sets overlap. Only four low-order bits of each value are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BINS, BITS = 256, 4
_PER_LONG = 64 // BITS
#: Bits of a hash below those that tell its bin.
_REST = 64 - (BINS.bit_length() - 1)
#: In a bin's place these bits stand for an empty bin: no hash is larger there.
_EMPTY = (1 << _REST) - 1
_MARKS = [(number << _REST) | _EMPTY for number in range(-BINS // 2, BINS // 2)]
#: An empty bin looks at so many others one by one, unless fewer than ``_FEW`` are filled, before it ranks all filled ones.
_TRIES, _FEW = 12, 16
#: The bin in ``place`` meets the others in the order ``start + turn * step``, steps being odd.
_random = Random(11)
_STARTS = [_random.randrange(BINS) for _ in range(BINS)]
_STEPS = [_random.randrange(1, BINS, 2) for _ in range(BINS)]
_UNSTEPS = [pow(step, -1, BINS) for step in _STEPS]
_LOWEST_OF_EACH = sum(1 << at for at in range(0, 64, BITS))


def _bin(value: Column) -> Column:
    return F.shiftright(value, _REST)


def _densified(bins: Column, filled: Column) -> Column:
    """``bins`` with values for empty ones; ``filled`` holds the places of the others.

    A borrowed value is mixed with the place it is for, so that a short text, whose
    bins mostly come from one value, has varied bits all the same.
    """

    def borrowed(place: Column) -> Column:
        start, step, unstep = (F.lit(table)[place] for table in (_STARTS, _STEPS, _UNSTEPS))
        last = F.lit(BINS - 1)
        turns = F.transform(filled, lambda at: ((at - start) * unstep).bitwiseAND(last) * F.lit(BINS) + at)
        nearest = bins[F.array_min(turns).bitwiseAND(last)]
        tried = [bins[(start + step * F.lit(turn)).bitwiseAND(last)] for turn in range(_TRIES)]
        return F.xxhash64(F.when(F.size(filled) < _FEW, nearest).otherwise(F.coalesce(*tried, nearest)), place)

    return F.transform(bins, lambda x, place: F.coalesce(x, borrowed(place)))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, worked out once even where ``body`` reads it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _packed(values: Column) -> Column:
    """The low-order bits of all values, 16 values to a long."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_LONG)),
        lambda first: F.aggregate(
            F.slice(values, first, _PER_LONG),
            F.lit(0).cast("long"),
            lambda bits, x: F.shiftleft(bits, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1))),
        ),
    )


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of the whole texts in column ``text`` as column ``name``.

    A fingerprint is an array of longs that hold 16 bins each. Words are split at ASCII
    white space and lower-cased; a text of fewer than five words is one shingle, and so
    is an empty one; a null text counts as empty. Equal texts have equal ones.
    """
    work = f"_{name}"
    held = F.col(work)
    # Each step is a column of its own, so that the next one's lambdas read it and don't repeat it.
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r")), "[ \t-\r]+")
    hashed = rows.withColumn(work, F.transform(words, lambda word: F.xxhash64(word)))
    starts = F.slice(held, F.lit(1), F.greatest(F.lit(1), F.size(held) - (SHINGLE - 1)))
    shingles = F.transform(starts, lambda x, at: F.xxhash64(x, *[F.get(held, at + i) for i in range(1, SHINGLE)]))
    ordered = hashed.withColumn(work, shingles).withColumn(work, F.sort_array(F.concat(held, F.lit(_MARKS))))
    # With a mark in each bin, the first value of every bin is its least hash, or the mark if it is empty.
    least = ordered.withColumn(work, F.filter(held, lambda x, at: (at == 0) | (_bin(x) != _bin(held[at - 1]))))
    known = least.withColumn(work, F.transform(held, lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != F.lit(_EMPTY), x)))
    places = F.filter(F.transform(held, lambda x, at: F.when(x.isNotNull(), at)), lambda at: at.isNotNull())
    dense = _bound(places, lambda filled: _bound(held, lambda bins: _densified(bins, filled)))
    return known.withColumn(name, _bound(dense, _packed)).drop(work)


def as_text(prints: Column) -> Column:
    """A fingerprint in hexadecimal digits, one per bin."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 64 // 4, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of shingles that two texts have in common, from 0 to 1.

    Unlike values agree in their low-order bits by chance, once in 16 times; that
    share is taken off again.
    """

    def equal_bins(a: Column, b: Column) -> Column:
        apart = a.bitwiseXOR(b)
        for step in (1, 2):
            apart = apart.bitwiseOR(F.shiftrightunsigned(apart, step))
        return F.lit(_PER_LONG) - F.bit_count(apart.bitwiseAND(F.lit(_LOWEST_OF_EACH)))

    agreed = F.aggregate(F.zip_with(one, other, equal_bins), F.lit(0), lambda total, n: total + n) / F.lit(BINS)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (agreed - chance) / (1 - chance))
