"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

A pattern is a run of benchmark words. The last two words under the search
window tell how far the window may move before any pattern can end there; most
positions are never looked at. Where the shift is zero, the bucket of patterns
that end in those two words is compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import Words, word_batches, window_hashes

WINDOW = 13
#: Benchmark text that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 16 << 20
_LANE = 1024
_SHIFT_BITS = 18


@dataclass
class PatternTable:
    """Patterns of one length, sorted by the hash of their last words."""

    size: int
    block: int
    shift: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    items: list[list[str]]

    @staticmethod
    def build(patterns: dict[tuple[int, ...], set[str]]) -> PatternTable:
        size = len(next(iter(patterns)))
        block = min(2, size)
        words = np.array(list(patterns), np.uint64)
        suffixes = window_hashes(words[:, -block:].reshape(-1), block)[::block]
        order = np.argsort(suffixes, kind="stable")
        shift = np.full(1 << _SHIFT_BITS, size - block + 1, np.int64)
        for end in range(block, size + 1):
            ends_here = window_hashes(np.ascontiguousarray(words[:, end - block : end]).reshape(-1), block)[::block]
            np.minimum.at(shift, ends_here >> np.uint64(64 - _SHIFT_BITS), size - end)
        items = list(patterns.values())
        return PatternTable(size, block, shift, suffixes[order], words[order], [sorted(items[i]) for i in order])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns begin in the words of a batch, and which pattern each time."""
        hashes, size = words.hashes, self.size
        if len(hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        blocks = window_hashes(hashes, self.block)
        jump = self.shift[blocks >> np.uint64(64 - _SHIFT_BITS)]
        # Lanes of one text each move through it together; at is the last word under the window.
        counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
        lanes = -(-counts // _LANE)
        order = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(words.bounds[:-1], lanes) + order * _LANE + size - 1
        stop = np.minimum(at + _LANE, np.repeat(words.bounds[1:], lanes))
        stops = []
        while len(at):
            moves = jump[at - self.block + 1]
            stops.append(at[moves == 0])
            at = at + np.maximum(moves, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        suffix = blocks[ends - self.block + 1]
        slot, last = (np.searchsorted(self.suffixes, suffix, side) for side in ("left", "right"))
        found, which = [], []
        begin = ends - size + 1
        while len(begin):
            open_ = slot < last
            begin, slot, last = begin[open_], slot[open_], last[open_]
            same = np.flatnonzero(hashes[begin] == self.words[slot, 0])
            for i in range(1, size):
                same = same[hashes[begin[same] + i] == self.words[slot[same], i]]
            found.append(begin[same])
            which.append(slot[same])
            slot = slot + 1
        return (np.concatenate(found), np.concatenate(which)) if found else (begin, begin)


def pattern_tables(items: list[tuple[str, str]], window: int = WINDOW) -> list[PatternTable]:
    """Tables for (item id, text) pairs: every run of ``window`` words, or a shorter item as a whole."""
    by_size: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    names = [name for name, _ in items]
    for words in word_batches(pa.array([text for _, text in items], pa.string()), "alnum_lower"):
        for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            run = words.hashes[first:last].tolist()
            size = min(window, len(run))
            for at in range(len(run) - size + 1 if run else 0):
                by_size[size][tuple(run[at : at + size])].add(names[words.first + i])
    return [PatternTable.build(patterns) for patterns in by_size.values()]


def _search(tables: list[PatternTable], words: Words) -> tuple[list[list[int]], list[list[str]]]:
    """Per text: covered stretches of words as a flat list of borders, and ids of items found."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(words.bounds) - 1)]
    for table in tables:
        begin, which = table.find(words)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + table.size, -1)
        pairs = np.unique(np.stack([np.searchsorted(words.bounds, begin, "right") - 1, which]), axis=1)
        for text, pattern in pairs.T.tolist():
            items[text].update(table.items[pattern])
    covered = np.cumsum(edges[:-1]) > 0
    # A stretch ends with its text, though the next text may begin covered.
    inner = np.zeros(len(covered) + 1, bool)
    inner[words.bounds] = True
    starts = np.flatnonzero(covered & (inner[:-1] | ~np.concatenate([[False], covered[:-1]])))
    ends = np.flatnonzero(covered & (inner[1:] | ~np.concatenate([covered[1:], [False]]))) + 1
    borders = np.stack([starts, ends], axis=1)
    of = np.searchsorted(starts, words.bounds)
    spans = [
        (borders[a:b] - first).reshape(-1).tolist() if b > a else []
        for a, b, first in zip(of[:-1], of[1:], words.bounds[:-1], strict=True)
    ]
    return spans, [sorted(x) for x in items]


def _merged(old: list[int], new: list[int]) -> list[int]:
    pairs = sorted([*zip(old[::2], old[1::2], strict=True), *zip(new[::2], new[1::2], strict=True)])
    result: list[int] = []
    for start, end in pairs:
        if result and start <= result[-1]:
            result[-1] = max(result[-1], end)
        else:
            result += [start, end]
    return result


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Add what each document shares with the benchmark.

    ``benchmark`` has ``item_id`` and ``text``; its windows are all runs of
    ``window`` words of an item, or the whole item if it is shorter. Words are runs
    of letters, digits and non-ASCII characters, A-Z taken as a-z. Adds the struct
    ``passages``: ``n_words``; ``spans``, the borders of covered stretches of
    words (start, end, start, end, ...); and ``items``, the ids found, as sorted
    strings. Null and empty texts have no words, on either side. All columns of
    ``docs`` stay, repeated rows too; an empty benchmark covers nothing.

    The benchmark is searched for in passes over the documents, each with at most
    about ``PASS_BYTES`` of its text, so what a pass broadcasts is bounded.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(held / PASS_BYTES))
    kind = "struct<n_words:bigint,spans:array<bigint>,items:array<string>>"
    scratch = Scratch(docs.sparkSession, "passages") if passes > 1 else None
    result = docs.withColumn("passages", F.lit(None).cast(kind))
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        tables = docs.sparkSession.sparkContext.broadcast(
            pattern_tables([(r.item_id, r.text) for r in own.collect()], window)
        )

        def search(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, found = [], [], []
                for words in word_batches(batch.column(text), "alnum_lower"):
                    covered, ids = _search(tables.value, words)
                    counts += np.diff(words.bounds).tolist()
                    spans += covered
                    found += ids
                place = batch.schema.get_field_index("passages")
                for i, old in enumerate(batch.column(place).to_pylist()):
                    if old is not None:
                        spans[i] = _merged(old["spans"], spans[i])
                        found[i] = sorted({*old["items"], *found[i]})
                field = batch.schema.field(place)
                rows = [{"n_words": n, "spans": s, "items": x} for n, s, x in zip(counts, spans, found, strict=True)]
                yield batch.set_column(place, field, pa.array(rows, field.type))

        result = result.mapInArrow(search, result.schema)
        if scratch:
            result = scratch.keep(result, "pass")
    return result


def covered_words(passages: Column) -> Column:
    """How many words the spans of ``passages`` cover."""
    signed = F.transform(passages["spans"], lambda at, i: F.when(i % 2 == 1, at).otherwise(-at))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def is_contaminated(passages: Column) -> Column:
    """Whether benchmark passages cover at least a twentieth of the words."""
    hit = covered_words(passages)
    return (hit > 0) & (hit * 20 >= passages["n_words"])
