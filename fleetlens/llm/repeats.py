"""Removing passages that occur more than once, by full-text indexes over shards.

A window of words is placed by its anchor, the least hash of the short runs of
words in it, so equal windows meet in one shard wherever they stand. Stretches of
windows with one anchor travel together, and only those whose anchor occurs more
than once. Equal stretches are repeats as they are; the others are searched for
window by window in an index of their shard. An anchor with more words than a
shard should hold, as a passage in very many texts has, is not kept together:
its windows are dealt out and counted one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.fm_index import FmIndex, repeated_windows
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import Words, mix, stretch_hashes, window_hashes, word_batches

WINDOW = 35
_RUN = 8
#: Words that one shard's index holds, about.
SHARD_WORDS = 400_000


def _stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per stretch its anchor, first word, end, and whether the anchor occurs twice in it."""
    run = min(_RUN, window)
    grams = window_hashes(words.hashes, run)
    width = window - run + 1
    count = len(words.hashes) - window + 1
    if count <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))
    least, have = grams, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    if have < width:
        least = np.minimum(least[: count], least[width - have : width - have + count])
    text = np.searchsorted(words.bounds, np.arange(count), "right") - 1
    inside = np.arange(count) + window <= words.bounds[text + 1]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    edge = np.append(np.flatnonzero(new | ~inside), count)
    stop = edge[np.searchsorted(edge, first, "right")] + window - 1
    anchors = least[first]
    lengths = stop - first - run + 1
    places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    same = grams[places] == np.repeat(anchors, lengths)
    twice = np.add.reduceat(same, np.cumsum(lengths) - lengths, dtype=np.int64) > 1 if len(first) else first > 0
    return anchors, first, stop, twice


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_batches(batch.column("text"), "spaced"):
                anchors, first, _, twice = _stretches(words, window)
                text = np.searchsorted(words.bounds, first, "right") - 1 + words.first
                ids = batch.column("doc_id").take(pa.array(text))
                weights = pa.array(1 + twice.astype(np.int32), pa.int32())
                yield pa.record_batch([ids, pa.array(anchors.view(np.int64)), weights], names=["doc_id", "anchor", "n"])

    return docs.mapInArrow(find, "doc_id long, anchor long, n int")


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """The stretches of ``docs`` whose anchor is among the document's ``anchors``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("anchors").to_pylist()
            for words in word_batches(batch.column("text"), "spaced"):
                anchors, first, stop, _ = _stretches(words, window)
                text = np.searchsorted(words.bounds, first, "right") - 1
                chosen = set().union(*wanted[words.first : words.first + len(words.bounds) - 1])
                use = np.isin(anchors.view(np.int64), np.fromiter(chosen, np.int64, len(chosen)))
                anchors, first, stop, text = anchors[use], first[use], stop[use], text[use]
                short = words.hashes.astype("<u4")
                digest = stretch_hashes(words.hashes, first, stop)
                parts = [short[a:b].tobytes() for a, b in zip(first.tolist(), stop.tolist(), strict=True)]
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(text + words.first)),
                        pa.array(anchors.view(np.int64)),
                        pa.array(digest.view(np.int64)),
                        pa.array(first - words.bounds[text]),
                        pa.array(parts, pa.binary()),
                    ],
                    names=["doc_id", "anchor", "digest", "start", "words"],
                )

    return docs.select("doc_id", "text", "anchors").mapInArrow(
        cut, "doc_id long, anchor long, digest long, start long, words binary"
    )


def _search(group: pa.Table, window: int) -> pa.Table:
    """Covered stretches of each distinct segment of a shard, as a flat list of borders."""
    parts = group.column("words").to_pylist()
    copies = group.column("copies").to_numpy()
    lengths = np.array([len(p) // 4 for p in parts])
    stops = np.cumsum(lengths + 1) - 1
    starts = stops - lengths
    symbols = np.frombuffer(b"\0\0\0\0".join([*parts, b""]), "<u4")
    text = np.unique(symbols, return_inverse=True)[1] + 1
    text[stops] = 0
    spans: list[list[int]] = [[0, n] if c > 1 else [] for n, c in zip(lengths.tolist(), copies.tolist(), strict=True)]
    alone = np.flatnonzero(copies == 1)
    if len(alone):
        found = np.sort(repeated_windows(FmIndex(text, window), text, starts[alone], stops[alone], window))
        for begin, part in zip(found.tolist(), (np.searchsorted(starts, found, "right") - 1).tolist(), strict=True):
            at, own = begin - int(starts[part]), spans[part]
            if own and at <= own[-1]:
                own[-1] = at + window
            else:
                own += [at, at + window]
    return pa.table(
        {"anchor": group.column("anchor"), "digest": group.column("digest"), "spans": pa.array(spans, pa.list_(pa.int64()))}
    )


def _windows(distinct: DataFrame, window: int) -> DataFrame:
    """Each window of the stretches, by a hash of its words; ``at`` is where it begins."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("words").to_pylist()
            lengths = np.array([len(p) // 4 for p in parts], np.int64)
            starts = np.cumsum(lengths) - lengths
            hashes = window_hashes(mix(np.frombuffer(b"".join(parts), "<u4").astype(np.uint64)), window)
            counts = lengths - window + 1
            row = np.repeat(np.arange(len(parts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.record_batch(
                [
                    *(batch.column(name).take(pa.array(row)) for name in ("anchor", "digest", "copies")),
                    pa.array(at),
                    pa.array(hashes[starts[row] + at].view(np.int64)),
                ],
                names=["anchor", "digest", "copies", "at", "window"],
            )

    return distinct.select("anchor", "digest", "copies", "words").mapInArrow(
        cut, "anchor long, digest long, copies long, at long, window long"
    )


def _count_windows(distinct: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """What ``_search`` finds, from counts of single windows, so that no task holds an anchor's stretches."""
    windows = scratch.keep(_windows(distinct, window), "windows")
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    border = F.flatten(F.transform(F.array_sort(F.collect_list("at")), lambda x: F.array(x, x + window)))
    return windows.join(repeated, "window").groupBy("anchor", "digest").agg(border.alias("spans"))


def _without(text: bytes, borders: list[int]) -> tuple[int, int, bytes]:
    words = text.split()
    kept, at, removed = [], 0, 0
    for start, end in sorted(zip(borders[::2], borders[1::2], strict=True)):
        if start > at:
            kept += words[at:start]
        removed += max(0, end - max(start, at))
        at = max(at, end)
    return len(words), removed, b" ".join(kept + words[at:])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also begins elsewhere.

    ``docs`` has ``doc_id`` (integer, of one text each) and ``text``. Words are split
    at ASCII white space and compared unchanged. All copies of a passage go, the
    first one too, and repeats within a document count. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single
    spaces, one row per input row. Null and empty texts have no words.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = scratch.keep(_anchors(texts, window), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    segments = scratch.keep(_segments(texts.join(wanted, "doc_id"), window), "segments")

    distinct = segments.groupBy("anchor", "digest").agg(
        F.first("words").alias("words"), F.count(F.lit(1)).cast("long").alias("copies")
    )
    distinct = scratch.keep(distinct, "distinct")
    held = distinct.groupBy("anchor").agg((F.sum(F.octet_length("words")) / 4).alias("held"))
    crowded = scratch.keep(held.where(F.col("held") > SHARD_WORDS), "crowded")
    shards = max(1, math.ceil((distinct.agg(F.sum(F.octet_length("words"))).first()[0] or 0) / 4 / SHARD_WORDS))
    covered = (
        distinct.join(F.broadcast(crowded), "anchor", "left_anti")
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(lambda group: _search(group, window), "anchor long, digest long, spans array<long>")
        .where(F.size("spans") > 0)
    )
    if not crowded.isEmpty():
        apart = distinct.join(F.broadcast(crowded), "anchor", "left_semi")
        covered = covered.unionByName(_count_windows(apart, window, scratch))
    moved = F.transform("spans", lambda x: x + F.col("start"))
    spans = (
        segments.select("doc_id", "anchor", "digest", "start")
        .join(scratch.keep(covered, "covered"), ["anchor", "digest"])
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(moved)).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _without((text or "").encode(), borders or [])
                for text, borders in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)
            ]
            counts, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )
