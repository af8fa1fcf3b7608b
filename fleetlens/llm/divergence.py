"""How far the vocabulary of each source departs from that of its language.

Terms are counted in arrays: a term of up to 16 bytes becomes one or two 64-bit words,
which are radix-sorted and counted in runs; longer ones are sorted as bytes, in
buckets of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import text_buffer, text_slices

#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Shares are counted in billionths, with so many occurrences added to every term.
SCALE, ADDED = 1_000_000_000, 5
#: Texts counted together, in bytes.
_SLICE = 8 << 20
#: Sources are compared in tiles, over so many terms at a time.
_TILE, _TERMS = 256, 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.arange(256) >= 128
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one big-endian number, filled up with zeros."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8").ravel().astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - np.minimum(lengths, 8).astype(np.uint64))
    return words >> unused << unused


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, the first word counting most."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _padded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Terms of up to ``width`` bytes as byte strings of that size."""
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.zeros((len(starts), width), np.uint8)
    rows[np.repeat(np.arange(len(starts)), lengths), inside] = data[np.repeat(starts, lengths) + inside]
    return rows.view(f"S{width}").ravel()


def _length_buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Per bucket of terms of similar length: which ones, in stable order, and their sorted keys."""
    for least, most in ((1, 8), (9, 16)):
        chosen = np.flatnonzero((lengths >= least) & (lengths <= most))
        at, size = starts[chosen], lengths[chosen]
        words = [_packed(data, at + done, size - done) for done in range(0, most, 8)]
        order = _radix_order(words)
        yield chosen[order], [word[order] for word in words]
    width = 32
    while width < 2 * lengths.max(initial=0):
        chosen = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        if len(chosen):
            keys = _padded(data, starts[chosen], lengths[chosen], width)
            order = np.argsort(keys, kind="stable")
            yield chosen[order], [keys[order]]
        width *= 2


def _counted(column: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Runs of equal terms in texts of one group: a text of the run, the term, its occurrences and its texts.

    Texts of one group must lie side by side; ``groups`` numbers them. Counts are those of
    one slice of the column and one bucket of lengths, so a term can come up again.
    """
    buffer, offsets = text_buffer(column)
    for first, last in text_slices(offsets, _SLICE):
        # Zeros at the end let the last terms be read eight bytes at a time.
        data = np.concatenate([_LOWER[buffer[offsets[first] : offsets[last]]], np.zeros(16, np.uint8)])
        inside = _LETTER[data]
        borders = np.zeros(len(data), bool)
        borders[offsets[first : last + 1] - offsets[first]] = True
        before = np.concatenate([[False], inside[:-1]])
        starts = np.flatnonzero(inside & (~before | borders))
        ends = np.flatnonzero(before & (~inside | borders))
        owner = first + np.searchsorted(offsets[first + 1 : last + 1] - offsets[first], starts, "right")
        for order, keys in _length_buckets(data, starts, ends - starts):
            if not len(order):
                continue
            text = owner[order]
            # Texts of a group stay together among equal terms, as the order is stable.
            new = np.ones(len(order), bool)
            new[1:] = groups[text[1:]] != groups[text[:-1]]
            for key in keys:
                new[1:] |= key[1:] != key[:-1]
            fresh = new.copy()
            fresh[1:] |= text[1:] != text[:-1]
            runs = np.flatnonzero(new)
            at, size = starts[order[runs]], (ends - starts)[order[runs]]
            place = np.repeat(at - (np.cumsum(size) - size), size) + np.arange(size.sum())
            bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
            terms = pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(bounds), pa.py_buffer(data[place]))
            yield text[runs], terms.cast(pa.string()), np.diff(runs, append=len(order)), np.add.reduceat(fresh.astype(np.int64), runs)


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of every term in each ``lang`` and ``source``.

    Terms are runs of letters A to Z, taken as lower case, and of non-ASCII characters.
    A row with a null term tells how many documents a group has. Null columns count as ''.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            if not table.num_rows:
                continue
            lang, source, text = (table.column(name).chunk(0) for name in ("lang", "source", "text"))
            changed = np.ones(len(text), bool)
            for names in (lang, source):
                codes = names.dictionary_encode().indices.to_numpy()
                changed[1:] = changed[1:] | (codes[1:] != codes[:-1]) if names is source else codes[1:] != codes[:-1]
            firsts = np.flatnonzero(changed)
            sizes = np.diff(firsts, append=len(text))
            found = [(firsts, pa.nulls(len(firsts), pa.string()), np.zeros(len(firsts), np.int64), sizes)]
            for part in (found, _counted(text, np.cumsum(changed))):
                for rows, terms, n, n_docs in part:
                    at = pa.array(rows)
                    columns = [lang.take(at), source.take(at), terms, pa.array(n, pa.int64()), pa.array(n_docs, pa.int64())]
                    yield pa.record_batch(columns, names=["lang", "source", "term", "n", "docs"])

    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    parts = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: str, terms: str = "terms") -> Column:
    """A smoothed share in whole billionths, never 0; exact for up to 90 trillion terms.

    The division is done in two steps, so that nothing exceeds a long.
    """
    own, whole = F.lit(n) + ADDED, F.greatest(F.lit(1), F.col(total) + ADDED * F.col(terms)).cast("long")
    above = own.cast("long") * 10_000
    return 1 + F.call_function("div", above, whole) * (SCALE // 10_000) + F.call_function("div", above % whole * (SCALE // 10_000), whole)


def _distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums over all kept terms of the differences between the shares of two sources of a language.

    Sources without a term still have a share in it. They are compared in tiles, and
    terms in blocks, so a task never holds a whole language.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / _TERMS))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    numbered = groups.withColumn("number", number.cast("long")).withColumn("base", _share(F.lit(0), "total"))
    largest = numbered.groupBy("lang").agg((F.floor(F.max("number") / _TILE) + 1).alias("tiles"))
    sources = numbered.join(largest, "lang").withColumn("blocks", blocks)
    every = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    present = counts.join(sources, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    columns = ["lang", "number", "tiles", "block"]
    shares = every.select(*columns, F.lit(None).cast("string").alias("term"), F.col("base").alias("share")).unionByName(
        present.select(*columns, "term", _share(F.col("n"), "total").alias("share"))
    )
    own = F.floor(F.col("number") / _TILE)
    met = shares.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "lang", "block", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "number", "term", "share"
    )

    def compare(group: pa.Table) -> pa.Table:
        number, share = group.column("number").to_numpy(), group.column("share").to_numpy()
        codes = group.column("term").combine_chunks().dictionary_encode()
        known = codes.indices.is_valid().to_numpy(zero_copy_only=False)
        term = codes.indices.fill_null(0).to_numpy()
        order = np.argsort(number[~known])
        sources, base = number[~known][order], share[~known][order]
        table = np.repeat(base[:, None], len(codes.dictionary), axis=1)
        table[np.searchsorted(sources, number[known]), term[known]] = share[known]
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        tile = sources // _TILE
        found = []
        for at in np.flatnonzero(tile == i):
            others = np.flatnonzero((tile == j) & (sources > sources[at]))
            apart = np.abs(table[others] - table[at]).sum(axis=1)
            found.append(np.stack([np.full(len(others), sources[at]), sources[others], apart, np.full(len(others), table.shape[1])]))
        rows = np.concatenate(found, axis=1).astype(np.int64) if found else np.zeros((4, 0), np.int64)
        lang = pa.array([group.column("lang")[0].as_py()] * rows.shape[1], pa.string())
        return pa.table([lang, *map(pa.array, rows)], names=["lang", "a", "b", "apart", "seen"])

    parts = met.groupBy("lang", "block", "i", "j").applyInArrow(compare, "lang string, a long, b long, apart long, seen long")
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"))
    named = [sources.select("lang", "terms", F.col("number").alias("a"), "source", "base")]
    named.append(sources.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), F.col("base").alias("other_base")))
    both = pairs.join(named[0], ["lang", "a"]).join(named[1], ["lang", "b"])
    # Terms that neither tile has count with the shares of absent terms.
    value = F.col("apart") + (F.col("terms") - F.col("seen")) * F.abs(F.col("base") - F.col("other_base"))
    one = both.select("lang", "source", "item", value.alias("value"))
    return one.union(one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare each source with the others of its language, and name its most telling terms.

    ``docs`` has ``text``, ``lang`` and ``source``. Terms that at least 30 documents of a
    language have are kept. The share of a term in a source is its count plus 5 over the
    count of all kept terms plus 5 for each, in whole billionths rounded down, plus one.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``
    the item is another source and the value how far all shares differ; in part ``term``
    the item is a term of the source that is commoner there than in the language, and
    the value by how much, for the 50 highest. Ties go by item. An empty table gives no
    rows, and a lone source without kept terms none either.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    counts = scratch.keep(term_counts(docs), "counts")
    common = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"))
        .where(F.col("docs") >= LEAST_DOCUMENTS)
        .drop("docs")
    )
    kept = scratch.keep(counts.drop("docs").join(common, ["lang", "term"]), "kept")
    langs = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n_lang")).groupBy("lang")
    langs = langs.agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = scratch.keep(
        counts.where("term is null")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(name, zero).alias(name) for name in ("total", "terms", "total_lang")]),
        "groups",
    )
    above = _share(F.col("n"), "total") - _share(F.col("n_lang"), "total_lang")
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", _distances(kept.drop("n_lang"), groups)), ("term", terms.where("value > 0")))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))
