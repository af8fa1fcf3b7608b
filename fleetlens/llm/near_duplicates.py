"""Near-duplicate documents by MinHash, banding and confirmation on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import Words, mix, window_hashes, word_batches

#: 28 bands of 5 minima: a pair of similarity 0.8 misses all bands once in 70,000 times.
BANDS, ROWS = 28, 5
#: Pairs are dropped unread only if fewer minima agree than a pair of the wanted similarity ever
#: shows: five standard deviations below it.
_DEVIATIONS = 5.0
#: Buckets of more documents are compared in blocks of at most about ``BLOCK`` by ``BLOCK``.
PAIRED_BUCKET, BLOCK = 32, 512
#: 8 MB, which tell ten million wanted documents from six of seven others.
BITMAP_BITS = 1 << 26

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_BAND_TERMS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words is one shingle."""
    shingles = window_hashes(words.hashes, size)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        else:
            yield window_hashes(words.hashes[first:last], last - first) if last > first else shingles[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    least = np.full(BANDS * ROWS, 1 << 32, np.uint64)
    for at in range(0, len(shingles), 256):
        values = (shingles[at : at + 256, None] * _FACTORS + _TERMS) >> np.uint64(32)
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: size and digest of its shingle set, band keys, and a byte of each minimum."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_batches(batch.column("text"), "spaced_lower"):
                counts, digests, bands, signatures = [], [], [], []
                for shingles in shingle_sets(words, size):
                    least = minima(shingles) if len(shingles) else np.zeros(0, np.uint64)
                    counts.append(len(shingles))
                    digests.append([shingles.sum(dtype=np.uint64), mix(shingles ^ _TERMS[0]).sum(dtype=np.uint64)])
                    keys = window_hashes(least, ROWS)[::ROWS]
                    bands.append(mix(keys ^ _BAND_TERMS[: len(keys)]).view(np.int64))
                    signatures.append(least.astype(np.uint8).tobytes())
                both = np.array(digests, np.uint64).view(np.int64)
                ids = batch.column("doc_id").slice(words.first, len(counts))
                columns = [ids, pa.array(counts, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1])]
                columns += [pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"
    )


def _promising(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose set sizes and signatures allow the wanted similarity."""
    wanted = percent / 100
    least = BANDS * ROWS * wanted - _DEVIATIONS * (BANDS * ROWS * wanted * (1 - wanted)) ** 0.5
    known = nodes.select("node", "n_shingles", "signature")
    both = pairs.join(known.toDF("u", "n_u", "s_u"), "u").join(known.toDF("v", "n_v", "s_v"), "v")
    sized = both.where(F.least("n_u", "n_v") * 100 >= F.greatest("n_u", "n_v") * percent)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                for name in ("s_u", "s_v")
            )
            yield batch.select(["u", "v"]).filter(pa.array((a == b).sum(axis=1) >= least))

    return sized.select("u", "v", "s_u", "s_v").mapInArrow(agree, "u long, v long")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the ``wanted`` documents and of a few others.

    A bitmap of hashed ids, of at most ``BITMAP_BITS``, goes to where the texts are,
    so that only texts it lets through are shuffled. Where very many documents are
    wanted it lets more others through, which the joins on ``doc_id`` that follow leave out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS)) + 1
    bits = (
        wanted.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
        .repartition("part")
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = rows.withColumn("part", F.bitmap_bucket_number(place)).withColumn("bit", F.bitmap_bit_position(place))
    byte = F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), "part").where(F.expr("shiftleft(1, int(bit % 8))").bitwiseAND(byte) != 0)
    return found.select("doc_id", "text").dropDuplicates(["doc_id"])


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    involved = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    texts = scratch.keep(_texts(docs, involved), "texts")

    def sets(column: pa.Array) -> list[np.ndarray]:
        return [s for words in word_batches(column, "spaced_lower") for s in shingle_sets(words, size)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                similar = []
                for a, b in zip(sets(part.column("text_u")), sets(part.column("text_v")), strict=True):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
                yield part.select(["u", "v"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
    return both.select("u", "v", "text_u", "text_v").mapInArrow(compare, "u long, v long")


def _apart(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups so far, with the bucket's largest group and its hub."""
    rows = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
    groups = rows.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("weight", "node")).alias("hub"))
    split = (
        groups.groupBy("band")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "hub", "label")).alias("main"))
        .where("n > main.n")
        .select("band", "n", F.col("main.n").alias("n_main"), F.col("main.label").alias("main"), F.col("main.hub").alias("hub"))
    )
    return rows.drop("n").select("band", "node", "label").join(split, "band")


def _pair(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]


def _with_hubs(apart: DataFrame) -> DataFrame:
    """Each document outside its buckets' largest groups with the weightiest of their hubs."""
    outside = apart.where("label != main").groupBy("node").agg(F.max("hub")["node"].alias("hub"))
    return outside.select(*_pair("node", "hub"))


def _rest(apart: DataFrame) -> DataFrame:
    """All pairs of a small bucket that are still apart.

    Only documents outside the largest group are paired with the others, so that
    group itself is never multiplied out.
    """
    apart = apart.where(F.col("n") <= PAIRED_BUCKET)
    outside = apart.where("label != main").select("band", F.col("node").alias("a"), F.col("label").alias("label_a"))
    pairs = outside.join(apart, "band").where("label != label_a and (label = main or a < node)")
    return pairs.select(*_pair("a", "node"))


def _overlaps(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every ``first`` set with every ``second``, by matrix products."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    total = np.zeros((len(first), len(second)), np.float32)
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        a, b = np.searchsorted(shingle, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], shingle[a:b] - low] = 1
        total += has[first] @ has[second].T
    return total


def _linked_in_blocks(apart: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links between groups that share a large bucket, without a row for each pair.

    Documents outside a bucket's largest group meet all of the bucket in blocks
    that hold whole texts, where full sets are compared at once.
    """
    large = scratch.keep(apart.where(F.col("n") > PAIRED_BUCKET), "large")
    texts = _texts(docs, large.select(F.col("node").alias("doc_id"))).withColumnRenamed("doc_id", "node")
    outside_parts, all_parts = F.ceil((F.col("n") - F.col("n_main")) / BLOCK), F.ceil(F.col("n") / BLOCK)
    place = F.xxhash64("node")

    def side(rows: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column, outside: bool) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0).cast("long"), other_parts - 1)).alias(other)
        return rows.select("*", F.pmod(place, own_parts).alias(own), spread).select(
            "band", "i", "j", "node", "label", F.lit(outside).alias("outside")
        )

    met = side(large.where("label != main"), "i", outside_parts, "j", all_parts, True).unionByName(
        side(large, "j", all_parts, "i", outside_parts, False)
    )

    def compare(group: pa.Table) -> pa.Table:
        sets = [
            s
            for words in word_batches(group.column("text").combine_chunks(), "spaced_lower")
            for s in shingle_sets(words, size)
        ]
        node, label = group.column("node").to_numpy(), group.column("label").to_numpy()
        outside = group.column("outside").to_numpy().astype(bool)
        a, b = np.flatnonzero(outside), np.flatnonzero(~outside)
        sizes = np.array([len(s) for s in sets])
        shared = _overlaps(sets, a, b).astype(np.int64)
        similar = (100 * shared >= percent * (sizes[a][:, None] + sizes[b] - shared)) & (label[a][:, None] != label[b])
        x, y = np.nonzero(similar)
        return pa.table({"u": node[a[x]], "v": node[b[y]]})

    return met.join(texts, "node").groupBy("band", "i", "j").applyInArrow(compare, "u long, v long")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their shingles.

    ``docs`` has ``doc_id`` (integer) and ``text``; shingles are ``size`` consecutive
    words, split at ASCII white space, A-Z taken as a-z. A text with fewer words is
    one shingle; one without words, or null, links with nothing. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links,
    one row per input row.

    Texts with equal sets are represented by one of them. Documents that share a
    band key are candidates. Each is first compared with the hub of its buckets,
    which settles most large groups; then every pair of a bucket that is still
    apart is compared, in large buckets block by block. All links are confirmed on
    full sets.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketches = scratch.keep(_sketches(docs, size), "sketches")
    sketch = F.struct("n_shingles", "bands", "signature")
    nodes = scratch.keep(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.min_by(sketch, "doc_id").alias("sketch"))
        .select("set_a", "set_b", "node", "sketch.*"),
        "sets",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = scratch.keep(members.join(shared, "band"), "buckets")
    # The original of many edited copies shares most buckets with most of them.
    weights = crowded.groupBy("node").agg(F.sum("n").alias("weight"))
    buckets = scratch.keep(crowded.drop("n").join(weights, "node"), "weighed")

    def compared(pairs: DataFrame) -> DataFrame:
        close = scratch.keep(_promising(pairs, nodes, percent), "promising")
        return scratch.keep(_confirmed(close, docs, size, percent, scratch), "links")

    nothing = buckets.select("node", F.col("node").alias("component")).where("false")
    tested = scratch.keep(_with_hubs(_apart(buckets, nothing)).distinct(), "pairs")
    links = compared(tested)
    apart = scratch.keep(_apart(buckets, connected_components(links, scratch)), "apart")
    others = scratch.keep(_rest(apart).distinct().join(tested, ["u", "v"], "left_anti"), "pairs")
    links = links.unionByName(compared(others)).unionByName(_linked_in_blocks(apart, docs, size, percent, scratch))
    labels = connected_components(links, scratch)

    found = nodes.select("set_a", "set_b", "node").join(labels, "node", "left")
    grouped = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(
        found.select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")), ["set_a", "set_b"], "left"
    )
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return grouped.select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
