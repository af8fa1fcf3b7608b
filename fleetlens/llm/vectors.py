"""Near-duplicate vectors by product quantisation with inverted lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.scratch import Scratch

#: The quantisers are fitted on at most this many vectors; all vectors are indexed.
TRAINING_VECTORS = 20_000
VECTORS_PER_LIST = 512
MOST_LISTS = 4096
SUBSPACES = 8
CODES = 256
#: Vectors are dealt into at least so many chunks, and a task compares two of them.
CHUNKS = 8
#: A chunk holds at most about so many numbers.
CHUNK_NUMBERS = 1 << 22
#: Stored vectors, and visitors, that are compared at once.
BLOCK = 2048
VISITORS = 256


def _nearest(rows: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """Indices of the ``count`` centres nearest to each row, the nearest first."""
    result = np.empty((len(rows), count), np.int64)
    for at in range(0, len(rows), 4096):
        away = (centres**2).sum(axis=1) - 2 * rows[at : at + 4096] @ centres.T
        part = np.argpartition(away, count - 1, axis=1)[:, :count] if count < len(centres) else np.argsort(away, axis=1)
        order = np.argsort(np.take_along_axis(away, part, axis=1), axis=1)
        result[at : at + 4096] = np.take_along_axis(part, order, axis=1)
    return result


def _centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centres; fewer rows than ``count`` are centres themselves."""
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:count]].copy()
    for _ in range(rounds if len(rows) > count else 0):
        own = _nearest(rows, centres)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Centres of the inverted lists, and codes for what is left in each subspace."""

    lists: np.ndarray
    cuts: list[np.ndarray]
    books: list[np.ndarray]

    @staticmethod
    def fit(rows: np.ndarray, lists: int) -> Quantiser:
        centres = _centres(rows, lists)
        # Neighbouring lists get close numbers, so that a chunk of lists stays together.
        centres = centres[np.argsort(_nearest(centres, _centres(centres, math.isqrt(lists)))[:, 0], kind="stable")]
        left = rows - centres[_nearest(rows, centres)[:, 0]]
        cuts = [c for c in np.array_split(np.arange(rows.shape[1]), SUBSPACES) if len(c)]
        return Quantiser(centres, cuts, [_centres(left[:, c], CODES) for c in cuts])

    def close_pairs(
        self, home: int, stored: np.ndarray, visitors: np.ndarray, lists: np.ndarray, least: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Which ``stored`` vectors of list ``home`` have cosine ``least`` or more with which visitors.

        All rows have length one; ``lists`` are the visitors' own lists. Yields indices
        of visitors, indices of stored vectors, and a table of the latter by the former.
        Only visitors too far from the list to have a link in it are left out.

        Distances to the coded vectors are sums of table entries. A pair goes on to
        the exact cosine unless even the coding error could not bring it close enough.
        """
        link = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
        centre = self.lists[home]
        left = stored - centre
        radii = np.linalg.norm(left, axis=1)
        away = np.linalg.norm(visitors - centre, axis=1)
        # Stored vectors lie on their centre's side of the plane halfway to the visitor's centre.
        apart = np.linalg.norm(self.lists - centre, axis=1)[lists]
        beyond = away**2 - ((visitors - self.lists[lists]) ** 2).sum(axis=1)
        able = (away <= radii.max() + link) & (away >= radii.min() - link) & (beyond <= 2 * apart * link + 1e-9)
        able = np.flatnonzero(able)
        codes = [_nearest(left[:, c], book)[:, 0] for c, book in zip(self.cuts, self.books, strict=True)]
        error = np.sqrt(
            sum(((left[:, c] - book[k]) ** 2).sum(axis=1) for c, book, k in zip(self.cuts, self.books, codes, strict=True))
        )
        reach = ((link + error) ** 2)[:, None]
        for at in range(0, len(able), VISITORS):
            chosen = able[at : at + VISITORS]
            asked = visitors[chosen] - centre
            coded = np.zeros((len(stored), len(asked)))
            for c, book, k in zip(self.cuts, self.books, codes, strict=True):
                table = (book**2).sum(axis=1)[:, None] + (asked[:, c] ** 2).sum(axis=1) - 2 * book @ asked[:, c].T
                coded += table[k]
            close = coded <= reach
            some, whom = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            if len(some):
                yield chosen[whom], some, close[np.ix_(some, whom)] & (stored[some] @ visitors[chosen[whom]].T >= least)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(column), -1)
    # Scaled by the largest entry first, so that squares stay in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _joined(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest node it reaches over the pairs (a, b)."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(quantiser: Quantiser, least: float, group: pa.Table) -> pa.Table:
    """Links between two chunks, or within one: per vector their number, and a vector of the same group."""
    group = group.sort_by("list")
    ids, copies, lists, chunk = (group.column(c).to_numpy() for c in ("node", "copies", "list", "chunk"))
    vectors = _matrix(group.column("embedding"))
    within = group.column("i")[0] == group.column("j")[0]
    visiting, storing = (np.flatnonzero(chunk == group.column(side)[0].as_py()) for side in ("i", "j"))
    counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    fresh: list[tuple[np.ndarray, np.ndarray]] = []
    edges = np.flatnonzero(np.diff(lists[storing], prepend=-1, append=-1)) if len(storing) else []
    for first, stop in zip(edges[:-1], edges[1:], strict=True):
        for at in range(first, stop, BLOCK):
            stored = storing[at : min(at + BLOCK, stop)]
            # Within a chunk each pair is met once, by the earlier of the two.
            visitors = visiting[: np.searchsorted(visiting, stored[-1])] if within else visiting
            found = quantiser.close_pairs(int(lists[stored[0]]), vectors[stored], vectors[visitors], lists[visitors], least)
            for a, b, close in found:
                a, b = visitors[a], stored[b]
                if within:
                    close &= a < b[:, None]
                counts[a] += copies[b] @ close
                counts[b] += close @ copies[a]
                y, x = np.nonzero(close & (label[a] != label[b][:, None]))
                fresh.append((a[x], b[y]))
                if sum(len(x) for x, _ in fresh) > len(ids):
                    label, fresh = _merged(label, fresh), []
    label = _merged(label, fresh)
    linked = np.flatnonzero(counts)
    return pa.table({"u": ids[linked], "v": ids[label[linked]], "n": counts[linked]})


def _merged(label: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``label`` after its groups were joined by further links."""
    if not links:
        return label
    a, b = (np.concatenate(side) for side in zip(*links, strict=True))
    return _joined(label[a], label[b], len(label))[label]


def _chunks(quantiser: Quantiser, lists: np.ndarray, sizes: np.ndarray, radii: np.ndarray, least: float):
    """Where each list begins in the row of all vectors, a chunk's size, and the pairs of chunks that may share links."""
    width = quantiser.lists.shape[1]
    total = int(sizes.sum())
    size = -(-total // max(CHUNKS, -(-total * width // CHUNK_NUMBERS)))
    starts = np.cumsum(sizes) - sizes
    centres = quantiser.lists[lists]
    squares = (centres**2).sum(axis=1)
    apart = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * centres @ centres.T))
    near = apart <= radii[:, None] + radii + math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    chunk = np.arange(-(-total // size))[:, None]
    holds = ((starts // size <= chunk) & (chunk <= (starts + sizes - 1) // size)).astype(np.float32)
    i, j = np.nonzero(np.triu(holds @ near.astype(np.float32) @ holds.T > 0))
    return starts, size, list(zip(i.tolist(), j.tolist(), strict=True))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors of cosine ``least`` or more and group them by reachability.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers). Returns
    ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` (the
    smallest ``vec_id`` reachable), one row per input row. Null and zero vectors,
    those with null or non-finite entries, and those of another length than the
    most common one link with nothing. Equal vectors are searched for once and
    counted as often as they occur.

    A vector is stored in the list of its nearest centre and visits every list that
    can hold a vector linked with it, so all links are found, and exactly those. Lists
    are dealt into chunks that tasks compare two by two; a crowded list is spread
    over many. Where vectors lie so scattered that no list can be ruled out, the work
    grows with the square of their number.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    entry = F.col("embedding").cast("array<double>")
    sound = F.forall(entry, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(sound & F.exists(entry, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), entry.alias("embedding"), usable.alias("usable"))
    usual = (
        rows.where("usable").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    )
    width = usual[0].n if usual else 0
    rows = rows.withColumn("usable", F.col("usable") & (F.size("embedding") == width) & F.col("vec_id").isNotNull())
    distinct = scratch.keep(
        rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct",
    )
    total = distinct.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, TRAINING_VECTORS / total)))
    sample = distinct.where(share).select("embedding").limit(TRAINING_VECTORS).toArrow()
    if not sample.num_rows:
        sample = distinct.select("embedding").limit(TRAINING_VECTORS).toArrow()
    quantiser = Quantiser.fit(_matrix(sample.column(0)), max(1, min(MOST_LISTS, total // VECTORS_PER_LIST)))
    shared = vectors.sparkSession.sparkContext.broadcast(quantiser)

    def assign(batches):
        for batch in batches:
            rows, centres = _matrix(batch.column("embedding")), shared.value.lists
            own = _nearest(rows, centres)[:, 0]
            away = np.linalg.norm(rows - centres[own], axis=1)
            yield batch.append_column("list", pa.array(own)).append_column("away", pa.array(away))

    placed = scratch.keep(
        distinct.mapInArrow(assign, "embedding array<double>, node long, copies long, list long, away double"), "placed"
    )
    held = placed.groupBy("list").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius")).orderBy("list").collect()
    lists, sizes, radii = (np.array(column) for column in zip(*held, strict=True))
    starts, size, pairs = _chunks(quantiser, lists, sizes, radii, least)
    spark = vectors.sparkSession
    places = spark.createDataFrame(
        list(zip(lists.tolist(), starts.tolist(), sizes.tolist(), strict=True)), "list long, start long, size long"
    )
    meetings = spark.createDataFrame([(c, i, j) for i, j in pairs for c in {i, j}], "chunk long, i long, j long")
    place = F.col("start") + F.pmod(F.xxhash64("node"), F.col("size"))
    met = (
        placed.join(F.broadcast(places), "list")
        .select("node", "copies", "embedding", "list", F.floor(place / size).alias("chunk"))
        .join(F.broadcast(meetings), "chunk")
    )
    links = scratch.keep(
        met.groupBy("i", "j").applyInArrow(lambda group: _compare(shared.value, least, group), "u long, v long, n long"),
        "links",
    )
    labels = connected_components(links.select("u", "v"), scratch)
    counts = links.groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("n"))
    found = (
        distinct.join(counts, "node", "left")
        .join(labels, "node", "left")
        .select(
            "embedding",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = rows.where("usable").join(found, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone)
