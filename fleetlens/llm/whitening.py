"""Whitening of embeddings with components taken from exact whole-number statistics.

Entries become whole numbers, so that the scatter matrix is exact whatever the order
of addition. Its eigenvalues come from its exact characteristic polynomial.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.exact_spectrum import polynomial_modulo, top_components
from fleetlens.llm.scratch import Scratch

#: Whole numbers per unit of an entry.
STEPS = 64
COMPONENTS = 16
#: Entries of at least this size are damage, and their vectors are left out.
LARGEST_ENTRY = float(1 << 40)
#: So many numbers are multiplied at once.
_BLOCK = 1 << 20


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        size = max(1, _BLOCK // width)
        for part in (batch.slice(at, size) for at in range(0, batch.num_rows, size)):
            yield part, part.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers."""
    peak = int(np.abs(rows).max(initial=0))
    if peak * peak * len(rows) < 1 << 53:
        whole = rows.astype(float)
        return (whole.T @ whole).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def _added_up(rows: DataFrame, cells: Callable[[Iterator[pa.RecordBatch]], np.ndarray], kind: pa.DataType) -> dict:
    """Sums over all tasks of the numbers that ``cells`` makes of each task's rows, by place."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = cells(batches)
        yield pa.record_batch([pa.array(range(len(values)), pa.int64()), pa.array(values, kind)], names=["cell", "part"])

    sql_kind = "double" if pa.types.is_floating(kind) else "decimal(38,0)"
    parts = rows.mapInArrow(total, f"cell long, part {sql_kind}")
    return {r.cell: r.total for r in parts.groupBy("cell").agg(F.sum("part").alias("total")).collect()}


@dataclass(frozen=True)
class Whitening:
    """Exact count and sums of the fitted vectors, and the components as columns."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    vectors: np.ndarray

    def from_mean(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times each vector less the sums, exactly."""
        peak = max(int(np.abs(rows).max(initial=0)) * self.count, max(map(abs, self.sums), default=0))
        if peak < 1 << 61:
            return rows * self.count - self.sums.astype(np.int64)
        return rows.astype(object) * self.count - self.sums

    def whitened(self, away: np.ndarray) -> np.ndarray:
        return (away / self.count).astype(float) @ (self.vectors / np.sqrt(self.variances))


def _squares(away: np.ndarray) -> list[int | None]:
    """Sums of squares per row; null where one does not fit a long."""
    peak = int(np.abs(away).max(initial=0))
    if peak * peak * away.shape[1] < 1 << 63:
        return (away * away).sum(axis=1).tolist()
    exact = (away.astype(object) ** 2).sum(axis=1)
    return [x if x < 1 << 63 else None for x in exact]


def _fit(distinct: DataFrame, width: int) -> Whitening:
    """Exact statistics of the rows of ``distinct``; primes are dealt to tasks."""
    upper = np.triu_indices(width)

    def scatter(batches: Iterator[pa.RecordBatch]) -> list[Decimal]:
        products, sums, count = np.zeros((width, width), object), np.zeros(width, object), 0
        for _, rows in _matrices(batches, width):
            products = products + _products(rows)
            sums = sums + (rows.sum(axis=0) if np.abs(rows).max(initial=0) < 1 << 40 else rows.astype(object).sum(axis=0))
            count += len(rows)
        return [Decimal(int(x)) for x in [count, *sums, *products[upper]]]

    cells = _added_up(distinct, scatter, pa.decimal128(38, 0))
    values = [int(cells.get(i, 0)) for i in range(1 + width + len(upper[0]))]
    count, sums = values[0], np.array(values[1 : 1 + width], object)
    products = np.zeros((width, width), object)
    products[upper] = values[1 + width :]
    products.T[upper] = values[1 + width :]
    matrix = count * products - np.outer(sums, sums)

    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast(matrix)

    def modulo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column("prime").to_pylist()
            found = [polynomial_modulo(shared.value, prime) for prime in primes]
            yield pa.record_batch([batch.column("prime"), pa.array(found, pa.list_(pa.int64()))], names=["prime", "residues"])

    def residues(primes: list[int]) -> dict[int, list[int]]:
        rows = spark.createDataFrame([(p,) for p in primes], "prime long")
        return {r.prime: r.residues for r in rows.mapInArrow(modulo, "prime long, residues array<long>").collect()}

    roots, vectors = top_components(matrix, COMPONENTS, residues) if np.trace(matrix) else ([], np.zeros((width, 0)))
    shares = np.array([root / int(np.trace(matrix)) for root in roots])
    return Whitening(count, sums, np.array([root / count**2 for root in roots]), shares, vectors)


def whiten(vectors: DataFrame) -> DataFrame:
    """Project vectors on the main components of their distribution, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers). An entry counts in
    whole 64ths, rounded down. Mean and components are those of the distinct vectors,
    so copies do not pull them. Returns a row per vector and component, numbered from
    1 by falling variance up to 16: ``n`` (distinct vectors), ``deviation`` (the squared
    distance from the mean, times ``n`` squared, exact; null where it exceeds a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity).

    Null and empty vectors, those with null, non-finite or absurdly large entries, and
    those of another length than the most common one are left out. Components without
    variance do not exist: equal vectors, or an empty table, give no rows.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    entry = F.col("embedding").cast("array<double>")
    # A comparison with NaN or an infinity fails here, as one with null does.
    sound = F.forall(entry, lambda x: F.coalesce(F.abs(x) < F.lit(LARGEST_ENTRY), F.lit(False)))
    steps = F.transform(entry, lambda x: F.floor(x * F.lit(float(STEPS))))
    rows = vectors.where(F.coalesce(sound & (F.size("embedding") > 0), F.lit(False))).select("vec_id", steps.alias("steps"))
    usual = rows.groupBy(F.size("steps").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    width = usual[0].n if usual else 1
    rows = rows.where(F.size("steps") == width)
    distinct = scratch.keep(rows.select("steps").distinct(), "distinct")
    model = _fit(distinct, width)
    known = vectors.sparkSession.sparkContext.broadcast(model)
    count = len(model.shares)

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((count + 1, count))
        for _, steps in _matrices(batches, width):
            white = known.value.whitened(known.value.from_mean(steps))
            total += np.concatenate([white.T @ white, white.sum(axis=0)[None]])
        return total.ravel()

    cells = _added_up(distinct, moments, pa.float64()) if count else {}
    means = np.array([cells[i] for i in range(len(cells))]).reshape(-1, count) / model.count if count else np.zeros((1, 0))
    error = float(np.abs(means[:-1] - np.outer(means[-1], means[-1]) - np.eye(count)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = known.value
        for part, steps in _matrices(batches, width):
            away = fit.from_mean(steps)
            row = np.repeat(np.arange(len(steps)), count)
            columns = {
                "vec_id": part.column("vec_id").take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(steps))),
                "n": pa.array(np.full(len(row), fit.count, np.int64)),
                "deviation": pa.array(_squares(away), pa.int64()).take(pa.array(row)),
                "whitened": pa.array(fit.whitened(away).ravel()),
                "explained": pa.array(np.tile(fit.shares, len(steps))),
                "identity_error": pa.array(np.full(len(row), error)),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        project,
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
