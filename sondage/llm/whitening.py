"""Whitening of embeddings: projections on their main directions, scaled to unit variance.

Each partition keeps the eigenvalues and eigenvectors of the scatter of the vectors it has seen. One more vector is a
rank-one update: the new eigenvalues are the roots of a secular equation. Partitions are combined in the same way, one
eigenvector of the other at a time. A last pass over all vectors projects them on the directions found and solves the small
problem that remains (Rayleigh-Ritz), which takes away the rounding errors that the updates have piled up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sondage.llm.working_tables import keep

_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for the roots of ``1 + sum(weights / (poles - x)) = 0``, one after each pole.

    ``poles`` must ascend strictly and ``weights`` be positive. Each root is sought from its nearest pole, by
    interpolation with the poles on both sides, kept within halving bounds; so its distance to either pole is exact to rounding.
    """
    n, rows = len(poles), np.arange(len(poles))
    after = np.append(poles[1:], poles[-1] + weights.sum())  # the last root has a bound in place of a pole
    following = np.append(weights[1:], 0.0)
    half = (after - poles) / 2
    part = weights / (poles - (poles + half)[:, None])
    middle = 1 + part.sum(1)
    upper = middle < 0  # the root lies in the upper half
    origin = np.where(upper, after, poles)
    left, right = poles - origin, after - origin
    low, high = np.where(upper, -half, 0.0), np.where(upper, 0.0, half)
    distance = poles - origin[:, None]
    before = rows[None, :] <= rows[:, None]
    with np.errstate(all="ignore"):
        # begin where the two nearest poles put the root, with the others as they are half-way
        c = middle + weights / half - following / half
        b = c * (left + right) + weights + following
        q = (b + np.copysign(np.sqrt(np.maximum(b * b - 4 * c * (weights * right + following * left), 0)), b)) / 2
        one, two = q / c, (weights * right + following * left) / q
        x = np.where((one > low) & (one < high), one, np.where((two > low) & (two < high), two, (low + high) / 2))
        for _ in range(100):
            gaps = distance - x[:, None]
            part = weights / gaps
            value = 1 + part.sum(1)
            low, high = np.where(value < 0, x, low), np.where(value > 0, x, high)
            if ((np.abs(value) <= 1e-9 * (1 + np.abs(part).sum(1))) | (high - low <= 4 * _EPS * np.abs(x))).all():
                break
            part /= gaps
            below = (part * before).sum(1)
            above = part.sum(1) - below
            p, q = left - x, right - x
            a, b, c = (p + q) * value - p * q * (below + above), p * q * value, value - p * below - q * above
            d = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            y = x + np.where(a <= 0, (a - d) / (2 * c), 2 * b / (a + d))
            x = np.where((y > low) & (y < high), y, (low + high) / 2)
    return (distance - x[:, None]).T


class Spectrum:
    """Number, mean, and eigenvalues and eigenvectors of the scatter about the mean, of the vectors added so far."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def _update(self, x: np.ndarray) -> None:
        """Add the outer product of ``x`` with itself to the scatter."""
        values, vectors = self.values, self.vectors
        z = vectors.T @ x
        scale = 8 * _EPS * max(values[-1], z @ z)
        alike = np.diff(values) <= scale
        if alike.any():  # turn the vectors of one eigenvalue so that only the last of them meets x
            edges = np.flatnonzero(np.diff(np.concatenate(([0], alike, [0]))))
            for a, b in zip(edges[::2], edges[1::2] + 1):
                length = np.copysign(np.linalg.norm(z[a:b]), z[b - 1])
                if length:
                    mirror = z[a:b].copy()
                    mirror[-1] += length
                    mirror /= np.linalg.norm(mirror)
                    vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                    z[a:b] = 0
                    z[b - 1] = -length
        moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > scale)  # the others stay as they are
        if not len(moved):
            return
        poles, own = values[moved], z[moved]
        apart = secular_roots(poles, own * own)
        # weights for which the roots found are exact, so that the new vectors are orthogonal
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1.0)
        weights = np.sqrt(np.abs(np.prod(apart / between, axis=1)))
        turn = np.copysign(weights, own)[:, None] / apart
        turn /= np.linalg.norm(turn, axis=0)
        values[moved] = poles - np.diag(apart)
        vectors[:, moved] = vectors[:, moved] @ turn
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        off = x - self.mean
        self._update(off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + off / self.n

    def merge(self, other: Spectrum) -> Spectrum:
        total = self.n + other.n
        if total:
            for value, vector in zip(other.values, other.vectors.T):
                if value > 0:
                    self._update(vector * np.sqrt(value))
            off = other.mean - self.mean
            self._update(off * np.sqrt(self.n * other.n / total))
            self.n, self.mean = total, self.mean + off * (other.n / total)
        return self

    def to_row(self) -> bytes:
        return np.concatenate(([self.n], self.mean, self.values, self.vectors.ravel())).tobytes()

    @classmethod
    def from_row(cls, row: bytes) -> Spectrum:
        data = np.frombuffer(row)
        size = int(np.sqrt(len(data))) - 1  # 1 + 2 * size + size ** 2 numbers
        out = cls(size)
        out.n, out.mean, out.values = int(data[0]), data[1 : size + 1].copy(), data[size + 1 : 2 * size + 1].copy()
        out.vectors = data[2 * size + 1 :].reshape(size, size).copy()
        return out


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _spectra(points: DataFrame, size: int, centre: np.ndarray) -> Spectrum:
    """The spectrum of all points, about ``centre`` to keep numbers small: per partition first, then by sixteens."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own = Spectrum(size)
        for batch in batches:
            for x in _matrix(batch) - centre:
                own.add(x)
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([own.to_row()])], names=["part", "spectrum"])

    def merge(table: pa.Table) -> pa.Table:
        merged = reduce(Spectrum.merge, map(Spectrum.from_row, table["spectrum"].to_pylist()))
        return pa.table({"part": [table["part"][0].as_py() // 16], "spectrum": [merged.to_row()]})

    spectra = keep(points.mapInArrow(fit, "part long, spectrum binary"), "spectra")
    while spectra.count() > 1:
        spectra = keep(spectra.groupBy(F.expr("part div 16")).applyInArrow(merge, "part long, spectrum binary"), "spectra")
    return Spectrum.from_row(spectra.first().spectrum)


def _second_moments(points: DataFrame, project) -> np.ndarray:
    """The sum of outer products of all projected points: summed per partition, then entry by entry."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((y.T @ y for y in map(project, map(_matrix, batches))), np.zeros(()))
        if total.ndim:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "total"])

    summed = points.mapInArrow(moments, "entry long, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    values = np.array([r.total for r in summed.orderBy("entry").collect()])  # as many as a matrix of the vectors' length has
    return values.reshape(int(np.sqrt(len(values))), -1)


def whiten(vectors: DataFrame, vector_column: str = "embedding", components: int = 16, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Project vectors on the main directions of their distinct values, scaled to unit variance.

    Vectors are first put on a grid of ``steps`` per unit (``floor(steps * entry) + shift``), on which copies are equal and sums exact. The
    directions are fitted on each distinct grid vector once and numbered from 1 by falling variance; directions without variance are left out.

    Returns ``row`` (a struct of all columns but the vector), ``component``, ``n`` (distinct vectors), ``deviation`` (exact squared distance from the mean, times
    ``n`` squared), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the whitened
    vectors' covariance is from the identity), for each row and component. Rows whose vector is null, empty, shorter than the longest one or holds null,
    NaN or infinite entries are left out.
    """
    spark, names = vectors.sparkSession, [c for c in vectors.columns if c != vector_column]
    whole = "size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    placed = vectors.select(F.struct(*names).alias("row"), F.col(vector_column).cast("array<double>").alias("v")).where(whole)
    placed = placed.select("row", F.expr(f"transform(v, c -> floor({steps} * c) + {shift}L)").alias("x"))
    size = placed.agg(F.max(F.size("x"))).first()[0]
    kind = "component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    schema = StructType([placed.schema["row"], *StructType.fromDDL(kind).fields])
    if size is None:
        return spark.createDataFrame([], schema)
    placed = placed.where(F.size("x") == size)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, as the work on a vector is far larger than the vector
    points = keep(placed.select("x").repartition(parts, "x").distinct(), "distinct-vectors")
    totals = points.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    n, sums = totals[0].n, [r.total for r in totals]
    base = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest / n

    basis = np.linalg.qr(_spectra(points, size, base).vectors)[0]
    values, turn = np.linalg.eigh(_second_moments(points, lambda x: centred(x) @ basis) / n)
    trace = values.sum()
    main = [k for k in np.argsort(-values)[:components] if values[k] > 1e-12 * values[-1] and values[k] > 0]
    if not main:
        return spark.createDataFrame([], schema)
    explained, scaled = values[main] / trace, basis @ turn[:, main] / np.sqrt(values[main])
    error = float(np.abs(_second_moments(points, lambda x: centred(x) @ scaled) / n - np.eye(len(main))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, each = _matrix(batch), np.repeat(np.arange(batch.num_rows), len(main))
            off = x - base
            # the sum of (n * off - rest) ** 2, with Python's integers where 64 bits may not do
            squares, mixed = (off * off).sum(1).astype(object), (off @ rest).astype(object)
            deviation = n * n * squares - 2 * n * mixed + sum(int(r) ** 2 for r in rest)
            tile = lambda a: pa.array(np.tile(a, batch.num_rows))
            yield pa.record_batch(
                [batch.column("row").take(pa.array(each)), tile(np.arange(1, len(main) + 1, dtype=np.int32)), pa.array(np.full(len(each), n)),
                 pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(each)), pa.array((centred(x) @ scaled).ravel()), tile(explained), pa.array(np.full(len(each), error))],
                names=schema.names,
            )

    return placed.mapInArrow(project, schema)
