"""Whiten embeddings along the leading components of their covariance.

Entries are read in steps of 1/256, so counts, sums and squares are exact. Every
different vector counts once in the fit. Only the covariance matrix, whose size is the
square of the number of dimensions, reaches Spark's driver. There its leading eigenvalues
are found by spectrum slicing: the signs of the pivots of a shifted matrix count the
eigenvalues above the shift, so bisection isolates the k-th one, Rayleigh quotient
iteration makes it precise, and two more counts prove that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged

STEPS = 256
_PIVOT = (1 + 17**0.5) / 8


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    ``matrix - shift`` is factored into L D L-transposed with full pivoting; D has as many
    positive eigenvalues as the shifted matrix. A block of two in D holds one of each sign.
    """
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        at = int(np.argmax(size.diagonal()))
        top = int(np.argmax(size))
        if size[at, at] >= _PIVOT * size.flat[top]:
            picked = [at]
            count += rest[at, at] > 0
        else:
            picked = [top // len(rest), top % len(rest)]
            count += 1
        if not size.flat[top]:
            break
        left = np.delete(np.arange(len(rest)), picked)
        side = rest[np.ix_(left, picked)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(picked, picked)], side.T)
    return int(count)


def _refine(matrix: np.ndarray, value: float, known: list[np.ndarray], tiny: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``value``, at right angles to the ``known`` vectors."""
    eye, vector = np.eye(len(matrix)), np.random.default_rng(len(known)).standard_normal(len(matrix))
    for step in range(50):
        shifted = matrix - (value + tiny * 1e-3) * eye
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(shifted + tiny * eye, vector)
        for _ in range(2):
            for other in known:
                vector = vector - (other @ vector) * other
            vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= tiny:
            return quotient, vector
        if step >= 2:  # two steps at a fixed shift first, so that the nearest eigenvalue wins
            value = quotient
    return quotient, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    At most ``most``, and none that is zero within rounding. Equal eigenvalues get vectors
    at right angles to each other.
    """
    values, vectors = [], []
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = 8 * np.finfo(float).eps * max(1, len(matrix)) * bound
    high = bound + tiny
    for number in range(1, min(most, len(matrix)) + 1):
        low, top = tiny, high
        if not bound or above(matrix, low) < number:
            break
        while True:
            over_low, over_top = above(matrix, low), above(matrix, top)
            if (over_low == number and over_top == number - 1) or top - low <= 4 * tiny:
                value, vector = _refine(matrix, (low + top) / 2, vectors, tiny)
                certain = above(matrix, value - 4 * tiny) >= number > above(matrix, value + 4 * tiny)
                if certain or top - low <= 4 * tiny:
                    break
            middle = (low + top) / 2
            low, top = (middle, top) if above(matrix, middle) >= number else (low, middle)
        values.append(value)
        vectors.append(vector)
        high = min(high, value + 8 * tiny)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` vectors with exact per-dimension ``sums``, and their leading components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; the mean's whole part is taken off in integers."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return x.astype(np.float64) - whole - part if np.abs(x).max(initial=0) >= 1 << 52 else (x - whole) - part

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per row, the sum of (n * x - sums) squared, exact; None where it passes 64 bits."""
        reach = self.n * int(max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * reach**2 < 1 << 63 else object
        away = x.astype(kind) * self.n - np.array(self.sums, kind)
        return [int(d) if d < 1 << 63 else None for d in (away * away).sum(axis=1)]


def _steps(vector: str) -> Column:
    """A vector's entries as whole steps; null if it is empty or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _moments(vectors: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Count, exact sums and covariance of the vectors, summed by Spark from one partial result per task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (dims + 1)
        for batch in batches:
            x = _matrix(batch, dims)
            upper, lower = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            total = [t + s for t, s in zip(total, [*((int(u) << 32) + int(v) for u, v in zip(upper, lower, strict=True)), len(x)], strict=True)]
        yield pa.record_batch([pa.array(range(dims + 1), pa.int32()), pa.array(total, pa.decimal128(38))], ["place", "total"])

    found = dict(vectors.mapInArrow(sums, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect())  # dims + 1 rows
    n, totals = int(found.get(dims) or 0), [int(found.get(i) or 0) for i in range(dims)]
    if not n:
        return 0, totals, np.zeros((dims, dims))
    fit = Whitening(n, totals, np.empty(0), np.empty((0, dims)), np.empty(0))
    pairs = np.triu_indices(dims)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            away = fit.centred(_matrix(batch, dims))
            total += away.T @ away
        yield pa.record_batch([pa.array(np.arange(len(pairs[0]), dtype=np.int32)), pa.array(total[pairs])], ["place", "total"])

    found = dict(vectors.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total")).collect())
    covariance = np.zeros((dims, dims))
    covariance[pairs] = [found[i] / n for i in range(len(pairs[0]))]
    return n, totals, covariance + np.triu(covariance, 1).T


def whiten(rows: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors projected on their leading components, each scaled to unit variance.

    Returns vec_id, component (from 1), n (different vectors in the fit), deviation,
    whitened, explained and identity_error: a row per vector and component. ``deviation``
    is the exact sum over dimensions of (n * x - sum of x) squared, null beyond 64 bits.
    ``identity_error`` is how far the covariance of the results is from the identity.

    Left out are vectors that are null or empty, hold a null or an infinite or undefined
    entry, or have another length than most. Components without variance are left out, so
    a table of one repeated vector gives no rows, like an empty one. Repeated ids and null
    ids are kept as they are; other columns are ignored.
    """
    at = rows.select(F.col(id_col).alias("vec_id"), _steps(vector_col).alias("x")).where("x is not null")
    vectors = staged(at.select("x").distinct(), "vectors")
    length = F.size("x")
    common = vectors.groupBy(length.alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 1
    at, vectors = at.where(length == dims), vectors.where(length == dims)
    n, sums, covariance = _moments(vectors, dims)
    values, axes = leading_components(covariance, components)
    fit = Whitening(n, sums, values, axes, values / max(np.trace(covariance), np.finfo(float).tiny))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(fit.values) and batch.num_rows:
                z = pa.FixedSizeListArray.from_arrays(pa.array(fit.whitened(_matrix(batch, dims)).ravel()), len(fit.values))
                yield pa.record_batch([z.cast(pa.list_(pa.float64()))], ["z"])

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.values)
        for batch in batches:
            if k and batch.num_rows:
                x = _matrix(batch, dims)
                every = np.repeat(np.arange(len(x)), k)
                yield pa.record_batch(
                    [
                        batch.column("vec_id").take(pa.array(every)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(every), n)), pa.array(fit.deviations(x), pa.int64()).take(pa.array(every)),
                        pa.array(fit.whitened(x).ravel()), pa.array(np.tile(fit.explained, len(x))),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"],
                )

    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    off = [F.abs(F.covar_pop(F.col("z")[i], F.col("z")[j]) - float(i == j)) for i, j in pairs]
    error = max(vectors.mapInArrow(projected, "z array<double>").agg(*off).first(), default=0.0) if pairs else 0.0
    kind = at.schema["vec_id"].dataType.simpleString()
    done = at.mapInArrow(results, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double")
    return done.withColumn("identity_error", F.lit(float(error)))
