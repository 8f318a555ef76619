"""Whitening of vectors: uncorrelated components of variance one, the strongest first.

Sums and centred products are gathered in parallel over the distinct vectors. Their
covariance matrix, whose size depends on the vectors' length alone, is brought
to tridiagonal form by Householder reflections; bisection with Sturm counts finds
its leading eigenvalues, and inverse iteration their eigenvectors, made orthogonal
within clusters of close eigenvalues. The components then go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import new_folder, written

EPSILON = np.finfo(float).eps
#: Tasks that each send one matrix of partial sums, at most.
MOST_PARTIAL_SUMS = 4096
#: Rows that a task turns into one matrix at a time.
ROWS_AT_ONCE = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, subdiagonal and Householder vectors (one per column) of a symmetric matrix."""
    a = matrix.copy()
    n = len(a)
    reflections = np.zeros((n, max(n - 2, 0)))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        largest = np.abs(v[1:]).max()
        if largest == 0:
            continue
        v /= max(largest, abs(v[0]))  # squares of very small entries stay above zero
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        reflections[k + 1 :, k] = v
        rest = a[k:, k:]
        v = np.append(0, v)
        product = rest @ v
        w = 2 * (product - (v @ product) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    Negative pivots of ``T - x`` are as many as the eigenvalues below ``x``; bisection
    closes in on all wanted eigenvalues at once.
    """
    n = len(diagonal)
    radius = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    size = (np.abs(diagonal) + radius).max()
    low, high = np.full(count, -size), np.full(count, size)
    wanted = n - 1 - np.arange(count)
    smallest = max(size * EPSILON**2, np.finfo(float).tiny)
    squares = np.append(0, beside**2)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, s in zip(diagonal, squares, strict=True):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
            below += pivot < 0
        high, low = np.where(below > wanted, middle, high), np.where(below > wanted, low, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; zero pivots become ``smallest``."""
    n = len(diagonal)
    d, x = (diagonal - shift).tolist(), right.tolist()
    up, far, below = [*beside.tolist(), 0.0], [0.0] * n, beside.tolist()
    for k in range(n - 1):
        if abs(below[k]) > abs(d[k]):
            factor = d[k] / below[k]
            d[k], up[k], far[k], d[k + 1], up[k + 1] = below[k], d[k + 1], up[k + 1], up[k] - factor * d[k + 1], -factor * up[k + 1]
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            d[k] = d[k] or smallest
            factor = below[k] / d[k]
            d[k + 1] -= factor * up[k]
            x[k + 1] -= factor * x[k]
    for k in reversed(range(n)):
        known = (up[k] * x[k + 1] if k + 1 < n else 0) + (far[k] * x[k + 2] if k + 2 < n else 0)
        x[k] = (x[k] - known) / (d[k] or smallest)
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that only rounding tells from zero are left out, so a matrix of lower rank gives fewer.
    """
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.empty(0), np.empty((n, 0))
    diagonal, beside, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, min(count, n))
    values = values[values > n * EPSILON * values[0]]
    vectors = np.zeros((n, len(values)))
    random = np.random.default_rng(0)
    smallest = EPSILON * values[0]
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * values[0]:
            cluster = k
        x = random.normal(size=n)
        for _ in range(4):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), smallest)
            x /= np.abs(x).max()
            for _ in range(2):  # the second pass removes what rounding left
                x -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in reversed(range(reflections.shape[1])):
        v = reflections[:, k]
        vectors -= 2 * np.outer(v, v @ vectors)
    return values * scale, vectors


@dataclass(frozen=True)
class Whitening:
    """What turns a vector ``x`` into ``(x - sums / n) @ vectors / sqrt(values)``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    #: Largest absolute entry of the covariance of all whitened distinct vectors, less the identity.
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) @ (self.vectors / (self.n * np.sqrt(self.values)))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum the array that ``partial`` makes of each block of ``vectors``, flattened; ``kind`` is the type of its entries."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                total = total + partial(_matrix(batch.column(0).slice(start, ROWS_AT_ONCE)))
        if not np.isscalar(total):
            total = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "part"])

    cells = vectors.coalesce(MOST_PARTIAL_SUMS).mapInArrow(sums, f"cell long, part {kind}").groupBy("cell").agg(F.sum("part").alias("part"))
    return cells.orderBy("cell").toArrow()["part"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the rows of ``vectors``, whose one column holds arrays of longs of equal length; None if there are none.

    Only sums and the covariance matrix reach the driver; their size depends on the arrays' length alone.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")
    width = len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x * n - sums) / n
        return centred.T @ centred

    covariance = _summed(vectors, products, "double").reshape(width, width) / n
    values, directions = leading_components((covariance + covariance.T) / 2, components)
    explained = values / covariance.trace() if len(values) else values
    fitted = Whitening(n, sums, values, directions, explained, 0.0)
    if not len(values):
        return fitted

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return white.T @ white

    identity = _summed(vectors, whitened_products, "double").reshape(len(values), -1) / n
    return Whitening(n, sums, values, directions, explained, float(np.abs(identity - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whiten the vectors of ``vec_id`` and ``embedding``; other columns are ignored.

    Each entry ``c`` becomes the whole number ``floor(steps * c) + offset``, which must fit in a
    long together with its sum over all vectors. The whitening is fitted on each distinct vector once.

    Returns for every row and component ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (sum of the squares of ``n * x - sums``, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Rows are left out if their vector is null or empty, holds null or non-finite entries, or differs in length from most
    distinct vectors (of equally frequent lengths, the smallest holds). Repeated rows and null ids are kept. Components
    without variance are left out: equal vectors alone, or no vectors, give no rows.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    folder = new_folder(vectors.sparkSession, "whitening")
    distinct = written(rows.select("x").distinct().withColumn("width", F.size("x")), f"{folder}/distinct")
    usual = distinct.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 0
    fitted = fit_whitening(distinct.where(F.col("width") == width).select("x"), components)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(fitted.values)
        for batch in batches:
            for start in range(0, batch.num_rows if count else 0, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                x = _matrix(some.column(1))
                each = lambda values, some=some: np.tile(values, some.num_rows)
                deviation = [sum(d * d for d in row) for row in (x * fitted.n - fitted.sums).tolist()]
                rows = pa.array(np.repeat(np.arange(some.num_rows), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(rows), pa.array(each(np.arange(1, count + 1, dtype=np.int32))),
                        pa.array(deviation, pa.decimal128(38, 0)).take(rows), pa.array(fitted.apply(x).ravel()), pa.array(each(fitted.explained)),
                    ],
                    ["vec_id", "component", "deviation", "whitened", "explained"],
                )

    found = rows.where((F.size("x") == width) & F.lit(fitted is not None)).mapInArrow(
        projected, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double"
    )
    n, error = (fitted.n, fitted.identity_error) if fitted else (0, 0.0)
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`whiten` for the ``embeddings`` table, ``deviation`` as long."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
