"""Embedding whitening: vectors projected on their leading principal components, each of unit variance.

The covariance is summed in tasks; its leading eigenvectors come from a
tridiagonal form of that one matrix, whose size depends on the length of a
vector alone. The components are then sent to all tasks, which project the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exact_topk import scaled, usable
from .staging import stored

_WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")
_EPS = float(np.finfo(np.float64).eps)


# Leading eigenvectors of a symmetric matrix ------------------------------------------------


def tridiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and reflections that turn a symmetric matrix into that form.

    Reflection k acts on the entries after k: ``y - 2 v (v . y)``.
    """
    a = matrix.astype(np.float64).copy()
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= v * (v @ w)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at`` how many eigenvalues of the tridiagonal matrix are smaller (Sturm count)."""
    smallest = _EPS * _EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0) + np.finfo(np.float64).tiny)
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], side, strict=True):
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        pivot = d - at - e * e / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, by bisection down to rounding."""
    reach = np.concatenate([[0.0], np.abs(side), [0.0]])
    bound = float((np.abs(diagonal) + reach[1:] + reach[:-1]).max()) * (1 + 4 * _EPS)
    low, high = np.full(count, -bound), np.full(count, bound)
    rank = len(diagonal) - np.arange(count)  # the largest eigenvalue has all others below it
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= _EPS * _EPS * bound)):
            return middle
        beyond = eigenvalues_below(diagonal, side, middle) >= rank
        high, low = np.where(beyond, middle, high), np.where(beyond, low, middle)


def _solver(diagonal: np.ndarray, side: np.ndarray, shift: float) -> Callable[[np.ndarray], np.ndarray]:
    """Solves ``(T - shift) y = b`` by elimination with row exchanges; tiny pivots are kept off zero."""
    n = len(diagonal)
    least = max(_EPS * float(np.abs(diagonal).max() + np.abs(side).max(initial=0)), 1e-150)
    d, up, up2, steps = (diagonal - shift).tolist(), [*side.tolist(), 0.0], [0.0] * n, []
    for i in range(n - 1):
        below = float(side[i])
        exchanged = abs(below) > abs(d[i])
        if exchanged:
            factor = d[i] / below
            d[i], up[i], d[i + 1], up2[i] = below, d[i + 1], up[i] - factor * d[i + 1], up[i + 1]
            up[i + 1] *= -factor
        else:
            d[i] = d[i] if abs(d[i]) > least else least
            factor = below / d[i]
            d[i + 1] -= factor * up[i]
        steps.append((exchanged, factor))
    d[-1] = d[-1] if abs(d[-1]) > least else least

    def solve(b: np.ndarray) -> np.ndarray:
        y = b.tolist()
        for i, (exchanged, factor) in enumerate(steps):
            if exchanged:
                y[i], y[i + 1] = y[i + 1], y[i]
            y[i + 1] -= factor * y[i]
        for i in range(n - 1, -1, -1):
            y[i] -= up[i] * y[i + 1] if i + 1 < n else 0.0
            y[i] -= up2[i] * y[i + 2] if i + 2 < n else 0.0
            y[i] /= d[i]
        return np.array(y)

    return solve


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, and their unit vectors as columns.

    Each vector is found by inverse iteration from its eigenvalue. Where
    eigenvalues lie close together, a vector is kept orthogonal to those before
    it at every step. Its largest entry is positive.
    """
    diagonal, side, reflections = tridiagonal_form(matrix)
    values = leading_eigenvalues(diagonal, side, count)
    size = float(np.abs(diagonal).max() + np.abs(side).max(initial=0))
    found: list[np.ndarray] = []
    first_of_cluster, shift = 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            first_of_cluster = k
        shift = min(float(value), shift - 4 * _EPS * size)  # equal eigenvalues need different shifts
        solve = _solver(diagonal, side, shift)
        y = np.random.default_rng(k).uniform(-1, 1, len(diagonal))
        for _ in range(6):
            y = solve(y / np.linalg.norm(y))
            for _ in range(2):
                for other in found[first_of_cluster:k]:
                    y -= other * (other @ y)
        found.append(y / np.linalg.norm(y))
    vectors = np.array(found).reshape(count, len(diagonal)).T
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)] < 0, -1.0, 1.0)


# Sums over the rows ------------------------------------------------------------------------


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(fit: DataFrame, sums: Callable[[np.ndarray], np.ndarray], width: int) -> list[int]:
    """Entry by entry, the exact total of ``sums`` of all batches of x; each is a fixed number of integers."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = sums(_matrix(batch.column(0), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "part"])

    totals = fit.select("x").mapInArrow(part, "at int, part long").groupBy("at").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in totals.orderBy("at").collect()]


def covariance(fit: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each component, and the covariance with the number as divisor.

    Vectors are centred on the nearest integers to their means before they are
    multiplied, so all sums are exact, and the rest of the centring is exact too.
    """
    n, *sums = _summed(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), width) or [0]
    if not n:
        return 0, [], np.zeros((0, 0))
    centre = np.array([round(total / n) for total in sums], dtype=np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        own = x - centre
        largest = float(np.abs(own).max(initial=0))
        if largest * largest * len(own) < 2**53:  # then floating point is exact, and faster
            own = own.astype(np.float64)
        return (own.T @ own).astype(np.int64).ravel()

    about = np.array(_summed(fit, products, width), dtype=object).reshape(width, width)
    rest = np.array([total - n * int(c) for total, c in zip(sums, centre, strict=True)], dtype=object)
    return n, sums, ((n * about - np.outer(rest, rest)) / (n * n)).astype(np.float64)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over components of ``(n x - S)^2``; None where that exceeds 64 bits."""
    reach = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if reach * reach * len(sums) < 2**63:
        return ((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [d if d < 2**63 else None for d in exact]


def _projected(x: np.ndarray, n: int, sums: list[int], axes: np.ndarray) -> np.ndarray:
    centre = np.array([round(total / n) for total in sums], dtype=np.int64)
    rest = np.array([(total - n * int(c)) / n for total, c in zip(sums, centre, strict=True)])
    return ((x - centre) - rest) @ axes


def _identity_error(fit: DataFrame, width: int, n: int, sums: list[int], axes: np.ndarray) -> float:
    """How far the covariance of the whitened fit list is from the identity, at its worst entry."""
    count = axes.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = _projected(_matrix(batch.column(0), width), n, sums, axes)
            yield pa.RecordBatch.from_arrays([pa.array(w) for w in whitened.T], [f"w{i}" for i in range(count)])

    whitened = fit.select("x").mapInArrow(project, ", ".join(f"w{i} double" for i in range(count)))
    pairs = list(combinations_with_replacement(range(count), 2))
    found = whitened.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to unit variance.

    ``vectors`` has vec_id and embedding; a component c is taken as the integer
    ``floor(scale * c)``. Means and covariance are those of the distinct vectors,
    so copies don't weigh more. Returns per row and component ``vec_id, component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (the sum of
    squares of n times the vector less the sum of all, NULL beyond 64 bits),
    ``whitened, explained`` (the component's share of the variance) and
    ``identity_error`` (of the whitened vectors' covariance, at its worst entry).

    Vectors that are null, empty or hold a null or non-finite entry take no part.
    Repeated rows and rows without vec_id each have their own result. Vectors of
    different lengths are whitened apart. A component without variance can't have
    unit variance and is left out, so a length with one distinct vector gives no row.
    """
    rows = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), scale).alias("x"))
    fit = stored(rows.select("x").distinct(), "fit-list")
    found = vectors.sparkSession.createDataFrame([], _WHITENED)
    for (width,) in sorted(map(tuple, fit.select(F.size("x")).distinct().collect())):
        found = found.union(_whiten_width(rows.where(F.size("x") == width), fit.where(F.size("x") == width),
                                          width, min(components, width)))
    return found


def _whiten_width(rows: DataFrame, fit: DataFrame, width: int, components: int) -> DataFrame:
    n, sums, matrix = covariance(fit, width)
    values, axes = leading_eigenvectors(matrix, components)
    kept = int((values > width * _EPS * max(values[0], 0.0)).sum())
    if not kept:
        return rows.sparkSession.createDataFrame([], _WHITENED)
    explained = values[:kept] / np.trace(matrix)
    axes = axes[:, :kept] / np.sqrt(values[:kept])
    error = _identity_error(fit, width, n, sums, axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                 pa.array(_projected(x, n, sums, axes).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, _WHITENED)
