"""Whitens embeddings: centred, uncorrelated components of variance one.

Two passes over the vectors give their exact sums and the scatter of the
centred vectors; both are added up inside tasks first, so only one small matrix
a task is shuffled. The scatter matrix, whose size is that of one vector squared,
is factored on the driver: a Cholesky factor with the largest remaining pivot
first, whose columns one-sided Jacobi rotations then make orthogonal. The
squared norms of the rotated columns are the eigenvalues and the normalised
columns the components, without ever forming the factor's own product again.

Vectors are arrays of whole numbers; ``fixed_point`` brings floating-point
embeddings there. Sums are thus exact and equal however the rows are spread or
recomputed. Vectors that are NULL, hold NULL, or differ in length from most take no part.
Directions without variance give no component, so equal vectors, a single one
or an empty table give no rows. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of a fixed-point vector are smaller than this, so that the exact sums of billions of rows fit.
LARGEST = 1 << 30


def fixed_point(embedding: Column, scale: int = 1024) -> Column:
    """An embedding in whole steps of 1 / ``scale``, rounded down; entries that are not finite, or too large, become NULL."""
    def step(c: Column) -> Column:
        scaled = c.cast("double") * scale
        return F.when(F.abs(scaled) < float(LARGEST), F.floor(scaled))  # NaN is larger than every number
    return F.transform(embedding, step)


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """L with L L' = ``matrix`` (symmetric, positive semidefinite) and as many columns as the matrix has rank.

    Each step takes the largest remaining diagonal entry as its pivot; rows keep the order of ``matrix``.
    """
    left, factor, k = matrix.diagonal().copy(), np.zeros_like(matrix), 0
    least = tolerance * left.max(initial=0.0)
    while k < len(matrix) and left[p := int(left.argmax())] > least:
        factor[:, k] = (matrix[:, p] - factor[:, :k] @ factor[p, :k]) / np.sqrt(left[p])
        left -= factor[:, k] ** 2
        left[p] = -np.inf
        k += 1
    return factor[:, :k]


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of ``factor @ factor.T``, by rotating pairs of columns until all are orthogonal."""
    rows = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(rows)):
            for j in range(i + 1, len(rows)):
                a, b, c = rows[i] @ rows[i], rows[j] @ rows[j], rows[i] @ rows[j]
                if abs(c) > 1e-15 * np.sqrt(a * b):
                    turned, zeta = True, (b - a) / (2 * c)
                    t = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                    cos = 1 / np.hypot(1.0, t)
                    rows[i], rows[j] = cos * (rows[i] - t * rows[j]), cos * (t * rows[i] + rows[j])
        if not turned:
            break
    norms = np.linalg.norm(rows, axis=1)
    order = (-norms).argsort(kind="stable")
    return norms[order] ** 2, (rows[order] / norms[order, None]).T


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _added(vectors: DataFrame, size: int, measure, kind: str) -> np.ndarray:
    """The sum over all rows of ``measure(matrix of vectors)``, an array of fixed length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = measure(_matrix(batch.column("vector").slice(at, 4096), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total]})

    parts = vectors.select("vector").mapInArrow(add, f"total array<{kind}>").select(F.posexplode("total"))
    rows = parts.groupBy("pos").agg(F.sum("col").alias("total")).collect()  # as many as the array is long
    return np.array([r.total for r in sorted(rows)])


@dataclass(frozen=True)
class Whitening:
    """Components fitted to ``n`` vectors with the given ``sums``; ``trace`` is their total variance."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    @classmethod
    def fit(cls, vectors: DataFrame) -> Whitening | None:
        """Learns from every usable row of ``vectors`` (vector: array<long>); None if there is none or all are empty."""
        sizes = vectors.where(_whole("vector")).groupBy(F.size("vector").alias("size")).count().collect()  # one row per length
        if not sizes or not max(sizes, key=lambda r: (r["count"], r["size"]))["size"]:
            return None
        size, n = max(sizes, key=lambda r: (r["count"], r["size"]))
        rows = vectors.where(_whole("vector") & (F.size("vector") == size))
        sums = _added(rows, size, lambda x: x.sum(0), "long")

        def scatter(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n  # whole numbers up to here, so nothing cancels
            return (centred.T @ centred).ravel()

        variance = _added(rows, size, scatter, "double").reshape(size, size) / n
        eigenvalues, components = one_sided_jacobi(pivoted_cholesky(variance))
        sign = np.sign(components[np.abs(components).argmax(0), np.arange(components.shape[1])])
        return cls(n, sums, eigenvalues, components * sign, float(variance.trace()))

    def apply(self, vectors: DataFrame, most: int = 8) -> DataFrame:
        """Every usable row of ``vectors`` (vec_id, vector) with ``whitened``, up to ``most`` components in order, and ``deviation``.

        ``deviation`` is the squared distance from the mean times n squared,
        exact, or NULL where that does not fit a long.
        """
        n, sums, size = self.n, self.sums, len(self.sums)
        basis = self.components[:, :most] / np.sqrt(self.eigenvalues[:most])

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 4096):
                    some = batch.slice(at, 4096)
                    away = n * _matrix(some.column("vector"), size) - sums
                    fits = (away.astype(float) ** 2).sum(1) < 9.2e18
                    whole = (away * away).sum(1)
                    exact = [int(d) if ok else _long(sum(int(v) ** 2 for v in row)) for d, ok, row in zip(whole, fits, away)]
                    yield pa.RecordBatch.from_arrays([some.column("vec_id"), pa.array(exact, pa.int64()), pa.array(list(away / n @ basis), pa.list_(pa.float64()))],
                                                     ["vec_id", "deviation", "whitened"])

        rows = vectors.where(_whole("vector") & (F.size("vector") == size)).select(F.col("vec_id").cast("long"), "vector")
        return rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")

    def identity_error(self, whitened: DataFrame, most: int = 8) -> float:
        """How far the covariance of ``whitened`` rows is from the identity, at most in any entry."""
        k = min(most, len(self.eigenvalues))
        entry = lambda i: F.get("whitened", F.lit(i))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        found = whitened.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first()
        return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs)), default=0.0)


def _whole(vector: str) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))


def _long(value: int) -> int | None:
    return value if value < 1 << 63 else None


def whitened_components(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Fits and applies a whitening: one row per usable vector and component (from 1, by falling eigenvalue).

    Columns: vec_id, component, n, deviation, whitened, explained (the
    component's share of the total variance), identity_error (one value).
    """
    fitted = Whitening.fit(vectors)
    if fitted is None or not len(fitted.eigenvalues):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = fitted.apply(vectors, most)
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues[:most]])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error(rows, most)).alias("identity_error"))
