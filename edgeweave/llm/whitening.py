"""Whitening vectors: rotate and scale them so that their parts are uncorrelated and vary alike.

The components are the eigenvectors of the covariance matrix. Tasks add up the
matrix over all vectors; what reaches the driver has the size of one matrix,
whatever the number of vectors. There it is taken apart by spectral division:
the polar factor of the matrix less a shift has eigenvalue 1 for every
eigenvalue above the shift and -1 for every one below, which gives the projector
onto either side. Each side is a smaller matrix of its own, divided again until
nothing is left to divide. The polar factor comes from the QR-based dynamically
weighted Halley iteration (Nakatsukasa and Higham, "Stable and Efficient Spectral
Divide and Conquer Algorithms", SIAM J. Sci. Comput. 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix, by weighted Halley steps that need QR only."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the least singular value of any matrix that is regular in double precision.
    low = EPS
    for _ in range(30):
        rest = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = np.sqrt(1 + rest)
        p = root + np.sqrt(8 - 4 * rest + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        moved = np.linalg.norm(new - x)
        x = new
        if moved < 1e-10 and 1 - low < 1e-10:
            break
    return x


def divide(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below ``shift``."""
    projector = (np.eye(len(a)) + polar_factor(a - shift * np.eye(len(a)))) / 2
    above = int(round(np.trace(projector)))
    # The projector's columns of greatest length after one another span its range; a second pass cleans it.
    order = np.argsort(-np.diag(projector), kind="stable")
    basis, _ = np.linalg.qr(projector[:, order], mode="complete")
    basis, _ = np.linalg.qr(np.hstack([projector @ basis[:, :above], basis[:, above:]]))
    return basis[:, :above], basis[:, above:]


def eigenvectors(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    off = a - np.diag(np.diag(a))
    if n == 1 or np.linalg.norm(off) <= 4 * EPS * scale:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(n)[:, order]
    # The mean lies between the least and the greatest eigenvalue. Others are tried where one falls on a shift.
    middle, spread = np.trace(a) / n, np.sqrt(max(np.trace(a @ a) / n - (np.trace(a) / n) ** 2, 0))
    best = None
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        above, below = divide(a, middle + step * spread)
        if above.shape[1] and below.shape[1]:
            error = np.linalg.norm(below.T @ a @ above)
            if best is None or error < best[0]:
                best = error, above, below
            if error <= 8 * n * EPS * scale:
                break
    if best is None:
        raise ArithmeticError("the matrix could not be divided")
    values, vectors = zip(*[(e, basis @ v) for basis in best[1:] for e, v in [eigenvectors(symmetric(basis.T @ a @ basis), scale)]])
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors: their sums, eigenvalues and components (columns), and the total variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    @property
    def matrix(self) -> np.ndarray:
        """Takes a centred vector to its whitened parts."""
        return self.components / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """True for a vector that is not null, not empty and holds only finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Each batch's vectors as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def added(vectors: DataFrame, size: int, part, number: str) -> np.ndarray:
    """The sum of ``part(matrix)`` over all batches: tasks add up their own, Spark the tasks'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for m in matrices(batches, size):
            total = total + part(m)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = vectors.mapInArrow(run, f"part array<{number}>").select(F.posexplode("part").alias("place", "x"))
    return np.array([r.x for r in parts.groupBy("place").agg(F.sum("x").alias("x")).orderBy("place").collect()])


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n) of vectors of one length, centred before they are multiplied.

    Sums of whole numbers are exact. The driver gets one matrix, whatever the number of vectors.
    """
    own = vectors.select(column)
    size = own.select(F.size(column).alias("size")).first()
    if size is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    whole = own.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind, number = (np.int64, "long") if whole else (np.float64, "double")
    found = added(own, size.size, lambda m: np.append(m.sum(0, dtype=kind), kind(len(m))), number)
    n, sums = int(found[-1]), found[:-1]
    mean = sums / n
    gram = added(own, size.size, lambda m: (m - mean).T @ (m - mean), "double")
    return n, sums, symmetric(gram.reshape(size.size, size.size) / n)


def fit(vectors: DataFrame, column: str, components: int, least: float = 1e-12) -> Whitening:
    """Learn from all vectors in ``column`` how to whiten them to at most so many components, greatest variance first.

    Every vector must be ``usable`` and of the same length. Components whose share of the variance is
    below ``least`` are left out, for rounding would drown them: equal vectors give none.
    """
    n, sums, matrix = covariance(vectors, column)
    total = float(np.trace(matrix))
    if total <= 0:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    values, found = eigenvectors(matrix)
    keep = np.flatnonzero(values > least * total)[:components]
    return Whitening(n, sums, values[keep], found[:, keep], total)


def whitened(vector: str | Column, how: Whitening) -> Column:
    """The whitened parts of a vector that is ``usable`` and of the length learnt from, as array<double>."""
    mean, matrix = how.sums / max(how.n, 1), how.matrix

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = (batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean) @ matrix
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.ravel()))

    return F.arrow_udf(run, "array<double>")(vector)
