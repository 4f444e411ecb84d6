"""Compute the leading eigenpairs of a covariance matrix by contour integration.

FEAST (Polizzi, "Density-matrix-based algorithm for solving eigenvalue problems", 2009) integrates the
resolvent along a circle around an interval. This projects a block of vectors onto the eigenvectors whose
eigenvalues lie in the interval, and Rayleigh-Ritz extracts them. Intervals are independent, so each runs as
its own Spark task. The inertia of the shifted matrix gives the number of eigenvalues in an interval, and the
task must find exactly that many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pagestrata.llm.arrays import to_list_column, runs

QUADRATURE_NODES = 16
EIGENVALUES_PER_INTERVAL = 8
# Eigenvalues below roughly this fraction of the trace are mostly rounding error and are treated as zero.
ZERO_TOLERANCE = 1e-11

_MAX_ITERATIONS = 20
# The quadrature damps eigenvalues beyond this many radii from the centre by at least seven orders of magnitude.
_NEARBY_RADIUS_FACTOR = 1.5
# Eigenvalues clustered within this fraction of the matrix norm stay in one interval, regardless of their number.
_CLUSTER_TOLERANCE = 1e-6


class SpectralInterval(NamedTuple):
    """An interval with ``count`` eigenvalues. ``nearby`` also counts those just outside, to size the subspace."""

    low: float
    high: float
    count: int
    nearby: int


class InertiaCounter:
    """Count eigenvalues by Sylvester's law of inertia: ``A - sI = LDL'`` has one positive pivot for each above ``s``.

    The matrix is first tridiagonalised by Householder reflections, so counting is stable and takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self._diagonal = []
        self._couplings = [0.0]
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(reflector @ reflector)
            if self._couplings[-1]:
                reflector[0] += math.copysign(
                    math.sqrt(self._couplings[-1]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                update = 2 * submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues above each shift."""
        min_pivot = np.finfo(float).tiny * max(1.0, *self._couplings)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for diagonal_entry, coupling in zip(
            self._diagonal, self._couplings, strict=False
        ):
            pivots = diagonal_entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Return the number of eigenvalues between ``low`` and ``high``."""
        return int(np.subtract(*self.above(np.array([low, high]))))

    def gap(self, low: float, high: float) -> float:
        """Return a point between ``low`` and ``high`` that is well separated from every eigenvalue."""
        grid = np.linspace(low, high, 4 * self.between(low, high) + 4)
        starts, lengths = runs(self.above(grid))
        return float(grid[starts[lengths.argmax()] :][: lengths.max()].mean())


def compute_leading_eigenpairs(
    spark: SparkSession,
    covariance: np.ndarray,
    count: int,
    max_per_interval: int = EIGENVALUES_PER_INTERVAL,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest nonzero eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis.
    """
    dim, trace = len(covariance), np.trace(covariance)
    if not trace > 0 or count < 1:
        return np.empty(0), np.empty((0, dim))
    intervals = partition_spectrum(covariance / trace, count, max_per_interval)
    broadcast_matrix = spark.sparkContext.broadcast(covariance / trace)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = compute_interval_eigenpairs(
                broadcast_matrix.value, intervals[interval_id]
            )
            vector_column = to_list_column(vectors.T.ravel(), np.full(len(values), dim))
            yield pa.record_batch({"value": values, "vector": vector_column})

    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = interval_ids.mapInArrow(
        solve_intervals, "value DOUBLE, vector ARRAY<DOUBLE>"
    ).toArrow()
    broadcast_matrix.destroy()
    eigenpairs = eigenpairs.sort_by([("value", "descending")])[:count]
    vectors = (
        eigenpairs["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return eigenpairs["value"].to_numpy() * trace, vectors * signs[:, None]


def partition_spectrum(
    matrix: np.ndarray, count: int, max_per_interval: int
) -> list[SpectralInterval]:
    """Return intervals covering at least the ``count`` largest nonzero eigenvalues, in descending order."""
    inertia = InertiaCounter(matrix)
    norm = np.linalg.norm(matrix)
    zero_threshold = ZERO_TOLERANCE * np.trace(matrix)
    intervals = []
    pending = [(inertia.gap(zero_threshold, 2 * zero_threshold), 1.1 * norm)]
    while pending and sum(interval.count for interval in intervals) < count:
        low, high = pending.pop()
        num_inside = inertia.between(low, high)
        centre = (low + high) / 2
        radius = (high - low) / 2
        if num_inside > max_per_interval and radius > _CLUSTER_TOLERANCE * norm:
            split_point = inertia.gap(centre - radius / 2, centre + radius / 2)
            pending += [(low, split_point), (split_point, high)]
        elif num_inside:
            num_nearby = inertia.between(
                centre - _NEARBY_RADIUS_FACTOR * radius,
                centre + _NEARBY_RADIUS_FACTOR * radius,
            )
            intervals.append(SpectralInterval(low, high, num_inside, num_nearby))
    return intervals


def compute_interval_eigenpairs(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval's eigenvalues and their eigenvectors as columns. Raise unless all are found."""
    dim = len(matrix)
    tolerance = 8 * np.finfo(float).eps * math.sqrt(dim) * np.linalg.norm(matrix)
    block = np.random.default_rng(0).standard_normal(
        (dim, min(interval.nearby + 2, dim))
    )
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(_apply_spectral_projector(matrix, block, interval)).Q
        values, reduced_vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ reduced_vectors
        converged = np.linalg.norm(matrix @ block - block * values, axis=0) <= tolerance
        accepted = converged & (interval.low < values) & (values <= interval.high)
        if accepted.sum() == interval.count:
            return values[accepted], block[:, accepted]
    raise ArithmeticError(f"found {accepted.sum()} eigenvalues in {interval}")


def _apply_spectral_projector(
    matrix: np.ndarray, block: np.ndarray, interval: SpectralInterval
) -> np.ndarray:
    """Project ``block`` by Gauss-Legendre quadrature over the upper semicircle; the lower is its conjugate."""
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    projection = np.zeros_like(block)
    for node, weight in zip(
        *np.polynomial.legendre.leggauss(QUADRATURE_NODES), strict=True
    ):
        offset = radius * np.exp(0.5j * np.pi * (1 + node))
        solution = np.linalg.solve(
            (centre + offset) * np.eye(len(matrix)) - matrix, block
        )
        projection += weight / 2 * (offset * solution).real
    return projection
