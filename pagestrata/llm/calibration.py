"""Isotonic calibration: fit a non-decreasing mapping from scores to probabilities."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pagestrata.sqltext import sql

# Scores are fitted to targets of 0 and 1. They are clipped to [-1, 2] and binned at this resolution.
SCORE_BINS_PER_UNIT = 4096


class Calibration(NamedTuple):
    """Piecewise linear mapping from ascending ``scores`` to ``probabilities``, constant beyond both ends."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities).clip(0, 1)


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Fit an isotonic regression of ``target`` on ``score`` over all rows. The input must not be empty.

    Rows are aggregated by score bin in Spark, so the driver collects a bounded number of points.
    """
    bins_df = sql(
        f"""SELECT round(least(greatest(score, -1), 2) * {SCORE_BINS_PER_UNIT}) / {SCORE_BINS_PER_UNIT} AS score,
                   sum(target) AS total, count(*) AS size
            FROM $scored GROUP BY 1""",
        scored=scored_df,
    )
    return pool_adjacent_violators(sorted(bins_df.collect()))


class _IsotonicBlock(NamedTuple):
    low: float
    high: float
    total: float
    size: int


def pool_adjacent_violators(points: Iterable[tuple[float, float, int]]) -> Calibration:
    """Fit a least-squares isotonic regression to ``(score, target sum, count)`` points sorted by score."""
    blocks: list[_IsotonicBlock] = []
    for score, total, size in points:
        block = _IsotonicBlock(score, score, total, size)
        while blocks and blocks[-1].total * block.size >= block.total * blocks[-1].size:
            previous = blocks.pop()
            block = _IsotonicBlock(
                previous.low,
                block.high,
                previous.total + block.total,
                previous.size + block.size,
            )
        blocks.append(block)
    knots = {
        bound: block.total / block.size
        for block in blocks
        for bound in (block.low, block.high)
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
