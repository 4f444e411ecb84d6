"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, "Random features for large-scale kernel machines", 2007) approximate
a Gaussian kernel. Training then reduces to a system of normal equations whose size is independent of the
number of labels, and which can be accumulated per partition.

The equations are aggregated by fold, so holding out a fold is a subtraction and one pass over the labels gives
the cross-validation error for every bandwidth and penalty. The same folds give each labelled document an
out-of-fold score, and isotonic regression calibrates those scores into probabilities.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.llm.calibration import Calibration, fit_calibration
from pagestrata.llm.corpus import exclude_doc_ids
from pagestrata.llm.sums import tree_sum
from pagestrata.llm.text_statistics import (
    STATISTIC_COLUMNS,
    compute_document_statistics,
)
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.sqltext import sql

QUALITY_THRESHOLD = 0.3

_NEUTRAL_CALIBRATION = Calibration(np.zeros(1), np.full(1, 0.5))
_LABELS_PER_TASK = 1 << 16
# Floor on the standard deviation, so that scaling does not over-amplify near-constant statistics.
_MIN_STDDEV = 0.01


@dataclass(frozen=True)
class KernelConfig:
    """The number of random ``features`` and the hyperparameter grid to cross-validate over ``folds`` folds.

    A bandwidth is the Gaussian kernel's width, in corpus-wide standard deviations of the statistics.
    """

    features: int = 256
    bandwidths: Sequence[float] = (3.0, 6.0, 12.0)
    penalties: Sequence[float] = (1e-3, 1e-2, 1e-1, 1.0, 10.0)
    folds: int = 5
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to feature vectors whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample ``num_features`` features, half cosines and half sines, given one length scale per statistic."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), num_features // 2)
        )
        return cls(centre, samples / length_scales[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(phases.shape[1])

    def design(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build the design matrix for a batch of statistics: the features, then an intercept column of ones."""
        statistics = np.column_stack(
            [batch[name].to_numpy() for name in STATISTIC_COLUMNS]
        )
        return np.column_stack([self(statistics), np.ones(len(batch))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for the random ``features`` and the intercept, with the selected hyperparameters."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration
    bandwidth: float
    penalty: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

        Every row is scored regardless of its id, and identical texts get the same score. Texts are never
        truncated, null text is treated as empty, extra columns are ignored, and empty input returns no rows.
        """
        return self.score_statistics(compute_document_statistics(documents))

    def score_statistics(self, statistics: DataFrame) -> DataFrame:
        """Like :meth:`score`, but takes the output of :func:`.text_statistics.compute_document_statistics`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = self.calibration(self.features.design(batch) @ self.weights)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores.round(9)}
                )

        return statistics.mapInArrow(score_batches, "doc_id BIGINT, score DOUBLE")

    def drop_poor(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter out documents that score below ``threshold``, preserving all columns.

        Rows that share an id are dropped together, and rows with a null id are kept.
        """
        low_quality_ids = (
            self.score(documents).filter(f"score < {threshold}").select("doc_id")
        )
        return exclude_doc_ids(documents, materialize(low_quality_ids))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: KernelConfig = KernelConfig()
) -> QualityModel:
    """Train a model on the document texts and ``labels``, which has ``doc_id`` and ``quality`` (0 or 1)."""
    return train_from_statistics(
        materialize(compute_document_statistics(documents)), labels, config
    )


def train_from_statistics(
    statistics: DataFrame, labels: DataFrame, config: KernelConfig = KernelConfig()
) -> QualityModel:
    """Like :func:`train_quality_model`, but takes a materialised table of document statistics.

    Every labelled row is used, including duplicates. Null labels are ignored, and multiple labels for a document
    are averaged. If all labels are one class, every text gets that score; with no labels, every text gets 0.5.
    """
    moment_exprs = (
        f"coalesce({agg}({name}), 0)"
        for agg in ("avg", "stddev_pop")
        for name in STATISTIC_COLUMNS
    )
    mean, stddev = np.reshape(
        statistics.selectExpr(*moment_exprs).first(), (2, -1)
    ).round(6)
    feature_maps = [
        FourierFeatures.draw(
            mean, bandwidth * stddev.clip(_MIN_STDDEV), config.features, config.seed
        )
        for bandwidth in config.bandwidths
    ]
    examples, num_examples = materialize_with_count(
        _build_training_examples(statistics, labels, config.folds)
    )
    if not num_examples:
        num_weights = 2 * feature_maps[0].frequencies.shape[1] + 1
        hyperparams = config.bandwidths[0], config.penalties[0]
        return QualityModel(
            feature_maps[0], np.zeros(num_weights), _NEUTRAL_CALIBRATION, *hyperparams
        )

    examples = examples.coalesce(math.ceil(num_examples / _LABELS_PER_TASK))
    equations = _compute_normal_equations(examples, feature_maps, config.folds)
    best_index, penalty = min(
        itertools.product(range(len(feature_maps)), config.penalties),
        key=lambda params: round(
            _compute_validation_error(equations[params[0]], params[1]) / num_examples, 9
        ),
    )
    oof_scores = _score_out_of_fold(
        examples,
        feature_maps[best_index],
        _fit_fold_weights(equations[best_index], penalty),
    )
    weights = _solve_ridge(equations[best_index].sum(axis=0), penalty)
    return QualityModel(
        feature_maps[best_index],
        weights,
        fit_calibration(oof_scores),
        config.bandwidths[best_index],
        penalty,
    )


def _build_training_examples(
    statistics: DataFrame, labels: DataFrame, num_folds: int
) -> DataFrame:
    """Return the labelled rows with ``target`` and ``fold``. Duplicates share a fold to prevent leakage."""
    targets = sql(
        """SELECT CAST(doc_id AS BIGINT) AS doc_id, avg(CAST(quality AS DOUBLE)) AS target
           FROM $labels WHERE quality IS NOT NULL GROUP BY 1""",
        labels=labels.select("doc_id", "quality"),
    )
    fold_expr = f"pmod(xxhash64({', '.join(STATISTIC_COLUMNS)}), {num_folds}) AS fold"
    return lookup_join(statistics, targets, ["doc_id"], "inner").selectExpr(
        *STATISTIC_COLUMNS, "target", fold_expr
    )


def _compute_normal_equations(
    examples: DataFrame, feature_maps: Sequence[FourierFeatures], num_folds: int
) -> np.ndarray:
    """Compute the Gram matrix of the design matrix augmented with the target, per feature map and fold."""
    size = 2 * feature_maps[0].frequencies.shape[1] + 2
    shape = (len(feature_maps), num_folds, size, size)

    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        gram_matrices = np.empty(shape)
        for (map_index, feature_map), fold in itertools.product(
            enumerate(feature_maps), range(num_folds)
        ):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            augmented = np.column_stack(
                [feature_map.design(fold_batch), fold_batch["target"].to_numpy()]
            )
            gram_matrices[map_index, fold] = augmented.T @ augmented
        return gram_matrices

    return tree_sum(examples, compute_gram_matrices, shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights. A tiny intercept penalty keeps the system solvable when there are no rows."""
    penalties = np.append(np.full(len(equations) - 2, penalty), 1e-9)
    return np.linalg.solve(equations[:-1, :-1] + np.diag(penalties), equations[:-1, -1])


def _fit_fold_weights(fold_equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.array(
        [
            _solve_ridge(train_equations, penalty)
            for train_equations in fold_equations.sum(axis=0) - fold_equations
        ]
    )


def _compute_validation_error(fold_equations: np.ndarray, penalty: float) -> float:
    """Compute the total out-of-fold squared error directly from each fold's Gram matrix."""
    residual_coeffs = np.column_stack(
        [_fit_fold_weights(fold_equations, penalty), np.full(len(fold_equations), -1.0)]
    )
    return float(
        np.einsum("fi,fij,fj->", residual_coeffs, fold_equations, residual_coeffs)
    )


def _score_out_of_fold(
    examples: DataFrame, feature_map: FourierFeatures, fold_weights: np.ndarray
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum(
                "ij,ij->i",
                feature_map.design(batch),
                fold_weights[batch["fold"].to_numpy()],
            )
            yield pa.record_batch({"score": scores, "target": batch["target"]})

    return examples.mapInArrow(score_batches, "score DOUBLE, target DOUBLE")
