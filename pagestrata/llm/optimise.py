"""Optimisers for fitting small linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from pagestrata.llm.arrays import lengths_to_segment_ids

_LBFGS_HISTORY_SIZE = 10
_MAX_SWEEPS = 60


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_evaluations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS starting at zero.

    Stops after ``max_evaluations`` calls, or once a step's relative improvement is at most ``tolerance``.
    """
    params, step_size = np.zeros(size), 1.0
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_evaluations - 1):
        step = -step_size * _compute_lbfgs_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        if next_loss > loss + 1e-4 * (gradient @ step):
            step_size /= 2
            continue
        if history and loss - next_loss <= tolerance * loss:
            return params + step
        if step @ (next_gradient - gradient) > 0:
            history = [*history, (step, next_gradient - gradient)][
                -_LBFGS_HISTORY_SIZE:
            ]
        params = params + step
        loss = next_loss
        gradient = next_gradient
        step_size = 1.0
    return params


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def fit_sparse_logistic(
    columns: Sequence[np.ndarray],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft ``targets`` by coordinate descent, and return its weights and bias.

    Each column holds the indices of the rows that have that feature. Weights are constrained to be non-negative,
    so that benign text cannot cancel out a positive signal. The ``lasso`` (L1) penalty keeps the weights of
    uninformative features at zero, and the ``ridge`` (L2) penalty spreads weight across correlated features.
    """
    weights, bias = np.zeros(len(columns)), 0.0
    logits = np.zeros(len(targets))

    def newton_step(
        rows: np.ndarray | slice, penalty_grad: float, penalty_hess: float
    ) -> float:
        probs = sigmoid(logits[rows])
        row_weights = sample_weights[rows]
        grad = row_weights @ (probs - targets[rows]) + penalty_grad
        hess = row_weights @ (probs * (1 - probs)) + penalty_hess
        return min(max(-grad / hess, -1.0), 1.0)

    def iter_candidate_features() -> Iterator[int]:
        """Yield features whose weight may change, in blocks of doubling size with residuals recomputed for each."""
        for start in (2**bit - 1 for bit in range(len(columns).bit_length())):
            block = slice(start, 2 * start + 1)
            sizes = np.array([len(rows) for rows in columns[block]])
            residuals = targets - sigmoid(logits)
            row_ids = np.concatenate(columns[block])
            neg_grads = np.bincount(
                lengths_to_segment_ids(sizes),
                (sample_weights * residuals)[row_ids],
                len(sizes),
            )
            yield from start + np.flatnonzero(
                (neg_grads > lasso) | (weights[block] > 0)
            )

    for sweep in range(_MAX_SWEEPS):
        delta = newton_step(slice(None), 0.01 * bias, 0.01)
        bias, logits = bias + delta, logits + delta
        for feature in (
            iter_candidate_features() if sweep % 10 == 2 else np.flatnonzero(weights)
        ):
            penalty_grad = lasso + ridge * weights[feature]
            delta = max(
                newton_step(columns[feature], penalty_grad, ridge + 0.01),
                -weights[feature],
            )
            weights[feature] += delta
            logits[columns[feature]] += delta
    return weights, bias
