"""A generative label model that turns noisy labeling function (LF) votes into probabilistic labels.

The true label is latent, and each LF fires at a rate that depends on it. To avoid double-counting LFs
that are correlated beyond what the label explains, each may also depend on one other LF; these
dependencies form a Chow-Liu forest. The rates and forest are fitted by expectation maximisation on
the counts of distinct vote patterns. Known labels anchor the fit but are optional.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pagestrata.llm.optimise import sigmoid

# Vote patterns are collected to the driver, so their number must be bounded.
MAX_LABELING_FUNCTIONS = 20
MIN_CORRELATION = 0.3

_MAX_ITERATIONS = 500
_NO_VOTE_PRIOR = 0.02
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[label, lf, parent_fired]`` is the probability that an LF fires. ``parents`` is -1 for an
    independent LF. ``accuracies`` holds how often each LF is correct when it fires, and
    ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        votes = _unpack_vote_patterns(patterns, len(self.parents))
        log_odds = np.full(len(patterns), np.log(self.prior / (1 - self.prior)))
        for lf_index, parent_fired in enumerate(
            _get_parent_votes(votes, self.parents).T
        ):
            rates = self.rates[:, lf_index, parent_fired.astype(int)]
            likelihoods = np.where(votes[:, lf_index], rates, 1 - rates)
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_accuracies: Sequence[float],
) -> LabelModel:
    """Fit the model to document ``counts`` per vote pattern and label. Unknown labels are NaN.

    ``initial_accuracies`` initialises the fit. Labelled documents, if any, are upweighted so that unlabelled
    documents never outweigh them in total, which keeps the latent class aligned with the labels.
    """
    votes = _unpack_vote_patterns(patterns, len(initial_accuracies))
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if 0 < weights[is_labelled].sum() < weights[~is_labelled].sum():
        weights[is_labelled] *= weights[~is_labelled].sum() / weights[is_labelled].sum()
    posteriors = 1 - (1 - _NO_VOTE_PRIOR) * np.exp(
        votes @ np.log1p(-np.minimum(initial_accuracies, 0.99))
    )
    posteriors = np.where(is_labelled, labels, posteriors)
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(
            votes, np.stack([weights * (1 - posteriors), weights * posteriors])
        )
        prev_posteriors = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(patterns))
        if weights @ np.abs(posteriors - prev_posteriors) <= 1e-6 * weights.sum():
            break
    return model


def _run_m_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Return the maximum-likelihood model given each pattern's expected document counts for labels 0 and 1."""
    class_totals = expected_counts.sum(axis=1)
    vote_counts = expected_counts @ votes
    scatter = sum(
        (votes.T * weights) @ votes
        - np.outer(class_votes, class_votes) / max(total, 1e-9)
        for weights, class_votes, total in zip(
            expected_counts, vote_counts, class_totals, strict=True
        )
    )
    scale = np.sqrt(np.diag(scatter).clip(0) + 1)
    correlations = scatter / np.outer(scale, scale)
    parents = _build_max_spanning_forest(np.abs(correlations))

    # Smooth in proportion to the class priors, so an LF that never fires is uninformative.
    class_priors = (class_totals + _SMOOTHING) / (class_totals.sum() + 2 * _SMOOTHING)
    pseudocounts = _SMOOTHING * class_priors[:, None]
    parent_votes = _get_parent_votes(votes, parents)
    rates = [
        (expected_counts @ (votes & parent_mask) + pseudocounts)
        / (expected_counts @ parent_mask + 2 * pseudocounts)
        for parent_mask in (~parent_votes, parent_votes)
    ]
    accuracies = (vote_counts[1] + pseudocounts[1]) / (
        vote_counts.sum(axis=0) + _SMOOTHING
    )
    return LabelModel(
        class_priors[1], parents, np.stack(rates, axis=2), accuracies, correlations
    )


def _build_max_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of the edges above ``MIN_CORRELATION``."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), MIN_CORRELATION)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents


def _unpack_vote_patterns(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(num_lfs) & 1).astype(bool)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)
