"""Tune the toxicity classifier's hyperparameters with k-fold cross-validation.

Pass only training labels, so that the held-out labels remain an unbiased test set.

    candidates = [TrainingConfig(lasso=lasso) for lasso in (0.25, 0.5, 1.0)]
    best = candidates[np.argmin(compute_validation_losses(documents, labels, candidates))]
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from pagestrata.llm.corpus import select_texts
from pagestrata.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    labels_to_targets,
    build_weak_examples,
)
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize_with_count
from pagestrata.session import map_in_parallel
from pagestrata.sqltext import with_columns


def compute_validation_losses(
    documents: DataFrame,
    labels: DataFrame,
    candidates: Sequence[TrainingConfig],
    folds: int = 3,
) -> np.ndarray:
    """Return the mean out-of-fold log loss of each candidate configuration.

    Identical texts are assigned to the same fold to prevent label leakage. Consecutive candidates that differ
    only in their penalties share all corpus scans. If there are no labeled documents, every loss is zero.
    """
    labeled_df = lookup_join(
        select_texts(documents), labels_to_targets(labels), ["doc_id"], "inner"
    )
    labeled_df, labeled_count = materialize_with_count(
        with_columns(
            labeled_df.dropDuplicates(["doc_id"]), fold=f"pmod(xxhash64(text), {folds})"
        )
    )

    def compute_fold_losses(fold: int) -> list[float]:
        train_labels_df = labeled_df.filter(f"fold != {fold}").selectExpr(
            "doc_id", "target AS toxic"
        )
        losses, previous_config = [], None
        for candidate in candidates:
            if (base_config := replace(candidate, lasso=0, ridge=0)) != previous_config:
                previous_config = base_config
                examples = build_weak_examples(documents, train_labels_df, base_config)
            model = examples.fit(candidate.lasso, candidate.ridge)
            losses.append(
                _compute_total_log_loss(model, labeled_df.filter(f"fold = {fold}"))
            )
        return losses

    losses_by_fold = map_in_parallel(
        documents.sparkSession, compute_fold_losses, range(folds)
    )
    return np.sum(list(losses_by_fold.values()), axis=0) / max(labeled_count, 1)


def _compute_total_log_loss(model: ToxicityModel, labeled_df: DataFrame) -> float:
    scored_df = model.score(labeled_df).join(
        labeled_df.select("doc_id", "target"), "doc_id"
    )
    return scored_df.selectExpr(
        "coalesce(sum(-ln(greatest(1 - abs(target - score), 1e-12))), 0)"
    ).first()[0]
