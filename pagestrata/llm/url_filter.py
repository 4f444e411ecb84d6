"""URL filtering with allow/block rules, falling back to a trained classifier when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and the path. Features, loss,
gradient and scores are all computed in Spark SQL, and classification requires no shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pagestrata.llm.optimise import minimise_lbfgs
from pagestrata.scratch import materialize_with_count
from pagestrata.sqltext import let, quote, sql, struct, with_columns

NGRAM_SIZES = (3, 4, 5, 6)
DIMENSIONS = 1 << 14

_EXAMPLES_PER_TASK = 20_000


class Rule(NamedTuple):
    """An allow/block rule matching a lowercase ``host``, including subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram hash bucket, followed by the bias."""

    weights: np.ndarray


def train_url_model(
    examples: DataFrame,
    num_features: int = DIMENSIONS,
    ridge: float = 1e-6,
    max_passes: int = 40,
) -> UrlModel:
    """Train the model on rows of ``url`` and a boolean ``blocked`` label, skipping unlabelled rows.

    Runs at most ``max_passes`` aggregations, each collecting a gradient of size ``num_features + 1``.
    Duplicate rows are counted each time. With no examples, every score is 0.5 and nothing is blocked.
    """
    labelled_df = _add_host_and_path(examples.filter("blocked IS NOT NULL"))
    train_df = labelled_df.selectExpr(
        f"{_hash_ngram_features(num_features)} AS features",
        "CAST(blocked AS INT) AS label",
    )
    train_df, count = materialize_with_count(train_df)
    train_df = train_df.coalesce(count // _EXAMPLES_PER_TASK + 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums_df = sql(
            f"""SELECT feature, sum(slope) AS slope, sum(loss) AS loss
                FROM (SELECT features, (1 / (1 + exp(-margin)) - label) / sqrt(size(features)) AS slope,
                             greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin AS loss
                      FROM $margins)
                LATERAL VIEW explode(features) AS feature GROUP BY feature""",
            margins=_add_margin(train_df, weights),
        )
        gradient, losses = np.zeros((2, num_features + 1))
        for feature, partial, loss in sums_df.collect():
            gradient[feature], losses[feature] = partial, loss
        # The bias feature occurs exactly once per example, so its row holds the total loss.
        return (
            losses[-1] / count + ridge / 2 * (weights @ weights),
            gradient / count + ridge * weights,
        )

    return UrlModel(
        minimise_lbfgs(objective, num_features + 1, max_passes, 1e-4)
        if count
        else np.zeros(num_features + 1)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding or replacing ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, URLs
    scoring above ``threshold`` are blocked. The host follows the first ``://`` and has its ASCII letters
    lowercased; the path excludes the query and fragment. Both are empty if the URL is null or has no ``://``.
    URLs are never truncated, rows are classified independently, and empty input returns no rows.
    """
    when_clauses = " ".join(
        f"WHEN endswith(concat('.', host), {quote('.' + rule.host)}) "
        f"AND startswith(path, {quote(rule.path)}) "
        f"THEN {struct({'name': quote(rule.host + rule.path), 'verdict': quote(rule.verdict)})}"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    rule_expr = (
        f"(CASE {when_clauses} END)"
        if rules
        else "CAST(NULL AS STRUCT<name: STRING, verdict: STRING>)"
    )
    with_rule_df = with_columns(
        _add_host_and_path(pages.drop("block_score")), rule=rule_expr, verdict="NULL"
    )
    features_df = with_rule_df.selectExpr(
        "struct(*) AS page",
        f"{_hash_ngram_features(len(model.weights) - 1)} AS features",
    )
    scored_df = _add_margin(features_df, model.weights).selectExpr(
        "page.*", "1 / (1 + exp(-margin)) AS block_score"
    )
    prediction_expr = f"IF(block_score > {threshold}, 'block', 'allow')"
    return with_columns(
        scored_df,
        rule="rule.name",
        verdict=f"coalesce(rule.verdict, {prediction_expr})",
    )


def _add_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    return with_columns(
        df,
        host=f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')",
        path=path,
    )


def _hash_ngram_features(num_features: int) -> str:
    """Build a SQL expression for the distinct hashed n-grams of ``host`` and ``path``, plus the bias feature.

    Separators are normalised to dots so that n-grams can distinguish a whole word from a suffix.
    """
    column_exprs = []
    for column in ("host", "path"):
        ngram_exprs = []
        for size in NGRAM_SIZES:
            chars = ", ".join(f"letters[first + {offset}]" for offset in range(size))
            feature = f"pmod(hash('{column}', {chars}), {num_features})"
            ngram_exprs.append(
                f"transform(slice(letters, {size}, size(letters)), (last, first) -> {feature})"
            )
        normalised = f"concat('.', translate(lower({column}), '-_/', '...'), '.')"
        column_exprs.append(
            let(
                "letters",
                f"split({normalised}, '')",
                f"concat({', '.join(ngram_exprs)})",
            )
        )
    return f"array_distinct(concat({', '.join(column_exprs)}, array({num_features})))"


def _add_margin(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``margin``, the dot product of the weights and the L2-normalised binary ``features``."""
    # Pass the weights as a subquery on an inline table, since a literal would bloat every query plan.
    return sql(
        f"""SELECT * EXCEPT (weights),
                   aggregate(features, 0D, (total, feature) -> total + weights[feature])
                       / sqrt(size(features)) AS margin
            FROM (SELECT *, (VALUES (from_json('{json.dumps(weights.tolist())}', 'ARRAY<DOUBLE>'))) AS weights
                  FROM $rows)""",
        rows=df,
    )
