"""Score documents for toxicity using weak supervision.

1. Lexicon and pattern labeling functions vote on every document. If ground-truth labels are available,
   additional lexicons are mined from them to cover languages and slang that the configured functions miss.
2. A label model estimates the accuracies and correlations of the labeling functions from the votes on
   the full corpus, and assigns each document a probabilistic label.
3. A linear classifier over words and stems is trained on those labels. It generalizes to terms that no
   labeling function covers, and is the only model used for scoring, which requires only the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod

from pagestrata.llm.arrays import (
    to_list_column,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from pagestrata.llm.corpus import (
    sample_by_hash,
    iter_bounded_batches,
    select_texts,
    exclude_doc_ids,
)
from pagestrata.llm.label_model import (
    MAX_LABELING_FUNCTIONS,
    LabelModel,
    fit_label_model,
)
from pagestrata.llm.optimise import fit_sparse_logistic, sigmoid
from pagestrata.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    TermMatcher,
    LabelingFunction,
)
from pagestrata.llm.words import (
    WORD_SEPARATOR_PATTERN,
    CJK_CHAR_PATTERN,
    hash_words,
    hash_word_windows,
)
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.partitions import repartition_small_input
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import empty_frame, sql, with_columns

TOXICITY_THRESHOLD = 0.3

# Each term has one binary feature per threshold, set when its count in the text reaches that threshold.
_TERM_COUNT_THRESHOLDS = np.array([1, 2, 4])
# Jaccard similarity of five-word shingles at which sampled texts of the same class are near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_SAMPLE_PARTITIONS = 64
# Minimum precision (toxic fraction of a term's documents) for lexicon terms and classifier terms, respectively.
_MIN_CUE_PRECISION = 0.8
_MIN_TERM_PRECISION = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Labeling functions and hyperparameters for training.

    Lexicon mining uses at most ``sample_size`` labeled documents, and the classifier at most as many weakly
    labeled ones, with up to half from each class. Candidate terms are all sampled words and their prefixes
    of ``stem_lengths`` characters. Use :mod:`.toxicity_tuning` to compare configurations on your own labels.
    """

    voters: Sequence[LabelingFunction] = SEED_LABELING_FUNCTIONS
    mined_voters: int = 10
    sample_size: int = 16_000
    lasso: float = 0.5
    ridge: float = 3.0
    stem_lengths: Sequence[int] = range(3, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the labeling functions and label model used to train it.

    ``weights`` maps each term to the amounts its first, second and fourth occurrences add to ``bias``.
    """

    weights: dict[str, list[float]]
    bias: float
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for each row. Empty input returns no rows.

        Texts are never truncated. Null and empty texts get the lowest score.
        """
        matcher = TermMatcher(list(self.weights))
        weights = np.ravel(list(self.weights.values()))
        bias = self.bias

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_batches(batches):
                text_indices, feature_indices = _extract_features(
                    matcher, batch["text"]
                )
                margins = bias + np.bincount(
                    text_indices, weights[feature_indices], len(batch)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(margins)}
                )

        return select_texts(documents).mapInArrow(
            score_batches, "doc_id BIGINT, score DOUBLE"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns.

        Rows that share a ``doc_id`` are all dropped if any is toxic. Rows with a null ``doc_id`` are kept.
        """
        toxic_ids_df = (
            self.score(documents).filter(f"score >= {threshold}").select("doc_id")
        )
        return exclude_doc_ids(documents, materialize(toxic_ids_df))


@dataclass(frozen=True)
class WeakExamples:
    """A weakly labeled training set. ``columns`` holds the nonzero row indices of each feature of ``terms``."""

    terms: Sequence[str]
    columns: Sequence[np.ndarray]
    targets: np.ndarray
    importance: np.ndarray
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    def fit(self, lasso: float, ridge: float) -> ToxicityModel:
        """Fit the classifier with the given L1 and L2 penalties. L1 performs feature selection over all terms."""
        weights, bias = fit_sparse_logistic(
            self.columns, self.targets, self.importance, lasso, ridge
        )
        weights_by_term = zip(
            self.terms,
            weights.reshape(-1, len(_TERM_COUNT_THRESHOLDS)).tolist(),
            strict=True,
        )
        selected_weights = {
            term: term_weights
            for term, term_weights in weights_by_term
            if any(term_weights)
        }
        return ToxicityModel(selected_weights, bias, self.voters, self.label_model)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a classifier on the documents and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Null labels are treated as unknown, and conflicting labels resolve to toxic. Rows with a null ``doc_id``
    contribute to the label model but are never sampled. Extra columns are ignored.
    """
    return build_weak_examples(documents, labels, config).fit(
        config.lasso, config.ridge
    )


def labels_to_targets(labels: DataFrame) -> DataFrame:
    """Return one ``target`` per labeled ``doc_id``, taking the maximum of its non-null labels."""
    return sql(
        """SELECT doc_id, max(CAST(toxic AS DOUBLE)) AS target FROM $labels
           WHERE toxic IS NOT NULL GROUP BY doc_id""",
        labels=labels.select("doc_id", "toxic"),
    )


def build_weak_examples(
    documents: DataFrame, labels: DataFrame | None, config: TrainingConfig
) -> WeakExamples:
    """Build the weakly labeled training set, which does not depend on the regularization penalties.

    This covers every step of :func:`train_toxicity_model` that scans the corpus.
    """
    if len(config.voters) + config.mined_voters > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there may be at most {MAX_LABELING_FUNCTIONS} voters, mined ones included"
        )
    spark = documents.sparkSession
    if labels is None:
        labels = empty_frame(spark, "doc_id BIGINT, toxic INT")
    matched_labels_df = lookup_join(
        labels.select("doc_id", "toxic"), documents.select("doc_id"), ["doc_id"], "semi"
    )
    targets_df = materialize(labels_to_targets(matched_labels_df))
    labeling_functions = [
        *config.voters,
        *_mine_labeling_functions(
            _TrainingSample.of(documents, targets_df, config.sample_size), config
        ),
    ]

    votes_df = materialize(
        lookup_join(
            _apply_labeling_functions(documents, labeling_functions),
            targets_df,
            ["doc_id"],
        )
    )
    vote_counts = votes_df.groupBy("votes", "target").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("target", "ascending")])
    patterns, counts, targets = (
        vote_counts[name].to_numpy() for name in ("votes", "count", "target")
    )
    label_model = fit_label_model(
        patterns, counts, targets, [lf.trust for lf in labeling_functions]
    )

    patterns = np.unique(patterns)
    posteriors_df = spark.createDataFrame(
        pa.table({"votes": patterns, "posterior": label_model.posterior(patterns)})
    )
    weak_labels_df = with_columns(
        votes_df.join(broadcast(posteriors_df), "votes"),
        target="coalesce(target, posterior)",
    )
    sample = _TrainingSample.of(documents, weak_labels_df, config.sample_size)
    return WeakExamples(
        *_build_design_matrix(sample, config), labeling_functions, label_model
    )


@dataclass(frozen=True)
class _TrainingSample:
    """A stratified sample of ``doc_id``, ``text``, ``target`` and an ``importance`` weight for the sampling bias.

    Near-duplicates are removed; otherwise their rare words would appear to predict the label perfectly.
    """

    rows: DataFrame
    base_rate: float

    @classmethod
    def of(
        cls, documents: DataFrame, targets_df: DataFrame, sample_size: int
    ) -> _TrainingSample:
        targets_df = targets_df.filter("doc_id IS NOT NULL").select("doc_id", "target")
        max_per_class = max(sample_size // 2, 1)
        toxic_count, clean_count = targets_df.selectExpr(
            "count_if(target >= 0.5)", "count_if(target < 0.5)"
        ).first()
        clean_importance = max(clean_count / max_per_class, 1) / max(
            toxic_count / max_per_class, 1
        )
        ids_df = sample_by_hash(
            targets_df.filter("target >= 0.5"), "doc_id", max_per_class, toxic_count
        ).union(
            sample_by_hash(
                targets_df.filter("target < 0.5"), "doc_id", max_per_class, clean_count
            )
        )
        ids_df = with_columns(
            ids_df, importance=f"IF(target < 0.5, {clean_importance:e}, 1D)"
        )
        unique_ids_df = broadcast(materialize(ids_df.dropDuplicates(["doc_id"])))
        sampled_df = select_texts(documents).join(unique_ids_df, "doc_id")
        minhash_df = sampled_df.mapInArrow(
            _add_minhash_signatures,
            sampled_df.withColumn("signature", expr("0L")).schema,
        )
        buckets = minhash_df.groupBy(pmod("signature", lit(_SAMPLE_PARTITIONS)))
        deduplicated_df, metrics = materialize_with_metrics(
            buckets.applyInArrow(_drop_near_duplicates, minhash_df.schema),
            rate="sum(importance * target) / sum(importance)",
        )
        return cls(deduplicated_df, min(max(metrics["rate"] or 0.0, 1e-6), 1 - 1e-6))

    def terms(self, stem_lengths: Sequence[int]) -> DataFrame:
        """Explode each document into one row per distinct word and stem."""
        split_expr = f"split(regexp_replace(text, {CJK_CHAR_PATTERN}, ' $0 '), {WORD_SEPARATOR_PATTERN})"
        words_expr = f"array_remove(array_distinct(transform({split_expr}, word -> lower(word))), '')"
        stem_exprs = "".join(
            f", transform(filter(words, word -> length(word) >= {n}), word -> concat(left(word, {n}), '*'))"
            for n in stem_lengths
        )
        words_df = repartition_small_input(self.rows).selectExpr(
            "doc_id", "target", "importance", f"{words_expr} AS words"
        )
        return words_df.selectExpr(
            "* EXCEPT (words)",
            f"explode(array_distinct(concat(words{stem_exprs}))) AS term",
        )

    def telling_terms(
        self, stem_lengths: Sequence[int], min_precision: float
    ) -> DataFrame:
        """Return terms with precision above the base rate and at least ``min_precision``.

        The ``evidence`` column holds each term's log-likelihood ratio.
        """
        base_rate = f"{self.base_rate:e}"
        return sql(
            f"""SELECT term, mass * (share * ln(share / {base_rate})
                                     + (1 - share) * ln(greatest(1 - share, 1e-9) / (1 - {base_rate}))) AS evidence
                FROM (SELECT term, round(sum(importance), 6) AS mass,
                             round(sum(importance * target) / sum(importance), 6) AS share
                      FROM $terms GROUP BY term HAVING count(*) > 1)
                WHERE share > {base_rate} AND share >= {min_precision}""",
            terms=self.terms(stem_lengths),
        )


def _iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words = hash_words(texts)
    for word_hashes in np.split(words.hashes, lengths_to_offsets(words.counts)[1:-1]):
        yield np.unique(
            mix64(
                hash_word_windows(
                    word_hashes,
                    min(len(word_hashes), 5),
                    range(min(len(word_hashes), 5)),
                )
            )
        )


def _add_minhash_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append each text's minimum shingle hash as ``signature``, which near-duplicates are likely to share."""
    for batch in iter_bounded_batches(batches):
        min_hashes = [shingles[0] for shingles in _iter_shingle_sets(batch["text"])]
        yield batch.append_column(
            "signature", pa.array(np.array(min_hashes).view(np.int64))
        )


def _drop_near_duplicates(rows: pa.Table) -> pa.Table:
    """Drop near-duplicates of the first row, by ``doc_id``, with the same signature and class."""
    rows = rows.sort_by("doc_id")
    representatives = {}
    keep_mask = []
    for batch in iter_bounded_batches(rows.to_batches()):
        for target, shingles in zip(
            batch["target"].to_pylist(), _iter_shingle_sets(batch["text"]), strict=True
        ):
            representative = representatives.setdefault(
                (shingles[0], target >= 0.5), shingles
            )
            overlap = (
                0
                if representative is shingles
                else len(np.intersect1d(representative, shingles, assume_unique=True))
            )
            keep_mask.append(
                overlap
                < _NEAR_DUPLICATE_THRESHOLD
                * (len(representative) + len(shingles) - overlap)
            )
    return rows.filter(keep_mask)


def _extract_features(
    matcher: TermMatcher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text index and feature index for all active features, ordered by text."""
    text_indices, term_indices, term_counts = matcher.matches(texts)
    match_indices, threshold_indices = np.nonzero(
        term_counts[:, None] >= _TERM_COUNT_THRESHOLDS
    )
    return (
        text_indices[match_indices],
        term_indices[match_indices] * len(_TERM_COUNT_THRESHOLDS) + threshold_indices,
    )


def _mine_labeling_functions(
    sample: _TrainingSample, config: TrainingConfig
) -> list[LabelingFunction]:
    """Build lexicon labeling functions from the high-precision terms most predictive of toxicity in a labeled sample.

    Each toxic document contributes only its top-scoring term, which excludes terms that are precise by chance.
    """
    candidates_df = materialize(
        sample.telling_terms(config.stem_lengths, _MIN_CUE_PRECISION)
    )
    top_terms_df = sql(
        """SELECT cue.term FROM (SELECT max(struct(evidence, term)) AS cue FROM $found GROUP BY doc_id)
           GROUP BY cue HAVING count(*) > 1 ORDER BY cue DESC""",
        found=lookup_join(
            sample.terms(config.stem_lengths).filter("target = 1"),
            candidates_df,
            ["term"],
            "inner",
        ),
    )
    terms = [row.term for row in top_terms_df.collect()]
    num_lexicons = config.mined_voters
    return [
        LabelingFunction(f"mined_{i + 1}", tuple(terms[i::num_lexicons]))
        for i in range(min(num_lexicons, len(terms)))
    ]


def _apply_labeling_functions(
    documents: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> DataFrame:
    function_set = LabelingFunctionSet(labeling_functions)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "votes": function_set.votes(batch["text"])}
            )

    return select_texts(documents).mapInArrow(
        compute_votes, "doc_id BIGINT, votes BIGINT"
    )


def _build_design_matrix(
    sample: _TrainingSample, config: TrainingConfig
) -> tuple[list[str], list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the ``terms``, ``columns``, ``targets`` and ``importance`` fields of :class:`WeakExamples`.

    Only occurrences of the candidate terms are collected to the driver, not the texts.
    """
    candidates = sample.telling_terms(
        config.stem_lengths, _MIN_TERM_PRECISION
    ).toArrow()
    terms = candidates.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()
    matcher = TermMatcher(terms)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            text_indices, feature_indices = _extract_features(matcher, batch["text"])
            feature_lists = to_list_column(
                feature_indices.astype(np.int32),
                np.bincount(text_indices, minlength=len(batch)),
            )
            yield batch.select(["doc_id", "target", "importance"]).append_column(
                "features", feature_lists
            )

    schema = "doc_id BIGINT, target DOUBLE, importance DOUBLE, features ARRAY<INT>"
    features_df = sample.rows.mapInArrow(featurize_batches, schema).dropDuplicates(
        ["doc_id"]
    )
    matrix = features_df.toArrow().sort_by("doc_id")
    feature_lists = matrix["features"].combine_chunks()
    feature_indices = feature_lists.flatten().to_numpy()
    row_indices = lengths_to_segment_ids(feature_lists.value_lengths().to_numpy())
    feature_counts = np.bincount(
        feature_indices, minlength=len(terms) * len(_TERM_COUNT_THRESHOLDS)
    )
    columns = np.split(
        row_indices[np.argsort(feature_indices, kind="stable")],
        np.cumsum(feature_counts),
    )[:-1]
    return terms, columns, matrix["target"].to_numpy(), matrix["importance"].to_numpy()
