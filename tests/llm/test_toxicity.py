"""Tests for the weakly supervised toxicity classifier. All texts, including the insults, are synthetic."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from pagestrata.llm import toxicity
from pagestrata.llm.label_model import fit_label_model
from pagestrata.llm.toxicity import (
    TOXICITY_THRESHOLD,
    TrainingConfig,
    train_toxicity_model,
)
from pagestrata.llm.toxicity_tuning import compute_validation_losses
from pagestrata.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    LabelingFunction,
)


def test_labeling_functions_match_words_stems_phrases_and_patterns():
    labeling_functions = [
        LabelingFunction("word", ["Jerk"]),
        LabelingFunction("stem", ["jerk*"]),
        LabelingFunction("phrase", ["get lost"]),
        LabelingFunction("loud", pattern="!!"),
    ]
    texts = ["JERK.", "jerky", "ajerk jer", "just get", "lost", "Get, lost!!", ""]
    assert LabelingFunctionSet(labeling_functions).votes(pa.array(texts)).tolist() == [
        0b11,
        0b10,
        0,
        0,
        0,
        0b1100,
        0,
    ]


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.7], [0.05, 0.6], [0.01, 0.4], [0.03, 0.5], [0.2, 0.4]]
    )
    vote_matrix = (
        rng.random((len(true_labels), 5)) < vote_rates[:, true_labels.astype(int)].T
    )
    vote_matrix = np.column_stack(
        [
            vote_matrix,
            vote_matrix[:, 4],
            vote_matrix[:, 4],
            np.zeros(len(true_labels), bool),
        ]
    )
    patterns, counts = np.unique(vote_matrix @ (1 << np.arange(8)), return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), [0.7] * 8)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies[:7] == pytest.approx(
        [true_labels[votes].mean() for votes in vote_matrix.T[:7]], abs=0.04
    )
    assert model.correlations[4, 5] > 0.9 > 0.1 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1110000, 0b11])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def find_misclassified_ids(model, df, toxic_ids):
    return {
        row.doc_id
        for row in model.score(df).collect()
        if (row.score >= TOXICITY_THRESHOLD) != (row.doc_id in toxic_ids)
    }


def test_training_without_labels_learns_term_outside_seed_lexicons(documents, prose):
    insults = ["idiot", "pathetic", "scum", "shut up"]
    rows = [
        (
            n,
            f"{prose.text(30)} {' '.join(prose.sample(insults, 2))} {'grobnak' * (n % 3 > 0)}",
        )
        for n in range(90)
    ]
    rows += [
        (n, prose.text(30) + prose.choice(["", "", "!!!"])) for n in range(100, 700)
    ]
    model = train_toxicity_model(documents(rows))
    assert find_misclassified_ids(model, documents(rows), range(100)) == set()
    scores = dict(model.score(documents([(1, "you"), (2, "you grobnak")])).collect())
    assert scores[2] > 2 * scores[1]


def test_mines_lexicons_for_unknown_language_from_bounded_sample(
    spark, documents, prose
):
    def make_text(doc_id):
        return prose.text(40) + (
            f" {prose.choice(['zhurk', 'vólmo'])}{prose.text(1)} x"
            if doc_id % 8 == 0
            else ""
        )

    duplicate_text = prose.text(40)
    rows = [(n, make_text(n)) for n in range(1_200)] + [
        (8 * n, f"{duplicate_text} zhurka") for n in range(200, 400)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n, _ in rows if n % 3] + [
        (0, None),
        (None, 1),
        (9_999, 1),
        (8, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT")
    model = train_toxicity_model(
        documents(rows), labels_df, TrainingConfig(sample_size=600)
    )
    assert len(model.voters) > len(SEED_LABELING_FUNCTIONS)

    edge_case_rows = [
        (-1, duplicate_text),
        (-2, None),
        (-3, ""),
        (-3, ""),
        (None, "zhurk"),
        (-8, f"{prose.text(40_000)} ZHURKEN"),
    ]
    input_df = documents(rows + edge_case_rows)
    assert (
        find_misclassified_ids(model, input_df, {None, *range(-8, 4_000, 8)}) == set()
    )
    filtered_df = model.drop_toxic(documents(edge_case_rows))
    assert filtered_df.columns == input_df.columns
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == [
        "-1",
        "-2",
        "-3",
        "-3",
        "None",
    ]


def test_learns_from_long_words_and_texts_with_shared_footer_and_scores_match_weights(
    spark, documents, prose
):
    footer = prose.text(60)
    insults = ["harmless" + "x" * 50, "笨"]
    texts = [
        f"{prose.text(25)} harmless {insults[n % 2] * (n % 5 == 0)}好 {footer}"
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], "doc_id BIGINT, toxic INT"
    )
    model = train_toxicity_model(documents(enumerate(texts)), labels_df)
    assert (
        find_misclassified_ids(model, documents(enumerate(texts)), range(0, 300, 5))
        == set()
    )
    assert set(insults) <= model.weights.keys()

    def compute_reference_score(text):
        words = re.findall(r"[笨好]|[^\W_笨好]+", text.lower())
        margin = model.bias
        for term, level_weights in model.weights.items():
            term_count = sum(
                word.startswith(term[:-1]) if term[-1] == "*" else word == term
                for word in words
            )
            margin += sum(level_weights[: term_count.bit_length()])
        return 1 / (1 + math.exp(-margin))

    texts += [f"{texts[0]} {texts[5]}", "笨" * 5]
    scores = [
        row.score for row in sorted(model.score(documents(enumerate(texts))).collect())
    ]
    assert scores == pytest.approx(list(map(compute_reference_score, texts)))


def test_training_sample_drops_only_verified_duplicates(spark, documents, prose):
    footer = prose.text(200)
    duplicate_text = prose.text(300)
    texts = [f"{prose.text(40)} {footer}" for _ in range(30)] + [
        duplicate_text,
        duplicate_text,
        duplicate_text,
        f"{duplicate_text} x",
    ]
    targets_df = spark.createDataFrame(
        [(n, float(n == 31)) for n in range(34)], "doc_id BIGINT, target DOUBLE"
    )
    sample = toxicity._TrainingSample.of(documents(enumerate(texts)), targets_df, 100)
    assert sorted(row.doc_id for row in sample.rows.collect()) == list(range(32))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "plain words")]])
def test_drops_no_rows_when_corpus_has_no_training_signal(documents, rows):
    assert train_toxicity_model(documents(rows)).drop_toxic(
        documents(rows)
    ).count() == len(rows)


def test_cross_validation_prefers_stems_when_insults_have_unique_suffixes(
    spark, documents, prose
):
    rows = [
        (n, f"{prose.text(20)} {f'zhurk{n}' * (n % 4 == 0)}") for n in range(240)
    ] + [(240, None)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (240, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT")
    configs = [
        TrainingConfig(),
        TrainingConfig(lasso=1e3),
        TrainingConfig(stem_lengths=()),
    ]
    stem_loss, overregularized_loss, whole_word_loss = compute_validation_losses(
        documents(rows), labels_df, configs, folds=2
    )
    entropy = -(0.25 * math.log(0.25) + 0.75 * math.log(0.75))
    assert (
        stem_loss < 0.1 and min(overregularized_loss, whole_word_loss) > 0.95 * entropy
    )
