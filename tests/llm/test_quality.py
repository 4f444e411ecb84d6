"""Tests for document statistics, kernel ridge regression and score calibration."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pagestrata.llm import queries
from pagestrata.llm.calibration import pool_adjacent_violators
from pagestrata.llm.quality import (
    FourierFeatures,
    KernelConfig,
    train_from_statistics,
    train_quality_model,
)
from pagestrata.llm.sums import tree_sum
from pagestrata.llm.text_statistics import (
    STATISTIC_COLUMNS,
    compute_document_statistics,
)
from tests.expectations import rows_of
from tests.model.basics import InputTables

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def expected_statistics(text):
    words = re.findall(r"[^\W_]+", text)
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    lowercase_words = [word.lower() for word in words]

    def ratio(count, items):
        return count / max(len(items), 1)

    def duplicate_ratio(items):
        return ratio(len(items) - len(set(items)), items)

    return {
        "log_characters": math.log1p(len(text)),
        "share_of_capitals": ratio(sum(map(str.isupper, text)), text),
        "share_of_digits": ratio(sum(map(str.isdigit, text)), text),
        "share_of_spacing": ratio(sum(map(str.isspace, text)), text),
        "log_word_length": math.log1p(ratio(sum(map(len, words)), words)),
        "short_words": ratio(sum(len(word) <= 3 for word in words), words),
        "capitalised_words": ratio(sum(word[0].isupper() for word in words), words),
        "log_sentence_length": math.log1p(
            ratio(len(words), re.findall(r"[^\W_][.!?]", text))
        ),
        "log_line_length": math.log1p(ratio(sum(map(len, lines)), lines)),
        "finished_lines": ratio(sum(line[-1] in ".!?" for line in lines), lines),
        "repeated_lines": duplicate_ratio(lines),
        "commonest_word": ratio(
            max(Counter(lowercase_words).values(), default=0), words
        ),
        "repeated_words": duplicate_ratio(lowercase_words),
        "repeated_pairs": duplicate_ratio(
            [tuple(lowercase_words[n : n + 2]) for n in range(len(words) - 1)]
        ),
        "repeated_passages": duplicate_ratio(
            [tuple(lowercase_words[n : n + 5]) for n in range(len(words) - 4)]
        ),
    }


@pytest.fixture
def corpus(prose):
    """Return synthetic texts, with every third one corrupted: all caps, symbol-heavy or one repeated word."""
    corruptions = (
        lambda words: "!! ".join(words).upper(),
        lambda words: "### ".join(words),
        lambda words: " ".join(words[:1] * len(words)),
    )
    word_lists = [prose.words(prose.randint(30, 200)) for _ in range(360)]
    return [
        (n, " ".join(words) + "." if n % 3 else corruptions[n % 9 // 3](words))
        for n, words in enumerate(word_lists)
    ]


def test_statistics_match_reference_implementation(documents, prose):
    texts = [
        None,
        "",
        " \n",
        "One.",
        "A b. A b.\nA b. A b.\n\n 42 É!",
        "a b c d e " * 9,
        prose.text(60_000),
    ]
    actual = rows_of(compute_document_statistics(documents(enumerate(texts))))
    assert len(actual) == len(texts)
    for row in actual:
        expected = expected_statistics(texts[row["doc_id"]] or "")
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-6
        )
        assert texts[row["doc_id"]] or not any(row[name] for name in STATISTIC_COLUMNS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    bandwidths = np.array([1.0, 2.0, 3.0, 4.0])
    features = FourierFeatures.draw(np.ones(4), bandwidths, 20_000, 0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_calibration_matches_min_max_formula(seed):
    rng = np.random.default_rng(seed)
    scores = np.sort(rng.random(25))
    sizes = rng.integers(1, 5, 25)
    totals = rng.binomial(sizes, scores)
    expected = [
        max(
            min(totals[a : b + 1].sum() / sizes[a : b + 1].sum() for b in range(n, 25))
            for a in range(n + 1)
        )
        for n in range(25)
    ]
    assert pool_adjacent_violators(zip(scores, totals, sizes, strict=True))(
        scores
    ) == pytest.approx(expected)


def test_tree_sum_aggregates_across_partitions(spark):
    def sum_and_count(batch):
        return np.array([batch["id"].to_numpy().sum(), len(batch)])

    assert tree_sum(
        spark.range(1000, numPartitions=7), sum_and_count, (2,), fan_in=2
    ).tolist() == [499_500, 1000]
    assert tree_sum(spark.range(0), sum_and_count, (2,)).tolist() == [0, 0]


def test_weights_match_direct_ridge_solution(spark, documents, corpus):
    statistics = (
        compute_document_statistics(documents(corpus)).toArrow().sort_by("doc_id")
    )
    targets = [int(n % 3 > 0) for n, _ in corpus]
    labels_df = spark.createDataFrame(list(enumerate(targets)), LABELS_SCHEMA)
    model = train_from_statistics(
        spark.createDataFrame(statistics), labels_df, KernelConfig(features=64)
    )
    design_matrix = model.features.design(pa.concat_batches(statistics.to_batches()))
    augmented_matrix = np.vstack(
        [design_matrix, math.sqrt(model.penalty) * np.eye(65)[:64]]
    )
    assert model.weights == pytest.approx(
        np.linalg.lstsq(augmented_matrix, targets + [0] * 64)[0], abs=1e-5
    )


def test_classifies_unseen_texts_despite_edge_case_rows(
    spark, documents, corpus, prose
):
    train_labels = [(n, int(n % 3 > 0)) for n in range(240)]
    labels_df = spark.createDataFrame(
        [*train_labels, *train_labels[:5], (1, None), (None, 0), (9999, 0)],
        LABELS_SCHEMA,
    )
    edge_cases = [
        (None, corpus[0][1]),
        (400, None),
        (401, ""),
        corpus[301],
        (402, prose.text(100_000)),
    ]
    input_df = documents(corpus + edge_cases)
    model = train_quality_model(
        input_df, labels_df.selectExpr("*", "1 AS target", "2 AS fold")
    )
    scored_rows = rows_of(model.score(input_df))
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(corpus + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.3) == (n % 3 > 0) for n in range(240, 360))
    assert (scores[400], scores[None]) == (scores[401], scores[0])
    filtered_df = model.drop_poor(input_df)
    assert filtered_df.columns == input_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in scores if n is None or scores[n] >= 0.3
    }


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(
    spark, documents, corpus, known, score
):
    model = train_quality_model(
        documents(corpus[:9]), spark.createDataFrame(known, LABELS_SCHEMA)
    )
    assert {row["score"] for row in rows_of(model.score(documents(corpus[:9])))} == {
        score
    }


def test_empty_input_returns_no_scores(spark, documents):
    model = train_quality_model(
        documents([]), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert rows_of(model.score(documents([]))) == []


def test_predicts_held_out_labels(spark, larger_sample_dir):
    data = InputTables(larger_sample_dir)
    scored_rows = rows_of(queries.quality_scores(spark, larger_sample_dir))
    labels = {row["doc_id"]: row["quality"] for row in data["labels"]}
    assert len(scored_rows) == len(data["documents"])
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored_rows)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
