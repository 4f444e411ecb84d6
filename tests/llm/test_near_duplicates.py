"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from pagestrata.llm import corpus, near_duplicates
from pagestrata.llm.arrays import mix64
from pagestrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from pagestrata.llm.shingles import map_shingle_vectors
from pagestrata.llm.weighted_minhash import compute_weighted_minhash
from tests.llm import models


@pytest.fixture
def texts(prose):
    """Return texts by ID: variants of one text, a chain of small edits, copies, boilerplate and edge cases."""
    original = prose.text(300)
    footer = prose.text(60)
    chain = [prose.text(200)]
    for _ in range(25):
        chain.append(prose.edited(chain[-1], 2))
    long_text = prose.text(20_000)
    samples = (
        [original] * 20
        + [prose.edited(original, prose.randint(1, 12)) for _ in range(60)]
        + chain
    )
    samples += [f"{prose.text(prose.randint(3, 40))} {footer}" for _ in range(30)]
    samples += [
        long_text,
        prose.edited(long_text, 50),
        original.upper().replace(" ", "\n "),
        footer * 3,
    ]
    samples += [None, "", " \n", "one two", "One  two", "one", "two one"]
    return dict(zip(prose.sample(range(-500, 500), len(samples)), samples, strict=True))


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(3)
    features = mix64(np.arange(600))
    a = rng.exponential(size=600)
    for b in (a * 3, a * rng.uniform(0.7, 1.3, 600), rng.exponential(size=600)):
        collision_rate = np.mean(
            compute_weighted_minhash(features, a, 3_000)
            == compute_weighted_minhash(features[50:], b[50:], 3_000)
        )
        expected = models.weighted_jaccard(
            dict(enumerate(a)), dict(enumerate(b[50:], 50))
        )
        assert collision_rate == pytest.approx(expected, abs=0.03)


def test_shingle_weights_use_global_document_frequencies(documents, texts, monkeypatch):
    monkeypatch.setattr(corpus, "_SAMPLE_ONE_IN", 2)

    def sum_weights(vectors):
        rows = [
            {"doc_id": vector.doc_id, "total": vector.weights.sum() + vector.private}
            for vector in vectors
        ]
        return pa.Table.from_pylist(
            rows, pa.schema({"doc_id": pa.int64(), "total": pa.float64()})
        )

    schema = StructType.fromDDL("doc_id BIGINT, total DOUBLE")
    totals_df = map_shingle_vectors(
        documents(texts.items()), sum_weights, schema, 5, hot_shingle_count=20
    )
    expected = {
        doc_id: sum(vector.values())
        for doc_id, vector in models.shingle_weights(texts).items()
    }
    assert dict(totals_df.collect()) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    ("tile_shingles", "crowd"), [(500_000, 256), (3_000, 256), (3_000, 1)]
)
def test_clusters_are_connected_components_of_similar_pairs(
    documents, texts, tile_shingles, crowd
):
    clusters_df = cluster_near_duplicates(
        documents(texts.items()),
        replace(SimilarityConfig(), tile_shingles=tile_shingles, crowd=crowd),
    )
    expected = models.near_duplicate_clusters(texts)
    assert sorted(clusters_df.collect()) == sorted(
        (n, cluster_id, n != cluster_id) for n, cluster_id in expected.items()
    )
    assert 20 < len(set(expected.values())) < 80


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    documents, prose
):
    text = prose.text(200)
    other_text = prose.text(200)
    input_df = documents(
        [
            (2, text),
            (1, prose.edited(text, 1)),
            (5, other_text),
            (5, other_text),
            (None, text),
            (None, text),
        ]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "5",
        "None",
        "None",
    ]


def test_empty_input_returns_no_clusters(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_fingerprints_are_independent_of_corpus_size(documents, prose):
    def serialise_shingles(vectors):
        first_doc_shingles = [
            vector.shingles.tobytes() for vector in vectors if vector.doc_id == 1
        ]
        return pa.table({"shingles": pa.array(first_doc_shingles, pa.binary())})

    duplicates = [(1, "a b c d e f"), (2, "a b c d e f")]
    schema = StructType.fromDDL("shingles BINARY")
    small_result, large_result = (
        map_shingle_vectors(documents(rows), serialise_shingles, schema, 5).collect()
        for rows in (duplicates, [*duplicates, (3, prose.text(5_000))])
    )
    assert small_result == large_result != []


def test_detects_near_duplicates_in_text_without_spaces(documents, prose):
    text, other_text = (
        "".join(chr(0x4E00 + prose.randrange(3_000)) for _ in range(300))
        for _ in range(2)
    )
    clusters_df = cluster_near_duplicates(
        documents([(1, text), (2, f"{text[:150]}の{text[151:]}"), (3, other_text)])
    )
    assert [row.class_id for row in sorted(clusters_df.collect())] == [1, 1, 3]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate rows that each pass sends to tiled pairwise comparison."""
    counts, original_link = [], near_duplicates._link

    def spy_link(members_df, *args, **kwargs):
        counts.append(members_df.count())
        return original_link(members_df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_link", spy_link)
    return counts


def test_pages_sharing_only_a_template_are_not_compared(documents, prose, compared):
    template = prose.text(400)
    texts = {n: f"{template} own{n} {prose.text(34)}" for n in range(300)}
    vectors = models.shingle_weights(texts)
    assert 0.7 < models.weighted_jaccard(vectors[0], vectors[1]) < 0.8
    assert (
        cluster_near_duplicates(documents(texts.items()))
        .filter("is_duplicate")
        .isEmpty()
    )
    assert compared == [0, 0]


def test_duplicated_templated_pages_avoid_all_pairs_comparison(
    documents, prose, compared
):
    template = prose.text(400)
    texts = dict(
        enumerate([f"{template} own{n} {prose.text(34)}" for n in range(300)] * 2)
    )
    vectors = models.shingle_weights(texts)
    assert 0.7 < models.weighted_jaccard(vectors[0], vectors[1]) < 0.8
    clusters_df = cluster_near_duplicates(
        documents(texts.items()), SimilarityConfig(crowd=1)
    )
    assert {row.doc_id: row.class_id for row in clusters_df.collect()} == {
        n: n % 300 for n in texts
    }
    assert compared[1] == 0


def test_splitting_oversized_buckets_preserves_matches_near_threshold(
    documents, prose, compared
):
    template = prose.text(200)
    teasers = [prose.text(prose.randint(12, 40)) for _ in range(70)]
    texts = {n: " ".join([template, *prose.sample(teasers, 2)]) for n in range(160)}
    expected = models.near_duplicate_clusters(texts)
    assert 20 < len(set(expected.values())) < 155
    for bucket_limit in (1, len(texts)):
        clusters_df = cluster_near_duplicates(
            documents(texts.items()),
            SimilarityConfig(tile_shingles=9_000, crowd=bucket_limit),
        )
        assert {row.doc_id: row.class_id for row in clusters_df.collect()} == expected
    assert 0 < compared[1] < compared[3]
