"""Tests for the permutation index, checked against exact nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pagestrata.llm.neighbours import build_index
from pagestrata.llm.permutations import IndexShard, find_nearest_pivots, l2_normalise
from tests.llm import models


@pytest.fixture
def embeddings(spark):
    def create_df(rows):
        df = spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
        return df.selectExpr(
            "*", "'mine' AS vector", "'mine' AS shard", "'mine' AS score"
        )

    return create_df


def test_recall_is_high_on_random_vectors_and_full_rerank_is_exact(embeddings):
    vectors = dict(
        enumerate(np.random.default_rng(4).normal(size=(6_000, 64)).tolist())
    )
    input_df = embeddings(vectors.items())
    index = build_index(input_df)
    queries_df = input_df.filter("vec_id % 50 = 0")
    expected = list(models.nearest(vectors, range(0, 6_000, 50), 5))
    approximate = index.search(queries_df, 5, block_size=50).collect()
    assert index.shards == 2 and len(approximate) == len(expected)
    assert len(
        {(row.query_id, row.vec_id) for row in approximate}
        & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    exact = sorted(index.search(queries_df, 5, rerank_share=1).collect())
    assert [row[:3] for row in exact] == [row[:3] for row in expected]
    assert [row.score for row in exact] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize(("pivots", "prefix"), [(1, 1), (40, 7), (300, 280)])
def test_footrule_distance_is_sum_of_absolute_rank_differences(pivots, prefix):
    vectors = np.random.default_rng(8).normal(size=(320, 6))
    table = pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    shard = IndexShard.unpack(pa.table(IndexShard.of(table, pivots, prefix).packed()))
    unit_pivots = l2_normalise(vectors[shard.pivots])
    ranks = np.minimum(
        np.argsort(np.argsort(-vectors @ unit_pivots.T, axis=1), axis=1), prefix
    )
    actual = list(
        shard.footrules(find_nearest_pivots(vectors[:30], unit_pivots, prefix))
    )
    assert np.array_equal(actual, np.abs(ranks[:30, None] - ranks).sum(axis=2))


def test_ties_among_many_identical_vectors_are_broken_by_smallest_id(embeddings):
    rng = np.random.default_rng(5)
    input_df = embeddings(
        (n, [1.0, 2.0, 0.3] if n % 3 == 0 else rng.normal(size=3).tolist())
        for n in range(1_500)
    )
    result_df = build_index(input_df, shard_size=600).search(
        input_df.filter("vec_id IN (6, 900)"), 3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 3, 9, 0, 3, 6]


def test_invalid_vectors_are_ignored(embeddings):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [1e-300, 1e-300]),
        (12, [-1.0, 0.0]),
        (12, [-1.0, 0.0]),
    ]
    input_df = embeddings(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    )
    actual = sorted(
        build_index(input_df).search(input_df.filter("vec_id <= 10"), 5).collect()
    )
    assert actual == [(10, 1, 11, pytest.approx(0.5**0.5)), (10, 2, 12, -1.0)]


def test_search_only_matches_vectors_of_same_dimension(embeddings):
    rng = np.random.default_rng(6)
    vectors = {
        n: rng.normal(size=3 if n % 4 == 0 else 4).tolist() for n in range(28)
    } | {99: [1.0]}
    input_df = embeddings(vectors.items())
    actual = build_index(input_df).search(input_df, 5).collect()
    groups = (
        {n: vector for n, vector in vectors.items() if len(vector) == dim}
        for dim in (3, 4)
    )
    expected = [row[:3] for group in groups for row in models.nearest(group, group, 5)]
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_query_probes_few_cells_for_clustered_vectors(embeddings):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(60, 24)).repeat(100, axis=0) + 0.3 * rng.normal(
        size=(6_000, 24)
    )
    vectors = dict(enumerate(points.tolist()))
    input_df = embeddings(vectors.items())
    index = build_index(input_df, pivot_count=64, prefix=16, shard_size=100)
    assert index.probe_share <= 0.1
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(input_df.filter("vec_id % 50 = 0"), 5).collect()
    }
    expected = {
        (row[0], row[2]) for row in models.nearest(vectors, range(0, 6_000, 50), 5)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_empty_index_returns_no_results(embeddings):
    assert (
        build_index(embeddings([])).search(embeddings([(1, [1.0])]), 5).collect() == []
    )
