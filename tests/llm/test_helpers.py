"""Tests for word hashing, packed blocks, connected components and the optimisers."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagestrata.llm.arrays import KeyIndex, iter_bounded_slices, mix64
from pagestrata.llm.blocks import BLOCK_SCHEMA, BlockFormat
from pagestrata.llm.components import connected_components
from pagestrata.llm.optimise import fit_sparse_logistic, minimise_lbfgs, sigmoid
from pagestrata.llm.words import hash_words
from tests.llm import models


def assert_hashes_identify_words(texts):
    result = hash_words(pa.array(texts, pa.string()), stems=[2])
    words = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert result.counts.tolist() == [len(doc_words) for doc_words in words]
    for hashes, length in ((result.hashes, None), (result.stems[2], 2)):
        terms = [word[:length] for doc_words in words for word in doc_words]
        assert (
            len(set(zip(terms, hashes, strict=True)))
            == len(set(terms))
            == len(set(hashes))
        )


@settings(deadline=None)
@given(st.lists(st.text("abAÉé9 _,\n\xa0😀—")))
def test_hashes_are_equal_iff_words_are_equal(texts):
    assert_hashes_identify_words(texts)


def test_chunked_hashing_does_not_split_words(prose):
    assert_hashes_identify_words(
        [",".join(prose.words(40_000)), "", prose.text(20_000)]
    )
    long_words = [
        "a" * size + suffix
        for size in (65_535, 65_536, 131_072, 200_000)
        for suffix in ("", "a", "b")
    ]
    assert_hashes_identify_words([" ".join(long_words), *long_words])


def test_each_ideograph_and_kana_is_a_word():
    result = hash_words(
        pa.array(["x中文カな。y\U00020001z", "x 中 文 カ な y \U00020001 z"])
    )
    assert (
        result.counts.tolist() == [8, 8]
        and result.hashes[:8].tolist() == result.hashes[8:].tolist()
    )


def test_slices_are_bounded_but_never_empty():
    assert list(iter_bounded_slices(np.array([2, 2, 9, 0, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_key_index_matches_only_indexed_keys():
    hashes = mix64(np.arange(300_000))
    positions, key_indices = KeyIndex(np.sort(hashes[::7])).find(hashes)
    assert positions.tolist() == list(range(0, 300_000, 7))
    assert (np.sort(hashes[::7])[key_indices] == hashes[::7]).all()
    assert len(KeyIndex(hashes[:0]).find(hashes)[0]) == 0


def test_multi_stage_shuffle_routes_records_to_correct_bucket(spark):
    block_format = BlockFormat({"value": np.int64}, buckets=23, text_width=2, fan_out=3)

    def pack(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield block_format.pack(
                {
                    "value": values,
                    "text": np.stack([values, -values], 1).astype(np.uint8),
                },
                values % 23,
            )

    def unpack(key, rows):
        records = block_format.unpack(rows)
        assert (records["text"][:, 0] == records["value"] % 256).all()
        return pa.table(
            {"bucket": [key[0].as_py()], "values": [sorted(records["value"].tolist())]}
        )

    grouped = block_format.grouped(
        spark.range(-500, 500).mapInArrow(pack, BLOCK_SCHEMA)
    )
    actual = grouped.applyInArrow(
        unpack, "bucket BIGINT, values ARRAY<BIGINT>"
    ).collect()
    assert sorted(actual) == [
        (bucket, [n for n in range(-500, 500) if n % 23 == bucket])
        for bucket in range(23)
    ]


def test_connected_components_merges_chain_star_and_random_edges_across_partitions(
    spark,
):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 900)]
    )
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(120)
    ]
    rng.shuffle(edges)
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT"), 60
        ).collect()
    )
    expected = models.components({node for edge in edges for node in edge}, edges)
    assert models.components(labels, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_lbfgs_minimises_ill_conditioned_quadratic():
    scales = np.array([100.0, 1.0, 0.05])
    centre = np.array([1.0, -2.0, 3.0])
    solution = minimise_lbfgs(
        lambda x: (1 + scales @ (x - centre) ** 2, 2 * scales * (x - centre)),
        3,
        80,
        1e-14,
    )
    assert solution == pytest.approx(centre, abs=1e-3)


def test_sparse_logistic_regression_zeroes_redundant_features():
    targets = (np.arange(400) < 100).astype(float)
    columns = [np.arange(100), np.arange(30), np.arange(0, 400, 2), np.arange(0)]
    weights, bias = fit_sparse_logistic(
        columns, targets, np.ones(400), lasso=1.0, ridge=0.0
    )
    assert weights[1:].tolist() == [0, 0, 0]
    assert sigmoid(np.array([bias, bias + weights[0]])) == pytest.approx(
        [0, 1], abs=0.02
    )
