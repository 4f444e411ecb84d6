"""Tests for substring deduplication, checked against a brute-force sliding-window search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagestrata.llm import corpus, repeats
from pagestrata.llm.repeats import remove_duplicate_substrings
from pagestrata.llm.suffix_sort import sort_suffixes
from tests.llm import models

GROUPS = st.lists(
    st.lists(st.text("ab", min_size=7, max_size=7), min_size=1, max_size=40), max_size=5
)


@settings(deadline=None)
@given(GROUPS, st.sampled_from([(), (1,), (0,)]))
def test_suffix_sort_recovers_from_hash_collisions(groups, colliding_bases):
    texts = [text for group in groups for text in group]
    rows = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, 7)
    order, lcp_lengths = sort_suffixes(
        rows, np.array([len(group) for group in groups], np.int64), colliding_bases
    )
    assert sorted(order) == list(range(len(texts)))
    assert [texts[row] for row in order] == [
        text for group in groups for text in sorted(group)
    ]
    assert lcp_lengths.tolist() == [
        max(n for n in range(8) if text[:n] == previous[:n]) if previous else -1
        for group in map(sorted, groups)
        for previous, text in zip([None, *group], group, strict=False)
    ]


@pytest.fixture
def rows(prose):
    passages = [prose.text(count) for count in (6, 9, 10, 12, 40, 300)]
    texts = [
        " ".join(prose.choice([*passages, prose.text(8)]) for _ in range(5))
        for _ in range(60)
    ]
    texts += ["".join(prose.choices("ab", weights=[12, 1], k=300)) for _ in range(12)]
    texts += [passages[-1]] * 30 + [prose.edited(passages[-1], 6) for _ in range(10)]
    texts += [
        None,
        "",
        "a" * 49,
        "a" * 50,
        "a" * 400,
        "\0" * 70,
        "\0" * 60 + "😀" * 30,
        "😀" * 40,
    ]
    long_text = prose.text(30_000)
    texts += [long_text, prose.edited(long_text, 500), long_text[:30], long_text[30:60]]
    base_rows = list(
        zip(prose.sample(range(-200, 200), len(texts)), texts, strict=True)
    )
    repeated_text = prose.text(30)
    return [
        *base_rows,
        base_rows[3],
        (500, repeated_text + repeated_text),
        (500, repeated_text),
        (2**62, repeated_text),
        (None, long_text[:99]),
    ]


def assert_matches_reference(result_df, rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        models.remove_repeated_substrings(encoded, min_length), key=repr
    )


@pytest.mark.parametrize("length", [50, 17])
def test_removes_exactly_the_bytes_of_previously_seen_windows(documents, rows, length):
    assert_matches_reference(
        remove_duplicate_substrings(documents(rows), length), rows, length
    )


def test_hot_anchors_and_chunked_bucket_reads_do_not_affect_results(
    documents, rows, monkeypatch
):
    monkeypatch.setattr(corpus, "_SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(repeats, "_CONTEXTS_PER_BUCKET", 300)
    monkeypatch.setattr(repeats, "bucket_count", lambda records, per_bucket: 7)
    assert_matches_reference(
        remove_duplicate_substrings(documents(rows), hot_anchor_count=4), rows, 50
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_duplicate_substrings(documents([])).collect() == []


def test_rejects_min_length_too_short_for_an_anchor(documents):
    with pytest.raises(ValueError, match="min_length"):
        remove_duplicate_substrings(documents([]), 8)
