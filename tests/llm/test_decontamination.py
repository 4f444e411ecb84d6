"""Test benchmark decontamination against a brute-force comparison of all windows."""

from itertools import combinations

import numpy as np
import pytest

from pagestrata.llm import decontamination
from pagestrata.llm.arrays import mix64
from pagestrata.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
    count_hits_by_item,
)
from tests.llm import models


@pytest.fixture
def items_of(spark):
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "item_id BIGINT, text STRING"
    )


@pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(16, 3), SpacedSeeds(8, 0)]
)
def test_spaced_seeds_tolerate_all_allowed_substitutions(seeds):
    word_hashes = mix64(np.arange(1, seeds.window + 1))
    for positions in combinations(range(seeds.window), seeds.substitutions):
        mutated = word_hashes.copy()
        mutated[list(positions)] = mix64(mutated[list(positions)])
        assert np.equal(
            seeds.hashes(word_hashes, seeds.window), seeds.hashes(mutated, seeds.window)
        ).any()


@pytest.mark.parametrize("filter_bits", [29, 6])
def test_finds_overlaps_regardless_of_filter_saturation(
    documents, items_of, prose, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    items = [prose.text(count) for count in (7, 8, 10, 13, 14, 30, 60)]
    corpus = [
        f"{prose.text(5)} {prose.edited(item, num_edits)} {prose.text(num_edits)}"
        for item in items
        for num_edits in range(6)
    ]
    item_words = items[3].split()
    corpus += [
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
        items[5].replace("a", "A").replace(" ", ",\n"),
        None,
        "",
    ]
    corpus += [f"{prose.text(30_000)} {items[4]}", prose.text(500)]
    texts = dict(enumerate(corpus))
    actual = flag_contamination(
        documents(texts.items()), items_of([*items, items[5], None, ""])
    ).collect()
    expected = models.overlap_words(texts, items)
    assert {row.doc_id: row.overlap_words for row in actual} == expected
    assert all(
        row.contaminated == bool(row.overlap_words) == bool(row.item_ids)
        for row in actual
    )
    assert {item_id for row in actual for item_id in row.item_ids} == {
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    }
    clean_df = drop_contaminated(documents(texts.items()), items_of(items))
    assert {row.doc_id for row in clean_df.collect()} == {
        doc_id for doc_id in texts if not expected[doc_id]
    }


def test_overlap_reports_position_and_closest_item(documents, items_of, prose):
    item = prose.text(13)
    overlaps_df = find_benchmark_overlaps(
        documents([(4, f"one, two: {item}")]), items_of([prose.edited(item, 1), item])
    )
    assert overlaps_df.collect() == [(4, 2, 13, 1, 0)]


def test_reports_all_matching_items_including_duplicates_and_near_duplicates(
    documents, items_of, prose
):
    item = prose.text(13)
    items = [
        item,
        item,
        prose.edited(item, 2),
        f"{prose.text(9)} {item}",
        prose.edited(item, 3),
    ]
    flagged_df = flag_contamination(documents([(4, item)]), items_of(items))
    assert flagged_df.collect() == [(4, True, 13, [0, 1, 2, 3])]


def test_short_items_require_full_exact_match(documents, items_of, prose):
    item = prose.text(7)
    texts = [
        f"one {item} two",
        prose.edited(item, 1),
        item.rsplit(" ", 1)[0],
        "a Quokka!",
        "quokkas",
    ]
    docs_df = documents(enumerate(texts))
    items_df = items_of([item, "quokka", "?!"])
    contaminated_df = flag_contamination(docs_df, items_df).filter("contaminated")
    assert sorted(contaminated_df.collect()) == [(0, True, 7, [0]), (3, True, 1, [1])]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items_df).collect()
    ) == [1, 2, 4]


def test_common_short_item_is_counted_and_can_be_excluded_by_min_item_words(
    documents, items_of, prose
):
    item = prose.text(5)
    docs_df = documents(enumerate(["yes, yes", "the answer is yes", item]))
    items_df = items_of(["Yes.", item])
    assert sorted(count_hits_by_item(docs_df, items_df).collect()) == [
        (0, 1, 2),
        (1, 5, 1),
    ]
    assert sorted(
        row.doc_id
        for row in drop_contaminated(docs_df, items_df, min_item_words=4).collect()
    ) == [0, 1]


def test_finds_item_in_text_without_spaces(documents, items_of, prose):
    text = "".join(chr(0x4E00 + prose.randrange(3_000)) for _ in range(300))
    flagged_df = flag_contamination(
        documents([(1, text), (2, text[::-1])]), items_of([text[100:160]])
    )
    assert sorted(flagged_df.collect()) == [(1, True, 60, [0]), (2, False, 0, [])]


def test_templated_benchmark_avoids_pair_explosion(
    documents, items_of, prose, monkeypatch
):
    prefix, suffix = prose.text(12), prose.text(12)
    pair_dfs = []
    original_verified = decontamination._CandidateWindows._verified

    def spy_verified(*args, **kwargs):
        pair_dfs.append(original_verified(*args, **kwargs))
        return pair_dfs[-1]

    monkeypatch.setattr(decontamination._CandidateWindows, "_verified", spy_verified)
    docs_df = documents(
        [(-1, prefix[:30]), *((i, f"{prefix} doc{i} {suffix}") for i in range(200))]
    )
    clean_df = drop_contaminated(
        docs_df, items_of(f"{prefix} item{i} {suffix}" for i in range(200))
    )
    assert [row.doc_id for row in clean_df.collect()] == [-1]
    assert sum(df.count() for df in pair_dfs) <= 200 * 13 * 6


def test_drop_contaminated_preserves_columns_duplicates_and_null_ids(
    documents, items_of, prose
):
    item = prose.text(20)
    docs_df = documents(
        [(1, item), (1, item), (2, "clean"), (2, "clean"), (None, item)]
    )
    clean_df = drop_contaminated(docs_df, items_of([item]))
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in clean_df.collect()) == ["2", "2", "None"]


def test_handles_empty_inputs(documents, items_of, prose):
    assert flag_contamination(documents([]), items_of([prose.text(20)])).collect() == []
    assert flag_contamination(
        documents([(1, prose.text(20))]), items_of([])
    ).collect() == [(1, False, 0, [])]
