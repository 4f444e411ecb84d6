"""Test phrase counting and collocation mining against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pagestrata.llm import phrase_counts, queries
from pagestrata.llm.collocations import mine_collocations, score_phrases
from pagestrata.llm.phrase_counts import PhraseCountConfig, PhraseCounts, count_phrases
from tests.expectations import assert_same_rows, rows_of
from tests.model.basics import InputTables

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def all_phrases(rows, max_words=5):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)), strict=False)
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in ngrams
                )
    return counts


def expected_collocations(rows, min_count, top=2000, percent=100):
    counts = all_phrases(rows)
    word_totals = Counter()
    max_superphrase_counts = Counter()
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    for (lang, phrase), count in counts.items():
        word_totals[lang] += count * (len(phrase) == 1)
    for (lang, phrase), count in frequent.items():
        for subphrase in {
            phrase[start:end] for start in range(5) for end in range(start + 2, 6)
        } - {phrase}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    candidates, ranks = [], Counter()
    for (lang, phrase), count in frequent.items():
        splits = [
            (k, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        score, _, left_count, right_count = min(
            (1000 * count * word_totals[lang] // (x * y), k, x, y) for k, x, y in splits
        )
        if 100 * max_superphrase_counts[lang, phrase] < percent * count:
            values = (
                lang,
                0,
                " ".join(phrase),
                count,
                left_count,
                right_count,
                word_totals[lang],
                score,
            )
            candidates.append(dict(zip(COLUMNS, values, strict=True)))
    for row in sorted(
        candidates, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
    ):
        ranks[row["lang"]] += 1
        if ranks[row["lang"]] <= top:
            yield row | {"rank": ranks[row["lang"]]}


@pytest.fixture(scope="module")
def rows():
    """Generate texts from a small vocabulary, so phrases of every length fall above and below the threshold."""
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "\U0001d400",
        "Ａ",
        "x y",
        "-",
        "new york city",
        "\x00",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\v",
        "\f",
        "\r",
        ";",
        ":",
        "!",
        "?",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(150)
    ]
    random_rows = [
        (doc_id, text, rng.choice(["en", "de", None, "und", ""]))
        for doc_id, text in enumerate(texts)
    ]
    edge_cases = [
        (None, "a b", "en"),
        (200, None, "en"),
        (201, "", "xx"),
        (202, "la " * 50_000, "it"),
    ]
    edge_cases += [(203, "..", None)]
    return [
        *random_rows,
        *random_rows[:4],
        *edge_cases,
        *[(204, "only ever in this very order", "en")] * 6,
    ]


@pytest.fixture(scope="module")
def frame(spark):
    def make_documents(rows):
        conflicting_columns = (
            f"'mine' AS {name}"
            for name in ("shard", "words", "ids", "phrase", "count", "n", "key")
        )
        df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
        return df.selectExpr("*", *conflicting_columns)

    return lambda rows: make_documents(rows).coalesce(2)


@pytest.mark.parametrize(("shards", "bits"), [(1, 20), (3, 20), (3, 9)])
def test_counts_are_exact_for_any_schedule_size(frame, rows, shards, bits):
    result = count_phrases(
        frame(rows), PhraseCountConfig(6, shards=shards, schedule_bits=bits)
    )
    expected = {key: count for key, count in all_phrases(rows).items() if count >= 6}
    phrases = rows_of(result.phrases)
    assert {
        (row["lang"], tuple(row["phrase"].split(" "))): row["count"] for row in phrases
    } == expected
    assert len(phrases) == len(expected) and result.steps <= 5 * shards


def test_check_hash_resolves_key_collisions():
    columns = {
        "key": [7, 7, 3, 7, 7],
        "check": [1, 2, 1, 1, 2],
        "count": [1, 10, 5, 2, 20],
    }
    columns["witness"] = range(5)
    merged = phrase_counts._merge_counters(
        {name: np.array(values) for name, values in columns.items()}
    )
    assert list(zip(*merged.values(), strict=True)) == [
        (3, 1, 5, 2),
        (7, 1, 3, 3),
        (7, 2, 30, 4),
    ]


def test_phrase_lengths_are_interleaved_within_a_cycle(frame):
    result = count_phrases(
        frame([(doc_id, "v w x y z", "en") for doc_id in range(200)]),
        PhraseCountConfig(5, schedule_bits=16),
    )
    assert result.steps == 4 + 4
    assert [row["count"] for row in rows_of(result.phrases)] == [200] * 15


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (7, 60)])
def test_collocations_match_brute_force(frame, rows, top, percent):
    result_df = mine_collocations(
        frame(rows), top, PhraseCountConfig(6, shards=2, schedule_bits=16), percent
    )
    assert result_df.columns == COLUMNS
    assert_same_rows(
        rows_of(result_df), expected_collocations(rows, 6, top, percent), COLUMNS
    )


def test_scoring_avoids_int64_overflow(spark):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**13 + 7
    right_count = 7 * 10**13 + 3
    total_words = 10**15 + 9
    phrases = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    counts = PhraseCounts(
        spark.createDataFrame(
            phrases, "lang STRING, phrase STRING, words INT, count BIGINT"
        ),
        spark.createDataFrame([("en", total_words)], "lang STRING, n BIGINT"),
        0,
    )
    assert score_phrases(counts).first().score == 1000 * phrase_count * total_words // (
        left_count * right_count
    )


def test_empty_input_without_lang_column_returns_no_rows(documents):
    assert (
        rows_of(mine_collocations(documents([]), counting=PhraseCountConfig(shards=1)))
        == []
    )


def test_sample_data_collocations_match_brute_force(spark, larger_sample_dir):
    texts = [
        (row["doc_id"], row["text"], row["lang"])
        for row in InputTables(larger_sample_dir)["documents"]
    ]
    actual = rows_of(queries.collocations(spark, larger_sample_dir))
    assert actual
    assert_same_rows(actual, expected_collocations(texts, 100), COLUMNS)
