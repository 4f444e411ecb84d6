"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import numpy as np
import pytest

from pagestrata.llm.queries import URL_RULES
from pagestrata.llm.url_examples import generate_seed_examples
from pagestrata.llm.url_filter import UrlModel, classify_urls, train_url_model

BLOCK_ALL_MODEL = UrlModel(np.ones(9))


@pytest.fixture
def urls(spark):
    return lambda *url_values: spark.createDataFrame(
        [(url, "mine", "mine") for url in url_values],
        "url STRING, host STRING, features STRING",
    )


def test_longest_matching_rule_applies_with_model_as_fallback(urls):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://net/fr/://com/": ("net", "/fr/://com/", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://ÉX.com:80/\n😀": ("Éx.com:80", "/\n😀", None, "block"),
        "http://a.org/"
        + "long/" * 40_000: ("a.org", "/" + "long/" * 40_000, None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = classify_urls(urls(*expected, None), BLOCK_ALL_MODEL, URL_RULES)
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [row.features for row in rows] == ["mine"] * (len(expected) + 1)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_model_is_accurate_on_held_out_and_unseen_urls(spark, urls):
    examples_df = generate_seed_examples(spark)
    holdout_condition = "pmod(hash(parse_url(url, 'HOST')), 4) = 0"
    model = train_url_model(examples_df.filter(f"NOT {holdout_condition}"))
    classified_df = classify_urls(examples_df.filter(holdout_condition), model)
    accuracy_by_label = dict(
        classified_df.selectExpr("blocked", "int(blocked = (verdict = 'block'))")
        .groupBy("blocked")
        .avg()
        .collect()
    )
    assert min(accuracy_by_label[True], accuracy_by_label[False]) > 0.9
    unseen_df = urls(
        "http://luckycasino.invalid/a",
        "http://buy-viagra.invalid/",
        "http://lindqvist.invalid/cv",
        None,
    )
    assert [row.verdict for row in classify_urls(unseen_df, model).collect()] == [
        "block",
        "block",
        "allow",
        "allow",
    ]


def test_seed_model_allows_benign_urls_containing_blocked_keywords(spark, urls):
    examples_df = generate_seed_examples(spark)
    model = train_url_model(examples_df)
    benign_names = ("roads", "trackandfield", "oilspills", "alphabets", "ththing")
    assert examples_df.filter(f"url RLIKE '{'|'.join(benign_names)}|bugs'").isEmpty()
    benign_df = urls(
        *(f"https://www.{name}.org" for name in benign_names),
        "http://bugs.example.org/tracker/12",
    )
    assert {row.verdict for row in classify_urls(benign_df, model).collect()} == {
        "allow"
    }


def test_scores_and_weights_match_reference_logistic_regression(spark, prose):
    url_parts = [
        {"host": f"{prose.text(1)}{'zz' * (n % 2)}.de", "path": f"/{prose.text(1)}"}
        for n in range(60)
    ]
    ngrams = [
        (n, column, list(f".{text}.".replace("/", ".")[start : start + size]))
        for n, parts in enumerate(url_parts)
        for column, text in parts.items()
        for size in (3, 4, 5, 6)
        for start in range(len(text) + 3 - size)
    ]
    ngrams_df = spark.createDataFrame(ngrams, ["n", "part", "gram"])
    hashed_df = ngrams_df.selectExpr("n", "pmod(hash(part, gram), 256)")
    features = np.zeros((60, 257))
    labels = np.arange(60) % 2
    features[tuple(np.transpose(hashed_df.collect()))] = features[:, 256] = 1
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    weights = np.zeros(257)
    for _ in range(5_000):
        weights -= (
            features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / 60
            + 0.01 * weights
        )

    rows = [
        (n, "https://{host}{path}".format(**parts), n % 2 == 1)
        for n, parts in enumerate(url_parts)
    ]
    examples_df = spark.createDataFrame(rows, ["n", "url", "blocked"])
    scores = [
        row.block_score
        for row in sorted(classify_urls(examples_df, UrlModel(weights)).collect())
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-features @ weights)))
    assert train_url_model(examples_df, 256, ridge=0.01).weights == pytest.approx(
        weights, abs=0.03
    )


def test_model_trained_without_labels_blocks_nothing(spark, urls):
    model = train_url_model(
        spark.createDataFrame([("http://a.test/", None)], "url STRING, blocked BOOLEAN")
    )
    assert classify_urls(urls("http://a.test/"), model).select(
        "verdict", "block_score"
    ).collect() == [("allow", 0.5)]
    assert classify_urls(urls(), model).collect() == []
