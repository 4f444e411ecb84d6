"""Tests for PII detection and sanitisation. All addresses, numbers and names are synthetic."""

import math
import re
import time

import pytest

from pagestrata.llm import sanitisation
from pagestrata.llm.identifiers import (
    IDENTIFIERS,
    find_identifier_spans,
    build_named_entity_identifier,
)
from pagestrata.llm.sanitisation import SanitisationPolicy, find_personal_data, sanitise
from tests.llm import models

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    "a@b.example",
    "_x@c.d",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "+1 (202) 555-0100",
    "+12",
    "1.2.3.4",
    "256",
    "0007",
    "192.0.2.255",
    CARD_NUMBER,
    CARD_NUMBER.replace(" ", "-"),
    "4111111111111112",
    "😀é",
    "\ufeff",
    "\n",
    "word",
    "9",
]


def detect_spans(documents, texts):
    spans_df = documents(enumerate(texts)).selectExpr(
        "doc_id", find_identifier_spans("text", IDENTIFIERS)
    )
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for _, spans in sorted(spans_df.collect())
    ]


def test_identifier_spans_are_valid_leftmost_matches(documents, prose):
    texts = [
        "".join(prose.choices(FRAGMENTS, k=prose.randint(0, 14))) for _ in range(1_500)
    ]
    expected = [models.identifier_spans(text) for text in texts]
    assert detect_spans(documents, texts) == expected
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_runs_and_many_matches_without_truncation(documents):
    texts = [
        "a" * 500_000 + " a@b.c",
        "1 " * 200_000,
        "7" * 400_000 + ".1",
        "x@" + "y." * 100_000 + "z",
        "é a@b.c" * 30_000,
    ]
    assert detect_spans(documents, texts) == [
        [("email", 500_001, 500_006)],
        [],
        [],
        [("email", 0, 200_003)],
        [("email", start + 2, start + 7) for start in range(0, 210_000, 7)],
    ]


@pytest.fixture(scope="module")
def sanitised(spark, documents):
    """Return sanitised rows by document ID.

    In three documents an email address co-occurs with 'harpsichord', 'Zwolle' and 'qux', which are rare elsewhere.
    """
    rows = [
        (n, f"The Harpsichord maker of Zwolle, qux {n}: jo@mail.example.")
        for n in range(3)
    ]
    rows += [(n, f"the maker of harps in a town {n}") for n in range(10, 210)]
    rows += [
        (
            300,
            f"\ufeff😀 {CARD_NUMBER}@b.example, +1 202 555 0100 met JO DOE at 192.0.2.1",
        ),
        (301, "Zwolle"),
    ]
    rows += [
        (302, None),
        (303, ""),
        (None, "x@y.example"),
        (304, "a@b.example"),
        (304, "a@b.example"),
    ]
    taxonomy_df = spark.createDataFrame(
        [("Zwolle", "a place"), ("town", "a place")], "term STRING, broader STRING"
    )
    policy = SanitisationPolicy(
        identifiers=(*IDENTIFIERS, build_named_entity_identifier("name", ["Jo Doe"]))
    )
    result_rows = find_personal_data(documents(rows), policy, taxonomy_df).collect()
    assert len(result_rows) == len(rows)
    return {row.document.doc_id: row for row in result_rows}


def test_generalises_or_removes_disclosing_terms_and_keeps_common_terms(sanitised):
    assert sanitised[1].sanitised == "The harp* maker of a place, [REMOVED] 1: [EMAIL]."
    assert [(span.kind, span.start, span.end) for span in sanitised[1].spans] == [
        ("generalised", 4, 15),
        ("generalised", 25, 31),
        ("removed", 33, 36),
        ("email", 40, 55),
    ]


def test_overlapping_identifiers_are_all_masked(sanitised):
    # "met" and "at" occur in no other document, so they count as disclosing these identifiers.
    assert (
        sanitised[300].sanitised
        == "\ufeff😀 [CARD][EMAIL], [PHONE] [REMOVED] [NAME] [REMOVED] [IP]"
    )


def test_preserves_clean_null_and_empty_texts_and_handles_null_or_duplicate_ids(
    sanitised,
):
    assert [sanitised[n].sanitised for n in (301, 302, 303, 304, None)] == [
        "Zwolle",
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert not any(sanitised[n].spans for n in (*range(10, 210), 301, 302, 303))


def sanitise_in_corpus(documents, texts, policy=SanitisationPolicy()):
    """Sanitise the texts alongside 200 filler documents that make 'write' and 'to' common terms."""
    result_df = sanitise(documents(enumerate([*texts, *["write to us"] * 200])), policy)
    return [text for _, text in sorted(result_df.select("doc_id", "text").collect())][
        : len(texts)
    ]


def test_protects_entities_occurring_in_one_or_two_documents(documents):
    texts = [
        "Quill, write to a@b.example",
        "Zorn, write to c@d.example",
        "to Zorn: c@d.example",
    ]
    assert sanitise_in_corpus(documents, texts) == [
        "[REMOVED], write to [EMAIL]",
        "[REMOVED], write to [EMAIL]",
        "to [REMOVED]: [EMAIL]",
    ]


def test_smoothing_downweights_single_cooccurrence(documents):
    texts = ["Quill a@b.example", *["Zorn c@d.example"] * 3]
    assert sanitise_in_corpus(
        documents, texts, SanitisationPolicy(max_disclosure=0.95)
    ) == ["Quill [EMAIL]", *["[REMOVED] [EMAIL]"] * 3]


def test_disclosing_term_is_removed_regardless_of_distance_from_entity(documents):
    body = "write to " * 500
    texts = [
        f"Quill {body}a@b.example",
        f"a@b.example {body}Quill",
        "Quill a@b.example",
    ]
    assert sanitise_in_corpus(documents, texts) == [
        f"[REMOVED] {body}[EMAIL]",
        f"[EMAIL] {body}[REMOVED]",
        "[REMOVED] [EMAIL]",
    ]


def test_many_risky_terms_are_sanitised_in_near_linear_time(documents):
    text = " ".join(f"k{n} to" for n in range(200_000))
    start = time.monotonic()
    assert sanitise_in_corpus(documents, [f"{text} a@b.example"]) == [
        "[REMOVED] to " * 200_000 + "[EMAIL]"
    ]
    # Comparing every word with every term would take about an hour.
    assert time.monotonic() - start < 180


def test_directory_page_does_not_cross_join_addresses_and_names(documents, monkeypatch):
    cooccurrence_counts = []
    original = sanitisation._meetings

    def spy_cooccurrences(*dfs):
        cooccurrence_counts.append(original(*dfs).count())
        return original(*dfs)

    monkeypatch.setattr(sanitisation, "_meetings", spy_cooccurrences)
    pages = [f"k{n} to u{n}@b.example" for n in range(3_000)]
    masked = ["[REMOVED] to [EMAIL]"] * len(pages)
    assert sanitise_in_corpus(documents, [" ".join(pages), *pages]) == [
        " ".join(masked),
        *masked,
    ]
    assert cooccurrence_counts == [4 * len(pages)]


def test_risky_terms_match_brute_force_pair_scoring(documents, prose):
    bodies = [
        [f"w{int(prose.paretovariate(0.6))}" for _ in range(90)] for _ in range(300)
    ]
    entities = [
        {f"u{int(prose.paretovariate(0.4))}@b.example" for _ in range(n % 4)}
        for n in range(300)
    ]
    texts = [
        " ".join([*body, *sorted(doc_entities)])
        for body, doc_entities in zip(bodies, entities, strict=True)
    ]
    postings = {}
    for n, text in enumerate(texts):
        for key in {*re.findall(r"\w+", text), *entities[n]}:
            postings.setdefault(key, set()).add(n)

    def disclosure_score(entity, term):
        prior = len(postings[entity]) / len(texts)
        posterior = (len(postings[entity] & postings[term]) + 0.5 * prior) / (
            len(postings[term]) + 0.5
        )
        return math.log(posterior / prior) / -math.log(prior)

    expected = {
        n: [
            term
            for term in body
            if any(disclosure_score(entity, term) >= 0.7 for entity in entities[n])
        ]
        for n, body in enumerate(bodies)
    }
    result_df = find_personal_data(
        documents(enumerate(texts)), SanitisationPolicy(max_disclosure=0.7)
    )
    assert any(expected.values())
    assert expected == {
        n: [texts[n][span.start : span.end] for span in spans if span.kind != "email"]
        for n, spans in result_df.select("document.doc_id", "spans").collect()
    }


def test_preserves_other_columns_and_uses_no_python_udfs(documents):
    input_df = documents([(1, "to a@b.example")])
    result_df = sanitise(input_df)
    assert result_df.collect() == [(1, "to [EMAIL]", *input_df.first()[2:])]
    assert result_df.columns == input_df.columns
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(documents):
    assert sanitise(documents([])).collect() == []
