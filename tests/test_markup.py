"""Tests that compare the HTML flattener with a tree built by the standard library's parser.

All markup is synthetic, and much of it is intentionally malformed.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagestrata.functions.text import WHITESPACE_CHARS
from pagestrata.operators.markup import ElementSelector, flatten
from tests.model.pages import parse_html
from tests.odd_tables import HEADINGS, HTML_NOISE, VALUES

ELEMENT_GROUPS = {
    "tables": ElementSelector(("table",), depth=True),
    "cells": ElementSelector(
        ("td", "th"), holds=("anchors", "cells"), within=("tables",)
    ),
    "anchors": ElementSelector(("a",), attributes=("href",)),
}
FRAGMENTS = (
    HTML_NOISE + VALUES + HEADINGS + ["<td>", "<TABLE>", "<a href='/open'>", "</a>"] * 3
)
PAGES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=4,
)


def read(*pages):
    columns = [column.to_pylist() for column in flatten(list(pages), ELEMENT_GROUPS)]
    return [
        dict(zip(["pieces", *ELEMENT_GROUPS], page, strict=True))
        for page in zip(*columns, strict=True)
    ]


def inside(page, element, group):
    return page[group][element[f"{group}_from"] :][: element[f"{group}_count"]]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PAGES)
def test_flattened_elements_match_reference_tree(pages):
    for html, page in zip(pages, read(*pages), strict=True):
        tree = parse_html(html)
        tables = tree.all("table")
        assert page["pieces"] == tree.pieces
        assert [t["depth"] for t in page["tables"]] == [
            len(t.around("table")) + 1 for t in tables
        ]
        for cell, node in zip(page["cells"], tree.all("td", "th"), strict=True):
            hrefs = [anchor.attributes.get("href") for anchor in node.all("a")]
            assert inside(page, cell, "pieces") == node.pieces
            assert [anchor["href"] for anchor in inside(page, cell, "anchors")] == hrefs
            assert cell["cells_count"] == len(node.all("td", "th"))
            assert cell["in_tables"] == max(
                map(tables.index, node.around("table")), default=None
            )


@pytest.mark.parametrize(
    "html, pieces",
    [
        (None, []),
        ("a<td class='cut", ["a"]),
        ("a<!-- never closed <td>b", ["a"]),
        ("a<script>never closed <td>b", ["a"]),
        ("<script src=x />a<script>b</SCRIPT >c", ["a", "c"]),
        ("a <3 b <", ["a <3 b <"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
    ],
    ids=range(7),
)
def test_malformed_markup_yields_text_and_no_elements(html, pieces):
    assert read(html) == [{"pieces": pieces, "tables": [], "cells": [], "anchors": []}]


def test_text_nodes_are_trimmed_of_same_whitespace_as_sql_functions():
    characters = [chr(code) for code in range(1, 0x3100) if chr(code) not in "<&"]
    (page,) = read("<br>".join(characters))
    assert page["pieces"] == [
        character for character in characters if character not in WHITESPACE_CHARS
    ]


def test_query_parameters_are_not_decoded_as_html_entities():
    (page,) = read('<a href="/x?a=1&copy=2&region=3&amp;b=&eacute;&#52;">')
    assert page["anchors"][0]["href"] == "/x?a=1&copy=2&region=3&b=é4"


def test_handles_deep_nesting_and_unmatched_end_tags_without_recursion():
    (page,) = read("<table><td>x</i>" * 50_000)
    assert page["tables"][-1]["depth"] == page["cells"][0]["pieces_count"] == 50_000
