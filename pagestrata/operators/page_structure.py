"""Site-independent views of page structure: element counts, table cells and links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.functions.urls import link_path
from pagestrata.operators.elements import (
    flatten_pages,
    page_key_columns,
    spaced_text,
    tight_text,
)
from pagestrata.operators.markup import ElementSelector
from pagestrata.sqltext import let, struct, with_columns

_MAX_TEXT_BATCH_BYTES = 4 * 1024 * 1024
_COUNTED_ELEMENTS = {
    "tables": ElementSelector(("table",), depth=True),
    "rows": ElementSelector(("tr",)),
    "cells": ElementSelector(("td", "th")),
    "anchors": ElementSelector(("a",)),
    "bolds": ElementSelector(("b",)),
    "headings": ElementSelector(("h1", "h2")),
    "images": ElementSelector(("img",)),
}


def count_elements(pages: DataFrame) -> DataFrame:
    """Return per-page counts of the elements used in extraction, and the maximum table nesting depth."""
    return flatten_pages(pages, **_COUNTED_ELEMENTS).selectExpr(
        *page_key_columns(pages),
        *(f"size({group}) AS n_{group}" for group in _COUNTED_ELEMENTS),
        "coalesce(array_max(tables.depth), 0) AS table_depth",
    )


def table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per ``td`` or ``th``, with its text and its enclosing table and row numbers.

    Unclosed cells nest, so their total text can be quadratic in the page size. The text is therefore
    built in bounded batches. Both generators contain a lambda, which stops Spark from fusing them into
    one loop that would buffer all rows of the page.
    """
    elements_df = flatten_pages(
        pages,
        tables=ElementSelector(("table",)),
        table_rows=ElementSelector(("tr",)),
        cells=ElementSelector(("td", "th"), within=("tables", "table_rows")),
    )
    cell_struct = struct(
        {
            "cell_no": "portion.first + place + 1",
            "table_no": "cell.in_tables + 1",
            "row_no": "cell.in_table_rows + 1",
            "tag": "cell.tag",
            "spaced_text": spaced_text("cell"),
            "tight_text": tight_text("cell"),
        }
    )
    page_bytes = (
        "aggregate(pieces, 1L, (total, piece) -> total + octet_length(piece) + 1)"
    )
    batches = let(
        "step",
        f"int(greatest({_MAX_TEXT_BATCH_BYTES} div {page_bytes}, 1))",
        """transform(sequence(0, size(cells), step),
                     first -> struct(first, slice(cells, first + 1, step) AS cells))""",
    )
    batched_df = elements_df.selectExpr(
        *page_key_columns(pages), "pieces", f"explode({batches}) AS portion"
    )
    return batched_df.selectExpr(
        *page_key_columns(pages),
        f"inline(transform(portion.cells, (cell, place) -> {cell_struct}))",
    )


def anchors(pages: DataFrame) -> DataFrame:
    """Return one row per ``a`` element, with its text, ``href`` and target path."""
    elements_df = flatten_pages(
        pages, anchors=ElementSelector(("a",), attributes=("href",))
    )
    anchor_struct = struct(
        {"anchor_no": "place + 1", "href": "a.href", "anchor_text": tight_text("a")}
    )
    anchors_df = elements_df.selectExpr(
        *page_key_columns(pages),
        f"inline(transform(anchors, (a, place) -> {anchor_struct}))",
    )
    return with_columns(anchors_df, path=link_path("href"))
