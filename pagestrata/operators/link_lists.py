"""Extract link lists: countries from index pages, persons and weapons from country pages.

Lists are deduplicated and numbered by sorting arrays within each page's row, which avoids a shuffle
and keeps the cost at ``n log n`` for pages with many links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagestrata.entities import CHILD_ENTITIES, Entity
from pagestrata.operators.details import PLAIN_TABLE_CLASS
from pagestrata.operators.elements import (
    flatten_pages,
    has_class,
    inside,
    page_key_columns,
    spaced_text,
    tight_text,
)
from pagestrata.operators.markup import ElementSelector
from pagestrata.sqltext import let, quote, struct

# Lowercased bold titles of the link tables on a country page.
LIST_TITLES = {"person": "people", "weapon": "weapons"}

_ANCHORS = ElementSelector(("a",), attributes=("href",))


def index_sections(pages: DataFrame) -> DataFrame:
    """Return one row per country listed under a bold section title on an index page.

    Each title is paired with the first table that starts after it. Titles whose table has no entries
    are ignored. A duplicate title keeps its first position and uses its last list.
    """
    elements_df = flatten_pages(
        pages,
        bolds=ElementSelector(("b",), holds=("tables",)),
        tables=ElementSelector(("table",), holds=("bolds", "table_rows", "cells")),
        table_rows=ElementSelector(("tr",)),
        cells=ElementSelector(
            ("td", "th"), holds=("anchors",), within=("table_rows", "cells")
        ),
        anchors=_ANCHORS,
    )
    follows_title = "t.bolds_from > coalesce(get(tables, place - 1).bolds_from, 0)"
    lists = f"transform(tables, (t, place) -> IF({follows_title}, {_country_entries_expr('t')}, NULL))"
    titles = f"""transform(
        filter(bolds, b -> size(get(lists, b.tables_from)) > 0),
        b -> named_struct('title', {tight_text("b")}, 'list_no', b.tables_from))"""
    sections = let(
        "runs",
        _array_sort_by(titles, "item.title"),
        f"""sort_array(zip_with({_run_boundaries("runs", -1)}, {_run_boundaries("runs", 1)},
            (head, tail) -> named_struct('place', head.place, 'item', tail.item))).item""",
    )
    entry_struct = struct(
        {
            "section_pos": "section_no + 1",
            "item_pos": "item_no + 1",
            "section": "section.title",
            "country_name": "country.name",
            "country_link": "country.link",
        }
    )
    entries = f"""flatten(transform({sections}, (section, section_no) ->
        transform(lists[section.list_no], (country, item_no) -> {entry_struct})))"""
    return elements_df.selectExpr(
        *page_key_columns(pages), f"inline({let('lists', lists, entries)})"
    )


def titled_links(
    pages: DataFrame, entities: Sequence[Entity] = CHILD_ENTITIES
) -> DataFrame:
    """Return one row per distinct link in each page's first table with an entity's list title."""
    elements_df = flatten_pages(
        pages,
        tables=ElementSelector(
            ("table",), attributes=("class",), holds=("bolds", "anchors")
        ),
        bolds=ElementSelector(("b",)),
        anchors=_ANCHORS,
    )
    lists = ", ".join(_titled_list_expr(entity) for entity in entities)
    return elements_df.selectExpr(*page_key_columns(pages), f"inline(concat({lists}))")


def _titled_list_expr(entity: Entity) -> str:
    title = f"IF(t.bolds_count > 0, lower({tight_text('bolds[t.bolds_from]')}), NULL)"
    matching_tables = f"""filter(tables, t -> {has_class("t", PLAIN_TABLE_CLASS)}
                                     AND {title} = {quote(LIST_TITLES[entity.name])})"""
    links = f"flatten(transform(slice({matching_tables}, 1, 1), t -> {_named_links_expr('t')}))"
    distinct_links = _array_distinct_by(
        f"filter({links}, item -> item.link != '')", "item.link"
    )
    entry_struct = struct(
        {
            "entity": quote(entity.name),
            "item_pos": "place + 1",
            "item_name": "item.name",
            "item_link": "item.link",
        }
    )
    return f"transform({distinct_links}, (item, place) -> {entry_struct})"


def _country_entries_expr(table: str) -> str:
    """Build SQL for a table's distinct entries: each cell's links, or its text if it has no links.

    Only cells inside the table's rows count. Links in nested cells are skipped because the outer
    cell already includes them.
    """
    in_table_row = f"in_table_rows >= {table}.table_rows_from"
    text_entry = f"array(named_struct('name', {spaced_text('cell')}, 'link', CAST(NULL AS STRING)))"
    entries = f"""flatten(transform(
        filter({inside(table, "cells")}, cell -> cell.{in_table_row} AND cell.pieces_count > 0),
        cell -> CASE WHEN cell.anchors_count = 0 THEN {text_entry}
                     WHEN get(cells, cell.in_cells).{in_table_row} THEN array()
                     ELSE {_named_links_expr("cell")} END))"""
    return _array_distinct_by(entries, "item")


def _named_links_expr(element: str) -> str:
    return f"""transform(filter({inside(element, "anchors")}, a -> a.pieces_count > 0),
                         a -> named_struct('name', {tight_text("a")}, 'link', a.href))"""


def _array_distinct_by(array_expr: str, key_expr: str) -> str:
    """Build SQL that deduplicates an array by ``key_expr`` (over ``item``), keeping first occurrences."""
    first_occurrences = f"transform({_run_boundaries('runs', -1)}, kept -> struct(kept.place, kept.item))"
    return let(
        "runs",
        _array_sort_by(array_expr, key_expr),
        f"sort_array({first_occurrences}).item",
    )


def _array_sort_by(array_expr: str, key_expr: str) -> str:
    return f"""sort_array(transform({array_expr},
        (item, place) -> named_struct('key', {key_expr}, 'place', place, 'item', item)))"""


def _run_boundaries(sorted_array: str, offset: int) -> str:
    """Build SQL for the first (offset -1) or last (offset 1) element of each run of equal keys."""
    return f"filter({sorted_array}, (edge, at) -> NOT edge.key <=> get({sorted_array}, at + {offset}).key)"
