"""Typed records from the detail pages of countries, persons and weapons.

The rules are native expressions over a flattened page (see :mod:`.elements`). Every function takes
pages with an ``html`` column and keeps their other columns in its result.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.functions.numbers import derive_total, digits_to_long
from pagestrata.functions.persons import given_name_of, surname_of
from pagestrata.functions.text import (
    normalize_label,
    strip_leading_digits,
    strip_to_null,
)
from pagestrata.functions.urls import SITE_ROOT, resolve_url
from pagestrata.operators.elements import (
    flatten_pages,
    has_class,
    inside,
    page_key_columns,
    spaced_text,
    tight_text,
)
from pagestrata.operators.markup import ElementSelector
from pagestrata.sqltext import case_when, let, quote, quote_all, struct

KINDS = ("country", "person", "weapon")
PLAIN_TABLE_CLASS = "table_noborder"
MINIMUM_SCORE = 2
_LONG_LABEL_PIECES = 200


class FieldRule(NamedTuple):
    """The labels that feed a field. Rows are applied in page order, starting from no value."""

    #: A row with one of these labels sets the field, even to nothing.
    labels: tuple[str, ...] = ()
    #: A row with one of these sets it only while it has no value.
    fallbacks: tuple[str, ...] = ()


# The labels of the site's fact tables, by the field they feed.
FACTS = {
    "person": {
        "name": FieldRule(("given name", "given names")),
        "surname": FieldRule(("surname",)),
        "country": FieldRule(("country",)),
        "born": FieldRule(("born",)),
        "died": FieldRule(("died",)),
        "category": FieldRule(("category",)),
        "gender": FieldRule(("gender",)),
    },
    "weapon": {
        "country": FieldRule(("country of origin",)),
        "weapon_type": FieldRule(("type",)),
        "caliber": FieldRule(("caliber",)),
        "capacity": FieldRule(("capacity",), fallbacks=("ammunition weight",)),
        "length": FieldRule(("length",)),
        "barrel_length": FieldRule(("barrel length",)),
        "weight": FieldRule(("weight",)),
        "range_value": FieldRule(fallbacks=("range", "ceiling")),
        "muzzle_velocity": FieldRule(("muzzle velocity",)),
    },
}

# Phrases in the labels of country pages; the first that a label contains names its field.
COUNTRY_PHRASES = {
    "full name": "full_name",
    "alliance": "alliance",
    "military deaths": "military_deaths",
    "civilian deaths from holocaust": "civilian_holocaust_deaths",
    "civ deaths from holocaust": "civilian_holocaust_deaths",
    "civilian deaths": "civilian_deaths",
    "total deaths": "total_deaths",
    "population": "population",
    "entry into": "entry_date",
}

# How the site marks a page's main picture, best sign first, and where it may put the address.
_MARKED = "img.itemprop = 'image'"
_PHOTO = has_class("img", "filephoto")
_IMAGE_RULES = {
    "country": ("contains(img.src, '/images/flags/')",),
    "person": (
        f"{_MARKED} AND {_PHOTO}",
        _MARKED,
        _PHOTO,
        "contains(img.src, '/images/person_')",
        "contains(lower(img.alt), 'file photo')",
    ),
    "weapon": (
        _MARKED,
        _PHOTO,
        "contains(img.src, '/images/') AND contains(lower(img.src), 'weapon')",
    ),
}
_IMAGE_SOURCES = ("src", "data-src", "data-original", "data-lazy-src")

_TABLES = {
    "tables": ElementSelector(
        ("table",), attributes=("class",), holds=("table_rows",), depth=True
    ),
    "table_rows": ElementSelector(("tr",), holds=("cells",)),
    "cells": ElementSelector(("td",)),
}
_HEADINGS = {"headings": ElementSelector(("h1", "h2"), attributes=("itemprop",))}
_IMAGES = {
    "images": ElementSelector(
        ("img",), attributes=("itemprop", "class", "alt", *_IMAGE_SOURCES)
    )
}


def expected_labels(kind: str) -> list[str]:
    """Every label that extraction uses on a person's or weapon's page."""
    return [
        label
        for fact in FACTS[kind].values()
        for label in (*fact.labels, *fact.fallbacks)
    ]


def headings(pages: DataFrame) -> DataFrame:
    """The ``heading`` that names the entity on each page; its ``kind`` selects the rule."""
    heading = case_when("kind", {kind: _heading_expr(kind) for kind in KINDS})
    return flatten_pages(pages, **_HEADINGS).selectExpr(
        *page_key_columns(pages), f"{heading} AS heading"
    )


def images(pages: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """The absolute ``image_url`` of each page's flag, portrait or photo, by its ``kind``."""
    image = case_when(
        "kind", {kind: _image_url_expr(kind, site_root) for kind in KINDS}
    )
    return flatten_pages(pages, **_IMAGES).selectExpr(
        *page_key_columns(pages), f"{image} AS image_url"
    )


def find_fact_tables(pages: DataFrame) -> DataFrame:
    """The number and the score of the table with each page's facts, by its ``kind``."""
    return _with_fact_table(pages).selectExpr(
        *page_key_columns(pages), "best.table_no AS table_no", "best.score AS score"
    )


def extract_fact_labels(pages: DataFrame) -> DataFrame:
    """Per page, the ``pairs`` of its fact table: each label, and whether its value is empty."""
    winner = "get(tables, best.table_no - 1)"
    pairs = f"""transform(
        filter({inside(winner, "table_rows")}, tr -> tr.cells_count >= 2),
        tr -> named_struct('label', {_label_expr("tr")},
                           'empty', cells[tr.cells_from + 1].pieces_count = 0))"""
    return _with_fact_table(pages).selectExpr(
        *page_key_columns(pages), f"{pairs} AS pairs"
    )


def records(pages: DataFrame, kind: str, site_root: str = SITE_ROOT) -> DataFrame:
    """Read all pages as pages of one kind; each field of the record becomes a column."""
    keys = page_key_columns(pages)
    extracted = _flatten_detail_pages(pages).selectExpr(
        *keys, f"{_record_expr(kind, site_root)} AS record"
    )
    return extracted.selectExpr(*keys, "record.*")


def extract_records_by_kind(
    pages: DataFrame, read_as: Mapping[str, str], site_root: str = SITE_ROOT
) -> DataFrame:
    """Read pages as several kinds in one pass: a struct column per kind, null unless its condition holds."""
    return _flatten_detail_pages(pages).selectExpr(
        *page_key_columns(pages),
        *(
            f"IF({when}, {_record_expr(kind, site_root)}, NULL) AS {kind}"
            for kind, when in read_as.items()
        ),
    )


def _flatten_detail_pages(pages: DataFrame) -> DataFrame:
    return flatten_pages(pages, **_TABLES, **_HEADINGS, **_IMAGES)


def _with_fact_table(pages: DataFrame) -> DataFrame:
    best = case_when("kind", {kind: _fact_table_expr(kind) for kind in FACTS})
    return flatten_pages(pages, **_TABLES).selectExpr("*", f"{best} AS best")


def _record_expr(kind: str, site_root: str) -> str:
    image = _image_url_expr(kind, site_root)
    if kind == "country":
        facts = _country_facts_expr()
        fields = _country_field_exprs() | {"flag": image}
    else:
        facts = f"{_fact_table_expr(kind)}.facts"
        fields = _item_field_exprs(kind) | {"img": image}
    return let("heading", _heading_expr(kind), let("facts", facts, struct(fields)))


def _heading_expr(kind: str) -> str:
    marked = "h.itemprop = 'name'"
    if kind == "country":
        chosen = f"get(filter(headings, h -> {marked} AND h.tag = 'h2'), 0)"
        return let("chosen", chosen, f"coalesce({tight_text('chosen')}, 'Unknown')")
    chosen = f"get(filter(headings, h -> {marked}), 0)"
    if kind == "person":
        return let("chosen", chosen, spaced_text("chosen"))
    chosen = f"coalesce({chosen}, get(headings, 0))"
    return let("chosen", chosen, f"coalesce({spaced_text('chosen')}, '')")


def _image_url_expr(kind: str, site_root: str) -> str:
    firsts = ", ".join(
        f"get(filter(images, img -> {rule}), 0)" for rule in _IMAGE_RULES[kind]
    )
    if kind == "country":
        return f"concat({quote(site_root)}, {firsts}.src)"
    sources = ", ".join(strip_to_null(f"chosen.`{name}`") for name in _IMAGE_SOURCES)
    return resolve_url(
        let("chosen", f"coalesce({firsts})", f"coalesce({sources})"), site_root
    )


def _label_expr(row: str) -> str:
    return normalize_label(spaced_text(f"cells[{row}.cells_from]"))


def _fact_table_expr(kind: str) -> str:
    """The table with the most expected labels, as its ``score``, ``table_no`` and ``facts``.

    A table owns the rows of those nested in it and wins a tie with them, so only outermost tables
    compete. An expected label has at most one piece of text per word and one for a colon; longer
    cells, which unclosed tags produce in bulk, are ruled out without building their text.
    """
    labels = expected_labels(kind)
    longest = max(len(label.split()) for label in labels) + 1
    candidates = f"""filter({inside("t", "table_rows")},
        tr -> IF(tr.cells_count >= 2, cells[tr.cells_from].pieces_count <= {longest}, false))"""
    facts = f"""filter(
        transform({candidates}, tr -> named_struct('label', {_label_expr("tr")}, 'cell', tr.cells_from + 1)),
        fact -> fact.label IN ({quote_all(labels)}))"""
    ranked = struct(
        {
            "score": "size(found)",
            "earliness": "-place",
            "table_no": "place + 1",
            "facts": "found",
        }
    )
    scored = let("found", facts, f"IF(size(found) >= {MINIMUM_SCORE}, {ranked}, NULL)")
    return (
        f"array_max(transform(tables, (t, place) -> IF(t.depth = 1, {scored}, NULL)))"
    )


def _fact_value_expr(fact: FieldRule) -> str:
    """The text that the rows in ``facts`` leave in a field; ``''`` if the deciding cell is empty."""
    rules = []
    if fact.labels:
        rules.append(f"fact.label IN ({quote_all(fact.labels)})")
    if fact.fallbacks:
        is_empty = "coalesce(get(cells, held).pieces_count, 0) = 0"
        rules.append(f"(fact.label IN ({quote_all(fact.fallbacks)}) AND {is_empty})")
    return f"""aggregate(facts, CAST(NULL AS INT),
        (held, fact) -> IF({" OR ".join(rules)}, fact.cell, held),
        held -> {spaced_text("get(cells, held)")})"""


def _item_field_exprs(kind: str) -> dict[str, str]:
    fields = {
        name: f"nullif({_fact_value_expr(fact)}, '')"
        for name, fact in FACTS[kind].items()
    }
    fields["country"] = f"coalesce({fields['country']}, '')"
    if kind == "weapon":
        return {"name": "heading"} | fields
    return fields | {
        "name": f"coalesce({fields['name']}, {given_name_of('heading')}, '')",
        "surname": f"coalesce({fields['surname']}, {surname_of('heading')}, '')",
    }


def _country_facts_expr() -> str:
    """The label, spacer, value rows of a country page, each once, labelled with its field.

    Unclosed cells nest, and building all their texts would take quadratic time. So if a page has long
    labels, its phrases are located once, and each long label only looks for one in its range of pieces.
    """
    rows = f"""flatten(transform(
        filter(tables, t -> {has_class("t", PLAIN_TABLE_CLASS)}), t -> {inside("t", "table_rows")}))"""
    label_cells = (
        f"array_distinct(filter({rows}, tr -> tr.cells_count >= 3).cells_from)"
    )
    phrases = f"array({quote_all(COUNTRY_PHRASES)})"
    fields = f"array({quote_all(COUNTRY_PHRASES.values())})"
    width = max(len(phrase.split()) for phrase in COUNTRY_PHRASES)
    is_long = f"cells[cell].pieces_count > {_LONG_LABEL_PIECES}"

    window = f"concat_ws(' ', {', '.join(f'get(pieces, at + {step})' for step in range(width))})"
    starts = "array_compact(transform(windows, (text, at) -> IF(contains(text, phrase), at, NULL)))"
    windows = f"transform(pieces, (piece, at) -> {_country_label_expr(window)})"
    places = let("windows", windows, f"transform({phrases}, phrase -> {starts})")
    first = "cells[cell].pieces_from"
    in_range = f"{_lower_bound_expr('starts', first)} <= {first} + cells[cell].pieces_count - {width}"
    in_text = f"transform({phrases}, phrase -> contains(label, phrase))"
    found = f"""IF({is_long}, transform(places, starts -> {in_range}),
                   {let("label", _country_label_expr(spaced_text("cells[cell]")), in_text)})"""

    fact = struct(
        {
            "label": f"get({fields}, int(array_position({found}, true)) - 1)",
            "cell": "cell + 2",
        }
    )
    facts = f"filter(transform(labels, cell -> {fact}), fact -> fact.label IS NOT NULL)"
    return let(
        "labels",
        label_cells,
        let("places", f"IF(exists(labels, cell -> {is_long}), {places}, NULL)", facts),
    )


def _country_label_expr(text: str) -> str:
    return f"lower(replace({text}, {quote(chr(0xA0))}, ' '))"


def _lower_bound_expr(numbers: str, bound: str) -> str:
    """The lowest of some sorted ``numbers`` that is at least ``bound``, by binary search; else null."""
    step = f"below + IF(get({numbers}, below + shiftleft(1, bit) - 1) < {bound}, shiftleft(1, bit), 0)"
    bits = f"sequence(int(log2(size({numbers}) + 1)), 0)"
    return f"get({numbers}, aggregate({bits}, 0, (below, bit) -> {step}))"


def _country_field_exprs() -> dict[str, str]:
    text = {
        field: _fact_value_expr(FieldRule((field,)))
        for field in COUNTRY_PHRASES.values()
    }
    military = digits_to_long(text["military_deaths"])
    civilian = digits_to_long(text["civilian_deaths"])
    return {
        "name": "heading",
        "full_name": f"coalesce({strip_leading_digits(text['full_name'])}, heading)",
        "alliance": text["alliance"],
        "military_deaths": military,
        "civilian_deaths": civilian,
        "civilian_holocaust_deaths": digits_to_long(text["civilian_holocaust_deaths"]),
        "total_deaths": derive_total(
            digits_to_long(text["total_deaths"]), military, civilian
        ),
        "population": digits_to_long(text["population"]),
        "entry_date": text["entry_date"],
    }
