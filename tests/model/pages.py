"""Reference model for the page queries, using a DOM tree built with the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise
from urllib.parse import urljoin

from tests.model.basics import (
    SITE_ROOT,
    long_or_none,
    last_by_key,
    link_to_path,
    split_name,
)

VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Labels expected in the site's info tables.
PERSON_LABELS = [
    "surname",
    "given name",
    "given names",
    "born",
    "died",
    "country",
    "category",
    "gender",
]
WEAPON_LABELS = [
    "country of origin",
    "type",
    "caliber",
    "capacity",
    "length",
    "barrel length",
    "weight",
    "ammunition weight",
    "range",
    "ceiling",
    "muzzle velocity",
]
LABELS = {"person": PERSON_LABELS, "weapon": WEAPON_LABELS}
COUNTRY_PATTERNS = {
    "full_name": "full name",
    "alliance": "alliance",
    "military_deaths": "military deaths",
    "civilian_holocaust_deaths": "civ(ilian)? deaths from holocaust",
    "civilian_deaths": "civilian deaths",
    "total_deaths": "total deaths",
    "population": "population",
    "entry_date": "entry into",
}


class Node:
    """An HTML element with its ancestors, plus all its descendants and text fragments in document order."""

    def __init__(self, tag, attributes, ancestors):
        self.tag, self.ancestors = tag, list(ancestors)
        self.attributes = {name: value or "" for name, value in attributes}
        self.descendants, self.pieces = [], []

    def __getitem__(self, name):
        return self.attributes.get(name, "")

    def all(self, *tags):
        return [node for node in self.descendants if node.tag in tags]

    def around(self, tag):
        return [node for node in self.ancestors if node.tag == tag]

    @property
    def spaced(self):
        return " ".join(self.pieces)

    @property
    def tight(self):
        return "".join(self.pieces)


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.open, self.run = [Node("", [], [])], ""

    def end_run(self, *_):
        if self.run.strip() and self.open[-1].tag not in self.CDATA_CONTENT_ELEMENTS:
            for node in self.open:
                node.pieces.append(self.run.strip())
        self.run = ""

    handle_comment = handle_decl = handle_pi = end_run

    def handle_data(self, data):
        self.run += data

    def handle_startendtag(self, tag, attrs):
        self.end_run()
        node = Node(tag, attrs, self.open)
        for ancestor in self.open:
            ancestor.descendants.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self.handle_startendtag(tag, attrs)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag):
        self.end_run()
        open_indices = [idx for idx, node in enumerate(self.open) if node.tag == tag]
        if open_indices:
            del self.open[open_indices[-1] :]


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_run()
    return builder.open[0]


def extract_label_value_pairs(table):
    cells = [row.all("td") for row in table.all("tr")]
    return [
        (" ".join(row[0].spaced.split()).rstrip(":").lower().strip(), row[1].spaced)
        for row in cells
        if len(row) > 1
    ]


def select_info_table(page, kind):
    """Return the 1-based index, score and label-value pairs of the best-matching info table."""
    tables = [extract_label_value_pairs(table) for table in page.all("table")]
    scores = [sum(label in LABELS[kind] for label, _ in pairs) for pairs in tables]
    if max(scores, default=0) < 2:
        return None, None, []
    best_idx = scores.index(max(scores))
    return best_idx + 1, scores[best_idx], tables[best_idx]


def heading(page, kind):
    name_headings = [
        node for node in page.all("h1", "h2") if node["itemprop"] == "name"
    ]
    candidates = {
        "country": [node.tight for node in name_headings if node.tag == "h2"]
        + ["Unknown"],
        "person": [node.spaced for node in name_headings] + [None],
        "weapon": [node.spaced for node in name_headings + page.all("h1", "h2")] + [""],
    }
    return candidates[kind][0]


def image(page, kind):
    def evaluate_rules(img):
        has_itemprop = img["itemprop"] == "image"
        is_photo = "filephoto" in img["class"].split()
        src = img["src"]
        return {
            "country": ["/images/flags/" in src],
            "person": [
                has_itemprop and is_photo,
                has_itemprop,
                is_photo,
                "/images/person_" in src,
                "file photo" in img["alt"].lower(),
            ],
            "weapon": [
                has_itemprop,
                is_photo,
                "/images/" in src and "weapon" in src.lower(),
            ],
        }[kind]

    candidates = [img for img in page.all("img") if any(evaluate_rules(img))]
    if not candidates:
        return None
    best_match = min(candidates, key=lambda img: evaluate_rules(img).index(True))
    if kind == "country":
        return SITE_ROOT + best_match["src"]
    src_attrs = ("src", "data-src", "data-original", "data-lazy-src")
    source = next(filter(None, (best_match[attr].strip() for attr in src_attrs)), None)
    return (
        source
        if source is None or source.startswith("http")
        else urljoin(SITE_ROOT, source)
    )


def record(html, kind):
    page = parse_html(html)
    title = heading(page, kind)
    image_url = image(page, kind)
    if kind == "country":
        return _extract_country_record(page, title) | {"flag": image_url}
    pairs = select_info_table(page, kind)[2]

    def get_last_value(*labels):
        return ([""] + [value for label, value in pairs if label in labels])[-1] or None

    def get_first_non_empty(labels, start=0):
        return next(
            (value for label, value in pairs[start:] if label in labels and value), None
        )

    if kind == "person":
        given_name, surname = split_name(title)
        return {
            "name": get_last_value("given name", "given names") or given_name,
            "surname": get_last_value("surname") or surname,
            "country": get_last_value("country") or "",
            **{
                field: get_last_value(field)
                for field in ("born", "died", "category", "gender")
            },
            "img": image_url,
        }
    capacity_idx = max(
        (idx for idx, (label, _) in enumerate(pairs) if label == "capacity"), default=0
    )
    direct_fields = ("caliber", "length", "barrel_length", "weight", "muzzle_velocity")
    return {
        "name": title,
        "country": get_last_value("country of origin") or "",
        "weapon_type": get_last_value("type"),
        "capacity": get_last_value("capacity")
        or get_first_non_empty(["ammunition weight"], capacity_idx),
        "range_value": get_first_non_empty(["range", "ceiling"]),
        **{field: get_last_value(field.replace("_", " ")) for field in direct_fields},
        "img": image_url,
    }


def _is_borderless_table(table):
    return "table_noborder" in table["class"].split()


def _extract_country_record(page, title):
    values = dict.fromkeys(COUNTRY_PATTERNS)
    for row in page.all("tr"):
        cells = row.all("td")
        if len(cells) > 2 and any(map(_is_borderless_table, row.around("table"))):
            label = cells[0].spaced.lower().replace("\xa0", " ")
            fields = [
                name
                for name, pattern in COUNTRY_PATTERNS.items()
                if re.search(pattern, label)
            ]
            values |= dict.fromkeys(fields[:1], cells[2].spaced)
    for name in values.keys() - {"full_name", "alliance", "entry_date"}:
        digits = "".join(re.findall("[0-9]", values[name] or ""))
        values[name] = long_or_none(int(digits)) if digits else None
    death_counts = [values["military_deaths"], values["civilian_deaths"]]
    if values["total_deaths"] is None and None not in death_counts:
        values["total_deaths"] = long_or_none(sum(death_counts))
    full_name = re.sub(r"^\d*", "", values["full_name"] or "").strip()
    return values | {"name": title, "full_name": full_name or title}


def sections(html):
    """Return a mapping of section title to its (name, link) entries, in document order."""
    elements = parse_html(html).descendants
    entries_by_title = {}
    for idx, element in enumerate(elements):
        following_tables = (
            [node for node in elements[idx:] if node.tag == "table"]
            if element.tag == "b"
            else []
        )
        cells = [
            cell
            for table in following_tables[:1]
            for row in table.all("tr")
            for cell in row.all("td", "th")
        ]
        entries = [
            entry
            for cell in cells
            for entry in [(a.tight, a.attributes.get("href")) for a in cell.all("a")]
            or [(cell.spaced, None)]
            if entry[0]
        ]
        if entries:
            entries_by_title[element.tight] = list(dict.fromkeys(entries))
    return entries_by_title


def items(html):
    """Yield the persons and weapons listed on a country page."""
    tables = [
        table
        for table in parse_html(html).all("table")
        if _is_borderless_table(table) and table.all("b")
    ]
    for entity, title in (("person", "people"), ("weapon", "weapons")):
        names_by_link = {}
        for table in [
            table for table in tables if table.all("b")[0].tight.lower() == title
        ][:1]:
            for anchor in table.all("a"):
                if anchor.tight and anchor["href"]:
                    names_by_link.setdefault(anchor["href"], anchor.tight)
        for position, (link, name) in enumerate(names_by_link.items(), 1):
            yield {
                "entity": entity,
                "item_pos": position,
                "item_name": name,
                "item_link": link,
            }


def _filter_pages_by_kind(data, *kinds):
    return [page for page in data["site_pages"] if page["kind"] in kinds]


def _get_latest_pages(data, *kinds):
    return last_by_key(
        _filter_pages_by_kind(data, *kinds), lambda page: (page["kind"], page["url"])
    ).values()


def page_elements(data):
    tag_groups = {
        "tables": ["table"],
        "rows": ["tr"],
        "cells": ["td", "th"],
        "anchors": ["a"],
        "bolds": ["b"],
        "headings": ["h1", "h2"],
        "images": ["img"],
    }
    for row in data["site_pages"]:
        page = parse_html(row["html"])
        depth = max(
            (len(table.around("table")) + 1 for table in page.all("table")), default=0
        )
        counts = {
            f"n_{name}": len(page.all(*tags)) for name, tags in tag_groups.items()
        }
        yield row | counts | {"table_depth": depth}


def page_table_cells(data):
    for row in data["site_pages"]:
        page = parse_html(row["html"])
        ordinals = {
            node: n
            for tag in ("table", "tr")
            for n, node in enumerate(page.all(tag), 1)
        }
        for cell_no, cell in enumerate(page.all("td", "th"), 1):
            yield row | {
                "cell_no": cell_no,
                "table_no": max(map(ordinals.get, cell.around("table")), default=None),
                "row_no": max(map(ordinals.get, cell.around("tr")), default=None),
                "tag": cell.tag,
                "spaced_text": cell.spaced,
                "tight_text": cell.tight,
            }


def web_page_anchors(data):
    for row in data["pages"]:
        for anchor_no, anchor in enumerate(parse_html(row["html"]).all("a"), 1):
            href = anchor.attributes.get("href")
            path = None if href is None else link_to_path(href)
            yield row | {
                "anchor_no": anchor_no,
                "href": href,
                "anchor_text": anchor.tight,
                "path": path,
            }


def info_table_choice(data):
    for row in _filter_pages_by_kind(data, *LABELS):
        table_no, score, _ = select_info_table(parse_html(row["html"]), row["kind"])
        yield row | {"table_no": table_no, "score": score}


def page_headings(data):
    pages = _filter_pages_by_kind(data, "country", *LABELS)
    return [
        row | {"heading": heading(parse_html(row["html"]), row["kind"])}
        for row in pages
    ]


def page_images(data):
    pages = _filter_pages_by_kind(data, "country", *LABELS)
    return [
        row | {"image_url": image(parse_html(row["html"]), row["kind"])}
        for row in pages
    ]


def country_details(data):
    return [
        row | record(row["html"], "country")
        for row in _filter_pages_by_kind(data, "country")
    ]


def person_details(data):
    return [
        row | record(row["html"], "person")
        for row in _filter_pages_by_kind(data, "person")
    ]


def weapon_details(data):
    return [
        row | record(row["html"], "weapon")
        for row in _filter_pages_by_kind(data, "weapon")
    ]


def index_sections(data):
    for page in sorted(
        _get_latest_pages(data, "index"), key=lambda page: page["page_id"]
    ):
        for section_pos, (title, entries) in enumerate(
            sections(page["html"]).items(), 1
        ):
            for item_pos, (name, link) in enumerate(entries, 1):
                yield {
                    "page_id": page["page_id"],
                    "section_pos": section_pos,
                    "item_pos": item_pos,
                    "section": title,
                    "country_name": name,
                    "country_link": link,
                }


def titled_links(data):
    return [
        row | item
        for row in _filter_pages_by_kind(data, "country")
        for item in items(row["html"])
    ]


def field_completeness(data):
    page_counts, filled_counts = Counter(), Counter()
    for row in _get_latest_pages(data, "country", *LABELS):
        for field, value in record(row["html"], row["kind"]).items():
            page_counts[row["kind"], field] += 1
            filled_counts[row["kind"], field] += value not in (None, "")
    for (kind, field), count in page_counts.items():
        filled = filled_counts[kind, field]
        yield {
            "kind": kind,
            "field": field,
            "pages": count,
            "filled": filled,
            "share": filled / count,
        }


def label_drift(data):
    occurrences = {}
    for row in _get_latest_pages(data, *LABELS):
        for label, value in select_info_table(parse_html(row["html"]), row["kind"])[2]:
            occurrences.setdefault((row["kind"], label), []).append(
                (row["page_id"], value)
            )
    for (kind, label), pairs in occurrences.items():
        yield {
            "kind": kind,
            "label": label,
            "expected": label in LABELS[kind],
            "pairs": len(pairs),
            "pages": len(dict(pairs)),
            "empty_values": sum(not value for _, value in pairs),
        }


def _get_page_versions(data):
    by_url = {}
    for row in _filter_pages_by_kind(data, "person"):
        by_url.setdefault(row["url"], []).append(row)
    return by_url.values()


def person_page_changes(data):
    for versions in _get_page_versions(data):
        for previous, current in pairwise(versions):
            old, new = record(previous["html"], "person"), record(
                current["html"], "person"
            )
            for field in (field for field in new if old[field] != new[field]):
                change = {
                    "field": field,
                    "old_value": old[field],
                    "new_value": new[field],
                }
                yield current | change | {"previous_page_id": previous["page_id"]}


def stream_person_records(data):
    for versions in _get_page_versions(data):
        yield versions[-1] | record(versions[-1]["html"], "person") | {
            "copies": len(versions)
        }
