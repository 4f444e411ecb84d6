"""Table loading helpers and scalar transformations shared by the reference implementations."""

import json
import re

import pyarrow.parquet as pq

SITE_ROOT = "https://annals.example"
PLURALS = {"country": "countries", "person": "persons", "weapon": "weapons"}
LINK_COLUMNS = {"country": "link", "person": "person_link", "weapon": "weapon_link"}
STAGES = ("raw", "bronze", "silver", "retry")


class InputTables(dict):
    """Lazily load a folder's Parquet tables as lists of dicts, deduplicated and sorted by their first column."""

    def __init__(self, folder):
        super().__init__()
        self.folder = folder

    def __missing__(self, name):
        if name in (
            "bronze_countries",
            "silver_countries",
            "raw_weapons",
            "bronze_weapons",
            "silver_weapons",
        ):
            layer_rows = self[
                "weapon_layers" if "weapons" in name else "country_layers"
            ]
            return self.setdefault(
                name, [row for row in layer_rows if row["table_name"] == name]
            )
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        rows_by_id = {row[table.column_names[0]]: row for row in table.to_pylist()}
        return self.setdefault(name, [rows_by_id[key] for key in sorted(rows_by_id)])


def copy_stored_tables(tables):
    """Return a mutable copy of the twelve layer and retry queue tables, keyed by entity and stage."""
    return {
        entity: {
            stage: [dict(row) for row in tables[f"{stage}_{plural}"]]
            for stage in STAGES
        }
        for entity, plural in PLURALS.items()
    }


def last_by_key(rows, key):
    return {key(row): row for row in rows}


def first_by_key(rows, key):
    return {key(row): row for row in reversed(list(rows))}


def clean(text):
    return (text or "").strip()


def long_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


def split_name(name):
    """Split a name into (given name, surname), using '' for a missing part."""
    surname, comma, given_name = clean(name).partition(",")
    return (given_name.strip(), surname.strip()) if comma else (surname, "")


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def link_to_path(link):
    if not link.strip():
        return ""
    path = re.sub("^https?://[^/]*", "", re.split("[#?]", link.strip())[0])
    return ("/" + path.removeprefix("/")).rstrip("/") or "/"


def link_to_slug(link):
    words = re.split(
        "[^a-z0-9_-]+", link_to_path(link).removeprefix("/country/").lower()
    )
    return "_".join(words).strip("_") or "unknown"


def link_to_url(entity, link):
    if entity == "country":
        return (
            link if link.strip().startswith("http") else SITE_ROOT + link_to_path(link)
        )
    return link if link.startswith("http") else SITE_ROOT + link


def get_entity_link(entry):
    return entry["country_link" if entry["entity"] == "country" else "item_link"]
