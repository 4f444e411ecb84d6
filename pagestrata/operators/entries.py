"""Operators for listing entries: links, JSON conversion, deduplication and row limits for trial runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagestrata.entities import CHILD_ENTITIES, ENTITIES, Entity
from pagestrata.functions.text import first_non_empty
from pagestrata.operators.ordering import first_per_key, take_lowest
from pagestrata.sqltext import case_when, quote_all, struct, with_columns

# SQL expression for the link to the entry's detail page.
ENTITY_LINK = "IF(entity = 'country', country_link, item_link)"

_JSON_KEYS = dict.fromkeys(key for entity in ENTITIES for key in entity.entry_keys)
ENTRY_JSON_SCHEMA = f"STRUCT<{', '.join(f'{key} STRING' for key in _JSON_KEYS)}>"


def entry_to_json(entity: Entity) -> str:
    """Return a SQL expression that packs an entry's columns into the struct used in saved files and payloads."""
    return struct(entity.entry_keys)


def entry_from_json(record: str, *, plain_link: bool = False) -> dict[str, str]:
    """Return SQL expressions that unpack ``record`` into entry columns, based on the row's ``entity``.

    ``record`` is a struct of type ``ENTRY_JSON_SCHEMA``. With ``plain_link``, the ``link`` key is used as a
    fallback when a child's entity-specific link key is empty.
    """
    item_links = {
        child.name: f"{record}.{child.link_column}" for child in CHILD_ENTITIES
    }
    if plain_link:
        item_links = {
            name: first_non_empty(link_expr, f"{record}.link")
            for name, link_expr in item_links.items()
        }
    return {
        "country_name": f"IF(entity = 'country', {record}.name, {record}.country_name)",
        "country_link": f"IF(entity = 'country', {record}.link, {record}.country_link)",
        "item_name": case_when(
            "entity", {c.name: f"{record}.{c.name}_name" for c in CHILD_ENTITIES}
        ),
        "item_link": case_when("entity", item_links),
    }


def filter_by_entities(df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Keep the entries or envelopes that belong to the given entities."""
    return df.filter(f"entity IN ({quote_all(entity.name for entity in entities)})")


def filter_linked_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries with a non-empty detail page link, and add it as ``link``."""
    return with_columns(entries, link=ENTITY_LINK).filter("link != ''")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate linked entries, keeping the first by ``seq`` and counting occurrences in ``copies``."""
    keys = ["entity", "section", "country_name", "link"]
    return first_per_key(filter_linked_entries(entries), keys, "seq", copies="count(*)")


def limit_extraction(entries: DataFrame, limit: int | None) -> DataFrame:
    """Keep entries up to the ``limit``-th linked one. Entries without a link need no page and are not counted."""
    if limit is None:
        return entries
    return _apply_entry_limit(
        entries, filter_linked_entries(entries).select("seq"), limit
    )


def limit_load(envelopes: DataFrame, limit: int | None) -> DataFrame:
    """Keep the first ``limit`` envelopes regardless of outcome. Duplicates of the same ``seq`` count once."""
    if limit is None:
        return envelopes
    return _apply_entry_limit(envelopes, envelopes.select("seq").distinct(), limit)


def _apply_entry_limit(df: DataFrame, counted_seqs: DataFrame, limit: int) -> DataFrame:
    if limit <= 0:
        return df.limit(0)
    max_seq, row_count = (
        take_lowest(counted_seqs, "seq", limit)
        .selectExpr("max(seq)", "count(*)")
        .first()
    )
    return df if row_count < limit else df.filter(f"seq <= {max_seq}")
