"""Build child listings and envelopes from listings by following their links through the crawl."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pagestrata.entities import CHILD_ENTITIES, COUNTRY, ENTITIES, Entity
from pagestrata.operators.crawl import PAGE_KEY, Crawl, parse_latest_pages
from pagestrata.operators.details import extract_records_by_kind
from pagestrata.operators.entries import ENTITY_LINK, filter_linked_entries
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.link_lists import index_sections, titled_links
from pagestrata.operators.ordering import first_per_key, with_row_number
from pagestrata.schemas import DETAILS_COLUMNS, ENTRY_COLUMNS
from pagestrata.scratch import materialize
from pagestrata.sqltext import case_when, quote, sql, struct, with_columns

# Join a page's items to its entries in slices of this size, to spread a long list across many tasks.
ITEMS_PER_SLICE = 1_000


def list_countries(pages: DataFrame) -> DataFrame:
    """Return the countries on the latest version of each index page, with its ``page_id`` and ``url``."""
    index_pages = pages.filter("kind = 'index'")
    return parse_latest_pages(
        index_pages,
        lambda latest: index_sections(latest.select("page_id", "url", "html")),
    )


def country_entries(pages: DataFrame, page_order: str = "page_id") -> DataFrame:
    """Return one country listing for all index pages, ordered by ``page_id`` or ``url``, section and item."""
    numbered = with_row_number(
        materialize(list_countries(pages)),
        [page_order, "section_pos", "item_pos"],
        "seq",
    )
    entries = with_columns(
        numbered, entity="'country'", item_name="string(NULL)", item_link="string(NULL)"
    )
    return entries.selectExpr(*ENTRY_COLUMNS)


def list_children(
    countries: DataFrame,
    resolved_links: DataFrame,
    crawl: Crawl,
    entities: Sequence[Entity] = CHILD_ENTITIES,
) -> DataFrame:
    """Expand country entries into the persons and weapons on their pages, numbered by ``seq``.

    ``resolved_links`` maps each country link to its page. Entries with the same section, name and page
    would yield the same children, so they are deduplicated first, keeping the earliest.
    """
    country_pages = resolved_links.filter("page_ref IS NOT NULL")
    crawl = crawl.near(country_pages)
    country_pages = country_pages.select("link", *PAGE_KEY)
    entries = filter_linked_entries(countries).selectExpr(
        "seq AS parent_seq", "section", "country_name", "link"
    )
    parents = first_per_key(
        lookup_join(entries, country_pages, ["link"], "inner"),
        ["section", "country_name", *PAGE_KEY],
        "parent_seq",
    )
    items = materialize(
        titled_links(
            crawl.for_entities([COUNTRY]).scan(country_pages), entities
        ).distinct()
    )
    max_positions = sql(
        "SELECT page_ref, source, max(item_pos) AS items FROM $items GROUP BY ALL",
        items=items,
    )
    parent_slices = lookup_join(parents, max_positions, PAGE_KEY, "inner").selectExpr(
        "*", f"explode(sequence(0L, items div {ITEMS_PER_SLICE})) AS slice"
    )
    children = sql(
        f"""SELECT entity, parent_seq, item_pos, section, country_name, link AS country_link,
                   item_name, item_link
            FROM $items i JOIN $parents p ON i.page_ref <=> p.page_ref AND i.source = p.source
                                             AND item_pos div {ITEMS_PER_SLICE} = slice""",
        items=items,
        parents=parent_slices,
    )
    deduplicated = first_per_key(
        children, ["entity", "section", "country_name", "item_link"], "parent_seq"
    )
    return with_row_number(deduplicated, ["parent_seq", "entity", "item_pos"], "seq")


def build_envelopes(
    entries: DataFrame,
    resolved_links: DataFrame,
    crawl: Crawl,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Build an envelope for each entry, containing either its page's details or an error.

    ``resolved_links`` maps each link to its page or error. A country without a link is a success whose
    details contain only its section; a child without a link is an error.
    """
    pages = resolved_links.select("entity", "link", *PAGE_KEY, "error")
    entries_with_pages = lookup_join(
        with_columns(entries, link=ENTITY_LINK), pages, ["link", "entity"]
    )
    no_link_error = case_when(
        "entity", {c.name: quote(f"missing {c.link_column}") for c in CHILD_ENTITIES}
    )
    no_link_details = (
        f"IF(entity = 'country', {_details_struct({'alliance': 'section'})}, NULL)"
    )
    return add_details(entries_with_pages, pages, crawl, entities).selectExpr(
        *ENTRY_COLUMNS,
        f"IF(link != '', details, {no_link_details}) AS details",
        f"IF(link != '', error, {no_link_error}) AS error",
    )


def add_details(
    rows: DataFrame, wanted: DataFrame, crawl: Crawl, entities: Sequence[Entity]
) -> DataFrame:
    """Add ``details`` to rows that have an ``entity``, a ``link`` and, if the page exists, a page key.

    ``wanted`` lists the same links, pages and entities, and may contain duplicates. Each page is parsed once,
    then the extraction rules of each entity that references it are applied.
    """
    kinds = [entity.name for entity in entities]
    flags = {f"as_{kind}": f"entity = {quote(kind)}" for kind in kinds}
    wanted = wanted.filter("page_ref IS NOT NULL")
    pages = crawl.near(wanted).for_entities(entities).scan(wanted, **flags)
    records = extract_records_by_kind(
        pages, dict(zip(kinds, flags, strict=True)), crawl.site_root
    )
    extracted = lookup_join(
        rows, records.drop(*flags).dropDuplicates(PAGE_KEY), PAGE_KEY
    )
    details = case_when(
        "entity", {entity.name: _details_from_record(entity) for entity in entities}
    )
    return with_columns(
        extracted, details=f"IF(page_ref IS NULL, NULL, {details})"
    ).drop(*kinds)


def _details_from_record(entity: Entity) -> str:
    values = {
        key: f"{entity.name}.{field}" for key, field in entity.detail_keys.items()
    }
    return _details_struct(values | {"link": "link"} if entity.is_child else values)


def _details_struct(values: Mapping[str, str]) -> str:
    return struct(
        {
            key: values.get(key, f"CAST(NULL AS {type_})")
            for key, type_ in DETAILS_COLUMNS.items()
        }
    )
