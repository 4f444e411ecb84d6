"""Queries over stored pages: HTML structure, record extraction, link lists and drift monitoring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pagestrata.operators import (
    details,
    extraction,
    link_lists,
    monitoring,
    page_structure,
)
from pagestrata.sources.inputs import read_table
from pagestrata.sqltext import quote_all


def page_elements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tables, rows, cells, links, bold elements, headings and images of every stored page."""
    pages = read_table(spark, sf_dir, "site_pages")
    return page_structure.count_elements(pages.select("page_id", "html"))


def page_table_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the tables of every stored page into ordered cells with their text."""
    pages = read_table(spark, sf_dir, "site_pages")
    return page_structure.table_cells(pages.select("page_id", "html"))


def web_page_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the links from arbitrary web pages, as a starting point for crawling another site."""
    return page_structure.anchors(
        read_table(spark, sf_dir, "pages").select("page_id", "html")
    )


def info_table_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the HTML table selected as the fact table of each person and weapon page, with its score."""
    return details.find_fact_tables(_read_pages_by_kind(spark, sf_dir, details.FACTS))


def page_headings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the heading that names the country, person or weapon on each detail page."""
    return details.headings(_read_pages_by_kind(spark, sf_dir, details.KINDS))


def page_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the absolute URL of each detail page's flag, portrait or photo."""
    return details.images(_read_pages_by_kind(spark, sf_dir, details.KINDS))


def country_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract names, death counts, population, entry date and flag from every country page."""
    return _extract_records(spark, sf_dir, "country")


def person_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract names, dates, country, category, gender and portrait from every biography page."""
    return _extract_records(spark, sf_dir, "person")


def weapon_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract name, origin, type, measurements and photo from every weapon page."""
    return _extract_records(spark, sf_dir, "weapon")


def index_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the countries under each section title of the current index pages."""
    return extraction.list_countries(read_table(spark, sf_dir, "site_pages")).drop(
        "url"
    )


def titled_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the persons and weapons that each stored country page links to."""
    return link_lists.titled_links(
        _read_pages_by_kind(spark, sf_dir, ["country"]).drop("kind")
    )


def field_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the completeness of each field on the current pages; a drop indicates changed markup."""
    return monitoring.compute_field_completeness(
        read_table(spark, sf_dir, "site_pages")
    )


def label_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the labels in current fact tables, to detect new or renamed labels that are not extracted."""
    return monitoring.count_fact_labels(read_table(spark, sf_dir, "site_pages"))


def person_page_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fields that changed between versions of a biography page; the layers never load these updates."""
    return monitoring.diff_page_versions(
        read_table(spark, sf_dir, "site_pages"), "person"
    )


def _read_pages_by_kind(
    spark: SparkSession, folder: str, kinds: Iterable[str]
) -> DataFrame:
    pages = read_table(spark, folder, "site_pages").filter(
        f"kind IN ({quote_all(kinds)})"
    )
    return pages.select("page_id", "kind", "html")


def _extract_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return details.records(
        _read_pages_by_kind(spark, folder, [kind]).drop("kind"), kind
    )
