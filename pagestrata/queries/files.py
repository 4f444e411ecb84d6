"""Queries on files shared between runs: cached pages, saved documents and exported envelopes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import COUNTRY, WEAPON
from pagestrata.functions.urls import link_slug
from pagestrata.operators.entries import filter_linked_entries, filter_by_entities
from pagestrata.operators.repeats import deduplicate_by_id
from pagestrata.queries.workspace import output_path, write_output
from pagestrata.sources import documents, page_folder
from pagestrata.sources.inputs import read_table
from pagestrata.sources.saved_json import export_json, import_json
from pagestrata.sqltext import quote

_MISSPELT = (
    "military_deaths",
    "civilian_deaths",
    "civilian_holocaust_deaths",
    "length",
    "barrel_length",
)


def page_folder_scan(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the country pages to a directory of HTML files, and read back the listed ones."""
    folder = output_path(spark, output, "html")
    page_folder.write_cache(
        read_table(spark, sf_dir, "site_pages").filter("kind = 'country'"), folder
    )
    entries = filter_linked_entries(
        filter_by_entities(read_table(spark, sf_dir, "listings"), [COUNTRY])
    )
    slugs = entries.selectExpr(f"{link_slug('link')} AS slug").distinct()
    return page_folder.read_pages(slugs, folder).selectExpr(
        "slug",
        "concat(slug, '.html') AS file_name",
        "html IS NOT NULL AS found",
        "html",
    )


def nested_page_folder_scan(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the country pages as HTML files in subdirectories, then list and read them all in parallel."""
    folder = output_path(spark, output, "html")
    country_pages = read_table(spark, sf_dir, "site_pages").filter("kind = 'country'")
    page_folder.write_cache(country_pages, folder, nested=True)
    return page_folder.scan_pages(spark, folder).select("url", "html")


def saved_listing_scan(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse saved listings into ordered entries, and write a report of unreadable files."""
    return _scan_saved_records(
        spark, sf_dir, output, "listing", documents.decode_listings
    )


def saved_envelope_scan(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse saved envelopes into typed rows, fix misspelled field names, and report unreadable files."""
    records = _scan_saved_records(
        spark, sf_dir, output, "details", documents.decode_envelopes
    )
    column_exprs = {**COUNTRY.bronze, **WEAPON.bronze}
    return records.selectExpr(
        "* EXCEPT (details, error)",
        "details IS NOT NULL AS has_details",
        "error",
        *(f"{column_exprs[name]} AS {name}" for name in _MISSPELT),
    )


def envelope_json_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the envelopes as JSON twice, overwriting the first export, and read them back."""
    deduplicated = deduplicate_by_id(read_table(spark, sf_dir, "envelopes"), "seq")
    folder = output_path(spark, output, "saved")
    for _ in range(2):
        export_json(deduplicated, folder, "envelopes")
    return import_json(spark, folder, "envelopes").selectExpr(
        "* EXCEPT (details, error, produced_at)",
        "details IS NOT NULL AS has_details",
        "details.name AS details_name",
        "details.population",
        "error",
    )


def _scan_saved_records(
    spark: SparkSession,
    folder: str,
    output: str | None,
    stage: str,
    decode: Callable[[documents.ScanResult], documents.ScanResult],
) -> DataFrame:
    saved_files = read_table(spark, folder, "saved_files").filter(
        f"stage = {quote(stage)}"
    )
    records, unreadable = decode(documents.cut_bodies(saved_files))
    write_output(unreadable, output, "unreadable_files")
    return records
