"""Data quality checks that detect site changes affecting the extraction rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.functions.urls import SITE_ROOT, link_path, link_slug
from pagestrata.operators import details
from pagestrata.operators.crawl import parse_latest_pages
from pagestrata.operators.entries import filter_linked_entries
from pagestrata.operators.joins import lookup_join, bloom_prefilter
from pagestrata.operators.ordering import with_previous_value
from pagestrata.operators.partitions import repartition_small_input
from pagestrata.scratch import materialize_with_metrics
from pagestrata.sqltext import case_when, quote, quote_all, sql


def compute_field_completeness(
    pages: DataFrame, site_root: str = SITE_ROOT
) -> DataFrame:
    """Compute the fill rate of each extracted field per kind, using the latest version of each page."""
    kind_filters = {kind: f"kind = {quote(kind)}" for kind in details.KINDS}
    records = parse_latest_pages(
        pages.filter(f"kind IN ({quote_all(details.KINDS)})"),
        lambda df: details.extract_records_by_kind(
            df.select("page_id", "kind", "html"), kind_filters, site_root
        ),
    )
    has_value_maps = {}
    for kind in details.KINDS:
        fields = records.schema[kind].dataType.names
        map_entries = ", ".join(
            f"{quote(name)}, string({kind}.{name}) != ''" for name in fields
        )
        has_value_maps[kind] = f"map({map_entries})"
    return sql(
        f"""SELECT kind, field, count(*) AS pages, count_if(has_value) AS filled,
                   count_if(has_value) / count(*) AS share
            FROM $records LATERAL VIEW explode({case_when("kind", has_value_maps)}) AS field, has_value
            GROUP BY kind, field""",
        records=records,
    )


def count_fact_labels(pages: DataFrame) -> DataFrame:
    """Count each fact table label per kind on the latest pages, and flag whether it is expected."""
    labels = parse_latest_pages(
        pages.filter(f"kind IN ({quote_all(details.FACTS)})"),
        lambda df: details.extract_fact_labels(df.select("page_id", "kind", "html")),
    )
    is_expected = {
        kind: f"label IN ({quote_all(details.expected_labels(kind))})"
        for kind in details.FACTS
    }
    return sql(
        f"""
        SELECT kind, label, {case_when("kind", is_expected)} AS expected, count(empty) AS pairs,
               count_if(empty IS NULL) AS pages, count_if(empty) AS empty_values
        FROM $pages LATERAL VIEW inline(concat(
            pairs,
            transform(array_distinct(pairs.label),
                      once -> named_struct('label', once, 'empty', boolean(NULL))))) AS label, empty
        GROUP BY kind, label
        """,
        pages=labels,
    )


def diff_page_versions(
    pages: DataFrame, kind: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return one row per field that changed between consecutive stored versions of a page.

    URLs with a single version have nothing to compare, so they are prefiltered before parsing.
    """
    pages = pages.filter(f"kind = {quote(kind)}").select("page_id", "url", "html")
    multi_version_urls = sql(
        "SELECT url FROM $pages GROUP BY url HAVING count(*) > 1", pages=pages
    )
    records = details.records(
        repartition_small_input(
            bloom_prefilter(pages, multi_version_urls, ["url"]), pages
        ),
        kind,
        site_root,
    )
    fields = records.columns[2:]
    records, id_range = materialize_with_metrics(
        records.selectExpr(
            "url", "page_id", f"struct(page_id, {', '.join(fields)}) AS record"
        ),
        low="coalesce(min(page_id), 0)",
        high="coalesce(max(page_id), 0)",
    )
    stack_args = ", ".join(
        f"{quote(f)}, string(previous.{f}), string(record.{f})" for f in fields
    )
    return sql(
        f"""SELECT page_id, field, url, previous.page_id AS previous_page_id, old_value, new_value
            FROM $copies LATERAL VIEW stack({len(fields)}, {stack_args}) AS field, old_value, new_value
            WHERE previous IS NOT NULL AND old_value IS DISTINCT FROM new_value""",
        copies=with_previous_value(
            records,
            ["url"],
            "page_id",
            "record",
            id_range["high"] - id_range["low"] + 1,
        ),
    )


def find_slug_collisions(countries: DataFrame) -> DataFrame:
    """Return the paths of listed countries whose cache slug collides with that of another path."""
    paths = sql(
        f"""SELECT {link_slug("link")} AS slug, {link_path("link")} AS path,
                   sum(entries) AS entries, min(first_seq) AS first_seq
            FROM (SELECT link, count(*) AS entries, min(seq) AS first_seq FROM $rows GROUP BY link)
            GROUP BY ALL""",
        rows=filter_linked_entries(countries),
    )
    colliding_slugs = sql(
        "SELECT slug, count(*) AS paths FROM $rows GROUP BY slug HAVING paths > 1",
        rows=paths,
    )
    return lookup_join(paths, colliding_slugs, ["slug"], "inner")
