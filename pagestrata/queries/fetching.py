"""Queries on the crawler log and page store: fetch outcomes, retry delays, page lookups and worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import COUNTRY
from pagestrata.functions.urls import country_url, item_url, link_path, link_slug
from pagestrata.operators import fetches, monitoring
from pagestrata.operators.crawl import PAGE_KEY, Crawl, locate_pages, worklist
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.joins import lookup_join
from pagestrata.plans.page_store import (
    fill_country_pages,
    merge_fetches,
    build_refreshed_store,
)
from pagestrata.plans.runs import Run
from pagestrata.queries.workspace import (
    copy_crawl,
    create_warehouse,
    output_path,
    write_output,
)
from pagestrata.scratch import materialize
from pagestrata.sources.inputs import read_crawl, read_table, read_tables
from pagestrata.sources.page_store import PageStore
from pagestrata.sqltext import sql


def fetch_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Determine each fetch's outcome from its attempts: a page, an error, or still pending."""
    return fetches.outcomes_with_pages(read_table(spark, sf_dir, "fetch_attempts"))


def fetch_retry_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the crawler's delay after each attempt that will be retried."""
    return fetches.compute_retry_delays(read_table(spark, sf_dir, "fetch_attempts"))


def approx_fetch_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the time that fetches spend in retries."""
    return fetches.duration_percentiles(read_table(spark, sf_dir, "fetch_attempts"))


def link_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the normalized path, cache slug and resolved URLs of each known link."""
    return sql(
        f"""
        SELECT link, {link_path("link")} AS path, {link_slug("link")} AS slug,
               {item_url("link")} AS item_url, {country_url("link")} AS country_url
        FROM (SELECT explode(array(country_link, item_link)) AS link FROM $listings
              UNION SELECT url FROM $site_pages)
        WHERE link IS NOT NULL
        """,
        **read_tables(spark, sf_dir, "listings", "site_pages"),
    )


def slug_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct country links that share a cache slug and would resolve to the same cached page."""
    return monitoring.find_slug_collisions(
        filter_by_entities(read_table(spark, sf_dir, "listings"), [COUNTRY])
    )


def page_lookup(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the page or error for each listed link, and write the URLs that still need fetching."""
    return _run_page_lookup(
        read_table(spark, sf_dir, "listings"), read_crawl(spark, sf_dir), output
    )


def partitioned_page_lookup(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the crawl into a partitioned store, and look up the listed links using partition pruning."""
    store = copy_crawl(spark, sf_dir, output)
    return _run_page_lookup(
        read_table(spark, sf_dir, "listings"), read_crawl(spark, store.folder), output
    )


def fetch_worklist(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the crawler's worklist: listed pages that are still missing, with any retry delay."""
    worklist_df = worklist(
        read_table(spark, sf_dir, "listings"), read_crawl(spark, sf_dir)
    )
    return write_output(worklist_df, output, "worklist")


def page_store_refresh(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, force: bool = False
) -> DataFrame:
    """Write the page store, adding new pages and replacing index pages (all fetched pages with ``force``)."""
    merged = build_refreshed_store(read_crawl(spark, sf_dir), force=force)
    written = write_output(
        merged, output_path(spark, output, "page_store"), "site_pages.parquet"
    )
    return written.select("url", "action", "html")


def page_store_forced_refresh(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page store, replacing every page that was fetched successfully."""
    return page_store_refresh(spark, sf_dir, output, force=True)


def page_store_merge(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the fetched pages into a partitioned store in place, and return the current page for each URL."""
    crawl = read_crawl(spark, sf_dir)
    store = PageStore.open(output_path(spark, output, "page_store"), crawl.pages)
    current = merge_fetches(store, crawl)
    return lookup_join(store.read(), current.drop("url"), ["page_id"], "inner").select(
        "url", "action", "html"
    )


def country_cache_fill_job(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, force: bool = False
) -> DataFrame:
    """Add missing country pages to a copy of the store, and return each entry's cache state."""
    crawl = read_crawl(spark, sf_dir)
    store = PageStore.open(output_path(spark, output, "page_store"), crawl.pages)
    countries = filter_by_entities(read_table(spark, sf_dir, "listings"), [COUNTRY])
    run = Run(create_warehouse(spark, output))
    coverage = fill_country_pages(
        run, countries, store.serve(crawl), store, force=force
    )
    return coverage.selectExpr("seq", "slug", "url AS country_url", "state")


def country_cache_forced_refresh(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh every listed country page in a copy of the store from the crawl, even if already cached."""
    return country_cache_fill_job(spark, sf_dir, output, force=True)


def _run_page_lookup(entries: DataFrame, crawl: Crawl, output: str | None) -> DataFrame:
    located = materialize(locate_pages(entries, crawl))
    write_output(
        located.filter("source = 'missing'").select("url").distinct(),
        output,
        "to_fetch",
    )
    return lookup_join(
        located, crawl.near(located).page_lengths(), PAGE_KEY
    ).selectExpr(
        "entity",
        "link",
        "url",
        "source",
        "IF(source = 'store', page_ref, NULL) AS page_id",
        "html_chars",
        "error",
    )
