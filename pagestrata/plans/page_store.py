"""Jobs that keep the page store complete and up to date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from pagestrata.entities import COUNTRY
from pagestrata.operators.crawl import (
    IS_INDEX,
    PAGE_KEY,
    Crawl,
    locate_pages,
    get_latest_successful_fetches,
    page_coverage,
    plan_refresh,
)
from pagestrata.operators.ids import assign_ids, highest_id
from pagestrata.operators.joins import anti_join_ids, lookup_join, bloom_prefilter
from pagestrata.operators.ordering import last_per_key
from pagestrata.plans.runs import Run
from pagestrata.schemas import INPUT_SCHEMAS
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.session import run_in_parallel
from pagestrata.sources.page_store import PageStore
from pagestrata.sqltext import quote, union_all, with_columns


def log_coverage(run: Run, coverage: DataFrame) -> None:
    """Append one row to ``cache_log`` with the entry counts by ``state``."""
    log_tables = run.warehouse.tables(["cache_log"]).values()
    summary = coverage.selectExpr(
        f"{highest_id(log_tables) + 1}L AS id",
        f"{run.now} AS logged_at",
        "count(*) AS total",
        "count_if(state = 'cached') AS cached",
        "count_if(state = 'fetched') AS fetched",
        "count_if(state = 'error') AS errors",
    )
    run.warehouse.append("cache_log", run.stamp(summary))


def fill_country_pages(
    run: Run,
    countries: DataFrame,
    crawl: Crawl,
    store: PageStore,
    *,
    force: bool = False,
) -> DataFrame:
    """Add the listed country pages that are fetched but not yet stored to ``store``, and log the coverage.

    ``store`` holds the crawl's pages. With ``force``, pages that are already stored also get a new version.
    Returns the entries with their ``state``.
    """
    located = materialize(
        locate_pages(countries, crawl.without_store() if force else crawl, [COUNTRY])
    )
    coverage = materialize(page_coverage(countries, located, force=force))
    fetched = coverage.filter("state = 'fetched'")
    if force:
        fetched = last_per_key(fetched, ["slug"], "seq")
    run_in_parallel(
        run.spark,
        lambda: add_fetched_pages(store, crawl, fetched, "country"),
        lambda: log_coverage(run, coverage),
    )
    return coverage


def refresh_index_pages(store: PageStore, crawl: Crawl) -> None:
    """Store the latest successful fetch of each index URL, unless its content is unchanged."""
    index_crawl = replace(
        crawl, attempts=crawl.attempts.filter(IS_INDEX)
    ).without_store()
    stored = (
        store.read()
        .filter("kind = 'index'")
        .selectExpr("url", "page_id", "sha2(html, 256) AS digest")
    )
    fetched = with_columns(
        index_crawl.read_fetched(
            materialize(get_latest_successful_fetches(index_crawl))
        ),
        digest="sha2(html, 256)",
    )
    changed = lookup_join(
        fetched, last_per_key(stored, ["url"], "page_id"), ["url", "digest"], "anti"
    )
    add_fetched_pages(store, index_crawl, materialize(changed.drop("html")), "index")


def add_fetched_pages(
    store: PageStore, crawl: Crawl, fetches: DataFrame, kind: str
) -> None:
    """Append the pages that ``fetches`` identifies by ``url``, page key and ``decided_at``, as the latest versions."""
    with_ids = _assign_page_ids(
        fetches.selectExpr("url", "decided_at AS fetched_at", *PAGE_KEY), store.read()
    )
    store.append(with_columns(crawl.read_fetched(with_ids), kind=quote(kind)))


def merge_fetches(store: PageStore, crawl: Crawl, *, force: bool = False) -> DataFrame:
    """Merge successful fetches into ``store``. Returns each ``url``'s ``action`` and current ``page_id``.

    Index pages are upserted and others are insert-only, unless ``force`` upserts pages of every kind. Only new
    or changed pages are written, so kept pages are never read and repeating the merge writes nothing.
    """
    crawl = store.serve(crawl)
    plan = materialize(plan_refresh(crawl, force=force))
    replaced = plan.filter("action = 'replaced'").selectExpr(
        "stored_id AS page_id", "'page' AS entity", "url AS link"
    )
    stored = bloom_prefilter(crawl.near(replaced).pages, replaced, ["page_id"])
    stored = stored.selectExpr("page_id AS stored_id", "sha2(html, 256) AS digest")
    fetched = crawl.read_fetched(
        _assign_page_ids(plan.filter("source = 'fetch'"), crawl.pages)
    )
    fetched = with_columns(fetched, digest="sha2(html, 256)")
    changed, changed_count = materialize_with_count(
        lookup_join(fetched, stored, ["stored_id", "digest"], "anti")
    )
    if changed_count:
        store.append(changed)
    current = lookup_join(plan, changed.select("url", "page_id"), ["url"])
    return current.selectExpr(
        "url", "action", "coalesce(page_id, stored_id) AS page_id"
    )


def build_refreshed_store(crawl: Crawl, *, force: bool = False) -> DataFrame:
    """Return the crawl's pages as :func:`merge_fetches` would leave them: one row per ``url``, with its ``action``.

    Kept pages go directly from the scan to the result; only the fetched pages are shuffled.
    """
    plan = materialize(plan_refresh(crawl, force=force))
    kept_ids = plan.filter("action = 'kept'").selectExpr("stored_id AS page_id")
    superseded_ids = lookup_join(
        crawl.pages.select("page_id"), kept_ids, ["page_id"], "anti"
    )
    kept_pages = with_columns(
        anti_join_ids(crawl.pages, superseded_ids, "page_id"), action="'kept'"
    )
    fetched = crawl.read_fetched(
        _assign_page_ids(plan.filter("source = 'fetch'"), crawl.pages)
    )
    return union_all(
        pages.selectExpr(*INPUT_SCHEMAS["site_pages"], "action")
        for pages in (kept_pages, fetched)
    )


def _assign_page_ids(fetched: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Assign each fetched page a ``page_id`` greater than any in ``stored_pages``."""
    max_page_id = highest_id([stored_pages.selectExpr("page_id AS id")])
    return assign_ids(fetched, "page_ref", max_page_id).withColumnRenamed(
        "id", "page_id"
    )
