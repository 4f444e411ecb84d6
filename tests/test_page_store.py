"""Tests for page store writes, lookup source filtering and partition pruning."""

from dataclasses import replace

import pytest

from pagestrata.cli import main
from pagestrata.entities import COUNTRY, PERSON
from pagestrata.functions.urls import link_slug
from pagestrata.operators import joins
from pagestrata.operators.crawl import bucket_expr, locate_pages
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.extraction import build_envelopes
from pagestrata.operators.ordering import last_per_key
from pagestrata.plans.page_store import fill_country_pages, build_refreshed_store
from pagestrata.plans.retries import drain_queue
from pagestrata.plans.runs import Run
from pagestrata.queries.fetching_sql import (
    PAGE_STORE_FORCED_REFRESH,
    PAGE_STORE_REFRESH,
)
from pagestrata.scratch import materialize
from pagestrata.sources.inputs import read_crawl, read_table, read_tables
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse
from tests.expectations import assert_same_rows, rows_of, run_sql


@pytest.fixture
def countries(spark, larger_sample_dir):
    return filter_by_entities(
        read_table(spark, larger_sample_dir, "listings"), [COUNTRY]
    )


@pytest.fixture
def crawl(spark, larger_sample_dir):
    return read_crawl(spark, larger_sample_dir)


def test_backfilled_pages_are_cache_hits_on_next_run(
    spark, warehouse, countries, crawl, tmp_path
):
    store = PageStore.open(str(tmp_path / "store"), crawl.pages)
    for _ in range(2):
        fill_country_pages(
            Run(warehouse), countries, replace(crawl, pages=store.read()), store
        )

    first, second = sorted(warehouse.read("cache_log").collect())
    assert (first.id, second.id, second.fetched) == (1, 2, 0)
    assert (
        first.total
        == first.cached + first.fetched + first.errors
        == second.cached + second.errors
    )
    assert crawl.pages.exceptAll(store.read()).isEmpty()
    assert (
        store.read().select("page_id").distinct().count() - crawl.pages.count()
        == first.fetched
        > 0
    )


def test_lookup_can_exclude_store_or_fetches(countries, crawl):
    def get_sources(crawl_subset):
        return {
            row.source
            for row in locate_pages(countries, crawl_subset, [COUNTRY]).collect()
        } - {"missing"}

    assert (
        get_sources(crawl.without_store()),
        get_sources(crawl.without_fetches()),
    ) == ({"fetch"}, {"store"})


def test_store_refresh_is_idempotent(crawl, tmp_path):
    once_df = PageStore.open(str(tmp_path), build_refreshed_store(crawl)).read()
    twice_df = build_refreshed_store(replace(crawl, pages=once_df))
    first, second = (
        sorted(df.select("url", "kind", "html").collect()) for df in (once_df, twice_df)
    )
    assert first == second
    assert len(first) == once_df.select("page_id").distinct().count()
    assert len(first) > crawl.pages.select("url").distinct().count()


@pytest.mark.parametrize("cells", [1 << 21, 1])
def test_refresh_does_not_shuffle_unchanged_pages(spark, odd_dir, monkeypatch, cells):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "SIEVE_CELLS", cells)
    merged_df = build_refreshed_store(read_crawl(session, odd_dir))
    assert_same_rows(
        rows_of(merged_df),
        run_sql(PAGE_STORE_REFRESH, odd_dir),
        ["url", "action", "html"],
    )
    unchanged = (
        merged_df.filter("action = 'kept'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .children()
        .head()
    )
    unchanged = session._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        session._jsparkSession, unchanged
    )
    # Possible false positives are joined only when the superseded IDs exceed the bitmap's capacity.
    assert (
        "Exchange hashpartitioning"
        in unchanged.queryExecution().executedPlan().toString()
    ) == (cells == 1)


def test_unpartitioned_tables_are_not_detected_as_partitioned(spark, crawl, tmp_path):
    crawl.attempts.write.parquet(f"{tmp_path}/fetch_attempts.parquet")
    assert PageStore.open(str(tmp_path), crawl.pages).buckets is None
    assert read_crawl(spark, str(tmp_path)).pages.count() == crawl.pages.count()


def test_repeated_in_place_merge_writes_no_files(spark, odd_dir, tmp_path):
    def snapshot_files():
        return {
            (path, path.stat().st_mtime_ns) for path in tmp_path.glob("*/**/*.parquet")
        }

    cli_args = [
        "store",
        "--crawl",
        odd_dir,
        "--page-store",
        str(tmp_path),
        "--buckets",
        "2",
    ]
    snapshots = []
    for extra_args in ([], ["--force"], ["--force"]):
        main([*cli_args, *extra_args], spark)
        snapshots.append(snapshot_files())
    assert snapshots[0] < snapshots[1] == snapshots[2]
    latest_df = last_per_key(PageStore(spark, str(tmp_path)).read(), ["url"], "page_id")
    assert_same_rows(
        rows_of(latest_df), run_sql(PAGE_STORE_FORCED_REFRESH, odd_dir), ["url", "html"]
    )


def test_small_lookup_prunes_crawl_partitions(
    spark, crawl, larger_sample_dir, tmp_path
):
    store = PageStore.open(str(tmp_path / "store"), crawl.pages, buckets=128)
    store.add_attempts(crawl.attempts)
    initial_tables = read_tables(spark, larger_sample_dir, "alliances", "retry_persons")
    entries_df = spark.createDataFrame(
        read_table(spark, larger_sample_dir, "listings").toArrow()[:6]
    )

    def run_lookups(source, name):
        drain = drain_queue(
            Run(Warehouse.build(spark, str(tmp_path / name), initial_tables)),
            PERSON,
            source,
            6,
        )
        located_df = materialize(locate_pages(entries_df, source))
        envelopes_df = build_envelopes(entries_df, located_df, source)
        return (
            sorted(drain.outcomes.collect()),
            sorted(envelopes_df.collect()),
            located_df,
        )

    *expected, located_df = run_lookups(crawl, "whole")
    assert any(row.details for row in expected[0]) and any(
        row.details for row in expected[1]
    )
    links = [(row.url, row.link) for row in expected[0] + located_df.collect()]
    links = spark.createDataFrame(links, ["url", "link"])
    keys_df = links.selectExpr(f"explode(array(url, {link_slug('link')})) AS key")
    required_partitions = {
        f"bucket={bucket}"
        for (bucket,) in keys_df.selectExpr(bucket_expr("key", 128)).collect()
    }
    sizes = {
        path: path.stat().st_size
        for path in (tmp_path / "store").glob("*/**/*.parquet")
    }
    assert sum(
        size for path, size in sizes.items() if path.parent.name in required_partitions
    ) < 0.2 * sum(sizes.values())
    for path in (path for path in sizes if path.parent.name not in required_partitions):
        path.write_bytes(b"made unreadable on purpose")
    assert list(run_lookups(read_crawl(spark, store.folder), "pruned")[:2]) == expected
