"""Resolve links to pages, using the page store first and the crawler's fetch log as a fallback.

Stored copies and fetches are selected by id only. A page is then identified by its ``source``
('store' or 'fetch') and its ``page_ref``, the id of the stored copy or of the successful attempt.
Each selected page is parsed once, in the task that reads it, however many entries reference it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pagestrata.entities import COUNTRY, ENTITIES, Entity
from pagestrata.functions.urls import (
    INDEX_PATH,
    SITE_ROOT,
    country_url,
    item_url,
    link_path,
    link_slug,
)
from pagestrata.operators.entries import filter_linked_entries, filter_by_entities
from pagestrata.operators.fetches import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    resolve_fetch_outcomes,
    get_completed_fetch_per_url,
    get_successful_bodies,
)
from pagestrata.operators.joins import lookup_join, bloom_prefilter
from pagestrata.operators.partitions import fits_broadcast, repartition_small_input
from pagestrata.scratch import materialize
from pagestrata.sqltext import quote, sql, union_all, with_columns

NOT_FETCHED = "not fetched"
PAGE_KEY = ("page_ref", "source")
IS_INDEX = f"{link_path('url')} = {quote(INDEX_PATH)}"
# Lookup key of a stored page: the slug for country pages, the URL for all others.
PAGE_LOOKUP_KEY = f"IF(kind = 'country', {link_slug('url')}, url)"


def bucket_expr(key: str, num_buckets: int) -> str:
    """Return a SQL expression that hashes ``key`` to its partition in a bucketed table."""
    return f"int(pmod(xxhash64({key}), {num_buckets}))"


@dataclass(frozen=True)
class Crawl:
    """A crawler's output: the page store and the log of fetch attempts."""

    pages: DataFrame
    attempts: DataFrame
    site_root: str = SITE_ROOT
    policy: RetryPolicy = DEFAULT_RETRY_POLICY
    #: Number of ``bucket`` partitions in each table; see :mod:`..sources.page_store`.
    page_buckets: int | None = None
    attempt_buckets: int | None = None

    @property
    def url(self) -> str:
        """SQL expression for the URL to fetch, given a row's ``entity`` and ``link``."""
        country_expr = country_url("link", self.site_root)
        item_expr = item_url("link", self.site_root)
        return f"IF(entity = 'country', {country_expr}, {item_expr})"

    def without_store(self) -> Crawl:
        """Return a copy with an empty page store, for retries and for lookups that force a refresh."""
        return replace(self, pages=self.pages.limit(0))

    def without_fetches(self) -> Crawl:
        """Return a copy with an empty fetch log, for store-only lookups."""
        return replace(self, attempts=self.attempts.limit(0))

    def for_entities(self, entities: Sequence[Entity]) -> Crawl:
        """Return the crawl restricted to the stored pages that these entities' links can resolve to."""
        if any(entity.is_child for entity in entities):
            return self
        return replace(self, pages=self.pages.filter("kind = 'country'"))

    def near(self, links: DataFrame) -> Crawl:
        """Prune both tables to the partitions that can match the given ``entity`` and ``link`` rows."""
        if not self.page_buckets and not self.attempt_buckets:
            return self
        urls = links.selectExpr("entity", "link", f"{self.url} AS url")
        # Items match pages of any kind by URL, but country pages are bucketed by slug, so items need both keys.
        keys_expr = f"IF(entity = 'country', array({link_slug('link')}), array(url, {link_slug('url')}))"
        pages = _prune_buckets(
            self.pages,
            self.page_buckets,
            urls.selectExpr(f"explode({keys_expr}) AS key"),
        )
        return replace(self.fetched_from(urls), pages=pages)

    def fetched_from(self, urls: DataFrame) -> Crawl:
        """Prune the fetch log to the partitions that can contain attempts for the given ``url`` values."""
        keys = urls.selectExpr("url AS key")
        return replace(
            self, attempts=_prune_buckets(self.attempts, self.attempt_buckets, keys)
        )

    def scan(self, wanted: DataFrame, /, **flags: str) -> DataFrame:
        """Read the key and ``html`` of the pages in ``wanted`` without shuffling them.

        The trade-off is that the result can include a few false positives, and duplicate attempts are not
        removed. Callers should parse first, then deduplicate and join on the key. ``flags`` are passed to
        :func:`.joins.bloom_prefilter`.
        """
        pages = sql(
            """SELECT page_id AS page_ref, 'store' AS source, html FROM $pages
               UNION ALL SELECT attempt_id, 'fetch', html FROM $bodies""",
            pages=self.pages,
            bodies=get_successful_bodies(self.attempts),
        )
        return repartition_small_input(
            bloom_prefilter(pages, wanted, PAGE_KEY, **flags), self.pages, self.attempts
        )

    def read_fetched(self, wanted: DataFrame) -> DataFrame:
        """Add ``html`` to rows with the key and ``url`` of a fetched page, for jobs that copy pages."""
        bodies = self.without_store().fetched_from(wanted).scan(wanted)
        return lookup_join(wanted, bodies.dropDuplicates(PAGE_KEY), PAGE_KEY, "inner")

    def page_lengths(self) -> DataFrame:
        """Return the length of every stored or fetched page as ``html_chars``."""
        return sql(
            """SELECT 'store' AS source, page_id AS page_ref, bigint(length(html)) AS html_chars
               FROM $pages
               UNION ALL
               SELECT DISTINCT 'fetch', attempt_id, length(html) FROM $bodies""",
            pages=self.pages,
            bodies=get_successful_bodies(self.attempts),
        )


def parse_latest_pages(
    pages: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse_fn`` to the latest stored copy of each page. It must preserve ``page_id``.

    If the latest ids are too many to broadcast, a Bloom filter removes older copies before parsing, and its
    few false positives are dropped afterwards.
    """
    latest_ids = materialize(
        sql(
            "SELECT max(page_id) AS page_id FROM $pages GROUP BY kind, url", pages=pages
        )
    )
    if fits_broadcast(latest_ids):
        return parse_fn(
            repartition_small_input(
                lookup_join(pages, latest_ids, ["page_id"], "semi"), pages
            )
        )
    parsed = parse_fn(
        repartition_small_input(bloom_prefilter(pages, latest_ids, ["page_id"]), pages)
    )
    return lookup_join(parsed, latest_ids, ["page_id"], "semi")


def distinct_links(entries: DataFrame) -> DataFrame:
    """Return one row per ``entity`` and ``link``, with its ``entries`` count and ``first_seq``."""
    return sql(
        "SELECT entity, link, count(*) AS entries, min(seq) AS first_seq FROM $rows GROUP BY ALL",
        rows=filter_linked_entries(entries),
    )


def find_stored_pages(
    links: DataFrame, crawl: Crawl, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Add each link's ``url`` and the ``page_id`` of its latest stored copy, if any.

    Country pages are joined on slug, so any variant of their URL matches; items are joined on exact URL.
    """
    key_dfs = []
    if COUNTRY in entities:
        country_pages = crawl.for_entities([COUNTRY]).pages
        key_dfs.append(
            country_pages.selectExpr(
                "true AS by_slug", f"{link_slug('url')} AS key", "page_id"
            )
        )
    if any(entity.is_child for entity in entities):
        key_dfs.append(
            crawl.pages.selectExpr("false AS by_slug", "url AS key", "page_id")
        )
    latest_ids = sql(
        "SELECT by_slug, key, max(page_id) AS page_id FROM $keys GROUP BY ALL",
        keys=union_all(key_dfs),
    )
    keyed_links = filter_by_entities(links, entities).selectExpr(
        "*",
        f"{crawl.url} AS url",
        "entity = 'country' AS by_slug",
        f"IF(by_slug, {link_slug('link')}, url) AS key",
    )
    return lookup_join(keyed_links, latest_ids, ["key", "by_slug"]).drop(
        "key", "by_slug"
    )


def locate_pages(
    entries: DataFrame, crawl: Crawl, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Resolve each distinct link to a page reference or an ``error``.

    A stored copy takes precedence, then the earliest completed fetch of the link's URL. If there is neither,
    ``source`` is 'missing'. ``page_ref`` is null if and only if there is an error.
    """
    crawl = crawl.near(filter_linked_entries(entries))
    stored = find_stored_pages(distinct_links(entries), crawl, entities)
    return lookup_join(
        stored, get_completed_fetch_per_url(crawl.attempts, crawl.policy), ["url"]
    ).selectExpr(
        "entity",
        "link",
        "first_seq",
        "url",
        """CASE WHEN page_id IS NOT NULL THEN 'store' WHEN attempt_id IS NOT NULL THEN 'fetch'
                ELSE 'missing' END AS source""",
        "coalesce(page_id, IF(error IS NULL, attempt_id, NULL)) AS page_ref",
        "decided_at",
        f"CASE source WHEN 'fetch' THEN error WHEN 'missing' THEN {quote(NOT_FETCHED)} END AS error",
    )


def with_recovered_pages(
    located: DataFrame, recovered: DataFrame, crawl: Crawl
) -> DataFrame:
    """Point located country links at their latest retry-recovered page that is still in the fetch log."""
    attempts = crawl.near(with_columns(recovered, entity="'country'")).attempts
    logged_refs = attempts.selectExpr("attempt_id AS page_ref")
    latest_recovered = sql(
        "SELECT link, max_by(page_ref, coalesce(run_id, 0)) AS recovered FROM $pages GROUP BY link",
        pages=logged_refs.join(recovered, "page_ref"),
    )
    return with_columns(
        lookup_join(located, latest_recovered, ["link"]),
        source="IF(recovered IS NULL, source, 'fetch')",
        error="IF(recovered IS NULL, error, NULL)",
        page_ref="coalesce(recovered, page_ref)",
    ).drop("recovered")


def with_first_fetch(links: DataFrame, order_by: str) -> DataFrame:
    """Add each located country link's ``slug`` and that slug's ``first_fetch``, if any.

    ``first_fetch`` is a struct describing the successful fetch with the lowest ``order_by`` value. It holds
    that value as ``place``, along with the fetch's ``page_ref``.
    """
    links = with_columns(links, slug=link_slug("link"))
    first_fetches = sql(
        f"""SELECT slug, min(struct({order_by} AS place, page_ref)) AS first_fetch FROM $links
            WHERE source = 'fetch' AND error IS NULL GROUP BY slug""",
        links=links,
    )
    return lookup_join(links, first_fetches, ["slug"])


def page_coverage(
    entries: DataFrame, located: DataFrame, *, force: bool = False
) -> DataFrame:
    """Classify each linked country entry, in list order, as 'cached', 'fetched' or 'error'.

    ``located`` is the result of :func:`locate_pages` for these entries. A page counts as fetched for
    the first entry that gets it from the crawl, and as cached for all later entries with the same slug.
    With ``force`` the cache is bypassed, so each entry's state reflects the outcome of its own fetch.
    """
    links = with_first_fetch(located, "first_seq")
    entry_pages = lookup_join(
        filter_linked_entries(entries).select("seq", "link"), links, ["link"]
    )
    state_expr = """CASE WHEN source = 'store' OR seq > first_fetch.place THEN 'cached'
                    WHEN seq = first_fetch.place THEN 'fetched' ELSE 'error' END"""
    if force:
        state_expr = "IF(error IS NULL, 'fetched', 'error')"
    return entry_pages.selectExpr(
        "seq", "slug", "url", *PAGE_KEY, "decided_at", f"{state_expr} AS state"
    )


def get_latest_successful_fetches(crawl: Crawl) -> DataFrame:
    """Return the page key and ``decided_at`` of the latest successful fetch for each ``url``."""
    return sql(
        """SELECT url, newest.attempt_id AS page_ref, 'fetch' AS source, newest.decided_at
           FROM (SELECT url, max(struct(fetch_id, attempt_id, decided_at)) AS newest
                 FROM $fetches WHERE outcome = 'ok' GROUP BY url)""",
        fetches=resolve_fetch_outcomes(
            crawl.attempts.filter(f"NOT {crawl.policy.retried}"), crawl.policy
        ),
    )


def plan_refresh(crawl: Crawl, *, force: bool = False) -> DataFrame:
    """Return, for each URL, the copy the store should hold and whether it is added, replaced or kept.

    ``stored_id`` is the id of the latest copy currently in the store.

    Index pages change as the site grows, so they are replaced by their latest fetch. Other pages are
    insert-only unless ``force`` is set. An added page gets the most frequent ``kind`` among stored pages
    with the same first path segment.
    """
    url_actions = sql(
        f"""
        SELECT url, stored, page_ref, decided_at, {IS_INDEX} AS is_index,
               split_part({link_path("url")}, '/', 2) AS segment,
               CASE WHEN stored IS NULL THEN 'added'
                    WHEN page_ref IS NOT NULL AND ({force} OR is_index) THEN 'replaced'
                    ELSE 'kept' END AS action
        FROM (SELECT url, max(struct(page_id, kind, fetched_at)) AS stored FROM $pages GROUP BY url)
        FULL JOIN $fetched USING (url)
        """,
        pages=crawl.pages,
        fetched=get_latest_successful_fetches(crawl),
    )
    kind_by_segment = sql(
        f"""SELECT split_part({link_path("url")}, '/', 2) AS segment, mode(kind, true) AS usual_kind
            FROM $pages WHERE kind != 'index' GROUP BY segment""",
        pages=crawl.pages,
    )
    return lookup_join(url_actions, kind_by_segment, ["segment"]).selectExpr(
        "url",
        "action",
        "stored.page_id AS stored_id",
        "IF(action = 'kept', 'store', 'fetch') AS source",
        "IF(action = 'kept', stored.page_id, page_ref) AS page_ref",
        "IF(action = 'kept', stored.fetched_at, decided_at) AS fetched_at",
        f"""CASE WHEN action != 'kept' AND is_index THEN 'index' WHEN stored IS NOT NULL THEN stored.kind
                 WHEN concat('/', segment) = {quote(INDEX_PATH)} THEN 'country'
                 ELSE coalesce(usual_kind, 'unknown') END AS kind""",
    )


def worklist(entries: DataFrame, crawl: Crawl) -> DataFrame:
    """Return the listed URLs that are neither stored nor successfully fetched, with their latest fetch state."""
    unstored = find_stored_pages(distinct_links(entries), crawl).filter(
        "page_id IS NULL"
    )
    return sql(
        f"""
        SELECT url, entries, first_seq, coalesce(newest.outcome, 'new') AS state,
               newest.error AS last_error,
               IF(state = 'pending', newest.last_attempt.ts, NULL) AS last_attempt_at,
               IF(state = 'pending', {crawl.policy.delay("newest.last_attempt")}, NULL)
                   AS delay_seconds
        FROM (SELECT url, sum(entries) AS entries, min(first_seq) AS first_seq
              FROM $unstored GROUP BY url)
        LEFT JOIN (SELECT url, bool_or(outcome = 'ok') AS fetched,
                          max_by(struct(outcome, error, last_attempt), fetch_id) AS newest
                   FROM $fetches GROUP BY url) USING (url)
        WHERE fetched IS NOT TRUE
        """,
        unstored=unstored,
        fetches=resolve_fetch_outcomes(crawl.attempts, crawl.policy),
    )


def _prune_buckets(
    table: DataFrame, num_buckets: int | None, keys: DataFrame
) -> DataFrame:
    """Keep only the buckets that a ``key`` in ``keys`` hashes to; a no-op if the table is not bucketed."""
    if not num_buckets:
        return table
    # At most ``num_buckets`` rows are broadcast. Dynamic partition pruning applies only if Spark can reuse
    # that broadcast, which materializing guarantees, and only if the broadcast side has a filter.
    target_buckets = materialize(
        keys.selectExpr(f"{bucket_expr('key', num_buckets)} AS bucket").distinct()
    )
    return sql(
        "SELECT /*+ BROADCAST(w) */ t.* FROM $table t SEMI JOIN $wanted w ON t.bucket = w.bucket",
        table=table,
        wanted=target_buckets.filter("bucket >= 0"),
    )
