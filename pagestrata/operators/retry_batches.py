"""Retrying queued entries: choosing a batch, finding its pages, and settling the queue afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.entities import COUNTRY, Entity
from pagestrata.functions.payloads import parse_json_object
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.crawl import (
    NOT_FETCHED,
    Crawl,
    find_stored_pages,
    with_first_fetch,
)
from pagestrata.operators.entries import ENTRY_JSON_SCHEMA, ENTITY_LINK, entry_from_json
from pagestrata.operators.fetches import get_completed_fetch_per_url
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import take_lowest
from pagestrata.scratch import materialize
from pagestrata.sqltext import aliased_select_list, quote, sql, with_columns

DEFAULT_BATCH_SIZE = 500


def get_pending_batch(
    queue: DataFrame,
    raw: DataFrame,
    alliances: DataFrame,
    size: int | None = None,
    max_attempts: int | None = None,
) -> DataFrame:
    """The ``size`` oldest rows with their ``position``, or all rows.

    Each has its ``alliance``, which for a child is its raw row's if its own is unknown, and its raw
    row's parent as ``known_country_id``. With ``max_attempts``, rows that have failed that often are
    passed over, so that they cannot fill every limited batch.
    """
    if max_attempts is not None:
        queue = queue.filter(f"coalesce(retry_count, 0) < {max_attempts}")
    parent = "country_id" if "country_id" in raw.columns else "bigint(NULL)"
    raw = raw.selectExpr(
        "id AS raw_id", "id_alliance AS inherited", f"{parent} AS known_country_id"
    )
    if size is not None:
        queue = take_lowest(queue, "id", max(size, 1))
        raw = lookup_join(
            raw, queue.selectExpr("raw_id").distinct(), ["raw_id"], "semi"
        )
    rows = lookup_join(queue, raw, ["raw_id"])
    if "id_alliance" in queue.columns:
        rows = with_alliance_name(rows, alliances).selectExpr(
            "* EXCEPT (id_alliance, alliance)",
            "IF(alliance IS NULL, inherited, id_alliance) AS id_alliance",
        )
    named = with_alliance_name(rows.drop("inherited"), alliances)
    # Once written, a limited batch is known to be small and can filter large tables by broadcast.
    return named if size is None else materialize(named)


def locate_retries(pending: DataFrame, entity: Entity, crawl: Crawl) -> DataFrame:
    """Per pending row, its entry, and the page or the ``error`` of its newest settled fetch."""
    title = "alliance" if entity.is_child else "section"
    entries = sql(
        f"""
        SELECT *, {ENTITY_LINK} AS link, {crawl.url} AS url, (section != '' AND link != '') IS TRUE AS complete
        FROM (SELECT id, raw_id, known_country_id, alliance, {title} AS section, retry_count, entity,
                     {aliased_select_list(entry_from_json("entry", plain_link=True))}
              FROM (SELECT *, {quote(entity.name)} AS entity,
                           {parse_json_object("payload", ENTRY_JSON_SCHEMA)} AS entry FROM $pending))
        """,
        pending=pending,
    )
    attempts = crawl.near(entries).attempts
    if "position" in pending.columns:
        # A limited batch needs few of the log's addresses.
        attempts = lookup_join(
            attempts, entries.selectExpr("url").distinct(), ["url"], "semi"
        )
    incomplete = quote(f"missing {title} or {entity.link_column} in retry payload")
    return sql(
        f"""
        SELECT * EXCEPT (attempt_id), 'fetch' AS source, IF(error IS NULL, attempt_id, NULL) AS page_ref
        FROM (SELECT * EXCEPT (error),
                     CASE WHEN NOT complete THEN {incomplete}
                          WHEN attempt_id IS NULL THEN {quote(NOT_FETCHED)} ELSE error END AS error
              FROM $rows)
        """,
        rows=lookup_join(
            entries,
            get_completed_fetch_per_url(attempts, crawl.policy, newest=True),
            ["url"],
        ),
    )


def prefer_stored_pages(located: DataFrame, crawl: Crawl) -> DataFrame:
    """Let retried countries use a stored page, or one that an older row fetches, before their own fetch.

    ``fetches`` marks the rows that bring a page which the store lacks.
    """
    stored = find_stored_pages(located.drop("url"), crawl.near(located), [COUNTRY])
    in_store = "complete AND page_id IS NOT NULL"
    stored = with_columns(
        stored,
        source=f"IF({in_store}, 'store', source)",
        page_ref=f"IF({in_store}, page_id, page_ref)",
        error=f"IF({in_store}, NULL, error)",
    )
    fetched_before = "complete AND first_fetch.place < id"
    return with_columns(
        with_first_fetch(materialize(stored), "id"),
        page_ref=f"IF({fetched_before}, first_fetch.page_ref, page_ref)",
        error=f"IF({fetched_before}, NULL, error)",
        fetches="first_fetch.place <=> id",
    ).drop("page_id", "slug", "first_fetch")


def settle(queue: DataFrame, retried: DataFrame, now: str) -> DataFrame:
    """The queue after a retry: rows without an ``error`` go, the others count one more failure."""
    outcomes = retried.selectExpr("id", "error", "true AS retried")
    staying = lookup_join(queue, outcomes, ["id"]).filter(
        "retried IS NULL OR error IS NOT NULL"
    )
    return with_columns(
        staying,
        retry_count="IF(retried, retry_count + 1, retry_count)",
        last_error="IF(retried, error, last_error)",
        updated_at=f"IF(retried, {now}, updated_at)",
    ).drop("error", "retried")
