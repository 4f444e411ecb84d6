"""Retry throttled countries and backfill their children, which could not be listed during the throttling."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.entities import CHILD_ENTITIES, COUNTRY, Entity
from pagestrata.operators.crawl import Crawl, locate_pages, with_recovered_pages
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.extraction import list_children, build_envelopes
from pagestrata.operators.ordering import first_per_key
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.retries import DrainResult, drain_queue
from pagestrata.plans.runs import logged_run
from pagestrata.schemas import ENTRY_COLUMNS
from pagestrata.scratch import materialize
from pagestrata.session import run_in_parallel
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse
from pagestrata.sqltext import quote

RUN_TYPE = "recovery"


class RecoveryResult(NamedTuple):
    """The country retry result, the listed ``children`` and their ``envelopes``, and each entity's load plan.

    A child's ``parent_seq`` is the id that its country had in the retry queue.
    """

    drain: DrainResult
    children: DataFrame
    envelopes: DataFrame
    plans: dict[Entity, DataFrame]


def recover_countries(
    warehouse: Warehouse,
    crawl: Crawl,
    store: PageStore,
    batch_size: int | None = None,
    max_attempts: int | None = None,
) -> RecoveryResult:
    """Retry the queued countries, then list, extract and load the persons and weapons of those that succeed.

    A retry saves the recovered countries before dequeuing them, and this job processes all that were saved since
    it last completed, so an interruption never loses a country's children. Throttled children are queued,
    not retried.
    """
    with logged_run(warehouse, RUN_TYPE) as run:
        child_crawl = store.serve(crawl)
        drain_result = drain_queue(run, COUNTRY, crawl, batch_size, max_attempts, store)
        children = _list_children(warehouse, store.serve(crawl))
        located = materialize(locate_pages(children, child_crawl, CHILD_ENTITIES))
        envelopes = materialize(
            build_envelopes(children, located, child_crawl, CHILD_ENTITIES)
        )
        plans = {}
        for entity in CHILD_ENTITIES:
            plans[entity], *_ = run_in_parallel(
                run.spark,
                partial(load_envelopes, run, envelopes, [entity]),
                partial(
                    run.save, "listings", entity, filter_by_entities(children, [entity])
                ),
                partial(
                    run.save,
                    "envelopes",
                    entity,
                    filter_by_entities(envelopes, [entity]),
                ),
            )
    return RecoveryResult(drain_result, children, envelopes, plans)


def _list_children(warehouse: Warehouse, crawl: Crawl) -> DataFrame:
    completed_runs = warehouse.read("run_log").filter(
        f"run_type = {quote(RUN_TYPE)} AND status = 'completed'"
    )
    since_last_run = (
        f"run_id > {completed_runs.selectExpr('coalesce(max(id), 0)').first()[0]}"
    )
    recovered = warehouse.saved("recovered", COUNTRY).read().filter(since_last_run)
    countries = materialize(
        first_per_key(recovered.selectExpr(*ENTRY_COLUMNS, "run_id"), ["seq"], "run_id")
    )
    located = locate_pages(countries, crawl, [COUNTRY])
    located = with_recovered_pages(
        located, warehouse.read("recovered_pages").filter(since_last_run), crawl
    )
    return list_children(countries, materialize(located), crawl)
