"""End-to-end jobs, from crawled pages to the silver layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.entities import COUNTRY, ENTITIES, LAYERS, Entity
from pagestrata.operators.crawl import (
    Crawl,
    locate_pages,
    page_coverage,
    with_recovered_pages,
)
from pagestrata.operators.entries import (
    limit_extraction,
    limit_load,
    filter_by_entities,
)
from pagestrata.operators.extraction import (
    country_entries,
    list_children,
    build_envelopes,
)
from pagestrata.operators.stored_keys import StoredKeys
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.page_store import (
    fill_country_pages,
    log_coverage,
    refresh_index_pages,
)
from pagestrata.plans.replay import read_saved_envelopes
from pagestrata.plans.retries import DrainResult, drain_queue
from pagestrata.plans.runs import Run, logged_run
from pagestrata.schemas import ENTRY_COLUMNS
from pagestrata.scratch import materialize
from pagestrata.session import run_in_parallel
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse
from pagestrata.sqltext import union_all

Action = Callable[[], None]


@dataclass(frozen=True)
class JobOptions:
    """Configuration for the entity jobs."""

    #: Maximum number of persons, and of weapons, to process in a trial run. Trial envelopes are saved separately.
    limit: int | None = None
    #: Load the envelopes that the last run saved, if there are any, instead of extracting.
    replay: bool = False
    #: Number of queue rows to retry per entity; None retries them all.
    retry_batch_size: int | None = None
    #: Skip queue rows that have failed this many times; None means no limit.
    max_attempts: int | None = None
    #: Skip entries that are already in silver. Their rows would not change, so this avoids reading their
    #: pages. Children of skipped countries are still listed, and previously saved envelopes are kept.
    only_new: bool = False
    #: Read pages from this store. The countries job first refreshes the store's index pages from the crawl,
    #: lists them by URL, and adds any listed country pages that are missing.
    store: PageStore | None = None


@dataclass(frozen=True)
class JobResult:
    """The envelopes loaded by one entity's job, and the result of draining its retry queue."""

    run_id: int
    envelopes: DataFrame
    drain: DrainResult


def run_jobs(
    warehouse: Warehouse,
    crawl: Crawl,
    entities: Sequence[Entity] = ENTITIES,
    options: JobOptions = JobOptions(),
    countries: DataFrame | None = None,
) -> dict[str, JobResult]:
    """Run the jobs for the given entities, countries first; each is a separate run in the run log.

    A job lists its entries, extracts their pages, saves both as JSON, loads the envelopes and then
    drains its retry queue. Persons and weapons are listed from the entries in ``countries``, or else from
    the listing that the countries job saved; if there is none, that job runs first. A failed job is
    logged as failed and stops the later ones. Rerunning completes the work without creating duplicates.
    """
    runner = _JobRunner(
        warehouse, crawl, options, countries, [e for e in entities if e.is_child]
    )
    entities_to_run = {*entities, *([COUNTRY] if runner.lack_country_listing() else [])}
    return {
        entity.name: runner.run(entity)
        for entity in ENTITIES
        if entity in entities_to_run
    }


def load_entities_in_order(
    warehouse: Warehouse, envelopes: DataFrame
) -> dict[Entity, DataFrame]:
    """Load countries, then persons, then weapons, as one logged run. Returns each entity's load plan."""
    with logged_run(warehouse, "load") as run:
        return {entity: load_envelopes(run, envelopes, [entity]) for entity in ENTITIES}


def run_offline(warehouse: Warehouse, crawl: Crawl) -> DataFrame:
    """Load the countries from stored pages only, and save the listings of their persons and weapons.

    Nothing is fetched or queued: a country without a page is rejected. Returns the located country links.
    """
    crawl = crawl.without_fetches()
    with logged_run(warehouse, "offline") as run:
        entries = country_entries(crawl.pages)
        located = materialize(locate_pages(entries, crawl, [COUNTRY]))

        def load_countries() -> None:
            load_envelopes(
                run,
                materialize(build_envelopes(entries, located, crawl, [COUNTRY])),
                [COUNTRY],
                LAYERS,
            )

        def save_listings() -> None:
            all_entries = entries.unionByName(
                list_children(entries, located, crawl).selectExpr(*ENTRY_COLUMNS)
            )
            for entity in ENTITIES:
                warehouse.saved("listings", entity).replace(
                    filter_by_entities(all_entries, [entity])
                )

        run_in_parallel(
            run.spark,
            load_countries,
            save_listings,
            lambda: log_coverage(run, page_coverage(entries, located)),
        )
    return located


class _ExtractionResult(NamedTuple):
    entries: DataFrame
    envelopes: DataFrame


class _JobRunner:
    """Runs the entity jobs of one :func:`run_jobs` call and caches the results they share."""

    def __init__(
        self,
        warehouse: Warehouse,
        crawl: Crawl,
        options: JobOptions,
        countries: DataFrame | None,
        children: Sequence[Entity],
    ):
        self._warehouse = warehouse
        self._given_crawl = crawl
        self._options = options
        self._countries = countries
        self._children = [child for child in children if not self._replays(child)]

    @property
    def _crawl(self) -> Crawl:
        store = self._options.store
        return store.serve(self._given_crawl) if store else self._given_crawl

    def lack_country_listing(self) -> bool:
        needs_listing = bool(self._children) and self._countries is None
        return (
            needs_listing
            and not self._warehouse.saved("listings", COUNTRY).data_paths()
        )

    def run(self, entity: Entity) -> JobResult:
        options = self._options
        with logged_run(self._warehouse, entity.plural) as run:
            job_inputs = (
                self._gather_children(run, entity)
                if entity.is_child
                else self._gather_countries(run)
            )
            envelopes, side_tasks = job_inputs
            run_in_parallel(
                run.spark,
                partial(load_envelopes, run, envelopes, [entity]),
                *side_tasks,
            )
            drain_result = drain_queue(
                run, entity, self._crawl, options.retry_batch_size, options.max_attempts
            )
        return JobResult(run.run_id, envelopes, drain_result)

    def _gather_countries(self, run: Run) -> tuple[DataFrame, list[Action]]:
        """Return the envelopes to load, and the save and log tasks that can run in parallel with the load.

        Countries are listed and their coverage is logged even when their envelopes are replayed.
        """
        if store := self._options.store:
            refresh_index_pages(store, self._crawl)
            entries = country_entries(store.read(), "url")
            fill_country_pages(run, entries, self._crawl, store)
            located, side_tasks = None, []
        else:
            entries = country_entries(self._crawl.pages)
            located = materialize(locate_pages(entries, self._crawl, [COUNTRY]))
            side_tasks = [partial(log_coverage, run, page_coverage(entries, located))]
        if self._countries is None:
            self._countries = entries
        side_tasks.append(partial(run.save, "listings", COUNTRY, entries, "replace"))
        if self._replays(COUNTRY):
            return (
                read_saved_envelopes(self._warehouse, COUNTRY, ["envelopes"]),
                side_tasks,
            )
        pending_entries = self._not_loaded(entries, [COUNTRY])
        if located is None or self._options.only_new:
            located = materialize(locate_pages(pending_entries, self._crawl, [COUNTRY]))
        envelopes = materialize(
            build_envelopes(pending_entries, located, self._crawl, [COUNTRY])
        )
        return envelopes, [
            *side_tasks,
            partial(self._save_envelopes, run, COUNTRY, envelopes),
        ]

    def _gather_children(
        self, run: Run, entity: Entity
    ) -> tuple[DataFrame, list[Action]]:
        if entity not in self._children:
            saved_envelopes = read_saved_envelopes(
                self._warehouse, entity, ["envelopes"]
            )
            return limit_load(saved_envelopes, self._options.limit), []
        entries, envelopes = (
            filter_by_entities(df, [entity]) for df in self._extracted_children
        )
        save_listing = partial(run.save, "listings", entity, entries, "replace")
        return envelopes, [
            save_listing,
            partial(self._save_envelopes, run, entity, envelopes),
        ]

    def _save_envelopes(self, run: Run, entity: Entity, envelopes: DataFrame) -> None:
        """Save the envelopes. A partial extraction must not overwrite those that a later replay needs."""
        is_trial = entity.is_child and self._options.limit is not None
        mode = "append" if self._options.only_new and not is_trial else "replace"
        run.save("envelopes", entity, envelopes, mode, trial=is_trial)

    @cached_property
    def _extracted_children(self) -> _ExtractionResult:
        """Person and weapon entries and envelopes, extracted together so that the pages are scanned once."""
        crawl, countries = self._crawl, self._countries
        if countries is None:
            countries = self._warehouse.saved("listings", COUNTRY).read()
        located = with_recovered_pages(
            locate_pages(countries, crawl, [COUNTRY]),
            self._warehouse.read("recovered_pages"),
            crawl,
        )
        entries = list_children(countries, materialize(located), crawl, self._children)
        pending_entries = self._to_extract(entries)
        located = materialize(locate_pages(pending_entries, crawl, self._children))
        envelopes = materialize(
            build_envelopes(pending_entries, located, crawl, self._children)
        )
        return _ExtractionResult(entries.selectExpr(*ENTRY_COLUMNS), envelopes)

    def _to_extract(self, entries: DataFrame) -> DataFrame:
        entries, limit = self._not_loaded(entries, self._children), self._options.limit
        if limit is None:
            return entries
        return union_all(
            limit_extraction(filter_by_entities(entries, [child]), limit)
            for child in self._children
        )

    def _not_loaded(self, entries: DataFrame, entities: Sequence[Entity]) -> DataFrame:
        if not self._options.only_new:
            return entries
        warehouse = self._warehouse
        silver_tables = warehouse.tables(entity.table("silver") for entity in entities)
        stored_keys = StoredKeys.of(warehouse.spark, silver_tables)
        return materialize(
            stored_keys.not_in_silver(entries, warehouse.read("alliances"))
        )

    def _replays(self, entity: Entity) -> bool:
        return self._options.replay and bool(
            self._warehouse.saved("envelopes", entity).data_paths()
        )
