"""Jobs that enqueue, dequeue and retry the rows of a persisted retry queue."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from pagestrata.entities import Entity
from pagestrata.operators import retry_batches, retry_queue
from pagestrata.operators.alliances import build_new_alliances, with_alliance_id
from pagestrata.operators.crawl import Crawl
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.extraction import add_details
from pagestrata.operators.ids import assign_ids
from pagestrata.operators.integrity import without
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.layers import plan_recovery, with_details
from pagestrata.operators.routing import route_envelopes
from pagestrata.operators.stored_keys import StoredKeys
from pagestrata.plans.linking import link_to_parents
from pagestrata.plans.load import (
    compute_plan,
    prepare_layer,
    prepare_upsert,
    read_stored_keys,
)
from pagestrata.plans.page_store import add_fetched_pages
from pagestrata.plans.runs import ChangeCounts, Run
from pagestrata.schemas import ENVELOPE_COLUMNS
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.session import run_in_parallel
from pagestrata.sources.page_store import PageStore
from pagestrata.sqltext import sql, with_columns

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DrainResult:
    """Result of one retry batch. ``remaining`` is the size of the next batch."""

    succeeded: int
    failed: int
    remaining: int
    #: One row per retried queue row: its ``id``, ``alliance``, entry, ``details`` and ``error``.
    outcomes: DataFrame = field(repr=False)


def drain_queue(
    run: Run,
    entity: Entity,
    crawl: Crawl,
    batch_size: int | None = None,
    max_attempts: int | None = None,
    store: PageStore | None = None,
) -> DrainResult:
    """Retry the whole queue, or its oldest ``batch_size`` rows, against their latest completed fetches.

    Successful rows are saved for replay, loaded under the raw row they reference, and dequeued; failed rows
    stay queued with their new error. The queue is published last, so an interrupted run simply retries the
    same rows. Only queue files containing retried rows are rewritten. If ``store`` is given, country retries
    check it first and add newly fetched pages to it.
    """
    warehouse = run.warehouse
    table = entity.table("retry")
    queue = warehouse.read(table)
    raw = warehouse.read(entity.table("raw"))
    alliances = warehouse.read("alliances")
    pending = retry_batches.get_pending_batch(
        queue, raw, alliances, batch_size, max_attempts
    )
    store = None if entity.is_child else store
    crawl = store.serve(crawl) if store else crawl.without_store()
    located = retry_batches.locate_retries(pending, entity, crawl)
    located, counts = materialize_with_metrics(
        retry_batches.prefer_stored_pages(located, crawl) if store else located,
        succeeded="count_if(error IS NULL)",
        failed="count(error)",
    )
    apply_outcomes = partial(retry_batches.settle, retried=located, now=run.now)
    changes = ChangeCounts(0, counts["failed"], counts["succeeded"])

    def extract_details() -> DataFrame:
        return add_details(located, located, crawl, [entity])

    def save_country_pages(successes: DataFrame) -> None:
        """Save recovered country pages, which are needed later to list persons and weapons."""
        if store:
            add_fetched_pages(store, crawl, successes.filter("fetches"), entity.name)
        elif not entity.is_child:
            run.set_aside("recovered_pages", successes)

    def load_successes() -> DataFrame:
        if not counts["succeeded"]:
            return extract_details()
        successes = located.filter("error IS NULL")
        extracted, (plan, tables), _ = run_in_parallel(
            run.spark,
            lambda: materialize(extract_details()),
            lambda: _plan_recovery(run, entity, successes),
            lambda: save_country_pages(successes),
        )
        plan = with_details(plan, extracted.withColumnRenamed("id", "seq"), entity)
        recovered = with_columns(extracted.filter("error IS NULL"), seq="id")
        save = partial(run.save, "recovered", entity, recovered)
        run.write_together(
            [
                save,
                *(partial(prepare_layer, run, plan, name, "retry") for name in tables),
            ]
        )
        return extracted

    outcomes, queue_write, initial_size = run_in_parallel(
        run.spark,
        load_successes,
        partial(run.prepare_update, table, located, apply_outcomes, changes),
        queue.count,
    )
    run.publish(queue_write)
    queue_size = initial_size - counts["succeeded"]
    remaining = (
        queue_size if batch_size is None else min(queue_size, max(batch_size, 1))
    )
    result = DrainResult(counts["succeeded"], counts["failed"], remaining, outcomes)
    logger.info("%s: %s", table, result)
    return result


def _plan_recovery(
    run: Run, entity: Entity, successes: DataFrame
) -> tuple[DataFrame, list[str]]:
    envelopes = with_columns(
        successes,
        seq="id",
        link_key="link",
        details=f"CAST(NULL AS {ENVELOPE_COLUMNS['details']})",
    )
    columns = (*ENVELOPE_COLUMNS, "alliance", "link_key", "raw_id", "known_country_id")
    batch = link_to_parents(run, envelopes.selectExpr(*columns))
    stored_keys = read_stored_keys(run, batch, [entity]) or StoredKeys.of(run.spark, {})
    return compute_plan(plan_recovery(batch.envelopes, stored_keys, entity), [entity])


def enqueue_throttled(run: Run, entity: Entity, envelopes: DataFrame) -> None:
    """Upsert an entity's throttled envelopes into its retry queue without loading them.

    Each queue row references the oldest stored raw row with the same alliance, country and link, if any.
    """
    warehouse = run.warehouse
    table = entity.table("retry")
    routed = route_envelopes(filter_by_entities(envelopes, [entity])).filter(
        "route = 'retry'"
    )
    throttled = assign_ids(
        materialize(routed.drop("details").distinct()), "seq", warehouse.highest_id()
    )
    run.insert("alliances", build_new_alliances(throttled, warehouse.read("alliances")))
    oldest_raw = sql(
        f"""SELECT id_alliance, country_name, {entity.link_column} AS link, min(id) AS raw_id,
                   min_by({"country_id" if entity.is_child else "NULL"}, id) AS country_id
            FROM $raw GROUP BY ALL""",
        raw=warehouse.read(entity.table("raw")),
    )
    throttled = with_alliance_id(throttled, warehouse.read("alliances"))
    throttled = with_columns(throttled, link=entity.entry_columns[entity.link_column])
    throttled = lookup_join(
        throttled, oldest_raw, ["link", "country_name", "id_alliance"]
    )
    queue = warehouse.read(table)
    slots, counts = materialize_with_metrics(
        retry_queue.aggregate_throttled_by_slot(
            throttled,
            retry_queue.with_slot_keys(queue, warehouse.read("alliances"), entity),
        ),
        inserted="coalesce(sum(inserts), 0)",
        updated="coalesce(sum(updates), 0)",
    )
    run.publish(
        prepare_upsert(
            run, entity, slots, slots.select("holder_id"), ChangeCounts(**counts)
        )
    )


def dequeue_loaded(run: Run, entity: Entity, envelopes: DataFrame) -> DataFrame:
    """Delete queue rows whose entry is already in bronze or has a successful envelope in ``envelopes``.

    Returns the original queue, with the reason for each deletion in ``removed_by``.
    """
    warehouse = run.warehouse
    table = entity.table("retry")
    marked, counts = materialize_with_metrics(
        retry_queue.mark_removals(
            warehouse.read(table),
            entity,
            warehouse.read(entity.table("bronze")),
            route_envelopes(filter_by_entities(envelopes, [entity])).filter(
                "route = 'load'"
            ),
            warehouse.read("alliances"),
        ),
        deleted="count(removed_by)",
    )
    to_delete = marked.filter("removed_by IS NOT NULL")
    run.publish(
        run.prepare_update(
            table, to_delete, partial(without, ids=to_delete), ChangeCounts(**counts)
        )
    )
    return marked


def requeue_stranded(run: Run, entity: Entity) -> DataFrame:
    """Requeue raw rows whose queue slot was overwritten by another country's entry; return the new rows."""
    warehouse = run.warehouse
    tables = (
        warehouse.read(entity.table(stage)) for stage in ("raw", "bronze", "retry")
    )
    stranded = materialize(
        retry_queue.build_stranded_queue_rows(
            *tables, warehouse.read("alliances"), entity
        )
    )
    new_rows = assign_ids(stranded, "raw_id", warehouse.highest_id())
    run.insert(
        entity.table("retry"),
        with_columns(new_rows, created_at=run.now, updated_at=run.now),
    )
    return new_rows
