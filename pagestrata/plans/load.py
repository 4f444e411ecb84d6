"""Load a batch of envelopes into the warehouse.

A load only inserts missing rows, so it is idempotent for the layers, and rerunning an interrupted
load completes it. Tables are written in parallel but published in foreign key order, so an
interruption never leaves orphan rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.entities import ENTITIES, LAYERS, STAGES, Entity, parse_table_name
from pagestrata.metrics import ObservedDataFrame
from pagestrata.operators import retry_queue
from pagestrata.operators.alliances import with_alliance_id
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.integrity import without
from pagestrata.operators.layers import (
    build_layer_rows,
    plan_bucketed_load,
    plan_load,
    uses_loaded_envelope_expr,
    restore_contents,
    strip_contents,
)
from pagestrata.operators.routing import (
    IS_THROTTLED,
    rejected_envelopes,
    route_envelopes,
)
from pagestrata.operators.stored_keys import StoredKeys
from pagestrata.operators.stored_queue import replay_queue_events
from pagestrata.plans.key_tables import KeyTable, bucketed_keys
from pagestrata.plans.linking import LinkedBatch, link_to_parents
from pagestrata.plans.runs import ChangeCounts, PendingWrite, Run
from pagestrata.scratch import (
    materialize_compressed,
    materialize_with_count,
    materialize_with_metrics,
)
from pagestrata.session import run_in_parallel, map_in_parallel
from pagestrata.sqltext import empty_frame, quote, union_all


class _ReplayedQueue(NamedTuple):
    slots: DataFrame
    changes: ChangeCounts


def load_envelopes(
    run: Run,
    envelopes: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    stages: Sequence[str] = STAGES,
    throttled: str = IS_THROTTLED,
) -> DataFrame:
    """Load the envelopes of the given entities, and return the load plan (see :mod:`..operators.layers`).

    Successful envelopes go to every layer and are dequeued, throttled ones go to raw and the retry queue,
    and other failures are quarantined in ``rejects``. Use ``stages`` to skip the downstream tables.
    ``envelopes`` is read several times, so it should be stored or materialized.
    """
    routed = route_envelopes(filter_by_entities(envelopes, entities), throttled)

    def load_accepted() -> DataFrame:
        batch = link_to_parents(run, strip_contents(routed.filter("route != 'reject'")))
        retry_entities = entities if "retry" in stages else ()
        without_queue = [
            entity
            for entity in retry_entities
            if not run.warehouse.is_written(entity.table("retry"))
        ]
        with _plan_batch(run, batch, entities) as lazy_plan:
            (plan, tables), replayed = run_in_parallel(
                run.spark,
                lambda: compute_plan(lazy_plan, entities, stages),
                lambda: _replay_empty_queues(batch, without_queue),
            )
        full_plan = (
            _restore_plan_contents(plan, routed, entities, stages) if tables else plan
        )
        layer_tasks = [
            partial(prepare_layer, run, full_plan, table, "load") for table in tables
        ]
        queue_tasks = [
            partial(_prepare_queue, run, batch, plan, entity, replayed.get(entity))
            for entity in retry_entities
        ]
        run.write_together([*layer_tasks, *queue_tasks])
        if run.warehouse.key_buckets() and set(LAYERS) <= set(stages):
            map_in_parallel(
                run.spark,
                lambda entity: KeyTable(run.warehouse, entity).record(plan),
                entities,
            )
        return full_plan

    def quarantine_rejects() -> None:
        run.set_aside("rejects", rejected_envelopes(routed))

    return run_in_parallel(run.spark, load_accepted, quarantine_rejects)[0]


def read_stored_keys(
    run: Run, batch: LinkedBatch, entities: Sequence[Entity]
) -> StoredKeys | None:
    """Return the keys in the entities' layers that could match the batch, or None if the layers are empty."""
    layers = run.warehouse.tables(
        entity.table(layer) for entity in entities for layer in LAYERS
    )
    if not layers:
        return None
    return StoredKeys.of(run.spark, layers).narrowed_to(batch.numbered, batch.ids.size)


def compute_plan(
    plan: DataFrame, entities: Sequence[Entity], stages: Sequence[str] = LAYERS
) -> tuple[DataFrame, list[str]]:
    """Materialize a plan. Returns the plan and the tables that it inserts into, in publish order."""
    count_exprs = {
        entity.table(layer): f"count_if(entity = {quote(entity.name)} AND adds_{layer})"
        for layer in LAYERS
        for entity in entities
        if layer in stages
    }
    observed = ObservedDataFrame(plan, **count_exprs)
    plan = materialize_compressed(observed.rows)
    insert_counts = observed.result(lambda: plan)
    return plan, [table for table in count_exprs if insert_counts[table]]


def prepare_layer(run: Run, plan: DataFrame, table: str, origin: str) -> PendingWrite:
    """Stage the rows that a plan inserts into one layer table."""
    layer, entity = parse_table_name(table)
    return run.prepare_insert(
        table, build_layer_rows(plan, entity, layer, run.now, origin)
    )


def prepare_upsert(
    run: Run,
    entity: Entity,
    slots: DataFrame,
    target_ids: DataFrame,
    changes: ChangeCounts,
    deleted_ids: DataFrame | None = None,
) -> PendingWrite:
    """Stage a retry queue write that upserts ``slots`` into the rows ``target_ids`` and removes ``deleted_ids``.

    A legacy queue row may reference the raw row of another entry. When keys are enforced, a raw row can be queued
    only once, so the legacy row's reference is cleared when that entry's own queue row references it.
    """
    table, conflict_ids, conflict_count = entity.table("retry"), None, 0

    def drop_deleted(queue: DataFrame) -> DataFrame:
        return queue if deleted_ids is None else without(queue, deleted_ids)

    def apply_upsert(queue: DataFrame) -> DataFrame:
        df = (
            retry_queue.clear_raw_ids(drop_deleted(queue), conflict_ids, run.now)
            if conflict_count
            else drop_deleted(queue)
        )
        return retry_queue.upsert_queue(df, slots, entity, run.now)

    if run.warehouse.enforces_keys():
        stored_queue = drop_deleted(run.warehouse.read(table))
        conflict_ids, conflict_count = materialize_with_count(
            retry_queue.find_raw_id_conflicts(stored_queue, slots)
        )
    affected_ids = union_all(
        ids.toDF("id")
        for ids in (target_ids, deleted_ids, conflict_ids)
        if ids is not None
    )
    return run.prepare_update(
        table,
        affected_ids,
        apply_upsert,
        changes._replace(updated=changes.updated + conflict_count),
    )


@contextmanager
def _plan_batch(
    run: Run, batch: LinkedBatch, entities: Sequence[Entity]
) -> Iterator[DataFrame]:
    """Yield the batch's load plan. Envelope details are never shuffled, however many countries the batch mentions."""
    envelopes, linked = batch.envelopes, None
    if batch.shuffled:
        envelopes = with_alliance_id(batch.numbered, run.warehouse.read("alliances"))
        linked = batch.envelopes
    envelopes = strip_contents(envelopes, ["country_link"])
    if num_buckets := run.warehouse.key_buckets():
        with bucketed_keys(run.warehouse, entities) as key_states:
            yield plan_bucketed_load(
                envelopes, key_states, num_buckets, entities, linked
            )
    else:
        yield plan_load(
            envelopes, read_stored_keys(run, batch, entities), entities, linked
        )


def _restore_plan_contents(
    plan: DataFrame,
    routed: DataFrame,
    entities: Sequence[Entity],
    stages: Sequence[str],
) -> DataFrame:
    """Join the contents of the envelopes that produce new rows back onto the plan."""
    needs_contents = uses_loaded_envelope_expr(stages)
    inserts = plan.filter(needs_contents)
    restored = materialize_compressed(
        restore_contents(inserts, routed, entities, inserts.count())
    )
    return restored.unionByName(plan.filter(f"NOT {needs_contents}"))


def _replay_empty_queues(
    batch: LinkedBatch, entities: Sequence[Entity]
) -> dict[Entity, _ReplayedQueue]:
    """Replay the events of queues that were never written. These need no plan, so they are replayed together."""
    if not entities:
        return {}
    events = retry_queue.build_queue_events(
        filter_by_entities(batch.numbered, entities)
    )
    return _count_queue_changes(retry_queue.replay(events, batch.ids.span), entities)


def _count_queue_changes(
    slots: DataFrame, entities: Sequence[Entity]
) -> dict[Entity, _ReplayedQueue]:
    operations = ("inserts", "updates", "deletes")
    sum_exprs = {
        f"{entity.name}_{name}": f"coalesce(sum(IF(entity = {quote(entity.name)}, {name}, 0)), 0)"
        for entity in entities
        for name in operations
    }
    slots, totals = materialize_with_metrics(slots, **sum_exprs)
    return {
        entity: _ReplayedQueue(
            filter_by_entities(slots, [entity]),
            ChangeCounts(*(totals[f"{entity.name}_{name}"] for name in operations)),
        )
        for entity in entities
    }


def _prepare_queue(
    run: Run,
    batch: LinkedBatch,
    plan: DataFrame,
    entity: Entity,
    replayed: _ReplayedQueue | None,
) -> PendingWrite | None:
    """Stage the retry queue that results from applying the envelopes in order; return None if it is unchanged."""
    table = entity.table("retry")
    plan = filter_by_entities(plan, [entity])
    if replayed:
        (slots, changes), deleted_ids = replayed, empty_frame(run.spark, "id BIGINT")
    else:
        stored_queue = retry_queue.with_slot_keys(
            run.warehouse.read(table), run.warehouse.read("alliances"), entity
        )
        events = retry_queue.build_queue_events(
            filter_by_entities(batch.numbered, [entity])
        )
        replay = replay_queue_events(stored_queue, events, plan, batch.ids.span)
        (slots, changes), (cleared_ids, cleared_count) = run_in_parallel(
            run.spark,
            lambda: _count_queue_changes(replay.slots, [entity])[entity],
            lambda: materialize_with_count(replay.cleared),
        )
        changes = changes._replace(deleted=changes.deleted + cleared_count)
        dequeued_ids = without(
            replay.taken, slots.filter("queued").selectExpr("holder_id AS id")
        )
        deleted_ids = cleared_ids.union(dequeued_ids)
    if not any(changes):
        return None
    queued_slots = slots.filter("queued")
    upserts = retry_queue.with_raw_row_ids(queued_slots, plan)
    return prepare_upsert(
        run, entity, upserts, queued_slots.select("holder_id"), changes, deleted_ids
    )
