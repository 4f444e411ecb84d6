"""Replay a batch in envelope order against a stored queue that may violate its key constraints.

A throttled envelope updates the oldest row in its slot. If the slot is empty it inserts a row, unless
another row already references its raw row. A success deletes every row that references its raw row.

Legacy queues have multiple rows per slot, and rows that reference another slot's raw row. Even so, the
batch needs no iteration, because an envelope only inserts once its slot's stored rows are gone. The
outcome of each stored row is resolved first, which then determines the inserts that are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_previous_value
from pagestrata.operators.retry_queue import (
    MAX_LONG_SQL,
    IS_SHARED_SLOT,
    SLOT_KEY,
    get_raw_row_holds,
    summarise_slots,
    build_throttle_events,
    with_raw_row_ids,
)
from pagestrata.operators.slot_matching import match_in_order
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import sql

# Maximum number of stored rows, and of envelopes, per slot to collect into arrays and fold in one row.
FOLD_LIMIT = 256

_SHARED_SLOT_KEY = ("link_key", "alliance")


class QueueReplayResult(NamedTuple):
    """Per-slot summaries (``slots``) and the ids of stored rows matched (``taken``) or only deleted (``cleared``)."""

    slots: DataFrame
    taken: DataFrame
    cleared: DataFrame


def replay_queue_events(
    queue: DataFrame, events: DataFrame, plan: DataFrame, id_span: int
) -> QueueReplayResult:
    """Replay one entity's queue events, using their layer plan, against a queue from ``with_slot_keys``."""
    throttle_events = materialize(
        with_raw_row_ids(build_throttle_events(events, id_span), plan, "entry")
    )
    loads = plan.filter("loaded.id IS NOT NULL").selectExpr(
        "raw_id", "loaded.id AS loaded_at"
    )
    queue = materialize(lookup_join(queue, loads, ["raw_id"]))
    matches = materialize(
        _match_stored_rows(
            queue,
            throttle_events.filter(f"opens AND entry IS NOT NULL AND {IS_SHARED_SLOT}"),
        )
    )
    row_outcomes = lookup_join(
        queue, matches.selectExpr("holder_id AS id", "id AS taken_at"), ["id"]
    )
    raw_row_holds = get_raw_row_holds(
        row_outcomes.selectExpr(
            "raw_id", "coalesce(taken_at, loaded_at) AS released_at"
        )
    )

    entries = lookup_join(
        throttle_events.filter("entry IS NOT NULL").selectExpr("*", "entry.id"),
        matches,
        ["id"],
    )
    entries = lookup_join(entries, raw_row_holds, ["raw_id"]).selectExpr(
        "*",
        "(id < held_until) IS NOT TRUE AS may_add",
        "IF(opens OR may_add, holder_id IS NOT NULL OR may_add, NULL) AS has_row",
    )
    effects = with_previous_value(
        entries, SLOT_KEY, "id", "has_row", id_span
    ).selectExpr(
        "*",
        """CASE WHEN holder_id IS NOT NULL OR NOT opens AND previous THEN 'update'
                WHEN may_add THEN 'insert' END AS effect""",
    )
    return QueueReplayResult(
        summarise_slots(
            effects.unionByName(
                throttle_events.filter("entry IS NULL"), allowMissingColumns=True
            )
        ),
        matches.selectExpr("holder_id AS id"),
        row_outcomes.filter("taken_at IS NULL AND loaded_at IS NOT NULL").select("id"),
    )


def _match_stored_rows(queue: DataFrame, opening_events: DataFrame) -> DataFrame:
    """Match the ``id`` of each envelope that opens a slot to a stored row, returned as ``holder_id``.

    The match is the oldest row not yet matched or loaded at that point. A sequential scan is only needed
    where an unrepaired queue has duplicate rows for a slot. Hot slots are matched in slices instead.
    """
    stored_rows = queue.filter(IS_SHARED_SLOT).selectExpr(
        *_SHARED_SLOT_KEY, "id", f"coalesce(loaded_at, {MAX_LONG_SQL}) AS until"
    )
    events = stored_rows.union(
        opening_events.selectExpr(*_SHARED_SLOT_KEY, "entry.id", "NULL")
    )
    slot_stats = sql(
        f"""SELECT *, stored > 1 AND greatest(stored, opened) > {FOLD_LIMIT} AS is_hot
            FROM (SELECT link_key, alliance, count(until) AS stored, count(*) - count(until) AS opened,
                         min(IF(until IS NULL, id, NULL)) AS slot, max(IF(until IS NULL, id, NULL)) AS last
                  FROM $events GROUP BY ALL)
            WHERE stored > 0 AND opened > 0""",
        events=events,
    )
    slot_stats, metrics = materialize_with_metrics(slot_stats, hot="count_if(is_hot)")
    # If a slot has only one stored row, only its first envelope can match it.
    is_candidate = "stored > 1 OR until IS NOT NULL OR id = slot"
    events = lookup_join(events, slot_stats, _SHARED_SLOT_KEY, "inner").filter(
        is_candidate
    )
    non_hot_matches = sql(
        """SELECT starts[turn] AS id, holder_id
           FROM (SELECT sort_array(collect_list(struct(id, until)) FILTER (WHERE until IS NOT NULL)) AS rows,
                        sort_array(collect_list(id) FILTER (WHERE until IS NULL)) AS starts
                 FROM $events WHERE NOT is_hot GROUP BY slot)
           LATERAL VIEW posexplode(aggregate(rows, CAST(array() AS ARRAY<BIGINT>), (taken, row) ->
               IF(get(starts, size(taken)) < row.until, array_append(taken, row.id), taken)))
               AS turn, holder_id""",
        events=events,
    )
    if not metrics["hot"]:
        return non_hot_matches
    hot_events = materialize(events.filter("is_hot"))
    hot_rows = hot_events.filter("until IS NOT NULL").selectExpr(
        "slot", "id", "least(until, last + 1) AS until"
    )
    return non_hot_matches.union(
        match_in_order(
            hot_rows, hot_events.filter("until IS NULL").select("slot", "id")
        )
    )
