"""Operators for the retry queue, which holds throttled entries for a later run to retry, oldest first.

A queue has one row per *slot*, its deduplication key. A slot is an (alliance, link) pair, so an item
listed under two countries of the same alliance is queued once, for the later country. An entry with
no alliance or no link gets its own slot, identified by its raw row, and is never updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.entities import Entity
from pagestrata.functions.payloads import to_json_payload
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.entries import entry_to_json
from pagestrata.operators.joins import lookup_join, bloom_prefilter
from pagestrata.operators.ordering import (
    distinct_split_by_skew,
    first_per_key,
    with_previous_value,
    hash_prefixed_keys,
)
from pagestrata.operators.routing import RAW_KEY
from pagestrata.scratch import materialize
from pagestrata.sqltext import aliased_select_list, sql, struct, union_all, with_columns

SLOT_KEY = ("link_key", "alliance", "entity", "slot_name")
IS_SHARED_SLOT = "(alliance != '' AND link_key != '')"
# Sentinel greater than any envelope id.
MAX_LONG_SQL = f"{2**63 - 1}L"

_SLOT_KEY_SQL = ", ".join(SLOT_KEY)
_SLOT_NAME_EXPR = f"IF({IS_SHARED_SLOT}, NULL, country_name)"
_ENTRY_STRUCT = (
    "struct(id, seq, section, country_name, country_link, item_name, item_link, error)"
)


def build_queue_events(envelopes: DataFrame) -> DataFrame:
    """Convert accepted envelopes with ids into queue events; ``retry`` is null for a success."""
    return envelopes.selectExpr(
        "link_key",
        "alliance",
        "entity",
        f"{_SLOT_NAME_EXPR} AS slot_name",
        "id",
        "country_name",
        f"IF(route = 'retry', {_ENTRY_STRUCT}, NULL) AS retry",
    )


def build_throttle_events(events: DataFrame, id_span: int) -> DataFrame:
    """Return one row per throttled ``entry``, with ``opens`` true if its slot was free at that point.

    Each slot gets an extra row with a null entry that indicates whether the slot ends up free.

    No iteration is needed: after a throttled envelope, the slot's row has that envelope's country
    regardless of earlier events. Each interval between throttled envelopes is therefore independent,
    and the row is deleted in an interval if and only if it contains a success for the same country.
    """
    # Bloom filter false positives are harmless: a slot with no throttled envelope produces no rows.
    candidate_events = bloom_prefilter(
        events, events.filter("retry IS NOT NULL"), SLOT_KEY
    )
    return union_all(
        sql(
            f"""SELECT {_SLOT_KEY_SQL}, max(retry) AS entry,
                       opened_by IS NULL
                           OR bool_or(retry IS NULL AND country_name <=> previous.country_name) AS opens
                FROM (SELECT *, previous.id AS opened_by FROM $events)
                WHERE coalesce(retry, previous) IS NOT NULL GROUP BY {_SLOT_KEY_SQL}, opened_by""",
            events=with_previous_value(subset, SLOT_KEY, "id", "retry", span),
        )
        for subset, span in distinct_split_by_skew(
            candidate_events, events, SLOT_KEY, id_span
        )
    )


def replay(events: DataFrame, id_span: int) -> DataFrame:
    """Return the per-slot result of applying the events to an empty queue in ``id`` order."""
    return summarise_slots(
        build_throttle_events(events, id_span).selectExpr(
            "*", "IF(opens, 'insert', 'update') AS effect", "bigint(NULL) AS holder_id"
        )
    )


def summarise_slots(throttle_events: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_throttle_events` to one row per slot.

    The input also needs ``effect`` and ``holder_id``, the id of the stored row an event matched.
    The result says whether the slot is still ``queued`` and gives the ``holder_id`` of its last row
    if that row was already stored, or else the entry that ``added`` it. It also has the ``last``
    entry written to the slot and the counts of ``inserts``, ``updates`` and ``deletes``.
    """
    return sql(
        f"""
        SELECT {_SLOT_KEY_SQL}, shared, holder_id, added, IF(shared, newest, added) AS last,
               NOT freed AND coalesce(holder_id IS NOT NULL OR added.id >= last_opened, false) AS queued,
               inserts, IF(shared, renewals, 0) AS updates, inserts + holders - int(queued) AS deletes
        FROM (SELECT {_SLOT_KEY_SQL}, {IS_SHARED_SLOT} AS shared, bool_or(opens AND entry IS NULL) AS freed,
                     max(entry.id) FILTER (WHERE opens) AS last_opened,
                     max_by(holder_id, entry.id) FILTER (WHERE opens) AS holder_id,
                     max(entry) FILTER (WHERE effect = 'insert') AS added, max(entry) AS newest,
                     count(entry) FILTER (WHERE effect = 'insert') AS inserts,
                     count(entry) FILTER (WHERE effect = 'update') AS renewals, count(holder_id) AS holders
              FROM $steps GROUP BY {_SLOT_KEY_SQL})
        """,
        steps=throttle_events,
    )


def aggregate_throttled_by_slot(envelopes: DataFrame, queue: DataFrame) -> DataFrame:
    """Compute the per-slot ``inserts`` and ``updates`` that a throttled-only batch makes to a stored queue.

    The envelopes must have ``id``, ``id_alliance``, ``raw_id`` and ``country_id``; the latest non-null
    ``raw_id`` and ``country_id`` are used. ``queue`` is the output of :func:`with_slot_keys`. No row is
    inserted while another queue row references the same raw row.
    """
    entries = envelopes.selectExpr(
        "*",
        f"{_SLOT_NAME_EXPR} AS slot_name",
        f"{IS_SHARED_SLOT} AS shared",
        f"{_ENTRY_STRUCT} AS entry",
    )
    oldest_stored = sql(
        f"SELECT link_key, alliance, min(id) AS holder_id FROM $queue WHERE {IS_SHARED_SLOT} GROUP BY ALL",
        queue=queue,
    )
    entries = materialize(lookup_join(entries, oldest_stored, ["link_key", "alliance"]))
    releases = sql(
        """SELECT holder_id AS id, min(id) AS released_at FROM $rows
           WHERE raw_id IS NOT NULL GROUP BY holder_id""",
        rows=entries,
    )
    entries = lookup_join(
        entries, get_raw_row_holds(lookup_join(queue, releases, ["id"])), ["raw_id"]
    )
    start_ids = sql(
        f"""SELECT {_SLOT_KEY_SQL}, min(id) AS start FROM $rows
            WHERE holder_id IS NOT NULL OR (id < held_until) IS NOT TRUE GROUP BY {_SLOT_KEY_SQL}""",
        rows=entries,
    )
    return sql(
        f"""
        SELECT {_SLOT_KEY_SQL}, id_alliance, shared, holder_id, min(entry) AS added, max(entry) AS last,
               max_by(raw_id, id) FILTER (WHERE raw_id IS NOT NULL) AS raw_id,
               max_by(country_id, id) FILTER (WHERE country_id IS NOT NULL) AS country_id,
               int(holder_id IS NULL) AS inserts, count(*) - int(holder_id IS NULL) AS updates
        FROM $rows WHERE id = start OR shared AND id > start
        GROUP BY {hash_prefixed_keys([*SLOT_KEY, "id_alliance", "shared", "holder_id"])}
        """,
        rows=lookup_join(entries, start_ids, SLOT_KEY, "inner", nulls_match=True),
    )


def with_slot_keys(queue: DataFrame, alliances: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``id``, ``raw_id``, ``alliance`` and ``link_key`` of each stored queue row."""
    with_alliance = with_alliance_name(queue, alliances)
    return with_alliance.selectExpr(
        "id", "raw_id", "alliance", f"coalesce({entity.link_column}, '') AS link_key"
    )


def get_raw_row_holds(queue: DataFrame) -> DataFrame:
    """Return the envelope id until which the queue references each ``raw_id``, based on ``released_at``."""
    return sql(
        f"SELECT raw_id, max(coalesce(released_at, {MAX_LONG_SQL})) AS held_until FROM $queue GROUP BY raw_id",
        queue=queue,
    )


def with_raw_row_ids(
    slots: DataFrame, plan: DataFrame, entry_column: str = "last"
) -> DataFrame:
    """Add ``id_alliance``, ``raw_id`` and ``country_id`` from the raw row of each slot's ``entry_column``.

    A blank alliance is stored as null, which exempts the row from the queue's unique key.
    """
    lineage = plan.filter("was_throttled").selectExpr(
        *RAW_KEY,
        "IF(alliance = '', NULL, id_alliance) AS id_alliance",
        "raw_id",
        "raw_country_id AS country_id",
    )
    joined = lookup_join(
        slots.selectExpr("*", f"{entry_column}.country_name"),
        lineage,
        RAW_KEY,
        nulls_match=True,
    )
    return joined.drop("country_name")


def upsert_queue(
    queue: DataFrame, slots: DataFrame, entity: Entity, now: str
) -> DataFrame:
    """Upsert throttled slots into a queue. Existing rows keep their position, creation time and retry count."""
    update_exprs = {
        **{
            name: expr
            for name, expr in entity.entry_columns.items()
            if name != "country_link"
        },
        entity.link_column: "nullif(link_key, '')",
        "payload": to_json_payload(entry_to_json(entity)),
        "last_error": "error",
        "updated_at": now,
        "last_seq": "seq",
    }
    insert_only_exprs = {
        "retry_count": "0L",
        "created_at": now,
        "first_seq": "added.seq",
    }
    insert_only_exprs |= (
        {"id_alliance": "id_alliance"}
        if entity.is_child
        else {"section": "nullif(alliance, '')"}
    )
    merge_exprs = {name: f"q.{name}" for name in queue.columns}
    merge_exprs |= {
        name: f"IF(n.id IS NULL, q.{name}, n.{name})" for name in update_exprs
    }
    merge_exprs |= {
        name: f"IF(q.id IS NULL, n.{name}, q.{name})" for name in insert_only_exprs
    }
    for name in merge_exprs.keys() & {"id", "raw_id", "country_id"}:
        merge_exprs[name] = f"coalesce(n.{name}, q.{name})"
    return sql(
        f"""
        SELECT {aliased_select_list(merge_exprs)}
        FROM $queue q
        FULL JOIN (SELECT coalesce(holder_id, added.id) AS id, raw_id, country_id,
                          {aliased_select_list(update_exprs | insert_only_exprs)}
                   FROM (SELECT *, last.* FROM $slots)) n ON q.id = n.id
        """,
        queue=queue,
        slots=slots,
    )


def find_raw_id_conflicts(queue: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the ids of stored rows whose ``raw_id`` :func:`upsert_queue` would also assign to another row."""
    incoming = slots.filter("raw_id IS NOT NULL")
    overlapping = lookup_join(
        queue.select("id", "raw_id"), incoming, ["raw_id"], "semi"
    )
    return lookup_join(
        overlapping, incoming.selectExpr("holder_id AS id"), ["id"], "anti"
    ).select("id")


def clear_raw_ids(queue: DataFrame, ids: DataFrame, now: str) -> DataFrame:
    """Set ``raw_id`` to null on the rows in ``ids``. They stay queued, and a retry matches them by key."""
    return with_columns(
        lookup_join(queue, ids.selectExpr("id", "true AS released"), ["id"]),
        raw_id="IF(released, NULL, raw_id)",
        updated_at=f"IF(released, {now}, updated_at)",
    ).drop("released")


def mark_removals(
    queue: DataFrame,
    entity: Entity,
    bronze: DataFrame,
    successes: DataFrame,
    alliances: DataFrame,
) -> DataFrame:
    """Add ``removed_by``: the reason a row can be dequeued, or null if it stays queued.

    The value is 'raw_id' if the row's raw row has been loaded into bronze, otherwise 'key' if a routed
    envelope in ``successes`` has the same alliance and link.
    """
    bronze_raw_ids = bronze.selectExpr("raw_id", "'raw_id' AS by_raw_id").distinct()
    success_keys = successes.filter(IS_SHARED_SLOT).selectExpr(
        "alliance", f"link_key AS {entity.link_column}", "'key' AS by_key"
    )
    marked = lookup_join(
        with_alliance_name(queue, alliances), bronze_raw_ids, ["raw_id"]
    )
    marked = lookup_join(
        marked, success_keys.distinct(), [entity.link_column, "alliance"]
    )
    return marked.selectExpr(
        *queue.columns, "coalesce(by_raw_id, by_key) AS removed_by"
    )


def build_stranded_queue_rows(
    raw: DataFrame,
    bronze: DataFrame,
    queue: DataFrame,
    alliances: DataFrame,
    entity: Entity,
) -> DataFrame:
    """Build queue rows, without ids, for raw rows that are in neither bronze nor the queue.

    Only rows that a retry can complete are eligible, and only the oldest is queued for each free slot.
    The rest can be queued once that row has been resolved.
    """
    queue_key = entity.queue_key
    known_raw_ids = (
        bronze.selectExpr("raw_id").unionByName(queue.selectExpr("raw_id")).distinct()
    )
    rows = with_alliance_name(
        raw.drop("payload").withColumnRenamed("id", "raw_id"), alliances
    )
    rows = rows.filter(f"alliance != '' AND {entity.link_column} != ''").selectExpr(
        "*", "alliance AS section"
    )
    rows = lookup_join(rows, known_raw_ids, ["raw_id"], "anti")
    rows = lookup_join(rows, queue.selectExpr(*queue_key).distinct(), queue_key, "anti")
    column_by_field = {
        field: column for column, field in entity.entry_columns.items()
    } | {"section": "section"}
    entry_expr = struct(
        {key: column_by_field[field] for key, field in entity.entry_keys.items()}
    )
    return with_columns(
        first_per_key(rows, queue_key, "raw_id"),
        payload=to_json_payload(entry_expr),
        retry_count="0L",
    )
