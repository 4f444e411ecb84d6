"""Plan the rows a batch inserts into the raw, bronze and silver layers. The first write of each key wins.

Raw keeps a key's first envelope even if it was throttled, and bronze drops fields that silver
needs, so no layer can be derived from the previous one. All three are built from one *plan*, with
one row per key:

* ``loaded``, its first envelope with details, and ``throttled``, an earlier one without details;
* ``was_throttled``, whether any of its envelopes was throttled;
* ``stored``, its existing state in the warehouse, and the resulting ``raw_id``;
* ``adds_raw``, ``adds_bronze`` and ``adds_silver``.

A new row takes the id of its source envelope.

Loads are planned on keys alone. Contents are then restored only for ``loaded`` envelopes that produce a new row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagestrata.entities import Entity
from pagestrata.functions.payloads import to_json_payload
from pagestrata.operators.entries import entry_to_json, filter_by_entities
from pagestrata.operators.joins import lookup_join, bitmap_prefilter
from pagestrata.operators.ordering import first_per_key, hash_prefixed_keys
from pagestrata.operators.routing import RAW_KEY, RAW_KEY_EXPRS, route_envelopes
from pagestrata.operators.stored_keys import (
    KEY,
    KEY_TEXT,
    NOTHING_STORED,
    PER_KEY,
    StoredKeys,
    with_serialized_key,
)
from pagestrata.sqltext import (
    aliased_select_list,
    case_when,
    quote,
    sql,
    struct,
    with_columns,
)

# Envelopes per task when matching them to their keys: few enough to sort in memory.
MIN_ENVELOPES_PER_TASK = 10_000
MAX_ENVELOPES_PER_TASK = 100_000
# Columns of a successful envelope, besides its details, that planning does not need.
_CONTENTS = ("section", "item_name", "item_link", "error")


def strip_contents(routed: DataFrame, columns: Sequence[str] = _CONTENTS) -> DataFrame:
    """Null out ``details`` in all routed envelopes, and ``columns`` in successes; see :func:`restore_contents`."""
    nulled_columns = {name: f"IF(route = 'load', NULL, {name})" for name in columns}
    return with_columns(routed, details="IF(false, details, NULL)", **nulled_columns)


def restore_contents(
    plan: DataFrame, routed: DataFrame, entities: Sequence[Entity], size: int
) -> DataFrame:
    """Restore the contents removed by :func:`strip_contents` to a materialized plan of ``size`` keys.

    Only the plan's loaded envelopes are shuffled, and only once, in contiguous ``seq`` ranges that compress well.
    The number of tasks grows with ``size``, so that no sort spills to disk.
    """
    decision_columns = [
        name for name in plan.columns if name not in (*RAW_KEY, "loaded")
    ]
    key_hash = f"xxhash64({', '.join(RAW_KEY)}) AS digest"
    decisions = plan.selectExpr(
        "loaded.seq",
        key_hash,
        f"struct(loaded.id, loaded.country_id, {', '.join(decision_columns)}) AS decided",
    )
    content_exprs = f"entity, country_name, country_link, {', '.join(_CONTENTS)}, {_entity_details_struct(entities)} AS details"
    contents = bitmap_prefilter(
        routed.filter("route = 'load'"), decisions, "seq"
    ).selectExpr("seq", key_hash, f"struct({content_exprs}) AS whole")
    parallelism = min(
        plan.sparkSession.sparkContext.defaultParallelism,
        size // MIN_ENVELOPES_PER_TASK,
    )
    num_partitions = max(math.ceil(size / MAX_ENVELOPES_PER_TASK), parallelism, 1)
    combined = decisions.unionByName(contents, allowMissingColumns=True)
    merged = sql(
        """SELECT seq, decided.*, whole.*
           FROM (SELECT seq, any_value(decided, true) AS decided, any_value(whole, true) AS whole
                 FROM $together GROUP BY seq, digest, stretch)
           WHERE decided IS NOT NULL""",
        together=with_columns(combined, stretch="shiftright(seq, 8)").repartition(
            num_partitions, "stretch"
        ),
    )
    return merged.selectExpr(
        "*", *RAW_KEY_EXPRS, f"{_envelope_struct(entities)} AS loaded"
    ).select(plan.columns)


def uses_loaded_envelope_expr(stages: Sequence[str]) -> str:
    """Return a SQL predicate for whether a plan row inserts its ``loaded`` envelope into any of ``stages``."""
    predicates = {
        "raw": "adds_raw AND throttled IS NULL",
        "bronze": "adds_bronze",
        "silver": "adds_silver",
    }
    return f"(loaded IS NOT NULL AND ({' OR '.join(predicates.get(stage, 'false') for stage in stages)}))"


def first_envelopes(
    envelopes: DataFrame,
    entities: Sequence[Entity],
    keys: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Return each key's first successful envelope as ``loaded``, and any earlier failure as ``throttled``.

    Expects routed envelopes with ``id`` and ``country_id``. Named ``aggregates`` are computed in the
    same aggregation. Also supports streaming DataFrames.
    """
    aggregates |= {
        "loaded": "min_by(envelope, id) FILTER (WHERE route = 'load')",
        "failed": "min_by(envelope, id) FILTER (WHERE route != 'load')",
    }
    return sql(
        f"""
        SELECT * EXCEPT (failed), IF(loaded.id < failed.id, NULL, failed) AS throttled,
               failed IS NOT NULL AS was_throttled
        FROM (SELECT {", ".join(keys)}, {aliased_select_list(aggregates)}
              FROM (SELECT *, IF(id IS NULL, NULL, {_envelope_struct(entities)}) AS envelope FROM $envelopes)
              GROUP BY {KEY_TEXT if KEY_TEXT in keys else hash_prefixed_keys(keys)})
        """,
        envelopes=envelopes,
    )


def plan_load(
    envelopes: DataFrame,
    stored: StoredKeys | None,
    entities: Sequence[Entity],
    linked: DataFrame | None = None,
) -> DataFrame:
    """Build the load plan for routed envelopes with ``id``, ``id_alliance`` and ``country_id``.

    Stored keys are unioned into the envelopes' aggregation, so the envelopes are shuffled once. If resolving
    ``country_id`` requires a shuffle, pass the envelopes without it, and the resolved rows as ``linked``.
    """
    aggregate_fn = (
        first_envelopes
        if linked is None
        else partial(_first_envelopes_with_parents, linked)
    )
    if stored is None:
        return plan_initial_load(aggregate_fn(envelopes, entities, [*KEY, "alliance"]))
    combined = envelopes.unionByName(stored.key_rows(), allowMissingColumns=True)
    keys = aggregate_fn(combined, entities, KEY, alliance="max(alliance)", **PER_KEY)
    return _derive_load_actions(keys.filter("alliance IS NOT NULL"))


def plan_bucketed_load(
    envelopes: DataFrame,
    key_states: DataFrame,
    buckets: int,
    entities: Sequence[Entity],
    linked: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`plan_load`, but join to the ``key_states`` of a bucketed key table without shuffling them.

    The envelopes are aggregated to one row per key first, so a hot key cannot skew the join. If the session's
    shuffle partition count equals ``buckets``, the join reuses that shuffle.
    """
    aggregate_fn = (
        first_envelopes
        if linked is None
        else partial(_first_envelopes_with_parents, with_serialized_key(linked))
    )
    key_aggregates = {name: f"max({name})" for name in (*KEY, "alliance")}
    keys = aggregate_fn(
        with_serialized_key(envelopes), entities, [KEY_TEXT], **key_aggregates
    ).repartition(buckets, KEY_TEXT)
    return _derive_load_actions(
        keys.join(key_states.hint("merge"), KEY_TEXT, "left").drop(KEY_TEXT)
    )


def get_changed_keys(plan: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys a plan inserts rows for, their new ``stored`` state, and whether it adds them to silver."""
    new_state = {
        "raw_id": "raw_id",
        "country_id": f"IF({entity.is_child}, raw_country_id, NULL)",
        "bronze_id": "IF(adds_bronze, loaded.id, stored.bronze_id)",
        "bronze_country_id": (
            f"IF(adds_bronze AND {entity.is_child}, loaded.country_id, stored.bronze_country_id)"
        ),
        "in_silver": "adds_silver OR stored.in_silver",
    }
    changed = filter_by_entities(plan, [entity]).filter(
        "adds_raw OR adds_bronze OR adds_silver"
    )
    return changed.selectExpr(
        *KEY, f"{struct(new_state)} AS stored", "adds_silver AS key_in_silver"
    )


def plan_initial_load(first_envelopes_df: DataFrame) -> DataFrame:
    """Build a plan that inserts the entire output of :func:`first_envelopes`, assuming an empty warehouse."""
    return _derive_load_actions(
        first_envelopes_df.selectExpr(
            "*", f"{NOTHING_STORED} AS stored", "false AS key_in_silver"
        )
    )


def plan_recovery(
    envelopes: DataFrame, stored: StoredKeys, entity: Entity
) -> DataFrame:
    """Build the load plan for retried envelopes, reusing their queued ``raw_id`` if that row exists.

    The plan has one row per raw row, so a key duplicated in the stored raw layer is duplicated here too. It
    needs only keys; :func:`with_details` completes it once the pages have been extracted.
    """
    rows = envelopes.selectExpr(
        *KEY, "alliance", "raw_id", f"{_envelope_struct([entity])} AS loaded"
    )
    stored_by_raw_id = stored.by_raw_row().selectExpr(
        "stored.raw_id AS raw_id", "stored AS held"
    )
    rows = lookup_join(
        lookup_join(rows, stored.by_key(), KEY, nulls_match=True),
        stored_by_raw_id,
        ["raw_id"],
    )
    rows = with_columns(
        rows,
        stored="coalesce(held, stored)",
        throttled="IF(false, loaded, NULL)",
        raw_id="coalesce(held, stored).raw_id",
        new_key=f"IF(coalesce(held, stored) IS NULL, struct({', '.join(KEY)}), NULL)",
    )
    deduplicated = first_per_key(rows, ["raw_id", "new_key"], "loaded.id")
    return _derive_load_actions(deduplicated.drop("held", "raw_id", "new_key"))


def with_details(plan: DataFrame, extracted: DataFrame, entity: Entity) -> DataFrame:
    """Populate the ``details`` of a plan's loaded envelopes by joining to ``extracted`` on ``seq``."""
    joined = plan.selectExpr("*", "loaded.seq").join(
        extracted.selectExpr("seq", "details"), "seq"
    )
    loaded_with_details = expr("loaded").withField(
        "details", expr(_entity_details_struct([entity]))
    )
    return joined.withColumn("loaded", loaded_with_details).drop("seq", "details")


def envelope_payload_expr(entity: Entity) -> str:
    """Return SQL for an envelope as JSON: its entry as ``basic``, the entity's ``details``, and its ``error``."""
    fields = {
        "basic": entry_to_json(entity),
        "details": _entity_details_struct([entity]),
        "error": "error",
    }
    return to_json_payload(struct(fields))


def build_layer_rows(
    plan: DataFrame, entity: Entity, layer: str, now: str, origin: str
) -> DataFrame:
    """Build the rows that a plan inserts into one layer of one entity."""
    envelope_expr = "loaded"
    columns = dict(entity.entry_columns)
    if layer == "raw":
        envelope_expr = "coalesce(throttled, loaded)"
        columns |= {
            "country_id": "country_id",
            "payload": envelope_payload_expr(entity),
        }
    elif layer == "bronze":
        columns |= {"country_id": "country_id", **entity.bronze}
    else:
        columns |= {
            "bronze_id": "coalesce(stored.bronze_id, id)",
            "country_id": "IF(adds_bronze, country_id, stored.bronze_country_id)",
            **entity.silver,
        }
    inserts = plan.filter(f"entity = {quote(entity.name)} AND adds_{layer}")
    if layer == "silver" and origin == "retry":
        inserts = first_per_key(inserts, KEY, "loaded.id")
    return sql(
        f"""
        SELECT id, raw_id, id_alliance, {aliased_select_list(columns)},
               {now} AS created_at, seq, {quote(origin)} AS origin
        FROM (SELECT *, envelope.* FROM (SELECT *, {envelope_expr} AS envelope FROM $adding))
        """,
        adding=inserts,
    )


def preview_silver(
    envelopes: DataFrame, entities: Sequence[Entity], columns: Sequence[str]
) -> DataFrame:
    """Return the silver rows that a load into an empty warehouse would produce, without writing anything.

    The result has ``seq``, the raw key, ``country_link`` and the requested silver ``columns``, which are
    null for an entity that lacks them.
    """
    column_exprs = [
        f"{case_when('entity', {e.name: e.silver[name] for e in entities if name in e.silver})} AS {name}"
        for name in columns
    ]
    successes = route_envelopes(
        filter_by_entities(envelopes, entities).filter("details IS NOT NULL")
    )
    return first_per_key(
        successes.selectExpr("seq", *RAW_KEY, "country_link", *column_exprs),
        RAW_KEY,
        "seq",
    )


def _first_envelopes_with_parents(
    linked: DataFrame,
    rows: DataFrame,
    entities: Sequence[Entity],
    keys: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Like :func:`first_envelopes`, but take each ``country_id`` from a narrow projection of ``linked``.

    A success is represented by that projection alone; :func:`restore_contents` fills in its contents later.
    """
    projected_columns = dict.fromkeys([*keys, *KEY, "alliance", "route", "seq"])
    parents = linked.selectExpr(
        *projected_columns,
        "IF(route = 'load', id, NULL) AS id",
        "IF(route = 'load', country_id, NULL) AS country_id",
        "IF(route = 'load', NULL, struct(id, country_id)) AS parent",
    )
    rows = rows.filter("route IS DISTINCT FROM 'load'")
    first_envelopes_df = first_envelopes(
        with_columns(rows, country_id="bigint(NULL)").unionByName(
            parents, allowMissingColumns=True
        ),
        entities,
        keys,
        throttled_parent="min(parent)",
        **aggregates,
    )
    throttled = expr("throttled").withField(
        "country_id", expr("throttled_parent.country_id")
    )
    return first_envelopes_df.withColumn("throttled", throttled).drop(
        "throttled_parent"
    )


def _derive_load_actions(keys: DataFrame) -> DataFrame:
    return keys.selectExpr(
        "* EXCEPT (key_in_silver)",
        "coalesce(stored.raw_id, throttled.id, loaded.id) AS raw_id",
        """CASE WHEN stored IS NOT NULL THEN stored.country_id
                WHEN throttled IS NOT NULL THEN throttled.country_id
                ELSE loaded.country_id END AS raw_country_id""",
        "stored IS NULL AS adds_raw",
        "loaded IS NOT NULL AND stored.bronze_id IS NULL AS adds_bronze",
        "loaded IS NOT NULL AND (key_in_silver OR stored.in_silver) IS NOT TRUE AS adds_silver",
    )


def _envelope_struct(entities: Sequence[Entity]) -> str:
    return f"""struct(id, seq, section, country_link, item_name, item_link, country_id, error,
                      {_entity_details_struct(entities)} AS details)"""


def _entity_details_struct(entities: Sequence[Entity]) -> str:
    """Return SQL for the ``details`` struct, restricted to the fields of ``entities``."""
    fields = {
        key: f"details.{key}" for entity in entities for key in entity.detail_keys
    }
    return f"IF(details IS NULL, NULL, {struct(fields)})"
