"""The first phase of a load: assign ids to the envelopes and resolve their alliance and country foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pagestrata.operators import parents
from pagestrata.operators.alliances import build_new_alliances, with_alliance_id
from pagestrata.operators.ids import IdAllocation
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import ColumnRange
from pagestrata.operators.partitions import fits_broadcast
from pagestrata.plans.runs import Run
from pagestrata.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from pagestrata.session import run_in_parallel
from pagestrata.sqltext import sql

# A country envelope is a candidate parent ('offers'); a child with no known parent needs a lookup ('seeks').
_ROLE_EXPR = "CASE WHEN entity = 'country' THEN 'offers' WHEN known_country_id IS NULL THEN 'seeks' END"
_MENTION_KEY = ("country_link", "country_name", "alliance", "role")


@dataclass(frozen=True)
class LinkedBatch:
    """Accepted envelopes with ``id``, ``id_alliance`` and ``country_id``."""

    envelopes: DataFrame
    #: The same envelopes with ``id`` only, for steps that do not need the join.
    numbered: DataFrame
    ids: ColumnRange
    #: Whether the lookup table of country spellings is too large to broadcast, so the join requires a shuffle.
    shuffled: bool = False


def link_to_parents(run: Run, accepted: DataFrame) -> LinkedBatch:
    """Assign ids and foreign keys to routed envelopes, after inserting missing alliances and stub countries.

    A single pass reduces the batch to its distinct country mentions, and the remaining steps work on those.
    Countries in the batch count as known parents. An envelope may supply its own ``known_country_id``.
    """
    warehouse = run.warehouse
    if "known_country_id" not in accepted.columns:
        accepted = accepted.selectExpr("*", "bigint(NULL) AS known_country_id")
    accepted = accepted.selectExpr("*", f"{_ROLE_EXPR} AS role")
    alliances = warehouse.read("alliances")
    mentions, metrics = _distinct_mentions(accepted, alliances)
    seq_range = ColumnRange.between(metrics["low"], metrics["high"], metrics["size"])
    ids = IdAllocation.above(warehouse.highest_id(), accepted, "seq", seq_range)
    numbered, mentions = ids.attach(accepted), ids.attach(
        mentions.selectExpr(*_MENTION_KEY, "seq")
    )

    def insert_alliances() -> None:
        if metrics["unknown"]:
            run.insert("alliances", build_new_alliances(mentions, alliances))

    if not metrics["seekers"]:
        insert_alliances()
        linked = with_alliance_id(numbered, warehouse.read("alliances"))
        return LinkedBatch(
            linked.selectExpr("*", "known_country_id AS country_id"),
            numbered,
            ids.extent,
        )

    batch_parents = mentions.filter("role = 'offers'").selectExpr(
        "id", "alliance", "country_name AS name", "country_link AS link"
    )
    known_parents = parents.get_stored_parents(
        warehouse.read("raw_countries"), alliances
    )
    known_parents = (
        known_parents.unionByName(batch_parents) if metrics["offers"] else known_parents
    )
    keyed_mentions = parents.with_parent_key(mentions)
    unresolved = keyed_mentions.filter("role = 'seeks'").selectExpr(
        "id", "seq", "alliance", "name", "link"
    )
    _, (stubs, stub_count) = run_in_parallel(
        run.spark,
        insert_alliances,
        lambda: materialize_with_count(
            parents.select_stub_parents(unresolved, known_parents)
        ),
    )
    updated_alliances = warehouse.read("alliances")

    def insert_stubs() -> None:
        if stub_count:
            warehouse.append(
                "raw_countries", parents.stub_rows(stubs, updated_alliances, run.now)
            )
            run.stub_rows += stub_count

    def materialize_lookup() -> DataFrame:
        lookup = with_alliance_id(
            parents.build_parent_lookup(keyed_mentions, known_parents, stubs),
            updated_alliances,
        )
        return materialize(lookup.drop("id", "seq", "name", "link"))

    _, lookup = run_in_parallel(run.spark, insert_stubs, materialize_lookup)
    linked = lookup_join(numbered, lookup, _MENTION_KEY, nulls_match=True)
    country_id_expr = f"coalesce(known_country_id, {parents.COUNTRY_ID}) AS country_id"
    return LinkedBatch(
        linked.selectExpr("*", country_id_expr),
        numbered,
        ids.extent,
        not fits_broadcast(lookup),
    )


def _distinct_mentions(
    accepted: DataFrame, alliances: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    mentions = sql(
        f"""SELECT {", ".join(_MENTION_KEY)}, min(seq) AS seq, max(seq) AS last_seq, count(*) AS size
            FROM $rows GROUP BY ALL""",
        rows=accepted,
    )
    return materialize_with_metrics(
        with_alliance_id(mentions, alliances),
        low="min(seq)",
        high="max(last_seq)",
        size="sum(size)",
        unknown="count_if(id_alliance IS NULL)",
        offers="count_if(role = 'offers')",
        seekers="count_if(role = 'seeks')",
    )
