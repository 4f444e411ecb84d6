"""Greedy conflict resolution for rows that must be unique on several keys at once.

A *claim* pairs a row's ``id`` with one ``key`` it requires. Rows are processed in id order, and a row is
accepted if no earlier accepted row holds any of its keys. Rejected rows hold no keys, so each decision
depends on the earlier ones.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import take_lowest
from pagestrata.scratch import IterationState, materialize, materialize_with_count
from pagestrata.sqltext import sql, union_all

# Maximum number of rows that a single task processes sequentially.
SEQUENTIAL_LIMIT = 200_000


def resolve_key_conflicts(claims: DataFrame) -> DataFrame:
    """Return the ``id`` of every accepted row.

    Each iteration resolves all stars and chains in the conflict graph in parallel. It also resolves the
    oldest ``SEQUENTIAL_LIMIT`` rows sequentially, which guarantees progress on graphs of any other shape.
    """
    pending, pending_count = materialize_with_count(claims)
    accepted_batches = []
    while pending_count > SEQUENTIAL_LIMIT:
        oldest_ids = take_lowest(
            pending.select("id").distinct(), "id", SEQUENTIAL_LIMIT
        )
        oldest_accepted = _resolve_conflicts_sequentially(
            lookup_join(pending, oldest_ids, ["id"], "semi")
        )
        accepted_batches.append(
            materialize(
                resolve_conflict_chains(pending).union(oldest_accepted).distinct()
            )
        )
        accepted_claims = lookup_join(pending, accepted_batches[-1], ["id"], "semi")
        resolved_claims = lookup_join(pending, accepted_claims, ["key"], "semi")
        pending, pending_count = materialize_with_count(
            lookup_join(pending, resolved_claims, ["id"], "anti")
        )
    return union_all([*accepted_batches, _resolve_conflicts_sequentially(pending)])


def resolve_conflict_chains(claims: DataFrame) -> DataFrame:
    """Return the accepted ids among rows with no earlier conflict and the chains rooted at those rows.

    A row that conflicts with exactly one earlier row is accepted if and only if that row is rejected. Each
    round of pointer jumping composes two such steps, so a chain of ``n`` rows takes ``log2(n)`` rounds.
    """
    first_ids = sql(
        "SELECT key, min(id) AS first FROM $claims GROUP BY key", claims=claims
    )
    claims = materialize(lookup_join(claims, first_ids, ["key"]))
    second_ids = sql(
        "SELECT key, min(id) AS second FROM $claims WHERE id != first GROUP BY key",
        claims=claims,
    )
    edges = sql(
        """SELECT id, min(nullif(first, id)) AS rival, count(nullif(first, id)) > 0 AS flipped FROM $claims
           GROUP BY id
           HAVING bool_and(id IN (first, second)) AND min(nullif(first, id)) <=> max(nullif(first, id))""",
        claims=lookup_join(claims, second_ids, ["key"]),
    )
    state = IterationState()
    while True:
        edges, metrics = state.advance(edges, open="count(rival)")
        if not metrics["open"]:
            return edges.filter("NOT flipped").select("id")
        next_hops = edges.selectExpr(
            "id AS rival", "rival AS next_rival", "flipped AS next_flipped"
        )
        edges = lookup_join(edges, next_hops, ["rival"]).filter(
            "rival IS NULL OR next_flipped IS NOT NULL"
        )
        edges = edges.selectExpr(
            "id", "next_rival AS rival", "flipped != (next_flipped IS TRUE) AS flipped"
        )


def _resolve_conflicts_sequentially(claims: DataFrame) -> DataFrame:
    def select_accepted_ids(table: pa.Table) -> pa.Table:
        claimed_keys, accepted_ids = set(), []
        for row_id, row_claims in groupby(
            table.sort_by("id").to_pylist(), lambda claim: claim["id"]
        ):
            keys = {claim["key"] for claim in row_claims}
            if claimed_keys.isdisjoint(keys):
                claimed_keys |= keys
                accepted_ids.append(row_id)
        return pa.table({"id": pa.array(accepted_ids, pa.int64())})

    return (
        claims.select("id", "key")
        .groupBy()
        .applyInArrow(select_accepted_ids, "id BIGINT")
    )
