"""Resolve the parent country of persons and weapons, and create stubs for unknown countries.

A child references its parent by a natural key (``spellings`` in this module) of ``alliance``, ``name``
and ``link``. Within an alliance, matching is by link first, then by name, and picks the lowest id.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.functions.payloads import to_json_payload
from pagestrata.functions.text import strip_to_null
from pagestrata.operators.aliases import with_group_label
from pagestrata.operators.alliances import with_alliance_id, with_alliance_name
from pagestrata.operators.claims import resolve_conflict_chains
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number
from pagestrata.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from pagestrata.sqltext import sql, union_all, with_columns

# Maximum number of distinct parent keys that one task may process sequentially.
SEQUENTIAL_LIMIT = 200_000
# A parallel pass that leaves more than this fraction of keys unresolved has stalled on long conflict chains.
_STALLED_SHARE = 0.75
_PARTS = ("link", "name")


def with_parent_key(rows: DataFrame) -> DataFrame:
    """Add the ``name`` and ``link`` of each child's parent, trimmed and set to null if blank."""
    return with_columns(
        rows, name=strip_to_null("country_name"), link=strip_to_null("country_link")
    )


def get_stored_parents(raw_countries: DataFrame, alliances: DataFrame) -> DataFrame:
    """Return the ``id`` and natural key of each stored country, without normalizing the values."""
    countries = with_alliance_name(raw_countries, alliances)
    return countries.selectExpr("id", "alliance", "country_name AS name", "link")


def match_parents(rows: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``by_link`` and ``by_name``: the lowest parent id matching the row's link and name, respectively."""
    min_ids = _min_id_per_match_key(parents)
    for part in _PARTS:
        keyed = rows.selectExpr("*", f"{_match_key_expr(part)} AS part")
        joined = lookup_join(keyed, min_ids, ["part", "alliance"])
        rows = joined.selectExpr(
            "* EXCEPT (part, parent_id)", f"parent_id AS by_{part}"
        )
    return rows


def resolve_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``country_id`` and ``matched_by`` to each child, without creating stubs."""
    return match_parents(with_parent_key(children), parents).selectExpr(
        *children.columns,
        "coalesce(by_link, by_name) AS country_id",
        """CASE WHEN by_link IS NOT NULL THEN 'link' WHEN by_name IS NOT NULL THEN 'name'
                WHEN coalesce(name, link) IS NULL THEN 'blank' ELSE 'none' END AS matched_by""",
    )


def select_stub_parents(spellings: DataFrame, parents: DataFrame) -> DataFrame:
    """Select the parent keys that become stub countries.

    In ``id`` order, a key becomes a stub if no parent or earlier stub has its link or name. Each decision
    affects later ones, so the candidates are first pruned in parallel passes: a key that is the earliest
    for both its name and its link must be a stub, and eliminates every key that shares either. Conflict
    chains converge slowly this way, so long ones are resolved by pointer jumping. Any remaining conflicts
    are resolved sequentially in bounded batches.
    """
    pending, pending_count = materialize_with_count(
        _filter_unmatched(spellings.filter("coalesce(name, link) IS NOT NULL"), parents)
    )
    stub_dfs = [pending.limit(0)]
    while pending_count:
        stub_dfs.append(materialize(_filter_earliest_for_all_keys(pending)))
        previous_count, (pending, pending_count) = (
            pending_count,
            materialize_with_count(_filter_unmatched(pending, stub_dfs[-1])),
        )
        if (
            pending_count <= SEQUENTIAL_LIMIT
            or pending_count > _STALLED_SHARE * previous_count
        ):
            break
    if pending_count > SEQUENTIAL_LIMIT:
        stub_dfs.append(
            materialize(
                lookup_join(
                    pending,
                    resolve_conflict_chains(_build_key_claims(pending)),
                    ["id"],
                    "semi",
                )
            )
        )
        pending, pending_count = materialize_with_count(
            _filter_unmatched(pending, stub_dfs[-1])
        )
    if pending_count:
        stub_dfs += (
            [_select_stubs_sequentially(pending)]
            if pending_count <= SEQUENTIAL_LIMIT
            else _select_stubs_by_component(pending)
        )
    return union_all(stubs.selectExpr(*spellings.columns) for stubs in stub_dfs)


def stub_rows(stubs: DataFrame, alliances: DataFrame, now: str) -> DataFrame:
    """Convert stubs to raw country rows with null details."""
    payload = to_json_payload(
        "struct(struct(name, link) AS basic, CAST(NULL AS STRING) AS details)"
    )
    return with_columns(
        with_alliance_id(stubs, alliances),
        country_name="name",
        payload=payload,
        created_at=now,
        origin="'stub'",
    )


def build_parent_lookup(
    spellings: DataFrame, parents: DataFrame, stubs: DataFrame
) -> DataFrame:
    """Map each parent key to its candidate ids among parents and stubs; :data:`COUNTRY_ID` picks one."""
    matched = match_parents(
        spellings, parents.unionByName(stubs.selectExpr(*parents.columns))
    )
    return lookup_join(
        matched, stubs.selectExpr("id AS by_link", "true AS link_is_new"), ["by_link"]
    )


# Evaluated on an envelope (with its ``id``) joined to its parent lookup row. A stub has the id of the
# envelope that created it, so an earlier envelope could not have matched it by link and keeps its name match.
COUNTRY_ID = "IF(link_is_new AND by_link > id, by_name, coalesce(by_link, by_name))"


def _match_key_expr(part: str) -> str:
    return f"concat('{part} ', {part})"


def _min_id_per_match_key(parents: DataFrame) -> DataFrame:
    """Return the lowest id per link and per name, in a single table used for both lookups."""
    return sql(
        f"""SELECT part, alliance, min(id) AS parent_id FROM $parents
            LATERAL VIEW explode(array({", ".join(map(_match_key_expr, _PARTS))})) AS part GROUP BY ALL""",
        parents=parents,
    )


def _filter_unmatched(spellings: DataFrame, parents: DataFrame) -> DataFrame:
    matched = match_parents(spellings, parents)
    return matched.filter("coalesce(by_link, by_name) IS NULL").drop(
        "by_link", "by_name"
    )


def _build_key_claims(spellings: DataFrame) -> DataFrame:
    explode_expr = f"explode(array_compact(array({', '.join(map(_match_key_expr, _PARTS))}))) AS part"
    exploded = spellings.selectExpr("id", "alliance", explode_expr)
    return exploded.selectExpr("id", "to_json(array(alliance, part)) AS key")


def _filter_earliest_for_all_keys(spellings: DataFrame) -> DataFrame:
    earliest_ids = sql(
        """
        SELECT id
        FROM (SELECT min(id) AS id, min_by(int(name IS NOT NULL) + int(link IS NOT NULL), id) AS parts
              FROM $spellings LATERAL VIEW posexplode(array(name, link)) AS part, value
              WHERE value IS NOT NULL GROUP BY alliance, part, value)
        GROUP BY id, parts HAVING count(*) = parts
        """,
        spellings=spellings,
    )
    return lookup_join(spellings, earliest_ids, ["id"], "semi")


def _select_stubs_by_component(spellings: DataFrame) -> list[DataFrame]:
    """Select stubs for connected components in parallel, processing each in bounded batches (``step``).

    Small components are packed into the same group (``piece``). The keys are sorted once. Each step
    reads only its own rows and the earlier stubs whose name or link still occurs.
    """
    batch_size = SEQUENTIAL_LIMIT // 2
    ranked = with_row_number(
        materialize(with_group_label(spellings, "id")), ["label", "id"]
    )
    component_starts = sql(
        "SELECT label, min(position) AS start FROM $ranked GROUP BY label",
        ranked=ranked,
    )
    batched = lookup_join(ranked, component_starts, ["label"]).selectExpr(
        *spellings.columns,
        f"start div {batch_size} AS piece",
        f"(position - start) div {batch_size} AS step",
    )
    last_uses = match_parents(batched, with_columns(batched, id="-step"))
    batched = last_uses.selectExpr(
        *batched.columns, "-least(by_link, by_name) AS needed_until"
    )
    sorted_df = (
        materialize(batched)
        .repartitionByRange("step", "id")
        .sortWithinPartitions("step")
    )
    batched, metrics = materialize_with_metrics(sorted_df, last="max(step)")
    stub_dfs, active_stubs = [], batched.limit(0)
    for step in range(metrics["last"] + 1):
        stub_dfs.append(
            materialize(
                _select_stubs_sequentially(
                    _filter_unmatched(batched.filter(f"step = {step}"), active_stubs),
                    "piece",
                )
            )
        )
        active_stubs = materialize(
            active_stubs.unionByName(stub_dfs[-1]).filter(f"needed_until > {step}")
        )
    return stub_dfs


def _select_stubs_sequentially(spellings: DataFrame, *group_cols: str) -> DataFrame:
    def select_group_stubs(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by("id")
        claimed_keys, is_stub = set(), []
        for row in sorted_group.select(["name", "link"]).to_pylist():
            match_keys = {item for item in row.items() if item[1] is not None}
            is_stub.append(claimed_keys.isdisjoint(match_keys))
            if is_stub[-1]:
                claimed_keys |= match_keys
        return sorted_group.filter(is_stub)

    return spellings.groupBy("alliance", *group_cols).applyInArrow(
        select_group_stubs, spellings.schema
    )
