"""Backfill values that are missing from warehouses written by older versions.

Existing values are never overwritten, even if they are dangling references. Only rows with a missing value
are joined; the rest pass through without a shuffle. Updated rows are flagged in the ``changed`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pagestrata.entities import Entity
from pagestrata.operators.integrity import find_duplicates, without
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import first_per_key
from pagestrata.scratch import materialize
from pagestrata.sqltext import quote, sql, with_columns


def migrate_queue_to_alliance_ids(
    queue: DataFrame, alliances: DataFrame, entity: Entity
) -> DataFrame:
    """Replace a retry queue's alliance names with ids, then deduplicate on the queue key."""
    if "legacy_alliance" in queue.columns:
        alliance_ids = alliances.selectExpr(
            "alliance_name AS legacy_alliance", "id_alliance"
        )
        queue = _fill_nulls_from(queue, alliance_ids, ["legacy_alliance"]).drop(
            "legacy_alliance"
        )
    return without(queue, materialize(find_duplicates(entity.table("retry"), queue)))


def build_missing_parents(
    raw_children: DataFrame, raw_countries: DataFrame
) -> DataFrame:
    """Build a raw country for each (link, name, alliance) key in the children with no exact match.

    Values come from the oldest child with that key, whose id becomes ``source_id``.
    """
    join_keys = ["link_key", "country_name", "id_alliance"]
    parent_refs = raw_children.filter(
        "id_alliance IS NOT NULL AND coalesce(country_name, country_link) IS NOT NULL"
    ).selectExpr(
        "id AS source_id",
        "id_alliance",
        "country_name",
        "country_link AS link",
        "coalesce(country_link, '') AS link_key",
    )
    existing = raw_countries.selectExpr(
        "coalesce(link, '') AS link_key", *join_keys[1:]
    ).distinct()
    missing = lookup_join(
        first_per_key(parent_refs, join_keys, "source_id"),
        existing,
        join_keys,
        "anti",
        nulls_match=True,
    )
    return missing.selectExpr("* EXCEPT (link_key)", f"{quote('{}')} AS payload")


def backfill_parent(raw_children: DataFrame, raw_countries: DataFrame) -> DataFrame:
    """Backfill ``country_id`` by exact link match, falling back to the name only if the link is null."""
    country_lookup = sql(
        """SELECT id_alliance, filled_by, spelling, min(id) AS country_id
           FROM $countries
           LATERAL VIEW stack(2, 'link', link, 'name', country_name) AS filled_by, spelling
           GROUP BY ALL""",
        countries=raw_countries,
    )

    def fill_country_id(df: DataFrame) -> DataFrame:
        df = with_columns(
            df,
            filled_by="IF(country_link IS NULL, 'name', 'link')",
            spelling="coalesce(country_link, country_name)",
        )
        df = _fill_nulls_from(
            df, country_lookup, ["spelling", "id_alliance", "filled_by"]
        ).drop("spelling")
        return with_columns(df, filled_by="IF(country_id IS NULL, NULL, filled_by)")

    return _backfill_incomplete_rows(raw_children, ["country_id"], fill_country_id)


def backfill_from_upstream(
    df: DataFrame, upstream: DataFrame, foreign_key: str
) -> DataFrame:
    """Backfill a layer's ``raw_id`` and ``country_id`` from the upstream row referenced by ``foreign_key``."""
    fill_columns = [
        name for name in ("raw_id", "country_id") if name in upstream.columns
    ]
    lookup = upstream.selectExpr(f"id AS {foreign_key}", *fill_columns)
    return _backfill_incomplete_rows(
        df,
        fill_columns,
        lambda incomplete: _fill_nulls_from(incomplete, lookup, [foreign_key]),
    )


def backfill_queue(queue: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Backfill a retry queue's ``id_alliance``, ``raw_id`` and ``country_id``, in that order, from ``raw``.

    Queued countries have only a ``raw_id``; their raw rows must include the alliance name as ``section``.
    """
    queue_key = entity.queue_key
    raw_id_lookup = sql(
        f"SELECT {', '.join(queue_key)}, min(id) AS raw_id FROM $raw GROUP BY ALL",
        raw=raw,
    )
    if not entity.is_child:
        return _backfill_incomplete_rows(
            queue, ["raw_id"], lambda df: _fill_nulls_from(df, raw_id_lookup, queue_key)
        )

    def fill_foreign_keys(df: DataFrame) -> DataFrame:
        df = _fill_nulls_from(
            df, raw.selectExpr("id AS raw_id", "id_alliance"), ["raw_id"]
        )
        return _fill_nulls_from(
            _fill_nulls_from(df, raw_id_lookup, queue_key),
            raw.selectExpr("id AS raw_id", "country_id"),
            ["raw_id"],
        )

    return _backfill_incomplete_rows(
        queue, ["id_alliance", "raw_id", "country_id"], fill_foreign_keys
    )


def _fill_nulls_from(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Fill nulls in ``df`` from the non-key columns of ``lookup``, joining on ``on``."""
    aliases = {name: f"found_{name}" for name in lookup.columns if name not in on}
    joined = lookup_join(df, lookup.withColumnsRenamed(aliases), on)
    fill_exprs = {name: f"coalesce({name}, {alias})" for name, alias in aliases.items()}
    return with_columns(joined, **fill_exprs).drop(*aliases.values())


def _backfill_incomplete_rows(
    df: DataFrame, columns: Sequence[str], fill_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    df = with_columns(df, changed="false")
    if not columns:
        return df
    has_nulls = " OR ".join(f"{name} IS NULL" for name in columns)
    values_expr = f"struct({', '.join(columns)})"
    filled = fill_fn(with_columns(df.filter(has_nulls), before=values_expr))
    flagged = with_columns(filled, changed=f"before != {values_expr}").drop("before")
    return flagged.unionByName(
        df.filter(f"NOT ({has_nulls})"), allowMissingColumns=True
    )
