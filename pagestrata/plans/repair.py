"""Migrate and repair a legacy warehouse written without key constraints, and run cascading deletes."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import CHILD_ENTITIES, ENTITIES, Entity
from pagestrata.operators import backfill, integrity
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.ids import assign_ids, highest_id
from pagestrata.operators.integrity import Tables
from pagestrata.schemas import (
    LEGACY_COLUMNS,
    FOREIGN_KEY_COLUMNS,
    TRACKED_TABLES,
    to_ddl,
    id_column,
)
from pagestrata.scratch import materialize, scratch_space
from pagestrata.session import run_in_parallel, map_in_parallel
from pagestrata.sources.warehouse import Warehouse, conform_to_schema
from pagestrata.sqltext import empty_frame, timestamp_literal, with_columns

logger = logging.getLogger(__name__)

_KEY_COLUMNS = {
    "id",
    "alliance_name",
    "section",
    "country_name",
    "country_link",
    *FOREIGN_KEY_COLUMNS,
    *LEGACY_COLUMNS,
    *(entity.link_column for entity in ENTITIES),
}


def repair_warehouse(spark: SparkSession, tables: Tables, root: str) -> Warehouse:
    """Write a repaired copy of the tables as a new warehouse, which is usable only once fully written.

    The steps, in order: migrate queues to alliance ids, seed missing parents, backfill missing ids, delete
    duplicates and their descendants, and delete orphans. Orphans come last so that no row a backfill could
    fix is lost. These steps use only key columns; the wide columns are joined back once, at the end.
    """
    with scratch_space(spark):
        return Warehouse.build(spark, root, _repair_tables(spark, tables))


def open_repaired(spark: SparkSession, tables: Tables, root: str) -> Warehouse:
    """Open the warehouse at ``root``, first repairing ``tables`` into it unless an earlier run completed that."""
    return (
        Warehouse.open(spark, root)
        if Warehouse.exists(spark, root)
        else repair_warehouse(spark, tables, root)
    )


def report_violations(warehouse: Warehouse) -> int:
    """Write the constraint violations to the ``violations`` table, and return their count.

    Some can remain after a repair, because it neither infers nor clears dangling references.
    """
    violations = integrity.violations(
        {name: warehouse.read(name) for name in TRACKED_TABLES}
    )
    write, count = warehouse.prepare("violations", violations, "replace")
    warehouse.folder("violations").publish(write)
    if count:
        logger.warning(
            "%d rules are still broken; see the table 'violations' of %s",
            count,
            warehouse.root,
        )
    return count


def seed_parents(tables: Tables, entity: Entity) -> DataFrame:
    """Build the missing raw countries that an entity's raw rows reference, with ids in ``source_id`` order."""
    missing_parents = backfill.build_missing_parents(
        tables[entity.table("raw")], tables["raw_countries"]
    )
    seeds = assign_ids(
        materialize(missing_parents),
        "source_id",
        highest_id(tables[name] for name in TRACKED_TABLES if name in tables),
    )
    return with_columns(
        seeds, created_at=timestamp_literal(datetime.now(UTC)), origin="'seed'"
    )


def delete_rows(
    tables: Tables, rows_to_delete: Tables
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete ``rows_to_delete`` from their tables, cascading to their bronze, silver and queue descendants.

    References to a deleted alliance or country are set to null. Returns the resulting tables, with a
    ``changed`` flag on their rows, and each table's deleted ids.
    """

    def select_rows_to_delete(table: str, rows: DataFrame) -> DataFrame | None:
        if table not in rows_to_delete:
            return None
        return rows.join(
            rows_to_delete[table].select(id_column(table)),
            id_column(table),
            "left_semi",
        )

    deleted_ids = integrity.plan_cascade_delete(tables, select_rows_to_delete)
    return integrity.apply_deletions(tables, deleted_ids), deleted_ids


def _repair_tables(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    stored = {name: conform_to_schema(rows, name) for name, rows in tables.items()}
    for name in ("alliances", "raw_countries"):
        stored.setdefault(name, empty_frame(spark, to_ddl(TRACKED_TABLES[name])))
    for entity in CHILD_ENTITIES:
        if entity.table("raw") in stored:
            seeds = conform_to_schema(seed_parents(stored, entity), "raw_countries")
            stored["raw_countries"] = stored["raw_countries"].unionByName(seeds)

    keys = {
        name: _select_key_columns(rows)
        for name, rows in stored.items()
        if name in TRACKED_TABLES
    }
    for backfilled in map_in_parallel(
        spark, lambda entity: _backfill_ids(keys, entity), ENTITIES
    ).values():
        keys |= backfilled
    keys = integrity.apply_deletions(
        keys, integrity.plan_cascade_delete(keys, _find_table_duplicates)
    )
    orphans = map_in_parallel(
        spark, lambda entity: integrity.find_orphans(keys, entity), ENTITIES
    )
    for entity_orphans in orphans.values():
        keys |= {
            name: integrity.without(keys[name], ids)
            for name, ids in entity_orphans.items()
        }
    return stored | {
        name: _join_repaired_keys(name, stored[name], keys[name]) for name in keys
    }


def _backfill_ids(tables: Tables, entity: Entity) -> dict[str, DataFrame]:
    """Return the entity's existing tables with every resolvable foreign key backfilled."""
    spark = tables["alliances"].sparkSession
    raw, bronze, silver, queue = map(entity.table, ("raw", "bronze", "silver", "retry"))
    backfilled = {
        name: tables[name] for name in (raw, bronze, silver, queue) if name in tables
    }

    def materialize_keys(name: str, rows: DataFrame) -> None:
        backfilled[name] = materialize(_select_key_columns(rows))

    def backfill_layers() -> None:
        for upstream, name, foreign_key in (
            (raw, bronze, "raw_id"),
            (bronze, silver, "bronze_id"),
        ):
            if upstream in backfilled and name in backfilled:
                materialize_keys(
                    name,
                    backfill.backfill_from_upstream(
                        backfilled[name], backfilled[upstream], foreign_key
                    ),
                )

    def backfill_retry_queue() -> None:
        if queue not in backfilled:
            return
        rows = backfilled[queue]
        alliances = tables["alliances"]
        if entity.is_child:
            rows = backfill.migrate_queue_to_alliance_ids(rows, alliances, entity)
        if raw in backfilled:
            raw_with_section = with_alliance_name(
                backfilled[raw], alliances
            ).withColumnRenamed("alliance", "section")
            rows = backfill.backfill_queue(
                rows, backfilled[raw] if entity.is_child else raw_with_section, entity
            )
        materialize_keys(queue, rows)

    if entity.is_child and raw in backfilled:
        materialize_keys(
            raw, backfill.backfill_parent(backfilled[raw], tables["raw_countries"])
        )
    run_in_parallel(spark, backfill_layers, backfill_retry_queue)
    return backfilled


def _find_table_duplicates(table: str, rows: DataFrame) -> DataFrame | None:
    return (
        integrity.find_duplicates(table, rows)
        if integrity.get_unique_keys(table)
        else None
    )


def _select_key_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*(name for name in rows.columns if name in _KEY_COLUMNS))


def _join_repaired_keys(
    table: str, stored: DataFrame, repaired_keys: DataFrame
) -> DataFrame:
    foreign_keys = list(integrity.get_foreign_keys(table))
    if not foreign_keys:
        return stored
    return stored.drop(*foreign_keys, *LEGACY_COLUMNS).join(
        repaired_keys.selectExpr("id", *foreign_keys), "id"
    )
