"""Warehouse maintenance queries: create, reset, validate, repair and delete.

Each query writes its output tables to a new warehouse and leaves the stored tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import ENTITIES, PERSON, STAGES
from pagestrata.operators import backfill, integrity, run_events
from pagestrata.operators.alliances import filter_by_alliance
from pagestrata.operators.integrity import Tables
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.summaries import describe_tables
from pagestrata.plans import repair
from pagestrata.plans.enforcement import import_with_constraints
from pagestrata.queries.workspace import STORED_TABLES, create_warehouse, output_path
from pagestrata.schemas import TABLES, TRACKED_TABLES
from pagestrata.scratch import materialize
from pagestrata.session import run_in_parallel, map_in_parallel
from pagestrata.sources.inputs import read_table, read_tables
from pagestrata.sources.warehouse import Warehouse, conform_to_schema
from pagestrata.sqltext import quote, sql, union_all, with_columns

_PERSON_LAYERS = ("raw_persons", "bronze_persons", "silver_persons")
_PERSON_TABLES = (*_PERSON_LAYERS, "retry_persons")


def warehouse_create(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Import the stored tables into a new warehouse, reopen it, and describe every table."""
    warehouse = create_warehouse(
        spark, output, read_tables(spark, sf_dir, *STORED_TABLES)
    )
    return _describe_warehouse(Warehouse.open(spark, warehouse.root))


def warehouse_reset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Truncate a warehouse copy for a full reload, except the run log; return before/after row counts."""
    events = read_table(spark, sf_dir, "run_events")
    runs, coverage_log = run_in_parallel(
        spark,
        lambda: run_events.resolve_runs(run_events.get_run_milestones(events)),
        lambda: run_events.build_coverage_log(events),
    )
    logs = {
        "run_log": runs.withColumnRenamed("run_id", "id"),
        "cache_log": coverage_log,
    }
    warehouse = create_warehouse(
        spark, output, read_tables(spark, sf_dir, *STORED_TABLES) | logs
    )
    before = _describe_warehouse(warehouse)
    warehouse.reset()
    return sql(
        """SELECT table_name, b.row_count AS rows_before, a.row_count AS rows_after
           FROM $before b JOIN $after a USING (table_name)""",
        before=before,
        after=_describe_warehouse(warehouse),
    )


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every stored row with a duplicate key, missing lineage or a dangling foreign key."""
    return integrity.violations(read_tables(spark, sf_dir, *STORED_TABLES))


def enforced_keys_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Import the unrepaired stored rows with key constraints enforced; return each row's status and reason."""
    stored = read_tables(spark, sf_dir, *TRACKED_TABLES)
    results = import_with_constraints(
        spark, stored, output_path(spark, output, "warehouse")
    )
    return results.selectExpr(
        "table_name", "id", "reason IS NULL AS accepted", "reason"
    )


def warehouse_repair_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the stored warehouse; return the remaining person rows with their final ids and parent."""
    stored = read_tables(spark, sf_dir, *STORED_TABLES)
    repaired = repair.repair_warehouse(
        spark, stored, output_path(spark, output, "warehouse")
    )
    tables = {name: repaired.read(name) for name in _PERSON_TABLES}
    tables["raw_persons"] = tables["raw_persons"].selectExpr(
        "*", "bigint(NULL) AS raw_id"
    )
    df = _union_tables(tables, "id", "id_alliance", "raw_id", "country_id")
    return _with_parent_country(df, repaired).drop("is_seed")


def all_entities_repair_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and validate all stored tables; return the remaining rows with their final ids and country.

    Constraint violations left after the repair are written to the ``violations`` table.
    """
    stored = read_tables(spark, sf_dir, *TRACKED_TABLES)
    repaired = repair.repair_warehouse(
        spark, stored, output_path(spark, output, "warehouse")
    )
    repair.report_violations(repaired)
    tables = {}
    for entity in ENTITIES:
        for stage in STAGES:
            df = repaired.read(entity.table(stage))
            missing_columns = {
                name: "bigint(NULL)"
                for name in ("id_alliance", "raw_id")
                if name not in df.columns
            }
            df = with_columns(df, **missing_columns).filter(
                "true" if stage == "retry" else "NOT origin <=> 'seed'"
            )
            tables[entity.table(stage)] = (
                df if entity.is_child else with_columns(df, country_id="raw_id")
            )
    df = _with_parent_country(
        _union_tables(tables, "id", "id_alliance", "raw_id", "country_id"), repaired
    )
    return with_columns(
        df, raw_id="IF(is_seed AND endswith(table_name, 'countries'), NULL, raw_id)"
    ).drop("is_seed")


def legacy_queue_rekey(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate legacy queue rows from alliance names to alliance ids, then deduplicate on the new key."""
    queue, alliances = read_tables(spark, sf_dir, "retry_persons", "alliances").values()
    warehouse = create_warehouse(
        spark,
        output,
        {
            "retry_persons": backfill.migrate_queue_to_alliance_ids(
                queue, alliances, PERSON
            )
        },
    )
    return warehouse.read("retry_persons").selectExpr(
        "id", "id_alliance", "person_link", "raw_id", "retry_count", "last_error"
    )


def seed_parents(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a raw country for each unmatched country name and link in stored persons; return the seeds."""
    stored = read_tables(spark, sf_dir, "raw_persons", "raw_countries")
    seeds = repair.seed_parents(stored, PERSON)
    countries = stored["raw_countries"].unionByName(
        conform_to_schema(seeds, "raw_countries")
    )
    create_warehouse(spark, output, {"raw_countries": countries})
    return seeds.selectExpr(
        "source_id", "id_alliance", "country_name", "link", "payload"
    )


def backfill_parent(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the missing country ids of raw persons, and report whether each matched on link or name."""
    backfilled = backfill.backfill_parent(
        *read_tables(spark, sf_dir, "raw_persons", "raw_countries").values()
    )
    create_warehouse(spark, output, {"raw_persons": backfilled})
    return backfilled.selectExpr("id", "country_id", "filled_by")


def backfill_lineage(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the missing raw and country ids of bronze and silver persons from the upstream layer."""
    raw, bronze, silver = read_tables(spark, sf_dir, *_PERSON_LAYERS).values()
    bronze = backfill.backfill_from_upstream(bronze, raw, "raw_id")
    backfilled = {
        "bronze_persons": bronze,
        "silver_persons": backfill.backfill_from_upstream(silver, bronze, "bronze_id"),
    }
    create_warehouse(spark, output, backfilled)
    return _union_tables(backfilled, "id", "raw_id", "country_id", "changed")


def backfill_queue_ids(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the missing alliance, raw and country ids of the queued persons."""
    queue, raw = read_tables(spark, sf_dir, "retry_persons", "raw_persons").values()
    backfilled = backfill.backfill_queue(queue, raw, PERSON)
    create_warehouse(spark, output, {"retry_persons": backfilled})
    return backfilled.selectExpr("id", "id_alliance", "raw_id", "country_id", "changed")


def dedup_layers(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each table, keeping the oldest row per key; return the removed and retained ids."""
    stored = read_tables(spark, sf_dir, "raw_countries", *_PERSON_TABLES)
    duplicates = map_in_parallel(
        spark,
        lambda name: materialize(integrity.find_duplicates(name, stored[name])),
        stored,
    )
    create_warehouse(
        spark,
        output,
        {name: integrity.without(stored[name], duplicates[name]) for name in stored},
    )
    return _union_tables(duplicates, "id", "kept_id")


def purge_orphans(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Remove orphaned bronze and silver persons; return each row's status and removal reason."""
    stored = read_tables(spark, sf_dir, *_PERSON_LAYERS)
    orphans = integrity.find_orphans(stored, PERSON)
    create_warehouse(
        spark,
        output,
        {name: integrity.without(stored[name], ids) for name, ids in orphans.items()},
    )
    flagged = {
        name: stored[name].join(ids, "id", "left") for name, ids in orphans.items()
    }
    return _union_tables(flagged, "id", "reason IS NULL AS kept", "reason")


def cascade_delete_persons(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    alliance: str = "Occupied Lands",
) -> DataFrame:
    """Delete one alliance's raw persons and cascade to all derived rows; return the deleted ids."""
    stored = read_tables(spark, sf_dir, *_PERSON_TABLES)
    to_delete = filter_by_alliance(
        stored["raw_persons"], read_table(spark, sf_dir, "alliances"), alliance
    )
    remaining, deleted = repair.delete_rows(stored, {"raw_persons": to_delete})
    create_warehouse(spark, output, remaining)
    return _union_tables(deleted, "id")


def delete_alliance_references(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    alliance: str = "Boreal League",
) -> DataFrame:
    """Delete an alliance and its countries; return the person rows whose foreign keys were set to null."""
    stored = read_tables(spark, sf_dir, *STORED_TABLES)
    to_delete = {
        name: filter_by_alliance(stored[name], stored["alliances"], alliance)
        for name in ("alliances", "raw_countries")
    }
    remaining, _ = repair.delete_rows(stored, to_delete)
    create_warehouse(spark, output, remaining)
    changed = {name: remaining[name].filter("changed") for name in _PERSON_TABLES}
    return _union_tables(changed, "id", "id_alliance", "country_id")


def _with_parent_country(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    countries = warehouse.read("raw_countries").selectExpr(
        "id AS country_id",
        "country_name AS parent_name",
        "link AS parent_link",
        "origin = 'seed' AS is_seed",
    )
    return lookup_join(rows, countries, ["country_id"]).drop("country_id")


def _describe_warehouse(warehouse: Warehouse) -> DataFrame:
    return describe_tables({name: warehouse.read(name) for name in TABLES})


def _union_tables(tables: Tables, *columns: str) -> DataFrame:
    return union_all(
        df.selectExpr(f"{quote(name)} AS table_name", *columns)
        for name, df in tables.items()
    )
