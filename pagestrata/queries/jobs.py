"""End-to-end jobs. Each runs against the warehouse under ``output``, creating it if needed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import COUNTRY, ENTITIES, LAYERS, PERSON, WEAPON, Entity
from pagestrata.functions.urls import link_slug
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.crawl import find_stored_pages
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.extraction import list_countries
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.link_lists import titled_links
from pagestrata.operators.repeats import deduplicate_by_id
from pagestrata.operators.routing import RAW_KEY, RAW_KEY_EXPRS, route_envelopes
from pagestrata.plans import replay
from pagestrata.plans.jobs import JobOptions, run_jobs, run_offline
from pagestrata.plans.recovery import recover_countries
from pagestrata.queries.workspace import (
    output_path,
    read_with_alliance_name,
    write_output,
)
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.scratch import scratch_space
from pagestrata.session import run_in_parallel
from pagestrata.sources import page_folder
from pagestrata.sources.document_files import write_documents
from pagestrata.sources.inputs import (
    read_cached_crawl,
    read_crawl,
    read_table,
    read_tables,
)
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse
from pagestrata.sqltext import quote, sql, union_all, with_columns

logger = logging.getLogger(__name__)


def countries_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Build the silver countries from the index pages; ``recovered`` flags rows loaded by a retry."""
    warehouse = _open_warehouse(spark, output)
    with scratch_space(spark):
        run_jobs(warehouse, read_crawl(spark, sf_dir), [COUNTRY], options)
    return _read_silver_rows(warehouse, COUNTRY)


def countries_refresh_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the index pages, backfill a copy of the page store, and run the countries job against it.

    ``source`` records where each silver country's details came from. ``newly_listed`` flags countries that
    were missing from the index before the refresh.
    """
    warehouse = _open_warehouse(spark, output)
    crawl = read_crawl(spark, sf_dir)
    store = PageStore.open(output_path(spark, output, "page_store"), crawl.pages)
    with scratch_space(spark):
        run_jobs(warehouse, crawl, [COUNTRY], JobOptions(store=store))
    silver = with_columns(
        read_with_alliance_name(warehouse, "silver_countries"),
        entity="'country'",
        link_key="coalesce(link, '')",
    )
    listed = with_columns(
        list_countries(crawl.pages), entity="'country'", item_link="NULL"
    )
    listed = (
        listed.selectExpr("*", *RAW_KEY_EXPRS)
        .selectExpr(*RAW_KEY, "true AS was_listed")
        .distinct()
    )
    return lookup_join(
        find_stored_pages(silver, crawl, [COUNTRY]), listed, RAW_KEY, nulls_match=True
    ).selectExpr(
        "alliance",
        "country_name",
        "link",
        *COUNTRY.silver,
        """CASE WHEN link_key = '' THEN 'none' WHEN origin = 'retry' THEN 'retry'
                WHEN page_id IS NULL THEN 'fetch' ELSE 'store' END AS source""",
        "was_listed IS NULL AS newly_listed",
    )


def page_folder_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cache the index and country pages as files, then load the countries using only that folder.

    Returns each silver country with its ``slug`` and the counts of persons and weapons on its page.
    """
    warehouse = _open_warehouse(spark, output)
    folder = output_path(spark, output, "html")
    page_folder.write_cache(read_table(spark, sf_dir, "site_pages"), folder)
    crawl = read_cached_crawl(spark, folder)
    located_pages = run_offline(warehouse, crawl)
    child_counts = sql(
        """SELECT page_ref, count_if(entity = 'person') AS persons, count_if(entity = 'weapon') AS weapons
           FROM $items GROUP BY page_ref""",
        items=titled_links(crawl.scan(located_pages)),
    )
    page_stats = lookup_join(
        located_pages.select("link", "page_ref"), child_counts, ["page_ref"]
    ).selectExpr(
        "link",
        f"{link_slug('link')} AS slug",
        "coalesce(persons, 0) AS persons",
        "coalesce(weapons, 0) AS weapons",
    )
    return lookup_join(
        _read_silver_rows(warehouse, COUNTRY).drop("recovered"), page_stats, ["link"]
    )


def persons_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Build the silver persons from the listed countries' pages and the biographies they link to."""
    return _run_child_job(spark, sf_dir, output, PERSON, options)


def weapons_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Build the silver weapons from the listed countries' pages and the weapon pages they link to."""
    return _run_child_job(spark, sf_dir, output, WEAPON, options)


def all_entities_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Build the full warehouse from pages and count envelope outcomes per entity and alliance."""
    warehouse = _open_warehouse(spark, output)
    results = run_jobs(warehouse, read_crawl(spark, sf_dir), entities, options).values()
    stage_dfs = [
        read_with_alliance_name(warehouse, entity.table(stage))
        .filter("origin != 'stub'" if stage in LAYERS else "true")
        .selectExpr(
            f"{quote(entity.name)} AS entity", "alliance", f"{quote(stage)} AS place"
        )
        for entity in ENTITIES
        for stage in (*LAYERS, "retry")
    ]
    return sql(
        """
        SELECT entity, alliance, count_if(place IN ('accepted', 'rejected')) AS envelopes,
               count_if(place = 'rejected') AS rejected, count_if(place = 'raw') AS raw_rows,
               count_if(place = 'bronze') AS bronze_rows, count_if(place = 'silver') AS silver_rows,
               count_if(place = 'recovered') AS recovered, count_if(place = 'retry') AS queued
        FROM (SELECT entity, coalesce(alliance, '') AS alliance, place FROM $stored
              UNION ALL
              SELECT entity, alliance, IF(route = 'reject', 'rejected', 'accepted') FROM $routed
              UNION ALL
              SELECT entity, alliance, 'recovered' FROM $retried WHERE error IS NULL)
        GROUP BY entity, alliance
        """,
        stored=union_all(stage_dfs),
        routed=route_envelopes(union_all(result.envelopes for result in results)),
        retried=union_all(result.drain.outcomes for result in results),
    )


def saved_files_replay_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from saved envelope files and trace each raw row to its source record."""
    warehouse = _open_warehouse(spark, output)
    documents = read_table(spark, sf_dir, "saved_files").filter("stage = 'details'")
    records = replay.replay_documents(warehouse, documents)

    def union_entity_tables(stage: str, *columns: str) -> DataFrame:
        return union_all(
            warehouse.read(entity.table(stage)).selectExpr(
                f"{quote(entity.name)} AS entity",
                f"coalesce({entity.link_column}, '') AS link_key",
                *columns,
            )
            for entity in ENTITIES
        )

    raw = union_entity_tables(
        "raw", "id AS raw_id", "seq", "id_alliance", "country_name", "origin"
    )
    return sql(
        f"""
        SELECT file_id, section_pos, item_pos, {", ".join(f"r.{name}" for name in RAW_KEY)},
               s.raw_id IS NOT NULL AS in_silver, s.full_name, q.raw_id IS NOT NULL AS queued
        FROM $raw r JOIN $records USING (seq)
        LEFT JOIN $silver s ON s.raw_id = r.raw_id
        LEFT JOIN $queues q ON q.raw_id = r.raw_id
        """,
        raw=with_alliance_name(
            raw.filter("origin = 'load'"), warehouse.read("alliances")
        ),
        records=records,
        silver=union_entity_tables("silver", "raw_id", "full_name"),
        queues=union_entity_tables("retry", "raw_id"),
    )


def large_document_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each entity's envelopes as one JSON document, then load the warehouse from only those three files.

    Returns every record with its position in the document, its route, and the name on its silver row, if any.
    """
    warehouse = _open_warehouse(spark, output)
    folder = output_path(spark, output, "documents")
    with scratch_space(spark):
        write_documents(
            deduplicate_by_id(read_table(spark, sf_dir, "envelopes"), "seq"), folder
        )
    records = route_envelopes(replay.replay_files(warehouse, folder))
    silver = union_all(
        warehouse.read(e.table("silver")).select("seq", "id", "full_name")
        for e in ENTITIES
    )
    return lookup_join(records, silver, ["seq"]).selectExpr(
        "entity",
        "section_pos",
        "item_pos",
        "section",
        "country_name",
        "country_link",
        "item_name",
        "item_link",
        "error",
        "route",
        "id IS NOT NULL AS in_silver",
        "full_name",
    )


def only_new_replay_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full load, then an incremental load on a refreshed page store; reset the warehouse and replay both.

    Returns the restored silver rows, each with the run that first stored it and whether it came from that
    run's retry. Any value that differs from the pre-reset snapshot is written to ``differences``.
    """
    root = output_path(spark, output, "warehouse")
    crawl = read_crawl(spark, sf_dir)
    open_store = partial(
        PageStore.open, output_path(spark, output, "page_store"), crawl.pages
    )
    with scratch_space(spark):
        full_run, store = run_in_parallel(
            spark, lambda: run_jobs(Warehouse.open(spark, root), crawl), open_store
        )
        run_jobs(
            Warehouse.open(spark, root),
            crawl,
            options=JobOptions(only_new=True, store=store),
        )
    warehouse = Warehouse.open(spark, root)
    pre_reset_snapshot = replay.snapshot_silver(warehouse)
    warehouse.reset()
    replayed = replay.restore(warehouse)
    differences = replay.diff_snapshots(
        pre_reset_snapshot, replay.snapshot_silver(warehouse)
    )
    if diff_count := write_output(differences, output, "differences").count():
        logger.warning(
            "the replay left %d silver rows of %s different", diff_count, root
        )

    def read_restored_rows(entity: Entity) -> DataFrame:
        lineage = replayed[entity].select("seq", "run_id", "recovered")
        col_types = {"full_name": "STRING", "total_deaths": "BIGINT"}
        col_types |= dict.fromkeys(("born", "weapon_type", "img"), "STRING")
        return lookup_join(
            read_with_alliance_name(warehouse, entity.table("silver")), lineage, ["seq"]
        ).selectExpr(
            f"{quote(entity.name)} AS entity",
            "alliance",
            "country_name",
            f"coalesce({entity.link_column}, '') AS link_key",
            *(
                f"CAST({name if name in entity.silver else 'NULL'} AS {col_types[name]}) {name}"
                for name in col_types
            ),
            f"IF(run_id <= {full_run[entity.name].run_id}, 1, 2) AS run_no",
            "recovered",
        )

    return union_all(map(read_restored_rows, ENTITIES))


def recovered_country_children_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Retry the queued countries in a copy of the stored warehouse and load the children of those recovered.

    Returns each listed child with its route, whether it inserted raw and silver rows, and the parent of any
    new raw row.
    """
    root = output_path(spark, output, "warehouse")
    crawl = read_crawl(spark, sf_dir)

    def open_or_build_warehouse() -> Warehouse:
        if Warehouse.exists(spark, root):
            return Warehouse.open(spark, root)
        return Warehouse.build(spark, root, read_tables(spark, sf_dir, *TRACKED_TABLES))

    open_store = partial(
        PageStore.open, output_path(spark, output, "page_store"), crawl.pages
    )
    warehouse, store = run_in_parallel(spark, open_or_build_warehouse, open_store)
    recovery = recover_countries(warehouse, crawl, store)
    raw_inserts = union_all(
        plan.filter("adds_raw").selectExpr(
            "coalesce(throttled, loaded).seq seq", "raw_id", "raw_country_id"
        )
        for plan in recovery.plans.values()
    )
    silver_inserts = union_all(
        plan.filter("adds_silver")
        .select("loaded.*")
        .selectExpr("seq", "id", f"{entity.silver['full_name']} AS full_name")
        for entity, plan in recovery.plans.items()
    )
    countries = warehouse.read("raw_countries").selectExpr(
        "id AS raw_country_id", "country_name AS parent_name", "link AS parent_link"
    )
    children = route_envelopes(recovery.envelopes)
    for lookup_df in (
        recovery.children.select("seq", "parent_seq", "item_pos"),
        raw_inserts,
        silver_inserts,
    ):
        children = lookup_join(children, lookup_df, ["seq"])
    return lookup_join(children, countries, ["raw_country_id"]).selectExpr(
        "entity",
        "parent_seq AS queue_id",
        "item_pos",
        "alliance",
        "country_name",
        "item_name",
        "item_link",
        "route",
        "error",
        "raw_id IS NOT NULL AS raw_inserted",
        "id IS NOT NULL AS silver_inserted",
        "full_name",
        "parent_name",
        "parent_link",
    )


def _open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse.open(spark, output_path(spark, output, "warehouse"))


def _run_child_job(
    spark: SparkSession,
    folder: str,
    output: str | None,
    entity: Entity,
    options: JobOptions,
) -> DataFrame:
    warehouse = _open_warehouse(spark, output)
    countries = filter_by_entities(read_table(spark, folder, "listings"), [COUNTRY])
    with scratch_space(spark):
        run_jobs(warehouse, read_crawl(spark, folder), [entity], options, countries)
    return _read_silver_rows(warehouse, entity, "country_link")


def _read_silver_rows(
    warehouse: Warehouse, entity: Entity, *parent_columns: str
) -> DataFrame:
    return read_with_alliance_name(warehouse, entity.table("silver")).selectExpr(
        "alliance",
        "country_name",
        entity.link_column,
        *parent_columns,
        *entity.silver,
        "origin = 'retry' AS recovered",
    )
