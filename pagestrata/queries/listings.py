"""Listing queries: extraction from the crawl, deduplication and row limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import CHILD_ENTITIES, COUNTRY, Entity
from pagestrata.operators.crawl import locate_pages
from pagestrata.operators.entries import (
    deduplicate_entries,
    limit_extraction,
    limit_load,
    filter_by_entities,
)
from pagestrata.operators.extraction import list_children, build_envelopes
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number
from pagestrata.queries.workspace import output_path
from pagestrata.schemas import ENTRY_COLUMNS
from pagestrata.scratch import materialize
from pagestrata.session import map_in_parallel
from pagestrata.sources.inputs import read_crawl, read_table
from pagestrata.sources.saved_json import export_json
from pagestrata.sqltext import quote, sql, union_all


def child_listing(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the persons and weapons on each listed country's page and export both listings as JSON."""
    crawl = read_crawl(spark, sf_dir)
    countries = filter_by_entities(read_table(spark, sf_dir, "listings"), [COUNTRY])
    located_pages = materialize(locate_pages(countries, crawl, [COUNTRY]))
    children = list_children(countries, located_pages, crawl)
    export_json(
        children.selectExpr(*ENTRY_COLUMNS),
        output_path(spark, output, "saved"),
        "listings",
        CHILD_ENTITIES,
    )
    return children.drop("seq")


def country_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listed country with its page details, or the error that prevented extraction."""
    bronze_exprs = [f"{expr} AS {name}" for name, expr in COUNTRY.bronze.items()]
    return _extract_envelopes(spark, sf_dir, [COUNTRY]).selectExpr(
        "seq",
        "section",
        "country_name",
        "country_link",
        "details IS NOT NULL AS has_details",
        bronze_exprs[0],
        "details.alliance AS page_alliance",
        *bronze_exprs[1:],
        "error",
    )


def child_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listed person and weapon with its page details, or the error that prevented extraction."""
    return _extract_envelopes(spark, sf_dir, CHILD_ENTITIES).selectExpr(
        "seq",
        "entity",
        "section",
        "country_name",
        "item_link",
        "details IS NOT NULL AS has_details",
        *(
            f"details.{field}"
            for field in ("name", "country", "img", "surname", "category")
        ),
        "details.type AS weapon_type",
        "details.caliber",
        "error",
    )


def listing_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop entries without a link, deduplicate keeping the first occurrence, and renumber per entity."""
    entries = with_row_number(
        deduplicate_entries(read_table(spark, sf_dir, "listings")), ["entity", "seq"]
    )
    start_positions = sql(
        "SELECT entity, min(position) AS start FROM $rows GROUP BY entity", rows=entries
    )
    return lookup_join(entries, start_positions, ["entity"]).selectExpr(
        "seq",
        "entity",
        "section",
        "country_name",
        "link",
        "item_name",
        "copies",
        "position - start + 1 AS position",
    )


def first_entries(spark: SparkSession, sf_dir: str, limit: int = 100) -> DataFrame:
    """Return the persons and weapons that a trial run with this ``limit`` would extract and load."""
    stages = {
        "extract": (limit_extraction, read_table(spark, sf_dir, "listings")),
        "load": (limit_load, read_table(spark, sf_dir, "envelopes")),
    }

    def limit_entries(task: tuple[str, Entity]) -> DataFrame:
        stage, entity = task
        apply_limit, source_df = stages[stage]
        limited_df = apply_limit(filter_by_entities(source_df, [entity]), limit)
        return limited_df.selectExpr(
            f"{quote(stage)} AS stage", "seq", "entity", "section", "item_link"
        )

    tasks = [(stage, entity) for stage in stages for entity in CHILD_ENTITIES]
    return union_all(map_in_parallel(spark, limit_entries, tasks).values()).distinct()


def _extract_envelopes(
    spark: SparkSession, folder: str, entities: Sequence[Entity]
) -> DataFrame:
    crawl = read_crawl(spark, folder)
    entries = filter_by_entities(read_table(spark, folder, "listings"), entities)
    return build_envelopes(
        entries, materialize(locate_pages(entries, crawl, entities)), crawl, entities
    )
