"""Reporting queries over the warehouse and its source envelopes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import (
    CHILD_ENTITIES,
    COUNTRY,
    ENTITIES,
    PERSON,
    STAGES,
    WEAPON,
)
from pagestrata.operators import summaries, weapon_types
from pagestrata.operators.aliases import group_country_aliases
from pagestrata.operators.alliances import list_members
from pagestrata.operators.layers import preview_silver
from pagestrata.operators.ordering import with_row_number
from pagestrata.queries.workspace import write_output
from pagestrata.sources.inputs import read_table, read_tables
from pagestrata.sqltext import quote

logger = logging.getLogger(__name__)


def persons_by_alliance(
    spark: SparkSession, sf_dir: str, alliance: str = "Amber Pact"
) -> DataFrame:
    """List the stored silver persons of one alliance, numbered in name order."""
    silver, alliances = read_tables(
        spark, sf_dir, "silver_persons", "alliances"
    ).values()
    output_columns = (
        "full_name",
        "country_name",
        "person_link",
        "born",
        "died",
        "category",
        "gender",
        "img",
    )
    persons = silver.selectExpr("id", "id_alliance", *output_columns)
    members = list_members(persons, alliances, alliance, ["full_name", "id"])
    return members.selectExpr("id", "position", *output_columns)


def countries_by_alliance(
    spark: SparkSession, sf_dir: str, alliance: str = "Amber Pact"
) -> DataFrame:
    """List one alliance's silver countries, derived from the envelopes and numbered in name order."""
    output_columns = ("full_name", "total_deaths", "population", "entry_date", "flag")
    silver = preview_silver(
        read_table(spark, sf_dir, "envelopes"), [COUNTRY], output_columns
    )
    members = with_row_number(
        silver.filter(f"alliance = {quote(alliance)}"), ["country_name", "seq"]
    )
    return members.selectExpr(
        "seq", "position", "country_name", "country_link AS link", *output_columns
    )


def alliance_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the silver layer by alliance: countries, persons, weapons, population and deaths."""
    envelopes = read_table(spark, sf_dir, "envelopes")
    silver = preview_silver(envelopes, ENTITIES, ["population", "total_deaths"])
    return summaries.totals_by_alliance(silver)


def country_rosters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the persons, women and weapons in the envelopes for each stored country."""
    envelopes = read_table(spark, sf_dir, "envelopes")
    children = preview_silver(envelopes, CHILD_ENTITIES, ["gender", "weapon_type"])
    return summaries.summarise_country_children(
        children, **read_tables(spark, sf_dir, "raw_countries", "alliances")
    )


def lineage_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each stored raw person through bronze, silver and the retry queue to find stranded rows."""
    return summaries.trace_lineage(
        *read_tables(spark, sf_dir, *map(PERSON.table, STAGES)).values()
    )


def country_alias_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the names and links that refer to the same country, to detect split or conflated parents."""
    return group_country_aliases(read_table(spark, sf_dir, "envelopes"))


def reject_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected envelopes (neither loaded nor retried) by error, to show what data is dropped."""
    return summaries.count_reject_reasons(read_table(spark, sf_dir, "envelopes"))


def approx_distinct_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct counts of extracted and throttled pages, per day and overall."""
    return summaries.estimate_distinct_links(read_table(spark, sf_dir, "envelopes"))


def weapon_type_fill(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a type for each silver weapon alongside its stated type; report the held-out accuracy."""
    columns = ["full_name", "weapon_type", *weapon_types.MEASUREMENT_COLUMNS]
    weapons = preview_silver(read_table(spark, sf_dir, "envelopes"), [WEAPON], columns)
    predictions = write_output(
        weapon_types.predict_weapon_types(weapons), output, "weapon_types"
    )
    accuracy = write_output(
        weapon_types.held_out_accuracy(predictions), output, "weapon_type_accuracy"
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "held-out accuracy of the suggested weapon types: %s",
            accuracy.first().asDict(),
        )
    return predictions
