"""Summary reports on the loaded data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pagestrata.functions.payloads import has_details
from pagestrata.functions.times import to_utc_date
from pagestrata.operators.parents import get_stored_parents, resolve_parents
from pagestrata.operators.routing import rejected_envelopes, route_envelopes
from pagestrata.sqltext import quote, quote_all, sql, union_all

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_URL_SUFFIX_PATTERN = quote(r"(?s)( for url: |https?://).*")


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and id range of each table, including empty ones. The id is the first column."""
    ids = union_all(
        df.selectExpr(f"{quote(name)} AS table_name", f"{df.columns[0]} AS id")
        for name, df in tables.items()
    )
    return sql(
        f"""SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
            FROM (SELECT * FROM $ids UNION ALL SELECT explode(array({quote_all(tables)})), NULL)
            GROUP BY table_name""",
        ids=ids,
    )


def totals_by_alliance(silver: DataFrame) -> DataFrame:
    """Return each alliance's silver row count per ``entity`` and its countries' total population and deaths."""
    return sql(
        """
        SELECT alliance, count_if(entity = 'country') AS countries,
               count_if(entity = 'person') AS persons, count_if(entity = 'weapon') AS weapons,
               sum(people) AS population, sum(deaths) AS total_deaths,
               double(sum(deaths) FILTER (WHERE comparable))
                   / double(sum(people) FILTER (WHERE comparable)) AS death_share
        FROM (SELECT alliance, entity, CAST(population AS DECIMAL(38, 0)) AS people,
                     CAST(total_deaths AS DECIMAL(38, 0)) AS deaths,
                     total_deaths IS NOT NULL AND population > 0 AS comparable
              FROM $silver)
        GROUP BY alliance
        """,
        silver=silver,
    )


def summarise_country_children(
    children: DataFrame, raw_countries: DataFrame, alliances: DataFrame
) -> DataFrame:
    """Return each stored country's silver counts of persons, women and weapons, and its top weapon type.

    Rows are pre-aggregated by their unresolved parent reference, so only the counts are joined.
    """
    child_counts = sql(
        """SELECT alliance, country_name, country_link, weapon_type,
                  count_if(entity = 'person') AS persons, count_if(gender = 'Female') AS women,
                  count_if(entity = 'weapon') AS weapons
           FROM $children GROUP BY ALL""",
        children=children,
    )
    return sql(
        """
        WITH by_type AS (
            SELECT country_id, weapon_type, sum(persons) AS persons, sum(women) AS women,
                   sum(weapons) AS weapons
            FROM $resolved WHERE country_id IS NOT NULL GROUP BY ALL),
        by_country AS (
            SELECT country_id AS id, sum(persons) AS persons, sum(women) AS women,
                   sum(weapons) AS weapons,
                   min_by(weapon_type, (-weapons, weapon_type))
                       FILTER (WHERE weapon_type IS NOT NULL) AS top_weapon_type
            FROM by_type GROUP BY country_id)
        SELECT id AS country_id, country_name, coalesce(persons, 0) AS persons,
               coalesce(women, 0) AS women, coalesce(weapons, 0) AS weapons, top_weapon_type
        FROM $countries LEFT JOIN by_country USING (id)
        """,
        resolved=resolve_parents(
            child_counts, get_stored_parents(raw_countries, alliances)
        ),
        countries=raw_countries,
    )


def trace_lineage(
    raw: DataFrame, bronze: DataFrame, silver: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return each raw row's downstream ids and load state; 'stranded' rows are in neither bronze nor the queue."""
    return sql(
        f"""
        WITH descendants AS (
            SELECT raw_id, bronze_id, silver_id
            FROM (SELECT raw_id, min(id) AS bronze_id FROM $bronze GROUP BY raw_id)
            LEFT JOIN (SELECT bronze_id, min(id) AS silver_id FROM $silver GROUP BY bronze_id)
            USING (bronze_id))
        SELECT raw_id, bronze_id, silver_id, queue_id,
               CASE WHEN silver_id IS NOT NULL THEN 'complete'
                    WHEN bronze_id IS NOT NULL THEN 'no_silver'
                    WHEN queue_id IS NOT NULL THEN 'queued' ELSE 'stranded' END AS state,
               payload_has_details
        FROM (SELECT id AS raw_id, {has_details("payload")} AS payload_has_details FROM $raw)
        LEFT JOIN descendants USING (raw_id)
        LEFT JOIN (SELECT raw_id, min(id) AS queue_id FROM $queue GROUP BY raw_id) USING (raw_id)
        """,
        raw=raw,
        bronze=bronze,
        silver=silver,
        queue=queue,
    )


def count_reject_reasons(envelopes: DataFrame) -> DataFrame:
    """Count rejected envelopes by entity and error message, truncating each message at its first URL."""
    return sql(
        f"""SELECT entity, regexp_replace(error, {_URL_SUFFIX_PATTERN}, '') AS reason,
                   count(DISTINCT seq) AS envelopes, min(seq) AS first_seq
            FROM $rejects GROUP BY ALL""",
        rejects=rejected_envelopes(route_envelopes(envelopes)),
    )


def estimate_distinct_links(envelopes: DataFrame) -> DataFrame:
    """Estimate the distinct pages extracted and throttled per entity, by UTC day and overall ('all').

    Only fixed-size HyperLogLog sketches are shuffled, and the overall estimate merges the daily sketches.
    """
    return sql(
        f"""
        WITH days AS (
            SELECT entity, {to_utc_date("produced_at")} AS day,
                   hll_sketch_agg(link_key, {_SKETCH_BITS}) AS seen,
                   hll_sketch_agg(IF(route = 'retry', link_key, NULL), {_SKETCH_BITS}) AS throttled
            FROM $envelopes WHERE link_key != '' GROUP BY ALL)
        SELECT entity, period, hll_sketch_estimate(hll_union_agg(seen)) AS links,
               hll_sketch_estimate(hll_union_agg(throttled)) AS throttled_links
        FROM days LATERAL VIEW explode(array(string(day), 'all')) AS period
        GROUP BY entity, period
        """,
        envelopes=route_envelopes(envelopes),
    )
