"""DuckDB reference SQL for the expected results of :mod:`.reports`."""

from pagestrata.queries.common_sql import PARENTS_CTE, ROUTED_CTE, SILVER_CTE

PERSONS_BY_ALLIANCE = """
SELECT id, row_number() OVER (ORDER BY full_name NULLS FIRST, id) AS position, full_name,
       country_name, person_link, born, died, category, gender, img
FROM silver_persons JOIN alliances USING (id_alliance) WHERE alliance_name = 'Amber Pact'
"""

COUNTRIES_BY_ALLIANCE = f"""
WITH {SILVER_CTE}
SELECT seq, row_number() OVER (ORDER BY country_name NULLS FIRST, seq) AS position, country_name,
       country_link AS link, full_name, total_deaths, details.population, details.entry_date,
       details.flag
FROM silver WHERE entity = 'country' AND alliance = 'Amber Pact'
"""

ALLIANCE_TOTALS = f"""
WITH {SILVER_CTE}
SELECT alliance, count(*) FILTER (entity = 'country') AS countries,
       count(*) FILTER (entity = 'person') AS persons, count(*) FILTER (entity = 'weapon') AS weapons,
       sum(people)::DECIMAL(38, 0) AS population, sum(deaths)::DECIMAL(38, 0) AS total_deaths,
       (sum(deaths) FILTER (people > 0))::DOUBLE
           / (sum(people) FILTER (people > 0 AND deaths IS NOT NULL))::DOUBLE AS death_share
FROM (SELECT alliance, entity, if(entity = 'country', details.population, NULL) AS people,
             if(entity = 'country', total_deaths, NULL) AS deaths
      FROM silver)
GROUP BY alliance
"""

COUNTRY_ROSTERS = f"""
WITH {SILVER_CTE}, {PARENTS_CTE},
members AS (SELECT country_id, s.* FROM silver s JOIN parents USING (seq))
SELECT c.id AS country_id, c.country_name, count(*) FILTER (entity = 'person') AS persons,
       count(*) FILTER (entity = 'person' AND gender = 'Female') AS women,
       count(*) FILTER (entity = 'weapon') AS weapons,
       (SELECT weapon_type FROM members w
        WHERE w.country_id = c.id AND w.entity = 'weapon' AND weapon_type IS NOT NULL
        GROUP BY weapon_type ORDER BY count(*) DESC, weapon_type LIMIT 1) AS top_weapon_type
FROM raw_countries c LEFT JOIN members m ON m.country_id = c.id GROUP BY c.id, c.country_name
"""

LINEAGE_TRACE = """
WITH traced AS (
    SELECT id AS raw_id, (SELECT min(id) FROM bronze_persons WHERE raw_id = r.id) AS first_bronze,
           (SELECT min(id) FROM retry_persons WHERE raw_id = r.id) AS queue_id,
           json_type(if(json_valid(payload), payload, NULL), '$.details') AS details_type
    FROM raw_persons r)
SELECT raw_id, first_bronze AS bronze_id, silver_id, queue_id,
       CASE WHEN silver_id IS NOT NULL THEN 'complete' WHEN first_bronze IS NOT NULL THEN 'no_silver'
            WHEN queue_id IS NOT NULL THEN 'queued' ELSE 'stranded' END AS state,
       details_type IS NOT DISTINCT FROM 'OBJECT' AS payload_has_details
FROM (SELECT *, (SELECT min(id) FROM silver_persons WHERE bronze_id = first_bronze) AS silver_id
      FROM traced)
"""

REJECT_REASONS = f"""
WITH {ROUTED_CTE}
SELECT entity, regexp_split_to_array(error, ' for url: |https?://')[1] AS reason,
       count(*) AS envelopes, min(seq) AS first_seq
FROM routed WHERE route = 'reject' GROUP BY ALL
"""
