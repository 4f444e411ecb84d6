"""DuckDB reference SQL for queries in :mod:`.loading`."""

from pagestrata.queries.common_sql import (
    PARENTS_CTE,
    PLURALS,
    ROUTED_CTE,
    SILVER_CTE,
    THROTTLE_EVENTS_CTE,
    strip_to_null_sql,
)

_DEATH_COLUMNS = """details.millitary_deaths AS military_deaths, details.civillian_deaths AS civilian_deaths,
       details.civillian_holocaust_deaths AS civilian_holocaust_deaths"""
_WEAPON_FIELDS = {
    "origin_country": "details.country",
    "weapon_type": "details.type",
    "caliber": "details.caliber",
    "capacity": "details.capacity",
    "length": "details.lenght",
    "barrel_length": "details.barrel_lenght",
    "weight": "details.weight",
    "range_value": "details.range",
    "muzzle_velocity": "details.muzzle_velocity",
    "img": "details.img",
}
_LAYER_SIZES_CTE = f"""
entities(entity, plural) AS (VALUES {", ".join(map(str, PLURALS.items()))}),
layer_sizes AS (
    SELECT entity, plural, layer,
           if(layer = 'raw',
              (SELECT count(DISTINCT raw_seq) FROM accepted a WHERE a.entity = e.entity),
              (SELECT count(*) FROM loaded l WHERE l.entity = e.entity)) AS size
    FROM (SELECT *, unnest(['raw', 'bronze', 'silver']) AS layer FROM entities) e)"""

ENVELOPE_ROUTES = f"""
WITH {ROUTED_CTE}
SELECT seq, entity, alliance, country_name, link_key, route, error FROM routed
"""

BRONZE_COUNTRY_ROWS = f"""
WITH {ROUTED_CTE}
SELECT seq, raw_seq, alliance, country_name, country_link AS link, details.full_name, {_DEATH_COLUMNS},
       details.total_deaths, details.population, details.entry_date, details.flag
FROM loaded WHERE entity = 'country'
"""

BRONZE_PERSON_ROWS = f"""
WITH {ROUTED_CTE}
SELECT seq, raw_seq, alliance, country_name, country_link, item_name AS person_name,
       item_link AS person_link, details.name AS given_name, details.surname, details.born,
       details.died, details.category, details.gender, details.img
FROM loaded WHERE entity = 'person'
"""

BRONZE_WEAPON_ROWS = f"""
WITH {ROUTED_CTE}
SELECT seq, raw_seq, alliance, country_name, country_link, item_name AS weapon_name,
       item_link AS weapon_link,
       {", ".join(f"{source} AS {name}" for name, source in _WEAPON_FIELDS.items())}
FROM loaded WHERE entity = 'weapon'
"""

COUNTRIES_LOAD = f"""
WITH {SILVER_CTE}
SELECT seq, alliance, country_name, country_link AS link, full_name, {_DEATH_COLUMNS},
       total_deaths, details.population, details.entry_date, details.flag
FROM silver WHERE entity = 'country'
"""

PERSONS_LOAD = f"""
WITH {SILVER_CTE}
SELECT seq, alliance, country_name, country_link, item_link AS person_link, full_name,
       details.born, details.died, details.category, gender, details.img
FROM silver WHERE entity = 'person'
"""

WEAPONS_LOAD = f"""
WITH {SILVER_CTE}
SELECT seq, alliance, country_name, country_link, item_link AS weapon_link, full_name,
       {", ".join(f"{strip_to_null_sql(source)} AS {name}" for name, source in _WEAPON_FIELDS.items())}
FROM silver WHERE entity = 'weapon'
"""

_KEY_MATCH_CONDITION = """s.id_alliance = k.id_alliance AND s.country_name IS NOT DISTINCT FROM k.country_name
              AND coalesce(s.person_link, '') = k.link_key"""
PERSONS_INCREMENTAL_LOAD = f"""
WITH {SILVER_CTE},
keys AS (
    SELECT a.seq AS first_seq, a.alliance, a.country_name, a.link_key, id_alliance,
           l.seq IS NOT NULL AS loads, l.full_name
    FROM accepted a LEFT JOIN silver l USING (raw_seq) LEFT JOIN alliances ON alliance_name = a.alliance
    WHERE a.entity = 'person' AND a.seq = raw_seq),
with_raw AS (
    SELECT *, (SELECT min(id) FROM raw_persons s WHERE {_KEY_MATCH_CONDITION}) AS stored_raw_id FROM keys k),
with_bronze AS (
    SELECT *, (SELECT min(id) FROM bronze_persons WHERE raw_id = stored_raw_id) AS stored_bronze_id
    FROM with_raw),
with_silver AS (
    SELECT *, loads AND NOT EXISTS (SELECT 1 FROM silver_persons s WHERE {_KEY_MATCH_CONDITION})
                    AND NOT EXISTS (SELECT 1 FROM silver_persons WHERE raw_id = stored_raw_id)
                    AND NOT EXISTS (SELECT 1 FROM silver_persons WHERE bronze_id = stored_bronze_id)
                  AS silver_inserted
    FROM with_bronze k)
SELECT first_seq, alliance, country_name, link_key, stored_raw_id, stored_bronze_id,
       stored_raw_id IS NULL AS raw_inserted, loads AND stored_bronze_id IS NULL AS bronze_inserted,
       silver_inserted, if(silver_inserted, full_name, NULL) AS full_name
FROM with_silver
"""

LOAD_CHANGE_COUNTS = f"""
WITH {ROUTED_CTE}, {THROTTLE_EVENTS_CTE}, {_LAYER_SIZES_CTE}
SELECT *, inserted_rows + updated_rows + deleted_rows AS affected_rows
FROM (SELECT 'alliances' AS table_name, count(DISTINCT alliance) AS inserted_rows,
             0::BIGINT AS updated_rows, 0::BIGINT AS deleted_rows
      FROM accepted
      UNION ALL
      SELECT layer || '_' || plural, size, 0, 0 FROM layer_sizes
      UNION ALL
      SELECT 'retry_' || plural, count(*) FILTER (adds), count(*) FILTER (shared AND NOT adds),
             count(*) FILTER (removed)
      FROM entities LEFT JOIN throttlings USING (entity) GROUP BY plural)
"""

INTERRUPTED_LOAD_RESUME = f"""
WITH {ROUTED_CTE}, {_LAYER_SIZES_CTE}
SELECT run_no, entity, layer, if(run_no = if(layer = 'raw', 1, 2), size, 0) AS inserted,
       if(run_no = 1 AND layer <> 'raw', 0, size) AS stored,
       if(run_no = 1, 'aborted', 'completed') AS status
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM layer_sizes)
"""

PARENT_RESOLVE = f"WITH {ROUTED_CTE}, {PARENTS_CTE} SELECT * FROM parents"

BUCKETED_INCREMENTAL_LOAD = PERSONS_INCREMENTAL_LOAD
