"""DuckDB reference SQL for the expected results of :mod:`.maintenance`."""

from pagestrata.queries.common_sql import TRACKED_TABLES

_PERSON_TABLES = ("raw_persons", "bronze_persons", "silver_persons", "retry_persons")
_COUNTRY_KEY = "id_alliance, country_name, coalesce(link, '')"
_PERSON_KEY = "id_alliance, country_name, coalesce(person_link, '')"
_QUEUE_KEY = "id_alliance, person_link"
_HAS_QUEUE_KEY = "id_alliance IS NOT NULL AND person_link IS NOT NULL"


def _union_all_sql(statements: list[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def _duplicates_sql(table: str, key: str, condition: str = "true") -> str:
    return f"""
SELECT '{table}' AS table_name, id, min(id) OVER (PARTITION BY {key}) AS kept_id
FROM {table} WHERE {condition} QUALIFY id > kept_id"""


def _duplicate_id_sql(table: str, column: str) -> str:
    return _duplicates_sql(table, column, f"{column} IS NOT NULL")


def _violations_sql(rule: str, subquery: str) -> str:
    return f"SELECT table_name, id, '{rule}' AS rule FROM ({subquery})"


def _rows(table: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, id FROM {table} WHERE {condition}"


def _dangling_reference_queries(
    column: str, parent_ids_sql: str, tables: tuple[str, ...]
) -> list[str]:
    condition = f"{column} IS NOT NULL AND {column} NOT IN ({parent_ids_sql})"
    return [
        _violations_sql(f"dangling_{column}", _rows(table, condition))
        for table in tables
    ]


WAREHOUSE_CREATE = f"""
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (SELECT unnest({[*TRACKED_TABLES, "run_log", "cache_log"]}) AS table_name)
LEFT JOIN ({_union_all_sql([_rows(table, "true") for table in ("raw_countries", *_PERSON_TABLES)])}
           UNION ALL SELECT 'alliances', id_alliance FROM alliances) USING (table_name)
GROUP BY table_name
"""

WAREHOUSE_RESET = f"""
SELECT table_name,
       CASE table_name
           WHEN 'run_log'
               THEN (SELECT count(DISTINCT run_id) FROM run_events WHERE event_type = 'start')
           WHEN 'cache_log'
               THEN (SELECT count(DISTINCT event_id) FROM run_events WHERE event_type = 'coverage')
           ELSE row_count END AS rows_before,
       if(table_name = 'run_log',
          (SELECT count(DISTINCT run_id) FROM run_events WHERE event_type = 'start'), 0) AS rows_after
FROM ({WAREHOUSE_CREATE})
"""

CONSTRAINT_VIOLATIONS = _union_all_sql(
    [
        *_dangling_reference_queries(
            "id_alliance",
            "SELECT id_alliance FROM alliances",
            ("raw_countries", *_PERSON_TABLES),
        ),
        *_dangling_reference_queries(
            "country_id", "SELECT id FROM raw_countries", _PERSON_TABLES
        ),
        *_dangling_reference_queries(
            "raw_id", "SELECT id FROM raw_persons", _PERSON_TABLES[1:]
        ),
        *_dangling_reference_queries(
            "bronze_id", "SELECT id FROM bronze_persons", ("silver_persons",)
        ),
        _violations_sql("missing_raw_id", _rows("bronze_persons", "raw_id IS NULL")),
        _violations_sql("missing_raw_id", _rows("silver_persons", "raw_id IS NULL")),
        _violations_sql(
            "missing_bronze_id", _rows("silver_persons", "bronze_id IS NULL")
        ),
        *(
            _violations_sql("duplicate_raw_id", _duplicate_id_sql(table, "raw_id"))
            for table in _PERSON_TABLES[1:]
        ),
        _violations_sql(
            "duplicate_bronze_id", _duplicate_id_sql("silver_persons", "bronze_id")
        ),
        _violations_sql(
            "duplicate_key", _duplicates_sql("raw_countries", _COUNTRY_KEY)
        ),
        _violations_sql("duplicate_key", _duplicates_sql("raw_persons", _PERSON_KEY)),
        _violations_sql(
            "duplicate_key", _duplicates_sql("silver_persons", _PERSON_KEY)
        ),
        _violations_sql(
            "duplicate_key",
            _duplicates_sql("retry_persons", _QUEUE_KEY, _HAS_QUEUE_KEY),
        ),
    ]
)

_SILVER_BRONZE_ID_DUPLICATES = _duplicate_id_sql("silver_persons", "bronze_id")
DEDUP_LAYERS = _union_all_sql(
    [
        _duplicates_sql("raw_countries", _COUNTRY_KEY),
        _duplicates_sql("raw_persons", _PERSON_KEY),
        _duplicate_id_sql("bronze_persons", "raw_id"),
        _SILVER_BRONZE_ID_DUPLICATES,
        _duplicates_sql(
            "silver_persons",
            _PERSON_KEY,
            f"id NOT IN (SELECT id FROM ({_SILVER_BRONZE_ID_DUPLICATES}))",
        ),
        _duplicates_sql("retry_persons", _QUEUE_KEY, _HAS_QUEUE_KEY),
    ]
)

LEGACY_QUEUE_REKEY = f"""
SELECT *
FROM (SELECT id, coalesce(q.id_alliance, a.id_alliance) AS id_alliance, person_link, raw_id,
             retry_count, last_error
      FROM retry_persons q LEFT JOIN alliances a ON alliance_name = legacy_alliance)
QUALIFY NOT ({_HAS_QUEUE_KEY}) OR id = min(id) OVER (PARTITION BY {_QUEUE_KEY})
"""

SEED_PARENTS = """
SELECT id AS source_id, id_alliance, country_name, country_link AS link, '{}' AS payload
FROM raw_persons p
WHERE id_alliance IS NOT NULL AND (country_name IS NOT NULL OR country_link IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM raw_countries c
                  WHERE c.id_alliance = p.id_alliance
                    AND c.country_name IS NOT DISTINCT FROM p.country_name
                    AND coalesce(c.link, '') = coalesce(p.country_link, ''))
QUALIFY id = min(id) OVER (PARTITION BY id_alliance, country_name, coalesce(country_link, ''))
"""

BACKFILL_PARENT = """
SELECT id, coalesce(country_id, found) AS country_id,
       if(country_id IS NULL AND found IS NOT NULL, if(country_link IS NULL, 'name', 'link'), NULL)
           AS filled_by
FROM (SELECT *,
             if(country_link IS NULL,
                (SELECT min(id) FROM raw_countries c
                 WHERE c.id_alliance = p.id_alliance AND c.country_name = p.country_name),
                (SELECT min(id) FROM raw_countries c
                 WHERE c.id_alliance = p.id_alliance AND c.link = p.country_link)) AS found
      FROM raw_persons p)
"""

BACKFILL_LINEAGE = """
WITH bronze AS (
    SELECT b.id, b.raw_id, coalesce(b.country_id, r.country_id) AS country_id,
           b.country_id IS NULL AND r.country_id IS NOT NULL AS changed
    FROM bronze_persons b LEFT JOIN raw_persons r ON r.id = b.raw_id)
SELECT 'bronze_persons' AS table_name, * FROM bronze
UNION ALL
SELECT 'silver_persons', s.id, coalesce(s.raw_id, b.raw_id), coalesce(s.country_id, b.country_id),
       (s.raw_id IS NULL AND b.raw_id IS NOT NULL) OR (s.country_id IS NULL AND b.country_id IS NOT NULL)
FROM silver_persons s LEFT JOIN bronze b ON b.id = s.bronze_id
"""

BACKFILL_QUEUE_IDS = """
WITH allied AS (
    SELECT q.*, coalesce(q.id_alliance, r.id_alliance) AS new_alliance
    FROM retry_persons q LEFT JOIN raw_persons r ON r.id = q.raw_id),
traced AS (
    SELECT *, coalesce(raw_id, (SELECT min(id) FROM raw_persons r
                                WHERE r.id_alliance = new_alliance AND r.person_link = q.person_link))
                  AS new_raw
    FROM allied q)
SELECT q.id, new_alliance AS id_alliance, new_raw AS raw_id,
       coalesce(q.country_id, r.country_id) AS country_id,
       new_alliance IS DISTINCT FROM q.id_alliance OR new_raw IS DISTINCT FROM q.raw_id
           OR (q.country_id IS NULL AND r.country_id IS NOT NULL) AS changed
FROM traced q LEFT JOIN raw_persons r ON r.id = new_raw
"""

PURGE_ORPHANS = """
WITH bronze AS (
    SELECT 'bronze_persons' AS table_name, id,
           if(raw_id IN (SELECT id FROM raw_persons), NULL, 'no_raw') AS reason
    FROM bronze_persons),
silver AS (
    SELECT 'silver_persons', id,
           if(bronze_id IN (SELECT id FROM bronze WHERE reason IS NULL),
              if(raw_id IN (SELECT id FROM raw_persons), NULL, 'no_raw'), 'no_bronze')
    FROM silver_persons)
SELECT table_name, id, reason IS NULL AS kept, reason FROM (FROM bronze UNION ALL FROM silver)
"""

_REFERENCES_DELETED_RAW = "raw_id IN (SELECT id FROM doomed)"
_CASCADE_CONDITIONS = {
    "raw_persons": "id IN (SELECT id FROM doomed)",
    "bronze_persons": _REFERENCES_DELETED_RAW,
    "retry_persons": _REFERENCES_DELETED_RAW,
    "silver_persons": (
        f"{_REFERENCES_DELETED_RAW} OR bronze_id IN (SELECT id FROM bronze_persons WHERE {_REFERENCES_DELETED_RAW})"
    ),
}
CASCADE_DELETE_PERSONS = f"""
WITH doomed AS (
    SELECT id FROM raw_persons JOIN alliances USING (id_alliance) WHERE alliance_name = 'Occupied Lands')
{_union_all_sql([_rows(table, condition) for table, condition in _CASCADE_CONDITIONS.items()])}
"""

_REFERENCING_ROWS = _union_all_sql(
    [
        f"SELECT '{name}' AS table_name, id, id_alliance, country_id FROM {name}"
        for name in _PERSON_TABLES
    ]
)
DELETE_ALLIANCE_REFERENCES = f"""
WITH doomed AS (SELECT id_alliance FROM alliances WHERE alliance_name = 'Boreal League')
SELECT table_name, id, if(lost_alliance, NULL, id_alliance) AS id_alliance,
       if(lost_country, NULL, country_id) AS country_id
FROM (SELECT *, id_alliance IN (FROM doomed) AS lost_alliance,
             country_id IN (SELECT id FROM raw_countries JOIN doomed USING (id_alliance)) AS lost_country
      FROM ({_REFERENCING_ROWS}))
WHERE lost_alliance OR lost_country
"""
