"""DuckDB reference SQL for the expected results of :mod:`.retries`."""

from pagestrata.queries.common_sql import (
    FETCHES_CTE,
    ROUTED_CTE,
    THROTTLE_EVENTS_CTE,
    item_url_sql,
)

_PENDING_CTE = """
pending AS (
    SELECT q.*, coalesce(own.alliance_name, inherited.alliance_name) AS alliance
    FROM (SELECT * FROM retry_persons ORDER BY id LIMIT 500) q
    LEFT JOIN alliances own ON own.id_alliance = q.id_alliance
    LEFT JOIN raw_persons r ON r.id = q.raw_id
    LEFT JOIN alliances inherited ON inherited.id_alliance = r.id_alliance)"""

RETRY_QUEUE_BUILD = f"""
WITH {ROUTED_CTE}, {THROTTLE_EVENTS_CTE},
waiting AS (
    SELECT max(seq) FILTER (adds) AS first_seq, if(shared, max(seq), first_seq) AS last_seq
    FROM throttlings GROUP BY entity, alliance, link_key, owner, shared
    HAVING NOT arg_max(removed, seq))
SELECT first_seq, last_seq, entity, alliance, link_key, country_name, item_name,
       error AS last_error, 0::BIGINT AS retry_count
FROM waiting JOIN accepted ON seq = last_seq
"""

RETRY_QUEUE_REMOVE = f"""
WITH {ROUTED_CTE}
SELECT id, person_link, retry_count,
       CASE WHEN raw_id IN (SELECT raw_id FROM bronze_persons) THEN 'raw_id'
            WHEN EXISTS (SELECT 1 FROM loaded JOIN alliances a ON alliance_name = alliance
                         WHERE entity = 'person' AND alliance <> '' AND item_link <> ''
                           AND item_link = q.person_link AND a.id_alliance = q.id_alliance)
                THEN 'key' END AS removed_by
FROM retry_persons q
"""

RETRY_PENDING_BATCH = f"""
WITH {_PENDING_CTE}
SELECT id, (row_number() OVER (ORDER BY id))::INTEGER AS position, alliance, raw_id, person_link,
       retry_count, last_error
FROM pending
"""

RETRY_DRAIN_SUMMARY = f"""
WITH {_PENDING_CTE}, {FETCHES_CTE},
retried AS (
    SELECT alliance, coalesce(nullif(entry ->> '$.person_link', ''), entry ->> '$.link') AS link
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS entry FROM pending)),
newest AS (
    SELECT url, arg_max(outcome, fetch_id) AS outcome FROM fetches WHERE outcome <> 'pending' GROUP BY url)
SELECT succeeded, size - succeeded AS failed, least(queued - succeeded, 500) AS remaining,
       queued - succeeded AS queue_size
FROM (SELECT count(*) FILTER (alliance <> '' AND link <> '' AND outcome = 'ok') AS succeeded,
             count(*) AS size, (SELECT count(*) FROM retry_persons) AS queued
      FROM retried LEFT JOIN newest ON url = {item_url_sql("link")})
"""

RETRY_STRANDED_PERSONS = """
SELECT id AS raw_id, alliance_name AS alliance, country_id, country_name, person_name, person_link
FROM raw_persons r JOIN alliances USING (id_alliance)
WHERE alliance_name <> '' AND person_link <> ''
  AND NOT EXISTS (SELECT 1 FROM bronze_persons b WHERE b.raw_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM retry_persons q WHERE q.raw_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM retry_persons q
                  WHERE q.id_alliance = r.id_alliance AND q.person_link = r.person_link)
QUALIFY id = min(id) OVER (PARTITION BY id_alliance, person_link)
"""
