"""DuckDB reference SQL for the queries in :mod:`.fetching`."""

from pagestrata.queries.common_sql import (
    FETCHES_CTE,
    IS_RETRYABLE,
    country_url_sql,
    to_utc_sql,
    item_url_sql,
    link_path_sql,
    link_slug_sql,
    strip_sql,
)

_DELAYS_CTE = rf"""
delays AS (
    SELECT *, coalesce(asked, least(120, 2 * pow(2, attempt)))::DOUBLE AS delay_seconds
    FROM (SELECT *,
                 CASE WHEN status IS DISTINCT FROM 429 THEN NULL
                      WHEN regexp_full_match(header, '[0-9]+') THEN try_cast(header AS DOUBLE)
                      WHEN until IS NOT NULL
                          THEN greatest(0, (epoch_us(until) - epoch_us(ts)) / 1e6) END AS asked
          FROM (SELECT DISTINCT *, {strip_sql("retry_after")} AS header,
                       try_strptime(regexp_extract(
                           header, '^[A-Za-z]{{3}}, (\d\d [A-Z][a-z][a-z] \d{{4}} \d\d:\d\d:\d\d) GMT$', 1),
                           '%d %b %Y %H:%M:%S') AS until
                FROM fetch_attempts WHERE attempt < 10 AND {IS_RETRYABLE})))"""

_LINKS_CTE = f"""{FETCHES_CTE},
first_fetches AS (
    SELECT * FROM fetches WHERE outcome <> 'pending'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id) = 1),
entries AS (
    SELECT seq, entity, link, {link_slug_sql("link")} AS slug,
           if(entity = 'country', {country_url_sql("link")}, {item_url_sql("link")}) AS url
    FROM (SELECT *, if(entity = 'country', country_link, item_link) AS link FROM listings)
    WHERE link <> ''),
country_pages AS (SELECT page_id, {link_slug_sql("url")} AS slug FROM site_pages WHERE kind = 'country'),
links AS (
    SELECT *, if(entity = 'country',
                 (SELECT max(page_id) FROM country_pages p WHERE p.slug = e.slug),
                 (SELECT max(page_id) FROM site_pages p WHERE p.url = e.url)) AS page_id
    FROM entries e)"""

FETCH_OUTCOMES = f"""
WITH {FETCHES_CTE}
SELECT fetch_id, url, outcome, status, {to_utc_sql("decided_at")} AS decided_at, attempts, html, error
FROM fetches
"""

FETCH_RETRY_DELAYS = f"""
WITH {_DELAYS_CTE}
SELECT attempt_id, url, attempt, delay_seconds, if(asked IS NULL, 'backoff', 'header') AS source
FROM delays
"""

LINK_KEYS = f"""
SELECT link, {link_path_sql("link")} AS path, {link_slug_sql("link")} AS slug,
       {item_url_sql("link")} AS item_url, {country_url_sql("link")} AS country_url
FROM (SELECT country_link AS link FROM listings UNION SELECT item_link FROM listings
      UNION SELECT url FROM site_pages)
WHERE link IS NOT NULL
"""

SLUG_COLLISIONS = f"""
SELECT *, count(*) OVER (PARTITION BY slug) AS paths
FROM (SELECT {link_slug_sql("country_link")} AS slug, {link_path_sql("country_link")} AS path,
             count(*) AS entries, min(seq) AS first_seq
      FROM listings WHERE entity = 'country' AND country_link <> '' GROUP BY ALL)
QUALIFY paths > 1
"""

PAGE_LOOKUP = f"""
WITH {_LINKS_CTE}
SELECT DISTINCT l.entity, l.link, l.url,
       CASE WHEN l.page_id IS NOT NULL THEN 'store' WHEN f.url IS NOT NULL THEN 'fetch'
            ELSE 'missing' END AS source,
       l.page_id, length(coalesce(p.html, f.html)) AS html_chars,
       CASE source WHEN 'fetch' THEN f.error WHEN 'missing' THEN 'not fetched' END AS error
FROM links l LEFT JOIN site_pages p USING (page_id) LEFT JOIN first_fetches f ON f.url = l.url
"""

FETCH_WORKLIST = f"""
WITH {_LINKS_CTE}, {_DELAYS_CTE}
SELECT url, entries, first_seq, coalesce(outcome, 'new') AS state, error AS last_error,
       if(outcome = 'pending', {to_utc_sql("ts")}, NULL) AS last_attempt_at,
       if(outcome = 'pending', delay_seconds, NULL) AS delay_seconds
FROM (SELECT url, count(*) AS entries, min(seq) AS first_seq
      FROM links WHERE page_id IS NULL GROUP BY url)
LEFT JOIN (SELECT * FROM fetches QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)) USING (url)
LEFT JOIN (SELECT fetch_id, url, ts, delay_seconds FROM delays
           QUALIFY row_number() OVER (
               PARTITION BY fetch_id, url ORDER BY attempt DESC, attempt_id DESC) = 1)
USING (fetch_id, url)
WHERE url NOT IN (SELECT url FROM fetches WHERE outcome = 'ok')
"""

COUNTRY_CACHE_FILL_JOB = f"""
WITH {_LINKS_CTE}
SELECT seq, slug, url AS country_url,
       CASE WHEN page_id IS NOT NULL OR bool_or(outcome = 'ok') OVER (
                PARTITION BY slug ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 'cached'
            WHEN outcome = 'ok' THEN 'fetched' ELSE 'error' END AS state
FROM links LEFT JOIN first_fetches USING (url) WHERE entity = 'country'
"""

COUNTRY_CACHE_FORCED_REFRESH = f"""
WITH {_LINKS_CTE}
SELECT seq, slug, url AS country_url, if(outcome = 'ok', 'fetched', 'error') AS state
FROM entries LEFT JOIN first_fetches USING (url) WHERE entity = 'country'
"""


def _refreshed_store_sql(replace_condition: str) -> str:
    return f"""
WITH {FETCHES_CTE}
SELECT url,
       CASE WHEN kept IS NULL THEN 'added' WHEN fresh IS NOT NULL AND {replace_condition} THEN 'replaced'
            ELSE 'kept' END AS action,
       if(action = 'kept', kept, fresh) AS html
FROM (SELECT url, arg_max(html, page_id) AS kept FROM site_pages GROUP BY url)
FULL JOIN (SELECT url, arg_max(html, fetch_id) AS fresh
           FROM fetches WHERE outcome = 'ok' GROUP BY url) USING (url)
"""


PAGE_STORE_REFRESH = _refreshed_store_sql(f"{link_path_sql('url')} = '/country'")
PAGE_STORE_FORCED_REFRESH = _refreshed_store_sql("true")

# The crawl's storage layout does not affect the results.
PARTITIONED_PAGE_LOOKUP = PAGE_LOOKUP
PAGE_STORE_MERGE = PAGE_STORE_REFRESH
