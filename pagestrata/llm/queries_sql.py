"""DuckDB reference SQL that the tests use to compute expected results for some of the queries."""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(original < page_id, 'revisit', 'response') AS record_type,
       if(original < page_id, original, NULL) AS refers_to
FROM (SELECT page_id, strlen(body) AS payload_bytes, sha256(body) AS payload_digest,
             if(strlen(body) >= 100, min(page_id) OVER (PARTITION BY body), NULL) AS original
      FROM (SELECT page_id, coalesce(html, '') AS body FROM pages))
"""

# The verdict is null when no rule matches, because the model classifies those URLs.
URL_VERDICTS_SQL = """
WITH rules (verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       arg_max(verdict, length(domain || prefix)) AS verdict
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""
