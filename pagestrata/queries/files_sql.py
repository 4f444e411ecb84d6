"""DuckDB reference SQL for some of the queries in :mod:`.files`."""

from pagestrata.queries.common_sql import SITE_ROOT_SQL, link_slug_sql

PAGE_FOLDER_SCAN = f"""
SELECT slug, slug || '.html' AS file_name, html IS NOT NULL AS found, html
FROM (SELECT DISTINCT {link_slug_sql("country_link")} AS slug
      FROM listings WHERE entity = 'country' AND country_link <> '')
LEFT JOIN (SELECT {link_slug_sql("url")} AS slug, arg_max(html, page_id) AS html
           FROM site_pages WHERE kind = 'country' GROUP BY ALL) USING (slug)
"""

NESTED_PAGE_FOLDER_SCAN = f"""
SELECT {SITE_ROOT_SQL} || '/country/' || slug AS url, arg_max(html, page_id) AS html
FROM (SELECT {link_slug_sql("url")} AS slug, html, page_id FROM site_pages WHERE kind = 'country') GROUP BY slug
"""

ENVELOPE_JSON_EXPORT = """
SELECT DISTINCT seq, entity, section, country_name, country_link, item_name, item_link,
       details IS NOT NULL AS has_details, details.name AS details_name,
       details.population AS population, error
FROM envelopes
"""
