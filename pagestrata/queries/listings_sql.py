"""DuckDB reference SQL for queries in :mod:`.listings`."""

LISTING_DEDUP = """
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY seq) AS position
FROM (SELECT seq, entity, section, country_name, link, item_name, count(*) OVER entry AS copies
      FROM (SELECT *, if(entity = 'country', country_link, item_link) AS link FROM listings)
      WHERE link <> ''
      WINDOW entry AS (PARTITION BY entity, section, country_name, link)
      QUALIFY seq = min(seq) OVER entry)
"""

FIRST_ENTRIES = """
SELECT 'extract' AS stage, seq, entity, section, item_link
FROM listings WHERE entity <> 'country'
QUALIFY count(nullif(item_link, '')) OVER (
    PARTITION BY entity ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 100
UNION
SELECT 'load', seq, entity, section, item_link
FROM envelopes WHERE entity <> 'country'
QUALIFY dense_rank() OVER (PARTITION BY entity ORDER BY seq) <= 100
"""
