"""DuckDB SQL fragments shared by the reference queries used in tests.

They favor clarity over scalability and share no code with the Spark expressions.
"""

SITE_ROOT_SQL = "'https://annals.example'"
PLURALS = {"country": "countries", "person": "persons", "weapon": "weapons"}
TRACKED_TABLES = ["alliances"] + [
    f"{stage}_{plural}"
    for plural in PLURALS.values()
    for stage in ("raw", "bronze", "silver", "retry")
]
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def strip_to_null_sql(text: str) -> str:
    """Return SQL that strips ``text`` and converts an empty result to null."""
    return f"nullif({strip_sql(text)}, '')"


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time."""
    return f"timezone('UTC', {timestamp})"


def link_path_sql(link: str) -> str:
    """Return SQL for a link's normalized path."""
    path = f"regexp_replace(regexp_extract({strip_sql(link)}, '^[^#?]*'), '^https?://[^/]*', '')"
    absolute_path = f"if(starts_with({path}, '/'), '', '/') || {path}"
    return f"if({strip_sql(link)} = '', '', coalesce(nullif(rtrim({absolute_path}, '/'), ''), '/'))"


def link_slug_sql(link: str) -> str:
    """Return SQL for a link's cache slug.

    The dotted capital I (U+0130) is replaced first because DuckDB's ``lower`` would drop its dot.
    """
    name = f"replace(regexp_replace({link_path_sql(link)}, '^/country/', ''), chr(304), 'i.')"
    sanitized = f"regexp_replace(lower({name}), '[^a-z0-9_-]+', '_', 'g')"
    return f"coalesce(nullif(trim({sanitized}, '_'), ''), 'unknown')"


def item_url_sql(link: str) -> str:
    """Return SQL for the URL of a person or weapon page."""
    return f"if(starts_with({link}, 'http'), {link}, {SITE_ROOT_SQL} || {link})"


def country_url_sql(link: str) -> str:
    """Return SQL for the URL of a country page."""
    return f"if(starts_with({strip_sql(link)}, 'http'), {link}, {SITE_ROOT_SQL} || {link_path_sql(link)})"


IS_RETRYABLE = "(status IS NULL OR status IN (429, 500, 502, 503, 504))"
FETCHES_CTE = f"""
fetches AS (
    SELECT fetch_id, url, attempts, status, ts AS decided_at,
           CASE WHEN attempt_id IS NULL THEN 'pending' WHEN status < 400 THEN 'ok' ELSE 'failed' END
               AS outcome,
           if(status < 400, coalesce(html, ''), NULL) AS html,
           if(outcome = 'failed',
              coalesce(status::VARCHAR, 'connection') || ' error for url: ' || url, NULL) AS error
    FROM (SELECT fetch_id, url, count(DISTINCT attempt_id) AS attempts
          FROM fetch_attempts GROUP BY ALL)
    LEFT JOIN (SELECT * FROM fetch_attempts WHERE NOT {IS_RETRYABLE} OR attempt >= 10
               QUALIFY row_number() OVER (PARTITION BY fetch_id, url ORDER BY attempt, attempt_id) = 1)
    USING (fetch_id, url))"""

RAW_KEY = "entity, alliance, country_name, link_key"
ROUTED_CTE = f"""
routed AS (
    SELECT DISTINCT *, coalesce({strip_sql("section")}, '') AS alliance,
           coalesce(if(entity = 'country', country_link, item_link), '') AS link_key,
           CASE WHEN details IS NOT NULL THEN 'load' WHEN error LIKE '%429%' THEN 'retry'
                ELSE 'reject' END AS route
    FROM envelopes),
accepted AS (
    SELECT *, min(seq) OVER (PARTITION BY {RAW_KEY}) AS raw_seq FROM routed WHERE route <> 'reject'),
loaded AS (
    SELECT * FROM accepted WHERE route = 'load'
    QUALIFY row_number() OVER (PARTITION BY {RAW_KEY} ORDER BY seq) = 1)"""

_LISTED_GIVEN_NAME = strip_to_null_sql("regexp_replace(item_name, '^[^,]*,', '')")
_LISTED_SURNAME = strip_to_null_sql("regexp_extract(item_name, '^([^,]*),', 1)")
SILVER_CTE = f"""{ROUTED_CTE},
silver AS (
    SELECT *,
           CASE entity
               WHEN 'country' THEN coalesce(nullif(details.full_name, ''), country_name)
               WHEN 'weapon' THEN coalesce({strip_to_null_sql("details.name")}, {strip_to_null_sql("item_name")})
               ELSE coalesce(nullif(concat_ws(' ',
                                 coalesce({strip_to_null_sql("details.name")}, {_LISTED_GIVEN_NAME}),
                                 coalesce({strip_to_null_sql("details.surname")}, {_LISTED_SURNAME})), ''),
                             {strip_to_null_sql("item_name")}) END AS full_name,
           coalesce(details.total_deaths,
                    try_cast(details.millitary_deaths::HUGEINT + details.civillian_deaths AS BIGINT))
               AS total_deaths,
           CASE lower({strip_to_null_sql("details.gender")}) WHEN 'male' THEN 'Male'
               WHEN 'female' THEN 'Female' ELSE {strip_to_null_sql("details.gender")} END AS gender,
           {strip_to_null_sql("details.type")} AS weapon_type
    FROM loaded)"""

# Requires ROUTED_CTE. Flags whether each throttled envelope inserts a queue row and whether it is later deleted.
THROTTLE_EVENTS_CTE = """
slotted AS (
    SELECT *, alliance <> '' AND link_key <> '' AS shared, if(shared, NULL, country_name) AS owner
    FROM accepted),
spells AS (
    SELECT *, lead(seq) OVER (PARTITION BY entity, alliance, link_key, owner ORDER BY seq) AS next_seq
    FROM slotted WHERE route = 'retry'),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM accepted l
        WHERE l.route = 'load' AND l.raw_seq = s.raw_seq
          AND l.seq > s.seq AND (s.next_seq IS NULL OR l.seq < s.next_seq)) AS removed
    FROM spells s),
throttlings AS (
    SELECT *, lag(removed, 1, true) OVER (PARTITION BY entity, alliance, link_key, owner ORDER BY seq)
                  AS adds
    FROM marked)"""

# Requires ROUTED_CTE.
PARENTS_CTE = f"""
spelt AS (
    SELECT seq, entity, alliance, {strip_to_null_sql("country_name")} AS name, {strip_to_null_sql("country_link")} AS link
    FROM accepted WHERE entity <> 'country'),
candidates AS (SELECT * FROM raw_countries JOIN alliances USING (id_alliance)),
parents AS (
    SELECT seq, entity, alliance, coalesce(by_link, by_name) AS country_id,
           CASE WHEN by_link IS NOT NULL THEN 'link' WHEN by_name IS NOT NULL THEN 'name'
                WHEN name IS NULL AND link IS NULL THEN 'blank' ELSE 'none' END AS matched_by
    FROM (SELECT *,
                 (SELECT min(id) FROM candidates c
                  WHERE c.alliance_name = s.alliance AND c.link = s.link) AS by_link,
                 (SELECT min(id) FROM candidates c
                  WHERE c.alliance_name = s.alliance AND c.country_name = s.name) AS by_name
          FROM spelt s))"""
