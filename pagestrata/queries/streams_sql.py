"""DuckDB reference SQL for the expected results of :mod:`.streams`."""

from pagestrata.queries.common_sql import SILVER_CTE, to_utc_sql
from pagestrata.queries.fetching_sql import FETCH_OUTCOMES
from pagestrata.queries.logs_sql import RUN_CHANGE_COUNTS, RUN_LOG
from pagestrata.queries.retries_sql import RETRY_QUEUE_BUILD

STREAM_ENVELOPE_LOAD = f"""
WITH {SILVER_CTE}
SELECT seq, raw_seq, entity, alliance, country_name, link_key, full_name FROM silver
"""

STREAM_RETRY_QUEUE = (
    f"SELECT * EXCLUDE (item_name, retry_count) FROM ({RETRY_QUEUE_BUILD})"
)

STREAM_FETCH_OUTCOMES = f"SELECT * EXCLUDE (html) FROM ({FETCH_OUTCOMES})"

STREAM_THROTTLE_HOURS = f"""
SELECT date_trunc('hour', {to_utc_sql("ts")}) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status < 400) AS succeeded, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status >= 500) AS server_errors,
       count(*) FILTER (status IS NULL) AS connection_errors, throttled / attempts AS throttled_share
FROM (SELECT DISTINCT attempt_id, ts, status FROM fetch_attempts) GROUP BY hour_start
"""

STREAM_RUN_LOG = f"""
SELECT * EXCLUDE (started_local) FROM ({RUN_LOG}) JOIN ({RUN_CHANGE_COUNTS}) USING (run_id)
"""
