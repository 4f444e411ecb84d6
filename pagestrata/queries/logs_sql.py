"""DuckDB reference SQL for the queries in :mod:`.logs`."""

from pagestrata.queries.common_sql import (
    TRACKED_TABLES,
    strip_to_null_sql,
    to_utc_sql,
    strip_sql,
)

RUN_LOG = f"""
WITH starts AS (
    SELECT run_id, run_type, ts FROM run_events WHERE event_type = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts, event_id) = 1),
finishes AS (
    SELECT run_id, lower({strip_sql("status")}) AS said, ts FROM run_events WHERE event_type = 'finish'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, event_id DESC) = 1)
SELECT run_id, coalesce({strip_to_null_sql("run_type")}, 'unknown') AS run_type, {to_utc_sql("s.ts")} AS started_at,
       {to_utc_sql("coalesce(f.ts, lead(s.ts) OVER (ORDER BY s.ts, run_id))")} AS finished_at,
       CASE WHEN said IN ('failed', 'aborted') THEN said WHEN f.ts IS NOT NULL THEN 'completed'
            WHEN finished_at IS NULL THEN 'running' ELSE 'aborted' END AS status,
       strftime(timezone('America/Sao_Paulo', s.ts), '%Y-%m-%d %H:%M:%S') AS started_local
FROM starts s LEFT JOIN finishes f USING (run_id)
"""

RUN_CHANGE_COUNTS = f"""
SELECT *, inserted_rows + updated_rows + deleted_rows AS affected_rows
FROM (SELECT run_id, count(DISTINCT event_id) FILTER (tracked AND op = 'insert') AS inserted_rows,
             count(DISTINCT event_id) FILTER (tracked AND op = 'update') AS updated_rows,
             count(DISTINCT event_id) FILTER (tracked AND op = 'delete') AS deleted_rows
      FROM (SELECT *, event_type = 'change' AND table_name IN {tuple(TRACKED_TABLES)} AS tracked
            FROM run_events)
      GROUP BY run_id)
"""

LATEST_RUNS = f"""
SELECT run_id, (row_number() OVER (ORDER BY run_id DESC))::INTEGER AS position, run_type, started_at,
       finished_at, status, affected_rows
FROM ({RUN_LOG}) JOIN ({RUN_CHANGE_COUNTS}) USING (run_id)
QUALIFY position <= 20
"""

COVERAGE_LOG_REBUILD = f"""
SELECT row_number() OVER (ORDER BY logged_at, event_id) AS log_id, *,
       total = cached::HUGEINT + fetched + errors AS consistent
FROM (SELECT DISTINCT event_id, run_id, {to_utc_sql("ts")} AS logged_at,
             coalesce(coverage.total, 0) AS total, coalesce(coverage.cached, 0) AS cached,
             coalesce(coverage.fetched, 0) AS fetched, coalesce(coverage.errors, 0) AS errors
      FROM run_events WHERE event_type = 'coverage')
"""

LATEST_COVERAGE = (
    f"SELECT * FROM ({COVERAGE_LOG_REBUILD}) ORDER BY log_id DESC LIMIT 20"
)
