"""Rebuild the run log and the coverage log from job events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.functions.text import strip, strip_to_null
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number
from pagestrata.operators.repeats import deduplicate_stream_by_id
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.sqltext import aliased_select_list, quote_all, sql

FINAL_STATUSES = ("completed", "failed", "aborted")
COUNTERS = ("inserted_rows", "updated_rows", "deleted_rows", "affected_rows")
COVERAGE_COUNTS = ("total", "cached", "fetched", "errors")

_TRACKED_OP_EXPR = f"""IF(event_type = 'change' AND table_name IN ({quote_all(TRACKED_TABLES)})
                     AND op IN ('insert', 'update', 'delete'), op, NULL)"""
_COUNT_AGGREGATES = {
    "inserted_rows": "count_if(tracked_op = 'insert')",
    "updated_rows": "count_if(tracked_op = 'update')",
    "deleted_rows": "count_if(tracked_op = 'delete')",
    "affected_rows": "count(tracked_op)",
}
_MILESTONE_AGGREGATES = {
    "start": "min(struct(ts, event_id, run_type)) FILTER (WHERE event_type = 'start')",
    "finish": "max(struct(ts, event_id, status)) FILTER (WHERE event_type = 'finish')",
}


def normalize_run_type(run_type: str) -> str:
    """Return a SQL expression that trims the run type, defaulting to 'unknown' if it is blank."""
    return f"coalesce({strip_to_null(run_type)}, 'unknown')"


def normalize_status(status: str) -> str:
    """Return a SQL expression that trims and lowercases a final status; unknown values become 'completed'."""
    normalized = f"lower({strip(status)})"
    return (
        f"IF({normalized} IN ({quote_all(FINAL_STATUSES)}), {normalized}, 'completed')"
    )


def get_run_milestones(events: DataFrame) -> DataFrame:
    """Return the earliest ``start`` and latest ``finish`` event of each run."""
    return sql(
        f"""SELECT run_id, {aliased_select_list(_MILESTONE_AGGREGATES)} FROM $events
            WHERE event_type IN ('start', 'finish') GROUP BY run_id""",
        events=events,
    )


def count_run_changes(events: DataFrame) -> DataFrame:
    """Count each run's row operations on the tracked tables, ignoring duplicate events."""
    return sql(
        f"""SELECT run_id, {aliased_select_list(_COUNT_AGGREGATES)}
            FROM (SELECT DISTINCT run_id, event_id, {_TRACKED_OP_EXPR} AS tracked_op FROM $events)
            GROUP BY run_id""",
        events=events,
    )


def summarise_runs(events: DataFrame) -> DataFrame:
    """Compute milestones and change counts per run in one aggregation, as a streaming query allows only one."""
    return sql(
        f"""SELECT run_id, {aliased_select_list(_MILESTONE_AGGREGATES | _COUNT_AGGREGATES)}
            FROM (SELECT *, {_TRACKED_OP_EXPR} AS tracked_op FROM $events) GROUP BY run_id""",
        events=deduplicate_stream_by_id(events.drop("coverage"), "event_id"),
    )


def resolve_runs(milestones: DataFrame) -> DataFrame:
    """Build a log row for each started run, passing non-milestone columns through.

    A run with no finish event is 'aborted' as of the next run's start, or 'running' if there is no later run.
    """
    started_runs = milestones.filter("start IS NOT NULL").selectExpr(
        "*", "start.ts AS started_at"
    )
    runs = with_row_number(started_runs, ["started_at", "run_id"])
    next_runs = runs.selectExpr("position - 1 AS position", "started_at AS next_start")
    return lookup_join(runs, next_runs, ["position"]).selectExpr(
        "run_id",
        f"{normalize_run_type('start.run_type')} AS run_type",
        "started_at",
        "coalesce(finish.ts, next_start) AS finished_at",
        f"""CASE WHEN finish IS NOT NULL THEN {normalize_status("finish.status")}
                 WHEN next_start IS NOT NULL THEN 'aborted' ELSE 'running' END AS status""",
        *(
            name
            for name in milestones.columns
            if name not in ("run_id", *_MILESTONE_AGGREGATES)
        ),
    )


def build_coverage_log(events: DataFrame) -> DataFrame:
    """Convert coverage events to ``cache_log`` rows, numbered chronologically; null counts become 0."""
    coverage_events = events.filter("event_type = 'coverage'").selectExpr(
        "event_id",
        "run_id",
        "ts AS logged_at",
        *(f"coalesce(coverage.{name}, 0) AS {name}" for name in COVERAGE_COUNTS),
    )
    return with_row_number(coverage_events.distinct(), ["logged_at", "event_id"], "id")


def get_latest_log_rows(log: DataFrame, limit: int | None = None) -> DataFrame:
    """Return ``run_log`` or ``cache_log`` rows in descending id order, up to an optional ``limit``."""
    ordered = log.orderBy("id", ascending=False)
    return ordered if limit is None else ordered.limit(max(limit, 0))
