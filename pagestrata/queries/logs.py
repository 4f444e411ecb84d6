"""Run log and coverage log queries, built from the events that jobs emit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.functions.times import format_local_time
from pagestrata.operators import run_events
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number, take_lowest
from pagestrata.queries.workspace import create_warehouse
from pagestrata.sources.inputs import read_table

_COVERAGE_COLUMNS = (
    "id AS log_id",
    "event_id",
    "run_id",
    "logged_at",
    *run_events.COVERAGE_COUNTS,
    "total = CAST(cached AS DECIMAL(20, 0)) + fetched + errors AS consistent",
)


def run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the run log from start and finish events, marking the runs that never finished."""
    runs = _resolve_runs(read_table(spark, sf_dir, "run_events"))
    return runs.selectExpr("*", f"{format_local_time('started_at')} AS started_local")


def run_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that each run inserted, updated and deleted in the tracked tables."""
    return run_events.count_run_changes(read_table(spark, sf_dir, "run_events"))


def latest_runs(spark: SparkSession, sf_dir: str, limit: int | None = 20) -> DataFrame:
    """Return the latest ``limit`` runs (all if ``None``) with their status and affected row count."""
    events = read_table(spark, sf_dir, "run_events")
    runs = _resolve_runs(events).selectExpr("*", "~run_id AS age")
    recent_runs = (
        with_row_number(runs, ["age"])
        if limit is None
        else take_lowest(runs, "age", limit)
    )
    change_counts = run_events.count_run_changes(
        lookup_join(events, recent_runs, ["run_id"], "semi")
    )
    return recent_runs.join(change_counts, "run_id").selectExpr(
        "run_id",
        "int(position) AS position",
        "run_type",
        "started_at",
        "finished_at",
        "status",
        "affected_rows",
    )


def coverage_log_rebuild(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the coverage log with sequential ids and no null counts; flag rows with inconsistent totals."""
    return _build_coverage_log(spark, sf_dir, output).selectExpr(*_COVERAGE_COLUMNS)


def latest_coverage(
    spark: SparkSession, sf_dir: str, output: str | None = None, limit: int | None = 20
) -> DataFrame:
    """Return the latest ``limit`` page store coverage checks (all if ``None``), newest first."""
    return run_events.get_latest_log_rows(
        _build_coverage_log(spark, sf_dir, output), limit
    ).selectExpr(*_COVERAGE_COLUMNS)


def _resolve_runs(events: DataFrame) -> DataFrame:
    return run_events.resolve_runs(run_events.get_run_milestones(events))


def _build_coverage_log(
    spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    coverage_log = run_events.build_coverage_log(
        read_table(spark, folder, "run_events")
    )
    return create_warehouse(spark, output, {"cache_log": coverage_log}).read(
        "cache_log"
    )
