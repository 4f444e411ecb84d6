"""Incrementally update the run log from a stream of job events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.operators.run_events import COUNTERS, resolve_runs, summarise_runs
from pagestrata.schemas import INPUT_SCHEMAS, to_ddl
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import empty_frame
from pagestrata.streaming.batch_table import BatchTable
from pagestrata.streaming.job import StreamJob

_LOG_SCHEMA = (
    "run_id BIGINT, run_type STRING, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, "
    + to_ddl(dict.fromkeys(COUNTERS, "BIGINT"))
)


class RunLog(StreamJob):
    """Maintain one row per started run, with its status and row counts.

    An unfinished run counts as aborted when the next run starts. Each micro-batch therefore resolves the runs
    it has events for, plus the unfinished runs that their starts may abort. Older runs are not re-sorted.
    """

    source = "run_events"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_summary_df = summarise_runs(
            empty_frame(spark, to_ddl(INPUT_SCHEMAS[self.source]))
        )
        self._summaries = BatchTable(
            spark,
            f"{folder}/summaries",
            to_ddl(dict(empty_summary_df.dtypes)),
            ["run_id"],
        )
        self.log = BatchTable(spark, f"{folder}/run_log", _LOG_SCHEMA, ["run_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return summarise_runs(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_df, metrics = materialize_with_metrics(
            batch_df, since="unix_micros(min(start.ts))"
        )
        self._summaries.append(updated_df, batch_id)
        if metrics["since"] is None:
            return
        may_abort_earlier = f"status = 'aborted' AND finished_at >= timestamp_micros({metrics['since']})"
        unfinished_df = self.log.read(f"status = 'running' OR {may_abort_earlier}")
        min_start_micros = unfinished_df.selectExpr(
            f"least(unix_micros(min(started_at)), {metrics['since']})"
        ).first()[0]
        runs_df = self._summaries.read(
            f"start.ts >= timestamp_micros({min_start_micros})"
        ).selectExpr(
            "* EXCEPT (batch_no)",
            f"batch_no = {batch_id} OR finish IS NULL AS may_differ",
        )
        self.log.append(
            resolve_runs(materialize(runs_df)).filter("may_differ").drop("may_differ"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.log.read().drop("batch_no")
