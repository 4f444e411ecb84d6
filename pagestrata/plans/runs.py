"""Run tracking: a job's warehouse writes, change counts and run log entry."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.entities import Entity
from pagestrata.operators.joins import lookup_join, bloom_prefilter
from pagestrata.operators.run_events import normalize_run_type, normalize_status
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.session import run_in_parallel
from pagestrata.sources.saved_json import SAVED_COLUMNS, Stage
from pagestrata.sources.table_folder import WriteMode, Write
from pagestrata.sources.warehouse import (
    Warehouse,
    conform_to_schema,
    source_file_predicate,
)
from pagestrata.sqltext import quote, timestamp_literal, with_columns

logger = logging.getLogger(__name__)


class ChangeCounts(NamedTuple):
    """Counts of row operations on a table. A row that is inserted and then deleted counts twice."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class PendingWrite(NamedTuple):
    """A staged table write and the change counts to record when it is published."""

    table: str
    write: Write
    changes: ChangeCounts


class Run:
    """Writes to a warehouse and tracks change counts. ``run_id`` is None for an unlogged run."""

    def __init__(self, warehouse: Warehouse, run_id: int | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id
        #: The run's start time as a SQL literal, used as the timestamp of every row it writes.
        self.now = timestamp_literal(datetime.now(UTC))
        #: Stub countries are a side effect of loading, so they are counted separately from the changes.
        self.stub_rows = 0
        self._published: list[PendingWrite] = []
        self._lock = threading.Lock()

    def prepare_insert(self, table: str, rows: DataFrame) -> PendingWrite:
        """Stage new rows for a table without publishing them."""
        write, inserted = self.warehouse.prepare(table, rows, "append")
        return PendingWrite(table, write, ChangeCounts(inserted))

    def prepare_update(
        self,
        table: str,
        ids: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        changes: ChangeCounts,
    ) -> PendingWrite:
        """Stage a rewrite that applies ``transform`` to only the files containing an ``id`` in ``ids``."""
        rows = self.warehouse.read(table)
        mode = "replace"
        touched_files = []
        if (num_files := len(rows.inputFiles())) > 1:
            matched = lookup_join(
                rows.selectExpr("id", "_metadata.file_name"), ids, ["id"], "semi"
            )
            file_names = [
                name for (name,) in matched.select("file_name").distinct().collect()
            ]
            if len(file_names) < num_files:
                rows = rows.filter(source_file_predicate(file_names))
                mode = "update"
                touched_files = file_names
        return PendingWrite(
            table,
            self.warehouse.prepare(table, transform(rows), mode, touched_files)[0],
            changes,
        )

    def publish(self, pending: PendingWrite, *, audited: bool = False) -> None:
        """Publish a staged write and record its change counts. Writes with no changes are skipped."""
        if any(pending.changes):
            self.warehouse.publish(pending.table, pending.write, audited=audited)
            with self._lock:
                self._published.append(pending)

    def write_together(
        self, writes: Sequence[Callable[[], PendingWrite | None]]
    ) -> None:
        """Stage several table writes in parallel, then publish them in order once all are ready."""
        for pending in filter(None, run_in_parallel(self.spark, *writes)):
            self.publish(pending)

    def insert(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table and record the insert count."""
        self.publish(self.prepare_insert(table, rows))

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add this run's id as a ``run_id`` column."""
        return rows.selectExpr("*", f"bigint({self.run_id or 'NULL'}) AS run_id")

    def save(
        self,
        stage: Stage,
        entity: Entity,
        rows: DataFrame,
        mode: WriteMode = "append",
        *,
        trial: bool = False,
    ) -> None:
        """Save entries or envelopes as JSON with this run's id, appending to or replacing earlier output."""
        json_table = self.warehouse.saved(stage, entity, trial=trial)
        columns = (name for name in SAVED_COLUMNS[stage] if name in rows.columns)
        json_table.publish(
            json_table.prepare(self.stamp(rows.selectExpr(*columns)), mode)
        )

    def set_aside(self, table: str, rows: DataFrame) -> None:
        """Append the distinct rows not already in a side table, tagged with this run's id."""
        rows = conform_to_schema(rows, table).drop("run_id").distinct()
        if self.warehouse.is_written(table):
            existing = bloom_prefilter(self.warehouse.read(table), rows, rows.columns)
            rows = lookup_join(rows, existing, rows.columns, "anti", nulls_match=True)
        self.warehouse.append(table, self.stamp(rows))

    def changes(self, table: str | None = None) -> ChangeCounts:
        """Return the change counts so far for ``table``, or for all tables if it is None."""
        counts = [
            write.changes for write in self._published if table in (None, write.table)
        ]
        return ChangeCounts(*map(sum, zip(*counts, strict=True)))

    def change_report(self) -> DataFrame:
        """Return this run's change counts, one row per tracked table, including unchanged tables."""
        values = ", ".join(
            "({}, {}L, {}L, {}L)".format(quote(table), *self.changes(table))
            for table in TRACKED_TABLES
        )
        return self.spark.sql(
            f"""SELECT *, inserted_rows + updated_rows + deleted_rows AS affected_rows
                FROM VALUES {values} AS changes(table_name, inserted_rows, updated_rows, deleted_rows)"""
        )


def start_run(warehouse: Warehouse, run_type: str) -> Run:
    """Log a new run. There is only one writer, so any run still logged as running is marked as aborted."""
    run_log = warehouse.read("run_log")
    is_first_run = not warehouse.tables(["run_log"])
    run = Run(
        warehouse,
        (
            1
            if is_first_run
            else run_log.selectExpr("coalesce(max(id), 0) + 1").first()[0]
        ),
    )
    previous_runs = with_columns(
        run_log,
        status="IF(status = 'running', 'aborted', status)",
        finished_at=f"IF(status = 'running', {run.now}, finished_at)",
    )
    new_row = warehouse.spark.sql(
        f"""SELECT {run.run_id}L AS id, {normalize_run_type(quote(run_type))} AS run_type,
                   'running' AS status, {run.now} AS started_at"""
    )
    warehouse.replace(
        "run_log", previous_runs.unionByName(new_row, allowMissingColumns=True)
    )
    return run


def finish_run(run: Run, status: str = "completed") -> None:
    """Record a run's status, end time and total change counts in the run log."""
    totals = run.changes()
    values = {
        "status": normalize_status(quote(status)),
        "finished_at": timestamp_literal(datetime.now(UTC)),
        "inserted_rows": totals.inserted,
        "updated_rows": totals.updated,
        "deleted_rows": totals.deleted,
        "affected_rows": sum(totals),
        "stub_rows": run.stub_rows,
    }
    columns = {
        name: f"IF(id = {run.run_id}, {value}, {name})"
        for name, value in values.items()
    }
    run.warehouse.replace(
        "run_log", with_columns(run.warehouse.read("run_log"), **columns)
    )


@contextmanager
def logged_run(warehouse: Warehouse, run_type: str) -> Iterator[Run]:
    """Log the enclosed block as a 'completed' run, or as 'failed' with the changes made before the error."""
    run = start_run(warehouse, run_type)
    try:
        yield run
    except Exception:
        finish_run(run, "failed")
        raise
    finish_run(run)
    logger.info("run %d (%s) completed: %s", run.run_id, run_type, run.changes())
