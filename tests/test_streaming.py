"""Tests for streaming jobs with late data, duplicates across micro-batches, and a crash after a write."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagestrata.operators.integrity import violations
from pagestrata.plans.repair import repair_warehouse
from pagestrata.streaming import runs
from pagestrata.streaming.batch_table import BatchTable
from pagestrata.streaming.crawl import FetchStates
from pagestrata.streaming.envelopes import LayerLoad, RetryQueues
from pagestrata.streaming.parents import LinkedLayerLoad
from pagestrata.streaming.runs import RunLog
from tests.odd_tables import build_arrow_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and runs a new job on the unprocessed files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_class, *rows):
        if rows:
            pq.write_table(
                build_arrow_table(job_class.source, list(rows)),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job = job_class(spark, str(tmp_path / "job"))
        job.catch_up(str(input_dir), state_partitions=2)
        return job

    return run_job


def collect_job_result(job, *columns):
    return sorted(tuple(row) for row in job.result().select(*columns).collect())


def make_envelope(seq, country, outcome):
    envelope = {
        "seq": seq,
        "entity": "weapon",
        "section": "Pact",
        "country_name": country,
        "item_link": "/w",
    }
    return envelope | (
        {"error": outcome} if outcome.isdigit() else {"details": {"name": outcome}}
    )


def test_batch_replayed_after_crash_is_not_double_counted(spark, deliver):
    class CrashAfterWriteJob(FetchStates):
        def store(self, batch, batch_no):
            super().store(batch, batch_no)
            raise OSError("machine lost")

    late_attempt, early_attempt = (
        {"attempt_id": n, "fetch_id": 1, "url": "u", "attempt": n, "status": status}
        for n, status in ((0, 404), (1, 200))
    )
    with pytest.raises(StreamingQueryException):
        deliver(CrashAfterWriteJob, early_attempt)
    assert collect_job_result(
        deliver(FetchStates, early_attempt, late_attempt),
        "outcome",
        "status",
        "attempts",
    ) == [("failed", 404, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_envelope_can_restore_or_remove_queue_entry(deliver):
    assert (
        collect_job_result(
            deliver(
                RetryQueues, make_envelope(1, "A", "429"), make_envelope(5, "A", "ok")
            ),
            "first_seq",
        )
        == []
    )
    job = deliver(
        RetryQueues, make_envelope(3, "B", "429"), make_envelope(1, "A", "429")
    )
    assert collect_job_result(job, "first_seq", "last_seq", "country_name") == [
        (1, 3, "B")
    ]
    assert (
        collect_job_result(
            deliver(RetryQueues, make_envelope(4, "B", "ok")), "first_seq"
        )
        == []
    )


def test_late_finish_event_overrides_aborted_status(deliver):
    def make_event(event_id, run_id, event_type):
        return {
            "event_id": event_id,
            "run_id": run_id,
            "ts": event_id,
            "event_type": event_type,
            "table_name": "alliances",
            "op": "insert",
        }

    change_event = make_event(3, 2, "change")
    columns = ("run_id", "status", "inserted_rows")
    assert collect_job_result(
        deliver(RunLog, make_event(1, 1, "start"), change_event), *columns
    ) == [(1, "running", 0)]
    job = deliver(RunLog, make_event(2, 2, "start"), change_event)
    assert collect_job_result(job, *columns) == [(1, "aborted", 0), (2, "running", 1)]
    assert collect_job_result(
        deliver(RunLog, make_event(4, 1, "finish")), *columns
    ) == [(1, "completed", 0), (2, "running", 1)]


def test_batch_resolves_only_affected_runs(deliver, monkeypatch):
    def make_start_event(run_id, ts):
        return {
            "event_id": ts,
            "run_id": run_id,
            "ts": ts * 10**6,
            "event_type": "start",
        }

    resolved_counts = []
    resolve_runs = runs.resolve_runs
    monkeypatch.setattr(
        runs,
        "resolve_runs",
        lambda df: resolved_counts.append(df.count()) or resolve_runs(df),
    )
    deliver(RunLog, *(make_start_event(n, 10 * n) for n in range(50)))
    job = deliver(RunLog, make_start_event(50, 500), make_start_event(48, 465))
    assert resolved_counts == [50, 5]
    finish_times_df = (
        job.result()
        .selectExpr("run_id", "unix_seconds(finished_at)")
        .filter("run_id >= 45")
    )
    assert sorted(finish_times_df.collect()) == [
        (45, 460),
        (46, 465),
        (47, 490),
        (48, 470),
        (49, 500),
        (50, None),
    ]


def test_streamed_layers_keep_lowest_seq_and_pass_integrity_checks_after_repair(
    spark, deliver, tmp_path
):
    deliver(LayerLoad, make_envelope(5, "A", "Later"), make_envelope(6, "A", "500"))
    job = deliver(
        LayerLoad,
        make_envelope(3, "A", "Earlier"),
        make_envelope(2, "A", "429"),
        make_envelope(6, "A", "500"),
    )
    assert collect_job_result(job, "seq", "raw_seq", "full_name") == [(3, 2, "Earlier")]
    assert job.rejects.read().select("seq", "error").collect() == [(6, "500")]

    streamed_tables = {
        name: df
        for name, df in job.tables().items()
        if name.endswith(("alliances", "weapons"))
    }
    warehouse = repair_warehouse(spark, streamed_tables, str(tmp_path / "warehouse"))
    (parent,) = warehouse.read("raw_countries").collect()
    assert warehouse.read("silver_weapons").select("country_id").collect() == [
        (parent.id,)
    ]
    assert violations(warehouse.tables()).isEmpty()


def test_children_are_relinked_to_late_arriving_parents_and_unused_stubs_are_removed(
    deliver,
):
    def collect_parent_state(job):
        origin_by_country_id = {
            row.id: row.origin for row in job.tables()["raw_countries"].collect()
        }
        return origin_by_country_id, [
            row.country_id for row in job.tables()["bronze_weapons"].collect()
        ]

    job = deliver(LinkedLayerLoad, make_envelope(5, "A", "ok") | {"country_link": "/a"})
    assert collect_parent_state(job) == ({5: "stub"}, [5])
    job = deliver(LinkedLayerLoad, make_envelope(8, " A", "429") | {"entity": "person"})
    assert collect_parent_state(job) == ({8: "stub"}, [8])
    job = deliver(LinkedLayerLoad, make_envelope(9, "A", "429") | {"entity": "country"})
    assert collect_parent_state(job) == ({9: "load"}, [9])
    assert violations(job.tables()).isEmpty()


def test_batch_table_returns_latest_row_per_key_and_append_is_idempotent(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path / "table"), "id BIGINT", ["id"])
    assert table.read().isEmpty()
    for batch_no in (0, 1, 1, 2):
        table.append(spark.range(batch_no, batch_no + 2), batch_no)
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert table.read("batch_no = 0").collect() == [(0, 0)]
