"""Tests for retry processing on a stored warehouse with key and referential integrity violations."""

import json

import pytest

from pagestrata.entities import COUNTRY, LAYERS, PERSON
from pagestrata.operators.integrity import violations
from pagestrata.operators.retry_batches import get_pending_batch
from pagestrata.plans.retries import (
    dequeue_loaded,
    drain_queue,
    enqueue_throttled,
    requeue_stranded,
)
from pagestrata.plans.runs import ChangeCounts, Run
from pagestrata.sources.inputs import read_crawl, read_stored_tables
from pagestrata.sources.warehouse import Warehouse
from tests.expectations import assert_same_rows, rows_of
from tests.model.basics import InputTables
from tests.model.jobs import retry_drain_job

BATCH_SIZE = 100


@pytest.fixture(scope="module")
def drained(spark, odd_dir, tmp_path_factory):
    run = Run(
        Warehouse.build(
            spark,
            str(tmp_path_factory.mktemp("copy")),
            read_stored_tables(spark, odd_dir),
        )
    )
    drain_result = drain_queue(run, PERSON, read_crawl(spark, odd_dir), BATCH_SIZE)
    input_tables = InputTables(odd_dir)
    return (
        run,
        drain_result,
        input_tables,
        list(retry_drain_job(input_tables))[:BATCH_SIZE],
    )


def test_drain_dequeues_successes_and_counts_failures(drained):
    run, drain_result, input_tables, outcomes = drained
    failures = [row for row in outcomes if not row["succeeded"]]
    expected_queue = failures + input_tables["retry_persons"][BATCH_SIZE:]
    assert_same_rows(
        rows_of(run.warehouse.read("retry_persons")),
        expected_queue,
        ["id", "retry_count", "last_error"],
    )
    assert 0 < drain_result.succeeded == BATCH_SIZE - len(failures)
    assert (drain_result.failed, drain_result.remaining) == (
        len(failures),
        min(BATCH_SIZE, len(expected_queue)),
    )
    assert run.changes("retry_persons") == ChangeCounts(
        0, drain_result.failed, drain_result.succeeded
    )


def test_drain_preserves_existing_rows_and_inserts_only_valid_rows(drained):
    run, _, input_tables, _ = drained
    invalid_keys = {
        (row.table_name, row.id) for row in violations(run.warehouse.tables()).collect()
    }
    for table in map(PERSON.table, LAYERS):
        rows, existing_ids = rows_of(run.warehouse.read(table)), {
            row["id"] for row in input_tables[table]
        }
        assert_same_rows(
            [row for row in rows if row["id"] in existing_ids],
            input_tables[table],
            list(input_tables[table][0]),
        )
        inserted_keys = {(table, row["id"]) for row in rows if row["origin"] == "retry"}
        assert (
            0
            < len(inserted_keys)
            == len(rows) - len(existing_ids)
            == run.changes(table).inserted
        )
        assert not inserted_keys & invalid_keys


def test_successful_retry_references_raw_row_by_queued_id_or_link(drained):
    run, _, input_tables, outcomes = drained
    stored_ids = {row["id"] for row in input_tables["raw_persons"]}
    bronze_raw_ids = {
        row.raw_id for row in run.warehouse.read("bronze_persons").collect()
    }
    loaded_links = {
        row.person_link
        for row in run.warehouse.read("raw_persons").collect()
        if row.id in bronze_raw_ids
    }
    for queue_row, outcome in zip(
        input_tables["retry_persons"][:BATCH_SIZE], outcomes, strict=True
    ):
        if outcome["succeeded"] and queue_row["raw_id"] in stored_ids:
            assert queue_row["raw_id"] in bronze_raw_ids
        elif outcome["succeeded"]:
            assert outcome["link"] in loaded_links


def test_raw_row_inserted_by_retry_contains_recovered_details(drained):
    run, *_ = drained
    for row in run.warehouse.read("raw_persons").filter("origin = 'retry'").collect():
        details = json.loads(row.payload)["details"]
        assert (details.keys(), details["link"]) == (
            PERSON.detail_keys.keys(),
            row.person_link,
        )


def test_pending_batch_has_minimum_size_one_and_can_skip_exhausted_rows(table):
    queue_df = table(
        "retry_persons",
        [{"id": n, "retry_count": count} for n, count in enumerate([3, None, 2])],
    )
    lookup_dfs = table("raw_persons", []), table("alliances", [])
    assert [
        row.id for row in get_pending_batch(queue_df, *lookup_dfs, size=0).collect()
    ] == [0]
    assert [
        row.id
        for row in get_pending_batch(
            queue_df, *lookup_dfs, size=1, max_attempts=3
        ).collect()
    ] == [1]


def test_stranded_row_is_requeued_once_with_valid_retry_payload(warehouse, table):
    raw_row = {
        "id_alliance": 1,
        "person_name": "Doe",
        "person_link": "/bio?id=1",
        "payload": "{}",
    }
    warehouse.append(
        "alliances", table("alliances", [{"id_alliance": 1, "alliance_name": "Pact"}])
    )
    warehouse.append(
        "raw_persons", table("raw_persons", [raw_row | {"id": 7}, raw_row | {"id": 8}])
    )
    for _ in range(2):
        requeue_stranded(Run(warehouse), PERSON)
    (row,) = warehouse.read("retry_persons").collect()
    assert (row.id, row.raw_id, row.retry_count) == (9, 7, 0)
    assert (
        json.loads(row.payload).items()
        >= {"alliance": "Pact", "person_link": "/bio?id=1"}.items()
    )


def test_enqueue_upserts_country_and_preserves_id_and_created_at(warehouse, table):
    base_envelope = {
        "entity": "country",
        "section": "Pact",
        "country_link": "/country/aland",
    }
    queue_rows = []
    for seq, name in enumerate(["Old", "New"]):
        throttled = base_envelope | {
            "seq": seq,
            "country_name": name,
            "error": f"429 {name}",
        }
        enqueue_throttled(Run(warehouse), COUNTRY, table("envelopes", [throttled]))
        queue_rows += warehouse.read("retry_countries").collect()

    old, new = queue_rows
    assert (new.id, new.created_at, new.last_error) == (
        old.id,
        old.created_at,
        "429 New",
    )
    assert new.updated_at > old.updated_at
    assert json.loads(new.payload) == {"name": "New", "link": "/country/aland"}
    dequeue_loaded(
        Run(warehouse),
        COUNTRY,
        table("envelopes", [base_envelope | {"seq": 2, "details": {}}]),
    )
    assert warehouse.read("retry_countries").isEmpty()
