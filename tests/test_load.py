"""Tests for warehouse state after batched, repeated and failed loads. All rows are synthetic."""

import json
from pathlib import Path

import pytest

from pagestrata.entities import COUNTRY, LAYERS, PERSON
from pagestrata.operators.integrity import violations
from pagestrata.operators.retry_batches import get_pending_batch
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.runs import ChangeCounts, Run, logged_run
from pagestrata.queries import loading
from pagestrata.queries.loading_sql import LOAD_CHANGE_COUNTS, PERSONS_LOAD
from pagestrata.queries.retries_sql import RETRY_QUEUE_BUILD
from pagestrata.queries.workspace import read_with_alliance_name
from pagestrata.sources.inputs import read_table
from pagestrata.sources.warehouse import Warehouse
from tests.expectations import assert_same_rows, rows_of, run_sql


def person(seq, name, link, **outcome):
    entry = {
        "seq": seq,
        "entity": "person",
        "section": "Pact",
        "country_name": name,
        "country_link": link,
    }
    return (
        entry
        | {"item_name": "Ré, Ana", "item_link": f"/bio?id={seq}"}
        | (outcome or {"details": {}})
    )


@pytest.fixture(scope="module")
def in_two_batches(spark, odd_dir, tmp_path_factory):
    run = Run(Warehouse.open(spark, str(tmp_path_factory.mktemp("warehouse"))))
    envelopes_df = read_table(spark, odd_dir, "envelopes")
    for predicate in ("seq < 700", "seq >= 700"):
        load_envelopes(run, envelopes_df.filter(predicate), [PERSON])
    return run, envelopes_df


def test_two_batches_match_single_batch_rows_and_counts(in_two_batches, odd_dir):
    run, _ = in_two_batches
    expected_silver = run_sql(PERSONS_LOAD, odd_dir)
    assert_same_rows(
        rows_of(read_with_alliance_name(run.warehouse, "silver_persons")),
        expected_silver,
        list(expected_silver[0]),
    )
    tables = map(run.warehouse.read, ("retry_persons", "raw_persons", "alliances"))
    queue = rows_of(get_pending_batch(*tables, size=None).orderBy("id"))
    expected_queue = run_sql(
        f"FROM ({RETRY_QUEUE_BUILD}) WHERE entity = 'person' ORDER BY first_seq",
        odd_dir,
    )
    assert_same_rows(
        queue,
        expected_queue,
        ["first_seq", "last_seq", "alliance", "country_name", "last_error"],
    )
    assert [row["first_seq"] for row in queue] == [
        row["first_seq"] for row in expected_queue
    ]
    expected_counts = run_sql(
        f"FROM ({LOAD_CHANGE_COUNTS}) WHERE table_name LIKE '%persons'", odd_dir
    )
    assert_same_rows(
        rows_of(run.change_report().filter("table_name LIKE '%persons'")),
        expected_counts,
        list(expected_counts[0]),
    )


def test_loaded_warehouse_has_no_integrity_violations(in_two_batches):
    run, _ = in_two_batches
    assert violations(run.warehouse.tables()).collect() == []


def test_load_is_idempotent(spark, in_two_batches, tmp_path):
    first_run, envelopes_df = in_two_batches
    rerun = Run(Warehouse.build(spark, str(tmp_path), first_run.warehouse.tables()))
    load_envelopes(rerun, envelopes_df.repartition(5), [PERSON])
    assert rerun.stub_rows == 0
    assert {
        rerun.changes(table) for table in ("alliances", *map(PERSON.table, LAYERS))
    } == {ChangeCounts()}


def test_children_reference_stubs_reused_by_late_arriving_country(warehouse, table):
    children = [
        person(1, "A", "/1"),
        person(2, " A", "/2"),
        person(3, "B", "/2"),
        person(4, "A", "/2"),
        person(5, "", None),
    ]
    load_envelopes(Run(warehouse), table("envelopes", children), [PERSON], LAYERS)
    country = {
        "seq": 1,
        "entity": "country",
        "section": "Pact",
        "country_name": "B",
        "country_link": "/2",
        "details": {},
    }
    load_envelopes(Run(warehouse), table("envelopes", [country]), [COUNTRY], LAYERS)

    stubs = {row.id: row for row in warehouse.read("raw_countries").collect()}
    id_a, id_b = sorted(stubs)
    assert json.loads(stubs[id_b].payload) == {
        "basic": {"name": "B", "link": "/2"},
        "details": None,
    }
    for layer in LAYERS:
        rows = warehouse.read(PERSON.table(layer)).orderBy("id").collect()
        assert [row.country_id for row in rows] == [id_a, id_a, id_b, id_b, None]
    assert [row.raw_id for row in warehouse.read("silver_countries").collect()] == [
        id_b
    ]


def test_raw_keeps_throttled_envelope_and_rejects_are_quarantined(warehouse, table):
    throttled = person(1, "A", "/a", error="429 slow down")
    success = throttled | {"seq": 2, "details": {"born": "1900"}, "error": None}
    rejected = person(3, "A", "/a", error="500")
    load_envelopes(
        Run(warehouse),
        table("envelopes", [throttled, success, rejected, rejected]),
        [PERSON],
    )

    (raw_row,) = warehouse.read("raw_persons").collect()
    expected_basic = {
        "country_name": "A",
        "country_link": "/a",
        "alliance": "Pact",
        "person_name": "Ré, Ana",
        "person_link": "/bio?id=1",
    }
    assert json.loads(raw_row.payload) == {
        "basic": expected_basic,
        "details": None,
        "error": "429 slow down",
    }
    assert "Ré" in raw_row.payload
    (bronze_row,) = warehouse.read("bronze_persons").collect()
    assert (bronze_row.raw_id, bronze_row.born) == (raw_row.id, "1900")
    assert [(row.seq, row.error) for row in warehouse.read("rejects").collect()] == [
        (3, "500")
    ]
    assert warehouse.read("retry_persons").isEmpty()


def test_load_failing_between_layers_is_logged_and_completed_on_rerun(
    warehouse, table, monkeypatch
):
    envelopes_df = table("envelopes", [person(1, None, None), person(2, None, None)])

    def raise_os_error(write):
        raise OSError("storage lost")

    with monkeypatch.context() as patch, pytest.raises(OSError), logged_run(
        warehouse, "persons"
    ) as run:
        patch.setattr(warehouse.folder("silver_persons"), "publish", raise_os_error)
        load_envelopes(run, envelopes_df, [PERSON], LAYERS)
    with logged_run(warehouse, " ") as run:
        load_envelopes(run, envelopes_df, [PERSON], LAYERS)

    run_log = [
        (row.run_type, row.status, row.inserted_rows)
        for row in sorted(warehouse.read("run_log").collect())
    ]
    assert run_log == [("persons", "failed", 5), ("unknown", "completed", 2)]
    bronze_ids = {
        (row.id, row.raw_id) for row in warehouse.read("bronze_persons").collect()
    }
    assert {
        (row.bronze_id, row.raw_id)
        for row in warehouse.read("silver_persons").collect()
    } == bronze_ids


def test_existing_queue_row_matches_only_one_retry_key(warehouse, table):
    base_row = {"id_alliance": 1, "country_name": "A", "payload": "{}"}
    warehouse.append(
        "alliances", table("alliances", [{"id_alliance": 1, "alliance_name": "Pact"}])
    )
    warehouse.append("raw_persons", table("raw_persons", [base_row | {"id": 7}]))
    warehouse.append(
        "retry_persons",
        table(
            "retry_persons", [base_row | {"id": 3, "raw_id": 7, "person_link": "/x"}]
        ),
    )
    throttled = [
        person(seq, "A", None, error="429") | {"item_link": link}
        for seq, link in enumerate(["/x", None])
    ]
    run = Run(warehouse)
    load_envelopes(run, table("envelopes", throttled), [PERSON])
    queue_df = warehouse.read("retry_persons").select("id", "raw_id", "person_link")
    assert sorted(queue_df.collect()) == [(3, 8, "/x"), (9, 7, None)]
    assert run.changes("retry_persons") == ChangeCounts(inserted=1, updated=1)


def test_new_ids_exceed_max_id_of_other_tables_without_scanning_them(
    spark, warehouse, table
):
    warehouse.append(
        "silver_weapons", table("silver_weapons", [{"id": 5, "raw_id": 900}])
    )
    for file in Path(warehouse.root).glob("silver_weapons/*/*.parquet"):
        file.write_bytes(b"made unreadable on purpose")
    load_envelopes(
        Run(Warehouse.open(spark, warehouse.root)),
        table("envelopes", [person(1, None, None)]),
        [PERSON],
    )
    assert warehouse.read("raw_persons").first().id == 901


def test_new_alliances_get_unique_ids_and_existing_ids_are_preserved(spark, odd_dir):
    rows = loading.alliance_extend(spark, odd_dir).collect()
    assert len({row.id_alliance for row in rows} - {None}) == len(rows)
    assert all(row.stored_id in (None, row.id_alliance) for row in rows)
