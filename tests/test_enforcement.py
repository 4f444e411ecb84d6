"""Tests for key constraints enforced on write. All rows are synthetic."""

import random

import pytest

from pagestrata.entities import PERSON
from pagestrata.operators import admission, claims
from pagestrata.operators.admission import ConstraintViolationError
from pagestrata.operators.joins import bloom_prefilter
from pagestrata.plans.enforcement import (
    append_with_constraints,
    import_with_constraints,
)
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.retries import enqueue_throttled
from pagestrata.plans.runs import ChangeCounts, Run
from pagestrata.scratch import IterationState
from pagestrata.sources.warehouse import Warehouse


def one_by_one(keys_by_id):
    claimed_keys = set()
    for row_id, keys in sorted(keys_by_id.items()):
        if claimed_keys.isdisjoint(keys):
            claimed_keys |= keys
            yield row_id


def create_claims_df(spark, keys_by_id):
    return spark.createDataFrame(
        [(n, str(key)) for n in keys_by_id for key in keys_by_id[n]],
        "id BIGINT, key STRING",
    )


def read_sorted_ids(warehouse, name):
    return sorted(row.id for row in warehouse.read(name).collect())


def country(row_id, name, **values):
    return {"id": row_id, "country_name": name, "payload": "{}"} | values


def test_resolves_hot_key_chain_and_random_conflicts_with_low_sequential_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(claims, "SEQUENTIAL_LIMIT", 150)
    rng = random.Random(3)
    keys_by_id = {n: {"hot", f"own {n}"} for n in range(-300, 0)}
    keys_by_id |= {n: set(rng.sample(range(400), 3)) for n in range(300)}
    keys_by_id |= {
        n: {f"link {i}", f"link {i + 1}"}
        for i, n in enumerate(rng.sample(range(300, 600), 300))
    }
    accepted_df = claims.resolve_key_conflicts(create_claims_df(spark, keys_by_id))
    assert sorted(row.id for row in accepted_df.collect()) == list(
        one_by_one(keys_by_id)
    )


def test_conflict_chain_resolves_in_logarithmic_iterations(spark, monkeypatch):
    iterations = []
    original_advance = IterationState.advance
    monkeypatch.setattr(
        IterationState,
        "advance",
        lambda *args, **kwargs: iterations.append(1)
        or original_advance(*args, **kwargs),
    )
    keys_by_id = {n: {n, n + 1} for n in range(4_000)}
    accepted_df = claims.resolve_conflict_chains(create_claims_df(spark, keys_by_id))
    assert sorted(row.id for row in accepted_df.collect()) == list(
        one_by_one(keys_by_id)
    )
    assert len(iterations) == 1 + 12


def test_batch_is_validated_against_itself_and_existing_rows(warehouse, table):
    run = Run(warehouse)
    warehouse.append("raw_countries", table("raw_countries", [country(5, "A")]))
    cases = [
        (country(1, "A", link=""), "duplicate_key"),
        (country(2, "B", id_alliance=9), "dangling_id_alliance"),
        (country(3, "B"), None),
        (country(3, "B"), "duplicate_id"),
        (country(4, "B", id_alliance=9), "dangling_id_alliance"),
        (country(5, "C"), "duplicate_id"),
        (country(6, "C", payload=None), "missing_payload"),
        (country(None, "D"), "missing_id"),
        (country(7, None), None),
        (country(8, None), "duplicate_key"),
    ]
    result_df = append_with_constraints(
        run, "raw_countries", table("raw_countries", [row for row, _ in cases])
    )
    expected = sorted(str((row["id"], reason)) for row, reason in cases)
    assert sorted(str((row.id, row.reason)) for row in result_df.collect()) == expected
    assert (
        read_sorted_ids(warehouse, "raw_countries") == [3, 5, 7]
        and run.changes().inserted == 2
    )
    assert warehouse.read("refused_rows").count() == 8


def test_strict_append_inserts_nothing_if_any_row_is_rejected(warehouse, table):
    batch_df = table("raw_persons", [country(1, "A"), country(2, "B", country_id=7)])
    with pytest.raises(ConstraintViolationError) as exc_info:
        append_with_constraints(Run(warehouse), "raw_persons", batch_df, strict=True)
    assert exc_info.value.reasons == {"dangling_country_id": 1}
    assert not warehouse.is_written("raw_persons") and read_sorted_ids(
        warehouse, "refused_rows"
    ) == [2]


def test_warehouse_with_enforced_keys_validates_every_write(warehouse, table):
    warehouse.enforce_keys()
    throttled = {
        "seq": 1,
        "entity": "person",
        "section": "Pact",
        "country_name": "A",
        "error": "429",
    }
    load_envelopes(Run(warehouse), table("envelopes", [throttled]), [PERSON])
    retry_df = warehouse.read("retry_persons")
    with pytest.raises(ConstraintViolationError, match="duplicate_raw_id"):
        warehouse.append(
            "retry_persons", retry_df.selectExpr("* EXCEPT (id)", "99 AS id")
        )
    warehouse.replace("retry_persons", retry_df)
    assert warehouse.read("retry_persons").collect() == retry_df.collect() != []


def test_rejected_row_reserves_no_key_and_import_is_idempotent(spark, table, tmp_path):
    lineage = [(1, 1), (1, 2), (2, 2)]
    rows_by_table = {
        "raw_persons": [country(n, str(n)) for n in (1, 2)],
        "bronze_persons": [{"id": n, "raw_id": n} for n in (1, 2)],
        "silver_persons": [
            country(n, str(n), bronze_id=b, raw_id=r)
            for n, (b, r) in enumerate(lineage)
        ],
    }
    tables = {name: table(name, rows) for name, rows in rows_by_table.items()}
    snapshots = []
    for rejected_count in (1, 7):
        assert (
            import_with_constraints(spark, tables, str(tmp_path))
            .filter("reason IS NOT NULL")
            .count()
            == rejected_count
        )
        warehouse = Warehouse.open(spark, str(tmp_path))
        snapshots.append(
            {
                name: read_sorted_ids(warehouse, name)
                for name in (*rows_by_table, "refused_rows")
            }
        )
    assert snapshots[0] == snapshots[1]
    assert (snapshots[0]["silver_persons"], snapshots[0]["refused_rows"]) == (
        [0, 2],
        [1],
    )


@pytest.mark.parametrize("loading", [True, False])
def test_retry_upsert_reassigns_raw_id_held_by_another_entry(
    spark, table, tmp_path, loading
):
    base_row = {"id_alliance": 1, "country_name": "Ona", "payload": "{}"}
    retry_rows = [
        base_row | {"id": 1, "person_link": "/other", "raw_id": 5, "retry_count": 3},
        base_row | {"id": 2, "person_link": "/own", "retry_count": 1},
    ]
    rows_by_table = {
        "alliances": [{"id_alliance": 1, "alliance_name": "Pact"}],
        "raw_persons": [base_row | {"id": 5, "person_link": "/own"}],
        "retry_persons": retry_rows,
    }
    warehouse = Warehouse.build(
        spark,
        str(tmp_path),
        {name: table(name, rows_by_table[name]) for name in rows_by_table},
    )
    warehouse.enforce_keys()
    entry = {
        "seq": 1,
        "entity": "person",
        "section": "Pact",
        "country_name": "Ona",
        "item_link": "/own",
    }
    run = Run(warehouse)
    throttled_df = table("envelopes", [entry | {"error": "HTTP 429"}])
    if loading:
        load_envelopes(run, throttled_df, [PERSON])
    else:
        enqueue_throttled(run, PERSON, throttled_df)
    retry_df = warehouse.read("retry_persons").select(
        "id", "person_link", "raw_id", "retry_count", "last_error"
    )
    assert sorted(map(tuple, retry_df.collect())) == [
        (1, "/other", None, 3, None),
        (2, "/own", 5, 1, "HTTP 429"),
    ]
    assert run.changes("retry_persons") == ChangeCounts(updated=2)


def test_foreign_key_check_does_not_broadcast_one_row_per_key(spark):
    def iter_broadcast_row_counts(node):
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply("numOutputRows").value()
        name, children = node.nodeName(), node.children()
        subplans = [children.apply(n) for n in range(children.size())]
        subplans += [node.executedPlan()] if name == "AdaptiveSparkPlan" else []
        subplans += [node.plan()] if name.endswith("QueryStage") else []
        for child in subplans:
            yield from iter_broadcast_row_counts(child)

    ids_df = spark.range(6_400)
    batch_df = ids_df.selectExpr(
        "id", "id AS position", "'{}' AS payload", "id + 1 AS id_alliance"
    )
    *_, dangling_df = admission._find_null_and_fk_violations(
        "raw_countries", batch_df, {"alliances": ids_df.toDF("id_alliance")}
    )
    assert [row.position for row in dangling_df.collect()] == [6_399]
    assert (
        0
        < max(
            iter_broadcast_row_counts(dangling_df._jdf.queryExecution().executedPlan())
        )
        <= 101
    )


def test_bloom_prefilter_skips_broadcast_for_empty_table(warehouse, table):
    incoming_keys_df = admission._unique_key_claims(
        "raw_countries", table("raw_countries", [country(1, "Ona")]), "id"
    )
    existing_keys_df = bloom_prefilter(
        admission._unique_key_claims(
            "raw_countries", warehouse.read("raw_countries"), "id"
        ),
        incoming_keys_df,
        ["key"],
    )
    assert (
        "Broadcast"
        not in existing_keys_df._jdf.queryExecution().executedPlan().toString()
    )
