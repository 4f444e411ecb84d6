"""Tests that bucketed key tables avoid shuffling stored keys and stay in sync with the layer tables."""

from dataclasses import replace

import pytest

from pagestrata.cli import main
from pagestrata.entities import ENTITIES, LAYERS, PERSON
from pagestrata.operators.stored_keys import (
    StoredKeys,
    to_key_table,
    with_serialized_key,
)
from pagestrata.plans import load
from pagestrata.plans.key_tables import bucketed_keys
from pagestrata.plans.runs import Run
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.session import run_in_parallel, map_in_parallel
from pagestrata.sources.inputs import read_table, read_tables
from pagestrata.sources.warehouse import Warehouse
from tests.expectations import assert_same_rows, rows_of


@pytest.fixture
def envelopes(spark, odd_dir):
    return read_table(spark, odd_dir, "envelopes")


def assert_keys_match_layers(warehouse, entities):
    columns = ["key_text", "stored.raw_id", "stored.country_id", "stored.bronze_id"]
    columns += [
        "stored.bronze_country_id",
        "stored.in_silver IS TRUE AS a",
        "key_in_silver IS TRUE AS b",
    ]
    layers = warehouse.tables(
        entity.table(layer) for entity in entities for layer in LAYERS
    )
    expected_df = to_key_table(
        StoredKeys.of(warehouse.spark, layers).by_key()
    ).selectExpr(*columns)
    with bucketed_keys(warehouse, entities) as keys_df:
        assert_same_rows(
            rows_of(keys_df.selectExpr(*columns)),
            rows_of(expected_df),
            expected_df.columns,
        )


def get_write_modes(warehouse):
    return [write.mode for write in warehouse.key_folder(PERSON).history()]


def test_serialized_keys_do_not_collide(spark):
    strings = ["", " ", "1", "1:a", "a", "a ", " a"]
    keys = [
        (link, name, n, "person")
        for link in strings
        for name in [None, *strings]
        for n in (None, 1)
    ]
    df = spark.createDataFrame(
        keys, ["link_key", "country_name", "id_alliance", "entity"]
    )
    assert len(
        {row.key_text.partition(" ")[2] for row in with_serialized_key(df).collect()}
    ) == len(keys)


def test_bucketed_loads_match_unbucketed_loads_on_dirty_warehouse(
    spark, odd_dir, envelopes, tmp_path
):
    def build_and_load(name, buckets):
        warehouse = Warehouse.build(
            spark, str(tmp_path / name), read_tables(spark, odd_dir, *TRACKED_TABLES)
        )
        if buckets:
            warehouse.bucket_keys(buckets)
        for batch_df in (envelopes.filter("seq % 2 = 0"), envelopes):
            load.load_envelopes(Run(warehouse), batch_df, stages=LAYERS)
        return warehouse

    def assert_table_matches(name):
        columns = [column for column in TRACKED_TABLES[name] if column != "created_at"]
        assert_same_rows(
            rows_of(bucketed.read(name)), rows_of(unbucketed.read(name)), columns
        )

    unbucketed, bucketed = run_in_parallel(
        spark,
        lambda: build_and_load("plain", None),
        lambda: build_and_load("with keys", 3),
    )
    map_in_parallel(
        spark,
        assert_table_matches,
        [entity.table(layer) for entity in ENTITIES for layer in LAYERS],
    )
    assert_keys_match_layers(bucketed, ENTITIES)
    assert get_write_modes(bucketed) == ["replace", "append", "append"]
    assert not spark.sql("SHOW TABLES LIKE 'pagestrata_*'").collect()


@pytest.mark.parametrize(
    ("buckets", "shuffles", "parents_apart"), [(8, 1, False), (3, 2, True)]
)
def test_repeated_load_does_not_shuffle_stored_keys(
    warehouse, envelopes, monkeypatch, buckets, shuffles, parents_apart
):
    physical_plans = []
    original_compute = load.compute_plan
    original_link = load.link_to_parents

    def capture_physical_plan(plan_df, *args):
        physical_plans.append(plan_df._jdf.queryExecution().executedPlan().toString())
        return original_compute(plan_df, *args)

    monkeypatch.setattr(load, "compute_plan", capture_physical_plan)
    monkeypatch.setattr(
        load,
        "link_to_parents",
        lambda *args: replace(original_link(*args), shuffled=parents_apart),
    )
    warehouse.bucket_keys(buckets)
    for _ in range(2):
        plan_df = load.load_envelopes(Run(warehouse), envelopes, [PERSON], LAYERS)
    join_subtree = (
        physical_plans[1].partition("SortMergeJoin [key_text")[2].splitlines()[1:]
    )
    stored_side = "\n".join(
        line for line in join_subtree if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side
    assert physical_plans[1].count("Exchange hashpartitioning(key_text") == shuffles
    assert (
        not plan_df.isEmpty()
        and plan_df.filter("adds_raw OR adds_bronze OR adds_silver").isEmpty()
    )
    assert_keys_match_layers(warehouse, [PERSON])
    assert get_write_modes(warehouse) == ["replace", "append"]


def test_external_appends_sync_incrementally_and_other_changes_trigger_rebuild(
    spark, odd_dir, tmp_path
):
    layers = read_tables(spark, odd_dir, *map(PERSON.table, LAYERS))
    initial_tables = {name: df.filter("id % 5 != 0") for name, df in layers.items()}
    warehouse = Warehouse.build(spark, str(tmp_path), initial_tables)
    assert main(["bucket", "--warehouse", warehouse.root, "--buckets", "2"], spark) == 0
    for name, df in layers.items():
        warehouse.append(name, df.filter("id % 5 = 0"))
        assert_keys_match_layers(warehouse, [PERSON])
    assert get_write_modes(warehouse) == ["replace", "append", "append", "append"]
    warehouse.reset()
    assert_keys_match_layers(warehouse, [PERSON])
    assert get_write_modes(warehouse) == ["replace"]
    warehouse.bucket_keys(4)
    assert (
        get_write_modes(warehouse) == []
        and f"{warehouse.root}/keys/2" in warehouse.obsolete_paths()
    )
