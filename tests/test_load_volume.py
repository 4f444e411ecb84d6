"""Tests for how much data a load shuffles and writes. All rows are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pagestrata.entities import LAYERS, PERSON
from pagestrata.operators import joins, layers, ordering, retry_queue
from pagestrata.operators.routing import route_envelopes
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.runs import Run
from pagestrata.sources.document_files import cut_files


def person(seq, link, **outcome):
    entry = {
        "seq": seq,
        "entity": "person",
        "section": "Pact",
        "country_name": "Ona",
        "item_link": link,
    }
    return entry | (outcome or {"details": {"name": f"Name {seq}"}})


@pytest.fixture
def computed(monkeypatch):
    """Capture the intermediate DataFrames written to Parquet during a test, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (
            dfs_by_path.update({path: self._df}),
            original_write(self, path),
        ),
    )
    return dfs_by_path


def get_compression_codecs(directory):
    footers = (
        pq.read_metadata(path)
        for path in Path(str(directory).removeprefix("file://")).rglob("*.parquet")
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_repeated_load_shuffles_details_only_for_new_keys(warehouse, table):
    initial_rows = [person(1, "/a"), person(2, "/b", error="429"), person(3, "/b")]
    load_envelopes(Run(warehouse), table("envelopes", initial_rows), [PERSON], LAYERS)
    second_batch_df = table(
        "envelopes", [*initial_rows, person(4, "/c"), person(4, "/c"), person(5, "/c")]
    )
    plan_df = load_envelopes(Run(warehouse), second_batch_df, [PERSON], LAYERS)
    rows = plan_df.select("link_key", "loaded.seq", "loaded.details.name").collect()
    assert sorted(map(tuple, rows)) == [
        ("/a", 1, None),
        ("/b", 3, None),
        ("/c", 4, "Name 4"),
    ]
    names = [row.full_name for row in warehouse.read("silver_persons").collect()]
    assert sorted(names) == ["Name 1", "Name 3", "Name 4"]


@pytest.mark.parametrize("cells", [1, 1 << 21])
def test_bitmap_prefilter_has_no_false_negatives_or_duplicates(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(joins, "SIEVE_CELLS", cells)
    lookup_ids = [None, -(2**63), -65, 1, 1, 64, 2**27 + 2, 2**63 - 1]
    df = spark.createDataFrame([(n,) for n in {*lookup_ids, 2, 3, 65}], "id BIGINT")
    filtered_df = joins.bitmap_prefilter(
        df, spark.createDataFrame([(n,) for n in lookup_ids], "id BIGINT"), "id"
    )
    ids = [row.id for row in filtered_df.collect()]
    assert len(ids) == len(set(ids)) and set(lookup_ids) <= set(ids) and 3 not in ids
    assert cells == 1 or set(ids) == set(lookup_ids)


def test_layers_and_queues_use_zstd_compression(warehouse, table):
    for name in ("raw_persons", "retry_persons"):
        warehouse.append(name, table(name, [{"id": 1, "payload": "{}"}]))
    assert get_compression_codecs(warehouse.root) == {"ZSTD"}


def test_raw_load_materializes_only_first_envelope_details_with_zstd(
    spark, warehouse, table, computed
):
    envelopes_df = table(
        "envelopes", [person(1, "/a"), person(2, "/b", error="429"), person(3, "/b")]
    )
    load_envelopes(Run(warehouse), envelopes_df, [PERSON], ["raw"])
    plan_dfs = {
        path: spark.read.parquet(path)
        for path, df in computed.items()
        if "loaded" in df.columns
    }
    detail_counts = {
        path: df.filter("loaded.details IS NOT NULL").count()
        for path, df in plan_dfs.items()
    }
    assert [
        (count, get_compression_codecs(path))
        for path, count in detail_counts.items()
        if count
    ] == [(1, {"ZSTD"})]


@pytest.mark.parametrize("cells", [1, 1 << 21])
def test_never_throttled_keys_are_filtered_before_shuffle(
    spark, table, monkeypatch, cells
):
    monkeypatch.setattr(joins, "SIEVE_CELLS", cells)
    rows = [person(n, f"/{n}", error="429") for n in range(60)] + [
        person(n, f"/{n}") for n in range(60, 200)
    ]
    events_df = retry_queue.build_queue_events(
        route_envelopes(table("envelopes", rows)).selectExpr("*", "seq AS id")
    )
    throttle_df = retry_queue.build_throttle_events(events_df, 200)
    assert not re.search(
        "LeftSemi|SortMergeJoin",
        throttle_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sorted(row.link_key for row in throttle_df.collect()) == sorted(
        f"/{n}" for n in range(60)
    )


def test_document_records_are_materialized_with_zstd(spark, tmp_path, computed):
    (tmp_path / "persons.json").write_text('{"Pact": [{"error": "a"}, {"error": "b"}]}')
    assert cut_files(spark, str(tmp_path))[0].count() == 2
    assert [
        get_compression_codecs(path)
        for path, df in computed.items()
        if "text" in df.columns
    ] == [{"ZSTD"}]


def test_sort_partition_count_scales_with_batch_size(
    warehouse, table, computed, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_ENVELOPES_PER_TASK", 4)
    run = Run(warehouse)
    envelopes_df = table("envelopes", [person(300 * n, f"/{n}") for n in range(44)] * 2)
    load_envelopes(run, envelopes_df, [PERSON], LAYERS)
    physical_plan = (
        list(computed.values())[-1]._jdf.queryExecution().executedPlan().toString()
    )
    assert re.findall(r"hashpartitioning\(stretch\S+ (\d+)", physical_plan) == ["11"]
    assert [run.changes(PERSON.table(layer)).inserted for layer in LAYERS] == [
        44,
        44,
        44,
    ]


@pytest.mark.parametrize("hot_rows", [0, 200])
def test_replay_splits_by_id_range_only_for_skewed_keys(table, monkeypatch, hot_rows):
    rows = [
        person(n, f"/{n % 40}", **({"error": "429"} if n % 3 else {}))
        for n in range(160)
    ]
    rows += [
        person(200 + n, "/hot", **({"error": "429"} if n % 5 else {}))
        for n in range(hot_rows)
    ]
    envelopes_df = route_envelopes(table("envelopes", rows + rows[:9]))
    events_df = retry_queue.build_queue_events(
        envelopes_df.selectExpr("*", "seq AS id")
    )
    expected = sorted(retry_queue.replay(events_df, 400).collect())
    monkeypatch.setattr(ordering, "SLICE_BITS", 5)
    replayed_df = retry_queue.replay(events_df, 400)
    physical_plan = replayed_df._jdf.queryExecution().executedPlan().toString()
    assert ("id_slice" in physical_plan) == bool(hot_rows)
    assert (
        hot_rows
        or len(re.findall(r"Exchange hashpartitioning\((?!_cell)", physical_plan)) <= 1
    )
    assert sorted(replayed_df.collect()) == expected
