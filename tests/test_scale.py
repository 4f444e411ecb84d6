"""Tests for physical plans and for large-input and skew code paths, triggered by lowering thresholds."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from pagestrata.entities import LAYERS
from pagestrata.operators import (
    aliases,
    extraction,
    ids,
    joins,
    ordering,
    parents,
    stored_keys,
)
from pagestrata.operators.joins import lookup_join
from pagestrata.plans import load
from pagestrata.plans.runs import Run
from pagestrata.queries import (
    fetching,
    listings,
    loading,
    logs,
    pages,
    reports,
    retries,
)
from pagestrata.session import run_in_parallel
from pagestrata.sources.inputs import read_table
from pagestrata.sources.warehouse import Warehouse
from tests.expectations import assert_same_rows, expected_results, rows_of
from tests.odd_tables import EdgeCaseRowGenerator, write_tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_query_matches_expected(spark, query, input_dir):
    result_df = query(spark, input_dir)
    rows = rows_of(result_df)
    for expected in expected_results(query.__name__, input_dir):
        assert_same_rows(rows, expected, result_df.columns)
    return result_df


@pytest.fixture
def own_session(spark):
    """Return an isolated SparkSession whose configuration a test can safely change."""
    return spark.newSession()


def test_lookup_join_allows_aqe_skew_join_optimization(own_session):
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "shuffle.partitions": "32",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
    }.items():
        own_session.conf.set(f"spark.sql.{name}", value)
    skewed_df = own_session.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = (
        joined_df.groupBy("key")
        .sum("id", "count")
        .filter("key < 2 OR `sum(count)` != 1")
    )
    assert sorted((row[0], row[2]) for row in totals_df.collect()) == [
        (0, 30_000**2),
        (1, 1),
    ]
    assert "skew=true" in get_physical_plan(totals_df)


def test_row_numbers_are_consecutive_across_partitions(own_session):
    own_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = own_session.range(2_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, string(hash(id) % 7)) AS name"
    )
    numbered_df = ordering.with_row_number(df, ["name", "id"])
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(
        numbered_df.collect(), key=lambda row: (row.name or "", row.id)
    )
    assert [row.position for row in sorted_rows] == list(range(1, 2_001))


def test_previous_value_is_forward_filled_across_slices(spark):
    rng = random.Random(5)
    seqs = sorted({rng.randrange(-(2**bits), 2**bits) for bits in (4, 20, 40, 63) * 40})
    rows = [
        (rng.choice(["hot", "hot", "", None]), n, rng.choice([n, None, None]))
        for n in seqs
    ]
    last_value_by_key, expected = {}, {}
    for key, seq, value in rows:
        expected[seq] = last_value_by_key.get(key)
        last_value_by_key |= {} if value is None else {key: value}
    df = spark.createDataFrame(rows, "key STRING, seq BIGINT, value BIGINT")
    result_df = ordering.with_previous_value(
        df, ["key"], "seq", "value", seqs[-1] - seqs[0] + 1
    )
    assert sorted((row.seq, row.previous) for row in result_df.collect()) == sorted(
        expected.items()
    )


def test_queue_replay_with_small_slices_and_renumbered_ids(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_BITS", 5)
    monkeypatch.setattr(ids, "AFFORDABLE_SPAN", 0)
    monkeypatch.setattr(ids, "AFFORDABLE_IDS_PER_ROW", 1)
    assert_query_matches_expected(spark, retries.retry_queue_build, odd_dir)


def test_prefiltering_stored_keys_does_not_change_incremental_load(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(stored_keys, "NARROWING_MINIMUM_BYTES", 0)
    monkeypatch.setattr(stored_keys, "NARROWING_BYTES_PER_ENVELOPE", 0)
    assert_query_matches_expected(spark, loading.persons_incremental_load, odd_dir)


def test_parents_above_broadcast_threshold_give_same_load_plans_without_shuffling_details(
    spark, own_session, odd_dir, tmp_path, monkeypatch
):
    # High enough to broadcast the alliances, but not the country name/link variants.
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1800")
    explain_outputs = []
    compute_plan = load.compute_plan

    def compute_plan_spy(plan, *args):
        if plan.sparkSession is own_session:
            explain_outputs.append(
                spark._jvm.PythonSQLUtils.explainString(
                    plan._jdf.queryExecution(), "formatted"
                )
            )
        return compute_plan(plan, *args)

    def load_two_batches(session, warehouse_name):
        run = Run(Warehouse.open(session, str(tmp_path / warehouse_name)))
        batches = (
            read_table(session, odd_dir, "envelopes").filter(f"pmod(seq, 2) = {n}")
            for n in (0, 1)
        )
        plans = (load.load_envelopes(run, batch, stages=LAYERS) for batch in batches)
        return [
            sorted(map(str, plan.select(sorted(plan.columns)).collect()))
            for plan in plans
        ]

    monkeypatch.setattr(load, "compute_plan", compute_plan_spy)
    expected, actual = run_in_parallel(
        spark,
        lambda: load_two_batches(spark, "few"),
        lambda: load_two_batches(own_session, "many"),
    )
    assert actual == expected and all(actual) and len(explain_outputs) == 2
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "".join(explain_outputs))
    assert any("role#" in columns for columns in shuffle_inputs)
    assert not any("details#" in columns for columns in shuffle_inputs)


def test_limit_above_top_k_threshold(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 5)
    assert_query_matches_expected(spark, logs.latest_runs, odd_dir)


def test_stub_selection_with_skewed_name_and_long_chain(spark, monkeypatch):
    monkeypatch.setattr(parents, "SEQUENTIAL_LIMIT", 150)
    chain = [(n, "A", f"name {n // 2}", f"link {(n + 1) // 2}") for n in range(400)]
    star = [(1_000 + n, "A", "hot", f"other {n}" if n else None) for n in range(400)]
    candidates_df = spark.createDataFrame(
        chain + star, "id BIGINT, alliance STRING, name STRING, link STRING"
    )
    stubs_df = parents.select_stub_parents(candidates_df, candidates_df.limit(0))
    assert sorted(row.id for row in stubs_df.collect()) == [*range(0, 400, 2), 1_000]


def test_stub_selection_resolves_many_disjoint_chains_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(parents, "SEQUENTIAL_LIMIT", 60)
    rows = [
        (100 * n + chain, "A", f"{chain} {n // 2}", f"{chain} {(n + 1) // 2}")
        for chain in range(100)
        for n in range(30)
    ]
    candidates_df = spark.createDataFrame(
        rows, "id BIGINT, alliance STRING, name STRING, link STRING"
    )
    stubs_df = parents.select_stub_parents(candidates_df, candidates_df.limit(0))
    assert sorted(row.id for row in stubs_df.collect()) == [
        n for n in range(3_000) if n // 100 % 2 == 0
    ]
    written_tables = {file.rsplit("/", 1)[0] for file in stubs_df.inputFiles()}
    assert len(written_tables) == 2


def test_stub_selection_when_pointer_jumping_cannot_resolve_chain(spark, monkeypatch):
    monkeypatch.setattr(parents, "SEQUENTIAL_LIMIT", 150)
    rows = [(n, "A", f"name {n // 3}", f"link {(n + 1) // 3}") for n in range(300)]
    used_keys, expected = set(), []
    for row_id, _, *keys in rows:
        if used_keys.isdisjoint(keys):
            used_keys.update(keys)
            expected.append(row_id)
    candidates_df = spark.createDataFrame(
        rows, "id BIGINT, alliance STRING, name STRING, link STRING"
    )
    assert (
        sorted(
            row.id
            for row in parents.select_stub_parents(
                candidates_df, candidates_df.limit(0)
            ).collect()
        )
        == expected
    )


def test_connected_components_of_long_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(aliases, "LOCAL_EDGE_LIMIT", 100)
    edges = (
        [("A", n, n + 1) for n in range(400)]
        + [("A", -1, -n) for n in range(2, 400)]
        + [("B", 900, 901)]
    )
    labels_df = aliases.label_connected_components(
        spark.createDataFrame(edges, "alliance STRING, a BIGINT, b BIGINT")
    )
    components = {}
    for node, label in sorted(labels_df.collect()):
        components.setdefault(label, []).append(node)
    assert list(components.values()) == [
        list(range(-399, 0)),
        list(range(401)),
        [900, 901],
    ]


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write edge-case tables with extra envelopes whose shared country names and links form one long chain."""
    generator = EdgeCaseRowGenerator(2)
    base_envelope = {"entity": "person", "section": "Chain", "details": {}}
    chain = [
        base_envelope
        | {
            "seq": 2_000 + n,
            "country_name": f"n{n // 2}",
            "country_link": f"/{(n + 1) // 2}",
            "item_link": f"/{n}",
        }
        for n in range(120)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        generator.tables() | {"envelopes": generator.envelopes(60) + chain},
    )


@pytest.mark.parametrize(
    "query", [loading.parent_stubs, reports.country_alias_groups, loading.persons_load]
)
def test_queries_match_expected_with_low_per_task_limits(
    spark, chain_dir, monkeypatch, query
):
    monkeypatch.setattr(parents, "SEQUENTIAL_LIMIT", 70)
    monkeypatch.setattr(aliases, "LOCAL_EDGE_LIMIT", 30)
    assert_query_matches_expected(spark, query, chain_dir)


@pytest.mark.parametrize(
    "query",
    [
        listings.child_envelopes,
        listings.country_envelopes,
        listings.child_listing,
        pages.field_completeness,
        pages.label_drift,
        pages.person_page_changes,
        pages.index_sections,
    ],
)
def test_html_is_not_shuffled_and_saturated_prefilter_preserves_results(
    own_session, odd_dir, monkeypatch, query
):
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "SIEVE_CELLS", 1)
    monkeypatch.setattr(extraction, "ITEMS_PER_SLICE", 2)
    computed_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (computed_dfs.append(self._df), write_parquet(self, path)),
    )
    computed_dfs.append(assert_query_matches_expected(own_session, query, odd_dir))
    explain = own_session._jvm.PythonSQLUtils.explainString
    plans = "".join(
        explain(df._jdf.queryExecution(), "formatted") for df in computed_dfs
    )
    shuffle_inputs = re.findall(r"Exchange\nInput.*", plans)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "html" in columns
    ]


def test_extraction_pushes_down_filter_and_parses_pages_once(spark, odd_dir):
    plan = get_physical_plan(pages.person_details(spark, odd_dir))
    assert "EqualTo(kind,person)" in plan and "fetched_at" not in plan
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_fetch_durations_query_prunes_html_column(spark, odd_dir):
    assert "html" not in get_physical_plan(
        fetching.approx_fetch_durations(spark, odd_dir)
    )
