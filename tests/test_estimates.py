"""Tests that compare approximate query results with exact values and held-out labels."""

from collections import Counter, defaultdict

import pytest

from pagestrata.entities import WEAPON
from pagestrata.operators import weapon_types
from pagestrata.operators.layers import preview_silver
from pagestrata.queries import fetching, reports
from pagestrata.queries.common_sql import FETCHES_CTE, ROUTED_CTE
from pagestrata.queries.loading_sql import WEAPONS_LOAD
from tests.expectations import assert_same_rows, rows_of, run_sql

PARAMETRIZE_FOLDERS = pytest.mark.parametrize(
    "folder", ["odd_dir", "larger_sample_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@PARAMETRIZE_FOLDERS
def test_approx_distinct_links_are_within_five_percent(spark, folder):
    exact = defaultdict(lambda: {"links": set(), "throttled_links": set()})
    day_expr = "strftime(timezone('UTC', produced_at), '%Y-%m-%d') AS day"
    for row in run_sql(
        f"WITH {ROUTED_CTE} SELECT entity, link_key, route, {day_expr} FROM routed",
        folder,
    ):
        for period in (row["day"], "all") if row["link_key"] else ():
            for column in ("links", "throttled_links")[: 1 + (row["route"] == "retry")]:
                exact[row["entity"], period][column].add(row["link_key"])
    estimates = rows_of(reports.approx_distinct_links(spark, folder))
    assert sorted((row["entity"], row["period"]) for row in estimates) == sorted(exact)
    for row in estimates:
        for column, links in exact[row["entity"], row["period"]].items():
            assert abs(row[column] - len(links)) <= 0.05 * len(links)


@PARAMETRIZE_FOLDERS
def test_approx_duration_percentiles_are_within_rank_tolerance(spark, folder):
    durations = defaultdict(list)
    query = f"""WITH {FETCHES_CTE}
        SELECT outcome, (epoch_us(decided_at) - min(epoch_us(ts))) / 1e6 AS seconds
        FROM fetches JOIN fetch_attempts USING (fetch_id, url) WHERE outcome <> 'pending'
        GROUP BY fetch_id, url, outcome, decided_at ORDER BY seconds"""
    for row in run_sql(query, folder):
        durations[row["outcome"]].append(row["seconds"])
    estimates = rows_of(fetching.approx_fetch_durations(spark, folder))
    assert {row["outcome"]: row["fetches"] for row in estimates} == {
        k: len(v) for k, v in durations.items()
    }
    for row in estimates:
        values = durations[row["outcome"]]
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == row[f"p{percentile}_seconds"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def test_predicted_types_beat_majority_class_baseline(spark, larger_sample_dir):
    predictions_df = reports.weapon_type_fill(spark, larger_sample_dir)
    rows = rows_of(predictions_df)
    assert_same_rows(
        rows, run_sql(WEAPONS_LOAD, larger_sample_dir), ["seq", "weapon_type"]
    )
    label_counts = Counter(row["weapon_type"] for row in rows if row["weapon_type"])
    accuracy = (
        sum(row["weapon_type"] == row["predicted_type"] for row in rows)
        / label_counts.total()
    )
    assert label_counts.total() >= 500
    assert accuracy >= max(label_counts.values()) / label_counts.total() + 0.3
    assert all(
        row["predicted_type"] in label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    assert weapon_types.held_out_accuracy(
        predictions_df
    ).first().accuracy == pytest.approx(accuracy)


@pytest.fixture
def suggest(table):
    def predict(*weapons):
        rows = [
            {
                "seq": seq,
                "entity": "weapon",
                "country_name": str(seq),
                "item_link": link,
            }
            | {"details": {"type": weapon_type, "weight": weight}}
            for seq, (link, weapon_type, weight) in enumerate(weapons)
        ]
        columns = ["full_name", "weapon_type", *weapon_types.MEASUREMENT_COLUMNS]
        predictions_df = weapon_types.predict_weapon_types(
            preview_silver(table("envelopes", rows), [WEAPON], columns)
        )
        return [
            (row.predicted_type, row.confidence)
            for row in sorted(predictions_df.collect())
        ]

    return predict


def test_own_label_does_not_leak_into_prediction(suggest):
    other_weapons = [
        ("/b", "Gun", "2,000 kg"),
        ("/c", "Rifle", "4 kg"),
        (None, "Rifle", None),
        ("/d", None, "4000 g"),
    ]
    baseline = suggest(("/a", "Gun", "2 t"), ("/a", "Gun", "odd"), *other_weapons)
    relabelled = suggest(("/a", "Tank", "2 t"), ("/a", "Rifle", "odd"), *other_weapons)
    assert baseline[:2] == relabelled[:2]
    assert (baseline[0][0], baseline[-1][0]) == ("Gun", "Rifle")


def test_prediction_is_null_without_training_data(suggest):
    predictions = suggest(("/a", "Gun", "2 t"), ("/b", None, None), ("/a", None, None))
    assert [predicted for predicted, _ in predictions] == [None, "Gun", "Gun"]
    assert [confidence for _, confidence in predictions] == [0, 0.25, 0.25]
