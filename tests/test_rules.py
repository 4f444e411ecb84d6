"""Tests for subtle business rules, using small synthetic inputs and hand-written expected results."""

from datetime import UTC, datetime

import pytest

from tests.expectations import QUERIES
from tests.odd_tables import write_tables

NOON = datetime(2019, 1, 15, 12, tzinfo=UTC)
PACT_ALLIANCE_ROWS = [{"id_alliance": 1, "alliance_name": "Pact"}]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, columns, **tables):
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path, tables)
        ).selectExpr(*columns.split(", "))
        return sorted(map(tuple, result_df.collect()))

    return run_query


def attempts(*rows):
    columns = ("fetch_id", "attempt", "status", "retry_after")
    return [
        dict(zip(columns, row, strict=False))
        | {"attempt_id": n, "url": "u", "ts": NOON}
        for n, row in enumerate(rows)
    ]


def envelopes(*rows):
    defaults = {"entity": "person", "section": " Pact ", "details": {}}
    return [defaults | {"seq": seq} | row for seq, row in enumerate(rows)]


def test_first_terminal_attempt_determines_fetch_outcome(run):
    attempt_rows = attempts(
        (1, 0, 404),
        (1, 1, 200),
        (2, 9, 429),
        (3, 10, None),
        (4, 0, 503),
        (4, 1, 302),
        (5, 0, 501),
    )
    assert run(
        "fetch_outcomes", "fetch_id, outcome, html, error", fetch_attempts=attempt_rows
    ) == [
        (1, "failed", None, "404 error for url: u"),
        (2, "pending", None, None),
        (3, "failed", None, "connection error for url: u"),
        (4, "ok", "", None),
        (5, "failed", None, "501 error for url: u"),
    ]


def test_only_valid_retry_after_on_429_overrides_capped_backoff(run):
    attempt_rows = attempts(
        (1, 9, 429, "1.5"),
        (1, 1, 503, "900"),
        (1, 0, 429, " 900 "),
        (1, 0, 429, "0"),
        (1, 10, 429, "5"),
        (1, 0, 429, "Sun, 15 Jan 2019 12:00:30 GMT"),
        (1, 0, 429, "Tue, 15 Jan 2019 11:00:00 GMT"),
    )
    assert run(
        "fetch_retry_delays",
        "attempt_id, delay_seconds, source",
        fetch_attempts=attempt_rows,
    ) == [
        (0, 120, "backoff"),
        (1, 4, "backoff"),
        (2, 900, "header"),
        (3, 0, "header"),
        (5, 30, "header"),
        (6, 0, "header"),
    ]


def test_unfinished_run_is_aborted_when_next_run_of_any_type_starts(run):
    events = [
        (1, "start", None),
        (2, "start", None),
        (2, "finish", "odd"),
        (3, "start", None),
        (4, "finish", "failed"),
    ]
    rows = [
        {
            "event_id": n,
            "run_id": run_id,
            "ts": NOON,
            "event_type": event_type,
            "status": status,
        }
        for n, (run_id, event_type, status) in enumerate(events)
    ]
    assert run(
        "run_log", "run_id, run_type, status, started_local", run_events=rows
    ) == [
        (run_id, "unknown", status, "2019-01-15 10:00:00")
        for run_id, status in enumerate(["aborted", "completed", "running"], 1)
    ]


def test_load_falls_back_to_name_match_but_backfill_only_when_link_is_null(run):
    countries = [
        {"id": 1, "id_alliance": 1, "country_name": "A"},
        {"id": 2, "id_alliance": 1, "link": "/b"},
    ]
    country_refs = [
        {"country_name": "A", "country_link": link}
        for link in ("/b", " /b", "/other", "", None)
    ]
    tables = {
        "alliances": PACT_ALLIANCE_ROWS,
        "raw_countries": countries,
        "envelopes": envelopes(*country_refs),
    }
    tables["raw_persons"] = [
        row | {"id": n, "id_alliance": 1, "payload": "{}"}
        for n, row in enumerate(country_refs)
    ]
    assert [row[1] for row in run("parent_resolve", "seq, country_id", **tables)] == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert [row[1] for row in run("backfill_parent", "id, country_id", **tables)] == [
        2,
        None,
        None,
        None,
        1,
    ]


def test_success_for_different_country_does_not_dequeue_entry(run):
    throttled = {"item_link": "/p", "details": None, "error": "429"}
    batch = envelopes(
        throttled | {"country_name": "A"},
        throttled | {"country_name": "B"},
        {"item_link": "/p", "country_name": "A"},
        throttled | {"item_link": None},
        throttled | {"item_link": ""},
    )
    assert run(
        "retry_queue_build",
        "first_seq, last_seq, link_key, country_name",
        envelopes=batch,
    ) == [(0, 1, "/p", "B"), (3, 3, "", None)]


def test_duplicate_queue_keys_dequeue_one_at_a_time_and_raw_id_conflict_blocks_insert(
    run,
):
    raw_rows = [
        {"id": n, "id_alliance": 1, "person_link": link, "payload": "{}"}
        for n, link in ((1, "/p"), (2, "/q"))
    ]
    queue_rows = [
        raw_rows[0] | {"id": n, "raw_id": raw_id}
        for n, raw_id in ((10, None), (11, 1), (12, 2), (13, 99))
    ]
    throttled = {"details": None, "error": "429"}
    item_p = {"item_link": "/p"}
    item_q = {"item_link": "/q"}
    tables = dict.fromkeys(
        ("raw_countries", "weapon_layers", "retry_countries", "retry_weapons"), []
    )
    tables |= {
        "alliances": PACT_ALLIANCE_ROWS,
        "raw_persons": raw_rows,
        "retry_persons": queue_rows,
    }
    batch = envelopes(
        item_p | throttled,
        item_q | throttled,
        item_p,
        item_p | throttled,
        item_q | throttled,
    )
    assert run(
        "stored_queue_load", "origin, ref, raw_id, last_seq", envelopes=batch, **tables
    ) == [("added", 4, 2, 4), ("stored", 12, 1, 3), ("stored", 13, 99, None)]
