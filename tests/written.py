"""Assertions on each query's written output, given its input tables and the rows it returned."""

import json
from collections import Counter

import pyarrow.parquet as pq

from pagestrata.sources.warehouse import Warehouse
from tests.expectations import assert_same_rows
from tests.model import merging
from tests.model.basics import (
    LINK_COLUMNS,
    PLURALS,
    STAGES,
    clean,
    parse_json_object,
    last_by_key,
    first_by_key,
    get_entity_link,
    link_to_slug,
)

PERSON_TABLES = ("raw_persons", "bronze_persons", "silver_persons", "retry_persons")


class QueryOutput:
    """Reader for the files and warehouse tables in a query's output folder."""

    def __init__(self, spark, folder):
        self.folder = folder
        self._warehouse = Warehouse(spark, f"{folder}/warehouse")

    def file_rows(self, name):
        return pq.read_table(self.folder / name).to_pylist()

    def table(self, name):
        return [
            row
            for path in self._warehouse.folder(name).data_paths()
            for row in pq.read_table(path).to_pylist()
        ]

    def streamed(self, name, *key):
        """Return the latest row per key, by batch number, from a streaming output table."""
        versions = sorted(
            self.file_rows(f"stream/{name}"), key=lambda row: row["batch_no"]
        )
        return list(
            last_by_key(
                versions, lambda row: tuple(row[column] for column in key)
            ).values()
        )

    def assert_holds(self, name, expected, free=()):
        """Assert that the table matches ``expected`` on shared columns, except ``legacy_alliance`` and ``free``."""
        actual = self.table(name)
        assert len(actual) == len(expected) > 0
        columns = actual[0].keys() & expected[0].keys() - {"legacy_alliance", *free}
        assert_same_rows(actual, expected, sorted(columns))


def _index_rows_by_id(rows, table):
    return {row["id"]: row for row in rows if row.get("table_name", table) == table}


def _make_update_check(*tables):
    """Build a check that the returned rows were applied as updates and nothing else changed."""

    def check(output, data, rows):
        for table in tables:
            output.assert_holds(
                table,
                [
                    row | _index_rows_by_id(rows, table).get(row["id"], {})
                    for row in data[table]
                ],
            )

    return check


def _make_remaining_rows_check(*tables, free=()):
    """Build a check that only the returned rows remain in each table, with their updated values."""

    def check(output, data, rows):
        for table in tables:
            remaining_by_id = _index_rows_by_id(
                [row for row in rows if row.get("kept", True)], table
            )
            expected = [
                row | remaining_by_id[row["id"]]
                for row in data[table]
                if row["id"] in remaining_by_id
            ]
            output.assert_holds(table, expected, free)

    return check


def _make_delete_check(*tables):
    """Build a check that exactly the returned rows were deleted."""

    def check(output, data, rows):
        for table in tables:
            output.assert_holds(
                table,
                [
                    row
                    for row in data[table]
                    if row["id"] not in _index_rows_by_id(rows, table)
                ],
            )

    return check


def _make_merge_check(plural):
    """Build a check that existing rows are unchanged and each key flagged as inserted adds one row with a new ID."""

    def check(output, data, rows):
        for layer in ("raw", "bronze", "silver"):
            existing, actual = data[f"{layer}_{plural}"], output.table(
                f"{layer}_{plural}"
            )
            assert len({row["id"] for row in actual}) == len(actual)
            assert_same_rows(
                [row for row in actual if not row["origin"]],
                existing,
                sorted(actual[0].keys() & existing[0].keys()),
            )
            assert sum(row["origin"] == "load" for row in actual) == sum(
                row[f"{layer}_inserted"] for row in rows
            )

    return check


def _make_queue_drain_check(table):
    """Build a check that failed retries stay queued, with only their error, retry count and timestamp updated."""

    def check(output, data, rows):
        failed_retries = [
            {name: row[name] for name in ("id", "retry_count", "last_error")}
            for row in rows
            if not row["succeeded"]
        ]
        _make_remaining_rows_check(table, free=["updated_at"])(
            output, data, failed_retries
        )

    return check


def _assert_layer_integrity(output):
    """Assert unique IDs and keys per layer, valid foreign keys, and that rows share their upstream rows' key."""
    valid_alliance_ids = {
        None,
        *(row["id_alliance"] for row in output.table("alliances")),
    }
    valid_country_ids = {None, *_index_rows_by_id(output.table("raw_countries"), None)}
    for entity, plural in PLURALS.items():
        upstream_keys = {}
        for layer in ("raw", "bronze", "silver"):
            rows = output.table(f"{layer}_{plural}")
            keys = {
                r["id"]: (
                    r["id_alliance"],
                    r["country_name"],
                    r[LINK_COLUMNS[entity]] or "",
                )
                for r in rows
            }
            assert len(set(keys.values())) == len(rows)
            for row in rows:
                assert (
                    row["id_alliance"] in valid_alliance_ids
                    and row.get("country_id") in valid_country_ids
                )
                assert all(
                    upstream[row[column]] == keys[row["id"]]
                    for column, upstream in upstream_keys.items()
                )
            upstream_keys[f"{layer}_id"] = keys
        assert {
            row["raw_id"] for row in output.table(f"retry_{plural}")
        } <= upstream_keys["raw_id"].keys()


def _envelope_key(envelope):
    return (
        clean(envelope["section"]),
        envelope["country_name"],
        get_entity_link(envelope) or "",
    )


def _make_load_check(*entities, layers=("raw", "bronze", "silver")):
    """Build a check that each of ``layers`` loaded its first eligible envelope per key and other layers loaded none."""

    def check(output, data, rows):
        _assert_layer_integrity(output)
        for entity in entities:
            envelopes = [row for row in data["envelopes"] if row["entity"] == entity]
            loaded = [row for row in envelopes if row["details"] is not None]
            accepted = [
                row
                for row in envelopes
                if row["details"] is not None or "429" in (row["error"] or "")
            ]
            for layer, eligible in (
                ("raw", accepted),
                ("bronze", loaded),
                ("silver", loaded),
            ):
                actual = [
                    row
                    for row in output.table(f"{layer}_{PLURALS[entity]}")
                    if row["origin"] == "load"
                ]
                deduplicated = first_by_key(eligible, _envelope_key).values()
                assert_same_rows(
                    actual, deduplicated if layer in layers else [], ["seq"]
                )

    return check


def _make_job_run_check(entity):
    """Build a check that silver matches the returned rows and the run log counts at least three inserts per row."""

    def check(output, data, rows):
        _assert_layer_integrity(output)
        output.assert_holds(f"silver_{PLURALS[entity]}", rows)
        run_log = output.table("run_log")
        assert {row["status"] for row in run_log} == {"completed"}
        assert sum(row["inserted_rows"] for row in run_log) >= 3 * len(rows)

    return check


def _make_unreadable_report_check(stage):
    def check(output, data, rows):
        files = [file for file in data["saved_files"] if file["stage"] == stage]
        unreadable = [
            file
            for file in files
            if not parse_json_object(file["body"]) and file["body"].strip() != "{}"
        ]
        assert_same_rows(
            output.file_rows("unreadable_files"), unreadable, ["file_id", "entity"]
        )

    return check


def _make_streaming_check(table, *key):
    """Build a check that multiple micro-batches committed and the table's current rows match the returned rows."""

    def check(output, data, rows):
        assert len(list((output.folder / "stream/progress/commits").glob("[0-9]*"))) > 1
        current_rows = [
            row for row in output.streamed(table, *key) if row.get("queued", True)
        ]
        assert_same_rows(current_rows, rows, list(rows[0]))

    return check


backfill_parent = _make_update_check("raw_persons")
backfill_lineage = _make_update_check("bronze_persons", "silver_persons")
backfill_queue_ids = _make_update_check("retry_persons")
delete_alliance_references = _make_update_check(*PERSON_TABLES)
legacy_queue_rekey = _make_remaining_rows_check("retry_persons")
purge_orphans = _make_remaining_rows_check("bronze_persons", "silver_persons")
warehouse_repair_job = _make_remaining_rows_check(
    "raw_persons", "bronze_persons", "retry_persons", free=["country_id"]
)
dedup_layers = _make_delete_check("raw_countries", *PERSON_TABLES)
cascade_delete_persons = _make_delete_check(*PERSON_TABLES)
countries_incremental_load, persons_incremental_load, weapons_incremental_load = map(
    _make_merge_check, PLURALS.values()
)
bucketed_incremental_load = persons_incremental_load
countries_load, persons_load, weapons_load = map(_make_load_check, PLURALS)
bronze_country_rows, bronze_person_rows, bronze_weapon_rows = (
    _make_load_check(entity, layers=("raw", "bronze")) for entity in PLURALS
)
raw_layer_rows = retry_queue_build = _make_load_check(*PLURALS, layers=("raw",))
load_change_counts = interrupted_load_resume = _make_load_check(*PLURALS)
countries_job, persons_job, weapons_job = map(_make_job_run_check, PLURALS)
retry_drain_job = _make_queue_drain_check("retry_persons")
weapons_retry_drain_job = _make_queue_drain_check("retry_weapons")
saved_listing_scan = _make_unreadable_report_check("listing")
saved_envelope_scan = _make_unreadable_report_check("details")
countries_refresh_job = page_folder_job = countries_job
stream_fetch_outcomes = _make_streaming_check("table", "fetch_id", "url")
stream_person_records = _make_streaming_check("table", "url")
stream_throttle_hours = _make_streaming_check("table", "hour_start")
stream_run_log = _make_streaming_check("run_log", "run_id")
stream_retry_queue = _make_streaming_check(
    "queues", "entity", "alliance", "link_key", "slot_name"
)


def all_entities_repair_job(output, data, rows):
    _make_remaining_rows_check(
        "raw_persons", "raw_weapons", "retry_weapons", free=["country_id"]
    )(output, data, rows)
    violated_rules = {row["rule"] for row in output.table("violations")}
    assert {"dangling_country_id", "missing_payload"} <= violated_rules
    assert not violated_rules & {
        "duplicate_key",
        "missing_raw_id",
        "dangling_bronze_id",
    }


def countries_retry_drain_job(output, data, rows):
    _make_queue_drain_check("retry_countries")(output, data, rows)
    pages = output.file_rows("page_store/site_pages.parquet")
    assert len({page["page_id"] for page in pages}) == len(data["site_pages"]) + sum(
        row["source"] == "fetch" for row in rows
    )


def stored_queue_load(output, data, rows):
    for entity, plural in PLURALS.items():
        queue = sorted(output.table(f"retry_{plural}"), key=lambda row: row["id"])
        entity_rows = [row for row in rows if row["entity"] == entity]
        added_seqs = sorted(
            row["ref"] for row in entity_rows if row["origin"] == "added"
        )
        assert [row["first_seq"] for row in queue] == [None] * (
            len(entity_rows) - len(added_seqs)
        ) + added_seqs
        existing_by_id = _index_rows_by_id(data[f"retry_{plural}"], None)
        for row in (row for row in queue if row["first_seq"] is None):
            unchanged_columns = (
                ["id", "created_at", "retry_count"]
                if row["last_seq"] is not None
                else list(existing_by_id[row["id"]])
            )
            assert_same_rows([row], [existing_by_id[row["id"]]], unchanged_columns)


def seed_parents(output, data, rows):
    assert_same_rows(
        output.table("raw_countries"),
        data["raw_countries"] + rows,
        ["id_alliance", "country_name", "link", "payload"],
    )


def envelope_routes(output, data, rows):
    assert_same_rows(
        output.file_rows("rejects"),
        [row for row in rows if row["route"] == "reject"],
        ["seq", "error"],
    )


def page_lookup(output, data, rows):
    missing_urls = {row["url"] for row in rows if row["source"] == "missing"}
    assert sorted(row["url"] for row in output.file_rows("to_fetch")) == sorted(
        missing_urls
    )


def fetch_worklist(output, data, rows):
    assert_same_rows(output.file_rows("worklist"), rows, list(rows[0]))


def page_store_refresh(output, data, rows):
    pages = output.file_rows("page_store/site_pages.parquet")
    assert len({page["page_id"] for page in pages}) == len(pages)
    latest_by_url = last_by_key(
        sorted(pages, key=lambda page: page["page_id"]), lambda page: page["url"]
    )
    assert_same_rows(latest_by_url.values(), rows, ["url", "html"])


def country_cache_fill_job(output, data, rows):
    pages = {
        page["page_id"]: page
        for page in output.file_rows("page_store/site_pages.parquet")
    }
    existing_pages = [pages.pop(page["page_id"]) for page in data["site_pages"]]
    assert_same_rows(
        existing_pages, data["site_pages"], ["page_id", "kind", "url", "html"]
    )
    fetched_slugs = {row["slug"] for row in rows if row["state"] == "fetched"}
    assert {link_to_slug(page["url"]) for page in pages.values()} == fetched_slugs
    (log_entry,), state_counts = output.table("cache_log"), Counter(
        row["state"] for row in rows
    )
    assert log_entry["total"] == len(rows)
    assert (log_entry["cached"], log_entry["fetched"]) == (
        state_counts["cached"],
        state_counts["fetched"],
    )


def page_folder_scan(output, data, rows):
    country_pages = [page for page in data["site_pages"] if page["kind"] == "country"]
    latest_by_slug = last_by_key(country_pages, lambda page: link_to_slug(page["url"]))
    files = [
        file for file in output.folder.rglob("*.html") if file.parent.name != "_slugs"
    ]
    assert sorted(file.read_bytes() for file in files) == sorted(
        p["html"].encode() for p in latest_by_slug.values()
    )
    for file in (file for file in files if not file.name.startswith("~")):
        assert file.read_bytes() == latest_by_slug[file.stem]["html"].encode()


partitioned_page_lookup = page_lookup
nested_page_folder_scan = page_folder_scan
page_store_forced_refresh = page_store_merge = page_store_refresh
country_cache_forced_refresh = country_cache_fill_job


def alliance_extend(output, data, rows):
    output.assert_holds("alliances", rows)
    assert all(row in output.table("alliances") for row in data["alliances"])


def parent_stubs(output, data, rows):
    stubs = [
        {"country_name": row["stub_name"], "link": row["stub_link"]}
        for row in rows
        if row["created"]
    ]
    assert_same_rows(
        output.table("raw_countries"),
        data["raw_countries"] + stubs,
        ["country_name", "link"],
    )


def retry_queue_remove(output, data, rows):
    _make_delete_check("retry_persons")(
        output, data, [row for row in rows if row["removed_by"]]
    )


def retry_queue_upsert(output, data, rows):
    output.assert_holds("retry_persons", rows)
    existing_rows = [
        row for row in output.table("retry_persons") if row["first_seq"] is None
    ]
    assert_same_rows(
        existing_rows, data["retry_persons"], ["id", "created_at", "retry_count"]
    )


def coverage_log_rebuild(output, data, rows):
    output.assert_holds("cache_log", [row | {"id": row["log_id"]} for row in rows])


def warehouse_create(output, data, rows):
    for table in ("alliances", "raw_countries", *PERSON_TABLES):
        output.assert_holds(table, data[table])


def warehouse_reset(output, data, rows):
    assert [row["table_name"] for row in rows if output.table(row["table_name"])] == [
        "run_log"
    ]


def child_listing(output, data, rows):
    saved_records = [
        json.loads(line)
        for file in output.folder.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert_same_rows(
        saved_records,
        rows,
        ["entity", "section", "country_name", "country_link", "item_name", "item_link"],
    )


def enforced_keys_job(output, data, rows):
    for table in {row["table_name"] for row in rows if row["accepted"]}:
        results_by_id = _index_rows_by_id(rows, table)
        output.assert_holds(
            table, [row for row in data[table] if results_by_id[row["id"]]["accepted"]]
        )
    rejected = [row for row in rows if not row["accepted"]]
    assert_same_rows(
        output.table("refused_rows"), rejected, ["table_name", "id", "reason"]
    )


def large_document_job(output, data, rows):
    documents = {
        file.name: json.loads(file.read_bytes())
        for file in (output.folder / "documents").iterdir()
    }
    assert documents.keys() == {f"{plural}.json" for plural in PLURALS.values()}
    assert sum(
        len(records) for document in documents.values() for records in document.values()
    ) == len(rows)
    assert_same_rows(
        output.table("rejects"),
        [row for row in rows if row["route"] == "reject"],
        ["error"],
    )


def only_new_replay_job(output, data, rows):
    assert output.file_rows("differences") == []
    run_log = sorted(output.table("run_log"), key=lambda row: row["id"])
    assert [row["run_type"] for row in run_log if row["status"] == "completed"] == [
        *PLURALS.values()
    ] * 3
    assert {(row["run_no"], row["recovered"]) for row in rows} >= {
        (1, False),
        (1, True),
        (2, False),
    }


def recovered_country_children_job(output, data, rows):
    assert {row["queue_id"] for row in rows}.isdisjoint(
        row["id"] for row in output.table("retry_countries")
    )
    for layer in ("raw", "silver"):
        child_rows = output.table(f"{layer}_persons") + output.table(f"{layer}_weapons")
        inserted_count = sum(row["origin"] == "load" for row in child_rows)
        assert inserted_count == sum(row[f"{layer}_inserted"] for row in rows) > 0


def small_retry_batch_job(output, data, rows):
    pending_retries = [
        row | {"succeeded": False} for row in data["retry_persons"][len(rows) :]
    ]
    retry_drain_job(output, data, rows + pending_retries)
    attempts = output.file_rows("page_store/fetch_attempts.parquet")
    assert {row["attempt_id"] for row in attempts} == {
        row["attempt_id"] for row in data["fetch_attempts"]
    }
    assert len({(row["url"], row["bucket"]) for row in attempts}) == len(
        {row["url"] for row in attempts}
    )


def repair_then_load_job(output, data, rows):
    for entity, plural in PLURALS.items():
        for layer in ("raw", "bronze", "silver"):
            actual = output.table(f"{layer}_{plural}")
            assert len({row["id"] for row in actual}) == len(actual)
            inserted = [
                row | {"link_key": row[LINK_COLUMNS[entity]] or ""}
                for row in actual
                if row["origin"] == "load"
            ]
            expected = [
                row
                for row in rows
                if row["entity"] == entity and row[f"{layer}_inserted"]
            ]
            assert_same_rows(inserted, expected, ["country_name", "link_key"])


def enforced_load_job(output, data, rows):
    repair_then_load_job(output, data, rows)
    table_names = [
        "alliances",
        *(f"{stage}_{plural}" for stage in STAGES for plural in PLURALS.values()),
    ]
    validation_results = merging.enforced_keys_job(
        {name: output.table(name) for name in table_names}
    )
    assert {row["reason"] for row in validation_results} == {None}
    assert output.table("refused_rows")


def all_entities_job(output, data, rows):
    _assert_layer_integrity(output)
    for entity, plural in PLURALS.items():
        for stage in STAGES:
            count_column = "queued" if stage == "retry" else f"{stage}_rows"
            stored_count = sum(
                row.get("origin") != "stub" for row in output.table(f"{stage}_{plural}")
            )
            assert stored_count == sum(
                row[count_column] for row in rows if row["entity"] == entity
            )


def saved_files_replay_job(output, data, rows):
    _assert_layer_integrity(output)
    for entity, plural in PLURALS.items():
        loaded = [row for row in rows if row["entity"] == entity and row["in_silver"]]
        assert_same_rows(
            output.table(f"silver_{plural}"), loaded, ["country_name", "full_name"]
        )


def retry_stranded_persons(output, data, rows):
    queue = sorted(output.table("retry_persons"), key=lambda row: row["id"])
    existing = data["retry_persons"]
    assert_same_rows(
        queue[: len(existing)], existing, ["id", "raw_id", "payload", "retry_count"]
    )
    assert_same_rows(
        queue[len(existing) :],
        rows,
        ["raw_id", "country_id", "person_name", "person_link"],
    )


def envelope_json_export(output, data, rows):
    for entity, plural in PLURALS.items():
        export_dirs = [
            path
            for path in (output.folder / "saved/envelopes" / plural).iterdir()
            if path.is_dir()
        ]
        envelopes = [row for row in data["envelopes"] if row["entity"] == entity]
        assert len(export_dirs) == 2
        for export_dir in export_dirs:
            lines = [
                line
                for file in export_dir.glob("*.json")
                for line in file.read_bytes().splitlines()
            ]
            assert_same_rows(
                map(json.loads, lines),
                envelopes,
                ["seq", "section", "item_link", "error"],
            )


def latest_coverage(output, data, rows):
    log_by_id = _index_rows_by_id(output.table("cache_log"), None)
    assert len(log_by_id) == sum(
        event["event_type"] == "coverage" for event in data["run_events"]
    )
    assert_same_rows(
        [log_by_id[row["log_id"]] for row in rows],
        rows,
        ["total", "cached", "fetched", "errors"],
    )


def weapon_type_fill(output, data, rows):
    assert_same_rows(output.file_rows("weapon_types"), rows, list(rows[0]))
    assert len(output.file_rows("weapon_type_accuracy")) == 1


def stream_envelope_load(output, data, rows):
    for entity, plural in PLURALS.items():
        versions = sorted(
            output.file_rows(f"stream/silver_{plural}"), key=lambda row: row["id"]
        )
        keyed_rows = [
            row | {"link_key": row[LINK_COLUMNS[entity]] or ""} for row in versions
        ]
        actual = first_by_key(
            keyed_rows,
            lambda row: (row["id_alliance"], row["country_name"], row["link_key"]),
        )
        loaded = [
            row
            for row in data["envelopes"]
            if row["entity"] == entity and row["details"] is not None
        ]
        assert_same_rows(
            actual.values(),
            first_by_key(loaded, _envelope_key).values(),
            ["seq", "country_name"],
        )
    failed = [row for row in data["envelopes"] if row["details"] is None]
    rejected = [row for row in failed if "429" not in (row["error"] or "")]
    assert_same_rows(output.streamed("rejects", "seq"), rejected, ["seq", "entity"])


def stream_parent_links(output, data, rows):
    stream_envelope_load(output, data, rows)
    directory = output.streamed("directory", "link", "name", "alliance")
    assert directory and {row["alliance"] for row in directory} <= {
        row["alliance"] for row in rows
    }
