"""End-to-end tests that run the jobs through the CLI against a small synthetic site."""

import json
from pathlib import Path

import pytest

from pagestrata.cli import main
from pagestrata.entities import COUNTRY, LAYERS, PERSON
from pagestrata.operators.crawl import Crawl
from pagestrata.plans import jobs, recovery, replay
from pagestrata.sources.inputs import read_crawl
from pagestrata.sources.page_folder import write_pages
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse
from pagestrata.streaming.crawl import FetchStates
from tests.odd_tables import ROOT, write_tables

INDEX_HTML = '<b>Pact</b><table><tr><td><a href="/country/aland">Aland</a></td><td>Borea</td></tr></table>'
PEOPLE_HTML = "".join(f'<a href="/bio?id={n}">Doe, No {n}</a>' for n in (1, 2, 3))
ALAND_HTML = f"<h2 itemprop=name>Aland</h2><table class=table_noborder><b>People</b>{PEOPLE_HTML}</table>"


def write_crawl_tables(output_dir, *extra_attempts):
    pages = [
        ("index", "/country/", INDEX_HTML),
        ("person", "/bio?id=1", ""),
        ("person", "/bio?id=3", ""),
    ]
    attempts = [
        ("/country/aland", 429, None),
        ("/country/aland", 200, ALAND_HTML),
        ("/bio?id=2", 429, None),
    ]
    tables = {
        "site_pages": [
            {"page_id": n, "kind": kind, "url": ROOT + link, "html": html}
            for n, (kind, link, html) in enumerate(pages)
        ],
        "fetch_attempts": [
            {
                "attempt_id": n,
                "fetch_id": n,
                "attempt": 10,
                "url": ROOT + link,
                "status": status,
                "html": html,
            }
            for n, (link, status, html) in enumerate([*attempts, *extra_attempts])
        ],
    }
    return write_tables(output_dir, tables)


def column(warehouse, table_name, column_name):
    return [row[column_name] for row in sorted(warehouse.read(table_name).collect())]


def test_trial_run_then_replay_then_reset(spark, tmp_path_factory, capsys):
    root = str(tmp_path_factory.mktemp("warehouse"))
    warehouse = Warehouse(spark, root)

    def run_cli(command, *cli_args):
        return main([command, "--warehouse", root, *cli_args], spark)

    crawl_dir = write_crawl_tables(tmp_path_factory.mktemp("crawl"))
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(scratch_dir.glob("pagestrata/*"))
    assert (
        run_cli("run", "--crawl", crawl_dir, "--only", "persons", "--limit", "2") == 0
    )
    assert set(scratch_dir.glob("pagestrata/*")) == scratch_before
    assert column(warehouse, "run_log", "run_type") == ["countries", "persons"]
    assert column(warehouse, "silver_countries", "full_name") == ["Borea", "Aland"]
    coverage_df = warehouse.read("cache_log").select(
        "total", "cached", "fetched", "errors"
    )
    assert coverage_df.collect() == [(1, 0, 0, 1)]
    assert column(warehouse, "silver_persons", "full_name") == ["No 1 Doe"]
    assert column(warehouse, "retry_persons", "retry_count") == [1]
    saved_files = Path(root).glob("saved/listings/persons/*/*.json")
    links = [
        json.loads(line)["item_link"]
        for file in saved_files
        for line in file.read_text().splitlines()
    ]
    assert sorted(links) == [f"/bio?id={n}" for n in (1, 2, 3)]

    newer_crawl_dir = write_crawl_tables(
        tmp_path_factory.mktemp("crawl"), ("/bio?id=2", 200, None)
    )
    run_cli("run", "--crawl", newer_crawl_dir, "--only", "persons", "--replay")
    assert warehouse.saved("envelopes", PERSON, trial=True).read().count() == 2
    assert column(warehouse, "silver_persons", "full_name") == [
        "No 1 Doe",
        "No 3 Doe",
        "No 2 Doe",
    ]
    assert sorted(column(warehouse, "silver_persons", "raw_id")) == column(
        warehouse, "raw_persons", "id"
    )
    aland_id = column(warehouse, "raw_countries", "id")[0]
    assert column(warehouse, "silver_persons", "country_id") == [aland_id] * 3
    assert column(warehouse, "retry_persons", "id") == []
    assert run_cli("check") == 0

    run_cli("reset")
    run_cli("log")
    assert capsys.readouterr().out.count("completed") == 3
    assert warehouse.tables() == {}
    assert run_cli("check") == 0


def test_rerun_is_idempotent_and_replay_restores_rows_skipped_by_only_new(
    spark, warehouse, tmp_path
):
    crawl = read_crawl(spark, write_crawl_tables(tmp_path))
    entities = [COUNTRY, PERSON]
    layer_tables = [entity.table(layer) for entity in entities for layer in LAYERS]
    jobs.run_jobs(warehouse, crawl, entities)
    paths_before = [warehouse.folder(table).data_paths() for table in layer_tables]
    rerun_results = jobs.run_jobs(
        warehouse, crawl, entities, jobs.JobOptions(only_new=True)
    )
    assert rerun_results["person"].envelopes.count() == 1
    assert [
        warehouse.folder(table).data_paths() for table in layer_tables
    ] == paths_before

    warehouse.reset()
    jobs.run_jobs(
        warehouse, crawl.without_store(), [PERSON], jobs.JobOptions(replay=True)
    )
    assert column(warehouse, "silver_persons", "full_name") == ["No 1 Doe", "No 3 Doe"]
    assert column(warehouse, "retry_persons", "person_link") == ["/bio?id=2"]


def test_restore_includes_recovered_rows_and_is_idempotent(spark, warehouse, tmp_path):
    jobs.run_jobs(warehouse, read_crawl(spark, write_crawl_tables(tmp_path)), [COUNTRY])
    assert column(warehouse, "silver_countries", "origin") == ["load", "retry"]
    snapshot_before = replay.snapshot_silver(warehouse)
    paths_per_run = []
    warehouse.reset()
    diff_df = replay.diff_snapshots(snapshot_before, replay.snapshot_silver(warehouse))
    assert diff_df.select("rows_before", "rows_after").collect() == [(1, 0), (1, 0)]
    for _ in range(2):
        main(["restore", "--warehouse", warehouse.root], spark)
        paths_per_run.append(
            [warehouse.folder(COUNTRY.table(layer)).data_paths() for layer in LAYERS]
        )
    assert (
        paths_per_run[0] == paths_per_run[1]
        and warehouse.read("retry_countries").isEmpty()
    )
    assert replay.diff_snapshots(
        snapshot_before, replay.snapshot_silver(warehouse)
    ).isEmpty()


def test_rerun_of_failed_recovery_loads_children_of_dequeued_countries(
    spark, warehouse, table, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("pages lost")

    queued = {
        "id": 4,
        "section": "Pact",
        "payload": json.dumps({"name": "Aland", "link": "/country/aland"}),
    }
    warehouse.append("retry_countries", table("retry_countries", [queued]))
    crawl_dir = write_crawl_tables(tmp_path)
    cli_args = [
        "--warehouse",
        warehouse.root,
        "--crawl",
        crawl_dir,
        "--page-store",
        f"{tmp_path}/store",
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(recovery, "list_children", raise_os_error)
        main(["recover", *cli_args], spark)
    assert warehouse.read("retry_countries").isEmpty()
    main(["recover", *cli_args], spark)
    assert column(warehouse, "run_log", "status") == ["failed", "completed"]
    assert column(warehouse, "silver_persons", "full_name") == ["No 1 Doe", "No 3 Doe"]
    assert (
        column(warehouse, "raw_persons", "country_id")
        == column(warehouse, "raw_countries", "id") * 3
    )
    assert column(warehouse, "retry_persons", "retry_count") == [0]
    assert warehouse.saved("listings", PERSON).read().count() == 3


def test_recovers_row_behind_600_persistent_failures_in_legacy_queue(
    spark, tmp_path_factory
):
    queue = [
        {
            "id": n,
            "legacy_alliance": "Pact",
            "person_link": f"/{n}",
            "payload": json.dumps({"link": f"/{n}"}),
        }
        for n in range(601)
    ]
    alliances = [{"id_alliance": 1, "alliance_name": "Pact"}]
    legacy_dir = write_tables(
        tmp_path_factory.mktemp("old"),
        {"alliances": alliances, "retry_persons": queue, "listings": []},
    )
    crawl_dir = write_crawl_tables(
        tmp_path_factory.mktemp("crawl"), ("/600", 200, None)
    )
    cli_args = [
        "--crawl",
        crawl_dir,
        "--repair-from",
        legacy_dir,
        "--listings",
        f"{legacy_dir}/listings.parquet",
        "--only",
        "persons",
    ]
    main(["run", "--warehouse", f"{legacy_dir}/new", *cli_args], spark)
    assert column(
        Warehouse(spark, f"{legacy_dir}/new"), "silver_persons", "person_link"
    ) == ["/600"]


def test_newly_fetched_index_is_loaded_to_silver_and_cached_for_next_run(
    spark, warehouse, tmp_path_factory
):
    new_index = INDEX_HTML.replace("Borea", '<a href="/country/cyra">Cyra</a>')
    crawl_dir = write_crawl_tables(
        tmp_path_factory.mktemp("crawl"),
        ("/country/", 200, new_index),
        ("/country/cyra", 200, ALAND_HTML),
    )
    store = PageStore(spark, str(tmp_path_factory.mktemp("store")))
    cli_args = [
        "--crawl",
        crawl_dir,
        "--only",
        "countries",
        "--page-store",
        store.folder,
    ]
    snapshots = []
    for _ in range(2):
        main(["run", "--warehouse", warehouse.root, *cli_args], spark)
        snapshots.append(
            sorted(store.read().select("page_id", "kind", "url").collect())
        )
    assert [page[1:] for page in snapshots[0][3:]] == [
        ("index", f"{ROOT}/country/"),
        ("country", f"{ROOT}/country/cyra"),
    ]
    assert snapshots[1] == snapshots[0]
    assert column(warehouse, "silver_countries", "country_name") == ["Cyra", "Aland"]
    assert column(warehouse, "cache_log", "fetched") == [1, 0]


def test_offline_run_reads_empty_pages_and_long_slugs_and_rejects_missing_pages(
    spark, warehouse, tmp_path
):
    pages_dir = tmp_path / "html"
    slugs = {"Aland": "a" * 400, "Empty": "empty", "Absent": "e429"}
    pages_df = spark.createDataFrame(
        [(slugs["Aland"], ALAND_HTML), ("empty", "")], "slug STRING, html STRING"
    )
    write_pages(pages_df, str(pages_dir))
    links = "".join(
        f'<a href="/country/{slug}">{name}</a>' for name, slug in slugs.items()
    )
    (pages_dir / "countries.html").write_text(f"<b>Pact</b><table><tr><td>{links}")
    for _ in range(2):
        main(
            ["offline", "--warehouse", warehouse.root, "--pages", str(pages_dir)], spark
        )
    assert column(warehouse, "silver_countries", "full_name") == ["Aland", "Unknown"]
    assert column(warehouse, "rejects", "country_link") == ["/country/e429"]
    assert column(warehouse, "run_log", "inserted_rows") == [7, 0]
    assert column(warehouse, "cache_log", "errors") == [1, 1]
    assert warehouse.saved("listings", PERSON).read().count() == 3


def test_only_new_entries_are_extracted_and_count_toward_limit(warehouse, table):
    existing_row = {
        "id": 1,
        "id_alliance": 1,
        "country_name": "Aland",
        "person_link": "/bio?id=1",
    }
    warehouse.append(
        "alliances", table("alliances", [{"id_alliance": 1, "alliance_name": "Pact"}])
    )
    warehouse.append("silver_persons", table("silver_persons", [existing_row]))
    page = {
        "page_id": 1,
        "kind": "country",
        "url": f"{ROOT}/country/aland",
        "html": ALAND_HTML,
    }
    crawl = Crawl(table("site_pages", [page]), table("fetch_attempts", []))
    aland = {"seq": 1, "entity": "country", "section": " Pact", "country_name": "Aland"}
    countries_df = table("listings", [aland | {"country_link": "/country/aland"}])
    results = jobs.run_jobs(
        warehouse,
        crawl,
        [PERSON],
        jobs.JobOptions(limit=1, only_new=True),
        countries_df,
    )
    assert [row.item_link for row in results["person"].envelopes.collect()] == [
        "/bio?id=2"
    ]


def test_queries_and_streams_run_from_cli(spark, tmp_path_factory):
    crawl_dir = write_crawl_tables(tmp_path_factory.mktemp("crawl"))
    out_dir = tmp_path_factory.mktemp("out")
    main(
        [
            "query",
            "fetch_outcomes",
            "--tables",
            crawl_dir,
            "--output",
            f"{out_dir}/batch",
        ],
        spark,
    )
    main(
        [
            "stream",
            "fetch-states",
            "--inbox",
            f"{crawl_dir}/fetch_*",
            "--folder",
            f"{out_dir}/live",
        ],
        spark,
    )
    for df in (
        spark.read.parquet(f"{out_dir}/batch"),
        FetchStates(spark, f"{out_dir}/live").result(),
    ):
        assert [row.outcome for row in sorted(df.collect())] == [
            "failed",
            "ok",
            "failed",
        ]
    main(
        [
            "query",
            "page_store_refresh",
            "--tables",
            crawl_dir,
            "--keep",
            f"{out_dir}/kept",
        ],
        spark,
    )
    assert PageStore(spark, f"{out_dir}/kept/page_store").read().count() == 4


def test_failed_job_is_logged_and_stops_downstream_jobs(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_os_error(pages):
        raise OSError("pages lost")

    monkeypatch.setattr(jobs, "country_entries", raise_os_error)
    with pytest.raises(OSError):
        jobs.run_jobs(warehouse, read_crawl(spark, write_crawl_tables(tmp_path)))
    assert warehouse.read("run_log").select("run_type", "status").collect() == [
        ("countries", "failed")
    ]


def test_replays_documents_from_directory(spark, warehouse, tmp_path):
    record = {
        "basic": {"name": "Åland", "link": "/country/aland"},
        "details": {"millitary_deaths": 3, "civillian_deaths": 4},
    }
    documents_dir = tmp_path / "documents"
    documents_dir.mkdir()
    (documents_dir / "whole.json").write_text(
        json.dumps({"Pact": [None, record]}, indent=2)
    )
    # Two intentionally malformed files: one truncated, one empty.
    (documents_dir / "cut.json").write_text(json.dumps({"League": [record]})[:-9])
    (documents_dir / "empty.json").touch()
    main(
        [
            "replay",
            "--warehouse",
            warehouse.root,
            "--documents",
            str(documents_dir),
            "--entity",
            "countries",
        ],
        spark,
    )
    assert warehouse.read("silver_countries").select(
        "full_name", "total_deaths"
    ).collect() == [("Åland", 7)]
    unreadable_paths = column(warehouse, "unreadable_files", "file_id")
    assert [Path(path).name for path in unreadable_paths] == ["cut.json", "empty.json"]
