"""Tests for warehouse storage and the other file formats."""

from pathlib import Path

import pytest

from pagestrata.entities import PERSON
from pagestrata.operators.run_events import get_latest_log_rows
from pagestrata.schemas import INPUT_SCHEMAS, TABLES
from pagestrata.sources import page_folder
from pagestrata.sources.files import FileSystem
from pagestrata.sources.saved_json import export_json, import_json
from pagestrata.sources.warehouse import Warehouse, read_with_schema_evolution
from tests.expectations import rows_of
from tests.odd_tables import EdgeCaseRowGenerator


def countries(spark, *ids, payload="'{}'"):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(str, ids))})) AS id, {payload} AS payload"
    )


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_unwritten_tables_are_empty_with_declared_schema(warehouse):
    for name, columns in TABLES.items():
        assert warehouse.read(name).dtypes == [
            (column, dtype.lower()) for column, dtype in columns.items()
        ]
    assert warehouse.read("silver_weapons").isEmpty()


def test_reads_are_snapshot_isolated_and_exclude_uncommitted_rows(spark, warehouse):
    warehouse.append("raw_countries", countries(spark, 1))
    snapshot_df = warehouse.read("raw_countries")
    warehouse.prepare("raw_countries", countries(spark, 2), "append")
    warehouse.append("raw_countries", countries(spark, 3, 4))
    warehouse.replace(
        "raw_countries", warehouse.read("raw_countries").filter("id != 3")
    )
    assert (
        collect_sorted_ids(snapshot_df),
        collect_sorted_ids(warehouse.read("raw_countries")),
    ) == ([1], [1, 4])
    (current_path,) = warehouse.folder("raw_countries").data_paths()
    active_paths = {str(path) for path in Path(current_path).parent.glob("0*")} - set(
        warehouse.obsolete_paths()
    )
    assert active_paths == {current_path, f"{current_path}.done"}


def test_append_rejects_null_in_required_column(spark, warehouse):
    with pytest.raises(Exception, match="raw_countries.payload must not be null"):
        warehouse.append("raw_countries", countries(spark, 1, payload="NULL"))
    assert warehouse.tables() == {}


def test_partially_built_warehouse_cannot_be_opened_until_rebuilt(spark, tmp_path):
    root = str(tmp_path)
    valid_df = countries(spark, 1)
    with pytest.raises(Exception, match="must not be null"):
        Warehouse.build(
            spark,
            root,
            {
                "raw_countries": valid_df,
                "raw_persons": countries(spark, 1, payload="NULL"),
            },
        )
    with pytest.raises(RuntimeError, match="unfinished"):
        Warehouse.open(spark, root)
    Warehouse.build(spark, root, {"raw_persons": valid_df})
    assert {
        name: collect_sorted_ids(df)
        for name, df in Warehouse.open(spark, root).tables().items()
    } == {"raw_persons": [1]}
    with pytest.raises(FileExistsError):
        Warehouse.build(spark, root, {})


def test_warehouse_accepts_appends_after_repeated_reset(spark, warehouse):
    warehouse.append("raw_countries", countries(spark, 1))
    warehouse.reset()
    warehouse.reset()
    warehouse.append("raw_countries", countries(spark, 2))
    assert collect_sorted_ids(warehouse.read("raw_countries")) == [2]


def test_schema_evolution_fills_missing_columns_with_null(spark, tmp_path):
    spark.sql("SELECT 1L AS id, 'Old' AS full_name").write.parquet(
        str(tmp_path / "old")
    )
    spark.sql("SELECT 2L AS id, 7L AS raw_id").write.parquet(str(tmp_path / "new"))
    df = read_with_schema_evolution(
        spark, "silver_persons", str(tmp_path / "old"), str(tmp_path / "new")
    )
    assert df.columns == list(TABLES["silver_persons"])
    assert sorted(df.select("id", "raw_id", "full_name").collect()) == [
        (1, None, "Old"),
        (2, 7, None),
    ]


def test_file_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["a,b", "{c}", "d é", "file"])
    for name in names:
        (tmp_path / name).touch()
    assert FileSystem(spark, str(tmp_path)).names_in(f"{tmp_path}/") == names


def test_log_rows_are_sorted_newest_first(spark):
    log_df = countries(spark, 2, 3, 1)
    assert [row.id for row in get_latest_log_rows(log_df).collect()] == [3, 2, 1]
    assert [row.id for row in get_latest_log_rows(log_df, 2).collect()] == [3, 2]


def test_pages_round_trip_and_overwrite_existing_files(spark, tmp_path):
    folder = str(tmp_path / "my pagés")
    pages = {"a": "\ufeffé\r\n\r\x00\n", "empty": "", "x" * 300: "long"}
    for html_by_slug in ({"a": "an older and longer page"}, pages):
        page_folder.write_pages(
            spark.createDataFrame(
                list(html_by_slug.items()), "slug STRING, html STRING"
            ),
            folder,
        )
    slugs_df = spark.createDataFrame(
        [(slug,) for slug in [*pages, "absent"]], "slug STRING"
    )
    assert dict(page_folder.read_pages(slugs_df, folder).collect()) == pages | {
        "absent": None
    }
    assert len([path for path in Path(folder).iterdir() if path.is_file()]) == 3
    scanned_df = page_folder.scan_pages(spark, folder, "")
    assert dict(scanned_df.select("url", "html").collect()) == {
        f"/country/{slug}": pages[slug] for slug in pages
    }


def test_scan_pages_reads_folder_with_site_pages_schema(spark, tmp_path):
    (tmp_path / "countries.html").write_bytes(b"index")
    (tmp_path / "new_land.html").write_bytes("é\r\n".encode())
    pages_df = page_folder.scan_pages(spark, str(tmp_path), "https://site.test")
    assert pages_df.columns == list(INPUT_SCHEMAS["site_pages"])
    assert sorted(pages_df.select("kind", "url", "html").collect()) == [
        ("country", "https://site.test/country/new_land", "é\r\n"),
        ("index", "https://site.test/country/", "index"),
    ]


def test_envelopes_round_trip_through_json(spark, table, tmp_path):
    envelopes_df = (
        table("envelopes", EdgeCaseRowGenerator(3).envelopes(80))
        .filter("entity = 'person'")
        .distinct()
    )
    export_json(
        envelopes_df.selectExpr("seq + 1000 AS seq", "entity"),
        str(tmp_path),
        "envelopes",
        (PERSON,),
    )
    export_json(envelopes_df, str(tmp_path), "envelopes", (PERSON,))
    imported_df = import_json(spark, str(tmp_path), "envelopes")
    assert rows_of(imported_df.orderBy("seq")) == rows_of(envelopes_df.orderBy("seq"))
    json_text = "".join(
        file.read_text(encoding="utf-8") for file in tmp_path.rglob("*.json")
    )
    assert '"error":null' in json_text and "Åland" in json_text and "😀" in json_text
