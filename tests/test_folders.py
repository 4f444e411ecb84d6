"""Tests for listing large and nested folders and caching pages in them."""

from pathlib import Path

import pytest

from pagestrata.sources import folders, page_folder


@pytest.fixture
def pages(spark):
    return lambda html_by_slug: spark.createDataFrame(
        list(html_by_slug.items()), "slug STRING, html STRING"
    )


def test_nested_folder_is_listed_by_multiple_tasks(spark, tmp_path):
    sizes = {
        f"{a}/{b}/{n}.html": n for a in "abcdé" for b in "xyz" for n in range(4)
    } | {"top.html": 1}
    for name, size in (sizes | {"_slugs/hidden.html": 1, "a/.draft": 1}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    files_df = folders.list_files(spark, str(tmp_path))
    assert {
        str(Path(row.path).relative_to(tmp_path)): row.size
        for row in files_df.collect()
    } == sizes
    level_dirs = {file.rsplit("/", 1)[0] for file in files_df.inputFiles()}
    assert len(level_dirs) == 3 < len(files_df.inputFiles())


def test_flat_folder_is_streamed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "NAMES_PER_BATCH", 40)
    for index in range(100):
        (tmp_path / f"{index}.html").touch()
    filesystem, root = folders.locate(spark, str(tmp_path))
    assert [
        len(batch)
        for batch in folders._to_record_batches(folders._list_entries(filesystem, root))
    ] == [40, 40, 20]
    assert folders.list_files(spark, str(tmp_path)).filter("size = 0").count() == 100


@pytest.mark.parametrize("nested", [False, True])
def test_write_pages_rewrites_only_changed_files(spark, pages, tmp_path, nested):
    mtimes = []
    for html in ("old", "new"):
        pages_df = pages({"same": "é", "empty": "", "edited": html})
        page_folder.write_pages(pages_df, str(tmp_path), nested=nested)
        mtimes.append(
            {file.name: file.stat().st_mtime_ns for file in tmp_path.rglob("*.html")}
        )
    assert [name for name in mtimes[0] if mtimes[0][name] != mtimes[1][name]] == [
        "edited.html"
    ]
    result_df = page_folder.read_pages(
        pages({"edited": None, "absent": None}), str(tmp_path), nested=nested
    )
    assert dict(result_df.collect()) == {"edited": "new", "absent": None}


def test_country_slug_colliding_with_index_keeps_file_name_and_kind(
    spark, pages, tmp_path
):
    page_folder.write_pages(pages({"countries": "a country"}), str(tmp_path))
    assert (tmp_path / "countries.html").read_text() == "a country"
    scanned_df = page_folder.scan_pages(spark, str(tmp_path), "")
    assert scanned_df.select("kind", "url").collect() == [
        ("country", "/country/countries")
    ]
