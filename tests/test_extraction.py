"""Tests for extracting records and link lists from synthetic HTML pages, some deliberately malformed."""

import random
import subprocess
import sys
import time
from pathlib import Path

import pytest

from pagestrata.operators import details, link_lists
from tests.expectations import rows_of
from tests.model.pages import record

SITE_URL = "https://site.test"


def build_info_table(*pairs, spacer="", attributes=""):
    rows = "".join(
        f"<tr><td>{label}</td>{spacer}<td>{value}</td></tr>" for label, value in pairs
    )
    return f"<table {attributes}>{rows}</table>"


@pytest.fixture
def pages(spark):
    return lambda *html: spark.createDataFrame(
        list(enumerate(html)), "page INT, html STRING"
    )


def records(pages_df, kind):
    return rows_of(
        details.records(pages_df, kind, SITE_URL).orderBy("page").drop("page")
    )


def test_person_page_ignores_unrelated_images(pages):
    info_table = build_info_table(
        ("Surname", "Vantor"),
        ("Given Name", "Ilse"),
        ("Born", "2 May 1901"),
        ("Died", "9 Jun 1960"),
        ("Country", '<a href="/country/aland">Aland</a>'),
        ("Category", "Government"),
        ("Gender", "Female"),
    )
    unrelated_images = '<script>show("<img itemprop=image src=/no.png>")</script><img src="/icons/a.png">'
    portrait = (
        '<img itemprop="image" class="filephoto" src="/images/person_vantor.jpg">'
    )
    assert records(pages(unrelated_images + info_table + portrait), "person") == [
        {
            "name": "Ilse",
            "surname": "Vantor",
            "country": "Aland",
            "born": "2 May 1901",
            "died": "9 Jun 1960",
            "category": "Government",
            "gender": "Female",
            "img": f"{SITE_URL}/images/person_vantor.jpg",
        }
    ]


def test_weapon_page_uses_both_fallback_labels(pages):
    info_table = build_info_table(
        ("Country of Origin", "<a href=/country/aland>Aland</a>"),
        ("Type", "Air Defence Gun"),
        ("Caliber", "90.000 mm"),
        ("Length", "6.100 m"),
        ("Barrel Length", "5.000 m"),
        ("Weight", "9000.000 kg"),
        ("Ammunition Weight", "12.50 kg"),
        ("Ceiling", "9.000 km"),
        ("Muzzle Velocity", "850 m/s"),
    )
    html = f'<h2 itemprop="name">9 cm Model 4</h2>{info_table}<img itemprop="image" src="images/m4.jpg">'
    assert records(pages(html), "weapon") == [
        {
            "name": "9 cm Model 4",
            "country": "Aland",
            "weapon_type": "Air Defence Gun",
            "caliber": "90.000 mm",
            "capacity": "12.50 kg",
            "length": "6.100 m",
            "barrel_length": "5.000 m",
            "weight": "9000.000 kg",
            "range_value": "9.000 km",
            "muzzle_velocity": "850 m/s",
            "img": f"{SITE_URL}/images/m4.jpg",
        }
    ]


def test_row_order_determines_label_precedence(pages):
    html = build_info_table(
        ("Ceiling", ""),
        ("Ceiling", "9"),
        ("Range", "17"),
        ("Weight", "1"),
        ("Weight", ""),
        ("Ammunition Weight", "a"),
        ("Capacity", ""),
        ("Ammunition Weight", "b"),
        ("Ammunition Weight", "c"),
    )
    (weapon,) = records(pages(html), "weapon")
    assert (weapon["range_value"], weapon["weight"], weapon["capacity"]) == (
        "9",
        None,
        "b",
    )


def test_info_table_requires_two_labels_and_ties_use_first_table(pages):
    one_label = build_info_table(("Born", "1"))
    two_labels = build_info_table(("Born", "2"), ("Born", "3"))
    persons = records(
        pages(one_label, one_label + two_labels + two_labels.replace("3", "4")),
        "person",
    )
    assert [person["born"] for person in persons] == [None, "3"]


def test_country_total_is_derived_and_full_name_falls_back(pages):
    info_table = build_info_table(
        ("Full Name", "12"),
        ("Military Deaths", "1,200"),
        ("Civilian Deaths", "1.5 million"),
        spacer="<td></td>",
        attributes="class=table_noborder",
    )
    (country,) = records(pages(info_table), "country")
    assert (country["full_name"], country["total_deaths"]) == ("Unknown", 1215)


def test_links_are_extracted_from_first_titled_table_only(pages):
    def build_titled_table(*links):
        cells = "".join(
            f'<td><a href="{link}">Item {n}</a></td>' for n, link in enumerate(links)
        )
        return f'<table class="table_noborder"><tr><td><b>Weapons</b></td></tr><tr>{cells}</tr></table>'

    links_df = link_lists.titled_links(
        pages(
            build_titled_table("/arms?no=9", "/arms?no=9", "/arms?no=2")
            + build_titled_table("/x")
        )
    )
    assert [tuple(row)[1:] for row in links_df.collect()] == [
        ("weapon", 1, "Item 0", "/arms?no=9"),
        ("weapon", 2, "Item 2", "/arms?no=2"),
    ]


def test_extracts_all_links_from_long_list_of_unclosed_cells(pages):
    links = "".join(f'<tr><td><a href="/bio?id={n}">P{n}</a>' for n in range(30_000))
    html = f"<b>All</b><table class=table_noborder><b>People</b>{links}"
    for extract_links in (link_lists.titled_links, link_lists.index_sections):
        assert tuple(
            extract_links(pages(html)).selectExpr("count(*)", "max(item_pos)").first()
        ) == (30_000, 30_000)


def test_table_cells_without_end_tags_fit_in_small_heap():
    script = """
from pagestrata.operators.page_structure import table_cells
from pagestrata.session import build_session
spark = build_session({"spark.master": "local[1]", "spark.driver.memory": "1g"})
page = spark.sql("SELECT 1 AS page, concat('<table>', repeat('<tr><td>some text', 12000)) AS html")
cells = table_cells(page)
print(*cells.selectExpr("count(DISTINCT cell_no)", "sum(octet_length(tight_text))").first())
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
    )
    assert result.stdout.split() == [
        "12000",
        str(9 * 12_000 * 12_001 // 2),
    ], result.stderr[-2_000:]


def test_long_nested_labels_match_reference_model(pages, monkeypatch):
    monkeypatch.setattr(details, "_LONG_LABEL_PIECES", 4)
    rng = random.Random(3)
    words = [
        "Full",
        "name",
        "Civ",
        "civilian\xa0Deaths",
        "deaths",
        "from",
        "holocaust",
        "total",
        "Population",
        "x",
        "7",
    ]

    def build_cell():
        return (
            f"<td>{'<br>'.join(rng.choices(words, k=rng.randint(0, 9)))}"
            + rng.choice(["</td>"] * 3 + [""])
        )

    html = [
        "<table class=table_noborder>"
        + "".join(
            f"<tr>{build_cell()}{build_cell()}{build_cell()}</tr>" for _ in range(6)
        )
        for _ in range(200)
    ]
    assert records(pages(*html), "country") == [
        record(page, "country") for page in html
    ]


def test_country_page_without_end_tags_parses_in_near_linear_time(pages):
    rows = "<tr><td>Some label<td><td>value" * 40_000
    start_time = time.monotonic()
    (country,) = records(
        pages(f"<table class=table_noborder>{rows}<tr><td>Population<td><td>12"),
        "country",
    )
    assert country["population"] == 12
    assert time.monotonic() - start_time < 60


def test_invalid_utf8_does_not_fail_job(spark):
    pages_df = spark.sql(
        "SELECT 'person' AS kind, concat('<h1 itemprop=name>a', string(X'FF')) AS html"
    )
    assert details.headings(pages_df).first().heading == "a\ufffd"
