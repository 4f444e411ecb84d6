"""Edge-case tests for the scalar SQL expression helpers."""

import pytest

from pagestrata.functions import numbers, payloads, persons, text, times, urls
from pagestrata.operators.run_events import normalize_run_type, normalize_status
from pagestrata.sqltext import quote, sql

ROOT = urls.SITE_ROOT


def local_time(value):
    return times.format_local_time(f"timestamp({value})")


def http_seconds(value):
    return f"unix_seconds({times.parse_http_date(value)})"


def json_keys(value):
    return f"map_keys({payloads.parse_json_object(value, 'MAP<STRING, STRING>')})"


CASES = [
    (text.strip_to_null, ["\xa0\t a b\u2003\x1f\n"], "a b"),
    (text.strip_to_null, ["\u3000"], None),
    (text.strip_to_null, ["\u200b"], "\u200b"),
    (text.first_non_empty, ["", "b"], "b"),
    (text.first_non_empty, [" ", "b"], " "),
    (text.normalize_label, [" Given \xa0 Name: "], "given name"),
    (text.normalize_label, ["BORN ::"], "born"),
    (text.normalize_label, [None], ""),
    (text.strip_leading_digits, ["12 Republic of A"], "Republic of A"),
    (text.strip_leading_digits, ["１23"], None),
    (numbers.digits_to_long, ["5,533,000"], 5533000),
    (numbers.digits_to_long, ["1.5 million"], 15),
    (numbers.digits_to_long, ["-7"], 7),
    (numbers.digits_to_long, ["n/a ５"], None),
    (numbers.digits_to_long, ["0" * 30 + "9"], 9),
    (numbers.digits_to_long, [str(2**63)], None),
    (numbers.derive_total, [None, 3, 4], 7),
    (numbers.derive_total, [None, 3, None], None),
    (numbers.derive_total, [0, 3, 4], 0),
    (numbers.derive_total, [None, 2**62, 2**62], None),
    (persons.given_name_of, ["Doe, Jane, Jr"], "Jane, Jr"),
    (persons.given_name_of, ["Doe,"], None),
    (persons.surname_of, ["Doe, Jane, Jr"], "Doe"),
    (persons.surname_of, ["Jane Doe"], None),
    (persons.full_name, [None, "Doe", "Jane Doe"], "Jane Doe Doe"),
    (persons.full_name, [" ", "", " , "], ","),
    (persons.canonical_gender, [" MALE "], "Male"),
    (persons.canonical_gender, ["other "], "other"),
    (persons.canonical_gender, [" "], None),
    (urls.link_path, ["https://h.test/a/b/?x=1#y"], "/a/b"),
    (urls.link_path, ["a?x=1"], "/a"),
    (urls.link_path, ["http://h.test?x=/a"], "/"),
    (urls.link_path, ["\n"], ""),
    (urls.link_slug, ["/country/New Land/"], "new_land"),
    (urls.link_slug, ["/country/"], "country"),
    (urls.link_slug, ["/"], "unknown"),
    (urls.item_url, [" /a?b"], f"{ROOT} /a?b"),
    (urls.country_url, [" /a/?b"], f"{ROOT}/a"),
    (urls.resolve_url, ["http://h.test/a/../b"], "http://h.test/a/../b"),
    (urls.resolve_url, ["//h.test/a/../b"], "https://h.test/b"),
    (urls.resolve_url, ["../../g/./h/.."], f"{ROOT}/g/"),
    (urls.resolve_url, ["g//h/../.i?y/../x"], f"{ROOT}/g//.i?y/../x"),
    (urls.resolve_url, ["#s"], f"{ROOT}#s"),
    (urls.resolve_url, ["data:image/gif;base64,AA"], "data:image/gif;base64,AA"),
    (local_time, ["2019-01-15 08:00:00.9Z"], "2019-01-15 06:00:00"),
    (local_time, ["2019-03-15 08:00:00Z"], "2019-03-15 05:00:00"),
    (http_seconds, ["Sun, 01 Jan 1970 00:01:40 GMT"], 100),
    (http_seconds, ["Sun, 30 Feb 2019 00:00:00 GMT"], None),
    (json_keys, [' {"b": 1, "a": null}\n'], ["b", "a"]),
    (json_keys, ['{"a": 1} and more'], None),
    (json_keys, ["{'a': 1}"], None),
    (json_keys, ['[{"a": 1}]'], None),
    (normalize_status, [" FAILED\n"], "failed"),
    (normalize_status, ["running"], "completed"),
    (normalize_run_type, ["\xa0"], "unknown"),
]


@pytest.fixture(scope="module")
def values(spark):
    def to_sql_literal(value):
        return (
            quote(value)
            if isinstance(value, str)
            else "NULL" if value is None else f"{value}L"
        )

    exprs = [
        f"{func(*map(to_sql_literal, args))} AS c{n}"
        for n, (func, args, _) in enumerate(CASES)
    ]
    return sql(f"SELECT {', '.join(exprs)} FROM $one", one=spark.range(1)).first()


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[case[0].__name__ for case in CASES]
)
def test_scalar_function_returns_expected_value(values, number):
    assert values[number] == CASES[number][2]


def test_quote_round_trips_special_characters(spark):
    raw_text = "it's \\n \\' ${spark.app.name} $one {one} \x00 é 😀 -- /*"
    assert (
        sql(f"SELECT {quote(raw_text)} FROM $one", one=spark.range(1)).first()[0]
        == raw_text
    )
