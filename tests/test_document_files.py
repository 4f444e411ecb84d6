"""Tests for parallel reads and writes of large JSON documents. All inputs, even malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from pagestrata.cli import main
from pagestrata.entities import ENTITIES, LAYERS, PERSON
from pagestrata.sources import folders, json_ranges
from pagestrata.sources.document_files import cut_files, write_documents
from tests.odd_tables import EdgeCaseRowGenerator

SPECIAL_CHAR_TEXT = st.text('"\\,:[]{}^$ é😀\n', max_size=6)
VALUES = st.recursive(
    st.none() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, inner, max_size=3),
    max_leaves=8,
)
MALFORMED_DOCUMENTS = [
    "",
    " ",
    "[]",
    "7",
    "{}{}",
    "{} x",
    "x {}",
    '{"a":[{}]',
    '{"a":[{}]}]',
    '{"a":[{},]}',
    '{"a":[,{}]}',
    '{"a":[{} {}]}',
    '{"a":[{}],}',
    '{"a" [{}]}',
    "{a:[{}]}",
    "{7:[{}]}",
    '{"a":[{"b":}]}',
    '{"a":[{}}]',
    '{"a":[{},"b":1}}',
    '{"a":[{}] "b":[]}',
    '{"a":[{"b":"c\\x"}]}',
    '{"a":[{}],"b":nul}',
    '{"a":["\\',
    "}{",
]


def parse_expected_records(body):
    for section_pos, (section, items) in enumerate(json.loads(body).items(), 1):
        for item_pos, item in enumerate(items if isinstance(items, list) else [], 1):
            if isinstance(item, dict):
                yield section_pos, item_pos, section, item


def collect_scanned_records(scan):
    records_by_file = {}
    for row in sorted(scan.records.collect()):
        record = (row.section_pos, row.item_pos, row.section, json.loads(row.text))
        records_by_file.setdefault(Path(row.file_id).stem, []).append(record)
    return records_by_file


@settings(deadline=None)
@given(
    st.dictionaries(SPECIAL_CHAR_TEXT, st.lists(VALUES, max_size=4), max_size=3),
    st.integers(1, 9),
    st.booleans(),
)
def test_byte_ranges_of_any_size_yield_each_item_once(document, range_bytes, indented):
    text = json.dumps(
        document, indent=1 if indented else None, ensure_ascii=indented
    ).encode()
    file, state, fragments = (
        pa.BufferReader(text),
        json_ranges.ParserState(False, 0),
        [],
    )
    for start in range(0, len(text), range_bytes):
        fragments += pa.table(
            json_ranges.pieces(file, start, start + range_bytes, state)
        ).to_pylist()
        summary = json_ranges.summarise_range(file, start, start + range_bytes)
        depth_delta = summary["inside" if state.quoted else "outside"]
        state = json_ranges.ParserState(
            state.quoted != (summary["quotes"] % 2 == 1), state.depth + depth_delta
        )
    assert state == (False, 0) and all(fragment["role"] for fragment in fragments)
    assert sum(fragment["commas"] for fragment in fragments) == 0
    values = [
        json.loads(fragment["text"])
        for fragment in fragments
        if fragment["text"].strip()
    ]
    assert values == [
        value for section, items in document.items() for value in (section, *items)
    ]


@pytest.mark.parametrize("range_bytes", [None, 97])
def test_scan_matches_json_parser_and_rejects_malformed_files(
    spark, tmp_path, range_bytes
):
    valid_bodies = [
        '{"a":{"b":[{}],"c":{}},"d":"[{}]","e":{},"f":[],"g":[[{}],{"h":"\\\\"}]}',
        " {}\n",
    ]
    bodies = (
        valid_bodies
        + MALFORMED_DOCUMENTS
        + [file["body"] for file in EdgeCaseRowGenerator(4).saved_files()]
    )
    expected, unreadable = {}, set()
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.json").write_bytes(body.encode())
        try:
            expected[str(index)] = list(parse_expected_records(body))
        except (ValueError, AttributeError):
            unreadable.add(str(index))
    scan = cut_files(spark, str(tmp_path), PERSON, range_bytes)
    assert collect_scanned_records(scan) == {
        name: records for name, records in expected.items() if records
    }
    assert {Path(row.file_id).stem for row in scan.unreadable.collect()} == unreadable
    assert len(unreadable) > len(MALFORMED_DOCUMENTS)


def test_single_line_file_is_read_by_multiple_tasks(spark, tmp_path):
    long_record = {"text": '\\"},{' * 200_000, "slashes": "\\" * 300_000}
    sections = {f'"{n}"': [{"n": item} for item in range(20_000 * n)] for n in range(3)}
    body = json.dumps(sections | {"long": [None, long_record, {}]})
    (tmp_path / "persons.json").write_text(body)
    scan = cut_files(spark, str(tmp_path / "persons.json"))
    assert collect_scanned_records(scan) == {
        "persons": list(parse_expected_records(body))
    }
    assert len(scan.records.inputFiles()) > min(
        spark.sparkContext.defaultParallelism, 4
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_documents_are_written_in_parts_and_overwrite_existing_files(
    spark, table, tmp_path, monkeypatch, mounted
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if not mounted:
        unmounted_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            folders, "locate", lambda _, path: (unmounted_fs, path.lstrip("/"))
        )
    rows = {
        row["seq"]: row
        for row in EdgeCaseRowGenerator(5).envelopes(200)
        if row["entity"] != "weapon"
    }
    (tmp_path / "persons.json").write_text("an older and much longer file " * 10_000)
    write_documents(
        session.createDataFrame(table("envelopes", list(rows.values())).toArrow()),
        str(tmp_path),
    )

    assert {path.name for path in tmp_path.iterdir()} == {
        "countries.json",
        "persons.json",
        "weapons.json",
    }
    assert json.loads((tmp_path / "weapons.json").read_bytes()) == {}
    expected = {}
    for row in (rows[seq] for seq in sorted(rows) if rows[seq]["entity"] == "person"):
        input_details = row["details"]
        details = (
            None
            if input_details is None
            else {key: input_details.get(key) for key in PERSON.detail_keys}
        )
        basic = {key: row[column] for key, column in PERSON.entry_keys.items()}
        record = {"basic": basic, "details": details, "error": row["error"]}
        expected.setdefault(row["section"] or "", []).append(record)
    written = (tmp_path / "persons.json").read_bytes()
    assert list(json.loads(written).items()) == list(expected.items())
    assert "Véu".encode() in written and "😀".encode() in written
    monkeypatch.undo()
    assert cut_files(session, str(tmp_path)).records.count() == len(rows)


def test_replaying_export_is_idempotent_and_skips_truncated_file(
    spark, warehouse, odd_dir, tmp_path
):
    folder = tmp_path / "documents"
    main(
        [
            "export",
            "--envelopes",
            f"{odd_dir}/envelopes.parquet",
            "--documents",
            str(folder),
        ],
        spark,
    )
    (folder / "persons.json").write_bytes((folder / "persons.json").read_bytes()[:-4])
    layer_tables = [entity.table(layer) for entity in ENTITIES for layer in LAYERS]
    files_by_run = []
    for _ in range(2):
        main(
            ["replay", "--warehouse", warehouse.root, "--documents", str(folder)], spark
        )
        files_by_run.append(
            {
                name: warehouse.folder(name).data_paths()
                for name in warehouse.tables(layer_tables)
            }
        )
    assert files_by_run[0] == files_by_run[1] and list(files_by_run[0]) == [
        name for name in layer_tables if "persons" not in name
    ]
    assert warehouse.read("unreadable_files").select("entity").collect() == [
        ("person",)
    ]
