"""Byte-exact round-trip tests for the content-addressed WARC archive. All pages and records are synthetic."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagestrata.llm.queries import archived_pages
from pagestrata.llm.warc import WarcArchive, read_warc_files, parse_warc_records

NOON = datetime(2020, 5, 1, 12, tzinfo=UTC)
LARGE_PAYLOAD = "é" * 48 + "\r\n\r\n"
PAGES = [
    (7, "http://a.test/7", LARGE_PAYLOAD),
    (3, "http://a.test/3", LARGE_PAYLOAD),
    (9, "http://a.test/\r\nWARC-Type: x", LARGE_PAYLOAD),
    (7, "http://a.test/7", LARGE_PAYLOAD),
    (None, "http://a.test/", LARGE_PAYLOAD),
    (10, None, "x" * 99),
    (11, "", "x" * 99),
    (12, "u", None),
    (13, "u", ""),
    (14, "u", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 100_000),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return df.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS head")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.add_pages(make_pages_df(spark, PAGES), NOON)
    return archive


def collect_records(archive):
    return sorted(bytes(row.record) for row in archive.records().collect())


def test_large_duplicate_payloads_become_revisits_and_all_payloads_round_trip(archive):
    bodies = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    captures = archive.captures().collect()
    assert len(captures) == len(PAGES)
    for row in captures:
        body = bodies[row.page_id]
        assert (row.payload, row.payload_bytes, row.payload_digest) == (
            body,
            len(body),
            hashlib.sha256(body).hexdigest(),
        )
        assert (row.record_type, row.refers_to) == (
            ("revisit", 3) if row.page_id in (7, 9) else ("response", None)
        )
    assert pq.read_table(f"{archive.path}/payloads").num_rows == len(
        set(bodies.values())
    )


def test_query_marks_duplicate_payloads_of_at_least_100_bytes_as_revisits(
    spark, tmp_path
):
    bodies = ["x" * 99, "é" * 50, "x" * 101, "é" * 49 + "x", "", None] * 3
    rows = [(20 - n, "u", html) for n, html in enumerate(bodies)]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_body, expected = {}, []
    for page_id, _, html in sorted(rows):
        body = (html or "").encode()
        first_id = (
            first_id_by_body.setdefault(body, page_id) if len(body) >= 100 else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(body), hashlib.sha256(body).hexdigest(), *record_fields)
        )
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == expected


def test_exported_files_are_well_formed_and_round_trip(spark, archive, tmp_path):
    archive.export(str(tmp_path / "files"))
    assert all(
        gzip.decompress(file.read_bytes())[:5] in (b"WARC/", b"")
        for file in tmp_path.glob("files/*.gz")
    )
    imported_archive = WarcArchive(spark, str(tmp_path / "copy"))
    imported_archive.add_records(read_warc_files(spark, str(tmp_path / "files")))
    assert collect_records(imported_archive) == collect_records(archive)
    assert (
        imported_archive.captures().filter("page_id = 9").first().payload
        == LARGE_PAYLOAD.encode()
    )


def test_importing_external_records_preserves_bytes_and_deduplicates_payloads(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nX-Odd:  \xff\r\ncontent-length: 3\r\n\r\n\x00\xfe\n"
    (tmp_path / "one.warc").write_bytes(record + b"\r\n\r\n")
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.add_records(read_warc_files(spark, str(tmp_path / "one.warc")))
    assert collect_records(archive) == [record, record]
    assert pq.read_table(f"{archive.path}/payloads").num_rows == 1
    with pytest.raises(ValueError, match="cut off"):
        list(parse_warc_records(io.BytesIO(record[:-1])))


def make_resource_record(payload):
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d" % len(payload)
    return b"\r\n\r\n".join([header, payload, b""])


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parser_streams_records_without_reading_whole_file(pack):
    payload = random.Random(1).randbytes(100_000)
    file = io.BytesIO(pack(make_resource_record(payload)) * 200)
    records = parse_warc_records(file)
    assert next(records)[1] == payload and file.tell() < 20 * len(payload)
    assert sum(parsed_payload == payload for _, parsed_payload in records) == 199


def test_reads_plain_gzipped_and_empty_files_recursively(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    assert read_warc_files(spark, str(tmp_path)).isEmpty()
    (tmp_path / "empty.warc").touch()
    (tmp_path / "plain.warc").write_bytes(
        make_resource_record(b"1")
        + make_resource_record(make_resource_record(b"nested"))
    )
    (tmp_path / "a b/members.gz").write_bytes(
        gzip.compress(make_resource_record(b"2"))
        + gzip.compress(make_resource_record(b""))
    )
    payloads = sorted(
        bytes(row.payload) for row in read_warc_files(spark, str(tmp_path)).collect()
    )
    assert payloads == [b"", b"1", b"2", make_resource_record(b"nested")]


def test_corrupted_payload_is_detected_on_read_and_reinsert(spark, archive, tmp_path):
    # Copy the archive, deliberately corrupting its payloads.
    stored_table = pq.read_table(f"{archive.path}/payloads")
    corrupted_table = pa.table(
        {
            "digest": stored_table["digest"],
            "checksum": [0] * len(stored_table),
            "payload": [b"?"] * len(stored_table),
        }
    )
    pq.write_to_dataset(corrupted_table, tmp_path / "payloads")
    pq.write_to_dataset(pq.read_table(f"{archive.path}/headers"), tmp_path / "headers")
    with pytest.raises(Exception, match="no intact payload"):
        WarcArchive(spark, str(tmp_path)).captures().select("page_id").collect()
    with pytest.raises(ValueError, match="share the digest"):
        WarcArchive(spark, str(tmp_path)).add_pages(
            make_pages_df(spark, PAGES[:1]), NOON
        )


def test_empty_input_creates_empty_archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.add_pages(make_pages_df(spark, []), NOON)
    assert collect_records(archive) == []
