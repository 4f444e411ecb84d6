"""WARC parsing and a content-addressed archive that deduplicates payloads by SHA-256 digest.

Each record is split into ``head``, the raw bytes of its WARC and HTTP headers, and ``payload``.
The archive stores them in two Parquet tables, which are joined to reconstruct the original bytes.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sources.files import FileSystem
from pagestrata.sources.folders import list_files, locate
from pagestrata.sqltext import quote, sql

MIN_REVISIT_BYTES = 100

_HEADER_SCHEMA = "head BINARY, digest STRING"
_PAYLOAD_SCHEMA = "digest STRING, checksum BIGINT, payload BINARY"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_CRLF = quote("\r\n")
_HEADER_TERMINATOR = quote("\r\n\r\n")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20
_FILE_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class WarcArchive:
    """A content-addressed archive in the directory ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def add_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Append one record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

        Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest id is
        stored as a response and the others as revisits of it. Null html becomes an empty payload, a null
        url omits the target URI, and line breaks in a url are percent-encoded. Duplicate rows produce
        duplicate records, and a page with a null id is always a response. Pages are never split across
        records, and empty input adds no records.
        """
        payloads_df = pages.selectExpr(
            "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
        )
        self._store_payloads(payloads_df)
        captures_df = materialize(
            payloads_df.selectExpr(
                "page_id",
                "url",
                "sha2(payload, 256) AS digest",
                "length(payload) AS size",
            )
        )
        originals_df = sql(
            f"""SELECT digest, min(page_id) AS original FROM $captures WHERE size >= {min_revisit_bytes}
                GROUP BY digest HAVING count(*) > 1""",
            captures=captures_df,
        )
        records_df = lookup_join(captures_df, originals_df, ["digest"])
        self._store_headers(
            records_df.selectExpr(f"{_build_page_header(fetched_at)} AS head", "digest")
        )

    def add_records(self, records: DataFrame) -> None:
        """Append rows of ``head`` and ``payload``, such as the output of :func:`read_warc_files`.

        A revisit is linked to its payload only if it references it by a hexadecimal SHA-256 digest.
        """
        records = materialize(
            records.selectExpr("head", "coalesce(payload, X'') AS payload")
        )
        self._store_payloads(records.filter(f"NOT {_is_revisit()}"))
        referenced_digest = f"nullif(regexp_extract({_extract_header_field('WARC-Payload-Digest')}, '^sha256:([0-9a-f]+)$'), '')"
        self._store_headers(
            records.selectExpr(
                "head",
                f"IF({_is_revisit()}, {referenced_digest}, sha2(payload, 256)) AS digest",
            )
        )

    def captures(self) -> DataFrame:
        """Return every record with its full payload, resolving revisits to the payload they reference.

        Digests are recomputed on read, which fails if a non-revisit record's payload is missing or corrupt.
        """
        payloads_df = self._read("payloads", _PAYLOAD_SCHEMA).selectExpr(
            "sha2(payload, 256) AS digest",
            "CAST(length(payload) AS BIGINT) AS payload_bytes",
            "payload",
        )
        records_df = lookup_join(
            self._read("headers", _HEADER_SCHEMA), payloads_df, ["digest"]
        )
        error_expr = (
            "raise_error(concat('no intact payload is stored for digest ', digest))"
        )
        verified_df = records_df.filter(
            f"IF(payload_bytes IS NULL AND NOT {_is_revisit()}, {error_expr}, true)"
        )
        return verified_df.selectExpr(
            f"{_extract_page_id('WARC-Record-ID')} AS page_id",
            f"{_extract_header_field('WARC-Target-URI')} AS url",
            f"{_extract_header_field('WARC-Type')} AS record_type",
            f"{_extract_page_id('WARC-Refers-To')} AS refers_to",
            "digest AS payload_digest",
            "payload_bytes",
            "head",
            "payload",
        )

    def records(self) -> DataFrame:
        """Return the original bytes of each ``record``, excluding the trailing record separator."""
        return self.captures().selectExpr(
            f"IF({_is_revisit()}, head, concat(head, payload)) AS record"
        )

    def export(self, output_dir: str, compression: str = "gzip") -> None:
        """Write the records as standard WARC files, one per task."""
        records_df = self.records().selectExpr("CAST(record AS STRING)")
        records_df.write.text(output_dir, compression=compression, lineSep="\r\n\r\n")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def _store_headers(self, headers: DataFrame) -> None:
        headers.write.parquet(f"{self.path}/headers", mode="append", compression="zstd")

    def _store_payloads(self, df: DataFrame) -> None:
        """Append payloads that are not yet stored, then check for digest collisions.

        Payloads are deduplicated byte for byte within the batch, and by digest and checksum against stored ones.
        """
        distinct_df = df.select("payload").distinct()
        new_df = distinct_df.selectExpr(
            "sha2(payload, 256) AS digest", "xxhash64(payload) AS checksum", "payload"
        )
        if FileSystem(self.spark, self.path).exists(f"{self.path}/payloads"):
            new_df = new_df.join(
                self._read("payloads", _PAYLOAD_SCHEMA), ["digest", "checksum"], "anti"
            )
        new_df.write.parquet(f"{self.path}/payloads", mode="append", compression="zstd")
        if (
            collision := self._read("payloads", _PAYLOAD_SCHEMA)
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(f"different payloads share the digest {collision.digest}")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from a plain or gzipped WARC file, or a directory of them.

    Files are read in parallel and streamed, so a task buffers only a small batch of records regardless of
    file size. An empty file or directory returns no rows.
    """
    fs, _ = locate(spark, path)

    def iter_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, bytes]]:
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            with fs.open_input_stream(file_path, compression=None) as file:
                yield from parse_warc_records(file)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for head, payload in iter_records(batches):
            records.append({"head": head, "payload": payload})
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    files_df, metrics = materialize_with_metrics(
        list_files(spark, path), files="count(*)", size="sum(size)"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (metrics["size"] or 0) // _FILE_BYTES_PER_TASK,
    )
    paths_df = files_df.select("path").repartition(
        min(num_partitions, metrics["files"]) or 1
    )
    return paths_df.mapInArrow(read_partition, "head BINARY, payload BINARY")


def parse_warc_records(file: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` pairs from a WARC file. Raise ``ValueError`` on a malformed or truncated record."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.open(stream)
    while header := stream.readline():
        while not header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?im)^Content-Length: *(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"a WARC record is cut off: {header[:80]!r}")
        payload_offset = 0
        if re.search(rb"(?im)^WARC-Type: *revisit", header):
            payload_offset = len(block)
        elif re.search(rb"(?im)^Content-Type: *application/http", header):
            payload_offset = len(block) - len(block.partition(b"\r\n\r\n")[2])
        yield header + block[:payload_offset], block[payload_offset:]


def _build_page_header(fetched_at: datetime) -> str:
    """Build a SQL expression for ``head`` from ``page_id``, ``url``, ``digest``, ``size`` and ``original``."""
    http_header = f"concat({quote(_HTTP_HEADER_PREFIX)}, size, {_HEADER_TERMINATOR})"
    fields = {
        "WARC-Type": "IF(original < page_id, 'revisit', 'response')",
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": quote(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": r"replace(replace(url, '\r', '%0D'), '\n', '%0A')",
        "WARC-Payload-Digest": "concat('sha256:', digest)",
        "WARC-Profile": f"IF(original < page_id, {quote(_REVISIT_PROFILE)}, NULL)",
        "WARC-Refers-To": f"IF(original < page_id, {_build_record_id('original')}, NULL)",
        "Content-Type": quote("application/http; msgtype=response"),
        "Content-Length": f"length({http_header}) + IF(original < page_id, 0, size)",
    }
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return f"CAST(concat(concat_ws({_CRLF}, 'WARC/1.1', {lines}), {_HEADER_TERMINATOR}, {http_header}) AS BINARY)"


def _build_record_id(page_id: str) -> str:
    return f"concat('<urn:page:', coalesce(CAST({page_id} AS STRING), ''), ':', left(digest, 16), '>')"


def _extract_header_field(field_name: str) -> str:
    """Build a SQL expression that extracts a WARC header field from ``head``, or null if it is absent."""
    header = f"substring_index(CAST(head AS STRING), {_HEADER_TERMINATOR}, 1)"
    pattern = quote(rf"(?i)\r\n{field_name}: *([^\r]*)")
    return f"get(regexp_extract_all({header}, {pattern}, 1), 0)"


def _extract_page_id(field_name: str) -> str:
    return f"try_cast(regexp_extract({_extract_header_field(field_name)}, '^<urn:page:(-?[0-9]+):') AS BIGINT)"


def _is_revisit() -> str:
    return f"(lower({_extract_header_field('WARC-Type')}) <=> 'revisit')"
