"""Read and write ``{section: [record, ...]}`` JSON documents as single files of any size.

Reads and writes of a file are split across tasks. No task holds more than one byte range plus one record.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import ENTITIES, Entity
from pagestrata.functions.payloads import is_valid_json
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.layers import envelope_payload_expr
from pagestrata.scratch import (
    materialize,
    materialize_compressed,
    materialize_with_metrics,
)
from pagestrata.session import map_in_parallel
from pagestrata.sources import json_ranges
from pagestrata.sources.documents import ScanResult
from pagestrata.sources.folders import list_files, locate, write_single_file
from pagestrata.sqltext import case_when, quote, sql

cloudpickle.register_pickle_by_value(json_ranges)

# Input is split into one byte range per core, with the range size clamped to these bounds.
MIN_RANGE_BYTES = 256 << 10
MAX_RANGE_BYTES = 16 << 20
ENTITY_BY_FILE_NAME: Mapping[str, Entity] = {
    f"{entity.plural}.json": entity for entity in ENTITIES
}

_WHITESPACE = quote(" \t\r\n")
_PRECEDING_RANGES_WINDOW = "PARTITION BY file_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def write_documents(envelopes_df: DataFrame, output_dir: str) -> None:
    """Write envelopes to the ``ENTITY_BY_FILE_NAME`` files, overwriting them. ``seq`` must be unique."""

    def write_document(file_name: str) -> None:
        write_single_file(
            _document_lines(envelopes_df, ENTITY_BY_FILE_NAME[file_name]),
            output_dir,
            file_name,
        )

    map_in_parallel(envelopes_df.sparkSession, write_document, ENTITY_BY_FILE_NAME)


def cut_files(
    spark: SparkSession,
    path: str,
    entity: Entity | None = None,
    range_bytes: int | None = None,
) -> ScanResult:
    """Split one ``.json`` file, or all under a directory, into records like :func:`.documents.cut_bodies`.

    If ``entity`` is given, every file is read as that entity; otherwise only files named in
    ``ENTITY_BY_FILE_NAME`` are read. The file path is used as ``file_id``. Any JSON formatting is accepted,
    and a file that is malformed anywhere yields no records.
    """
    filesystem, _ = locate(spark, path)
    entity_by_name_expr = case_when(
        "name", {name: quote(e.name) for name, e in ENTITY_BY_FILE_NAME.items()}
    )
    files_df = list_files(spark, path).filter("endswith(name, '.json')")
    entity_expr = quote(entity.name) if entity else entity_by_name_expr
    files_df = files_df.selectExpr(
        "path AS file_id", f"{entity_expr} AS entity", "size"
    )
    files_df, metrics = materialize_with_metrics(
        files_df.filter("entity IS NOT NULL"), size="coalesce(sum(size), 0)"
    )
    bytes_per_core = metrics["size"] // spark.sparkContext.defaultParallelism + 1
    range_size = range_bytes or min(
        max(bytes_per_core, MIN_RANGE_BYTES), MAX_RANGE_BYTES
    )
    num_tasks = math.ceil(
        (metrics["size"] + 1) / max(range_size, min(bytes_per_core, MAX_RANGE_BYTES))
    )

    ranges_df = files_df.selectExpr(
        "file_id",
        f"explode(sequence(0L, greatest(size - 1, 0), {range_size})) AS start",
    )
    ranges_df = materialize(
        _with_parser_states(filesystem, ranges_df.repartition(num_tasks), range_size)
    )
    fragments_df = materialize_compressed(
        _validate_fragments(
            _split_into_fragments(
                filesystem, ranges_df.repartition(num_tasks), range_size
            )
        )
    )
    carryover_df = materialize(
        lookup_join(
            _compute_range_carryover(fragments_df), files_df.drop("size"), ["file_id"]
        )
    )
    objects_df = fragments_df.filter(f"is_item AND startswith(text, {quote('{')})")
    records_df = lookup_join(
        objects_df, carryover_df, ["start", "file_id"], "inner"
    ).selectExpr(
        "file_id",
        "int(sections_before + sections) AS section_pos",
        "IF(sections = 0, items_before, 0) + items AS item_pos",
        "entity",
        "coalesce(section, section_before) AS section",
        "text",
    )
    return ScanResult(
        records_df,
        lookup_join(files_df, carryover_df, ["file_id"], "anti").select(
            "file_id", "entity"
        ),
    )


def _document_lines(envelopes_df: DataFrame, entity: Entity) -> DataFrame:
    """Serialize an entity's envelopes as a JSON document with one record per line.

    Sections are ordered by their minimum ``seq`` and records by ``seq``. A null section is written as ``''``.
    """
    entity_df = filter_by_entities(envelopes_df, [entity]).selectExpr(
        "*", "coalesce(section, '') AS title"
    )
    sections_df, metrics = materialize_with_metrics(
        sql(
            "SELECT title, min(seq) AS opened_at FROM $rows GROUP BY title",
            rows=entity_df,
        ),
        first="min(opened_at)",
    )
    footer = "}" if metrics["first"] is None else "]}"
    header_footer_df = entity_df.sparkSession.sql(
        f"VALUES (0, '{{'), (2, '{footer}') AS ends(part, line)"
    )
    lines_df = lookup_join(entity_df, sections_df, ["title"]).selectExpr(
        "*", "1 AS part"
    )
    key_expr = "regexp_extract(to_json(array(title)), '(?s)^.(.*).')"
    prefix_expr = f"IF(seq = opened_at, concat(IF(seq = {metrics['first'] or 0}L, '', '],'), {key_expr}, ':['), ',')"
    sorted_df = lines_df.unionByName(
        header_footer_df, allowMissingColumns=True
    ).orderBy("part", "opened_at", "seq")
    return sorted_df.selectExpr(
        f"coalesce(line, concat({prefix_expr}, {envelope_payload_expr(entity)})) AS line"
    )


def _with_parser_states(
    filesystem: fs.FileSystem, ranges_df: DataFrame, range_size: int
) -> DataFrame:
    """Add the parser state (``quoted``, ``depth``) at the start of each range and drop truncated files."""

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(row["file_id"]) as file:
                summary = json_ranges.summarise_range(
                    file, row["start"], row["start"] + range_size
                )
            yield pa.RecordBatch.from_pylist([row | summary])

    schema = (
        "file_id STRING, start BIGINT, quotes BIGINT, outside BIGINT, inside BIGINT"
    )
    return sql(
        f"""
        WITH quoting AS (SELECT *, coalesce(sum(quotes) OVER ({_PRECEDING_RANGES_WINDOW}), 0) % 2 = 1 AS quoted FROM $ranges),
             changes AS (SELECT *, IF(quoted, inside, outside) AS change FROM quoting),
             states AS (SELECT file_id, start, quoted, coalesce(sum(change) OVER ({_PRECEDING_RANGES_WINDOW}), 0) AS depth,
                               sum(quotes) OVER file % 2 = 0 AND sum(change) OVER file = 0 AS is_closed
                        FROM changes WINDOW file AS (PARTITION BY file_id))
        SELECT * EXCEPT (is_closed) FROM states WHERE is_closed
        """,
        ranges=ranges_df.mapInArrow(summarize_ranges, schema),
    )


def _split_into_fragments(
    filesystem: fs.FileSystem, ranges_df: DataFrame, range_size: int
) -> DataFrame:
    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            state = json_ranges.ParserState(row["quoted"], row["depth"])
            with filesystem.open_input_file(row["file_id"]) as file:
                columns = json_ranges.pieces(
                    file, row["start"], row["start"] + range_size, state
                )
            key_columns = {
                name: pa.repeat(row[name], len(columns["place"]))
                for name in ("file_id", "start")
            }
            yield pa.record_batch(key_columns | columns)

    return ranges_df.mapInArrow(
        split_ranges,
        "file_id STRING, start BIGINT, place BIGINT, role STRING, text BINARY, "
        "sections BIGINT, key BINARY, items BIGINT, commas BIGINT",
    )


def _validate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Decode fragments as UTF-8 and add ``is_valid``, which checks each fragment against its role."""
    return sql(
        f"""
        SELECT * EXCEPT (role, key), startswith(role, 'item') AS is_item,
               get(from_json(concat('[', make_valid_utf8(string(key)), ']'), 'ARRAY<STRING>'), 0) AS section,
               CASE WHEN role IS NULL THEN false
                    WHEN text = '' THEN endswith(role, 'gap')
                    WHEN role = 'gap' OR role IN ('section', 'key') AND NOT startswith(text, '"') THEN false
                    ELSE {is_valid_json("text")} END AS is_valid
        FROM (SELECT * EXCEPT (text), btrim(make_valid_utf8(string(text)), {_WHITESPACE}) AS text
              FROM $pieces)
        """,
        pieces=fragments_df,
    )


def _compute_range_carryover(fragments_df: DataFrame) -> DataFrame:
    """For each range of a valid file, compute the section and counts carried over from preceding ranges."""
    return sql(
        f"""
        WITH ranges AS (
            SELECT file_id, start, max(sections) AS sections, max_by(section, place) AS section,
                   max_by(items, place) AS items, bool_and(is_valid) AS is_valid, sum(commas) AS commas
            FROM $pieces GROUP BY start, file_id),
        numbered AS (SELECT *, coalesce(sum(sections) OVER ({_PRECEDING_RANGES_WINDOW}), 0) AS sections_before FROM ranges),
        counted AS (
            SELECT *, sum(items) OVER (PARTITION BY file_id, sections_before + sections ORDER BY start)
                          AS so_far
            FROM numbered),
        carried AS (
            SELECT file_id, start, sections_before, last(so_far) OVER ({_PRECEDING_RANGES_WINDOW}) AS items_before,
                   last(section, true) OVER ({_PRECEDING_RANGES_WINDOW}) AS section_before,
                   bool_and(is_valid) OVER file AND sum(commas) OVER file = 0 AS is_readable
            FROM counted WINDOW file AS (PARTITION BY file_id))
        SELECT * EXCEPT (is_readable) FROM carried WHERE is_readable
        """,
        pieces=fragments_df,
    )
