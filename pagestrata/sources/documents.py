"""Parse the ``{section: [record, ...]}`` JSON documents saved by single-machine runs.

A documents table has the columns ``file_id``, ``entity`` and ``body``. Each record keeps its position
in the document as ``section_pos`` and ``item_pos``, because order determines which record takes precedence.
Documents stored as files are split by :mod:`.document_files` instead, but are still decoded here.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.functions.payloads import parse_json_object
from pagestrata.operators.entries import ENTRY_JSON_SCHEMA, entry_from_json
from pagestrata.operators.partitions import repartition_small_input
from pagestrata.schemas import ENVELOPE_COLUMNS
from pagestrata.scratch import materialize
from pagestrata.sqltext import aliased_select_list, quote, sql

_SECTIONS = parse_json_object("body", "MAP<STRING, STRING>")
_JSON_STRING_PATTERN = quote(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"')


class ScanResult(NamedTuple):
    """Extracted ``records``, and the ``unreadable`` documents that are not a single complete JSON object."""

    records: DataFrame
    unreadable: DataFrame


def decode_listings(texts: ScanResult) -> ScanResult:
    """Parse the records of saved link lists into listing entries."""
    return _decode(texts, ENTRY_JSON_SCHEMA, entry_from_json("record", plain_link=True))


def decode_envelopes(texts: ScanResult) -> ScanResult:
    """Parse saved extraction results into envelopes, keeping the source field names in ``details``."""
    return _decode(
        texts,
        f"STRUCT<basic {ENTRY_JSON_SCHEMA}, details {ENVELOPE_COLUMNS['details']}, error STRING>",
        entry_from_json("record.basic")
        | {"details": "record.details", "error": "record.error"},
    )


def cut_bodies(documents: DataFrame) -> ScanResult:
    """Split each body into one JSON ``text`` row per record, materialized so any task can decode them."""
    # from_json returns the same text for an object and for a string that contains one. To tell them apart,
    # parse a copy of the array with every string emptied, where only real objects start with a brace.
    masked_items_expr = f"""from_json(regexp_replace(list, {_JSON_STRING_PATTERN}, '""'), 'ARRAY<STRING>')"""
    records_df = sql(
        f"""
        WITH sections AS (
            SELECT file_id, entity, readable, place + 1 AS section_pos,
                   pair.key AS section, pair.value AS list
            FROM (SELECT *, parsed IS NOT NULL AS readable
                  FROM (SELECT *, {_SECTIONS} AS parsed FROM $documents))
            LATERAL VIEW OUTER posexplode(map_entries(parsed)) AS place, pair)
        SELECT file_id, section_pos, place + 1 AS item_pos, entity, section, text
        FROM sections LATERAL VIEW OUTER posexplode(zip_with(
            from_json(list, 'ARRAY<STRING>'), {masked_items_expr},
            (item, shape) -> IF(startswith(shape, {quote("{")}), item, NULL))) AS place, text
        WHERE text IS NOT NULL OR NOT readable
        """,
        documents=repartition_small_input(documents),
    )
    records_df = materialize(records_df)
    unreadable_df = records_df.filter("item_pos IS NULL").selectExpr(
        "file_id", "entity"
    )
    return ScanResult(records_df.filter("text IS NOT NULL"), unreadable_df)


def _decode(
    texts: ScanResult, record_schema: str, column_exprs: dict[str, str]
) -> ScanResult:
    decoded_df = texts.records.selectExpr(
        "*", f"from_json(text, {quote(record_schema)}) AS record"
    )
    records_df = sql(
        f"SELECT * EXCEPT (text, record), {aliased_select_list(column_exprs)} FROM $decoded",
        decoded=decoded_df,
    )
    return ScanResult(records_df, texts.unreadable)
