"""SQL expressions for serialising and parsing the JSON payloads in raw rows, queue rows and saved files."""

from __future__ import annotations

from pagestrata.sqltext import let

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false')"


def to_json_payload(record: str) -> str:
    """Serialise a struct to JSON, keeping null fields and leaving non-ASCII text unescaped."""
    return f"to_json({record}, map('ignoreNullFields', 'false'))"


def parse_json_object(text: str, data_type: str) -> str:
    """Parse ``text`` as a struct or map. Returns null unless it is exactly one complete JSON object.

    On its own, ``from_json`` accepts trailing text and returns a struct of nulls for a truncated
    object. Wrapping the input as the first element of a two-element array makes both cases fail to parse.
    """
    parsed_array = f"from_json(concat('[', {text}, ',null]'), 'ARRAY<{data_type}>', {_STRICT_JSON_OPTIONS})"
    return let("items", parsed_array, "IF(size(items) = 2, items[0], NULL)")


def is_valid_json(text: str) -> str:
    """Check whether ``text`` is exactly one complete JSON value."""
    return f"(size(from_json(concat('[', {text}, ',null]'), 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})) <=> 2)"


def has_details(payload: str) -> str:
    """Check whether a raw row's payload is a JSON object with a (possibly empty) ``details`` object."""
    return f"({parse_json_object(payload, 'STRUCT<details STRUCT<name STRING>>')}.details IS NOT NULL)"
