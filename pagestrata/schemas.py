"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

Columns = dict[str, str]


def _typed_columns(data_type: str, names: str) -> Columns:
    return dict.fromkeys(names.split(), data_type)


def _texts(names: str) -> Columns:
    return _typed_columns("STRING", names)


def _longs(names: str) -> Columns:
    return _typed_columns("BIGINT", names)


def _timestamps(names: str) -> Columns:
    return _typed_columns("TIMESTAMP", names)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string (``name TYPE, ...``) for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Fields of an envelope's details struct. Five are misspelled in the source; the bronze layer corrects them.
DETAILS_COLUMNS = (
    _texts("full_name alliance")
    | _longs(
        "millitary_deaths civillian_deaths civillian_holocaust_deaths total_deaths population"
    )
    | _texts("entry_date flag name link country img surname born died category gender")
    | _texts("type caliber capacity lenght barrel_lenght weight range muzzle_velocity")
)
ENTRY_COLUMNS = _longs("seq") | _texts(
    "entity section country_name country_link item_name item_link"
)
ENVELOPE_COLUMNS = (
    ENTRY_COLUMNS | {"details": f"STRUCT<{to_ddl(DETAILS_COLUMNS)}>"} | _texts("error")
)

INPUT_SCHEMAS: dict[str, Columns] = {
    "site_pages": _longs("page_id")
    | _texts("kind url")
    | _timestamps("fetched_at")
    | _texts("html"),
    "fetch_attempts": (
        _longs("attempt_id fetch_id")
        | _texts("url")
        | _typed_columns("INT", "attempt status")
        | _timestamps("ts")
        | _texts("retry_after html")
    ),
    "listings": ENTRY_COLUMNS,
    "envelopes": ENVELOPE_COLUMNS | _timestamps("produced_at"),
    "saved_files": _longs("file_id")
    | _texts("entity stage body")
    | _timestamps("saved_at"),
    "run_events": (
        _longs("event_id run_id")
        | _timestamps("ts")
        | _texts("event_type run_type status table_name op")
        | {"coverage": f"STRUCT<{to_ddl(_longs('total cached fetched errors'))}>"}
    ),
    "pages": _longs("page_id") | _texts("url html"),
}

# Every layer row records its provenance: seq is the envelope's position in its batch, and origin is
# 'load', 'retry', 'stub' or 'seed'. Both are null in rows imported from older versions.
_PROVENANCE_COLUMNS = _timestamps("created_at") | _longs("seq") | _texts("origin")
_QUEUE_STATE_COLUMNS = (
    _texts("payload last_error")
    | _longs("retry_count")
    | _timestamps("created_at updated_at")
    | _longs("first_seq last_seq")
)
_COUNTRY_COLUMNS = _longs("id_alliance") | _texts("country_name link")
_PARENT_COLUMNS = _longs("country_id id_alliance") | _texts("country_name country_link")
_CHILD_QUEUE_COLUMNS = _longs("id raw_id country_id id_alliance") | _texts(
    "legacy_alliance country_name"
)
_COUNTRY_ATTRIBUTES = (
    _texts("full_name")
    | _longs(
        "military_deaths civilian_deaths civilian_holocaust_deaths total_deaths population"
    )
    | _texts("entry_date flag")
)
_PERSON_ATTRIBUTES = _texts("born died category gender img")
_WEAPON_ATTRIBUTES = _texts(
    "origin_country weapon_type caliber capacity length barrel_length weight range_value "
    "muzzle_velocity img"
)


def _raw_schema(columns: Columns) -> Columns:
    return _longs("id") | columns | _texts("payload") | _PROVENANCE_COLUMNS


def _bronze_schema(columns: Columns) -> Columns:
    return _longs("id raw_id") | columns | _PROVENANCE_COLUMNS


def _silver_schema(columns: Columns) -> Columns:
    return _longs("id bronze_id raw_id") | columns | _PROVENANCE_COLUMNS


# Tables whose row changes are counted per run, in dependency order (referenced tables first).
TRACKED_TABLES: dict[str, Columns] = {
    "alliances": _longs("id_alliance") | _texts("alliance_name"),
    "raw_countries": _raw_schema(_COUNTRY_COLUMNS),
    "bronze_countries": _bronze_schema(_COUNTRY_COLUMNS | _COUNTRY_ATTRIBUTES),
    "silver_countries": _silver_schema(_COUNTRY_COLUMNS | _COUNTRY_ATTRIBUTES),
    "retry_countries": _longs("id raw_id")
    | _texts("section country_name link")
    | _QUEUE_STATE_COLUMNS,
    "raw_persons": _raw_schema(_PARENT_COLUMNS | _texts("person_name person_link")),
    "bronze_persons": _bronze_schema(
        _PARENT_COLUMNS
        | _texts("person_name person_link given_name surname")
        | _PERSON_ATTRIBUTES
    ),
    "silver_persons": _silver_schema(
        _PARENT_COLUMNS | _texts("full_name person_link") | _PERSON_ATTRIBUTES
    ),
    "retry_persons": _CHILD_QUEUE_COLUMNS
    | _texts("person_name person_link")
    | _QUEUE_STATE_COLUMNS,
    "raw_weapons": _raw_schema(_PARENT_COLUMNS | _texts("weapon_name weapon_link")),
    "bronze_weapons": _bronze_schema(
        _PARENT_COLUMNS | _texts("weapon_name weapon_link") | _WEAPON_ATTRIBUTES
    ),
    "silver_weapons": _silver_schema(
        _PARENT_COLUMNS | _texts("full_name weapon_link") | _WEAPON_ATTRIBUTES
    ),
    "retry_weapons": _CHILD_QUEUE_COLUMNS
    | _texts("weapon_name weapon_link")
    | _QUEUE_STATE_COLUMNS,
}
TABLES: dict[str, Columns] = TRACKED_TABLES | {
    "run_log": (
        _longs("id")
        | _texts("run_type status")
        | _timestamps("started_at finished_at")
        | _longs("inserted_rows updated_rows deleted_rows affected_rows stub_rows")
    ),
    "cache_log": (
        _longs("id run_id event_id")
        | _timestamps("logged_at")
        | _longs("total cached fetched errors")
    ),
}
# Side outputs that jobs write for manual review or for downstream jobs.
AUXILIARY_TABLES: dict[str, Columns] = {
    "rejects": _longs("run_id") | ENTRY_COLUMNS | _texts("error"),
    "unreadable_files": _longs("run_id") | _texts("file_id entity"),
    "recovered_pages": _texts("link") | _longs("run_id page_ref"),
    "refused_rows": _longs("run_id")
    | _texts("table_name")
    | _longs("id")
    | _texts("reason record"),
    "violations": _texts("table_name") | _longs("id") | _texts("rule"),
}
ALL_TABLES = TABLES | AUXILIARY_TABLES

# Legacy person and weapon retry rows store the alliance name instead of a foreign key.
LEGACY_COLUMNS = ("legacy_alliance",)
# Required columns that may be null in legacy data. Such rows are kept unchanged and reported by validation.
NULLABLE_EXCEPTIONS = (("raw_weapons", "payload"),)
FOREIGN_KEY_COLUMNS = ("id_alliance", "country_id", "raw_id", "bronze_id")


def id_column(table: str) -> str:
    """Return the name of the table's primary key column."""
    return "id_alliance" if table == "alliances" else "id"


def required_columns(table: str) -> list[str]:
    """Return the table's non-nullable columns."""
    required = (id_column(table), "alliance_name", "payload", "started_at", "logged_at")
    columns = TABLES.get(table, ())
    return [
        name
        for name in columns
        if name in required and (table, name) not in NULLABLE_EXCEPTIONS
    ]
