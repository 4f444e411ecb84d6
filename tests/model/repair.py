"""Reference model for the repair job, mutating lists of rows in place."""

from tests.model.basics import LINK_COLUMNS, PLURALS, first_by_key, copy_stored_tables


def _logical_key(link):
    return lambda row: (row["id_alliance"], row["country_name"], row[link] or "")


def _nulls_distinct_key(*columns):
    """Return a key function with NULLS DISTINCT semantics: a key containing a null never matches another."""

    def get_key(row):
        values = tuple(row[name] for name in columns)
        return object() if None in values else values

    return get_key


def _backfill_column(rows, column, source_rows, key, source_key, source_column):
    oldest_by_key = first_by_key(source_rows, source_key)
    for row in rows:
        if row[column] is None:
            row[column] = oldest_by_key.get(key(row), {}).get(source_column)


def _delete_rows(rows, predicate):
    deleted_ids = {row["id"] for row in rows if predicate(row)}
    rows[:] = [row for row in rows if row["id"] not in deleted_ids]
    return deleted_ids


def _deduplicate(rows, key):
    retained_ids = {row["id"] for row in first_by_key(rows, key).values()}
    return _delete_rows(rows, lambda row: row["id"] not in retained_ids)


_BY_ID = _nulls_distinct_key("id")
_BY_RAW = _nulls_distinct_key("raw_id")
_BY_BRONZE = _nulls_distinct_key("bronze_id")


def _position_key(entity):
    return _nulls_distinct_key(
        "section" if entity == "country" else "id_alliance", LINK_COLUMNS[entity]
    )


def _seed_parent_countries(countries, entity, raw):
    existing_keys = set(map(_logical_key("link"), countries))
    for row in raw:
        has_country = row["country_name"] is not None or row["country_link"] is not None
        if (
            row["id_alliance"] is not None
            and has_country
            and _logical_key("country_link")(row) not in existing_keys
        ):
            existing_keys.add(_logical_key("country_link")(row))
            countries.append(
                row | {"id": ("seed", entity, row["id"]), "link": row["country_link"]}
            )


def _backfill_child_tables(entity, countries, raw, bronze, silver, retry):
    by_name = _nulls_distinct_key("id_alliance", "country_name")
    _backfill_column(
        [row for row in raw if row["country_link"] is None],
        "country_id",
        countries,
        by_name,
        by_name,
        "id",
    )
    _backfill_column(
        raw,
        "country_id",
        countries,
        _nulls_distinct_key("id_alliance", "country_link"),
        _nulls_distinct_key("id_alliance", "link"),
        "id",
    )
    _backfill_column(bronze, "country_id", raw, _BY_RAW, _BY_ID, "country_id")
    for column in ("raw_id", "country_id"):
        _backfill_column(silver, column, bronze, _BY_BRONZE, _BY_ID, column)
    _backfill_column(retry, "id_alliance", raw, _BY_RAW, _BY_ID, "id_alliance")
    _backfill_column(
        retry, "raw_id", raw, _position_key(entity), _position_key(entity), "id"
    )
    _backfill_column(retry, "country_id", raw, _BY_RAW, _BY_ID, "country_id")


def _clean_entity_tables(entity, raw, bronze, silver, retry):
    deleted_raw_ids = _deduplicate(raw, _logical_key(LINK_COLUMNS[entity]))
    deleted_bronze_ids = _delete_rows(
        bronze, lambda row: row["raw_id"] in deleted_raw_ids
    ) | _deduplicate(bronze, _BY_RAW)
    _delete_rows(
        silver,
        lambda row: row["raw_id"] in deleted_raw_ids
        or row["bronze_id"] in deleted_bronze_ids,
    )
    _delete_rows(retry, lambda row: row["raw_id"] in deleted_raw_ids)
    for rows, key in (
        (silver, _BY_BRONZE),
        (silver, _logical_key(LINK_COLUMNS[entity])),
        (retry, _position_key(entity)),
    ):
        _deduplicate(rows, key)
    raw_ids = {row["id"] for row in raw}
    _delete_rows(bronze, lambda row: row["raw_id"] not in raw_ids)
    bronze_ids = {row["id"] for row in bronze}
    _delete_rows(
        silver,
        lambda row: row["raw_id"] not in raw_ids or row["bronze_id"] not in bronze_ids,
    )


def build_repaired_tables(data):
    """Return a repaired copy of the stored tables. Seeded countries use tuples as placeholder IDs."""
    tables = copy_stored_tables(data)
    country_tables = tables["country"]
    for entity in ("person", "weapon"):
        queue = tables[entity]["retry"]
        by_name = _nulls_distinct_key("alliance_name")
        _backfill_column(
            queue,
            "id_alliance",
            data["alliances"],
            _nulls_distinct_key("legacy_alliance"),
            by_name,
            "id_alliance",
        )
        _deduplicate(queue, _position_key(entity))
        _seed_parent_countries(country_tables["raw"], entity, tables[entity]["raw"])
    for entity in ("person", "weapon"):
        _backfill_child_tables(entity, country_tables["raw"], **tables[entity])
    names = {row["id_alliance"]: row["alliance_name"] for row in data["alliances"]}
    raw_with_section = [
        row | {"section": names.get(row["id_alliance"])}
        for row in country_tables["raw"]
    ]
    _backfill_column(
        country_tables["silver"],
        "raw_id",
        country_tables["bronze"],
        _BY_BRONZE,
        _BY_ID,
        "raw_id",
    )
    _backfill_column(
        country_tables["retry"],
        "raw_id",
        raw_with_section,
        _position_key("country"),
        _position_key("country"),
        "id",
    )
    for entity in tables:
        _clean_entity_tables(entity, **tables[entity])
    return tables


def all_entities_repair_job(data):
    tables = build_repaired_tables(data)
    parents = {row["id"]: row for row in tables["country"]["raw"]}
    for entity, stages in tables.items():
        for stage, rows in stages.items():
            for row in (row for row in rows if isinstance(row["id"], int)):
                raw_id = None if stage == "raw" else row["raw_id"]
                parent = parents.get(
                    raw_id if entity == "country" else row["country_id"], {}
                )
                yield {
                    "table_name": f"{stage}_{PLURALS[entity]}",
                    "id": row["id"],
                    "id_alliance": row.get("id_alliance"),
                    "raw_id": raw_id if isinstance(raw_id, int) else None,
                    "parent_name": parent.get("country_name"),
                    "parent_link": parent.get("link"),
                }


def warehouse_repair_job(data):
    data["weapon_layers"] = []
    return [
        row
        for row in all_entities_repair_job(data)
        if row["table_name"].endswith("persons")
    ]


_PERSON_KEYS = {
    "raw_countries": {"key": _logical_key("link")},
    "raw_persons": {"key": _logical_key("person_link")},
    "bronze_persons": {"raw_id": _BY_RAW},
    "silver_persons": {"bronze_id": _BY_BRONZE, "key": _logical_key("person_link")},
    "retry_persons": {"key": _position_key("person")},
}


def _find_duplicates(rows, key):
    """Map each duplicate row's ID to the ID of the oldest row with the same key."""
    oldest_by_key = {}
    kept_id_by_id = {
        row["id"]: oldest_by_key.setdefault(key(row), row["id"]) for row in rows
    }
    return {
        row_id: kept_id
        for row_id, kept_id in kept_id_by_id.items()
        if row_id != kept_id
    }


def dedup_layers(data):
    for table, keys in _PERSON_KEYS.items():
        duplicates = {}
        for key in keys.values():
            duplicates |= _find_duplicates(
                [row for row in data[table] if row["id"] not in duplicates], key
            )
        yield from (
            {"table_name": table, "id": row_id, "kept_id": duplicates[row_id]}
            for row_id in duplicates
        )


def constraint_violations(data):
    fk_targets = {
        "country_id": "raw_countries",
        "raw_id": "raw_persons",
        "bronze_id": "bronze_persons",
    }
    valid_ids = {
        column: {row["id"] for row in data[target]}
        for column, target in fk_targets.items()
    }
    valid_ids["id_alliance"] = {row["id_alliance"] for row in data["alliances"]}
    for table, keys in _PERSON_KEYS.items():
        keys = keys if table.startswith("raw") else keys | {"raw_id": _BY_RAW}
        violations = [
            (row_id, f"duplicate_{name}")
            for name, key in keys.items()
            for row_id in _find_duplicates(data[table], key)
        ]
        for row in data[table]:
            for column in valid_ids.keys() & row.keys():
                if row[column] is not None and row[column] not in valid_ids[column]:
                    violations.append((row["id"], f"dangling_{column}"))
                elif (
                    row[column] is None
                    and column in ("raw_id", "bronze_id")
                    and table != "retry_persons"
                ):
                    violations.append((row["id"], f"missing_{column}"))
        yield from (
            {"table_name": table, "id": row_id, "rule": rule}
            for row_id, rule in violations
        )
