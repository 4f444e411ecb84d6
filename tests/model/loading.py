"""Reference model for the load, retry queue and parent lookup queries, applying envelopes sequentially."""

from tests.model.basics import (
    clean,
    parse_json_object,
    long_or_none,
    first_by_key,
    get_entity_link,
    split_name,
)

COUNTRY_KEYS = {
    "military_deaths": "millitary_deaths",
    "civilian_deaths": "civillian_deaths",
    "civilian_holocaust_deaths": "civillian_holocaust_deaths",
}
WEAPON_KEYS = {"length": "lenght", "barrel_length": "barrel_lenght"}
SOURCE_KEYS = (
    COUNTRY_KEYS | WEAPON_KEYS | {"weapon_type": "type", "range_value": "range"}
)


def route(envelope):
    if envelope["details"] is not None:
        return "load"
    return "retry" if "429" in (envelope["error"] or "") else "reject"


def accepted(envelopes):
    for row in envelopes:
        if route(row) != "reject":
            yield row | {
                "alliance": clean(row["section"]),
                "link_key": get_entity_link(row) or "",
            }


def raw_key(row):
    return row["entity"], row["alliance"], row["country_name"], row["link_key"]


def silver_values(envelope):
    """Return the silver column values derived from an envelope's details."""
    details = envelope["details"]
    values = details | {name: details.get(key) for name, key in SOURCE_KEYS.items()}
    if envelope["entity"] == "country":
        parts = [values["military_deaths"], values["civilian_deaths"]]
        if values.get("total_deaths") is None:
            values["total_deaths"] = None if None in parts else long_or_none(sum(parts))
        values.pop("alliance", None)
        full_name = values.get("full_name") or envelope["country_name"]
        return values | {"full_name": full_name, "link": envelope["country_link"]}
    listing_name = clean(envelope["item_name"]) or None
    if envelope["entity"] == "weapon":
        trimmed = {
            k: (v.strip() or None) if isinstance(v, str) else v
            for k, v in values.items()
        }
        weapon_fields = {
            "weapon_link": envelope["item_link"],
            "origin_country": trimmed.get("country"),
        }
        return (
            trimmed | weapon_fields | {"full_name": trimmed.get("name") or listing_name}
        )
    detail_names = clean(values.get("name")), clean(values.get("surname"))
    parts = [
        part or fallback
        for part, fallback in zip(detail_names, split_name(listing_name), strict=True)
    ]
    gender = clean(values.get("gender"))
    return values | {
        "person_link": envelope["item_link"],
        "full_name": " ".join(filter(None, parts)) or listing_name,
        "gender": {"male": "Male", "female": "Female"}.get(gender.lower(), gender)
        or None,
    }


class WarehouseModel:
    """An initially empty warehouse that tracks the first envelope per key in each layer and the retry queue."""

    def __init__(self, envelopes):
        self.raw, self.silver, self.queue = {}, {}, {}
        self.load(envelopes)

    def load(self, envelopes):
        for row in accepted(envelopes):
            key = raw_key(row)
            has_upsert_key = bool(row["alliance"] and row["link_key"])
            queue_key = (
                (row["entity"], row["alliance"], row["link_key"])
                if has_upsert_key
                else key
            )
            self.raw.setdefault(key, row)
            if route(row) == "load":
                self.silver.setdefault(key, row)
                if queue_key in self.queue and raw_key(self.queue[queue_key]) == key:
                    del self.queue[queue_key]
            elif queue_key not in self.queue:
                self.queue[queue_key] = row | {"first_seq": row["seq"]}
            elif has_upsert_key:
                self.queue[queue_key] |= row


def raw_layer_rows(data):
    for row in WarehouseModel(data["envelopes"]).raw.values():
        yield row | {
            "payload_has_details": row["details"] is not None,
            "payload_error": row["error"],
        }


def retry_queue_build(data):
    queue = WarehouseModel(data["envelopes"]).queue.values()
    return [
        row | {"last_seq": row["seq"], "last_error": row["error"], "retry_count": 0}
        for row in queue
    ]


def large_document_job(data):
    for entity in ("country", "person", "weapon"):
        sections = {}
        for row in (row for row in data["envelopes"] if row["entity"] == entity):
            null_item_fields = dict.fromkeys(
                ("item_name", "item_link") if entity == "country" else ()
            )
            sections.setdefault(row["section"] or "", []).append(row | null_item_fields)
        records = [
            row | {"section": section, "section_pos": section_pos, "item_pos": item_pos}
            for section_pos, (section, rows) in enumerate(sections.items(), 1)
            for item_pos, row in enumerate(rows, 1)
        ]
        names = {
            row["seq"]: silver_values(row)["full_name"]
            for row in WarehouseModel(records).silver.values()
        }
        for row in records:
            silver_fields = {
                "in_silver": row["seq"] in names,
                "full_name": names.get(row["seq"]),
            }
            yield row | silver_fields | {"route": route(row)}


def stream_envelope_load(data):
    warehouse = WarehouseModel(data["envelopes"])
    for key, row in warehouse.silver.items():
        yield silver_values(row) | row | {"raw_seq": warehouse.raw[key]["seq"]}


def countries_load(data):
    return [row for row in stream_envelope_load(data) if row["entity"] == "country"]


def persons_load(data):
    return [row for row in stream_envelope_load(data) if row["entity"] == "person"]


def weapons_load(data):
    return [row for row in stream_envelope_load(data) if row["entity"] == "weapon"]


stream_retry_queue = retry_queue_build


def alliance_names(data):
    return {row["id_alliance"]: row["alliance_name"] for row in data["alliances"]}


def alliance_extend(data):
    stored_ids = {
        name: alliance_id for alliance_id, name in alliance_names(data).items()
    }
    incoming_names = [row["alliance"] for row in accepted(data["envelopes"])]
    for position, name in enumerate(sorted({*stored_ids, *incoming_names}), 1):
        counts = {"envelopes": incoming_names.count(name), "position": position}
        yield {"alliance_name": name, "stored_id": stored_ids.get(name)} | counts


def parent_stubs(data):
    names = alliance_names(data)
    stored_keys = {
        (names.get(row["id_alliance"]), field, row[column])
        for row in data["raw_countries"]
        for field, column in (("name", "country_name"), ("link", "link"))
        if row[column]
    }
    parent_lookup = dict.fromkeys(stored_keys)
    for row in accepted(row for row in data["envelopes"] if row["entity"] != "country"):
        country_ref = {
            field: clean(row[f"country_{field}"]) or None for field in ("link", "name")
        }
        keys = [
            (row["alliance"], field, value)
            for field, value in country_ref.items()
            if value
        ]
        if keys and not any(key in parent_lookup for key in keys):
            stub = {
                "stub_seq": row["seq"],
                "stub_name": country_ref["name"],
                "stub_link": country_ref["link"],
            }
            parent_lookup |= dict.fromkeys(keys, stub)
        if stub := next(
            (parent_lookup[key] for key in keys if key in parent_lookup), None
        ):
            yield row | stub | {"created": stub["stub_seq"] == row["seq"]}


def stream_parent_links(data):
    parent_lookup, parents = {}, {}
    warehouse = WarehouseModel(data["envelopes"])
    for row in (row for row in warehouse.raw.values() if row["entity"] == "country"):
        country = ("country", row["seq"], row["country_name"], row["country_link"])
        for field in ("link", "name"):
            parent_lookup.setdefault(
                (row["alliance"], field, row[f"country_{field}"]), country
            )
    for entity in ("person", "weapon"):
        for row in accepted(
            row for row in data["envelopes"] if row["entity"] == entity
        ):
            country_ref = {
                field: clean(row[f"country_{field}"]) or None
                for field in ("link", "name")
            }
            keys = [
                (row["alliance"], field, value)
                for field, value in country_ref.items()
                if value
            ]
            if not any(key in parent_lookup for key in keys):
                parent_lookup |= dict.fromkeys(
                    keys, ("stub", row["seq"], country_ref["name"], country_ref["link"])
                )
            matches = [parent_lookup[key] for key in keys if key in parent_lookup]
            parents[row["seq"]] = matches[0] if matches else ("none", None, None, None)
    for key, row in warehouse.raw.items():
        if row["entity"] != "country":
            columns = ("parent_kind", "parent_seq", "parent_name", "parent_link")
            silver_parent_seq = (
                parents[warehouse.silver[key]["seq"]][1]
                if key in warehouse.silver
                else None
            )
            seq_fields = {"raw_seq": row["seq"], "silver_parent_seq": silver_parent_seq}
            yield row | dict(
                zip(columns, parents[row["seq"]], strict=True)
            ) | seq_fields


def country_alias_groups(data):
    first_seq_by_alias = {}
    for row in data["envelopes"]:
        alliance, name, link = (
            clean(row[key]) for key in ("section", "country_name", "country_link")
        )
        if name or link:
            first_seq_by_alias.setdefault((alliance, name, link), row["seq"])
    aliases_by_key = {}
    for alias in first_seq_by_alias:
        for idx in (1, 2):
            if alias[idx]:
                aliases_by_key.setdefault((alias[0], idx, alias[idx]), set()).add(alias)
    for alias, seq in first_seq_by_alias.items():
        group, reachable = set(), {alias}
        while reachable != group:
            group = reachable
            neighbors = (
                aliases_by_key.get((member[0], idx, member[idx]), ())
                for member in group
                for idx in (1, 2)
            )
            reachable = group.union(*neighbors)
        yield dict(zip(("alliance", "name", "link"), alias, strict=True)) | {
            "first_seq": seq,
            "group_seq": min(map(first_seq_by_alias.get, group)),
            "group_size": len(group),
        }


def retry_queue_upsert(data):
    names = alliance_names(data)
    queue = [
        row
        | {
            "origin": "stored",
            "ref": row["id"],
            "alliance": names.get(row["id_alliance"]),
            "last_seq": None,
        }
        for row in data["retry_persons"]
    ]
    queue_by_key = first_by_key(
        queue, lambda row: (row["alliance"], row["person_link"])
    )
    raw_by_key = first_by_key(
        data["raw_persons"],
        lambda r: (names.get(r["id_alliance"]), r["country_name"], r["person_link"]),
    )
    for row in accepted(
        e for e in data["envelopes"] if e["entity"] == "person" and route(e) == "retry"
    ):
        queue_key = (row["alliance"], row["item_link"])
        key = (row["alliance"], row["country_name"], row["item_link"])
        raw = raw_by_key.get(key, {}) if None not in key else {}
        if not all(queue_key) or queue_key not in queue_by_key:
            if any(
                raw
                and queued["raw_id"] == raw["id"]
                or queued.get("added_for") == raw_key(row)
                for queued in queue
            ):
                continue
            queue_by_key[queue_key] = {
                "origin": "added",
                "ref": row["seq"],
                "alliance": queue_key[0],
                "person_link": queue_key[1] or None,
                "retry_count": 0,
                "raw_id": None,
                "country_id": None,
                "added_for": raw_key(row),
            }
            queue.append(queue_by_key[queue_key])
        foreign_keys = {"raw_id": raw.get("id"), "country_id": raw.get("country_id")}
        queue_by_key[queue_key] |= {
            name: value for name, value in foreign_keys.items() if value is not None
        } | {
            "country_name": row["country_name"],
            "person_name": row["item_name"],
            "last_error": row["error"],
            "last_seq": row["seq"],
        }
    return queue


def _iter_saved_records(data, stage):
    for file in (file for file in data["saved_files"] if file["stage"] == stage):
        for section_pos, (section, records) in enumerate(
            parse_json_object(file["body"]).items(), 1
        ):
            for item_pos, record in enumerate(records or [], 1):
                if isinstance(record, dict):
                    position = {
                        "section_pos": section_pos,
                        "item_pos": item_pos,
                        "section": section,
                    }
                    yield {
                        "file_id": file["file_id"],
                        "entity": file["entity"],
                    } | position, record


def _build_entry(entity, basic):
    keys = ["name", "link", None, None]
    if entity != "country":
        keys = ["country_name", "country_link", f"{entity}_name", f"{entity}_link"]
    columns = ("country_name", "country_link", "item_name", "item_link")
    return dict(zip(columns, map(basic.get, keys), strict=True))


def saved_listing_scan(data):
    for metadata, record in _iter_saved_records(data, "listing"):
        entry = _build_entry(metadata["entity"], record)
        if metadata["entity"] != "country":
            entry["item_link"] = entry["item_link"] or record.get("link")
        yield metadata | entry


def saved_envelope_scan(data):
    for seq, (metadata, record) in enumerate(_iter_saved_records(data, "details")):
        details = record.get("details")
        yield {
            **metadata,
            **_build_entry(metadata["entity"], record.get("basic") or {}),
            "seq": seq,
            "details": details,
            "has_details": details is not None,
            "error": record.get("error"),
            **{
                name: (details or {}).get(key)
                for name, key in (COUNTRY_KEYS | WEAPON_KEYS).items()
            },
        }


def saved_files_replay_job(data):
    warehouse = WarehouseModel(saved_envelope_scan(data))
    queued_keys = set(map(raw_key, warehouse.queue.values()))
    for key, row in warehouse.raw.items():
        full_name = (
            silver_values(warehouse.silver[key])["full_name"]
            if key in warehouse.silver
            else None
        )
        yield row | {
            "in_silver": key in warehouse.silver,
            "full_name": full_name,
            "queued": key in queued_keys,
        }
