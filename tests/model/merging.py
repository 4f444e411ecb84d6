"""Reference model for incremental loads, applying envelopes sequentially. New rows use tuples as placeholder IDs."""

from tests.model.basics import (
    LINK_COLUMNS,
    PLURALS,
    clean,
    parse_json_object,
    first_by_key,
    copy_stored_tables,
)
from tests.model.jobs import (
    SiteModel,
    countries_retry_drain_job,
    fan_out,
    build_envelopes,
)
from tests.model.loading import accepted, alliance_names, raw_key, route, silver_values
from tests.model.repair import build_repaired_tables


def _stored_id_or_none(value):
    return value if isinstance(value, int) else None


class MergeSimulator:
    """Merge envelopes into the stored tables one entity at a time, building a report for each raw key."""

    def __init__(self, data, tables, added_countries=()):
        self.tables = tables
        self.reports = {}
        names = alliance_names(data)
        for entity, stages in tables.items():
            for row in (row for rows in stages.values() for row in rows):
                alliance = (
                    names.get(row["id_alliance"])
                    if "id_alliance" in row
                    else clean(row["section"])
                )
                row |= {
                    "entity": entity,
                    "alliance": alliance,
                    "link_key": row[LINK_COLUMNS[entity]] or "",
                }
        for row in accepted(added_countries):
            if raw_key(row) not in map(raw_key, tables["country"]["raw"]):
                tables["country"]["raw"].append(row)
        for entity in tables:
            raw_by_key = first_by_key(tables[entity]["raw"], raw_key)
            for row in accepted(
                row for row in data["envelopes"] if row["entity"] == entity
            ):
                # Resolve the parent even if the key already exists: it may create a stub that later envelopes match.
                parent = {} if entity == "country" else self._parent_of(row)
                if raw_key(row) not in self.reports:
                    self.reports[raw_key(row)] = self._first_report(
                        row, raw_by_key.get(raw_key(row)), parent
                    )
                handler = self._load if route(row) == "load" else self._enqueue
                handler(row, self.reports[raw_key(row)], tables[entity])

    def _parent_of(self, row):
        countries = self.tables["country"]["raw"]
        country_ref = {
            "link": clean(row["country_link"]) or None,
            "country_name": clean(row["country_name"]) or None,
        }
        for column, value in country_ref.items():
            for country in countries:
                if value and (country["alliance"], country[column]) == (
                    row["alliance"],
                    value,
                ):
                    return country
        countries.append(country_ref | {"alliance": row["alliance"]})
        return country_ref

    def _first_report(self, row, raw, parent):
        raw_id = raw["id"] if raw else raw_key(row)
        bronze_ids = [
            stored["id"]
            for stored in self.tables[row["entity"]]["bronze"]
            if stored["raw_id"] == raw_id
        ]
        parent = {} if raw else parent
        if row["entity"] == "country" and not raw:
            self.tables["country"]["raw"].append(row | {"link": row["country_link"]})
        details = (
            parse_json_object(raw["payload"]).get("details") if raw else row["details"]
        )
        return (
            row
            | dict.fromkeys(("full_name", "total_deaths", "weapon_type", "caliber"))
            | {
                "first_seq": row["seq"],
                "raw_id": raw_id,
                "stored_raw_id": _stored_id_or_none(raw_id),
                "stored_bronze_id": min(bronze_ids, default=None),
                "raw_inserted": not raw,
                "bronze_inserted": False,
                "silver_inserted": False,
                "payload_has_details": isinstance(details, dict),
                "parent_name": parent.get("country_name"),
                "parent_link": parent.get("link"),
            }
        )

    @staticmethod
    def _load(row, report, tables):
        tables["retry"] = [
            queued for queued in tables["retry"] if queued["raw_id"] != report["raw_id"]
        ]
        bronze_id = report["stored_bronze_id"]
        report["bronze_inserted"] = bronze_id is None
        in_silver = report["silver_inserted"] or any(
            raw_key(stored) == raw_key(row)
            or stored["raw_id"] == report["raw_id"]
            or bronze_id is not None
            and stored["bronze_id"] == bronze_id
            for stored in tables["silver"]
        )
        if not in_silver:
            values = silver_values(row)
            report |= {
                name: values.get(name)
                for name in ("full_name", "total_deaths", "weapon_type", "caliber")
            }
            report |= {"silver_inserted": True, "silver_seq": row["seq"]}

    @staticmethod
    def _enqueue(row, report, tables):
        queue_key = (row["alliance"], row["link_key"])
        queue = tables["retry"]
        updates = {"raw_id": report["raw_id"], "country_name": row["country_name"]}
        updates |= {"last_error": row["error"], "last_seq": row["seq"]}
        matches = [
            queued
            for queued in queue
            if (queued["alliance"], queued["link_key"]) == queue_key
        ]
        if all(queue_key) and matches:
            matches[0] |= updates
        elif all(queued["raw_id"] != report["raw_id"] for queued in queue):
            queue.append(
                row | updates | {"origin": "added", "id": row["seq"], "retry_count": 0}
            )


def _get_merge_reports(data, entity):
    return [
        row
        for row in MergeSimulator(data, copy_stored_tables(data)).reports.values()
        if row["entity"] == entity
    ]


def countries_incremental_load(data):
    return _get_merge_reports(data, "country")


def persons_incremental_load(data):
    return _get_merge_reports(data, "person")


def weapons_incremental_load(data):
    return _get_merge_reports(data, "weapon")


def stored_queue_load(data):
    for stages in MergeSimulator(data, copy_stored_tables(data)).tables.values():
        for row in stages["retry"]:
            yield {"origin": "stored", "last_seq": None} | row | {
                "ref": row["id"],
                "raw_id": _stored_id_or_none(row["raw_id"]),
            }


def repair_then_load_job(data):
    return _merge_all_entities(data, build_repaired_tables(data))


def _merge_all_entities(data, tables):
    merge = MergeSimulator(data, tables)
    queued_keys = {
        (entity, row["raw_id"])
        for entity, stages in merge.tables.items()
        for row in stages["retry"]
    }
    return [
        row | {"queued": (row["entity"], row["raw_id"]) in queued_keys}
        for row in merge.reports.values()
    ]


def recovered_country_children_job(data):
    site = SiteModel(data)
    stored_ids = {row["id"] for row in data["raw_countries"]}
    retry_results = zip(
        data["retry_countries"], countries_retry_drain_job(data, site), strict=True
    )
    countries = [
        queued | dict(row) | {"seq": row["id"], "details": {}}
        for queued, row in retry_results
        if row["succeeded"]
    ]
    children = [row | {"seq": seq} for seq, row in enumerate(fan_out(countries, site))]
    data["envelopes"] = list(build_envelopes(children, site))
    added_countries = [row for row in countries if row["raw_id"] not in stored_ids]
    reports = MergeSimulator(
        data, copy_stored_tables(data), added_countries
    ).reports.values()
    raw_inserts = {
        report["first_seq"]: report for report in reports if report["raw_inserted"]
    }
    silver_inserts = {
        report["silver_seq"]: report for report in reports if report["silver_inserted"]
    }
    for row in data["envelopes"]:
        yield row | {
            name: raw_inserts.get(row["seq"], {}).get(name)
            for name in ("parent_name", "parent_link")
        } | {
            "queue_id": row["parent_seq"],
            "alliance": clean(row["section"]),
            "route": route(row),
            "raw_inserted": row["seq"] in raw_inserts,
            "silver_inserted": row["seq"] in silver_inserts,
            "full_name": silver_inserts.get(row["seq"], {}).get("full_name"),
        }


def _get_unique_keys(entity, stage, row):
    link, keys = row[LINK_COLUMNS[entity]], {}
    if stage in ("raw", "silver"):
        keys["key"] = row["id_alliance"], row["country_name"], link or ""
    queue_key = (
        (row["section" if entity == "country" else "id_alliance"], link)
        if stage == "retry"
        else [None]
    )
    if None not in queue_key:
        keys["key"] = queue_key
    lineage_columns = {"raw": [], "silver": ["raw_id", "bronze_id"]}.get(
        stage, ["raw_id"]
    )
    return keys | {
        column: row[column] for column in lineage_columns if row[column] is not None
    }


def enforced_keys_job(data):
    ids_by_table = {"alliances": set(alliance_names(data))}
    for entity, stages in copy_stored_tables(data).items():
        plural = PLURALS[entity]
        for stage, rows in stages.items():
            table, seen_keys = f"{stage}_{plural}", set()
            ids_by_table[table] = set()
            for row in rows:
                keys = _get_unique_keys(entity, stage, row)
                fk_targets = {"id_alliance": "alliances", "country_id": "raw_countries"}
                fk_targets |= {
                    name: f"{name.removesuffix('_id')}_{plural}"
                    for name in keys
                    if name != "key"
                }
                reasons = ["missing_payload"] * (
                    stage in ("raw", "retry") and row["payload"] is None
                )
                reasons += [
                    f"duplicate_{key[0]}" for key in keys.items() if key in seen_keys
                ]
                valid_ids = {
                    column: ids_by_table[target] | {None}
                    for column, target in fk_targets.items()
                }
                reasons += [
                    f"dangling_{column}"
                    for column in valid_ids
                    if row.get(column) not in valid_ids[column]
                ]
                if not reasons:
                    seen_keys |= keys.items()
                    ids_by_table[table].add(row["id"])
                reason = reasons[0] if reasons else None
                yield {
                    "table_name": table,
                    "id": row["id"],
                    "accepted": not reasons,
                    "reason": reason,
                }


def enforced_load_job(data):
    accepted_ids = {
        (row["table_name"], row["id"])
        for row in enforced_keys_job(data)
        if row["accepted"]
    }
    tables = copy_stored_tables(data)
    for entity, stages in tables.items():
        for stage, rows in stages.items():
            rows[:] = [
                row
                for row in rows
                if (f"{stage}_{PLURALS[entity]}", row["id"]) in accepted_ids
            ]
    return _merge_all_entities(data, tables)
