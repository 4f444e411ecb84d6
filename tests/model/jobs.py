"""Reference implementations of the end-to-end jobs that process links sequentially."""

from collections import Counter, defaultdict

from tests.model import pages
from tests.model.basics import (
    clean,
    parse_json_object,
    last_by_key,
    get_entity_link,
    link_to_path,
    link_to_slug,
    link_to_url,
)
from tests.model.loading import (
    SOURCE_KEYS,
    WarehouseModel,
    accepted,
    alliance_names,
    raw_key,
    route,
    silver_values,
)


class SiteModel:
    """In-memory page store plus each URL's completed fetches as (html, error) tuples, oldest first."""

    def __init__(self, tables):
        stored_pages = tables["site_pages"]
        self.by_url = last_by_key(stored_pages, lambda page: page["url"])
        countries = (page for page in stored_pages if page["kind"] == "country")
        self.by_slug = last_by_key(countries, lambda page: link_to_slug(page["url"]))
        self.recovered = {}
        self.fetches = defaultdict(dict)
        sorted_attempts = sorted(
            tables["fetch_attempts"], key=lambda row: (row["fetch_id"], row["attempt"])
        )
        for row in sorted_attempts:
            status = row["status"]
            if row["attempt"] >= 10 or status not in (None, 429, 500, 502, 503, 504):
                failure = None, f"{status or 'connection'} error for url: {row['url']}"
                result = (
                    (row["html"] or "", None) if status and status < 400 else failure
                )
                self.fetches[row["url"]].setdefault(row["fetch_id"], result)

    def fetched(self, entity, link, fetch_index):
        return (
            [*self.fetches[link_to_url(entity, link)].values()]
            or [(None, "not fetched")]
        )[fetch_index]

    def page(self, entity, link):
        url = link_to_url(entity, link)
        stored_page = (
            self.by_slug.get(link_to_slug(link))
            if entity == "country"
            else self.by_url.get(url)
        )
        if stored_page:
            return stored_page["html"], None
        return self.fetched(entity, link, 0)


def extract_details(html, entity):
    fields = pages.record(html, entity)
    return fields | {
        SOURCE_KEYS[name]: fields[name] for name in fields.keys() & SOURCE_KEYS.keys()
    }


def build_envelopes(entries, site):
    for seq, entry in enumerate(entries):
        entity = entry["entity"]
        link = get_entity_link(entry)
        if link:
            html, error = site.page(entity, link)
            details = None if error else extract_details(html, entity)
        elif entity == "country":
            details = dict.fromkeys(extract_details("", entity)) | {
                "alliance": entry["section"]
            }
            error = None
        else:
            details, error = None, f"missing {entity}_link"
        yield {"seq": seq} | entry | {"details": details, "error": error}


def fan_out(countries, site):
    children = {}
    for country in (country for country in countries if country["country_link"]):
        link = country["country_link"]
        for item in pages.items(
            (site.recovered.get(("country", link)) or site.page("country", link))[0]
        ):
            key = (
                item["entity"],
                country["section"],
                country["country_name"],
                item["item_link"],
            )
            children.setdefault(
                key, country | item | {"parent_seq": country.get("seq")}
            )
    return list(children.values())


def run(entries, site, store=None):
    """Run a job and one retry pass, returning the envelopes, the warehouse and the recovered queue rows."""
    envelopes = list(build_envelopes(entries, site))
    store = store or WarehouseModel([])
    recovered_rows = []
    store.load(envelopes)
    for queue_key, row in list(store.queue.items()):
        html, error = site.fetched(row["entity"], row["link_key"], -1)
        if row["alliance"] and not error:
            recovered_rows.append(store.queue.pop(queue_key))
            site.recovered[row["entity"], row["link_key"]] = html, None
            silver_row = row | {
                "details": extract_details(html, row["entity"]),
                "recovered": True,
            }
            store.silver.setdefault(raw_key(row), silver_row)
    return envelopes, store, recovered_rows


def _listing_entries(tables, *entities):
    return [entry for entry in tables["listings"] if entry["entity"] in entities]


def _index_entries(tables):
    return [entry | {"entity": "country"} for entry in pages.index_sections(tables)]


def _load_silver_rows(entries, site):
    _, store, _ = run(entries, site)
    return [
        {"recovered": False} | row | silver_values(row) for row in store.silver.values()
    ]


def _flatten_envelopes(envelopes):
    for row in envelopes:
        details = row["details"] or {}
        derived_fields = {
            "has_details": row["details"] is not None,
            "page_alliance": details.get("alliance"),
        }
        yield defaultdict(lambda: None, details | row | derived_fields)


def child_listing(tables):
    return fan_out(_listing_entries(tables, "country"), SiteModel(tables))


def country_envelopes(tables):
    return _flatten_envelopes(
        build_envelopes(_listing_entries(tables, "country"), SiteModel(tables))
    )


def child_envelopes(tables):
    return _flatten_envelopes(
        build_envelopes(_listing_entries(tables, "person", "weapon"), SiteModel(tables))
    )


def countries_job(tables):
    return _load_silver_rows(_index_entries(tables), SiteModel(tables))


def persons_job(tables):
    return _load_silver_rows(
        [row for row in child_listing(tables) if row["entity"] == "person"],
        SiteModel(tables),
    )


def weapons_job(tables):
    return _load_silver_rows(
        [row for row in child_listing(tables) if row["entity"] == "weapon"],
        SiteModel(tables),
    )


def all_entities_job(tables):
    site = SiteModel(tables)
    countries = _index_entries(tables)
    results = [run(countries, site)]
    children = fan_out(countries, site)
    for entity in ("person", "weapon"):
        results.append(run([row for row in children if row["entity"] == entity], site))
    totals = defaultdict(Counter)
    for envelopes, store, recovered_rows in results:
        rows_by_metric = {
            "envelopes": envelopes,
            "rejected": [row for row in envelopes if route(row) == "reject"],
            "raw_rows": store.raw.values(),
            "bronze_rows": store.silver.values(),
            "silver_rows": store.silver.values(),
            "recovered": recovered_rows,
            "queued": store.queue.values(),
        }
        for metric, rows in rows_by_metric.items():
            for row in rows:
                totals[row["entity"], clean(row["section"])][metric] += 1
    for (entity, alliance), counts in totals.items():
        yield defaultdict(int, counts, entity=entity, alliance=alliance)


def _refresh_site(tables, site):
    """Refresh the index pages, add the listed country pages to the page store and return the country entries."""
    index_html_by_url = {
        page["url"]: page["html"]
        for page in tables["site_pages"]
        if page["kind"] == "index"
    }
    for url, fetches in site.fetches.items():
        index_html_by_url |= {
            url: html
            for html, error in fetches.values()
            if not error and link_to_path(url) == "/country"
        }
    refreshed_pages = [
        {"page_id": n, "kind": "index", "url": url, "html": index_html_by_url[url]}
        for n, url in enumerate(sorted(index_html_by_url))
    ]
    entries = _index_entries({"site_pages": refreshed_pages})
    for link in filter(None, (entry["country_link"] for entry in entries)):
        html, error = site.page("country", link)
        if not error:
            site.by_slug[link_to_slug(link)] = {"html": html}
    return entries


def countries_refresh_job(tables):
    site = SiteModel(tables)
    previous_keys = {
        raw_key(row)
        for row in accepted(row | {"details": {}} for row in _index_entries(tables))
    }
    stored_slugs = set(site.by_slug)
    for row in _load_silver_rows(_refresh_site(tables, site), site):
        source = "store" if link_to_slug(row["link_key"]) in stored_slugs else "fetch"
        source = "retry" if row["recovered"] else source
        yield row | {
            "source": source if row["link_key"] else "none",
            "newly_listed": raw_key(row) not in previous_keys,
        }


def page_folder_job(tables):
    tables["fetch_attempts"] = []
    site = SiteModel(tables)
    for row in _load_silver_rows(_index_entries(tables), site):
        page_summary = dict.fromkeys(("slug", "persons", "weapons"))
        if row["link"]:
            counts = Counter(
                item["entity"]
                for item in pages.items(site.page("country", row["link"])[0])
            )
            page_summary = {
                "slug": link_to_slug(row["link"]),
                "persons": counts["person"],
                "weapons": counts["weapon"],
            }
        yield row | page_summary


def _retry_outcome(row, envelope, html, error):
    """Build the result for a retried queue row from its envelope and the fetched HTML or error."""
    outcome = defaultdict(lambda: None)
    if not error:
        outcome |= silver_values(
            envelope | {"details": extract_details(html, envelope["entity"])}
        )
    elif row["retry_count"] is not None:
        outcome["retry_count"] = row["retry_count"] + 1
    return outcome | {
        "id": row["id"],
        "link": get_entity_link(envelope),
        "succeeded": not error,
        "last_error": error,
    }


def _drain_child_queue(tables, entity):
    site = SiteModel(tables)
    alliance_by_id = alliance_names(tables)
    alliance_by_raw_id = {
        row["id"]: alliance_by_id.get(row["id_alliance"])
        for row in tables[f"raw_{entity}s"]
    }
    for row in tables[f"retry_{entity}s"]:
        entry = parse_json_object(row["payload"])
        alliance = alliance_by_id.get(
            row["id_alliance"], alliance_by_raw_id.get(row["raw_id"])
        )
        link = entry.get(f"{entity}_link") or entry.get("link")
        fetch_result = None, f"missing alliance or {entity}_link in retry payload"
        if alliance and link:
            fetch_result = site.fetched(entity, link, -1)
        envelope = {
            "entity": entity,
            "item_name": entry.get(f"{entity}_name"),
            "item_link": link,
        }
        yield _retry_outcome(row, envelope, *fetch_result) | {"alliance": alliance}


def retry_drain_job(tables):
    return _drain_child_queue(tables, "person")


def small_retry_batch_job(tables):
    return list(retry_drain_job(tables))[:500]


def weapons_retry_drain_job(tables):
    return _drain_child_queue(tables, "weapon")


def countries_retry_drain_job(tables, site=None):
    site = site or SiteModel(tables)
    for row in tables["retry_countries"]:
        entry = parse_json_object(row["payload"])
        link = entry.get("link")
        html = None
        error = "missing section or link in retry payload"
        source = None
        if row["section"] and link and link_to_slug(link) in site.by_slug:
            html = site.by_slug[link_to_slug(link)]["html"]
            error = None
            source = "store"
        elif row["section"] and link:
            html, error = site.fetched("country", link, -1)
            if not error:
                site.by_slug[link_to_slug(link)], source = {"html": html}, "fetch"
        envelope = {
            "entity": "country",
            "country_name": entry.get("name"),
            "country_link": link,
        }
        yield _retry_outcome(row, envelope, html, error) | envelope | {
            "section": row["section"],
            "source": source,
        }


def only_new_replay_job(tables):
    """Yield the silver rows stored by two incremental runs, which the replay must reproduce exactly."""
    site = SiteModel(tables)
    store = WarehouseModel([])
    for run_no in (1, 2):
        countries = (
            _index_entries(tables) if run_no == 1 else _refresh_site(tables, site)
        )
        for entity in ("country", "person", "weapon"):
            entries = countries if entity == "country" else fan_out(countries, site)
            accepted_rows = accepted(
                row | {"details": {}} for row in entries if row["entity"] == entity
            )
            run(
                [row for row in accepted_rows if raw_key(row) not in store.silver],
                site,
                store,
            )
        for row in store.silver.values():
            row.setdefault("run_no", run_no)
    columns_by_entity = {
        "country": ["total_deaths"],
        "person": ["born", "img"],
        "weapon": ["weapon_type", "img"],
    }
    for row in store.silver.values():
        values = silver_values(row)
        selected_values = {
            name: values[name]
            for name in ("full_name", *columns_by_entity[row["entity"]])
        }
        yield defaultdict(lambda: None, {"recovered": False} | row | selected_values)
