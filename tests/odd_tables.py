"""Small input tables of edge-case rows.

All data is synthetic, including the deliberately malformed HTML and JSON. Values are drawn from
short lists, so that keys collide, repeat and differ only in case, whitespace or nulls.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pagestrata.schemas import DETAILS_COLUMNS, INPUT_SCHEMAS, TABLES

ROOT = "https://annals.example"
SECTIONS = ["Amber Pact"] * 5 + [
    "Boreal League",
    "Occupied Lands",
    " Amber Pact\xa0",
    "amber pact",
    "Véu's ${Bloc}",
    "",
    "\u2003",
    None,
]
NAMES = [
    "Aland",
    "Aland",
    "Borea",
    "Cyra",
    " Aland",
    "aland",
    "Åland",
    "Dorn\n",
    "",
    None,
]
COUNTRY_LINKS = [
    "/country/aland",
    "/country/aland",
    "/country/Aland/",
    "/country/aland?x=1#y",
    "/country/borea",
    "/country/New Land",
    "/country/new_land",
    " /country/cyra",
    "country/dorn",
    "/country/e429",
    f"{ROOT}/country/borea",
    "/country/",
    "/country/Ж",
    "/country/" + "long" * 80,
    " ",
    "",
    None,
]
ITEM_LINKS = [f"/bio.php?id={n}" for n in (1, 1, 2, 3, 4, 5, 6, 1429)] + [
    "/arms.php?no=1",
    "/arms.php?no=2",
    "/arms.php?no=3",
    f"{ROOT}/bio.php?id=2",
    " /bio.php?id=1",
    "",
    None,
]
ITEM_NAMES = [
    "Doe, Jane",
    "Doe, Jane, Jr",
    "Jane Doe",
    "Doe,",
    ", Jane",
    " , ",
    "\xa0Ré\t",
    '😀 "q"\\',
    "",
    None,
]
TEXTS = [
    "Rifle",
    " Rifle ",
    "Mortar",
    "9 mm",
    "FEMALE",
    " male\n",
    "other",
    "é\u2028\r",
    " ",
    "",
    None,
    None,
]
NUMBERS = [0, 3, 40, 5000, -7, 2**62 + 5, None, None]
ERRORS = ["429 Too Many Requests"] * 4 + ["404 for id=1429", "500 error", "", None]
STATUSES = [200, 200, 200, 304, 404, 403, 429, 429, 429, 429, 500, 501, 503, None]
RETRY_AFTER_HEADERS = [
    "5",
    " 0 ",
    "007",
    "1.5",
    "-5",
    "",
    "soon",
    "５",
    "9" * 25,
    None,
    "Mon, 15 Jan 2019 08:00:00 GMT",
    " Sun, 17 Feb 2019 09:00:00 GMT",
    "Thu, 31 Feb 2019 08:00:00 GMT",
    "Sun, 17 Feb 2019 24:00:00 GMT",
]
LABELS = {
    "country": [
        "Full Name",
        "ALLIANCE:",
        "Military&nbsp;Deaths",
        "Civ Deaths from Holocaust",
        "Civilian Deaths",
        "Civilian Deaths from Holocaust",
        "Total Deaths",
        "Population in 1939",
        "Entry into War",
        "Alliance population",
    ],
    "person": [
        "Surname",
        "Given <i>Name</i> :",
        "GIVEN  NAMES",
        "<b>Born</b>",
        "Died::",
        "&nbsp;Country :",
        "Category",
        "Gender",
        "Born<br>:<br>:",
        "Rank",
        "",
    ],
    "weapon": [
        "Country <i>of</i> Origin<br>:",
        "Type",
        "Caliber",
        "Capacity",
        "Capacity",
        "Ammunition Weight",
        "Ammunition Weight",
        "Length",
        "Barrel\nLength",
        "Weight",
        "Range",
        "Ceiling",
        "Muzzle Velocity",
        "Crew",
    ],
}
VALUES = [
    "",
    "&nbsp;",
    "Jane",
    "Doe",
    "female",
    "1.5 million",
    "5,000-6,000",
    "9" * 19,
    "9" * 18 + "0",
    "n/a",
    "12 Republic of A",
    "１２３",
    "A <i> B</i>",
    "a &lt; b &amp; c",
    "x<!-- y -->z",
    "1 < 2",
    "<a href='/x'>R&#233;</a>",
]
HTML_NOISE = [
    "<script>var t='<table><tr><td>Born</td></tr>';</script>",
    "<STYLE>td>b{}</STYLE>",
    "<!-- <h2>x</h2> -->",
    "</td>",
    "</tr>",
    "</table>",
    "</b>",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<br/>",
    "<td/>",
    "<b>note</b>",
    "<b>",
    "<tr>",
    "<td>loose",
    "<th>head</th>",
    "<table>",
    "<a>bare</a>",
    "<a href>empty</a>",
    "<a href=/u/>u</a>",
    "<a href='/1' HREF=\"/2?a=1&amp;b=2\" title='x>y'>two</a>",
    "<?xml version='1.0'?>",
    "<!DOCTYPE html>",
]
HEADINGS = [
    "<h1>Site</h1>",
    "<h2 itemprop=name>Doe, <i>Jane</i></h2>",
    "<H1 ITEMPROP='name'>Solo</H1>",
    '<h2 itemprop="name"> </h2>',
    '<h2 itemprop="Name">Other</h2>',
    "<h3>Low</h3>",
    '<h2 itemprop="name">Roe,</h2>',
]
IMAGE_ATTRIBUTES = [
    "",
    "",
    "itemprop=image",
    "class='a filephoto'",
    'class="filephoto" itemprop="image"',
    "alt='A FILE Photo'",
    "class=filephotos",
]
IMAGE_SOURCES = [
    "/images/flags/a.png",
    "http://cdn.test/images/flags/a.png",
    " /images/person_1.jpg",
    "images/Weapon.png",
    " ",
    "../images/./WEAPON/../x.png?a=/../b",
    "//cdn.test/p.jpg",
    "/a/b/..",
    "?v=1",
    "data:image/gif;base64,AA",
    "",
]
_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_ADDED_COLUMNS = ("seq", "origin", "first_seq", "last_seq")
_COMBINED_SCHEMAS = {
    "country_layers": TABLES["silver_countries"] | {"table_name": "STRING"},
    "weapon_layers": TABLES["raw_weapons"]
    | TABLES["silver_weapons"]
    | {"table_name": "STRING"},
}


def build_arrow_table(name, rows):
    """Build an Arrow table from dict rows using the named table's schema; missing keys become null."""

    def to_arrow_type(sql_type):
        if sql_type in _ARROW_TYPES:
            return _ARROW_TYPES[sql_type]
        fields = (
            field.split() for field in sql_type.removeprefix("STRUCT<")[:-1].split(",")
        )
        return pa.struct(
            [(field, _ARROW_TYPES[field_type]) for field, field_type in fields]
        )

    stored_schema = TABLES.get(name) or _COMBINED_SCHEMAS.get(name, {})
    columns = INPUT_SCHEMAS.get(name) or {
        k: v for k, v in stored_schema.items() if k not in _ADDED_COLUMNS
    }
    return pa.Table.from_pylist(
        rows, pa.schema({k: to_arrow_type(v) for k, v in columns.items()})
    )


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


class EdgeCaseRowGenerator(random.Random):
    """Generate rows for every input table, deterministically for a given seed."""

    def ids(self, count):
        return self.sample(range(-5, 3 * count), count)

    def some(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def with_repeats(self, rows):
        return self.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def instant(self):
        """Return a timestamp near the end of daylight saving time in São Paulo; ties are common."""
        start = datetime(2019, 2, 16, 22, tzinfo=UTC)
        return start + timedelta(
            minutes=30 * self.randrange(14), microseconds=self.choice([0, 0, 999_999])
        )

    def table(
        self,
        rows,
        classes=("", "table_noborder", "wide table_noborder", "table_noborder"),
    ):
        end_tag = self.choice(["</td>"] * 7 + [""])
        body = "".join(
            f"<tr>{''.join(f'<td>{cell}{end_tag}' for cell in row)}</tr>"
            for row in rows
        )
        html = f'<table class="{self.choice(classes)}">{body}{self.choice(["</table>"] * 9 + [""])}'
        return html if self.random() < 0.8 else self.table([[html, "side"]])

    def anchors(self, names, links, max_rows):
        def build_anchor():
            link = self.choice(links)
            name = self.choice(names) or "<img src=x>"
            return (
                f'<a href="{link}">{name}</a>'
                if link is not None
                else self.choice([name, f"<a>{name}</a>"])
            )

        return [
            [build_anchor() + self.choice(["", build_anchor()]), build_anchor()]
            for _ in range(self.randint(0, max_rows))
        ]

    def page(self, kind):
        parts = self.some(HEADINGS, 3) + self.some(HTML_NOISE, 4)
        if kind == "index":
            for title in self.choices(SECTIONS[:-1], k=5):
                parts.append(
                    f"<b>{title}</b>"
                    + self.table(self.anchors(NAMES, COUNTRY_LINKS, 3))
                )
        else:
            spacer = ["&nbsp;"] if kind == "country" else []
            for _ in range(self.randint(1, 2)):
                labels = self.some(LABELS[kind], 12)
                parts.append(
                    self.table(
                        [[label, *spacer, self.choice(VALUES)] for label in labels]
                    )
                )
            for image_attrs in self.some(IMAGE_ATTRIBUTES, 4):
                src_attrs = self.some(
                    ["src", "src", "data-src", "data-original", "data-lazy-src"], 3
                )
                parts.append(
                    f"<img {image_attrs} "
                    + " ".join(f'{n}="{self.choice(IMAGE_SOURCES)}"' for n in src_attrs)
                    + ">"
                )
        if kind == "country":
            for title in [
                "People",
                "WEAPONS",
                *self.some(["Peo<i>ple</i>", "Ships"], 1),
            ]:
                parts.append(
                    self.table(
                        [[f"<b>{title}</b>"], *self.anchors(ITEM_NAMES, ITEM_LINKS, 4)]
                    )
                )
        self.shuffle(parts)
        return "" if self.random() < 0.05 else "\r\n".join(parts)

    def addresses(self):
        links = [("country", link) for link in COUNTRY_LINKS] + [
            ("weapon" if "arms" in link else "person", link)
            for link in filter(None, ITEM_LINKS)
        ]
        urls = [
            (kind, ROOT + link) for kind, link in links if link and link.startswith("/")
        ]
        return urls + [
            ("country", f"{ROOT}/country/{name}") for name in ("cyra", "dorn", "Aland")
        ]

    def site_pages(self):
        urls = self.sample(self.addresses(), 9) + [
            ("index", f"{ROOT}/country/?page={n}") for n in range(3)
        ]
        urls += [(kind, f"{ROOT}/other/{n}") for kind in LABELS for n in range(6)]
        return [
            {
                "page_id": page_id,
                "kind": kind,
                "url": url,
                "fetched_at": self.instant(),
                "html": self.page(kind),
            }
            for page_id, (kind, url) in zip(self.ids(120), urls * 4, strict=True)
        ]

    def fetch_attempts(self):
        rows = []
        for kind, url in [*self.addresses(), ("index", f"{ROOT}/country/?page=1")]:
            # Often start with a fetch still throttled on its last attempt, to exercise the retry logic.
            attempts = [(0, 10, 429)] * self.randint(0, 1) + [
                (
                    self.randint(1, 3),
                    self.choice([0, 0, 1, 2, 7, 9, 10, 11]),
                    self.choice(STATUSES),
                )
                for _ in range(self.randint(0, 7))
            ]
            for fetch_id, attempt, status in attempts:
                rows.append(
                    {
                        "fetch_id": fetch_id,
                        "url": url,
                        "attempt": attempt,
                        "status": status,
                        "ts": self.instant(),
                    }
                    | {
                        "retry_after": self.choice(RETRY_AFTER_HEADERS),
                        "html": self.choice([None] + [self.page(kind)] * 7),
                    }
                )
        rows_with_ids = zip(self.ids(len(rows)), rows, strict=True)
        return self.with_repeats(
            [row | {"attempt_id": attempt_id} for attempt_id, row in rows_with_ids]
        )

    def entry(self, entity=None):
        return {
            "entity": entity or self.choice(["country", "person", "person", "weapon"]),
            "section": self.choice(SECTIONS),
            "country_name": self.choice(NAMES),
            "country_link": self.choice(COUNTRY_LINKS),
            "item_name": self.choice(ITEM_NAMES),
            "item_link": self.choice(ITEM_LINKS),
        }

    def outcome(self):
        details = {
            key: self.choice(TEXTS if sql_type == "STRING" else NUMBERS)
            for key, sql_type in DETAILS_COLUMNS.items()
        }
        return {
            "details": self.choice([details] * 4 + [{}] + [None] * 5),
            "error": self.choice(ERRORS),
        }

    def envelopes(self, count=500):
        rows = [
            {"seq": seq, "produced_at": self.instant()} | self.entry() | self.outcome()
            for seq in self.ids(count)
        ]
        return self.with_repeats(rows)

    def listing_record(self, entity):
        entry = self.entry(entity)
        record = {
            "name": entry["country_name"],
            "link": self.choice(ITEM_LINKS + COUNTRY_LINKS),
            "extra": [1, {}],
        }
        record |= {
            key.replace("item", entity): entry[key]
            for key in entry
            if key.endswith(("name", "link"))
        }
        return {key: value for key, value in record.items() if self.random() < 0.85}

    def damaged(self, value):
        text = json.dumps(
            value, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        return self.choice(
            [text] * 14
            + [f" {text}\n", text[:-1], f"{text} x", f"[{text}]", "{}", "null", ""]
        )

    def saved_files(self):
        def build_record(entity, stage):
            record = self.listing_record(entity)
            if stage == "details":
                record = {"basic": self.choice([record] * 9 + [None])} | self.outcome()
            return self.choice(
                [record] * 12 + [{}, None, 7, "text", json.dumps(record), [record]]
            )

        for file_id in self.ids(50):
            entity, stage = self.choice(list(LABELS)), self.choice(
                ["listing", "details"]
            )
            records_by_section = {
                section: self.choice(
                    [None]
                    + [[build_record(entity, stage) for _ in range(self.randrange(7))]]
                    * 6
                )
                for section in self.some(SECTIONS[:-1], 4)
            }
            yield {
                "file_id": file_id,
                "entity": entity,
                "stage": stage,
                "saved_at": self.instant(),
                "body": self.damaged(records_by_section),
            }

    def run_events(self):
        def build_event(event_id):
            counts = {
                name: self.choice([0, 0, 1, 2, 2**62 + 5, None])
                for name in ("total", "cached", "fetched", "errors")
            }
            return {
                "event_id": event_id,
                "run_id": self.randrange(-2, 38),
                "ts": self.instant(),
                "event_type": self.choice(
                    [
                        "start",
                        "start",
                        "finish",
                        "change",
                        "change",
                        "change",
                        "coverage",
                    ]
                ),
                "run_type": self.choice(["persons", "\xa0weapons ", " ", None]),
                "status": self.choice(
                    ["completed", " FAILED\n", "Aborted", "running", "", None]
                ),
                "table_name": self.choice(
                    [
                        "alliances",
                        "raw_persons",
                        "retry_weapons",
                        "Raw_persons",
                        "run_log",
                        None,
                    ]
                ),
                "op": self.choice(["insert", "update", "delete", "INSERT", None]),
                "coverage": self.choice([counts, counts, None]),
            }

        return self.with_repeats([build_event(event_id) for event_id in self.ids(220)])

    def stored_rows(self, count, entity="person"):
        """Yield rows with the columns of every stored table; foreign keys are often dangling or duplicated."""
        for row_id in self.ids(count):
            entry = self.entry()
            yield entry | {
                "id": row_id,
                "link": entry["country_link"],
                "created_at": self.choice([self.instant(), None]),
                f"{entity}_name": entry["item_name"],
                f"{entity}_link": entry["item_link"],
                "full_name": entry["item_name"],
                "id_alliance": self.choice([1, 1, 1, 2, 3, 4, 5, None, None]),
                **{
                    name: self.choice([self.randrange(90)] * 3 + [None])
                    for name in ("country_id", "raw_id", "bronze_id")
                },
                "payload": self.damaged(self.listing_record(entity) | self.outcome()),
                "legacy_alliance": entry["section"],
                "last_error": self.choice(ERRORS),
                "retry_count": self.choice([0, 2, None]),
            }

    def tables(self):
        alliance_names = ["Amber Pact", "Boreal League", "Occupied Lands", ""]
        web_pages = [self.page("index") for _ in range(10)] + [None, ""]
        return {
            "site_pages": self.site_pages(),
            "fetch_attempts": self.fetch_attempts(),
            "listings": [{"seq": seq} | self.entry() for seq in self.ids(320)],
            "envelopes": self.envelopes(),
            "saved_files": list(self.saved_files()),
            "run_events": self.run_events(),
            "pages": [
                {"page_id": page_id, "html": html}
                for page_id, html in enumerate(web_pages)
            ],
            "alliances": [
                {"id_alliance": n, "alliance_name": name}
                for n, name in enumerate(alliance_names, 1)
            ],
            "raw_countries": list(self.stored_rows(25)),
            **{
                f"{stage}_persons": list(self.stored_rows(120))
                for stage in ("raw", "bronze", "silver", "retry")
            },
            "country_layers": [
                row
                | {"table_name": self.choice(["bronze_countries", "silver_countries"])}
                for row in self.stored_rows(60)
            ],
            "retry_countries": [
                row
                | {
                    "section": row["section"] or "",
                    "payload": self.damaged(
                        {"name": row["country_name"], "link": row["link"]}
                    ),
                }
                for row in self.stored_rows(90)
            ],
            "weapon_layers": [
                row
                | {
                    "table_name": self.choice(
                        [
                            "raw_weapons",
                            "raw_weapons",
                            "bronze_weapons",
                            "silver_weapons",
                        ]
                    )
                }
                | ({"payload": None} if row["id"] % 5 == 0 else {})
                for row in self.stored_rows(120, "weapon")
            ],
            "retry_weapons": list(self.stored_rows(90, "weapon")),
        }
