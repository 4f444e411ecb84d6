"""Entity definitions for countries, persons and weapons, used after page extraction.

The load, retry queue and repair logic is generic and driven by these definitions. An *entry* is a row
of a listing; an *envelope* is an entry plus either the ``details`` of its page or an ``error``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pagestrata.functions.numbers import derive_total
from pagestrata.functions.persons import canonical_gender, full_name
from pagestrata.functions.text import first_non_empty, strip_to_null
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.sqltext import quote

LAYERS = ("raw", "bronze", "silver")
STAGES = (*LAYERS, "retry")


@dataclass(frozen=True, eq=False)
class Entity:
    """An entity type that is listed on the site and stored in the warehouse."""

    name: str
    plural: str
    #: Whether its rows reference a parent country.
    is_child: bool
    #: Table column containing the link to the entity's detail page.
    link_column: str
    #: Table column -> entry column.
    entry_columns: Mapping[str, str]
    #: JSON key of an entry -> entry column.
    entry_keys: Mapping[str, str]
    #: Key in an envelope's details -> field of the record extracted from a page.
    detail_keys: Mapping[str, str]
    #: Bronze or silver column -> SQL expression over an envelope. Excludes the entry columns.
    bronze: Mapping[str, str]
    silver: Mapping[str, str]

    @property
    def queue_key(self) -> tuple[str, str]:
        """The retry queue's unique key: the link plus the section (countries) or alliance id (children)."""
        return self.link_column, "id_alliance" if self.is_child else "section"

    def table(self, stage: str) -> str:
        """Return the name of the entity's raw, bronze, silver or retry table."""
        return f"{stage}_{self.plural}"

    def as_entry(self, stage: str = "raw") -> list[str]:
        """Return select expressions that map the columns of the ``stage`` table to entry column names."""
        table_columns = TRACKED_TABLES[self.table(stage)]
        source_columns = {
            entry_column: column
            for column, entry_column in self.entry_columns.items()
            if column in table_columns
        }
        output_columns = ("country_name", "country_link", "item_name", "item_link")
        select_exprs = [
            f"{source_columns.get(name, 'string(NULL)')} AS {name}"
            for name in output_columns
        ]
        return [f"{quote(self.name)} AS entity", *select_exprs]


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _details_mapping(key_to_column: Mapping[str, str]) -> dict[str, str]:
    return {column: f"details.{key}" for key, column in key_to_column.items()}


def _build_child_entity(name: str, **mappings: Mapping[str, str]) -> Entity:
    item_columns = {f"{name}_name": "item_name", f"{name}_link": "item_link"}
    parent_columns = _identity_mapping("country_name", "country_link")
    return Entity(
        name=name,
        plural=f"{name}s",
        is_child=True,
        link_column=f"{name}_link",
        entry_columns=parent_columns | item_columns,
        entry_keys=parent_columns | {"alliance": "section"} | item_columns,
        **mappings,
    )


_COUNTRY_ATTRIBUTES = {
    "full_name": "full_name",
    "millitary_deaths": "military_deaths",
    "civillian_deaths": "civilian_deaths",
    "civillian_holocaust_deaths": "civilian_holocaust_deaths",
} | _identity_mapping("total_deaths", "population", "entry_date", "flag")
_PERSON_ATTRIBUTES = _identity_mapping("born", "died", "category", "gender", "img")
_WEAPON_ATTRIBUTES = {
    "type": "weapon_type",
    "caliber": "caliber",
    "capacity": "capacity",
    "lenght": "length",
    "barrel_lenght": "barrel_length",
    "weight": "weight",
    "range": "range_value",
    "muzzle_velocity": "muzzle_velocity",
    "img": "img",
}
_BRONZE_WEAPON_MAPPING = _details_mapping(
    {"country": "origin_country"} | _WEAPON_ATTRIBUTES
)

COUNTRY = Entity(
    name="country",
    plural="countries",
    is_child=False,
    link_column="link",
    entry_columns={"country_name": "country_name", "link": "country_link"},
    entry_keys={"name": "country_name", "link": "country_link"},
    detail_keys=_COUNTRY_ATTRIBUTES | _identity_mapping("alliance"),
    bronze=_details_mapping(_COUNTRY_ATTRIBUTES),
    silver={
        **_details_mapping(_COUNTRY_ATTRIBUTES),
        "full_name": first_non_empty("details.full_name", "country_name"),
        "total_deaths": derive_total(
            "details.total_deaths",
            "details.millitary_deaths",
            "details.civillian_deaths",
        ),
    },
)
PERSON = _build_child_entity(
    "person",
    detail_keys=_identity_mapping("name", "surname", "link", "country")
    | _PERSON_ATTRIBUTES,
    bronze=_details_mapping(
        {"name": "given_name", "surname": "surname"} | _PERSON_ATTRIBUTES
    ),
    silver={
        "full_name": full_name("details.name", "details.surname", "item_name"),
        **_details_mapping(_PERSON_ATTRIBUTES),
        "gender": canonical_gender("details.gender"),
    },
)
WEAPON = _build_child_entity(
    "weapon",
    detail_keys=_identity_mapping("name", "link", "country") | _WEAPON_ATTRIBUTES,
    bronze=_BRONZE_WEAPON_MAPPING,
    silver={
        "full_name": f"coalesce({strip_to_null('details.name')}, {strip_to_null('item_name')})",
        **{
            column: strip_to_null(expr)
            for column, expr in _BRONZE_WEAPON_MAPPING.items()
        },
    },
)

CHILD_ENTITIES = (PERSON, WEAPON)
ENTITIES = (COUNTRY, *CHILD_ENTITIES)


def parse_table_name(table: str) -> tuple[str, Entity]:
    """Parse a table name such as ``bronze_persons`` into its stage and entity."""
    stage, _, plural = table.partition("_")
    for entity in ENTITIES:
        if stage in STAGES and entity.plural == plural:
            return stage, entity
    raise ValueError(f"{table!r} is not the table of an entity")
