"""Streaming load that links each person and weapon to its parent country, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import CHILD_ENTITIES, COUNTRY, Entity
from pagestrata.operators import parents
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number
from pagestrata.operators.routing import RAW_KEY
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.sources.warehouse import conform_to_schema
from pagestrata.sqltext import quote, sql, union_all, with_columns
from pagestrata.streaming.batch_table import BatchTable
from pagestrata.streaming.envelopes import LayerLoad

_COUNTRY_ALIAS_COLUMNS = ("link", "name", "alliance")
# Order of children in a batch load: persons precede weapons, which matches sorting by entity name.
_LOAD_ORDER = "struct(entity, seq)"
_LOAD_ORDER_TYPE = "STRUCT<entity STRING, seq BIGINT>"
_PARENT_LOOKUP_SCHEMA = (
    f"link STRING, name STRING, alliance STRING, turn {_LOAD_ORDER_TYPE}, by_link BIGINT, by_name BIGINT, "
    f"link_known_from {_LOAD_ORDER_TYPE}, changed_at TIMESTAMP"
)


class LinkedLayerLoad(LayerLoad):
    """Extend :class:`.envelopes.LayerLoad` with the parent links and stubs that a batch load produces.

    After each micro-batch, these match a batch load of all countries so far, then persons, then weapons. A
    late-arriving country can become the parent of a tenth of all children, so child rows are never
    rewritten. Instead, the ``directory`` lookup table maps each distinct country alias to its candidate
    parents, and :meth:`tables` joins children to it on read. A stub is an alias that resolves to itself,
    so it disappears once the alias resolves to another parent.

    Only alliances with a new country or an earlier alias reference are re-resolved; only changes are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.directory = BatchTable(
            spark, f"{folder}/directory", _PARENT_LOOKUP_SCHEMA, _COUNTRY_ALIAS_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        incoming_df = sql(
            f"""SELECT link, name, alliance, min({_LOAD_ORDER}) AS turn
                FROM $rows GROUP BY link, name, alliance, entity""",
            rows=parents.with_parent_key(batch_df.filter("route != 'reject'")),
        )
        incoming_df = materialize(incoming_df, self.spark)
        existing_df = materialize(self.directory.read())
        joined_df = lookup_join(
            incoming_df,
            existing_df.selectExpr(*_COUNTRY_ALIAS_COLUMNS, "turn AS held"),
            _COUNTRY_ALIAS_COLUMNS,
            nulls_match=True,
        )
        affected_df, affected_count = materialize_with_count(
            joined_df.filter("held IS NULL OR turn < held")
            .select("alliance")
            .distinct()
        )
        if affected_count:
            aliases_df = existing_df.select(*incoming_df.columns).union(
                incoming_df.filter("turn.entity != 'country'")
            )
            resolved_df = self._resolve(
                lookup_join(aliases_df, affected_df, ["alliance"], "semi")
            )
            changed_df = lookup_join(
                resolved_df, existing_df, resolved_df.columns, "anti", nulls_match=True
            )
            self.directory.append(
                with_columns(changed_df, changed_at="current_timestamp()"), batch_id
            )

    def result(self) -> DataFrame:
        """Return each raw person and weapon with its parent and the ``seq`` of its silver row's parent."""

        def read_children(entity: Entity) -> DataFrame:
            silver_df = self.layer(entity, "silver").selectExpr(
                "raw_id id", "country_id silver_parent_seq"
            )
            return lookup_join(self.layer(entity, "raw"), silver_df, ["id"]).selectExpr(
                "seq AS raw_seq",
                f"{quote(entity.name)} AS entity",
                f"coalesce({entity.link_column}, '') AS link_key",
                "country_id AS parent_seq",
                "id_alliance",
                "country_name",
                "silver_parent_seq",
            )

        countries_df = self.layer(COUNTRY, "raw").selectExpr(
            "id AS parent_seq",
            "origin",
            "country_name AS parent_name",
            "link AS parent_link",
        )
        children_df = with_alliance_name(
            union_all(map(read_children, CHILD_ENTITIES)), self.alliances()
        )
        return lookup_join(children_df, countries_df, ["parent_seq"]).selectExpr(
            "raw_seq",
            *RAW_KEY,
            "CASE origin WHEN 'load' THEN 'country' WHEN 'stub' THEN 'stub' ELSE 'none' END AS parent_kind",
            "parent_seq",
            "parent_name",
            "parent_link",
            "silver_parent_seq",
        )

    def layer(self, entity: Entity, layer: str) -> DataFrame:
        df = super().layer(entity, layer)
        table = entity.table(layer)
        lookup_df = self.directory.read()
        if entity.is_child:
            keyed_df = parents.with_parent_key(with_alliance_name(df, self.alliances()))
            keyed_df = with_columns(keyed_df, entity=quote(entity.name))
            joined_df = lookup_join(
                keyed_df, lookup_df, _COUNTRY_ALIAS_COLUMNS, nulls_match=True
            )
            parent_id_expr = f"IF({_LOAD_ORDER} < link_known_from, by_name, coalesce(by_link, by_name))"
            return conform_to_schema(
                with_columns(joined_df, country_id=parent_id_expr), table
            )
        if layer != "raw":
            return df
        stubs_df = with_columns(
            lookup_df.filter("turn.seq IN (by_link, by_name)"),
            id="turn.seq",
            seq="turn.seq",
        )
        return df.union(
            conform_to_schema(
                parents.stub_rows(stubs_df, self.alliances(), "changed_at"), table
            )
        )

    def _resolve(self, aliases_df: DataFrame) -> DataFrame:
        """Build lookup rows from all aliases of a set of alliances. A stub's link is valid from its ``turn`` on."""
        earliest_df = sql(
            "SELECT link, name, alliance, min(turn) AS turn FROM $rows GROUP BY ALL",
            rows=aliases_df,
        )
        earliest_df = with_row_number(earliest_df, ["turn"], "id")
        countries_df = materialize(
            parents.get_stored_parents(super().layer(COUNTRY, "raw"), self.alliances())
        )
        stubs_df = materialize(
            with_columns(
                parents.select_stub_parents(earliest_df, countries_df), id="turn.seq"
            )
        )
        matched_df = parents.match_parents(
            earliest_df.drop("id"),
            countries_df.union(stubs_df.select(*countries_df.columns)),
        )
        return lookup_join(
            matched_df,
            stubs_df.selectExpr("id AS by_link", "turn AS link_known_from"),
            ["by_link"],
        )
