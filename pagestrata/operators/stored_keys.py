"""Keys and lineage of the stored layers, which loads check in place of a unique index."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import LAYERS, parse_table_name
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import hash_prefixed_keys
from pagestrata.operators.partitions import estimated_bytes
from pagestrata.operators.routing import RAW_KEY, RAW_KEY_EXPRS
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.scratch import materialize
from pagestrata.sqltext import aliased_select_list, empty_frame, quote, sql, union_all

# The raw key, with the alliance id in place of its name.
KEY = ("link_key", "country_name", "id_alliance", "entity")
# Per-key aggregates: the state of the key's oldest raw row, and whether the key exists in silver.
PER_KEY = {"stored": "min(stored)", "key_in_silver": "bool_or(is_silver)"}
_STATE = """STRUCT<raw_id BIGINT, country_id BIGINT, bronze_id BIGINT, bronze_country_id BIGINT,
                   in_silver BOOLEAN>"""
NOTHING_STORED = f"CAST(NULL AS {_STATE})"
# Key tables serialize the key into one column because Spark ignores bucketing in null-safe joins.
KEY_TEXT = "key_text"
KEY_TABLE_SCHEMA = f"{KEY_TEXT} STRING, stored {_STATE}, key_in_silver BOOLEAN"
# Stored keys are prefiltered to the batch once their size exceeds both of these thresholds.
NARROWING_MINIMUM_BYTES = 16 * 1024 * 1024
NARROWING_BYTES_PER_ENVELOPE = 200

_KEY_LIST = ", ".join(KEY)
_IDS = ("id", "country_id", "raw_id", "bronze_id")
_SCHEMA = (
    "link_key STRING, country_name STRING, id_alliance BIGINT, entity STRING, "
    + ", ".join(f"{name} BIGINT" for name in _IDS)
)


class StoredKeys(NamedTuple):
    """The keys and ids of each layer, unioned across all entities."""

    raw: DataFrame
    bronze: DataFrame
    silver: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> StoredKeys:
        """Extract the keys from layer tables indexed by name, treating missing tables as empty."""
        keys_by_layer: dict[str, list[DataFrame]] = {layer: [] for layer in LAYERS}
        for table_name, df in tables.items():
            layer, entity = parse_table_name(table_name)
            id_exprs = [
                (
                    name
                    if name in TRACKED_TABLES[table_name]
                    else f"bigint(NULL) AS {name}"
                )
                for name in _IDS
            ]
            link_expr = f"coalesce({entity.link_column}, '') AS link_key"
            entity_expr = f"{quote(entity.name)} AS entity"
            keys_by_layer[layer].append(
                df.selectExpr(
                    link_expr, "country_name", "id_alliance", entity_expr, *id_exprs
                )
            )
        empty_fallback = [empty_frame(spark, _SCHEMA)]
        return cls(
            *(union_all(keys_by_layer[layer] or empty_fallback) for layer in LAYERS)
        )

    def narrowed_to(self, envelopes: DataFrame, batch_size: int) -> StoredKeys:
        """Prefilter to the keys a batch could match, if the batch is small relative to the warehouse.

        The filter is materialized so that Spark knows its size and can broadcast it. This avoids
        shuffling each layer in full to look up a few rows.
        """
        threshold_bytes = max(
            NARROWING_MINIMUM_BYTES, batch_size * NARROWING_BYTES_PER_ENVELOPE
        )
        if estimated_bytes(self.raw) <= threshold_bytes:
            return self
        raw_id_expr = "raw_id" if "raw_id" in envelopes.columns else "bigint(NULL)"
        batch_keys = materialize(
            envelopes.selectExpr("link_key", f"{raw_id_expr} AS id").distinct()
        )
        return self._around(batch_keys)

    def touched_by(self, new_keys: StoredKeys) -> DataFrame:
        """Return the :meth:`by_key` rows that ``new_keys``, a subset of the stored rows, may have changed."""
        upstream_bronze = _filter_matching_any(
            self.bronze, id=new_keys.silver.selectExpr("bronze_id AS id")
        )
        raw_ids = union_all(
            [new_keys.bronze, new_keys.silver, upstream_bronze]
        ).selectExpr("raw_id AS id")
        affected = union_all(
            [new_keys.raw, new_keys.silver, _filter_matching_any(self.raw, id=raw_ids)]
        )
        link_keys = materialize(
            affected.selectExpr("link_key", "bigint(NULL) AS id").distinct()
        )
        return lookup_join(
            self._around(link_keys).by_key(), link_keys, ["link_key"], "semi"
        )

    def _around(self, asked: DataFrame) -> StoredKeys:
        """Filter to raw rows matching ``asked`` on ``link_key`` or ``id``, plus related bronze and silver rows."""
        raw = _filter_matching_any(self.raw, link_key=asked, id=asked)
        raw_ids = raw.selectExpr("id AS raw_id")
        bronze = _filter_matching_any(self.bronze, raw_id=raw_ids)
        bronze_ids = bronze.selectExpr("id AS bronze_id")
        silver = _filter_matching_any(
            self.silver, link_key=asked, raw_id=raw_ids, bronze_id=bronze_ids
        )
        return StoredKeys(raw, bronze, silver)

    def not_in_silver(self, entries: DataFrame, alliances: DataFrame) -> DataFrame:
        """Return the entries whose raw key has no silver row yet."""
        silver_keys = (
            with_alliance_name(self.silver, alliances).selectExpr(*RAW_KEY).distinct()
        )
        keyed = entries.selectExpr("*", *RAW_KEY_EXPRS)
        return lookup_join(
            keyed, silver_keys, RAW_KEY, "anti", nulls_match=True
        ).selectExpr(*entries.columns)

    def by_raw_row(self) -> DataFrame:
        """Return each raw row's key and a ``stored`` struct of its ids, oldest bronze row and ``in_silver``.

        The layers are unioned and aggregated rather than joined, so duplicate ids are collapsed early.
        """
        return sql(
            f"""
            WITH bronze AS (
                SELECT entity, bronze_id, max(raw_id) AS raw_id, max(country_id) AS country_id,
                       bool_or(in_silver) AS in_silver
                FROM (SELECT entity, id AS bronze_id, raw_id, country_id, false AS in_silver
                      FROM $bronze
                      UNION ALL SELECT entity, bronze_id, NULL, NULL, true FROM $silver)
                GROUP BY bronze_id, entity),
            traced AS (
                SELECT raw_id, max(raw) AS raw, min(bronze) AS bronze, bool_or(in_silver) AS in_silver
                FROM (SELECT entity, id AS raw_id, struct({_KEY_LIST}, country_id) AS raw,
                             NULL AS bronze, false AS in_silver
                      FROM $raw
                      UNION ALL
                      SELECT entity, raw_id, NULL, struct(bronze_id, country_id, in_silver), false
                      FROM bronze
                      UNION ALL SELECT entity, raw_id, NULL, NULL, true FROM $silver)
                GROUP BY raw_id, entity)
            SELECT {", ".join(f"raw.{name}" for name in KEY)},
                   struct(raw_id, raw.country_id, bronze.bronze_id,
                          bronze.country_id AS bronze_country_id,
                          in_silver OR bronze.in_silver AS in_silver) AS stored
            FROM traced WHERE raw IS NOT NULL
            """,
            **self._asdict(),
        )

    def key_rows(self) -> DataFrame:
        """Union the :meth:`by_raw_row` rows with the silver keys, which are flagged ``is_silver``."""
        silver_keys = self.silver.selectExpr(*KEY, "true AS is_silver")
        return self.by_raw_row().unionByName(silver_keys, allowMissingColumns=True)

    def by_key(self) -> DataFrame:
        """Return one row per stored key, with the :data:`PER_KEY` aggregates."""
        return sql(
            f"SELECT {_KEY_LIST}, {aliased_select_list(PER_KEY)} FROM $rows GROUP BY {hash_prefixed_keys(KEY)}",
            rows=self.key_rows(),
        )


def with_serialized_key(rows: DataFrame) -> DataFrame:
    """Add the key serialized as a unique, non-null string, prefixed with a hash to speed up sorting."""
    country_expr = "coalesce(concat(octet_length(country_name), ':', country_name), '')"
    key_parts = f"hex(hash({_KEY_LIST})), entity, coalesce(string(id_alliance), ''), {country_expr}, link_key"
    return rows.selectExpr("*", f"concat_ws(' ', {key_parts}) AS {KEY_TEXT}")


def to_key_table(key_states: DataFrame) -> DataFrame:
    """Convert rows with the :meth:`StoredKeys.by_key` schema to the key table schema."""
    return with_serialized_key(key_states).selectExpr(KEY_TEXT, *PER_KEY)


def get_latest_key_states(versions: DataFrame) -> DataFrame:
    """Deduplicate an appended key table to the latest state per key. Appends never unset ``key_in_silver``."""
    return sql(
        f"""SELECT {KEY_TEXT}, max_by(stored, write_no) AS stored, bool_or(key_in_silver) AS key_in_silver
            FROM $versions GROUP BY {KEY_TEXT}""",
        versions=versions,
    )


def _filter_matching_any(rows: DataFrame, **filters: DataFrame) -> DataFrame:
    """Return the distinct rows that match any filter, semi-joining each on the column named by its keyword."""
    matches = (
        lookup_join(rows, filter_df, [column], "semi")
        for column, filter_df in filters.items()
    )
    return materialize(union_all(matches).distinct())
