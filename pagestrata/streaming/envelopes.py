"""Streaming ingestion of envelopes.

The stream is unbounded, so the row with the lowest ``seq`` must take precedence even if it arrives late.
Unlike the batch load, these tables are therefore upserted, and a row's id is its envelope's ``seq``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import ENTITIES, LAYERS, Entity
from pagestrata.operators.alliances import (
    build_new_alliances,
    with_alliance_id,
    with_alliance_name,
)
from pagestrata.operators.joins import lookup_join, bloom_prefilter
from pagestrata.operators.layers import (
    first_envelopes,
    build_layer_rows,
    plan_initial_load,
)
from pagestrata.operators.retry_queue import SLOT_KEY, build_queue_events, replay
from pagestrata.operators.routing import (
    RAW_KEY,
    accepted_envelopes,
    rejected_envelopes,
    route_envelopes,
)
from pagestrata.schemas import ENTRY_COLUMNS, INPUT_SCHEMAS, TRACKED_TABLES, to_ddl
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.session import run_in_parallel
from pagestrata.sources.warehouse import conform_to_schema
from pagestrata.sqltext import empty_frame, quote, union_all, with_columns
from pagestrata.streaming.batch_table import BatchTable
from pagestrata.streaming.job import StreamJob

_EVENT_CLUSTERS = 4096
_QUEUE_SCHEMA_DDL = (
    "first_seq BIGINT, last_seq BIGINT, entity STRING, alliance STRING, link_key STRING, "
    "slot_name STRING, country_name STRING, country_link STRING, item_name STRING, last_error STRING, "
    "queued BOOLEAN"
)


class LayerLoad(StreamJob):
    """Load alliances, ``rejects``, and the raw, bronze and silver tables of every entity.

    Each micro-batch writes its earliest envelope per key, and the tables deduplicate by lowest id. The
    streaming query is therefore stateless, and the cost of a micro-batch depends only on its size.

    A child's parent stub depends on all earlier envelopes, so ``country_id`` is left null.
    Use :class:`.parents.LinkedLayerLoad` to maintain that column as well.
    """

    source = "envelopes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._alliances = BatchTable(
            spark,
            f"{folder}/alliances",
            to_ddl(TRACKED_TABLES["alliances"]),
            ["id_alliance"],
        )
        self.rejects = BatchTable(
            spark,
            f"{folder}/rejects",
            f"{to_ddl(ENTRY_COLUMNS)}, error STRING",
            ["seq"],
        )
        self._layers = {}
        for entity in ENTITIES:
            for table in map(entity.table, LAYERS):
                key = ["id_alliance", "country_name", _link_key_expr(entity)]
                self._layers[table] = BatchTable(
                    spark,
                    f"{folder}/{table}",
                    to_ddl(TRACKED_TABLES[table]),
                    key,
                    "~id",
                )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return route_envelopes(stream_df).selectExpr(
            "*", "seq AS id", "bigint(NULL) AS country_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(
            first_envelopes(batch_df.filter("route != 'reject'"), ENTITIES, RAW_KEY),
            self.spark,
        )
        alliance_refs_df = deduped_df.selectExpr(
            "alliance", "coalesce(throttled.id, loaded.id) AS id"
        )
        existing_df = self.alliances().selectExpr("*", "false AS is_new")
        alliances_df, metrics = materialize_with_metrics(
            existing_df.unionByName(
                build_new_alliances(alliance_refs_df, existing_df).selectExpr(
                    "*", "true AS is_new"
                )
            ),
            new="count_if(is_new)",
        )
        if metrics["new"]:
            self._alliances.append(
                alliances_df.filter("is_new").drop("is_new"), batch_id
            )
        load_plan = plan_initial_load(with_alliance_id(deduped_df, alliances_df))

        def upsert_layer(entity: Entity, layer: str) -> None:
            table = entity.table(layer)
            layer_df = build_layer_rows(
                load_plan, entity, layer, "current_timestamp()", "load"
            )
            self._layers[table].append(conform_to_schema(layer_df, table), batch_id)

        run_in_parallel(
            self.spark,
            partial(
                self.rejects.append, rejected_envelopes(batch_df).distinct(), batch_id
            ),
            *(
                partial(upsert_layer, entity, layer)
                for entity in ENTITIES
                for layer in LAYERS
            ),
        )

    def alliances(self) -> DataFrame:
        """Return the alliances loaded so far."""
        return self._alliances.read().drop("batch_no")

    def tables(self) -> dict[str, DataFrame]:
        """Return the current tables in their warehouse schemas, keyed by warehouse table name."""
        layer_dfs = {
            entity.table(layer): self.layer(entity, layer)
            for entity in ENTITIES
            for layer in LAYERS
        }
        return {"alliances": self.alliances(), **layer_dfs}

    def result(self) -> DataFrame:
        """Return each silver row's raw key, full name and ``seq``, plus the ``seq`` of its raw row."""
        silver_df = union_all(
            self.layer(entity, "silver").selectExpr(
                "seq",
                "raw_id AS raw_seq",
                f"{quote(entity.name)} AS entity",
                "id_alliance",
                "country_name",
                f"{_link_key_expr(entity)} AS link_key",
                "full_name",
            )
            for entity in ENTITIES
        )
        enriched_df = with_alliance_name(silver_df, self.alliances())
        return enriched_df.selectExpr("seq", "raw_seq", *RAW_KEY, "full_name")

    def layer(self, entity: Entity, layer: str) -> DataFrame:
        """Read one layer table. ``raw_id`` is resolved on read because a late envelope may replace the raw row."""
        df = self._layers[entity.table(layer)].read()
        if layer != "raw":
            join_keys = ["link_key", "country_name", "id_alliance"]
            link_key_expr = _link_key_expr(entity)
            raw_df = with_columns(
                self._layers[entity.table("raw")].read(), link_key=link_key_expr
            )
            raw_df = raw_df.selectExpr(*join_keys, "id AS raw_id")
            df = lookup_join(
                with_columns(df.drop("raw_id"), link_key=link_key_expr),
                raw_df,
                join_keys,
                nulls_match=True,
            )
        return conform_to_schema(df, entity.table(layer))


class RetryQueues(StreamJob):
    """Maintain the retry queues of all entities as if every envelope had arrived in ``seq`` order.

    A late envelope can undo any earlier removal, so a slot's full history is needed. That is too large for
    one state row, so it is stored in a narrow event table and each micro-batch replays the affected slots.
    Files are sorted by a hash of the slot key, so a small micro-batch can skip most Parquet pages.
    """

    source = "envelopes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_events_df = self.changes(
            empty_frame(spark, to_ddl(INPUT_SCHEMAS[self.source]))
        )
        self._events = BatchTable(
            spark, f"{folder}/events", to_ddl(dict(empty_events_df.dtypes)), ["id"]
        )
        self._queues = BatchTable(
            spark, f"{folder}/queues", _QUEUE_SCHEMA_DDL, SLOT_KEY
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        events_df = build_queue_events(
            accepted_envelopes(stream_df).selectExpr("*", "seq AS id")
        )
        return with_columns(
            events_df,
            cluster=f"pmod(xxhash64({', '.join(SLOT_KEY)}), {_EVENT_CLUSTERS})",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(batch_df.sortWithinPartitions("cluster"), batch_id)
        affected_df = materialize(
            batch_df.selectExpr(*SLOT_KEY, "cluster").distinct(), self.spark
        )
        cluster_ids = ", ".join(
            str(row.cluster)
            for row in affected_df.select("cluster").distinct().collect()
        )
        candidates_df = self._events.versions().filter(
            f"cluster IN ({cluster_ids or 'NULL'})"
        )
        candidates_df = candidates_df.drop("cluster", "batch_no")
        history_df, id_bounds = materialize_with_metrics(
            lookup_join(
                bloom_prefilter(candidates_df, affected_df, SLOT_KEY),
                affected_df,
                SLOT_KEY,
                "semi",
                nulls_match=True,
            ),
            low="coalesce(min(id), 0)",
            high="coalesce(max(id), 0)",
        )
        queue_df = replay(
            history_df, id_bounds["high"] - id_bounds["low"] + 1
        ).selectExpr(
            *SLOT_KEY,
            "added.seq AS first_seq",
            "last.seq AS last_seq",
            "last.country_name",
            "last.country_link",
            "last.item_name",
            "last.error AS last_error",
            "queued",
        )
        self._queues.append(queue_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self._queues.read().filter("queued").drop("slot_name", "queued", "batch_no")
        )


def _link_key_expr(entity: Entity) -> str:
    return f"coalesce({entity.link_column}, '')"
