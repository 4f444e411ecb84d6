"""Save listings and envelopes as JSON Lines so that a later run can reuse or replay them."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import ENTITIES, Entity
from pagestrata.schemas import INPUT_SCHEMAS, to_ddl
from pagestrata.session import map_in_parallel
from pagestrata.sources.table_folder import TableFolder
from pagestrata.sqltext import quote, union_all

# Saved stages: listing entries, their envelopes, and envelopes recovered by a retry.
Stage = Literal["listings", "envelopes", "recovered"]
SAVED_COLUMNS = {
    stage: INPUT_SCHEMAS.get(stage, INPUT_SCHEMAS["envelopes"])
    for stage in get_args(Stage)
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def get_saved_json_table(
    spark: SparkSession, folder: str, stage: Stage, entity: Entity
) -> TableFolder:
    """Return the JSON table for an entity and stage, including a ``run_id`` column.

    Files are UTF-8, with explicit nulls and unescaped non-ASCII text.
    """
    path = f"{folder}/{stage}/{entity.plural}"
    return TableFolder(
        spark,
        path,
        f"{to_ddl(SAVED_COLUMNS[stage])}, run_id BIGINT",
        "json",
        _JSON_OPTIONS,
    )


def export_json(
    df: DataFrame, folder: str, stage: Stage, entities: tuple[Entity, ...] = ENTITIES
) -> None:
    """Write listing entries or envelopes to one table per entity, overwriting any previous contents."""
    spark = df.sparkSession

    def export_entity(entity: Entity) -> None:
        get_saved_json_table(spark, folder, stage, entity).replace(
            df.filter(f"entity = {quote(entity.name)}")
        )

    map_in_parallel(spark, export_entity, entities)


def import_json(
    spark: SparkSession,
    folder: str,
    stage: Stage,
    entities: tuple[Entity, ...] = ENTITIES,
) -> DataFrame:
    """Read the latest output of :func:`export_json`."""
    return union_all(
        get_saved_json_table(spark, folder, stage, entity).read() for entity in entities
    ).drop("run_id")
