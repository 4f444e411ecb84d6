"""Rebuild a warehouse from the output of earlier runs, without reading pages or fetch logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from pagestrata.entities import ENTITIES, Entity
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.operators.ordering import with_row_number
from pagestrata.operators.routing import RAW_KEY
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.runs import logged_run
from pagestrata.schemas import FOREIGN_KEY_COLUMNS, TRACKED_TABLES
from pagestrata.session import run_in_parallel
from pagestrata.sources.document_files import cut_files
from pagestrata.sources.documents import ScanResult, cut_bodies, decode_envelopes
from pagestrata.sources.saved_json import Stage
from pagestrata.sources.warehouse import Warehouse
from pagestrata.sqltext import quote, sql, union_all

# Silver columns that hold storage metadata rather than business data.
_METADATA_COLUMNS = {"id", *FOREIGN_KEY_COLUMNS, "created_at", "seq", "origin"}


def replay_documents(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Load a table of saved envelope documents in ``file_id`` order.

    Unreadable documents are skipped and recorded in ``unreadable_files``. Returns the envelopes with their
    ``seq``.
    """
    return _load_documents(warehouse, partial(cut_bodies, documents))


def replay_files(
    warehouse: Warehouse, path: str, entity: Entity | None = None
) -> DataFrame:
    """Like :func:`replay_documents`, but read files with :func:`..sources.document_files.cut_files`."""
    return _load_documents(warehouse, partial(cut_files, warehouse.spark, path, entity))


def read_saved_envelopes(
    warehouse: Warehouse,
    entity: Entity,
    stages: Sequence[Stage] = ("envelopes", "recovered"),
) -> DataFrame:
    """Read the entity's saved envelopes, renumbering ``seq`` in their original load order.

    Each envelope includes its ``run_id`` and a ``recovered`` flag, set if it came from that run's retry.
    """
    envelopes = union_all(
        warehouse.saved(stage, entity)
        .read()
        .selectExpr("*", f"{stage == 'recovered'} AS recovered")
        for stage in stages
    )
    return with_row_number(envelopes, ["run_id", "recovered", "seq"], "seq")


def restore(warehouse: Warehouse) -> dict[Entity, DataFrame]:
    """Reload and return the result of :func:`read_saved_envelopes`, using one run per entity.

    After a reset, this restores every silver row, including those recovered by retries. Otherwise, all
    layers are left unchanged.
    """
    envelopes_by_entity = {}
    for entity in ENTITIES:
        with logged_run(warehouse, entity.plural) as run:
            envelopes_by_entity[entity] = read_saved_envelopes(warehouse, entity)
            load_envelopes(run, envelopes_by_entity[entity], [entity])
    return envelopes_by_entity


def snapshot_silver(warehouse: Warehouse) -> DataFrame:
    """Return each current silver row's raw key, with its non-metadata columns as JSON in ``values``."""

    def snapshot_entity(entity: Entity) -> DataFrame:
        table = entity.table("silver")
        value_columns = ", ".join(
            name for name in TRACKED_TABLES[table] if name not in _METADATA_COLUMNS
        )
        return with_alliance_name(
            warehouse.read(table), warehouse.read("alliances")
        ).selectExpr(
            f"{quote(entity.name)} AS entity",
            "alliance",
            "country_name",
            f"coalesce({entity.link_column}, '') AS link_key",
            f"to_json(struct({value_columns})) AS values",
        )

    return union_all(map(snapshot_entity, ENTITIES))


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two snapshots, with ``rows_before`` and ``rows_after``."""
    return sql(
        f"""SELECT {", ".join(RAW_KEY)}, values,
                   count_if(is_old) AS rows_before, count_if(NOT is_old) AS rows_after
            FROM (SELECT *, true AS is_old FROM $before UNION ALL SELECT *, false FROM $after)
            GROUP BY ALL HAVING rows_before != rows_after""",
        before=before,
        after=after,
    )


def _load_documents(
    warehouse: Warehouse, scan_documents: Callable[[], ScanResult]
) -> DataFrame:
    with logged_run(warehouse, "replay") as run:
        records, unreadable = decode_envelopes(scan_documents())
        envelopes = with_row_number(
            records, ["file_id", "section_pos", "item_pos"], "seq"
        )
        run_in_parallel(
            run.spark,
            partial(load_envelopes, run, envelopes),
            partial(run.set_aside, "unreadable_files", unreadable),
        )
    return envelopes
