"""Bucketed key tables, which let a load join against the stored layers without shuffling them.

The layers reference each other by three different ids, so no single bucketing of the layers would suit a load.
An entity's key table stores the result of those joins instead: per raw key, its oldest raw row, that row's
bronze row, and whether it is in silver. A load appends the keys that it changed, directly from its plan.

The layers remain the source of truth. Each key table write records the latest write that it covers per layer, so
later changes from a retry, a repair or an interrupted load are detected and applied before the table is used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame

from pagestrata.entities import LAYERS, Entity
from pagestrata.operators.layers import get_changed_keys
from pagestrata.operators.stored_keys import (
    StoredKeys,
    to_key_table,
    get_latest_key_states,
)
from pagestrata.session import map_in_parallel
from pagestrata.sources.bucketed import BucketedFolder, read_bucketed
from pagestrata.sources.files import FileSystem
from pagestrata.sources.table_folder import WriteMode, Write
from pagestrata.sources.warehouse import Warehouse, read_with_schema_evolution


@dataclass(frozen=True)
class KeyTable:
    """The key table of one entity, in a warehouse whose keys are bucketed."""

    warehouse: Warehouse
    entity: Entity

    @property
    def folder(self) -> BucketedFolder:
        """The bucketed folder that holds the table's files."""
        return self.warehouse.key_folder(self.entity)

    def rebuild(self) -> None:
        """Rebuild the whole table from the layers. This shuffles them once and leaves one row per key."""
        self._write(to_key_table(self._stored().by_key()), "replace")

    def catch_up(self) -> None:
        """Bring the table up to date. If the layers only had appends, recompute just the affected keys."""
        spark = self.warehouse.spark
        new_writes = self._unseen_writes()
        if new_writes is None:
            self.rebuild()
        elif new_writes:
            appended = {
                table: read_with_schema_evolution(
                    spark, table, *(write.path for write in writes)
                )
                for table, writes in new_writes.items()
            }
            self._write(
                to_key_table(self._stored().touched_by(StoredKeys.of(spark, appended))),
                "append",
            )

    def record(self, plan: DataFrame) -> None:
        """Append the keys changed by a plan that was built from the current table and published to all layers."""
        if self._unseen_writes():
            self._write(to_key_table(get_changed_keys(plan, self.entity)), "append")

    def _stored(self) -> StoredKeys:
        return StoredKeys.of(
            self.warehouse.spark, self.warehouse.tables(map(self.entity.table, LAYERS))
        )

    def _histories(self) -> dict[str, list[Write]]:
        return {
            table: self.warehouse.folder(table).history()
            for table in map(self.entity.table, LAYERS)
        }

    def _unseen_writes(self) -> dict[str, list[Write]] | None:
        """Return each layer's appends that are not covered yet, or None if a full rebuild is required."""
        if not (key_history := self.folder.history()):
            return None
        markers = FileSystem(self.warehouse.spark, key_history[-1].path).names_in(
            key_history[-1].path
        )
        new_writes = {}
        for table, history in self._histories().items():
            offset = max(
                (
                    n
                    for n, write in enumerate(history, 1)
                    if _coverage_marker_name(write) in markers
                ),
                default=0,
            )
            if history[offset:]:
                new_writes[table] = history[offset:]
        is_append_only = all(
            write.mode == "append" for writes in new_writes.values() for write in writes
        )
        return new_writes if is_append_only else None

    def _write(self, df: DataFrame, mode: WriteMode) -> None:
        write = self.folder.prepare(df, mode)
        for history in filter(None, self._histories().values()):
            FileSystem(self.warehouse.spark, write.path).touch(
                f"{write.path}/{_coverage_marker_name(history[-1])}"
            )
        self.folder.publish(write)


@contextmanager
def bucketed_keys(
    warehouse: Warehouse, entities: Sequence[Entity]
) -> Iterator[DataFrame]:
    """Yield the latest state of the entities' stored keys, one partition per bucket; valid only inside the block."""
    key_tables = [KeyTable(warehouse, entity) for entity in entities]
    map_in_parallel(warehouse.spark, KeyTable.catch_up, key_tables)
    with read_bucketed([table.folder for table in key_tables]) as versions:
        yield get_latest_key_states(versions)


def _coverage_marker_name(covered_write: Write) -> str:
    return f"_covers_{basename(covered_write.path)}"
