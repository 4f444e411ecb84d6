"""The warehouse: a folder of Parquet tables with declared schemas."""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterable, Mapping
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import ENTITIES, Entity
from pagestrata.metrics import ObservedDataFrame
from pagestrata.operators.admission import validate_constraints, raise_on_violations
from pagestrata.operators.ids import highest_id, max_id_expr
from pagestrata.operators.integrity import get_foreign_keys
from pagestrata.operators.stored_keys import KEY_TABLE_SCHEMA, KEY_TEXT
from pagestrata.schemas import (
    ALL_TABLES,
    LEGACY_COLUMNS,
    TABLES,
    TRACKED_TABLES,
    to_ddl,
    required_columns,
)
from pagestrata.session import map_in_parallel
from pagestrata.sources.bucketed import BucketedFolder, BucketSpec
from pagestrata.sources.files import FileSystem
from pagestrata.sources.saved_json import Stage, get_saved_json_table
from pagestrata.sources.table_folder import WriteMode, TableFolder, Write
from pagestrata.sqltext import aliased_select_list, quote, quote_all, sql

# Queue tables are sorted by id and capped at this many rows per file, so small updates rewrite little data.
QUEUE_ROWS_PER_FILE = 100_000

_QUEUE_TABLES = {entity.table("retry") for entity in ENTITIES}
# Marker files: build started, warehouse ready, key constraints enforced, and the id high-water mark.
_BUILDING = "_BUILD_STARTED"
_READY = "_READY"
_ENFORCED = "_KEYS_ENFORCED"
_HIGHEST_ID = "_HIGHEST_ID_"
# Prefix of the marker file that records the key tables' bucket count, if key bucketing is enabled.
_KEY_BUCKET_MARKER_PREFIX = "_KEY_BUCKETS_"


class Warehouse:
    """The tables under ``root``. Use :meth:`open` or :meth:`build` to get an instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._folders: dict[str, TableFolder] = {}
        self._id_lock = threading.RLock()

    @classmethod
    def exists(cls, spark: SparkSession, root: str) -> bool:
        """Return whether ``root`` contains a warehouse that is ready for use."""
        return FileSystem(spark, root).exists(f"{root}/{_READY}")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at ``root``, creating it or any missing tables. Existing data is preserved."""
        warehouse = cls(spark, root)
        existing_names = warehouse._files.names_in(root)
        if _BUILDING in existing_names and _READY not in existing_names:
            raise RuntimeError(
                f"{root} is an unfinished import or repair; run that job again"
            )
        warehouse._complete()
        return warehouse

    @classmethod
    def build(
        cls, spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
    ) -> Warehouse:
        """Create a warehouse from ``tables``. It cannot be opened until every table is written."""
        if cls.exists(spark, root):
            raise FileExistsError(f"{root} already holds a warehouse")
        warehouse = cls(spark, root)
        warehouse._files.touch(f"{warehouse.root}/{_BUILDING}")
        for stale_table in ALL_TABLES.keys() & warehouse._files.names_in(root):
            warehouse.folder(stale_table).clear()
        map_in_parallel(
            spark, lambda name: warehouse.replace(name, tables[name]), tables
        )
        warehouse._complete()
        return warehouse

    def _complete(self) -> None:
        for name in set(TABLES) - set(self._files.names_in(self.root)):
            self._files.make_folder(f"{self.root}/{name}")
        self._files.touch(f"{self.root}/{_READY}")

    def folder(self, name: str) -> TableFolder:
        """Return the :class:`TableFolder` that backs a table."""
        if name not in self._folders:
            schema = to_ddl(ALL_TABLES[name])
            options = {"compression": "zstd"}
            options |= (
                {"maxRecordsPerFile": str(QUEUE_ROWS_PER_FILE)}
                if name in _QUEUE_TABLES
                else {}
            )
            self._folders[name] = TableFolder(
                self.spark, f"{self.root}/{name}", schema, options=options
            )
        return self._folders[name]

    def saved(
        self, stage: Stage, entity: Entity, *, trial: bool = False
    ) -> TableFolder:
        """Return the JSON table saved by an entity's jobs, or by its last ``trial`` run."""
        return get_saved_json_table(
            self.spark, f"{self.root}/{'trial' if trial else 'saved'}", stage, entity
        )

    def bucket_keys(self, num_buckets: int) -> None:
        """Make future loads maintain and use key tables with this bucket count (see :mod:`..plans.key_tables`)."""
        if num_buckets < 1:
            raise ValueError("there must be at least one bucket")
        current_buckets = self.key_buckets()
        marker_prefix = f"{self.root}/{_KEY_BUCKET_MARKER_PREFIX}"
        if current_buckets is None:
            self._files.touch(f"{marker_prefix}{num_buckets}")
        elif current_buckets != num_buckets:
            self._files.move(
                f"{marker_prefix}{current_buckets}", f"{marker_prefix}{num_buckets}"
            )

    def key_buckets(self) -> int | None:
        """Return the key tables' bucket count, or None if key tables are not enabled."""
        markers = (
            name
            for name in self._files.names_in(self.root)
            if name.startswith(_KEY_BUCKET_MARKER_PREFIX)
        )
        return next(
            (int(name.removeprefix(_KEY_BUCKET_MARKER_PREFIX)) for name in markers),
            None,
        )

    def key_folder(self, entity: Entity) -> BucketedFolder:
        """Return the folder of an entity's key table. Each bucket count uses a separate folder."""
        spec = BucketSpec(KEY_TABLE_SCHEMA, KEY_TEXT, self.key_buckets())
        return BucketedFolder(
            self.spark, f"{self.root}/keys/{spec.buckets}/{entity.plural}", spec
        )

    def obsolete_paths(self) -> list[str]:
        """Return the files and folders that are no longer referenced by any table."""
        json_tables = [
            self.saved(stage, entity)
            for stage in get_args(Stage)
            for entity in ENTITIES
        ]
        json_tables += [
            self.saved("envelopes", entity, trial=True) for entity in ENTITIES
        ]
        num_buckets = self.key_buckets()
        key_root = f"{self.root}/keys"
        tables = [
            *map(self.folder, ALL_TABLES),
            *json_tables,
            *map(self.key_folder, ENTITIES if num_buckets else ()),
        ]
        stale_key_dirs = [
            f"{key_root}/{name}"
            for name in self._files.names_in(key_root)
            if name != str(num_buckets)
        ]
        return [
            path for table in tables for path in table.obsolete_paths()
        ] + stale_key_dirs

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table, unaffected by later writes."""
        return self.folder(name).read()

    def is_written(self, name: str) -> bool:
        """Return whether a table has been written and not truncated since."""
        return bool(self.folder(name).data_paths())

    def tables(self, names: Iterable[str] = TRACKED_TABLES) -> dict[str, DataFrame]:
        """Return snapshots of the named tables, skipping unwritten ones."""
        return {name: self.read(name) for name in names if self.is_written(name)}

    def enforce_keys(self) -> None:
        """Reject all future writes that violate a unique key or foreign key constraint."""
        self._files.touch(f"{self.root}/{_ENFORCED}")

    def enforces_keys(self) -> bool:
        """Return whether :meth:`enforce_keys` has ever been called on this warehouse."""
        return self._files.exists(f"{self.root}/{_ENFORCED}")

    def prepare(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode,
        superseded_files: Iterable[str] = (),
    ) -> tuple[Write, int]:
        """Stage a write and return it with its row count. The rows are not visible until :meth:`publish`."""
        folder = self.folder(name)
        id_expr = max_id_expr(TRACKED_TABLES[name]) if name in TRACKED_TABLES else "0L"
        df = conform_to_schema(df, name, checked=True)
        df = df.orderBy("id") if name in _QUEUE_TABLES else df
        observed = ObservedDataFrame(df, size="count(*)", top=f"max({id_expr})")
        write = folder.prepare(observed.rows, mode, superseded_files)
        metrics = observed.result(lambda: folder.rows_of(write))
        with self._id_lock:
            if metrics["top"] and metrics["top"] > (
                current_max_id := self.highest_id()
            ):
                self._files.move(
                    *(
                        f"{self.root}/{_HIGHEST_ID}{max_id}"
                        for max_id in (current_max_id, metrics["top"])
                    )
                )
        return write, metrics["size"]

    def publish(self, name: str, write: Write, *, audited: bool = False) -> None:
        """Commit a staged write. If keys are enforced, validate it first unless it is already ``audited``."""
        folder = self.folder(name)
        if name in TRACKED_TABLES and not audited and self.enforces_keys():
            retained_filter = (
                "false"
                if write.mode == "replace"
                else f"NOT {source_file_predicate(write.instead_of)}"
            )
            stored_tables = {
                target: self.read(target) for target in get_foreign_keys(name).values()
            }
            stored_tables[name] = folder.read().filter(retained_filter)
            raise_on_violations(
                name, validate_constraints(name, folder.rows_of(write), stored_tables)
            )
        folder.publish(write)

    def highest_id(self) -> int:
        """Return the highest id ever stored or referenced. Every write maintains this high-water mark."""
        with self._id_lock:
            for name in self._files.names_in(self.root):
                if name.startswith(_HIGHEST_ID):
                    return int(name.removeprefix(_HIGHEST_ID))
            max_id = highest_id(self.tables().values())
            self._files.touch(f"{self.root}/{_HIGHEST_ID}{max_id}")
            return max_id

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows atomically. Nothing is committed if any row violates a not-null or enforced key constraint."""
        self.publish(name, self.prepare(name, df, "append")[0])

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, with the same validation as :meth:`append`."""
        self.publish(name, self.prepare(name, df, "replace")[0])

    def reset(self) -> None:
        """Truncate every table except the run log for a full reload, child tables first."""
        for name in reversed(ALL_TABLES):
            if name != "run_log":
                self.folder(name).clear()


def source_file_predicate(file_names: Collection[str]) -> str:
    """Build a SQL predicate that matches rows read from any of the given files."""
    return (
        f"(_metadata.file_name IN ({quote_all(file_names)}))" if file_names else "false"
    )


def conform_to_schema(df: DataFrame, table: str, *, checked: bool = False) -> DataFrame:
    """Cast ``df`` to a table's current schema, filling missing columns with null and dropping unknown ones.

    With ``checked``, a null in a required column raises an error when the row is evaluated.
    """
    input_cols = set(df.columns)
    required_cols = required_columns(table) if checked else []
    columns = {}
    for name, data_type in ALL_TABLES[table].items():
        if name in input_cols or name not in LEGACY_COLUMNS:
            columns[name] = (
                f"CAST({name if name in input_cols else 'NULL'} AS {data_type})"
            )
        if name in required_cols:
            error_message = quote(f"{table}.{name} must not be null")
            columns[name] = f"coalesce({columns[name]}, raise_error({error_message}))"
    return sql(f"SELECT {aliased_select_list(columns)} FROM $rows", rows=df)


def read_with_schema_evolution(
    spark: SparkSession, table: str, *paths: str
) -> DataFrame:
    """Read a table's Parquet files with its current schema, whichever schema version they were written with."""
    return spark.read.schema(to_ddl(ALL_TABLES[table])).parquet(*paths)
