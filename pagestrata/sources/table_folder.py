"""A folder-based commit protocol that makes Spark's file writes atomic.

Spark cannot overwrite a path it is reading, and an interrupted append leaves partial output.
Each write therefore goes to its own subfolder, such as ``00000003-append-5c1e09d2``, and is
committed by creating an empty ``.done`` marker next to it. The table consists of the latest committed
``replace`` plus all later committed writes; an ``update`` is an append that lists the files it
supersedes. Files are immutable, so a DataFrame is a snapshot of the table at read time. Assumes a
single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagestrata.sources.files import FileSystem
from pagestrata.sqltext import empty_frame

WriteMode = Literal["append", "update", "replace", "clear"]
_DONE, _INSTEAD_OF = ".done", "_instead_of_"


class Write(NamedTuple):
    """A single table write: its sequence number, mode, subfolder and the files it supersedes."""

    number: int
    mode: WriteMode
    path: str
    instead_of: tuple[str, ...] = ()


class TableFolder:
    """A table of Parquet or JSON files under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._settings = {"format": file_format, **(options or {})}
        self._files = FileSystem(spark, path)
        self._last_read: tuple[list[str], DataFrame] | None = None

    def history(self) -> list[Write]:
        """Return the committed writes that make up the current table, oldest first."""
        writes: list[Write] = []
        for name in self._files.names_in(self.path):
            if name.endswith(_DONE):
                number, mode, _ = name.split("-")
                if mode in ("replace", "clear"):
                    writes.clear()
                writes.append(
                    Write(int(number), mode, f"{self.path}/{name.removesuffix(_DONE)}")
                )
        return writes

    def data_paths(self) -> list[str]:
        """Return the table's active subfolders, or its individual data files if it has been updated."""
        writes = self.history()
        paths = [write.path for write in writes if write.mode != "clear"]
        if all(write.mode != "update" for write in writes):
            return paths
        path_by_name = {
            name: f"{path}/{name}"
            for path in paths
            for name in self._files.names_in(path)
        }
        return [
            path_by_name[name]
            for name in path_by_name
            if _is_data_file(name) and _INSTEAD_OF + name not in path_by_name
        ]

    def obsolete_paths(self) -> list[str]:
        """Return superseded or uncommitted writes and files, safe to delete while no job is using the table."""
        current_dirs = {write.path for write in self.history()}
        paths = (f"{self.path}/{name}" for name in self._files.names_in(self.path))
        obsolete_writes = [
            path for path in paths if path.removesuffix(_DONE) not in current_dirs
        ]
        active_paths = set(self.data_paths())
        updated_dirs = current_dirs - active_paths
        files = (
            f"{path}/{name}"
            for path in updated_dirs
            for name in self._files.names_in(path)
        )
        return obsolete_writes + sorted(
            path for path in files if _is_data_file(path) and path not in active_paths
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table, or an empty DataFrame with its schema if it was never written."""
        paths = self.data_paths()
        if not self._last_read or self._last_read[0] != paths:
            self._last_read = paths, self._load(paths)
        return self._last_read[1]

    def prepare(
        self, df: DataFrame, mode: WriteMode, superseded_files: Iterable[str] = ()
    ) -> Write:
        """Stage a write. After :meth:`publish`, its rows become visible and replace any ``superseded_files``."""
        write = self._next(mode)._replace(instead_of=tuple(superseded_files))
        self._save(df, write.path)
        for name in write.instead_of:
            self._files.touch(f"{write.path}/{_INSTEAD_OF}{name}")
        return write

    def rows_of(self, write: Write) -> DataFrame:
        """Read the rows of a single write."""
        return self._load([write.path])

    def publish(self, write: Write) -> None:
        """Commit a staged write."""
        self._files.touch(write.path + _DONE)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.publish(self.prepare(df, "append"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.publish(self.prepare(df, "replace"))

    def clear(self) -> None:
        """Truncate the table."""
        if self.data_paths():
            self.publish(self._next("clear"))

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.save(path, **self._settings)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.load(paths, schema=self.schema, **self._settings)

    def _next(self, mode: WriteMode) -> Write:
        number = max((write.number for write in self.history()), default=0) + 1
        return Write(
            number, mode, f"{self.path}/{number:08d}-{mode}-{uuid.uuid4().hex[:8]}"
        )


def _is_data_file(path: str) -> bool:
    return path.rpartition("/")[2].startswith("part-")
