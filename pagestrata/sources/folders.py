"""List, read and write individual files from Spark tasks.

Spark's writers cannot set file names and its readers skip empty files, so tasks access these files through
Arrow file systems. The directory must be accessible from every executor.
"""

from __future__ import annotations

import os
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from pagestrata.scratch import materialize_with_metrics
from pagestrata.sources.files import FileSystem
from pagestrata.sqltext import quote, union_all

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_PER_BATCH = 10_000

_ENTRY = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)


def locate(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for ``folder``. Paths without a scheme resolve as in Spark."""
    return fs.FileSystem.from_uri(FileSystem(spark, folder).uri(folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning each file's Arrow ``path``, ``name``, ``size`` and ``modified``.

    ``folder`` may also be a single file. Traversal is breadth-first, and the directories of each level are
    listed in parallel. As in Spark, names starting with a dot or an underscore are skipped. On a mounted file
    system, listings of any size are streamed in batches and file metadata is then fetched in parallel. Other
    file systems return one full directory listing at a time.
    """
    files, root = locate(spark, folder)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            entry for path in paths for entry in _list_entries(files, path)
        )

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_infos = (
            info
            for batch in batches
            for info in files.get_file_info(batch["path"].to_pylist())
        )
        return _to_record_batches(map(_file_info_to_entry, file_infos))

    max_tasks = spark.sparkContext.defaultParallelism
    level_dfs = []
    dirs_df = spark.sql(f"SELECT {quote(root)} AS path")
    num_dirs = 1
    while num_dirs:
        entries_df = dirs_df.repartition(min(num_dirs, max_tasks)).mapInArrow(
            list_directories, from_arrow_schema(_ENTRY)
        )
        entries_df, metrics = materialize_with_metrics(
            entries_df, folders="count_if(is_folder)", size="count(*)"
        )
        level_df = entries_df.where("NOT is_folder")
        if isinstance(files, fs.LocalFileSystem):
            level_df = level_df.repartition(
                min(metrics["size"] // NAMES_PER_BATCH + 1, max_tasks)
            )
            level_df = level_df.mapInArrow(stat_files, entries_df.schema)
        level_dfs.append(level_df)
        dirs_df = entries_df.where("is_folder")
        num_dirs = metrics["folders"]
    return union_all(level_dfs).selectExpr(
        "path", "substring_index(path, '/', -1) AS name", "size", "modified"
    )


def write_single_file(lines_df: DataFrame, folder: str, name: str) -> None:
    """Write sorted lines to a single UTF-8 file, replacing any existing file only after the write completes.

    Spark first writes part files to a staging directory. On a mounted file system, the parts are then copied
    in parallel to their offsets in the output file. On file systems that only support sequential writes, a
    single task concatenates them.
    """
    spark = lines_df.sparkSession
    staging_name = f"_draft-{uuid.uuid4().hex}"
    try:
        lines_df.write.text(f"{folder}/{staging_name}", compression="none")
        files, staging_dir = locate(spark, f"{folder}/{staging_name}")
        parts = [
            info
            for info in files.get_file_info(fs.FileSelector(staging_dir))
            if _is_visible(info.base_name)
        ]
        parts.sort(
            key=lambda part: (
                int(part.base_name.split("-")[1]),
                len(part.path),
                part.path,
            )
        )
        _concat_part_files(spark, files, parts, f"{staging_dir}/{name}")
        files.move(
            f"{staging_dir}/{name}",
            posixpath.join(posixpath.dirname(staging_dir), name),
        )
    finally:
        FileSystem(spark, folder).remove(f"{folder}/{staging_name}")


def read_file_text(spark: SparkSession, folder: str, name: str) -> Column:
    """Return a column with the contents of a UTF-8 file, or null if the file does not exist.

    ``name`` is a SQL expression for the file path, relative to ``folder``.
    """
    files, path = locate(spark, folder)

    def read_file(name: str) -> str | None:
        try:
            with files.open_input_stream(
                posixpath.join(path, name), compression=None
            ) as stream:
                return stream.read().decode(errors="replace")
        except FileNotFoundError:
            return None

    def read_files(names: pa.Array) -> pa.Array:
        return pa.array(
            [name and read_file(name) for name in names.to_pylist()], pa.string()
        )

    return arrow_udf(read_files, "STRING")(expr(name))


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _list_entries(files: fs.FileSystem, path: str) -> Iterator[dict]:
    if (path_info := files.get_file_info(path)).is_file:
        yield _file_info_to_entry(path_info)
    elif isinstance(files, fs.LocalFileSystem):
        with os.scandir(path) as children:
            yield from (
                {"path": e.path, "is_folder": e.is_dir()}
                for e in children
                if _is_visible(e.name)
            )
    else:
        children = files.get_file_info(fs.FileSelector(path))
        yield from (
            _file_info_to_entry(info)
            for info in children
            if _is_visible(info.base_name)
        )


def _file_info_to_entry(info: fs.FileInfo) -> dict:
    is_folder = info.type == fs.FileType.Directory
    return {
        "path": info.path,
        "is_folder": is_folder,
        "size": info.size,
        "modified": info.mtime,
    }


def _to_record_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), _ENTRY)
        for chunk in batched(entries, NAMES_PER_BATCH)
    )


def _concat_part_files(
    spark: SparkSession, files: fs.FileSystem, parts: Sequence[fs.FileInfo], whole: str
) -> None:
    paths = [part.path for part in parts]
    offsets = list(accumulate((part.size for part in parts), initial=0))
    copy_in_parallel = isinstance(files, fs.LocalFileSystem)

    def open_target() -> BinaryIO:
        if copy_in_parallel:
            return open(os.open(whole, os.O_WRONLY), "wb")
        return files.open_output_stream(whole, compression=None)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_target() as target:
            for batch in batches:
                for part_index in batch["id"].to_pylist():
                    if copy_in_parallel:
                        target.seek(offsets[part_index])
                    with files.open_input_stream(
                        paths[part_index], compression=None
                    ) as part:
                        shutil.copyfileobj(part, target)
                yield batch

    if copy_in_parallel:
        with open(whole, "wb") as output_file:
            output_file.truncate(offsets[-1])
    part_indices_df = spark.range(
        len(parts), numPartitions=len(parts) if copy_in_parallel else 1
    )
    part_indices_df.mapInArrow(copy_parts, "id BIGINT").write.format("noop").mode(
        "append"
    ).save()
