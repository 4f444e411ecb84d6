"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, allows column pruning on each
read, and gives the planner an accurate size for broadcast join decisions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pagestrata.metrics import ObservedDataFrame
from pagestrata.sources.files import FileSystem

# Dictionary encoding and column statistics take about half the write time and do little for short-lived tables.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_COMPRESSED_PARQUET_OPTIONS = _FAST_PARQUET_OPTIONS | {"compression": "zstd"}
_current_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch_space", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temp directory shared by this process's local sessions. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="pagestrata-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent_dir = (
        _current_scratch_space.get() or f"{get_checkpoint_dir(spark)}/pagestrata"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new scratch directory and delete it on exit.

    DataFrames backed by these tables must not be used after the block exits.
    """
    scratch_dir = scratch_path(spark, "space")
    token = _current_scratch_space.set(scratch_dir)
    try:
        yield
    finally:
        _current_scratch_space.reset(token)
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``read_session`` if given."""
    spark = read_session or rows.sparkSession
    return _write_and_read_back(rows, spark, scratch_path(spark, "table"))


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but with zstd compression for large, text-heavy tables."""
    return _write_and_read_back(
        rows,
        rows.sparkSession,
        scratch_path(rows.sparkSession, "table"),
        _COMPRESSED_PARQUET_OPTIONS,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregates, computed in the same pass."""
    observed = ObservedDataFrame(rows, **metrics)
    materialized_df = materialize(observed.rows)
    return materialized_df, observed.result(lambda: materialized_df)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    rows, metrics = materialize_with_metrics(rows, size="count(*)")
    return rows, metrics["size"]


class IterationState:
    """Checkpointed state of an iterative computation. Each iteration replaces the previous checkpoint."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(
        self, rows: DataFrame, /, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`, but invalidates the DataFrame from the previous call."""
        spark = rows.sparkSession
        observed = ObservedDataFrame(rows, **metrics)
        previous_path, self._path = self._path, scratch_path(spark, "loop")
        materialized_df = _write_and_read_back(observed.rows, spark, self._path)
        if previous_path:
            FileSystem(spark, previous_path).remove(previous_path)
        return materialized_df, observed.result(lambda: materialized_df)


def _write_and_read_back(
    rows: DataFrame,
    read_session: SparkSession,
    path: str,
    options: Mapping[str, str] = _FAST_PARQUET_OPTIONS,
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return read_session.read.schema(rows.schema).parquet(path)
