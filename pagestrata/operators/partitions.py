"""Estimate DataFrame sizes and repartition small inputs for CPU-bound stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark does not split a file scan into tasks smaller than this.
_MIN_SCAN_BYTES = 4 * 1024 * 1024
# Minimum compressed size of pages or documents that justifies a separate task.
_BYTES_PER_TASK = 192 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is derived from input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's auto-broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Repartition ``rows`` if its input files are too small to use every core; otherwise return it as is.

    Parsing costs far more per byte than reading. Spark's size estimate is unreliable after a join, so
    for joined rows pass the original scans as ``sources`` to use their size instead.
    """
    if rows.isStreaming:
        return rows
    size_bytes = sum(map(estimated_bytes, sources or [rows]))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _MIN_SCAN_BYTES
        else rows
    )
