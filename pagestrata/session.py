"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side's partitions are small, to avoid sorting pages and envelopes.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. ``spark-submit`` and ``overrides`` take precedence."""
    settings = {"spark.ui.enabled": "false", **(overrides or {})}
    spark = (
        SparkSession.builder.appName("pagestrata").config(map=settings).getOrCreate()
    )
    for name, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Actions inherit the caller's job group and scheduler pool. All of them finish before any error is raised.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(_with_caller_context(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` concurrently to a few items, such as table names, and return the results by item."""
    items = list(items)
    results = run_in_parallel(spark, *(partial(action, item) for item in items))
    return dict(zip(items, results, strict=True))


def _with_caller_context(
    spark: SparkSession, action: Callable[[], Result]
) -> Callable[[], Result]:
    """Wrap ``action`` to run with its own copy of the caller's Spark local properties and context variables.

    Spark stores the current query's execution ID in these properties, so threads must never share a copy.
    """
    decorator = inheritable_thread_target(spark)
    # With pinned thread mode disabled there is nothing to inherit, and PySpark returns the session itself.
    return partial(
        contextvars.copy_context().run,
        action if decorator is spark else decorator(action),
    )
