"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagestrata.queries import (
    fetching,
    files,
    jobs,
    listings,
    loading,
    logs,
    maintenance,
    pages,
    reports,
    retries,
    streams,
)

_MODULES = (
    jobs,
    pages,
    fetching,
    listings,
    loading,
    retries,
    files,
    maintenance,
    logs,
    reports,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
}
# Queries that write tables or files and accept an ``output`` directory.
WRITING_QUERIES = {
    name
    for name, query in QUERIES.items()
    if "output" in inspect.signature(query).parameters
}
