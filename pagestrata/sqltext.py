"""Helpers for combining SQL strings with DataFrames.

This package builds expressions as SQL strings: a string is sent to the JVM in one call, whereas a tree of
``Column`` objects takes several calls per node, which adds seconds over a whole job.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f\x7f-\uffff\\'${}]")


def quote(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal. Safe for untrusted input."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04X}", text) + "'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for an ``IN`` list."""
    return ", ".join(map(quote, values))


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL timestamp literal for a timezone-aware datetime."""
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def let(name: str, expr: str, body: str) -> str:
    """Bind ``name`` to ``expr`` within ``body``, so that ``expr`` is evaluated only once."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct expression from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{quote(name)}, {expr}' for name, expr in fields.items())})"


def aliased_select_list(columns: Mapping[str, str]) -> str:
    """Build a select list from a mapping of column names to expressions."""
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def case_when(selector: str, branches: Mapping[str, str]) -> str:
    """Build a ``CASE`` expression that returns the branch whose key equals ``selector``, or null if none does."""
    when_clauses = " ".join(
        f"WHEN {quote(key)} THEN {expr}" for key, expr in branches.items()
    )
    return f"CASE {selector} {when_clauses} END"


def sql(query: str, /, **dfs: DataFrame) -> DataFrame:
    """Run a query in which each ``$name`` placeholder refers to the DataFrame passed under that name."""
    spark = next(iter(dfs.values())).sparkSession
    # Spark registers a temporary view for each DataFrame, and dropping that view would uncache a cached one.
    views = {
        name: df.filter("true") if df.is_cached else df for name, df in dfs.items()
    }
    return spark.sql(
        Template(query).substitute({name: f"{{{name}}}" for name in views}), **views
    )


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) LIMIT 0"
    )
