"""Skew-resistant ordering operators that avoid sending a hot key or a whole table to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import sql, with_columns

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_PLACE_BITS = 33
# A window partition in with_previous_value covers at most 2 ** SLICE_BITS values of the order column.
SLICE_BITS = 18
TOP_K_LIMIT = 10_000
# Number of hash buckets used to detect skew, and the target row count per task for non-skewed keys.
_KEY_BUCKETS = 4096
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000


class ColumnRange(NamedTuple):
    """The minimum value, range width and row count of an integer column."""

    low: int
    span: int
    size: int

    @classmethod
    def between(
        cls, low: int | None, high: int | None, size: int | None
    ) -> ColumnRange:
        """Build the range of ``size`` values from ``low`` to ``high``. An empty range has span 0."""
        return cls(low, high - low + 1, size) if size else cls(0, 0, 0)


def extent(rows: DataFrame, column: str) -> ColumnRange:
    """Compute the value range and row count of an integer column."""
    return ColumnRange.between(
        *rows.selectExpr(f"min({column})", f"max({column})", "count(*)").first()
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, /, **aggregates: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any named aggregates for that key.

    Null keys are grouped together. Map-side partial aggregation prevents skew from hot keys.
    """
    return _reduce_per_key("min_by", rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, /, **aggregates: str
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the highest ``order_by``."""
    return _reduce_per_key("max_by", rows, keys, order_by, aggregates)


def _reduce_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: dict[str, str],
) -> DataFrame:
    columns = rows.columns
    value_list = ", ".join(name for name in columns if name not in keys)
    select_exprs = [name if name in keys else f"picked.{name}" for name in columns]
    extra_aggs = "".join(
        f", {aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    key_list = ", ".join(keys)
    return sql(
        f"""SELECT {", ".join([*select_exprs, *aggregates])}
            FROM (SELECT {key_list}, {agg_func}(struct({value_list}), {order_by}) AS picked {extra_aggs}
                  FROM $rows GROUP BY {hash_prefixed_keys(keys)})""",
        rows=rows,
    )


def hash_prefixed_keys(keys: Sequence[str]) -> str:
    """Build a GROUP BY list that speeds up sort-based aggregation.

    Spark sorts on the first eight bytes of the first key and compares whole rows on a tie. Links
    share a common prefix, so a hash of the keys goes first. This does not change the grouping.
    """
    return f"xxhash64({', '.join(keys)}), {', '.join(keys)}"


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in ascending ``order_by`` order, nulls first.

    The ordering must have no ties. Range partitions are sorted and numbered in parallel, then offset
    by the row counts of the preceding partitions. Only those counts are collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _mark")
    )
    partition_id = f"CAST(shiftright(_mark, {_PLACE_BITS}) AS INT)"
    partition_sizes = dict(
        sql(
            f"SELECT {partition_id}, count(*) FROM $marked GROUP BY 1",
            marked=indexed_df,
        ).collect()
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return with_columns(
        indexed_df, **{name: f"{offset_expr} + (_mark & {2**_PLACE_BITS - 1})"}
    ).drop("_mark")


def take_lowest(rows: DataFrame, order_by: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest values of a unique column, with their ``position``.

    A top-k query finishes in a single task, so it is used only when ``count`` is small.
    """
    if count > TOP_K_LIMIT:
        return with_row_number(rows, [order_by]).filter(f"position <= {count}")
    return sql(
        f"""SELECT *, CAST(row_number() OVER (ORDER BY {order_by}) AS BIGINT) AS position
            FROM (SELECT * FROM $rows ORDER BY {order_by} LIMIT {max(count, 0)})""",
        rows=rows,
    )


def distinct_split_by_skew(
    rows: DataFrame, among: DataFrame, keys: Sequence[str], span: int
) -> list[tuple[DataFrame, int]]:
    """Deduplicate ``rows`` and split by key skew, pairing each part with a ``span`` for :func:`with_previous_value`.

    The parts share no keys. Slicing takes several shuffles and only hot keys need it, so skew is detected
    by counting rows per hash bucket in ``among``, a superset of ``rows`` that may be cheaper to read. Buckets
    that fit in one window partition are shuffled once, and later windows and aggregations over the keys
    reuse that partitioning.
    """
    if span <= 2**SLICE_BITS:
        return [(rows.distinct(), span)]
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_KEY_BUCKETS})"
    bucket_sizes = dict(
        sql(
            f"SELECT {bucket_expr}, count(*) FROM $among GROUP BY 1", among=among
        ).collect()
    )
    hot_buckets = sorted(
        bucket for bucket, size in bucket_sizes.items() if size > 2**SLICE_BITS
    )
    non_skewed_count = sum(bucket_sizes.values()) - sum(
        bucket_sizes[bucket] for bucket in hot_buckets
    )
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        non_skewed_count // MIN_ROWS_PER_TASK,
    )
    num_partitions = max(
        math.ceil(non_skewed_count / MAX_ROWS_PER_TASK), parallelism, 1
    )
    is_hot = (
        f"{bucket_expr} IN ({', '.join(map(str, hot_buckets))})"
        if hot_buckets
        else "false"
    )
    non_skewed = (
        rows.filter(f"NOT {is_hot}").repartition(num_partitions, *keys).distinct(),
        2**SLICE_BITS,
    )
    return (
        [non_skewed, (rows.filter(is_hot).distinct(), span)]
        if hot_buckets
        else [non_skewed]
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: str,
    span: int,
    *,
    summed: bool = False,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value``, or the sum if ``summed``, over the key's preceding rows.

    ``order_by`` is an integer column, unique within a key, whose values lie in a range ``span`` wide.
    Partitioning the window by key alone would send a hot key to a single task, so a wide range is
    split into slices that are windowed separately. The value carried into each slice is computed
    recursively from one summary row per key and slice.
    """
    key_list = ", ".join(keys)
    frame = f"ORDER BY {order_by} NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_agg = f"last({value}, true)"
    slice_agg = f"max_by({value}, {order_by}) FILTER (WHERE {value} IS NOT NULL)"
    if summed:
        window_agg = slice_agg = f"sum({value})"
    if span <= 2**SLICE_BITS:
        previous_expr = f"{window_agg} OVER (PARTITION BY {key_list} {frame})"
        return with_columns(rows, previous=previous_expr)

    slice_col = f"{order_by}_slice"
    sliced = with_columns(rows, **{slice_col: f"shiftright({order_by}, {SLICE_BITS})"})
    summaries = sql(
        f"""SELECT {key_list}, {slice_col}, {slice_agg} AS {value}
            FROM $sliced GROUP BY {hash_prefixed_keys([*keys, slice_col])}""",
        sliced=sliced,
    )
    carry_over = (
        with_previous_value(
            summaries, keys, slice_col, value, (span >> SLICE_BITS) + 2, summed=summed
        )
        .filter("previous IS NOT NULL")
        .selectExpr(*keys, slice_col, f"previous AS {value}")
    )
    previous_expr = f"{window_agg} OVER (PARTITION BY {key_list}, {slice_col} {frame})"
    combined = sliced.unionByName(carry_over, allowMissingColumns=True)
    return (
        with_columns(combined, previous=previous_expr)
        .filter(f"{order_by} IS NOT NULL")
        .drop(slice_col)
    )


def with_count_below(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``below``: the number of ``reference_df`` rows with the same keys and a lower integer ``value``."""
    weighted = rows.selectExpr(*keys, value, "0 AS weight").union(
        reference_df.selectExpr(*keys, value, "1")
    )
    counts, metrics = materialize_with_metrics(
        weighted.groupBy(*keys, value).sum("weight").toDF(*keys, value, "weight"),
        low=f"min({value})",
        high=f"max({value})",
        size="count(*)",
    )
    running_totals = with_previous_value(
        counts, keys, value, "weight", ColumnRange.between(**metrics).span, summed=True
    )
    return lookup_join(
        rows,
        running_totals.selectExpr(*keys, value, "coalesce(previous, 0) AS below"),
        [value, *keys],
    )
