"""Joins and prefilters for cases where the large side may be skewed or is too wide to shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagestrata.scratch import materialize_with_count
from pagestrata.sqltext import sql

# Maximum rows (cells) in a broadcast filter, regardless of the number of keys. Each holds 64 bits per flag.
SIEVE_CELLS = 1 << 21


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, which must be unique per join key except in semi and anti joins.

    The result has the columns of ``rows``, followed, for a left or inner join, by the table's non-key columns.

    There is no broadcast hint: Spark broadcasts the table only if its measured size is small. Otherwise
    adaptive query execution (AQE) splits skewed partitions across tasks, but it can do that only
    if both sides come directly from a shuffle, which a table just grouped by the join key would not. So
    keys are always compared with ``<=>``, which partitions differently from grouping: the already
    aggregated table gets its own shuffle, and no downstream step relies on the join's partitioning.
    """
    conditions = [f"l.{key} <=> r.{key}" for key in on]
    if string_keys := [
        name for name, data_type in table.dtypes if name in on and data_type == "string"
    ]:
        # Links share a common prefix, which makes them slow to sort, so compare their hash first.
        hashes = (
            f"xxhash64({', '.join(f'{side}.{key}' for key in string_keys)})"
            for side in "lr"
        )
        conditions.insert(0, " = ".join(hashes))
    if not nulls_match:
        conditions += [f"r.{key} IS NOT NULL" for key in on]
    joined = rows.alias("l").join(table.alias("r"), expr(" AND ".join(conditions)), how)
    return (
        joined
        if how in ("semi", "anti")
        else joined.selectExpr("l.*", f"r.* EXCEPT ({', '.join(on)})")
    )


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], /, **flags: str
) -> DataFrame:
    """Keep the ``rows`` whose key may be in ``wanted``, without shuffling them. Null keys match.

    The keys go into a Bloom filter that is broadcast as a table of at most ``SIEVE_CELLS`` rows. False
    positives are negligible up to ten million keys and increase beyond that; there are no false negatives.
    Each of ``flags`` is a predicate on ``wanted``, and becomes a boolean column indicating whether the row
    may match a ``wanted`` row that satisfies it.
    """
    cell, mask = _bloom_probe(on)
    conditions = flags or {"any": "true"}
    bitset_aggs = ", ".join(
        f"bit_or(IF({predicate}, {mask}, 0L)) AS _{name}_bits"
        for name, predicate in conditions.items()
    )
    match_exprs = {name: f"(_{name}_bits & _mask = _mask)" for name in conditions}
    return sql(
        f"""SELECT /*+ BROADCAST(filter) */ r.* EXCEPT (_cell, _mask)
                   {"".join(f", {match_exprs[name]} AS {name}" for name in flags)}
            FROM (SELECT *, {cell}, {mask} AS _mask FROM $rows) r
            JOIN (SELECT {cell}, {bitset_aggs} FROM $wanted GROUP BY 1) filter
              ON r._cell = filter._cell AND ({" OR ".join(match_exprs.values())})""",
        rows=rows,
        wanted=wanted,
    )


def bitmap_prefilter(rows: DataFrame, wanted: DataFrame, id_column: str) -> DataFrame:
    """Like :func:`bloom_prefilter`, for an integer id. Adjacent ids share a cell, so far less is broadcast.

    The filter is a bitmap of at most ``SIEVE_CELLS`` rows. Only ids that are millions apart can collide.
    """
    id_expr = f"coalesce(bigint({id_column}), 0L)"
    # Give each id range its own starting cell, so that evenly spaced ranges do not overlap.
    cell_offset = f"hash(shiftright({id_expr}, 6) div {SIEVE_CELLS})"
    cell = f"pmod(shiftright({id_expr}, 6) + {cell_offset}, {SIEVE_CELLS}) AS _cell"
    mask = f"shiftleft(1L, int({id_expr} & 63))"
    return sql(
        f"""SELECT /*+ BROADCAST(filter) */ r.* EXCEPT (_cell, _mask)
            FROM (SELECT *, {cell}, {mask} AS _mask FROM $rows) r
            JOIN (SELECT {cell}, bit_or({mask}) AS _bits FROM $wanted GROUP BY 1) filter
              ON r._cell = filter._cell AND _bits & _mask != 0""",
        rows=rows,
        wanted=wanted,
    )


def anti_join_ids(
    rows: DataFrame, excluded_ids: DataFrame, id_column: str
) -> DataFrame:
    """Anti join on an integer id, for rows that are too wide to shuffle.

    The excluded ids are broadcast as an exact bitmap if it fits in ``SIEVE_CELLS`` rows. Otherwise a Bloom
    filter identifies nearly all rows to keep, and only its possible matches go through a regular join.
    """
    cell = f"shiftright({id_column}, 6) AS _cell"
    mask = f"shiftleft(1L, int({id_column} & 63))"

    def build_filter(cell: str, mask: str) -> DataFrame:
        return sql(
            f"SELECT {cell}, bit_or({mask}) AS _bits FROM $ids GROUP BY 1",
            ids=excluded_ids,
        )

    def drop_matches(filter_df: DataFrame, cell: str, mask: str) -> DataFrame:
        return sql(
            f"""SELECT /*+ BROADCAST(marked) */ * EXCEPT (_cell, _mask)
                FROM (SELECT *, {cell}, {mask} AS _mask FROM $rows) r
                ANTI JOIN $marked marked ON r._cell = marked._cell AND _bits & _mask = _mask""",
            rows=rows,
            marked=filter_df,
        )

    bitmap, num_cells = materialize_with_count(build_filter(cell, mask))
    if num_cells <= SIEVE_CELLS:
        return drop_matches(bitmap, cell, mask)
    probe = _bloom_probe([id_column])
    false_positives = lookup_join(
        bloom_prefilter(rows, excluded_ids, [id_column]),
        excluded_ids.distinct(),
        [id_column],
        "anti",
    )
    return drop_matches(build_filter(*probe), *probe).union(false_positives)


def _bloom_probe(on: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's ``_cell`` in the Bloom filter and for its bit mask within that cell."""
    key_hash = f"xxhash64({', '.join(on)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 38, 44, 50)
    )
    return f"pmod({key_hash}, {SIEVE_CELLS}) AS _cell", " | ".join(bits)
