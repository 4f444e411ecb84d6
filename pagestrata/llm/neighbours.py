"""Approximate nearest neighbour search by cosine similarity, using a two-level permutation index.

Vectors are partitioned into *cells* by their nearest coarse pivot, and the number of coarse pivots grows with
the table. A query probes only the cells of its nearest coarse pivots. The number of probes needed depends on how
clustered the vectors are, so it is calibrated at build time against an exact search for a sample of vectors.

Each cell is hash-partitioned by id into shards of bounded size to avoid skew. Each shard has its own fine pivots
and inverted files, which rank candidates by footrule distance before reranking; see :mod:`.permutations`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pagestrata.llm.arrays import to_list_column, runs
from pagestrata.llm.corpus import sample_by_hash
from pagestrata.llm.permutations import (
    SEARCH_RESULT_SCHEMA,
    IndexShard,
    to_scaled_matrix,
    find_nearest_pivots,
    l2_normalise,
)
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.sqltext import sql

MAX_COARSE_PIVOTS = 1 << 15
CALIBRATION_QUERIES = 256
CALIBRATION_NEIGHBOURS = 10

_CELL_KEY_COLUMNS = ["dimensions", "cell"]
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``coarse`` pivots keyed by dimension, the number of ``shards`` and their ``stored`` rows."""

    coarse: Broadcast
    shards: int
    stored: DataFrame
    #: The fraction of cells that each query probes.
    probe_share: float

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.12,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, cosine ``score``.

        ``queries`` has the same columns as the indexed table. Candidates are vectors of the same dimension,
        excluding the one with the query's id, and ties go to the smaller ``vec_id``. Each probed shard reranks
        the top ``rerank_share`` of its vectors by footrule distance (at least ``20 * k``), including ties.
        The search is exact when both ``rerank_share`` and ``probe_share`` are 1. A cell's queries are cogrouped
        with its shards in blocks of about ``block_size``.
        """
        probes = materialize(
            _assign_nearest_cells(
                _select_valid_vectors(queries), self.coarse, self.probe_share
            )
        )
        probes = probes.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
        block_counts = materialize(_count_shards_per_cell(probes, block_size))
        replicas = sql(
            """SELECT *, explode(sequence(0L, parts - 1)) AS block
               FROM $stored JOIN $blocks USING (dimensions, cell)""",
            stored=self.stored,
            blocks=block_counts,
        )
        shard_keys = materialize(
            replicas.filter("block = 0").selectExpr(
                *_CELL_KEY_COLUMNS, "shard", "parts"
            )
        )
        probes = probes.join(shard_keys, _CELL_KEY_COLUMNS)
        probes = probes.selectExpr(
            "* EXCEPT (parts)", "pmod(xxhash64(vec_id), parts) AS block"
        )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return (
                IndexShard.unpack(shard).nearest(block, k, rerank_share)
                if len(block)
                else SEARCH_RESULT_SCHEMA.empty_table()
            )

        cogrouped = probes.groupBy(*_CELL_KEY_COLUMNS, "shard", "block").cogroup(
            replicas.groupBy(*_CELL_KEY_COLUMNS, "shard", "block")
        )
        return _select_top_k(
            cogrouped.applyInArrow(
                search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
            ),
            k,
        )


def build_index(
    embeddings: DataFrame,
    pivot_count: int = 1024,
    prefix: int = 96,
    shard_size: int = 4096,
    cell_recall: float = 0.98,
) -> PermutationIndex:
    """Index each valid ``vec_id`` and ``embedding`` row under its ``prefix`` nearest of ``pivot_count`` fine pivots.

    One coarse pivot is sampled per ``shard_size`` vectors, up to ``MAX_COARSE_PIVOTS``. The fraction of
    cells to probe is calibrated to reach a recall of ``cell_recall`` on the true neighbours of
    ``CALIBRATION_QUERIES`` sampled rows.

    A row is skipped if its id is null, or if its vector is null, all zeros, or contains a null or non-finite
    value. Vectors are indexed separately by dimension. Rows that share an id are deduplicated by keeping the
    smallest vector. Extra columns are ignored, and searching the index of an empty table returns no rows.
    """
    valid_vectors, vector_count = materialize_with_count(
        _select_valid_vectors(embeddings)
    )
    coarse_count = min(vector_count // shard_size, MAX_COARSE_PIVOTS)
    sample = sample_by_hash(
        valid_vectors, "vec_id", coarse_count + CALIBRATION_QUERIES, vector_count
    ).toArrow()
    coarse = {
        dim: l2_normalise(to_scaled_matrix(rows))
        for dim, rows in _group_by_dimensions(sample[:coarse_count])
    }
    coarse_broadcast = embeddings.sparkSession.sparkContext.broadcast(coarse)
    assigned = materialize(
        _assign_nearest_cells(valid_vectors, coarse_broadcast, 0.0).selectExpr(
            "* EXCEPT (cells)", "cells[0] AS cell"
        )
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        key = {name: rows[name][:1] for name in (*_CELL_KEY_COLUMNS, "shard")}
        return pa.table(key | IndexShard.of(rows, pivot_count, prefix).packed())

    with_counts = lookup_join(
        assigned,
        materialize(_count_shards_per_cell(assigned, shard_size)),
        _CELL_KEY_COLUMNS,
    )
    groups = with_counts.selectExpr(
        "*", "pmod(xxhash64(vec_id), parts) AS shard"
    ).groupBy(*_CELL_KEY_COLUMNS, "shard")
    fields_ddl = ", ".join(f"{name} BINARY" for name in IndexShard._fields)
    shard_rows, shard_count = materialize_with_count(
        groups.applyInArrow(
            build_shard, f"dimensions INT, cell INT, shard BIGINT, {fields_ddl}"
        )
    )
    probe_share = (
        _estimate_probe_fraction(assigned, sample[coarse_count:], coarse, cell_recall)
        if coarse_count > 1
        else 1.0
    )
    return PermutationIndex(coarse_broadcast, shard_count, shard_rows, probe_share)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return sql(
        """SELECT vec_id, min(vector) AS vector, size(min(vector)) AS dimensions
           FROM (SELECT bigint(vec_id) AS vec_id, CAST(embedding AS ARRAY<DOUBLE>) AS vector FROM $rows)
           WHERE vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity'))
                 AND exists(vector, x -> x != 0)
           GROUP BY vec_id""",
        rows=embeddings,
    )


def _group_by_dimensions(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    rows = rows.sort_by("dimensions")
    for start, count in zip(*runs(rows["dimensions"].to_numpy()), strict=True):
        yield rows["dimensions"][start].as_py(), rows.slice(start, count)


def _iter_dimension_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from _group_by_dimensions(
                pa.table(batch.slice(start, _ROW_BATCH_SIZE))
            )


def _assign_nearest_cells(
    vectors: DataFrame, coarse: Broadcast, fraction: float
) -> DataFrame:
    """Add a ``cells`` column listing the nearest ``fraction`` of cells for each vector, and at least one.

    Vectors whose dimension has no coarse pivots are all assigned to a single cell.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in _iter_dimension_batches(batches):
            pivots = coarse.value.get(dim, np.ones((1, dim)))
            cells = find_nearest_pivots(
                to_scaled_matrix(rows),
                pivots,
                max(1, math.ceil(round(fraction * len(pivots), 6))),
            )
            cells_column = to_list_column(
                cells.ravel(), np.full(len(rows), cells.shape[1])
            )
            yield from rows.append_column("cells", cells_column).to_batches()

    return vectors.mapInArrow(
        assign_cells,
        "vec_id BIGINT, vector ARRAY<DOUBLE>, dimensions INT, cells ARRAY<INT>",
    )


def _count_shards_per_cell(df: DataFrame, target_size: int) -> DataFrame:
    return (
        df.groupBy(*_CELL_KEY_COLUMNS)
        .count()
        .selectExpr(*_CELL_KEY_COLUMNS, f"ceil(count / {target_size}) AS parts")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return sql(
        """SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
                  * EXCEPT (query_id)
           FROM $found""",
        found=candidates,
    ).filter(f"rank <= {k}")


def _estimate_probe_fraction(
    assigned: DataFrame,
    sample: pa.Table,
    coarse: Mapping[int, np.ndarray],
    recall: float,
) -> float:
    """Estimate the fraction of cells to probe, nearest first, to reach ``recall`` on a sample's true neighbours."""
    queries_by_dim = {
        dim: (rows["vec_id"].to_numpy(), l2_normalise(to_scaled_matrix(rows)))
        for dim, rows in _group_by_dimensions(sample)
    }

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in _iter_dimension_batches(batches):
            if dim in queries_by_dim:
                (ids, queries), vectors = queries_by_dim[dim], l2_normalise(
                    to_scaled_matrix(rows)
                )
                nearest = find_nearest_pivots(
                    queries, vectors, CALIBRATION_NEIGHBOURS + 1
                )
                matches = {
                    name: rows[name].take(nearest.ravel())
                    for name in ("vec_id", "cell")
                }
                scores = np.einsum("qd,qnd->qn", queries, vectors[nearest]).ravel()
                repeated_ids = ids.repeat(nearest.shape[1])
                yield from pa.table(
                    {"query_id": repeated_ids, **matches, "score": scores}
                ).to_batches()

    pairs = assigned.mapInArrow(
        search_exact, "query_id BIGINT, vec_id BIGINT, cell INT, score DOUBLE"
    )
    neighbours = _select_top_k(
        pairs.filter("query_id != vec_id"), CALIBRATION_NEIGHBOURS
    ).toArrow()
    query_ids = neighbours["query_id"].to_numpy()
    cells = neighbours["cell"].to_numpy()
    fractions = []
    for dim in queries_by_dim.keys() & coarse.keys():
        for query_id, vector in zip(*queries_by_dim[dim], strict=True):
            similarities = coarse[dim] @ vector
            fractions += [
                np.mean(similarities >= similarities[cell])
                for cell in cells[query_ids == query_id]
            ]
    return float(np.quantile(fractions, recall, method="higher")) if fractions else 1.0
