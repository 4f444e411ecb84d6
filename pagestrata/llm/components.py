"""Connected components of a graph with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.llm.arrays import mix64
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import materialize, materialize_with_count
from pagestrata.sqltext import sql

EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each ``node`` in the edge list (columns ``a`` and ``b``) with its component ``label``.

    Each task contracts its partition's edges, ``batch_size`` at a time, into stars centred on the
    nodes with the lowest hash. Centres that share a node form a smaller graph for the next pass. Hash
    order is effectively random, so even a long chain needs only a logarithmic number of passes.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for offset in range(0, len(batch), batch_size):
                buffer.append(batch[offset : offset + batch_size])
                buffered_rows += len(buffer[-1])
                if buffered_rows >= batch_size:
                    yield _contract_to_stars(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    stars = materialize(
        edges.select("a", "b").mapInArrow(
            contract_partition, "node BIGINT, centre BIGINT, rank BIGINT"
        )
    )
    labels = materialize(
        sql(
            "SELECT node, min_by(centre, rank) AS label FROM $stars GROUP BY node",
            stars=stars,
        )
    )
    centre_edges = (
        lookup_join(stars, labels, ["node"])
        .filter("label != centre")
        .selectExpr("label AS a", "centre AS b")
    )
    centre_edges, edge_count = materialize_with_count(centre_edges.distinct())
    if not edge_count:
        return labels
    merged_labels = connected_components(centre_edges, batch_size).selectExpr(
        "node AS label", "label AS merged"
    )
    return materialize(
        lookup_join(labels, merged_labels, ["label"]).selectExpr(
            "node", "coalesce(merged, label) AS label"
        )
    )


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_indices, inverse = np.unique(
        mix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(ranks))
    a, b = inverse.reshape(2, -1)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.record_batch(
        {"node": nodes, "centre": nodes[parent], "rank": ranks[parent]}
    )
