"""One shard of a permutation index, as a task holds it in memory.

Vectors that are close see a fixed set of pivots in nearly the same order. Each vector is therefore posted,
with the pivot's position in its order, in the inverted files of its nearest pivots (Amato and Savino,
"Approximate similarity search in metric spaces using inverted files", 2008). A query reads the files of
its own nearest pivots, ranks by Spearman's footrule, and reranks the best by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagestrata.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_MAX_PRODUCTS_PER_BATCH = 1 << 20
_SHARD_FIELD_DTYPES = (np.int64, np.float64, np.int32, np.int32, np.int32, np.int16)


class IndexShard(NamedTuple):
    """Vectors by ascending id. A *slot* is a place in that order, and the ``pivots`` are some of the slots.

    The inverted files lie one after the other, with the ``slots`` and ``positions`` of their postings.
    """

    ids: np.ndarray
    vectors: np.ndarray
    pivots: np.ndarray
    file_sizes: np.ndarray
    slots: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, pivot_count: int, prefix: int) -> IndexShard:
        """Post rows of ``vec_id`` and ``vector`` under their ``prefix`` nearest of some distinct vectors."""
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors = to_scaled_matrix(rows)
        drawn = np.argsort(mix64(ids))[:pivot_count]
        pivots = drawn[
            np.unique(l2_normalise(vectors[drawn]), axis=0, return_index=True)[1]
        ]
        nearest = find_nearest_pivots(vectors, l2_normalise(vectors[pivots]), prefix)
        slots, positions = np.divmod(
            np.argsort(nearest.ravel(), kind="stable"), nearest.shape[1]
        )
        file_sizes = np.bincount(nearest.ravel(), minlength=len(pivots))
        return cls(ids, vectors, pivots, file_sizes, slots, positions)

    @classmethod
    def unpack(cls, row: pa.Table) -> IndexShard:
        """The shard in a row with the columns of :meth:`packed`."""
        stored = zip(cls._fields, _SHARD_FIELD_DTYPES, strict=True)
        flat = cls(
            *(np.frombuffer(row[name][0].as_py(), kind) for name, kind in stored)
        )
        return flat._replace(vectors=flat.vectors.reshape(len(flat.ids), -1))

    def packed(self) -> dict[str, list[bytes]]:
        """The fields as binary columns of one row."""
        stored = zip(self._fields, self, _SHARD_FIELD_DTYPES, strict=True)
        return {name: [values.astype(kind).tobytes()] for name, values, kind in stored}

    def nearest(self, queries: pa.Table, k: int, rerank_share: float) -> pa.Table:
        """Each query's ``k`` best in this shard, as rows of ``FOUND``."""
        vectors = to_scaled_matrix(queries)
        norms = np.linalg.norm(self.vectors, axis=1)
        orders = find_nearest_pivots(
            vectors,
            l2_normalise(self.vectors[self.pivots]),
            len(self.slots) // len(self.ids),
        )
        last = min(
            max(math.ceil(rerank_share * len(self.ids)), 20 * k), len(self.ids) - 1
        )
        query_ids = queries["vec_id"].to_numpy()
        found = []
        for query_id, vector, distances in zip(
            query_ids, vectors, self.footrules(orders), strict=True
        ):
            shortlisted = distances <= np.partition(distances, last)[last]
            slots = np.flatnonzero(shortlisted & (self.ids != query_id))
            products = np.einsum("ij,j->i", self.vectors[slots], vector)
            scores = products / (norms[slots] * np.linalg.norm(vector))
            best = np.argsort(-scores, kind="stable")[:k]
            found.append(
                (np.full(len(best), query_id), self.ids[slots[best]], scores[best])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*found, strict=True)],
            schema=SEARCH_RESULT_SCHEMA,
        )

    def footrules(self, orders: np.ndarray) -> Iterator[np.ndarray]:
        """Per query, the sum over all pivots of how far their positions for it and for each vector differ.

        A pivot outside a prefix stands just behind it. That fixes the distance of two disjoint prefixes, and
        each pivot in both takes off twice the smaller of its *leads* on that place. The files that the
        queries name are unrolled once, and then read for many queries at a time.
        """
        prefix, (named, files) = orders.shape[1], np.unique(orders, return_inverse=True)
        files = files.reshape(orders.shape)
        sizes = self.file_sizes[named]
        farthest = prefix * (prefix + 1)
        postings = concat_ranges(lengths_to_offsets(self.file_sizes)[named], sizes)
        leads = np.zeros((len(named), len(self.ids)), np.min_scalar_type(prefix))
        leads[lengths_to_segment_ids(sizes), self.slots[postings]] = (
            prefix - self.positions[postings]
        )
        own = (
            np.arange(prefix, 0, -1)
            .astype(leads.dtype)[:, None]
            .repeat(len(self.ids), axis=1)
        )
        at_once = max(1, _MAX_PRODUCTS_PER_BATCH // own.size)
        for first in range(0, len(files), at_once):
            theirs = leads[files[first : first + at_once]]
            gains = np.minimum(theirs, own, out=theirs).sum(
                axis=1, dtype=np.min_scalar_type(farthest)
            )
            yield from farthest - 2 * gains.astype(np.int32)


def to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Equally long vectors, each scaled by a power of two, which changes no cosine and rules out overflow."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """For each vector, the numbers of its ``count`` nearest unit ``pivots``, or of all, nearest first."""
    orders = np.empty((len(vectors), min(count, len(pivots))), np.int32)
    at_once = max(1, _MAX_PRODUCTS_PER_BATCH // len(pivots))
    for first in range(0, len(vectors), at_once):
        distances = -(vectors[first : first + at_once] @ pivots.T)
        near = np.argpartition(distances, orders.shape[1] - 1, axis=1)[
            :, : orders.shape[1]
        ]
        by_distance = np.argsort(np.take_along_axis(distances, near, axis=1), axis=1)
        orders[first : first + at_once] = np.take_along_axis(near, by_distance, axis=1)
    return orders
