"""TF-IDF vectors of word shingles, with document frequencies computed over the whole corpus.

A shingle's weight is ``tf * (1 + log(N / df))``, using a logarithm of base ``N``, the number of documents.
So boilerplate gets as little as half the weight of unique text at any corpus size, and near-duplicates of
a text copied thousands of times stay similar despite the few rare shingles that each edit introduces.

Only shingles that occur in multiple documents are stored. The others can never match, so a vector
only stores their total as its ``private`` weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagestrata.llm.arrays import (
    KeyIndex,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from pagestrata.llm.blocks import (
    BLOCK_SCHEMA,
    BlockFormat,
    Records,
    bucket_count,
    concat_records,
    select_records,
)
from pagestrata.llm.corpus import (
    find_hot_keys,
    count_rows_and_bytes,
    iter_bounded_batches,
    select_texts,
)
from pagestrata.llm.words import NON_WHITESPACE, hash_words, hash_word_windows

HOT_SHINGLE_COUNT = 20_000

_POSTINGS_PER_BUCKET = 1 << 20
_BYTES_PER_WORD = 6
_UNIQUE_IDF = 2.0
# Sentinel IDF values: the IDF is not computed yet, or the record holds a document's shingle count.
_UNKNOWN, _TOTAL = 0.0, -1.0


class ShingleVector(NamedTuple):
    """A document's shared shingles, their weights, and the total weight of its other shingles.

    Shingles are sorted by ascending document frequency, then fingerprint, so all documents use one global order.
    """

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    private: float
    mean_idf: float


def map_shingle_vectors(
    documents: DataFrame,
    func: Callable[[Iterator[ShingleVector]], pa.Table],
    schema: StructType,
    shingle_words: int,
    min_shared: float = 0.0,
    hot_shingle_count: int = HOT_SHINGLE_COUNT,
) -> DataFrame:
    """Apply ``func`` to the documents' shingle vectors in groups of bounded size, each sorted by ascending id.

    Documents with less than ``min_shared`` of their weight on shared shingles are dropped, as are rows with
    a null id. Text is lower-cased and tokenised on whitespace, and each ideograph or kana is one word. A text
    shorter than one shingle, even if empty, produces a single shingle. Rows with the same id are treated as
    one document, with their counts averaged.
    """
    valid_documents = documents.filter("doc_id IS NOT NULL")
    texts, (row_count, total_bytes) = select_texts(
        valid_documents
    ), count_rows_and_bytes(valid_documents)
    estimated_postings = total_bytes // _BYTES_PER_WORD + row_count
    shingler = _Shingler(shingle_words, max(row_count, 2))
    hot_shingles = find_hot_keys(
        texts, lambda batch: shingler.shingles(batch)[0], hot_shingle_count
    )
    hot_idf = shingler.idf(_count_document_frequencies(texts, shingler, hot_shingles))
    fields = {"shingle": np.uint64, "doc_id": np.int64, "idf": np.float32}
    block_format = BlockFormat(
        fields, bucket_count(estimated_postings, _POSTINGS_PER_BUCKET)
    )
    weighter = _ShingleWeighter(
        shingler,
        block_format,
        texts.sparkSession.sparkContext.broadcast((hot_shingles, hot_idf)),
    )

    by_shingle = block_format.grouped(
        texts.mapInArrow(weighter.list_postings, BLOCK_SCHEMA)
    )
    by_document = block_format.grouped(
        by_shingle.applyInArrow(
            lambda blocks: weighter.weigh_shared(blocks), BLOCK_SCHEMA
        )
    )
    return by_document.applyInArrow(
        lambda blocks: func(
            _iter_shingle_vectors(block_format.unpack(blocks), min_shared)
        ),
        schema,
    )


@dataclass(frozen=True)
class _Shingler:
    words: int
    documents: int

    def shingles(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit fingerprints of all shingles and the shingle count of each text."""
        words = hash_words(batch["text"], NON_WHITESPACE)
        padding = np.maximum(self.words - words.counts, 0)
        padded = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), padding), 0)
        counts = words.counts + padding - self.words + 1
        starts = concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
        return (
            mix64(hash_word_windows(padded, self.words, range(self.words))[starts]),
            counts,
        )

    def idf(self, frequencies: np.ndarray) -> np.ndarray:
        return (_UNIQUE_IDF - np.log(frequencies) / math.log(self.documents)).astype(
            np.float32
        )


@dataclass(frozen=True)
class _ShingleWeighter:
    shingler: _Shingler
    blocks: BlockFormat
    hot: Broadcast

    def list_postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit postings partitioned by shingle, or by document for hot shingles, whose IDF is precomputed."""
        hot_shingles, hot_idf = self.hot.value
        hot_index = KeyIndex(hot_shingles)
        bucket_width = np.uint64(2**64 // self.blocks.buckets + 1)
        for batch in iter_bounded_batches(batches):
            (shingles, counts), doc_ids = (
                self.shingler.shingles(batch),
                batch["doc_id"].to_numpy(),
            )
            idf, (positions, slots) = np.full(
                len(shingles), _UNKNOWN, np.float32
            ), hot_index.find(shingles)
            idf[positions] = hot_idf[slots]
            total_sentinels = np.full(len(counts), _TOTAL, np.float32)
            postings = concat_records(
                {"shingle": shingles, "doc_id": np.repeat(doc_ids, counts), "idf": idf},
                {
                    "shingle": counts.astype(np.uint64),
                    "doc_id": doc_ids,
                    "idf": total_sentinels,
                },
            )
            bucket_ids = postings["shingle"] // bucket_width
            known_indices = np.flatnonzero(postings["idf"] != _UNKNOWN)
            bucket_ids[known_indices] = (
                postings["doc_id"][known_indices] % self.blocks.buckets
            )
            yield self.blocks.pack(postings, bucket_ids)

    def weigh_shared(self, blocks: pa.Table) -> pa.Table:
        """Compute the IDF of each shingle in a bucket, and repartition the shared ones by document."""
        postings = self.blocks.unpack(blocks)
        idf = postings["idf"]
        unknown_indices = np.flatnonzero(postings["idf"] == _UNKNOWN)
        shingle_order = unknown_indices[
            np.argsort(postings["shingle"][unknown_indices])
        ]
        counts = runs(postings["shingle"][shingle_order])[1]
        repeated_indices = shingle_order[np.repeat(counts > 1, counts)]
        shingle_codes = lengths_to_segment_ids(counts[counts > 1])
        doc_codes = (
            pa.array(postings["doc_id"][repeated_indices])
            .dictionary_encode()
            .indices.to_numpy()
        )
        pairs = np.sort(shingle_codes << 32 | doc_codes)
        idf[repeated_indices] = self.shingler.idf(
            np.bincount(pairs[runs(pairs)[0]] >> 32)
        )[shingle_codes]
        shared_postings = select_records(
            postings, np.flatnonzero((idf != _UNKNOWN) & (idf != _UNIQUE_IDF))
        )
        return pa.table(
            self.blocks.pack(
                shared_postings, shared_postings["doc_id"] % self.blocks.buckets
            )
        )


def _count_document_frequencies(
    texts: DataFrame, shingler: _Shingler, shingles: np.ndarray
) -> np.ndarray:
    """Return the exact document frequency of each shingle. ``shingles`` must be small enough to broadcast."""
    if not len(shingles):
        return np.empty(0, np.int64)
    broadcast_shingles = texts.sparkSession.sparkContext.broadcast(shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(broadcast_shingles.value)
        totals = np.zeros(len(broadcast_shingles.value), np.int64)
        for batch in iter_bounded_batches(batches):
            batch_shingles, counts = shingler.shingles(batch)
            positions, slots = index.find(batch_shingles)
            pairs = np.sort(slots << 32 | lengths_to_segment_ids(counts)[positions])
            totals += np.bincount(pairs[runs(pairs)[0]] >> 32, minlength=len(totals))
        yield pa.record_batch({"slot": np.flatnonzero(totals), "n": totals[totals > 0]})

    frequencies = (
        texts.mapInArrow(count_partition, "slot BIGINT, n BIGINT")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    return frequencies.toArrow().sort_by("slot")["n"].to_numpy()


def _iter_shingle_vectors(
    postings: Records, min_shared: float
) -> Iterator[ShingleVector]:
    postings = select_records(postings, np.argsort(postings["doc_id"]))
    for start, size in zip(*runs(postings["doc_id"]), strict=True):
        shingles = postings["shingle"][start : start + size]
        idf = postings["idf"][start : start + size]
        totals = shingles[idf == _TOTAL]
        shingles = shingles[idf > 0]
        idf = idf[idf > 0]
        shingle_count = int(totals.sum())
        shared_weight = idf.sum(dtype=np.float64)
        private_weight = (shingle_count - len(idf)) * _UNIQUE_IDF
        if shared_weight >= min_shared * (shared_weight + private_weight):
            distinct_shingles, first_indices, frequencies = np.unique(
                shingles, return_index=True, return_counts=True
            )
            weights = (idf[first_indices] * (frequencies / len(totals))).astype(
                np.float32
            )
            doc_id = int(postings["doc_id"][start])
            order = np.argsort(-idf[first_indices], kind="stable")
            mean_idf = (shared_weight + private_weight) / shingle_count
            yield ShingleVector(
                doc_id,
                distinct_shingles[order],
                weights[order],
                private_weight / len(totals),
                mean_idf,
            )
