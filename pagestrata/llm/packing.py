"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length chunks and one remainder (Ding et
al., "Fewer truncations improve language modeling", 2024). Call :func:`pack_documents`, then
:func:`assemble_sequences`. Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from pagestrata.llm.arrays import (
    to_binary_column,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from pagestrata.llm.corpus import count_rows_and_bytes, release_memory, select_texts
from pagestrata.llm.tokens import make_batch_encoder
from pagestrata.scratch import materialize_with_count
from pagestrata.sqltext import sql, with_columns

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 16_384


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Chunk documents with :func:`split_into_chunks`, then assign the chunks to sequences with :func:`pack_chunks`."""
    row_count, total_bytes = count_rows_and_bytes(documents)
    chunks = split_into_chunks(documents, tokenizer_path, eos_id, sequence_length)
    # Each token covers at least one byte, so this never underestimates the number of groups.
    return pack_chunks(
        chunks,
        sequence_length,
        expected_pieces=row_count + total_bytes // sequence_length,
    )


def split_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into chunks of at most ``sequence_length`` tokens.

    Each chunk has a ``doc_id``, its ``start`` offset in the document, its ``length``, the document's token count
    ``doc_tokens`` and its token ``ids``. A null or empty text yields one chunk containing only ``eos_id``.
    Duplicate rows and rows with a null id are chunked like any others. Extra columns are ignored, and empty
    input returns no chunks.
    """
    encode = make_batch_encoder(documents.sparkSession, tokenizer_path, eos_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, lengths in encode(batches):
            chunk_counts = -(-lengths // sequence_length)
            doc_indices = lengths_to_segment_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * sequence_length
            sizes = np.minimum(lengths[doc_indices] - starts, sequence_length)
            columns = [
                doc_ids.take(doc_indices),
                starts,
                sizes,
                lengths[doc_indices],
                to_binary_column(token_ids, sizes),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return select_texts(documents).mapInArrow(split_batches, schema)


def pack_chunks(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
    expected_pieces: int | None = None,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence; other columns pass through.

    Chunks are hash-partitioned into groups of about ``pieces_per_group``, which are packed in parallel.
    Each group follows the corpus's length distribution, so this adds almost no padding. Chunks of equal length
    are ordered by ``doc_id`` and ``start``. Sequence ids are unique but may have gaps. If ``expected_pieces``
    is not given, the chunks are materialized once to count them.

    Spark sorts each group and streams it through the packer, which holds one batch of token ids at a time.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if expected_pieces is None:
        pieces, expected_pieces = materialize_with_count(pieces)
    group_count = max(1, math.ceil(expected_pieces / pieces_per_group))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            group_ids = batch["sequence_id"].to_numpy()
            for start, size in zip(*runs(group_ids), strict=True):
                if group_ids[start] != current_group:
                    current_group = group_ids[start]
                    packer = _Packer(sequence_length)
                group_rows = batch.slice(start, size).drop_columns(
                    ["sequence_id", "offset"]
                )
                sequences, offsets = packer.place(group_rows["length"].to_pylist())
                sequence_ids = pa.array(
                    np.array(sequences) * group_count + current_group
                )
                packed = group_rows.append_column("sequence_id", sequence_ids)
                yield packed.append_column("offset", pa.array(offsets))
            release_memory()

    # Until a chunk is packed, ``sequence_id`` holds its group id.
    grouped = with_columns(
        pieces,
        sequence_id=f"pmod(xxhash64(doc_id, start, length), {group_count})",
        offset="0L",
    )
    sort_keys = [
        "sequence_id",
        desc("length"),
        asc_nulls_last("doc_id"),
        asc_nulls_last("start"),
    ]
    schema = with_columns(pieces, sequence_id="0L", offset="0L").schema
    return (
        grouped.repartition("sequence_id")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    placed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, unpadded ``length`` and chunk metadata in ``pieces``.

    A sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return sql(
        f"""SELECT sequence_id, length,
                   rpad(aggregate(parts.ids, X'', (done, ids) -> concat(done, ids)),
                        int(4 * IF(bit_count(length) = 1, length, {sequence_length})), X'{pad_hex}') AS ids,
                   transform(parts, part -> part.piece) AS pieces
            FROM (SELECT sequence_id, sum(length) AS length,
                         sort_array(collect_list(struct(struct(offset, length, doc_id, start) AS piece, ids)))
                             AS parts
                  FROM $placed GROUP BY sequence_id)""",
        placed=placed,
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest sequence it fits in, and return sequence indices and offsets."""
    return _Packer(capacity).place(lengths)


class _Packer:
    """Incremental version of :func:`pack_best_fit` for items that arrive in batches."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._open = _CapacityTree(capacity)

    def place(self, lengths: Sequence[int]) -> tuple[list[int], list[int]]:
        capacity = self._capacity
        sequences = []
        offsets = []
        for length in lengths:
            if not 0 < length <= capacity:
                raise ValueError(
                    f"a piece of {length} ids does not fit a sequence of {capacity}"
                )
            if remaining := self._open.tightest(length):
                sequence = self._open.pop(remaining)
            else:
                sequence, remaining = self._opened, capacity
                self._opened += 1
            sequences.append(sequence)
            offsets.append(capacity - remaining)
            if remaining > length:
                self._open.push(remaining - length, sequence)
        return sequences, offsets


class _CapacityTree:
    """Segment tree of open sequences keyed by remaining capacity. Each node holds the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._waiting: list[list[int]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length`` tokens, or 0 if no open sequence does."""
        if self._most[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves

    def push(self, remaining: int, sequence: int) -> None:
        self._waiting[remaining].append(sequence)
        self._refresh(remaining)

    def pop(self, remaining: int) -> int:
        sequence = self._waiting[remaining].pop()
        self._refresh(remaining)
        return sequence

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._waiting[remaining] else 0
        while node and self._most[node] != subtree_max:
            self._most[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most[node ^ 1])
