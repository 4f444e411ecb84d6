"""On-disk storage for token ids, split into byte or bit planes and compressed with zstandard.

The high bytes of token ids have much lower entropy than the low bytes, so they compress better
separately. A store is a directory of two Parquet tables, so writes use Spark's commit protocol on any
file system:

``chunks``
    One row per sequence of complete documents: their ``doc_ids``, ``lengths`` and token ids as ``planes``.
    Token ids are ``width`` bytes each and are split into blocks of ``block_size``; the last block may be
    shorter. Each block is stored as one zstandard frame per plane, least significant plane first.
``index``
    One row per chunk: its global token offset ``start``, ``n_ids``, first and last document, and byte size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from pagestrata.llm.arrays import (
    to_binary_column,
    iter_bounded_slices,
    lengths_to_offsets,
)
from pagestrata.llm.corpus import select_texts
from pagestrata.llm.tokens import EncodedBatch, make_batch_encoder

Layout = Literal["bytes", "bits"]

BLOCK_SIZE = 1 << 15
BLOCKS_PER_CHUNK = 16

_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int32(),
        "shard_offset": pa.int64(),
        "n_ids": pa.int64(),
        "n_bytes": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "layout": pa.string(),
        "width": pa.int32(),
        "block_size": pa.int32(),
        "planes": pa.list_(pa.binary()),
    }
)
_INDEX_SCHEMA = "shard INT, chunk INT, start BIGINT, n_ids BIGINT, first_doc BIGINT, last_doc BIGINT, n_bytes BIGINT"
# The planes are already compressed, and small row groups keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = "bytes",
    block_size: int = BLOCK_SIZE,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Documents are range-partitioned into shards that are written in parallel; the index is written last.
    ``path`` must not already contain a store. Null or empty text is stored as just ``end_id``. Rows with a
    null ``doc_id`` sort first, and rows with duplicate ids are all stored, in deterministic order. Extra
    columns are ignored. Long texts span multiple blocks, and empty input produces an empty store.
    """
    if layout not in ("bytes", "bits"):
        raise ValueError(f"unknown layout {layout!r}")
    spark = documents.sparkSession
    encode = make_batch_encoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = {
            "shard": TaskContext.get().partitionId(),
            "chunk": 0,
            "shard_offset": 0,
        }
        for encoded in encode(batches):
            for chunk in _encode_chunks(encoded, layout, block_size):
                yield pa.RecordBatch.from_pylist([position | chunk], _CHUNK_SCHEMA)
                position["chunk"] += 1
                position["shard_offset"] += chunk["n_ids"]

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    chunks_df = sorted_df.mapInArrow(encode_shard, from_arrow_schema(_CHUNK_SCHEMA))
    chunks_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/chunks")
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of a token store."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, positions: range | None = None
) -> DataFrame:
    """Return ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` for each stored document.

    Token ids are little-endian unsigned 32-bit integers. If ``positions`` is given, only documents that
    overlap that range are returned, and only their chunks are decoded. A corrupt plane fails its checksum.
    """
    index_df = read_chunk_index(spark, path)
    chunks_df = _read_chunks(spark, path)
    predicate = "true"
    if positions is not None:
        predicate = f"start < {positions.stop} AND start + n_ids > {positions.start}"
        min_shard, max_shard = (
            index_df.where(predicate).selectExpr("min(shard)", "max(shard)").first()
        )
        chunks_df = chunks_df.where(col("shard").between(min_shard, max_shard))
    # Small enough to broadcast: one row per task that wrote the store.
    shard_starts_df = broadcast(
        index_df.where("chunk = 0").selectExpr("shard", "start AS shard_start")
    )
    selected_df = (
        chunks_df.join(shard_starts_df, "shard")
        .selectExpr("*", "shard_start + shard_offset AS start")
        .where(predicate)
    )
    documents = selected_df.mapInArrow(
        _decode_chunks, "doc_id BIGINT, start BIGINT, n_ids BIGINT, ids BINARY"
    )
    return documents.where(predicate).withColumnRenamed("n_ids", "n_tokens")


def compress_block(ids: np.ndarray, layout: Layout, width: int) -> list[bytes]:
    """Compress the low ``width`` bytes of the token ids into one zstandard frame per plane."""
    planes = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T[:width]
    if layout == "bits":
        planes = np.packbits(
            np.unpackbits(planes, axis=0, bitorder="little"), axis=1, bitorder="little"
        )
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_block(frames: Sequence[bytes], layout: Layout, count: int) -> np.ndarray:
    """Decode ``count`` token ids from frames produced by :func:`compress_block`."""
    planes = np.stack(
        [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    )
    if layout == "bits":
        bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        planes = np.packbits(bits, axis=0, bitorder="little")
    ids = np.zeros(count, "<u4")
    for byte_index, plane in enumerate(planes):
        ids.view(np.uint8)[byte_index::4] = plane
    return ids


def _encode_chunks(
    encoded: EncodedBatch, layout: Layout, block_size: int
) -> Iterator[dict]:
    offsets = lengths_to_offsets(encoded.lengths)
    for row_slice in iter_bounded_slices(
        encoded.lengths, BLOCKS_PER_CHUNK * block_size
    ):
        ids = encoded.ids[offsets[row_slice.start] : offsets[row_slice.stop]]
        width = max(1, -(-int(ids.max()).bit_length() // 8))
        blocks = (
            ids[start : start + block_size] for start in range(0, len(ids), block_size)
        )
        planes = [
            frame for block in blocks for frame in compress_block(block, layout, width)
        ]
        yield {
            "n_ids": len(ids),
            "n_bytes": sum(map(len, planes)),
            "doc_ids": encoded.doc_ids[row_slice].to_pylist(),
            "lengths": encoded.lengths[row_slice],
            "layout": layout,
            "width": width,
            "block_size": block_size,
            "planes": planes,
        }


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            chunk = row.as_py()
            layout, block_size, lengths = (
                chunk["layout"],
                chunk["block_size"],
                np.array(chunk["lengths"]),
            )
            frames_by_block = itertools.batched(
                chunk["planes"], chunk["width"] * (8 if layout == "bits" else 1)
            )
            blocks = [
                decompress_block(
                    frames,
                    layout,
                    min(block_size, chunk["n_ids"] - block_index * block_size),
                )
                for block_index, frames in enumerate(frames_by_block)
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": chunk["start"] + lengths_to_offsets(lengths)[:-1],
                    "n_ids": lengths,
                    "ids": to_binary_column(np.concatenate(blocks), lengths),
                }
            )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(f"{path}/chunks")


def _build_chunk_index(chunks_df: DataFrame) -> DataFrame:
    """Build the index, offsetting each shard by the total size of the preceding shards.

    Only the shard sizes, one per write task, are collected to the driver.
    """
    shard_sizes = (
        chunks_df.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_starts = pa.table(
        {
            "shard": shard_sizes["shard"],
            "shard_start": lengths_to_offsets(shard_sizes["size"].to_numpy())[:-1],
        }
    )
    return chunks_df.join(
        broadcast(chunks_df.sparkSession.createDataFrame(shard_starts)), "shard"
    ).selectExpr(
        "shard",
        "chunk",
        "shard_start + shard_offset AS start",
        "n_ids",
        "element_at(doc_ids, 1) AS first_doc",
        "element_at(doc_ids, -1) AS last_doc",
        "n_bytes",
    )
