"""Block encoding for shuffling many small records, such as one per word of the corpus.

With one Spark row per record, the row overhead would be several times the record size. Instead, each
task packs its records into one compressed block per bucket, and Spark groups the blocks by bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from pagestrata.llm.arrays import runs

Records = dict[str, np.ndarray]

BLOCK_SCHEMA = "bucket BIGINT, block BINARY"
MAX_FAN_OUT = 512
_MIN_BUCKETS = 16
_BUCKETS_PER_TASK = 8


def bucket_count(num_records: float, records_per_bucket: int) -> int:
    """Return a bucket count large enough for ``num_records``. It is prime so that strided ids avoid skew."""
    min_buckets = max(_MIN_BUCKETS, math.ceil(num_records / records_per_bucket))
    return next(
        n
        for n in itertools.count(min_buckets)
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def select_records(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[indexer] for name, column in records.items()}


def concat_records(*batches: Records) -> Records:
    """Concatenate batches of records that have the same fields."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


@dataclass(frozen=True)
class BlockFormat:
    """Block format for records of numeric ``fields`` plus ``text_width`` bytes of ``text``.

    Records are partitioned into ``buckets`` buckets. On a large corpus, blocks would be too small if each
    task wrote to every bucket. A task therefore writes to at most ``fan_out`` bucket ranges, and
    :meth:`grouped` narrows the ranges with additional shuffles.
    """

    fields: Mapping[str, type]
    buckets: int
    text_width: int = 0
    fan_out: int = MAX_FAN_OUT

    def pack(self, records: Records, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows that route each record to its bucket."""
        return self._pack({**records, "bucket": bucket_ids}, self._range_widths()[0])

    def grouped(self, blocks_df: DataFrame) -> GroupedData:
        """Group packed rows by bucket, repartitioning if the buckets need more shuffle partitions."""
        for current_width, next_width in itertools.pairwise(self._range_widths()):
            # A retried task produces the same records, but not necessarily the same blocks.
            salted_df = blocks_df.selectExpr(
                "*", f"spark_partition_id() % {current_width} AS salt"
            )
            blocks_df = self._repack(salted_df.groupBy("bucket", "salt"), next_width)
        num_partitions = self.buckets // _BUCKETS_PER_TASK
        if num_partitions > int(
            blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            blocks_df = blocks_df.repartition(num_partitions, "bucket")
        return blocks_df.groupBy("bucket")

    def unpack(self, table: pa.Table) -> Records:
        """Decode packed rows into records, including each record's ``bucket``."""
        return self._decode(list(self._contents(table.to_batches())))

    def unpack_in_parts(
        self, batches: Iterable[pa.RecordBatch], chunk_size: int
    ) -> Iterator[Records]:
        """Like :meth:`unpack`, but yield chunks of about ``chunk_size`` records."""
        flush_threshold = chunk_size * (self._number_width() + self.text_width)
        payloads, buffered_bytes = [], 0
        for payload in self._contents(batches):
            payloads.append(payload)
            buffered_bytes += len(payload)
            if buffered_bytes >= flush_threshold:
                yield self._decode(payloads)
                payloads, buffered_bytes = [], 0
        if payloads:
            yield self._decode(payloads)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _numbers(self) -> dict[str, np.dtype]:
        return {
            name: np.dtype(dtype)
            for name, dtype in {**self.fields, "bucket": np.uint32}.items()
        }

    def _number_width(self) -> int:
        return sum(dtype.itemsize for dtype in self._numbers().values())

    def _repack(self, groups: GroupedData, range_width: int) -> DataFrame:
        return groups.applyInArrow(
            lambda table: pa.table(self._pack(self.unpack(table), range_width)),
            BLOCK_SCHEMA,
        )

    def _pack(self, records: Records, range_width: int) -> pa.RecordBatch:
        range_ids = records["bucket"].astype(np.int64) // range_width
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        range_ids = range_ids[order]
        # Store numeric fields as byte planes (byte stream split) so unused high bytes compress well.
        planes = np.empty((self._number_width(), len(order)), np.uint8)
        plane_iter = iter(planes)
        for name, dtype in self._numbers().items():
            field_bytes = records[name].astype(dtype, copy=False)[order].view(np.uint8)
            for byte_index in range(dtype.itemsize):
                next(plane_iter)[:] = field_bytes[byte_index :: dtype.itemsize]
        text = records["text"][order] if self.text_width else np.empty(0, np.uint8)
        starts, lengths = runs(range_ids)
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(planes[:, start:end].tobytes() + text[start:end].tobytes())
            for start, end in zip(starts, starts + lengths, strict=True)
        ]
        return pa.record_batch(
            {"bucket": range_ids[starts], "block": pa.array(blocks, pa.binary())}
        )

    @staticmethod
    def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for block in batch["block"]:
                yield np.frombuffer(decompress(block.as_buffer()), np.uint8)

    def _decode(self, payloads: list[np.ndarray]) -> Records:
        numeric_width = self._number_width()
        planes = [np.empty((numeric_width, 0), np.uint8)]
        texts = [np.empty((0, self.text_width), np.uint8)]
        for payload in payloads:
            num_records = len(payload) // (numeric_width + self.text_width)
            planes.append(
                payload[: num_records * numeric_width].reshape(
                    numeric_width, num_records
                )
            )
            texts.append(
                payload[num_records * numeric_width :].reshape(
                    num_records, self.text_width
                )
            )
        records = {"text": np.concatenate(texts)} if self.text_width else {}
        plane_iter = iter(np.concatenate(planes, axis=1))
        for name, dtype in self._numbers().items():
            field_planes = list(itertools.islice(plane_iter, dtype.itemsize))
            records[name] = np.stack(field_planes, axis=1).view(dtype).ravel()
        return records
