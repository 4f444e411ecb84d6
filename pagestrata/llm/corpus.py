"""Helpers for reading a documents table with an integer ``doc_id`` and a string ``text`` column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from pagestrata.llm.arrays import iter_bounded_slices
from pagestrata.operators.partitions import repartition_small_input

# Bytes of text a task processes at a time, regardless of Spark's batch size.
BATCH_BYTES = 4 << 20
MAX_FREQUENT_KEYS = 1 << 18
_SAMPLE_ONE_IN = 64
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty, in enough partitions to use every core.

    A task holds several copies of each batch it sends to Python, so this also sets the session's Arrow batch
    size to a value suited to text, unless one is already configured.
    """
    conf = documents.sparkSession.conf
    conf.set(
        _ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, str(BATCH_BYTES * 15 // 16))
    )
    text_expr = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
    return repartition_small_input(
        documents.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", f"{text_expr} AS text"
        ),
        documents,
    )


def count_rows_and_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    return tuple(
        texts.selectExpr("count(*)", "coalesce(sum(octet_length(text)), 0)").first()
    )


def iter_bounded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of bounded text size, releasing memory after each. Individual texts are never split."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Return memory freed by Arrow and numpy to the OS. Neither allocator can reuse what the other retains."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def exclude_doc_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_id``, preserving all columns and their order."""
    rejected_ids = rejected.select("doc_id").alias("rejected")
    return documents.alias("kept").join(
        rejected_ids, expr("kept.doc_id = rejected.doc_id"), "anti"
    )


def sample_by_hash(rows: DataFrame, key: str, size: int, count: int) -> DataFrame:
    """Deterministically sample at most ``size`` of the ``count`` rows by hashing ``key``.

    Rows are prefiltered; otherwise every task would send ``size`` rows to the task applying the global limit.
    """
    bucket = pmod(xxhash64(key), lit(max(count, 1)))
    return rows.filter(bucket < 2 * size).orderBy(bucket, key).limit(size)


def find_hot_keys(
    texts: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray], min_count: int
) -> np.ndarray:
    """Return the sorted key hashes estimated from a sample to occur at least ``min_count`` times in the corpus.

    Operators use these only to spread hot keys across tasks, so a missed key causes skew, never a wrong result.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            keys, counts = np.unique(key_fn(batch), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

    sample = texts.filter(f"pmod(xxhash64(doc_id), {_SAMPLE_ONE_IN}) = 0")
    counts = (
        sample.mapInArrow(count_keys, "key BIGINT, n BIGINT")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    hot_keys = counts.filter(f"n * {_SAMPLE_ONE_IN} >= {min_count}").orderBy(
        desc("n"), "key"
    )
    return np.sort(
        hot_keys.limit(MAX_FREQUENT_KEYS).toArrow()["key"].to_numpy().view(np.uint64)
    )
