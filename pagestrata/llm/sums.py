"""Tree aggregation that sums a matrix over all rows of a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FAN_IN = 32

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


def tree_sum(
    df: DataFrame,
    aggregator: BatchAggregator,
    shape: tuple[int, ...],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Return the sum of ``aggregator`` over the record batches of ``df``, or zeros if there are none.

    Each task sums its own partition. The partial sums are then merged about ``fan_in`` at a time, which
    limits how many each task reads and leaves only one for the driver to collect.
    """

    def sum_partitions(
        input_df: DataFrame, batch_aggregator: BatchAggregator
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "total": [
                        sum(map(batch_aggregator, batches), np.zeros(shape)).tobytes()
                    ]
                }
            )

        return input_df.mapInArrow(sum_batches, "total BINARY")

    def merge_partials(partials: pa.RecordBatch | pa.Table) -> np.ndarray:
        totals = (
            np.frombuffer(value.as_buffer()).reshape(shape)
            for value in partials["total"]
        )
        return sum(totals, np.zeros(shape))

    partials, partition_count = (
        sum_partitions(df, aggregator),
        df.rdd.getNumPartitions(),
    )
    while partition_count > 1:
        partition_count = math.ceil(partition_count / fan_in)
        partials = sum_partitions(partials.repartition(partition_count), merge_partials)
    return merge_partials(partials.toArrow())
