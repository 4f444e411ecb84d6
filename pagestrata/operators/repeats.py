"""Deduplicate rows that were delivered more than once. A row may have any number of duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import first_per_key
from pagestrata.scratch import materialize
from pagestrata.sqltext import sql


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, assuming rows with the same id are exact duplicates.

    Optimized for wide rows: duplicates are detected from the id column alone, and only those rows are grouped.
    """
    duplicate_ids = materialize(
        sql(
            f"SELECT {id_column} FROM $rows GROUP BY {id_column} HAVING count(*) > 1",
            rows=df,
        )
    )
    unique_df, duplicates_df = (
        lookup_join(df, duplicate_ids, [id_column], how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(
        materialize(first_per_key(duplicates_df, [id_column], id_column))
    )


def deduplicate_stream_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id across micro-batches.

    Spark's streaming deduplication has no map-side combine, so every duplicate of a row would be
    shuffled to one task. To limit skew, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
