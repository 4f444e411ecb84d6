"""An append-only Parquet table that stores the rows changed by each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagestrata.operators.joins import bloom_prefilter
from pagestrata.operators.ordering import last_per_key
from pagestrata.sources.files import FileSystem
from pagestrata.sqltext import empty_frame


class BatchTable:
    """A merge-on-read table that keeps the row with the highest ``rank`` per key, by default the latest batch's.

    Replaying a batch after a restart is idempotent, because duplicate rows are removed on read. ``keys`` and
    ``rank`` are expressions over the table's columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rank: str = "batch_no",
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch_no BIGINT"
        self._keys = {f"key_{index}": key for index, key in enumerate(keys)}
        self._rank = rank

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append the rows of one micro-batch."""
        df.selectExpr("*", f"{batch_no}L AS batch_no").write.parquet(
            self._path, mode="append"
        )

    def versions(self) -> DataFrame:
        """Return every appended row version with its ``batch_no``."""
        if not FileSystem(self._spark, self._path).exists(self._path):
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)

    def read(self, condition: str | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered by ``condition``.

        With a condition, keys are prefiltered to those with a matching version to reduce the shuffle.
        """
        versions_df = self.versions().selectExpr(
            "*", *(f"{key} AS {name}" for name, key in self._keys.items())
        )
        if condition:
            versions_df = bloom_prefilter(
                versions_df, versions_df.filter(condition), list(self._keys)
            )
        return (
            last_per_key(versions_df, list(self._keys), self._rank)
            .filter(condition or "true")
            .drop(*self._keys)
        )
