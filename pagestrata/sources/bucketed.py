"""Bucketed tables, which Spark can group and join on the bucket key without a shuffle.

Spark only gets bucketing metadata from the catalog, so tables are registered temporarily for each read or
write. They are external tables: dropping them keeps the data files, and no persistent metastore is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagestrata.sources.files import FileSystem
from pagestrata.sources.table_folder import TableFolder
from pagestrata.sqltext import quote


class BucketSpec(NamedTuple):
    """Table ``schema``, the ``key`` column to bucket and sort by, and the number of ``buckets``."""

    schema: str
    key: str
    buckets: int


class BucketedFolder(TableFolder):
    """A bucketed Parquet table. Each write produces one file per bucket."""

    def __init__(self, spark: SparkSession, path: str, layout: BucketSpec):
        super().__init__(spark, path, layout.schema)
        self.layout = layout

    def _save(self, df: DataFrame, path: str) -> None:
        _, bucket_key, num_buckets = self.layout
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        with _temp_table_name(self.spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=self._files.qualified(path)
            )


@contextmanager
def read_bucketed(tables: Sequence[BucketedFolder]) -> Iterator[DataFrame]:
    """Read tables that share a bucket spec as a single DataFrame with one partition per bucket.

    The DataFrame is only valid inside the block. Its ``write_no`` column increases with each write to a table.
    """
    spark, (schema, bucket_key, num_buckets) = tables[0].spark, tables[0].layout
    filesystem = FileSystem(spark, tables[0].path)
    partition_clauses = " ".join(
        f"PARTITION (write_no = {write_no}) LOCATION {quote(filesystem.qualified(path))}"
        for write_no, path in enumerate(
            path for table in tables for path in table.data_paths()
        )
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}, write_no INT) USING parquet PARTITIONED BY (write_no)
                CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS
                LOCATION {quote(filesystem.qualified(tables[0].path))}"""
        )
        if partition_clauses:
            spark.sql(f"ALTER TABLE {table_name} ADD {partition_clauses}")
        yield spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"pagestrata_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
