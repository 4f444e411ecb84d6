"""Input and output helpers for the built-in queries.

Queries that write data take an ``output`` directory and create one subdirectory per dataset, such as
``warehouse`` or ``rejects``. If ``output`` is not set, they write to the scratch directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import STAGES, Entity
from pagestrata.operators.alliances import with_alliance_name
from pagestrata.scratch import scratch_path
from pagestrata.sources.inputs import read_crawl, read_tables
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse

# Legacy warehouse tables stored in the input directory.
STORED_TABLES = (
    "alliances",
    "raw_countries",
    "raw_persons",
    "bronze_persons",
    "silver_persons",
    "retry_persons",
)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for dataset ``name``, falling back to a scratch path."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def create_warehouse(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame] | None = None,
) -> Warehouse:
    """Create a warehouse, optionally populated with a copy of ``tables``."""
    return Warehouse.build(
        spark, output_path(spark, output_dir, "warehouse"), tables or {}
    )


def copy_stored_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str | None, entity: Entity
) -> Warehouse:
    """Copy an entity's stored layers, retry queue and referenced tables into a new warehouse."""
    table_names = ("alliances", "raw_countries", *map(entity.table, STAGES))
    return create_warehouse(
        spark, output_dir, read_tables(spark, input_dir, *table_names)
    )


def copy_crawl(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> PageStore:
    """Copy the pages and fetch attempts in ``input_dir`` into a partitioned page store."""
    crawl = read_crawl(spark, input_dir)
    store = PageStore.open(output_path(spark, output_dir, "page_store"), crawl.pages)
    store.add_attempts(crawl.attempts)
    return store


def write_output(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table for downstream consumers and read it back."""
    path = output_path(df.sparkSession, output_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_with_alliance_name(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a warehouse table and add each row's alliance name as ``alliance``."""
    return with_alliance_name(warehouse.read(table), warehouse.read("alliances"))
