"""Readers for input tables stored as ``<input_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.functions.urls import SITE_ROOT
from pagestrata.operators.crawl import Crawl
from pagestrata.schemas import ALL_TABLES, INPUT_SCHEMAS, TABLES, to_ddl
from pagestrata.sources.files import FileSystem
from pagestrata.sources.page_folder import scan_pages
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse
from pagestrata.sqltext import empty_frame, quote

# Older versions exported these tables in combined datasets with a ``table_name`` discriminator column.
_BUNDLE_BY_TABLE = {
    **dict.fromkeys(("bronze_countries", "silver_countries"), "country_layers"),
    **dict.fromkeys(
        ("raw_weapons", "bronze_weapons", "silver_weapons"), "weapon_layers"
    ),
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table or legacy warehouse table with its declared schema.

    Columns missing from the files are read as null.
    """
    path = f"{input_dir}/{name}.parquet"
    schema = to_ddl((INPUT_SCHEMAS | TABLES)[name])
    if name not in _BUNDLE_BY_TABLE or FileSystem(spark, input_dir).exists(path):
        return spark.read.schema(schema).parquet(path)
    bundle_df = spark.read.schema(f"{schema}, table_name STRING").parquet(
        f"{input_dir}/{_BUNDLE_BY_TABLE[name]}.parquet"
    )
    return bundle_df.filter(f"table_name = {quote(name)}").drop("table_name")


def read_tables(
    spark: SparkSession, input_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, input_dir, name) for name in names}


def read_crawl(
    spark: SparkSession, input_dir: str, site_root: str = SITE_ROOT
) -> Crawl:
    """Read crawled pages and fetch attempts from plain tables or a partitioned :class:`PageStore`."""
    store = PageStore(spark, input_dir)
    tables = map(store.table, ("site_pages", "fetch_attempts"))
    num_buckets = store.buckets
    return Crawl(
        *tables, site_root, page_buckets=num_buckets, attempt_buckets=num_buckets
    )


def read_cached_crawl(
    spark: SparkSession, cache_dir: str, site_root: str = SITE_ROOT
) -> Crawl:
    """Read a directory of cached HTML files as a crawl with no fetch attempts."""
    return Crawl(
        scan_pages(spark, cache_dir, site_root),
        empty_frame(spark, to_ddl(INPUT_SCHEMAS["fetch_attempts"])),
        site_root,
    )


def read_stored_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the tables of the warehouse in ``input_dir``, falling back to legacy Parquet exports."""
    if Warehouse.exists(spark, input_dir):
        warehouse = Warehouse(spark, input_dir)
        return {"raw_countries": warehouse.read("raw_countries")} | warehouse.tables(
            ALL_TABLES
        )
    file_names = set(FileSystem(spark, input_dir).names_in(input_dir))
    names = [
        name
        for name in TABLES
        if {f"{name}.parquet", f"{_BUNDLE_BY_TABLE.get(name)}.parquet"} & file_names
    ]
    if not names:
        raise FileNotFoundError(f"{input_dir} holds no warehouse table")
    return read_tables(spark, input_dir, *names)
