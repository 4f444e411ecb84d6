"""Hash-partitioned crawl storage that supports page lookups without a full scan.

``site_pages`` is partitioned by kind and by a hash of the page lookup key, and ``fetch_attempts`` by a hash
of the URL. Lookups join on the ``bucket`` column, so dynamic partition pruning skips the other partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from pagestrata.operators.crawl import PAGE_LOOKUP_KEY, Crawl, bucket_expr
from pagestrata.operators.joins import anti_join_ids, lookup_join
from pagestrata.operators.partitions import estimated_bytes
from pagestrata.schemas import INPUT_SCHEMAS, to_ddl
from pagestrata.sources.files import FileSystem

BYTES_PER_BUCKET = 64 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 18

# Prefix of the marker file whose name ends with the bucket count.
_BUCKET_MARKER_PREFIX = "_BUCKETS_"
# Bucketing key and partition columns for each table.
_PARTITION_LAYOUTS = {
    "site_pages": (PAGE_LOOKUP_KEY, ("kind", "bucket")),
    "fetch_attempts": ("url", ("bucket",)),
}


@dataclass(frozen=True)
class PageStore:
    """Append-only crawl tables in ``folder``. A page is updated by appending a version with a higher id.

    Unbucketed tables, such as raw crawler output, are also supported. They have no ``buckets`` and need a full scan.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls, folder: str, initial_pages: DataFrame, buckets: int | None = None
    ) -> PageStore:
        """Open the store in ``folder``, initialising it from ``initial_pages`` if it does not exist.

        The number of ``buckets`` is fixed at creation. The default is sized for ``initial_pages``, so set it
        explicitly if the store is expected to grow much larger.
        """
        store = cls(initial_pages.sparkSession, folder)
        if not store._has("site_pages"):
            buckets = buckets or max(
                estimated_bytes(initial_pages) // BYTES_PER_BUCKET, MIN_BUCKETS
            )
            fs = FileSystem(store.spark, folder)
            # Adding a bucket marker to unbucketed tables would make lookups prune all their rows.
            if not store.buckets and not any(
                fs.exists(store._path(name)) for name in _PARTITION_LAYOUTS
            ):
                fs.touch(f"{folder}/{_BUCKET_MARKER_PREFIX}{min(buckets, MAX_BUCKETS)}")
            store._write("site_pages", initial_pages, "errorifexists")
        return store

    @property
    def buckets(self) -> int | None:
        """The number of hash buckets, or None if the store is unbucketed."""
        names = FileSystem(self.spark, self.folder).names_in(self.folder)
        return next(
            (
                int(name.removeprefix(_BUCKET_MARKER_PREFIX))
                for name in names
                if name.startswith(_BUCKET_MARKER_PREFIX)
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the stored pages."""
        return self.table("site_pages").drop("bucket")

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of ``site_pages`` or ``fetch_attempts``, including ``bucket`` if it is bucketed."""
        columns = INPUT_SCHEMAS[name] | ({"bucket": "INT"} if self.buckets else {})
        return (
            self.spark.read.schema(to_ddl(columns))
            .parquet(self._path(name))
            .selectExpr(*columns)
        )

    def serve(self, crawl: Crawl) -> Crawl:
        """Return a copy of ``crawl`` whose pages are a snapshot of this store."""
        return replace(crawl, pages=self.table("site_pages"), page_buckets=self.buckets)

    def append(self, pages: DataFrame) -> None:
        """Append pages. Pages are independent of each other, so a partial write is harmless."""
        self._write("site_pages", pages, "append")

    def add_attempts(self, attempts: DataFrame) -> None:
        """Append the fetch attempts that are not yet stored, so the folder can be used as a complete crawl."""
        if self._has("fetch_attempts"):
            stored_df = self.table("fetch_attempts")
            existing_ids = lookup_join(
                attempts.select("attempt_id"), stored_df, ["attempt_id"], "semi"
            )
            attempts = anti_join_ids(attempts, existing_ids, "attempt_id")
        self._write("fetch_attempts", attempts, "append")

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df = df.selectExpr(*INPUT_SCHEMAS[name])
        partition_cols = ()
        if buckets := self.buckets:
            key, partition_cols = _PARTITION_LAYOUTS[name]
            # Unlike a repartition, a rebalance splits buckets skewed by a page with many versions.
            df = df.selectExpr("*", f"{bucket_expr(key, buckets)} AS bucket").hint(
                "rebalance", *partition_cols
            )
        df.write.partitionBy(*partition_cols).parquet(self._path(name), mode=mode)

    def _has(self, name: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(
            f"{self._path(name)}/_SUCCESS"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
