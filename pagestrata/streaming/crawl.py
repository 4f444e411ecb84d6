"""Streaming jobs over live crawler output. Each reuses a batch operator, with state managed by Spark."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from pagestrata.functions.urls import SITE_ROOT
from pagestrata.operators.details import records
from pagestrata.operators.fetches import resolve_fetch_outcomes, throttling_by_hour
from pagestrata.operators.ordering import last_per_key
from pagestrata.schemas import INPUT_SCHEMAS, to_ddl
from pagestrata.sqltext import empty_frame
from pagestrata.streaming.batch_table import BatchTable
from pagestrata.streaming.job import StreamJob


class _AggregationJob(StreamJob):
    """Base class for jobs that upsert updated aggregates directly into a single table."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_output_df = self.changes(
            empty_frame(spark, to_ddl(INPUT_SCHEMAS[self.source]))
        )
        self.table = BatchTable(
            spark, f"{folder}/table", to_ddl(dict(empty_output_df.dtypes)), self.keys
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.table.append(batch, batch_no)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_no")


class FetchStates(_AggregationJob):
    """Track the state of each fetch. A late-arriving final attempt overrides the outcome if it happened earlier."""

    source = "fetch_attempts"
    keys = ("fetch_id", "url")

    def changes(self, stream: DataFrame) -> DataFrame:
        return resolve_fetch_outcomes(stream).drop(
            "attempt_id", "started_at", "last_attempt"
        )


class ThrottleHours(_AggregationJob):
    """Aggregate the site's responses by hour. Late-arriving attempts count towards their event-time hour."""

    source = "fetch_attempts"
    keys = ("hour_start",)

    def changes(self, stream: DataFrame) -> DataFrame:
        return throttling_by_hour(stream)


class PersonRecords(_AggregationJob):
    """Extract a record from the latest version of each biography page. State holds only records, not HTML."""

    source = "site_pages"
    keys = ("url",)

    def __init__(self, spark: SparkSession, folder: str, site_root: str = SITE_ROOT):
        self._site_root = site_root
        super().__init__(spark, folder)

    def changes(self, stream: DataFrame) -> DataFrame:
        pages = stream.filter("kind = 'person'").select("url", "page_id", "html")
        records_df = records(pages, "person", self._site_root)
        latest_df = last_per_key(records_df, ["url"], "page_id", copies="count(*)")
        return latest_df.selectExpr("url", "page_id", "copies", *records_df.columns[2:])
