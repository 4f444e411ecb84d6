"""Streaming queries, each replaying a stored table in micro-batches with a restart in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestrata.queries.workspace import output_path
from pagestrata.sources.inputs import read_table
from pagestrata.streaming.crawl import FetchStates, PersonRecords, ThrottleHours
from pagestrata.streaming.envelopes import LayerLoad, RetryQueues
from pagestrata.streaming.job import StreamJob, replay_table
from pagestrata.streaming.parents import LinkedLayerLoad
from pagestrata.streaming.runs import RunLog


def stream_envelope_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load envelopes into the layers as they arrive; return the keys and names in silver."""
    return _replay_source_table(LayerLoad, spark, sf_dir, output)


def stream_parent_links(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load envelopes as they arrive, and link children to countries or stubs; return each child's parent."""
    return _replay_source_table(LinkedLayerLoad, spark, sf_dir, output)


def stream_retry_queue(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Update the retry queues as envelopes arrive; return the pending rows."""
    return _replay_source_table(RetryQueues, spark, sf_dir, output).drop(
        "country_link", "item_name"
    )


def stream_person_records(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Extract records from biography pages as they are stored; return the latest record for each URL."""
    return _replay_source_table(PersonRecords, spark, sf_dir, output)


def stream_fetch_outcomes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the crawler log; return the state of every fetch."""
    return _replay_source_table(FetchStates, spark, sf_dir, output)


def stream_throttle_hours(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the crawler log; return hourly throttling metrics."""
    return _replay_source_table(ThrottleHours, spark, sf_dir, output)


def stream_run_log(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Update the run log as job events arrive; return it with each run's row counts."""
    return _replay_source_table(RunLog, spark, sf_dir, output)


def _replay_source_table(
    job_type: type[StreamJob], spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    return replay_table(
        job_type,
        read_table(spark, folder, job_type.source),
        output_path(spark, output, "stream"),
    )
