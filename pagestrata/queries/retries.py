"""Queries that build, update and drain the retry queues."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import COUNTRY, ENTITIES, PERSON, WEAPON
from pagestrata.operators import retry_batches
from pagestrata.operators.entries import ENTITY_LINK
from pagestrata.operators.retry_batches import DEFAULT_BATCH_SIZE
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.retries import (
    dequeue_loaded,
    drain_queue,
    enqueue_throttled,
    requeue_stranded,
)
from pagestrata.plans.runs import Run
from pagestrata.queries.loading import (
    load_into_new_warehouse,
    with_country_item_columns,
)
from pagestrata.queries.workspace import (
    copy_crawl,
    copy_stored_warehouse,
    create_warehouse,
    output_path,
    read_with_alliance_name,
)
from pagestrata.scratch import scratch_space
from pagestrata.session import run_in_parallel
from pagestrata.sources.inputs import read_crawl, read_table, read_tables
from pagestrata.sources.page_store import PageStore
from pagestrata.sqltext import quote, sql, union_all

_ORIGIN = (
    "IF(first_seq IS NULL, 'stored', 'added') AS origin",
    "coalesce(first_seq, id) AS ref",
)


def retry_queue_build(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the retry queues from scratch from all envelopes; return the pending rows."""
    warehouse = load_into_new_warehouse(
        spark, sf_dir, output, ENTITIES, ["raw", "retry"]
    )
    state_columns = ("alliance", "first_seq", "last_seq", "last_error", "retry_count")
    queues = union_all(
        read_with_alliance_name(warehouse, entity.table("retry")).selectExpr(
            *state_columns, *entity.as_entry("retry")
        )
        for entity in ENTITIES
    )
    queues = with_country_item_columns(
        queues, read_table(spark, sf_dir, "envelopes"), "last_seq"
    )
    return queues.selectExpr(
        "first_seq",
        "last_seq",
        "entity",
        "coalesce(alliance, '') AS alliance",
        f"coalesce({ENTITY_LINK}, '') AS link_key",
        "country_name",
        "item_name",
        "last_error",
        "retry_count",
    )


def retry_queue_upsert(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly throttled persons into a copy of the stored queue, preserving order and retry counts."""
    stored = read_tables(spark, sf_dir, "alliances", "raw_persons", "retry_persons")
    warehouse = create_warehouse(spark, output, stored)
    enqueue_throttled(Run(warehouse), PERSON, read_table(spark, sf_dir, "envelopes"))
    return read_with_alliance_name(warehouse, "retry_persons").selectExpr(
        *_ORIGIN,
        "alliance",
        "person_link",
        "raw_id",
        "country_id",
        "country_name",
        "person_name",
        "last_error",
        "retry_count",
        "last_seq",
    )


def stored_queue_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all envelopes, in order, to copies of the three stored queues; return the pending rows.

    ``raw_id`` is null for ids assigned during this load.
    """
    table_names = (
        "alliances",
        "bronze_weapons",
        "silver_weapons",
        *(e.table(s) for e in ENTITIES for s in ("raw", "retry")),
    )
    warehouse = create_warehouse(
        spark, output, read_tables(spark, sf_dir, *table_names)
    )
    max_stored_id = warehouse.highest_id()
    with scratch_space(spark):
        load_envelopes(
            Run(warehouse),
            read_table(spark, sf_dir, "envelopes"),
            stages=["raw", "retry"],
        )
    return union_all(
        read_with_alliance_name(warehouse, entity.table("retry")).selectExpr(
            f"{quote(entity.name)} AS entity",
            *_ORIGIN,
            "IF(first_seq IS NULL, alliance, coalesce(alliance, '')) AS alliance",
            f"coalesce({entity.link_column}, '') AS link_key",
            f"IF(raw_id <= {max_stored_id}, raw_id, NULL) AS raw_id",
            "country_name",
            "last_error",
            "retry_count",
            "last_seq",
        )
        for entity in ENTITIES
    )


def retry_queue_remove(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Dequeue already loaded persons from a copy of the stored queue; return each row's removal reason."""
    stored = read_tables(spark, sf_dir, "alliances", "bronze_persons", "retry_persons")
    run = Run(create_warehouse(spark, output, stored))
    flagged = dequeue_loaded(run, PERSON, read_table(spark, sf_dir, "envelopes"))
    return flagged.selectExpr("id", "person_link", "retry_count", "removed_by")


def retry_pending_batch(
    spark: SparkSession, sf_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the next batch of the stored queue, oldest first, with each row's alliance."""
    return _read_pending_batch(spark, sf_dir, batch_size).selectExpr(
        "id",
        "int(position) AS position",
        "alliance",
        "raw_id",
        "person_link",
        "retry_count",
        "last_error",
    )


def retry_drain_summary(
    spark: SparkSession, sf_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Dry-run the next retry batch; return the success, failure and remaining queue counts."""
    pending = _read_pending_batch(spark, sf_dir, batch_size)
    return sql(
        f"""
        SELECT succeeded, failed, least(queued - succeeded, {max(batch_size, 1)}) AS remaining,
               queued - succeeded AS queue_size
        FROM (SELECT count_if(worked) AS succeeded, count_if(NOT worked) AS failed,
                     count_if(worked IS NULL) AS queued
              FROM (SELECT error IS NULL AS worked FROM $retried UNION ALL SELECT NULL FROM $queue))
        """,
        retried=retry_batches.locate_retries(
            pending, PERSON, read_crawl(spark, sf_dir)
        ),
        queue=read_table(spark, sf_dir, "retry_persons"),
    )


def retry_drain_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Retry the queued persons on a copy of the stored warehouse; return each row's outcome."""
    run = Run(copy_stored_warehouse(spark, sf_dir, output, PERSON))
    result = drain_queue(run, PERSON, read_crawl(spark, sf_dir), batch_size)
    return result.outcomes.selectExpr(
        "id",
        "alliance",
        "link",
        *_outcome_columns(PERSON.silver, "full_name", "gender"),
    )


def small_retry_batch_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Partition a copy of the crawl, then retry the oldest queued persons on it; return each row's outcome.

    The retry reads only the partitions for the batch's links and rewrites only the affected queue files.
    """
    warehouse, store = run_in_parallel(
        spark,
        lambda: copy_stored_warehouse(spark, sf_dir, output, PERSON),
        lambda: copy_crawl(spark, sf_dir, output),
    )
    result = drain_queue(
        Run(warehouse), PERSON, read_crawl(spark, store.folder), batch_size
    )
    output_columns = _outcome_columns(PERSON.silver, "full_name", "gender")
    return result.outcomes.selectExpr("id", "alliance", "link", *output_columns)


def weapons_retry_drain_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Retry the queued weapons on a copy of the stored warehouse; return each row's outcome."""
    run = Run(copy_stored_warehouse(spark, sf_dir, output, WEAPON))
    result = drain_queue(run, WEAPON, read_crawl(spark, sf_dir), batch_size)
    output_columns = _outcome_columns(
        WEAPON.silver, "full_name", "weapon_type", "caliber"
    )
    return result.outcomes.selectExpr("id", "alliance", "link", *output_columns)


def countries_retry_drain_job(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Retry the queued countries on copies of the warehouse and the page store; return each row's outcome."""
    run = Run(copy_stored_warehouse(spark, sf_dir, output, COUNTRY))
    crawl = read_crawl(spark, sf_dir)
    store = PageStore.open(output_path(spark, output, "page_store"), crawl.pages)
    result = drain_queue(run, COUNTRY, crawl, batch_size, store=store)
    column_exprs = {"source": "IF(fetches, 'fetch', 'store')", **COUNTRY.silver}
    output_columns = _outcome_columns(
        column_exprs, "source", "full_name", "total_deaths", "population"
    )
    return result.outcomes.selectExpr("id", "section", "link", *output_columns)


def retry_stranded_persons(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Requeue stranded raw persons (neither in bronze nor queued) into a copy of the stored queue."""
    stored = read_tables(
        spark, sf_dir, "alliances", "raw_persons", "bronze_persons", "retry_persons"
    )
    requeued = requeue_stranded(Run(create_warehouse(spark, output, stored)), PERSON)
    return requeued.selectExpr(
        "raw_id", "alliance", "country_id", "country_name", "person_name", "person_link"
    )


def _outcome_columns(values: Mapping[str, str], *columns: str) -> list[str]:
    """Build expressions for a success flag, the given ``columns`` on success, and retry state on failure."""
    return [
        "error IS NULL AS succeeded",
        *(f"IF(error IS NULL, {values[name]}, NULL) AS {name}" for name in columns),
        "IF(error IS NULL, NULL, retry_count + 1) AS retry_count",
        "error AS last_error",
    ]


def _read_pending_batch(spark: SparkSession, folder: str, batch_size: int) -> DataFrame:
    stored = read_tables(spark, folder, "retry_persons", "raw_persons", "alliances")
    return retry_batches.get_pending_batch(*stored.values(), batch_size)
