"""Build and look after a warehouse of countries, persons and weapons from crawled pages."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pagestrata.entities import COUNTRY, ENTITIES
from pagestrata.functions.urls import SITE_ROOT
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.integrity import violations
from pagestrata.operators.repeats import deduplicate_by_id
from pagestrata.operators.run_events import get_latest_log_rows
from pagestrata.plans import replay as replaying
from pagestrata.plans.enforcement import (
    append_with_constraints,
    import_with_constraints,
)
from pagestrata.plans.jobs import (
    JobOptions,
    load_entities_in_order,
    run_jobs,
    run_offline,
)
from pagestrata.plans.key_tables import KeyTable
from pagestrata.plans.page_store import merge_fetches
from pagestrata.plans.recovery import recover_countries
from pagestrata.plans.repair import open_repaired, repair_warehouse, report_violations
from pagestrata.plans.retries import drain_queue
from pagestrata.plans.runs import logged_run
from pagestrata.queries.catalog import QUERIES, WRITING_QUERIES
from pagestrata.schemas import ENTRY_COLUMNS, ENVELOPE_COLUMNS, TRACKED_TABLES, to_ddl
from pagestrata.scratch import scratch_space
from pagestrata.session import build_session, map_in_parallel
from pagestrata.sources.document_files import write_documents
from pagestrata.sources.inputs import read_cached_crawl, read_crawl, read_stored_tables
from pagestrata.sources.page_store import PageStore
from pagestrata.sources.warehouse import Warehouse, read_with_schema_evolution
from pagestrata.streaming.crawl import FetchStates, PersonRecords, ThrottleHours
from pagestrata.streaming.envelopes import LayerLoad, RetryQueues
from pagestrata.streaming.parents import LinkedLayerLoad
from pagestrata.streaming.runs import RunLog

ParsedArgs = argparse.Namespace
CommandHandler = Callable[[SparkSession, ParsedArgs], int | None]

_ENTITIES_BY_PLURAL = {entity.plural: entity for entity in ENTITIES}
_STREAM_JOBS = {
    "layers": LayerLoad,
    "linked-layers": LinkedLayerLoad,
    "retry-queues": RetryQueues,
    "person-records": PersonRecords,
    "fetch-states": FetchStates,
    "throttle-hours": ThrottleHours,
    "run-log": RunLog,
}


def run(spark: SparkSession, args: ParsedArgs) -> None:
    """Run the entity jobs, from crawled pages to the silver layer."""
    crawl = read_crawl(spark, args.crawl, args.site_root)
    pages = PageStore.open(args.page_store, crawl.pages) if args.page_store else None
    options = JobOptions(
        args.limit,
        args.replay,
        args.batch_size,
        args.max_attempts,
        args.only_new,
        pages,
    )
    entities = [_ENTITIES_BY_PLURAL[name] for name in args.only]
    countries = None
    if args.listings:
        countries = filter_by_entities(
            spark.read.schema(to_ddl(ENTRY_COLUMNS)).parquet(args.listings), [COUNTRY]
        )
    run_jobs(_open_warehouse(spark, args), crawl, entities, options, countries)


def offline(spark: SparkSession, args: ParsedArgs) -> None:
    """Load the countries from a folder of cached HTML files, and list their persons and weapons."""
    run_offline(
        _open_warehouse(spark, args),
        read_cached_crawl(spark, args.pages, args.site_root),
    )


def retry(spark: SparkSession, args: ParsedArgs) -> None:
    """Retry each queue against the crawler's newest fetches."""
    crawl = read_crawl(spark, args.crawl, args.site_root)
    pages = PageStore.open(args.page_store, crawl.pages) if args.page_store else None
    with logged_run(_open_warehouse(spark, args), "retry") as logged:
        for name in args.only:
            drain_queue(
                logged,
                _ENTITIES_BY_PLURAL[name],
                crawl,
                args.batch_size,
                args.max_attempts,
                pages,
            )


def recover(spark: SparkSession, args: ParsedArgs) -> None:
    """Retry the queued countries, and load the persons and weapons of those that succeed."""
    crawl = read_crawl(spark, args.crawl, args.site_root)
    pages = PageStore.open(args.page_store, crawl.pages)
    recover_countries(
        _open_warehouse(spark, args), crawl, pages, args.batch_size, args.max_attempts
    )


def store(spark: SparkSession, args: ParsedArgs) -> None:
    """Copy a crawl into a partitioned page store, or add its new fetches. It then serves as the crawl."""
    crawl = read_crawl(spark, args.crawl, args.site_root)
    pages = PageStore.open(args.page_store, crawl.pages, args.buckets)
    pages.add_attempts(crawl.attempts)
    if args.merge or args.force:
        merge_fetches(pages, crawl, force=args.force)


def load(spark: SparkSession, args: ParsedArgs) -> None:
    """Load a Parquet table of envelopes: countries, then persons, then weapons."""
    load_entities_in_order(
        _open_warehouse(spark, args),
        spark.read.schema(to_ddl(ENVELOPE_COLUMNS)).parquet(args.envelopes),
    )


def replay(spark: SparkSession, args: ParsedArgs) -> None:
    """Load saved envelope documents, of any size."""
    replaying.replay_files(
        _open_warehouse(spark, args),
        args.documents,
        _ENTITIES_BY_PLURAL.get(args.entity),
    )


def export(spark: SparkSession, args: ParsedArgs) -> None:
    """Save a Parquet table of envelopes as one JSON document per entity."""
    envelopes = spark.read.schema(to_ddl(ENVELOPE_COLUMNS)).parquet(args.envelopes)
    write_documents(deduplicate_by_id(envelopes, "seq"), args.documents)


def restore(spark: SparkSession, args: ParsedArgs) -> None:
    """Load all that the warehouse's own runs and retries saved, as after a reset."""
    replaying.restore(Warehouse.open(spark, args.warehouse))


def enforce(spark: SparkSession, args: ParsedArgs) -> None:
    """Move stored tables into a warehouse that enforces its keys; refused rows go to its refused_rows."""
    import_with_constraints(
        spark, read_stored_tables(spark, args.source), args.warehouse
    )


def append(spark: SparkSession, args: ParsedArgs) -> None:
    """Add Parquet rows to one table, as far as they keep its keys."""
    rows = read_with_schema_evolution(spark, args.table, args.rows)
    with logged_run(Warehouse.open(spark, args.warehouse), "append") as logged:
        append_with_constraints(logged, args.table, rows, strict=args.strict)


def bucket(spark: SparkSession, args: ParsedArgs) -> None:
    """Build or compact the bucketed key tables, with which loads do not shuffle the stored layers."""
    warehouse = Warehouse.open(spark, args.warehouse)
    usual = warehouse.key_buckets() or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    warehouse.bucket_keys(usual if args.buckets is None else args.buckets)
    map_in_parallel(
        spark, lambda entity: KeyTable(warehouse, entity).rebuild(), ENTITIES
    )


def repair(spark: SparkSession, args: ParsedArgs) -> None:
    """Write a repaired copy of stored tables as a new warehouse, and report the rules still broken."""
    report_violations(
        repair_warehouse(spark, read_stored_tables(spark, args.source), args.warehouse)
    )


def check(spark: SparkSession, args: ParsedArgs) -> int:
    """Count the rows that break each rule; exit with 1 if there are any."""
    broken = violations(read_stored_tables(spark, args.warehouse))
    counts = broken.groupBy("table_name", "rule").count().collect()
    for table, rule, count in sorted(counts):
        print(f"{table}: {rule}: {count}")
    return int(bool(counts))


def log(spark: SparkSession, args: ParsedArgs) -> None:
    """Show the newest rows of the run log and of the coverage log."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in ("run_log", "cache_log"):
        get_latest_log_rows(warehouse.read(table), args.limit).show(
            args.limit, truncate=False
        )


def reset(spark: SparkSession, args: ParsedArgs) -> None:
    """Empty every table but the run log."""
    Warehouse.open(spark, args.warehouse).reset()


def obsolete(spark: SparkSession, args: ParsedArgs) -> None:
    """List the files and folders that no table uses any more. Nothing is deleted."""
    for path in Warehouse(spark, args.warehouse).obsolete_paths():
        print(path)


def query(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a ready-made query; write its result as Parquet, or show its first rows."""
    kept = {"output": args.keep} if args.name in WRITING_QUERIES else {}
    result = QUERIES[args.name](spark, args.tables, **kept)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def stream(spark: SparkSession, args: ParsedArgs) -> None:
    """Follow a folder of arriving Parquet files, and keep a streaming job's tables current."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job_type = _STREAM_JOBS[args.job]
    job = job_type(
        spark, args.folder, *([args.site_root] if job_type is PersonRecords else [])
    )
    job.start(args.inbox, args.files_per_batch, **trigger).awaitTermination()


def _open_warehouse(spark: SparkSession, args: ParsedArgs) -> Warehouse:
    if args.repair_from:
        return open_repaired(
            spark, read_stored_tables(spark, args.repair_from), args.warehouse
        )
    return Warehouse.open(spark, args.warehouse)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="pagestrata", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: CommandHandler, *, on_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        if on_warehouse:
            options.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        if command in (run, offline, retry, recover, load, replay):
            options.add_argument(
                "--repair-from", help="first make the warehouse from these old tables"
            )
        options.set_defaults(command=command)
        return options

    jobs = add(run)
    jobs.add_argument(
        "--limit", type=int, help="handle only this many persons and weapons"
    )
    jobs.add_argument(
        "--replay", action="store_true", help="load the saved envelopes, if any"
    )
    jobs.add_argument(
        "--only-new",
        action="store_true",
        help="skip persons and weapons already loaded",
    )
    jobs.add_argument(
        "--listings", help="Parquet country entries to list persons and weapons from"
    )
    retries = add(retry)
    recovery = add(recover)
    storing = add(store, on_warehouse=False)
    for options in (jobs, retries, recovery, storing):
        options.add_argument(
            "--crawl", required=True, help="folder of site_pages and fetch_attempts"
        )
        options.add_argument("--site-root", default=SITE_ROOT)
        needs_store = options in (recovery, storing)
        options.add_argument(
            "--page-store", required=needs_store, help="a store to use and keep current"
        )
    for options in (jobs, retries, recovery):
        options.add_argument(
            "--batch-size", type=int, help="retry only this many rows of a queue"
        )
        options.add_argument(
            "--max-attempts", type=int, help="skip rows that failed this often"
        )
    for options in (jobs, retries):
        options.add_argument(
            "--only",
            nargs="+",
            choices=_ENTITIES_BY_PLURAL,
            default=list(_ENTITIES_BY_PLURAL),
        )
    storing.add_argument(
        "--buckets",
        type=int,
        help="hash buckets of a new store; by default one per 64 MB",
    )
    storing.add_argument(
        "--merge",
        action="store_true",
        help="also add fetched pages, and renew index pages",
    )
    storing.add_argument(
        "--force", action="store_true", help="like --merge, but renew pages of any kind"
    )
    cached = add(offline)
    cached.add_argument("--pages", required=True, help="folder of HTML files")
    cached.add_argument("--site-root", default=SITE_ROOT)
    documents = add(replay)
    exporting = add(export, on_warehouse=False)
    for options in (add(load), exporting):
        options.add_argument(
            "--envelopes", required=True, help="path of the Parquet table"
        )
    for options in (documents, exporting):
        options.add_argument("--documents", required=True, help="folder of JSON files")
    documents.add_argument(
        "--entity",
        choices=_ENTITIES_BY_PLURAL,
        help="of all files; by default their names tell",
    )
    for command in (repair, enforce):
        add(command).add_argument(
            "--source", required=True, help="folder of the stored tables"
        )
    appending = add(append)
    appending.add_argument("--table", required=True, choices=TRACKED_TABLES)
    appending.add_argument("--rows", required=True, help="path of the Parquet rows")
    appending.add_argument(
        "--strict", action="store_true", help="add nothing if any row is refused"
    )
    add(bucket).add_argument(
        "--buckets", type=int, help="by default as before, or one per shuffle partition"
    )
    add(restore)
    add(check)
    add(log).add_argument("--limit", type=int, default=20)
    add(reset)
    add(obsolete)
    ready_made = add(query, on_warehouse=False)
    ready_made.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    ready_made.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    ready_made.add_argument(
        "--output", help="where to write the result; a path that does not exist yet"
    )
    ready_made.add_argument(
        "--keep", help="folder in which to keep the tables and files that it writes"
    )
    streaming = add(stream, on_warehouse=False)
    streaming.add_argument("job", choices=_STREAM_JOBS)
    streaming.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    streaming.add_argument(
        "--folder", required=True, help="folder of the job's tables and progress"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument("--site-root", default=SITE_ROOT)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Its intermediate tables are removed at the end."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_space(spark):
        return args.command(spark, args) or 0
