"""Append unvalidated rows under key constraints, and import legacy tables into a warehouse that enforces them."""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from pagestrata.operators.admission import validate_constraints, raise_on_violations
from pagestrata.operators.integrity import Tables, get_foreign_keys
from pagestrata.operators.joins import lookup_join, bitmap_prefilter
from pagestrata.plans.runs import Run, logged_run
from pagestrata.schemas import TRACKED_TABLES, id_column
from pagestrata.session import map_in_parallel
from pagestrata.sources.warehouse import Warehouse, conform_to_schema
from pagestrata.sqltext import quote, union_all

_JSON_TIMESTAMP_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', 'timeZone', 'UTC')"
)


def append_with_constraints(
    run: Run, table: str, df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Append the rows that satisfy the key constraints. Returns every row's ``table_name``, ``id`` and ``reason``.

    Invalid rows are deduplicated and written in full to ``refused_rows`` instead of the table. With ``strict``,
    any violation raises :class:`..operators.admission.ConstraintViolationError` and no row is appended.
    """
    warehouse = run.warehouse
    stored_tables = {
        name: warehouse.read(name)
        for name in (table, *get_foreign_keys(table).values())
    }
    validated = validate_constraints(table, conform_to_schema(df, table), stored_tables)
    rejected = _to_json_records(table, validated.filter("reason IS NOT NULL"), "reason")
    # Skip resubmitted rows, which are already in the table or in refused_rows.
    for existing in (
        _to_json_records(table, stored_tables[table]),
        warehouse.read("refused_rows"),
    ):
        rejected = lookup_join(
            rejected,
            bitmap_prefilter(existing, rejected, "id"),
            ["record", "table_name"],
            "anti",
        )
    warehouse.append("refused_rows", run.stamp(rejected.distinct()))
    if strict:
        raise_on_violations(table, validated)
    run.publish(
        run.prepare_insert(table, validated.filter("reason IS NULL")), audited=True
    )
    return _to_json_records(table, validated, "reason").drop("record")


def import_with_constraints(
    spark: SparkSession, tables: Tables, root: str
) -> DataFrame:
    """Import tables, without repairing them, into the key-enforcing warehouse at ``root``; create it if needed.

    A new warehouse is seeded with the alliances. The other tables load in foreign key order, so references to a
    rejected row are dangling. Returns the combined results of :func:`append_with_constraints`. The import is
    idempotent, and rerunning it completes an interrupted one.
    """
    if not Warehouse.exists(spark, root):
        Warehouse.build(
            spark,
            root,
            {name: df for name, df in tables.items() if name == "alliances"},
        )
    warehouse = Warehouse.open(spark, root)
    warehouse.enforce_keys()
    to_import = (TRACKED_TABLES.keys() & tables.keys()) - {"alliances"}
    sorter = TopologicalSorter(
        {
            name: to_import.intersection(get_foreign_keys(name).values())
            for name in to_import
        }
    )
    sorter.prepare()
    results = {}
    with logged_run(warehouse, "import") as run:
        while ready := sorter.get_ready():
            results |= map_in_parallel(
                spark,
                lambda name: append_with_constraints(run, name, tables[name]),
                ready,
            )
            sorter.done(*ready)
    return union_all(results.values())


def _to_json_records(table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    columns = ", ".join(name for name in TRACKED_TABLES[table] if name in df.columns)
    record_expr = f"to_json(struct({columns}), {_JSON_TIMESTAMP_OPTIONS}) AS record"
    return df.selectExpr(
        f"{quote(table)} AS table_name",
        f"{id_column(table)} AS id",
        record_expr,
        *extra_columns,
    )
