"""Validate unique and foreign key constraints, and delete rows while preserving referential integrity.

Parquet enforces no constraints, so they are defined here and applied as joins. ``tables`` maps table
names to DataFrames; a missing table is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.entities import Entity, parse_table_name
from pagestrata.operators.joins import lookup_join
from pagestrata.schemas import NULLABLE_EXCEPTIONS, TRACKED_TABLES, id_column
from pagestrata.scratch import materialize
from pagestrata.sqltext import quote, sql, union_all, with_columns

Tables = Mapping[str, DataFrame]

# These foreign keys behave as ON DELETE CASCADE; all others as ON DELETE SET NULL.
LINEAGE_COLUMNS = ("raw_id", "bronze_id")


class UniqueKey(NamedTuple):
    """A unique constraint on an id, a name and a link, limited to the rows where ``applies`` is true."""

    rule: str
    number: str
    name: str = "''"
    link: str = "''"
    applies: str = "true"
    #: If true, deduplication removes violating rows; otherwise validation only reports them.
    enforced: bool = True


def get_foreign_keys(table: str) -> dict[str, str]:
    """Map each of a table's foreign key columns to the table it references."""
    if table == "alliances":
        return {}
    _, entity = parse_table_name(table)
    targets = {
        "id_alliance": "alliances",
        "country_id": "raw_countries",
        "raw_id": entity.table("raw"),
        "bronze_id": entity.table("bronze"),
    }
    return {
        column: target
        for column, target in targets.items()
        if column in TRACKED_TABLES[table]
    }


def get_unique_keys(table: str) -> list[UniqueKey]:
    """Return a table's unique keys, in the order in which deduplication applies them."""
    if table == "alliances":
        return []
    stage, entity = parse_table_name(table)
    link = entity.link_column
    natural_key = UniqueKey(
        "duplicate_key", "id_alliance", "country_name", f"coalesce({link}, '')"
    )
    alliance_exprs = ("id_alliance", "''") if entity.is_child else ("0L", "section")
    queue_key = UniqueKey(
        "duplicate_key",
        *alliance_exprs,
        link,
        f"isnotnull(concat({', '.join(entity.queue_key)}))",
    )
    raw_id_key, bronze_id_key = (
        UniqueKey(f"duplicate_{column}", column, applies=f"{column} IS NOT NULL")
        for column in LINEAGE_COLUMNS
    )
    unenforced_raw_id_key = raw_id_key._replace(enforced=False)
    return {
        "raw": [natural_key],
        "bronze": [raw_id_key],
        "silver": [bronze_id_key, natural_key, unenforced_raw_id_key],
        "retry": [queue_key, unenforced_raw_id_key],
    }[stage]


def find_duplicates(table: str, rows: DataFrame) -> DataFrame:
    """Return the ``id`` of each row that duplicates an older row's key, with the older id as ``kept_id``."""

    def find_duplicates_by_key(key: UniqueKey, df: DataFrame) -> DataFrame:
        return _find_duplicate_keys(_unpivot_unique_keys(table, df, [key])).selectExpr(
            "id", "kept_id"
        )

    first_key, *other_keys = (key for key in get_unique_keys(table) if key.enforced)
    duplicates = find_duplicates_by_key(first_key, rows)
    for key in other_keys:
        duplicates = materialize(duplicates)
        duplicates = duplicates.unionByName(
            find_duplicates_by_key(key, without(rows, duplicates))
        )
    return duplicates


def find_orphans(tables: Tables, entity: Entity) -> dict[str, DataFrame]:
    """Return the ``id`` and ``reason`` of bronze and silver rows with a null or dangling lineage reference."""
    raw, bronze, silver = (entity.table(layer) for layer in ("raw", "bronze", "silver"))
    remaining, orphans = dict(tables), {}
    if bronze in tables:
        unresolved = _find_unresolved_references(
            tables[bronze], "raw_id", tables.get(raw)
        )
        orphans[bronze] = materialize(unresolved.selectExpr("id", "'no_raw' AS reason"))
        remaining[bronze] = without(tables[bronze], orphans[bronze])
    if silver in tables:
        # If both reasons apply, min() picks 'no_bronze' because it sorts first.
        unresolved = sql(
            """SELECT id, min(reason) AS reason
               FROM (SELECT id, 'no_bronze' AS reason FROM $no_bronze
                     UNION ALL SELECT id, 'no_raw' FROM $no_raw)
               GROUP BY id""",
            no_bronze=_find_unresolved_references(
                tables[silver], "bronze_id", remaining.get(bronze)
            ),
            no_raw=_find_unresolved_references(
                tables[silver], "raw_id", tables.get(raw)
            ),
        )
        orphans[silver] = materialize(unresolved)
    return orphans


def violations(tables: Tables) -> DataFrame:
    """Return one row per ``table_name``, ``id`` and violated ``rule``; empty if all constraints hold.

    The unique keys of all tables are checked in one aggregation, and foreign keys in one join per target.
    """
    tables_to_check = {
        table: tables[table]
        for table in TRACKED_TABLES
        if table in tables and get_foreign_keys(table)
    }
    if not tables_to_check:
        raise ValueError("there is no layer or queue table to check")
    key_rows = union_all(
        _unpivot_unique_keys(table, rows, get_unique_keys(table))
        for table, rows in tables_to_check.items()
    )
    violation_dfs = [_find_duplicate_keys(key_rows).select("table_name", "id", "rule")]
    references_by_fk: dict[tuple[str, str], list[DataFrame]] = {}
    for table, rows in tables_to_check.items():
        for column, target in get_foreign_keys(table).items():
            references = rows.selectExpr(f"{quote(table)} AS table_name", "id", column)
            if column not in LINEAGE_COLUMNS or parse_table_name(table)[0] == "retry":
                references = references.filter(f"{column} IS NOT NULL")
            references_by_fk.setdefault((column, target), []).append(references)
    for (column, target), reference_dfs in references_by_fk.items():
        rule = f"IF({column} IS NULL, 'missing_{column}', 'dangling_{column}') AS rule"
        unresolved = _find_unresolved_references(
            union_all(reference_dfs), column, tables.get(target), id_column(target)
        )
        violation_dfs.append(unresolved.selectExpr("table_name", "id", rule))
    for table, column in NULLABLE_EXCEPTIONS:
        if table in tables_to_check:
            null_rows = tables_to_check[table].filter(f"{column} IS NULL")
            violation_dfs.append(
                null_rows.selectExpr(
                    f"{quote(table)} AS table_name", "id", f"'missing_{column}' AS rule"
                )
            )
    return union_all(violation_dfs)


def plan_cascade_delete(
    tables: Tables, select_deletions: Callable[[str, DataFrame], DataFrame | None]
) -> dict[str, DataFrame]:
    """Return the ``id`` of the rows to delete from each table: the selected rows and all their descendants.

    ``select_deletions`` is called with each table's name and rows, excluding descendants of rows selected
    earlier, and returns the rows to delete, or None.
    """
    deleted_ids: dict[str, DataFrame] = {}
    for table in (name for name in TRACKED_TABLES if name in tables):
        rows, deletion_dfs = tables[table], []
        for column, target in get_foreign_keys(table).items():
            if column in LINEAGE_COLUMNS and target in deleted_ids:
                deleted_parents = deleted_ids[target].selectExpr(f"id AS {column}")
                deletion_dfs.append(
                    lookup_join(rows, deleted_parents, [column], "semi")
                )
                rows = lookup_join(rows, deleted_parents, [column], "anti")
        if (selected := select_deletions(table, rows)) is not None:
            deletion_dfs.append(selected)
        if deletion_dfs:
            ids = (df.selectExpr(f"{id_column(table)} AS id") for df in deletion_dfs)
            deleted_ids[table] = materialize(union_all(ids))
    return deleted_ids


def apply_deletions(tables: Tables, deleted_ids: Tables) -> dict[str, DataFrame]:
    """Return the tables with the deleted rows removed and foreign keys to them set to null.

    Adds a ``changed`` flag for rows that had a foreign key nulled. Existing dangling references are left as is.
    """
    result = {}
    for table, rows in tables.items():
        if table in deleted_ids:
            rows = without(rows, deleted_ids[table], id_column(table))
        rows = with_columns(rows, changed="false")
        for column, target in get_foreign_keys(table).items():
            if column not in LINEAGE_COLUMNS and target in deleted_ids:
                deleted_parents = deleted_ids[target].selectExpr(
                    f"id AS {column}", "true AS gone"
                )
                updates = {
                    column: f"IF(gone, NULL, {column})",
                    "changed": "coalesce(gone, changed)",
                }
                rows = with_columns(
                    lookup_join(rows, deleted_parents, [column]), **updates
                ).drop("gone")
        result[table] = rows
    return result


def without(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Anti join: drop the ``rows`` whose ``column`` matches an ``id`` in ``ids``."""
    return rows.join(ids.selectExpr(f"id AS {column}"), column, "left_anti")


def _find_unresolved_references(
    rows: DataFrame, column: str, target: DataFrame | None, target_id: str = "id"
) -> DataFrame:
    if target is None:
        return rows
    return lookup_join(
        rows, target.selectExpr(f"{target_id} AS {column}"), [column], "anti"
    )


def _unpivot_unique_keys(
    table: str, rows: DataFrame, keys: list[UniqueKey]
) -> DataFrame:
    values = ", ".join(
        f"{quote(key.rule)}, {key.number}, {key.name}, {key.link}, {key.applies}"
        for key in keys
    )
    return rows.selectExpr(
        f"{quote(table)} AS table_name",
        "id",
        f"stack({len(keys)}, {values}) AS (rule, number, name, link, applies)",
    ).filter("applies")


def _find_duplicate_keys(key_rows: DataFrame) -> DataFrame:
    key_columns = ["number", "link", "name", "table_name", "rule"]
    duplicate_groups = sql(
        f"SELECT {', '.join(key_columns)}, min(id) AS kept_id FROM $keyed GROUP BY ALL HAVING count(*) > 1",
        keyed=key_rows,
    )
    return lookup_join(
        key_rows, duplicate_groups, key_columns, "inner", nulls_match=True
    ).filter("id != kept_id")
