"""Validation of incoming rows against a table's not-null, unique and foreign key constraints.

The result is equivalent to inserting the rows one by one, in id order, into a database with these constraints.
Each row is checked against stored rows and previously accepted rows. Rejected rows do not reserve their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from pagestrata.operators import claims
from pagestrata.operators.integrity import (
    Tables,
    UniqueKey,
    get_foreign_keys,
    get_unique_keys,
)
from pagestrata.operators.joins import (
    anti_join_ids,
    lookup_join,
    bloom_prefilter,
    bitmap_prefilter,
)
from pagestrata.operators.ordering import with_row_number
from pagestrata.schemas import FOREIGN_KEY_COLUMNS, id_column
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import quote, quote_all, sql, union_all

# Listed in priority order: only the first applicable reason is reported.
REJECTION_REASONS = (
    "missing_id",
    "missing_alliance_name",
    "missing_payload",
    "duplicate_id",
    "duplicate_key",
    "duplicate_raw_id",
    "duplicate_bronze_id",
    *(f"dangling_{column}" for column in FOREIGN_KEY_COLUMNS),
)


class ConstraintViolationError(ValueError):
    """Raised when an entire write is rejected. ``reasons`` maps each rejection reason to its row count."""

    def __init__(self, table: str, reasons: dict[str, int]):
        super().__init__(
            f"nothing was written to {table}, because rows were refused: {reasons}"
        )
        self.reasons = reasons


def validate_constraints(table: str, df: DataFrame, stored_tables: Tables) -> DataFrame:
    """Add a rejection ``reason`` to rows in the table's schema. It is null for valid rows.

    ``stored_tables`` holds the target table and the tables it references. They are scanned only for the batch's
    keys, and none of their other data is shuffled. Rows that share an id are ordered deterministically.
    """
    id_col = id_column(table)
    batch_df = with_row_number(
        df.selectExpr("*", "xxhash64(*) AS digest"), [id_col, "digest"]
    ).drop("digest")
    batch_keys_df = _unique_key_claims(table, batch_df, "position")
    stored_keys_df = bloom_prefilter(
        _unique_key_claims(table, stored_tables[table], id_col), batch_keys_df, ["key"]
    ).selectExpr("key", "true")
    duplicate_keys_df = sql(
        "SELECT key, bool_or(is_stored) AS is_stored FROM $keys GROUP BY key HAVING count(*) > 1",
        keys=batch_keys_df.selectExpr("key", "false AS is_stored").union(
            stored_keys_df
        ),
    )
    # Materialize the few duplicate keys so Spark sees their true size. Otherwise it may broadcast all batch keys.
    violations = [
        *_find_null_and_fk_violations(table, batch_df, stored_tables),
        lookup_join(batch_keys_df, materialize(duplicate_keys_df), ["key"], "inner"),
    ]
    violations, metrics = materialize_with_metrics(
        union_all(
            part.toDF("id", "reason", "key", "is_certain") for part in violations
        ),
        open="count_if(NOT is_certain)",
    )
    rejected_df = violations.filter("is_certain")
    if metrics["open"]:
        rejected_df = rejected_df.union(
            _find_batch_key_conflicts(violations.filter("NOT is_certain"), rejected_df)
        )
    reasons_df = sql(
        f"""SELECT id AS position,
                   min_by(reason, array_position(array({quote_all(REJECTION_REASONS)}), reason)) AS reason
            FROM $refusals GROUP BY id""",
        refusals=rejected_df,
    )
    return lookup_join(batch_df, materialize(reasons_df), ["position"]).drop("position")


def raise_on_violations(table: str, validated_df: DataFrame) -> None:
    """Raise :class:`ConstraintViolationError` if :func:`validate_constraints` rejected any row."""
    if reasons := dict(
        validated_df.filter("reason IS NOT NULL").groupBy("reason").count().collect()
    ):
        raise ConstraintViolationError(table, reasons)


def _unique_key_claims(table: str, df: DataFrame, order_col: str) -> DataFrame:
    """Explode each row into its unique ``key`` values, each with the ``reason`` to report on a conflict."""
    keys = get_unique_keys(table) or [UniqueKey("duplicate_key", "0L", "alliance_name")]
    keys = [UniqueKey("duplicate_id", id_column(table)), *keys]
    key_structs = ", ".join(
        f"""named_struct('reason', {quote(key.rule)}, 'key',
            IF({key.applies}, to_json(array('{i}', string({key.number}), {key.name}, {key.link})), NULL))"""
        for i, key in enumerate(keys)
    )
    # Spark propagates empty relations through explode, so no Bloom filter is built for an empty table.
    exploded_df = df.selectExpr(
        f"{order_col} AS id", f"explode(array({key_structs})) AS claim"
    )
    return exploded_df.select("id", "claim.*").filter("key IS NOT NULL")


def _find_null_and_fk_violations(
    table: str, batch_df: DataFrame, stored_tables: Tables
) -> Iterator[DataFrame]:
    """Yield a DataFrame of violations for each not-null and foreign key constraint."""

    def to_violations(df: DataFrame, reason: str) -> DataFrame:
        return df.selectExpr("position", quote(reason), "string(NULL)", "true")

    yield to_violations(batch_df.filter(f"{id_column(table)} IS NULL"), "missing_id")
    for column in {"alliance_name", "payload"}.intersection(batch_df.columns):
        yield to_violations(batch_df.filter(f"{column} IS NULL"), f"missing_{column}")
    for column, parent_table in get_foreign_keys(table).items():
        child_df = batch_df.select("position", column).filter(f"{column} IS NOT NULL")
        parent_ids_df = bitmap_prefilter(
            stored_tables[parent_table].selectExpr(
                f"{id_column(parent_table)} AS {column}"
            ),
            child_df,
            column,
        )
        yield to_violations(
            anti_join_ids(child_df, parent_ids_df, column), f"dangling_{column}"
        )


def _find_batch_key_conflicts(
    conflicts_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return violations for keys already held by an earlier accepted row in the same batch."""
    candidates_df = lookup_join(
        conflicts_df, rejected_df.select("id").distinct(), ["id"], "anti"
    )
    key_owners_df = lookup_join(
        conflicts_df, claims.resolve_key_conflicts(candidates_df), ["id"], "semi"
    ).selectExpr("key", "id AS holder")
    return (
        lookup_join(conflicts_df, key_owners_df, ["key"], "inner")
        .filter("holder < id")
        .drop("holder")
    )
