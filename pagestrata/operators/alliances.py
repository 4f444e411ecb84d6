"""The alliance table: the distinct section titles under which countries are listed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagestrata.functions.text import strip_to_empty
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_row_number
from pagestrata.sqltext import quote, sql


def build_new_alliances(mentions: DataFrame, alliances: DataFrame) -> DataFrame:
    """Build a row for each ``alliance`` name not yet in the table, using its lowest ``id`` in ``mentions``."""
    return sql(
        """SELECT * FROM (SELECT min(id) AS id_alliance, alliance AS alliance_name
                          FROM $mentions GROUP BY alliance)
           ANTI JOIN $alliances USING (alliance_name)""",
        mentions=mentions,
        alliances=alliances,
    )


def with_alliance_id(df: DataFrame, alliances: DataFrame) -> DataFrame:
    """Add ``id_alliance`` by looking up each row's ``alliance``; null if the name has no match."""
    return lookup_join(df, _alliance_lookup(alliances), ["alliance"])


def with_alliance_name(df: DataFrame, alliances: DataFrame) -> DataFrame:
    """Add the ``alliance`` name by looking up each row's ``id_alliance``; null if the id has no match.

    Queued countries have no ``id_alliance`` column, so their trimmed ``section`` is used instead.
    """
    if "id_alliance" not in df.columns:
        return df.selectExpr("*", f"{strip_to_empty('section')} AS alliance")
    return lookup_join(df, _alliance_lookup(alliances), ["id_alliance"])


def filter_by_alliance(
    df: DataFrame, alliances: DataFrame, alliance_name: str
) -> DataFrame:
    """Keep the rows that reference the alliance with this exact name."""
    return lookup_join(
        df,
        alliances.filter(f"alliance_name = {quote(alliance_name)}"),
        ["id_alliance"],
        "semi",
    )


def list_alliances(alliances: DataFrame) -> DataFrame:
    """Return all alliances with a ``position`` row number, ordered by name."""
    return with_row_number(alliances, ["alliance_name"])


def list_members(
    df: DataFrame, alliances: DataFrame, alliance_name: str, order_by: Sequence[str]
) -> DataFrame:
    """Return a layer's rows for one alliance with a ``position`` row number, ordered by ``order_by``."""
    return with_row_number(filter_by_alliance(df, alliances, alliance_name), order_by)


def _alliance_lookup(alliances: DataFrame) -> DataFrame:
    return alliances.selectExpr("id_alliance", "alliance_name AS alliance")
