"""Route each envelope to the warehouse layers, the retry queue or the rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.functions.text import strip_to_empty
from pagestrata.operators.entries import ENTITY_LINK
from pagestrata.schemas import ENTRY_COLUMNS

# Errors are free text, so any occurrence of the status code matches, even inside a URL.
IS_THROTTLED = "contains(error, '429')"
# The natural key of a row in every layer. Null country names compare as equal.
RAW_KEY = ("entity", "alliance", "country_name", "link_key")
# Expressions for the key columns that must be derived from an entry.
RAW_KEY_EXPRS = (
    f"{strip_to_empty('section')} AS alliance",
    f"coalesce({ENTITY_LINK}, '') AS link_key",
)


def route_envelopes(
    envelopes: DataFrame, throttle_condition: str = IS_THROTTLED
) -> DataFrame:
    """Add ``alliance``, ``link_key`` and ``route``.

    The route is 'load' if ``details`` is non-null (even if empty), 'retry' if it is null and
    ``throttle_condition`` is true, and 'reject' otherwise.
    """
    return envelopes.selectExpr(
        "*",
        *RAW_KEY_EXPRS,
        f"""CASE WHEN details IS NOT NULL THEN 'load' WHEN {throttle_condition} THEN 'retry'
                 ELSE 'reject' END AS route""",
    )


def accepted_envelopes(
    envelopes: DataFrame, throttle_condition: str = IS_THROTTLED
) -> DataFrame:
    """Route the envelopes and filter out the rejected ones."""
    return route_envelopes(envelopes, throttle_condition).filter("route != 'reject'")


def rejected_envelopes(routed: DataFrame) -> DataFrame:
    """Return the entry columns and error of each envelope routed to 'reject'."""
    return routed.filter("route = 'reject'").selectExpr(*ENTRY_COLUMNS, "error")
