"""Surrogate key allocation. New ids are unused, increase with arrival order, and may have gaps.

The lowest id takes precedence in lookups, deduplication and the queue, so ids must preserve that
order. Offsetting a batch's sequence numbers past all existing ids does so without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import ColumnRange, extent, with_row_number
from pagestrata.schemas import FOREIGN_KEY_COLUMNS
from pagestrata.scratch import materialize
from pagestrata.sqltext import union_all

# A sparse batch that exceeds both limits is renumbered, to avoid exhausting the id space.
AFFORDABLE_SPAN = 2**32
AFFORDABLE_IDS_PER_ROW = 1024


def max_id_expr(columns: Iterable[str]) -> str:
    """Return SQL for the greatest of a row's ``id`` and foreign key values among ``columns``."""
    return f"greatest(0L, {', '.join(name for name in columns if name in ('id', *FOREIGN_KEY_COLUMNS))})"


def highest_id(tables: Iterable[DataFrame]) -> int:
    """Return the highest id in use, including foreign keys so that a dangling id is never reused."""
    row_max_ids = [
        table.selectExpr(f"{max_id_expr(table.columns)} AS id") for table in tables
    ]
    return (
        union_all(row_max_ids).selectExpr("coalesce(max(id), 0)").first()[0]
        if row_max_ids
        else 0
    )


class IdAllocation(NamedTuple):
    """The ids allocated to a batch. Rows with the same value in the ``order`` column share an id."""

    order: str
    extent: ColumnRange
    #: SQL expression for the id, based on ``order``, or on ``position`` if the batch was renumbered.
    formula: str
    positions: DataFrame | None = None

    @classmethod
    def above(
        cls, max_id: int, rows: DataFrame, order_column: str, order_range: ColumnRange
    ) -> IdAllocation:
        """Allocate ids greater than ``max_id`` for ``rows``, whose ``order_column`` spans ``order_range``."""
        if order_range.span <= max(
            AFFORDABLE_SPAN, AFFORDABLE_IDS_PER_ROW * order_range.size
        ):
            id_expr = f"{order_column} - ({order_range.low}L) + {max_id + 1}L"
            return cls(order_column, order_range._replace(low=max_id + 1), id_expr)
        positions = with_row_number(
            rows.select(order_column).distinct(), [order_column]
        )
        return cls(
            order_column,
            ColumnRange(max_id + 1, order_range.size, order_range.size),
            f"position + {max_id}L",
            positions,
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``id`` to the batch's rows, or to any rows derived from them."""
        if self.positions is None:
            return rows.selectExpr("*", f"{self.formula} AS id")
        numbered = lookup_join(rows, self.positions, [self.order])
        return materialize(
            numbered.selectExpr("* EXCEPT (position)", f"{self.formula} AS id")
        )


def assign_ids(rows: DataFrame, order_column: str, max_id: int) -> DataFrame:
    """Add an ``id`` that increases with ``order_column`` and is greater than ``max_id``."""
    return IdAllocation.above(
        max_id, rows, order_column, extent(rows, order_column)
    ).attach(rows)
