"""Match a queue slot's stored rows to the envelopes that need one, for slots of any size.

Matching is greedy: in ``id`` order, each row is assigned to the slot's next unmatched envelope unless the
row has expired by then. A row is therefore matched if the number of earlier matched rows is less than its
*reach*, the number of the slot's envelopes that arrive before the row expires.

This looks sequential but can be parallelised. Whether a row is matched depends on a slice of earlier rows
only through the number of matches before that slice, and a lower number never prevents a match. Each row's
reach can thus be rebased to the start of its slice. Adjacent slices are then merged pairwise, rebasing the
later slice each time, until only one remains.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import with_count_below
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import sql

ROWS_PER_SLICE = 1 << 15


def match_in_order(stored_rows: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return the ``id`` of each matched envelope, with the id of its stored row as ``holder_id``.

    Both inputs need ``slot`` and ``id``. A row can only match envelopes whose id is less than its ``until``.
    """
    ranked_envelopes = materialize(
        with_count_below(envelopes, envelopes, ["slot"], "id")
    )
    candidates = with_count_below(
        stored_rows, envelopes.selectExpr("slot", "id AS until"), ["slot"], "until"
    )
    candidates = materialize(
        candidates.selectExpr("slot", "id", "below AS reach").filter("reach > 0")
    )
    sliced = with_count_below(candidates, candidates, ["slot"], "id").selectExpr(
        "slot", "id", "reach", f"below DIV {ROWS_PER_SLICE} AS slice"
    )
    matched, metrics = materialize_with_metrics(
        _compute_reach_per_slice(sliced), last="max(slice)"
    )
    for _ in range((metrics["last"] or 0).bit_length()):
        matched = materialize(_merge_slices_pairwise(matched))
    ranked_rows = with_count_below(matched, matched, ["slot"], "id").selectExpr(
        "slot", "below", "id AS holder_id"
    )
    return ranked_envelopes.join(ranked_rows, ["slot", "below"]).select(
        "id", "holder_id"
    )


def _compute_reach_per_slice(rows: DataFrame) -> DataFrame:
    """Rebase each row's reach to the start of its slice, dropping rows that can never be matched."""

    def rebase_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        prior_reaches = []
        reaches = []
        for reach in table["reach"].to_pylist():
            remaining = reach - len(prior_reaches)
            num_skipped = bisect_left(
                range(len(prior_reaches)),
                remaining,
                key=lambda i: prior_reaches[i] - i - 1,
            )
            reaches.append(remaining + num_skipped)
            if reaches[-1] > 0:
                prior_reaches.insert(num_skipped, reaches[-1])
        return table.set_column(
            table.column_names.index("reach"), "reach", pa.array(reaches)
        )

    return (
        rows.groupBy("slot", "slice")
        .applyInArrow(rebase_slice, rows.schema)
        .filter("reach > 0")
    )


def _merge_slices_pairwise(rows: DataFrame) -> DataFrame:
    """Merge adjacent slices, rebasing the later slice of each pair to the start of the earlier one.

    A later row's reach drops by the number of earlier rows that are matched whenever they could affect it.
    """
    slice_key = ["slot", "slice"]
    earlier, later = (
        rows.filter(f"slice % 2 = {parity}").selectExpr(
            "slot", "id", "reach", "slice DIV 2 AS slice"
        )
        for parity in (0, 1)
    )
    thresholds = with_count_below(earlier, earlier, slice_key, "reach").selectExpr(
        *slice_key, "reach - below - 1 AS left"
    )
    slice_sizes = sql(
        "SELECT slot, slice, count(*) AS size FROM $earlier GROUP BY ALL",
        earlier=earlier,
    )
    later = lookup_join(later, slice_sizes, slice_key).selectExpr(
        "*", "reach - coalesce(size, 0) AS left"
    )
    rebased = with_count_below(later, thresholds, slice_key, "left")
    rebased = rebased.selectExpr("slot", "id", "left + below AS reach", "slice")
    return earlier.union(rebased.filter("reach > 0"))
