"""Suffix sorting with hash-based comparisons.

Two suffixes are assumed to share a prefix if its polynomial hashes match, so a binary search over prefix
lengths finds their longest common prefix (LCP), and the next byte determines their order. A mergesort built
on this takes a logarithmic number of steps per comparison. The result is verified against the raw bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np

from pagestrata.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_HASH_MODULUS = 2**31 - 1
_INITIAL_HASH_BASE = 1_000_003


def sort_suffixes(
    suffixes: np.ndarray, group_sizes: np.ndarray, bases: Iterable[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of each group of consecutive rows in a byte matrix.

    The LCP array holds the common prefix length of each sorted suffix and its predecessor, or -1 for the
    first suffix of a group. If a hash collision breaks the order, the sort is retried with the next base.
    """
    is_group_start = concat_ranges(0, group_sizes) == 0
    for base in itertools.chain(bases, itertools.count(_INITIAL_HASH_BASE, 2)):
        order = _mergesort(_PrefixHashes(suffixes, base), group_sizes)
        lcp, in_order = _compare_adjacent_rows(suffixes[order])
        if (in_order | is_group_start).all():
            return order, np.where(is_group_start, -1, lcp)
    raise AssertionError("the bases never run out")


class _PrefixHashes:
    """Precomputed polynomial hashes of every prefix of every suffix."""

    def __init__(self, suffixes: np.ndarray, base: int):
        self._width = suffixes.shape[1]
        self._bytes = suffixes.ravel()
        hashes = suffixes * np.array(
            [pow(base, position + 1, _HASH_MODULUS) for position in range(self._width)],
            np.uint32,
        )
        self._hashes = np.cumsum(hashes, axis=1, dtype=np.uint32, out=hashes).ravel()

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before the corresponding ``right`` suffix."""
        last_column = self._width - 1
        left = left * self._width
        right = right * self._width
        is_less = self._hashes[left + last_column] != self._hashes[right + last_column]
        unequal_indices = np.flatnonzero(is_less)
        left = left[unequal_indices]
        right = right[unequal_indices]
        lcp = np.zeros(len(unequal_indices), np.int64)
        for bit in reversed(range(last_column.bit_length())):
            probe = np.minimum(lcp + ((1 << bit) - 1), last_column)
            lcp += (self._hashes[left + probe] == self._hashes[right + probe]) * (
                1 << bit
            )
        is_less[unequal_indices] = self._bytes[left + lcp] < self._bytes[right + lcp]
        return is_less


def _mergesort(hashes: _PrefixHashes, group_sizes: np.ndarray) -> np.ndarray:
    """Sort with a bottom-up mergesort. Each pass merges pairs of runs across all groups at once."""
    offsets = lengths_to_offsets(group_sizes)
    order = np.arange(offsets[-1])
    starts = offsets[:-1]
    sizes = group_sizes
    run_length = 1
    while (is_unsorted := sizes > run_length).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        merge_counts = (sizes + run_length - 1) // (2 * run_length)
        midpoints = (
            np.repeat(starts, merge_counts)
            + concat_ranges(0, merge_counts) * 2 * run_length
            + run_length
        )
        ends = np.minimum(
            midpoints + run_length, np.repeat(starts + sizes, merge_counts)
        )
        needs_merge = hashes.less(order[midpoints], order[midpoints - 1])
        _merge_runs(
            hashes, order, midpoints[needs_merge], ends[needs_merge], run_length
        )
        run_length *= 2
    return order


def _merge_runs(
    hashes: _PrefixHashes,
    order: np.ndarray,
    midpoints: np.ndarray,
    ends: np.ndarray,
    run_length: int,
) -> None:
    """Merge each pair of sorted runs ``[midpoint - run_length, midpoint)`` and ``[midpoint, end)`` in place."""
    right = concat_ranges(midpoints, ends - midpoints)
    left = concat_ranges(midpoints - run_length, np.full(len(midpoints), run_length))
    midpoint = midpoints[lengths_to_segment_ids(ends - midpoints)]
    right_suffixes = order[right]
    left_suffixes = order[left]
    # Binary search for the number of left suffixes that sort after each right suffix.
    shifts = np.zeros(len(right), np.int64)
    for bit in reversed(range(run_length.bit_length())):
        probe = np.minimum(shifts + (1 << bit), run_length)
        shifts = np.where(
            hashes.less(right_suffixes, order[midpoint - probe]), probe, shifts
        )
    # Keep the target positions strictly increasing, so no suffix is overwritten even after a hash collision.
    ranks = np.arange(len(right))
    positions = np.maximum.accumulate(right - shifts - ranks) + ranks
    is_free = np.zeros(len(order), bool)
    is_free[left] = is_free[right] = True
    is_free[positions] = False
    order[positions], order[is_free] = right_suffixes, left_suffixes


def _compare_adjacent_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare each row with the previous one bytewise, returning the LCP length and whether they are in order."""
    differs = rows != np.roll(rows, 1, axis=0)
    first_diff = differs.argmax(axis=1)
    row = np.arange(len(rows))
    return (
        np.where(differs[row, first_diff], first_diff, rows.shape[1]),
        rows[row, first_diff] >= rows[row - 1, first_diff],
    )
