"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, a bijection with well-mixed output bits."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom odd multipliers."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start ... start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one row per contiguous segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with one row of raw bytes per contiguous segment of ``values``."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by :func:`to_binary_column` into its flattened values and row lengths."""
    rows = column.to_pylist()
    lengths = (
        np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(rows), dtype), lengths


class KeyIndex:
    """Binary search index over sorted hashes. A bitmap of their low bits filters out most misses first."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._present = np.zeros(1 << max(16, (8 * len(keys)).bit_length()), bool)
        self._present[self._slots(keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the indices of the matches in ``hashes`` and in the keys."""
        candidates = np.flatnonzero(self._present.take(self._slots(hashes)))
        key_indices = np.searchsorted(self._keys, hashes[candidates]).clip(
            max=len(self._keys) - 1
        )
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
