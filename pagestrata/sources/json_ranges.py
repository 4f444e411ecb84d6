"""Split one byte range of a large JSON document at its top two nesting levels, within a single task.

A range alone does not reveal its starting depth or whether it starts inside a string. :func:`summarise_range`
therefore summarises it for both cases, a prefix scan over the summaries resolves the initial parser state, and
:func:`pieces` then splits the range. A *piece* is the text between two adjacent delimiters of the top two
levels. It belongs to the range that contains its opening delimiter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Valid delimiter pairs, as (depth, opening delimiters, closing delimiters, role of the piece between them).
# ``^`` and ``$`` mark the start and end of the file.
_GRAMMAR = (
    (0, "^", "{", "gap"),
    (0, "}", "$", "gap"),
    (1, "{", "}", "gap"),
    (1, "{,", ":", "section"),
    (1, ":", "[{", "gap"),
    (1, ":", ",}", "value"),
    (1, "]}", ",}", "gap"),
    (2, "[,", ",]", "item"),
    (2, "[", "]", "item or gap"),
    (2, "{", "}", "gap"),
    (2, "{,", ":", "key"),
    (2, ":", ",}", "value"),
)
_ROLES = {
    (depth, ord(opener), ord(closer)): role
    for depth, openers, closers, role in _GRAMMAR
    for opener in openers
    for closer in closers
}
_QUOTE, _BACKSLASH, _COMMA = b'"\\,'
_IS_MARK = np.isin(np.arange(256), list(b'"\\,:[]{}'))
_DEPTH_CHANGE = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)
_LOOK_AHEAD_BYTES = 1 << 16


class ParserState(NamedTuple):
    """Parser state at a byte offset: whether it is inside a string, and its nesting depth."""

    quoted: bool
    depth: int


def summarise_range(file: pa.NativeFile, start: int, stop: int) -> dict[str, int]:
    """Return the range's ``quotes`` count and its depth change if it starts ``outside`` or ``inside`` a string."""
    _, symbols, quote_parity = _find_structural_chars(_read(file, start, stop))
    deltas = _DEPTH_CHANGE[symbols]
    quote_count = np.count_nonzero(symbols == _QUOTE)
    return {
        "quotes": int(quote_count),
        "outside": int(deltas[~quote_parity].sum()),
        "inside": int(deltas[quote_parity].sum()),
    }


def pieces(
    file: pa.NativeFile, start: int, stop: int, state: ParserState
) -> dict[str, pa.Array]:
    """Return the range's pieces in order, as Arrow columns. Reads past the range to complete the last piece.

    ``role`` is null for pieces that violate the grammar. ``sections`` is the running count of section keys in
    the range, ``key`` is the latest section key, and ``items`` counts the list items since that key. ``commas``
    is a checksum that sums to zero over a file if and only if every comma after an item precedes another item.
    """
    chunks = [b"^" * (start == 0), _read(file, start, stop)]
    offsets, depths, state = _find_outer_delimiters(chunks[1], state)
    if start == 0:
        offsets, depths = np.append(0, offsets + 1), np.append(0, depths)
    if len(offsets):
        chunks += _read_until_delimiter(file, stop, state)
    data = np.frombuffer(b"".join(chunks), np.uint8)
    ends = np.append(offsets, len(data) - 1)[1:]
    role_keys = zip(
        depths.tolist(), data[offsets].tolist(), data[ends].tolist(), strict=True
    )
    roles = np.array([_ROLES.get(role_key) for role_key in role_keys], object)
    texts = pa.array(
        [data[a + 1 : b].tobytes() for a, b in zip(offsets, ends, strict=True)],
        pa.binary(),
    )

    is_section = roles == "section"
    is_item = (roles == "item") | (roles == "item or gap")
    last_section = np.maximum.accumulate(
        np.where(is_section, np.arange(len(roles)), -1)
    )
    item_counts = np.cumsum(is_item)
    base_offset = _find_safe_boundary(file, start) - len(chunks[0])
    comma_checksum = (data[ends] == _COMMA) * (ends + base_offset) - (
        data[offsets] == _COMMA
    ) * (offsets + base_offset)
    return {
        "place": pa.array(offsets + base_offset),
        "role": pa.array(roles, pa.string()),
        "text": texts,
        "sections": pa.array(np.cumsum(is_section)),
        "key": texts.take(pa.array(last_section, mask=last_section < 0)),
        "items": pa.array(
            item_counts - np.where(last_section < 0, 0, item_counts[last_section])
        ),
        "commas": pa.array(comma_checksum * is_item),
    }


def _find_safe_boundary(file: pa.NativeFile, place: int) -> int:
    """Return the first offset at or after ``place`` not preceded by a backslash, to avoid splitting an escape."""
    while 0 < place < file.size() and file.read_at(1, place - 1) == b"\\":
        lookahead = file.read_at(_LOOK_AHEAD_BYTES, place - 1)
        place += len(lookahead) - len(lookahead.lstrip(b"\\"))
    return min(place, file.size())


def _read(file: pa.NativeFile, start: int, stop: int) -> bytes:
    start = _find_safe_boundary(file, start)
    return file.read_at(_find_safe_boundary(file, stop) - start, start)


def _find_structural_chars(chunk: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, byte values and running quote parity of the unescaped quotes and delimiters."""
    data = np.frombuffer(chunk, np.uint8)
    is_structural = _IS_MARK[data]
    backslashes = np.flatnonzero(data == _BACKSLASH)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    escaped = backslashes[(backslashes - run_starts) % 2 == 0] + 1
    is_structural[backslashes] = is_structural[escaped[escaped < len(data)]] = False
    offsets = np.flatnonzero(is_structural)
    return offsets, data[offsets], np.logical_xor.accumulate(data[offsets] == _QUOTE)


def _find_outer_delimiters(
    chunk: bytes, state: ParserState
) -> tuple[np.ndarray, np.ndarray, ParserState]:
    """Return the offsets of the outer delimiters, the depth after each, and the parser state after the chunk."""
    offsets, symbols, quote_parity = _find_structural_chars(chunk)
    is_unquoted = (quote_parity == state.quoted) & (symbols != _QUOTE)
    deltas = _DEPTH_CHANGE[symbols[is_unquoted]]
    depths = state.depth + np.cumsum(deltas)
    is_outer = np.maximum(depths, depths - deltas) <= 2
    end_state = ParserState(
        state.quoted != quote_parity[-1:].any(), state.depth + int(deltas.sum())
    )
    return offsets[is_unquoted][is_outer], depths[is_outer], end_state


def _read_until_delimiter(
    file: pa.NativeFile, start: int, state: ParserState
) -> list[bytes]:
    chunks = []
    for chunk_start in range(start, file.size(), _LOOK_AHEAD_BYTES):
        chunk = _read(file, chunk_start, chunk_start + _LOOK_AHEAD_BYTES)
        offsets, _, state = _find_outer_delimiters(chunk, state)
        if len(offsets):
            return [*chunks, chunk[: offsets[0] + 1]]
        chunks.append(chunk)
    return [*chunks, b"$"]
