"""Vectorised tokenisation and word hashing for batches of texts, avoiding a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagestrata.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
)
from pagestrata.sqltext import quote

_OUTSIDE, _JOINS, _ALONE = range(3)
# Unicode blocks for kana and ideographs. These scripts do not use spaces, so each character counts as a word.
_CJK_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)


def _build_alphabet_table(is_word_char: Callable[[str], bool]) -> np.ndarray:
    """Build a character class lookup table. Higher code points are clipped to the last entry, an ideograph."""
    char_classes = np.array(
        [is_word_char(chr(code_point)) for code_point in range(0x20001)], np.uint8
    )
    for first, last in _CJK_RANGES:
        char_classes[first : last + 1] *= _ALONE
    return char_classes


ALPHANUMERIC = _build_alphabet_table(
    lambda char: unicodedata.category(char)[0] in "LMN"
)
NON_WHITESPACE = _build_alphabet_table(lambda char: not char.isspace())

# Regexes as SQL literals, matching a run of ALPHANUMERIC, a word separator and a single CJK character.
WORD_PATTERN = quote(r"[\p{L}\p{M}\p{N}]+")
WORD_SEPARATOR_PATTERN = quote(r"[^\p{L}\p{M}\p{N}]+")
CJK_CHAR_PATTERN = quote(
    "["
    + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _CJK_RANGES)
    + "]"
)

_WINDOW_SIZE = 1 << 16


class HashedWords(NamedTuple):
    """Word hashes in text order, prefix hashes keyed by prefix length, and the word count of each text."""

    hashes: np.ndarray
    stems: dict[int, np.ndarray]
    counts: np.ndarray


def hash_words(
    texts: pa.Array, alphabet: np.ndarray = ALPHANUMERIC, stems: Sequence[int] = ()
) -> HashedWords:
    """Hash each lowercased run of ``alphabet`` characters, and its prefix for each length in ``stems``.

    Each ideograph or kana is a separate word. Any other run is a single word, regardless of length.
    """
    lowered = pc.utf8_lower(texts).to_pylist()
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in lowered], np.int64)
    )
    joined = " ".join([*lowered, ""])
    powers = np.cumprod(np.full(min(len(joined), _WINDOW_SIZE), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(powers), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )

    positions = [np.empty(0, np.int64)]
    hash_chunks = {
        length: [np.empty(0, np.uint64)] for length in (_WINDOW_SIZE, *stems)
    }
    offset = 0
    while offset < len(joined):
        code_points = _read_code_point_window(joined, offset)
        (starts, ends), consumed, tail_hash = (
            _find_word_boundaries(alphabet.take(code_points, mode="clip")),
            len(code_points),
            0,
        )
        if len(starts) and ends[-1] == consumed and starts[-1] > 0:
            starts, ends, consumed = starts[:-1], ends[:-1], int(starts[-1])
        elif len(starts) and ends[-1] == consumed:
            consumed, tail_hash = _hash_word_tail(joined, offset, alphabet, powers)
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
        start_sums = prefix_sums[starts]
        scale = inverse_powers[starts]
        for length, chunks in hash_chunks.items():
            raw_hashes = (
                prefix_sums[np.minimum(ends, starts + length)] - start_sums
            ) * scale
            chunks.append(
                mix64(
                    raw_hashes + np.uint64(tail_hash)
                    if length == _WINDOW_SIZE
                    else raw_hashes
                )
            )
        positions.append(starts + offset)
        offset += consumed

    counts = np.diff(np.searchsorted(np.concatenate(positions), text_starts))
    hashes_by_length = {
        length: np.concatenate(chunks) for length, chunks in hash_chunks.items()
    }
    return HashedWords(hashes_by_length.pop(_WINDOW_SIZE), hashes_by_length, counts)


def _read_code_point_window(text: str, start: int) -> np.ndarray:
    return np.frombuffer(
        text[start : start + _WINDOW_SIZE].encode("utf-32-le"), np.uint32
    )


def _find_word_boundaries(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.diff(char_classes == _JOINS, prepend=False, append=False)
    )
    if len(cjk_positions := np.flatnonzero(char_classes == _ALONE)):
        boundaries = np.sort(
            np.concatenate([boundaries, cjk_positions, cjk_positions + 1])
        )
    return boundaries[::2], boundaries[1::2]


def _hash_word_tail(
    text: str, start: int, alphabet: np.ndarray, powers: np.ndarray
) -> tuple[int, int]:
    """Return the length of the word filling the window at ``start`` and the polynomial hash of its remainder."""
    length = _WINDOW_SIZE
    tail_hash = 0
    run_length = _WINDOW_SIZE
    while run_length == _WINDOW_SIZE:
        code_points = _read_code_point_window(text, start + length)
        run_length = int(
            np.append(alphabet.take(code_points, mode="clip") != _JOINS, True).argmax()
        )
        tail_hash += int(code_points[:run_length] @ powers[:run_length]) * pow(
            int(GOLDEN_RATIO_64), length, 2**64
        )
        length += run_length
    return length, tail_hash % 2**64


def hash_word_windows(
    hashes: np.ndarray, width: int, positions: Sequence[int]
) -> np.ndarray:
    """Hash the words at ``positions`` within each sliding window of ``width`` words.

    The hash is additive: the hashes of disjoint sets of positions sum to the hash of their union.
    """
    multipliers = generate_odd_multipliers(width)
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position in positions:
        window_hashes += (
            hashes[position : position + len(window_hashes)] * multipliers[position]
        )
    return window_hashes
