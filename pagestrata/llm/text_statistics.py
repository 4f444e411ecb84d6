"""Language-agnostic text quality features: character, word and line statistics, and repetition ratios."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from pagestrata.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
)
from pagestrata.llm.corpus import iter_bounded_batches, select_texts
from pagestrata.llm.words import hash_words, hash_word_windows

# Character classes, defined by Unicode category prefix. The first match takes precedence.
_CHARACTER_CLASSES = {
    "capitals": ("Lu", "Lt"),
    "other_letters": ("L", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "spacing": ("",),
}
_CAPITAL = 0
_LAST_IN_WORDS = list(_CHARACTER_CLASSES).index("digits")
_SENTENCE_TERMINATORS = ".!?。！？"
_SHORT_WORD_LENGTH = 3

STATISTIC_COLUMNS = (
    "log_characters",
    *(f"share_of_{char_class}" for char_class in _CHARACTER_CLASSES),
    "log_word_length",
    "short_words",
    "capitalised_words",
    "log_sentence_length",
    "log_line_length",
    "finished_lines",
    "repeated_lines",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_passages",
    "compressed_size",
)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTIC_COLUMNS`` for each row, computed over its full text.

    All values are finite. Null text is treated as empty, and empty text yields all zeros.
    """
    class_table = _build_character_class_table()

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            texts = batch["text"]
            stats = (
                _compute_character_stats(texts, class_table)
                | _compute_line_stats(texts)
                | _compute_repetition_stats(texts)
            )
            columns = {
                name: stats[name].astype(np.float32) for name in STATISTIC_COLUMNS
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} FLOAT" for name in STATISTIC_COLUMNS)]
    )
    return select_texts(documents).mapInArrow(compute_batch_stats, schema)


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Code points beyond the table are clipped on lookup to its last entry, which is an ideograph.
    """
    categories = [
        unicodedata.category(chr(code_point)) for code_point in range(0x20001)
    ]
    names, inverse = np.unique(categories, return_inverse=True)
    class_ids = [
        [name.startswith(prefixes) for prefixes in _CHARACTER_CLASSES.values()].index(
            True
        )
        for name in names
    ]
    return np.array(class_ids, np.uint8)[inverse]


def _compute_character_stats(
    texts: pa.Array, class_table: np.ndarray
) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(texts).to_numpy()
    offsets = lengths_to_offsets(lengths + 1)
    code_points = np.frombuffer(
        " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    class_ids = class_table.take(code_points, mode="clip")
    class_ids[offsets[1:] - 1] = len(_CHARACTER_CLASSES)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    class_counts = [
        count_per_text(np.flatnonzero(class_ids == class_id))
        for class_id in range(len(_CHARACTER_CLASSES))
    ]
    word_boundaries = np.flatnonzero(
        np.diff(class_ids <= _LAST_IN_WORDS, prepend=False)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_counts = count_per_text(starts)
    sentence_counts = count_per_text(
        ends[np.isin(code_points[ends], list(map(ord, _SENTENCE_TERMINATORS)))]
    )
    return {
        "log_characters": np.log1p(lengths),
        **{
            f"share_of_{char_class}": _safe_divide(n, lengths)
            for char_class, n in zip(_CHARACTER_CLASSES, class_counts, strict=True)
        },
        "log_word_length": np.log1p(
            _safe_divide(sum(class_counts[: _LAST_IN_WORDS + 1]), word_counts)
        ),
        "short_words": _safe_divide(
            count_per_text(starts[ends - starts <= _SHORT_WORD_LENGTH]), word_counts
        ),
        "capitalised_words": _safe_divide(
            count_per_text(starts[class_ids[starts] == _CAPITAL]), word_counts
        ),
        "log_sentence_length": np.log1p(_safe_divide(word_counts, sentence_counts)),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    is_non_empty = pc.not_equal(lines, "")
    text_indices = lengths_to_segment_ids(line_lists.value_lengths().to_numpy())[
        is_non_empty.to_numpy(zero_copy_only=False)
    ]
    lines = lines.filter(is_non_empty)
    line_counts = np.bincount(text_indices, minlength=len(texts))
    has_terminator = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list(_SENTENCE_TERMINATORS))
    )
    line_ids = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    return {
        "log_line_length": np.log1p(
            _safe_divide(
                np.bincount(text_indices, pc.utf8_length(lines), len(texts)),
                line_counts,
            )
        ),
        "finished_lines": _safe_divide(
            np.bincount(text_indices, has_terminator, len(texts)), line_counts
        ),
        "repeated_lines": _compute_repetition_ratios(
            line_ids, text_indices, len(texts)
        )[0],
    }


def _compute_repetition_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = hash_words(texts)
    text_indices = lengths_to_segment_ids(words.counts)
    stats = {}
    stats["repeated_words"], stats["commonest_word"] = _compute_repetition_ratios(
        words.hashes, text_indices, len(texts)
    )
    for name, ngram_size in (("repeated_pairs", 2), ("repeated_passages", 5)):
        ngram_hashes = hash_word_windows(words.hashes, ngram_size, range(ngram_size))
        valid_starts = np.flatnonzero(
            text_indices[: len(ngram_hashes)] == text_indices[ngram_size - 1 :]
        )
        stats[name] = _compute_repetition_ratios(
            ngram_hashes[valid_starts], text_indices[valid_starts], len(texts)
        )[0]
    compress = zstandard.ZstdCompressor(level=1).compress
    raw_sizes = pc.binary_length(texts).to_numpy()
    compressed_sizes = np.array(
        [len(compress(data)) for data in texts.cast(pa.binary()).to_pylist()]
    )
    return stats | {
        "compressed_size": _safe_divide(
            np.minimum(compressed_sizes, raw_sizes), raw_sizes
        )
    }


def _compute_repetition_ratios(
    items: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of duplicate items and the relative frequency of the most common item."""
    text_bits = np.uint64(num_texts.bit_length())
    item_bits = np.uint64(64) - text_bits
    keys = np.sort(
        text_indices.astype(np.uint64) << item_bits | mix64(items) >> text_bits
    )
    run_starts, run_lengths = runs(keys)
    run_text_indices = (keys[run_starts] >> item_bits).astype(np.int64)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, run_lengths)
    item_counts = np.bincount(text_indices, minlength=num_texts)
    return _safe_divide(
        item_counts - np.bincount(run_text_indices, minlength=num_texts), item_counts
    ), _safe_divide(max_counts, item_counts)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
