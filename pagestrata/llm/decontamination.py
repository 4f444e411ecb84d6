"""Detect benchmark passages in training documents, allowing for word substitutions.

A document is contaminated if one of its word windows matches a window of a benchmark item in all but a
few positions. To avoid pairwise comparison, each window is hashed under several fixed masks (spaced
seeds) that ignore some positions. The two sides are joined on these hashes and the candidates verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pagestrata.llm.corpus import iter_bounded_batches, select_texts, exclude_doc_ids
from pagestrata.llm.words import HashedWords, hash_words, hash_word_windows
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import first_per_key
from pagestrata.scratch import materialize, materialize_with_metrics
from pagestrata.sqltext import sql

# Cap the Bloom filter of benchmark seeds at 2^29 bits (64 MB). It only prunes join input, so results are unaffected.
MAX_FILTER_BITS = 29
_FILTER_BITS_PER_SEED = 128
_PROBE_SHIFTS = (35, 24, 13, 2)
_WINDOWS = "doc_id BIGINT, position BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching settings: windows of ``window`` words match if they differ in at most ``substitutions`` positions.

    Items shorter than the window are matched in full, with proportionally fewer substitutions allowed.
    Items with fewer than ``min_words`` words must match exactly, to avoid chance matches with clean text.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.substitutions < self.window
            or not 0 < self.min_words <= self.window
        ):
            raise ValueError("substitutions and min_words must fit the window")

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions allowed between windows of ``width`` words."""
        return (
            self.substitutions * width // self.window if width >= self.min_words else 0
        )

    def hashes(self, words: np.ndarray, width: int) -> list[np.ndarray]:
        """Return one array per mask with the seed hash of every window of ``width`` words.

        Positions are assigned round-robin to ``allowed(width) + 2`` groups, and each mask keeps two
        groups. At least two groups are always free of substitutions, so no match is missed.
        """
        num_groups = self.allowed(width) + 2
        group_hashes = [
            hash_word_windows(words, width, range(group, width, num_groups))
            for group in range(num_groups)
        ]
        return [
            (first + second).view(np.int64)
            for first, second in combinations(group_hashes, 2)
        ]


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every document window that matches an item in ``benchmark`` (columns ``item_id`` and ``text``).

    Each row has the ``doc_id``, the window's ``position`` and ``width`` in words, and the closest
    ``item_id`` (the smallest on a tie) with its number of ``substitutions``. Words are case-insensitive runs
    of letters and digits, or single ideographs or kana. Texts are never truncated. Null and empty texts
    never match, extra columns are ignored, and empty input gives an empty result.
    """
    candidates = _CandidateWindows.of(documents, benchmark, seeds)
    best_matches = sql(
        """SELECT passage, min(struct(substitutions, first_item AS item_id)) AS nearest
           FROM $matches GROUP BY passage""",
        matches=candidates.matches(),
    )
    overlaps = lookup_join(candidates.hits, best_matches, ["passage"], "inner")
    return overlaps.select(
        "doc_id", "position", "width", "nearest.item_id", "nearest.substitutions"
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, ``overlap_words`` and ``item_ids``.

    ``item_ids`` lists every item the document overlaps, not just the closest matches.
    Rows with the same id are evaluated together, and rows with a null id are never flagged.
    """
    candidates = _CandidateWindows.of(documents, benchmark, seeds)
    matches = materialize(candidates.matches().select("passage", "item_window"))
    overlap_words_expr = """aggregate(windows, named_struct('words', 0L, 'reach', 0L), (seen, next) -> named_struct(
                     'words', seen.words + greatest(next.stop - greatest(next.position, seen.reach), 0),
                     'reach', greatest(seen.reach, next.stop))).words"""
    summary = sql(
        f"""SELECT doc_id, {overlap_words_expr} AS overlap_words
            FROM (SELECT doc_id,
                         sort_array(collect_set(struct(position, position + width AS stop))) AS windows
                  FROM $overlaps WHERE doc_id IS NOT NULL GROUP BY doc_id)""",
        overlaps=lookup_join(
            candidates.hits, matches.select("passage").distinct(), ["passage"], "semi"
        ),
    )
    matched_items = sql(
        "SELECT doc_id, sort_array(collect_set(item_id)) AS item_ids FROM $pairs GROUP BY doc_id",
        pairs=candidates.items_by_document(matches),
    )
    summary = lookup_join(summary, matched_items, ["doc_id"])
    return lookup_join(documents.select("doc_id"), summary, ["doc_id"]).selectExpr(
        "doc_id",
        "overlap_words IS NOT NULL AS contaminated",
        "coalesce(overlap_words, 0) AS overlap_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def count_hits_by_item(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each matched ``item_id`` with its window ``width`` and number of matching ``documents``.

    A short item that matches many documents is a common phrase rather than a leak.
    """
    candidates = _CandidateWindows.of(documents, benchmark, seeds)
    return sql(
        """SELECT item_id, max(width) AS width, count(DISTINCT doc_id) AS documents
           FROM $pairs GROUP BY item_id""",
        pairs=candidates.items_by_document(candidates.matches()),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_item_words: int = 1,
) -> DataFrame:
    """Drop documents that overlap a benchmark item of at least ``min_item_words`` words, keeping all columns.

    By default, an item like "Yes." drops every document with that word; :func:`count_hits_by_item` finds such items.
    """
    candidates = _CandidateWindows.of(documents, benchmark, seeds)
    hits = candidates.hits.filter(f"width >= {min(min_item_words, seeds.window)}")
    contaminated_ids = (
        lookup_join(hits, candidates.matched_passages(), ["passage"], "semi")
        .select("doc_id")
        .distinct()
    )
    return exclude_doc_ids(documents, materialize(contaminated_ids))


@dataclass(frozen=True)
class _CandidateWindows:
    """Document and benchmark windows that may match. Passages are deduplicated before verification."""

    seeds: SpacedSeeds
    #: Every occurrence of a ``passage`` with at least one seed that passes the Bloom filter.
    hits: DataFrame
    #: One row per distinct ``item_window``; ``members`` maps each to the items that contain it.
    windows: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
    ) -> _CandidateWindows:
        members = _build_item_windows(benchmark, seeds).selectExpr(
            "*", "xxhash64(words) AS item_window"
        )
        members, member_metrics = materialize_with_metrics(
            members, widths="collect_set(size(words))"
        )
        windows, window_metrics = materialize_with_metrics(
            members.groupBy("item_window", "words", "seeds").agg(
                F.min("item_id").alias("first_item")
            ),
            seeds="sum(size(seeds))",
        )
        bloom = _build_bloom_filter(windows, window_metrics["seeds"] or 0)
        hits = _build_document_windows(
            documents, seeds, member_metrics["widths"], bloom
        )
        hits = materialize(
            hits.selectExpr("*", "size(words) AS width", "xxhash64(words) AS passage")
        )
        return cls(
            seeds, hits, windows, members.select("item_window", "item_id").distinct()
        )

    def matches(self) -> DataFrame:
        """Return one row per matching (``passage``, ``item_window``) pair."""
        return self._verified(
            _explode_seeds(self._passages()), _explode_seeds(self.windows)
        )

    def matched_passages(self) -> DataFrame:
        """Return each ``passage`` that matches at least one item.

        The first pass joins against one window per seed. This resolves passages from templated benchmarks, whose
        seeds are hot keys, in linear time. Only unmatched passages are then joined to all windows sharing a seed.
        """
        passages = self._passages()
        windows = _explode_seeds(self.windows)
        representatives = first_per_key(windows, ["seed", "mask"], "item_window")
        first_pass = (
            self._verified(_explode_seeds(passages), representatives, once=False)
            .select("passage")
            .distinct()
        )
        first_pass = materialize(first_pass)
        second_pass = self._verified(
            _explode_seeds(lookup_join(passages, first_pass, ["passage"], "anti")),
            windows,
        )
        return first_pass.union(second_pass.select("passage").distinct())

    def items_by_document(self, matches: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the ``width`` and ``item_id`` of the benchmark windows it matches."""
        return sql(
            """SELECT doc_id, width, item_id
               FROM (SELECT DISTINCT doc_id, width, item_window FROM $hits JOIN $matches USING (passage))
               JOIN $members USING (item_window)""",
            hits=self.hits,
            matches=matches,
            members=self.members,
        )

    def _passages(self) -> DataFrame:
        return self.hits.select("passage", "words", "seeds").distinct()

    def _verified(
        self, passages: DataFrame, windows: DataFrame, *, once: bool = True
    ) -> DataFrame:
        """Join on seed and keep pairs that match. With ``once``, emit a pair only for its first shared seed."""
        max_substitutions = ", ".join(
            str(self.seeds.allowed(width)) for width in range(self.seeds.window + 1)
        )
        is_first_seed = "array_position(zip_with(p.seeds, i.seeds, (a, b) -> a = b), true) = p.mask + 1"
        return sql(
            f"""SELECT passage, item_window, first_item, substitutions
                FROM (SELECT passage, item_window, first_item, size(p.words) AS width,
                             size(array_remove(zip_with(p.words, i.words, (a, b) -> a = b), true))
                                 AS substitutions
                      FROM $passages p JOIN $windows i ON p.seed <=> i.seed AND p.mask = i.mask
                      WHERE size(p.words) = size(i.words) AND {is_first_seed if once else "true"})
                WHERE substitutions <= array({max_substitutions})[width]""",
            passages=passages,
            windows=windows,
        )


def _explode_seeds(windows: DataFrame) -> DataFrame:
    return windows.selectExpr("*", "posexplode(seeds) AS (mask, seed)")


def _build_item_windows(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the ``item_id``, ``words`` and ``seeds`` of every window of every benchmark item."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            words = hash_words(batch["text"])
            widths = np.minimum(words.counts, seeds.window)
            for width in np.unique(widths[widths > 0]).tolist():
                starts = np.flatnonzero(
                    widths[lengths_to_segment_ids(words.counts)] == width
                )
                yield from _iter_window_batches(
                    batch, words, width, seeds.hashes(words.hashes, width), starts
                )

    item_windows = select_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).mapInArrow(extract_windows, _WINDOWS)
    return item_windows.selectExpr("doc_id AS item_id", "words", "seeds")


def _build_document_windows(
    documents: DataFrame, seeds: SpacedSeeds, widths: list[int], bloom: np.ndarray
) -> DataFrame:
    """Return the document windows with at least one seed that passes the Bloom filter."""
    broadcast_bloom = documents.sparkSession.sparkContext.broadcast(bloom)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            words = hash_words(batch["text"])
            for width in widths:
                hashes = seeds.hashes(words.hashes, width)
                starts = np.unique(
                    np.concatenate(
                        [
                            _probe_bloom_filter(broadcast_bloom.value, mask_hashes)
                            for mask_hashes in hashes
                        ]
                    )
                )
                yield from _iter_window_batches(batch, words, width, hashes, starts)

    return select_texts(documents).mapInArrow(extract_windows, _WINDOWS)


def _iter_window_batches(
    batch: pa.RecordBatch,
    words: HashedWords,
    width: int,
    hashes: list[np.ndarray],
    starts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the windows at ``starts``, skipping those that cross a text boundary."""
    offsets = lengths_to_offsets(words.counts)
    for chunk_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        chunk_starts = starts[chunk_offset : chunk_offset + _WINDOWS_PER_BATCH]
        row_indices = np.searchsorted(offsets, chunk_starts, "right") - 1
        in_bounds = chunk_starts + width <= offsets[row_indices + 1]
        chunk_starts, row_indices, widths = (
            chunk_starts[in_bounds],
            row_indices[in_bounds],
            np.full(in_bounds.sum(), width),
        )
        seeds = np.stack(
            [mask_hashes[chunk_starts] for mask_hashes in hashes], axis=1
        ).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "position": chunk_starts - offsets[row_indices],
                "words": to_list_column(
                    words.hashes.view(np.int64)[concat_ranges(chunk_starts, widths)],
                    widths,
                ),
                "seeds": to_list_column(seeds, np.full(len(chunk_starts), len(hashes))),
            }
        )


def _build_bloom_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build the Bloom filter as 64-bit cells. Bits are set in Spark, so only the cells are collected."""
    num_bits = 1 << min(
        max((seed_count * _FILTER_BITS_PER_SEED).bit_length(), 6), MAX_FILTER_BITS
    )
    probes = ", ".join(
        f"shiftright(seed, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    cells = sql(
        f"""SELECT bit DIV 64 AS cell, bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS value
            FROM (SELECT explode(seeds) AS seed FROM $items) LATERAL VIEW explode(array({probes})) AS bit
            GROUP BY cell""",
        items=items,
    ).toArrow()
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the filter."""
    positions = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit = (seeds >> shift) & (64 * len(bloom) - 1)
        passed = np.flatnonzero((bloom.take(bit >> 6) >> (bit & 63) & 1).astype(bool))
        positions = positions[passed]
        seeds = seeds[passed]
    return positions
