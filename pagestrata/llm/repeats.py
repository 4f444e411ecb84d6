"""Exact substring deduplication across documents, using sparse suffix arrays.

Every sliding *window* of ``min_length`` bytes selects one *anchor* (a minimizer), a substring of about half
its length, based only on its content. Equal windows select equal anchors, and adjacent windows usually
share one. So only about one suffix in thirteen has to be sorted, and only against those with the same anchor:

1. Shuffle the anchor fingerprints to find those that occur more than once.
2. Shuffle the text around each such anchor, its *context*, by anchor. Within each bucket, sort the forward
   and reverse suffixes that start at the anchors. Two windows are equal if and only if both LCP arrays
   show that the match extends to the window boundaries.
3. Shuffle the duplicate ranges back to their documents and remove them.

Fingerprints are only used for partitioning. All matches are made on bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pagestrata.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    to_binary_column,
    from_binary_column,
    to_list_column,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from pagestrata.llm.blocks import (
    BLOCK_SCHEMA,
    BlockFormat,
    Records,
    bucket_count,
    concat_records,
    select_records,
)
from pagestrata.llm.corpus import (
    BATCH_BYTES,
    find_hot_keys,
    count_rows_and_bytes,
    iter_bounded_batches,
)
from pagestrata.llm.suffix_sort import sort_suffixes
from pagestrata.operators.partitions import repartition_small_input

MIN_LENGTH = 50
HOT_ANCHOR_COUNT = 20_000

_FINGERPRINTS_PER_BUCKET = 1 << 20
_CONTEXTS_PER_BUCKET = 1 << 18
_WINDOWS_PER_STEP = 60_000
_RESULT = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Each output row has the ``doc_id``, its UTF-8 size ``n_bytes``, the maximal ``removed`` byte ranges and the
    ``kept`` bytes. Removal may split a character, so pass the bytes through ``make_valid_utf8`` to get text.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept.
    Rows with a null id are excluded from matching and returned unchanged. Other columns are ignored. Anchors
    that occur about ``hot_anchor_count`` times or more are spread across tasks to avoid skew, which does not
    change the result. Texts are never truncated, and empty input returns no rows.
    """
    if not 16 <= min_length <= 500:
        raise ValueError("min_length must be from 16 to 500 bytes")
    rows = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    texts = rows.filter("doc_id IS NOT NULL")
    search = _DuplicateSearch.sized_for(
        texts, _WindowGeometry(min_length), hot_anchor_count
    )
    shards = texts.selectExpr("*", f"pmod(doc_id, {search.shards}) AS shard").groupBy(
        "shard"
    )

    # Wrap the bound methods, because Spark would mistake ``self`` for the grouping key parameter.
    def find_duplicate_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return search.find_repeats(batches)

    fingerprints = repartition_small_input(texts, documents).mapInArrow(
        search.list_fingerprints, BLOCK_SCHEMA
    )
    shared_fingerprints = search.fingerprints.grouped(fingerprints).applyInArrow(
        lambda blocks: search.keep_shared(blocks), BLOCK_SCHEMA
    )
    contexts = shards.cogroup(search.shared.grouped(shared_fingerprints)).applyInArrow(
        lambda shard, blocks: search.list_contexts(shard, blocks), BLOCK_SCHEMA
    )
    duplicate_ranges = search.contexts.grouped(contexts).applyInArrow(
        find_duplicate_ranges, BLOCK_SCHEMA
    )
    deduplicated = shards.cogroup(
        search.repeats.grouped(duplicate_ranges)
    ).applyInArrow(lambda shard, blocks: search.cut_out(shard, blocks), _RESULT)
    null_id_rows = rows.filter("doc_id IS NULL").selectExpr(
        "doc_id", "length(text)", "array()", "text"
    )
    return deduplicated.union(null_id_rows)


@dataclass(frozen=True)
class _WindowGeometry:
    """Sliding window layout and matching. A window's *lead* is the byte offset of its anchor within it."""

    length: int

    @property
    def max_lead(self) -> int:
        return self.length // 2 - 1

    @property
    def context_width(self) -> int:
        return self.max_lead + self.length

    def anchors(self, data: np.ndarray, lengths: np.ndarray) -> Records:
        """Return the ``row``, ``position``, ``key`` and lead range of each anchor in the concatenated texts."""
        window_count = len(data) - self.length + 1
        chunks = [np.empty((3, 0), np.int64)]
        for chunk_start in range(0, window_count, _WINDOWS_PER_STEP):
            selected = self._choose(
                data[chunk_start:], min(_WINDOWS_PER_STEP, window_count - chunk_start)
            )
            starts, counts = runs(selected)
            chunks.append(
                np.stack([selected[starts], starts, starts + counts - 1]) + chunk_start
            )
        positions, first, last = np.concatenate(chunks, axis=1)
        offsets = lengths_to_offsets(lengths)
        row = lengths_to_segment_ids(np.diff(np.searchsorted(positions, offsets)))
        first = np.maximum(first, offsets[row])
        last = np.minimum(last, offsets[row + 1] - self.length)
        candidates = {
            "row": row,
            "position": positions - offsets[row],
            "key": _compute_fingerprints(data, positions, self.length - self.max_lead),
            "min_lead": positions - last,
            "max_lead": positions - first,
        }
        return select_records(candidates, np.flatnonzero(first <= last))

    def _choose(self, data: np.ndarray, count: int) -> np.ndarray:
        """Return the anchor positions of the first ``count`` windows: minimum hash, leftmost on a tie."""
        size = count + self.max_lead
        candidate_count = self.max_lead + 1
        hashes = (
            (_sliding_uint64_view(data)[:size] * GOLDEN_RATIO_64) >> np.uint64(48)
        ).astype(np.uint32)
        minima = hashes << 16 | np.arange(size, dtype=np.uint32)
        covered = 1
        while covered < candidate_count:
            step = min(covered, candidate_count - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima & 0xFFFF

    def trimmed(self, contexts: Records) -> Records:
        """Zero out the bytes of each context that none of its windows covers."""
        columns = np.arange(self.context_width)
        starts = self.max_lead - np.arange(self.max_lead + 1)[:, None]
        from_start = columns >= starts
        to_end = columns < starts + self.length
        is_covered = from_start[contexts["max_lead"]] & to_end[contexts["min_lead"]]
        return contexts | {"text": contexts["text"] * is_covered}

    def one_by_one(self, contexts: Records) -> Records:
        """Explode contexts into one per window, keyed by the whole window instead of its anchor."""
        counts = contexts["max_lead"] - contexts["min_lead"] + 1
        leads = concat_ranges(contexts["min_lead"], counts)
        exploded = self.trimmed(
            select_records(contexts, lengths_to_segment_ids(counts))
            | {"min_lead": leads, "max_lead": leads}
        )
        starts = np.arange(len(leads)) * self.context_width + self.max_lead - leads
        return exploded | {
            "key": _compute_fingerprints(exploded["text"].ravel(), starts, self.length)
        }

    def repeated(self, contexts: Records) -> np.ndarray:
        """Return a (lead, context) mask of the windows that also occur in a context with a smaller ``doc_id``."""
        key_order = np.argsort(contexts["key"])
        text = contexts["text"][key_order]
        group_sizes = runs(contexts["key"][key_order])[1]
        forward_order, forward_lcp = sort_suffixes(
            text[:, self.max_lead :].copy(), group_sizes
        )
        backward_order, backward_lcp = sort_suffixes(
            text[forward_order, self.max_lead - 1 :: -1], group_sizes
        )
        order = key_order[forward_order]
        backward_rank = np.argsort(backward_order)
        doc_ids, min_lead, max_lead = (
            contexts[name][order] for name in ("doc_id", "min_lead", "max_lead")
        )

        is_duplicate = np.zeros((self.max_lead + 1, len(order)), bool)
        for lead, lead_mask in enumerate(is_duplicate):
            indices = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            # Suffixes with a long enough common prefix are adjacent, so a running count of boundaries gives group ids.
            suffix_ids = np.cumsum(forward_lcp < self.length - lead)[indices]
            prefix_ids = np.cumsum(backward_lcp < lead)[backward_rank[indices]]
            window_ids = (
                pa.array(suffix_ids * (len(order) + 1) + prefix_ids)
                .dictionary_encode()
                .indices.to_numpy()
            )
            min_doc_ids = np.full(len(indices), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids[indices])
            lead_mask[order[indices]] = min_doc_ids[window_ids] < doc_ids[indices]
        return is_duplicate


@dataclass(frozen=True)
class _DuplicateSearch:
    """The executor-side deduplication stages and the block formats shuffled between them."""

    windows: _WindowGeometry
    hot_anchors: Broadcast
    shards: int
    fingerprints: BlockFormat
    shared: BlockFormat
    contexts: BlockFormat
    repeats: BlockFormat

    @classmethod
    def sized_for(
        cls, texts: DataFrame, windows: _WindowGeometry, hot_anchor_count: int
    ) -> _DuplicateSearch:
        total_bytes = count_rows_and_bytes(texts)[1]
        estimated_anchors = 2 * total_bytes / (windows.max_lead + 2)
        shard_count = bucket_count(total_bytes, BATCH_BYTES)
        hot_keys = find_hot_keys(
            texts,
            lambda batch: windows.anchors(*from_binary_column(batch["text"], np.uint8))[
                "key"
            ],
            hot_anchor_count,
        )
        context_fields = {
            "key": np.uint32,
            "doc_id": np.int64,
            "row": np.int32,
            "position": np.int32,
        }
        context_fields |= {"min_lead": np.uint8, "max_lead": np.uint8, "settled": bool}
        return cls(
            windows,
            texts.sparkSession.sparkContext.broadcast(hot_keys),
            shard_count,
            BlockFormat(
                {"key": np.uint32, "shard": np.uint32},
                bucket_count(estimated_anchors, _FINGERPRINTS_PER_BUCKET),
            ),
            BlockFormat({"key": np.uint32}, shard_count),
            BlockFormat(
                context_fields,
                bucket_count(estimated_anchors, _CONTEXTS_PER_BUCKET),
                windows.context_width,
            ),
            BlockFormat(
                {"row": np.int32, "start": np.int32, "length": np.uint16}, shard_count
            ),
        )

    def list_fingerprints(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each anchor's fingerprint and source shard. Skip hot anchors, which are known to be shared."""
        hot_index = KeyIndex(self.hot_anchors.value)
        for batch in iter_bounded_batches(batches):
            anchors = self.windows.anchors(*from_binary_column(batch["text"], np.uint8))
            cold_indices = np.delete(
                np.arange(len(anchors["key"])), hot_index.find(anchors["key"])[0]
            )
            keys = anchors["key"][cold_indices]
            shard_ids = (batch["doc_id"].to_numpy() % self.shards)[
                anchors["row"][cold_indices]
            ]
            yield self.fingerprints.pack(
                {"key": keys, "shard": shard_ids},
                _get_bucket_ids(keys, self.fingerprints),
            )

    def keep_shared(self, blocks: pa.Table) -> pa.Table:
        """Return the fingerprints that occur more than once, partitioned by source shard."""
        records = self.fingerprints.unpack(blocks)
        pairs = np.sort(
            records["key"].astype(np.uint64) << np.uint64(32) | records["shard"]
        )
        counts = runs(pairs >> np.uint64(32))[1]
        pairs = pairs[np.repeat(counts > 1, counts)]
        pairs = pairs[runs(pairs)[0]]
        return pa.table(
            self.shared.pack({"key": pairs >> np.uint64(32)}, pairs.astype(np.uint32))
        )

    def list_contexts(self, shard: pa.Table, shared_blocks: pa.Table) -> pa.Table:
        """Return the contexts of a shard's shared anchors, partitioned by anchor."""
        doc_ids, data, lengths = _unpack_shard_texts(shard)
        anchors = self.windows.anchors(data, lengths)
        is_hot, is_shared = np.zeros((2, len(anchors["key"])), bool)
        is_hot[KeyIndex(self.hot_anchors.value).find(anchors["key"])[0]] = True
        shared_keys = KeyIndex(
            np.sort(self.shared.unpack(shared_blocks)["key"]).astype(np.uint64)
        )
        is_shared[shared_keys.find(anchors["key"] & np.uint64(0xFFFFFFFF))[0]] = True
        is_shared |= is_hot

        contexts = select_records(anchors, is_shared)
        is_hot = is_hot[is_shared]
        padded = np.pad(data, (self.windows.max_lead, self.windows.length))
        positions = lengths_to_offsets(lengths)[contexts["row"]] + contexts["position"]
        text = sliding_window_view(padded, self.windows.context_width)[positions]
        contexts = self.windows.trimmed(
            contexts | {"text": text, "doc_id": doc_ids[contexts["row"]]}
        )

        # To avoid skew, deduplicate hot anchors within the shard first, then partition the remainder by window.
        resolved_contexts, pending_contexts = self._settle(
            select_records(contexts, is_hot)
        )
        resolved_windows, pending_windows = self._settle(
            self.windows.one_by_one(pending_contexts)
        )
        pending = concat_records(select_records(contexts, ~is_hot), pending_windows)
        resolved = concat_records(resolved_contexts, resolved_windows)
        bucket_ids = np.concatenate(
            [
                _get_bucket_ids(pending["key"], self.contexts),
                resolved["doc_id"] % self.contexts.buckets,
            ]
        )
        is_resolved = np.arange(len(bucket_ids)) >= len(pending["key"])
        return pa.table(
            self.contexts.pack(
                concat_records(pending, resolved) | {"settled": is_resolved}, bucket_ids
            )
        )

    def _settle(self, contexts: Records) -> tuple[Records, Records]:
        """Split contexts into the fully duplicated ones, which cannot reveal new duplicates, and the rest."""
        is_fully_duplicated = _is_fully_duplicated(
            contexts, self.windows.repeated(contexts)
        )
        return select_records(contexts, is_fully_duplicated), select_records(
            contexts, ~is_fully_duplicated
        )

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a bucket's duplicate ranges. Large buckets are read in chunks, retaining only first occurrences."""
        first_occurrences: list[Records] = []
        for chunk in self.contexts.unpack_in_parts(batches, _CONTEXTS_PER_BUCKET):
            resolved = select_records(chunk, chunk["settled"])
            yield self._ranges(resolved, resolved["min_lead"], resolved["max_lead"])
            contexts = concat_records(
                select_records(chunk, ~chunk["settled"]), *first_occurrences
            )
            is_duplicate = self.windows.repeated(contexts)
            first_occurrences = [
                select_records(contexts, ~_is_fully_duplicated(contexts, is_duplicate))
            ]
            has_duplicate = is_duplicate.any(axis=0)
            min_lead = is_duplicate.argmax(axis=0)
            max_lead = self.windows.max_lead - is_duplicate[::-1].argmax(axis=0)
            yield self._ranges(
                select_records(contexts, has_duplicate),
                min_lead[has_duplicate],
                max_lead[has_duplicate],
            )

    def _ranges(
        self, contexts: Records, min_lead: np.ndarray, max_lead: np.ndarray
    ) -> pa.RecordBatch:
        """Pack one byte range per context. Windows that share an anchor overlap, so the outermost two define it."""
        ranges = {
            "row": contexts["row"],
            "start": contexts["position"] - max_lead,
            "length": max_lead.astype(np.int64) - min_lead + self.windows.length,
        }
        return self.repeats.pack(ranges, contexts["doc_id"] % self.shards)

    def cut_out(self, shard: pa.Table, range_blocks: pa.Table) -> pa.Table:
        """Merge the duplicate ranges of each text in a shard and remove them."""
        doc_ids, data, lengths = _unpack_shard_texts(shard)
        ranges = self.repeats.unpack(range_blocks)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[ranges["row"]] + ranges["start"]
        order = np.argsort(starts)
        row, starts = ranges["row"][order], starts[order]
        ends = np.maximum.accumulate(starts + ranges["length"][order])
        run_starts, counts = runs(row, np.cumsum(starts > np.roll(ends, 1)))
        row = row[run_starts]
        starts = starts[run_starts]
        ends = ends[run_starts + counts - 1]

        segment_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        retained_data = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_bytes = np.bincount(row, ends - starts, len(lengths)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row], ends - offsets[row]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": lengths,
                "removed": to_list_column(
                    spans, np.bincount(row, minlength=len(lengths))
                ),
                "kept": to_binary_column(retained_data, lengths - removed_bytes),
            }
        )


def _unpack_shard_texts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's ids, bytes and text lengths, sorted so that row order is independent of the shuffle."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return shard["doc_id"].to_numpy(), *from_binary_column(shard["text"], np.uint8)


def _is_fully_duplicated(contexts: Records, repeated: np.ndarray) -> np.ndarray:
    return repeated.sum(axis=0) > contexts["max_lead"] - contexts["min_lead"]


def _get_bucket_ids(keys: np.ndarray, blocks: BlockFormat) -> np.ndarray:
    """Bucket fingerprints by their high 32 bits, so only the low 32 bits have to be shuffled."""
    return (keys >> np.uint64(32)) * np.uint64(blocks.buckets) >> np.uint64(32)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + _sliding_uint64_view(data)[starts + offset])
    return hashes
