"""Find the frequent phrases in a corpus using dynamic itemset counting.

The algorithm follows Brin, Motwani, Ullman and Tsur ("Dynamic itemset counting and implication rules for
market basket data", 1997). Shards are scanned round-robin, one per *step*. Single words are counted from the
first step. A phrase of n words is *activated* as soon as its prefix and suffix of n - 1 words have both
reached the count threshold, so a single scan counts phrases of all lengths. An activated phrase is counted
for exactly one full cycle over the shards, after which its counter is pruned if it is still infrequent.

Candidates are never materialised, since for bigrams that would mean every pair of frequent words. Instead,
each scan checks the phrases it encounters against an :class:`ActivationSchedule`. Counters are keyed by an
87-bit phrase fingerprint. They are pre-aggregated within each task and then merged in buckets of bounded
size, so no phrase or language can cause skew. Each frequent counter records a *witness*, a block containing
its phrase, from which a final scan recovers the phrase text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagestrata.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_column,
    mix64,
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
from pagestrata.llm.phrase_blocks import PhraseBlock, read_blocks, write_blocks
from pagestrata.operators.joins import lookup_join
from pagestrata.scratch import IterationState, materialize, materialize_with_metrics
from pagestrata.sqltext import empty_frame, sql

_COUNTERS_PER_BUCKET = 1 << 21
_KEY_BATCH_SIZE = 1 << 20
# The fingerprint is split across ``key`` and ``check``. The key's low byte is the step after which the phrase
# was activated. The next bit flags a maximum-length phrase, which cannot activate any longer ones.
_COUNTER_FIELDS = {
    "key": np.uint64,
    "check": np.uint32,
    "count": np.int64,
    "witness": np.int64,
}
_SINCE = np.uint64(0xFF)
_IS_LONGEST = np.uint64(0x100)
_HASH_SHIFT = 9
_NEVER_ACTIVATED = 255
_SCAN_OUTPUT_SCHEMA = pa.schema(
    {"block": pa.binary()}
    | dict.fromkeys(("bucket", "key", "check", "count", "tag", "until"), pa.int64())
)


@dataclass(frozen=True)
class PhraseCountConfig:
    """Phrase counting settings.

    A phrase of up to ``max_words`` words is frequent if it occurs at least ``min_count`` times in a language.
    The number of ``shards`` and the schedule size (``2 ** schedule_bits`` bytes) affect only performance.
    """

    min_count: int = 100
    max_words: int = 5
    shards: int = 4
    schedule_bits: int = 25

    def __post_init__(self) -> None:
        if (
            not 0 < self.shards * self.max_words < _NEVER_ACTIVATED
            or not 6 <= self.schedule_bits <= 30
        ):
            raise ValueError(
                f"there must be 1 to {_NEVER_ACTIVATED - 1} steps, and 6 to 30 bits: {self}"
            )


class PhraseCounts(NamedTuple):
    """The result of :func:`count_phrases`."""

    #: The ``lang``, ``phrase``, length in ``words`` and ``count`` of every frequent word and phrase.
    phrases: DataFrame
    #: The total word count ``n`` per ``lang``.
    totals: DataFrame
    #: The number of shard scans. A separate cycle per phrase length would take ``shards * max_words``.
    steps: int


class ActivationSchedule:
    """A fixed-size table of the step after which each phrase reached the count threshold.

    This is a Bloom filter whose cells store the step that first set them. A phrase may be reported as frequent
    too early but never too late, and its step never changes, so every active phrase is still counted exactly
    once per shard. A saturated filter only makes pruning less effective.
    """

    def __init__(self, steps: np.ndarray):
        self._steps = steps
        self._shifts = (_HASH_SHIFT, 65 - len(steps).bit_length())

    @classmethod
    def blank(cls, bits: int) -> ActivationSchedule:
        """Create an empty schedule with no frequent phrases."""
        return cls(np.full(1 << bits, _NEVER_ACTIVATED, np.uint8))

    @classmethod
    def received(cls, broadcast: Broadcast) -> ActivationSchedule:
        """Deserialise a schedule from a broadcast of its :meth:`packed` bytes."""
        return cls(np.frombuffer(zstandard.decompress(broadcast.value), np.uint8))

    def packed(self) -> bytes:
        """Serialise the table to compressed bytes."""
        return zstandard.compress(self._steps, 1)

    def reached(self, keys: np.ndarray) -> np.ndarray:
        """Return the step after which each key's phrase became frequent, or ``_NEVER_ACTIVATED``."""
        steps = (keys & _SINCE).astype(np.uint8)
        for shift in self._shifts:
            cells = (keys.view(np.int64) >> shift) & (len(self._steps) - 1)
            np.maximum(steps, self._steps.take(cells), out=steps)
        return steps

    def mark(self, counters: DataFrame, step: int) -> None:
        """Mark each ``key`` as frequent as of ``step``. The driver collects at most one bit per cell."""
        cell_exprs = ", ".join(
            f"shiftright(key, {shift}) & {len(self._steps) - 1}"
            for shift in self._shifts
        )
        bitmap = sql(
            f"""SELECT cell DIV 64 AS word, bit_or(shiftleft(1L, int(cell % 64))) AS bits
                FROM $counters LATERAL VIEW explode(array({cell_exprs})) AS cell GROUP BY 1""",
            counters=counters,
        ).toArrow()
        bits = np.unpackbits(
            bitmap["bits"].to_numpy().view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        table = self._steps.reshape(-1, 64)
        indices = bitmap["word"].to_numpy()
        table[indices] = np.minimum(
            table[indices], np.where(bits, np.uint8(step), np.uint8(_NEVER_ACTIVATED))
        )


def count_phrases(
    documents: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> PhraseCounts:
    """Count frequent words and phrases per language in documents with ``doc_id``, ``text`` and ``lang``.

    A-Z is lower-cased. Text is split into segments on ``.,;:!?`` and line breaks, then into words on spaces
    and tabs. A phrase is a space-joined n-gram within one segment; overlapping occurrences are counted.
    """
    spark = documents.sparkSession
    blocks = write_blocks(documents, config.shards)
    totals, metrics = materialize_with_metrics(
        sql("SELECT lang, sum(words) AS n FROM $blocks GROUP BY lang", blocks=blocks),
        words="sum(n)",
    )
    num_buckets = bucket_count(metrics["words"] or 0, _COUNTERS_PER_BUCKET)
    counter_format = BlockFormat(_COUNTER_FIELDS, num_buckets)
    schedule = ActivationSchedule.blank(config.schedule_bits)
    state = IterationState()
    retained = empty_frame(spark, BLOCK_SCHEMA)

    step, last_step = 0, config.shards
    while step < last_step:
        step += 1
        scan = _ScanStep(
            config,
            counter_format,
            spark.sparkContext.broadcast(schedule.packed()),
            step,
        )
        shard_counts = blocks.where(f"shard = {step % config.shards}").mapInArrow(
            scan.count, BLOCK_SCHEMA
        )
        aggregated, metrics = state.advance(
            scan.tally(shard_counts.union(retained)), until="max(until)"
        )
        scan.schedule.destroy()
        retained = aggregated.where("block IS NOT NULL").select("bucket", "block")
        frequent = aggregated.where("key IS NOT NULL")
        schedule.mark(frequent, step)
        last_step = max(last_step, metrics["until"] or 0)

    scan = _ScanStep(
        config, counter_format, spark.sparkContext.broadcast(schedule.packed()), step
    )
    witness_filter = ActivationSchedule.blank(config.schedule_bits)
    witness_filter.mark(frequent.selectExpr("tag AS key"), step)
    witness_broadcast = spark.sparkContext.broadcast(witness_filter.packed())
    phrase_texts = blocks.mapInArrow(
        lambda batches: scan.spell(batches, witness_broadcast),
        "key BIGINT, check BIGINT, lang STRING, phrase STRING, words INT",
    )
    phrases = lookup_join(frequent, phrase_texts.distinct(), ["key", "check"], "inner")
    return PhraseCounts(
        materialize(phrases.select("lang", "phrase", "words", "count")), totals, step
    )


class _PhraseOccurrences(NamedTuple):
    """Start positions and fingerprints of a block's activated phrases of length ``words``."""

    words: int
    places: np.ndarray
    keys: np.ndarray
    checks: np.ndarray
    is_frequent: np.ndarray


@dataclass(frozen=True)
class _ScanStep:
    """The executor-side logic for one scan step."""

    counting: PhraseCountConfig
    counters: BlockFormat
    schedule: Broadcast
    step: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of every length whose counting cycle includes this step."""
        schedule = ActivationSchedule.received(self.schedule)
        counters = (
            counts
            for block in read_blocks(batches)
            for counts in self._count_block(block, schedule)
        )
        return (
            self._pack(_merge_counters(batch))
            for batch in _iter_counter_batches(counters)
        )

    def tally(self, partial_counts: DataFrame) -> DataFrame:
        """Aggregate packed counters by bucket.

        Rows with a ``block`` hold the counters that are frequent or still being counted. Each other row describes
        one frequent counter, with its witness ``tag`` and the last step it requires scanning (``until``).
        """
        buckets = self.counters.grouped(partial_counts)
        return buckets.applyInArrow(
            lambda rows: self._tally_bucket(rows),
            from_arrow_schema(_SCAN_OUTPUT_SCHEMA),
        )

    def spell(
        self, batches: Iterator[pa.RecordBatch], witnesses: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        """Decode the text of each frequent phrase whose (phrase, block) tag is in the ``witnesses`` filter."""
        schedule = ActivationSchedule.received(self.schedule)
        witness_filter = ActivationSchedule.received(witnesses)
        for block in read_blocks(batches):
            vocabulary = block.words()
            for num_words, positions, keys, checks, is_frequent in self._activated(
                block, schedule
            ):
                indices = np.flatnonzero(is_frequent)
                indices = indices[
                    witness_filter.reached(
                        _compute_phrase_block_keys(keys[indices], block.number)
                    )
                    < _NEVER_ACTIVATED
                ]
                order, starts = _group_by_fingerprint(keys[indices], checks[indices])
                indices = indices[order[starts]]
                lengths = np.full(len(starts), num_words)
                tokens = to_list_column(
                    vocabulary.take(
                        block.ids[concat_ranges(positions[indices], lengths)]
                    ),
                    lengths,
                )
                yield pa.record_batch(
                    {
                        "key": keys[indices].view(np.int64),
                        "check": checks[indices].astype(np.int64),
                        "lang": pa.repeat(block.lang, len(indices)),
                        "phrase": pc.binary_join(tokens, " "),
                        "words": lengths.astype(np.int32),
                    }
                )

    def _count_block(
        self, block: PhraseBlock, schedule: ActivationSchedule
    ) -> Iterator[Records]:
        for occurrences in self._activated(block, schedule):
            active = np.flatnonzero(self._cycle_ends(occurrences.keys) >= self.step)
            order, starts = _group_by_fingerprint(
                occurrences.keys[active], occurrences.checks[active]
            )
            yield select_records(
                {"key": occurrences.keys, "check": occurrences.checks},
                active[order[starts]],
            ) | {
                "count": np.diff(starts, append=len(active)),
                "witness": np.full(len(starts), block.number),
            }

    def _activated(
        self, block: PhraseBlock, schedule: ActivationSchedule
    ) -> Iterator[_PhraseOccurrences]:
        """Yield activated phrases by length. Frequent n-grams at adjacent positions activate an (n + 1)-gram."""
        (hashes, checks), positions = block.word_hashes(), np.flatnonzero(block.ids)
        keys = self._keys(hashes, np.uint8(0), 1)
        ids = block.ids[positions]
        keys, checks, frequent_since = (
            keys[ids],
            checks.astype(np.uint32)[ids],
            schedule.reached(keys)[ids],
        )
        yield _PhraseOccurrences(
            1, positions, keys, checks, frequent_since < _NEVER_ACTIVATED
        )
        for num_words in range(2, self.counting.max_words + 1):
            activation_steps = np.maximum(frequent_since[:-1], frequent_since[1:])
            prefixes = np.flatnonzero(
                (activation_steps < _NEVER_ACTIVATED) & (np.diff(positions) == 1)
            )
            positions = positions[prefixes]
            suffixes = prefixes + 1
            keys = self._keys(
                mix64(keys[prefixes] * GOLDEN_RATIO_64 + mix64(keys[suffixes])),
                activation_steps[prefixes],
                num_words,
            )
            checks = (checks[prefixes] * GOLDEN_RATIO_64.astype(np.uint32)) ^ checks[
                suffixes
            ]
            frequent_since = schedule.reached(keys)
            yield _PhraseOccurrences(
                num_words, positions, keys, checks, frequent_since < _NEVER_ACTIVATED
            )

    def _keys(
        self, hashes: np.ndarray, activation_steps: np.ndarray, num_words: int
    ) -> np.ndarray:
        keys = hashes & ~(_SINCE | _IS_LONGEST) | activation_steps
        return keys | _IS_LONGEST if num_words == self.counting.max_words else keys

    def _cycle_ends(self, keys: np.ndarray) -> np.ndarray:
        return (keys & _SINCE).view(np.int64) + self.counting.shards

    def _pack(self, counters: Records) -> pa.RecordBatch:
        return self.counters.pack(
            counters, counters["key"] // np.uint64(2**64 // self.counters.buckets + 1)
        )

    def _tally_bucket(self, rows: pa.Table) -> pa.Table:
        merged = _merge_counters(self.counters.unpack(rows))
        is_frequent = merged["count"] >= self.counting.min_count
        # Infrequent counters do not need a witness: the step that makes them frequent will supply one.
        merged["witness"] *= is_frequent
        retained = self._pack(
            select_records(
                merged, is_frequent | (self._cycle_ends(merged["key"]) > self.step)
            )
        )
        keys, checks, counts, witnesses = select_records(merged, is_frequent).values()
        frequent_since = (
            ActivationSchedule.received(self.schedule)
            .reached(keys)
            .astype(np.int64)
            .clip(max=self.step)
        )
        frequent = {
            "key": keys.view(np.int64),
            "check": checks.astype(np.int64),
            "count": counts,
            "tag": _compute_phrase_block_keys(keys, witnesses).view(np.int64),
            "until": np.where(
                keys & _IS_LONGEST,
                self._cycle_ends(keys),
                frequent_since + self.counting.shards,
            ),
        }
        tables = [
            _SCAN_OUTPUT_SCHEMA.empty_table(),
            pa.table(retained),
            pa.table(frequent),
        ]
        return pa.concat_tables(tables, promote_options="default")


def _compute_phrase_block_keys(
    keys: np.ndarray, block_numbers: np.ndarray | int
) -> np.ndarray:
    """Hash each (phrase, block) pair to a composite key."""
    return mix64(mix64(keys) + np.asarray(block_numbers, np.uint64)) & ~_SINCE


def _group_by_fingerprint(
    keys: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints' sort order and group offsets. Sorts on ``checks`` only if keys collide (rare)."""
    order = np.argsort(keys)
    starts = runs(keys[order], checks[order])[0]
    if not np.diff(keys[order[starts]]).all():
        order = np.lexsort((checks, keys))
        starts = runs(keys[order], checks[order])[0]
    return order, starts


def _merge_counters(counters: Records) -> Records:
    order, starts = _group_by_fingerprint(counters["key"], counters["check"])
    return {
        "key": counters["key"][order[starts]],
        "check": counters["check"][order[starts]],
        "count": np.add.reduceat(counters["count"][order], starts),
        "witness": np.maximum.reduceat(counters["witness"][order], starts),
    }


def _iter_counter_batches(chunks: Iterable[Records]) -> Iterator[Records]:
    """Concatenate counters into batches of about ``_KEY_BATCH_SIZE`` keys."""
    buffer, buffered_keys = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_keys += len(chunk["key"])
        if buffered_keys >= _KEY_BATCH_SIZE:
            yield concat_records(*buffer)
            buffer, buffered_keys = [], 0
    if buffered_keys:
        yield concat_records(*buffer)
