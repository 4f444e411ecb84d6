"""Labeling functions for weak supervision: cheap, noisy heuristics that flag a text as toxic or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagestrata.llm.arrays import KeyIndex, lengths_to_offsets, concat_ranges, runs
from pagestrata.llm.words import hash_words, hash_word_windows


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that flags texts containing any of the lexicon ``terms`` or matching the RE2 ``pattern``.

    A term is a word, a phrase, or a word prefix followed by ``*``. Terms are case-insensitive.
    ``trust`` is the initial estimate of precision: the fraction of flagged texts that are toxic.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    trust: float = 0.7


def _parse_terms(comma_separated: str) -> tuple[str, ...]:
    return tuple(term.strip() for term in comma_separated.split(","))


# General English markers of abuse. Lexicons for other languages are learned from labels or passed in.
SEED_LABELING_FUNCTIONS = (
    LabelingFunction(
        "stupidity",
        _parse_terms(
            "idiot*, moron*, stupid*, imbecil*, dumb, dumbass, cretin*, dimwit*, halfwit*"
        ),
    ),
    LabelingFunction(
        "contempt",
        _parse_terms(
            "loser, losers, pathetic, worthless, clown, jerk, coward, creep, freak"
        ),
    ),
    LabelingFunction(
        "disgust",
        _parse_terms(
            "scum*, trash, filth, vermin, disgusting, vile, repulsive, subhuman, lowlife"
        ),
    ),
    LabelingFunction(
        "profanity",
        _parse_terms(
            "fuck*, shit, shitty, bullshit, bitch*, bastard*, asshole*, dickhead*"
        ),
    ),
    LabelingFunction(
        "dismissal",
        _parse_terms(
            "shut up, get lost, go to hell, screw you, nobody likes you, i hate you"
        ),
    ),
    LabelingFunction(
        "harm",
        _parse_terms(
            "kill yourself, drop dead, hope you die, deserve to die, watch your back"
        ),
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\bi(?:'ll| will| am going to) (?:kill|hurt|beat|destroy) you\b",
    ),
    LabelingFunction(
        "name_calling",
        pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:total|complete))\b",
        trust=0.4,
    ),
    LabelingFunction(
        "masked_profanity",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole)",
    ),
    LabelingFunction("shouting", pattern=r"(?:[A-Z]{3,}[!,. ]+){4}|!!!", trust=0.15),
)


class TermMatcher:
    """Matches multiple lexicon terms against a batch of texts in a single pass."""

    def __init__(self, terms: Sequence[str]):
        words = hash_words(pa.array(terms, pa.string()))
        # Terms with the same word count and prefix length share a lookup index.
        prefix_lengths = np.array(
            [len(term) - 1 if term.endswith("*") else 0 for term in terms]
        ) * (words.counts == 1)
        self._shapes = {}
        for width, prefix_length in set(
            zip(words.counts.tolist(), prefix_lengths.tolist(), strict=True)
        ) - {(0, 0)}:
            term_ids = np.flatnonzero(
                (words.counts == width) & (prefix_lengths == prefix_length)
            )
            keys = hash_word_windows(words.hashes, width, range(width))[
                lengths_to_offsets(words.counts)[term_ids]
            ]
            order = np.argsort(keys, kind="stable")
            starts, sizes = runs(keys[order])
            self._shapes[width, prefix_length] = (
                KeyIndex(keys[order[starts]]),
                starts,
                sizes,
                term_ids[order],
            )

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, term indices and occurrence counts of matches, sorted by text, then term."""
        words = hash_words(
            texts,
            stems=[prefix_length for _, prefix_length in self._shapes if prefix_length],
        )
        offsets = lengths_to_offsets(words.counts)
        packed_pairs = [np.empty(0, np.int64)]
        for (width, prefix_length), (
            index,
            starts,
            sizes,
            term_ids,
        ) in self._shapes.items():
            positions, key_ids = index.find(
                hash_word_windows(
                    words.stems.get(prefix_length, words.hashes), width, range(width)
                )
            )
            text_ids = np.searchsorted(offsets, positions, "right") - 1
            match_counts = np.where(
                positions + width <= offsets[text_ids + 1], sizes[key_ids], 0
            )
            packed_pairs.append(
                np.repeat(text_ids, match_counts) << 32
                | term_ids[concat_ranges(starts[key_ids], match_counts)]
            )
        unique_pairs, counts = np.unique(
            np.concatenate(packed_pairs), return_counts=True
        )
        return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts


class LabelingFunctionSet:
    """A set of labeling functions whose votes on a text are packed into an integer bitmask."""

    def __init__(self, labeling_functions: Sequence[LabelingFunction]):
        self._matcher = TermMatcher(
            [term for lf in labeling_functions for term in lf.terms]
        )
        self._bits = np.array(
            [1 << i for i, lf in enumerate(labeling_functions) for _ in lf.terms],
            np.int64,
        )
        self._patterns = {
            1 << i: lf.pattern for i, lf in enumerate(labeling_functions) if lf.pattern
        }

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the vote bitmask for each text."""
        votes, (text_ids, term_ids, _) = np.zeros(
            len(texts), np.int64
        ), self._matcher.matches(texts)
        np.bitwise_or.at(votes, text_ids, self._bits[term_ids])
        for bit, pattern in self._patterns.items():
            votes[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= bit
        return votes
