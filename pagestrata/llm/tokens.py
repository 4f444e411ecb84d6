"""Tokenize text on executors using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pagestrata.llm.arrays import to_list_column
from pagestrata.llm.corpus import release_memory, iter_bounded_batches

MEMO_BYTES = 64 << 20
_MEMO_PAGES = 64
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  two\twords,\r\n\n12 more.\v(é)\f"
# A plain word is a sequence of Latin-1 letters, optionally followed by punctuation from _MARKS.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_MARKS = ".,;:!?#$%&*"


class EncodedBatch(NamedTuple):
    """A tokenized batch: document ids, concatenated token ids, and the token count of each document."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


class Encoder:
    """Encodes text to exactly the tokenizer's ids, without special tokens, followed by ``end_id``.

    A tokenizer that discards whitespace encodes each word independently, so token ids are cached per word,
    up to ``MEMO_BYTES``, which is several times faster. Other tokenizers are called on full texts.
    If a probe shows that preprocessing only maps the characters of plain words and splits off trailing
    punctuation, those words are passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        per_word_ids = [
            token_id
            for word in _SPACING_PROBE.split()
            for token_id in self._ids_of(word)
        ]
        self._drops_spaces = per_word_ids == self._ids_of(_SPACING_PROBE)
        self._spelling = self._probed_spelling() if self._drops_spaces else None
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )
        self._memo = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids, end_offsets = (
            self._by_word(texts.cast(pa.string()))
            if self._drops_spaces
            else self._whole(texts)
        )
        return (
            np.insert(ids, end_offsets, self._end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _probed_spelling(self) -> dict[int, str] | None:
        """Return a translation table equivalent to the preprocessing of plain words, or None if there is none."""
        tokenizer = self._tokenizer
        plain_chars = _LETTERS + _MARKS
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
            map(set(plain_chars).issuperset, added_tokens)
        ):
            return None
        normalized = map(tokenizer.normalizer.normalize_str, plain_chars)
        pre_tokenized = zip(
            plain_chars,
            map(tokenizer.pre_tokenizer.pre_tokenize_str, normalized),
            strict=True,
        )
        spelling = {
            ord(char): "".join(piece for piece, _ in pieces)
            for char, pieces in pre_tokenized
        }
        probes = [
            _LETTERS,
            _LETTERS[::-1] + _MARKS,
            *(f"Word{mark}" for mark in _MARKS),
        ]
        return (
            spelling
            if self._from_model(probes, spelling) == list(map(self._ids_of, probes))
            else None
        )

    def _from_model(
        self, words: list[str], spelling: dict[int, str]
    ) -> list[list[int]]:
        tokenize, ids = self._tokenizer.model.tokenize, []
        for word in words:
            split_index = len(word.rstrip(_MARKS))
            parts = (
                (word[:split_index], word[split_index:])
                if split_index < len(word)
                else (word,)
            )
            ids.append(
                [
                    token.id
                    for part in parts
                    for token in tokenize(part.translate(spelling))
                ]
            )
        return ids

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_end_offsets = _split_words(texts)
        release_memory()
        distinct_word_tokens = self._of_words(words.dictionary)
        release_memory()
        encoded = distinct_word_tokens.take(words.indices)
        return (
            encoded.values.to_numpy().astype(np.uint32),
            encoded.offsets.to_numpy()[text_end_offsets],
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, tokenizing and caching any cache misses."""
        indices, ids = self._memo.find(words)
        is_miss = np.ones(len(words), bool)
        for hit_indices in indices:
            is_miss[hit_indices] = False
        miss_indices = np.flatnonzero(is_miss)
        is_plain = pc.match_substring_regex(
            words.take(miss_indices), f"^[{_LETTERS}]+[{_MARKS}]*$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & (
            self._spelling is not None
        )
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        indices.append(np.concatenate([plain_indices, other_indices]))
        ids.append(self._tokenise(words.take(plain_indices), words.take(other_indices)))
        self._memo.add(words.take(indices[-1]), ids[-1])
        ordered_ids = pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))
        return ordered_ids.cast(pa.large_list(ordered_ids.type.value_type))

    def _tokenise(self, plain_words: pa.Array, other_words: pa.Array) -> pa.Array:
        ids = [np.empty(0, self._id_type)]
        lengths = [np.empty(0, np.int64)]
        for words in (plain_words, other_words):
            for start in range(0, len(words), _WORDS_PER_CALL):
                batch = words[start : start + _WORDS_PER_CALL].to_pylist()
                if words is plain_words:
                    ids_per_word = self._from_model(batch, self._spelling)
                    batch_ids = chain.from_iterable(ids_per_word)
                    batch_lengths = np.array(list(map(len, ids_per_word)))
                else:
                    encoding = self._tokenizer.encode(
                        batch, is_pretokenized=True, add_special_tokens=False
                    )
                    word_indices = np.array(encoding.word_ids, np.int64)
                    batch_ids = encoding.ids
                    batch_lengths = np.bincount(word_indices, minlength=len(batch))
                ids.append(np.fromiter(batch_ids, self._id_type))
                lengths.append(batch_lengths)
        return to_list_column(np.concatenate(ids), np.concatenate(lengths))


class _WordCache:
    """Paged cache of token ids by word, limited to ``MEMO_BYTES``. Full pages are never copied."""

    def __init__(self) -> None:
        self._pages: list[pa.RecordBatch] = []

    def find(self, words: pa.Array) -> tuple[list[np.ndarray], list[pa.Array]]:
        """Look up distinct ``words`` and return, per page, the hits' indices in ``words`` and their token ids."""
        if not self._pages:
            return [], []
        matches = pc.index_in(
            pa.chunked_array([page["word"] for page in self._pages]), value_set=words
        )
        indices, ids, offset = [], [], 0
        for page in self._pages:
            page_matches = matches.slice(offset, len(page)).combine_chunks()
            indices.append(page_matches.drop_null().to_numpy())
            ids.append(page["ids"].filter(page_matches.is_valid()))
            offset += len(page)
        return indices, ids

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if self._pages and self._pages[-1].nbytes < MEMO_BYTES // _MEMO_PAGES:
            last_page = self._pages.pop()
            words = pa.concat_arrays([last_page["word"], words])
            ids = pa.concat_arrays([last_page["ids"], ids])
        self._pages.append(pa.record_batch({"word": words, "ids": ids}))
        while sum(page.nbytes for page in self._pages) > MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half of the pages.
            del self._pages[len(self._pages) // 2 :]


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and each text's end offset in them."""
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.flatten().dictionary_encode(), word_lists.offsets.to_numpy()[1:]


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str | os.PathLike, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a function that tokenizes batches of ``doc_id`` and ``text`` on executors.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Workers retain broadcast values across tasks, so the encoder and its cache are reused.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], end_id)
        for batch in iter_bounded_batches(batches):
            yield EncodedBatch(batch["doc_id"], *state["encoder"].encode(batch["text"]))

    return encode
