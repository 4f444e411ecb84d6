"""Tests for token encoding, sequence packing and the token store, using the tokenizer as a reference."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagestrata.llm import packing, tokens
from pagestrata.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_chunks,
    pack_chunks,
)
from pagestrata.llm.token_store import (
    compress_block,
    decompress_block,
    read_chunk_index,
    read_token_store,
    write_token_store,
)
from tests.llm.models import assert_contiguous

END = 2
EDGE_CASE_FRAGMENTS = [
    *"aB9.'s \t\n\r\v\f\x1c\x85\xa0\u2003\u0301ΣİßÉ😀中\0",
    "<|endoftext|>",
    "'ll",
    "  ",
    "word",
]


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture
def rows(prose):
    texts = [prose.text(prose.randint(1, 60)) for _ in range(150)] + [
        None,
        "",
        " ",
        "a " * 63,
        prose.text(9_000),
    ]
    return list(zip(prose.sample(range(-500, 500), len(texts)), texts, strict=True))


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(vocabulary, name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 3_000)
    path = Path(vocabulary).with_name(name)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = tokens.Encoder(path.read_text(encoding="utf-8"), END)
    for _ in range(30):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 25)))
            for _ in range(40)
        ]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, END]
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_direct_model_encoding_matches_tokenizer_for_plain_words(vocabulary, encode):
    encoder = tokens.Encoder(Path(vocabulary).read_text(encoding="utf-8"), END)
    rng = random.Random(2)
    words = [
        "".join(
            rng.choices(tokens._LETTERS, k=1 + n % 9)
            + rng.choices(tokens._MARKS, k=n % 4)
        )
        for n in range(5_000)
    ]
    assert encoder._spelling
    assert encoder.encode(pa.array([" ".join(words)]))[0].tolist() == encode(
        " ".join(words)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_assigns_each_item_to_fullest_sequence_that_fits(case):
    capacity, lengths = case
    sequence_lengths = []
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        sequence_lengths += [] if offset else [0]
        assert sequence_lengths[sequence_id] == offset
        sequence_lengths[sequence_id] += length


def test_packing_keeps_each_token_once_and_splits_only_long_documents(
    documents, rows, vocabulary, encode
):
    packed_df = pack_chunks(
        split_into_chunks(documents(rows), vocabulary, END, 64),
        64,
        pieces_per_group=400,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }
    expected = {doc_id: encode(text) for doc_id, text in rows}
    assert assert_contiguous(chunks, "doc_id", "start", "length") == {
        n: len(ids) for n, ids in expected.items()
    }
    sequence_lengths = assert_contiguous(chunks, "sequence_id", "offset", "length")
    for chunk in chunks:
        packed_ids = decode_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        assert packed_ids == expected[chunk.doc_id][chunk.start :][:64]
    for n, length in sequence_lengths.items():
        assert decode_token_ids(sequences[n].ids)[length:] == [7] * (
            64 - length if length.bit_count() > 1 else 0
        )
    assert sum(sequence_lengths.values()) > 0.98 * 64 * len(sequence_lengths)


def test_sequences_with_power_of_two_length_are_not_padded(spark):
    expected_lengths = {1: 1, 1023: 2048, 1024: 1024, 1025: 2048, 2048: 2048}
    chunks = [(n, n, 0, 0, n, b"\1\0\0\0" * n) for n in expected_lengths]
    packed_df = spark.createDataFrame(
        chunks, ["sequence_id", "doc_id", "start", "offset", "length", "ids"]
    )
    assert {
        row.length: len(decode_token_ids(row.ids))
        for row in assemble_sequences(packed_df, 0).collect()
    } == expected_lengths


def test_packing_keeps_duplicate_rows_and_null_ids(documents, vocabulary):
    packed_df = pack_chunks(
        split_into_chunks(
            documents([(1, "a"), (1, "a"), (None, "a b")]), vocabulary, END
        )
    )
    assert sorted((row.offset, row.doc_id) for row in packed_df.collect()) == [
        (0, None),
        (3, 1),
        (5, 1),
    ]
    assert (
        pack_chunks(split_into_chunks(documents([]), vocabulary, END)).collect() == []
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1),
    st.sampled_from(["bytes", "bits"]),
    st.integers(1, 4),
)
def test_block_compression_round_trips(values, layout, width):
    ids = np.array([value % 256**width for value in values], np.uint32)
    frames = compress_block(ids, layout, width)
    assert len(frames) == width * {"bytes": 1, "bits": 8}[layout]
    assert decompress_block(frames, layout, len(ids)).tolist() == ids.tolist()


def test_corrupted_byte_plane_fails_checksum():
    low, high = compress_block(np.arange(200, dtype=np.uint32), "bytes", 2)
    with pytest.raises(zstandard.ZstdError):
        decompress_block([low[:50] + b"?" + low[51:], high], "bytes", 200)


@pytest.mark.parametrize("layout", ["bytes", "bits"])
def test_sharded_store_round_trips_in_doc_id_order(
    spark, rows, vocabulary, encode, tmp_path, layout
):
    session, path = spark.newSession(), str(tmp_path)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_rows = [(None, "no id"), *sorted([*rows, rows[0]], key=lambda row: row[0])]
    input_df = session.createDataFrame(
        sorted_rows[::-1], "doc_id BIGINT, text STRING"
    ).selectExpr("*", "0 AS shard")
    write_token_store(input_df, path, vocabulary, END, layout, block_size=50)
    stored = sorted(
        read_token_store(session, path).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, decode_token_ids(row.ids)) for row in stored] == [
        (n, encode(text)) for n, text in sorted_rows
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored[:-1]]
    ).tolist()

    index = read_chunk_index(session, path).selectExpr("*", "0 AS store").collect()
    assert assert_contiguous(index, "store", "start", "n_ids") == {
        0: stored[-1].start + stored[-1].n_tokens
    }
    assert 1 < len({row.shard for row in index}) < len(index)
    token_range = range(stored[40].start + 1, stored[60].start + 1)
    assert (
        sorted(
            read_token_store(session, path, token_range).collect(),
            key=lambda row: row.start,
        )
        == stored[40:61]
    )
    assert read_token_store(session, path, range(10**9, 10**10)).collect() == []


def test_empty_input_writes_empty_store(spark, documents, vocabulary, tmp_path):
    write_token_store(documents([]), str(tmp_path), vocabulary, END)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_batched_packing_matches_whole_group_packing(spark, monkeypatch):
    class BatchSizeCheckingPacker(packing._Packer):
        def place(self, lengths):
            assert len(lengths) <= 7
            return super().place(lengths)

    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(n, 0, rng.randint(1, 64), bytes([n])) for n in range(200)]
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = list(
        zip(
            sorted_rows,
            *pack_best_fit([row[2] for row in sorted_rows], 64),
            strict=True,
        )
    )
    monkeypatch.setattr(packing, "_Packer", BatchSizeCheckingPacker)
    chunks_df = session.createDataFrame(
        rows, "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY"
    )
    packed_rows = pack_chunks(chunks_df, 64, expected_pieces=200).collect()
    assert sorted(
        (row[:4], row.sequence_id, row.offset) for row in packed_rows
    ) == sorted(expected)


def test_caching_new_words_does_not_copy_cache(vocabulary, prose, encode, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 4 << 20)
    encoder = tokens.Encoder(Path(vocabulary).read_text(encoding="utf-8"), END)
    warmup_texts = [prose.text(10_000) for _ in range(8)]
    for text in warmup_texts:
        encoder.encode(pa.array([text]))
    text = " ".join([prose.text(5), *(text.split()[7] for text in warmup_texts)])
    expected, texts = encode(text), pa.array([text])
    tracemalloc.start()
    ids, _ = encoder.encode(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.tolist() == expected and peak_bytes < 100_000
