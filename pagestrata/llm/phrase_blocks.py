"""Dictionary-encode the corpus into shards so that repeated scans do not have to tokenise it again.

A *block* holds texts from one language and shard. Its ``vocabulary`` lists the distinct words, and ``ids``
encodes the texts as indices into that list. Id 0 is the segment delimiter, which phrases never span.
"""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagestrata.llm.arrays import mix64, concat_ranges
from pagestrata.llm.corpus import iter_bounded_batches
from pagestrata.operators.partitions import repartition_small_input
from pagestrata.scratch import scratch_path
from pagestrata.sqltext import quote

UNKNOWN_LANGUAGE = "und"

_BLOCK_SCHEMA = "lang STRING, words BIGINT, vocabulary BINARY, ids BINARY, shard INT"
_BATCH_BYTES = 16 << 20
# Normalisation maps every segment delimiter to a full stop, tabs to spaces, and A-Z to lower case.
_SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {'.' * len(_SEGMENT_DELIMITERS)}".encode(),
)


class PhraseBlock(NamedTuple):
    """An in-memory dictionary-encoded block. Each word in ``vocabulary`` is terminated by a space."""

    number: int
    lang: str
    vocabulary: bytes
    ids: np.ndarray

    def words(self) -> pa.Array:
        """Return the vocabulary as a string array indexed by word id."""
        return _split_words(self.vocabulary).cast(pa.string())

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent hashes of each (language, word), indexed by id and stable across blocks."""
        data = np.frombuffer(self.vocabulary, np.uint8)
        lengths = np.diff(np.flatnonzero(data == ord(" ")), prepend=-1)
        salts = np.frombuffer(
            hashlib.blake2b(self.lang.encode(), digest_size=16).digest(), np.uint64
        )
        byte_hashes = mix64(concat_ranges(0, lengths) << 8 | data)
        starts = np.cumsum(lengths) - lengths
        sums = np.add.reduceat(byte_hashes, starts)
        square_sums = np.add.reduceat(byte_hashes**2, starts)
        return mix64(sums + salts[0]), mix64(square_sums + salts[1])


def write_blocks(documents: DataFrame, num_shards: int) -> DataFrame:
    """Tokenise the documents once and write the blocks to Parquet, partitioned by ``shard``.

    Each shard is a uniform sample of the corpus. Rows have the :class:`PhraseBlock` fields and a ``words`` count.
    """
    lang_expr = "CAST(lang AS STRING)" if "lang" in documents.columns else "NULL"
    texts = documents.selectExpr(
        f"make_valid_utf8(coalesce({lang_expr}, {quote(UNKNOWN_LANGUAGE)})) AS lang",
        f"int(pmod(xxhash64(doc_id, octet_length(text)), {num_shards})) AS shard",
        "CAST(make_valid_utf8(coalesce(CAST(text AS STRING), '')) AS BINARY) AS text",
    )
    spark = documents.sparkSession
    path = scratch_path(spark, "blocks")
    blocks = repartition_small_input(texts, documents).mapInArrow(
        _encode_blocks, _BLOCK_SCHEMA
    )
    blocks = blocks.selectExpr("monotonically_increasing_id() AS number", "*")
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.options(**options).parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(blocks.schema).parquet(path)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[PhraseBlock]:
    """Deserialise rows written by :func:`write_blocks` into :class:`PhraseBlock` objects."""
    for batch in batches:
        for row_index in range(len(batch)):
            raw_block = PhraseBlock(
                *(batch[name][row_index].as_py() for name in PhraseBlock._fields)
            )
            yield raw_block._replace(ids=np.frombuffer(raw_block.ids, np.int32))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (lang, shard), texts in _group_texts(batches):
        normalised = (
            b".".join([b"", *texts])
            .translate(_NORMALISATION_TABLE)
            .replace(b".", b" . ")
        )
        encoded = _split_words(normalised).dictionary_encode()
        ids = encoded.indices.to_numpy()
        yield pa.record_batch(
            {
                "lang": [lang],
                "words": [int(np.count_nonzero(ids))],
                "vocabulary": [b" ".join([*encoded.dictionary.to_pylist(), b""])],
                "ids": [ids.tobytes()],
                "shard": pa.array([shard], pa.int32()),
            }
        )


def _group_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], list[bytes]]]:
    """Group texts by language and shard, flushing after about ``_BATCH_BYTES`` of input."""
    groups, buffered_bytes = defaultdict(list), 0
    for batch in iter_bounded_batches(batches):
        for row in batch.to_pylist():
            groups[row["lang"], row["shard"]].append(row["text"])
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield from groups.items()
            groups, buffered_bytes = defaultdict(list), 0
    yield from groups.items()


def _split_words(text: bytes) -> pa.Array:
    tokens = pc.split_pattern(pa.array([text], pa.large_binary()), " ").flatten()
    return tokens.filter(pc.greater(pc.binary_length(tokens), 0))
