"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage processes the full text without truncation
and returns an empty table for empty input. All stages except the last preserve every column, regardless
of its name or null values.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagestrata.llm.decontamination import drop_contaminated
from pagestrata.llm.near_duplicates import drop_near_duplicates
from pagestrata.llm.packing import assemble_sequences, pack_documents
from pagestrata.llm.queries import (
    PACKING_END_ID,
    read_input,
    read_training_labels,
    resolve_vocabulary_path,
)
from pagestrata.llm.sanitisation import sanitise
from pagestrata.llm.toxicity import train_toxicity_model
from pagestrata.scratch import scratch_path, scratch_space
from pagestrata.session import build_session
from pagestrata.sqltext import with_columns

# Shorter benchmark items, such as "Yes.", are common phrases that also occur in uncontaminated documents.
MIN_ITEM_WORDS = 4
PAD_ID = 0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on ``docs`` and drop the documents it flags as toxic.

    Null and empty texts get the lowest score. Rows with the same id are kept or dropped together, and rows
    with a null id are kept. Null labels are treated as unlabelled. If there are no labels, the classifier
    is trained on the seed voters' output alone.
    """
    return train_toxicity_model(docs, read_training_labels(spark, sf_dir)).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Identical rows are collapsed into one. Null and blank texts are treated as duplicates of each other.
    Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item of at least ``MIN_ITEM_WORDS`` words.

    Null and empty texts never match, in either table. Rows with the same id are kept or dropped together,
    and rows with a null id are kept.
    """
    return drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark"), min_item_words=MIN_ITEM_WORDS
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, and recompute ``n_chars`` if present.

    All rows are kept, regardless of id. Texts without identifiers, including null and empty ones, are
    unchanged.
    """
    sanitised = sanitise(docs)
    return (
        with_columns(sanitised, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else sanitised
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence.

    A null or empty text produces only the end token. Duplicate rows and rows with a null id are packed like
    any other row. Chunks of equal length are ordered by id, and extra columns are dropped.
    """
    return with_columns(
        pack_documents(docs, resolve_vocabulary_path(), PACKING_END_ID),
        ids_crc32="crc32(ids)",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the last stage.

    Each stage's output is written as Parquet under ``output`` (by default a new shared scratch directory)
    and read back. A stage's intermediate tables are deleted as soon as it finishes.
    """
    output_dir = output or scratch_path(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the assembled ``sequences`` table."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder that gets one table per stage")
    args = parser.parse_args(argv)
    chunks_df = run(build_session(), args.tables, args.output)
    assemble_sequences(chunks_df, PAD_ID).write.parquet(f"{args.output}/sequences")


if __name__ == "__main__":
    main()
