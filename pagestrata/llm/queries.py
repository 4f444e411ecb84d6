"""Queries that run this subpackage's operators, with production settings, on the tables in a directory."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pagestrata.llm import quality, whitening
from pagestrata.llm.collocations import mine_collocations
from pagestrata.llm.decontamination import flag_contamination
from pagestrata.llm.identifiers import IDENTIFIERS
from pagestrata.llm.near_duplicates import cluster_near_duplicates
from pagestrata.llm.neighbours import build_index
from pagestrata.llm.packing import split_into_chunks, pack_chunks
from pagestrata.llm.repeats import remove_duplicate_substrings
from pagestrata.llm.sanitisation import find_personal_data
from pagestrata.llm.text_statistics import compute_document_statistics
from pagestrata.llm.token_store import read_token_store, write_token_store
from pagestrata.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from pagestrata.llm.url_examples import generate_seed_examples
from pagestrata.llm.url_filter import Rule, classify_urls, train_url_model
from pagestrata.llm.warc import WarcArchive
from pagestrata.scratch import materialize, scratch_path

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Selects the documents held out from training to evaluate the toxicity model.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
# Selects the holdout set for the quality model.
QUALITY_HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
# Scale (steps per unit) and offset used to quantise embeddings to integers before whitening.
EMBEDDING_STEPS, EMBEDDING_OFFSET = 64, 1_000_000
VOCABULARY_FILE = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_END_ID = 2


def read_input(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``sf_dir``: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_input(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")


def resolve_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    return cluster_near_duplicates(read_input(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of their spans, and all sanitised spans."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return find_personal_data(
        read_input(spark, sf_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.doc_id",
        *(
            f"bigint(size(filter(identifiers, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('identifiers')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule if any.

    The model is trained on ``examples`` (``url`` and ``blocked``), which defaults to the seed examples.
    """
    model = train_url_model(
        generate_seed_examples(spark) if examples is None else examples
    )
    pages = read_input(spark, sf_dir, "pages").select("page_id", "url")
    return classify_urls(pages, model, URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of the deduplicated text."""
    return remove_duplicate_substrings(
        read_input(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC records to ``output`` or a scratch directory, then read back their metadata."""
    archive = WarcArchive(spark, output or scratch_path(spark, "archive"))
    archive.add_pages(read_input(spark, sf_dir, "pages"), datetime.now(UTC))
    return archive.captures().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = split_into_chunks(
        read_input(spark, sf_dir, "documents"),
        resolve_vocabulary_path(tokenizer_dir),
        PACKING_END_ID,
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_input(spark, sf_dir, "documents")
    scores = train_toxicity_model(documents, read_training_labels(spark, sf_dir)).score(
        documents
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
    )


def nearest_neighbours(
    spark: SparkSession, sf_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``every``."""
    embeddings = read_input(spark, sf_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter(f"vec_id % {every} = 0"), k)


def stored_tokens(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to ``output`` or a scratch directory, then read back a summary."""
    path = output or scratch_path(spark, "tokens")
    write_token_store(
        read_input(spark, sf_dir, "documents"),
        path,
        resolve_vocabulary_path(tokenizer_dir),
        STORE_END_ID,
    )
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, and report the matching items."""
    return flag_contamination(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    statistics = materialize(
        compute_document_statistics(read_input(spark, sf_dir, "documents"))
    )
    labels = read_input(spark, sf_dir, "labels").filter(
        f"NOT ({QUALITY_HOLDOUT_PREDICATE})"
    )
    scores = quality.train_from_statistics(statistics, labels).score_statistics(
        statistics
    )
    return scores.selectExpr(
        "doc_id",
        f"{QUALITY_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {quality.QUALITY_THRESHOLD}) AS predicted",
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the counts used to score them."""
    return mine_collocations(read_input(spark, sf_dir, "documents"))


def whitened_embeddings(
    spark: SparkSession, sf_dir: str, num_components: int = 32
) -> DataFrame:
    """Whiten the quantised embeddings and return one row per vector and leading component, with diagnostics."""
    valid_vectors = whitening.select_valid_vectors(
        read_input(spark, sf_dir, "embeddings")
    )
    quantised = whitening.quantise(valid_vectors, EMBEDDING_STEPS, EMBEDDING_OFFSET)
    model = whitening.fit_whitening(quantised, num_components)
    whitened = materialize(
        model.apply(whitening.add_exact_deviation(quantised)).drop("vector")
    )
    explained_expr = f"CAST(array({', '.join(f'{ratio}D' for ratio in model.explained)}) AS ARRAY<DOUBLE>)"
    return whitened.selectExpr(
        "* EXCEPT (whitened)", "posexplode(whitened) AS (place, value)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        "n",
        "deviation",
        "value AS whitened",
        f"{explained_expr}[place] AS explained",
        f"{whitening.identity_error(whitened)}D AS identity_error",
    )
