"""Tests for the built-in queries and the pipeline on the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pagestrata.llm import queries, queries_sql
from tests.expectations import assert_same_rows, rows_of, run_sql
from tests.llm import models
from tests.model.basics import InputTables

QUERIES = (
    queries.near_duplicates,
    queries.personal_data,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.archived_pages,
    queries.packed_pieces,
    queries.nearest_neighbours,
    queries.stored_tokens,
    queries.benchmark_contamination,
)


@pytest.fixture(scope="module")
def stages_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, larger_sample_dir, stages_dir):
    """Run all queries concurrently, since a single query leaves most cores idle."""
    query_args = {
        corpus_pipeline.run: [sample_dir, str(stages_dir)],
        queries.toxicity_scores: [larger_sample_dir],
    }
    query_args |= dict.fromkeys(QUERIES, [sample_dir])
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: rows_of(query_fn(spark, *query_args[query_fn])), query
            )
            for query in query_args
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def data(sample_dir):
    return InputTables(sample_dir)


@pytest.fixture(scope="module")
def texts(data):
    return {row["doc_id"]: row["text"] for row in data["documents"]}


@pytest.fixture(scope="module")
def tokenize(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda texts, eos_id: {
        n: [*tokenizer.encode(texts[n], add_special_tokens=False).ids, eos_id]
        for n in texts
    }


def token_ids_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def index_by_doc_id(rows, *columns):
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }


def assert_packed(pieces, ids):
    assert models.assert_contiguous(pieces, "doc_id", "start", "length") == {
        n: len(token_ids) for n, token_ids in ids.items()
    }
    assert all(
        row["ids_crc32"]
        == token_ids_crc32(ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )
    sequence_lengths = models.assert_contiguous(
        pieces, "sequence_id", "offset", "length"
    ).values()
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.97 * 2048 * len(
        sequence_lengths
    )


def test_near_duplicates(result_of, texts):
    assert index_by_doc_id(
        result_of(queries.near_duplicates), "class_id"
    ) == models.near_duplicate_clusters(texts)


def test_personal_data(result_of, texts):
    actual = index_by_doc_id(
        result_of(queries.personal_data),
        "spans",
        "base_sha256",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
    )
    assert actual.keys() == texts.keys()
    for doc_id, (spans, digest, *counts) in actual.items():
        base_spans = [
            "{}:{}:{}".format(*span) for span in models.identifier_spans(texts[doc_id])
        ]
        assert digest == sha256_hex(",".join(base_spans).encode()) and set(
            base_spans
        ) <= set(spans.split(","))
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]


def test_url_verdicts(result_of, sample_dir):
    rows = result_of(queries.url_verdicts)
    assert {row["verdict"] for row in rows} == {"allow", "block"}
    rule_verdicts = [row | {"verdict": row["rule"] and row["verdict"]} for row in rows]
    assert_same_rows(
        rule_verdicts,
        run_sql(queries_sql.URL_VERDICTS_SQL, sample_dir),
        ["page_id", "host", "path", "rule", "verdict"],
    )


def test_repeated_passages(result_of, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert index_by_doc_id(
        result_of(queries.repeated_passages),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            len(encoded[doc_id]),
            len(encoded[doc_id]) - len(retained),
            len(spans),
            sha256_hex(retained),
        )
        for doc_id, spans, retained in models.remove_repeated_substrings(
            encoded.items(), 50
        )
    }


def test_archived_pages(result_of, sample_dir):
    expected = run_sql(queries_sql.ARCHIVED_PAGES_SQL, sample_dir)
    assert_same_rows(result_of(queries.archived_pages), expected, list(expected[0]))


def test_packed_pieces(result_of, texts, tokenize):
    assert_packed(result_of(queries.packed_pieces), tokenize(texts, 1))


def test_toxicity_scores_on_held_out_labels(result_of, larger_sample_dir):
    labels = index_by_doc_id(InputTables(larger_sample_dir)["labels"], "toxic")
    scored = index_by_doc_id(
        result_of(queries.toxicity_scores), "held_out", "predicted", "score"
    )
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, (held_out, _, _) in scored.items()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, predicted, score in scored.values()
    )
    y_true, y_pred = np.array(
        [(toxic, scored[n][1]) for n, toxic in labels.items() if scored[n][0]]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.7


def test_nearest_neighbours(result_of, data):
    vectors = {row["vec_id"]: row["embedding"] for row in data["embeddings"]}
    expected = {
        (row[0], row[2])
        for row in models.nearest(vectors, [n for n in vectors if n % 50 == 0], 5)
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in result_of(queries.nearest_neighbours)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_stored_tokens(result_of, texts, tokenize):
    ids = tokenize(texts, 2)
    starts = np.cumsum([0, *map(len, ids.values())])
    expected = {
        n: (start, len(ids[n]), token_ids_crc32(ids[n]))
        for n, start in zip(ids, starts, strict=False)
    }
    assert (
        index_by_doc_id(
            result_of(queries.stored_tokens), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_benchmark_contamination(result_of, data, texts):
    expected = models.overlap_words(texts, [row["text"] for row in data["benchmark"]])
    assert (
        index_by_doc_id(result_of(queries.benchmark_contamination), "overlap_words")
        == expected
    )
    assert any(expected.values())


def test_each_pipeline_stage_consumes_previous_stage_output(
    result_of, stages_dir, data, texts, tokenize
):
    pieces = result_of(corpus_pipeline.run)
    tables = [
        pq.read_table(stages_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == list(data["documents"][0]) for table in tables)
    non_toxic, deduplicated, decontaminated, sanitised = (
        index_by_doc_id(table.to_pylist(), "text") for table in tables
    )

    assert non_toxic.items() < texts.items()
    assert deduplicated.keys() == set(
        models.near_duplicate_clusters(non_toxic).values()
    )
    overlaps = models.overlap_words(
        deduplicated, [row["text"] for row in data["benchmark"]]
    )
    assert (
        decontaminated.keys()
        == sanitised.keys()
        == {n for n in deduplicated if not overlaps[n]}
    )
    assert all(
        (sanitised[n] != decontaminated[n])
        == bool(models.identifier_spans(decontaminated[n]))
        for n in decontaminated
    )
    assert not any(map(models.identifier_spans, sanitised.values()))
    assert index_by_doc_id(tables[-1].to_pylist(), "n_chars") == {
        n: len(text) for n, text in sanitised.items()
    }
    assert_packed(pieces, tokenize(sanitised, 1))
