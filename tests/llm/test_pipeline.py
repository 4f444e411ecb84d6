"""Pipeline tests on edge-case rows and empty tables. All texts, insults and addresses are synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import models
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES, RandomTextGenerator

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMN_NAMES,
    "document",
    "kept",
    "item_id",
    "class_id",
    "sequence_id",
    "offset",
    "odd name.",
]
CLEAN, TOXIC = range(100, 300), range(300, 330)


def make_edge_case_rows():
    prose = RandomTextGenerator(11)
    long_text = prose.text(20_000)
    duplicate_text = prose.text(50)
    passage = prose.text(30)
    null_id_passage = prose.text(30)
    documents = [
        (1, None),
        (2, ""),
        (3, long_text, "en"),
        (4, prose.edited(long_text, 20)),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, prose.text(20)),
        (6, f"{prose.text(60)} {prose.edited(passage, 2)}"),
        (7, f"{null_id_passage} {prose.text(60)}"),
        (8, "Write to ann@mail.example today."),
        *((n, prose.text(30)) for n in CLEAN),
        *((n, f"{prose.text(30)} pathetic idiot") for n in TOXIC),
    ]
    labels = [(n, int(n in TOXIC)) for n in range(100, 330, 2)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 0),
    ]
    benchmark = [
        (1, passage),
        (1, passage),
        (None, null_id_passage),
        (2, None),
        (3, ""),
    ]
    return {"documents": documents, "labels": labels, "benchmark": benchmark}


def run_on(folder, tables):
    for name, column_types in SCHEMAS.items():
        rows = [
            dict(zip(column_types, row, strict=False)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, pa.schema(column_types))
        for column in (
            column for column in EXTRA_COLUMNS if column not in column_types
        ):
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    corpus_pipeline.main([str(folder), str(folder / "stages")])
    return {
        name: pq.read_table(folder / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stages_of(spark, tmp_path_factory):
    """Run the pipeline on both datasets concurrently, since a single run leaves most cores idle."""
    with ThreadPoolExecutor(2) as pool:
        futures = {
            name: pool.submit(run_on, tmp_path_factory.mktemp(name), tables)
            for name, tables in {"odd": make_edge_case_rows(), "empty": {}}.items()
        }
        yield lambda name: futures[name].result()


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("toxicity", [None, 1, 2, 3, 4, 5, 5, 6, 7, 8]),
        ("near_dedup", [None, 1, 3, 5, 6, 7, 8]),
        ("decontamination", [None, 1, 3, 5, 8]),
        ("pii", [None, 1, 3, 5, 8]),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_columns(stages_of, stage, kept):
    table = stages_of("odd")[stage]
    assert Counter(table["doc_id"].to_pylist()) == Counter([*kept, *CLEAN])
    assert table.column_names == [*SCHEMAS["documents"], *EXTRA_COLUMNS]
    assert {value for name in EXTRA_COLUMNS for value in table[name].to_pylist()} == {
        "mine"
    }


def test_only_text_containing_pii_is_modified(stages_of):
    input_texts = {row[0]: row[1] for row in make_edge_case_rows()["documents"]}
    changed_rows = [
        row
        for row in stages_of("odd")["pii"].to_pylist()
        if row["text"] != input_texts[row["doc_id"]]
    ]
    # "write", "to" and "today" occur in no other document, so they count as disclosing the address.
    expected = "[REMOVED] [REMOVED] [EMAIL] [REMOVED]."
    assert [(row["text"], row["n_chars"]) for row in changed_rows] == [(expected, 38)]


def test_remaining_rows_are_packed_without_truncation(stages_of, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = stages_of("odd")["packing"].to_pylist()
    assert models.assert_contiguous(pieces, "sequence_id", "offset", "length")
    lengths = Counter()
    for piece in pieces:
        lengths[piece["doc_id"]] += piece["length"]
    assert lengths == {
        row["doc_id"]: len(
            tokenizer.encode(row["text"] or "", add_special_tokens=False)
        )
        + 1
        for row in stages_of("odd")["pii"].to_pylist()
    }


def test_empty_input_produces_empty_stages_with_same_columns(stages_of):
    for name, table in stages_of("empty").items():
        assert (
            len(table) == 0
            and table.column_names == stages_of("odd")[name].column_names
        )
