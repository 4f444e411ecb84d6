"""Tests that compare each catalog query with its reference SQL and brute-force reference model."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagestrata.queries.catalog import WRITING_QUERIES
from tests import written
from tests.expectations import (
    REFERENCE_MODELS,
    UNCHECKED_COLUMNS,
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    expected_results,
    rows_of,
)
from tests.model.basics import InputTables

APPROXIMATE_QUERIES = {
    "approx_distinct_links",
    "approx_fetch_durations",
    "weapon_type_fill",
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, sample_dir, outputs):
    """Submit the selected queries concurrently, since a single query leaves most cores idle."""
    input_dirs = {"odd": odd_dir, "sample": sample_dir}

    def run_query(name, dataset):
        output_kwargs = (
            {"output": str(outputs / dataset / name)} if name in WRITING_QUERIES else {}
        )
        df = QUERIES[name](spark, input_dirs[dataset], **output_kwargs)
        return input_dirs[dataset], df.columns, rows_of(df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    cases = dict.fromkeys((case["name"], case["tables"]) for case in selected_params)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - APPROXIMATE_QUERIES))
def test_query_returns_expected_rows(results, name, tables):
    input_dir, columns, rows = results[name, tables].result()
    checked_columns = [
        column for column in columns if column not in UNCHECKED_COLUMNS.get(name, [])
    ]
    assert rows or tables == "sample"
    for expected in expected_results(name, input_dir):
        assert_same_rows(rows, expected, checked_columns)


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", sorted(WRITING_QUERIES))
def test_query_writes_expected_files_to_output_dir(
    results, outputs, spark, name, tables
):
    input_dir, _, rows = results[name, tables].result()
    assert any(
        path.suffix in (".parquet", ".json", ".html")
        for path in (outputs / tables / name).rglob("*")
    )
    getattr(written, name)(
        written.QueryOutput(spark, outputs / tables / name),
        InputTables(input_dir),
        rows,
    )


def test_every_exact_query_has_reference_implementation():
    assert (
        QUERIES.keys() - REFERENCE_SQL.keys() - REFERENCE_MODELS.keys()
        == APPROXIMATE_QUERIES
    )
