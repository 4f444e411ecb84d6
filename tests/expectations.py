"""Reference results for the catalog queries, and helpers for comparing rows."""

from collections import Counter
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

import duckdb

from pagestrata import queries
from pagestrata.queries.catalog import QUERIES
from tests.model import jobs, loading, logs, merging, pages, repair
from tests.model.basics import InputTables

_SQL_MODULES = [
    import_module(f"{queries.__name__}.{path.stem}")
    for path in sorted(Path(queries.__file__).parent.glob("*_sql.py"))
]
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in _SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}
REFERENCE_MODELS = {
    name: getattr(module, name)
    for module in (pages, loading, merging, jobs, repair, logs)
    for name in QUERIES
    if hasattr(module, name)
}
# Columns with implementation-defined values; dedicated tests cover them.
UNCHECKED_COLUMNS = {"raw_layer_rows": ["payload"], "alliance_extend": ["id_alliance"]}


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def expected_results(query_name, data_dir):
    """Yield the results of the query's reference SQL and brute-force model, where available."""
    if query_name in REFERENCE_SQL:
        yield run_sql(REFERENCE_SQL[query_name], data_dir)
    if query_name in REFERENCE_MODELS:
        yield list(REFERENCE_MODELS[query_name](InputTables(data_dir)))


def rows_of(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, columns):
    """Assert that the rows match on ``columns``, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(tuple(_normalize_value(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"{columns}\nunexpected: {unexpected[:4]}\nmissing: {missing[:4]}"


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
