"""Tests for the FEAST contour-integration eigensolver and whitening, using a dense eigensolver as a reference."""

import math

import numpy as np
import pytest

from pagestrata.llm import feast, queries
from pagestrata.llm.whitening import fit_whitening, identity_error, select_valid_vectors
from tests.expectations import rows_of
from tests.model.basics import InputTables

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
SPECTRA = {
    "even": np.linspace(1, 2, 48),
    "steep": np.logspace(0, -8, 48),
    "repeated": np.repeat([5.0, 3.0, 3.0 + 1e-9, 1.0], 12),
    "flat": np.ones(48),
    "low_rank": np.append(np.arange(1.0, 6.0), np.zeros(43)),
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(spectrum):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum),) * 2)).Q
    return basis * spectrum @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(spark, name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    expected = np.sort(SPECTRA[name][SPECTRA[name] > 0])[::-1][:32]
    eigenvalues, eigenvectors = feast.compute_leading_eigenpairs(spark, matrix, 32)
    assert eigenvalues == pytest.approx(expected, abs=1e-13 * expected[0], rel=0)
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-13 * expected[0]
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-9
    )


@pytest.mark.parametrize(
    "matrix",
    [make_matrix_with_spectrum(SPECTRA["even"]), np.diag([2.0, 0.0, 1.0, 1.0])],
)
def test_inertia_counts_eigenvalues_above_shift(matrix):
    shifts = np.linspace(-0.513, 2.507, 40)
    expected = (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
    assert feast.InertiaCounter(matrix).above(shifts).tolist() == expected.tolist()


def test_missed_eigenvalue_raises_error():
    with pytest.raises(ArithmeticError):
        feast.compute_interval_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["flat"]),
            feast.SpectralInterval(0.5, 1.5, count=48, nearby=10),
        )


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark):
    samples = np.random.default_rng(4).normal(1e9, [1, 2, 3], (40, 3)).tolist()
    valid_rows = [*enumerate(samples), (0, samples[0]), (None, samples[1])]
    invalid_rows = [
        (50, None),
        (51, [1.0, None, 2.0]),
        (52, [math.nan] * 3),
        (53, [1.0, 2.0, 3.0, -math.inf]),
    ]
    input_df = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS whitened"
    )
    vectors_df = select_valid_vectors(input_df)
    model = fit_whitening(vectors_df, 5)
    matrix = np.array([vector for _, vector in valid_rows]) - 1e9
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1], rel=1e-12
    )
    assert (
        model.moments.count == len(valid_rows)
        and identity_error(model.apply(vectors_df)) < 1e-12
    )
    padded_df = select_valid_vectors(
        spark.createDataFrame([(1, []), (2, [1.0]), (3, [0.0, 0.0])], SCHEMA)
    )
    assert [row["vector"] for row in rows_of(padded_df)] == [[0, 0], [1, 0], [0, 0]]


@pytest.mark.parametrize(
    ("vectors", "rows"),
    [
        ([], 0),
        ([[], []], 0),
        ([[0.3, 0.1]] * 3, 0),
        ([[0.0, 0.0], [1.0, 2.0], [2.0, 4.0], [1e30, 0.0]], 3),
    ],
)
def test_omits_zero_variance_components(spark, tmp_path, vectors, rows):
    spark.createDataFrame(list(enumerate(vectors)), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = rows_of(queries.whitened_embeddings(spark, str(tmp_path)))
    assert [(row["component"], round(row["explained"], 9)) for row in actual] == [
        (1, 1)
    ] * rows


def test_whitened_sample_matches_dense_solver(spark, sample_dir):
    embedding_rows = InputTables(sample_dir)["embeddings"]
    x = (
        np.floor(64 * np.array([row["embedding"] for row in embedding_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / len(x) ** 3
    )
    expected = (scaled_deviations / len(x) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-33:-1
    ]
    actual = queries.whitened_embeddings(spark, sample_dir).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    columns = {
        name: actual[name].to_numpy().reshape(len(x), 32)
        for name in actual.column_names
    }
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    assert np.abs(columns["whitened"] - signs * expected).max() < 1e-9
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == len(x)
    ).all()
    assert (columns["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert (
        np.abs(columns["explained"] - eigenvalues[:-33:-1] / eigenvalues.sum()).max()
        < 1e-14
    )
    assert (
        len(np.unique(columns["identity_error"])) == 1
        and columns["identity_error"].max() < 1e-10
    )
