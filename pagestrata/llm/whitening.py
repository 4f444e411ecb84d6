"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Each task aggregates the moments of its own rows, :mod:`.feast` computes the eigenvectors of the covariance,
and the projection takes one more scan. Vectors are never shuffled.

    vectors = select_valid_vectors(embeddings)
    whitened = fit_whitening(vectors, num_components=32).apply(vectors)
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from pagestrata.llm.arrays import to_list_column
from pagestrata.llm.feast import compute_leading_eigenpairs
from pagestrata.llm.sums import tree_sum
from pagestrata.sqltext import sql, with_columns

# Caps the covariance matrix, which the driver holds and broadcasts, at 134 MB.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. Rows of ``components`` are unit eigenvectors, by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``, the scaled projection of ``vector`` onto the components, preserving other columns."""
        mean = self.moments.mean
        projection = vectors.sparkSession.sparkContext.broadcast(
            self.components.T / np.sqrt(self.variances)
        )

        def project(column: pa.Array) -> pa.Array:
            whitened = (_column_to_matrix(column, len(mean)) - mean) @ projection.value
            return to_list_column(
                whitened.ravel(), np.full(len(column), whitened.shape[1])
            )

        return vectors.withColumn(
            "whitened", arrow_udf(project, "ARRAY<DOUBLE>")("vector")
        )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, cast to a fixed-length ``vector`` of doubles.

    Rows are dropped if the vector is null or contains a null or non-finite value. Zero vectors, duplicate rows
    and rows with a null id are kept. Shorter vectors are zero-padded, and other columns are ignored.
    """
    valid_df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).filter("forall(vector, x -> abs(x) < double('infinity'))")
    min_dim, max_dim = valid_df.selectExpr(
        "min(size(vector))", "max(size(vector))"
    ).first()
    if min_dim == max_dim:
        return valid_df
    return with_columns(
        valid_df, vector=f"concat(vector, array_repeat(0D, {max_dim} - size(vector)))"
    )


def quantise(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """Quantise each element to ``floor(scale * x) + offset``, dropping rows where a scaled value exceeds 62 bits."""
    in_range_df = vectors.filter(f"forall(vector, x -> abs({scale} * x) < {2**62}D)")
    return with_columns(
        in_range_df,
        vector=f"transform(vector, x -> try_add(floor({scale} * x), {offset}L))",
    )


def add_exact_deviation(vectors: DataFrame) -> DataFrame:
    """Add ``n``, the count of integer vectors, and ``deviation``, the squared norm of ``n * vector - sum``.

    ``deviation`` ranks vectors by distance from the mean without rounding error. It is null on 64-bit overflow.
    """
    sums = sql(
        """SELECT place, count(*) AS n, try_sum(x) AS total
           FROM $vectors LATERAL VIEW posexplode(vector) AS place, x GROUP BY place""",
        vectors=vectors,
    )
    sums = sorted(sums.collect())
    totals = ", ".join("NULL" if row.total is None else f"{row.total}L" for row in sums)
    diffs_expr = f"""zip_with(vector, CAST(array({totals}) AS ARRAY<BIGINT>),
                        (x, total) -> try_subtract(try_multiply(n, x), total))"""
    with_count_df = with_columns(vectors, n=f"{sums[0].n if sums else 0}L")
    squared_norm_expr = f"aggregate({diffs_expr}, 0L, (done, gap) -> try_add(done, try_multiply(gap, gap)))"
    return with_columns(with_count_df, deviation=squared_norm_expr)


def compute_moments(df: DataFrame, column: str = "vector") -> Moments:
    """Compute the moments of a column of equal-length vectors in two passes, centring before multiplying."""
    vectors = df.select(col(column).alias("vector"))
    first_row = vectors.select(size("vector")).first()
    dim = first_row[0] if first_row else 0
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have at most {MAX_DIMENSIONS} entries, not {dim}"
        )

    def centre_and_augment(
        batch: pa.RecordBatch, origin: np.ndarray | float
    ) -> np.ndarray:
        return np.column_stack(
            [_column_to_matrix(batch["vector"], dim) - origin, np.ones(len(batch))]
        )

    sums = tree_sum(
        vectors, lambda batch: centre_and_augment(batch, 0.0).sum(axis=0), (dim + 1,)
    )
    count, divisor = int(sums[-1]), max(sums[-1], 1)
    approx_mean = sums[:-1] / divisor

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        centred = centre_and_augment(batch, approx_mean)
        return centred.T @ centred

    # The column of ones also captures the rounding error in the first-pass mean.
    second_moments = (
        tree_sum(vectors, compute_gram_matrix, (dim + 1, dim + 1)) / divisor
    )
    correction = second_moments[-1, :-1]
    return Moments(
        count,
        approx_mean + correction,
        second_moments[:-1, :-1] - np.outer(correction, correction),
    )


def fit_whitening(vectors: DataFrame, num_components: int) -> WhiteningModel:
    """Fit the top ``num_components`` principal components to the output of :func:`select_valid_vectors`.

    Duplicate rows are counted each time. Zero-variance directions cannot be whitened, so the model has fewer
    components if the vectors span fewer dimensions, and none for empty input, a single row or identical rows.
    """
    moments = compute_moments(vectors)
    return WhiteningModel(
        moments,
        *compute_leading_eigenpairs(
            vectors.sparkSession, moments.covariance, num_components
        ),
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _column_to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dim)
