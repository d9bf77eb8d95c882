"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The first pass sums the vectors and the second sums the outer products of the centered vectors. Only partial sums are
shuffled, and only the covariance matrix, whose size depends on the dimension alone, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import is_finite
from tastebridge.functions.vectors import as_matrix, as_vectors, vector_sum
from tastebridge.llm.spectrum import leading_eigenpairs


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> Moments:
        """Compute the moments of all valid vectors, including duplicates.

        A vector is invalid if it is null or empty, has a null or non-finite element, or differs from the most common
        length (ties go to the longer length). If there are no valid vectors, the count and dimension are 0.
        """
        vectors = df.select(F.col(column).cast("array<double>").alias("vector"))
        vectors = vectors.filter(_is_valid_vector(F.col("vector")))
        by_length = vectors.groupBy(F.size("vector").alias("length"))
        sums = by_length.agg(
            F.count("*").alias("vectors"), vector_sum(F.col("vector")).alias("total")
        )
        stats = sums.orderBy(F.desc("vectors"), F.desc("length")).first()
        if stats is None:
            return cls(0, np.empty(0), np.empty((0, 0)))
        approx_mean = np.array(stats.total) / stats.vectors
        moments = _compute_centered_moments(
            vectors.filter(F.size("vector") == stats.length), approx_mean, stats.vectors
        )
        # The mean deviation is rounding error from the first pass; correct for it to avoid inflating the variance.
        correction = moments[-1]
        return cls(
            stats.vectors,
            approx_mean + correction,
            moments[:-1] - np.outer(correction, correction),
        )

    @property
    def identity_error(self) -> float:
        """The maximum absolute difference between the covariance and the identity matrix; 0 if perfectly whitened."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model: training ``moments``, leading unit-norm ``components`` and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, components: int, column: str = "embedding"
    ) -> Whitening:
        """Fit the model on all valid vectors (see :meth:`Moments.of`).

        Zero-variance directions cannot be whitened, so low-rank input may yield fewer components than requested, and
        empty or constant input yields none. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
        """
        moments = Moments.of(df, column)
        return cls(moments, *leading_eigenpairs(moments.covariance, components))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def usable(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Return the rows whose vector has the fitted dimension and only finite elements."""
        return df.filter(
            _is_valid_vector(F.col(column)) & (F.size(column) == len(self.moments.mean))
        )

    def apply(
        self, df: DataFrame, column: str = "embedding", output: str | None = None
    ) -> DataFrame:
        """Whiten the vectors of the :meth:`usable` rows, preserving all other columns.

        The result is written to ``output`` if given, and otherwise replaces ``column``.
        """
        whitening_matrix = self.components.T / np.sqrt(self.variances)
        broadcast_params = df.sparkSession.sparkContext.broadcast(
            (self.moments.mean, whitening_matrix)
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            return as_vectors((as_matrix(vectors) - mean) @ projection)

        # Mark the UDF nondeterministic so filters on its result are not pushed down past the validity filter.
        whitened = whiten.asNondeterministic()(F.col(column).cast("array<double>"))
        return self.usable(df, column).withColumn(output or column, whitened)


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: is_finite(x.cast("double"))
    )


def _compute_centered_moments(
    vectors: DataFrame, center: np.ndarray, count: int
) -> np.ndarray:
    """Return the mean outer product of deviations from ``center``, with the mean deviation appended as the last row."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(center) + 1, len(center)))
        for batch in filter(len, batches):
            deviations = as_matrix(batch["vector"]) - center
            sums[:-1] += deviations.T @ deviations
            sums[-1] += deviations.sum(axis=0)
        yield pa.record_batch({"row": np.arange(len(sums)), "sums": as_vectors(sums)})

    partial_sums = vectors.mapInArrow(
        sum_outer_products, "row long, sums array<double>"
    )
    totals = (
        partial_sums.groupBy("row")
        .agg(vector_sum(F.col("sums")).alias("sums"))
        .toArrow()
        .sort_by("row")
    )
    return as_matrix(totals["sums"]) / count
