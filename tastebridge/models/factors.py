"""Latent factor models for rating prediction, as an alternative to the neighborhood models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.functions.numeric import clamp
from tastebridge.models.biases import Biases, fit_baseline_biases
from tastebridge.models.factorization import Factorization, LatentFactors
from tastebridge.operators.cross_domain import get_valid_ratings
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ratings import select_as_ratings
from tastebridge.operators.scoring import PREDICTION_COLUMNS, as_cases
from tastebridge.sources.tables import StoredBundle

EXPLICIT_RATINGS = Factorization()


@dataclass(frozen=True)
class FactorModel:
    """A bias baseline plus the dot product of user and item factors fitted to the baseline's residuals."""

    biases: Biases
    vectors: LatentFactors

    @classmethod
    def fit(
        cls, ratings: DataFrame, solver: Factorization = EXPLICIT_RATINGS
    ) -> FactorModel:
        matrix = RatingMatrix.of(ratings)
        biases = fit_baseline_biases(matrix)
        return cls(biases, solver.fit(biases.residuals(matrix)))

    def predict(self, held_out: DataFrame) -> DataFrame:
        """Predict each valid case, clamped to the rating scale. Cold-start cases fall back to the baseline."""
        cases = self.vectors.with_affinity(
            self.biases.with_baseline(as_cases(held_out))
        )
        return cases.withColumn(
            "prediction", clamp(F.col("baseline") + F.col("affinity"))
        ).select(*PREDICTION_COLUMNS)

    def save(self, path: str) -> None:
        """Publish the model to ``path``, replacing any previous version."""
        tables = {
            "user_biases": self.biases.users,
            "item_biases": self.biases.items,
            "user_vectors": self.vectors.users,
            "item_vectors": self.vectors.items,
        }
        StoredBundle(self.biases.users.sparkSession, path).replace(
            tables, mean=self.biases.mean
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest complete model from ``path``, or raise ``NotPublishedError`` if there is none."""
        tables, metadata = StoredBundle(spark, path).read()
        return cls(
            Biases(metadata["mean"], tables["user_biases"], tables["item_biases"]),
            LatentFactors(tables["user_vectors"], tables["item_vectors"]),
        )


def predict_with_collective_factorization(
    source: DataFrame,
    target: DataFrame,
    held_out: DataFrame,
    solver: Factorization = EXPLICIT_RATINGS,
) -> DataFrame:
    """Return ``product_id, customer_id, prediction, actual`` using customer factors shared across both domains.

    This is collective matrix factorization (Singh and Gordon, KDD 2008).
    """
    id_cols = ("customer_id", "product_id")
    model = FactorModel.fit(
        select_as_ratings(
            get_valid_ratings(source).union(get_valid_ratings(target)), *id_cols
        ),
        solver,
    )
    predictions = model.predict(select_as_ratings(held_out, *id_cols))
    return predictions.selectExpr(
        "item_id AS product_id", "user_id AS customer_id", "prediction", "actual"
    )
