"""Baseline predictor "global mean + user bias + item bias", fitted jointly (Koren, KDD 2008)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import MAX_RATING, MIN_RATING, clamp
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import PREDICTION_COLUMNS, as_cases
from tastebridge.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class Biases:
    """The global ``mean`` (None without training ratings), ``user_id, user_bias`` and ``item_id, item_bias``."""

    mean: float | None
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, iterations: int = 10, damping: float = 10.0
    ) -> Biases:
        """Fit item and user biases by alternating updates on an uncentered rating matrix.

        Each bias is the mean residual of the rest of the model, shrunk toward zero as if there were ``damping``
        additional ratings with zero residual.
        """
        if iterations < 1:
            raise ValueError(f"fitting needs at least one iteration, not {iterations}")
        cells = matrix.cells
        mean = cells.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]

        def estimate_bias(other_bias: Column) -> Column:
            return F.sum(F.col("total") - F.col("n") * (other_bias + F.lit(mean))) / (
                F.sum("n") + damping
            )

        with_user_bias = cells.withColumn("user_bias", F.lit(0.0))
        for iteration in range(1, iterations + 1):
            item_biases = with_user_bias.groupBy("item_id").agg(
                estimate_bias(F.col("user_bias")).alias("item_bias")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                item_biases = materialize(item_biases)
            with_item_bias = split_join(cells, item_biases, ["item_id"])
            user_biases = with_item_bias.groupBy("user_id").agg(
                estimate_bias(F.col("item_bias")).alias("user_bias")
            )
            with_user_bias = split_join(cells, user_biases, ["user_id"])
        return cls(mean, materialize(user_biases), item_biases)

    def with_baseline(self, df: DataFrame) -> DataFrame:
        """Add the unclamped ``baseline``. Unseen ids have zero bias; an untrained model uses the scale's midpoint."""
        mean = (MIN_RATING + MAX_RATING) / 2 if self.mean is None else self.mean
        joined = split_join(
            split_join(df, self.users, ["user_id"], "left"),
            self.items,
            ["item_id"],
            "left",
        )
        baseline = mean + F.zeroifnull("user_bias") + F.zeroifnull("item_bias")
        return joined.select(*df.columns, baseline.alias("baseline"))

    def residuals(self, matrix: RatingMatrix) -> DataFrame:
        """Return ``user_id, item_id, value``, where ``value`` is the cell's mean rating minus its baseline."""
        residual = F.col("total") / F.col("n") - F.col("baseline")
        return self.with_baseline(matrix.cells).select(
            *CELL_KEYS, residual.alias("value")
        )

    def predict(self, held_out: DataFrame) -> DataFrame:
        """Predict the baseline, clamped to the rating scale, for each valid case. Return no rows if untrained."""
        cases = self.with_baseline(as_cases(held_out)).filter(
            F.lit(self.mean is not None)
        )
        return cases.withColumn("prediction", clamp(F.col("baseline"))).select(
            *PREDICTION_COLUMNS
        )


def fit_baseline_biases(matrix: RatingMatrix) -> Biases:
    """Fit a fast, lightly regularized baseline for models that train on its residuals."""
    return Biases.fit(matrix, iterations=2, damping=2.0)
