"""A least-squares blend of the user mean, the item mean and the neighborhood score."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import sum_modulo
from tastebridge.models.neighborhood import Neighborhood
from tastebridge.operators.evaluation import absolute_error
from tastebridge.operators.joins import split_join
from tastebridge.operators.ratings import mean_ratings
from tastebridge.sources.scratch import materialize

_FEATURES = ("user", "item", "neighbor")
# Features are collinear if the smallest covariance eigenvalue is at most this fraction of their summed mean squares.
_COLLINEARITY_TOLERANCE = 1e-12


def blend_report(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Fit the blend and return one row of ``intercept, user_weight, item_weight, neighbor_weight, holdout_mae``.

    Cases need a known user and item, with integer ids. Cases whose ids sum to an even number are used for
    fitting, and the rest for evaluation. All columns are null if there is no unique solution.
    """
    scored = split_join(
        Neighborhood().fit(training).predict(held_out),
        mean_ratings(training, "item_id"),
        ["item_id"],
    )
    cases = materialize(
        scored.select(
            F.col("baseline").alias("user"),
            F.col("mean").alias("item"),
            F.zeroifnull("score").alias("neighbor"),
            "actual",
            (sum_modulo(F.col("user_id"), F.col("item_id"), 2) == 0).alias(
                "for_fitting"
            ),
        )
    )
    coefficients = fit_least_squares(
        cases.filter("for_fitting"), _FEATURES, "actual"
    ) or [None] * (len(_FEATURES) + 1)
    intercept, *weights = (F.lit(value).cast("double") for value in coefficients)
    prediction = sum(
        (weight * F.col(name) for weight, name in zip(weights, _FEATURES)), intercept
    )
    return cases.filter(~F.col("for_fitting")).agg(
        intercept.alias("intercept"),
        *(weight.alias(f"{name}_weight") for weight, name in zip(weights, _FEATURES)),
        F.avg(absolute_error(prediction)).alias("holdout_mae"),
    )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> list[float] | None:
    """Fit ordinary least squares from means and covariances computed in a single pass.

    Return the intercept followed by the weights, or None if there is no unique solution.
    """
    columns = [*feature_cols, label_col]
    means, covariances = df.agg(
        F.array(*(F.avg(name) for name in columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(feature, name) for name in columns))
                for feature in feature_cols
            )
        ),
    ).first()
    means = np.array(means, dtype=float)
    covariances = np.array(covariances, dtype=float)
    if not np.isfinite(covariances).all():
        return None
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    if np.linalg.eigvalsh(cov_xx)[0] <= _COLLINEARITY_TOLERANCE * (
        np.trace(cov_xx) + means[:-1] @ means[:-1]
    ):
        return None
    weights = np.linalg.solve(cov_xx, cov_xy)
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]
