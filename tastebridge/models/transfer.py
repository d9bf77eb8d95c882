"""Predict target-domain ratings from a matrix enriched with source-domain ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.models.neighborhood import Neighborhood
from tastebridge.operators.cross_domain import (
    PRODUCT_CELL,
    DomainRule,
    enrich_target,
    get_valid_ratings,
)
from tastebridge.operators.evaluation import absolute_error
from tastebridge.operators.full_lists import from_all_neighbors
from tastebridge.operators.joins import split_join
from tastebridge.operators.ratings import CELL_KEYS, select_as_ratings
from tastebridge.operators.scoring import PREDICTION_COLUMNS
from tastebridge.operators.unions import labeled_union
from tastebridge.session import run_concurrently
from tastebridge.sources.scratch import materialize


def predict_with_transfer(
    source: DataFrame,
    target: DataFrame,
    held_out: DataFrame,
    is_source: DomainRule | None = None,
    is_target: DomainRule | None = None,
    k: int = 0,
) -> DataFrame:
    """Return ``product_id, customer_id, prediction, actual`` for each held-out rating with a known customer.

    Customers are compared by Pearson similarity on the enriched target matrix, so even those who only
    rated in the source domain are scored.
    """
    settings = Neighborhood(k=k, item_based=True)
    return _predict(
        settings,
        materialize(enrich_target(source, target, is_source, is_target)),
        held_out,
    )


def recommend_with_transfer(
    source: DataFrame, target: DataFrame, n: int = 10
) -> DataFrame:
    """Return ``customer_id, product_id, score, transferred, rank`` for each customer's top ``n`` target products.

    Scores are unrounded Pearson predictions on the enriched target matrix. Products the customer rated in either
    domain are excluded; those with only a copied rating remain eligible and are flagged as ``transferred``.
    """
    id_cols = ("customer_id", "product_id")
    enriched = materialize(enrich_target(source, target))
    rated = (
        get_valid_ratings(source)
        .union(get_valid_ratings(target))
        .select(*id_cols)
        .distinct()
        .toDF(*CELL_KEYS)
    )
    recommendations = from_all_neighbors(
        select_as_ratings(enriched, *id_cols), rated, n
    ).toDF(*id_cols, "score", "rank")
    flagged = recommendations.join(enriched, list(id_cols), "left").fillna(
        {"transferred": False}
    )
    return flagged.select(*id_cols, "score", "transferred", "rank")


def transfer_gain(
    source: DataFrame, target: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Return ``model, cases, mae, shared_mae`` with and without transfer; ``shared_mae`` covers cases scored by both."""
    enriched = materialize(enrich_target(source, target))
    observed = enriched.filter(~F.col("transferred"))
    shared_customers = observed.select(
        "customer_id", F.lit(True).alias("shared")
    ).distinct()

    def evaluate(training: DataFrame) -> DataFrame:
        predictions = _predict(Neighborhood(item_based=True), training, held_out)
        return split_join(predictions, shared_customers, ["customer_id"], "left").agg(
            F.count("*").alias("cases"),
            F.avg(absolute_error()).alias("mae"),
            F.avg(F.when(F.col("shared"), absolute_error())).alias("shared_mae"),
        )

    with_transfer, target_only = run_concurrently(
        source.sparkSession, evaluate, [enriched, observed]
    )
    return labeled_union(
        "model", {"with_transfer": with_transfer, "target_only": target_only}
    )


def _predict(
    settings: Neighborhood, training: DataFrame, held_out: DataFrame
) -> DataFrame:
    predictions = settings.fit(select_as_ratings(training, *PRODUCT_CELL)).predict(
        select_as_ratings(held_out, *PRODUCT_CELL)
    )
    return predictions.select(*PREDICTION_COLUMNS).toDF(
        *PRODUCT_CELL, "prediction", "actual"
    )
