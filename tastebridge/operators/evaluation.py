"""Evaluation metrics for predictions and recommendation lists. A mean over no rows is null."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import LIKED_RATING
from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import running_totals
from tastebridge.operators.ratings import CELL_KEYS, usable
from tastebridge.operators.unions import labeled_union
from tastebridge.sources.scratch import materialize


def absolute_error(estimate: Column | str = "prediction") -> Column:
    """Return the absolute difference between ``estimate`` and the ``actual`` column."""
    return F.abs(
        (F.col(estimate) if isinstance(estimate, str) else estimate) - F.col("actual")
    )


def mae(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error, ``mae``."""
    return predictions.agg(F.avg(absolute_error()).alias("mae"))


def error_report(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute model and baseline error metrics in one pass, overall or grouped by ``group_cols``.

    ``predictions`` must have the ``baseline`` and ``fallback`` columns that the neighbourhood models produce.
    """
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("cases"),
        F.count_if("fallback").alias("fallbacks"),
        F.avg(absolute_error("baseline")).alias("baseline_mae"),
        F.avg(absolute_error()).alias("model_mae"),
        F.sqrt(F.avg(absolute_error() ** 2)).alias("model_rmse"),
    )


def held_out_likes(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return the distinct held-out likes that could be recommended: the user is in training, but the cell is not."""
    rated = usable(training).select(*CELL_KEYS).distinct()
    liked = (
        usable(held_out)
        .filter(F.col("rating") >= LIKED_RATING)
        .select(*CELL_KEYS)
        .distinct()
    )
    unseen_likes = liked.join(rated, list(CELL_KEYS), "left_anti")
    return split_join(
        unseen_likes, rated.select("user_id").distinct(), ["user_id"], "left_semi"
    )


def ranking_report(recommendations: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    """Return one row of ranking metrics for each user's top ``n`` ``recommendations``, evaluated against ``likes``.

    ``users`` counts the users with a like, and ``hits`` the likes that were recommended. ``precision``, ``recall``
    and ``ndcg`` are averaged over those users; a user without recommendations scores 0.
    """
    gains = recommendations.filter(F.col("rank") <= n).select(
        *CELL_KEYS, (1 / F.log2(F.col("rank") + 1)).alias("gain")
    )
    per_user = (
        likes.join(gains, list(CELL_KEYS), "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("likes"),
            F.count("gain").alias("hits"),
            F.zeroifnull(F.sum("gain")).alias("gain"),
        )
    )
    ideal_dcg_by_cutoff = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_by_cutoff, F.least("likes", F.lit(n)).cast("int")
    )
    return per_user.agg(
        F.count("*").alias("users"),
        F.zeroifnull(F.sum("hits")).alias("hits"),
        F.avg(F.col("hits") / n).alias("precision"),
        F.avg(F.col("hits") / F.col("likes")).alias("recall"),
        F.avg(F.col("gain") / ideal_dcg).alias("ndcg"),
    )


def exposure_report(
    recs_by_model: Mapping[str, DataFrame], training: DataFrame
) -> DataFrame:
    """Return one row of popularity bias metrics for each ``model``'s ranked recommendations.

    ``users`` counts the users with recommendations, ``items`` the distinct recommended items, and ``coverage`` is those
    items' share of the catalogue. ``gini`` ranges from 0, when all items are recommended equally often, towards 1.
    ``novelty`` is the mean of log2(training users / raters) over all recommendations.
    """
    rated = usable(training).select(*CELL_KEYS).distinct()
    popularity = materialize(rated.groupBy("item_id").agg(F.count("*").alias("raters")))
    num_items = popularity.count()
    num_users = rated.select("user_id").distinct().count()
    all_recs = labeled_union(
        "model",
        {name: df.select("item_id", "rank") for name, df in recs_by_model.items()},
    )
    item_exposure = all_recs.groupBy("model", "item_id").agg(
        F.count("*").alias("exposure"), F.count_if(F.col("rank") == 1).alias("firsts")
    )
    exposure = F.col("exposure")
    totals = {"items_below": F.lit(1), "exposure_below": F.col("exposure")}
    cumulative = running_totals(
        materialize(item_exposure.join(popularity, "item_id")),
        ["model"],
        ["exposure", "item_id"],
        totals,
    )
    # In ascending exposure order, two running totals give an item's differences from all preceding recommended items.
    pairwise_diff_sum = F.sum(
        exposure.cast("double") * F.col("items_below") - F.col("exposure_below")
    )
    metrics = {
        "users": F.zeroifnull(F.sum("firsts")),
        "items": F.count("*"),
        "coverage": F.try_divide(F.nullifzero(F.count("*")), F.lit(num_items)),
        "gini": F.try_divide(
            pairwise_diff_sum / F.sum(exposure) + (num_items - F.count("*")),
            F.lit(num_items),
        ),
        "novelty": F.sum(exposure * F.log2(num_users / F.col("raters")))
        / F.sum(exposure),
    }
    aggregates = [value.alias(name) for name, value in metrics.items()]
    return labeled_union(
        "model",
        {
            name: cumulative.filter(F.col("model") == name).agg(*aggregates)
            for name in recs_by_model
        },
    )
