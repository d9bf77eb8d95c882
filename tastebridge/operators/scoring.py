"""Scoring of held-out cases using a similarity graph, mean baselines, or a fallback from one to the other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import quantize
from tastebridge.operators.edges import EDGE_KEYS, add_reverse_edges, clean_edges
from tastebridge.operators.joins import JoinSizeEstimate, split_join, tiled_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ratings import CELL_KEYS, mean_ratings, usable
from tastebridge.sources.scratch import materialize

PREDICTION_COLUMNS = (*CELL_KEYS, "prediction", "actual")


def as_cases(held_out: DataFrame) -> DataFrame:
    """Return the valid held-out ratings, with ``rating`` renamed to ``actual`` to prevent label leakage."""
    return usable(held_out).withColumnRenamed("rating", "actual")


def contributors(
    cases: DataFrame, matrix: RatingMatrix, edges: DataFrame, undirected: bool = False
) -> DataFrame:
    """For each distinct case, find every ``rater`` of its item who has an edge to its user.

    Each row holds the case, the rater's ``n`` and ``total`` for the item, and the edge attributes. Ratings propagate
    from ``src`` to ``dst``; ``undirected`` edges are stored once, with ``src < dst``, and apply in both directions.

    A case can be joined first to its item's raters or to its user's edges. Joining to raters is the default,
    since that reads the edges only once. When hot items would dominate the join, each case uses whichever
    side has fewer rows.
    """
    keys = cases.select(*CELL_KEYS).distinct()
    raters = matrix.raters()
    if not matrix.size.crowded_keys:
        return _join_edges(split_join(keys, raters, ["item_id"]), edges, undirected)

    keys = materialize(keys)
    size = JoinSizeEstimate.measure(keys, raters, ["item_id"])
    if not (size.lopsided or matrix.size.lopsided and size.crowded_pairs):
        return _join_edges(
            tiled_join(keys, raters, ["item_id"], ("user_id", "rater"), size),
            edges,
            undirected,
        )

    edges = materialize(edges)
    inbound = (add_reverse_edges(edges) if undirected else edges).withColumnsRenamed(
        {"src": "rater", "dst": "user_id"}
    )
    routed = split_join(
        keys, raters.groupBy("item_id").agg(F.count("*").alias("raters")), ["item_id"]
    )
    routed = split_join(
        routed, inbound.groupBy("user_id").agg(F.count("*").alias("edges")), ["user_id"]
    )
    routed = materialize(
        routed.select(*CELL_KEYS, (F.col("raters") <= F.col("edges")).alias("by_item"))
    )
    by_item = tiled_join(
        routed.filter("by_item").select(*CELL_KEYS),
        raters,
        ["item_id"],
        ("user_id", "rater"),
    )
    by_user = tiled_join(
        routed.filter("NOT by_item").select(*CELL_KEYS),
        inbound,
        ["user_id"],
        ("item_id", "rater"),
    )
    return _join_edges(by_item, edges, undirected).unionByName(
        split_join(by_user, raters, ["rater", "item_id"])
    )


def _join_edges(candidates: DataFrame, edges: DataFrame, undirected: bool) -> DataFrame:
    src, dst = F.col("rater"), F.col("user_id")
    if undirected:
        src, dst = F.least(src, dst), F.greatest(src, dst)
    return (
        candidates.withColumns({"src": src, "dst": dst})
        .join(edges, list(EDGE_KEYS))
        .drop(*EDGE_KEYS)
    )


def vote_terms(sim: Column) -> dict[str, Column]:
    """Return the terms that a contributor with similarity ``sim`` adds to a score.

    ``voters`` is an exact count, so it reliably shows whether anyone contributed.
    """
    return {
        "weighted": sim * F.col("total"),
        "weight": F.abs(sim) * F.col("n"),
        "voters": F.when(sim != 0, F.col("n")).otherwise(0),
    }


def corrected_vote_terms() -> dict[str, Column]:
    """Return an explicit edge's :func:`vote_terms`, minus those its group already added for the ``implied`` similarity."""
    actual_terms = vote_terms(F.col("sim"))
    return {
        name: actual_terms[name] - implied_term
        for name, implied_term in vote_terms(F.zeroifnull("implied")).items()
    }


def vote_columns() -> dict[str, Column]:
    """Return references to precomputed :func:`vote_terms` stored in columns of the same names."""
    return {name: F.col(name) for name in ("weighted", "weight", "voters")}


def sum_aggregates(values: Mapping[str, Column]) -> list[Column]:
    """Build a sum aggregate for each named expression, such as a vote term, aliased to its name."""
    return [F.sum(value).alias(name) for name, value in values.items()]


def score_from_votes(votes: Mapping[str, Column]) -> Column:
    """Compute ``sum(sim * x) / sum(abs(sim))`` from summed votes, or null if there is no non-zero similarity."""
    return F.when(votes["voters"] > 0, F.try_divide(votes["weighted"], votes["weight"]))


def aggregate_vote_score(votes: dict[str, Column]) -> Column:
    """Build an aggregate that sums individual votes and applies :func:`score_from_votes`."""
    return score_from_votes({name: F.sum(value) for name, value in votes.items()})


def weighted_scores(
    cases: DataFrame, matrix: RatingMatrix, edges: DataFrame, undirected: bool = False
) -> DataFrame:
    """Return ``user_id, item_id, score``, where the score is the similarity-weighted mean of the contributors' values."""
    contributions = contributors(cases, matrix, edges, undirected)
    return contributions.groupBy(*CELL_KEYS).agg(
        aggregate_vote_score(vote_terms(F.col("sim"))).alias("score")
    )


def predict_weighted(
    training: DataFrame, held_out: DataFrame, edges: DataFrame
) -> DataFrame:
    """Predict weighted means of raw ratings over any similarity graph. Cases without a non-zero edge are dropped."""
    cases = as_cases(held_out)
    scores = weighted_scores(
        cases, RatingMatrix.of(training), clean_edges(edges)
    ).dropna(subset="score")
    return (
        split_join(cases, scores, CELL_KEYS)
        .withColumn("prediction", quantize(F.col("score")))
        .select(*PREDICTION_COLUMNS)
    )


def predict_mean(training: DataFrame, held_out: DataFrame, key: str) -> DataFrame:
    """Predict the training mean of each case's ``user_id`` or ``item_id``. Cases without one are dropped."""
    means = mean_ratings(training, key).select(key, F.col("mean").alias("prediction"))
    return split_join(as_cases(held_out), means, [key]).select(*PREDICTION_COLUMNS)


def with_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return one row per ``fallback`` prediction, using the ``primary`` value where available.

    The ``fallback`` column flags the rows that used the fallback. ``primary`` is first deduplicated to its maximum
    per case, so a case repeated n times yields n rows rather than n^2.
    """
    preferred = primary.groupBy(*CELL_KEYS).agg(F.max("prediction").alias("preferred"))
    return split_join(
        fallback.select(*PREDICTION_COLUMNS), preferred, CELL_KEYS, "left"
    ).select(
        *CELL_KEYS,
        F.coalesce("preferred", "prediction").alias("prediction"),
        "actual",
        F.col("preferred").isNull().alias("fallback"),
    )
