"""Data quality and sizing checks to run on the inputs before training or relying on a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import MAX_RATING, MIN_RATING, is_finite
from tastebridge.operators.cross_domain import get_valid_ratings
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ratings import CELL_KEYS, has_ids, usable
from tastebridge.operators.similarity import SimilarityGraph
from tastebridge.operators.unions import labeled_union

_LARGEST_BIGINT = 2**63 - 1


def audit_ratings(ratings: DataFrame, ids: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Return one row with counts of invalid rows, out-of-range ratings and duplicate keys, plus the self-join size.

    ``ids`` are the compared column and the self-join key. ``largest_group`` is the maximum number of valid rows per
    join key, and ``row_pairs`` is the number of ordered row pairs that share a key; the query fails if it
    overflows a bigint. The table is scanned once and aggregated by cell, by join key and then overall.
    """
    rating = F.when(has_ids(ids) & is_finite(F.col("rating")), F.col("rating"))
    cells = ratings.groupBy(*ids).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~has_ids(ids)).alias("missing_id"),
        F.count_if(has_ids(ids) & rating.isNull()).alias("bad_rating"),
        F.count_if(~rating.between(MIN_RATING, MAX_RATING)).alias("off_scale"),
        (F.count(rating) > 1).cast("int").alias("repeated_keys"),
        (F.min(rating) != F.max(rating)).cast("int").alias("conflicting_keys"),
        F.count(rating).alias("n"),
    )
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in cells.columns
        if name not in (*ids, "n")
    ]
    groups = cells.groupBy(ids[1]).agg(*counts, F.sum("n").alias("n"))
    row_pairs = F.zeroifnull(
        F.sum(F.col("n").cast("decimal(19, 0)") * (F.col("n") - 1))
    )
    overflow_error = F.raise_error(
        F.concat(F.lit("row_pairs does not fit a bigint: "), row_pairs.cast("string"))
    )
    return groups.agg(
        *counts,
        F.zeroifnull(F.max("n")).alias("largest_group"),
        F.when(row_pairs > _LARGEST_BIGINT, overflow_error)
        .otherwise(row_pairs)
        .cast("bigint")
        .alias("row_pairs"),
    )


def audit_holdout(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return the number of ``cases`` and the first matching ``status`` for each held-out user-item pair.

    ``leaked`` pairs are in the training data; ``unseen_both``, ``unseen_user`` and ``unseen_item`` are cold starts;
    ``no_neighbor`` means no rater of the item shares an item with the user; the rest are ``covered``.
    """
    cases = usable(held_out).groupBy(*CELL_KEYS).agg(F.count("*").alias("cases"))
    # With every rating set to 1, a case has a score if and only if it has a neighbor.
    matrix = RatingMatrix.of(
        usable(training).select(*CELL_KEYS).distinct().withColumn("rating", F.lit(1.0))
    )
    flagged = cases.join(
        SimilarityGraph.for_scoring(matrix).scores(cases, matrix),
        list(CELL_KEYS),
        "left",
    )
    for flag, keys in (
        ("in_training", CELL_KEYS),
        ("known_user", ["user_id"]),
        ("known_item", ["item_id"]),
    ):
        flagged = split_join(
            flagged,
            matrix.cells.select(*keys, F.lit(True).alias(flag)).distinct(),
            keys,
            "left",
        )
    is_new_user = F.col("known_user").isNull()
    is_new_item = F.col("known_item").isNull()
    status = (
        F.when(F.col("in_training"), "leaked")
        .when(is_new_user & is_new_item, "unseen_both")
        .when(is_new_user, "unseen_user")
        .when(is_new_item, "unseen_item")
        .when(F.col("score").isNull(), "no_neighbor")
        .otherwise("covered")
    )
    return flagged.select(*CELL_KEYS, "cases", status.alias("status"))


def domain_overlap(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count customers and products by their ``presence`` in the ``source``, the ``target`` or ``both``.

    Reports the number of ``ids``, their row counts per domain, and ``bridged_rows``, the number of those rows
    whose customer has ratings in both domains. Only bridged rows can link the domains.
    """
    ratings = labeled_union(
        "in_source", {True: get_valid_ratings(source), False: get_valid_ratings(target)}
    )
    domain_counts = [
        F.count_if("in_source").alias("source_rows"),
        F.count_if(~F.col("in_source")).alias("target_rows"),
    ]
    presence = (
        F.when(F.col("target_rows") == 0, "source")
        .when(F.col("source_rows") == 0, "target")
        .otherwise("both")
    )

    customers = (
        ratings.groupBy("customer_id")
        .agg(*domain_counts)
        .withColumn("bridges", presence == "both")
    )
    bridged_rows = F.when(
        F.col("bridges"), F.col("source_rows") + F.col("target_rows")
    ).otherwise(0)
    products = (
        split_join(ratings, customers.select("customer_id", "bridges"), ["customer_id"])
        .groupBy("product_id")
        .agg(*domain_counts, F.count_if("bridges").alias("bridged_rows"))
    )

    def summarize(entities: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in ("source_rows", "target_rows", "bridged_rows")
        ]
        return entities.groupBy(presence.alias("presence")).agg(
            F.count("*").alias("ids"), *totals
        )

    return labeled_union(
        "entity",
        {
            "customer": summarize(customers.withColumn("bridged_rows", bridged_rows)),
            "product": summarize(products),
        },
    )
