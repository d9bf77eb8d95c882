"""Cleaning, transposing, averaging and centring rating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import deviation, is_finite
from tastebridge.operators.joins import split_join

CELL_KEYS = ("user_id", "item_id")


def has_ids(id_cols: Sequence[str] = CELL_KEYS) -> Column:
    """Return a predicate that is true where both ids are non-null."""
    return F.col(id_cols[0]).isNotNull() & F.col(id_cols[1]).isNotNull()


def usable(ratings: DataFrame, id_cols: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Filter to rows with both ids and a finite rating. Duplicates, zeros and out-of-range values are kept."""
    return ratings.filter(has_ids(id_cols) & is_finite(F.col("rating")))


def select_as_ratings(
    df: DataFrame, user_col: str, item_col: str, rating_col: str = "rating"
) -> DataFrame:
    """Map a table to the ratings schema, with ``user_col`` as the entities to compare and ``item_col`` as their features."""
    return df.select(
        F.col(user_col).alias("user_id"),
        F.col(item_col).alias("item_id"),
        F.col(rating_col).alias("rating"),
    )


def swap_roles(df: DataFrame) -> DataFrame:
    """Swap ``user_id`` and ``item_id``, keeping all other columns."""
    column_mapping = {"user_id": "item_id", "item_id": "user_id"}
    return df.select(
        *(F.col(column_mapping.get(name, name)).alias(name) for name in df.columns)
    )


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Compute the count ``n`` and ``mean`` of the valid ratings per ``user_id`` or ``item_id``."""
    return (
        usable(ratings)
        .groupBy(key)
        .agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
    )


def center(ratings: DataFrame, key: str) -> DataFrame:
    """Add each valid rating's ``residual`` from the mean of its ``user_id`` or ``item_id``.

    The means are aggregated and joined back, because a window would send all rows of a hot key to one task.
    """
    with_mean = split_join(usable(ratings), mean_ratings(ratings, key).drop("n"), [key])
    return with_mean.withColumn(
        "residual", deviation(F.col("rating"), F.col("mean"))
    ).drop("mean")
