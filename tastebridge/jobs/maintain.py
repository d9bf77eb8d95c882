"""Incremental updates for a stored rating matrix and a stored similarity graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.operators.edges import EDGE_KEYS, add_reverse_edges
from tastebridge.operators.events import (
    get_latest_events,
    is_withdrawal,
    latest_ratings,
)
from tastebridge.operators.ratings import CELL_KEYS, usable
from tastebridge.operators.similarity import Metric, similarities, with_similarity
from tastebridge.sources.scratch import materialize
from tastebridge.sources.tables import KeyedTable


class RatingStore:
    """A stored rating matrix, updated by merging batches of rating events.

    The latest event per user-item pair wins, and any event takes precedence over a seeded rating. Merges are
    therefore idempotent and independent of batch boundaries and order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            CELL_KEYS,
            ["event_id IS NOT NULL", "updated_at", "event_id", "rating"],
        )

    def seed(self, ratings: DataFrame) -> None:
        """Upsert the latest valid rating per user-item pair by ``rated_at``, breaking ties by highest rating."""
        latest = latest_ratings(ratings)
        self.table.merge(
            latest.selectExpr(
                *CELL_KEYS,
                "rating",
                "bigint(NULL) AS event_id",
                "rated_at AS updated_at",
            )
        )

    def merge(self, events: DataFrame) -> None:
        """Upsert and delete ratings in a single atomic commit."""
        self.table.merge(
            get_latest_events(events).withColumnRenamed("event_time", "updated_at"),
            delete=is_withdrawal(),
        )

    def read(self) -> DataFrame:
        """Return the current ratings as ``user_id, item_id, rating, updated_at``."""
        return self.table.read().drop("event_id")


class PearsonGraphStore:
    """An incrementally updated Pearson similarity graph that stores both directions of every edge."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, EDGE_KEYS)

    def build(self, ratings: DataFrame) -> None:
        """Rebuild the full graph from ``ratings``."""
        self.table.replace(similarities(ratings, Metric.PEARSON))

    def refresh(self, ratings: DataFrame, changed: DataFrame) -> DataFrame:
        """Update the graph to match ``ratings``, assuming ratings changed only for the users in ``changed``.

        A new rating shifts its user's mean, which affects all of that user's edges and no others, so only those are
        recomputed. Returns them as ``src, dst, old_sim, new_sim``, with null where the old or new edge is missing.
        """
        changed_users = materialize(changed.select("user_id").distinct())
        canonical_pair = [
            F.least(*EDGE_KEYS).alias("src"),
            F.greatest(*EDGE_KEYS).alias("dst"),
        ]
        new_edges = with_similarity(
            Metric.PEARSON.matrix(ratings).pair_sums(changed_users)
        )
        old_edges = (
            self.table.read(matching=changed_users.toDF("src"))
            .groupBy(*canonical_pair)
            .agg(F.max("sim").alias("old_sim"))
        )
        joined_edges = old_edges.join(
            new_edges.select(*canonical_pair, F.col("sim").alias("new_sim")),
            list(EDGE_KEYS),
            "full",
        )
        affected_edges = add_reverse_edges(materialize(joined_edges))
        changes = affected_edges.filter(
            ~F.col("old_sim").eqNullSafe(F.col("new_sim"))
        ).selectExpr(*EDGE_KEYS, "new_sim AS sim")
        self.table.merge(changes, delete=F.col("sim").isNull())
        return affected_edges

    def read(self) -> DataFrame:
        """Return the current edges as ``src, dst, sim``."""
        return self.table.read()


def is_recent(ratings: DataFrame, lookback: timedelta) -> Column:
    """Check whether ``rated_at`` is less than ``lookback`` before the latest valid rating; false if it is null."""
    rated_at_micros = F.unix_micros("rated_at")
    latest_micros = usable(ratings).agg(F.max(rated_at_micros)).first()[0]
    if latest_micros is None:
        return F.lit(False)
    return (
        rated_at_micros > latest_micros - lookback // timedelta(microseconds=1)
    ).eqNullSafe(True)
