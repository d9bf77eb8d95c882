"""Operations on the rating change log: ``event_id, user_id, item_id, rating, event_time``.

Events may arrive late or more than once; rows with the same ``event_id`` are duplicates. An event without
a finite rating is a withdrawal (tombstone) that deletes the rating for its user and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.dates import utc_month
from tastebridge.functions.numeric import is_finite
from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import first_per_key, running_totals, with_position
from tastebridge.operators.ratings import CELL_KEYS, has_ids, usable
from tastebridge.sources.scratch import materialize

EVENT_COLUMNS = (*CELL_KEYS, "rating", "event_id", "event_time")
EVENT_ORDER = ("event_time", "event_id")

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def is_withdrawal() -> Column:
    """Check whether an event is a withdrawal, meaning it has no finite rating."""
    return ~is_finite(F.col("rating")).eqNullSafe(True)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each user and item, including withdrawals."""
    return first_per_key(
        events.filter(has_ids()).select(*EVENT_COLUMNS),
        CELL_KEYS,
        [F.desc(name) for name in EVENT_ORDER],
    )


def current_ratings(events: DataFrame) -> DataFrame:
    """Return the ratings as of the end of the log, each with the ``event_id`` and ``event_time`` that set it."""
    return get_latest_events(events).filter(~is_withdrawal())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each cell's latest valid rating by ``rated_at``; ties go to the highest rating."""
    return first_per_key(
        usable(ratings), CELL_KEYS, [F.desc("rated_at"), F.desc("rating")]
    )


def apply_events(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Apply ``events`` to ``cells`` as upserts and deletes, returning one ``user_id, item_id, rating`` row per cell."""
    unchanged = cells.join(
        events.select(*CELL_KEYS).distinct(), list(CELL_KEYS), "left_anti"
    )
    return unchanged.select(*CELL_KEYS, "rating").union(
        current_ratings(events).select(*CELL_KEYS, "rating")
    )


def hold_out_latest(events: DataFrame, one_in: int) -> DataFrame:
    """Label current ratings with a ``folder``: ``test`` for each user's latest ``count // one_in``, else ``train``."""
    if one_in < 2:
        raise ValueError(
            f"holding out one rating in {one_in} leaves nothing to train on"
        )
    ratings = materialize(current_ratings(events))
    test_sizes = ratings.groupBy("user_id").agg(
        F.floor(F.count("*") / one_in).alias("quota")
    )
    ranked = with_position(ratings, ["user_id"], [F.desc(name) for name in EVENT_ORDER])
    split_label = F.when(F.col("position") < F.col("quota"), "test").otherwise("train")
    return split_join(ranked, test_sizes, ["user_id"]).select(
        *CELL_KEYS, "rating", split_label.alias("folder")
    )


def backtest_item_means(events: DataFrame) -> DataFrame:
    """Predict each rating event as the mean of its item's ``n`` strictly earlier ratings, if there are any."""
    rating_events = materialize(
        usable(events).select("event_id", "item_id", "event_time", "rating").distinct()
    )
    item_time_keys = ["item_id", "event_time"]
    increments = rating_events.groupBy(*item_time_keys).agg(
        F.count("*").alias("added"), F.sum("rating").alias("added_total")
    )
    history = running_totals(
        increments,
        ["item_id"],
        ["event_time"],
        {"n": F.col("added"), "total": F.col("added_total")},
    )
    means = history.filter(F.col("n") > 0).select(
        *item_time_keys, "n", F.try_divide("total", "n").alias("prediction")
    )
    return split_join(rating_events, means, item_time_keys).selectExpr(
        "event_id", "item_id", "n", "prediction", "rating AS actual"
    )


def estimate_audiences(events: DataFrame) -> DataFrame:
    """Estimate each item's distinct raters per UTC month, and overall under the period ``all``.

    Returns ``item_id, period, raters``. HyperLogLog sketches are fixed-size and mergeable, so the log is read
    once and only sketches are shuffled.
    """
    monthly = usable(events).groupBy(
        "item_id", utc_month(F.col("event_time")).alias("month")
    )
    sketches = monthly.agg(F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
    periods = sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
    return periods.groupBy("item_id", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters")
    )
