"""Trending items by recent rating count, for cold-start users that no model can score yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.functions.dates import utc_day
from tastebridge.functions.numeric import is_finite
from tastebridge.operators.ranking import top_n
from tastebridge.sources.scratch import materialize
from tastebridge.sources.tables import Batch, KeyedTable
from tastebridge.streaming.runner import (
    StreamJob,
    deduplicate_events,
    start_stateful_foreach_batch,
)

_TRENDING_SCHEMA = "window_start DATE, item_id BIGINT, n BIGINT, mean DOUBLE, rank INT"
# Number of consecutive windows per item that share a state store key. Existing checkpoints depend on this value.
_WINDOWS_PER_KEY = 7


def maintain_trending_items(
    events: DataFrame,
    folder: str,
    days: int = 7,
    n: int = 10,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the top ``n`` items by rating event count in ``days``-day sliding windows starting at each UTC midnight.

    Counts never decrease, so an item can only enter the top ``n`` in a batch that increases its count. Each batch
    therefore ranks only its updated counts against the stored rankings of the affected windows, including past ones.
    """
    schema = StructType.fromDDL(_TRENDING_SCHEMA)
    table = KeyedTable(
        events.sparkSession,
        f"{folder}/trending_items",
        ["window_start", "rank"],
        schema=schema,
    )
    valid_events = events.filter(
        F.col("item_id").isNotNull() & is_finite(F.col("rating"))
    )
    counts = _window_sums(
        deduplicate_events(valid_events, "item_id", "rating", "event_time"), days
    )

    def rank_top_items(df: DataFrame) -> DataFrame:
        return top_n(df, ["window_start"], [F.desc("n"), "item_id"], n)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # An updated item outside the batch's top n is outranked by n others, and so is any stale row stored for it.
        top_updates = materialize(
            rank_top_items(_explode_windows(batch_df)).drop("rank")
        )
        stored = table.read(matching=top_updates.select("window_start").distinct())
        unmatched_stored = stored.join(
            top_updates, ["window_start", "item_id"], "left_anti"
        ).drop("rank")
        table.merge(rank_top_items(top_updates.union(unmatched_stored)), batch=batch)

    return StreamJob(
        start_stateful_foreach_batch(counts, folder, process_batch, interval), table
    )


def _window_sums(events: DataFrame, days: int) -> DataFrame:
    """Count and sum ratings per window, with one row per item and group of consecutive windows (``run``)."""
    if days < 1:
        raise ValueError(f"a window must last at least one day, not {days}")
    day = F.col("day")
    window_groups = F.sequence(
        F.floor((day - (days - 1)) / _WINDOWS_PER_KEY), F.floor(day / _WINDOWS_PER_KEY)
    )
    aggregates = []
    for offset in range(_WINDOWS_PER_KEY):
        rating = F.when(
            (day - _window_start_day(offset)).between(0, days - 1), F.col("rating")
        )
        aggregates += [
            F.count(rating).alias(f"n_{offset}"),
            F.sum(rating).alias(f"total_{offset}"),
        ]
    events_with_day = events.withColumn(
        "day", F.unix_date(utc_day(F.col("event_time")))
    )
    return (
        events_with_day.withColumn("run", F.explode(window_groups))
        .groupBy("run", "item_id")
        .agg(*aggregates)
    )


def _explode_windows(sums: DataFrame) -> DataFrame:
    """Explode window groups into ``window_start, item_id, n, mean`` rows, dropping empty windows."""

    def build_window_struct(offset: int) -> Column:
        start = F.date_from_unix_date(_window_start_day(offset))
        count = F.col(f"n_{offset}")
        return F.struct(
            start.alias("window_start"),
            count.alias("n"),
            F.try_divide(f"total_{offset}", count).alias("mean"),
        )

    windows = sums.select(
        "item_id", F.inline(F.array(*map(build_window_struct, range(_WINDOWS_PER_KEY))))
    )
    return windows.filter(F.col("n") > 0).select("window_start", "item_id", "n", "mean")


def _window_start_day(offset: int) -> Column:
    """Return the start of the window at ``offset`` within its ``run``, in days since the Unix epoch."""
    return (F.col("run") * _WINDOWS_PER_KEY + offset).cast("int")
