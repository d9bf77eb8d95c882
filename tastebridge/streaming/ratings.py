"""Streaming jobs that maintain current ratings and their aggregates as ratings are inserted, updated and deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import cosine, quantize
from tastebridge.operators.edges import EDGE_KEYS
from tastebridge.operators.events import (
    EVENT_COLUMNS,
    EVENT_ORDER,
    get_latest_events,
    is_withdrawal,
)
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.sources.tables import Batch, KeyedTable
from tastebridge.streaming.runner import (
    StreamJob,
    start_foreach_batch,
    start_stateful_foreach_batch,
)
from tastebridge.streaming.state import profile_changes, rating_changes


def maintain_current_ratings(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain a table of current ratings: ``user_id, item_id, rating, event_id, event_time``."""
    events = events.select(*EVENT_COLUMNS)
    table = KeyedTable(
        events.sparkSession, f"{folder}/ratings", CELL_KEYS, EVENT_ORDER, events.schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(get_latest_events(batch_df), delete=is_withdrawal(), batch=batch)

    return StreamJob(
        start_foreach_batch(events, folder, process_batch, interval), table
    )


def maintain_item_means(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the count ``n``, ``total`` and ``mean`` of each item's current ratings."""
    return _maintain_means(events, folder, "item", interval)


def maintain_user_means(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the count ``n``, ``total`` and ``mean`` of each user's current ratings."""
    return _maintain_means(events, folder, "user", interval)


def maintain_item_similarities(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``overlap`` and cosine similarity ``sim`` of each currently co-rated item pair ``src < dst``.

    ``sim`` is null while either norm is 0. A changed rating is paired only with the same user's other ratings, so the
    cost of an update does not grow with the item's popularity.
    """
    is_ascending = F.col("one.item_id") < F.col("other.item_id")
    pairs = profile_changes(events).filter(is_ascending | ~F.col("other.differs"))
    pairs = pairs.select(
        F.least("one", "other").alias("first"),
        F.greatest("one", "other").alias("second"),
    )
    old, new = (
        _pair_terms(F.col("first")[version], F.col("second")[version])
        for version in ("old", "new")
    )
    grouped_pairs = pairs.groupBy(
        F.col("first.item_id").alias("src"), F.col("second.item_id").alias("dst")
    )
    sums = grouped_pairs.agg(
        *(F.sum(new[name] - old[name]).alias(name) for name in new)
    )
    # Detect zero norms with counts, because incremental additions and subtractions leave floating-point error.
    has_norms = (F.col("nonzero_src") > 0) & (F.col("nonzero_dst") > 0)
    sim = F.when(
        has_norms, quantize(cosine(F.col("dot"), F.col("sq_src"), F.col("sq_dst")))
    )
    return _start_upsert_job(
        sums.select(*EDGE_KEYS, "overlap", sim.alias("sim")),
        folder,
        "item_similarities",
        "overlap",
        interval,
    )


def _maintain_means(
    events: DataFrame, folder: str, axis: str, interval: str | None
) -> StreamJob:
    net_count = F.count("new") - F.count("old")
    net_total = F.sum(F.zeroifnull("new") - F.zeroifnull("old"))
    sums = (
        rating_changes(events)
        .groupBy(f"{axis}_id")
        .agg(net_count.alias("n"), net_total.alias("total"))
    )
    return _start_upsert_job(
        sums.withColumn("mean", F.try_divide("total", "n")),
        folder,
        f"{axis}_means",
        "n",
        interval,
    )


def _start_upsert_job(
    sums: DataFrame, folder: str, table_name: str, count_col: str, interval: str | None
) -> StreamJob:
    """Start a job that upserts each micro-batch's updated rows without reading the target table.

    The columns before ``count_col`` form the key. A row is deleted when its count reaches 0.
    """
    key_cols = sums.columns[: sums.columns.index(count_col)]
    table = KeyedTable(
        sums.sparkSession, f"{folder}/{table_name}", key_cols, schema=sums.schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(batch_df, delete=F.col(count_col) == 0, batch=batch)

    return StreamJob(
        start_stateful_foreach_batch(sums, folder, process_batch, interval), table
    )


def _pair_terms(src: Column, dst: Column) -> dict[str, Column]:
    """Return one user's contribution to each aggregate of an item pair, or zeros if either rating is null."""
    terms = {
        "overlap": F.lit(1),
        "dot": src * dst,
        "sq_src": src * src,
        "sq_dst": dst * dst,
        "nonzero_src": (src != 0).cast("int"),
        "nonzero_dst": (dst != 0).cast("int"),
    }
    return {
        name: F.when(src.isNotNull() & dst.isNotNull(), term).otherwise(0)
        for name, term in terms.items()
    }
