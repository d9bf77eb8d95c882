"""Incremental updates to the enriched target matrix from source- and target-domain rating streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.jobs.transfer import target_profile_table
from tastebridge.operators.cross_domain import (
    deduplicate_entries,
    to_transferred_entries,
    get_valid_ratings,
    to_observed_entries,
    transfer_ratings,
)
from tastebridge.operators.unions import labeled_union
from tastebridge.sources.tables import Batch
from tastebridge.streaming.runner import StreamJob, start_foreach_batch


def maintain_target_profile(
    source: DataFrame,
    target: DataFrame,
    matches: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``product_id, customer_id, rating, transferred`` from two streams and a static table of matches.

    The table's precedence rules resolve conflicts between observed and transferred ratings regardless of arrival order.
    """
    table = target_profile_table(
        source.sparkSession,
        f"{folder}/target_profile",
        to_observed_entries(target).schema,
    )
    ratings = labeled_union(
        "in_source", {True: get_valid_ratings(source), False: get_valid_ratings(target)}
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        transferred = to_transferred_entries(
            transfer_ratings(batch_df.filter("in_source"), matches)
        )
        table.merge(
            deduplicate_entries(
                to_observed_entries(batch_df.filter(~F.col("in_source"))).union(
                    transferred
                )
            ),
            batch=batch,
        )

    return StreamJob(
        start_foreach_batch(ratings, folder, process_batch, interval), table
    )
