"""Greedy allocation of items to users by score, subject to per-user and per-item capacity limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import top_n
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.sources.scratch import materialize, release


def allocate(candidates: DataFrame, per_user: int, per_item: int) -> DataFrame:
    """Greedily allocate distinct candidates by descending score and return ``user_id, item_id, score, rank``.

    Ties are broken by smallest user id, then item id. A candidate is accepted if both its user and item have capacity.

    Runs in parallel rounds rather than sequentially. A candidate ranked within the remaining capacity of both its user
    and its item cannot be displaced, so each round accepts all of those and drops candidates whose user or item is then
    full (Blelloch et al., SPAA 2012). There is no iteration limit: rounds continue until no candidates are pending.
    """
    if min(per_user, per_item) < 1:
        raise ValueError(f"budgets must be positive, not {per_user} and {per_item}")
    capacities = {"user_id": per_user, "item_id": per_item}
    order_by = [F.desc("score"), *CELL_KEYS]
    capacity_cols = [
        F.lit(capacity).cast("bigint").alias(f"{key}_room")
        for key, capacity in capacities.items()
    ]
    pending, accepted = (
        materialize(candidates.select(*CELL_KEYS, "score", *capacity_cols)),
        [],
    )
    while not accepted or not pending.isEmpty():
        by_user, by_item = (
            top_n(pending, [key], order_by, capacities[key]).filter(
                f"rank <= {key}_room"
            )
            for key in CELL_KEYS
        )
        accepted.append(
            materialize(
                by_user.join(by_item, list(CELL_KEYS), "left_semi").select(
                    *CELL_KEYS, "score"
                )
            )
        )
        previous, pending = pending, materialize(
            _filter_remaining_candidates(pending, accepted[-1])
        )
        release(previous)
    return top_n(reduce(DataFrame.union, accepted), ["user_id"], order_by, per_user)


def _filter_remaining_candidates(
    candidates: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Update remaining capacities and drop candidates that were accepted or whose user or item is full.

    Each user's few accepted items are joined along with their count to avoid a third shuffle of the candidates.
    """
    by_user = accepted.groupBy("user_id").agg(
        F.count("*").alias("count"), F.collect_list("item_id").alias("given")
    )
    for key, accepted_counts in (
        ("item_id", accepted.groupBy("item_id").count()),
        ("user_id", by_user),
    ):
        remaining_capacity = F.col(f"{key}_room") - F.zeroifnull("count")
        candidates = split_join(candidates, accepted_counts, [key], "left").filter(
            remaining_capacity > 0
        )
        candidates = candidates.withColumn(f"{key}_room", remaining_capacity).drop(
            "count"
        )
    return candidates.filter(
        ~F.array_contains("given", F.col("item_id")).eqNullSafe(True)
    ).drop("given")
