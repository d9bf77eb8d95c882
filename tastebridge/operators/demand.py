"""Prune user pairs that cannot contribute to any prediction, in the task that generates them.

An edge contributes to a prediction only if one user rated an item that the other queries. When both users carry short
lists of their queried and rated items, all other pairs are dropped before they are shuffled or materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.sources.scratch import materialize

# Users with more items than this get null lists, so their pairs are not pruned.
_MAX_ITEM_LIST_SIZE = 256


def collect_user_item_lists(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """Collect each user's queried and rated items as ``user_id, asked, rated``. A null list matches any item."""
    queried_cells = cases.select(*CELL_KEYS, F.lit(True).alias("is_asked")).distinct()
    user_items = queried_cells.union(cells.select(*CELL_KEYS, F.lit(False)))
    heavy_users = materialize(
        user_items.groupBy("user_id")
        .count()
        .filter(F.col("count") > _MAX_ITEM_LIST_SIZE)
        .drop("count")
    )
    light_users = (
        split_join(user_items, heavy_users, ["user_id"], "left_anti")
        .repartition("user_id")
        .groupBy("user_id")
    )
    conditions = {"asked": F.col("is_asked"), "rated": ~F.col("is_asked")}
    item_lists = light_users.agg(
        *(
            F.collect_list(F.when(cond, F.col("item_id"))).alias(name)
            for name, cond in conditions.items()
        )
    )
    return materialize(item_lists.unionByName(heavy_users, allowMissingColumns=True))


def may_receive_vote(queried_col: str, rated_col: str) -> Column:
    """Check whether one user's items in ``queried_col`` may overlap another user's items in ``rated_col``."""
    return ~F.array_size(queried_col).eqNullSafe(0) & F.coalesce(
        F.arrays_overlap(queried_col, rated_col), F.lit(True)
    )
