"""K-core filtering of a rating matrix, a common preprocessing step for benchmarks and neighbourhood models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.sources.scratch import materialize, release

_FALLS, _STAYS = "spare < 0", "spare >= 0"


def dense_core(cells: DataFrame, min_per_user: int, min_per_item: int) -> DataFrame:
    """Return the largest subset of the distinct ``cells`` in which every user and item meets its minimum rating count.

    The cells are materialized once, and each user's and item's surplus over the minimum is tracked separately.
    Iterations alternate between the axes: the ratings of ids that just dropped below the minimum are subtracted from
    the other axis, until no more ids drop. Each iteration materializes only the surplus counts, and the query plan
    stays short however far the removals cascade.
    """
    cells = materialize(cells.select(*CELL_KEYS, "rating"))
    other_surplus = _count_surplus_ratings(cells, "user_id", min_per_user)
    current_surplus = _count_surplus_ratings(
        _filter_cells_by_ids(cells, other_surplus.filter(_STAYS)),
        "item_id",
        min_per_item,
    )
    while not (below_minimum := current_surplus.filter(_FALLS)).isEmpty():
        updated_surplus = _decrement_surplus(
            other_surplus.filter(_STAYS), _filter_cells_by_ids(cells, below_minimum)
        )
        release(other_surplus)
        other_surplus = current_surplus
        current_surplus = updated_surplus
    return _filter_cells_by_ids(
        _filter_cells_by_ids(cells, other_surplus.filter(_STAYS)), current_surplus
    )


def _count_surplus_ratings(cells: DataFrame, axis: str, min_ratings: int) -> DataFrame:
    """Return each ``axis`` id with ``spare``, its rating count minus ``min_ratings``."""
    return materialize(
        cells.groupBy(axis).agg((F.count("*") - min_ratings).alias("spare"))
    )


def _filter_cells_by_ids(cells: DataFrame, ids: DataFrame) -> DataFrame:
    return split_join(cells, ids, ids.columns[:1], "left_semi")


def _decrement_surplus(surplus: DataFrame, removed_cells: DataFrame) -> DataFrame:
    axis = surplus.columns[0]
    joined = split_join(surplus, removed_cells.groupBy(axis).count(), [axis], "left")
    return materialize(
        joined.select(axis, (F.col("spare") - F.zeroifnull("count")).alias("spare"))
    )
