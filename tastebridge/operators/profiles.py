"""Conversions between flat ratings and profiles, which hold an array of ``ratings`` per user or item.

Profiles are a data interchange format. Models do not build them, since the array grows with the number of ratings
for the user or item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.ranking import with_position
from tastebridge.operators.ratings import CELL_KEYS, usable

_OTHER_AXIS = {"user_id": "item_id", "item_id": "user_id"}


def to_profiles(ratings: DataFrame, key: str) -> DataFrame:
    """Collect ratings into one row per ``key`` (``user_id`` or ``item_id``), sorted by the other id, then rating.

    Each array must fit in one row. :func:`to_profile_pages` has no such limit.
    """
    return usable(ratings).groupBy(key).agg(_sorted_entries(key))


def to_profile_pages(ratings: DataFrame, key: str, page_size: int) -> DataFrame:
    """Paginate the arrays of :func:`to_profiles` into rows of at most ``page_size`` entries, with a 0-based ``page``."""
    if page_size < 1:
        raise ValueError(f"the page size must be positive, not {page_size}")
    indexed = with_position(
        usable(ratings).select(*CELL_KEYS, "rating"),
        [key],
        [_OTHER_AXIS[key], "rating"],
    )
    return indexed.groupBy(
        key, F.floor(F.col("position") / page_size).alias("page")
    ).agg(_sorted_entries(key))


def from_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Explode profiles into flat ratings, dropping invalid entries. A profile may span several rows."""
    return usable(profiles.select(key, F.inline("ratings"))).select(
        *CELL_KEYS, "rating"
    )


def invert_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Convert user profiles to item profiles or vice versa. ``key`` is the id column of the input."""
    return to_profiles(from_profiles(profiles, key), _OTHER_AXIS[key])


def _sorted_entries(key: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(_OTHER_AXIS[key], "rating"))).alias(
        "ratings"
    )
