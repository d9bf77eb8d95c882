"""Group users with similar anchors into pages, and bound each page's best score without scanning it.

Users are sorted by their anchor items and the sign on each, so all users in a page agree on some items. If a query
user has the opposite sign on those, they add to that user's norm but cannot increase any dot product. By the
Cauchy-Schwarz inequality, no cosine in the page exceeds the fraction of the query user's norm on the other items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import quantize, sign
from tastebridge.operators.ranking import with_position
from tastebridge.session import tile_rows

# Page size, in multiples of ``tile_rows``. Smaller pages have tighter bounds, but each visit shuffles a few rows.
_PAGE_TILES = 8
# Tolerance added to each bound; larger than any rounding error.
_MARGIN = 1e-12


def paged(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Assign each ``via, dst, factor, anchors`` row a ``page`` number within its ``group_keys`` group."""
    anchor_signs = F.transform(
        "anchors", lambda cell: F.struct(cell["item_id"], sign(cell["total"]))
    )
    indexed = with_position(
        candidates.withColumn("leanings", anchor_signs),
        group_keys,
        ["leanings", "dst", "via"],
    )
    page = F.floor(
        F.col("position") / (_PAGE_TILES * tile_rows(candidates.sparkSession))
    )
    return indexed.select(*candidates.columns, page.alias("page"))


def compute_page_summaries(candidates: DataFrame, page: Sequence[str]) -> DataFrame:
    """Compute the per-page statistics for :func:`score_upper_bound`, plus the smallest ``dst`` as ``first_end``.

    ``common`` maps each item shared by all users in the page to the minimum and maximum of their totals.
    """
    page_stats = candidates.groupBy(*page).agg(
        F.count("*").alias("offers"),
        F.min("dst").alias("first_end"),
        F.min("factor").alias("least_factor"),
        F.max("factor").alias("greatest_factor"),
        F.max(F.array_max("anchors.n")).alias("most_repeats"),
        F.max(F.size("anchors")).alias("most_anchors"),
    )
    total_range = F.struct(
        F.min("cell.total").alias("least"), F.max("cell.total").alias("greatest")
    )
    cells_by_item = candidates.select(
        *page, F.explode("anchors").alias("cell")
    ).groupBy(*page, F.col("cell.item_id").alias("item"))
    common_items = cells_by_item.agg(
        F.count("*").alias("offers"), total_range.alias("totals")
    ).join(page_stats, [*page, "offers"])
    range_by_item = F.map_from_entries(F.collect_list(F.struct("item", "totals")))
    return (
        common_items.groupBy(*page_stats.columns)
        .agg(range_by_item.alias("common"))
        .drop("offers")
    )


def is_covered_by_other_anchor() -> Column:
    """Check whether the query user matches the whole page under a shared item more popular than this ``anchor``."""
    return F.get(
        F.array_intersect("anchors.item_id", F.map_keys("common")), 0
    ) != F.col("anchor")


def score_upper_bound(full_trust: int) -> Column:
    """Return an upper bound on ``factor`` times the similarity to a query user's ``anchors``, from a page summary."""
    overlap_weight = (
        F.least(F.size("anchors"), "most_anchors", F.lit(full_trust)) / full_trust
    )

    def compute_bound(factor: Column, direction: int) -> Column:
        return F.when(
            factor > 0,
            quantize(_cosine_upper_bound(direction) * overlap_weight + _MARGIN)
            * factor,
        )

    return F.greatest(
        compute_bound(F.col("greatest_factor"), 1),
        compute_bound(-F.col("least_factor"), -1),
        F.lit(0.0),
    )


def _cosine_upper_bound(direction: int) -> Column:
    """Bound ``direction`` times the cosine. Items are weighted by the candidate's rating count, 1 to ``most_repeats``."""

    def accumulate_norms(norms: Column, cell: Column) -> Column:
        page_range = F.col("common")[cell["item_id"]]
        query_total = direction * cell["total"]
        is_opposed = (
            F.greatest(
                query_total * page_range["least"], query_total * page_range["greatest"]
            )
            <= 0
        )
        norms_if_opposed = F.array(norms[0], norms[1] + cell["squares"])
        return F.when(is_opposed, norms_if_opposed).otherwise(
            F.array(norms[0] + cell["squares"] * max_repeats, norms[1])
        )

    max_repeats = F.col("most_repeats")
    initial_norms = F.array(F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        "anchors",
        initial_norms,
        accumulate_norms,
        lambda norms: F.sqrt(F.try_divide(norms[0], norms[0] + norms[1])),
    )
