"""Top-N recommendations of items that a user has not rated. Ties are always broken by smallest item id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import LIKED_RATING, quantize
from tastebridge.operators.joins import JoinSizeEstimate, split_join, tiled_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ranking import assign_first_available, first_per_key, top_n
from tastebridge.operators.ratings import CELL_KEYS, mean_ratings, swap_roles, usable
from tastebridge.operators.scoring import aggregate_vote_score, vote_terms
from tastebridge.operators.similarity import Metric, top_k_with_min_overlap
from tastebridge.operators.vicinity import NeighborhoodBlocks
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize


def top_n_unrated(scores: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` rows by ``score`` with their ``rank``, excluding the distinct cells in ``rated``."""
    return top_n(
        scores.join(rated, list(CELL_KEYS), "left_anti"),
        ["user_id"],
        [F.desc("score"), "item_id"],
        n,
    )


def from_similar_users(
    ratings: DataFrame, n: int = 10, k: int = 20, min_overlap: int = 3
) -> DataFrame:
    """Recommend the items rated highest by each user's ``k`` most similar users, as ``user_id, item_id, score, rank``.

    Neighbours have a positive Pearson similarity over at least ``min_overlap`` items. The score is the user's
    mean plus the neighbours' weighted mean deviation on the item.
    """
    matrix = Metric.PEARSON.matrix(ratings)
    neighborhoods = (
        NeighborhoodBlocks.of(matrix, steps=3)
        if NeighborhoodBlocks.pay_off(matrix)
        else None
    )
    neighbors = top_k_with_min_overlap(
        matrix, k, min_overlap, positive_only=True, vicinities=neighborhoods
    )
    neighbors = neighbors.selectExpr("src AS user_id", "dst AS rater", "sim")
    if neighborhoods:
        return neighborhoods.best_items(
            mean_ratings(ratings, "user_id"), None, n, neighbors
        )

    neighbor_ratings = _get_neighbor_ratings(materialize(neighbors), matrix, n)
    deviations = neighbor_ratings.groupBy(*CELL_KEYS).agg(
        aggregate_vote_score(vote_terms(F.col("sim"))).alias("lift")
    )
    unrated = deviations.join(matrix.cells, list(CELL_KEYS), "left_anti")
    scores = split_join(unrated, mean_ratings(ratings, "user_id"), ["user_id"])
    scores = scores.select(
        *CELL_KEYS, quantize(F.col("mean") + F.col("lift")).alias("score")
    )
    return top_n(scores, ["user_id"], [F.desc("score"), "item_id"], n)


def _get_neighbor_ratings(
    neighbors: DataFrame, matrix: RatingMatrix, n: int
) -> DataFrame:
    """Return the cells of each user's neighbours for all items that could rank in the user's top ``n``.

    A user who rated nearly everything is a neighbour of many others, so a plain join would replicate the whole
    catalogue for each of them. However, an item rated by only that neighbour is scored by that rating alone. So from
    each user's most active neighbour, it is enough to fetch the items that other neighbours also rated, plus the top
    ``n`` of the rest.
    """
    cells, rater_cells = matrix.cells, matrix.raters()
    size = JoinSizeEstimate.measure(neighbors, rater_cells, ["rater"])
    if not size.lopsided:
        return tiled_join(neighbors, rater_cells, ["rater"], CELL_KEYS, size)

    heavy_raters = size.crowded.filter(
        F.col("right_rows") > tile_rows(cells.sparkSession)
    )
    heavy_neighbors = split_join(neighbors, heavy_raters, ["rater"])
    heavy_neighbors = first_per_key(
        heavy_neighbors, ["user_id"], [F.desc("right_rows"), "rater"]
    )
    heavy_neighbors = materialize(heavy_neighbors.select(neighbors.columns))
    other_neighbors = materialize(
        neighbors.join(heavy_neighbors, ["user_id", "rater"], "left_anti")
    )
    other_cells = materialize(
        tiled_join(other_neighbors, rater_cells, ["rater"], CELL_KEYS)
    )

    candidates = other_cells.select(*CELL_KEYS).distinct()
    shared_cells = split_join(
        split_join(candidates, heavy_neighbors, ["user_id"]),
        rater_cells,
        ["rater", "item_id"],
    )
    heavy_cells = split_join(rater_cells, heavy_raters, ["rater"], "left_semi")
    order = [quantize(F.col("total") / F.col("n"), decimals=12).desc(), "item_id"]
    top_cells = assign_first_available(
        heavy_neighbors,
        heavy_cells,
        candidates.union(cells.select(*CELL_KEYS)),
        ["rater"],
        order,
        n,
    )
    return other_cells.unionByName(shared_cells).unionByName(top_cells.drop("rank"))


def from_liked_items(
    ratings: DataFrame, n: int = 10, k: int = 20, min_overlap: int = 3
) -> DataFrame:
    """Return each user's top ``n`` :func:`liked_item_candidates` with their ``rank``."""
    return top_n(
        liked_item_candidates(ratings, k, min_overlap),
        ["user_id"],
        [F.desc("score"), "item_id"],
        n,
    )


def liked_item_candidates(
    ratings: DataFrame, k: int = 20, min_overlap: int = 3
) -> DataFrame:
    """Return ``user_id, item_id, score, because_item_id`` for the unrated neighbours of each user's liked items.

    An item's neighbours are its top ``k`` by adjusted cosine, among items with a positive similarity over at least
    ``min_overlap`` users. The score sums the similarities to the liked items, and ``because_item_id`` is the most
    similar liked item.
    """
    item_matrix = Metric.ADJUSTED_COSINE.matrix(swap_roles(ratings))
    item_neighbors = top_k_with_min_overlap(
        item_matrix, k, min_overlap, positive_only=True
    )
    liked = (
        usable(ratings)
        .filter(F.col("rating") >= LIKED_RATING)
        .selectExpr("user_id", "item_id AS src")
        .distinct()
    )
    closest_item = F.min(F.struct(-F.col("sim"), "src"))["src"]
    scores = (
        split_join(liked, item_neighbors, ["src"])
        .groupBy("user_id", F.col("dst").alias("item_id"))
        .agg(
            quantize(F.sum("sim")).alias("score"), closest_item.alias("because_item_id")
        )
    )
    return scores.join(swap_roles(item_matrix.cells), list(CELL_KEYS), "left_anti")


def most_rated(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return ``user_id, item_id, raters, rank`` for each user's ``n`` unrated items with the most distinct raters."""
    rated = materialize(usable(ratings).select(*CELL_KEYS).distinct())
    items = rated.groupBy("item_id").agg(F.count("*").alias("raters"))
    return assign_first_available(
        rated.select("user_id").distinct(),
        items,
        rated,
        [],
        [F.desc("raters"), "item_id"],
        n,
    )
