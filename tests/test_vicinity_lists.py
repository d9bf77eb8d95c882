"""Test that top-N recommendations from all neighbors are exact when edges and score contributions stay task-local."""

from tastebridge.operators.similarity import Metric
from tastebridge.operators.vicinity import NeighborhoodBlocks
from tastebridge.session import TILE_ROWS_SETTING
from tests.dense_model import DenseModel, blockbuster_ratings, clustered_ratings
from tests.support import assert_rows, make_df

CELLS = "user_id BIGINT, item_id BIGINT"


def test_recommendations_are_exact_with_paged_lists_and_string_ids(
    configure, many_partitions
):
    configure({TILE_ROWS_SETTING: 40})
    ratings = clustered_ratings(clubs=20, members=10) + [
        (user, -1, 1 + user % 5) for user in range(0, 200, 2)
    ]
    ratings += [(0, item, 1 + item % 5) for item in range(0, 200, 3)]
    string_id_ratings = [(f"u{user}", item, rating) for user, item, rating in ratings]
    ratings_df = make_df(
        string_id_ratings, "user_id STRING, item_id INT, rating DOUBLE"
    )
    blocks = NeighborhoodBlocks.of(Metric.PEARSON.matrix(ratings_df), steps=3)
    assert [ids.count() for ids in blocks.layout.crowded.values()] == [1, 1]
    recommendations = blocks.best_items(
        ratings_df.groupBy("user_id").avg("rating").toDF("user_id", "mean"),
        ratings_df,
        4,
    )
    expected = DenseModel(ratings).lists({row[:2] for row in ratings}, 4)
    assert_rows(
        recommendations, [(f"u{user}", *entry) for user, *entry in expected], 1e-9
    )


def test_blocks_are_not_built_when_popular_items_dominate(tiny_tiles):
    assert (
        NeighborhoodBlocks.of(
            Metric.PEARSON.matrix(make_df(blockbuster_ratings(40, 1)))
        )
        is None
    )
