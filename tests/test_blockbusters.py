"""Tests that predictions and rankings stay exact with any number of hot items, without shuffling their rater pairs."""

import pytest
from pyspark.sql import functions as F

from tastebridge.models.neighborhood import Neighborhood
from tastebridge.operators import tile_bounds, tiled_crowd
from tastebridge.operators.similarity import Metric, SimilarityGraph
from tastebridge.session import TILE_ROWS_SETTING
from tests.dense_model import DenseModel, blockbuster_ratings
from tests.support import assert_rows, counting_rows, make_df, collect_sorted_rows

NUM_RATERS = 3000


@pytest.mark.parametrize("blockbusters", [3, 5, 8])
def test_predictions_match_brute_force_without_shuffling_rater_pairs(
    spark, blockbusters, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ratings = blockbuster_ratings(NUM_RATERS, blockbusters)
    cases = [
        (user, item, 3)
        for user in range(NUM_RATERS)
        for item in (-1 - user % blockbusters, user // 3)
    ]
    with counting_rows(spark) as metrics:
        model = Neighborhood().fit(make_df(ratings))
        scores = collect_sorted_rows(
            model.predict(make_df(cases)).select("user_id", "item_id", "score")
        )
    assert_rows(scores, DenseModel(ratings).scores(cases), 1e-9)
    assert model.graph.pairs.count() <= NUM_RATERS // 2
    assert metrics["shuffled"] + metrics["written"] < 25 * (len(ratings) + len(cases))


def test_hot_items_are_anchors_unless_user_degree_exceeds_item_degree(configure):
    configure({TILE_ROWS_SETTING: 20})
    ratings = blockbuster_ratings(150, 70, share=0.95) + [
        (0, item, 1 + item % 5) for item in range(1000, 1200)
    ]
    cases = [(user, item, 3) for user in range(150) for item in (-1, -70, 5, 1000)]
    model = Neighborhood().fit(make_df(ratings))
    reference_model = DenseModel(ratings)
    assert_rows(
        model.graph.anchors.agg(F.min("user_id"), F.max(F.size("anchors"))), [(1, 70)]
    )
    assert_rows(
        model.predict(make_df(cases)).select("user_id", "item_id", "score"),
        reference_model.scores(cases),
        1e-9,
    )


@pytest.mark.parametrize(
    ("blockbusters", "share", "opened"), [(8, 0.6, 0.95), (2, 1, 0.6)]
)
def test_neighbors_are_exact_with_tile_pruning(
    blockbusters, share, opened, monkeypatch, configure
):
    configure({TILE_ROWS_SETTING: 25})
    candidate_counts = []
    visit_counts = []
    original_promising = tiled_crowd._promising
    original_visit = tiled_crowd._visit

    def spy_promising(*args):
        visits_df = original_promising(*args)
        if not candidate_counts:
            candidate_counts.append(visits_df.count())
        return visits_df

    def spy_visit(visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_visit(visits_df, *args)

    monkeypatch.setattr(tiled_crowd, "_promising", spy_promising)
    monkeypatch.setattr(tiled_crowd, "_visit", spy_visit)
    ratings = blockbuster_ratings(2400, blockbusters, share)
    graph = SimilarityGraph.of(Metric.PEARSON.matrix(make_df(ratings)))
    assert_rows(graph.nearest(10), DenseModel(ratings).nearest(10), 0)
    assert graph.pairs.count() <= 1200
    assert sum(visit_counts) < opened * candidate_counts[0]


def test_neighbors_are_exact_when_page_is_smaller_than_k(tiny_tiles, monkeypatch):
    monkeypatch.setattr(tile_bounds, "_PAGE_TILES", 1)
    monkeypatch.setattr(tiled_crowd, "_VISITS", (1, 3, None))
    ratings = blockbuster_ratings(60, 4, share=0.7)
    assert_rows(
        SimilarityGraph.of(Metric.PEARSON.matrix(make_df(ratings))).nearest(5),
        DenseModel(ratings).nearest(5),
        0,
    )


def test_pairs_unused_by_predictions_are_not_shuffled_or_written(spark, configure):
    configure({TILE_ROWS_SETTING: 400})
    user_item_pairs = [
        (user, item)
        for user in range(NUM_RATERS)
        for item in (-1, user % 10, 10 + user // 300)
    ]
    ratings = [
        (user, item, 1 + hash((user, item)) % 5) for user, item in user_item_pairs
    ]
    cases = [(user, item, 3) for user in range(0, NUM_RATERS, 301) for item in (-1, 3)]
    with counting_rows(spark) as metrics:
        scores = collect_sorted_rows(
            Neighborhood()
            .fit(make_df(ratings))
            .predict(make_df(cases))
            .select("user_id", "item_id", "score")
        )
    assert_rows(scores, DenseModel(ratings).scores(cases), 1e-9)
    assert metrics["shuffled"] + metrics["written"] < 25 * len(ratings)
