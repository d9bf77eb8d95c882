import random

import pytest

from tastebridge.models.neighborhood import Neighborhood, NeighborhoodModel
from tastebridge.operators.evaluation import error_report, mae
from tastebridge.operators.scoring import predict_mean, predict_weighted, with_fallback
from tastebridge.session import TILE_ROWS_SETTING
from tastebridge.sources.scratch import materialize
from tastebridge.sources.versions import NotPublishedError, VersionedFolder
from tests.samples import DENSE, SPARSE, SPARSE_CASES, INVALID_RATINGS, skewed_rows
from tests.support import (
    EDGES,
    Stopped,
    assert_rows,
    make_df,
    collect_sorted_rows,
    stopping,
)

PREDICTIONS = "user_id BIGINT, item_id BIGINT, prediction DOUBLE, actual DOUBLE"

# Expected results per model: neighbor-based predictions, fallback predictions, and (baseline MAE, model MAE).
SPARSE_PREDICTIONS = {
    Neighborhood("cosine"): (
        {(1, 13): 2.228673, (3, 12): 3.827139, (4, 10): 3.309046},
        {(5, 10): 2, (1, 99): 4},
        (1.266667, 0.949353),
    ),
    Neighborhood("pearson"): (
        {(1, 13): 3, (3, 12): 2},
        {(4, 10): 3, (5, 10): 2, (1, 99): 4},
        (1.266667, 0.8),
    ),
    Neighborhood("adjusted_cosine"): (
        {(1, 13): 1, (3, 12): 4, (4, 10): 5},
        {(5, 10): 10 / 3, (9, 10): 10 / 3},
        (0.833333, 1),
    ),
    Neighborhood("pearson", item_based=True): (
        {(1, 13): 2, (3, 12): 2, (4, 10): 3},
        {(5, 10): 10 / 3, (9, 10): 10 / 3},
        (0.833333, 0.4),
    ),
}


def select_prediction_columns(predictions):
    return predictions.select("user_id", "item_id", "prediction", "fallback")


@pytest.mark.parametrize(
    "settings",
    SPARSE_PREDICTIONS,
    ids=lambda settings: f"{settings.metric}-{settings.item_based}",
)
def test_known_predictions_with_cold_starts(settings):
    neighbor_scores, fallback_scores, expected_maes = SPARSE_PREDICTIONS[settings]
    predictions = materialize(
        settings.fit(make_df(SPARSE + INVALID_RATINGS)).predict(
            make_df(SPARSE_CASES + INVALID_RATINGS)
        )
    )
    expected = [
        (*case, value, case in fallback_scores)
        for case, value in (neighbor_scores | fallback_scores).items()
    ]
    assert_rows(select_prediction_columns(predictions), expected)
    assert_rows(
        error_report(predictions).select("baseline_mae", "model_mae"), [expected_maes]
    )


@pytest.mark.parametrize(
    ("metric", "error"),
    [("cosine", 1.481885), ("pearson", 5 / 9), ("adjusted_cosine", 7 / 9)],
)
def test_training_mae_matches_known_values(metric, error):
    report = error_report(
        Neighborhood(metric).fit(make_df(DENSE)).predict(make_df(DENSE))
    )
    assert_rows(
        report.select("cases", "baseline_mae", "model_mae"), [(9, 28 / 27, error)]
    )


def test_predictions_use_reverse_nearest_neighbors():
    predictions = (
        Neighborhood(k=1).fit(make_df(SPARSE)).predict(make_df(SPARSE_CASES[:2]))
    )
    assert_rows(
        select_prediction_columns(predictions),
        [(1, 13, 2, False), (3, 12, 10 / 3, True)],
    )


def test_supports_string_ids():
    def make_string_id_df(rows):
        return make_df(
            [(f"u{u}", f"i{i}", r) for u, i, r in rows],
            "user_id STRING, item_id STRING, rating DOUBLE",
        )

    predictions = (
        Neighborhood()
        .fit(make_string_id_df(SPARSE))
        .predict(make_string_id_df(SPARSE_CASES[:2]))
    )
    assert_rows(
        select_prediction_columns(predictions),
        [("u1", "i13", 3, False), ("u3", "i12", 2, False)],
    )


def test_predict_weighted_uses_supplied_edges():
    edges = [
        (2, 1, -0.5),
        (2, 1, -0.9),
        (3, 1, 0.25),
        (3, 2, 1),
        (1, 5, 0),
        (None, 1, 1),
    ]
    predictions = predict_weighted(
        make_df(SPARSE), make_df(SPARSE_CASES), make_df(edges, EDGES)
    )
    assert_rows(predictions, [(1, 13, (-0.5 * 1 + 0.25 * 4) / 0.75, 2)])


def test_mean_predictions():
    user_means = {1: 2, 2: 7 / 3, 3: 10 / 3}
    assert_rows(
        predict_mean(make_df(DENSE), make_df(DENSE), "user_id"),
        [(u, i, user_means[u], r) for u, i, r in DENSE],
    )
    assert_rows(
        predict_mean(make_df(DENSE), make_df([(9, 5, 1), (1, 99, 1)]), "item_id"),
        [(9, 5, 7 / 3, 1)],
    )


def test_with_fallback_keeps_one_row_per_case():
    primary = make_df([(1, 1, 5, 4), (1, 1, 5, 2), (3, 3, 1, 1)], PREDICTIONS)
    fallback = make_df([(1, 1, 3.5, 4), (1, 1, 3.5, 2), (2, 2, 2.5, 1)], PREDICTIONS)
    assert_rows(
        with_fallback(primary, fallback),
        [(1, 1, 5, 4, False), (1, 1, 5, 2, False), (2, 2, 2.5, 1, True)],
    )


def test_mae_is_null_for_empty_predictions():
    assert_rows(mae(make_df([], PREDICTIONS)), [(None,)])


@pytest.mark.parametrize("options", [{"k": -1}, {"metric": "jaccard"}])
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        Neighborhood(**options)


def test_uncommitted_model_fails_to_load_until_saved_again(spark, tmp_path):
    model = Neighborhood(k=1).fit(make_df(SPARSE))
    with stopping(VersionedFolder, "commit"), pytest.raises(Stopped):
        model.save(tmp_path)
    with pytest.raises(NotPublishedError):
        NeighborhoodModel.load(spark, tmp_path)
    model.save(tmp_path)
    loaded = NeighborhoodModel.load(spark, tmp_path)
    assert loaded.settings == model.settings
    assert_rows(
        select_prediction_columns(loaded.predict(make_df(SPARSE_CASES[:1]))),
        [(1, 13, 2, False)],
    )


def test_saved_model_preserves_implicit_hot_item_edges(spark, tmp_path, request):
    rng = random.Random(3)
    training, cases = (
        make_df(skewed_rows(rng, size, range(50), range(60))) for size in (200, 80)
    )
    expected = collect_sorted_rows(
        Neighborhood("adjusted_cosine").fit(training).predict(cases)
    )
    request.getfixturevalue("tiny_tiles")
    Neighborhood("adjusted_cosine").fit(training).save(tmp_path)
    loaded = NeighborhoodModel.load(spark, tmp_path)
    assert loaded.graph.anchors is not None
    assert_rows(loaded.predict(cases), expected, tolerance=1e-10)


@pytest.mark.parametrize("tile_rows", [1000, 3])
def test_only_for_limits_pairs_to_requested_users_without_changing_predictions(
    tile_rows, configure
):
    configure({TILE_ROWS_SETTING: tile_rows})
    rng = random.Random(4)
    training = make_df(
        [(rng.randrange(60), rng.randrange(60), rng.randint(1, 5)) for _ in range(400)]
    )
    cases = make_df([(1, 2, 3), (4, 5, 3), (6, 7, 3)])
    full_model = Neighborhood().fit(training)
    partial_model = Neighborhood().fit(training, only_for=cases)
    assert_rows(
        partial_model.graph.pairs,
        full_model.graph.pairs.filter("src IN (1, 4, 6) OR dst IN (1, 4, 6)"),
    )
    assert_rows(
        partial_model.predict(cases), full_model.predict(cases), tolerance=1e-10
    )
