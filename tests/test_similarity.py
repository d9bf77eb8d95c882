import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from tastebridge.operators.edges import top_k_edges
from tastebridge.operators.similarity import (
    co_rating_stats,
    similarities,
    top_k_neighbors,
    full_vector_cosine_pairs,
)
from tastebridge.plans import sql
from tastebridge.plans.similarity import approx_similarity_quantiles
from tests.samples import DENSE, SPARSE, INVALID_RATINGS, skewed_rows
from tests.support import (
    EDGES,
    assert_rows,
    make_df,
    symmetric_edges,
    collect_sorted_rows,
    run_sql,
)

DENSE_SIMILARITIES = {
    "cosine": {(1, 2): 0.587975, (1, 3): 0.979958, (2, 3): 0.733333},
    "pearson": {(1, 2): -0.720577, (1, 3): 0.866025, (2, 3): -0.277350},
    "adjusted_cosine": {(1, 2): -0.731083, (1, 3): 0.068966, (2, 3): -0.731083},
}
SPARSE_SIMILARITIES = {
    "cosine": {
        (1, 2): 0.969765,
        (1, 3): 0.672673,
        (1, 4): 0.989949,
        (2, 3): 0.606092,
        (2, 4): 0.919145,
        (3, 4): 1,
    },
    "pearson": {(1, 2): 0.577350, (1, 3): -0.986394, (2, 3): -0.739600},
    "adjusted_cosine": {
        (1, 2): 0.487134,
        (1, 3): -0.880153,
        (1, 4): 0.242536,
        (2, 3): -0.885635,
        (2, 4): -0.416655,
        (3, 4): -1,
    },
}


@pytest.mark.parametrize("metric", DENSE_SIMILARITIES)
def test_known_similarities(metric):
    assert_rows(
        similarities(make_df(DENSE), metric),
        symmetric_edges(DENSE_SIMILARITIES[metric]),
    )
    assert_rows(
        similarities(make_df(SPARSE + INVALID_RATINGS), metric),
        symmetric_edges(SPARSE_SIMILARITIES[metric]),
    )


def test_co_rating_stats_counts_all_pairs_of_duplicate_ratings():
    stats = co_rating_stats(
        make_df([(1, 7, 1), (1, 7, 3), (2, 7, 2), (2, 7, 2), (2, 7, 5), (2, 8, 4)])
    )
    assert_rows(stats, [(1, 2, 6, 36, 30, 66), (2, 1, 6, 36, 66, 30)])


def test_zero_norm_produces_no_edge():
    assert_rows(similarities(make_df([(1, 7, 0), (2, 7, 3)]), "cosine"), [])
    constant_ratings = [(1, item, 0.1) for item in range(3)]
    assert_rows(
        similarities(make_df(constant_ratings + [(2, 0, 1), (2, 1, 5)]), "pearson"), []
    )


def test_top_k_ranks_by_signed_similarity_and_breaks_ties_by_id():
    edges = make_df(
        [
            (0, 1, 0.1),
            (0, 2, 0.2),
            (0, 5, 0.9),
            (0, 4, 0.8),
            (0, 3, 0.8),
            (0, 6, -1),
            (1, 0, -0.5),
        ],
        EDGES,
    )
    assert_rows(
        top_k_edges(edges, 2), [(0, 5, 0.9, 1), (0, 3, 0.8, 2), (1, 0, -0.5, 1)]
    )


def test_zero_k_returns_all_neighbors_and_negative_k_raises():
    ranks = top_k_neighbors(make_df(SPARSE), "pearson", k=0).drop("sim")
    assert_rows(
        ranks, [(1, 2, 1), (1, 3, 2), (2, 1, 1), (2, 3, 2), (3, 2, 1), (3, 1, 2)]
    )
    with pytest.raises(ValueError):
        top_k_neighbors(make_df(SPARSE), "pearson", k=-1)


def test_neighbors_do_not_depend_on_row_order_or_partitions(request):
    ratings = skewed_rows(random.Random(2), 300, range(40), range(30))
    expected = collect_sorted_rows(
        top_k_neighbors(make_df(ratings), "adjusted_cosine", k=3)
    )
    request.getfixturevalue("many_partitions")
    assert_rows(
        top_k_neighbors(make_df(ratings[::-1]).repartition(5), "adjusted_cosine", k=3),
        expected,
        tolerance=0,
    )


def test_full_vector_cosine_includes_pairs_sharing_only_a_hot_item(tiny_tiles):
    rng = random.Random(13)
    vectors = np.zeros((40, 30))
    for vector in vectors:
        vector[[0, *rng.sample(range(1, 30), 2)]] = rng.choices([-3, 1, 2, 5], k=3)
    ratings = [
        (user, item, value) for (user, item), value in np.ndenumerate(vectors) if value
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = [
        (a, b, round(unit_vectors[a] @ unit_vectors[b], 9))
        for a, b in combinations(range(40), 2)
    ]
    assert_rows(
        full_vector_cosine_pairs(make_df(ratings), 0.5),
        [pair for pair in cosines if pair[2] >= 0.5],
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference_sims = run_sql(
        f"SELECT sim FROM {sql.PEARSON_GRAPH} WHERE src < dst AND overlap >= 2",
        data_dir,
    )
    population = sorted(reference_sims["sim"].to_pylist())
    quantiles = collect_sorted_rows(approx_similarity_quantiles(spark, str(data_dir)))
    assert [percentile for percentile, _ in quantiles] == list(range(1, 100))
    for percentile, sim in quantiles:
        assert bisect_left(population, sim) / len(population) <= (percentile + 1) / 100
        assert bisect_right(population, sim) / len(population) >= (percentile - 1) / 100
