"""Test catalog queries against hand-computed results on small synthetic datasets.

In SPARSE, the user means are 4, 3, 10/3, 3 and 2. The mean-centered ratings for items 10 to 13 are 1, -1, 0 for user 1;
1, -1, 2, -2 for user 2; and -7/3, 5/3, 2/3 for user 3, who has not rated item 12.
"""

from math import log2, sqrt

import pytest
from tastebridge.plans.catalog import QUERIES
from tests.samples import SOURCE, SPARSE, SPARSE_CASES, TARGET, TARGET_CASES
from tests.support import assert_rows, flatten, write_dataset

SIM_12 = 2 / sqrt(2 * 6)
SIM_13 = -4 / sqrt(2 * 74 / 9)
SIM_23 = -16 / 3 / sqrt(6 * 78 / 9)
TABLES = {
    "train_ratings": SPARSE,
    "test_ratings": SPARSE_CASES,
    "neighbor_edges": [(2, 1, -0.5), (3, 1, 0.25), (2, 3, -1)],
    "source_ratings": SOURCE,
    "target_ratings": TARGET,
    "target_tests": TARGET_CASES,
}
# Three users rate items 1 and 2 high and item 3 low, so items 1 and 2 have a similarity of 1.
IDENTICAL_ITEM_RATINGS = flatten(
    {**dict.fromkeys([1, 2, 3], {1: 5, 2: 5, 3: 2}), 4: {1: 4}, 5: {3: 5}}
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name].run(
        spark, write_dataset(tmp_path, TABLES | tables)
    )


def test_item_similarity(run):
    # Users 2 and 3 rate item 10 (mean 10/3) as 4 and 1, and item 13 (mean 5/2) as 1 and 4.
    item_10_similarities = (
        8 / 17,
        -4.5 / sqrt(53 / 9 * 4.5),
        (-2 - 14 / 9) / sqrt(58 / 9 * 40 / 9),
    )
    assert_rows(
        run("item_similarity").filter("src = 13 AND dst <> 11"),
        [(13, 10, *item_10_similarities), (13, 12, 1, -1, -1)],
    )


def test_pearson_predictions_use_supplied_edges(run):
    # 4 + (1 + 1/6) / 0.75 is clipped to the maximum rating, and 10/3 - 2 rounds to 1.
    assert_rows(run("predict_pearson"), [(1, 13, 5, 2), (3, 12, 1, 2)])


def test_adjusted_cosine_predictions_use_supplied_edges(run):
    assert_rows(
        run("predict_adjusted_cosine"),
        [(1, 13, 2.5 + (0.75 + 0.375) / 0.75, 2), (3, 12, 4 - 1, 2)],
    )


def test_nearest_rater_predictions_require_positive_similarity(run):
    result = run("nearest_rater_predictions").select(
        "user_id", "item_id", "prediction", "neighbors"
    )
    assert_rows(
        result,
        [
            (1, 13, 4 - 2, 1),
            (3, 12, 10 / 3, 0),
            (4, 10, 3, 0),
            (5, 10, 2, 0),
            (1, 99, 4, 0),
        ],
    )


def test_overlap_weighting_reverses_neighbor_ranking_for_user_3(run):
    pair_12 = (3, SIM_12 * 3 / 50)
    pair_13 = (2, SIM_13 * 2 / 50)
    pair_23 = (3, SIM_23 * 3 / 50)
    rank_1_rows = [(1, 2, *pair_12, 1), (2, 1, *pair_12, 1), (3, 1, *pair_13, 1)]
    rank_2_rows = [(1, 3, *pair_13, 2), (2, 3, *pair_23, 2), (3, 2, *pair_23, 2)]
    assert_rows(run("overlap_weighted_neighbors"), rank_1_rows + rank_2_rows)


def test_bias_baseline(run):
    # By symmetry, each bias b satisfies b = (2 - b) / (1 + 10), so b = 1/6.
    expected = [(1, 1, 3 + 2 / 6, 3), (1, 2, 3, 3), (9, 2, 3 - 1 / 6, 3), (9, 9, 3, 3)]
    cases = [(user, item, 3) for user, item, *_ in expected]
    assert_rows(
        run("bias_baseline", train_ratings=[(1, 1, 5), (2, 2, 1)], test_ratings=cases),
        expected,
    )


def test_cold_start_recommendations(run):
    # Product 1 is directly similar to product 1001; product 2 is linked to 1001 only through product 1.
    direct = 4 / sqrt(8 * 26 / 9)
    indirect = direct * 4 / sqrt(2 * 74 / 9)
    assert_rows(
        run("cold_start_recommendations"),
        [(12, 1001, direct + indirect, 1), (16, 1001, indirect, 1)],
    )


def test_transfer_gain(run):
    # Both models have absolute errors of 3 and 0 for customers 14 and 13; only the transfer model covers customer 12.
    assert_rows(
        run("transfer_gain_report"),
        [("with_transfer", 3, (3 + 0 + 4) / 3, 1.5), ("target_only", 2, 1.5, 1.5)],
    )


def test_domain_overlap(run):
    customers = [("both", 2, 2, 6, 8), ("source", 5, 9, 0, 0), ("target", 2, 0, 4, 0)]
    products = [("source", 4, 11, 0, 2), ("target", 3, 0, 10, 6)]
    expected = [("customer", *row) for row in customers] + [
        ("product", *row) for row in products
    ]
    assert_rows(run("domain_overlap_report"), expected)
