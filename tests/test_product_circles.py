"""Test that a clustered block product replicates each list to only a few blocks, regardless of the block count."""

from tastebridge.operators import products, similarity
from tests.dense_model import clustered_ratings
from tests.support import assert_rows, counting_rows, make_df, collect_sorted_rows


def test_similarities_by_metric_shuffle_grows_sublinearly_with_block_count(
    spark, monkeypatch
):
    ratings = make_df(clustered_ratings(clubs=10, members=40, items=15, picks=30))
    results = []
    shuffle_bytes = []
    for pairs_per_block in (100_000, 8000):
        monkeypatch.setattr(products, "_PAIRS_PER_BLOCK", pairs_per_block)
        with counting_rows(spark, with_bytes=True) as io_stats:
            results.append(
                collect_sorted_rows(similarity.similarities_by_metric(ratings))
            )
        shuffle_bytes.append(io_stats["shuffled_bytes"])
    assert_rows(*results, 1e-9)
    assert shuffle_bytes[1] < 1.6 * shuffle_bytes[0]
