"""Test that a full similarity graph is materialized without first shuffling its pairs."""

from tastebridge.operators.similarity import Metric, SimilarityGraph
from tests.dense_model import clustered_ratings
from tests.support import counting_rows, make_df


def test_materializing_graph_shuffles_fewer_rows_than_pair_count(spark):
    graph = SimilarityGraph.for_scoring(
        Metric.PEARSON.matrix(make_df(clustered_ratings(clubs=1)))
    )
    with counting_rows(spark) as row_counts:
        stored_pairs = graph.stored().pairs.drop("cosine")
    assert row_counts["shuffled"] < stored_pairs.count() / 3
    assert (
        stored_pairs.count() == graph.pairs.count()
        and stored_pairs.exceptAll(graph.pairs.drop("cosine")).isEmpty()
    )
