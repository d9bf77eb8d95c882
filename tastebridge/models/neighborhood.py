"""Neighborhood models: predict a rating from similar users who rated the item, falling back to a mean."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.functions.numeric import quantize, whole_stars
from tastebridge.models.serving import ServingTables
from tastebridge.operators.edges import (
    EDGE_KEYS,
    add_reverse_edges,
    check_neighbor_count,
    clean_edges,
)
from tastebridge.operators.expansion import expand
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.profiles import from_profiles
from tastebridge.operators.ratings import CELL_KEYS, mean_ratings, swap_roles
from tastebridge.operators.scoring import (
    as_cases,
    aggregate_vote_score,
    vote_terms,
    weighted_scores,
)
from tastebridge.operators.similarity import (
    Metric,
    SimilarityGraph,
    anchors_for_ranking,
    similar_pairs,
)
from tastebridge.sources.scratch import materialize


@dataclass(frozen=True)
class Neighborhood:
    """Configuration for a neighborhood model.

    ``metric`` also determines the baseline and rounding. Cosine predicts the weighted mean of raw ratings and
    falls back to the user mean. Pearson and adjusted cosine add the weighted mean deviation to the user mean
    and item mean respectively, round to whole stars, and fall back to that mean unrounded.

    A positive ``k`` keeps each user's top ``k`` outgoing edges, and predictions use *incoming* edges (reverse
    nearest neighbors); 0 keeps all edges. ``expansions`` then densifies the graph through shared neighbors.
    ``item_based`` swaps users and items internally; results keep the caller's orientation.
    """

    metric: Metric | str = Metric.PEARSON
    k: int = 0
    item_based: bool = False
    expansions: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "metric", Metric(self.metric))
        check_neighbor_count(self.k)

    @property
    def baseline_key(self) -> str:
        return self.metric.center_on or "user_id"

    def orient(self, df: DataFrame) -> DataFrame:
        """Swap the user and item columns if the model is item-based. Applying it twice restores the input."""
        return swap_roles(df) if self.item_based else df

    def prediction(self, score: Column) -> Column:
        """Convert a weighted ``score`` to a rating, falling back to the ``baseline`` column if it is null."""
        rating = (
            whole_stars(F.col("baseline") + score)
            if self.metric.center_on
            else quantize(score)
        )
        return F.coalesce(rating, "baseline")

    def fit(
        self,
        ratings: DataFrame,
        only_for: DataFrame | None = None,
        raw_cells: DataFrame | None = None,
    ) -> NeighborhoodModel:
        """Fit the model on training ratings. ``only_for`` limits the computation to what the given cases need.

        Pass ``raw_cells`` to reuse the materialized output of ``matrix.aggregate_cells`` for these ratings.
        """
        if only_for is not None and (self.k or self.expansions):
            raise ValueError(
                "a pruned or expanded graph depends on all users; it cannot be fitted in part"
            )
        means, matrix = self._summarize(ratings, raw_cells)
        if only_for is None:
            return NeighborhoodModel(self, means, matrix, self._graph(matrix))
        return NeighborhoodModel(
            self,
            means,
            matrix,
            SimilarityGraph.for_scoring(matrix, users=self.orient(only_for)),
        )

    def fit_along(self, ratings: DataFrame, edges: DataFrame) -> NeighborhoodModel:
        """Like :meth:`fit`, but use precomputed similarity edges without top-k pruning or expansion."""
        return NeighborhoodModel(self, *self._summarize(ratings), clean_edges(edges))

    def _summarize(
        self, ratings: DataFrame, raw_cells: DataFrame | None = None
    ) -> tuple[DataFrame, RatingMatrix]:
        ratings = self.orient(ratings)
        means = mean_ratings(ratings, self.baseline_key).select(
            self.baseline_key, F.col("mean").alias("baseline")
        )
        return means, self.metric.matrix(
            ratings, None if raw_cells is None else self.orient(raw_cells)
        )

    def _graph(self, matrix: RatingMatrix) -> SimilarityGraph | DataFrame:
        if not self.k and self.expansions <= 0:
            return SimilarityGraph.for_scoring(matrix)
        edges = (
            SimilarityGraph.of(matrix).nearest(self.k)
            if self.k
            else add_reverse_edges(similar_pairs(matrix))
        )
        return expand(edges.select(*EDGE_KEYS, "sim"), self.expansions)


@dataclass(frozen=True)
class NeighborhoodModel:
    """A fitted model: baselines, centered ratings, and either the complete graph or directed ``src, dst, sim`` edges.

    A loaded model also has ``serving`` tables, which let it predict without shuffling the model data.
    """

    settings: Neighborhood
    means: DataFrame
    matrix: RatingMatrix
    graph: SimilarityGraph | DataFrame
    serving: ServingTables | None = None

    def predict(self, held_out: DataFrame) -> DataFrame:
        """Score each valid held-out rating that has a baseline; other rows are dropped.

        Renames the rating to ``actual`` and adds ``baseline``, the neighbors' weighted ``score``,
        ``prediction``, and ``fallback``, which is true when no neighbor contributed.
        """
        cases = self.settings.orient(
            as_cases(materialize(held_out) if self.serving else held_out)
        )
        if self.serving:
            return self._finish(cases, self.serving.scores(cases))
        if isinstance(self.graph, SimilarityGraph):
            return self._finish(cases, self.graph.scores(cases, self.matrix))
        return self._finish(cases, weighted_scores(cases, self.matrix, self.graph))

    def predict_from_nearest_raters(self, held_out: DataFrame, k: int) -> DataFrame:
        """Standard k-NN: like :meth:`predict`, but use only the item's ``k`` raters most similar to the user.

        Raters must have a positive similarity; ``neighbors`` is the number of raters used.
        """
        cases = self.settings.orient(as_cases(held_out))
        neighbors = (
            self.rankable_graph()
            .nearest_raters(cases, self.matrix, k)
            .groupBy(*CELL_KEYS)
        )
        scores = neighbors.agg(
            aggregate_vote_score(vote_terms(F.col("sim"))).alias("score"),
            F.max("rank").alias("neighbors"),
        )
        return self._finish(cases, scores).fillna({"neighbors": 0})

    def rankable_graph(self) -> SimilarityGraph:
        """Return the complete training similarity graph in a form optimized for ranking, rebuilding it if needed."""
        if not isinstance(self.graph, SimilarityGraph):
            return SimilarityGraph.of(self.matrix)
        if self.graph.anchors is None:
            return self.graph
        is_reusable = self.graph.single_anchor == (
            anchors_for_ranking(self.matrix) == 1
        )
        return self.graph.stored() if is_reusable else SimilarityGraph.of(self.matrix)

    def with_baseline(self, cases: DataFrame) -> DataFrame:
        """Join ``baseline`` onto cases in the model's orientation, dropping cases without one."""
        if self.serving:
            return self.serving.attach(cases, self.means)
        return split_join(cases, self.means, [self.settings.baseline_key])

    def _finish(self, cases: DataFrame, scores: DataFrame) -> DataFrame:
        scored = split_join(self.with_baseline(cases), scores, CELL_KEYS, "left")
        output_cols = {
            "prediction": self.settings.prediction(F.col("score")),
            "fallback": F.col("score").isNull(),
        }
        return self.settings.orient(scored.withColumns(output_cols))

    def save(self, path: str, buckets: int | None = None) -> None:
        """Publish the model to ``path``, replacing any previous version. It becomes visible only once fully written.

        ``buckets`` sets the number of tasks used for batch scoring; the default is based on the model size.
        """
        ServingTables.write(
            path, self.means, self.matrix, self.graph, buckets, asdict(self.settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborhoodModel:
        """Load the latest published model from ``path``; raise ``NotPublishedError`` if there is none."""
        serving, settings = ServingTables.read(spark, path)
        return cls(
            Neighborhood(**settings),
            serving.means,
            serving.matrix(),
            serving.graph(),
            serving,
        )


def predict_from_profiles(
    profiles: DataFrame, held_out: DataFrame, k: int = 0
) -> DataFrame:
    """Fit a Pearson model on training ratings grouped by user and predict the held-out ratings."""
    return (
        Neighborhood(Metric.PEARSON, k)
        .fit(from_profiles(profiles, "user_id"))
        .predict(held_out)
    )
