"""Implicit-feedback preference model (Hu et al., ICDM 2008) for recommendation and user clustering."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import clamp
from tastebridge.models.clustering import compute_centroids, k_means
from tastebridge.models.factorization import Factorization, LatentFactors
from tastebridge.models.retrieval import best_items, assign_nearest_centroids
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.sources.scratch import materialize

IMPLICIT_FEEDBACK = Factorization(
    rank=32, iterations=5, regularization=0.05, implicit=True
)

_CONFIDENCE_PER_STAR = 8.0


@dataclass(frozen=True)
class PreferenceModel:
    """Latent factors whose dot product scores a user's preference for an item. Higher ratings carry more confidence."""

    matrix: RatingMatrix
    vectors: LatentFactors

    @classmethod
    def fit(
        cls, ratings: DataFrame, solver: Factorization = IMPLICIT_FEEDBACK
    ) -> PreferenceModel:
        matrix = RatingMatrix.of(ratings)
        return cls(
            matrix,
            solver.fit(matrix.cells.select(*CELL_KEYS, _confidence().alias("value"))),
        )

    def recommend(self, n: int = 10) -> DataFrame:
        """Return ``user_id, item_id, score, rank`` for each user's top ``n`` unrated items, or all if fewer exist."""
        return best_items(self.vectors, self.matrix.cells, n)

    def cluster_users(
        self, num_clusters: int | None = None, seed: int = 0
    ) -> DataFrame:
        """Run k-means on normalized user embeddings and return ``user_id, cluster, members`` (the cluster size).

        An embedding is the weighted mean of the user's item vectors; the fitted user vectors would exaggerate
        differences between similar users. Each user is assigned to the exact nearest centroid regardless of the number
        of clusters, which defaults to sqrt(users / 2). A cluster's id is its smallest user id.
        """
        interactions = self.vectors.picks
        if interactions is None:
            interactions = split_join(
                self.matrix.cells, self.vectors.items, ["item_id"]
            ).withColumn("weight", _confidence())
        mean_vector = Summarizer.mean(
            array_to_vector(F.col("item_vector")), F.col("weight")
        )
        embeddings = interactions.groupBy("user_id").agg(mean_vector.alias("taste"))
        points = materialize(
            Normalizer(inputCol="taste", outputCol="features")
            .transform(embeddings)
            .drop("taste")
        )
        num_users = points.count()
        labeled = k_means(
            points, min(num_clusters or math.isqrt(num_users // 2), num_users), seed
        )
        assignments = materialize(
            assign_nearest_centroids(points, compute_centroids(labeled))
        )
        clusters = assignments.groupBy("label").agg(
            F.min("user_id").alias("cluster"), F.count("*").alias("members")
        )
        return split_join(assignments, clusters, ["label"]).drop("label")


def _confidence() -> Column:
    return clamp(F.col("total") / F.col("n")) * _CONFIDENCE_PER_STAR
