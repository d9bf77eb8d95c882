"""K-means clustering that scales to any number of clusters."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.session import run_concurrently
from tastebridge.sources.scratch import materialize

# Each fit broadcasts its centroids to every task and compares every point with all of them.
_MAX_CENTROIDS_PER_FIT = 1024


def k_means(
    points: DataFrame, k: int, seed: int = 0, iterations: int = 15
) -> DataFrame:
    """Cluster a materialized DataFrame by its ``features`` vector, adding a ``label`` in ``[0, k)``.

    Fewer than ``k`` labels occur only with duplicate points or empty clusters. If ``k`` is too large for one fit, the
    points are first clustered into coarse regions, and each region is allocated clusters in proportion to its size.
    Points then stay in their region; use ``retrieval.assign_nearest_centroids`` to reassign those that are closer to
    a centroid in another region.
    """
    if k < 2:
        return points.withColumn("label", F.lit(0))
    if k <= _MAX_CENTROIDS_PER_FIT:
        return (
            KMeans(k=k, seed=seed, maxIter=iterations, predictionCol="label")
            .fit(points)
            .transform(points)
        )

    regions = k_means(
        points,
        min(math.ceil(2 * k / _MAX_CENTROIDS_PER_FIT), _MAX_CENTROIDS_PER_FIT),
        seed,
        iterations,
    )
    regions = materialize(
        regions.withColumnRenamed("label", "region").sortWithinPartitions("region")
    )
    region_k = _allocate_clusters(
        k, dict(sorted(regions.groupBy("region").count().collect()))
    )
    if len(region_k) == 1:
        return regions.withColumnRenamed("region", "label")
    label_offsets = dict(zip(region_k, accumulate(region_k.values(), initial=0)))

    def cluster_region(region: int) -> DataFrame:
        labeled = k_means(
            regions.filter(F.col("region") == region).drop("region"),
            region_k[region],
            seed,
            iterations,
        )
        return labeled.withColumn("label", F.col("label") + label_offsets[region])

    return reduce(
        DataFrame.union, run_concurrently(points.sparkSession, cluster_region, region_k)
    )


def compute_centroids(labeled: DataFrame) -> DataFrame:
    """Return ``label, centre``, where ``centre`` is the mean of the cluster's ``features``."""
    return labeled.groupBy("label").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )


def _allocate_clusters(k: int, region_sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate one cluster per region, then each remaining one to the region with the most points per cluster."""
    region_k = dict.fromkeys(region_sizes, 1)
    heap = sorted((-size, region) for region, size in region_sizes.items())
    for _ in range(k - len(region_sizes)):
        region = heap[0][1]
        region_k[region] += 1
        heapq.heapreplace(heap, (-region_sizes[region] / region_k[region], region))
    return region_k
