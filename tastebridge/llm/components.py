"""Connected components of a graph with 64-bit node ids, computed by iterative contraction.

In each round, tasks reduce bounded partitions of the edges to star graphs, and every node is mapped to its
lowest-ranked centre across all partitions. Ranks are rehashed every round, so even a long chain shrinks by a constant
factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join
from tastebridge.sources.scratch import materialize, release


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets linked by ``left`` and ``right`` using vectorized union-find.

    On both input and output, ``roots`` maps each index to the smallest index in its set.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the ``src, dst`` edges. A component's id is one of its nodes."""
    labels_df = None
    remaining_df = materialize(edges_df.select("src", "dst"))
    for round_number in itertools.count():
        num_edges = remaining_df.count()
        if not num_edges:
            break
        stars_df = materialize(
            _build_star_edges(
                remaining_df, math.ceil(num_edges / edges_per_task), round_number
            )
        )
        mapping_df = materialize(
            stars_df.groupBy("node").agg(F.min_by("centre", "rank").alias("component"))
        )
        contracted_df = _remap_nodes(
            _remap_nodes(stars_df.filter("node != centre"), "node", mapping_df),
            "centre",
            mapping_df,
        )
        endpoints = [
            F.least("node", "centre").alias("src"),
            F.greatest("node", "centre").alias("dst"),
        ]
        stale_dfs = [remaining_df, stars_df] + (
            [] if labels_df is None else [labels_df, mapping_df]
        )
        remaining_df = materialize(
            contracted_df.filter("node != centre").select(*endpoints).distinct()
        )
        labels_df = (
            mapping_df
            if labels_df is None
            else materialize(_remap_nodes(labels_df, "component", mapping_df))
        )
        for df in stale_dfs:
            release(df)
    return remaining_df.toDF("node", "component") if labels_df is None else labels_df


def _remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = split_join(df, mapping_df.toDF(column, "moved_to"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")


def _build_star_edges(
    edges_df: DataFrame, num_partitions: int, round_number: int
) -> DataFrame:
    """Hash-partition the edges and link each node to the lowest-ranked node reachable within the partition."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["src"].to_numpy(), partition["dst"].to_numpy()]
        )
        endpoint_ranks = np.concatenate(
            [partition["src_rank"].to_numpy(), partition["dst_rank"].to_numpy()]
        )
        ranks, first_idx, inverse = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        roots = merge_sets(np.arange(len(ranks)), *np.split(inverse, 2))
        return pa.table(
            {
                "node": endpoints[first_idx],
                "centre": endpoints[first_idx][roots],
                "rank": ranks[roots],
            }
        )

    # XXH64 is a bijection on 64-bit inputs, so two nodes never share a rank.
    ranked_df = edges_df.withColumns(
        {
            f"{column}_rank": F.xxhash64(F.lit(round_number), column)
            for column in ("src", "dst")
        }
    )
    partitioned_df = ranked_df.withColumn(
        "share", F.pmod(F.xxhash64("src_rank", "dst_rank"), F.lit(num_partitions))
    )
    return partitioned_df.groupBy("share").applyInArrow(
        contract_partition, "node long, centre long, rank long"
    )
