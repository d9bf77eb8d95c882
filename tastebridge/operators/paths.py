"""Iterative graph algorithms over paths of any length.

Each iteration is materialized, so query plans stay short and losing an executor costs only one iteration.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.edges import EDGE_KEYS, add_reverse_edges
from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import first_per_key
from tastebridge.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, members``: the smallest id and size of each node's weakly connected component.

    Each node selects as its parent the node with the smallest hash among itself and its neighbours, then merges
    into its grandparent. This repeats on the contracted graph until no edges remain, which takes a logarithmic
    number of iterations even on one long chain (randomised contraction; Bögeholz et al., ICDE 2020).
    """
    remaining_edges = materialize(edges.select(*EDGE_KEYS))
    levels = []
    for seed in count():
        candidates = add_reverse_edges(remaining_edges).select(
            "src", F.explode(F.array(*EDGE_KEYS)).alias("label")
        )
        min_hash_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
        parents = candidates.groupBy(F.col("src").alias("node")).agg(
            min_hash_label.alias("label")
        )
        levels.append(materialize(_compose_labels(parents, parents)))
        contracted_edges = materialize(_relabel_edges(remaining_edges, levels[-1]))
        release(remaining_edges)
        remaining_edges = contracted_edges
        if remaining_edges.isEmpty():
            break

    labels = materialize(reduce(_compose_labels, reversed(levels)))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("members")
    )
    return split_join(labels, components, ["label"]).drop("label")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in EDGE_KEYS:
        edges = (
            split_join(edges, labels.toDF(endpoint, "label"), [endpoint])
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
    return non_loop_edges.select(
        F.least(*EDGE_KEYS).alias("src"), F.greatest(*EDGE_KEYS).alias("dst")
    ).distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = split_join(earlier, later.toDF("label", "final"), ["label"], "left")
    return joined.select("node", F.coalesce("final", "label").alias("label"))


def find_nearest_goals(memberships: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest goal as ``node, hops, goal`` for each node that can reach one, breaking ties by smallest id.

    ``memberships`` has the columns ``node, group``, and nodes in the same group are one hop apart. The breadth-first
    search alternates between nodes and groups to avoid generating all pairs within a group.
    """
    reached = goals.toDF("node").distinct().withColumn("goal", F.col("node"))
    unvisited = memberships.distinct()
    levels = []
    for hops in count():
        labelled = materialize(split_join(unvisited, reached, ["node"], "left"))
        frontier = labelled.filter(F.col("goal").isNotNull())
        levels.append(frontier.select("node", F.lit(hops).alias("hops"), "goal"))
        if frontier.isEmpty():
            break
        unvisited = labelled.filter(F.col("goal").isNull()).drop("goal")
        groups = frontier.groupBy("group").agg(F.min("goal").alias("goal"))
        reached = (
            split_join(unvisited, groups, ["group"])
            .groupBy("node")
            .agg(F.min("goal").alias("goal"))
        )
    return reduce(DataFrame.union, levels).distinct()


def strongest_paths(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``node, goal, strength`` for each non-goal node's strongest directed path to a goal, if one exists.

    A path's strength is the product of its weights, which must be in (0, 1]. Strengths propagate backwards from
    the goals, and each iteration relaxes only the edges into nodes that improved in the previous one.
    """
    goals = goals.toDF("src").distinct()
    edges = materialize(
        split_join(edges.select(*EDGE_KEYS, "sim"), goals, ["src"], "left_anti")
    )
    frontier = goals.selectExpr(
        "src AS node", "src AS goal", "1.0D AS strength", "true AS is_new"
    )
    best_paths = frontier.limit(0)
    while not frontier.isEmpty():
        extended_paths = split_join(
            edges, frontier.withColumnRenamed("node", "dst"), ["dst"]
        )
        extended_paths = extended_paths.selectExpr(
            "src AS node", "goal", "strength * sim AS strength", "is_new"
        )
        candidates = best_paths.withColumn("is_new", F.lit(False)).union(extended_paths)
        updated_paths = materialize(
            first_per_key(candidates, ["node"], [F.desc("strength"), "is_new", "goal"])
        )
        release(best_paths)
        best_paths = updated_paths
        frontier = updated_paths.filter("is_new")
    return best_paths.drop("is_new")
