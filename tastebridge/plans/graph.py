"""Queries on an externally supplied similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebridge.jobs.expand import expand_to_table
from tastebridge.operators import expansion
from tastebridge.operators.edges import clean_edges
from tastebridge.operators.paths import connected_components
from tastebridge.plans import sql
from tastebridge.sources.dataset import read_table
from tastebridge.sources.scratch import create_scratch_folder


def _read_supplied_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_edges(read_table(spark, data_dir, "neighbor_edges"))


def two_hop_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every two-hop similarity with its intermediate node."""
    return expansion.two_hop_similarity(_read_supplied_graph(spark, data_dir))


TWO_HOP_SIMILARITY_SQL = f"SELECT * FROM {sql.two_hop_candidates(sql.SUPPLIED_GRAPH)}"


def merge_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge direct and two-hop similarities to show which edges one expansion adds or strengthens."""
    return expansion.merge_two_hop(_read_supplied_graph(spark, data_dir))


MERGE_SIMILARITIES_SQL = f"""
    SELECT src, dst, d.sim AS direct_sim, t.sim AS two_hop_sim, greatest(d.sim, t.sim) AS sim
    FROM {sql.SUPPLIED_GRAPH} d
    FULL JOIN (SELECT src, dst, max(sim) AS sim FROM {sql.two_hop_candidates(sql.SUPPLIED_GRAPH)} GROUP BY ALL) t
        USING (src, dst)"""


def expand_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the graph twice, write the result to a table, and return its edges."""
    return expand_to_table(
        read_table(spark, data_dir, "neighbor_edges"),
        2,
        create_scratch_folder(spark, "expanded").path,
    )


EXPAND_SIMILARITY_SQL = (
    f"SELECT * FROM {sql.expand_graph(sql.expand_graph(sql.SUPPLIED_GRAPH))}"
)


def expand_similarity_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the graph three times, pruning to the top 10 edges per node after each iteration."""
    return expansion.expand_pruned(
        _read_supplied_graph(spark, data_dir), iterations=3, k=10
    )


EXPAND_SIMILARITY_PRUNED_SQL = f"""
    WITH once AS {sql.top_edges(sql.expand_graph(sql.SUPPLIED_GRAPH), 10)},
         twice AS {sql.top_edges(sql.expand_graph("once"), 10)}
    SELECT * FROM {sql.top_edges(sql.expand_graph("twice"), 10)}"""


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. Expansion cannot create edges between components."""
    return connected_components(
        _read_supplied_graph(spark, data_dir)
    ).withColumnRenamed("node", "user_id")


SIMILARITY_COMPONENTS_SQL = f"""
    WITH RECURSIVE
        links AS (SELECT src, dst FROM {sql.SUPPLIED_GRAPH} UNION SELECT dst, src FROM {sql.SUPPLIED_GRAPH}),
        reach(user_id, origin) AS (
            SELECT src, src FROM links GROUP BY src HAVING src <= min(dst)
            UNION
            SELECT dst, origin FROM reach JOIN links ON src = user_id WHERE origin < dst)
    SELECT *, count(*) OVER (PARTITION BY component) AS members
    FROM (SELECT user_id, min(origin) AS component FROM reach GROUP BY user_id)"""
