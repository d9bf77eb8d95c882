"""Basic operations on similarity graphs stored as ``src, dst, sim`` edge lists."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import is_finite
from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import top_n, with_position
from tastebridge.operators.ratings import has_ids
from tastebridge.sources.scratch import materialize

EDGE_KEYS = ("src", "dst")

# Filters a DataFrame to the rows whose given column holds a node in the set.
NodeSet = Callable[[DataFrame, str], DataFrame]


def all_nodes(rows: DataFrame, column: str) -> DataFrame:
    """Match every node, returning ``rows`` unfiltered."""
    return rows


def nodes_where(predicate: Callable[[Column], Column]) -> NodeSet:
    """Return a filter for the nodes whose id satisfies ``predicate``."""
    return lambda rows, column: rows.filter(predicate(F.col(column)))


def nodes_in(ids: DataFrame) -> NodeSet:
    """Return a filter for the nodes in the single-column DataFrame ``ids``."""
    return lambda rows, column: split_join(
        rows, ids.distinct().toDF(column), [column], "left_semi"
    )


def check_neighbor_count(k: int) -> None:
    """Raise ``ValueError`` if the neighbour count is negative; 0 means all neighbours."""
    if k < 0:
        raise ValueError(f"the neighbour count must be 0 (all) or more, not {k}")


def clean_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that lack an endpoint or a finite weight, and deduplicate the rest by maximum weight."""
    return merge_edges_by_max(
        edges.filter(has_ids(EDGE_KEYS) & is_finite(F.col("sim")))
    )


def merge_edges_by_max(*graphs: DataFrame) -> DataFrame:
    """Merge graphs, keeping the maximum signed weight for each ordered pair."""
    all_edges = reduce(
        DataFrame.union, (graph.select(*EDGE_KEYS, "sim") for graph in graphs)
    )
    return all_edges.groupBy(*EDGE_KEYS).agg(F.max("sim").alias("sim"))


def add_reverse_edges(edges: DataFrame, *swap_pairs: tuple[str, str]) -> DataFrame:
    """Add the reverse of every edge in a single pass, also swapping each pair of columns in ``swap_pairs``."""
    swap_map = {}
    for left, right in (EDGE_KEYS, *swap_pairs):
        swap_map |= {left: right, right: left}
    forward = F.struct(*swap_map)
    backward = F.struct(
        *(F.col(source).alias(name) for name, source in swap_map.items())
    )
    shared_cols = [name for name in edges.columns if name not in swap_map]
    return edges.select(F.inline(F.array(forward, backward)), *shared_cols).select(
        edges.columns
    )


def top_k_edges(edges: DataFrame, k: int, weight_col: str = "sim") -> DataFrame:
    """Return each node's top ``k`` outgoing edges by signed weight, or all of them if ``k`` is 0.

    Ties go to the smallest ``dst``. Adds a 1-based ``rank``.
    """
    check_neighbor_count(k)
    order_by = [F.desc(weight_col), "dst"]
    if k:
        return top_n(edges, ["src"], order_by, k)
    ranked = with_position(materialize(edges), ["src"], order_by)
    return ranked.withColumn("rank", (F.col("position") + 1).cast("int")).drop(
        "position"
    )
