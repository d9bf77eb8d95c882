"""Sparse matrix products in which each output cell is computed by a single task (Gustavson, TOMS 1978).

A join followed by a ``groupBy`` shuffles a partial sum for nearly every joined pair. Here the rows of the left matrix
are partitioned into blocks, and each block receives the right matrix rows it needs once, packed into arrays. Pairs are
generated and aggregated locally, so the more rows in a block share a join key, the less data is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import (
    MAX_TASKS,
    JoinSizeEstimate,
    split_join,
    tiled_join,
)
from tastebridge.operators.pages import (
    explode_page_numbers,
    pack_rows,
    hash_to_page,
    unpack_rows,
)
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize

# A block holds all its aggregation buffers at once, so it gets fewer pairs than a join task.
_PAIRS_PER_BLOCK = 2_000_000
# Block sizes stay balanced when each block contains several clusters (``circle`` values).
PAIRS_PER_CIRCLE = _PAIRS_PER_BLOCK // 16


def block_join_aggregate(
    left: DataFrame,
    right: DataFrame,
    key: str,
    group_keys: tuple[str, str],
    aggregates: Sequence[Column],
    only_if: Column | None = None,
    size: JoinSizeEstimate | None = None,
    pack_first: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Compute ``left.join(right, key).filter(only_if).groupBy(*group_keys).agg(*aggregates)`` block by block.

    ``group_keys`` names one left and one right column. The right rows of a hot join key are split into pages. Left
    groups too large for one task fall back to a tiled join, which shuffles partial sums. Both inputs are read more
    than once.

    ``pack_first`` packs the left rows before the shuffle, which helps if rows with the same key are co-located. Left
    groups with the same value in an optional ``circle`` column (see :mod:`circles`) share a block. ``prepare`` can add
    columns to the joined pairs before aggregation.
    """
    spark, only_if = left.sparkSession, F.lit(True) if only_if is None else only_if
    size, max_rows = (
        size or JoinSizeEstimate.measure(left, right, [key]),
        tile_rows(spark) ** 2,
    )
    target_blocks = max(
        size.tasks,
        math.ceil(size.pairs / _PAIRS_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    num_blocks = min(target_blocks, MAX_TASKS)

    def aggregate_in_blocks(df: DataFrame) -> DataFrame:
        df = df if pack_first or size.crowded_keys else df.repartition(num_blocks, key)
        joined = _join_in_blocks(df, right, key, group_keys, size, num_blocks)
        return (
            prepare(joined.filter(only_if))
            .groupBy("block", *group_keys)
            .agg(*aggregates)
            .drop("block")
        )

    if size.input_rows <= max_rows:
        return aggregate_in_blocks(left)
    oversized_groups = materialize(
        left.groupBy(group_keys[0]).count().filter(F.col("count") > max_rows)
    )
    if oversized_groups.isEmpty():
        return aggregate_in_blocks(left)
    tiles = tiled_join(
        materialize(split_join(left, oversized_groups, group_keys[:1], "left_semi")),
        right,
        [key],
        group_keys,
    )
    tiled_result = prepare(tiles.filter(only_if)).groupBy(*group_keys).agg(*aggregates)
    return aggregate_in_blocks(
        split_join(left, oversized_groups, group_keys[:1], "left_anti")
    ).union(tiled_result)


def _join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    group_keys: tuple[str, str],
    size: JoinSizeEstimate,
    num_blocks: int,
) -> DataFrame:
    """Join both inputs on ``key``, partitioning the result by the ``block`` of each left group."""
    value_cols = [
        [name for name in side.columns if name not in (key, "circle")]
        for side in (left, right)
    ]
    block_id = hash_to_page(
        "circle" if "circle" in left.columns else group_keys[0], F.lit(num_blocks)
    )
    packed_left = pack_rows(
        left.withColumn("block", block_id).drop("circle"), [key, "block"]
    )
    join_keys = [key]
    if size.crowded_keys:
        pages = size.crowded.select(
            key,
            F.ceil(F.col("right_rows") / tile_rows(left.sparkSession)).alias("pages"),
        )
        packed_left = (
            split_join(packed_left, pages, [key], "left")
            .withColumn("page", explode_page_numbers("pages"))
            .drop("pages")
        )
        right = (
            split_join(right, pages, [key], "left")
            .withColumn("page", hash_to_page(group_keys[1], "pages"))
            .drop("pages")
        )
        join_keys = [key, "page"]
    packed_right = pack_rows(right.repartition(num_blocks, *join_keys), join_keys)
    joined = packed_left.join(packed_right.hint("merge"), join_keys).repartitionById(
        num_blocks, "block"
    )
    return unpack_rows(unpack_rows(joined, value_cols[0]), value_cols[1])
