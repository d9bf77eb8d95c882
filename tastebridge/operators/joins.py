"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize

MAX_TASKS = 200_000

_INPUT_ROWS_PER_TASK = 500_000
_OUTPUT_ROWS_PER_TASK = 16_000_000
# Up to this many tiles, joining hot keys directly is cheaper than any strategy that avoids their pairs.
_MAX_AFFORDABLE_TILES = 16


def split_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. A plain join to a ``groupBy`` result fails the first
    condition, and one followed by a ``groupBy`` on its key fails the second. Adding a hash of the key as a
    join column satisfies both. Spark still broadcasts ``lookup`` if its measured size is small enough.
    """
    key = F.col(keys[0])
    key_hash = F.hash(key.try_cast(df.schema[keys[0]].dataType))
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in keys]
    )
    return joined.select(*df.columns, *lookup_columns)


@dataclass(frozen=True)
class JoinSizeEstimate:
    """Size estimate for a many-to-many join, computed from per-key row counts without running the join.

    A key is *hot* if it has more than ``tile_rows`` rows on either side. ``pairs`` is the total output row count,
    ``crowded_pairs`` the part due to hot keys, and ``peak_pairs`` the maximum for a single key. ``crowded`` lists the
    hot keys with their ``left_rows`` and ``right_rows``, and is materialized so that Spark knows how small it is.
    """

    crowded: DataFrame
    input_rows: int
    pairs: float
    crowded_keys: int
    crowded_pairs: float
    peak_pairs: float

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> JoinSizeEstimate:
        def tag_side(df: DataFrame, is_left: bool, is_right: bool) -> DataFrame:
            return df.select(
                *keys,
                F.lit(is_left).alias("is_left"),
                F.lit(is_right).alias("is_right"),
            )

        if left is right:
            tagged_keys = tag_side(left, True, True)
        else:
            tagged_keys = tag_side(left, True, False).unionByName(
                tag_side(right, False, True)
            )
        counts = tagged_keys.groupBy(*keys).agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if("is_right").alias("right_rows"),
        )
        is_hot_key = F.greatest("left_rows", "right_rows") > tile_rows(
            left.sparkSession
        )
        pair_count = F.col("left_rows").cast("double") * F.col("right_rows")
        metrics = {
            "input_rows": F.sum(F.col("left_rows") + F.col("right_rows")),
            "pairs": F.sum(pair_count),
            "crowded_keys": F.count_if(is_hot_key),
            "crowded_pairs": F.sum(F.when(is_hot_key, pair_count)),
            "peak_pairs": F.max(pair_count),
        }
        observation = Observation()
        counts = counts.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        hot_keys = materialize(counts.filter(is_hot_key))
        return cls(
            hot_keys, **{name: value or 0 for name, value in observation.get.items()}
        )

    @property
    def lopsided(self) -> bool:
        """Whether hot keys produce enough of the output to justify handling them separately."""
        max_affordable_pairs = (
            _MAX_AFFORDABLE_TILES * tile_rows(self.crowded.sparkSession) ** 2
        )
        return self.crowded_pairs > max(self.pairs / 2, max_affordable_pairs)

    @property
    def tasks(self) -> int:
        """The number of tasks the join needs. AQE cannot infer this because it only sees the input size."""
        return math.ceil(
            self.input_rows / _INPUT_ROWS_PER_TASK + self.pairs / _OUTPUT_ROWS_PER_TASK
        )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: tuple[str, str],
    size_estimate: JoinSizeEstimate | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    The rows of a hot key are hashed into blocks by the left and right columns named in ``salt_columns``.
    Each pair of blocks forms a tile with its own join key, which limits the output of any salted key to
    about ``tile_rows`` squared rows. Both sides are read more than once, so they should be cheap to
    compute.
    """
    size_estimate = size_estimate or JoinSizeEstimate.measure(left, right, keys)
    if size_estimate.crowded_keys:
        left = _assign_tiles(
            split_join(left, size_estimate.crowded, keys, "left"),
            salt_columns[0],
            "left",
            "right",
        )
        right = _assign_tiles(
            split_join(right, size_estimate.crowded, keys, "left"),
            salt_columns[1],
            "right",
            "left",
        )
        keys = [*keys, "left_block", "right_block"]
    num_partitions = min(
        max(size_estimate.tasks, left.sparkSession.sparkContext.defaultParallelism),
        MAX_TASKS,
    )
    # A hash table cannot spill, so use a shuffled hash join only when partitions are known to be small.
    strategy = "shuffle_hash" if size_estimate.tasks <= MAX_TASKS else "merge"
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint(strategy), list(keys)
    )
    return joined.drop("left_block", "right_block")


def _assign_tiles(
    df: DataFrame, salt_column: str, this_side: str, other_side: str
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it for every block on the other side, if any."""

    def count_blocks(side: str) -> Column:
        required_blocks = F.ceil(F.col(f"{side}_rows") / tile_rows(df.sparkSession))
        return F.least(F.greatest(required_blocks, F.lit(1)), F.lit(MAX_TASKS))

    return (
        df.filter(~F.col(f"{other_side}_rows").eqNullSafe(0))
        .withColumn(
            f"{this_side}_block",
            F.pmod(F.xxhash64(salt_column), count_blocks(this_side)),
        )
        .withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), count_blocks(other_side) - 1)),
        )
        .drop("left_rows", "right_rows")
    )
