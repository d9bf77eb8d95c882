"""Exact top-k maximum inner product search, without shuffling a row per user and item group.

Items are sorted by descending vector norm, so ``|user| * |item|`` is an upper bound on the score of an item and of every
item after it (Teflioudi et al., SIGMOD 2015). Items are pruned once that bound cannot beat the user's threshold, the
last entry of their current top-k (the ``floor`` and ``floor_item`` columns).

Each round scans as many items as all previous rounds combined. Every user block reads the round's materialized item
pages, and tasks score them by matrix multiplication, emitting only scores that beat the threshold. If all vectors have
the same norm, nothing is pruned and the runtime, but not the memory use, is O(users * items).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.functions.numeric import dot_product, top_k_per_row, quantize_array
from tastebridge.functions.vectors import as_matrix
from tastebridge.models.factorization import LatentFactors
from tastebridge.operators.joins import MAX_TASKS
from tastebridge.operators.pages import pack_rows, hash_to_page
from tastebridge.operators.ranking import with_position
from tastebridge.operators.recommend import top_n_unrated
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize, read_materialized

# Size of an item page or user block, in multiples of ``tile_rows``.
_PAGE_TILES = 8
# Number of item pages per task.
_PAGES_PER_SHARD = 16
_USERS_PER_MATMUL = 512
# Relative margin added to the upper bounds to absorb floating-point error.
_MARGIN = 1e-12


def best_items(
    factors: LatentFactors, rated: DataFrame, n: int, fan_out: int = 256
) -> DataFrame:
    """Return ``user_id, item_id, score, rank`` for each user's top ``n`` items, excluding the distinct ``rated`` pairs.

    Ties are broken by smallest item id. ``fan_out``, the number of items per bound check, only affects performance.
    """
    if fan_out < 1:
        raise ValueError("a ball must hold at least one item more than the next")
    rated_counts = rated.groupBy("user_id").agg(F.count("*").alias("depth"))
    users = factors.users.join(rated_counts, "user_id", "left").withColumn(
        "depth", F.zeroifnull("depth") + n
    )
    users, page_rows = materialize(users), _PAGE_TILES * tile_rows(users.sparkSession)
    items = factors.items.withColumn(
        "squares", dot_product(F.col("item_vector"), F.col("item_vector"))
    )
    items = with_position(items, [], [F.desc("squares"), "item_id"])
    items = materialize(
        items.selectExpr(
            "item_id", "item_vector", f"int(position DIV {page_rows}) AS page"
        )
    )
    num_pages = max(math.ceil(items.count() / page_rows), 1)

    schema = StructType([users.schema["user_id"], items.schema["item_id"]]).add(
        "score", "double"
    )
    top_items = read_materialized(users.sparkSession, schema.add("rank", "integer"))
    start = 0
    while start < num_pages:
        top_items = materialize(top_items)
        end = min(max(2 * start, _PAGES_PER_SHARD), num_pages)
        thresholds = top_items.filter(F.col("rank") == n).selectExpr(
            "user_id", "score AS floor", "item_id AS floor_item"
        )
        shards = _shard_items(
            items.filter(F.col("page").between(start, end - 1)),
            math.ceil((end - start) / _PAGES_PER_SHARD),
        )
        candidates = _find_shard_candidates(
            users.join(thresholds, "user_id", "left"), users.count(), shards, fan_out
        )
        top_items = top_n_unrated(top_items.drop("rank").union(candidates), rated, n)
        start = end
    return top_items


def assign_nearest_centroids(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Match each ``user_id, features`` point to the nearest of any number of ``label, centre`` rows.

    Returns ``user_id, label``. Maximizes ``dot(point, centre) - |centre|^2 / 2``, a dot product with one extra dimension.
    """
    users = points.select(
        "user_id",
        F.array_append(vector_to_array(F.col("features")), 1.0).alias("user_vector"),
    )
    augmented = F.array_append(
        "centre", -dot_product(F.col("centre"), F.col("centre")) / 2
    )
    items = materialize(
        centroids.select(
            F.col("label").alias("item_id"), augmented.alias("item_vector")
        )
    )
    empty_df = read_materialized(
        points.sparkSession,
        StructType([users.schema["user_id"], items.schema["item_id"]]),
    )
    return best_items(LatentFactors(users, items), empty_df, 1).selectExpr(
        "user_id", "item_id AS label"
    )


def _shard_items(items: DataFrame, num_shards: int) -> DataFrame:
    """Materialize one row per page in ``num_shards`` partitions, each with its largest-norm pages first."""
    pages = pack_rows(items.repartitionById(num_shards, "page"), ["page"])
    return (
        materialize(pages.sortWithinPartitions("page"))
        .drop("page")
        .coalesce(num_shards)
    )


def _find_shard_candidates(
    users: DataFrame, num_users: int, pages: DataFrame, chunk_size: int
) -> DataFrame:
    """Return ``user_id, item_id, score`` for the top ``depth`` items per user and shard that beat the user's threshold."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for _, block_tiles in groupby(tiles, lambda tile: tile["party"][0].as_py()):
            accumulator = None
            for tile in block_tiles:
                accumulator = accumulator or _TopKAccumulator(tile)
                accumulator.descend(
                    tile["item_id"].flatten(),
                    as_matrix(tile["item_vector"].flatten()),
                    chunk_size,
                )
            yield from accumulator.leaders().to_batches()

    spark = users.sparkSession
    num_tiles = num_users // tile_rows(spark) + 1
    num_blocks = max(
        math.ceil(num_tiles / _PAGE_TILES),
        min(num_tiles, spark.sparkContext.defaultParallelism),
    )
    keyed_users = users.withColumn("party", hash_to_page("user_id", F.lit(num_blocks)))
    user_blocks = pack_rows(
        keyed_users.repartitionById(min(num_blocks, MAX_TASKS), "party"), ["party"]
    )
    schema = StructType([users.schema["user_id"]]).add(
        "item_id", pages.schema["item_id"].dataType.elementType
    )
    return user_blocks.crossJoin(pages.hint("shuffle_replicate_nl")).mapInArrow(
        search_partition, schema.add("score", "double")
    )


class _TopKAccumulator:
    """Tracks the running top-k items for a block of users within a task."""

    def __init__(self, tile: pa.RecordBatch):
        items = tile["item_id"].flatten()
        self._users = tile["user_id"].flatten()
        self._depths = tile["depth"].flatten().to_numpy()
        self._vectors = as_matrix(tile["user_vector"].flatten())
        self._lengths = np.linalg.norm(self._vectors, axis=1) * (1 + _MARGIN)
        self._floors = np.array(tile["floor"].flatten().fill_null(-math.inf))
        self._floor_items = np.array(tile["floor_item"].flatten().fill_null(items[0]))
        self._found = [
            pa.table({"user": np.arange(0), "item_id": items[:0], "score": np.zeros(0)})
        ]
        self._unranked = 0

    def descend(self, items: pa.Array, vectors: np.ndarray, chunk_size: int) -> None:
        """Score a page in chunks of ``chunk_size`` items, skipping users whose threshold a chunk cannot beat."""
        ids = np.array(items)
        norms = np.linalg.norm(vectors, axis=1)
        all_users = np.arange(len(self._users))
        for chunk in np.split(
            np.argsort(-norms), range(chunk_size, len(items), chunk_size)
        ):
            bounds = quantize_array(self._lengths * norms[chunk[0]])
            chunk = chunk[np.argsort(ids[chunk])]
            active_users = all_users[self._beats(all_users, bounds, ids[chunk[0]])]
            factors = vectors[chunk].T
            for start in range(0, len(active_users), _USERS_PER_MATMUL):
                users = active_users[start : start + _USERS_PER_MATMUL]
                scores = self._vectors[users] @ factors
                can_improve = self._beats(
                    users, quantize_array(scores.max(axis=1)), ids[chunk[0]]
                )
                if can_improve.any():
                    self._admit(
                        users[can_improve],
                        quantize_array(scores[can_improve]),
                        items.take(chunk),
                    )
            if 2 * self._unranked > len(self._found[0]):
                self._rank()

    def leaders(self) -> pa.Table:
        self._rank()
        return self._found[0].set_column(
            0, "user_id", self._users.take(self._found[0]["user"].to_numpy())
        )

    def _beats(
        self, users: np.ndarray, scores: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        thresholds = self._floors[users]
        return (scores > thresholds) | (scores == thresholds) & (
            items < self._floor_items[users]
        )

    def _admit(self, users: np.ndarray, scores: np.ndarray, items: pa.Array) -> None:
        is_candidate = self._beats(users[:, None], scores, np.array(items))
        overflow_idx = np.flatnonzero(is_candidate.sum(axis=1) > self._depths[users])
        rows, columns = top_k_per_row(
            scores[overflow_idx], self._depths[users[overflow_idx]]
        )
        is_candidate[overflow_idx] = False
        is_candidate[overflow_idx[rows], columns] = True
        rows, columns = np.nonzero(is_candidate)
        candidates = {
            "user": users[rows],
            "item_id": items.take(columns),
            "score": scores[rows, columns],
        }
        self._found.append(pa.table(candidates))
        self._unranked += len(rows)

    def _rank(self) -> None:
        """Keep each user's top ``depth`` candidates and update the thresholds of users who reached that limit."""
        sort_keys = [
            ("user", "ascending"),
            ("score", "descending"),
            ("item_id", "ascending"),
        ]
        candidates = pa.concat_tables(self._found).combine_chunks().sort_by(sort_keys)
        users = candidates["user"].to_numpy()
        remaining_slots = self._depths[users] - (
            np.arange(len(users)) - np.searchsorted(users, users) + 1
        )
        cutoff_rows = candidates.filter(remaining_slots == 0)
        self._floors[users[remaining_slots == 0]] = cutoff_rows["score"].to_numpy()
        self._floor_items[users[remaining_slots == 0]] = cutoff_rows[
            "item_id"
        ].to_numpy()
        self._found, self._unranked = [candidates.filter(remaining_slots >= 0)], 0
