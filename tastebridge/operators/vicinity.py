"""User neighborhood computations that shuffle lists of cells instead of one row per user pair or vote.

Users are partitioned into blocks by :mod:`circles`. Each list that a block's users need is shuffled to it once, and
similarities are aggregated and consumed within the block's task. Blocks are sized by path count to bound their memory.
If hot items or the most active user would exceed that bound, no blocks are built and callers fall back to tiled joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tastebridge.functions.numeric import quantize_array
from tastebridge.operators.circles import MatrixLayout
from tastebridge.operators.dense import index_in
from tastebridge.operators.joins import MAX_TASKS, split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.pages import unpack_rows
from tastebridge.operators.parcels import deserialize_payloads, fetch_block_payloads
from tastebridge.operators.patch import (
    LocalMatrix,
    distinct_pairs,
    find_pairs,
    top_n_indices,
)
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize

# Maps a local matrix, each row's user index and a batch of rows to the result columns.
BatchFunction = Callable[[LocalMatrix, np.ndarray, pa.Table], list]

# Path count limits, in tiles of ``tile_rows`` squared.
_COMMUNITY_TILES = 2
_BLOCK_TILES = 4
_MAX_TILES_PER_USER = 8
# Below this many tiles of pairs, shuffling the pairs is faster than clustering the users.
_MIN_WORKLOAD_TILES = 1 / 16

_BLOCKS_PER_TASK = 3
_TASKS_PER_SHARD = 16
_PATHS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class NeighborhoodBlocks:
    """A matrix's user-to-block assignments (``places``: ``user_id, block, paths``), spread over ``tasks`` partitions.

    Instances built by :meth:`shared` also materialize the items that each block needs in ``reach``.
    """

    matrix: RatingMatrix
    layout: MatrixLayout
    places: DataFrame
    tasks: int
    reach: DataFrame | None = None

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        steps: int = 2,
        asked: DataFrame | None = None,
        warm_up: int = 0,
    ) -> NeighborhoodBlocks | None:
        """Build blocks sized for each user's co-raters, or their profiles if ``steps`` is 3; ``None`` if infeasible.

        If ``asked`` (materialized query cells) is given, only its users are assigned, and sizing includes its items.
        """
        spark = matrix.cells.sparkSession
        tile_size = tile_rows(spark) ** 2
        cores = spark.sparkContext.defaultParallelism
        if not _is_sparse(matrix):
            return None
        layout = MatrixLayout.of(matrix.cells, asked)
        clusters = layout.circles(
            "user_id", steps, "paths", _COMMUNITY_TILES * tile_size, warm_up
        )
        clusters = materialize(
            clusters
            if asked is None
            else clusters.join(asked.select("user_id").distinct(), "user_id")
        )
        total_paths, max_user_paths = clusters.agg(
            F.sum("paths"), F.max("paths")
        ).first()
        if not total_paths or max_user_paths > _MAX_TILES_PER_USER * tile_size:
            return None
        min_blocks = math.ceil(total_paths / (_BLOCK_TILES * tile_size))
        num_tasks = min(max(math.ceil(min_blocks / _BLOCKS_PER_TASK), cores), MAX_TASKS)
        block = (
            F.pmod("circle", F.lit(num_tasks * math.ceil(min_blocks / num_tasks)))
            .cast("int")
            .alias("block")
        )
        return cls(
            matrix, layout, clusters.select("user_id", block, "paths"), num_tasks
        )

    @classmethod
    def shared(
        cls, matrix: RatingMatrix, cases: DataFrame | None = None
    ) -> NeighborhoodBlocks | None:
        """Build reusable blocks for :meth:`contributors` on ``cases`` or the matrix's own cells, if cost-effective.

        The blocks hold no rating values, so they can be reused for any matrix with the same cells or a subset.
        """
        if matrix.size.lopsided or not cls.pay_off(matrix):
            return None
        query_cells = (
            None
            if cases is None
            else materialize(cast_to_matrix_id_types(matrix, cases).distinct())
        )
        blocks = cls.of(matrix, asked=query_cells, warm_up=1)
        return blocks and replace(
            blocks, reach=materialize(blocks._requests(blocks.layout.cells))
        )

    @staticmethod
    def pay_off(matrix: RatingMatrix) -> bool:
        """Check whether neighborhood blocks are the cheaper way to compute the matrix's pair sums."""
        return matrix.size.pairs > _MIN_WORKLOAD_TILES * tile_rows(
            matrix.cells.sparkSession
        ) ** 2 and _is_sparse(matrix)

    def edges(self, min_overlap: int = 1) -> DataFrame:
        """Return ``src, dst, overlap, cosine, sim`` in both directions, with all edges of a ``src`` in one partition."""

        def compute_edges(
            local_matrix: LocalMatrix, users: np.ndarray, rows: pa.Table
        ) -> list:
            src, dst, *values = local_matrix.edges_from(users, min_overlap)
            return [local_matrix.users.take(src), local_matrix.users.take(dst), *values]

        columns = (
            "user_id AS src",
            "user_id AS dst",
            "n AS overlap",
            "total AS cosine",
            "total AS sim",
        )
        return self.among_co_raters(compute_edges, *columns)

    def contributors(self, asked: DataFrame) -> DataFrame:
        """Compute ``scoring.contributors`` over all edges for the ``asked`` cells that were passed to :meth:`of`."""

        def find_contributors(
            local_matrix: LocalMatrix, users: np.ndarray, rows: pa.Table
        ) -> list:
            items = index_in(rows["item_id"], local_matrix.items)
            edges = local_matrix.edges_from(np.unique(users))
            case_idx, cells = local_matrix.cells_on(items[items >= 0])
            matched, edge_idx = find_pairs(
                (users[items >= 0][case_idx], local_matrix.user[cells]), edges[:2]
            )
            cells = cells[matched]
            endpoints = [
                local_matrix.users.take(endpoint[edge_idx]) for endpoint in edges[:2]
            ]
            return [
                *endpoints,
                local_matrix.items.take(local_matrix.item[cells]),
                local_matrix.n[cells],
                local_matrix.total[cells],
                edges.sim[edge_idx],
            ]

        cell_lists = self._lists(
            self._requests(self.layout.cells) if self.reach is None else self.reach,
            "item_id",
        )
        columns = "user_id", "user_id AS rater", "item_id", "n", "total", "total AS sim"
        return self._apply(
            self._placed(asked), cell_lists, "item_id", find_contributors, columns
        )

    def best_items(
        self,
        means: DataFrame,
        excluded: DataFrame | None,
        n: int,
        edges: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``user_id, item_id, score, rank`` for each user's top ``n`` items by ``mean`` plus neighbor votes.

        Requires ``steps=3``. Neighbors come from ``edges`` (``user_id, rater, sim``) and default to all users with a
        nonzero similarity. The ``excluded`` cells, by default the rated ones, are never returned. Ties are broken by
        smallest item id.
        """
        if n < 1:
            raise ValueError(f"the number of items to list must be positive, not {n}")

        def rank_items(
            local_matrix: LocalMatrix, users: np.ndarray, rows: pa.Table
        ) -> list:
            return _top_n_items(local_matrix, users, rows, n)

        user_rows = means.select("user_id", "mean")
        if excluded is not None:
            user_rows = user_rows.unionByName(
                cast_to_matrix_id_types(self.matrix, excluded), allowMissingColumns=True
            )
        user_rows = self._placed(user_rows)
        if edges is None:
            profiles = self._co_raters_profiles()
        else:
            edges = materialize(self._placed(edges))
            user_rows = user_rows.unionByName(edges, allowMissingColumns=True)
            required_users = self.places.select("block", "user_id").union(
                edges.select("block", "rater")
            )
            profiles = self._lists(required_users.distinct(), "user_id")
        columns = *CELL_KEYS, "total AS score", "1 AS rank"
        return self._apply(user_rows, profiles, "user_id", rank_items, columns)

    def among_co_raters(self, batch_fn: BatchFunction, *columns: str) -> DataFrame:
        """Apply ``batch_fn`` to all users with all cells of their items. ``columns`` of the cells define the schema."""
        cell_lists = self._lists(self._requests(self.matrix.cells), "item_id")
        return self._apply(self.places, cell_lists, "item_id", batch_fn, columns)

    def _placed(self, df: DataFrame) -> DataFrame:
        return split_join(df, self.places, ["user_id"])

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.toDF(*df.columns).repartitionById(self.tasks, "block")

    def _requests(self, cells: DataFrame) -> DataFrame:
        return (
            self._placed(cells.select(*CELL_KEYS)).select("block", "item_id").distinct()
        )

    def _lists(self, requests: DataFrame, axis: str) -> DataFrame:
        return self.layout.lists_for(requests, self._cells(), axis)

    def _co_raters_profiles(self) -> DataFrame:
        """Fetch payloads with the cells of all co-raters of each block's users, sharded by the rater's own block."""
        num_shards = max(self.layout.tasks, self.tasks // _TASKS_PER_SHARD)
        shard = ((F.col("home") + F.col("page")) % num_shards).alias("depot")
        cells = materialize(
            self._placed(self._cells()).drop("paths").withColumnRenamed("block", "home")
        )
        requests = cells.selectExpr("home AS block", "item_id").distinct()
        raters = self._dealt(
            self.layout.lists_for(
                requests, cells.select("home", *CELL_KEYS), "item_id"
            ).drop("item_id")
        )
        profile_requests = self.layout.for_every_page(
            unpack_rows(raters, ["home", "user_id"]), "user_id"
        )
        sharded_cells = self.layout.paged(cells, "user_id").select(
            *self._cells().columns, shard
        )
        return fetch_block_payloads(
            profile_requests.select("block", "user_id", shard),
            sharded_cells,
            "user_id",
            num_shards,
        )

    def _cells(self) -> DataFrame:
        # Null out ``squares`` for single ratings; ``LocalMatrix`` recomputes it.
        squares = F.nullif("squares", F.col("total") * F.col("total")).alias("squares")
        return self.matrix.cells.select(
            F.col("n").cast("bigint"), "total", squares, *CELL_KEYS
        )

    def _apply(
        self,
        user_rows: DataFrame,
        cell_lists: DataFrame,
        axis: str,
        batch_fn: BatchFunction,
        columns: tuple[str, ...],
    ) -> DataFrame:
        schema = self._cells().selectExpr(*columns).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def process_block(rows: pa.Table, pages: pa.Table) -> pa.Table:
            results = [arrow_schema.empty_table()]
            if len(rows) and len(pages):
                with np.errstate(all="ignore"):
                    local_matrix = LocalMatrix(
                        (
                            deserialize_payloads(pages)
                            if "parcel" in pages.column_names
                            else pages
                        ),
                        axis,
                    )
                    users = index_in(rows["user_id"], local_matrix.users).astype(
                        np.int64
                    )
                    for batch in _split_user_batches(users, rows["paths"].to_numpy()):
                        results.append(
                            pa.table(
                                batch_fn(local_matrix, users[batch], rows.take(batch)),
                                schema=arrow_schema,
                            )
                        )
            return pa.concat_tables(results)

        grouped_rows, grouped_lists = (
            self._dealt(df).groupBy("block") for df in (user_rows, cell_lists)
        )
        return grouped_rows.cogroup(grouped_lists).applyInArrow(process_block, schema)


def cast_to_matrix_id_types(matrix: RatingMatrix, cells: DataFrame) -> DataFrame:
    """Cast the id columns of ``cells`` to the matrix's id types, dropping rows that cannot be cast."""
    id_columns = (
        F.col(name).try_cast(matrix.cells.schema[name].dataType).alias(name)
        for name in CELL_KEYS
    )
    return cells.select(*id_columns).dropna()


def _is_sparse(matrix: RatingMatrix) -> bool:
    """Check whether the pair count is within the maximum for a matrix with as many cells and no hot items."""
    return matrix.size.pairs <= matrix.cell_count * tile_rows(matrix.cells.sparkSession)


def _split_user_batches(users: np.ndarray, path_counts: np.ndarray) -> list[np.ndarray]:
    """Batch row indices by path count, keeping each user's rows together and skipping users not in the local matrix."""
    order = np.argsort(users)[np.count_nonzero(users < 0) :]
    batch_ids = (
        np.cumsum(path_counts[order] * (np.diff(users[order], prepend=-1) > 0))
        // _PATHS_PER_BATCH
    )
    return np.split(order, np.flatnonzero(np.diff(batch_ids, prepend=-1)))[1:]


def _top_n_items(
    local_matrix: LocalMatrix, users: np.ndarray, rows: pa.Table, n: int
) -> list:
    """Return each user's top ``n`` items. Each input row has a ``mean``, an excluded ``item_id``, or ``rater, sim``."""
    has_mean = rows["mean"].is_valid().to_numpy()
    target_users = users[has_mean]
    means = rows["mean"].to_numpy()[has_mean]
    if "rater" in rows.column_names:
        raters = index_in(rows["rater"], local_matrix.users)
        edge_rows = np.argsort(raters)[np.count_nonzero(raters < 0) :]
        src = users[edge_rows]
        dst = raters[edge_rows]
        sim = rows["sim"].to_numpy()[edge_rows]
    else:
        src, dst, *_, sim = local_matrix.edges_from(target_users)
    src = src[sim != 0]
    dst = dst[sim != 0]
    sim = sim[sim != 0]
    edge_idx, cells = local_matrix.cells_of(dst)
    user, item, candidate_idx = distinct_pairs(src[edge_idx], local_matrix.item[cells])
    weighted_sum = np.bincount(candidate_idx, sim[edge_idx] * local_matrix.total[cells])
    total_weight = np.bincount(
        candidate_idx, np.abs(sim)[edge_idx] * local_matrix.n[cells]
    )
    scores = quantize_array(
        means[np.searchsorted(target_users, user)] + weighted_sum / total_weight
    )

    if "item_id" in rows.column_names:
        items = index_in(rows["item_id"], local_matrix.items)
        excluded_pairs = users[items >= 0], items[items >= 0]
    else:
        _, rated_cells = local_matrix.cells_of(target_users)
        excluded_pairs = local_matrix.user[rated_cells], local_matrix.item[rated_cells]
    _, excluded_idx = find_pairs(excluded_pairs, (user, item))
    user, item, scores = (
        np.delete(column, excluded_idx) for column in (user, item, scores)
    )
    top_idx, ranks = top_n_indices(user, scores, n)
    return [
        local_matrix.users.take(user[top_idx]),
        local_matrix.items.take(item[top_idx]),
        scores[top_idx],
        ranks,
    ]
