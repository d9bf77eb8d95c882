"""Nearest neighbours for users with enough ties at similarity 1, found without an all-pairs comparison.

Similarity is at most 1 and ties are broken by smallest id, so once a user has ``k`` *perfect* matches, no larger id can
displace them. This is the common case in sparse ratings, where a single co-rated item with the same sign is enough.

A perfect match has the same sign as the user on at least one item. Raters are grouped into posting lists by item and
sign, and the smallest ids in each list are its *heads*. Each member is compared only with the heads, using full
profiles. This finds all of a user's perfect matches up to their *horizon*: the smallest id at which the heads of one of
their lists are cut off.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tastebridge.functions.numeric import quantize_array, sign
from tastebridge.operators.edges import EDGE_KEYS
from tastebridge.operators.joins import MAX_TASKS, split_join
from tastebridge.operators.matrix import RatingMatrix, implied_similarity, pair_terms
from tastebridge.operators.pages import explode_page_numbers, hash_to_page
from tastebridge.operators.ranking import top_n
from tastebridge.session import get_shuffle_partitions, tile_rows
from tastebridge.sources.scratch import materialize

_LIST_KEYS = ("item_id", "party", "side")
_MEASURES = ("n", "total", "squares")
# A profile is replicated for each of its cells, so its length is capped at ``tile_rows`` divided by this value.
_PROFILES_PER_TILE = 4
# Target block size. A block looks up every profile entry against every head in a single batch.
_LOOKUPS_PER_BLOCK = 4_000_000
_BLOCKS_PER_TASK = 8


def perfect_neighbors(matrix: RatingMatrix, k: int) -> DataFrame:
    """Return the sorted top ``k`` as ``user_id, neighbors`` for users with ``k`` perfect matches within their horizon."""
    # Extra heads allow for the user's own row and for raters who disagree on another item.
    num_heads = 2 * k + 1
    spark = matrix.cells.sparkSession
    profiles = materialize(_build_profiles(matrix.cells))
    num_entries = (
        profiles.agg(F.sum(F.coalesce(F.array_size("profile"), F.lit(1)) ** 2)).first()[
            0
        ]
        or 0
    )
    num_blocks = int(
        num_entries * num_heads // _LOOKUPS_PER_BLOCK
    ) + get_shuffle_partitions(spark)
    num_tasks = min(
        max(num_blocks // _BLOCKS_PER_TASK, get_shuffle_partitions(spark)), MAX_TASKS
    )

    def compare_block(block: pa.Table) -> pa.Table:
        return _compare_with_heads(block, num_heads, k)

    user_id_type = matrix.cells.schema["user_id"].dataType
    schema = StructType().add("user_id", user_id_type).add("horizon", user_id_type)
    schema = schema.add("perfect", ArrayType(user_id_type)).add(
        "unchecked", ArrayType(user_id_type)
    )
    members = split_join(_build_list_members(matrix, num_heads), profiles, ["user_id"])
    bucketed = members.withColumn(
        "block", F.pmod(F.xxhash64(*_LIST_KEYS), F.lit(num_blocks)).cast("int")
    )
    compared = (
        bucketed.repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(compare_block, schema)
    )

    def merge_arrays(name: str):
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name))))

    aggregates = F.min("horizon").alias("horizon"), F.slice(
        merge_arrays("perfect"), 1, k
    ).alias("perfect")
    by_user = compared.repartition(num_tasks, "user_id").groupBy("user_id")
    matches = materialize(
        by_user.agg(*aggregates, merge_arrays("unchecked").alias("unchecked"))
    )
    deferred = materialize(
        _filter_perfect_pairs(
            matches.select("user_id", F.explode("unchecked")).toDF(*EDGE_KEYS),
            matrix.cells,
        )
    )
    neighbors = F.slice(
        F.sort_array(F.concat("perfect", F.coalesce("late", F.array()))), 1, k
    )
    neighbor_lists = matches.join(deferred, "user_id", "left").withColumn(
        "neighbors", neighbors
    )
    kth_neighbor = F.get("neighbors", k - 1)
    return neighbor_lists.filter(
        kth_neighbor <= F.coalesce("horizon", kth_neighbor)
    ).select("user_id", "neighbors")


def _build_profiles(cells: DataFrame) -> DataFrame:
    """Return ``user_id, profile`` with each user's cells as an array, or null if too large to replicate."""
    max_length = max(tile_rows(cells.sparkSession) // _PROFILES_PER_TILE, 1)
    heavy_users = materialize(
        cells.groupBy("user_id")
        .count()
        .filter(F.col("count") > max_length)
        .drop("count")
    )
    regular_cells = split_join(
        cells, heavy_users, ["user_id"], "left_anti"
    ).repartition("user_id")
    profiles = regular_cells.groupBy("user_id").agg(
        F.collect_list(F.struct("item_id", *_MEASURES)).alias("profile")
    )
    return profiles.unionByName(heavy_users, allowMissingColumns=True)


def _build_list_members(matrix: RatingMatrix, num_heads: int) -> DataFrame:
    """Return the users in each posting list. Hot items are salted by ``party``, with the heads replicated per salt."""
    num_salts = F.ceil(F.col("left_rows") / tile_rows(matrix.cells.sparkSession)).alias(
        "parties"
    )
    signed = matrix.cells.filter(F.col("total") != 0).select(
        "user_id", "item_id", sign(F.col("total")).alias("side")
    )
    signed = split_join(
        signed, matrix.size.crowded.select("item_id", num_salts), ["item_id"], "left"
    )
    member_cols = {
        "party": hash_to_page("user_id", "parties"),
        "seeks": F.lit(True),
        "may_head": F.col("parties").isNull(),
    }
    replica_cols = {
        "party": explode_page_numbers("parties"),
        "seeks": F.lit(False),
        "may_head": F.lit(True),
    }
    heads = top_n(
        signed.dropna(subset="parties"), ["item_id", "side"], ["user_id"], num_heads
    ).drop("rank")
    return (
        signed.withColumns(member_cols)
        .unionByName(heads.withColumns(replica_cols))
        .drop("parties")
    )


def _filter_perfect_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Join pairs to their cells and return ``user_id, late``: each ``src`` and its ``dst`` ids with similarity 1."""
    for endpoint, join_keys in (("src", ["src"]), ("dst", ["dst", "item_id"])):
        side = cells.select(
            F.col("user_id").alias(endpoint),
            "item_id",
            F.struct(*_MEASURES).alias(f"{endpoint}_cell"),
        )
        pairs = split_join(pairs, side, join_keys)
    sums = {
        name: F.sum(term)
        for name, term in pair_terms(F.col("src_cell"), F.col("dst_cell")).items()
    }
    perfect_pairs = (
        pairs.groupBy(*EDGE_KEYS)
        .agg(implied_similarity(sums).alias("sim"))
        .filter(F.col("sim") == 1)
    )
    return perfect_pairs.groupBy(F.col("src").alias("user_id")).agg(
        F.collect_list("dst").alias("late")
    )


def _compare_with_heads(block: pa.Table, num_heads: int, k: int) -> pa.Table:
    """Compare each member that has a profile with the heads of its posting list.

    ``perfect`` holds the first ``k`` heads with similarity 1, and ``unchecked`` the heads whose profile is null.
    """
    sort_keys = [
        *((name, "ascending") for name in _LIST_KEYS),
        ("may_head", "descending"),
        ("user_id", "ascending"),
    ]
    block = block.sort_by(sort_keys)
    users = block["user_id"].combine_chunks()
    profiles = block["profile"].combine_chunks()
    is_start = np.any(
        [
            np.diff(_dictionary_encode(block[name].combine_chunks()), prepend=-1)
            for name in _LIST_KEYS
        ],
        axis=0,
    )
    list_starts = np.flatnonzero(is_start)
    list_ids = np.cumsum(is_start) - 1
    positions = np.arange(len(block)) - list_starts[list_ids]
    is_head = block["may_head"].to_numpy() & (positions < num_heads)
    head_exists = np.arange(num_heads) < np.bincount(list_ids, is_head)[list_ids, None]
    head_rows = np.where(
        head_exists, list_starts[list_ids, None] + np.arange(num_heads), 0
    )

    user_codes = _dictionary_encode(users)
    has_profile = profiles.is_valid().to_numpy(zero_copy_only=False)
    query_rows = np.flatnonzero(block["seeks"].to_numpy() & has_profile)
    is_candidate = head_exists & (user_codes[head_rows] != user_codes[:, None])
    is_perfect = is_candidate & (
        _similarities(profiles, list_ids, np.where(is_head, positions, -1), num_heads)
        == 1
    )

    def collect_head_ids(mask: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(mask[query_rows].sum(axis=1)))
        return pa.ListArray.from_arrays(
            offsets, users.take(head_rows[query_rows][mask[query_rows]])
        )

    return pa.table(
        {
            "user_id": users.take(query_rows),
            "horizon": users.take(
                pa.array(head_rows[query_rows, -1], mask=~head_exists[query_rows, -1])
            ),
            "perfect": collect_head_ids(is_perfect & (is_perfect.cumsum(axis=1) <= k)),
            "unchecked": collect_head_ids(is_candidate & ~has_profile[head_rows]),
        }
    )


def _similarities(
    profiles: pa.Array, list_ids: np.ndarray, head_positions: np.ndarray, num_heads: int
) -> np.ndarray:
    """Compute the similarity of each profile to each head of its posting list, or NaN where undefined.

    ``head_positions`` holds each head's position in its list, and -1 for all other members.
    """
    cells = profiles.flatten()
    row_ids = np.repeat(np.arange(len(profiles)), profiles.value_lengths().fill_null(0))
    n, total, squares = (cells.field(name).to_numpy() for name in _MEASURES)
    keys, key_idx = np.unique(
        list_ids[row_ids] * len(cells) + _dictionary_encode(cells.field("item_id")),
        return_inverse=True,
    )
    head_cell_idx = np.flatnonzero(head_positions[row_ids] >= 0)
    head_lookup = np.full((len(keys), num_heads), -1, dtype=np.int32)
    head_lookup[key_idx[head_cell_idx], head_positions[row_ids[head_cell_idx]]] = (
        head_cell_idx
    )
    src_idx, head_idx = np.nonzero((head_lookup >= 0)[key_idx])
    dst_idx = head_lookup[key_idx[src_idx], head_idx]
    pair_idx = row_ids[src_idx] * num_heads + head_idx
    terms = (
        total[src_idx] * total[dst_idx],
        squares[src_idx] * n[dst_idx],
        squares[dst_idx] * n[src_idx],
    )
    dot, sq_src, sq_dst = (
        np.bincount(pair_idx, term, len(profiles) * num_heads) for term in terms
    )
    with np.errstate(all="ignore"):
        return quantize_array(dot / np.sqrt(sq_src * sq_dst)).reshape(-1, num_heads)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
