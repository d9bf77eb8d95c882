"""Near-duplicate detection with SimHash (Charikar 2002) and an exact Hamming distance search.

Fingerprints are deduplicated first, so exact copies reduce to one row. The bits are split into more blocks than the
Hamming radius, so any two fingerprints within the radius match on some combination of blocks and share its bucket
(Manku, Jain and Das Sarma 2007). Comparisons within a bucket are bit-sliced, and each task emits only a spanning forest
of its edges, which avoids materializing all pairs in a large near-duplicate group.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.bitslice import (
    BITS,
    find_pairs_within_radius,
    pack_bits,
    unpack_bits,
)
from tastebridge.llm.components import connected_components, merge_sets
from tastebridge.llm.selection import DocumentKey
from tastebridge.llm.texts import map_texts
from tastebridge.operators.joins import split_join
from tastebridge.sources.scratch import materialize

_SHINGLES_PER_BATCH = (1 << 16) - 1
_ROWS_PER_TASK = 50_000
# Approximate cost of shuffling a row to one more bucket, measured in row comparisons.
_SHUFFLE_COST = 500


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles. Fingerprints match if their Hamming distance is at most ``radius``.

    ``slice_rows`` only affects the execution plan: larger buckets are split into slices, and each pair of slices is
    compared independently.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    slice_rows: int = 8192

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"need at least one word in a shingle and a radius from 0 to {BITS - 1}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

        The text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle counts as one shingle.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(itertools.islice(words, offset, None) for offset in range(width))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(self.seed)),
            np.uint64,
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
                axis=0, dtype=np.uint16
            )
        return int(pack_bits(2 * bit_counts > len(hashes)).view("<i8")[0])

    def bucket_masks(self, n_fingerprints: int) -> list[int]:
        """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

        More blocks give more but smaller buckets per fingerprint; the block count with the lowest cost is used.
        """

        def estimate_cost(n_blocks: int) -> float:
            bucket_rows = n_fingerprints / 2 ** (
                BITS * (n_blocks - self.radius) / n_blocks
            )
            return math.comb(n_blocks, self.radius) * (_SHUFFLE_COST + bucket_rows)

        n_blocks = min(range(self.radius + 1, BITS + 1), key=estimate_cost)
        bit_to_block = np.arange(BITS) % n_blocks
        block_combinations = itertools.combinations(
            range(n_blocks), n_blocks - self.radius
        )
        return [
            int(pack_bits(np.isin(bit_to_block, blocks)).view("<i8")[0])
            for blocks in block_combinations
        ]


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row, regardless of text length.

    ``component_id`` is the smallest non-null id in the row's connected component, including its own, or null if all
    ids are null. Texts that are null or have no words get fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. Empty input gives an empty result.
    """
    hashed = materialize(
        docs.select(
            "doc_id",
            map_texts(simhash.fingerprint, "text", "long").alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, simhash)
    ).toDF("fingerprint", "component")
    component_members = fingerprints.join(components, "fingerprint")
    component_ids = component_members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = fingerprints.join(
        split_join(components, component_ids, ["component"]), "fingerprint", "left"
    )
    groups = labeled.select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return split_join(hashed, groups, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from :func:`find_near_duplicate_groups`."""
    key = DocumentKey()
    groups = materialize(find_near_duplicate_groups(key.as_id(docs), simhash))
    is_canonical = F.col("doc_id") == F.col("component_id")
    return key.collapse_repeats(
        key.drop(docs, groups.filter(~is_canonical)), groups.filter(is_canonical)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Build ``src, dst`` edges between distinct fingerprints, with the same connectivity as the full match graph."""
    n_fingerprints = fingerprints.count()
    masks = simhash.bucket_masks(n_fingerprints)
    keys = [
        F.xxhash64(F.lit(mask_id), F.col("fingerprint").bitwiseAND(mask))
        for mask_id, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("bucket")
    )
    tiled = _split_large_buckets(bucketed, simhash.slice_rows)

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        hashes = rows["fingerprint"].to_numpy()
        nodes, row_to_node = np.unique(hashes, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in find_pairs_within_radius(
            hashes.view(np.uint64), rows["bucket"].to_numpy(), simhash.radius
        ):
            roots = merge_sets(roots, row_to_node[left], row_to_node[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})

    n_tasks = math.ceil(n_fingerprints * len(masks) / _ROWS_PER_TASK) or 1
    task_rows = tiled.withColumn(
        "share", F.coalesce("tile", F.pmod("bucket", F.lit(n_tasks)))
    ).drop("tile")
    return task_rows.groupBy("share").applyInArrow(
        build_spanning_forest, "src long, dst long"
    )


def _split_large_buckets(bucketed: DataFrame, slice_rows: int) -> DataFrame:
    """Split oversized buckets into slices and replicate each row to every ``tile`` (slice pair) with its slice."""
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    with_slices = split_join(
        bucketed,
        materialize(slice_counts.filter(F.col("slices") > 1)),
        ["bucket"],
        "left",
    )
    replicated = with_slices.withColumn(
        "step", F.explode_outer(F.sequence(F.lit(1), F.col("slices") - 1))
    )
    left = F.pmod(F.xxhash64("fingerprint"), "slices")
    right = F.pmod(left + F.col("step"), "slices")
    tile = F.when(
        F.col("slices").isNotNull(),
        F.xxhash64("bucket", F.least(left, right), F.greatest(left, right)),
    )
    return replicated.select("fingerprint", "bucket", tile.alias("tile"))
