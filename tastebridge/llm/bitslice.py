"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 candidates per machine word.

Fingerprints are stored as bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block ``b``,
one per *lane*. Distance counters are also bit-sliced, with each word holding one binary digit of 64 counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = LANES = 64

_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 1 << 14
_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(LANES + 1)], np.uint64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each group of 64 bits along the last axis into one value."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes of shape ``(BITS, num_blocks)``."""
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``lane_masks``.

    Returns the indexes of the comparisons with a match, and masks of their lanes at distance ``radius`` or less.
    Counters are initialized to overflow when the distance exceeds the radius, which clears the lane from its mask.
    A block is skipped once it has no active lanes.
    """
    num_digits = max(radius.bit_length(), 1)
    initial_count = (1 << num_digits) - 1 - radius
    counters = [
        np.full(len(queries), _LOWER_LANE_MASKS[LANES * (initial_count >> digit & 1)])
        for digit in range(num_digits)
    ]
    active = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ -(queries >> np.uint64(p) & np.uint64(1))
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds two planes of differences to the lowest digit, producing a single carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lane_masks)
            active, queries, blocks, lane_masks = (
                active[remaining],
                queries[remaining],
                blocks[remaining],
                lane_masks[remaining],
            )
            counters = [counter[remaining] for counter in counters]
            if not len(remaining):
                break
    return active, lane_masks


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j`` whose fingerprints share a bucket and are within ``radius``.

    ``buckets`` must be sorted.
    """
    planes = to_bit_planes(fingerprints)
    next_row = np.arange(len(fingerprints)) + 1
    bucket_end = np.searchsorted(buckets, buckets, "right")
    last_block = (bucket_end - 1) // LANES
    cumulative_counts = np.cumsum(
        np.where(next_row < bucket_end, last_block - next_row // LANES + 1, 0)
    )
    num_comparisons = int(cumulative_counts[-1]) if len(cumulative_counts) else 0
    for batch_start in range(0, num_comparisons, _COMPARISONS_PER_BATCH):
        comparisons = np.arange(
            batch_start, min(batch_start + _COMPARISONS_PER_BATCH, num_comparisons)
        )
        rows = np.searchsorted(cumulative_counts, comparisons, "right")
        blocks = last_block[rows] - (cumulative_counts[rows] - 1 - comparisons)
        low, high = (
            np.clip(bound[rows] - blocks * LANES, 0, LANES)
            for bound in (next_row, bucket_end)
        )
        matched, lane_masks = find_lanes_within_radius(
            planes,
            fingerprints[rows],
            blocks,
            _LOWER_LANE_MASKS[high] & ~_LOWER_LANE_MASKS[low],
            radius,
        )
        match_idx, lane = np.nonzero(unpack_bits(lane_masks))
        yield rows[matched][match_idx], blocks[matched][match_idx] * LANES + lane
