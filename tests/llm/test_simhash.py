import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tastebridge.llm import queries
from tastebridge.llm.bitslice import find_pairs_within_radius
from tastebridge.llm.components import connected_components
from tastebridge.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    sorted_rows,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def clustered_fingerprints(count: int, num_clusters: int) -> list[int]:
    rng = random.Random(count)
    centers = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(count)
    )
    return sorted({rng.choice(centers) ^ mask for mask in flip_masks})


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_groups_match_brute_force(spark, tmp_path):
    base_words = prose(1, 400).split()
    edited_texts = [
        " ".join([*prose(2, 400).split()[:num_changed], *base_words[num_changed:]])
        for num_changed in range(0, 120, 2)
    ]
    edge_cases = [
        None,
        "",
        " \t",
        "One",
        "one\n",
        "É",
        "é",
        "a b c",
        "a\xa0b c d e",
        "a b a b a b",
        prose(3, 70_000),
    ]
    texts = [*edge_cases, *edited_texts, *map(prose, range(10, 30)), prose(10).upper()]
    fingerprints = list(map(fingerprint_by_hand, texts))
    pairs = itertools.combinations_with_replacement(range(len(texts)), 2)
    groups = reference_components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 4
        for group in groups
        for a in group
        for b in group
    )
    result_df = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert sorted_rows(result_df) == sorted_rows(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = clustered_fingerprints(300, 3) * 2
    buckets = np.sort(np.random.default_rng(0).geometric(0.3, len(fingerprints)))
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), buckets, radius
        )
        for pair in zip(*batch)
    ]
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("corpus_size", [10, 10**8, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(corpus_size):
    masks = SimHash().bucket_masks(corpus_size)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_splitting_large_buckets_preserves_connectivity_without_emitting_all_pairs(
    many_partitions,
):
    fingerprints = clustered_fingerprints(600, 2)
    close_pairs = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    ]
    fingerprints_df = make_df(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint BIGINT"
    )
    assert reference_components(
        build_fingerprint_edges(fingerprints_df, SimHash(slice_rows=40)).collect()
    ) == reference_components(close_pairs)
    assert (
        build_fingerprint_edges(fingerprints_df).count()
        < len(fingerprints)
        < len(close_pairs) / 10
    )


def test_connected_components_handles_long_chains_across_tasks():
    edges = [(node, node + 1) for node in range(150) if node != 99] + [
        (-5, node) for node in range(1000, 1040)
    ]
    labels = connected_components(
        make_df(edges, "src BIGINT, dst BIGINT"), edges_per_task=40
    ).collect()
    assert len(labels) == 192 and len({row.component for row in labels}) == 3
    assert reference_components(labels) == reference_components(edges)


def test_deduplication_keeps_one_row_per_group():
    expected_rows = [
        (1, prose(1), "a"),
        (None, prose(2), None),
        (None, prose(3), "a"),
        (2, prose(4), "a"),
        (5, None, "a"),
    ]
    duplicate_rows = [
        (1, prose(1), "a"),
        (2, prose(1) + "\n", "b"),
        (None, prose(1), "a"),
        (6, "", "a"),
        (None, prose(2), None),
    ]
    conflicting_columns = ("fingerprint", "component_id", "content")
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(duplicate_rows + expected_rows), *conflicting_columns
        )
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(
        with_conflicting_columns(documents(expected_rows), *conflicting_columns)
    )


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_groups(documents([])).collect() == []
