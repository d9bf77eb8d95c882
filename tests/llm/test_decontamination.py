import random
from itertools import combinations

import pytest

from tastebridge.llm import bloom, queries
from tastebridge.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tastebridge.llm.selection import DocumentKey
from tastebridge.llm.tokens import hash_tokens
from tests.llm.corpora import (
    BENCHMARK,
    sorted_rows,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df


def reference_overlaps(text: list[str], item: list[str]):
    """Yield the expected overlaps by brute force over every alignment and window."""
    max_substitutions = sum(len(item) >= min_words for min_words in (5, 9, 13))
    for offset in range(-len(item), len(text)):
        matched_positions = [
            pos
            for pos, word in enumerate(item, offset)
            if 0 <= pos < len(text) and text[pos] == word
        ]
        windows = [
            [pos for pos in matched_positions if start <= pos < start + 13]
            for start in matched_positions
        ]
        if accepted := [
            window
            for window in windows
            if len(window) >= min(13, len(item)) - max_substitutions
        ]:
            yield accepted[0][0], accepted[-1][-1], accepted[0][0] - offset, max(
                map(len, accepted)
            ), len(item)


@pytest.mark.parametrize(
    "filter_bits",
    [range(16, 17), range(1, 2)],
    ids=["roomy filter", "saturated filter"],
)
def test_overlaps_match_brute_force(spark, tmp_path, monkeypatch, filter_bits):
    monkeypatch.setattr(bloom, "_ADDRESS_BITS", filter_bits)
    rng = random.Random(3)
    items = [
        prose(size, size).replace(".", "").split()
        for size in (3, 6, 9, 10, 12, 13, 20, 45)
    ]
    texts = []
    for i in range(150):
        copied = rng.choice(items)[rng.choice([0, 0, 2]) :]
        edited = [word if rng.random() > i % 5 / 10 else "other" for word in copied]
        prefix, suffix = (
            prose(i + offset, rng.choice([0, 1, 30])).replace(".", "").split()
            for offset in (100, 900)
        )
        texts.append(prefix + edited + suffix)
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    ]
    tables = {
        "documents": enumerate(map(" ".join, texts)),
        "benchmark": enumerate(map(" ".join, items)),
    }
    assert {10, 11, 12, 13} < {overlap[-2] for overlap in expected} and len(
        expected
    ) < len(texts)
    assert sorted_rows(
        queries.benchmark_overlaps(spark, write_corpus(tmp_path, **tables))
    ) == sorted_rows(expected)


def test_finds_overlaps_for_all_item_lengths_and_substitution_positions():
    items = [[f"w{size}x{pos}" for pos in range(size)] for size in range(1, 15)]
    variants = [
        (
            item_id,
            [
                "before",
                *(
                    "other" if pos in substituted else word
                    for pos, word in enumerate(item)
                ),
            ],
        )
        for item_id, item in enumerate(items)
        for count in range(4)
        for substituted in combinations(range(len(item)), count)
    ]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, (item_id, text) in enumerate(variants)
        for overlap in reference_overlaps(text, items[item_id])
    ]
    docs = documents(enumerate(" ".join(text) for _, text in variants))
    assert {(1, 1), (4, 5), (9, 10), (8, 10)} < {overlap[-2:] for overlap in expected}
    assert sorted_rows(
        find_benchmark_overlaps(
            docs, make_df(enumerate(map(" ".join, items)), BENCHMARK)
        )
    ) == sorted_rows(expected)


def test_filter_ignores_short_items_only_when_min_item_words_is_set():
    docs = documents([(1, "oh yes"), (2, "a b c"), (3, "no")])
    benchmark = make_df([(1, "Yes"), (2, "a b c")], BENCHMARK)
    assert sorted_rows(drop_contaminated(docs, benchmark).select("doc_id")) == [(3,)]
    assert sorted_rows(
        drop_contaminated(docs, benchmark, min_item_words=3).select("doc_id")
    ) == [(1,), (3,)]


def test_filter_ignores_case_and_punctuation_and_scans_full_text():
    item = prose(1, 20)
    benchmark = make_df([(None, item), (None, item), (2, None), (3, "")], BENCHMARK)
    head = " ".join(item.split()[:7])
    tail = " ".join(item.split()[7:14])
    clean = [
        (1, None),
        (2, ""),
        (3, head),
        (4, tail),
        (None, prose(2)),
        (5, prose(3)),
        (5, prose(3)),
    ]
    contaminated = [
        (5, item),
        (None, "“" + item.upper().replace(" ", ",\n") + "”"),
        (7, f"{prose(4, 200_000)} {item}"),
    ]
    conflicting_columns = ("seed", "position", "item_id", "context")
    filtered_df = drop_contaminated(
        with_conflicting_columns(documents(clean + contaminated), *conflicting_columns),
        with_conflicting_columns(benchmark, "doc_id"),
    )
    assert sorted_rows(filtered_df) == sorted_rows(
        with_conflicting_columns(documents(clean), *conflicting_columns)
    )


def test_shared_text_is_reported_for_each_benchmark_item(tiny_tiles, many_partitions):
    instruction = prose(1, 20).replace(".", "").split()
    items = [instruction + [f"item{i}"] for i in range(7)] + [["0"] * 25]
    texts = [[f"page{i}"] * i + instruction for i in range(7)] + [["0"] * 30]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    ]
    benchmark = make_df([*enumerate(map(" ".join, items))] * 2, BENCHMARK)
    assert sorted_rows(
        find_benchmark_overlaps(documents(enumerate(map(" ".join, texts))), benchmark)
    ) == sorted_rows(expected)


def test_filter_avoids_join_explosion_on_repetitive_text(monkeypatch):
    """Each of the 2,000 document positions matches all 50,000 benchmark positions."""
    rejected_counts = []
    original_drop = DocumentKey.drop

    def drop_spy(key, docs, rejected):
        rejected_counts.append(rejected.count())
        return original_drop(key, docs, rejected)

    monkeypatch.setattr(DocumentKey, "drop", drop_spy)
    benchmark = make_df([(item_id, "0 " * 500) for item_id in range(100)], BENCHMARK)
    filtered_df = drop_contaminated(
        documents([(1, "0 " * 2000), (2, prose(1))]), benchmark
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]
    assert rejected_counts[0] < 2000 * 60


def test_empty_corpus_or_benchmark_returns_no_overlaps():
    assert (
        find_benchmark_overlaps(
            documents([]), make_df([(1, prose(1))], BENCHMARK)
        ).collect()
        == []
    )
    assert (
        find_benchmark_overlaps(
            documents([(1, prose(1)), (2, None)]), make_df([], BENCHMARK)
        ).collect()
        == []
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("11111",))


def test_token_hash_is_position_independent():
    hashes, counts = hash_tokens(
        [text.encode() for text in ("Été, b-2", "", "...", "x été 中文")] + [b"\xff"]
    )
    assert counts.tolist() == [3, 0, 0, 4, 0]
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6
    assert hash_tokens([b"a, b!?"], punctuation=True)[1].tolist() == [5]
