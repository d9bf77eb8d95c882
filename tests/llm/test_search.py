import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tastebridge.llm import queries
from tastebridge.llm.best_position import ImpactLists
from tastebridge.llm.search import LexicalIndex
from tests.llm.corpora import (
    BENCHMARK,
    sorted_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_ranking(docs: list[tuple], items: list[tuple], k: int):
    """Yield the top ``k`` documents for each item by brute-force BM25 scoring."""
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def score(query_terms: Counter, term_freqs: Counter) -> int:
        length_norm = 75 + 25 * term_freqs.total() * len(doc_terms) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in term_freqs
        }
        return sum(
            query_terms[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + 12 * length_norm))
            for term, tf in term_freqs.items()
        )

    for item_id in {item_id for item_id, _ in items}:
        query_terms = sum(
            (
                count_terms(text)
                for row_item_id, text in set(items)
                if row_item_id == item_id
            ),
            Counter(),
        )
        scores = sorted(
            (-score(query_terms, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_terms
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )


def impact_lists(impacts: np.ndarray) -> ImpactLists:
    """Build impact lists from a matrix with one row per list, where 0 means the document is absent."""
    return ImpactLists(
        (impacts > 0).sum(axis=1), np.nonzero(impacts)[1], impacts[impacts > 0]
    )


def test_best_position_top_k_matches_brute_force():
    for rng in map(np.random.default_rng, range(200)):
        impacts = rng.integers(1, rng.choice([3, 50]), (8, 90)) * (
            rng.random((8, 90)) < rng.random((8, 1))
        )
        impacts[:, 0] = 1
        list_ids, weights, k = (
            rng.permutation(8)[:5],
            rng.integers(0, 4, 5),
            rng.choice([1, 5, 100]),
        )
        scores = weights @ impacts[list_ids]
        expected_docs = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        result = impact_lists(impacts).top(list_ids, weights, k)
        assert (result.documents.tolist(), result.scores.tolist()) == (
            expected_docs,
            scores[expected_docs].tolist(),
        )


def test_positions_seen_via_other_lists_allow_early_termination():
    """One round reads the three list heads. Second positions would bound unseen scores by 27, best positions by 3."""
    impacts = np.ones((3, 1000), np.int64)
    impacts[:, :3] = [[10, 9, 8], [8, 10, 9], [9, 8, 10]]
    result = impact_lists(impacts).top(np.arange(3), np.ones(3, np.int64), k=2)
    assert (result.documents.tolist(), result.scores.tolist(), result.scored) == (
        [0, 1],
        [27, 27],
        3,
    )


def test_search_continues_when_bound_equals_kth_score():
    result = impact_lists(np.array([[2, 3, 1], [2, 1, 3]])).top(
        np.arange(2), np.ones(2, np.int64), k=1
    )
    assert result.documents.tolist() == [0]


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"),
    [(1 << 24, 10**6), (300, 40)],
    ids=["whole", "in pieces"],
)
def test_rankings_match_brute_force(
    shard_bytes, block_terms, tiny_tiles, many_partitions
):
    rng = random.Random(5)
    words = "the The a b c d e f été ÉTÉ x_y 42 中文".split()
    docs = [
        (200 - i, " ".join(rng.choices(words, k=rng.randint(1, 12))) + " the")
        for i in range(90)
    ]
    docs += [(doc_id, "b, C!") for doc_id in (None, 7, 3, 3, 500, 501, 502, 503)] + [
        (8, None),
        (9, ""),
        (10, "?!"),
    ]
    docs += [(11, f"{prose(1, 50_000)} needle"), (None, "needle")]
    items = [(i, " ".join(rng.choices(words, k=i))) for i in range(8)]
    items += [
        (None, "Needle"),
        (20, "b c c"),
        (20, "b c c"),
        (21, "a"),
        (21, "d"),
        (22, None),
        (23, "unknown"),
    ]
    items += [(24, prose(2, 300))]
    conflicting_columns = ("term", "shard", "block", "score", "rank", "counts")
    index = LexicalIndex.build(
        with_conflicting_columns(
            documents(docs), "item_id", *conflicting_columns
        ).repartition(3),
        shard_bytes,
    )
    result_df = index.search(
        with_conflicting_columns(
            make_df(items, BENCHMARK), "doc_id", *conflicting_columns
        ),
        k=5,
        block_terms=block_terms,
    )
    assert sorted_rows(result_df) == sorted_rows(reference_ranking(docs, items, 5))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_rows(docs, items):
    assert (
        LexicalIndex.build(documents(docs))
        .search(make_df(items, BENCHMARK), k=3)
        .collect()
        == []
    )


def test_benchmark_search_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_SEARCH_SQL).fetchall()
    assert expected and sorted_rows(
        queries.benchmark_search(spark, str(data_dir))
    ) == sorted_rows(expected)
