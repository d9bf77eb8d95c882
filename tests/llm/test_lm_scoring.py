import math
import re
from collections import Counter

import pytest

from tastebridge.llm import lm_scoring, queries
from tastebridge.llm.lm_scoring import NgramModels, cross_entropy_difference
from tests.llm.corpora import (
    sorted_rows,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df


def make_doc_ids_df(*doc_ids):
    return make_df([(doc_id,) for doc_id in doc_ids], "doc_id BIGINT")


def reference_scores(rows: list[tuple], target_ids: set, models: NgramModels):
    """Yield leave-one-out scores, refitting both models without each document and scoring it token by token."""
    texts = [[*re.findall(r"\w+|\S", (text or "").lower()), "</s>"] for _, text in rows]
    training_sets = [
        [i for i, row in enumerate(rows) if row[0] in target_ids],
        range(len(rows)),
    ]
    sizes = [sum(len(texts[i]) for i in indices) for indices in training_sets]
    vocab_size = len({token for text in texts for token in text})

    def extract_ngrams(tokens: list[str]) -> list[list[tuple]]:
        padded = ["<s>"] * models.order + tokens
        ends = range(models.order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, models.order + 1)]
            for end in ends
        ]

    def compute_cross_entropy(held_out: int, indices, scale: float) -> float:
        training_ngrams = [
            gram
            for i in indices
            if i != held_out
            for grams in extract_ngrams(texts[i])
            for gram in grams
        ]
        counts = Counter(training_ngrams)
        context_counts = Counter(gram[:-1] for gram in training_ngrams)
        total = 0.0
        for grams in extract_ngrams(texts[held_out]):
            prob = 1 / vocab_size
            weight = models.unigram_prior * vocab_size
            for gram in grams:
                prob = (scale * counts[gram] + weight * prob) / (
                    scale * context_counts[gram[:-1]] + weight
                )
                weight = models.backoff_weight
            total -= math.log2(prob)
        return total / len(texts[held_out])

    for held_out, (doc_id, _) in enumerate(rows):
        losses = [
            compute_cross_entropy(held_out, indices, sizes[0] / size)
            for indices, size in zip(training_sets, sizes)
        ]
        yield doc_id, len(texts[held_out]), *losses, losses[0] - losses[1]


@pytest.mark.parametrize(
    "models",
    [
        NgramModels(),
        NgramModels(order=3, backoff_weight=2, block_tokens=40),
        NgramModels(block_tokens=20, fan_out=3),
    ],
    ids=["one shard", "many shards", "two levels of relays"],
)
def test_scores_match_brute_force_regardless_of_sharding(models, many_partitions):
    rows = [(doc_id, prose(doc_id, doc_id, "ab")) for doc_id in range(25)]
    rows += [(None, "AB, ab!"), (30, None), (31, ""), rows[4], rows[5]]
    target_ids = {2, 4, 9, 17, 30, 99}
    docs = with_conflicting_columns(
        documents(rows), "block", "score", "tokens", "wanted"
    ).repartition(5)
    result = cross_entropy_difference(
        docs, make_doc_ids_df(*target_ids, 4, None), models
    )
    assert sorted_rows(result) == [
        pytest.approx(row)
        for row in sorted_rows(reference_scores(rows, target_ids, models))
    ]


def test_blocks_in_same_stack_have_independent_targets_and_totals(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_STACK", "pmod(hash(block), 2) AS stack")
    rows = [(doc_id, prose(doc_id, doc_id, "ab")) for doc_id in range(25)]
    target_ids = {2, 4, 9, 17}
    result = cross_entropy_difference(
        documents(rows).repartition(7), make_doc_ids_df(*target_ids)
    )
    assert sorted_rows(result) == [
        pytest.approx(row)
        for row in sorted_rows(reference_scores(rows, target_ids, NgramModels()))
    ]


def test_tokens_are_not_shuffled_and_partition_count_scales_with_corpus(
    many_partitions, capsys
):
    def get_shuffles(n_docs: int) -> list[tuple[str, str]]:
        docs = documents((doc_id, prose(doc_id)) for doc_id in range(n_docs))
        cross_entropy_difference(
            docs, make_doc_ids_df(1), NgramModels(block_tokens=100)
        ).explain("formatted")
        return re.findall(
            r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpart.*?, (\d+)\)",
            capsys.readouterr().out,
        )

    small, large = get_shuffles(20), get_shuffles(200)
    assert not any("tokens" in columns for columns, _ in small + large)
    partition_counts = [
        [int(count) for columns, count in plan if "shard" in columns]
        for plan in (small, large)
    ]
    assert [n_large / n_small for n_small, n_large in zip(*partition_counts)] == [
        pytest.approx(10, rel=0.15)
    ] * 2


@pytest.mark.parametrize(
    "tokens, route", [(0, [1]), (3e9, [2000]), (2e13, [3652] * 2), (1.5e15, [1000] * 3)]
)
def test_block_fan_out_is_bounded_at_every_corpus_size(tokens, route):
    assert NgramModels().route(tokens) == route


def test_unlabelled_in_domain_documents_score_lower(spark, tmp_path):
    styles = (["ka", "lo", "mi", "ne"], ["zu", "wi", "vo", "ne"])
    rows = [
        (doc_id, prose(doc_id, 200_000 if doc_id == 41 else 60, styles[doc_id % 2]))
        for doc_id in range(60)
    ]
    labels = [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(40)] + [
        (43, 1, 1),
        (45, None, None),
    ]
    scores = collect_by_id(
        queries.cross_entropy_scores(
            spark, write_corpus(tmp_path, documents=rows, labels=labels)
        )
    )
    assert max(scores[doc_id].score for doc_id in range(40, 60, 2)) < 0
    assert min(scores[doc_id].score for doc_id in range(41, 60, 2)) > 0
    assert scores[41].n_tokens > 200_000


def test_handles_empty_target_or_empty_corpus():
    assert [
        row.score
        for row in cross_entropy_difference(
            documents([(1, "a b"), (2, "a")]), make_doc_ids_df()
        ).collect()
    ] == [0, 0]
    assert cross_entropy_difference(documents([]), make_doc_ids_df(1)).collect() == []
