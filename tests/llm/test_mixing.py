import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastebridge.llm import mixing, queries
from tastebridge.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tastebridge.operators import ranking
from tests.llm.corpora import (
    sorted_rows,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

WEIGHTS = "source STRING, weight DOUBLE"


def reference_targets(sizes: Counter) -> dict:
    """Compute target sizes by iteratively redistributing the excess budget of capped sources."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_plan_meets_source_targets_and_is_deterministic(
    spark, tmp_path, many_partitions
):
    rng = random.Random(6)
    counts = {"": 2, "B": 400, "a": 40, "b": 60, "￿": 30, "😀": 50, None: 150}
    rows = [
        ("word " * int(rng.lognormvariate(3, 1)), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    rows += [(None, "void"), (" ", "void"), ("x " * 9000, "B")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes)

    plan = queries.source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (row[0], len((row[1] or "").split())) for row in rows
    ]
    for row in plan:
        sampled_sizes[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    assert sampled_sizes == pytest.approx(targets, rel=0.01)

    shuffled_df = documents(rows[::-1]).repartition(5)
    rerun_df = plan_mix(shuffled_df, assign_cyclic_weights(shuffled_df, (5, 2, 1)))
    assert sorted_rows(rerun_df.select("doc_id", "taken")) == sorted_rows(
        (row.doc_id, row.taken) for row in plan
    )


def test_sample_size_is_fixed_and_inclusion_probability_follows_priority():
    docs = documents((doc_id, "four words of text", "a") for doc_id in range(4400))
    docs = docs.withColumn(
        "merit",
        F.expr("CASE WHEN doc_id < 400 THEN 100 WHEN doc_id < 2400 THEN 3 ELSE 1 END"),
    )
    plan = plan_mix(
        docs, make_df([("a", 1.0)], WEIGHTS), MixConfig(budget=5 / 11, priority="merit")
    ).collect()
    counts_by_tier = Counter(
        (row.doc_id >= 400) + (row.doc_id >= 2400) for row in plan if row.copies
    )
    assert counts_by_tier.total() == 2000 and counts_by_tier[0] == 400
    assert (counts_by_tier[1], counts_by_tier[2]) == pytest.approx((1200, 400), abs=45)


def test_samples_rows_with_smallest_odds_ratios(many_partitions):
    docs = documents((doc_id, "same size", "a") for doc_id in range(200)).withColumn(
        "merit", F.expr("1 + doc_id % 4")
    )
    config = MixConfig(budget=0.25, priority="merit")

    def odds_ratio(row) -> float:
        inclusion_prob = 50 * row.priority / 500
        return (row.draw / (1 - row.draw)) / (inclusion_prob / (1 - inclusion_prob))

    expected = [
        (row.doc_id,)
        for row in sorted(
            mixing._add_size_columns(docs, config).collect(), key=odds_ratio
        )[:50]
    ]
    assert sorted_rows(
        plan_mix(docs, make_df([("a", 1.0)], WEIGHTS), config)
        .filter("copies > 0")
        .select("doc_id")
    ) == sorted_rows(expected)


def test_mix_upsamples_rows_and_preserves_columns():
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, "c d", "up"),
        (2, None, "up"),
        (3, "e f g h i j", "unweighted"),
    ]
    docs = with_conflicting_columns(
        documents(rows), "copy", "copies", "size", "weight", "position"
    )
    mixed_df = mix_sources(
        docs, make_df([("up", 1.0), ("absent", 1.0), (None, None)], WEIGHTS)
    )
    assert (
        mixed_df.columns == [*docs.columns, "copy_"]
        and mixed_df.filter("copy <> copies").isEmpty()
    )
    expected = [(1, copy, "mine") for copy in (1, 2, 3, 4)] + [
        (None, copy, "mine") for copy in (1, 2)
    ]
    assert sorted_rows(mixed_df.select("doc_id", "copy_", "copies")) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_samples_nothing_from_corpus_without_words(spark, tmp_path, rows):
    plan = queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    assert sorted_rows(plan) == [(1, 0, 0, 0, 0, 0, None)] * len(rows)


def test_heavily_duplicated_row_is_ranked_and_replicated_without_skew(
    tiny_tiles, many_partitions, monkeypatch
):
    slice_sizes = []
    original_materialize = ranking.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        slice_sizes.extend(
            row["count"] for row in materialized_df.groupBy("_slice").count().collect()
        )
        return materialized_df

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    docs = with_conflicting_columns(
        documents([(None, "a b", "x")] * 400), "document", "first", "row", "copies"
    )
    mixed_df = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), MixConfig(budget=1.5)
    )
    rows = mixed_df.withColumn("task", F.spark_partition_id()).collect()
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert sorted(row.copy for row in rows) == list(range(1, 601))
    assert (
        max(slice_sizes) < 200 and max(Counter(row.task for row in rows).values()) < 200
    )
