"""Tests for the corpus pipeline. The email address below is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastebridge.sources.scratch import materialize
from tests.llm.corpora import documents, prose, with_conflicting_columns, write_corpus

BENCHMARK_TEXT = prose(900, 25)
CLEAN_DOCS = [(doc_id, prose(doc_id), "ab"[doc_id % 2]) for doc_id in range(40)] + [
    (None, prose(40), None)
]
PII_DOC = (50, f"{prose(50)} jo@mail.example.org {prose(51, 5)}", "a")
REMOVED_BY_STAGE = {
    "quality_rules": [(60, None, "a"), (61, "", None), (62, "buy now " * 60, "b")],
    "simhash_near_dedup": [(70, prose(3).replace("k", "K"), "a"), CLEAN_DOCS[5]],
    "benchmark_decontamination": [(80, f"{prose(80, 30_000)} {BENCHMARK_TEXT}", "b")],
    "pii_redaction": [],
}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [*CLEAN_DOCS, PII_DOC, *sum(REMOVED_BY_STAGE.values(), [])]
    folder = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])
    docs = with_conflicting_columns(
        documents(rows).withColumn("n_chars", F.length("text").cast("long")),
        "kept",
        "spans",
        "size",
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(REMOVED_BY_STAGE)

    remaining_ids = Counter(row[0] for row in rows)
    expected_dtypes = docs.dtypes
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        remaining_ids -= Counter(row[0] for row in REMOVED_BY_STAGE[name])
        assert docs.dtypes == expected_dtypes
        assert Counter(row.doc_id for row in docs.collect()) == remaining_ids

    redacted = (50, PII_DOC[1].replace("jo@mail.example.org", "[EMAIL]"), "a")
    assert {tuple(row[:4]) for row in docs.collect()} == {
        (*row, len(row[1])) for row in [*CLEAN_DOCS, redacted]
    }
    source_counts = Counter(
        row.source for row in mix_stage(spark, docs, folder).collect()
    )
    assert source_counts == pytest.approx(
        {"a": 39 * 5 / 7, "b": 39 * 2 / 7, None: 3}, abs=1
    )


def test_end_to_end_run_returns_clean_and_redacted_documents(spark, tmp_path):
    rows = [
        (doc_id, text, "a")
        for doc_id, text, _ in [
            *CLEAN_DOCS,
            PII_DOC,
            *sum(REMOVED_BY_STAGE.values(), []),
        ]
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, BENCHMARK_TEXT)])
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in [*CLEAN_DOCS, PII_DOC]
    )
    assert not any("@" in row.text for row in result)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result.columns == ["doc_id", "text", "source", "copy"]
        and result.collect() == []
    )


def test_deduplicate_breaks_ties_independently_of_input_order(spark):
    rows = [(1, prose(1), source) for source in "cab"]
    for input_rows in (rows, rows[::-1]):
        assert [
            row.source
            for row in corpus_pipeline.deduplicate(
                spark, documents(input_rows), ""
            ).collect()
        ] == ["a"]
