"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has at least ``doc_id, text, source`` and ``sf_dir`` is the
input table directory. All stages preserve every input column regardless of its name, process texts of any length
without truncation, and return an empty result for empty input.

Run it with ``python corpus_pipeline.py TABLES OUTPUT`` or through ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.llm import decontamination, mixing, pii, quality, simhash
from tastebridge.llm.queries import SOURCE_WEIGHT_CYCLE, read_corpus_table
from tastebridge.session import build_session
from tastebridge.sources.scratch import (
    read_materialized,
    create_scratch_folder,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a failing source."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last).

    Null texts and texts without words form one group. Ties on id and text go to the row that sorts first.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, radius=4)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped.

    Null and empty texts are left unchanged.
    """
    redacted = pii.redact_personal_data(docs, pii.bootstrap_detector(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` indexes the copies of a document.

    The column is named ``copy_`` if ``copy`` already exists. Null texts and texts without words are never sampled.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet to the session's checkpoint directory.

    A stage's intermediate results and its input are cleaned up as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir.path)
        stage_dir.remove_at_exit()
        if previous_dir:
            previous_dir.remove()
        docs = read_materialized(spark, result.schema, stage_dir.path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
