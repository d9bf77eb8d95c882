"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` holds ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding), each as a ``<name>.parquet`` file or folder.
"""

from __future__ import annotations

import base64

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.llm import (
    bpe,
    decontamination,
    html_extraction,
    licenses,
    lm_scoring,
    mixing,
    pii,
    quality,
    simhash,
    url_filter,
)
from tastebridge.llm.pii_patterns import BASE_KINDS
from tastebridge.llm.search import LexicalIndex
from tastebridge.llm.url_examples import bootstrap_url_model
from tastebridge.llm.url_filter import ALLOW, BLOCK, Rule
from tastebridge.llm.vocabulary import Vocabulary
from tastebridge.llm.warc_reader import read_warc
from tastebridge.llm.warc_writer import PAGE_ID_FIELD, write_warc
from tastebridge.llm.whitening import Moments, Whitening
from tastebridge.operators.joins import split_join
from tastebridge.sources.scratch import materialize, create_scratch_folder

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Keywords that indicate gambling, drug, adult, advertising and spam hosts.
BLOCKED_HOST_TERMS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "pharma",
    "adult",
    "porn",
    "xxx",
    "ads",
    "spam",
    "warez",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document spans that match a benchmark item, allowing a few word substitutions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlaps(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.find_personal_data(docs, pii.bootstrap_detector(docs)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower scores mean more similar."""
    target = read_corpus_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & (F.col("toxic") == 0)
    )
    return lm_scoring.cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), target
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the document- and host-level quality checks."""
    results = quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "failed",
        "host_rate",
        "host_blocked",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a tree model trained from host keywords."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, bootstrap_url_model(pages, BLOCKED_HOST_TERMS), URL_RULES
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, cycling weights 5, 2 and 1 over the sources in name order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses from mentions (``base_labels``) or mentions plus template matches (``labels``).

    ``score`` is the fraction of literal text in the best template match, or 0 if there is no match.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.literal_share"), F.lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and summarize each record.

    Revisit records take their payload size and digest from the record they refer to.
    """

    @F.arrow_udf("string")
    def encode_base32(digests: pa.Array) -> pa.Array:
        return pa.array(
            [base64.b32encode(digest).decode() for digest in digests.to_pylist()],
            pa.string(),
        )

    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archives")
    write_warc(pages, archive_dir.path)
    get_field = F.col("fields").getItem
    summaries = read_warc(spark, archive_dir.path).select(
        get_field(PAGE_ID_FIELD.lower())
        .cast(pages.schema["page_id"].dataType)
        .alias("page_id"),
        "record_type",
        F.coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
            "stored_in"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.unhex(F.sha1("payload")).alias("sha1"),
    )
    records = materialize(summaries)
    archive_dir.remove()

    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
        .distinct()
    )
    return split_join(
        records.select("page_id", "record_type", "stored_in"), responses, ["stored_in"]
    ).select(
        "page_id",
        "payload_bytes",
        encode_base32("sha1").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("original")).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize and whiten each valid embedding, returning one row for each of the top eight components.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    ``identity_error`` is measured on the whitened rows. A vector with a value too large to quantize is invalid.
    """

    def quantize(value: Column) -> Column:
        return F.when(
            F.abs(value) < 2.0**52, F.floor(1024 * value.cast("double")) + 100_000
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    model = Whitening.fit(quantized, components=8)
    whitened = model.apply(quantized, output="whitened")
    n = F.lit(model.moments.count).cast("long")

    entries = model.usable(quantized).select(F.posexplode("embedding"))
    sums = F.lit(
        [
            total
            for _, total in sorted(
                entries.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]
    )
    centered = F.zip_with(
        "embedding",
        sums.cast("array<long>"),
        lambda x, s: F.try_subtract(F.try_multiply(n, x), s),
    )
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return (
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
        )
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained.tolist()).cast("array<double>"), "axis").alias(
                "explained"
            ),
            F.lit(Moments.of(whitened, "whitened").identity_error).alias(
                "identity_error"
            ),
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the 50k byte-level BPE vocabulary, returning digests of both outputs."""
    vocabulary = Vocabulary.read("byte_bpe_50k.tiktoken")
    token_id_bytes = [
        rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))
    ]
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.concatenate(F.col("ids"), token_id_bytes), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LexicalIndex.build(docs).search(benchmark, k=20)


_TERMS_SQL = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""
BENCHMARK_SEARCH_SQL = f"""
    WITH postings AS (
        SELECT doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY doc_id) AS n,
               count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term),
    corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings),
    asked AS (SELECT item_id, {_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
    scores AS (
        SELECT item_id, doc_id,
               sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
                   * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * docs // terms))))::BIGINT AS score
        FROM asked JOIN postings USING (term), corpus GROUP BY item_id, doc_id)
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 20"""
