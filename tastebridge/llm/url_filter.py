"""Classify URLs as allowed or blocked, using explicit rules first and then boosted trees on lexical features.

Features, rules and trees are all built-in Spark expressions, so classification needs no Python UDFs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.llm.boosting import BoostedTrees, Boosting
from tastebridge.llm.selection import sample_training_rows
from tastebridge.llm.texts import text_or_empty
from tastebridge.operators.joins import split_join
from tastebridge.sources.scratch import materialize
from tastebridge.sources.tables import StoredBundle

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudo-count, in URLs, that smooths each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20.0
# Indicator word thresholds: the minimum number and fraction of hosts containing the word that are blocked.
_TELLING_HOSTS, _TELLING_SHARE = 10, 0.9
_MAX_INDICATOR_WORDS = 1000


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the statistics their features need: ``suffix, suffix_urls, suffix_blocked`` counts, the overall
    block rate, and the indicator words for blocked hosts.
    """

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float
    telling_words: Sequence[str]


def label_by_terms(urls: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Weakly label each ``url`` as ``blocked`` if a term is a word in its host. Use when reviewed labels are missing."""
    parsed = _parse_urls(urls.select("url")).filter(F.col("host") != "")
    return parsed.select("url", (_count_host_words(terms) > 0).alias("blocked"))


def fit_url_model(labelled: DataFrame, boosting: Boosting = Boosting()) -> UrlModel:
    """Fit a model on ``url, blocked`` rows, skipping null labels.

    Suffix statistics cover all rows; the trees train on at most ``boosting.max_rows`` distinct rows, so a duplicated
    URL cannot dominate the sample. Empty input produces a model that allows every URL.
    """
    parsed = materialize(
        _parse_urls(
            labelled.select("url", F.col("blocked").cast("boolean")).dropna(
                subset="blocked"
            )
        )
    )
    counts = [
        F.count("*").alias("suffix_urls"),
        F.count_if("blocked").alias("suffix_blocked"),
    ]
    suffixes = materialize(parsed.groupBy("suffix").agg(*counts))
    block_rate = (
        suffixes.agg(F.sum("suffix_blocked") / F.sum("suffix_urls")).first()[0] or 0.0
    )
    sample = materialize(sample_training_rows(parsed.distinct(), boosting.max_rows))
    indicator_words = _find_indicator_words(parsed)
    features = _build_features(block_rate, indicator_words)
    # Use leave-one-out counts to avoid target leakage: at inference time a URL is not included in the counts.
    loo_counts = {
        "suffix_urls": F.expr("suffix_urls - 1"),
        "suffix_blocked": F.expr("suffix_blocked - int(blocked)"),
    }
    with_features = (
        split_join(sample, suffixes, ["suffix"])
        .withColumns(loo_counts)
        .withColumns(features)
    )
    trees = boosting.fit(
        materialize(with_features.select("url", "blocked", *features)),
        list(features),
        "blocked",
    )
    return UrlModel(trees, suffixes, block_rate, indicator_words)


def save_url_model(spark: SparkSession, model: UrlModel, path: str) -> None:
    """Save a model to ``path``, replacing any existing one. An unsaved model is only valid for the current run."""
    metadata = {
        "base_log_odds": model.trees.base_log_odds,
        "trees": model.trees.trees,
        "block_rate": model.block_rate,
    }
    StoredBundle(spark, path).replace(
        {"suffixes": model.suffixes}, telling_words=model.telling_words, **metadata
    )


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    """Load the latest model from ``path``, or raise ``NotPublishedError`` if there is none."""
    tables, metadata = StoredBundle(spark, path).read()
    trees = BoostedTrees.from_lists(metadata["base_log_odds"], metadata["trees"])
    return UrlModel(
        trees,
        tables["suffixes"],
        metadata["block_rate"],
        metadata.get("telling_words", []),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict, block_probability`` for each ``page_id, url`` row.

    The longest matching rule applies, and block rules win ties. If none matches, ``rule`` is null and the URL is
    blocked if its probability exceeds ``threshold``. A null URL, or one without ``://``, has an empty host and path.
    There is exactly one output row per input row, including long URLs, duplicates and null ids. Empty input returns an
    empty DataFrame.
    """
    parsed = _parse_urls(pages.select("page_id", "url"))
    features = _build_features(model.block_rate, model.telling_words)
    with_features = split_join(parsed, model.suffixes, ["suffix"], "left").withColumns(
        features
    )
    scored = with_features.withColumns(
        {"block_probability": model.trees.probability(), "fitting": _match_rule(rules)}
    )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fitting.verdict", prediction).alias("verdict")
    return scored.select(
        "page_id", "url", "host", "path", "fitting.rule", verdict, "block_probability"
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PARTS, group) for group in (1, 2, 3)
    )
    parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }
    return urls.withColumns(parts).withColumn(
        "suffix", F.substring_index(F.substring_index("host", ".", -1), ":", 1)
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    def apply_rule(rule: Rule) -> Column:
        match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return F.coalesce(
        *map(apply_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _host_words() -> Column:
    return F.array_distinct(F.regexp_extract_all("host", F.lit("[a-z]+"), 0))


def _count_host_words(words: Sequence[str]) -> Column:
    return F.size(F.filter(_host_words(), lambda word: word.isin(list(words))))


def _find_indicator_words(labelled: DataFrame) -> list[str]:
    """Return the most frequent host words that meet the minimum blocked-host count and block rate."""
    words = (
        labelled.select("host", "blocked")
        .distinct()
        .select(F.explode(_host_words()).alias("word"), "blocked")
    )
    word_stats = words.groupBy("word").agg(
        F.count_if("blocked").alias("hosts"), F.expr("avg(int(blocked)) AS share")
    )
    indicators = word_stats.filter(
        (F.col("hosts") >= _TELLING_HOSTS) & (F.col("share") >= _TELLING_SHARE)
    )
    ranked = indicators.filter(F.length("word") > 2).orderBy(F.desc("hosts"), "word")
    return [row.word for row in ranked.take(_MAX_INDICATOR_WORDS)]


def _build_features(
    block_rate: float, indicator_words: Sequence[str]
) -> dict[str, Column]:
    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column | str) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    url = text_or_empty("url")
    url_count = F.zeroifnull("suffix_urls")
    blocked_count = F.zeroifnull("suffix_blocked")
    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "telling_words": _count_host_words(indicator_words),
        "host_digit_runs": count_matches("host", "[0-9]+"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(F.col("host")),
        "parameters": count_matches("query", "[^&;]+"),
        "query_length": F.length("query"),
        "suffix_length": F.length("suffix"),
        "suffix_popularity": F.log1p(url_count),
        "suffix_block_rate": (blocked_count + _SUFFIX_PRIOR * block_rate)
        / (url_count + _SUFFIX_PRIOR),
    }


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(
        text != "",
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_term),
    ).otherwise(0.0)
