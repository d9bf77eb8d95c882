"""Quality rules for documents, and verdicts on the hosts that publish them. Built-in functions only.

Each document is held against the rules. Failures are counted by host, and each host's rate is shrunk towards a beta
prior fitted to all hosts, so that two bad pages do not condemn a host while two thousand do. A host whose shrunk rate
is too high loses all its documents, including those that slipped through the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.texts import WORD, text_or_empty, split_on_whitespace
from tastebridge.operators.joins import split_join
from tastebridge.sources.scratch import materialize

_SYMBOL = "[#*$%&|<>]"
# Bounds on the weight of the prior, in documents. The estimate is infinite if hosts differ by chance alone.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Limits on the columns of :func:`text_statistics`. The first two are the *base* rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def failed(self) -> Column:
        n_words = F.col("n_words")
        shortest, longest = self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(shortest * n_words, longest * n_words)
        )


def compute_text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and these counts for each row; all are 0 for a null or empty text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines`` with a word, and the
    ``n_dup_lines`` among them that equal an earlier one; ``n_repeat_words``, the words inside three-word windows
    that occur twice or more.
    """
    ids = ["doc_id", "host"]
    text = text_or_empty("text")
    pieces = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        split_on_whitespace(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
    ).withColumn("windows", _sorted_trigrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
    }
    return pieces.select(
        *ids, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _sorted_trigrams(tokens: Column) -> Column:
    """Every three-word window with its position, sorted so that equal windows are neighbours."""
    count = F.greatest(F.size(tokens) - 2, F.lit(0))
    fields = [
        F.slice(tokens, shift, count).alias(name) for shift, name in enumerate("abc", 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *fields, F.slice(F.sequence(F.lit(0), count), 1, count).alias("at")
        )
    )


def _count_repeated_trigram_words(windows: Column) -> Column:
    def positions(one: Column, other: Column) -> Column:
        equal = (
            (one["c"] == other["c"])
            & (one["b"] == other["b"])
            & (one["a"] == other["a"])
        )
        return F.when(
            equal,
            F.array(
                *(window["at"] + shift for window in (one, other) for shift in range(3))
            ),
        )

    covered = F.zip_with(windows, F.slice(windows, 2, F.size(windows)), positions)
    return F.size(F.array_distinct(F.flatten(F.array_compact(covered))))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to the hosts' ``failures`` out of ``documents`` by the method of moments.

    Each host counts once, so the largest does not set the prior for all. The spread that sampling alone would
    cause is taken out of the observed variance.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, chance = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    strength = _STRONGEST_PRIOR
    if 0 < mean < 1 and chance < 1:
        correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    statistics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """``host, documents, failures, host_rate, host_blocked`` for each host; ``host_rate`` is the shrunk rate."""
    counted = statistics.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if(rules.failed()).alias("failures")
    )
    hosts = materialize(counted.filter(F.col("host").isNotNull()))
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + (alpha + beta))
    return hosts.withColumns(
        {
            "host_rate": F.round(rate, 9),
            "host_blocked": rate > rules.max_host_failure_rate,
        }
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Judge ``doc_id, text`` rows whose domain is in the column ``host``.

    Returns :func:`text_statistics` with ``base_failed``, ``failed`` (any rule), ``host_rate``, ``host_blocked`` and
    ``kept`` (neither failed nor blocked). Texts of any length are read once and whole, and never shuffled. A null or
    empty text fails for lack of words. A row without a host is judged by its text alone. Every row, repeated or
    without an id, has its own result and counts for its host. No rows give no rows.
    """
    statistics = materialize(compute_text_statistics(docs, host))
    verdicts = evaluate_hosts(statistics, rules).select(
        "host", "host_rate", "host_blocked"
    )
    blocked = F.coalesce("host_blocked", F.lit(False))
    return split_join(statistics, verdicts, ["host"], "left").withColumns(
        {
            "host_blocked": blocked,
            "base_failed": rules.base_failed(),
            "failed": rules.failed(),
            "kept": ~rules.failed() & ~blocked,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns.

    Each row is stored beside its statistics, so the only join is that with the list of blocked hosts.
    """
    statistics = materialize(
        compute_text_statistics(
            docs.select(F.struct("*").alias("doc_id"), "text", host), host
        )
    )
    blocked = materialize(
        evaluate_hosts(statistics, rules).filter("host_blocked").select("host")
    )
    return split_join(
        statistics.filter(~rules.failed()), blocked, ["host"], "left_anti"
    ).select("doc_id.*")
