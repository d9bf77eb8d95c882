"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source that must supply 2.3 times its word count contributes two full copies of every document, plus a sample for the
remainder. Document sizes vary a thousandfold, so a fixed-size sample could miss a word count target by a wide margin.
Each source is therefore stratified into narrow size classes, and each stratum's sample size is fixed before sampling.
Within a stratum, documents are ranked by random odds divided by their inclusion odds, and the lowest are selected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.selection import DocumentKey
from tastebridge.llm.texts import text_or_empty, split_on_whitespace
from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import running_totals, with_position
from tastebridge.session import get_shuffle_partitions, tile_rows
from tastebridge.sources.scratch import materialize

_CLASSES_PER_DOUBLING = 8
_STRATUM_COLUMNS = ["source_key", "size_class"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus word count, with at most ``max_copies`` per document.

    A document's inclusion probability is proportional to its ``priority``, a column such as a quality score. If no
    column is set, or its value is not a positive finite number, the priority defaults to the distinct word count.
    """

    budget: float = 1.0
    max_copies: int = 3
    priority: str | None = None
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` rows, assigning ``weights`` round-robin to sources in code-point order, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("position") % len(weights)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each ``doc_id, text, source`` row, given ``source, weight`` rows.

    The budget is allocated to sources by weight. Each source is capped at ``max_copies``, and any excess is
    redistributed to the others. Returns ``doc_id``, ``source``, ``size`` (the full text's word count), ``source_size``,
    the source's ``target``, ``copies`` and ``taken`` (the words selected). Random draws are hashes of the id and text,
    so the result is deterministic.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. Texts that are
    null or have no words are never selected. Duplicate rows are each counted and reported; they share a random draw,
    so they rank consecutively. Empty input gives an empty result.
    """
    # Only duplicate rows tie in a ranking. A unique row id breaks ties so that a sort can spread them across tasks.
    sized_docs = materialize(
        _add_size_columns(docs, config).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    strata = sized_docs.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum("priority").alias("total_weight"),
        F.try_divide(F.sum(F.col("size") * F.col("priority")), F.sum("priority")).alias(
            "words_per_draw"
        ),
    )
    strata = materialize(strata)
    source_targets = materialize(_compute_source_targets(strata, weights, config))
    quotas = _compute_sample_sizes(
        split_join(strata.filter(F.col("words") > 0), source_targets, ["source_key"]),
        config.seed,
    )
    flagged_docs = _pareto_sample(
        materialize(
            split_join(sized_docs, materialize(quotas), _STRATUM_COLUMNS, "left")
        )
    )
    copies = F.when(
        F.col("size") > 0, F.col("certain_copies") + F.col("sampled").cast("long")
    ).otherwise(0)
    plan = split_join(flagged_docs, source_targets, ["source_key"]).withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    copy_column: str = "copy",
) -> DataFrame:
    """Replicate each row as specified by :func:`plan_mix`, numbering the copies from 1 in a new ``copy_column``.

    An existing column of that name is preserved, and underscores are appended to the new name until it is unique.

    The plan has a row for most documents, so it uses a shuffle join, which also interleaves the sources. To avoid skew,
    copies of heavily duplicated rows are generated in bounded chunks that are distributed across all tasks.
    """
    key = DocumentKey(("text", "source", *filter(None, [config.priority])))
    plan = materialize(
        plan_mix(key.as_id(docs), weights, config).select("doc_id", "copies")
    )
    copy_counts = materialize(
        plan.filter(F.col("copies") > 0)
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copies"))
    )
    deduped_docs = key.collapse_repeats(docs, plan)
    keyed_docs = deduped_docs.select(
        key.of(deduped_docs).alias("doc_id"), F.struct("*").alias("document")
    )

    chunk_size = tile_rows(docs.sparkSession)
    chunks = keyed_docs.join(copy_counts.hint("merge"), "doc_id").withColumn(
        "first", F.lit(1)
    )
    hot_keys = materialize(copy_counts.filter(F.col("copies") > chunk_size))
    if not hot_keys.isEmpty():
        chunk_starts = F.explode(
            F.sequence(F.lit(chunk_size + 1), "copies", F.lit(chunk_size))
        )
        extra_chunks = keyed_docs.join(hot_keys, "doc_id").withColumn(
            "first", chunk_starts
        )
        chunks = chunks.union(
            extra_chunks.repartition(
                get_shuffle_partitions(docs.sparkSession), "doc_id", "first"
            )
        )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + (chunk_size - 1), "copies")
    )
    while copy_column.lower() in map(str.lower, docs.columns):
        copy_column += "_"
    return chunks.select("document.*", F.explode(copy_numbers).alias(copy_column))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def _add_size_columns(docs: DataFrame, config: MixConfig) -> DataFrame:
    raw_priority = (F.col(config.priority) if config.priority else F.lit(None)).cast(
        "double"
    )
    tokenized_docs = docs.select(
        "doc_id",
        "source",
        _source_key(),
        _uniform(config.seed, "doc_id", "text").alias("draw"),
        F.when((raw_priority > 0) & (raw_priority < math.inf), raw_priority).alias(
            "priority"
        ),
        split_on_whitespace(text_or_empty("text")).alias("words"),
    )
    word_count = F.size("words").cast("long")
    derived_columns = {
        "size": word_count,
        "size_class": F.floor(F.log2(word_count + 1) * _CLASSES_PER_DOUBLING),
        "priority": F.coalesce("priority", F.size(F.array_distinct("words"))),
    }
    return tokenized_docs.withColumns(derived_columns).drop("words")


def _solve_water_filling(
    df: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Compute, per key, the ``level`` at which the rows' ``min(cap, level * weight)`` values sum to ``amount``.

    Rows saturate in order of ``cap / weight``. Assuming any prefix is saturated gives a lower bound on the level, and
    the correct prefix gives the exact level, so a single pass replaces iterative redistribution of the excess.
    """
    order = [F.col("cap") / F.col("weight"), tiebreaker]
    prefix_sums = running_totals(
        df, keys, order, {"caps_before": F.col("cap"), "weight_before": F.col("weight")}
    )
    remaining_weight = F.greatest(
        F.col("total_weight") - F.col("weight_before"), "weight"
    )
    return prefix_sums.groupBy(*keys).agg(
        F.max((F.col("amount") - F.col("caps_before")) / remaining_weight).alias(
            "level"
        )
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``certain_copies``) and a ``remainder`` in words."""
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = strata.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").withColumns(
            {
                "weight": F.zeroifnull("weight").cast("double"),
                "cap": F.col("source_size") * config.max_copies,
            }
        )
    )
    corpus_size, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    totals = {
        "amount": F.lit(float(config.budget * corpus_size)),
        "total_weight": F.lit(float(total_weight)),
    }
    level = (
        _solve_water_filling(
            sources.filter(F.col("weight") > 0).withColumns(totals), [], "source_key"
        )
        .first()
        .level
    )
    target = F.least(F.col("cap"), F.col("weight") * (level or 0.0))
    full_copies = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    allocation = {
        "target": target,
        "certain_copies": full_copies,
        "remainder": target - full_copies * F.col("source_size"),
    }
    return sources.withColumns(allocation).select(
        "source_key", "source_size", *allocation
    )


def _compute_sample_sizes(strata: DataFrame, seed: int) -> DataFrame:
    """Compute the ``quota`` of documents for each size class. A source has at most a few hundred classes.

    Each class contributes the same fraction of its words, randomly rounded to whole documents. Classes are processed
    longest first, so shorter ones absorb the rounding error. Rounding that they could not compensate for is avoided.
    """

    def allocate_quotas(size_classes: pa.Table) -> pa.Table:
        size_classes = size_classes.sort_by([("size_class", "descending")])
        rows = size_classes.to_pylist()
        words_needed = rows[0]["remainder"]
        words_available = rows[0]["source_size"]
        quotas = []
        for row in rows:
            ideal_quota = (
                min(max(words_needed / words_available, 0), 1) * row["documents"]
            )
            words_available -= row["words"]
            candidates = []
            for quota in (math.floor(ideal_quota), math.ceil(ideal_quota)):
                expected_words = (
                    row["words"]
                    if quota == row["documents"]
                    else quota * row["words_per_draw"]
                )
                residual = words_needed - min(expected_words, row["words"])
                candidates.append(
                    (
                        max(-residual, residual - words_available, 0),
                        quota != math.floor(ideal_quota + row["draw"]),
                        quota,
                        residual,
                    )
                )
            _, _, quota, words_needed = min(candidates)
            quotas.append(quota)
        return size_classes.select([*_STRATUM_COLUMNS, "total_weight"]).append_column(
            "quota", pa.array(quotas, pa.int64())
        )

    strata_with_draws = strata.withColumn("draw", _uniform(seed, *_STRATUM_COLUMNS))
    return strata_with_draws.groupBy("source_key").applyInArrow(
        allocate_quotas,
        "source_key string, size_class long, total_weight double, quota long",
    )


def _pareto_sample(docs: DataFrame) -> DataFrame:
    """Flag exactly ``quota`` documents per stratum as ``sampled``, with probability proportional to ``priority``.

    Inclusion probabilities are capped at 1, and the remaining quota is redistributed among the other documents.
    """
    candidates = docs.filter(F.col("quota") > 0).select(
        *_STRATUM_COLUMNS,
        "row",
        "total_weight",
        F.col("priority").alias("weight"),
        F.lit(1).alias("cap"),
        F.col("quota").alias("amount"),
    )
    docs_with_level = split_join(
        docs,
        materialize(_solve_water_filling(candidates, _STRATUM_COLUMNS, "row")),
        _STRATUM_COLUMNS,
        "left",
    )
    draw = F.col("draw")
    inclusion_prob = F.least(F.col("level") * F.col("priority"), F.lit(1.0))
    scored_docs = docs_with_level.withColumn(
        "odds_ratio",
        F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob),
    )
    ranked_docs = with_position(
        scored_docs, _STRATUM_COLUMNS, ["odds_ratio", "draw", "row"]
    )
    return ranked_docs.withColumn("sampled", F.col("position") < F.zeroifnull("quota"))
