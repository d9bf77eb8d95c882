"""Association rules for cross-selling: customers who like a set of source products also like a target product.

Rules are extended by one source product at a time. Two rules that differ only in their last product are joined on the
customers who support both (Zaki, TKDE 2000), so itemsets with no support are never generated. A *miss* is a customer
who likes a rule's sources (its antecedent) but not its target. A product that removes no misses cannot raise the
confidence of any longer rule either, which prunes the search long before all frequent itemsets are enumerated.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import LIKED_RATING
from tastebridge.operators.cross_domain import get_valid_ratings
from tastebridge.operators.joins import split_join, tiled_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ranking import top_n
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import contributors
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize, release

RULE_KEYS = ("source_ids", "target_id")

_PREFIX = "slice(source_ids, 1, size(source_ids) - 1) AS prefix"
_LAST = "element_at(source_ids, -1) AS last"
# 25 decimal places distinguish any two ratios of counts below a trillion; a double is not precise enough.
_EXACT_CONFIDENCE = "CAST(support AS DECIMAL(24, 12)) / CAST(fans AS DECIMAL(12, 0))"


def cross_selling_rules(
    source: DataFrame,
    target: DataFrame,
    min_support: int = 5,
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine association rules of any length that meet ``min_support`` and ``min_confidence``.

    Returns ``source_ids, target_id, fans, support, confidence, lift``. ``fans`` counts the customers who like all the
    sources, and ``support`` those who also like the target. ``lift`` is the confidence divided by the fraction of all
    customers who like the target. A rule is dropped as redundant if a proper subset of its sources predicts the target
    with at least the same confidence.
    """
    if min_support < 1:
        raise ValueError(f"a rule needs at least one supporter, not {min_support}")
    source_likes = _get_liked_products(source, "last")
    target_likes = _get_liked_products(target, "target_id")
    likes_matrix = RatingMatrix(source_likes.toDF(*CELL_KEYS))
    supporters = materialize(
        _find_single_source_supporters(source_likes, target_likes, min_support)
    )
    source_supporters = source_likes.select(
        "customer_id", F.array("last").alias("source_ids")
    )
    candidates = _find_frequent_rules(supporters, min_support).withColumns(
        {"bar": F.lit(0), "fewest_misses": F.lit(2**62)}
    )
    rules_by_level = []
    while True:
        counted = split_join(
            candidates,
            source_supporters.groupBy("source_ids").agg(F.count("*").alias("fans")),
            ["source_ids"],
        )
        rules = materialize(
            counted.selectExpr(
                "*", f"{_EXACT_CONFIDENCE} AS exact", "fans - support AS misses"
            )
        )
        rules_by_level.append(
            rules.filter("exact > bar").select(*RULE_KEYS, "fans", "support")
        )
        parents = rules.filter("0 < misses AND misses < fewest_misses")
        prev_supporters = supporters
        supporters = materialize(
            _extend_rules(split_join(supporters, parents, RULE_KEYS, "left_semi"))
        )
        release(prev_supporters)
        candidates = materialize(
            _prune_by_parent_rules(
                _find_frequent_rules(supporters, min_support), parents
            )
        )
        if candidates.isEmpty():
            break
        source_supporters = materialize(
            _find_antecedent_supporters(candidates, source_supporters, likes_matrix)
        )

    num_customers = (
        get_valid_ratings(source)
        .union(get_valid_ratings(target))
        .select("customer_id")
        .distinct()
        .count()
    )
    is_confident = (
        F.col("support") * min_confidence.denominator
        >= F.col("fans") * min_confidence.numerator
    )
    strong_rules = (
        reduce(DataFrame.union, rules_by_level)
        .filter(is_confident)
        .withColumn("confidence", F.expr("support / fans"))
    )
    lift = (F.col("confidence") * num_customers / F.col("count")).alias("lift")
    return split_join(
        strong_rules, target_likes.groupBy("target_id").count(), ["target_id"]
    ).select(*strong_rules.columns, lift)


def _get_liked_products(ratings: DataFrame, product_alias: str) -> DataFrame:
    liked = get_valid_ratings(ratings).filter(F.col("rating") >= LIKED_RATING)
    return materialize(
        liked.select("customer_id", F.col("product_id").alias(product_alias)).distinct()
    )


def _find_single_source_supporters(
    source_likes: DataFrame, target_likes: DataFrame, min_support: int
) -> DataFrame:
    """Return ``customer_id, source_ids, target_id`` for a superset of the frequent single-source rules.

    Customers who like nearly everything would produce a cross join of the two catalogues. For each target, up to
    ``min_support - 1`` of them are deferred and checked only against the sources that its other supporters like.
    """
    heavy_customers = (
        source_likes.groupBy("customer_id")
        .count()
        .filter(F.col("count") > tile_rows(source_likes.sparkSession))
    )
    order = [F.desc("count"), "customer_id"]
    ranked = top_n(
        split_join(target_likes, heavy_customers, ["customer_id"]),
        ["target_id"],
        order,
        min_support,
    )
    deferred = materialize(
        ranked.filter(F.col("rank") < min_support).select(target_likes.columns)
    )
    remaining = materialize(
        target_likes.join(deferred, target_likes.columns, "left_anti")
    )
    joined = tiled_join(
        remaining, source_likes, ["customer_id"], ("target_id", "last")
    ).filter("last <> target_id")
    if not deferred.isEmpty():
        probes = split_join(
            joined.select("target_id", "last").distinct(), deferred, ["target_id"]
        )
        joined = joined.unionByName(
            split_join(probes, source_likes, source_likes.columns, "left_semi")
        )
    return joined.select(
        "customer_id", F.array("last").alias("source_ids"), "target_id"
    )


def _extend_rules(supporters: DataFrame) -> DataFrame:
    """Merge pairs of rules that differ only in their last source, and return the supporters of the merged rules."""
    left = materialize(
        supporters.selectExpr("customer_id", "target_id", _PREFIX, _LAST)
    )
    joined = tiled_join(
        left,
        left.withColumnRenamed("last", "added"),
        left.columns[:3],
        ("last", "added"),
    )
    extended_sources = F.concat("prefix", F.array("last", "added")).alias("source_ids")
    return joined.filter("last < added").select(
        "customer_id", extended_sources, "target_id"
    )


def _find_frequent_rules(supporters: DataFrame, min_support: int) -> DataFrame:
    return (
        supporters.groupBy(*RULE_KEYS)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )


def _prune_by_parent_rules(candidates: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep candidates for which removing any one source gives a parent rule, adding the confidence to exceed as ``bar``."""
    subsets = F.explode(
        F.transform(
            "source_ids", lambda source_id: F.array_remove("source_ids", source_id)
        )
    )
    parent_stats = parents.selectExpr(
        "source_ids AS part", "target_id", "greatest(exact, bar) AS bar", "misses"
    )
    grouped = split_join(
        candidates.withColumn("part", subsets), parent_stats, ["part", "target_id"]
    ).groupBy(*RULE_KEYS, "support")
    summary = grouped.agg(
        F.max("bar").alias("bar"),
        F.min("misses").alias("fewest_misses"),
        F.count("*").alias("parents"),
    )
    return summary.filter(F.col("parents") == F.size("source_ids")).drop("parents")


def _find_antecedent_supporters(
    rules: DataFrame, prefix_supporters: DataFrame, likes_matrix: RatingMatrix
) -> DataFrame:
    """Return ``customer_id, source_ids`` for the supporters of each rule's prefix who also like its last source."""
    antecedents = rules.selectExpr(_PREFIX, _LAST).toDF(*CELL_KEYS)
    supporters = contributors(
        antecedents, likes_matrix, prefix_supporters.toDF("src", "dst")
    )
    return supporters.selectExpr(
        "rater AS customer_id", "array_append(user_id, item_id) AS source_ids"
    )
