"""Marketing campaign jobs that publish cross-selling rules and inventory-constrained offers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tastebridge.operators.allocation import allocate
from tastebridge.operators.recommend import liked_item_candidates
from tastebridge.operators.rules import cross_selling_rules
from tastebridge.sources.tables import StoredTable


def publish_rules(
    source: DataFrame,
    target: DataFrame,
    path: str,
    min_support: int = 5,
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Overwrite a table with association rules from liked source products to a target product; return its rows."""
    rules = cross_selling_rules(source, target, min_support, min_confidence)
    return StoredTable(source.sparkSession, path).replace(rules)


def publish_offers(
    ratings: DataFrame, path: str, max_per_user: int = 3, max_per_item: int = 5
) -> DataFrame:
    """Overwrite a table with offers similar to each user's liked items, capped per user and item; return its rows."""
    return StoredTable(ratings.sparkSession, path).replace(
        allocate(liked_item_candidates(ratings), max_per_user, max_per_item)
    )
