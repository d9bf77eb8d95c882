"""Cross-domain jobs: predict from rating files, store the enriched target matrix and publish recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastebridge.models.transfer import predict_with_transfer, recommend_with_transfer
from tastebridge.operators.cross_domain import (
    PRODUCT_CELL,
    CrossDomainGraph,
    DomainRule,
    deduplicate_entries,
    to_transferred_entries,
    to_observed_entries,
    transfer_ratings,
)
from tastebridge.sources.rating_files import TAB_SEPARATED, LineLayout, load_each
from tastebridge.sources.scratch import materialize
from tastebridge.sources.tables import KeyedTable, StoredTable


def predict_across_files(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    test_path: str,
    output_path: str,
    is_source: DomainRule | None = None,
    is_target: DomainRule | None = None,
    k: int = 0,
    layout: LineLayout = TAB_SEPARATED,
    strict: bool = False,
) -> DataFrame:
    """Predict the target domain's test ratings using source domain ratings, and overwrite a table with the result.

    Each line contains a product, a customer and a rating; the user field of ``layout`` refers to the product.
    ``is_source`` and ``is_target`` assign products to domains; by default, the input a product appears in is used.
    ``k`` is the number of neighbours per customer, or 0 for all.
    """
    load_results = load_each(
        spark, [source_path, target_path, test_path], layout, strict
    )
    source, target, held_out = (
        result.ratings.toDF(*PRODUCT_CELL, "rating") for result in load_results
    )
    predictions = predict_with_transfer(
        source, target, held_out, is_source, is_target, k
    )
    return StoredTable(spark, output_path).replace(predictions)


def target_profile_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> KeyedTable:
    """Open the enriched target matrix. Merges prefer observed over transferred ratings, then the highest rating."""
    return KeyedTable(spark, path, PRODUCT_CELL, ["NOT transferred", "rating"], schema)


def store_target_profile(
    source: DataFrame, target: DataFrame, table_path: str
) -> DataFrame:
    """Store the target ratings, merge in the ratings transferred from the source, and return the table's rows.

    Each run first resets the table to the observed ratings, which removes transferred ratings from stale matches.
    """
    matches = materialize(CrossDomainGraph.between(source, target).best_matches())
    table = target_profile_table(source.sparkSession, table_path)
    table.replace(deduplicate_entries(to_observed_entries(target)))
    table.merge(
        deduplicate_entries(to_transferred_entries(transfer_ratings(source, matches)))
    )
    return table.read()


def publish_target_lists(
    source: DataFrame, target: DataFrame, output_path: str, n: int = 10
) -> DataFrame:
    """Overwrite a table with the top ``n`` recommended target products per customer, and return its rows."""
    return StoredTable(source.sparkSession, output_path).replace(
        recommend_with_transfer(source, target, n)
    )
