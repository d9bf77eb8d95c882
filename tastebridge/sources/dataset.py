"""Input tables of a ratings dataset, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_USER_RATINGS = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"
_PRODUCT_RATINGS = "product_id BIGINT, customer_id BIGINT, rating DOUBLE"

SCHEMAS = {
    "rating_lines": "line_id BIGINT, folder STRING, line STRING",
    "train_ratings": _USER_RATINGS,
    "test_ratings": _USER_RATINGS,
    "rating_events": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, event_time TIMESTAMP, received_at TIMESTAMP"
    ),
    "profile_exports": "user_id BIGINT, ratings ARRAY<STRUCT<item_id: BIGINT, rating: DOUBLE>>",
    "neighbor_edges": "src BIGINT, dst BIGINT, sim DOUBLE",
    "source_ratings": _PRODUCT_RATINGS,
    "target_ratings": _PRODUCT_RATINGS,
    "target_tests": _PRODUCT_RATINGS,
    "shop_ratings": "product_code STRING, customer_key STRING, rating DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(path))
    )
