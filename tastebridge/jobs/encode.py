"""Encode string-keyed ratings as integer-keyed rating files, and decode the ids in results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.jobs.ingest import write_rating_file
from tastebridge.operators.joins import split_join
from tastebridge.operators.ranking import with_position
from tastebridge.operators.ratings import select_as_ratings, usable
from tastebridge.session import run_concurrently
from tastebridge.sources.tables import StoredTable

_ID_COLUMN_BY_KEY = {"product_code": "product_id", "customer_key": "customer_id"}


class KeyEncoder:
    """Persistent dictionaries mapping product and customer keys (exact match) to stable surrogate ids starting at 1."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path
        self._dictionaries = {
            key_col: StoredTable(
                spark,
                f"{base_path}/{id_col}s",
                StructType.fromDDL(f"{key_col} STRING, {id_col} BIGINT"),
            )
            for key_col, id_col in _ID_COLUMN_BY_KEY.items()
        }

    def write_ratings(self, ratings: DataFrame) -> str:
        """Encode the valid ``product_code, customer_key, rating`` rows, publish them as text and return the path.

        Overwrites any previous load. The dictionaries are updated first, so the published ratings can still be decoded
        if the job is interrupted.
        """
        ratings = encoded = usable(ratings, list(_ID_COLUMN_BY_KEY)).select(
            *_ID_COLUMN_BY_KEY, "rating"
        )
        run_concurrently(
            self._spark,
            lambda key_col: self._add_keys(ratings, key_col),
            _ID_COLUMN_BY_KEY,
        )
        for key_col, dictionary in self._dictionaries.items():
            encoded = split_join(encoded, dictionary.read(), [key_col])
        return write_rating_file(
            select_as_ratings(encoded, *_ID_COLUMN_BY_KEY.values()),
            f"{self._folder}/files",
            "ratings",
        )

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the string key column for each of ``product_id`` and ``customer_id`` present in ``df``."""
        for key_col, id_col in _ID_COLUMN_BY_KEY.items():
            if id_col in df.columns:
                df = split_join(
                    df, self._dictionaries[key_col].read(), [id_col], "left"
                )
        return df

    def _add_keys(self, ratings: DataFrame, key_col: str) -> None:
        """Assign sequential ids to new keys in sorted order, continuing after the existing ids."""
        existing_keys = self._dictionaries[key_col].read()
        new_keys = with_position(
            ratings.select(key_col)
            .distinct()
            .join(existing_keys, key_col, "left_anti"),
            [],
            [key_col],
        )
        self._dictionaries[key_col].append(
            new_keys.select(
                key_col,
                (F.col("position") + existing_keys.count() + 1).alias(
                    _ID_COLUMN_BY_KEY[key_col]
                ),
            )
        )
