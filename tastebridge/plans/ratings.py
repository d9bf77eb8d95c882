"""Queries that reshape, average, centre and audit the rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.functions.numeric import quantize
from tastebridge.operators import audits, profiles, ratings
from tastebridge.operators.cross_domain import PRODUCT_CELL
from tastebridge.operators.events import current_ratings
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.unions import labeled_union
from tastebridge.plans import sql
from tastebridge.plans.inputs import read_holdout_split
from tastebridge.sources.dataset import read_table

PAGE_SIZE = 100
AUDITED_TABLES = {
    "train_ratings": CELL_KEYS,
    "test_ratings": CELL_KEYS,
    "source_ratings": PRODUCT_CELL,
    "target_ratings": PRODUCT_CELL,
    "target_tests": PRODUCT_CELL,
}


def _lists(relation: str, group_keys: str, entry_key: str) -> str:
    return f"""
        SELECT {group_keys}, list(struct_pack({entry_key}, rating) ORDER BY {entry_key}, rating) AS ratings
        FROM {relation} GROUP BY {group_keys}"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the training ratings into one list per user."""
    return profiles.to_profiles(read_table(spark, data_dir, "train_ratings"), "user_id")


USER_PROFILES_SQL = _lists(sql.TRAINING, "user_id", "item_id")


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the training ratings into one list per item."""
    return profiles.to_profiles(read_table(spark, data_dir, "train_ratings"), "item_id")


ITEM_PROFILES_SQL = _lists(sql.TRAINING, "item_id", "user_id")


def item_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each item's current ratings, bounding row size so that even very popular items can be exported."""
    latest_ratings = current_ratings(read_table(spark, data_dir, "rating_events"))
    return profiles.to_profile_pages(latest_ratings, "item_id", PAGE_SIZE)


ITEM_PROFILE_PAGES_SQL = _lists(
    f"""(
        SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // {PAGE_SIZE} AS page
        FROM {sql.CURRENT_RATINGS})""",
    "item_id, page",
    "user_id",
)


def invert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported user profiles into item profiles."""
    return profiles.invert_profiles(
        read_table(spark, data_dir, "profile_exports"), "user_id"
    )


INVERT_PROFILES_SQL = _lists(sql.PROFILE_ENTRIES, "item_id", "user_id")


def swap_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the training matrix so that user-based operators produce item-based results."""
    return ratings.swap_roles(
        ratings.usable(read_table(spark, data_dir, "train_ratings"))
    ).select(*CELL_KEYS, "rating")


SWAP_ROLES_SQL = f"SELECT user_id, item_id, rating FROM {sql.swapped(sql.TRAINING)}"


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating for each user."""
    return ratings.mean_ratings(read_table(spark, data_dir, "train_ratings"), "user_id")


USER_MEANS_SQL = f"SELECT * FROM {sql.means(sql.TRAINING, 'user_id')}"


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating for each item."""
    return ratings.mean_ratings(read_table(spark, data_dir, "train_ratings"), "item_id")


ITEM_MEANS_SQL = f"SELECT * FROM {sql.means(sql.TRAINING, 'item_id')}"


def _residuals(df: DataFrame, key: str) -> DataFrame:
    return ratings.center(df, key).select(
        *CELL_KEYS, "rating", quantize(F.col("residual")).alias("residual")
    )


def center_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre the training ratings by user to remove user bias."""
    return _residuals(read_table(spark, data_dir, "train_ratings"), "user_id")


CENTER_BY_USER_SQL = f"""
    SELECT user_id, item_id, rating, round(x, 9) AS residual FROM {sql.centered(sql.TRAINING, "user_id")}"""


def center_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre the event log's current ratings by item to remove item bias."""
    return _residuals(
        current_ratings(read_table(spark, data_dir, "rating_events")), "item_id"
    )


CENTER_BY_ITEM_SQL = f"""
    SELECT user_id, item_id, rating, round(x, 9) AS residual FROM {sql.centered(sql.CURRENT_RATINGS, "item_id")}"""


def rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics and the expected number of co-rating pairs for each rating table."""
    reports = {
        table: audits.audit_ratings(read_table(spark, data_dir, table), keys)
        for table, keys in AUDITED_TABLES.items()
    }
    return labeled_union("table_name", reports)


RATING_AUDIT_SQL = " UNION ALL ".join(f"""(
        WITH good AS {sql.usable(table, row_key, col_key)},
             cells AS (SELECT count(*) AS n, count(DISTINCT rating) AS kinds FROM good GROUP BY user_id, item_id),
             groups AS (SELECT count(*) AS n FROM good GROUP BY item_id)
        SELECT '{table}' AS table_name, count(*) AS total_rows,
               count(*) FILTER ({row_key} IS NULL OR {col_key} IS NULL) AS missing_id,
               total_rows - missing_id - (SELECT count(*) FROM good) AS bad_rating,
               (SELECT count(*) FROM good WHERE rating NOT BETWEEN 1 AND 5) AS off_scale,
               (SELECT count(*) FROM cells WHERE n > 1) AS repeated_keys,
               (SELECT count(*) FROM cells WHERE kinds > 1) AS conflicting_keys,
               (SELECT coalesce(max(n), 0) FROM groups) AS largest_group,
               (SELECT coalesce(sum(n * (n - 1)), 0)::BIGINT FROM groups) AS row_pairs
        FROM {table})""" for table, (row_key, col_key) in AUDITED_TABLES.items())


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit held-out user-item pairs for data leakage, cold starts and missing neighbour coverage."""
    return audits.audit_holdout(*read_holdout_split(spark, data_dir))


HOLDOUT_AUDIT_SQL = f"""
    WITH rated AS (SELECT DISTINCT user_id, item_id FROM {sql.TRAINING}),
         asked AS (SELECT user_id, item_id, count(*) AS cases FROM {sql.TEST_RATINGS} GROUP BY ALL),
         peers AS (SELECT DISTINCT a.user_id, b.user_id AS peer FROM rated a JOIN rated b USING (item_id)),
         covered AS (
             SELECT DISTINCT c.user_id, c.item_id FROM asked c JOIN rated r ON r.item_id = c.item_id
             JOIN peers p ON p.user_id = c.user_id AND p.peer = r.user_id)
    SELECT c.*,
           CASE WHEN r.user_id IS NOT NULL THEN 'leaked'
                WHEN c.user_id NOT IN (SELECT user_id FROM rated)
                     AND c.item_id NOT IN (SELECT item_id FROM rated) THEN 'unseen_both'
                WHEN c.user_id NOT IN (SELECT user_id FROM rated) THEN 'unseen_user'
                WHEN c.item_id NOT IN (SELECT item_id FROM rated) THEN 'unseen_item'
                WHEN v.user_id IS NULL THEN 'no_neighbor' ELSE 'covered' END AS status
    FROM asked c
    LEFT JOIN rated r ON r.user_id = c.user_id AND r.item_id = c.item_id
    LEFT JOIN covered v ON v.user_id = c.user_id AND v.item_id = c.item_id"""
