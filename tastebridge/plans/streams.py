"""Backfill queries. Each replays stored tables through a streaming job and returns the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebridge.models.neighborhood import Neighborhood, NeighborhoodModel
from tastebridge.plans import sql
from tastebridge.plans.cross_domain import MERGE_TARGET_PROFILE_SQL, best_target_match
from tastebridge.plans.inputs import read_domains
from tastebridge.sources.dataset import read_table
from tastebridge.sources.replay import replay_events, replay_lines, replay_table
from tastebridge.sources.scratch import create_scratch_folder
from tastebridge.sources.tables import StoredTable
from tastebridge.streaming.files import ingest_lines
from tastebridge.streaming.monitoring import log_predictions, report_daily_errors
from tastebridge.streaming.ratings import (
    maintain_current_ratings,
    maintain_item_means,
    maintain_item_similarities,
    maintain_user_means,
)
from tastebridge.streaming.transfer import maintain_target_profile
from tastebridge.streaming.trending import maintain_trending_items


def _create_job_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the training lines as a text file stream and return the mean rating per user."""
    lines = replay_lines(
        read_table(spark, data_dir, "rating_lines").filter("folder = 'train'"),
        ["line_id"],
    )
    return (
        ingest_lines(lines, _create_job_folder(spark))
        .finish()
        .select("user_id", "n", "mean")
    )


STREAM_RATING_FILES_SQL = (
    f"SELECT * FROM {sql.means(sql.valid_lines('train'), 'user_id')}"
)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rating for each user-item pair, with the event that set it."""
    return maintain_current_ratings(
        replay_events(spark, data_dir), _create_job_folder(spark)
    ).finish()


STREAM_CURRENT_RATINGS_SQL = (
    f"SELECT user_id, item_id, rating, event_id, event_time FROM {sql.CURRENT_RATINGS}"
)


def stream_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of current ratings per item."""
    return (
        maintain_item_means(replay_events(spark, data_dir), _create_job_folder(spark))
        .finish()
        .drop("total")
    )


STREAM_ITEM_MEANS_SQL = f"SELECT * FROM {sql.means(sql.CURRENT_RATINGS, 'item_id')}"


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of current ratings per user."""
    return (
        maintain_user_means(replay_events(spark, data_dir), _create_job_folder(spark))
        .finish()
        .drop("total")
    )


STREAM_USER_MEANS_SQL = f"SELECT * FROM {sql.means(sql.CURRENT_RATINGS, 'user_id')}"


def stream_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of each item pair, using the current ratings of users who rated both."""
    pairs = maintain_item_similarities(
        replay_events(spark, data_dir), _create_job_folder(spark)
    ).finish()
    return pairs.select("src", "dst", "overlap", "sim").filter("sim IS NOT NULL")


STREAM_ITEM_SIMILARITY_SQL = f"""
    SELECT src, dst, overlap, sim FROM {sql.graph(sql.centered(sql.swapped(sql.CURRENT_RATINGS), None))}
    WHERE src < dst"""


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming rating with its prediction from a pretrained item-based Pearson model."""
    folder = _create_job_folder(spark)
    Neighborhood(item_based=True).fit(
        read_table(spark, data_dir, "train_ratings")
    ).save(f"{folder}/model")
    model = NeighborhoodModel.load(spark, f"{folder}/model")
    return log_predictions(replay_events(spark, data_dir), model, folder).finish()


STREAM_PREDICTIONS_SQL = f"""
    SELECT event_id, user_id, item_id, prediction, actual, fallback
    FROM {sql.item_based_predictions(sql.TRAINING, sql.usable(sql.DISTINCT_EVENTS))}"""


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily coverage and MAE of the user and item training means on incoming ratings."""
    training = read_table(spark, data_dir, "train_ratings")
    report = report_daily_errors(
        replay_events(spark, data_dir), training, _create_job_folder(spark)
    ).finish()
    return report.select(
        "event_day", "cases", "user_cases", "user_mae", "item_cases", "item_mae"
    )


STREAM_DAILY_ERROR_SQL = f"""
    SELECT {sql.EVENT_DAY} AS event_day, count(*) AS cases,
           count(u.mean) AS user_cases, avg(abs(u.mean - rating)) AS user_mae,
           count(i.mean) AS item_cases, avg(abs(i.mean - rating)) AS item_mae
    FROM {sql.usable(sql.DISTINCT_EVENTS)}
    LEFT JOIN {sql.means(sql.TRAINING, "user_id")} u USING (user_id)
    LEFT JOIN {sql.means(sql.TRAINING, "item_id")} i USING (item_id)
    GROUP BY event_day"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated items in each seven-day sliding window."""
    return maintain_trending_items(
        replay_events(spark, data_dir), _create_job_folder(spark), days=7, n=10
    ).finish()


STREAM_TRENDING_ITEMS_SQL = f"""
    WITH counts AS (
        SELECT {sql.EVENT_DAY} - age::INTEGER AS window_start, item_id, count(*) AS n, avg(rating) AS mean
        FROM {sql.DISTINCT_EVENTS}, range(7) AS ages(age)
        WHERE item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL)
    SELECT * FROM {sql.top("counts", "window_start", "n DESC, item_id", 10)}"""


def stream_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched target matrix from the source and target domain streams, using precomputed matches."""
    folder = _create_job_folder(spark)
    matches = StoredTable(spark, f"{folder}/matches").replace(
        best_target_match(spark, data_dir)
    )
    source, target = (
        replay_table(df, df.columns) for df in read_domains(spark, data_dir)
    )
    return maintain_target_profile(source, target, matches, folder).finish()


STREAM_TARGET_PROFILE_SQL = MERGE_TARGET_PROFILE_SQL
