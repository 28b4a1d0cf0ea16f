"""Predefined audience queries over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtide.audience import communities, journeys, reach
from playtide.period import TRAINING_END
from playtide.plans.catalog import read_catalog
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS
from playtide.session import scratch_folder
from playtide.sources.events import read_feed


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers of each game who go on to download, play and review it."""
    return journeys.purchase_funnel(read_feed(spark, data_dir, GAME_EVENTS))


def forum_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for daily cohorts of forum users."""
    return journeys.cohort_retention(read_feed(spark, data_dir, FORUM_EVENTS))


def game_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by PageRank over forum users' game-to-game transitions."""
    return journeys.attention_rank(read_feed(spark, data_dir, FORUM_EVENTS))


def approx_rolling_forum_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct users per game from sketches written to a scratch directory."""
    sketches = reach.store_user_sketches(
        read_feed(spark, data_dir, FORUM_EVENTS), scratch_folder(spark)
    )
    return reach.estimate_rolling_users(sketches.read())


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of forum users shared by each pair of genres."""
    return reach.estimate_genre_overlap(
        read_feed(spark, data_dir, FORUM_EVENTS), read_catalog(spark, data_dir)
    )


def game_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games by shared forum users and report the main genre of each game and its community."""
    return communities.detect_game_communities(
        read_feed(spark, data_dir, FORUM_EVENTS), read_catalog(spark, data_dir)
    )


def recommend_games(
    spark: SparkSession, data_dir: str, before: datetime = TRAINING_END
) -> DataFrame:
    """Recommend ten new games to each forum user based on interactions up to `before`."""
    return communities.recommend_games(read_feed(spark, data_dir, FORUM_EVENTS), before)
