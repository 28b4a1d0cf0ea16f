"""Predefined warehouse queries over a directory of tables. Queries that write use a scratch directory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.config import scratch_config
from playtide.period import NOW
from playtide.plans.catalog import read_catalog
from playtide.schemas import (
    DELIVERY_ROWS,
    DEVELOPERS,
    DIMENSION_KEYS,
    FACTS,
    GAMES,
    PUBLISHERS,
)
from playtide.session import scratch_folder
from playtide.sources.tables import read_table, read_tables
from playtide.warehouse import delivery, lookups, merge, onboarding, star


def build_star_schema(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Build a star schema from the catalog delivery and return the fact table joined to its dimensions."""
    warehouse = scratch_folder(spark)
    star.build_star_schema(spark, data_dir, warehouse, as_of)
    games = star.join_dimensions(
        read_table(spark, warehouse, FACTS), star.read_dimensions(spark, warehouse)
    )
    return games.select(*_game_columns())


def _game_columns() -> list[Column | str]:
    name_columns = [
        F.col(f"nombre_{name}").alias(name)
        for name in ("genero", "desarrollador", "publisher")
    ]
    return ["appid", "name", *name_columns, "fecha", "decada", *delivery.MEASURE_TYPES]


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity between the fact table and each of the five dimensions."""
    return star.check_star_integrity(
        read_table(spark, data_dir, FACTS), star.read_dimensions(spark, data_dir)
    )


def catalog_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data quality issue in the catalog delivery."""
    return delivery.quarantine_delivery(spark, scratch_config(spark, data_dir))


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema to one row per game, then write and return the result."""
    return lookups.refresh_game_catalog(spark, scratch_config(spark, data_dir))


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's price history with validity intervals."""
    return lookups.build_price_history(*read_tables(spark, data_dir, GAMES, FACTS))


def studio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of developers and publishers linked by shared games."""
    return lookups.find_studio_groups(
        *read_tables(spark, data_dir, FACTS, DEVELOPERS, PUBLISHERS)
    )
