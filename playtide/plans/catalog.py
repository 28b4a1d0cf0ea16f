"""Game catalog used to enrich events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.operators.frames import project_fields
from playtide.operators.joins import join_dimension
from playtide.operators.ranking import deduplicate_by_key
from playtide.schemas import FACTS, GAMES, GENRES
from playtide.sources.tables import Source, read_table, read_tables


def game_facts(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Join facts to games with a non-null appid. An appid may have several surrogate keys."""
    return join_dimension(facts, games.filter(F.isnotnull("appid")), "juego_key")


def build_catalog(games: DataFrame, facts: DataFrame, genres: DataFrame) -> DataFrame:
    """Return facts that match both a game and a genre, enriched with `appid`, `nombre_juego` and `genero`."""
    joined_df = join_dimension(game_facts(games, facts), genres, "genero_key")
    return project_fields(
        joined_df, rename={"name": "nombre_juego", "nombre_genero": "genero"}
    )


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact for each game key."""
    return deduplicate_by_key(
        facts.filter(F.isnotnull("juego_key")), ["juego_key"], "fact_id"
    )


class Catalog(NamedTuple):
    """The three warehouse tables that describe a game."""

    games: DataFrame
    facts: DataFrame
    genres: DataFrame

    def current(self, *attributes: str) -> DataFrame:
        """Return the row with the highest `fact_id` per appid. Games without a fact or a genre are excluded."""
        return deduplicate_by_key(build_catalog(*self), ["appid"], "fact_id").select(
            "appid", *attributes
        )


def read_catalog(
    spark: SparkSession, warehouse: Source, fact_columns: Sequence[str] | None = None
) -> Catalog:
    games, genres = read_tables(spark, warehouse, GAMES, GENRES)
    return Catalog(games, read_table(spark, warehouse, FACTS, fact_columns), genres)
