"""Flat views of the star: one row per game, each game's price periods, and groups of companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.config import Config
from playtide.operators.frames import union_with_label
from playtide.operators.graph import connected_components
from playtide.operators.joins import lookup_join
from playtide.operators.ranking import number_rows, deduplicate_by_key
from playtide.operators.runs import StateRuns
from playtide.plans.catalog import Catalog, build_catalog, game_facts, read_catalog
from playtide.schemas import DATES, DEVELOPERS, PUBLISHERS
from playtide.session import materialize
from playtide.sinks.tables import replace_table
from playtide.sources.tables import read_tables
from playtide.warehouse.star import join_dimensions

GAME_CATALOG = "game_catalog"


def game_catalog(
    catalog: Catalog, dates: DataFrame, developers: DataFrame, publishers: DataFrame
) -> DataFrame:
    """One lookup row per catalogued appid, from its newest fact that has a genre."""
    entries = build_catalog(*catalog)
    newest = [
        F.max_by(name, "fact_id").alias(name)
        for name in entries.columns
        if name != "appid"
    ]
    games = entries.groupBy("appid").agg(*newest, F.count("*").alias("n_facts"))
    return join_dimensions(
        games, {DATES: dates, DEVELOPERS: developers, PUBLISHERS: publishers}
    ).select(
        "appid",
        "fact_id",
        "nombre_juego",
        "genero",
        "price",
        "metacritic_score",
        "pct_pos_total",
        "decada",
        F.col("nombre_desarrollador").alias("desarrollador"),
        F.col("nombre_publisher").alias("publisher"),
        "n_facts",
    )


def refresh_game_catalog(spark: SparkSession, config: Config) -> DataFrame:
    """Replace the stored lookup table and return it."""
    others = read_tables(spark, config.warehouse, DATES, DEVELOPERS, PUBLISHERS)
    flattened = game_catalog(read_catalog(spark, config.warehouse), *others)
    return replace_table(flattened, f"{config.output}/{GAME_CATALOG}")


def build_price_history(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Each appid's periods of one price, where null is a price like any other.

    Only a load's highest fact counts, and the periods are found in time slices, so no task needs a whole game.
    """
    prices = game_facts(games, facts).select("appid", "load_ts", "fact_id", "price")
    loads = deduplicate_by_key(prices, ["appid", "load_ts"], "fact_id")
    periods = number_rows(
        StateRuns(["appid"], "price").find(loads, "load_ts"),
        ["start_ts"],
        "version",
        groups=["appid"],
    )
    return periods.select(
        "appid",
        F.col("version").cast("int"),
        "price",
        F.col("start_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.isnull("next_ts").alias("is_current"),
        F.col("n_readings").alias("n_loads"),
    )


def find_studio_groups(
    facts: DataFrame, developers: DataFrame, publishers: DataFrame
) -> DataFrame:
    """The groups of developers and publishers that chains of shared games connect, one row per company."""
    links = materialize(
        facts.groupBy("desarrollador_key", "publisher_key")
        .agg(F.count("*").alias("n_facts"))
        .join(developers, "desarrollador_key", "left_semi")
        .join(publishers, "publisher_key", "left_semi")
    )
    # A publisher stands in the graph as its lowest developer, which leaves developers as the only nodes.
    anchors = links.groupBy("publisher_key").agg(
        F.min("desarrollador_key").alias("node"), F.sum("n_facts").alias("n_facts")
    )
    edges = lookup_join(links.drop("n_facts"), anchors, ["publisher_key"], "inner")
    components = materialize(connected_components(edges, "desarrollador_key", "node"))
    companies = union_with_label(
        {
            "desarrollador": components.withColumnRenamed("node", "company_key"),
            "publisher": lookup_join(anchors, components, ["node"]).withColumnRenamed(
                "publisher_key", "company_key"
            ),
        },
        label="kind",
    )
    is_developer = F.col("kind") == "desarrollador"
    groups = companies.groupBy("component").agg(
        F.min(F.when(is_developer, F.col("company_key"))).alias("group_key"),
        F.count_if(is_developer).alias("n_developers"),
        F.count_if(~is_developer).alias("n_publishers"),
        F.sum("n_facts").alias("n_facts"),
    )
    return lookup_join(
        companies.select("kind", "company_key", "component"), groups, ["component"]
    ).drop("component")
