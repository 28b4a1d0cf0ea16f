"""KPI breakdowns by company, by tag and by genre and decade, plus daily historical snapshots."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtide.config import Config
from playtide.functions.time import DAY, midnight, utc_day
from playtide.kpi.summary import SUMMARY_CONSTRAINTS, Dimension, kpi_summary
from playtide.operators.joins import join_dimension, join_null_safe
from playtide.operators.quantiles import exact_median
from playtide.plans.catalog import game_facts
from playtide.plans.measures import fact_sums, kpi_measures
from playtide.schemas import FACTS, GENRES
from playtide.sinks.tables import Table
from playtide.sources.tables import read_tables
from playtide.warehouse.delivery import get_latest_metadata

HISTORY = "kpi_history"
HISTORY_SCHEMA = (
    "fecha_calculo date, categoria string, total_juegos bigint, precio_promedio decimal(10,2), "
    "pct_pos_promedio decimal(12,2), avg_playtime_promedio int, total_change bigint, precio_change decimal(11,2)"
)

# Grouping columns for each subtotal level.
GROUPING_SETS = {
    "both": ("genero", "decada"),
    "genero": ("genero",),
    "decada": ("decada",),
    "total": (),
}


def kpi_with_violations(
    facts: DataFrame, dimensions: Mapping[str, Dimension], run_date: date
) -> DataFrame:
    """Dry-run a summary load, returning every row with its constraint `violation`, if any."""
    summary = kpi_summary(facts, dimensions, run_date)
    return summary.withColumn("violation", SUMMARY_CONSTRAINTS.row_violation()).drop(
        "fecha_calculo"
    )


def kpi_by_tag(metadata: DataFrame, games: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the KPI measures and game count per tag. Each fact counts once for each of its game's tags."""
    tagged_sums = fact_sums(game_facts(games, facts), "appid").join(
        get_latest_metadata(metadata), "appid"
    )
    return (
        tagged_sums.withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(*kpi_measures(), F.count("*").alias("n_games"))
    )


def kpi_subtotals(facts: DataFrame, genres: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute KPIs, distinct game count and exact median price by genre and decade, with subtotals and a grand total."""
    joined_df = join_dimension(
        join_dimension(facts, genres, "genero_key"), dates, "fecha_key"
    )
    joined_df = joined_df.withColumnRenamed("nombre_genero", "genero")
    group_cols = ["level", *GROUPING_SETS["both"]]
    totals = (
        _expand_grouping_sets(fact_sums(joined_df, "genero", "decada", "juego_key"))
        .groupBy(*group_cols)
        .agg(*kpi_measures(), F.count_distinct("juego_key").alias("n_games"))
    )
    price_counts = (
        joined_df.filter(F.isnotnull("price"))
        .groupBy("genero", "decada", "price")
        .count()
    )
    medians = exact_median(_expand_grouping_sets(price_counts), group_cols, "price")
    median_price = F.col("median").cast("decimal(11,3)").alias("median_price")
    return join_null_safe(totals, medians, group_cols, "left").select(
        *totals.columns, median_price
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping set, setting the grouping columns outside that set to null."""
    expanded_df = df.withColumn("level", F.explode(F.lit(list(GROUPING_SETS))))
    for attribute in GROUPING_SETS["both"]:
        levels = [
            level
            for level, attributes in GROUPING_SETS.items()
            if attribute in attributes
        ]
        expanded_df = expanded_df.withColumn(
            attribute, F.when(F.col("level").isin(levels), F.col(attribute))
        )
    return expanded_df


def kpi_history(
    facts: DataFrame, genres: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute genre KPIs from the facts loaded as of each date, with day-over-day changes.

    The facts are scanned once: each load date's sums are carried forward to all later dates.
    """
    loaded_facts = facts.filter(F.col("load_ts") < midnight(end_date) + DAY)
    sums = fact_sums(
        loaded_facts,
        "genero_key",
        F.greatest(utc_day("load_ts"), F.lit(start_date)).alias("counts_from"),
    )
    daily_kpis = (
        join_dimension(sums, genres.filter(F.isnotnull("nombre_genero")), "genero_key")
        .withColumn(
            "fecha_calculo", F.explode(F.sequence("counts_from", F.lit(end_date)))
        )
        .groupBy("fecha_calculo", F.col("nombre_genero").alias("categoria"))
        .agg(*kpi_measures())
    )
    window = Window.partitionBy("categoria").orderBy("fecha_calculo")
    change_cols = {"total_change": "total_juegos", "precio_change": "precio_promedio"}
    return daily_kpis.withColumns(
        {
            name: F.col(kpi) - F.lag(kpi).over(window)
            for name, kpi in change_cols.items()
        }
    )


def backfill_history(
    spark: SparkSession, config: Config, start_date: date, end_date: date
) -> Table:
    """Backfill `kpi_history`, overwriting only the partitions from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the first date {start_date} is after the last, {end_date}")
    table = Table(spark, f"{config.output}/{HISTORY}", HISTORY_SCHEMA, "fecha_calculo")
    dates = [start_date + n * DAY for n in range((end_date - start_date).days + 1)]
    history = kpi_history(
        *read_tables(spark, config.warehouse, FACTS, GENRES), start_date, end_date
    )
    table.overwrite(history.hint("rebalance", "fecha_calculo"), dates)
    return table
