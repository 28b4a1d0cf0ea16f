"""Individual steps of the KPI job, each run over full tables so that its output can be inspected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtide.functions import numbers
from playtide.kpi import breakdowns, summary
from playtide.operators import joins
from playtide.period import FIRST_DAY, TODAY
from playtide.schemas import DATES, FACTS, GENRES
from playtide.sources import tables


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table with its declared schema."""
    return tables.read_table(spark, data_dir, FACTS)


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to their genre names, dropping unmatched facts."""
    joined_df = joins.join_dimension(
        *tables.read_tables(spark, data_dir, FACTS, GENRES), "genero_key"
    )
    return joined_df.select("fact_id", "genero_key", "nombre_genero", "price")


def rounded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean price per publisher key, rounded to two decimal places."""
    mean_price = (
        numbers.rounded_mean("price", 2).cast("decimal(10,2)").alias("precio_promedio")
    )
    return read_table(spark, data_dir).groupBy("publisher_key").agg(mean_price)


def kpi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI measures per genre name."""
    return summary.kpi_by_genre(*tables.read_tables(spark, data_dir, FACTS, GENRES))


def kpi_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI measures per release decade."""
    return summary.kpi_by_decade(*tables.read_tables(spark, data_dir, FACTS, DATES))


def kpi_summary(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Return the summary rows the job would load for both daily breakdowns."""
    dimensions = summary.read_dimensions(spark, data_dir, summary.DAILY_BREAKDOWNS)
    return summary.kpi_summary(read_table(spark, data_dir), dimensions, run_date)


def enforce_constraints(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Return the categories in all four breakdowns that violate the summary table's constraints, with the reason."""
    dimensions = summary.read_dimensions(spark, data_dir, list(summary.BREAKDOWNS))
    summary_df = summary.kpi_summary(read_table(spark, data_dir), dimensions, run_date)
    return summary.SUMMARY_CONSTRAINTS.violations(summary_df)


def rows_for_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    run_date: date = TODAY,
) -> DataFrame:
    """Return the genre KPI history rows for `run_date`."""
    history = breakdowns.kpi_history(
        *tables.read_tables(spark, data_dir, FACTS, GENRES), start_date, run_date
    )
    return summary.rows_for_date(history, run_date).drop(
        "total_change", "precio_change"
    )


def kpi_run_summary(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Count the summary rows per dimension for `run_date`."""
    return summary.kpi_run_summary(kpi_summary(spark, data_dir, run_date), run_date)


def count_for_date(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Count the summary rows for `run_date`."""
    return summary.count_for_date(kpi_summary(spark, data_dir, run_date), run_date)
