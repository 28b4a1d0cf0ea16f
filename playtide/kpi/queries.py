"""Predefined KPI queries over a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtide.config import scratch_config
from playtide.kpi import breakdowns, summary
from playtide.period import FIRST_DAY, TODAY
from playtide.schemas import DATES, DELIVERY_METADATA, FACTS, GAMES, GENRES
from playtide.sources.tables import read_table, read_tables


def run_kpi_batch(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Run the daily KPI job against an empty summary table and return the rows for `run_date`."""
    config = scratch_config(spark, data_dir)
    summary.run_kpi_batch(spark, config, run_date)
    return summary.read_summary_table(spark, config.output).read([run_date])


def kpi_by_company(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Compute KPIs by developer and by publisher, flagging rows that violate the summary table's constraints."""
    dimensions = summary.read_dimensions(
        spark, data_dir, ["desarrollador", "publisher"]
    )
    return breakdowns.kpi_with_violations(
        read_table(spark, data_dir, FACTS), dimensions, run_date
    )


def kpi_history_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = TODAY,
) -> DataFrame:
    """Backfill and return the genre KPIs for a date range."""
    return breakdowns.backfill_history(
        spark, scratch_config(spark, data_dir), start_date, end_date
    ).read()


def kpi_genre_decade_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by genre and decade, with subtotals and a grand total."""
    return breakdowns.kpi_subtotals(*read_tables(spark, data_dir, FACTS, GENRES, DATES))


def kpi_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each tag in the catalog metadata."""
    return breakdowns.kpi_by_tag(
        *read_tables(spark, data_dir, DELIVERY_METADATA, GAMES, FACTS)
    )
