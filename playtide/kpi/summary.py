"""The daily KPI job: counts and means by genre and by decade, upserted into a date-partitioned summary table."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.config import Config
from playtide.operators.frames import union_with_label
from playtide.plans.measures import MEASURE_COLUMNS, fact_sums, kpi_by, kpi_measures
from playtide.schemas import (
    DATES,
    DEVELOPERS,
    DIMENSION_KEYS,
    FACTS,
    GENRES,
    KPI_SUMMARY,
    PUBLISHERS,
)
from playtide.session import materialize
from playtide.sinks.constraints import Constraints
from playtide.sinks.database import upsert_into_database
from playtide.sinks.tables import Table, ensure_table, upsert
from playtide.sources.tables import Source, read_table

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "dimension string, categoria string, total_juegos int, precio_promedio decimal(10,2), "
    "pct_pos_promedio decimal(5,2), avg_playtime_promedio int, fecha_calculo date"
)
SUMMARY_CONSTRAINTS = Constraints(
    key=("dimension", "categoria", "fecha_calculo"),
    max_len={"dimension": 20, "categoria": 150},
    types={"total_juegos": "int", "pct_pos_promedio": "decimal(5,2)"},
)

# Maps each breakdown's summary label to its dimension table and category column.
BREAKDOWNS = {
    "genero": (GENRES, "nombre_genero"),
    "decada": (DATES, "decada"),
    "desarrollador": (DEVELOPERS, "nombre_desarrollador"),
    "publisher": (PUBLISHERS, "nombre_publisher"),
}
DAILY_BREAKDOWNS = ("genero", "decada")


class Dimension(NamedTuple):
    rows: DataFrame
    key: str
    attribute: str


class KpiRun(NamedTuple):
    """Result of a KPI run: the run date's summary row count per dimension and each rejected dimension's violations."""

    rows: dict[str, int]
    rejected: dict[str, list[str]]


def read_dimensions(
    spark: SparkSession, warehouse: Source, labels: Sequence[str]
) -> dict[str, Dimension]:
    """Read each dimension's key and attribute columns. No other columns need to exist in the warehouse."""

    def read_dimension(table: str, attribute: str) -> Dimension:
        key = DIMENSION_KEYS[table]
        return Dimension(
            read_table(spark, warehouse, table, [key, attribute]), key, attribute
        )

    return {label: read_dimension(*BREAKDOWNS[label]) for label in labels}


def kpi_by_genre(facts: DataFrame, genres: DataFrame) -> DataFrame:
    return kpi_by(facts, genres, "genero_key", "nombre_genero")


def kpi_by_decade(facts: DataFrame, dates: DataFrame) -> DataFrame:
    return kpi_by(facts, dates, "fecha_key", "decada")


def kpi_summary(
    facts: DataFrame, dimensions: Mapping[str, Dimension], run_date: date
) -> DataFrame:
    """Compute all breakdowns in a single scan of the facts and label the rows with `run_date`.

    A fact with no match in one dimension still counts toward the others.
    """
    key_cols = [
        F.col(dimension.key).alias(label) for label, dimension in dimensions.items()
    ]
    unpivoted_df = facts.select(*MEASURE_COLUMNS, *key_cols).unpivot(
        MEASURE_COLUMNS, list(dimensions), "dimension", "key"
    )
    categories = {
        label: dim_df.select(
            F.col(key).alias("key"), F.col(attribute).cast("string").alias("categoria")
        )
        for label, (dim_df, key, attribute) in dimensions.items()
    }
    return (
        fact_sums(unpivoted_df, "dimension", "key")
        .join(union_with_label(categories, label="dimension"), ["dimension", "key"])
        .groupBy("dimension", "categoria")
        .agg(*kpi_measures(), F.lit(run_date).alias("fecha_calculo"))
    )


def rows_for_date(summary: DataFrame, run_date: date) -> DataFrame:
    return summary.filter(F.col("fecha_calculo") == run_date)


def kpi_run_summary(summary: DataFrame, run_date: date) -> DataFrame:
    """Count the summary rows per dimension for `run_date`."""
    return (
        rows_for_date(summary, run_date)
        .groupBy("dimension")
        .agg(F.count("*").alias("n_rows"))
    )


def count_for_date(summary: DataFrame, run_date: date) -> DataFrame:
    """Return a single row with `filas_hoy`, the summary row count for `run_date`."""
    return rows_for_date(summary, run_date).agg(F.count("*").alias("filas_hoy"))


def read_summary_table(spark: SparkSession, root: str) -> Table:
    """Return the summary table for reading. It is empty until the job has run."""
    return Table(spark, f"{root}/{KPI_SUMMARY}", SUMMARY_SCHEMA, "fecha_calculo")


def load_summary(summary: DataFrame, root: str) -> dict[str, list[str]]:
    """Upsert `kpi_summary` rows, all or nothing per dimension, and return the rejected dimensions' violations.

    Existing rows for other dates, or for categories absent from this load, are preserved.
    """
    table = ensure_table(
        summary.sparkSession, f"{root}/{KPI_SUMMARY}", SUMMARY_SCHEMA, "fecha_calculo"
    )
    materialized_df = materialize(summary)
    violations_by_dimension = SUMMARY_CONSTRAINTS.violations(materialized_df).groupBy(
        "dimension"
    )
    rejected = dict(
        violations_by_dimension.agg(F.sort_array(F.collect_set("violation"))).collect()
    )
    for dimension, violations in rejected.items():
        log.error("dimension %s was not loaded: %s", dimension, ", ".join(violations))
    valid_df = materialized_df.filter(~F.col("dimension").isin(*rejected))
    upsert(SUMMARY_CONSTRAINTS.conform(valid_df), table, SUMMARY_CONSTRAINTS.key)
    return rejected


def run_kpi_batch(
    spark: SparkSession,
    config: Config,
    run_date: date,
    breakdowns: Sequence[str] = DAILY_BREAKDOWNS,
) -> KpiRun:
    """Compute and store the KPIs for `run_date`. The job is idempotent."""
    dimensions = read_dimensions(spark, config.warehouse, breakdowns)
    join_keys = [dimension.key for dimension in dimensions.values()]
    facts = read_table(
        spark, config.warehouse, FACTS, ["juego_key", *join_keys, *MEASURE_COLUMNS]
    )
    rejected = load_summary(kpi_summary(facts, dimensions, run_date), config.output)
    stored_df = read_summary_table(spark, config.output).read([run_date])
    if config.summary_database:
        upsert_into_database(
            stored_df, config.summary_database, KPI_SUMMARY, SUMMARY_CONSTRAINTS
        )
    row_counts = dict(kpi_run_summary(stored_df, run_date).collect())
    log.info("summary rows of %s: %s", run_date, row_counts)
    return KpiRun(row_counts, rejected)
