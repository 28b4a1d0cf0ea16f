"""Build a star schema from a catalog delivery and validate its referential integrity."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.numbers import sum_where
from playtide.functions.time import run_clock
from playtide.operators.frames import labels, union_with_label, union_sources
from playtide.schemas import (
    DELIVERY_METADATA,
    DELIVERY_ROWS,
    DIMENSION_KEYS,
    FACTS,
    GAMES,
    TABLES,
    column_names,
)
from playtide.session import run_concurrently, materialize
from playtide.sinks.tables import replace_table
from playtide.sources.tables import Source, read_table, read_tables, table_path
from playtide.warehouse.delivery import get_latest_metadata, get_latest_rows


class IntegrityError(RuntimeError):
    """Raised when a newly loaded star schema has an orphaned foreign key or a duplicate dimension key."""


def read_dimensions(spark: SparkSession, warehouse: Source) -> dict[str, DataFrame]:
    return {name: read_table(spark, warehouse, name) for name in DIMENSION_KEYS}


def conform_delivery(
    rows: DataFrame, metadata: DataFrame, load_ts: datetime
) -> DataFrame:
    """Return one denormalized row per delivered appid with all fact and dimension columns.

    Surrogate keys are derived from the row itself, so facts need no lookup join and keys are stable across reruns.
    """

    def hash_key(name: str) -> Column:
        return F.when(F.isnotnull(name), F.xxhash64(name))

    year = F.year("release_date")
    return (
        get_latest_rows(rows)
        .join(get_latest_metadata(metadata), "appid", "left")
        .withColumns(
            {
                "fact_id": F.col("fila"),
                "juego_key": F.col("fila"),
                "genero_key": hash_key("genero"),
                "desarrollador_key": hash_key("desarrollador"),
                "publisher_key": hash_key("publisher"),
                "fecha_key": (
                    year * 10_000
                    + F.month("release_date") * 100
                    + F.day("release_date")
                ).cast("bigint"),
                "anio": year,
                "decada": F.concat((year - year % 10).cast("string"), F.lit("s")),
                "num_reviews_total": F.lit(None).cast("int"),
                "load_ts": F.lit(load_ts),
            }
        )
        .withColumnRenamed("release_date", "fecha")
        .withColumnsRenamed(
            {
                name: f"nombre_{name}"
                for name in ("genero", "desarrollador", "publisher")
            }
        )
    )


def build_star_schema(
    spark: SparkSession, source: Source, warehouse: str, load_ts: datetime | None = None
) -> None:
    """Write the fact table and five dimensions to the `warehouse` directory, overwriting existing tables.

    Raises:
        IntegrityError: if the written tables have a duplicate dimension key or an orphaned foreign key.
    """
    rows, metadata = read_tables(spark, source, DELIVERY_ROWS, DELIVERY_METADATA)
    conformed_df = materialize(
        conform_delivery(rows, metadata, run_clock(load_ts).as_of)
    )

    def write_table(table: str) -> None:
        table_df = conformed_df.select(*column_names(TABLES[table]))
        if table not in (FACTS, GAMES):
            table_df = table_df.filter(F.isnotnull(DIMENSION_KEYS[table])).distinct()
        replace_table(table_df, table_path(warehouse, table))

    run_concurrently(spark, write_table, [FACTS, *DIMENSION_KEYS])
    usage = count_key_usage(
        read_table(spark, warehouse, FACTS), read_dimensions(spark, warehouse)
    )
    violations = dict(
        usage.filter(F.isnotnull("key") & (F.col("n_rows") != 1))
        .groupBy("dimension")
        .count()
        .collect()
    )
    if violations:
        raise IntegrityError(f"keys without exactly one dimension row: {violations}")


def count_key_usage(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count facts (`n_facts`) and dimension rows (`n_rows`) per `dimension` and `key` in one scan, without a join."""
    keys = [F.col(DIMENSION_KEYS[name]).alias(name) for name in dimensions]
    fact_keys = facts.select(*keys).unpivot([], list(dimensions), "dimension", "key")
    dim_keys = {
        name: df.select(F.col(DIMENSION_KEYS[name]).alias("key"))
        for name, df in dimensions.items()
    }
    return (
        union_sources(
            [
                fact_keys.withColumn("is_fact", F.lit(True)),
                union_with_label(dim_keys, label="dimension"),
            ]
        )
        .groupBy("dimension", "key")
        .agg(
            F.count("is_fact").alias("n_facts"),
            F.count_if(F.isnull("is_fact")).alias("n_rows"),
        )
    )


def check_star_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Report referential integrity per dimension. `ok` is true if facts exist and all match a dimension row."""
    is_orphan = F.isnotnull("key") & (F.col("n_rows") == 0)
    return (
        union_sources(
            [
                count_key_usage(facts, dimensions),
                labels(facts.sparkSession, "dimension", dimensions),
            ]
        )
        .groupBy("dimension")
        .agg(
            F.coalesce(F.sum("n_facts"), F.lit(0)).alias("n_facts"),
            sum_where(F.isnull("key"), "n_facts").alias("n_null"),
            sum_where(is_orphan, "n_facts").alias("n_orphan"),
            sum_where(F.col("n_rows") > 0, "n_facts").alias("n_matched"),
            F.count_if(is_orphan).alias("n_orphan_keys"),
            F.count_if(F.col("n_facts") == 0).alias("n_unused"),
        )
        .withColumn(
            "ok", (F.col("n_facts") > 0) & (F.col("n_matched") == F.col("n_facts"))
        )
    )


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the facts to the given dimensions; null or unmatched keys yield null attributes."""
    for name, dimension in dimensions.items():
        facts = facts.join(dimension, DIMENSION_KEYS[name], "left")
    return facts
