"""Load a delivery's new games into an existing star schema, along with their genre, date and company dimensions.

The load is append-only. All new surrogate keys are assigned in a plan that is staged and journaled first. Each table
then receives only the planned rows it lacks, so the next run can complete an interrupted load without duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.time import run_clock
from playtide.operators.frames import union_sources
from playtide.operators.joins import lookup_join
from playtide.operators.ranking import number_rows
from playtide.schemas import (
    DATES,
    DELIVERY_METADATA,
    DELIVERY_ROWS,
    DEVELOPERS,
    DIMENSION_KEYS,
    FACTS,
    GAMES,
    GENRES,
    PUBLISHERS,
    TABLES,
    column_names,
)
from playtide.session import run_concurrently, stored
from playtide.sources.tables import Source, read_table, read_tables, table_path
from playtide.warehouse.star import (
    IntegrityError,
    conform_delivery,
    count_key_usage,
    read_dimensions,
)

# Natural key column of each dimension shared between games. Lookups require an exact match.
DIMENSION_VALUE_COLUMNS = {
    GENRES: "nombre_genero",
    DEVELOPERS: "nombre_desarrollador",
    PUBLISHERS: "nombre_publisher",
    DATES: "fecha",
}


def onboard_new_games(
    spark: SparkSession, source: Source, warehouse: str, load_ts: datetime | None = None
) -> DataFrame:
    """Insert a game row and a fact for each delivered appid missing from `warehouse`, and return the new facts.

    Each dimension value resolves to its lowest existing surrogate key, or is inserted as one new row. `added_to`
    lists the dimensions in which a fact references a new row. New keys are greater than all existing primary and
    foreign key values.

    Raises:
        IntegrityError: if a new fact's foreign key does not match exactly one dimension row.
    """
    journal_dir = f"{warehouse}/onboarding.journal"
    state_path = f"{journal_dir}/state.json"
    if pending_load := storage.read_state(spark, state_path):
        _append_planned(spark, pending_load["plan"], warehouse)
    delivery_tables = read_tables(spark, source, DELIVERY_ROWS, DELIVERY_METADATA)
    plan = stored(
        _plan_new_games(
            conform_delivery(*delivery_tables, run_clock(load_ts).as_of), warehouse
        )
    )
    with storage.staging_folder(spark, journal_dir) as staging:
        plan.write.parquet(staging, mode="append")
        storage.write_state(spark, state_path, {"plan": staging})
        _append_planned(spark, staging, warehouse)
        storage.write_state(spark, state_path, {})
    return plan.select(*column_names(TABLES[FACTS]), "added_to")


def _plan_new_games(delivery: DataFrame, warehouse: str) -> DataFrame:
    """Build one denormalized row per new game, with all surrogate keys assigned."""
    spark = delivery.sparkSession
    keys = ["fact_id", *DIMENSION_KEYS.values()]
    dimensions = read_dimensions(spark, warehouse)
    warehouse_rows = union_sources(
        [read_table(spark, warehouse, FACTS), *dimensions.values()]
    )
    max_keys = warehouse_rows.agg(
        *(F.zeroifnull(F.max(key)).alias(key) for key in keys)
    ).first()
    new_games = stored(
        delivery.drop(*keys).join(
            dimensions[GAMES].select("appid").distinct(), "appid", "left_anti"
        )
    )

    def build_key_lookup(table: str) -> DataFrame:
        key = DIMENSION_KEYS[table]
        natural_key = DIMENSION_VALUE_COLUMNS[table]
        existing = dimensions[table].groupBy(natural_key).agg(F.min(key).alias(key))
        missing = (
            new_games.select(natural_key)
            .dropna()
            .distinct()
            .join(existing, natural_key, "left_anti")
        )
        added = number_rows(missing, [natural_key], key, after=max_keys[key])
        return union_sources(
            [
                existing,
                added.withColumn(f"added_{key}", F.lit(key.removesuffix("_key"))),
            ]
        )

    plan = number_rows(new_games, ["appid"], "number")
    for natural_key, key_lookup in zip(
        DIMENSION_VALUE_COLUMNS.values(),
        run_concurrently(spark, build_key_lookup, DIMENSION_VALUE_COLUMNS),
        strict=True,
    ):
        plan = lookup_join(plan, key_lookup, [natural_key])
    added_to = F.concat_ws(
        ",", *(f"added_{DIMENSION_KEYS[table]}" for table in DIMENSION_VALUE_COLUMNS)
    )
    surrogate_keys = {
        key: F.col("number") + max_keys[key] for key in ("fact_id", "juego_key")
    }
    return plan.withColumns(surrogate_keys | {"added_to": added_to})


def _append_planned(spark: SparkSession, staging: str, warehouse: str) -> None:
    plan = spark.read.parquet(staging)
    if plan.isEmpty():
        return

    def append_missing_rows(table: str) -> None:
        key, *other_columns = column_names(TABLES[table])
        planned = plan.select(key, *other_columns).filter(F.isnotnull(key)).distinct()
        missing = planned.join(read_table(spark, warehouse, table), key, "left_anti")
        missing.write.parquet(table_path(warehouse, table), mode="append")

    run_concurrently(spark, append_missing_rows, DIMENSION_KEYS)
    append_missing_rows(FACTS)
    facts = read_table(spark, warehouse, FACTS).join(plan, "fact_id", "left_semi")
    referenced_keys = count_key_usage(facts, read_dimensions(spark, warehouse)).filter(
        F.isnotnull("key") & (F.col("n_facts") > 0)
    )
    if violations := dict(
        referenced_keys.filter(F.col("n_rows") != 1)
        .groupBy("dimension")
        .count()
        .collect()
    ):
        raise IntegrityError(
            f"keys of new facts without exactly one dimension row: {violations}"
        )
