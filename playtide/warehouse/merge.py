"""Upsert a catalog delivery into an existing warehouse without deleting rows or changing keys."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.time import run_clock
from playtide.operators.frames import union_sources
from playtide.operators.ranking import number_rows, deduplicate_by_key
from playtide.plans.catalog import game_facts
from playtide.schemas import FACTS, GAMES, TABLES, column_names
from playtide.session import materialize
from playtide.sinks.tables import ensure_table
from playtide.sources.tables import read_table, table_path
from playtide.warehouse.delivery import MEASURE_TYPES, get_latest_rows

log = logging.getLogger(__name__)

TRACKED_COLUMNS = ("name", *MEASURE_TYPES)


class MergeResult(NamedTuple):
    """The `action` per appid, and the number of appids per action."""

    actions: DataFrame
    counts: dict[str, int]


def get_stored_state(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each appid's game row with the highest `juego_key`, joined to its latest fact across all its keys."""
    latest_games = deduplicate_by_key(
        games.filter(F.isnotnull("appid")), ["appid"], "juego_key"
    )
    latest_facts = deduplicate_by_key(
        game_facts(games.drop("name"), facts), ["appid"], "fact_id"
    )
    return latest_games.join(
        latest_facts.drop("juego_key", "fact_id", "load_ts"), "appid", "left"
    )


def plan_merge(delivery: DataFrame, games: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each appid's post-merge state, its `action`, and the `renamed` and `remeasured` change flags.

    Null, empty or unparseable incoming values fall back to the stored value.
    """
    incoming_values = F.struct(
        F.nullif("name", F.lit("")).alias("name"), *MEASURE_TYPES
    ).alias("delivered")
    joined = get_stored_state(games, facts).join(
        get_latest_rows(delivery).select("appid", incoming_values), "appid", "full"
    )
    merged_columns = {
        name: F.coalesce(F.col("delivered")[name], name) for name in TRACKED_COLUMNS
    }

    def has_changed(*names: str) -> Column:
        return F.struct(
            *[merged_columns[name].alias(name) for name in names]
        ) != F.struct(*names)

    action = (
        F.when(F.isnull("juego_key"), "inserted")
        .when(F.isnull("delivered"), "absent")
        .when(has_changed(*TRACKED_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    flags = {
        "action": action,
        "renamed": has_changed("name"),
        "remeasured": has_changed(*MEASURE_TYPES),
    }
    return joined.withColumns(merged_columns | flags).drop("delivered")


def merge_delivery(
    delivery: DataFrame, warehouse: str, load_ts: datetime | None = None
) -> MergeResult:
    """Insert new games, overwrite changed names and append a fact for new or changed measures.

    The merge is idempotent: games are written before facts and every run diffs against the stored state, so a
    rerun or restart applies only the remaining changes. A new fact inherits its other columns from the previous one.
    """
    spark = delivery.sparkSession
    game_table = ensure_table(spark, table_path(warehouse, GAMES), TABLES[GAMES])
    games = game_table.read()
    facts = read_table(spark, warehouse, FACTS)
    # Include keys used only by orphan facts: reusing one would link those facts to a new game.
    max_keys = (
        union_sources([games, facts]).agg(F.max("juego_key"), F.max("fact_id")).first()
    )
    max_game_key, max_fact_id = (value or 0 for value in max_keys)
    plan = materialize(plan_merge(delivery, games, facts))
    action_stats = (
        plan.groupBy("action")
        .agg(F.count("*").alias("n"), F.bool_or("renamed"), F.bool_or("remeasured"))
        .collect()
    )
    counts = {row.action: row.n for row in action_stats}

    new_games = number_rows(
        plan.filter(F.isnull("juego_key")), ["appid"], "juego_key", after=max_game_key
    )
    existing_games = plan.filter(F.isnotnull("juego_key"))
    if "inserted" in counts or any(renamed for _, _, renamed, _ in action_stats):
        renamed_games = existing_games.filter("renamed")
        game_table.rewrite(
            union_sources(
                [
                    games.join(renamed_games, "juego_key", "left_anti"),
                    renamed_games,
                    new_games,
                ]
            )
        )
    if any(remeasured for *_, remeasured in action_stats):
        new_facts = number_rows(
            existing_games.unionByName(new_games).filter("remeasured"),
            ["appid"],
            "fact_id",
            after=max_fact_id,
        )
        timestamped_facts = new_facts.withColumn(
            "load_ts", F.lit(run_clock(load_ts).as_of)
        )
        timestamped_facts.select(*column_names(TABLES[FACTS])).write.parquet(
            table_path(warehouse, FACTS), mode="append"
        )
    log.info("catalog merge: %s", counts)
    return MergeResult(plan.select("appid", "action"), counts)
