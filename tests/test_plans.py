"""Tests for the physical plan properties that queries need to scale to large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.activity import merge
from playtide.audience.communities import recommend_games
from playtide.operators import communities
from playtide.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    salt_hot_keys,
)
from playtide.plans.catalog import read_catalog
from playtide.schemas import GAME_EVENTS
from playtide.session import stored
from playtide.sources.tables import read_incremental
from tests.comparing import assert_same_rows, final_plan, rows
from tests.tables import utc_ts

# Table scans allowed in each query's final plan. Any further reads must reuse a shuffle exchange.
EXPECTED_SCANS = {
    "kpi_by_genre": 2,
    "check_star_integrity": 6,
    "cursor_missed_rows": 1,
    "approx_top_games": 2,
    # Games are scanned with the name column for the top-ranked rows, and without it for the totals.
    "top_games_per_genre": 6,
    "trending_games": 2,
    "game_daily_profile": 7,
    "arrival_lag_percentiles": 3,
    "freshness_check_history": 4,
    "feed_field_profile": 3,
    "approx_unique_visitors": 1,
    "activity_by_country": 1,
    "server_state_episodes": 1,
    "rolling_cpu_gauge": 1,
    "logs_with_sensor_state": 1,
    "purchase_funnel": 4,
}


@pytest.fixture
def large_tables(settings):
    """Simulate large tables by disabling automatic broadcast joins and partitioning the test data as on a cluster."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def test_cursor_predicate_is_pushed_down_to_parquet_scan(spark, data_root):
    increment = read_incremental(
        spark, str(data_root / "sf0.001"), GAME_EVENTS, "id", last=100
    )
    assert "GreaterThan(id,100)" in final_plan(increment.rows)


def test_broadcast_if_small_respects_row_limit(spark):
    events = spark.range(10**9)
    for size, expected in ((10, True), (MAX_BROADCAST_ROWS + 1, False)):
        joined = events.join(broadcast_if_small(spark.range(size)), "id")
        assert (
            "broadcast" in joined._jdf.queryExecution().optimizedPlan().toString()
        ) == expected


def test_salted_lookup_join_distributes_hot_key_without_aqe(
    spark, large_tables, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    events = spark.range(30_000).select(
        "id", F.expr("if(id % 3 = 0, 0, nullif(id % 1000, 7))").alias("key")
    )
    totals = events.filter("key < 900").groupBy("key").count()
    salted = lookup_join(
        events, totals, ["key"], salt=salt_hot_keys(events, ["key"], by=["id"])
    )
    assert_same_rows(salted, events.join(totals, "key", "left").select(*salted.columns))
    assert (
        max(
            size
            for _, size in rows(
                salted.groupBy(F.spark_partition_id()).agg(F.count("count"))
            )
        )
        < 3000
    )


def test_skew_join_optimization_applies_to_lookup_join_but_not_plain_join(
    spark, large_tables
):
    events = spark.range(100_000).select(
        "id", F.expr("if(id % 2 = 0, 0, id % 1000)").alias("key")
    )
    totals = events.groupBy("key").count()
    assert "skew=true" in final_plan(
        lookup_join(events, totals, ["key"]).groupBy("key").sum()
    )
    assert "skew=true" not in final_plan(
        events.join(totals, "key", "left").groupBy("key").sum()
    )


def test_catalog_uses_skew_join_for_hot_game_key(spark, data_root, large_tables):
    catalog = read_catalog(spark, str(data_root / "sf0.01"))
    keys = {
        "fact_id": F.col("id"),
        "juego_key": F.expr("if(id % 2 = 0, 1, id % 1000)"),
        "genero_key": F.lit(1),
    }
    assert "skew=true" in final_plan(
        catalog._replace(facts=spark.range(100_000).withColumns(keys)).current("genero")
    )


@pytest.fixture
def visits(frame) -> DataFrame:
    schema = (
        "usuario_id bigint, appid bigint, tipo_interaccion string, event_ts timestamp"
    )
    return frame(
        schema,
        [
            (user, user % 3 * 10 + game, None, utc_ts("01:00"))
            for user in range(30)
            for game in range(2)
        ],
    )


@pytest.fixture
def turn_plans(monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame materialized between community detection iterations."""
    plans = []
    monkeypatch.setattr(
        communities, "stored", lambda df: plans.append(final_plan(df)) or stored(df)
    )
    return plans


def test_recommendations_do_not_broadcast_tables_that_scale_with_users_or_games(
    visits, turn_plans
):
    plan = final_plan(recommend_games(visits, utc_ts("12:00"), k=3))
    assert turn_plans and "Broadcast" not in "".join(turn_plans)
    broadcast_joins = re.findall("BroadcastHashJoin.*", plan)
    assert broadcast_joins and all(
        re.search(r"_part#|position#.*BuildRight", join) for join in broadcast_joins
    )


def test_community_detection_iterations_do_not_broadcast_labels(visits, turn_plans):
    actual = communities.bipartite_communities(
        visits.select("usuario_id", "appid"), "usuario_id", "appid"
    )
    assert rows(actual.items, "appid", "community") == [
        (0, 1),
        (1, 1),
        (10, 11),
        (11, 11),
        (20, 21),
        (21, 21),
    ]
    assert turn_plans and "Broadcast" not in "".join(turn_plans)
