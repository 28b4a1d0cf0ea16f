"""Validate sketches against exact counts, and models against held-out data or brute-force results."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtide.audience import communities, reach
from playtide.dashboard.visitors import unique_visitors
from playtide.functions.time import SECOND
from playtide.models import catalog, degradation, forecast
from playtide.models import queries as models
from playtide.models.linear import fit_linear
from playtide.models.servers import MEASURES, detect_anomalies
from playtide.period import TRAINING_END
from playtide.plans.catalog import read_catalog
from playtide.schemas import FACTS, GAME_EVENTS, SENSOR_READINGS, TABLES
from playtide.sources.events import read_feed
from playtide.sources.tables import read_table
from tests.comparing import assert_same_rows, to_arrow, rows, values
from tests.tables import utc_ts, server_reading, seed_warehouse


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir) -> str:
    return sample_dir if request.param == "sample" else awkward_dir


def to_pandas(result) -> pd.DataFrame:
    return to_arrow(result).to_pandas()


def assert_estimates(
    actual: list[tuple], expected: list[tuple], n_approx_cols: int
) -> None:
    """Assert that the last `n_approx_cols` columns match within 3% or 1, and all other columns match exactly."""
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:-n_approx_cols] == expected_row[:-n_approx_cols]
        assert row[-n_approx_cols:] == pytest.approx(
            expected_row[-n_approx_cols:], rel=0.03, abs=1
        )


def test_sketches_are_compact_and_accurate_at_high_cardinality(spark, config):
    seed_warehouse(config.warehouse)
    action_df, rpg_df = (
        spark.range(start, start + 400_000).toDF("usuario_id") for start in (0, 200_000)
    )
    visits_df = action_df.withColumn("appid", F.lit(730)).union(
        rpg_df.withColumn("appid", F.lit(1091500))
    )
    cast_exprs = {
        "appid": F.col("appid").cast("bigint"),
        "ip_origen": F.col("usuario_id").cast("string"),
    }
    visits_df = visits_df.withColumns(cast_exprs).withColumn(
        "day", F.lit(date(2026, 9, 1))
    )
    overlap = rows(
        reach.estimate_genre_overlap(visits_df, read_catalog(spark, config.warehouse))
    )
    assert_estimates(overlap, [("Action", "RPG", 600_000, 200_000)], 2)
    daily_totals = rows(
        unique_visitors(visits_df).where("level = 'day'"),
        "n_events",
        "approx_addresses",
    )
    assert_estimates(daily_totals, [(800_000, 600_000)], 1)
    assert (
        max(
            values(
                reach.store_user_sketches(visits_df, config.output)
                .read()
                .select(F.length("users"))
            )
        )
        < 17_000
    )


def test_recommendations_match_brute_force_scoring(frame):
    rng = random.Random(1)
    interactions = {
        (user, int(40 * rng.random() ** 2)) for user in range(60) for _ in range(3)
    } | {(98, 77)}
    games = {appid for _, appid in interactions}
    interactions |= {(99, appid) for appid in games if 2 < appid < 77}
    schema = (
        "usuario_id bigint, appid bigint, tipo_interaccion string, event_ts timestamp"
    )
    ignored = [
        (1, 50, "reporte", utc_ts("01:00")),
        (1, 51, None, utc_ts("12:00")),
        (None, 52, None, utc_ts("01:00")),
    ]
    events_df = frame(
        schema, [(*pair, None, utc_ts("01:00")) for pair in interactions] * 2 + ignored
    )
    interactions_df = frame("usuario_id bigint, appid bigint", interactions)
    members_df = communities.seeded_communities(
        interactions_df, "usuario_id", "appid", 4
    ).members
    community_by_user = dict(rows(members_df, "usuario_id", "community"))

    def score(user: int, appid: int) -> float:
        labels = [
            community_by_user[player] for player, game in interactions if game == appid
        ]
        return (
            0
            if community_by_user[user] is None
            else labels.count(community_by_user[user])
        ) + len(labels) / 4

    expected = []
    for user in sorted(community_by_user):
        top_games = sorted(
            (-score(user, appid), appid)
            for appid in games
            if (user, appid) not in interactions
        )[:10]
        expected += [
            (user, rank, appid, -neg_score)
            for rank, (neg_score, appid) in enumerate(top_games, 1)
        ]
    assert (
        rows(communities.recommend_games(events_df, utc_ts("12:00"), k=4)) == expected
    )


def test_recommends_lower_ranked_games_when_top_games_are_already_seen(frame):
    pairs = [(user, appid) for user in (1, 2) for appid in range(500)] + [
        (3, appid) for appid in range(500, 520)
    ]
    schema = (
        "usuario_id bigint, appid bigint, tipo_interaccion string, event_ts timestamp"
    )
    result_df = communities.recommend_games(
        frame(schema, [(*pair, None, utc_ts("01:00")) for pair in pairs]),
        utc_ts("12:00"),
    )
    expected = [
        (user, i + 1, first_appid + i)
        for user, first_appid in ((1, 500), (2, 500), (3, 0))
        for i in range(10)
    ]
    assert rows(result_df, "usuario_id", "place", "appid") == expected


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def test_saved_model_ignores_readings_after_training_cutoff(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, SENSOR_READINGS)
    degradation.train(readings_df, TRAINING_END, f"{tmp_path}/all.json")
    degradation.train(
        readings_df.where(F.col("event_ts") < TRAINING_END),
        TRAINING_END,
        f"{tmp_path}/early.json",
    )
    scores = (
        degradation.score(readings_df, f"{tmp_path}/{name}.json").drop("uso_cpu_pct")
        for name in ("all", "early")
    )
    assert_same_rows(*scores)


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [(1.0, True)],
        [(1.0, False), (2.0, False)],
        [(None, True), (None, False)],
        [(1.0, False), (2.0, True)],
    ],
    ids=["none", "one", "one class", "no feature", "separable"],
)
def test_degenerate_training_data_yields_valid_probabilities(frame, examples):
    features = {"x": F.col("x"), "twice": F.col("x") * 2}
    model = fit_linear(
        frame("x double, y boolean", examples), features, F.col("y"), logistic=True
    )
    probabilities = values(
        frame("x double", [(None,), (1.0,), (-1e9,)]).select(model.predict(features))
    )
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_forecasts_do_not_leak_target_day_data(spark, data_root):
    events_df = read_feed(spark, str(data_root / "sf0.001"), GAME_EVENTS)
    day = date(2026, 9, 9)
    inputs = (events_df, events_df.where(F.col("day") < day))
    assert_same_rows(
        *(
            forecast.forecast_activity(df, date(2026, 9, 1), day).drop("actual")
            for df in inputs
        )
    )


def test_forecasts_are_robust_to_duplicate_event_spike(spark, data_root):
    events_df = read_feed(spark, str(data_root / "sf0.01"), GAME_EVENTS).select(
        "appid", "event_ts"
    )
    duplicates_df = spark.range(20_000).select(
        F.lit(7).alias("appid"), F.lit(utc_ts("05 10:00")).alias("event_ts")
    )
    forecast_df = forecast.forecast_activity(
        events_df.union(duplicates_df), date(2026, 9, 1), date(2026, 9, 9)
    )
    totals = rows(forecast_df.groupBy(F.col("appid") == 7).sum("forecast", "actual"))
    assert totals[0][1] == pytest.approx(totals[0][2], rel=0.1) and totals[1] == (
        True,
        0,
        0,
    )


def test_critic_score_estimates_ignore_held_out_labels(spark, data_root):
    facts_df = read_table(spark, str(data_root / "sf0.001"), FACTS)
    altered_df = facts_df.withColumn(
        "metacritic_score", F.expr("if(juego_key % 5 = 0, 1, metacritic_score)")
    )
    assert_same_rows(
        *(
            catalog.estimate_critic_scores(df).drop("role", "known_score")
            for df in (facts_df, altered_df)
        )
    )


def test_detects_multivariate_outliers(frame):
    rng = random.Random(2)
    cpu_loads = [rng.uniform(20, 70) for _ in range(300)]
    inliers = [
        (round(40 * cpu + rng.uniform(-100, 100)), cpu, round(cpu + rng.uniform(0, 10)))
        for cpu in cpu_loads
    ]
    outliers = [(900, 68.0, 70)] * 3
    out_of_range = [(900, 655.0, 70)]
    readings = [
        server_reading(
            "a",
            "00:00",
            event_ts=utc_ts("00:00") + i * SECOND,
            **dict(zip(MEASURES, measures, strict=True)),
        )
        for i, measures in enumerate(inliers + outliers + out_of_range)
    ]
    new_server_reading = readings[0] | {"servidor_id": "b"}
    result_df = detect_anomalies(
        frame(TABLES[SENSOR_READINGS], [*readings, readings[0], new_server_reading])
    )
    *scored, partly_valid, pooled = rows(
        result_df,
        "servidor_id",
        "event_ts",
        "score",
        "anomalous",
        "n_measures",
        "pooled",
    )
    assert [row[3] for row in scored] == [False] * 300 + [True] * 3
    assert partly_valid[3:] == (True, 2, False) and pooled[3:] == (False, 3, True)
    centered = np.array(inliers + outliers) - np.mean(inliers, axis=0)
    precision = np.linalg.inv(np.cov(inliers, rowvar=False, ddof=0) + np.eye(3))
    assert [row[2] for row in scored] == pytest.approx(
        ((centered @ precision) * centered).sum(axis=1)
    )


def test_classifies_every_reading_and_detects_injected_faults(spark, sample_dir):
    readings_df = read_table(spark, sample_dir, SENSOR_READINGS).distinct()
    # Inject synthetic faults: active players on a server in maintenance, and excessive latency on an online server.
    is_sampled = F.pmod(F.xxhash64("servidor_id", "event_ts"), F.lit(50)) == 0
    maintenance, online = (
        is_sampled & F.col("estado_servidor").eqNullSafe(state)
        for state in ("mantenimiento", "online")
    )
    fault_exprs = {
        "jugadores_activos": F.when(maintenance, 250).otherwise(
            F.col("jugadores_activos")
        ),
        "latencia_ms": F.when(online, 250).otherwise(F.col("latencia_ms")),
        "planted": maintenance | online,
    }
    faulty_df = readings_df.withColumns(fault_exprs)
    join_keys = ["servidor_id", "event_ts"]
    scored = to_pandas(
        detect_anomalies(faulty_df)
        .join(faulty_df.select(*join_keys, "planted"), join_keys)
        .select("anomalous", "planted")
    )
    assert len(scored) == readings_df.count() and scored.anomalous.notna().all()
    assert (
        scored.anomalous[scored.planted].mean() > 0.9
        and scored.planted[scored.anomalous].mean() > 0.9
    )


def test_detects_load_trial_faults(spark, sample_dir):
    scored = to_pandas(models.detect_trial_faults(spark, sample_dir))
    is_busy = (scored.jugadores_activos > 0) | (scored.uso_cpu_pct > 10)
    assert scored.anomalous[is_busy & (scored.state == "mantenimiento")].mean() > 0.95
    assert 0.015 < scored.anomalous.mean() < 0.03
