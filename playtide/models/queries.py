"""Entry points that run each model on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.time import DAY
from playtide.models import catalog, degradation, forecast, servers
from playtide.period import FIRST_DAY, TODAY, TRAINING_END
from playtide.schemas import FACTS, GAME_EVENTS, SENSOR_READINGS, TRIAL_READINGS
from playtide.session import scratch_folder
from playtide.sources.events import read_feed
from playtide.sources.tables import read_table


def predict_server_degradation(
    spark: SparkSession, data_dir: str, split_ts: datetime = TRAINING_END
) -> DataFrame:
    """Train and save the degradation model on readings before `split_ts`, then score the remaining cases."""
    readings = read_table(spark, data_dir, SENSOR_READINGS)
    model_path = f"{scratch_folder(spark)}/degradation.json"
    degradation.train(readings, split_ts, model_path)
    test_cases = degradation.labelled_cases(
        readings.filter(F.col("event_ts") >= split_ts)
    )
    return degradation.score(test_cases, model_path).select(
        "servidor_id", "event_ts", "degrades", "risk"
    )


def forecast_game_activity(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    day: date = TODAY - DAY,
) -> DataFrame:
    """Return forecast and actual hourly event counts per game for `day` (default: the last complete day)."""
    return forecast.forecast_activity(
        read_feed(spark, data_dir, GAME_EVENTS), first_day, day
    )


def estimate_critic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a critic score for every game, including unrated ones."""
    return catalog.estimate_critic_scores(read_table(spark, data_dir, FACTS))


def segment_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog into eight segments by price, reception, playtime and reach."""
    return catalog.segment_games(read_table(spark, data_dir, FACTS))


def fit_server_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on CPU load for each server."""
    return servers.fit_latency(read_table(spark, data_dir, SENSOR_READINGS))


def detect_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each deduplicated sensor reading against its server's baseline and flag anomalies."""
    return servers.detect_anomalies(read_table(spark, data_dir, SENSOR_READINGS))


def detect_trial_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in load trial readings, where a fault makes one measure diverge from the others."""
    return servers.detect_anomalies(read_table(spark, data_dir, TRIAL_READINGS))
