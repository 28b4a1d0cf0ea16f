"""Predict whether an online server will report a degraded state within a minute."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.time import MINUTE
from playtide.models.linear import LinearModel, fit_linear
from playtide.operators.timeline import with_rolling_aggregates
from playtide.plans.feeds import (
    DEGRADED,
    ONLINE,
    server_state,
    valid_cpu,
    valid_latency,
    valid_players,
)
from playtide.servers.sensors import deduplicate_readings

HORIZON = MINUTE


def labelled_cases(readings: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Return online readings with a valid CPU load, labelled by whether the server `degrades` within `horizon`."""
    is_degraded = server_state() == DEGRADED
    is_valid_online = (server_state() == ONLINE) & valid_cpu().isNotNull()
    metric_cols = ("uso_cpu_pct", "jugadores_activos", "latencia_ms")
    deduplicated = deduplicate_readings(
        readings.filter(is_valid_online | is_degraded),
        is_degraded.alias("degraded"),
        *metric_cols
    )
    label_exprs = {"degrades": F.when(F.col("degraded"), True)}
    labelled = with_rolling_aggregates(
        deduplicated,
        ["servidor_id"],
        "event_ts",
        horizon,
        maxima=label_exprs,
        ahead=True,
    )
    return (
        labelled.filter(~F.col("degraded")).drop("degraded").fillna(False, ["degrades"])
    )


def training_cases(
    readings: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return labelled examples whose horizon ends before `cutoff`. Labels for later examples are not yet known."""
    examples = labelled_cases(readings.filter(F.col("event_ts") < cutoff), horizon)
    return examples.filter(F.col("event_ts") < cutoff - horizon)


def features() -> dict[str, Column]:
    """Return features computed from a single reading, so scoring is stateless and also works on a stream."""
    return {
        "cpu": valid_cpu(),
        "latency": F.log1p(valid_latency()),
        "players": F.log1p(valid_players()),
    }


def train(readings: DataFrame, cutoff: datetime, path: str) -> LinearModel:
    """Fit a logistic regression on the readings before `cutoff` and save it to `path`."""
    model = fit_linear(
        training_cases(readings, cutoff), features(), F.col("degrades"), logistic=True
    )
    model.save(readings.sparkSession, path)
    return model


def score(readings: DataFrame, path: str) -> DataFrame:
    """Add `risk`, the degradation probability predicted by the model saved at `path`."""
    return readings.withColumn(
        "risk", LinearModel.load(readings.sparkSession, path).predict(features())
    )
