"""Per-server models, fitted from aggregated moments to avoid collecting a server's readings in one task."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.operators.joins import lookup_join, salt_hot_keys
from playtide.plans.feeds import (
    SENSOR_STATES,
    server_state,
    valid_cpu,
    valid_latency,
    valid_players,
)
from playtide.servers.sensors import deduplicate_readings
from playtide.session import materialize

MEASURES = ("jugadores_activos", "uso_cpu_pct", "latencia_ms")
_MEASURE_PAIRS = list(combinations_with_replacement(range(len(MEASURES)), 2))

# Chi-squared critical values at p = 1e-6, indexed by the number of measures in a score. A server sends over
# 17,000 readings a day, so lower thresholds would produce false positives daily.
ANOMALY_THRESHOLDS = (0.0, 23.93, 27.63, 30.66)

# Added to every variance so that a change of about one unit in an otherwise constant measure is not flagged.
_VARIANCE_FLOOR = 1.0


def fit_latency(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit latency on CPU load per server by least squares; the fit is null for too few readings or constant load."""
    samples = deduplicate_readings(
        readings, valid_cpu().alias("cpu"), valid_latency().alias("latency")
    ).dropna()
    can_fit = (F.count("*") >= min_readings) & (F.min("cpu") < F.max("cpu"))
    covariance = F.covar_pop("latency", "cpu")
    slope = F.when(can_fit, F.try_divide(covariance, F.var_pop("cpu")))
    intercept = F.avg("latency") - slope * F.avg("cpu")
    # Rounding can leave a perfect fit with a residual variance just below zero.
    residual_variance = F.when(
        can_fit, F.greatest(F.var_pop("latency") - slope * covariance, F.lit(0.0))
    )
    return samples.groupBy("servidor_id").agg(
        F.count("*").alias("n_readings"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.sqrt(residual_variance).alias("rmse"),
        (intercept + slope * 90).alias("latency_at_90"),
    )


def detect_anomalies(
    readings: DataFrame,
    thresholds: Sequence[float] = ANOMALY_THRESHOLDS,
    min_readings: int = 30,
    n_refits: int = 2,
) -> DataFrame:
    """Score each deduplicated reading against its server's baseline, using the measures that pass range checks.

    `score` is the squared Mahalanobis distance over `n_measures` measures, so it detects unusual combinations,
    such as high load with few players, or active players during maintenance. Each state has its own baseline,
    and unknown states share one. With fewer than `min_readings` samples, the pooled baseline of all servers in
    that state is used and `pooled` is true. Baselines are refitted `n_refits` times excluding outliers, which
    would otherwise inflate the variance and mask each other.
    """
    group_keys = ["servidor_id", "state"]
    valid_cols = [
        value.alias(name)
        for name, value in zip(
            MEASURES, (valid_players(), valid_cpu(), valid_latency())
        )
    ]
    state = (
        F.when(server_state().isin(*SENSOR_STATES), server_state())
        .otherwise("unknown")
        .alias("state")
    )
    samples = materialize(deduplicate_readings(readings, state, *valid_cols))
    salt = salt_hot_keys(samples, group_keys, by=["event_ts"])
    n_measures = sum(F.isnotnull(name).cast("int") for name in MEASURES)
    is_anomalous = F.col("score") > F.get(F.lit(list(thresholds)), "n_measures")

    def fit_and_score(train_df: DataFrame) -> DataFrame:
        server_stats = train_df.groupBy(*group_keys).agg(
            F.when(F.count("*") >= min_readings, _moments()).alias("own")
        )
        fleet_stats = train_df.groupBy("state").agg(_moments().alias("fleet"))
        # Safe to broadcast: `fleet_stats` has one row per known state and one for all others.
        joined = lookup_join(samples, server_stats, group_keys, salt=salt).join(
            F.broadcast(fleet_stats), "state", "left"
        )
        centred = joined.withColumn("mix", F.coalesce("own", "fleet")).withColumns(
            _offsets_and_covariances()
        )
        score_cols = {
            "pooled": F.isnull("own"),
            "n_measures": n_measures,
            "score": _squared_mahalanobis_distance(),
        }
        return (
            centred.withColumns(score_cols)
            .select(*samples.columns, *score_cols)
            .withColumn("anomalous", is_anomalous)
        )

    scored = fit_and_score(samples)
    for _ in range(n_refits):
        scored = fit_and_score(materialize(scored).filter(~F.col("anomalous")))
    return scored


def _moments() -> Column:
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(MEASURES)]
    return F.struct(
        *means,
        *(
            F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"cov_{i}{j}")
            for i, j in _MEASURE_PAIRS
        ),
    )


def _offsets_and_covariances() -> dict[str, Column]:
    """Build the mean offset and covariance columns. Null measures are zeroed out so they do not affect the score."""
    terms = {
        f"offset_{i}": F.zeroifnull(F.col(name) - F.col(f"mix.mean_{i}"))
        for i, name in enumerate(MEASURES)
    }
    for i, j in _MEASURE_PAIRS:
        covariance = F.when(
            F.isnotnull(MEASURES[i]) & F.isnotnull(MEASURES[j]),
            F.col(f"mix.cov_{i}{j}"),
        )
        terms[f"cov_{i}{j}"] = F.zeroifnull(covariance) + (
            _VARIANCE_FLOOR if i == j else 0
        )
    return terms


def _squared_mahalanobis_distance() -> Column:
    """Sum the squared standardized residuals from regressing each of the three measures on the preceding ones."""
    players, cpu, latency = (F.col(f"offset_{i}") for i in range(len(MEASURES)))
    players_var = F.col("cov_00")
    cpu_slope = F.col("cov_01") / players_var
    latency_slope = F.col("cov_02") / players_var
    cpu_residual = cpu - cpu_slope * players
    cpu_var = F.col("cov_11") - cpu_slope * F.col("cov_01")
    partial_cov = F.col("cov_12") - cpu_slope * F.col("cov_02")
    latency_residual = (
        latency - latency_slope * players - partial_cov / cpu_var * cpu_residual
    )
    latency_var = (
        F.col("cov_22") - latency_slope * F.col("cov_02") - partial_cov**2 / cpu_var
    )
    return (
        players**2 / players_var
        + cpu_residual**2 / cpu_var
        + latency_residual**2 / latency_var
    )
