"""Next-day forecasts of hourly event counts per game."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import with_pushdown_barrier
from playtide.functions.numbers import sum_where
from playtide.functions.time import DAY, EPOCH, HOUR, midnight, slot_start, time_slot
from playtide.operators.frames import union_sources
from playtide.session import materialize, materialize_with_aggregate

_HOURS_PER_DAY = DAY // HOUR


def forecast_activity(
    game_events: DataFrame, first_day: date, target_day: date
) -> DataFrame:
    """Return hourly `forecast` and `actual` counts on `target_day` for games active in `[first_day, target_day)`.

    Most games have too few events to estimate their own daily seasonality, so a forecast is the game's share of all
    events times the store-wide median volume for that hour of day. Hours with traffic spikes are excluded from shares.
    """
    first_hour, target_hour = (
        (midnight(day) - EPOCH) // HOUR for day in (first_day, target_day)
    )
    hour = F.col("hour")
    counts = materialize(
        game_events.filter(F.isnotnull("appid"))
        .select(
            "appid", with_pushdown_barrier(time_slot("event_ts", HOUR)).alias("hour")
        )
        .filter((hour >= first_hour) & (hour < target_hour + _HOURS_PER_DAY))
        .groupBy("appid", "hour")
        .agg(F.count("*").alias("actual"))
    )
    train_df = counts.filter(hour < target_hour)
    volumes = _hourly_volumes(train_df, first_hour, target_hour)
    hourly_stats, total_volume = materialize_with_aggregate(
        volumes, sum_where(~F.col("flood"), "volume")
    )
    # Both broadcast DataFrames have at most one row per hour of the training period.
    counts_by_game = train_df.join(F.broadcast(hourly_stats), "hour").groupBy("appid")
    daily_profile = hourly_stats.filter(
        hour >= target_hour - _HOURS_PER_DAY
    ).withColumn("hour", hour + _HOURS_PER_DAY)
    target_hours = F.sequence(
        F.lit(target_hour).cast("bigint"), F.lit(target_hour + _HOURS_PER_DAY - 1)
    )
    return (
        counts_by_game.agg(
            (sum_where(~F.col("flood"), "actual") / (total_volume or 1)).alias("share")
        )
        .withColumn("hour", F.explode(target_hours))
        .join(F.broadcast(daily_profile), "hour")
        .join(counts.filter(hour >= target_hour), ["appid", "hour"], "left")
        .select(
            "appid",
            slot_start("hour", HOUR).alias("hour_start"),
            F.zeroifnull("actual").alias("actual"),
            (F.col("share") * F.col("typical")).alias("forecast"),
        )
    )


def _hourly_volumes(counts: DataFrame, first_hour: int, end_hour: int) -> DataFrame:
    """Return each hour's `volume`, its hour-of-day baseline (`typical`) and a traffic spike flag (`flood`).

    The baseline is the median across days, which is robust to outages and busy weekends. A spike is more than
    twice the baseline plus a margin for noise in low-volume hours.
    """
    zero_counts = (
        counts.sparkSession.range(first_hour, end_hour)
        .toDF("hour")
        .withColumn("actual", F.lit(0))
    )
    hour_of_day_window = Window.partitionBy(F.pmod("hour", F.lit(_HOURS_PER_DAY)))
    return (
        union_sources([counts, zero_counts])
        .groupBy("hour")
        .agg(F.sum("actual").alias("volume"))
        .withColumn("typical", F.median("volume").over(hour_of_day_window))
        .withColumn("flood", F.col("volume") > 2 * F.col("typical") + 10)
    )
