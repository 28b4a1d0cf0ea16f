"""Feed profiling: field statistics, rule violations, duplicates, arrival lag and sender freshness."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import with_pushdown_barrier
from playtide.functions.numbers import sum_where
from playtide.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    seconds_between,
    time_slot,
    utc_day,
)
from playtide.operators.frames import union_with_label
from playtide.operators.quantiles import percentile_rank, values_at_ranks
from playtide.operators.timeline import SLICE_WIDTH
from playtide.plans.feeds import (
    CPU_RANGE,
    FEEDS,
    PING_RANGE,
    QUANTITY_RANGE,
    WRITTEN_ACTIONS,
)
from playtide.quality.checks import is_recent
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS, SERVER_LOGS

# Key columns that identify duplicate deliveries (retries) in each feed.
DEDUP_KEYS = {
    GAME_EVENTS: ("appid", "evento", "cantidad", "fecha_evento", "pais", "ip_origen"),
    FORUM_EVENTS: ("object_id",),
    SERVER_LOGS: ("linea",),
    SENSOR_READINGS: ("servidor_id", "event_ts"),
}

# Column that identifies the sending host in each feed.
SENDER_COLUMNS = {SENSOR_READINGS: "servidor_id", SERVER_LOGS: "host"}


def field_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile raw feed fields per arrival day: null and exact distinct counts, plus blanks and lengths for strings.

    Aggregating value counts profiles all fields in two shuffles, unlike a separate distinct count per column.
    """
    return union_with_label(
        {name: _profile_table(df, FEEDS[name].arrival) for name, df in tables.items()}
    )


def _profile_table(df: DataFrame, arrival_col: str) -> DataFrame:
    types = {name: data_type for name, data_type in df.dtypes if name != arrival_col}
    # Add zero to normalize -0.0 to 0.0, the only case where equal numbers cast to different strings.
    values = [
        (F.col(name) + 0.0 if types[name] == "double" else F.col(name)).cast("string")
        for name in types
    ]
    is_string = F.lit([data_type == "string" for data_type in types.values()])[
        F.col("place")
    ]
    string_value = F.when(is_string, F.col("value"))
    agg_exprs = {
        "field": F.lit(list(types))[F.col("place")],
        "n_rows": F.sum("count"),
        "n_null": sum_where(F.isnull("value"), "count"),
        "n_distinct": F.count("value"),
        "n_blank": F.when(is_string, sum_where(F.trim(string_value) == "", "count")),
        "min_length": F.min(F.length(string_value)),
        "max_length": F.max(F.length(string_value)),
    }
    return (
        df.withColumn("day", utc_day(arrival_col))
        .select("day", F.posexplode(F.array(*values)).alias("place", "value"))
        .groupBy("day", "place", "value")
        .count()
        .groupBy("day", "place")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .drop("place")
    )


def _value_rule(dataset: str) -> Column:
    return {
        GAME_EVENTS: F.col("cantidad").between(*QUANTITY_RANGE),
        FORUM_EVENTS: F.isnull("comentario")
        | F.col("tipo_interaccion").isin(*WRITTEN_ACTIONS),
        SERVER_LOGS: F.col("ping_ms").between(*PING_RANGE),
        SENSOR_READINGS: F.col("uso_cpu_pct").between(*CPU_RANGE),
    }[dataset]


def rule_violations(events: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of each producer rule, and events with no violations, per feed and day."""
    violation_cols = ("n_no_appid", "n_bad_category", "n_bad_time", "n_bad_value")

    def flag_violations(dataset: str, df: DataFrame) -> DataFrame:
        feed = FEEDS[dataset]
        has_valid_ts = (
            ~F.col("ts_parse_failed")
            if "ts_parse_failed" in df.columns
            else F.lit(True)
        )
        rules = (
            F.col("appid") >= 1,
            F.col(feed.category).isin(*feed.categories),
            has_valid_ts,
            _value_rule(dataset),
        )
        return df.select(
            "day",
            *[
                (~rule.eqNullSafe(True)).alias(name)
                for name, rule in zip(violation_cols, rules)
            ],
        )

    return (
        union_with_label(
            {dataset: flag_violations(dataset, df) for dataset, df in events.items()}
        )
        .groupBy("dataset", "day")
        .agg(
            F.count("*").alias("n_events"),
            *[F.count_if(name).alias(name) for name in violation_cols],
            F.count_if(~F.greatest(*violation_cols)).alias("n_clean"),
        )
    )


def duplicate_deliveries(events: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate groups and redundant rows per feed and day of first arrival. Requires the raw feeds."""
    delivery_counts = {
        name: df.groupBy(*DEDUP_KEYS[name])
        .agg(
            F.count("*").alias("copies"),
            utc_day(F.min(FEEDS[name].arrival)).alias("day"),
        )
        .select("day", "copies")
        for name, df in events.items()
    }
    return (
        union_with_label(delivery_counts)
        .groupBy("dataset", "day")
        .agg(
            F.count("*").alias("n_distinct"),
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_extra"),
            F.count_if(F.col("copies") > 1).alias("n_repeated"),
            F.max("copies").alias("max_copies"),
        )
    )


def arrival_lags(
    events: Mapping[str, DataFrame], late_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute exact arrival lag percentiles in seconds per feed and arrival hour, excluding unparseable event times."""
    group_cols = ["dataset", "hour_start"]
    lag = F.when(~F.col("ts_parse_failed"), seconds_between("event_ts", "arrival_ts"))
    histogram = (
        union_with_label(
            events,
            floor_time("arrival_ts", HOUR).alias("hour_start"),
            with_pushdown_barrier(lag).alias("lag"),
        )
        .filter(F.isnotnull("lag") & F.isnotnull("hour_start"))
        .groupBy(*group_cols, "lag")
        .count()
    )
    ranks = {f"p{percent}_s": percentile_rank(percent) for percent in (50, 95, 99)}
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("n_events"),
        sum_where(F.col("lag") < 0, "count").alias("n_early"),
        sum_where(F.col("lag") > late_threshold / SECOND, "count").alias("n_late"),
        F.max("lag").alias("max_s"),
    )
    percentiles = values_at_ranks(histogram, group_cols, "lag", ranks)
    return totals.join(percentiles, group_cols).select(
        *group_cols, "n_events", "n_early", "n_late", *ranks, "max_s"
    )


def sender_freshness(
    events: Mapping[str, DataFrame], as_of: datetime, max_minutes: int = 30
) -> DataFrame:
    """Check freshness per sensor server and log host, and count gaps between events longer than `max_minutes`.

    Timestamps are sorted within time slices no wider than the threshold, so longer gaps can only occur between
    slices. The window across a sender's slices then processes just one row per slice.
    """
    sender_keys = ["dataset", "sender"]
    max_gap = max_minutes * MINUTE
    timestamp_counts = (
        union_with_label(
            {
                name: df.select(F.col(SENDER_COLUMNS[name]).alias("sender"), "event_ts")
                for name, df in events.items()
            }
        )
        .filter(F.isnotnull("sender"))
        .groupBy(*sender_keys, "event_ts")
        .count()
        .withColumn("slice", time_slot("event_ts", min(max_gap, SLICE_WIDTH)))
    )
    slice_window = Window.partitionBy(*sender_keys, "slice").orderBy("event_ts")
    slice_stats = (
        timestamp_counts.withColumn(
            "gap", seconds_between(F.lag("event_ts").over(slice_window), "event_ts")
        )
        .groupBy(*sender_keys, "slice")
        .agg(
            F.sum("count").alias("n_events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.max("gap").alias("gap_inside"),
        )
    )
    sender_window = Window.partitionBy(*sender_keys).orderBy("slice")
    return (
        slice_stats.withColumn(
            "gap_before",
            seconds_between(F.lag("last_ts").over(sender_window), "first_ts"),
        )
        .groupBy(*sender_keys)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.max("last_ts").alias("latest_ts"),
            is_recent(F.max("last_ts"), F.lit(as_of), max_minutes).alias("ok"),
            F.count_if(F.col("gap_before") > max_gap / SECOND).alias("n_silences"),
            F.max(F.greatest("gap_inside", "gap_before")).alias("longest_gap_s"),
        )
    )
