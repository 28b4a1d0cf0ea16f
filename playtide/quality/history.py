"""Health check backfill for all scheduled runs, and hourly volume checks.

Events are read once and aggregated to one row per dataset and run. Downstream steps scale with the number of
scheduled runs, regardless of feed size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.time import (
    DAY,
    Schedule,
    next_slot,
    slot_start,
    time_slot,
    utc_day,
)
from playtide.operators.frames import union_with_label, union_sources
from playtide.plans.feeds import FEEDS
from playtide.quality import checks
from playtide.session import materialize
from playtide.sinks.tables import Table, ensure_table, upsert

REPORT_HISTORY_TABLE = "quality_report_history"
REPORT_SCHEMA = (
    "run_ts timestamp, n_problems int, report string, failed boolean, day date"
)


def _union_arrivals(events: Mapping[str, DataFrame]) -> DataFrame:
    arrivals = {
        name: df.withColumn("arrived", F.col(FEEDS[name].arrival))
        for name, df in events.items()
    }
    return union_with_label(arrivals, "event_ts", "arrived")


def _build_time_spine(events: Mapping[str, DataFrame], schedule: Schedule) -> DataFrame:
    """Build one placeholder row per dataset and slot, so that slots with no events are still reported."""
    spark = next(iter(events.values())).sparkSession
    slots = spark.range(schedule.first_slot, schedule.last_slot + 1).toDF("slot")
    return slots.withColumn("dataset", F.explode(F.lit(list(events))))


def cumulative_stats_per_run(
    events: Mapping[str, DataFrame], runs: Schedule
) -> DataFrame:
    """Compute previous and current counts, `latest_ts` and `last_arrival` per dataset for arrivals up to `run_ts`."""
    first_seen_slot = F.greatest(
        next_slot("arrived", runs.every), F.lit(runs.first_slot)
    )
    arrivals = (
        _union_arrivals(events)
        .withColumn("slot", first_seen_slot)
        .filter(F.col("slot") <= runs.last_slot)
    )
    slot_stats = (
        union_sources([arrivals, _build_time_spine(events, runs)])
        .groupBy("dataset", "slot")
        .agg(
            F.count("arrived").alias("n_new"),
            F.max("event_ts").alias("event_ts"),
            F.max("arrived").alias("arrived"),
        )
    )
    cumulative_window = Window.partitionBy("dataset").orderBy("slot")
    return slot_stats.select(
        slot_start("slot", runs.every).alias("run_ts"),
        "dataset",
        (F.sum("n_new").over(cumulative_window) - F.col("n_new")).alias(
            "conteo_anterior"
        ),
        F.sum("n_new").over(cumulative_window).alias("conteo_actual"),
        F.max("event_ts").over(cumulative_window).alias("latest_ts"),
        F.max("arrived").over(cumulative_window).alias("last_arrival"),
    )


def growth_history(events: Mapping[str, DataFrame], runs: Schedule) -> DataFrame:
    verdicts = checks.check_growth(cumulative_stats_per_run(events, runs))
    return verdicts.select(
        "run_ts", "dataset", "conteo_anterior", "conteo_actual", "status", "ok"
    )


def freshness_history(
    events: Mapping[str, DataFrame], runs: Schedule, max_minutes: int = 30
) -> DataFrame:
    """Return freshness verdicts per run. `masked` flags a stalled feed that passes due to a future-dated event."""
    verdicts = checks.check_freshness(
        cumulative_stats_per_run(events, runs), max_minutes, keep=["last_arrival"]
    )
    masked = F.col("ok") & ~checks.is_recent("last_arrival", "run_ts", max_minutes)
    return verdicts.select(
        "run_ts",
        "dataset",
        "latest_ts",
        "antiguedad_min",
        "status",
        "ok",
        masked.alias("masked"),
    )


def verdict_history(
    events: Mapping[str, DataFrame], runs: Schedule, max_minutes: int = 30
) -> DataFrame:
    """Return the growth and freshness verdicts for each feed and run."""
    stats = materialize(cumulative_stats_per_run(events, runs))
    return union_sources(
        [checks.check_growth(stats), checks.check_freshness(stats, max_minutes)]
    )


def report_history(
    events: Mapping[str, DataFrame],
    runs: Schedule,
    max_minutes: int = 30,
    failure_threshold: int = 2,
) -> DataFrame:
    """Return the report and quality gate result for each run, listing feeds in input order."""
    problems = checks.quality_problems(
        verdict_history(events, runs, max_minutes), list(events), need_batch=False
    )
    return checks.quality_gate(checks.quality_report(problems), failure_threshold)


def save_reports(reports: DataFrame, root: str) -> Table:
    """Upsert reports into the history table, keyed on `run_ts`."""
    table = ensure_table(
        reports.sparkSession, f"{root}/{REPORT_HISTORY_TABLE}", REPORT_SCHEMA, "day"
    )
    upsert(reports.withColumn("day", utc_day("run_ts")), table, ["run_ts"])
    return table


def volume_anomalies(
    events: Mapping[str, DataFrame],
    hours: Schedule,
    lookback_days: int = 7,
    min_days: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Compare hourly arrival counts with the same hour's median over the previous `lookback_days` in the schedule.

    A deviation beyond `factor` is a `drop` or a `surge`. A baseline requires at least `min_days` of history.
    """
    arrivals = _union_arrivals(events).withColumn(
        "slot", time_slot("arrived", hours.every)
    )
    counts = (
        union_sources([arrivals, _build_time_spine(events, hours)])
        .filter(F.col("slot").between(hours.first_slot, hours.last_slot))
        .groupBy("dataset", "slot")
        .agg(F.count("arrived").alias("n_events"))
    )
    time_of_day = F.pmod("slot", F.lit(DAY // hours.every))
    window = (
        Window.partitionBy("dataset", time_of_day)
        .orderBy("slot")
        .rowsBetween(-lookback_days, -1)
    )
    median = F.when(
        F.count("*").over(window) >= min_days,
        F.percentile("n_events", 0.5).over(window),
    )
    n_events = F.col("n_events")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(n_events * factor < baseline, "drop")
        .when(n_events > baseline * factor, "surge")
        .otherwise("normal")
    )
    return counts.select(
        "dataset",
        slot_start("slot", hours.every).alias("hour_start"),
        "n_events",
        median.alias("baseline"),
    ).withColumn("status", status)
