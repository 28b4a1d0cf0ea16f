"""Streaming jobs over sensor readings: live server status and sustained degradation alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide.functions.time import utc_day
from playtide.operators.runs import StateRuns
from playtide.plans.feeds import DEGRADED, ONLINE, server_state
from playtide.servers.sensors import SILENCE_THRESHOLD, run_end_reason
from playtide.session import staged
from playtide.sinks.deltas import DeltaTable, latest_by_aggregates, with_bucket
from playtide.streaming.runner import StreamRun

_LATEST_READING_COLUMNS = (
    "appid",
    "estado_servidor",
    "jugadores_activos",
    "uso_cpu_pct",
    "latencia_ms",
)
STATUS_SCHEMA = (
    "servidor_id string, last_ts timestamp, appid bigint, estado_servidor string, jugadores_activos int, "
    "uso_cpu_pct double, latencia_ms int, n_readings bigint, last_online_ts timestamp, bucket int"
)
STATUS_AGGREGATES = latest_by_aggregates(
    "n_readings", ["last_ts", *_LATEST_READING_COLUMNS, "n_readings", "last_online_ts"]
)
_READING_SCHEMA = "servidor_id string, event_ts timestamp, degraded boolean, day date"
_RUN_SCHEMA = (
    "servidor_id string, degraded boolean, start_ts timestamp, end_ts timestamp, n_readings bigint, "
    "next_ts timestamp, edge boolean, head array<timestamp>, day date"
)
ALERT_SCHEMA = (
    "servidor_id string, started_ts timestamp, alert_ts timestamp, n_readings bigint, closed_ts timestamp, "
    "outcome string, day date"
)


def aggregate_server_status(readings: DataFrame) -> DataFrame:
    """Return each server's latest reading and totals, using only order-independent aggregates (max and count)."""
    latest = F.max(
        F.struct(F.col("event_ts").alias("last_ts"), *_LATEST_READING_COLUMNS)
    )
    last_online = F.max(F.when(server_state() == ONLINE, F.col("event_ts")))
    return (
        readings.groupBy("servidor_id")
        .agg(
            latest.alias("latest"),
            F.count("*").alias("n_readings"),
            last_online.alias("last_online_ts"),
        )
        .select("servidor_id", "latest.*", "n_readings", "last_online_ts")
    )


def start_server_status(
    readings: DataFrame, table: DeltaTable, run: StreamRun, num_buckets: int = 8
) -> StreamingQuery:
    """Append each micro-batch's server status updates to a table with `STATUS_SCHEMA` and `STATUS_AGGREGATES`.

    Spark's state store holds one row per server, and each task writes its own rows. `num_buckets` is the table's
    partition count and must not change once the table exists.
    """
    status = with_bucket(aggregate_server_status(readings), "servidor_id", num_buckets)
    return run.maintain([table], status, table.append, output_mode="update")


def build_alerts(runs: DataFrame, threshold: int) -> DataFrame:
    """Return one alert per degraded run of at least `threshold` readings, timestamped when it hits the threshold."""
    return runs.filter(F.col("degraded") & (F.col("n_readings") >= threshold)).select(
        "servidor_id",
        F.col("start_ts").alias("started_ts"),
        F.get("head", threshold - 1).alias("alert_ts"),
        "n_readings",
        F.col("next_ts").alias("closed_ts"),
        run_end_reason("open").alias("outcome"),
        utc_day("start_ts").alias("day"),
    )


def start_degradation_alerts(
    readings: DataFrame, table: DeltaTable, run: StreamRun, threshold: int = 3
) -> StreamingQuery:
    """Raise and close alerts in a table with `ALERT_SCHEMA`, handling out-of-order readings.

    A late reading can split or merge runs, so each reading's timestamp and state are persisted. Each micro-batch
    recomputes the runs for the affected servers and days, then merges them across days using each day's first
    and last run.
    """
    readings_table = DeltaTable(
        table.spark,
        f"{run.state}/readings",
        _READING_SCHEMA,
        {"degraded": "max(degraded)"},
    )
    daily_runs = DeltaTable(table.spark, f"{run.state}/daily_runs", _RUN_SCHEMA)
    server_day_keys = ["servidor_id", "day"]
    within_day = StateRuns(
        server_day_keys, "degraded", SILENCE_THRESHOLD, head=threshold
    )
    across_days = StateRuns(
        ["servidor_id"], "degraded", SILENCE_THRESHOLD, head=threshold
    )
    is_alert_candidate = F.col("edge") | (
        F.col("degraded") & (F.col("n_readings") >= threshold)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        days = readings_table.append(batch_df.distinct(), batch_id)
        affected_keys = (
            readings_table.appended(batch_id, days).select(*server_day_keys).distinct()
        )

        def filter_affected_runs(runs: DataFrame) -> DataFrame:
            return runs.filter(F.col("edge") | F.col("day").isin(days)).join(
                affected_keys, "servidor_id", "left_semi"
            )

        recomputed_runs = within_day.find(
            readings_table.read(
                days, lambda df: df.join(affected_keys, server_day_keys, "left_semi")
            ),
            "event_ts",
        )
        with (
            staged(
                daily_runs.read(narrow=filter_affected_runs, before=batch_id)
            ) as old_runs,
            staged(
                old_runs.join(affected_keys, server_day_keys, "left_anti").unionByName(
                    recomputed_runs.filter(is_alert_candidate)
                )
            ) as new_runs,
        ):
            daily_runs.replace(old_runs, new_runs, batch_id)
            table.replace(
                *(
                    build_alerts(across_days.stitch(runs), threshold)
                    for runs in (old_runs, new_runs)
                ),
                batch_id,
            )

    states = readings.select(
        "servidor_id",
        "event_ts",
        server_state().eqNullSafe(DEGRADED).alias("degraded"),
        "day",
    )
    return run.maintain([readings_table, daily_runs, table], states, process_batch)
