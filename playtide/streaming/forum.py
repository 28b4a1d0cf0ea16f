"""Streaming jobs for the forum feed: deduplication, sessionization, and matching reports to server failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide import storage
from playtide.functions.time import MINUTE, day_sort_key, shift_time, utc_day
from playtide.operators.frames import union_sources
from playtide.operators.joins import lookup_join
from playtide.operators.ranking import deduplicate_by_key
from playtide.operators.sessions import build_partial_sessions, sessionize
from playtide.operators.timeline import with_rolling_aggregates
from playtide.plans.feeds import (
    FAILURE_STATES,
    REPORT,
    WRITTEN_ACTIONS,
    filter_logs_by_state,
)
from playtide.schemas import column_names
from playtide.session import staged
from playtide.sinks.daily import write_daily
from playtide.sinks.deltas import DeltaTable, with_bucket
from playtide.sources.daily import read_daily
from playtide.streaming.runner import StreamRun

DOCUMENTS = "forum_documents"
_DOCUMENT_SCHEMA = (
    "object_id string, appid bigint, tipo_interaccion string, usuario_id bigint, comentario string, "
    "arrival_ts timestamp, event_ts timestamp"
)
SESSION_SCHEMA = (
    "usuario_id bigint, session_start timestamp, session_end timestamp, n_events bigint, n_games bigint, "
    "n_written bigint, day date"
)
_SESSION_GAME_SCHEMA = "usuario_id bigint, appid bigint, start_ts timestamp, end_ts timestamp, n_events bigint, n_written bigint, day date"
_SIGNAL_SCHEMA = (
    "appid bigint, event_ts timestamp, object_id string, n_failures bigint, day date"
)
MATCH_SCHEMA = "object_id string, appid bigint, report_ts timestamp, n_failures bigint, last_failure_ts timestamp, day date"


def read_stored_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_daily(spark, root, DOCUMENTS, schema=_DOCUMENT_SCHEMA)


def start_dedup(
    forum_df: DataFrame, root: str, run: StreamRun, num_buckets: int = 8
) -> StreamingQuery:
    """Append each document's first occurrence to the documents dataset. Batches must come in arrival order.

    A duplicate can arrive arbitrarily late, so the state is an index of all ids, in `num_buckets` partitions. Ids
    increase over time, so filtering on the batch's id range skips older index files using their Parquet statistics.
    """
    storage.make_folder(forum_df.sparkSession, f"{root}/{DOCUMENTS}")
    id_index = DeltaTable(
        forum_df.sparkSession,
        f"{run.state}/ids",
        "object_id string, bucket int",
        partition_by="bucket",
    )

    def append_new_documents(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = with_bucket(
            deduplicate_by_key(batch_df, ["object_id"], "arrival_ts", lowest=True),
            "object_id",
            num_buckets,
        )
        if id_index.partitions():
            min_id, max_id = batch_df.agg(
                F.min("object_id"), F.max("object_id")
            ).first()
            in_range = F.col("object_id").between(F.lit(min_id), F.lit(max_id))
            existing_ids_df = id_index.read(
                narrow=lambda df: df.filter(in_range), before=batch_id
            )
            deduped_df = deduped_df.join(existing_ids_df, "object_id", "left_anti")
        with staged(deduped_df) as new_df:
            write_daily(new_df.drop("bucket"), root, DOCUMENTS, batch_id)
            id_index.append(new_df, batch_id)

    return run.maintain(
        [id_index],
        forum_df.select(*column_names(_DOCUMENT_SCHEMA), "day"),
        append_new_documents,
    )


def start_sessions(
    forum_df: DataFrame, table: DeltaTable, run: StreamRun, gap: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Maintain each user's sessions in a `SESSION_SCHEMA` table. A late event may extend a session or merge two.

    The state has one row per session and game, which keeps distinct game counts exact when sessions merge. Both
    tables are partitioned by session end date, and a batch recomputes only the sessions near its own events.
    """
    state = DeltaTable(table.spark, f"{run.state}/session_games", _SESSION_GAME_SCHEMA)
    written_count = F.count_if(F.col("tipo_interaccion").isin(*WRITTEN_ACTIONS))
    counts = F.count("*").alias("n_events"), written_count.alias("n_written")
    sums = [F.sum(name).alias(name) for name in ("n_events", "n_written")]

    def aggregate_sessions(per_game_df: DataFrame) -> DataFrame:
        bounds = F.col("start_ts").alias("session_start"), F.col("end_ts").alias(
            "session_end"
        )
        return per_game_df.groupBy("usuario_id", *bounds, "day").agg(
            *sums, F.count("appid").alias("n_games")
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with (
            staged(
                build_partial_sessions(
                    batch_df, ["usuario_id", "appid"], "event_ts", gap, *counts
                )
            ) as partial_df,
            staged(
                _find_sessions_within_gap(state, partial_df, gap, batch_id)
            ) as old_df,
        ):
            merged_df = sessionize(
                partial_df.unionByName(old_df.drop("day")), ["usuario_id"], gap
            )
            per_game_df = merged_df.groupBy(
                "usuario_id", "appid", "start_ts", "end_ts"
            ).agg(*sums)
            with staged(per_game_df.withColumn("day", utc_day("end_ts"))) as new_df:
                state.replace(old_df, new_df, batch_id)
                table.replace(
                    aggregate_sessions(old_df), aggregate_sessions(new_df), batch_id
                )

    events_df = forum_df.filter(F.isnotnull("usuario_id")).select(
        "usuario_id", "appid", "tipo_interaccion", "event_ts"
    )
    return run.maintain([state, table], events_df, process_batch)


def _find_sessions_within_gap(
    state: DeltaTable, partial_df: DataFrame, gap: timedelta, batch_id: str
) -> DataFrame:
    """Return the stored sessions within `gap` of the time range covered by their user's new events."""
    bounds_df = partial_df.groupBy("usuario_id").agg(
        shift_time(F.min("start_ts"), -gap).alias("since"),
        shift_time(F.max("end_ts"), gap).alias("until"),
    )
    stored_days = state.partitions()
    earliest_day = (
        stored_days and bounds_df.agg(utc_day(F.min("since")).cast("string")).first()[0]
    )
    days = [
        day
        for day in stored_days
        if earliest_day and day_sort_key(day) >= day_sort_key(earliest_day)
    ]
    overlaps = (F.col("end_ts") >= F.col("since")) & (
        F.col("start_ts") <= F.col("until")
    )
    return state.read(
        days,
        lambda df: lookup_join(df, bounds_df, ["usuario_id"], "inner").filter(overlaps),
        before=batch_id,
    )


def match_reports(signals_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Match each distinct report to its game's failures in the preceding `lookback`, without a pairwise range join."""
    keys = ["day", "appid", "event_ts"]
    timeline_df = signals_df.groupBy(*keys).agg(
        F.nullif(F.sum("n_failures"), F.lit(0)).alias("failed")
    )
    sums = {"n_failures": F.col("failed")}
    maxima = {"last_failure_ts": F.when(F.isnotnull("failed"), F.col("event_ts"))}
    rolling_df = with_rolling_aggregates(
        timeline_df, ["day", "appid"], "event_ts", lookback, sums, maxima
    )
    reports_df = (
        signals_df.filter(F.isnotnull("object_id"))
        .select(*keys, "object_id")
        .distinct()
    )
    return lookup_join(reports_df, rolling_df, keys).withColumnRenamed(
        "event_ts", "report_ts"
    )


def start_report_matching(
    forum_df: DataFrame,
    logs_df: DataFrame,
    table: DeltaTable,
    run: StreamRun,
    lookback: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain each report's preceding failures in a `MATCH_SCHEMA` table, regardless of arrival order or lateness.

    Reports and failure counts are partitioned by day, and a failure is copied to the next day if it can match there.
    Each partition is then self-contained, and a batch rematches only the reports that its own signals can affect.
    """
    reports_df = forum_df.filter(F.col("tipo_interaccion") == REPORT).select(
        "appid", "event_ts", "object_id", "day"
    )
    match_days = F.explode(F.sequence("day", utc_day(shift_time("event_ts", lookback))))
    failures_df = filter_logs_by_state(logs_df, FAILURE_STATES).select(
        "appid", "event_ts", match_days.alias("day")
    )
    signals = DeltaTable(
        table.spark,
        f"{run.state}/signals",
        _SIGNAL_SCHEMA,
        {"n_failures": "sum(n_failures)"},
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count_if(F.isnull("object_id")).alias("n_failures")
        )
        days = signals.append(counts_df, batch_id)
        bounds = F.min("event_ts").alias("since"), shift_time(
            F.max("event_ts"), lookback
        ).alias("until")
        bounds_df = (
            signals.appended(batch_id, days).groupBy("day", "appid").agg(*bounds)
        )

        def filter_affected(
            df: DataFrame, time_col: str = "report_ts", padding: timedelta = timedelta()
        ) -> DataFrame:
            in_range = F.col(time_col).between(
                shift_time("since", -padding), F.col("until")
            )
            return (
                lookup_join(df, bounds_df, ["day", "appid"], "inner")
                .filter(in_range)
                .select(*df.columns)
            )

        signals_df = signals.read(
            days, lambda df: filter_affected(df, "event_ts", lookback)
        )
        table.replace(
            table.read(days, filter_affected, before=batch_id),
            filter_affected(match_reports(signals_df, lookback)),
            batch_id,
        )

    return run.maintain(
        [signals, table],
        union_sources([reports_df, failures_df]).filter(F.isnotnull("appid")),
        process_batch,
    )
