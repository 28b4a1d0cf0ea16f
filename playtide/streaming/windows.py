"""Per-game activity in event-time windows, updated as late events arrive."""

import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide import storage
from playtide.activity.merge import (
    FEED_COUNTERS,
    SERVED_ATTRIBUTES,
    merge_source_counts,
    restrict_to_active,
    feed_count_columns,
    top_keys_per_source,
)
from playtide.functions import with_pushdown_barrier
from playtide.functions.numbers import decimal_to_double
from playtide.functions.time import (
    MINUTE,
    SECOND,
    ceil_time,
    shift_time,
    slot_start,
    time_slot,
    utc_day,
)
from playtide.operators.frames import union_with_label, union_sources
from playtide.plans.catalog import Catalog, build_catalog
from playtide.session import run_concurrently, staged, stored
from playtide.sinks.deltas import DeltaTable
from playtide.streaming.runner import StreamRun

WINDOW_DURATION = 5 * MINUTE

_WINDOW_ROWS_PER_TASK = 500_000

COUNT_COLUMNS = "window_start timestamp, window_end timestamp, dataset string, appid bigint, n_events bigint"
ENRICHED_COLUMNS = (
    "window_end timestamp, appid bigint, eventos_mysql_ultimos_min bigint, eventos_foro_ultimos_min bigint, "
    "nombre_juego string, genero string, price double, metacritic_score int, pct_pos_total int"
)

# These tables are partitioned by the window's start date.
COUNT_SCHEMA = f"{COUNT_COLUMNS}, day date"
ENRICHED_SCHEMA = f"{ENRICHED_COLUMNS}, day date"
SLIDING_SCHEMA = (
    "window_start timestamp, window_end timestamp, appid bigint, game_events bigint, forum_events bigint, "
    "last_ts timestamp, day date"
)
COUNT_AGGREGATES = {"n_events": "sum(n_events)"}
SLIDING_AGGREGATES = {
    "game_events": "sum(game_events)",
    "forum_events": "sum(forum_events)",
    "last_ts": "max(last_ts)",
}


def select_game_mentions(events: Mapping[str, DataFrame]) -> DataFrame:
    """Select `dataset`, `appid` and `event_ts` for events with a non-null appid."""
    return union_with_label(
        events, "appid", with_pushdown_barrier("event_ts").alias("event_ts")
    ).filter(F.isnotnull("appid"))


def format_interval(duration: timedelta) -> str:
    return f"{duration // SECOND} seconds"


def _event_time_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    return F.window(
        "event_ts", format_interval(duration), format_interval(slide or duration)
    )


def _with_window_bounds(df: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return df.select(
        *bounds, *df.drop("window").columns, utc_day("window.start").alias("day")
    )


def windowed_activity(
    mentions: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    slide: timedelta | None = None,
) -> DataFrame:
    """Count events per window, dataset and appid. Windows are epoch-aligned and end-exclusive."""
    by_window = mentions.groupBy(
        _event_time_window(duration, slide), "dataset", "appid"
    )
    return _with_window_bounds(by_window.agg(F.count("*").alias("n_events")))


def sliding_activity(
    mentions: DataFrame,
    duration: timedelta = 3 * WINDOW_DURATION,
    slide: timedelta = WINDOW_DURATION,
    materialize_fn: Callable[[DataFrame], DataFrame] = stored,
) -> DataFrame:
    """Return per-feed counts and the latest event time for each sliding window and appid.

    Events are pre-aggregated into non-overlapping time slices aligned to window boundaries, then summed per window.
    The slices are materialized with `materialize_fn` so their row count can determine the number of partitions.
    Each game has at most one row per slice, which limits skew.
    """
    if slide > duration:
        raise ValueError(
            f"windows of {duration} that start every {slide} would miss events"
        )
    slice_duration = math.gcd(duration // SECOND, slide // SECOND) * SECOND
    by_slice = mentions.filter(F.isnotnull("event_ts")).groupBy(
        time_slot("event_ts", slice_duration).alias("slice"), "appid"
    )
    slices = materialize_fn(
        by_slice.agg(
            *feed_count_columns(FEED_COUNTERS), F.max("event_ts").alias("last_ts")
        ).drop("slice")
    )
    num_partitions = (
        slices.count() * math.ceil(duration / slide) // _WINDOW_ROWS_PER_TASK + 1
    )
    slots = F.sequence(
        time_slot(shift_time("last_ts", -duration), slide) + 1,
        time_slot("last_ts", slide),
    )
    start = slot_start("slot", slide)
    count_columns = FEED_COUNTERS.values()
    window = F.struct(
        start.alias("start"), shift_time(start, duration).alias("end")
    ).alias("window")
    return _with_window_bounds(
        slices.repartition(num_partitions, "appid")
        .withColumn("slot", F.explode(slots))
        .groupBy("slot", "appid")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("last_ts").alias("last_ts"),
        )
        .select(window, "appid", *count_columns, "last_ts")
    )


def start_windowed_activity(
    streams: Mapping[str, DataFrame],
    table: DeltaTable,
    run: StreamRun,
    duration: timedelta = WINDOW_DURATION,
) -> StreamingQuery:
    """Maintain event counts per window, feed and game in a table with `COUNT_SCHEMA` and `COUNT_AGGREGATES`."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.append(windowed_activity(batch_df, duration), batch_id)

    return run.maintain([table], select_game_mentions(streams), process_batch)


def start_sliding_activity(
    streams: Mapping[str, DataFrame],
    table: DeltaTable,
    run: StreamRun,
    duration: timedelta = 3 * WINDOW_DURATION,
    slide: timedelta = WINDOW_DURATION,
) -> StreamingQuery:
    """Maintain sliding-window event counts per game in a table with `SLIDING_SCHEMA` and `SLIDING_AGGREGATES`."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with ExitStack() as stack:
            counts = sliding_activity(
                batch_df,
                duration,
                slide,
                lambda slices: stack.enter_context(staged(slices)),
            )
            table.append(counts, batch_id)

    return run.maintain([table], select_game_mentions(streams), process_batch)


def top_games_per_window(counts: DataFrame, k: int | None = 100) -> DataFrame:
    """Return each feed's top `k` games per window, with one count column per feed."""
    top_games = top_keys_per_source(counts, k, ["window_end"])
    return merge_source_counts(top_games, keys=["window_end", "day", "appid"])


def enrich_as_of_window_end(
    activity: DataFrame, catalog: Catalog, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Add catalog attributes with an as-of join, using each game's highest `fact_id` loaded by the window end.

    A game's facts are reduced to one version per window containing a load, each valid until the next version.
    """
    entries = build_catalog(*restrict_to_active(catalog, activity))
    version_window = Window.partitionBy("game").orderBy("since")
    versions = (
        entries.groupBy(
            F.col("appid").alias("game"), ceil_time("load_ts", duration).alias("since")
        )
        .agg(F.max(F.struct("fact_id", *SERVED_ATTRIBUTES)).alias("entry"))
        .withColumns(
            {
                "entry": F.max("entry").over(version_window),
                "until": F.lead("since").over(version_window),
            }
        )
    )
    end = F.col("window_end")
    join_condition = [
        F.col("appid") == F.col("game"),
        F.col("since") <= end,
        F.isnull("until") | (end < F.col("until")),
    ]
    attributes = [F.col("entry")[name].alias(name) for name in SERVED_ATTRIBUTES]
    enriched = activity.join(versions, join_condition, "left").select(
        *activity.columns, *attributes
    )
    return enriched.withColumn("price", decimal_to_double("price"))


def start_enriched_activity(
    streams: Mapping[str, DataFrame],
    load_catalog: Callable[[], Catalog],
    table: DeltaTable,
    run: StreamRun,
    k: int | None = 100,
    duration: timedelta = WINDOW_DURATION,
) -> StreamingQuery:
    """Run the activity merge as a stream, writing to a table with `ENRICHED_SCHEMA`.

    A late event can move any game into a window's top `k`, so the full counts are stored with the stream's state
    and affected windows are re-ranked. The catalog is reloaded for every micro-batch. If it has changed, all
    other output rows are re-enriched too, since a fact can arrive after the windows it applies to.
    """
    counts = DeltaTable(
        table.spark, f"{run.state}/counts", COUNT_SCHEMA, COUNT_AGGREGATES
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_first_batch = not counts.partitions()
        catalog = load_catalog()
        append_counts = partial(counts.append, windowed_activity(batch_df, duration))
        check_catalog = partial(_catalog_changed, catalog, f"{run.state}/catalog.json")
        days, has_catalog_changed = run_concurrently(
            table.spark, lambda step: step(batch_id), [append_counts, check_catalog]
        )
        affected_windows = (
            counts.appended(batch_id, days).select("window_end").distinct()
        )

        def filter_affected_windows(df: DataFrame) -> DataFrame:
            return (
                df
                if is_first_batch
                else df.join(affected_windows, "window_end", "left_semi")
            )

        activity = top_games_per_window(counts.read(days, filter_affected_windows), k)
        if has_catalog_changed:
            stale_rows = table.read(before=batch_id)
            activity = activity.union(
                stale_rows.join(affected_windows, "window_end", "left_anti").select(
                    *activity.columns
                )
            )
        else:
            stale_rows = table.read(days, filter_affected_windows, before=batch_id)
        with staged(activity) as ranked:
            table.replace(
                stale_rows, enrich_as_of_window_end(ranked, catalog, duration), batch_id
            )

    return run.maintain([counts, table], select_game_mentions(streams), process_batch)


def _catalog_changed(catalog: Catalog, note: str, batch_id: str) -> bool:
    """Return whether any attempt of this batch saw a different catalog than the previous batch.

    The catalog digest is persisted in the state file at `note`.
    """
    spark = catalog.games.sparkSession
    hashes = union_sources(
        table.select(F.xxhash64("*").alias("hash")) for table in catalog
    )
    digest = hashes.agg(F.bit_xor("hash")).first()[0]
    state = storage.read_state(spark, note)
    if not state or state["digest"] != digest:
        state = {"digest": digest, "changed_at": batch_id if state else None}
        storage.write_state(spark, note, state)
    return state["changed_at"] == batch_id
