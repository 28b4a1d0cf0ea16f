"""Tests that streaming output matches batch results regardless of batching, input order, failures and retries."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtide import storage
from playtide.config import Config
from playtide.functions.time import MINUTE, SECOND
from playtide.plans.catalog import read_catalog
from playtide.plans.feeds import FEEDS
from playtide.schemas import (
    FACTS,
    FORUM_EVENTS,
    GAME_EVENTS,
    GAMES,
    GENRES,
    SENSOR_READINGS,
    SERVER_LOGS,
    TABLES,
)
from playtide.sinks.deltas import DeltaTable
from playtide.sources.events import stream_feeds
from playtide.streaming import final_windows, queries, windows
from playtide.streaming.launch import (
    ARRIVAL_ORDERED_STREAMS,
    STREAMS,
    build_publisher,
    start_stream,
    read_stream_output,
    build_stream_run,
)
from playtide.streaming.runner import StreamRun, await_queries
from tests.comparing import assert_same_rows, data_file_mtimes, rows
from tests.failures import dying_at
from tests.tables import (
    arrow_table,
    utc_ts,
    append_rows,
    fact,
    forum_event,
    game_event,
    format_local_time,
    log_line,
    server_reading,
    write_tables,
)

# Maps each stream to the query whose SQL defines its expected final output.
QUERIES = {
    "windows": queries.stream_windowed_activity,
    "sliding": queries.stream_sliding_activity,
    "published": queries.stream_activity_with_lateness,
    "enriched": queries.stream_enriched_activity,
    "documents": queries.stream_forum_dedup,
    "sessions": queries.stream_forum_sessions,
    "reports": queries.stream_reports_after_errors,
    "status": queries.stream_server_status,
    "alerts": queries.stream_degradation_alerts,
    "kpis": queries.stream_current_kpis,
}


def delete_last_commit(config: Config, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last batch was committed."""
    commits_dir = (
        Path(build_stream_run(config, stream_name).state) / "checkpoint" / "commits"
    )
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def split_into_batches(
    tables: dict[str, list], in_arrival_order: bool
) -> list[dict[str, list]]:
    """Split feeds and facts into three batches, by arrival time or with days reordered and some rows assigned randomly."""
    rng = random.Random(0)
    batches = [{name: [] for name in (*FEEDS, FACTS)} for _ in range(3)]
    for name in batches[0]:
        for row in arrow_table(TABLES[name], tables[name]).to_pylist():
            arrival_ts = row[FEEDS[name].arrival if name in FEEDS else "load_ts"]
            if in_arrival_order:
                batch_index = (arrival_ts > utc_ts("05 10:01")) + (
                    arrival_ts > utc_ts("09 00:00:30")
                )
            else:
                batch_index = (
                    rng.randrange(3) if arrival_ts.day > 6 else arrival_ts.day % 3
                )
            batches[batch_index][name].append(row)
    return batches


@pytest.fixture(scope="module")
def interrupted_runs(
    request, spark, awkward_tables, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run each selected stream batch by batch, restarting after each batch and replaying the second."""

    def run_with_restarts(name: str, base_dir: Path) -> Config:
        source = write_tables(
            base_dir / "source",
            {table: awkward_tables[table] for table in (GAMES, GENRES)},
        )
        config = Config(source, source, f"{base_dir}/output", f"{base_dir}/state")
        for batch_index, tables in enumerate(
            split_into_batches(awkward_tables, name in ARRIVAL_ORDERED_STREAMS)
        ):
            for table, input_rows in tables.items():
                append_rows(source, table, input_rows)
            await_queries(start_stream(spark, config, name))
            if batch_index == 1:
                delete_last_commit(config, name)
        return config

    dependent_tests = [
        item
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    selected_streams = [item.callspec.params["name"] for item in dependent_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in selected_streams
        }


@pytest.fixture
def step(spark, config):
    """Provide a helper that appends rows to a table, runs a stream to completion and returns selected output columns."""

    def append_and_run(
        stream_name: str, table: str, input_rows: list, *columns: str
    ) -> list[tuple]:
        append_rows(config.source, table, input_rows)
        await_queries(start_stream(spark, config, stream_name))
        return rows(read_stream_output(spark, config, stream_name), *columns)

    return append_and_run


def test_late_event_updates_its_window_without_rewriting_other_partitions(step, config):
    step(
        "windows",
        GAME_EVENTS,
        [game_event(1, 1, "09 10:00"), game_event(2, 1, "10:00")],
    )
    mtimes_before = data_file_mtimes(
        f"{config.output}/windowed_activity/day=2026-09-10"
    )
    counts = step(
        "windows",
        GAME_EVENTS,
        [game_event(3, 1, "09 10:04:59")],
        "window_start",
        "n_events",
    )
    assert counts == [(utc_ts("09 10:00"), 2), (utc_ts("10:00"), 1)]
    assert (
        data_file_mtimes(f"{config.output}/windowed_activity/day=2026-09-10")
        == mtimes_before
    )


def test_large_sliding_window_batch_uses_more_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    events_df = spark.range(400_000).select(
        F.lit(GAME_EVENTS).alias("dataset"),
        F.col("id").alias("appid"),
        F.timestamp_seconds("id").alias("event_ts"),
    )
    partition_sizes = [
        size
        for _, size in rows(
            windows.sliding_activity(events_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) <= 500_000


@pytest.mark.parametrize(("length", "slide"), [(15, 5), (10, 4), (5, 5)])
def test_sliding_activity_matches_builtin_window_aggregation(spark, length, slide):
    events_df = spark.range(-2000, 2000).select(
        F.when(F.col("id") % 3 == 0, GAME_EVENTS)
        .otherwise(FORUM_EVENTS)
        .alias("dataset"),
        (F.col("id") % 7).alias("appid"),
        F.timestamp_millis(F.nullif("id", F.lit(5)) * 2500).alias("event_ts"),
    )
    count_exprs = [
        F.count_if(F.col("dataset") == feed) for feed in (GAME_EVENTS, FORUM_EVENTS)
    ]
    by_window = events_df.groupBy(
        F.window("event_ts", f"{length} minutes", f"{slide} minutes"), "appid"
    )
    expected_df = (
        by_window.agg(*count_exprs, F.max("event_ts"))
        .select("window.*", "*")
        .drop("window")
    )
    actual_df = windows.sliding_activity(
        events_df, length * MINUTE, slide * MINUTE
    ).drop("day")
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))


def test_stream_with_lost_state_fails_instead_of_double_counting(spark, step, config):
    step("windows", GAME_EVENTS, [game_event(1, 1, "10:00")])
    with pytest.raises(Exception, match="another stream"):
        await_queries(
            start_stream(spark, replace(config, state=f"{config.state}-new"), "windows")
        )
    assert step("windows", GAME_EVENTS, [], "n_events") == [(1,)]


def test_running_stream_refreshes_catalog_and_replaces_updated_window(spark, config):
    append_rows(config.source, GENRES, [(1, "Action")])
    append_rows(config.source, GAME_EVENTS, [game_event(1, 1, "10:00")])
    query = start_stream(spark, replace(config, top_k=1), "enriched", SECOND)
    try:
        query.processAllAvailable()
        append_rows(config.source, GAMES, [(5, 2, "Newcomer")])
        append_rows(
            config.source,
            FACTS,
            [
                fact(1, 5, load_ts=utc_ts("10:05")),
                fact(2, 5, 1, "9.00", load_ts=utc_ts("10:05:01")),
            ],
        )
        append_rows(
            config.source,
            GAME_EVENTS,
            [game_event(2, 2, "10:01"), game_event(3, 2, "10:02")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    output_df = read_stream_output(spark, config, "enriched")
    assert rows(
        output_df, "appid", "eventos_mysql_ultimos_min", "nombre_juego", "price"
    ) == [(2, 2, "Newcomer", None)]


def test_window_is_published_once_at_its_deadline(spark, config, step):
    def process_events(*events: dict) -> list[tuple]:
        return step("published", GAME_EVENTS, list(events), "window_start", "n_events")

    future_dated_event = game_event(2, 1, "18:00", arrival_ts=utc_ts("11:57"))
    assert process_events(game_event(1, 1, "11:56"), future_dated_event) == []
    assert (
        process_events(game_event(3, 1, "11:57", arrival_ts=utc_ts("12:00:59"))) == []
    )
    assert process_events(game_event(4, 1, "11:58", arrival_ts=utc_ts("12:01"))) == [
        (utc_ts("11:55"), 2)
    ]
    mtimes_before = data_file_mtimes(f"{config.output}/{final_windows.PUBLISHED}")
    assert process_events(game_event(5, 1, "11:59", arrival_ts=utc_ts("12:30"))) == [
        (utc_ts("11:55"), 2)
    ]
    assert (
        data_file_mtimes(f"{config.output}/{final_windows.PUBLISHED}") == mtimes_before
    )
    publisher = build_publisher(spark, config)
    with dying_at(final_windows, "write_daily", after=True):
        publisher.flush()
    publisher.flush()
    assert rows(publisher.published(), "window_start", "n_events") == [
        (utc_ts("11:55"), 2),
        (utc_ts("18:00"), 1),
    ]
    assert (publisher.late_rows(), publisher.stored_events().count()) == (2, 5)


def test_future_dated_event_closes_no_window_and_flush_enriches_remaining_windows(
    spark, config
):
    base_publisher = final_windows.build_activity_publisher(
        spark, config.output, StreamRun(config.state)
    )
    publisher = final_windows.with_catalog_enrichment(
        base_publisher, lambda: read_catalog(spark, config.warehouse)
    )
    append_rows(config.source, FORUM_EVENTS, [forum_event(1, 1, "10:12")])
    for event_id, (event_time, arrival_time) in enumerate(
        [("15:00", "10:01"), ("10:10", "10:10"), ("14:00", "14:00")]
    ):
        append_rows(
            config.source,
            GAME_EVENTS,
            [game_event(event_id, 1, event_time, arrival_ts=utc_ts(arrival_time))],
        )
        await_queries(publisher.start(stream_feeds(spark, config.source)))
    columns = ("window_end", "eventos_mysql_ultimos_min", "eventos_foro_ultimos_min")
    assert rows(
        final_windows.closed_enriched_windows(spark, config.output), *columns
    ) == [(utc_ts("10:15"), 1, 1)]
    publisher.flush()
    closed_windows = rows(
        final_windows.closed_enriched_windows(spark, config.output), *columns
    )
    assert (
        closed_windows
        == [(utc_ts("10:15"), 1, 1), (utc_ts("14:05"), 1, 0), (utc_ts("15:05"), 1, 0)]
        and publisher.late_rows() == 0
    )


def test_lagging_feed_rows_are_published_or_reported_as_late(spark, config, step):
    columns = ("window_start", "dataset", "n_events")
    game_events = [game_event(1, 1, "11:56"), game_event(2, 1, "12:01:05")]
    assert step("published", GAME_EVENTS, game_events, *columns) == [
        (utc_ts("11:55"), GAME_EVENTS, 1)
    ]
    step("published", FORUM_EVENTS, [forum_event(1, 1, "11:58")])
    step("published", GAME_EVENTS, [game_event(3, 1, "12:02")])
    rows_after_timeout = step(
        "published", GAME_EVENTS, [game_event(4, 1, "14:00")], *columns
    )
    assert (utc_ts("11:55"), FORUM_EVENTS, 1) in rows_after_timeout
    step("published", FORUM_EVENTS, [forum_event(2, 1, "12:30")])
    publisher = build_publisher(spark, config)
    publisher.flush()
    assert (
        sum(count for (count,) in rows(publisher.published(), "n_events")) == 5
        and publisher.late_rows() == 1
    )


def test_small_batch_writes_few_rows_regardless_of_table_size(spark, config):
    def run_and_count_written_rows(name: str) -> int:
        base_dir = f"{config.output}/{name}"
        mtimes_before = data_file_mtimes(base_dir)
        await_queries(
            start_stream(
                spark,
                replace(config, output=f"{base_dir}/output", state=f"{base_dir}/state"),
                name,
            )
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in data_file_mtimes(base_dir).keys() - mtimes_before
        )

    def process_batch(keys: range) -> dict[str, int]:
        event_times = {key: f"{key // 12:02d}:{key % 12 * 5:02d}" for key in keys}
        reports = [
            forum_event(n, n, event_time, usuario_id=n, tipo_interaccion="reporte")
            for n, event_time in event_times.items()
        ]
        readings = [
            server_reading(f"s{n}", f"{event_time}:0{second}", "degradado")
            for n, event_time in event_times.items()
            for second in range(3)
        ]
        append_rows(config.source, FORUM_EVENTS, reports)
        append_rows(config.source, SENSOR_READINGS, readings)
        append_rows(config.source, FACTS, [fact(key, key) for key in keys])
        with ThreadPoolExecutor(max_workers=5) as pool:
            return dict(
                zip(STREAMS, pool.map(run_and_count_written_rows, STREAMS), strict=True)
            )

    large_counts = process_batch(range(250))
    small_counts = process_batch(range(250, 253))
    assert all(
        large_counts[name] >= 250 and 3 <= small_counts[name] <= 15 for name in STREAMS
    ), (large_counts, small_counts)


def test_order_independent_stream_respects_max_files_per_batch(spark, config):
    for event_id in range(3):
        append_rows(config.source, GAME_EVENTS, [game_event(event_id, 1, "10:00")])
    await_queries(
        query := start_stream(spark, replace(config, max_files_per_batch=2), "windows")
    )
    assert len(query.recentProgress) == 2 and rows(
        read_stream_output(spark, config, "windows"), "n_events"
    ) == [(3,)]


def test_late_event_merges_two_sessions_across_midnight(spark, config, step):
    def make_user_event(event_id: int, event_time: str) -> dict:
        return forum_event(event_id, event_id % 2, event_time, usuario_id=1)

    columns = ("session_start", "session_end", "n_events", "n_games")
    assert (
        len(
            step(
                "sessions",
                FORUM_EVENTS,
                [
                    make_user_event(1, "09 23:20"),
                    make_user_event(2, "00:20"),
                    make_user_event(3, "12 08:00"),
                ],
            )
        )
        == 3
    )
    mtimes_before = data_file_mtimes(f"{config.output}/forum_sessions/day=2026-09-12")
    append_rows(config.source, FORUM_EVENTS, [make_user_event(4, "09 23:50")])
    with dying_at(
        DeltaTable,
        "append",
        when=lambda table, *_: table.path.endswith("forum_sessions"),
    ):
        await_queries(start_stream(spark, config, "sessions"))
    sessions = step("sessions", FORUM_EVENTS, [], *columns)
    assert sessions == [
        (utc_ts("09 23:20"), utc_ts("00:20"), 3, 2),
        (utc_ts("12 08:00"), utc_ts("12 08:00"), 1, 1),
    ]
    assert (
        data_file_mtimes(f"{config.output}/forum_sessions/day=2026-09-12")
        == mtimes_before
    )


def test_late_failure_logs_join_existing_report_across_midnight(step):
    report = forum_event(1, 7, "00:04", tipo_interaccion="reporte")
    assert step(
        "reports", FORUM_EVENTS, [report, report], "n_failures", "last_failure_ts"
    ) == [(0, None)]
    event_times = ["09 23:58:59", "09 23:59", "09 23:59", "00:04:01"]
    failures = [
        log_line(
            line_number, f"1,7,h,ip,ERROR,500,{format_local_time(utc_ts(event_time))}"
        )
        for line_number, event_time in enumerate(event_times)
    ]
    assert step("reports", SERVER_LOGS, failures, "n_failures", "last_failure_ts") == [
        (2, utc_ts("09 23:59"))
    ]


def test_alert_is_raised_closed_updated_and_retracted(step):
    def process_readings(*readings: tuple[str, str]) -> list[tuple]:
        input_rows = [
            server_reading("a", event_time, status) for event_time, status in readings
        ]
        return step(
            "alerts",
            SENSOR_READINGS,
            input_rows,
            "started_ts",
            "alert_ts",
            "closed_ts",
            "outcome",
        )

    first = "05 00:00:00"
    second = "05 00:00:05"
    third = "05 00:00:10"
    assert (
        process_readings(
            (first, "degradado"), (second, "degradado"), (second, "degradado")
        )
        == []
    )
    assert process_readings((third, "Degradado")) == [
        (utc_ts(first), utc_ts(third), None, "open")
    ]
    assert process_readings(("12:00", "online")) == [
        (utc_ts(first), utc_ts(third), utc_ts("12:00"), "silence")
    ]
    assert process_readings(("04 23:59", "degradado")) == [
        (utc_ts("04 23:59"), utc_ts(second), utc_ts("12:00"), "silence")
    ]
    assert process_readings(("05 00:00:01", None)) == []


def test_newer_fact_updates_game_genre(spark, config, step):
    append_rows(config.source, GENRES, [(1, "Action"), (2, "RPG")])
    columns = ("categoria", "total_juegos", "precio_promedio")
    assert step("kpis", FACTS, [fact(5, 1, 1, "10.00")], *columns) == [
        ("Action", 1, 10)
    ]
    append_rows(config.source, FACTS, [fact(6, 1, 2)])
    with dying_at(storage, "write_state"):
        await_queries(start_stream(spark, config, "kpis"))
    assert step("kpis", FACTS, [fact(4, 1, 1, "3.00")], *columns) == [("RPG", 1, None)]
