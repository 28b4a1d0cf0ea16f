import gzip
import json
import math
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtide.activity import export, indices, queries, replay, serving, steps
from playtide.activity.merge import SERVED_COUNTERS, run_activity_merge
from playtide.dashboard.panels import refresh_dashboard
from playtide.functions.time import MINUTE, Schedule
from playtide.ingest.compaction import Compaction
from playtide.ingest.polling import poll_arrivals
from playtide.plans.catalog import read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.schemas import (
    ENRICHED_ACTIVITY,
    FORUM_EVENTS,
    GAME_EVENTS,
    SERVER_LOGS,
    TABLES,
    column_names,
)
from playtide.sources.daily import read_daily
from playtide.sources.events import RawEvents, read_feed, read_feeds
from tests.comparing import data_file_mtimes, rows
from tests.tables import utc_ts, append_rows, forum_event, game_event, seed_warehouse

NOON = utc_ts("12:00")


@pytest.fixture
def feeds(config) -> RawEvents:
    """Seed events before, on the boundary of and after the lookback window, for known and unknown games."""
    seed_warehouse(config.warehouse)
    events = [
        (730, "11:54:59"),
        (730, "11:55"),
        (730, "12:00:30"),
        (440, "11:58"),
        (None, "11:58"),
        (730, "08 10:00"),
    ]
    append_rows(
        config.source,
        GAME_EVENTS,
        [game_event(id, *event) for id, event in enumerate(events)],
    )
    append_rows(
        config.source,
        FORUM_EVENTS,
        [forum_event(1, 730, "11:59"), forum_event(2, 1172470, "11:57")],
    )
    return RawEvents(config.source)


@pytest.fixture
def served(spark, config):
    return lambda *columns: rows(
        read_daily(spark, config.output, ENRICHED_ACTIVITY), *columns
    )


def test_merge_is_idempotent(spark, config, feeds, served):
    for _ in range(2):
        assert run_activity_merge(spark, config, NOON, feeds) == (3, 0)
    assert served(
        "appid", *SERVED_COUNTERS.values(), "genero", "price", "feeds_down"
    ) == [
        (440, 1, 0, None, None, None),
        (730, 2, 1, "Action", 0.0, None),
        (1172470, 0, 1, None, None, None),
    ]


def test_top_k_breaks_ties_by_lowest_appid(spark, config, feeds, served):
    run_activity_merge(spark, replace(config, top_k=1), NOON, feeds)
    assert served("appid", *SERVED_COUNTERS.values()) == [(730, 2, 1)]


def test_merge_tolerates_missing_feed_and_prunes_old_partitions(
    spark, config, feeds, served, caplog
):
    poll_arrivals(spark, config, GAME_EVENTS, utc_ts("13:00"))
    for old_file in data_file_mtimes(f"{config.output}/{GAME_EVENTS}/day=2026-09-08"):
        old_file.write_text("made unreadable on purpose")
    run_activity_merge(spark, config, NOON)
    actual = served("appid", *SERVED_COUNTERS.values(), "feeds_down")
    assert actual == [(440, 1, 0, FORUM_EVENTS), (730, 2, 0, FORUM_EVENTS)]
    assert f"{FORUM_EVENTS} is unreachable" in caplog.text


def test_corrupt_file_affects_only_its_own_feed(spark, config, feeds, served):
    for file in data_file_mtimes(f"{config.source}/{GAME_EVENTS}.parquet"):
        file.write_text("made unreadable on purpose")
    run_activity_merge(spark, config, NOON, feeds)
    assert served("appid", "feeds_down") == [(730, GAME_EVENTS), (1172470, GAME_EVENTS)]


def test_merge_skips_rejected_rows(spark, config, feeds, served):
    assert run_activity_merge(
        spark, config, NOON, feeds, F.when(F.isnull("genero"), "unknown_game")
    ) == (1, 2)
    assert served("appid") == [(730,)]


def test_no_activity_writes_nothing(spark, config, feeds):
    assert run_activity_merge(spark, config, utc_ts("20:00"), feeds) == (0, 0)
    assert not Path(config.output).exists()


def test_backfill_adds_only_missing_runs(spark, config, feeds, served):
    run_activity_merge(spark, config, NOON, feeds)
    schedule = Schedule(utc_ts("11:55"), utc_ts("12:05"), 5 * MINUTE)
    assert [replay.backfill_runs(spark, config, schedule, feeds) for _ in range(2)] == [
        2,
        0,
    ]
    existing_rows = [(NOON, 440), (NOON, 730), (NOON, 1172470)]
    assert served("event_ts", "appid") == [
        (utc_ts("11:55"), 730),
        *existing_rows,
        (utc_ts("12:05"), 730),
    ]


def test_retry_is_idempotent_after_backfill_or_compaction(spark, config, feeds, served):
    replay.backfill_runs(spark, config, Schedule(NOON, NOON, 5 * MINUTE), feeds)
    run_activity_merge(spark, config, utc_ts("12:05"), feeds)
    before_retry = served("event_ts", "appid")
    run_activity_merge(spark, config, NOON, feeds)
    Compaction(spark, config.output, ENRICHED_ACTIVITY).run(open_from=date(2026, 9, 11))
    run_activity_merge(spark, config, utc_ts("12:05"), feeds)
    assert (
        served("event_ts", "appid") == before_retry
        and len(set(before_retry)) == len(before_retry) == 4
    )


def test_batch_view_counts_late_arriving_rows_once(spark, config):
    arrivals = ["08 10:00", "09 00:00", "10 00:00"]
    events = [
        game_event(id, 1, "08 09:00", arrival_ts=utc_ts(arrival))
        for id, arrival in enumerate(arrivals)
    ]
    append_rows(config.source, GAME_EVENTS, [*events, game_event(9, 1, "07 09:00")])
    feeds = read_feeds(spark, config.source, PLAYER_FEEDS)
    view = serving.ensure_batch_view(spark, config.output)
    assert rows(serving.serve_totals(view, feeds), "batch_events", "speed_events") == [
        (0, 1),
        (0, 3),
    ]
    serving.update_batch_view(view, feeds, utc_ts("09 00:00"))
    mtimes_before = data_file_mtimes(f"{view.path}/day=2026-09-07")
    for cutoff in ("10 00:00", "10 00:00", "09 00:00"):
        serving.update_batch_view(view, feeds, utc_ts(cutoff))
    expected = [
        (1, date(2026, 9, 7), 1, 0, 1, 0, False),
        (1, date(2026, 9, 8), 2, 1, 3, 0, True),
    ]
    assert rows(serving.serve_totals(view, feeds)) == expected
    assert data_file_mtimes(f"{view.path}/day=2026-09-07") == mtimes_before


def test_dashboard_refresh_overwrites_only_requested_days(spark, config, feeds):
    def refresh_daily_counts(since: date | None) -> list[tuple]:
        series_df = (
            refresh_dashboard(spark, config, since, feeds)
            .read()
            .filter(F.col("panel") == GAME_EVENTS)
        )
        return rows(series_df.groupBy(F.day("day")).sum("n_events"))

    assert refresh_daily_counts(None) == [(8, 1), (10, 5)]
    append_rows(
        config.source,
        GAME_EVENTS,
        [game_event(10, 1, "08 10:00"), game_event(11, 1, "10:00")],
    )
    assert refresh_daily_counts(date(2026, 9, 10)) == [(8, 1), (10, 6)]
    assert refresh_daily_counts(None) == [(8, 2), (10, 6)]


def test_export_overwrites_previous_output(spark, config, feeds):
    events_df = read_feed(spark, config.source, GAME_EVENTS)
    catalog = read_catalog(spark, config.warehouse)
    export.export_events(events_df, catalog, config.output)
    export.export_events(events_df.filter("id = 5"), catalog, config.output)
    (file,) = data_file_mtimes(config.output)
    action, document = map(json.loads, file.read_text().splitlines())
    assert (
        action == {"index": {"_index": "eventos_juegos-2026.09.08", "_id": "5"}}
        and document["price"] == 0
    )


def test_json_documents_omit_null_fields(spark, config, feeds):
    served_df = steps.activity_documents(spark, config.source).withColumnRenamed(
        "event_ts", "@timestamp"
    )
    for row, (appid, index, text) in zip(
        rows(served_df), rows(steps.to_documents(spark, config.source)), strict=True
    ):
        document = json.loads(text)
        document["@timestamp"] = datetime.fromisoformat(document["@timestamp"])
        assert (appid, index) == (row[0], "actividad_enriquecida-2026.09.10")
        assert document == {
            name: value
            for name, value in zip(served_df.columns, row, strict=True)
            if value is not None
        }
    assert served_df.count() == 3


def test_index_export_overwrites_only_its_own_indices(spark, config, feeds, tmp_path):
    target = tmp_path / "indices"
    for feed in (*PLAYER_FEEDS, SERVER_LOGS):
        poll_arrivals(spark, config, feed, NOON)
    assert (
        indices.export_indices(spark, config.output, str(target), [SERVER_LOGS]) == {}
        and not target.exists()
    )
    for feed in (*PLAYER_FEEDS, FORUM_EVENTS):
        counts = indices.export_indices(spark, config.output, str(target), [feed])
    assert (
        counts == {"eventos_foro-2026.09.10": 2}
        and indices.read_exported_indices(spark, str(target)).count() == 7
    )
    (file,) = data_file_mtimes(target / "indice=eventos_foro-2026.09.10")
    assert (
        file.read_text().splitlines()[::2]
        == ['{"index":{"_index":"eventos_foro-2026.09.10"}}'] * 2
    )


def test_published_indices_are_gzip_compressed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda _: str(tmp_path))
    published = rows(
        queries.export_search_indices(spark, awkward_dir), "indice", "document"
    )
    compressed = [file.read_bytes() for file in data_file_mtimes(tmp_path)]
    lines = b"".join(map(gzip.decompress, compressed)).splitlines()
    index_names = [json.loads(line)["index"]["_index"] for line in lines[::2]]
    assert Counter(
        zip(index_names, map(bytes.decode, lines[1::2]), strict=True)
    ) == Counter(published)
    assert 3 * sum(map(len, compressed)) < sum(map(len, lines))
