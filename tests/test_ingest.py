import gzip
import json
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from playtide import storage
from playtide.ingest import backup, compaction, ledger, polling, repair, steps, streams
from playtide.ingest.compaction import Compaction, VerificationError
from playtide.ingest.store import store_feed, store_tagged
from playtide.plans.feeds import FEEDS
from playtide.schemas import (
    FORUM_EVENTS,
    FORUM_QUARANTINE,
    GAME_EVENTS,
    LOG_QUARANTINE,
    SENSOR_READINGS,
    SERVER_LOGS,
    TABLES,
)
from playtide.sinks.daily import write_daily
from playtide.sinks.documents import debug_tap
from playtide.sources.daily import read_daily
from playtide.sources.events import StoredEvents, stream_feed
from playtide.sources.tables import read_table
from playtide.streaming.runner import StreamRun, await_queries
from tests.comparing import data_file_mtimes, rows, values
from tests.failures import dying_at
from tests.tables import (
    HEADER,
    utc_ts,
    append_rows,
    forum_event,
    game_event,
    log_line,
    server_reading,
)

TODAY = date(2026, 9, 10)

# Synthetic log lines, some intentionally malformed.
LINES = [
    HEADER,
    "1,730,h,10.0.0.1,ONLINE,42,2026-09-10 19:30:00",
    "2,730,h,10.0.0.1,ERROR,n/a,2026-09-10 07:00:00",
    HEADER,
    "3,730,h,10.0.0.1,ONLINE,42,yesterday",
    "4,730,ONLINE,42,2026-09-10 07:00:00",
    "5,730,h,10.0.0.1,ONLINE",
]


@pytest.fixture
def stored(spark, config):
    return lambda dataset, *columns: rows(
        read_daily(spark, config.output, dataset), *columns
    )


@pytest.fixture
def store_games(frame, config):
    def write_batch(events: list[dict], batch_id: str) -> None:
        store_feed(
            frame(TABLES[GAME_EVENTS], events).coalesce(1),
            FEEDS[GAME_EVENTS],
            config.output,
            batch_id,
        )

    return write_batch


def test_log_lines_are_stored_quarantined_and_recovered(spark, config, stored):
    append_rows(
        config.source,
        SERVER_LOGS,
        [log_line(number, text, "13:00") for number, text in enumerate(LINES, 1)],
    )
    assert streams.run_ingest(spark, config) == {
        GAME_EVENTS: 0,
        FORUM_EVENTS: 0,
        SERVER_LOGS: 3,
    }
    assert stored(
        SERVER_LOGS, "log_id", "ping_ms", "event_ts", "ts_parse_failed", "day"
    ) == [
        (1, 42.0, utc_ts("11 00:30"), False, date(2026, 9, 11)),
        (2, None, utc_ts("12:00"), False, TODAY),
        (3, 42.0, utc_ts("13:00"), True, TODAY),
    ]
    assert stored(LOG_QUARANTINE, "num_linea", "linea") == [
        (6, LINES[5]),
        (7, LINES[6]),
    ]
    quarantined = read_daily(spark, config.output, LOG_QUARANTINE)
    assert [
        repair.recover_old_layout(quarantined, config.output) for _ in range(2)
    ] == [1, 0]
    assert stored(SERVER_LOGS, "log_id", "host", "type", "fuente")[2:] == [
        (3, "h", "csv_logs", "csv_logs_servidor"),
        (4, None, "csv_logs", "csv_logs_servidor"),
    ]


@pytest.mark.parametrize(
    "counted", [False, True], ids=["before the tally", "after the tally"]
)
def test_ingest_resumes_after_failure_without_duplicates(
    spark, config, stored, counted
):
    append_rows(config.source, FORUM_EVENTS, [forum_event(1, 1, "09 10:00")] * 2)
    streams.run_ingest(spark, config, [FORUM_EVENTS])
    append_rows(
        config.source,
        FORUM_EVENTS,
        [forum_event(2, 2, "09 11:00"), forum_event(3, 3, "11:00")],
    )
    with dying_at(storage, "write_state", after=counted):
        streams.run_ingest(spark, config, [FORUM_EVENTS])
    assert streams.run_ingest(spark, config, [FORUM_EVENTS]) == {FORUM_EVENTS: 4}
    assert stored(FORUM_EVENTS, "appid") == [(1,), (1,), (2,), (3,)]
    assert (
        "object_id" not in spark.read.parquet(f"{config.output}/{FORUM_EVENTS}").columns
    )


def test_new_checkpoint_does_not_overwrite_previous_stream_batches(
    spark, config, stored, tmp_path
):
    for run_id in (1, 2):
        run_config = replace(
            config,
            source=f"{tmp_path}/source-{run_id}",
            state=f"{tmp_path}/state-{run_id}",
        )
        append_rows(run_config.source, GAME_EVENTS, [game_event(run_id, 1, "10:00")])
        streams.run_ingest(spark, run_config, [GAME_EVENTS])
    assert stored(GAME_EVENTS, "id") == [(1,), (2,)]


def test_unknown_event_types_are_dropped(frame, config, stored):
    events = [
        game_event(i, 1, "10:00", type=event_type)
        for i, event_type in enumerate(["mysql", "other", None])
    ]
    tagged_df = frame(f"{TABLES[GAME_EVENTS]}, type string, fuente string", events)
    counts = store_tagged(tagged_df, [FEEDS[GAME_EVENTS]], config.output, "first")
    assert counts == {GAME_EVENTS: 1} and stored(GAME_EVENTS, "id") == [(0,)]
    assert [path.name for path in Path(config.output).iterdir()] == [GAME_EVENTS]


def test_reading_with_null_server_fails_batch(spark, config, stored):
    append_rows(
        config.source,
        SENSOR_READINGS,
        [server_reading("a", "10:00"), server_reading(None, "10:00")],
    )
    with pytest.raises(Exception, match="rejected a row"):
        streams.run_ingest(spark, config, [GAME_EVENTS, SENSOR_READINGS])
    assert stored(SENSOR_READINGS) == [] and not spark.streams.active


def test_rotated_log_files_are_ingested(spark, config, stored, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    for name, lines in (("1.csv", LINES[:3]), ("2.csv", LINES[3:])):
        (log_dir / name).write_text("\n".join(lines))
        total = streams.ingest_log_files(spark, str(log_dir), config)
    assert total == 3
    assert stored(SERVER_LOGS, "archivo", "num_linea", "log_id") == [
        ("1.csv", 2, 1),
        ("1.csv", 3, 2),
        ("2.csv", 2, 3),
    ]
    assert stored(LOG_QUARANTINE, "archivo", "num_linea") == [
        ("2.csv", 3),
        ("2.csv", 4),
    ]


def test_document_ingest_respects_max_files_per_batch(spark, config, stored, tmp_path):
    document_dir = tmp_path / "documents"
    document_dir.mkdir()
    for appid in range(3):
        (document_dir / f"{appid}.json").write_text(json.dumps({"appid": appid}))
    assert (
        streams.ingest_document_files(
            spark, str(document_dir), replace(config, max_files_per_batch=2)
        )
        == 3
    )
    assert sorted(Counter(stored(FORUM_EVENTS, "batch_id")).values()) == [1, 2]
    assert all(
        ts and parse_failed
        for ts, parse_failed in stored(FORUM_EVENTS, "event_ts", "ts_parse_failed")
    )


def test_polling_recovers_from_failure_between_write_and_cursor_commit(
    spark, config, stored
):
    append_rows(
        config.source, GAME_EVENTS, [game_event(id, 1, "10:00") for id in (1, 2, 3)]
    )
    assert polling.poll_game_events(spark, config)
    append_rows(config.source, GAME_EVENTS, [game_event(4, 1, "10:00")])
    with dying_at(storage, "write_state"):
        polling.poll_game_events(spark, config)
    append_rows(config.source, GAME_EVENTS, [game_event(5, 1, "09 10:00")])
    assert polling.poll_game_events(spark, config)
    mtimes = data_file_mtimes(config.output)
    assert not polling.poll_game_events(spark, config)
    assert (
        stored(GAME_EVENTS, "id") == [(1,), (2,), (3,), (4,), (5,)]
        and data_file_mtimes(config.output) == mtimes
    )


def test_export_is_polled_into_forum_dataset(spark, config, stored, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for i in (1, 2):
        document = {
            "_id": {"$oid": f"0{i}"},
            "fecha_evento": {"$date": f"2026-09-10T0{i}:00:00Z"},
        }
        (export_dir / f"{i}.json").write_text(json.dumps(document))
        assert polling.poll_forum_export(spark, config, str(export_dir))
    assert stored(FORUM_EVENTS, "event_ts") == [(utc_ts("01:00"),), (utc_ts("02:00"),)]


def test_rebuild_rewrites_only_mismatched_partitions(
    frame, config, stored, store_games
):
    source = [game_event(day, 1, f"0{day} 10:00", pais="x") for day in (2, 3, 4, 5)]
    misaligned_row = source[2] | {"pais": None, "ip_origen": "x"}
    store_games(
        [game_event(1, 1, "01 10:00"), source[0], source[1], source[1], misaligned_row],
        "damaged",
    )
    intact_mtimes = data_file_mtimes(f"{config.output}/{GAME_EVENTS}/day=2026-09-02")
    raw_df = frame(TABLES[GAME_EVENTS], source)
    report = rows(repair.rebuild_days(raw_df, config.output, GAME_EVENTS))
    assert [row[1:] for row in report] == [
        (1, 1, 1, False),
        (1, 2, 1, True),
        (1, 1, 1, True),
        (1, 0, 1, True),
    ]
    assert stored(GAME_EVENTS, "id", "pais") == [
        (1, None),
        (2, "x"),
        (3, "x"),
        (4, "x"),
        (5, "x"),
    ]
    assert (
        data_file_mtimes(f"{config.output}/{GAME_EVENTS}/day=2026-09-02")
        == intact_mtimes
    )
    assert (
        repair.rebuild_days(raw_df, config.output, GAME_EVENTS)
        .filter("rebuilt")
        .count()
        == 0
    )


@pytest.fixture
def fragmented(spark, config, store_games) -> Compaction:
    """Return a compaction job over four appends of the same two events, one from yesterday and one from today."""
    for batch in range(4):
        store_games(
            [game_event(1, 1, "09 10:00"), game_event(2, 1, "10:00")], f"append-{batch}"
        )
    return Compaction(spark, config.output, GAME_EVENTS)


def test_compaction_merges_only_closed_partitions(fragmented, config, stored):
    assert rows(fragmented.run(TODAY)) == [
        (date(2026, 9, 9), True, 4, 1),
        (TODAY, False, 4, 4),
    ]
    assert stored(GAME_EVENTS, "id") == [(1,)] * 4 + [(2,)] * 4
    mtimes = data_file_mtimes(config.output)
    fragmented.run(TODAY)
    assert (
        data_file_mtimes(config.output) == mtimes
        and len(data_file_mtimes(f"{config.output}/{GAME_EVENTS}")) == 5
    )
    assert len(data_file_mtimes(f"{config.output}/{GAME_EVENTS}.superseded")) == 4


def test_compaction_is_idempotent_when_files_exceed_split_size(
    spark, config, store_games, settings
):
    for batch in range(4):
        store_games(
            [game_event(id, id, "09 10:00") for id in range(batch, 8000, 4)],
            f"append-{batch}",
        )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    spark.conf.set("parquet.block.size", "4096")
    try:
        job = Compaction(spark, config.output, GAME_EVENTS)
        assert rows(job.run(TODAY), "files_before", "files_after") == [(4, 1)]
        mtimes = data_file_mtimes(config.output)
        job.run(TODAY)
        assert data_file_mtimes(config.output) == mtimes
    finally:
        spark.conf.unset("parquet.block.size")


def test_compaction_evenly_splits_large_partition_of_duplicate_rows(
    spark, config, store_games
):
    for batch in range(6):
        store_games([game_event(1, 1, "09 10:00")] * 200, f"append-{batch}")
    half_size = (
        sum(file.stat().st_size for file in data_file_mtimes(config.output)) // 2 + 1
    )
    assert rows(
        Compaction(spark, config.output, GAME_EVENTS, target_bytes=half_size).run(
            TODAY
        ),
        "files_after",
    ) == [(2,)]
    row_counts = rows(
        read_daily(spark, config.output, GAME_EVENTS)
        .groupBy("_metadata.file_path")
        .count(),
        "count",
    )
    assert all(500 < count < 700 for (count,) in row_counts)


def test_poll_retry_after_compaction_writes_no_duplicates(
    spark, fragmented, config, stored
):
    append_rows(config.source, GAME_EVENTS, [game_event(3, 1, "09 11:00")])
    with dying_at(storage, "write_state"):
        polling.poll_game_events(spark, config)
    assert rows(fragmented.run(TODAY))[0] == (date(2026, 9, 9), True, 5, 2)
    polling.poll_game_events(spark, config)
    assert stored(GAME_EVENTS, "id") == [(1,)] * 4 + [(2,)] * 4 + [(3,)]


def test_poll_retry_with_new_rows_during_interrupted_compaction_loses_no_data(
    spark, fragmented, config, stored
):
    append_rows(config.source, GAME_EVENTS, [game_event(3, 1, "09 11:00")])
    with dying_at(storage, "write_state"):
        polling.poll_game_events(spark, config)
    with dying_at(compaction, "replace_day"):
        fragmented.run(TODAY)
    append_rows(config.source, GAME_EVENTS, [game_event(4, 1, "09 11:00")])
    polling.poll_game_events(spark, config)
    fragmented.run(TODAY)
    assert stored(GAME_EVENTS, "id") == [(1,)] * 4 + [(2,)] * 4 + [(3,), (4,)]


def test_compaction_leaves_partition_unchanged_when_verification_fails(
    fragmented, config
):
    def lossy_write(df, *args):
        return write_daily(df.dropDuplicates(["id"]), *args)

    mtimes = data_file_mtimes(f"{config.output}/{GAME_EVENTS}")
    with patch.object(compaction, "write_daily", lossy_write), pytest.raises(
        VerificationError
    ):
        fragmented.run(TODAY)
    assert data_file_mtimes(f"{config.output}/{GAME_EVENTS}") == mtimes


@pytest.mark.parametrize(
    "moment", ["before replacing", "while replacing", "after replacing"]
)
def test_interrupted_compaction_loses_no_data(
    fragmented, config, stored, store_games, moment
):
    with dying_at(compaction, "replace_day", after=moment == "after replacing"):
        fragmented.run(TODAY)
    if moment == "while replacing":
        shutil.rmtree(f"{config.output}/{GAME_EVENTS}/day=2026-09-09")
    store_games([game_event(3, 1, "09 11:00")], "late")
    fragmented.run(TODAY)
    assert stored(GAME_EVENTS, "id") == [(1,)] * 4 + [(2,)] * 4 + [(3,)]


def test_debug_tap_writes_events_exactly_once_across_restarts(spark, config):
    for start_id in (0, 50):
        append_rows(
            config.source,
            GAME_EVENTS,
            [game_event(id, 1, "10:00") for id in range(start_id, start_id + 50)],
        )
        writer = debug_tap(
            stream_feed(spark, config.source, GAME_EVENTS), config.output
        )
        await_queries(StreamRun(config.state).start(writer))
    assert rows(spark.read.json(config.output), "id") == [(id,) for id in range(100)]


def test_debug_tap_compresses_output(spark, config):
    append_rows(
        config.source, GAME_EVENTS, [game_event(id, 1, "10:00") for id in range(200)]
    )
    await_queries(
        StreamRun(config.state).start(
            debug_tap(stream_feed(spark, config.source, GAME_EVENTS), config.output)
        )
    )
    compressed = [file.read_bytes() for file in data_file_mtimes(config.output)]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert sorted(json.loads(line)["id"] for line in decompressed.splitlines()) == list(
        range(200)
    )
    assert 3 * sum(map(len, compressed)) < len(decompressed)


def test_sentinel_date_does_not_fail_jobs(spark, config, stored):
    sentinel_event = game_event(1, 1, "10:00", fecha_evento="9999-12-31 23:59:59")
    for event in (sentinel_event, game_event(2, 1, "10:00")):
        append_rows(config.source, GAME_EVENTS, [event])
        streams.run_ingest(spark, config, [GAME_EVENTS])
    assert rows(read_daily(spark, config.output, GAME_EVENTS, since=TODAY), "id") == [
        (1,),
        (2,),
    ]
    shutil.rmtree(f"{config.output}/{GAME_EVENTS}/day=+10000-01-01")
    repair.rebuild_days(
        read_table(spark, config.source, GAME_EVENTS), config.output, GAME_EVENTS
    )
    assert Compaction(spark, config.output, GAME_EVENTS).run(TODAY).count() == 2
    assert StoredEvents(config.output).census(spark, GAME_EVENTS) == (
        2,
        253_402_318_799_000_000,
    )


def test_truncated_json_line_is_quarantined_once(spark, config, stored, tmp_path):
    # The second line of each file is intentionally truncated.
    for name, document in {
        "plain": {"appid": 1},
        "export": {"_id": {"$oid": "01"}},
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.json").write_text(
            json.dumps(document) + '\n{"appid": 2, "comen\n\n'
        )
    for _ in range(2):
        streams.ingest_document_files(spark, f"{tmp_path}/plain", config)
        polling.poll_forum_export(spark, config, f"{tmp_path}/export")
    assert stored(FORUM_EVENTS, "appid") == [(1,), (None,)]
    truncated = '{"appid": 2, "comen'
    assert stored(FORUM_QUARANTINE, "archivo", "linea") == [
        ("export.json", truncated),
        ("plain.json", truncated),
    ]


def test_late_arriving_reading_is_stored_once(spark, config, stored):
    arrivals_by_cycle = {
        "11:50": ["11:49", "11:55"],
        "12:00": ["11:49:58", "12:01"],
        "12:10": [],
    }
    for cycle, event_times in arrivals_by_cycle.items():
        append_rows(
            config.source,
            SENSOR_READINGS,
            [server_reading("a", ts) for ts in event_times],
        )
        polling.poll_arrivals(spark, config, SENSOR_READINGS, utc_ts(cycle))
    assert stored(SENSOR_READINGS, "event_ts") == [
        (utc_ts(ts),) for ts in ("11:49", "11:49:58", "11:55", "12:01")
    ]


def test_rebuild_preserves_recovered_records(spark, config, stored):
    append_rows(
        config.source,
        SERVER_LOGS,
        [log_line(number, text, "13:00") for number, text in enumerate(LINES, 1)],
    )
    raw_df = read_table(spark, config.source, SERVER_LOGS)
    repair.recover_old_layout(raw_df, config.output)
    assert [
        repair.rebuild_days(raw_df, config.output, SERVER_LOGS)
        .filter("rebuilt")
        .count()
        for _ in range(2)
    ] == [2, 0]
    assert stored(SERVER_LOGS, "log_id") == [(1,), (2,), (3,), (4,)]


def test_poll_writes_rows_sorted_by_id(spark, config):
    append_rows(
        config.source,
        GAME_EVENTS,
        [game_event(id * 37 % 100, 1, "10:00") for id in range(100)],
    )
    assert values(steps.ordered_increment(spark, config.source)) == list(range(100))
    polling.poll_game_events(spark, config)
    assert values(read_daily(spark, config.output, GAME_EVENTS)) == list(range(100))


def test_backfill_recovers_missed_rows_when_source_lacks_arrival_times(
    spark, config, stored
):
    def append_events(*ids: int) -> None:
        append_rows(config.source, GAME_EVENTS, [{"id": id} for id in ids])

    append_events(1, 3)
    polling.poll_game_events(spark, config, as_of=utc_ts("11:00"))
    append_events(2, 4)
    with dying_at(polling, "append_missing", after=True):
        polling.backfill_game_events(spark, config, as_of=utc_ts("11:05"))
    append_events(0)
    assert [
        polling.backfill_game_events(spark, config, as_of=utc_ts("11:10"))
        for _ in range(2)
    ] == [1, 0]
    assert not polling.poll_game_events(spark, config, as_of=utc_ts("11:15"))
    ingest_times = ["11:10", "11:00", "11:05", "11:00", "11:05"]
    assert stored(GAME_EVENTS, "id", "event_ts") == [
        (id, utc_ts(ts)) for id, ts in enumerate(ingest_times)
    ]


def test_ledger_reconciles_after_batch_retry(spark, config):
    append_rows(
        config.source,
        SERVER_LOGS,
        [log_line(number, text, "13:30") for number, text in enumerate(LINES, 1)],
    )
    with dying_at(streams, "monitor_batch", after=True):
        streams.run_ingest(spark, config, [SERVER_LOGS], tap=True)
    streams.run_ingest(spark, config, [SERVER_LOGS], tap=True)
    assert rows(ledger.write_ledger(spark, config.output)) == [
        (SERVER_LOGS, utc_ts("13:00"), 7, 2, 2, 3, 1, 3)
    ]


def test_stream_resumes_from_restored_backup(spark, config, tmp_path):
    backup_root = f"{tmp_path}/vault"

    def ingest_event(target_config, event_id: int, event_time: str) -> None:
        append_rows(config.source, GAME_EVENTS, [game_event(event_id, 1, event_time)])
        streams.run_ingest(spark, target_config, [GAME_EVENTS])

    def make_restore_config(name: str):
        return replace(
            config, output=f"{tmp_path}/{name}/output", state=f"{tmp_path}/{name}/state"
        )

    for event_id, event_time in enumerate(["08 10:00", "09 10:00"]):
        ingest_event(config, event_id, event_time)
        backup_name = backup.create_backup(spark, config, backup_root)
    (backup_file,) = data_file_mtimes(f"{backup_root}/{backup_name}")
    ingest_event(config, 2, "09 11:00")
    with dying_at(storage, "write_state"):
        backup.create_backup(spark, config, backup_root)
    backup.restore_backup(
        spark, backup_root, restored_config := make_restore_config("restored")
    )
    assert rows(read_daily(spark, restored_config.output, GAME_EVENTS), "id") == [
        (0,),
        (1,),
    ]
    ingest_event(restored_config, 3, "10:00")
    assert rows(read_daily(spark, restored_config.output, GAME_EVENTS), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(FileExistsError):
        backup.restore_backup(spark, backup_root, restored_config)
    backup_file.unlink()
    with pytest.raises(VerificationError):
        backup.restore_backup(spark, backup_root, make_restore_config("incomplete"))
