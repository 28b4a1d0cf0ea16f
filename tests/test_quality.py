import pytest

from playtide.cycle.job import run_cycle
from playtide.functions.time import run_clock
from playtide.quality import checks, health
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS, SERVER_LOGS
from playtide.sources.daily import read_daily
from tests.comparing import rows
from tests.tables import (
    utc_ts,
    append_rows,
    forum_event,
    game_event,
    format_local_time,
    log_line,
    server_reading,
    seed_warehouse,
)

STATS_SCHEMA = "run_ts timestamp, dataset string, conteo_anterior bigint, conteo_actual bigint, latest_ts timestamp"
NOON = utc_ts("12:00")


def test_growth_check_statuses(frame):
    cases = {
        (0, 5): (True, "growing"),
        (0, 0): (True, "unchanged"),
        (5, 6): (True, "growing"),
        (5, 5): (False, "unchanged"),
        (5, 3): (False, "shrunk"),
        (5, None): (False, "unreachable"),
        (0, None): (False, "unreachable"),
    }
    stats = frame(
        STATS_SCHEMA, [(NOON, str(i), *counts, None) for i, counts in enumerate(cases)]
    )
    assert [
        row[1:] for row in rows(checks.check_growth(stats), "dataset", "ok", "status")
    ] == list(cases.values())


def test_freshness_check_statuses(frame):
    cases = {
        (1, utc_ts("11:30")): (True, 30.0, "fresh"),
        (1, utc_ts("11:29:59")): (False, 30.0, "stale"),
        (1, utc_ts("12:03")): (True, -3.0, "fresh"),
        (0, None): (False, None, "empty"),
        (None, None): (False, None, "unreachable"),
    }
    stats = frame(
        STATS_SCHEMA, [(NOON, str(i), 0, *metrics) for i, metrics in enumerate(cases)]
    )
    check_results = rows(
        checks.check_freshness(stats), "dataset", "ok", "antiguedad_min", "status"
    )
    assert [row[1:] for row in check_results] == list(cases.values())


def test_report_orders_problems_by_check_then_dataset(frame):
    check_results = [
        (NOON, "batch", "kpi_resumen_juegos", None, "missing"),
        (NOON, "freshness", GAME_EVENTS, False, "stale"),
        (NOON, "growth", FORUM_EVENTS, False, "shrunk"),
        (NOON, "growth", GAME_EVENTS, False, "unchanged"),
        (utc_ts("12:10"), "growth", GAME_EVENTS, False, "unchanged"),
        (utc_ts("12:20"), "growth", GAME_EVENTS, True, "growing"),
    ]
    schema = (
        "run_ts timestamp, check_name string, dataset string, ok boolean, status string"
    )
    problems = checks.quality_problems(frame(schema, check_results), need_batch=False)
    reports = checks.quality_gate(checks.quality_report(problems))
    lines = [
        "CONTEO — eventos_juegos: unchanged",
        "CONTEO — eventos_foro: shrunk",
        "FRESCURA — eventos_juegos: stale",
        "BATCH — kpi_resumen_juegos: missing",
    ]
    assert [row[1:] for row in rows(reports)] == [
        (4, "; ".join(lines), True),
        (1, lines[0], False),
        (0, "OK", False),
    ]
    batch_required_reports = rows(
        checks.quality_report(checks.quality_problems(frame(schema, check_results)))
    )
    assert [row[2] for row in batch_required_reports] == [
        "; ".join(lines),
        f"{lines[0]}; {lines[3]}",
        lines[3],
    ]


def test_track_counts_handles_retries_outages_and_day_rollover(frame, tmp_path):
    def track_and_get_previous(run_time: str, count: int | None) -> int:
        counts_df = frame("dataset string, conteo_actual bigint", [("events", count)])
        return (
            health.track_counts(counts_df, str(tmp_path), run_clock(utc_ts(run_time)))
            .first()
            .conteo_anterior
        )

    runs = [
        ("09 23:40", 5),
        ("09 23:40", 6),
        ("09 23:50", None),
        ("00:00", 3),
        ("00:10", 4),
        ("00:00", 3),
    ]
    assert [track_and_get_previous(*run) for run in runs] == [0, 0, 6, 6, 3, 6]


def test_cycles_detect_stalled_feed_and_quality_gate_raises_after_saving_report(
    spark, config
):
    seed_warehouse(config.warehouse)
    cycle_times = ["11:00", "11:10", "11:40"]
    append_rows(
        config.source,
        GAME_EVENTS,
        [game_event(id, 730, ts) for id, ts in enumerate(cycle_times)],
    )
    append_rows(
        config.source,
        FORUM_EVENTS,
        [forum_event(id, 730, ts) for id, ts in enumerate(cycle_times)],
    )
    append_rows(
        config.source, SENSOR_READINGS, [server_reading("a", ts) for ts in cycle_times]
    )
    append_rows(
        config.source,
        SERVER_LOGS,
        [
            log_line(
                1, f"1,730,h,ip,ONLINE,20,{format_local_time(utc_ts('11:00'))}", "11:00"
            )
        ],
    )
    results = [run_cycle(spark, config, utc_ts(ts)) for ts in cycle_times]
    unchanged_msg = "CONTEO — logs_servidor: unchanged"
    stale_msg = "FRESCURA — logs_servidor: stale"
    expected = [
        ("OK", False),
        (unchanged_msg, False),
        (f"{unchanged_msg}; {stale_msg}", True),
    ]
    assert [(result.report, result.failed) for result in results] == expected
    assert rows(read_daily(spark, config.output, GAME_EVENTS), "id") == [
        (0,),
        (1,),
        (2,),
    ]

    with pytest.raises(health.QualityGateError, match="6 data-quality problems"):
        health.run_quality_checks(spark, config, utc_ts("11:50"))
    saved_reports = rows(
        spark.read.parquet(f"{config.output}/{health.REPORTS_TABLE}"),
        "run_ts",
        "n_problems",
    )
    assert [n_problems for _, n_problems in saved_reports] == [0, 1, 2, 6]
