"""Tests for column functions and parsing operators. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from playtide.functions.numbers import plain_number, rounded_mean
from playtide.functions.text import parse_json_object
from playtide.functions.time import (
    MINUTE,
    Schedule,
    age_minutes,
    ceil_time,
    daily_index_name,
    floor_time,
    parse_date,
    parse_iso_time,
    parse_local_time,
    run_clock,
    time_slot,
    utc_day,
)
from playtide.operators.parsing import (
    event_time_local,
    normalize_events,
    parse_csv_lines,
)
from tests.comparing import rows, values
from tests.tables import utc_ts


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, frame, settings):
    """Return a helper that asserts a column function's output for each input, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        results = values(
            frame(f"x {data_type}", [(value,) for value in cases]).select(
                column_fn("x")
            )
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_local_time_is_strict(check):
    invalid = [
        "",
        None,
        "2026-02-30 10:00:00",
        "2026-09-10 24:00:00",
        "2026-09-10 10:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2026-9-10 10:00:00",
        "2026-09-10T10:00:00",
        "2026-09-10 10:00:00\n",
        "2026-09-10 10:00:00.5",
    ]
    valid = {
        "2026-09-09 19:30:00": utc_ts("00:30"),
        # This local time falls in a DST gap in the session time zone.
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 7, 30, tzinfo=UTC),
    }
    check(parse_local_time, valid | dict.fromkeys(invalid))


def test_parse_local_time_with_custom_timezone_and_format(check):
    cases = {"10/09/2026 14:00": utc_ts("12:00"), "2026-09-10 14:00": None}
    check(
        lambda text: parse_local_time(text, "Europe/Madrid", "dd/MM/yyyy HH:mm"), cases
    )


def test_parse_iso_time_applies_offsets(check):
    valid = {
        "2026-09-10T12:00:00": utc_ts("12:00"),
        "2026-09-10T12:00:00.000001Z": utc_ts("12:00:00.000001"),
        "2026-09-10T07:00:00.5-05:00": utc_ts("12:00:00.5"),
        "2026-09-10T17:30:00+05:30": utc_ts("12:00"),
    }
    invalid = [
        None,
        "2026-09-10",
        "2026-09-10 12:00:00",
        "2026-09-10T12:00:00.1234567Z",
        "2026-13-02T10:00:00Z",
    ]
    invalid += [
        "2026-09-10T12:00:00+0500",
        "2026-09-10T12:00:00+25:00",
        "2026-09-10T12:00:00z",
    ]
    check(parse_iso_time, valid | dict.fromkeys(invalid))


def test_parse_date_is_strict(check):
    check(
        parse_date,
        {"2020-02-29": date(2020, 2, 29)}
        | dict.fromkeys(["2021-02-29", "2020-2-9", "2020", None]),
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "007": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "+1": None,
                " 1": None,
            },
        ),
        (
            "bigint",
            {
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "": None,
                "1\n": None,
                "٣": None,
            },
        ),
        (
            "double",
            {
                "52.5": 52.5,
                "5.": None,
                ".5": None,
                "1e3": None,
                "NaN": None,
                "1d": None,
                "9" * 400: None,
            },
        ),
        (
            "decimal(10,2)",
            {
                "9.995": Decimal("10.00"),
                "-0.005": Decimal("-0.01"),
                "99999999.995": None,
                "9,99": None,
            },
        ),
    ],
)
def test_plain_number_parsing(check, data_type, cases):
    check(lambda text: plain_number(text, data_type), cases)


def test_parse_json_object_requires_single_complete_object(check):
    invalid = [
        None,
        "",
        "null",
        "5",
        '[{"a":"x"}]',
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"}]',
        "{'a':'x'}",
        '{"b":NaN}',
    ]
    invalid.append('{"a":"x"},{"_seal":"0"}]')
    valid = ["{}", ' {"a": "x"}\n', '{"a": {"nested": [1]}, "_seal": 5}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda text: parse_json_object(text, "a array<string>").isNotNull(), cases)


def test_age_minutes_rounds_half_away_from_zero(check):
    cases = {
        utc_ts("11:30"): 30.0,
        utc_ts("11:29:59"): 30.0,
        utc_ts("11:59:57"): 0.1,
        utc_ts("12:00:03"): -0.1,
        None: None,
    }
    check(
        lambda ts: age_minutes(ts, F.lit(utc_ts("12:00"))),
        cases | {utc_ts("11:59:57.000001"): 0.0},
        "timestamp",
    )


def test_dates_and_time_buckets_use_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    check(
        utc_day,
        {utc_ts("00:00"): date(2026, 9, 10), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        lambda ts: daily_index_name("logs", ts),
        {utc_ts("00:00"): "logs-2026.09.10"},
        "timestamp",
    )
    check(
        lambda ts: floor_time(ts, 5 * MINUTE),
        {utc_ts("12:04:59.999999"): utc_ts("12:00")},
        "timestamp",
    )
    ceil_cases = {
        utc_ts("12:00"): utc_ts("12:00"),
        utc_ts("12:00:00.000001"): utc_ts("12:05"),
    }
    check(lambda ts: ceil_time(ts, 5 * MINUTE), ceil_cases, "timestamp")


def test_time_slot_rejects_fractional_second_intervals(spark):
    with pytest.raises(ValueError, match="whole number of seconds"):
        time_slot("x", timedelta(milliseconds=1500))


def test_rounded_mean_avoids_double_rounding(spark):
    prices = spark.range(20_001).select(
        F.expr("if(id < 10000, 0.01, 0)").cast("decimal(10,2)").alias("x")
    )
    assert rows(prices.agg(rounded_mean("x", 2), F.round(F.avg("x"), 2))) == [
        (Decimal("0.00"), Decimal("0.01"))
    ]


def test_rounded_mean_rounds_half_away_from_zero_and_ignores_nulls(frame):
    numbers = frame(
        "k int, x int", [(1, 2), (1, 3), (1, None), (2, -2), (2, -3), (3, None)]
    )
    assert rows(numbers.groupBy("k").agg(rounded_mean("x", 0))) == [
        (1, 3),
        (2, -3),
        (3, None),
    ]


def test_run_clock_normalizes_to_utc():
    clock = run_clock(datetime(2026, 9, 9, 19, 2, tzinfo=timezone(timedelta(hours=-5))))
    assert (clock.today, clock.window_start) == (date(2026, 9, 10), utc_ts("09 23:57"))
    assert clock.label == "20260910T000200.000000Z"
    assert run_clock(datetime(2026, 9, 10, 12)).as_of == utc_ts("12:00")


def test_schedule_aligns_slots_to_interval_boundaries():
    schedule = Schedule(utc_ts("00:01"), utc_ts("00:29"), 10 * MINUTE)
    assert schedule.last_slot - schedule.first_slot == 1


def test_csv_quoting(frame):
    long_field = '"' + 'x""' * 100_000 + '"'
    cases = {
        "a, b": (False, "a", " b"),
        '"a,b",""""': (False, "a,b", '"'),
        ',""': (False, None, None),
        f"{long_field},": (False, 'x"' * 100_000, None),
    }
    cases |= dict.fromkeys(
        ["", "a", "a,b,", 'a"a,b', '"a"x,b', '"a,b', f'{long_field}",'],
        (True, None, None),
    )
    parsed = parse_csv_lines(
        frame("linea string", [(line,) for line in cases]), ["first", "second"]
    )
    assert {line: tuple(fields) for line, *fields in rows(parsed)} == cases


def test_all_short_csv_lines_round_trip_or_are_flagged_malformed(frame):
    texts = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    decoded = {
        '"' + text.replace('"', '""') + '"': text for text in texts if len(text) < 5
    }
    decoded |= {text: text for text in texts if set(text) <= {"a"}}
    valid_cases = {
        f"{a},{b}": (False, decoded[a] or None, decoded[b] or None)
        for a, b in product(decoded, repeat=2)
    }
    parsed = parse_csv_lines(
        frame("linea string", [(text,) for text in texts]), ["first", "second"]
    )
    assert rows(parsed) == [
        (text, *valid_cases.get(text, (True, None, None))) for text in sorted(texts)
    ]


def test_csv_with_custom_delimiter(frame):
    parsed = parse_csv_lines(
        frame("linea string", [('a,b|"c|d"',), ("e|f",)]), ["first", "second"], sep="|"
    )
    assert rows(parsed, "first", "second") == [("a,b", "c|d"), ("e", "f")]


@pytest.mark.parametrize(
    "literal",
    ["TIMESTAMP '2026-09-10 12:00:00Z'", "TIMESTAMP_NTZ '2026-09-10 07:00:00'"],
)
def test_event_time_from_timestamp_column(spark, literal):
    raw_df = spark.range(1).select(
        F.expr(literal).alias("stated"), F.lit(utc_ts("13:00")).alias("arrival_ts")
    )
    assert rows(event_time_local(raw_df, "stated"), "event_ts", "ts_parse_failed") == [
        (utc_ts("12:00"), False)
    ]


def test_normalize_events_passes_through_unknown_types(frame):
    events = frame("type string, x int", [("known", 1), ("other", 2), (None, 3)])
    normalized = normalize_events(
        events, {"known": lambda df: df.withColumn("y", F.col("x") * 10)}
    )
    assert rows(normalized, "x", "y") == [(1, 10), (2, None), (3, None)]
