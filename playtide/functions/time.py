"""Strict time parsing and UTC arithmetic."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName, as_column
from playtide.functions.numbers import rounded_ratio

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Time zone and timestamp format used by the game database and the log writers.
LOCAL_ZONE = "America/Guayaquil"
LOCAL_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Spark's casts are lenient, so validate the format first; the cast then rejects out-of-range values.
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_ONLY_DATE = rf"{_DATE}\z"
_LOCAL_TIME = rf"{_DATE} \d\d:\d\d:\d\d\z"
_ISO_TIME = rf"{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ONLY_DATE), text.try_cast("date"))


def parse_local_time(
    text: ColumnOrName, zone: str = LOCAL_ZONE, fmt: str = LOCAL_FORMAT
) -> Column:
    """Parse a local time in `zone` to a UTC timestamp, returning null unless it is valid and matches `fmt` exactly."""
    text = as_column(text)
    if fmt != LOCAL_FORMAT:
        return F.to_utc_timestamp(
            F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{fmt}X")), zone
        )
    return F.when(
        text.rlike(_LOCAL_TIME), local_to_instant(text.try_cast("timestamp_ntz"), zone)
    )


def local_to_instant(local_ts: Column, zone: str) -> Column:
    """Convert a `timestamp_ntz` in `zone` to UTC at second precision. A cast would use the session time zone."""
    epoch_seconds = (local_ts - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")
    return F.to_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with `Z`, an offset or no zone (assumed UTC), returning null if invalid."""
    text = as_column(text)
    zoned = F.when(text.rlike(rf"{_ISO_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text)
    return zoned.when(
        text.rlike(rf"{_ISO_TIME}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def day_sort_key(day: date | str) -> tuple[int, ...]:
    """Return a sort key for Spark-formatted dates. Sentinel timestamps can fall on `+10000-01-01`, past `date.max`."""
    return tuple(map(int, str(day).rsplit("-", 2)))


def shift_time(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift `ts` by an exact duration. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def time_slot(ts: ColumnOrName, step: timedelta) -> Column:
    """The number of whole steps from the epoch to `ts`. A step is a whole number of seconds."""
    if step < SECOND or step % SECOND:
        raise ValueError(
            f"a step must be a positive whole number of seconds, not {step}"
        )
    return F.floor(F.unix_seconds(ts) / (step // SECOND))


def next_slot(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the index of the first slot that starts at or after `ts`."""
    return time_slot(shift_time(ts, -MICROSECOND), step) + 1


def slot_start(slot: ColumnOrName, step: timedelta) -> Column:
    return F.timestamp_seconds(as_column(slot).cast("bigint") * (step // SECOND))


def floor_time(ts: ColumnOrName, step: timedelta) -> Column:
    return slot_start(time_slot(ts, step), step)


def ceil_time(ts: ColumnOrName, step: timedelta) -> Column:
    return slot_start(next_slot(ts, step), step)


def utc_day(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_slot(ts, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def age_minutes(ts: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return minutes from `ts` to `as_of` (negative if `ts` is later), rounded half away from zero to one decimal."""
    return rounded_ratio(micros_between(ts, as_of), F.lit(to_micros(MINUTE)), 1).cast(
        "double"
    )


def daily_index_name(prefix: str, ts: ColumnOrName) -> Column:
    """Build a daily index name from the UTC date, e.g. `prefix-2026.09.10`."""
    return F.concat(F.lit(f"{prefix}-"), F.date_format(utc_day(ts), "yyyy.MM.dd"))


@dataclass(frozen=True)
class Schedule:
    """A schedule that runs at each epoch-aligned multiple of `every` from `first` to `last`, inclusive."""

    first: datetime
    last: datetime
    every: timedelta

    @property
    def first_slot(self) -> int:
        return -((EPOCH - self.first) // self.every)

    @property
    def last_slot(self) -> int:
        return (self.last - EPOCH) // self.every


@dataclass(frozen=True)
class RunClock:
    """Reference timestamps for a run, fixed at its start so that all steps and retries use the same values."""

    as_of: datetime
    window_start: datetime

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def label(self) -> str:
        """The run timestamp in ISO-8601 basic format, which sorts chronologically and is path-safe."""
        return self.as_of.strftime("%Y%m%dT%H%M%S.%fZ")


def run_clock(as_of: datetime | None = None, minutes: int = 5) -> RunClock:
    """Create a `RunClock` at `as_of` (default: now; assumed UTC if naive) with a lookback window of `minutes`."""
    run_ts = as_of or datetime.now(UTC)
    run_ts = run_ts.astimezone(UTC) if run_ts.tzinfo else run_ts.replace(tzinfo=UTC)
    return RunClock(run_ts, run_ts - minutes * MINUTE)
