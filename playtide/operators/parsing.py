"""Transformations that parse raw records into events. All are row-wise, so they work in batch and streaming."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions import built_once, with_pushdown_barrier
from playtide.functions.numbers import plain_number
from playtide.functions.text import split_csv_line, decode_csv_field
from playtide.functions.time import (
    LOCAL_FORMAT,
    LOCAL_ZONE,
    parse_iso_time,
    parse_local_time,
    utc_day,
    local_to_instant,
)
from playtide.operators.frames import union_sources


def tag_source(df: DataFrame, event_type: str, source: str) -> DataFrame:
    """Add the `type` column used for routing and the `fuente` column identifying the source."""
    return df.withColumns({"type": F.lit(event_type), "fuente": F.lit(source)})


def normalize_events(
    df: DataFrame, parsers: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the parser for each `type`; rows of other types pass through unchanged.

    When `type` is a literal, Catalyst prunes the branches that cannot match and reads each source once.
    """
    event_type = F.col("type")
    parsed = [parser(df.filter(event_type == name)) for name, parser in parsers.items()]
    return union_sources(
        [*parsed, df.filter(event_type.isNull() | ~event_type.isin(*parsers))]
    )


def drop_header_rows(
    df: DataFrame, columns: Sequence[str], sep: str = ",", line: str = "linea"
) -> DataFrame:
    """Drop lines that match the header, wherever they appear in the input."""
    return df.filter(~F.col(line).eqNullSafe(sep.join(columns)))


def parse_csv_lines(
    df: DataFrame, columns: Sequence[str], sep: str = ",", line: str = "linea"
) -> DataFrame:
    """Parse CSV lines into string columns by position.

    For lines with malformed quoting or the wrong field count, `corrupt` is true and all parsed columns are null.
    """
    raw_fields, valid_fields, parsed_cols = _csv_expressions(tuple(columns), sep, line)
    return (
        df.withColumn("_fields", raw_fields)
        .withColumn("_fields", valid_fields)
        .withColumns(parsed_cols)
        .drop("_fields")
    )


def convert_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as plain numbers. Invalid values become null and no rows are dropped."""
    return df.withColumns(
        {name: _number_expression(name, data_type) for name, data_type in types.items()}
    )


def event_time_local(
    df: DataFrame,
    column: str,
    fmt: str = LOCAL_FORMAT,
    zone: str = LOCAL_ZONE,
    fallback: str = "arrival_ts",
) -> DataFrame:
    """Derive `event_ts`, `ts_parse_failed` and `day` from a string or timestamp column in local time.

    If parsing fails, the row is flagged and the `fallback` column is used instead.
    """
    match dict(df.dtypes)[column]:
        case "timestamp":
            parsed_ts = F.col(column)
        case "timestamp_ntz":
            parsed_ts = local_to_instant(F.col(column), zone)
        case _:
            parsed_ts = _local_time_expression(column, zone, fmt)
    return _with_event_time(df, parsed_ts, fallback)


def event_time_iso(
    df: DataFrame, column: str, fallback: str = "arrival_ts"
) -> DataFrame:
    """Derive `event_ts`, `ts_parse_failed` and `day` from an ISO-8601 string, using `fallback` if parsing fails."""
    return _with_event_time(df, _iso_time_expression(column), fallback)


def _with_event_time(df: DataFrame, parsed_ts: Column, fallback: str) -> DataFrame:
    return (
        df.withColumn("_stated", parsed_ts)
        .withColumns(_envelope_expressions(fallback))
        .drop("_stated")
    )


_number_expression = built_once(plain_number)
_local_time_expression = built_once(parse_local_time)
_iso_time_expression = built_once(parse_iso_time)


@built_once
def _csv_expressions(
    columns: tuple[str, ...], sep: str, line: str
) -> tuple[Column, Column, dict[str, Column]]:
    valid_fields = F.when(F.array_size("_fields") == len(columns), F.col("_fields"))
    parsed_cols = {
        name: decode_csv_field(F.get("_fields", index))
        for index, name in enumerate(columns)
    }
    return (
        with_pushdown_barrier(split_csv_line(line, sep)),
        valid_fields,
        {"corrupt": F.isnull("_fields"), **parsed_cols},
    )


@built_once
def _envelope_expressions(fallback: str) -> dict[str, Column]:
    event_ts = F.coalesce("_stated", fallback)
    return {
        "event_ts": event_ts,
        "ts_parse_failed": F.isnull("_stated"),
        "day": utc_day(event_ts),
    }
