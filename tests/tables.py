"""Builders for small test tables. All values are synthetic, including the deliberately malformed text."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playtide import schemas

HEADER = "log_id,appid,host,ip_origen,estado_servidor,ping_ms,fecha_log"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_file_numbers = count()


def utc_ts(text: str) -> datetime:
    """Parse `"12:00"` or `"09 23:59:30"` as a UTC timestamp in September 2026. The day defaults to the 10th."""
    return datetime.fromisoformat(
        f"2026-09-{text if ' ' in text else f'10 {text}'}"
    ).replace(tzinfo=UTC)


def format_local_time(ts: datetime) -> str:
    return (ts - timedelta(hours=5)).strftime("%Y-%m-%d %H:%M:%S")


def arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or from mappings where missing columns default to null."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(", "))
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def append_rows(
    data_dir: str | Path, table: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(schemas.TABLES[table], rows),
        path / f"part-{next(_file_numbers):05d}.parquet",
    )


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables, creating empty ones for those missing from `tables`."""
    for name in schemas.TABLES:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def game_event(id: int, appid: int | None, when: str, **overrides) -> dict:
    ts = utc_ts(when)
    return {
        "id": id,
        "appid": appid,
        "evento": "jugada",
        "fecha_evento": format_local_time(ts),
        "arrival_ts": ts,
    } | overrides


def forum_event(id: int, appid: int | None, when: str, **overrides) -> dict:
    ts = utc_ts(when)
    timestamps = {"fecha_evento": ts.isoformat(), "arrival_ts": ts}
    return {"object_id": f"{id:024x}", "appid": appid} | timestamps | overrides


def log_line(line_number: int, text: str, when: str = "12:00") -> dict:
    return {
        "archivo": "server.csv",
        "num_linea": line_number,
        "linea": text,
        "arrival_ts": utc_ts(when),
    }


def server_reading(
    server_id: str | None, when: str, state: str | None = "online", **overrides
) -> dict:
    return (
        dict(
            servidor_id=server_id,
            appid=1,
            estado_servidor=state,
            fuente="test",
            event_ts=utc_ts(when),
        )
        | overrides
    )


def fact(
    fact_id: int,
    juego_key: int | None,
    genero_key: int | None = 1,
    price: str | None = None,
    **overrides,
) -> dict:
    keys = {"fact_id": fact_id, "juego_key": juego_key, "genero_key": genero_key}
    return (
        keys
        | {"price": price and Decimal(price), "load_ts": utc_ts("01 00:00")}
        | overrides
    )


def seed_warehouse(data_dir: str) -> None:
    """Seed five games, covering rounding ties, null measures, an unused genre and a fact with an orphan genre key."""
    append_rows(data_dir, schemas.GENRES, [(1, "Action"), (2, "RPG"), (3, "Puzzle")])
    appids = [730, 578080, 1091500, 292030, 440]
    append_rows(
        data_dir,
        schemas.GAMES,
        [(key, appid, f"Game {key}") for key, appid in enumerate(appids, 1)],
    )
    append_rows(
        data_dir,
        schemas.DATES,
        [(year, None, year, f"{year // 10}0s") for year in range(2000, 2021)],
    )
    facts = [
        fact(
            1,
            1,
            1,
            "0.00",
            fecha_key=2012,
            pct_pos_total=86,
            average_playtime_forever=100,
        ),
        fact(
            2,
            2,
            1,
            "0.01",
            fecha_key=2017,
            pct_pos_total=59,
            average_playtime_forever=101,
        ),
        fact(3, 3, 2, "59.99", fecha_key=2020, average_playtime_forever=2),
        fact(4, 4, 2, None, fecha_key=2015, average_playtime_forever=3),
        fact(
            5,
            5,
            9,
            "10.00",
            fecha_key=2007,
            pct_pos_total=90,
            average_playtime_forever=7,
        ),
    ]
    append_rows(data_dir, schemas.FACTS, facts)


class EdgeCaseGenerator:
    """Generate random tables with many nulls, ties, duplicates, malformed strings and window-boundary timestamps."""

    ANCHORS = (
        "02 00:00",
        "03 00:00",
        "05 10:00",
        "06 00:00",
        "07 10:00",
        "08 00:00",
        "09 00:00",
        "00:00",
        "11:50",
    )
    STEPS = (
        0,
        0,
        0,
        1e-6,
        -1e-6,
        5,
        -5,
        30,
        -30,
        60,
        -60,
        61,
        300,
        -300,
        301,
        600,
        1800,
        -1800,
        1801,
    )
    APPIDS = (None, -1, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 2**40)
    BAD_TIMES = (
        None,
        "",
        "ayer",
        "2026-09-31 10:00:00",
        "2026-9-1 10:00:00",
        "2026-09-01T24:00:00",
        "2026-09-01",
    )
    NUMBERS = (
        None,
        "",
        "0",
        "7",
        "7",
        "-1",
        "007",
        "7.5",
        "9.995",
        "5.",
        "+5",
        " 5",
        "1e2",
        "٣",
        "99999999999",
    )
    NAMES = (None, "", "Uno", "uno", "Uno ", "箱庭", 'El "Dos"', "x" * 151)

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list]:
        forum_events = [self._forum_event() for _ in range(500)]
        readings = [self._reading() for _ in range(900)]
        measures = {
            "pct_pos_total": 7,
            "average_playtime_forever": 7,
            "num_reviews_total": 7,
        }
        valid_facts = [
            fact(key, key, 1, price, **measures)
            for key, price in enumerate(["1.00", "1.00", "2.00"], 100)
        ]
        genre = self.pick(None, "Cartas")
        decade = self.pick(None, "2010s")
        return {
            schemas.GAME_EVENTS: [self._game_event(3 * i) for i in range(600)],
            schemas.FORUM_EVENTS: self._with_copies(
                forum_events, "object_id", "arrival_ts"
            ),
            schemas.SERVER_LOGS: [self._log_line(i) for i in range(600)],
            schemas.SENSOR_READINGS: self._with_copies(
                readings, "servidor_id", "event_ts"
            ),
            schemas.FACTS: [self._fact(i) for i in range(80)] + valid_facts,
            schemas.GAMES: [
                (key, self.pick(*self.APPIDS[:-3]), self.pick(*self.NAMES))
                for key in range(14)
            ],
            schemas.GENRES: [
                (1, "Rol"),
                (2, "Rol"),
                (3, "rol"),
                (4, "箱庭"),
                (5, genre),
                (9, "Nadie"),
            ],
            schemas.DATES: [
                (1, None, 1999, "1990s"),
                (2, None, 2015, "2010s"),
                (3, None, None, decade),
            ],
            schemas.DEVELOPERS: [(key, self.pick(*self.NAMES)) for key in range(50)],
            schemas.PUBLISHERS: [(key, self.pick(*self.NAMES)) for key in range(50)],
            schemas.DELIVERY_ROWS: [self._delivery_row(i) for i in range(60)],
            schemas.DELIVERY_METADATA: [
                (i, self._delivered_appid(), self._document()) for i in range(60)
            ],
            schemas.TRIAL_READINGS: self._with_copies(
                readings[:300], "servidor_id", "event_ts"
            ),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def _moment(self) -> datetime:
        return utc_ts(self.pick(*self.ANCHORS)) + timedelta(
            seconds=self.pick(*self.STEPS) + self.pick(*self.STEPS)
        )

    def _arrival(self, event_ts: datetime) -> datetime:
        return event_ts + timedelta(
            seconds=self.pick(0, 0, 0, 0.5, 10, 60, 300, 360, 3600, 90_000, -300, -7200)
        )

    def _time_text(self, text: str) -> str | None:
        return (
            self.pick(*self.BAD_TIMES, f"{text} ")
            if self.random.random() < 0.1
            else text
        )

    def _with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        return unique_rows + self.random.choices(unique_rows, k=60)

    def _game_event(self, id: int) -> tuple:
        event_ts = self._moment()
        return (
            id,
            self.pick(*self.APPIDS),
            self.pick(
                "compra",
                "compra",
                "descarga",
                "jugada",
                "review",
                "actualizacion",
                "Compra",
                None,
            ),
            self.pick(1, 2, 500, 501, 0, -1, 2**31 - 1, None),
            self._time_text(format_local_time(event_ts)),
            self.pick("Perú", " PERÚ ", "\tPerú", "", " ", None),
            self.pick("10.0.0.1", "10.0.0.1", "10.0.0.2", "", None),
            self._arrival(event_ts),
        )

    def _forum_event(self) -> dict:
        event_ts = self._moment()
        naive_iso = event_ts.replace(tzinfo=None).isoformat()
        offset_iso = event_ts.astimezone(
            timezone(timedelta(minutes=self.pick(-300, 330)))
        ).isoformat()
        return {
            "object_id": f"{self.random.randrange(700):024x}",
            "appid": self.pick(*self.APPIDS),
            "tipo_interaccion": self.pick(
                "reporte",
                "reporte",
                "post_creado",
                "comentario",
                "upvote",
                "REPORTE",
                None,
            ),
            "usuario_id": self.pick(None, 1, 1, 1, *range(2, 9)),
            "nombre_usuario": self.pick(*self.NAMES),
            "fecha_evento": self._time_text(
                self.pick(naive_iso, f"{naive_iso}Z", offset_iso)
            ),
            "comentario": self.pick(
                None, "", "  ", 'dijo "hola"\r\ny \\ adiós', "🎮 \x00", "NaN"
            ),
            "arrival_ts": self._arrival(event_ts),
        }

    def _log_line(self, index: int) -> tuple:
        event_ts = self._moment()
        fields = [
            self.pick("1", "2", "x", "", "9223372036854775808"),
            self.pick("1", "1", "1", '"1"', "2", "-1", "", "1.0", "8"),
            self.pick("a", "a", "A", '"a,b"', '"a""b"', '""', ""),
            "10.0.0.1",
            self.pick(
                "ERROR",
                "ERROR",
                '"TIMEOUT"',
                "WARNING",
                "ONLINE",
                "online",
                " ONLINE",
                "",
            ),
            self.pick(
                "10", "999", "52.5", "0", "-1", "1000", '"37,5"', "NaN", "1e3", ""
            ),
            self._time_text(format_local_time(event_ts)) or "",
        ]
        line = ",".join(fields)
        legacy_line = ",".join(fields[:2] + fields[4:])
        malformed = (
            HEADER,
            "",
            legacy_line,
            legacy_line,
            f"{line},",
            line[:20],
            f'"{line}',
            line.replace("10.0", '10"0'),
        )
        text = self.pick(*malformed) if self.random.random() < 0.2 else line
        return (
            f"server-{index % 2}.csv",
            index // 2 + 1,
            text,
            self._arrival(event_ts),
        )

    def _reading(self) -> dict:
        return {
            "servidor_id": self.pick("a", "a", "a", "A", "b", "ñ"),
            "appid": self.pick(None, 1, 1, 1, 2, 9),
            "host": self.pick(None, " ", "a"),
            "estado_servidor": self.pick(
                *["degradado", "Degradado", "online"] * 3,
                "online ",
                "mantenimiento",
                None,
            ),
            "jugadores_activos": self.pick(None, -1, 0, 5, 5, 2**31 - 1),
            "uso_cpu_pct": self.pick(
                None, float("nan"), -1.0, -0.0, 0.0, 100.0, 100.01, 12.5, 37.25, 80.1
            ),
            "latencia_ms": self.pick(None, -1, 0, 20, 45, 999, 1000),
            "fuente": "test",
            "event_ts": self._moment(),
        }

    def _fact(self, fact_id: int) -> tuple:
        return (
            fact_id,
            self.pick(None, *range(2, 16)),
            self.pick(None, 1, 2, 3, 4, 5, 6),
            self.pick(None, 1, 2, 3, 4),
            self.pick(None, *range(55)),
            self.pick(None, *range(55)),
            self.pick(
                None,
                *map(Decimal, ("0.00", "0.01", "7.00", "7.00", "-0.01", "99999999.99")),
            ),
            self.pick(None, -1, 7, 50, 100),
            self.pick(None, -3, 0, 7, 2**31 - 1),
            self.pick(None, 0, 7, 80, 101),
            self.pick(None, -1, 0, 30),
            utc_ts(self.pick(*self.ANCHORS))
            + timedelta(days=self.pick(0, 0, 0, -40, 1)),
        )

    def _delivered_appid(self) -> int | None:
        return self.pick(*self.APPIDS, *range(20, 50))

    def _delivery_row(self, row_number: int) -> tuple:
        release_date = self.pick(
            None,
            "",
            "2020-02-29",
            "2021-02-29",
            "1999-12-31",
            "2020-2-9",
            "2020",
            "2020-02-29\n",
        )
        numeric_fields = self.random.choices(self.NUMBERS, k=4)
        return (
            row_number,
            self._delivered_appid(),
            self.pick(*self.NAMES),
            release_date,
            *numeric_fields,
        )

    def _document(self) -> str | None:
        def sample_values(*values) -> list:
            return self.random.choices(values, k=self.pick(0, 1, 3))

        fields = {
            name: sample_values(*self.NAMES)
            for name in ("genres", "developers", "publishers")
        }
        fields["tags"] = sample_values(
            {"name": "a", "votes": 1},
            {"name": "A"},
            {"name": ""},
            {"votes": 2},
            None,
            5,
        )
        text = json.dumps(
            dict(self.random.sample(sorted(fields.items()), 3)),
            ensure_ascii=self.pick(True, False),
        )
        malformed = (
            None,
            "",
            "null",
            f"[{text}]",
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
            text[:-1],
            "{'a': 1}",
        )
        return (
            self.pick(*malformed)
            if self.random.random() < 0.3
            else self.pick(text, f" {text}\n")
        )
